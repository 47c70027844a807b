"""Reports on the estimates: the latest fault, recent estimates, the fleet
view, and the one-row report file the monitoring page reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultscope.operators import estimate as est
from faultscope.operators.history import HISTORY_KEYS
from faultscope.plans import history
from faultscope.plans.sql_common import HISTORY_READ_CTE
from faultscope.session import scratch_path
from faultscope.sources.files import (
    read_history_files,
    read_history_store,
    read_report,
    read_reports,
    write_report,
    write_reports,
)

RECENT = 5
PAGE_ROWS = 5


def plain_number(value: str | Column) -> Column:
    """A double as decimal text without an exponent ('20.1455223880597')."""
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    part = lambda k: F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", k)
    power, digits = part(4).try_cast("int"), F.concat(part(2), F.regexp_replace(part(3), "^0$", ""))
    whole = F.rpad(digits, F.greatest(power + 1, F.length(digits)), "0")
    large = F.concat(F.substring(whole, F.lit(1), power + 1), F.when(F.length(whole) > power + 1, F.concat(
        F.lit("."), F.substring(whole, power + 2, F.length(whole)))).otherwise(""))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(power.isNull(), text).otherwise(F.concat(part(1), F.when(power < 0, small).otherwise(large)))


def latest_first(estimates: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` estimates with the latest event time, ties by key."""
    return estimates.orderBy(F.col("event_ts").desc(), F.col("asset_id").asc(), F.col("cause").asc()).limit(limit)


def format_report(estimates: DataFrame, *keys: str) -> DataFrame:
    """Report rows: the cause, and '<Date> - <estimate>' as text, after ``keys``."""
    return estimates.select(*keys, "cause", F.concat_ws(" - ", F.col("date_text"), plain_number("estimate"))
                            .alias("downtime"))


def latest_estimate(spark: SparkSession, root: str) -> DataFrame:
    """The series whose last estimable fault is the most recent."""
    return latest_first(history.downtime_estimates(spark, root), 1)


def recent_estimates(spark: SparkSession, root: str, n: int = RECENT) -> DataFrame:
    """The ``n`` most recent estimates, newest first, ranked from 1."""
    top = latest_first(history.downtime_estimates(spark, root), n)
    order = Window.orderBy(F.col("event_ts").desc(), F.col("asset_id").asc(), F.col("cause").asc())
    return top.select(F.row_number().over(order).cast("bigint").alias("rank"),
                      "asset_id", "cause", "event_ts", "estimate")


def fleet_downtime_report(spark: SparkSession, root: str) -> DataFrame:
    """Per asset, the cause of its most recent estimable fault and the estimate."""
    return newest_per_asset(history.downtime_estimates(spark, root))


def newest_per_asset(estimates: DataFrame) -> DataFrame:
    """Per asset the estimate of its latest fault, ties by cause."""
    order = Window.partitionBy("asset_id").orderBy(F.col("event_ts").desc(), F.col("cause").asc())
    return (estimates.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
            .select("asset_id", "cause", "event_ts", "date_text", "estimate"))


def report_by_day(spark: SparkSession, root: str) -> DataFrame:
    """What each asset's report said at the end of every day with history rows,
    from the rows up to that day only."""
    rows = history.numbered_history(spark, root).withColumn("day", F.to_date("event_ts"))
    days = rows.select("asset_id", "day").distinct()
    estimates = est.running_estimates(est.windowed(rows, HISTORY_KEYS), HISTORY_KEYS, ["event_ts", "downtime"], "day")
    # of equal times the first cause counts, so the others are dropped before taking the latest
    first = estimates.groupBy("asset_id", "day", "event_ts").agg(F.min_by(F.struct("cause", "estimate", "downtime"), "cause").alias("_e"))
    latest = first.groupBy("asset_id", "day").agg(F.max_by(F.struct("event_ts", "_e"), "event_ts").alias("_r"))
    so_far = Window.partitionBy("asset_id").orderBy("day")     # one row per day
    return (days.join(latest, ["asset_id", "day"], "left").withColumn("_r", F.last("_r", ignorenulls=True).over(so_far))
            .where("_r IS NOT NULL")
            .select("asset_id", "day", "_r._e.cause", "_r.event_ts", "_r._e.estimate", "_r._e.downtime"))


def build_report(spark: SparkSession, root: str, path: str) -> DataFrame:
    """The estimate job: history rows to estimates to the one-row report,
    written to ``path`` (overwritten) and returned as read back."""
    write_report(format_report(latest_first(history.downtime_estimates(spark, root), 1)), path)
    return read_report(spark, path)


def report_folder(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """The estimate job on plain files: reads the history CSVs
    (``<cause>.event.csv``) in ``folder`` and writes the one-row report to
    ``path`` (overwritten).  Without an estimable series the report is empty."""
    write_report(format_report(latest_first(history.estimates_from(read_history_files(spark, folder)), 1)), path)
    return read_report(spark, path)


def report_folders(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """The estimate job for many plain folders at once: reads the history CSVs
    under ``folder``, one subfolder per asset, and writes a one-row report for
    each asset that has an estimable series to its own subfolder of ``path``
    (overwritten).  Returns the reports read back, with the asset."""
    estimates = newest_per_asset(history.estimates_from(read_history_store(spark, folder)))
    write_reports(format_report(estimates, "asset_id"), path)
    return read_reports(spark, path)


def downtime_report(spark: SparkSession, root: str) -> DataFrame:
    """The one-row report of the most recent fault's estimated downtime."""
    return build_report(spark, root, scratch_path(spark, "report"))


def report_page_rows(spark: SparkSession, root: str, rows: int = PAGE_ROWS) -> DataFrame:
    """The written report read back as text, at most ``rows`` rows."""
    return downtime_report(spark, root).limit(rows)


# Reference SQL (DuckDB) for the report jobs.
LATEST_ESTIMATE_SQL = "WITH " + HISTORY_READ_CTE + """
SELECT * FROM history_estimates ORDER BY event_ts DESC, asset_id, cause LIMIT 1
"""

RECENT_ESTIMATES_SQL = "WITH " + HISTORY_READ_CTE + """
SELECT row_number() OVER (ORDER BY event_ts DESC, asset_id, cause) AS rank, asset_id, cause, event_ts, estimate
FROM history_estimates ORDER BY event_ts DESC, asset_id, cause LIMIT 5
"""

FLEET_DOWNTIME_REPORT_SQL = "WITH " + HISTORY_READ_CTE + """
SELECT asset_id, cause, event_ts, date_text, estimate FROM history_estimates
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY event_ts DESC, cause) = 1
"""

REPORT_BY_DAY_SQL = "WITH " + HISTORY_READ_CTE + """,
fits AS (
  SELECT asset_id, cause, CAST(event_ts AS DATE) AS day, position, event_ts, downtime, trailing_mean AS x,
         avg(trailing_mean) OVER w AS mx, avg(downtime) OVER w AS my,
         var_pop(trailing_mean) OVER w AS vx, covar_pop(trailing_mean, downtime) OVER w AS cxy
  FROM history_win WINDOW w AS (PARTITION BY asset_id, cause ORDER BY position)),
e AS (SELECT asset_id, day, cause, event_ts, downtime,
             my + CASE WHEN vx <= 1e-24 * greatest(mx * mx, 1) THEN 0 ELSE cxy / vx END * (x - mx) AS estimate
      FROM fits QUALIFY row_number() OVER (PARTITION BY asset_id, cause, day ORDER BY position DESC) = 1),
days AS (SELECT DISTINCT asset_id, CAST(event_ts AS DATE) AS day FROM history_read)
SELECT d.asset_id, d.day, e.cause, e.event_ts, e.estimate, e.downtime
FROM days d JOIN e ON e.asset_id = d.asset_id AND e.day <= d.day
QUALIFY row_number() OVER (PARTITION BY d.asset_id, d.day ORDER BY e.event_ts DESC, e.cause) = 1
"""
