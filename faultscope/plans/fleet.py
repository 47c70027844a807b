"""Fleet analytics over incidents extracted from the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultscope.functions.text import epoch_micros, from_epoch_micros, minutes_between, subsystem
from faultscope.operators.graph import connected_components
from faultscope.operators.intervals import daily_downtime, merge_intervals, overlap_counts
from faultscope.operators.matching import match_resumes
from faultscope.plans.logs import closed_incidents, fault_events, incidents
from faultscope.plans.sql_common import LOG_POSITIONS_CTE
from faultscope.sources import tables

COOCCURRENCE_MINUTES = 5
CASCADE_MIN_PAIRS = 3
RECURRENCE_HOURS = 24
FREQUENT_SHARE = 0.02
QUANTILE_ACCURACY = 10000


def downtime_by_cause_day(spark: SparkSession, root: str) -> DataFrame:
    """Incidents, total and longest downtime per asset, cause and day."""
    return (closed_incidents(spark, root)
            .groupBy("asset_id", "cause", F.to_date("event_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_incidents"),
                 F.sum("downtime").alias("total_downtime"),
                 F.max("downtime").alias("max_downtime")))


def outage_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping or touching downtime intervals of each asset, merged."""
    return merge_intervals(closed_incidents(spark, root), ["asset_id"])


def fleet_outage_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many assets were down at the same time, at every moment with at least one."""
    return overlap_counts(outage_episodes(spark, root)).withColumnRenamed("n", "n_down")


def asset_availability_daily(spark: SparkSession, root: str) -> DataFrame:
    """Minutes down per asset and day, and the share of the day it was up."""
    return daily_downtime(outage_episodes(spark, root), ["asset_id"])


def asset_health_score(spark: SparkSession, root: str) -> DataFrame:
    """Per asset and day with fetched lines: availability, faults of the last
    seven days against the seven before, faults open at the day's end, and a
    score from 0 to 1 that rises with the first and falls with the others.

    Openings and closings are counted per day and summed along the days, so an
    open fault is never copied to the days it stays open.
    """
    found = incidents(spark, root)
    counts = lambda day, name: found.groupBy("asset_id", day.alias("day")).agg(F.count("*").alias(name)).where("day IS NOT NULL")
    opened = counts(F.to_date("event_ts"), "opened")
    closed = counts(F.to_date(F.col("resume_ts") - F.expr("INTERVAL '0.000001' SECOND")), "closed")     # midnight ends a day
    fetched = (tables.log_lines(spark, root).select("asset_id", F.to_date("fetched_at").alias("day")).distinct()
               .withColumn("fetched", F.lit(True)))
    keys = ["asset_id", "day"]
    days = (fetched.join(opened, keys, "full").join(closed, keys, "full")
            .withColumn("_d", F.unix_date("day")).fillna(0, ["opened", "closed"]))
    by_day = Window.partitionBy("asset_id").orderBy("_d")                # one row per day
    within = lambda first, last: F.coalesce(F.sum("opened").over(by_day.rangeBetween(first, last)), F.lit(0))
    parts = days.select(*keys, "fetched", (within(-6, 0) - within(-13, -7)).alias("fault_change"),
                        F.sum(F.col("opened") - F.col("closed")).over(by_day).alias("n_open")).where("fetched")
    up = asset_availability_daily(spark, root).select(*keys, "availability")
    change = F.col("fault_change")
    score = (0.5 * F.col("availability") + 0.25 * (1 - change / (1 + F.abs(change))) / 2 + 0.25 / (1 + F.col("n_open")))
    return (parts.join(up, keys, "left").fillna(1.0, ["availability"])
            .select(*keys, "availability", "fault_change", "n_open", score.alias("score")))


def mtbf_mttr_by_cause(spark: SparkSession, root: str) -> DataFrame:
    """Mean time between faults and mean time to resume per asset and cause."""
    stats = (incidents(spark, root).groupBy("asset_id", "cause")
             .agg(F.count(F.lit(1)).alias("n_faults"),
                  F.count("resume_ts").alias("n_closed"),
                  F.avg("downtime").alias("mttr"),
                  F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last")))
    mtbf = F.when(F.col("n_faults") >= 2,
                  minutes_between("_first", "_last") / (F.col("n_faults") - 1))
    return stats.select("asset_id", "cause", "n_faults", "n_closed", "mttr", mtbf.alias("mtbf"))


def fault_rate_weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Faults per asset and week (from Monday), with the change from the week before."""
    weekly = (fault_events(spark, root)
              .groupBy("asset_id", F.to_date(F.date_trunc("WEEK", "event_ts")).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("n_faults")))
    before = weekly.select("asset_id", F.date_add("week_start", 7).alias("week_start"),
                           F.col("n_faults").alias("prev_faults"))
    return (weekly.join(before, on=["asset_id", "week_start"], how="left")
            .select("asset_id", "week_start", "n_faults",
                    F.coalesce("prev_faults", F.lit(0)).alias("prev_faults"))
            .withColumn("change", F.col("n_faults") - F.col("prev_faults")))


def recurrence_labels(spark: SparkSession, root: str, hours: int = RECURRENCE_HOURS) -> DataFrame:
    """Closed incidents with ``recurs``: the same cause faults again on the
    same asset within ``hours`` after the resume.

    The next fault after each resume is an as-of match keyed by asset and
    cause, so no incident is paired with all later faults.
    """
    closed = closed_incidents(spark, root)
    later = fault_events(spark, root).select("asset_id", "cause", F.col("event_ts").alias("next_fault_ts"))
    nxt = match_resumes(closed.withColumnRenamed("downtime", "incident_downtime"), later,
                        keys=["asset_id", "cause"], fault_ts="resume_ts", resume_ts="next_fault_ts")
    horizon = F.make_dt_interval(F.lit(0), F.lit(hours), F.lit(0), F.lit(0))
    return (nxt.drop("downtime").withColumnRenamed("incident_downtime", "downtime")
            .withColumn("recurs", F.coalesce(F.col("next_fault_ts") <= F.col("resume_ts") + horizon,
                                             F.lit(False))))


def fault_recurrence_24h(spark: SparkSession, root: str) -> DataFrame:
    """Share of closed incidents whose cause recurs within a day of resuming."""
    return (recurrence_labels(spark, root).groupBy("cause")
            .agg(F.count(F.lit(1)).alias("n_closed"),
                 F.count(F.when(F.col("recurs"), 1)).alias("n_recurring"))
            .withColumn("share", F.col("n_recurring") / F.col("n_closed")))


def cooccurring_pairs(faults: DataFrame, minutes: int = COOCCURRENCE_MINUTES, known: str | None = None) -> DataFrame:
    """Fault pairs of one asset with different causes at most ``minutes`` apart.

    Faults are first counted per ``(asset, cause, time)``; each count row then
    meets only rows of its own and the neighbouring time buckets of the same
    asset, and a pair's weight is the product of the counts.  With ``known``, a
    boolean column, pairs of two known faults are left out.  ``last_ts`` is the
    later of the two times.
    """
    span = minutes * 60 * 1_000_000
    n_known = F.count_if(F.col(known)) if known else F.lit(0)
    counted = (faults.groupBy("asset_id", "cause", "event_ts").agg(F.count(F.lit(1)).alias("n"), n_known.alias("k"))
               .withColumn("_us", epoch_micros("event_ts"))
               .withColumn("_b", F.floor(F.col("_us") / F.lit(span))))
    a = counted.select("asset_id", "_b", F.col("cause").alias("cause_a"), F.col("_us").alias("_ua"),
                       F.col("n").alias("_na"), F.col("k").alias("_ka"))
    b = (counted.withColumn("_b", F.explode(F.array(F.col("_b") - 1, F.col("_b"), F.col("_b") + 1)))
         .select("asset_id", "_b", F.col("cause").alias("cause_b"), F.col("_us").alias("_ub"),
                 F.col("n").alias("_nb"), F.col("k").alias("_kb")))
    weight = F.col("_na") * F.col("_nb") - F.col("_ka") * F.col("_kb")
    return (a.join(b, on=["asset_id", "_b"], how="inner")
            .where((F.col("cause_a") < F.col("cause_b")) & (F.abs(F.col("_ua") - F.col("_ub")) <= F.lit(span)) & (weight > 0))
            .select("asset_id", "cause_a", "cause_b", weight.alias("weight"),
                    from_epoch_micros(F.greatest("_ua", "_ub")).alias("last_ts")))


def cause_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """How often two different causes fault within five minutes on one asset."""
    return (cooccurring_pairs(fault_events(spark, root))
            .groupBy("cause_a", "cause_b")
            .agg(F.sum("weight").cast("bigint").alias("n_pairs"),
                 F.countDistinct("asset_id").alias("n_assets")))


def fault_cascade_components(spark: SparkSession, root: str) -> DataFrame:
    """Causes that fault together, grouped into connected components."""
    faults = fault_events(spark, root)
    edges = (cause_cooccurrence(spark, root).where(F.col("n_pairs") >= CASCADE_MIN_PAIRS)
             .select(F.col("cause_a").alias("src"), F.col("cause_b").alias("dst")))
    nodes = faults.select(F.col("cause").alias("node")).distinct()
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, on="component").select(F.col("node").alias("cause"), "component", "size")


def subsystem_fault_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each asset's faults raised by each subsystem log."""
    counts = (fault_events(spark, root).groupBy("asset_id", subsystem("file_name").alias("subsystem"))
              .agg(F.count(F.lit(1)).alias("n_faults")))
    total = F.sum("n_faults").over(Window.partitionBy("asset_id"))
    return counts.withColumn("share", F.col("n_faults") / total)


def cause_time_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Faults and mean downtime per cause and hour of day."""
    return (incidents(spark, root).groupBy("cause", F.hour("event_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_faults"), F.avg("downtime").alias("mean_downtime")))


def downtime_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile downtime per cause."""
    q = F.percentile_approx("downtime", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (closed_incidents(spark, root).groupBy("cause")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("cause", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def frequent_causes_approx(spark: SparkSession, root: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """Causes making up at least ``share`` of all fault events, with counts.

    Counts per cause are partial aggregates combined after one small shuffle,
    so they are exact at the cost of an approximate sketch.
    """
    faults = fault_events(spark, root)
    total = faults.select(F.count(F.lit(1))).scalar()
    return (faults.groupBy("cause").agg(F.count(F.lit(1)).alias("approx_count"))
            .where(F.col("approx_count") >= F.lit(share) * total))


def _closed_totals(spark: SparkSession, root: str) -> DataFrame:
    return (closed_incidents(spark, root).groupBy("asset_id", "cause")
            .agg(F.count(F.lit(1)).alias("n_incidents"), F.sum("downtime").alias("total_downtime")))


def top_causes_by_downtime(spark: SparkSession, root: str, top: int = 3) -> DataFrame:
    """Per asset, the ``top`` causes with the most total downtime."""
    w = Window.partitionBy("asset_id").orderBy(F.col("total_downtime").desc(), F.col("cause").asc())
    return (_closed_totals(spark, root).withColumn("rank", F.row_number().over(w).cast("bigint"))
            .where(F.col("rank") <= top)
            .select("asset_id", "rank", "cause", "n_incidents", "total_downtime"))


def fleet_cause_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Causes across the fleet ranked by total downtime."""
    per_cause = (closed_incidents(spark, root).groupBy("cause")
                 .agg(F.count(F.lit(1)).alias("n_incidents"),
                      F.countDistinct("asset_id").alias("n_assets"),
                      F.sum("downtime").alias("total_downtime"),
                      F.avg("downtime").alias("mean_downtime")))
    w = Window.orderBy(F.col("total_downtime").desc(), F.col("cause").asc())
    return (per_cause.withColumn("rank", F.row_number().over(w).cast("bigint"))
            .select("cause", "rank", "n_incidents", "n_assets", "total_downtime", "mean_downtime"))


def downtime_pareto(spark: SparkSession, root: str) -> DataFrame:
    """Per asset, the cumulative share of downtime taken by its causes."""
    totals = _closed_totals(spark, root)
    order = Window.partitionBy("asset_id").orderBy(F.col("total_downtime").desc(), F.col("cause").asc())
    running = F.sum("total_downtime").over(order.rowsBetween(Window.unboundedPreceding, 0))
    asset_total = F.sum("total_downtime").over(Window.partitionBy("asset_id"))
    return (totals.withColumn("rank", F.row_number().over(order).cast("bigint"))
            .withColumn("_asset_total", asset_total)
            .where(F.col("_asset_total") > 0)
            .select("asset_id", "cause", "rank", "total_downtime",
                    (running / F.col("_asset_total")).alias("cum_share")))


# Reference SQL (DuckDB) for the fleet analytics.
DOWNTIME_BY_CAUSE_DAY_SQL = "WITH " + LOG_POSITIONS_CTE + """
SELECT asset_id, cause, CAST(event_ts AS DATE) AS day, count(*) AS n_incidents,
       sum(downtime) AS total_downtime, max(downtime) AS max_downtime
FROM closed_incidents GROUP BY ALL
"""

MTBF_MTTR_BY_CAUSE_SQL = "WITH " + LOG_POSITIONS_CTE + """
SELECT asset_id, cause, count(*) AS n_faults, count(resume_ts) AS n_closed, avg(downtime) AS mttr,
       CASE WHEN count(*) >= 2 THEN date_diff('microsecond', min(event_ts), max(event_ts)) / 6e7 / (count(*) - 1) END
FROM incident_downtime GROUP BY ALL
"""

FAULT_RATE_WEEKLY_TREND_SQL = "WITH " + LOG_POSITIONS_CTE + """,
w AS (SELECT asset_id, CAST(date_trunc('week', event_ts) AS DATE) AS week_start, count(*) AS n_faults
      FROM fault_events GROUP BY ALL)
SELECT a.asset_id, a.week_start, a.n_faults, coalesce(b.n_faults, 0) AS prev_faults,
       a.n_faults - coalesce(b.n_faults, 0) AS change
FROM w a LEFT JOIN w b ON a.asset_id = b.asset_id AND b.week_start = a.week_start - INTERVAL 7 DAY
"""

FAULT_RECURRENCE_24H_SQL = "WITH " + LOG_POSITIONS_CTE + """,
lab AS (SELECT c.cause, EXISTS (SELECT 1 FROM fault_events f WHERE f.asset_id = c.asset_id AND f.cause = c.cause
          AND f.event_ts > c.resume_ts AND f.event_ts <= c.resume_ts + INTERVAL 24 HOUR) AS recurs
        FROM closed_incidents c)
SELECT cause, count(*) AS n_closed, count(*) FILTER (WHERE recurs) AS n_recurring,
       count(*) FILTER (WHERE recurs) / count(*) AS share
FROM lab GROUP BY cause
"""

CAUSE_COOCCURRENCE_SQL = "WITH " + LOG_POSITIONS_CTE + """
SELECT a.cause AS cause_a, b.cause AS cause_b, count(*) AS n_pairs, count(DISTINCT a.asset_id) AS n_assets
FROM fault_events a JOIN fault_events b
  ON a.asset_id = b.asset_id AND a.cause < b.cause
 AND abs(date_diff('microsecond', a.event_ts, b.event_ts)) <= 300000000
GROUP BY ALL
"""

SUBSYSTEM_FAULT_SHARE_SQL = "WITH " + LOG_POSITIONS_CTE + """
SELECT asset_id, subsystem, n_faults, n_faults / sum(n_faults) OVER (PARTITION BY asset_id) AS share
FROM (SELECT asset_id, split_part(file_name, '.', 1) AS subsystem, count(*) AS n_faults
      FROM fault_events GROUP BY ALL)
"""

CAUSE_TIME_OF_DAY_SQL = "WITH " + LOG_POSITIONS_CTE + """
SELECT cause, CAST(hour(event_ts) AS INT) AS hour, count(*) AS n_faults, avg(downtime) AS mean_downtime
FROM incident_downtime GROUP BY ALL
"""

TOP_CAUSES_BY_DOWNTIME_SQL = "WITH " + LOG_POSITIONS_CTE + """
SELECT asset_id, rank, cause, n_incidents, total_downtime FROM (
  SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY total_downtime DESC, cause) AS rank
  FROM (SELECT asset_id, cause, count(*) AS n_incidents, sum(downtime) AS total_downtime
        FROM closed_incidents GROUP BY ALL)) WHERE rank <= 3
"""

FLEET_CAUSE_RANKING_SQL = "WITH " + LOG_POSITIONS_CTE + """
SELECT cause, row_number() OVER (ORDER BY total_downtime DESC, cause) AS rank, n_incidents, n_assets,
       total_downtime, mean_downtime
FROM (SELECT cause, count(*) AS n_incidents, count(DISTINCT asset_id) AS n_assets,
             sum(downtime) AS total_downtime, avg(downtime) AS mean_downtime
      FROM closed_incidents GROUP BY cause)
"""

DOWNTIME_PARETO_SQL = "WITH " + LOG_POSITIONS_CTE + """,
t AS (SELECT asset_id, cause, sum(downtime) AS total_downtime FROM closed_incidents GROUP BY ALL)
SELECT asset_id, cause, rank, total_downtime, running / asset_total AS cum_share FROM (
  SELECT asset_id, cause, total_downtime,
         row_number() OVER (PARTITION BY asset_id ORDER BY total_downtime DESC, cause) AS rank,
         sum(total_downtime) OVER (PARTITION BY asset_id ORDER BY total_downtime DESC, cause
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         sum(total_downtime) OVER (PARTITION BY asset_id) AS asset_total
  FROM t) WHERE asset_total > 0
"""

_EPISODES_CTE = """,
o AS (SELECT *, max(resume_ts) OVER (PARTITION BY asset_id ORDER BY event_ts, resume_ts
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM closed_incidents),
e AS (SELECT *, sum(CASE WHEN reach IS NULL OR event_ts > reach THEN 1 ELSE 0 END)
                 OVER (PARTITION BY asset_id ORDER BY event_ts, resume_ts ROWS UNBOUNDED PRECEDING) AS ep FROM o),
episodes AS (
  SELECT asset_id, min(event_ts) AS start_ts, max(resume_ts) AS end_ts,
         date_diff('microsecond', min(event_ts), max(resume_ts)) / 6e7 AS minutes,
         count(*) AS n_incidents, count(DISTINCT cause) AS n_causes
  FROM e GROUP BY asset_id, ep)
"""

OUTAGE_EPISODES_SQL = "WITH " + LOG_POSITIONS_CTE + _EPISODES_CTE + "SELECT * FROM episodes"

FLEET_OUTAGE_OVERLAP_SQL = "WITH " + LOG_POSITIONS_CTE + _EPISODES_CTE + """,
t AS (SELECT start_ts AS ts FROM episodes UNION SELECT end_ts FROM episodes),
n AS (SELECT ts, (SELECT count(*) FROM episodes e WHERE e.start_ts <= t.ts AND t.ts < e.end_ts) AS n_down FROM t),
c AS (SELECT * FROM n QUALIFY n_down IS DISTINCT FROM lag(n_down) OVER (ORDER BY ts))
SELECT * FROM (SELECT ts AS start_ts, lead(ts) OVER (ORDER BY ts) AS end_ts, n_down FROM c) WHERE n_down > 0
"""

ASSET_AVAILABILITY_DAILY_SQL = "WITH " + LOG_POSITIONS_CTE + _EPISODES_CTE + """,
d AS (SELECT asset_id, start_ts, end_ts,
             unnest(generate_series(CAST(start_ts AS DATE), CAST(end_ts AS DATE), INTERVAL 1 DAY)) AS day
      FROM episodes),
m AS (SELECT asset_id, CAST(day AS DATE) AS day,
             date_diff('microsecond', greatest(start_ts, day), least(end_ts, day + INTERVAL 1 DAY)) / 6e7 AS mins
      FROM d)
SELECT asset_id, day, sum(mins) AS down_minutes, 1 - sum(mins) / 1440 AS availability
FROM m WHERE mins > 0 GROUP BY ALL
"""

ASSET_HEALTH_SCORE_SQL = ASSET_AVAILABILITY_DAILY_SQL.replace("\nSELECT asset_id, day, sum(mins)", """,
up AS (SELECT asset_id, day, sum(mins)""", 1).replace("WHERE mins > 0 GROUP BY ALL", """WHERE mins > 0 GROUP BY ALL),
days AS (SELECT DISTINCT asset_id, CAST(fetched_at AS DATE) AS day FROM log_lines),
parts AS (
  SELECT d.asset_id, d.day, coalesce(any_value(up.availability), 1) AS availability,
         count(*) FILTER (CAST(event_ts AS DATE) BETWEEN d.day - 6 AND d.day)
           - count(*) FILTER (CAST(event_ts AS DATE) BETWEEN d.day - 13 AND d.day - 7) AS fault_change,
         count(*) FILTER (event_ts < d.day + INTERVAL 1 DAY
                          AND (resume_ts IS NULL OR resume_ts > d.day + INTERVAL 1 DAY)) AS n_open
  FROM days d LEFT JOIN incident_downtime i USING (asset_id) LEFT JOIN up ON up.asset_id = d.asset_id AND up.day = d.day
  GROUP BY d.asset_id, d.day)
SELECT *, availability / 2 + (1 - fault_change / (1 + abs(fault_change))) / 8 + 1 / (1 + n_open) / 4 FROM parts""")
