"""Jobs that keep the stored incident history in step with the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.operators import estimate as est
from faultscope.operators import events as ev
from faultscope.operators import incidents as inc
from faultscope.operators.events import fault_line_rejects as reject_lines
from faultscope.operators.matching import match_resumes
from faultscope.plans import logs
from faultscope.plans.sql_common import LOG_POSITIONS_CTE
from faultscope.session import scratch_path
from faultscope.sources import tables
from faultscope.sources.store import materialize, read_written, write_parquet
from faultscope.sources.versions import read_current, replace_table

WINDOW = 5


def history_append(spark: SparkSession, root: str) -> DataFrame:
    """The stored history plus each newly closed log incident key once,
    written partitioned by cause."""
    appended = inc.append_history(tables.incident_store(spark, root), logs.incidents(spark, root))
    return materialize(appended, scratch_path(spark, "history-appended"), partition_by=["cause"])


def merged_history(spark: SparkSession, root: str) -> DataFrame:
    return inc.upsert_history(tables.incident_store(spark, root), logs.incidents(spark, root))


def incident_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One row per incident key, closed log incidents replacing stored open
    faults; the merged table becomes the history's current version."""
    return replace_table(merged_history(spark, root), scratch_path(spark, "history-merged"))


def correct_history(history_path: str, log_incidents: DataFrame) -> DataFrame:
    """Repairs the versioned history at ``history_path`` where it contradicts the
    logs, and returns the rows corrected.  Nothing to correct, no new version."""
    spark = log_incidents.sparkSession
    store = read_current(spark, history_path, tables.SCHEMAS["incident_store"])
    found = materialize(inc.corrections(store, log_incidents), scratch_path(spark, "history-corrections"))
    if not found.isEmpty():
        replace_table(inc.corrected(store, found), history_path)
    return found


def history_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Stored incidents whose resume or downtime contradicts the logs, corrected
    in a new version of the history."""
    path = scratch_path(spark, "history")
    replace_table(tables.incident_store(spark, root), path)
    return correct_history(path, logs.incidents(spark, root))


def store_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Incident keys stored more than once."""
    return inc.duplicate_keys(tables.incident_store(spark, root))


def incident_store_validation(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows breaking the history's rules, with the rules they break.

    Passing rows go to the validated history and failing rows to a
    quarantine table; the quarantine is returned.
    """
    checked = inc.check_store(tables.incident_store(spark, root))
    cols = ["incident_id", "asset_id", "cause", "event_ts", "resume_ts", "downtime", "stored_at"]
    write_parquet(checked.where(F.col("reasons") == "").select(*cols),
                  scratch_path(spark, "history-validated"), partition_by=["cause"])
    failing = checked.where(F.col("reasons") != "").select("incident_id", "asset_id", "cause", "event_ts", "reasons")
    return materialize(failing, scratch_path(spark, "history-quarantine"))


def measured(history: DataFrame) -> DataFrame:
    """Closed incidents with a downtime; those without one (null or NaN) are
    dropped before windowing, as history rows are."""
    return history.where(F.col("resume_ts").isNotNull() & F.nanvl("downtime", F.lit(None)).isNotNull())


def estimates_from_history(history: DataFrame, window: int = WINDOW) -> DataFrame:
    """Latest-downtime estimates from a merged incident history."""
    return (est.estimate_series(measured(history), ["asset_id", "cause"], ["event_ts"], "event_ts", ["event_ts"],
                                window=window)
            .select("asset_id", "cause", F.col("event_ts").alias("last_event_ts"), "estimate"))


def incident_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Estimates of each series' latest downtime over stored plus new incidents."""
    return estimates_from_history(merged_history(spark, root))


def open_fault_forecast(spark: SparkSession, root: str) -> DataFrame:
    """How long each asset that is down now is expected to stay down in all, by
    its cause's history; faults that the stored history knows as closed are left out."""
    keys = ["asset_id", "cause"]
    closed = tables.incident_store(spark, root).where(F.col("resume_ts").isNotNull()).select(*keys, "event_ts")
    waiting = logs.open_faults(spark, root).join(closed, on=[*keys, "event_ts"], how="left_anti")
    expected = est.next_values(measured(merged_history(spark, root)), keys, "event_ts", window=WINDOW)
    return (waiting.join(expected, on=keys, how="left")
            .select(*ev.POSITION, "cause", "event_ts", "open_minutes", "forecast"))


def history_vs_log_causes(spark: SparkSession, root: str) -> DataFrame:
    """Downtime count and mean per asset and cause, from logs and from the store."""
    keys = ["asset_id", "cause"]
    from_logs = (logs.closed_incidents(spark, root).groupBy(*keys)
                 .agg(F.count(F.lit(1)).alias("log_n"), F.avg("downtime").alias("log_mean")))
    from_store = (tables.incident_store(spark, root).where(F.col("resume_ts").isNotNull()).groupBy(*keys)
                  .agg(F.count(F.lit(1)).alias("store_n"), F.avg("downtime").alias("store_mean")))
    return (from_logs.join(from_store, on=keys, how="full_outer")
            .select(*keys, F.coalesce("log_n", F.lit(0)).alias("log_n"), "log_mean",
                    F.coalesce("store_n", F.lit(0)).alias("store_n"), "store_mean"))


def extract_new_incidents(lines: DataFrame, store: DataFrame, history_out: str, quarantine_out: str) -> DataFrame:
    """The extraction job: parse each line position once, quarantine error
    lines that cannot be parsed, and append the closed incidents whose key
    is new to the history at ``history_out`` (partitioned by cause).

    Returns the rows appended.  Open faults are never written, so a fault
    closed by a later run is appended then.
    """
    pos = ev.classify_positions(lines)
    rejects = reject_lines(pos)
    before = read_written(lines.sparkSession, quarantine_out, rejects.schema)
    if before is not None:
        rejects = rejects.join(before.select(*ev.POSITION), on=ev.POSITION, how="left_anti").select(*rejects.columns)
    write_parquet(rejects, quarantine_out, mode="append")
    incidents = match_resumes(ev.fault_events(pos), ev.resume_events(pos).select("asset_id", "resume_ts"))
    added = inc.new_incidents(incidents, store)
    history = read_written(lines.sparkSession, history_out, added.schema)
    if history is not None:
        keys = ["asset_id", "cause", "event_ts"]
        added = added.join(history.select(*keys), on=keys, how="left_anti").select(*added.columns)
    staged = materialize(added, scratch_path(lines.sparkSession, "new-incidents"))
    write_parquet(staged, history_out, partition_by=["cause"], mode="append")
    return staged


def logs_to_history(spark: SparkSession, root: str) -> DataFrame:
    """Closed incidents new to the stored history, appended once."""
    run = scratch_path(spark, "logs-to-history")
    return extract_new_incidents(tables.log_lines(spark, root), tables.incident_store(spark, root),
                                 run + "/history", run + "/quarantine")


# Reference SQL (DuckDB) for the history-store jobs.
HISTORY_APPEND_SQL = "WITH " + LOG_POSITIONS_CTE + """,
k AS (SELECT asset_id, cause, event_ts, min(resume_ts) AS resume_ts, min(downtime) AS downtime
      FROM closed_incidents GROUP BY ALL)
SELECT incident_id, asset_id, cause, event_ts, resume_ts, downtime FROM incident_store
UNION ALL
SELECT NULL, k.* FROM k ANTI JOIN incident_store s USING (asset_id, cause, event_ts)
"""

_UPSERT_CTE = """,
k AS (SELECT asset_id, cause, event_ts, min(resume_ts) AS resume_ts, min(downtime) AS downtime
      FROM closed_incidents GROUP BY ALL),
c AS (SELECT asset_id, cause, event_ts, resume_ts, downtime, incident_id, stored_at, 'store' AS source,
             CASE WHEN resume_ts IS NOT NULL THEN 0 ELSE 2 END AS rk FROM incident_store
      UNION ALL
      SELECT asset_id, cause, event_ts, resume_ts, downtime, NULL, NULL, 'logs', 1 FROM k),
upsert AS (
  SELECT asset_id, cause, event_ts, resume_ts, downtime, incident_id, stored_at, source FROM c
  QUALIFY row_number() OVER (PARTITION BY asset_id, cause, event_ts ORDER BY rk, stored_at, incident_id) = 1)
"""

INCIDENT_UPSERT_SQL = "WITH " + LOG_POSITIONS_CTE + _UPSERT_CTE + "SELECT * FROM upsert"

_MODELS_CTE = """,
pos AS (SELECT *, row_number() OVER (PARTITION BY asset_id, cause ORDER BY event_ts) AS position,
               count(*) OVER (PARTITION BY asset_id, cause) AS n
        FROM upsert WHERE resume_ts IS NOT NULL AND downtime IS NOT NULL AND NOT isnan(downtime)),
win AS (SELECT * FROM (
          SELECT *, CASE WHEN count(downtime) OVER w = 5 THEN avg(downtime) OVER w END AS x FROM pos
          WINDOW w AS (PARTITION BY asset_id, cause ORDER BY position ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
        WHERE x IS NOT NULL),
m AS (SELECT asset_id, cause, avg(x) AS mx, avg(downtime) AS my,
             CASE WHEN var_pop(x) <= 1e-24 * greatest(avg(x) * avg(x), 1) THEN 0.0
                  ELSE covar_pop(x, downtime) / var_pop(x) END AS slope
      FROM win GROUP BY asset_id, cause)
"""

INCIDENT_ESTIMATES_SQL = "WITH " + LOG_POSITIONS_CTE + _UPSERT_CTE + _MODELS_CTE + """
SELECT w.asset_id, w.cause, w.event_ts AS last_event_ts, m.my + m.slope * (w.x - m.mx) AS estimate
FROM win w JOIN m USING (asset_id, cause) WHERE w.position = w.n
"""

OPEN_FAULT_FORECAST_SQL = "WITH " + LOG_POSITIONS_CTE + _UPSERT_CTE + _MODELS_CTE + """,
recent AS (SELECT asset_id, cause, avg(downtime) AS x FROM pos WHERE position > n - 5 GROUP BY ALL)
SELECT f.asset_id, f.file_name, f.line_no, f.cause, f.event_ts,
       date_diff('microsecond', f.event_ts, (SELECT max(fetched_at) FROM log_lines)) / 6e7 AS open_minutes,
       m.my + m.slope * (r.x - m.mx) AS forecast
FROM incident_downtime f LEFT JOIN m USING (asset_id, cause) LEFT JOIN recent r USING (asset_id, cause)
WHERE f.resume_ts IS NULL AND NOT EXISTS (
  SELECT 1 FROM incident_store s WHERE s.asset_id = f.asset_id AND s.cause = f.cause AND s.event_ts = f.event_ts
                                   AND s.resume_ts IS NOT NULL)
"""

STORE_DUPLICATES_SQL = """
SELECT asset_id, cause, event_ts, count(*) AS copies, min(stored_at), max(stored_at),
       count(DISTINCT downtime), bool_or(resume_ts IS NULL)
FROM incident_store GROUP BY ALL HAVING count(*) >= 2
"""

INCIDENT_STORE_VALIDATION_SQL = """
SELECT incident_id, asset_id, cause, event_ts, reasons FROM (
  SELECT *, concat_ws(',',
      CASE WHEN resume_ts IS NULL OR downtime IS NULL THEN 'open' END,
      CASE WHEN resume_ts <= event_ts THEN 'not_after' END,
      CASE WHEN resume_ts IS NOT NULL AND downtime IS NOT NULL
            AND abs(downtime - date_diff('microsecond', event_ts, resume_ts) / 6e7) > 1e-6
           THEN 'downtime_mismatch' END,
      CASE WHEN row_number() OVER (PARTITION BY asset_id, cause, event_ts ORDER BY stored_at, incident_id) > 1
           THEN 'duplicate' END) AS reasons
  FROM incident_store) WHERE reasons <> ''
"""

HISTORY_VS_LOG_CAUSES_SQL = "WITH " + LOG_POSITIONS_CTE + """,
l AS (SELECT asset_id, cause, count(*) AS log_n, avg(downtime) AS log_mean FROM closed_incidents GROUP BY ALL),
s AS (SELECT asset_id, cause, count(*) AS store_n, avg(downtime) AS store_mean FROM incident_store
      WHERE resume_ts IS NOT NULL GROUP BY ALL)
SELECT asset_id, cause, coalesce(log_n, 0), log_mean, coalesce(store_n, 0), store_mean
FROM l FULL OUTER JOIN s USING (asset_id, cause)
"""

LOGS_TO_HISTORY_SQL = "WITH " + LOG_POSITIONS_CTE + """
SELECT asset_id, cause, event_ts, min(resume_ts) AS resume_ts, min(downtime) AS downtime
FROM closed_incidents c WHERE NOT EXISTS (
  SELECT 1 FROM incident_store s WHERE s.asset_id = c.asset_id AND s.cause = c.cause AND s.event_ts = c.event_ts)
GROUP BY ALL
"""

HISTORY_CORRECTIONS_SQL = "WITH " + LOG_POSITIONS_CTE + """,
k AS (SELECT asset_id, cause, event_ts, min(resume_ts) AS resume_ts, min(downtime) AS downtime
      FROM closed_incidents GROUP BY ALL)
SELECT incident_id, asset_id, cause, event_ts, s.resume_ts, s.downtime, k.resume_ts, k.downtime
FROM incident_store s JOIN k USING (asset_id, cause, event_ts)
WHERE s.resume_ts IS DISTINCT FROM k.resume_ts OR s.downtime IS NULL OR isnan(s.downtime)
      OR abs(s.downtime - k.downtime) > 1e-6
"""
