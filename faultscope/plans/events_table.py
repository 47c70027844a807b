"""The fault model applied to a generic event stream.

An event table with ``event_id, ts, user_id, event_type`` stands in for
equipment logs: ``error`` events are faults, ``purchase`` events resumes, and
``user_id`` is both the asset and the cause.  The same operators as for logs
produce incidents, per-user estimates and the latest report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.operators import estimate as est
from faultscope.operators.matching import match_resumes
from faultscope.sources import tables

FAULT_TYPE = "error"
RESUME_TYPE = "purchase"
WINDOW = 5


def event_faults_and_resumes(events: DataFrame, fault_type: str = FAULT_TYPE,
                             resume_type: str = RESUME_TYPE) -> tuple[DataFrame, DataFrame]:
    """Fault events (one per ``event_id``) and resume times per user.

    Rows missing a user, time or type are ignored.  When one ``event_id``
    labels several fault rows, the earliest (then the smallest user) counts.
    """
    valid = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()
                         & F.col("event_type").isNotNull())
    faults = (valid.where(F.col("event_type") == fault_type)
              .groupBy("event_id")
              .agg(F.min(F.struct("ts", "user_id")).alias("_e"))
              .select("event_id", "_e.user_id", "_e.ts"))
    resumes = (valid.where(F.col("event_type") == resume_type)
               .select("user_id", F.col("ts").alias("resume_ts")))
    return faults, resumes


def event_incidents(events: DataFrame) -> DataFrame:
    faults, resumes = event_faults_and_resumes(events)
    return match_resumes(faults, resumes, keys=["user_id"], fault_ts="ts")


def event_estimates(incidents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per user, the estimate for its latest closed fault."""
    closed = incidents.where(F.col("resume_ts").isNotNull())
    return (est.estimate_series(closed, ["user_id"], ["ts", "event_id"], "ts", ["ts"],
                                value="downtime", window=window, bucket_unit="DAY")
            .select("user_id", F.col("ts").alias("last_ts"), "estimate"))


def events_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Each error event matched to the same user's first later purchase."""
    return event_incidents(tables.events(spark, root)).select(
        "event_id", "user_id", "ts", "resume_ts", "downtime")


def events_downtime_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the estimated downtime of the latest closed fault."""
    return event_estimates(event_incidents(tables.events(spark, root)))


def events_latest_report(spark: SparkSession, root: str) -> DataFrame:
    """The user whose latest closed fault is the most recent, with its estimate."""
    return (events_downtime_estimates(spark, root)
            .orderBy(F.col("last_ts").desc(), F.col("user_id").asc()).limit(1))


# Reference SQL (DuckDB) for the event-table jobs.
_EVENT_INCIDENTS_CTE = """
valid AS (SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL),
faults AS (SELECT event_id, min({'ts': ts, 'user_id': user_id}) AS e FROM valid
           WHERE event_type = 'error' GROUP BY event_id),
f AS (SELECT event_id, e.user_id AS user_id, e.ts AS ts FROM faults),
r AS (SELECT user_id, ts AS resume_ts FROM valid WHERE event_type = 'purchase'),
inc AS (SELECT f.event_id, f.user_id, f.ts, r.resume_ts,
               date_diff('microsecond', f.ts, r.resume_ts) / 6e7 AS downtime
        FROM f ASOF LEFT JOIN r ON f.user_id = r.user_id AND r.resume_ts > f.ts)
"""

EVENTS_INCIDENTS_SQL = "WITH " + _EVENT_INCIDENTS_CTE + "SELECT * FROM inc"

EVENTS_DOWNTIME_ESTIMATES_SQL = "WITH " + _EVENT_INCIDENTS_CTE + """,
pos AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS position,
               count(*) OVER (PARTITION BY user_id) AS n
        FROM inc WHERE resume_ts IS NOT NULL),
win AS (SELECT * FROM (
          SELECT *, CASE WHEN count(downtime) OVER w = 5 THEN avg(downtime) OVER w END AS x FROM pos
          WINDOW w AS (PARTITION BY user_id ORDER BY position ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
        WHERE x IS NOT NULL),
m AS (SELECT user_id, avg(x) AS mx, avg(downtime) AS my,
             CASE WHEN var_pop(x) <= 1e-24 * greatest(avg(x) * avg(x), 1) THEN 0.0
                  ELSE covar_pop(x, downtime) / var_pop(x) END AS slope
      FROM win GROUP BY user_id)
SELECT w.user_id, w.ts AS last_ts, m.my + m.slope * (w.x - m.mx) AS estimate
FROM win w JOIN m USING (user_id) WHERE w.position = w.n
"""

EVENTS_LATEST_REPORT_SQL = ("SELECT * FROM (" + EVENTS_DOWNTIME_ESTIMATES_SQL
                            + ") ORDER BY last_ts DESC, user_id LIMIT 1")
