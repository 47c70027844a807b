"""Jobs over fetched log lines: events, rejects, incidents and parsing health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.functions.text import is_log_file, micros_between, minutes_between
from faultscope.operators import events as ev
from faultscope.operators.log_format import USUAL_TIME, LogFormat
from faultscope.operators.matching import match_resumes, resume_candidates as pair_candidates
from faultscope.operators.precursors import fault_precursors as count_precursors, timed_lines
from faultscope.operators.templates import mine_templates
from faultscope.plans.sql_common import LOG_POSITIONS_CTE
from faultscope.session import scratch_path
from faultscope.sources import tables
from faultscope.sources.store import materialize

LATE_AFTER_SECONDS = 3600
CANDIDATE_HORIZON_HOURS = 24

# Sites that log faults as warnings, tag them with dashes too and may write ISO times.
WARNING_LOGS = LogFormat(error_word="warn", resume_word="resumed", tag_marks="_-",
                         time_layouts=(USUAL_TIME, "yyyy-MM-dd HH:mm:ss"))


def positions(spark: SparkSession, root: str) -> DataFrame:
    """Classified line positions of log files and resume sources."""
    return ev.classify_positions(tables.log_lines(spark, root))


def faults_and_resumes(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    pos = positions(spark, root)
    return ev.fault_events(pos), ev.resume_events(pos)


def incidents(spark: SparkSession, root: str) -> DataFrame:
    """Every fault with its first later resume of the same asset and downtime."""
    faults, resumes = faults_and_resumes(spark, root)
    return match_resumes(faults, resumes.select("asset_id", "resume_ts"))


def custom_log_incidents(spark: SparkSession, root: str, layout: LogFormat = WARNING_LOGS) -> DataFrame:
    """Every fault in logs of a site's own ``layout``, with its first later resume and downtime."""
    pos = ev.classify_positions(tables.log_lines(spark, root), layout)
    return match_resumes(ev.fault_events(pos), ev.resume_events(pos).select("asset_id", "resume_ts"))


def closed_incidents(spark: SparkSession, root: str) -> DataFrame:
    return incidents(spark, root).where(F.col("resume_ts").isNotNull())


def log_lines_read(spark: SparkSession, root: str) -> DataFrame:
    """Lines of log files once per position, as first fetched."""
    lines = tables.log_lines(spark, root).where(is_log_file("file_name"))
    return ev.first_fetch(lines)


def fault_events(spark: SparkSession, root: str) -> DataFrame:
    """Fault cause and time of every timed, tagged error line of a log file."""
    return ev.fault_events(positions(spark, root))


def fault_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Error lines without a readable time or cause, written to a quarantine table."""
    rejects = ev.fault_line_rejects(positions(spark, root))
    return materialize(rejects, scratch_path(spark, "fault-line-quarantine"))


def overwritten_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Texts that a rewritten log file put at a line position already fetched.
    All other jobs use a position's first text, so faults among these are lost to them."""
    return ev.overwritten_lines(tables.log_lines(spark, root))


def resume_events(spark: SparkSession, root: str) -> DataFrame:
    """Resume times from lines of treatment files that mention resuming."""
    return ev.resume_events(positions(spark, root))


def incident_downtime(spark: SparkSession, root: str) -> DataFrame:
    """Each fault matched to its asset's first strictly later resume."""
    return incidents(spark, root)


def resume_candidates(spark: SparkSession, root: str,
                      horizon_hours: int = CANDIDATE_HORIZON_HOURS) -> DataFrame:
    """Each fault with every distinct later resume time within the horizon."""
    faults, resumes = faults_and_resumes(spark, root)
    return pair_candidates(faults, resumes.select("asset_id", "resume_ts"), horizon_hours)


def open_faults(spark: SparkSession, root: str) -> DataFrame:
    """Faults without a resume, with how long they have been open at the
    latest fetch time seen."""
    as_of = tables.log_lines(spark, root).select(F.max("fetched_at")).scalar()
    return (incidents(spark, root).where(F.col("resume_ts").isNull())
            .withColumn("as_of", as_of)
            .select("asset_id", "file_name", "line_no", "cause", "event_ts", "as_of",
                    minutes_between("event_ts", "as_of").alias("open_minutes")))


def shared_resumes(spark: SparkSession, root: str) -> DataFrame:
    """Resumes that closed two or more faults, with the causes they ended."""
    return (closed_incidents(spark, root).groupBy("asset_id", "resume_ts")
            .agg(F.count(F.lit(1)).alias("n_faults"),
                 F.countDistinct("cause").alias("n_causes"),
                 F.min("event_ts").alias("first_event_ts"),
                 F.array_sort(F.collect_set("cause")).alias("causes"))
            .where(F.col("n_faults") >= 2))


def log_parse_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per file: rows, positions, error lines, faults, rejects, resumes, repeats.

    One aggregation per line position over all files (parsing only lines of
    log files and resume sources), then one per file.
    """
    pos = ev.classify_positions(tables.log_lines(spark, root), all_files=True)
    has_time, has_cause = F.col("ts").isNotNull(), F.col("cause").isNotNull()
    return (pos.groupBy("asset_id", "file_name")
            .agg(F.sum("fetches").alias("rows"),
                 F.count(F.lit(1)).alias("positions"),
                 F.count(F.when(F.col("is_error"), 1)).alias("error_lines"),
                 F.count(F.when(F.col("is_error") & has_time & has_cause, 1)).alias("faults"),
                 F.count(F.when(F.col("is_error") & ~(has_time & has_cause), 1)).alias("rejects"),
                 F.count(F.when(F.col("is_resume") & has_time, 1)).alias("resumes"))
            .withColumn("repeated_rows", F.col("rows") - F.col("positions")))


def late_lines(spark: SparkSession, root: str, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Fault and resume lines first fetched long after their own time."""
    pos = positions(spark, root)
    timed = pos.where(F.col("ts").isNotNull())
    fault = F.col("is_error") & F.col("cause").isNotNull()
    kinds = F.explode(F.filter(F.array(F.when(fault, F.lit("fault")),
                                       F.when(F.col("is_resume"), F.lit("resume"))),
                               lambda k: k.isNotNull()))
    delay = micros_between("ts", "first_fetched_at")
    return (timed.where(delay > F.lit(late_after_seconds * 1_000_000))
            .select(kinds.alias("kind"), *ev.POSITION, F.col("ts").alias("event_ts"),
                    "first_fetched_at", minutes_between("ts", "first_fetched_at").alias("delay_minutes")))


def log_volume_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Fetched volume per asset, file and fetch day."""
    lines = tables.log_lines(spark, root)
    keys = ["asset_id", "file_name", "fetch_day"]
    daily = (lines.withColumn("fetch_day", F.to_date("fetched_at"))
             .groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.sum(F.octet_length("line")).cast("bigint").alias("bytes"),
                  F.max(F.char_length("line")).cast("bigint").alias("max_line_chars")))
    new = (lines.groupBy(*ev.POSITION).agg(F.min("fetched_at").alias("_first"))
           .groupBy("asset_id", "file_name", F.to_date("_first").alias("fetch_day"))
           .agg(F.count(F.lit(1)).alias("new_positions")))
    return (daily.join(new, on=keys, how="left")
            .select(*keys, "rows", F.coalesce("new_positions", F.lit(0)).cast("bigint").alias("new_positions"),
                    "bytes", "max_line_chars"))


def distinct_lines_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct line texts per asset (HyperLogLog++)."""
    return (tables.log_lines(spark, root).groupBy("asset_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("line", rsd).alias("distinct_lines")))


def message_templates(spark: SparkSession, root: str) -> DataFrame:
    """Recurring message templates of log-file lines, with counts."""
    return mine_templates(log_lines_read(spark, root))


def fault_precursors(spark: SparkSession, root: str) -> DataFrame:
    """Kinds of log message in the half hour before each cause's faults, against
    the same half hour a week earlier.  Both sides use the lines parsed once."""
    lines = materialize(timed_lines(tables.log_lines(spark, root)), scratch_path(spark, "timed-lines"))
    return count_precursors(lines)


# Reference SQL (DuckDB) for the log jobs.
FAULT_EVENTS_SQL = "WITH " + LOG_POSITIONS_CTE + "SELECT * FROM fault_events"
RESUME_EVENTS_SQL = "WITH " + LOG_POSITIONS_CTE + "SELECT * FROM resume_events"
INCIDENT_DOWNTIME_SQL = "WITH " + LOG_POSITIONS_CTE + "SELECT * FROM incident_downtime"

FAULT_LINE_REJECTS_SQL = "WITH " + LOG_POSITIONS_CTE + """
SELECT asset_id, file_name, line_no, line,
       CASE WHEN ts IS NULL AND cause IS NULL THEN 'no_time_no_cause'
            WHEN ts IS NULL THEN 'no_time' ELSE 'no_cause' END AS reason
FROM parsed WHERE is_error AND (ts IS NULL OR cause IS NULL)
"""

LOG_LINES_READ_SQL = """
SELECT asset_id, file_name, line_no, arg_min(line, fetched_at) AS line, min(fetched_at) AS first_fetched_at
FROM log_lines WHERE file_name LIKE '%.log' GROUP BY ALL
"""

RESUME_CANDIDATES_SQL = "WITH " + LOG_POSITIONS_CTE + """
SELECT f.asset_id, f.file_name, f.line_no, f.cause, f.event_ts, r.resume_ts,
       date_diff('microsecond', f.event_ts, r.resume_ts) / 6e7 AS gap_minutes
FROM fault_events f JOIN (SELECT DISTINCT asset_id, resume_ts FROM resume_events) r
  ON r.asset_id = f.asset_id AND r.resume_ts > f.event_ts
 AND r.resume_ts <= f.event_ts + INTERVAL 24 HOUR
"""

OPEN_FAULTS_SQL = "WITH " + LOG_POSITIONS_CTE + """
SELECT asset_id, file_name, line_no, cause, event_ts, a.as_of,
       date_diff('microsecond', event_ts, a.as_of) / 6e7 AS open_minutes
FROM incident_downtime, (SELECT max(fetched_at) AS as_of FROM log_lines) a WHERE resume_ts IS NULL
"""

SHARED_RESUMES_SQL = "WITH " + LOG_POSITIONS_CTE + """
SELECT asset_id, resume_ts, count(*) AS n_faults, count(DISTINCT cause) AS n_causes,
       min(event_ts) AS first_event_ts, list_sort(list_distinct(list(cause))) AS causes
FROM closed_incidents GROUP BY asset_id, resume_ts HAVING count(*) >= 2
"""

LOG_PARSE_QUALITY_SQL = "WITH " + LOG_POSITIONS_CTE + """,
vol AS (SELECT asset_id, file_name, count(*) AS rows,
               count(DISTINCT line_no) AS positions FROM log_lines GROUP BY ALL),
p AS (SELECT asset_id, file_name,
             count(*) FILTER (WHERE is_error) AS error_lines,
             count(*) FILTER (WHERE is_error AND ts IS NOT NULL AND cause IS NOT NULL) AS faults,
             count(*) FILTER (WHERE is_error AND (ts IS NULL OR cause IS NULL)) AS rejects,
             count(*) FILTER (WHERE is_resume AND ts IS NOT NULL) AS resumes
      FROM parsed GROUP BY ALL)
SELECT v.asset_id, v.file_name, v.rows, v.positions, coalesce(error_lines, 0), coalesce(faults, 0),
       coalesce(rejects, 0), coalesce(resumes, 0), v.rows - v.positions AS repeated_rows
FROM vol v LEFT JOIN p USING (asset_id, file_name)
"""

LATE_LINES_SQL = "WITH " + LOG_POSITIONS_CTE + """
SELECT 'fault' AS kind, f.asset_id, f.file_name, f.line_no, f.event_ts, p.first_fetched_at,
       date_diff('microsecond', f.event_ts, p.first_fetched_at) / 6e7 AS delay_minutes
FROM fault_events f JOIN parsed p USING (asset_id, file_name, line_no)
WHERE date_diff('microsecond', f.event_ts, p.first_fetched_at) > 3600000000
UNION ALL
SELECT 'resume', r.asset_id, r.file_name, r.line_no, r.resume_ts, p.first_fetched_at,
       date_diff('microsecond', r.resume_ts, p.first_fetched_at) / 6e7
FROM resume_events r JOIN parsed p USING (asset_id, file_name, line_no)
WHERE date_diff('microsecond', r.resume_ts, p.first_fetched_at) > 3600000000
"""

LOG_VOLUME_BY_DAY_SQL = """
WITH firsts AS (SELECT asset_id, file_name, line_no, CAST(min(fetched_at) AS DATE) AS fetch_day
                FROM log_lines GROUP BY ALL),
new AS (SELECT asset_id, file_name, fetch_day, count(*) AS new_positions FROM firsts GROUP BY ALL),
daily AS (SELECT asset_id, file_name, CAST(fetched_at AS DATE) AS fetch_day, count(*) AS rows,
                 sum(strlen(line)) AS bytes, max(length(line)) AS max_line_chars
          FROM log_lines GROUP BY ALL)
SELECT d.asset_id, d.file_name, d.fetch_day, d.rows, coalesce(n.new_positions, 0), d.bytes, d.max_line_chars
FROM daily d LEFT JOIN new n USING (asset_id, file_name, fetch_day)
"""

# The usual extraction with the words, tags and the second time layout of WARNING_LOGS.
CUSTOM_LOG_INCIDENTS_SQL = "WITH " + (
    LOG_POSITIONS_CTE.replace("'error'", "'warn'").replace("'resume'", "'resumed'").replace("[A-Za-z0-9_]", "[A-Za-z0-9_-]")
    .replace("END AS ts", """
              WHEN regexp_matches(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}( |$)')
              THEN try_strptime(line[:19], '%Y-%m-%d %H:%M:%S') END AS ts""")) + """
SELECT * FROM incident_downtime
"""

FAULT_PRECURSORS_SQL = "WITH " + LOG_POSITIONS_CTE + r""",
msg AS (
  SELECT asset_id, ts, trim(regexp_replace(regexp_extract(regexp_replace(
           CASE WHEN contains(substr(line, strpos(line, ' ') + 1), ' ')
                THEN substr(line, strpos(line, ' ') + 1 + strpos(substr(line, strpos(line, ' ') + 1), ' ')) ELSE '' END,
           '\([^()]*\)', '', 'g'), '^[^0-9]*'), '[ \t\r\n]+', ' ', 'g')) AS kind
  FROM parsed WHERE file_name LIKE '%.log' AND ts IS NOT NULL AND NOT (is_error AND cause IS NOT NULL)),
f AS (SELECT row_number() OVER () AS id, cause, asset_id, event_ts FROM fault_events
      JOIN (SELECT asset_id, min(ts) AS first FROM msg GROUP BY ALL) USING (asset_id)
      WHERE event_ts - INTERVAL 7 DAY - INTERVAL 30 MINUTE >= first),
hits AS (
  SELECT cause, kind, id, d FROM f, (VALUES (0), (7)) v(d), msg m
  WHERE m.asset_id = f.asset_id AND m.ts < event_ts - to_days(d) AND m.ts >= event_ts - to_days(d) - INTERVAL 30 MINUTE)
SELECT cause, kind, any_value(n_faults), count(DISTINCT CASE WHEN d = 0 THEN id END), count(DISTINCT CASE WHEN d = 7 THEN id END)
FROM hits JOIN (SELECT cause, count(*) AS n_faults FROM f GROUP BY ALL) USING (cause) GROUP BY cause, kind
"""
