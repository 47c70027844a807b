"""Fault and resume events from raw log lines.

A line position is ``(asset_id, file_name, line_no)``.  A whole file may be
fetched again, so one position can arrive many times; its content is the line
of its first fetch.  Lines are classified and parsed where they are read, so
the shuffle that collapses repeated fetches moves only narrow parsed columns,
and the raw text only for lines that are quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.functions.text import contains_word, fault_tag, is_log_file, log_time
from faultscope.operators.log_format import LogFormat

POSITION = ["asset_id", "file_name", "line_no"]

ERROR_WORD = "error"
RESUME_WORD = "resume"
RESUME_SOURCE_MARKER = "treatment"


def is_resume_source(file_name: str | Column = "file_name",
                     marker: str = RESUME_SOURCE_MARKER) -> Column:
    """Files that report resumes: the name contains the marker, any extension."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    return col.contains(marker)


def first_fetch(log_lines: DataFrame) -> DataFrame:
    """One row per line position: the first-fetched line and its fetch time."""
    return (log_lines
            .groupBy(*POSITION)
            .agg(F.min("fetched_at").alias("first_fetched_at"),
                 F.min_by("line", "fetched_at").alias("line"))
            .select(*POSITION, "line", "first_fetched_at"))


def overwritten_lines(log_lines: DataFrame, error_word: str = ERROR_WORD) -> DataFrame:
    """The later texts of rewritten log files: one row per position and text
    that differs from the first-fetched one, and whether it reports a fault.

    Positions are compared by a hash of their lines first, so the text of the
    few rewritten ones is all that is shuffled.
    """
    lines = log_lines.where(is_log_file("file_name"))
    text_id = F.xxhash64("line")
    rewritten = (lines.groupBy(*POSITION).agg(F.min(text_id).alias("_low"), F.max(text_id).alias("_high"))
                 .where(F.col("_low") != F.col("_high")).select(*POSITION))
    texts = (lines.join(rewritten, on=POSITION, how="left_semi")
             .groupBy(*POSITION, "line").agg(F.min("fetched_at").alias("first_fetched_at")))
    first = texts.groupBy(*POSITION).agg(F.min_by("line", "first_fetched_at").alias("_first"))
    is_fault = contains_word("line", error_word) & log_time("line").isNotNull() & fault_tag("line").isNotNull()
    return (texts.join(first, on=POSITION).where(F.col("line") != F.col("_first"))
            .select(*POSITION, "line", "first_fetched_at", is_fault.alias("is_fault")))


def classify_positions(log_lines: DataFrame, layout: LogFormat = LogFormat(), all_files: bool = False) -> DataFrame:
    """Parse every line of log files and resume sources, once per position.

    Returns one row per position of those files with ``first_fetched_at`` and
    the parse of its first-fetched line: ``is_error``, ``is_resume``, ``ts``,
    ``cause`` and, only for error lines lacking a time or a cause,
    ``reject_line`` holding the raw text; ``fetches`` counts its rows.  With
    ``all_files`` every file is kept (lines of other files are not parsed).
    ``layout`` says how the site writes its lines.
    """
    is_log = is_log_file("file_name")
    is_source = is_resume_source("file_name", layout.resume_marker)
    is_error = is_log & contains_word("line", layout.error_word)
    is_resume = is_source & contains_word("line", layout.resume_word)
    # First projection: the two regular expressions, once per candidate line.
    kept = log_lines if all_files else log_lines.where(is_log | is_source)
    scanned = kept.select(
        *POSITION, "fetched_at", "line",
        is_error.alias("_error"), is_resume.alias("_resume"),
        F.when(is_error | is_resume, layout.time_text("line")).alias("_prefix"),
        F.when(is_error, layout.cause("line")).alias("_tag"))
    ts = layout.time("_prefix")
    parsed = F.struct(
        F.col("_error").alias("is_error"),
        F.col("_resume").alias("is_resume"),
        ts.alias("ts"),
        F.col("_tag").alias("cause"),
        F.when(F.col("_error") & (ts.isNull() | F.col("_tag").isNull()), F.col("line")).alias("reject_line"),
    )
    return (scanned
            .select(*POSITION, "fetched_at", parsed.alias("p"))
            .groupBy(*POSITION)
            .agg(F.min("fetched_at").alias("first_fetched_at"),
                 F.min_by("p", "fetched_at").alias("p"),
                 F.count(F.lit(1)).alias("fetches"))
            .select(*POSITION, "first_fetched_at", "fetches", "p.*"))


def fault_events(positions: DataFrame) -> DataFrame:
    """Timed, tagged error lines of log files: one fault per position."""
    return (positions
            .where(F.col("is_error") & F.col("ts").isNotNull() & F.col("cause").isNotNull())
            .select(*POSITION, "cause", F.col("ts").alias("event_ts")))


def fault_line_rejects(positions: DataFrame) -> DataFrame:
    """Error lines of log files lacking a time, a cause or both, with the reason."""
    no_time = F.col("ts").isNull()
    no_cause = F.col("cause").isNull()
    reason = (F.when(no_time & no_cause, "no_time_no_cause")
              .when(no_time, "no_time")
              .otherwise("no_cause"))
    return (positions
            .where(F.col("is_error") & (no_time | no_cause))
            .select(*POSITION, F.col("reject_line").alias("line"), reason.alias("reason")))


def resume_events(positions: DataFrame) -> DataFrame:
    """Timed resume lines of resume sources: one resume per position."""
    return (positions
            .where(F.col("is_resume") & F.col("ts").isNotNull())
            .select(*POSITION, F.col("ts").alias("resume_ts")))
