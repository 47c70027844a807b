"""Incident history files: which files are histories, typed rows, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.functions.text import history_cause, history_date, history_downtime, is_history_file
from faultscope.operators.series import prefix_aggregate

HISTORY_KEYS = ["asset_id", "cause"]
HISTORY_ORDER = ["event_ts", "file_name", "row_no"]


def select_history_files(history_rows: DataFrame) -> DataFrame:
    """One row per ``(asset_id, file_name)``: whether it is an incident history
    and, if so, the cause it holds."""
    files = history_rows.select("asset_id", "file_name").distinct()
    flag = is_history_file("file_name")
    return files.select("asset_id", "file_name", flag.alias("is_history"),
                        F.when(flag, history_cause("file_name")).alias("cause"))


def _typed(history_rows: DataFrame) -> DataFrame:
    return (history_rows
            .where(is_history_file("file_name"))
            .select("asset_id", "file_name", "row_no",
                    history_cause("file_name").alias("cause"),
                    "date_text", "downtime_text",
                    history_date("date_text").alias("event_ts"),
                    history_downtime("downtime_text").alias("downtime")))


def read_history(history_rows: DataFrame) -> DataFrame:
    """Usable rows of history files with their cause, time and downtime.

    Rows lacking a readable time or downtime are dropped here, before any
    windowing, so they never shift a trailing window.
    """
    return (_typed(history_rows)
            .where(F.col("event_ts").isNotNull() & F.col("downtime").isNotNull())
            .select("asset_id", "file_name", "row_no", "cause", "date_text", "event_ts", "downtime"))


def history_rejects(history_rows: DataFrame) -> DataFrame:
    """Rows of history files with an unusable time or downtime, and why."""
    bad_date = F.col("event_ts").isNull()
    bad_downtime = F.col("downtime").isNull()
    reason = (F.when(bad_date & bad_downtime, "bad_date_and_downtime")
              .when(bad_date, "bad_date")
              .otherwise("bad_downtime"))
    return (_typed(history_rows)
            .where(bad_date | bad_downtime)
            .select("asset_id", "file_name", "row_no", "date_text", "downtime_text",
                    reason.alias("reason")))


def out_of_order_rows(history: DataFrame, rows_per_bucket: int = 4096) -> DataFrame:
    """Rows not later than some earlier row of the same file (by row number),
    such as a tail appended twice, with the greatest earlier time.  The
    running maximum is a bucketed prefix aggregate over row-number ranges."""
    bucketed = history.withColumn("_bucket", F.floor(F.col("row_no") / F.lit(rows_per_bucket)))
    return (prefix_aggregate(bucketed, ["asset_id", "file_name"], "_bucket", ["row_no"], "event_ts", "max",
                             "prev_max_ts")
            .where(F.col("event_ts") <= F.col("prev_max_ts"))
            .select("asset_id", "file_name", "row_no", "event_ts", "prev_max_ts"))
