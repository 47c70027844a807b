"""Streaming extraction: line dedup, fault and resume events.

The input is fetched log lines in fetch order, in micro-batches of any size.
Which line positions were seen is kept for good: a position is passed on once, in
the batch that brings it, by its earliest fetch there.  No later copy counts, and
no line is too late.  Line dedup keeps a state row per position (RocksDB-backed);
events, a few among many lines, are looked up in a table of seen lines, one bit each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.functions.text import contains_word, fault_tag, is_log_file, log_time_prefix, time_from_prefix
from faultscope.operators.events import ERROR_WORD, POSITION, RESUME_WORD, is_resume_source
from faultscope.sources.store import read_written, write_parquet

BLOCK = ["asset_id", "file_name", "block"]          # 64 lines of a file
SEEN_SCHEMA = "asset_id string, file_name string, block bigint, bits bigint, batch_id bigint"


def _new_positions(rows: DataFrame, values: list[str]) -> DataFrame:
    """Streaming, update mode: each position in the batch it first arrives
    in, with ``values`` and ``fetched_at`` of its earliest fetch."""
    # The current time is fixed per batch, also when a batch runs again, so a
    # position is new exactly if all its copies have this batch's time.  Both
    # ends are compared, since the next batch may run where the clock is behind.
    now = F.current_timestamp()
    firsts = rows.withColumn("_batch", now).groupBy(*POSITION).agg(
        F.min("_batch").alias("_batch"), F.max("_batch").alias("_latest"), F.min("fetched_at").alias("fetched_at"),
        F.min_by(F.struct(*values), "fetched_at").alias("_first"))
    return firsts.where((F.col("_batch") == now) & (F.col("_latest") == now)).select(*POSITION, "fetched_at", "_first.*")


def dedup_positions(lines: DataFrame) -> DataFrame:
    """Streaming, update mode: each line position once, with its first fetch."""
    return _new_positions(lines, ["line"]).withColumnRenamed("fetched_at", "first_fetched_at")


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per fetched row: whether it is a timed, tagged fault line of a log
    file or a timed resume line of a resume source, its time and cause."""
    is_log = is_log_file("file_name")
    is_source = is_resume_source("file_name")
    is_error = is_log & contains_word("line", ERROR_WORD)
    is_resume = is_source & contains_word("line", RESUME_WORD)
    scanned = lines.select(
        *POSITION, "fetched_at", *keep,
        is_error.alias("_error"), is_resume.alias("_resume"),
        F.when(is_error | is_resume, log_time_prefix("line")).alias("_prefix"),
        F.when(is_error, fault_tag("line")).alias("_tag"))
    ts = time_from_prefix("_prefix")
    return scanned.select(
        *POSITION, "fetched_at", *keep,
        F.coalesce(F.col("_error") & ts.isNotNull() & F.col("_tag").isNotNull(), F.lit(False)).alias("is_fault"),
        F.coalesce(F.col("_resume") & ts.isNotNull(), F.lit(False)).alias("is_resume"),
        ts.alias("ts"),
        F.col("_tag").alias("cause"))


def new_events(lines: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """The fault and resume positions that micro-batch ``batch_id`` is the first to
    bring, each parsed from its earliest fetch there, however late it arrives.

    The table at ``seen`` gets a bit for every new line, under the batch's number,
    so running a batch again replaces what its first attempt wrote.
    """
    block, bit = F.shiftright("line_no", 6).alias("block"), F.expr("shiftleft(1L, int(line_no & 63))")
    read = lines.where(is_log_file("file_name") | is_resume_source("file_name"))
    values = F.struct("is_fault", "is_resume", "ts", "cause")
    events = (parse_lines(read).groupBy(*POSITION)
              .agg(F.min("fetched_at").alias("fetched_at"), F.min_by(values, "fetched_at").alias("_first"))
              .select(*POSITION, "fetched_at", "_first.*").where("is_fault or is_resume"))
    marks = read.groupBy("asset_id", "file_name", block).agg(F.bit_or(bit).alias("bits"))
    log = read_written(lines.sparkSession, seen, SEEN_SCHEMA) if batch_id else None
    if log is not None:
        known = log.where(F.col("batch_id") < batch_id).groupBy(*BLOCK).agg(F.bit_or("bits").alias("_known"))
        marks = (marks.join(known, BLOCK, "left").withColumn("bits", F.expr("bits & ~coalesce(_known, 0L)"))
                 .where("bits <> 0").drop("_known"))
        events = (events.withColumn("block", block).join(known, BLOCK, "left")
                  .where((F.coalesce("_known", F.lit(0)).bitwiseAND(bit)) == 0).drop("block", "_known"))
    write_parquet(marks, f"{seen}/batch_id={batch_id}", mode="overwrite")
    return events.select(*POSITION, "fetched_at", "is_fault", "is_resume", "ts", "cause")
