"""Incidents kept current from the stream of fault and resume events.

A fault is matched as soon as any later resume is known, and corrected when an
earlier one arrives late.  The state is a set of tables that a micro-batch only
adds to, each under its batch number, so running a batch again replaces just
what its first attempt wrote:

* ``open``: after each batch, all faults still without a resume;
* ``resumes``: the resume times, by day;
* ``matches``: a log of changes, by day of the resume.  A match adds a row with
  ``change`` 1; a correction takes the old match back with -1 and adds the new.

A batch reads, besides the open faults, only days from its earliest event on, so
its work follows how late its lines are, not how long the stream has run.
Matching is the batch job's as-of join, which deals a busy asset out by day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.functions.text import minutes_between
from faultscope.operators.events import POSITION
from faultscope.operators.matching import match_resumes
from faultscope.sources.store import read_written, write_parquet
from faultscope.streaming.sinks import write_batch

FAULT = [*POSITION, "cause", "event_ts"]
FAULT_SCHEMA = "asset_id string, file_name string, line_no bigint, cause string, event_ts timestamp_ntz"
MATCH_SCHEMA = FAULT_SCHEMA + ", resume_ts timestamp_ntz, change int, day date"
RESUME_SCHEMA = "asset_id string, resume_ts timestamp_ntz, day date"
CLOCK_SCHEMA = "before timestamp_ntz, now timestamp_ntz"

# Called after each batch with the session, the batch's changes and its number.
Step = Callable[[SparkSession, DataFrame, int], None]


def read_changes(spark: SparkSession, path: str, schema: str, batches: Column,
                 since: dt.date | None = None) -> DataFrame:
    """The rows that the batches of a condition on ``batch_id`` added, from day ``since`` on."""
    log = read_written(spark, path, schema + ", batch_id bigint")
    if log is None:
        return spark.createDataFrame([], schema)
    log = log.where(batches)
    if since is not None:
        log = log.where(F.col("day") >= F.lit(since.isoformat()).cast("date"))
    return log.drop("batch_id")


def standing(changes: DataFrame) -> DataFrame:
    """The matches that a log of changes leaves: one row per matched fault."""
    return (changes.groupBy(*FAULT, "resume_ts").agg(F.sum("change").alias("_n")).where("_n > 0")
            .select(*FAULT, "resume_ts", minutes_between("event_ts", "resume_ts").alias("downtime")))


def _snapshot(spark: SparkSession, out: str, name: str, batch_id: int, schema: str) -> DataFrame:
    """What batch ``batch_id`` left in the snapshot table ``name``; empty before the first."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out}/{name}/batch_id={batch_id}")


def match_batch(events: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Match the batch's events with those before them and return its changes.

    ``events`` are positions not seen before, with ``is_fault``, ``is_resume``,
    ``ts``, ``cause`` and ``fetched_at``.
    """
    spark = events.sparkSession
    first = events.agg(F.min(F.to_date("ts")).alias("day"), F.max("fetched_at").alias("now")).first()
    clock = _snapshot(spark, out, "clock", batch_id - 1, CLOCK_SCHEMA).first()
    before = clock and clock["now"]
    now = max((t for t in (before, first["now"]) if t is not None), default=None)
    write_parquet(spark.createDataFrame([(before, now)], CLOCK_SCHEMA), f"{out}/clock/batch_id={batch_id}", mode="overwrite")

    earlier = F.col("batch_id") < batch_id
    since = events.groupBy("asset_id").agg(F.min("ts").alias("_since"))
    later = lambda rows: rows.join(since, "asset_id").where(F.col("resume_ts") > F.col("_since")).drop("_since")
    known = later(read_changes(spark, out + "/resumes", RESUME_SCHEMA, earlier, first["day"])).drop("day")
    arrived = events.where("is_resume").select("asset_id", F.col("ts").alias("resume_ts")).distinct()
    matched = later(standing(read_changes(spark, out + "/matches", MATCH_SCHEMA, earlier, first["day"])))
    waiting = _snapshot(spark, out, "open", batch_id - 1, FAULT_SCHEMA)
    none = F.lit(None).cast("timestamp_ntz").alias("old_ts")
    faults = (matched.select(*FAULT, F.col("resume_ts").alias("old_ts"))
              .unionByName(waiting.join(since, "asset_id", "left_semi").select(*FAULT, none))
              .unionByName(events.where("is_fault").select(*POSITION, "cause", F.col("ts").alias("event_ts"), none)))
    found = match_resumes(faults, known.unionByName(arrived)).persist()
    try:
        still_open = waiting.join(since, "asset_id", "left_anti").unionByName(found.where("resume_ts IS NULL").select(*FAULT))
        write_parquet(still_open, f"{out}/open/batch_id={batch_id}", mode="overwrite")
        new = found.where("resume_ts IS NOT NULL AND (old_ts IS NULL OR resume_ts < old_ts)")
        changes = new.select(*FAULT, "resume_ts", F.lit(1).alias("change")).unionByName(
            new.where("old_ts IS NOT NULL").select(*FAULT, F.col("old_ts").alias("resume_ts"), F.lit(-1).alias("change")))
        write_batch(changes.withColumn("day", F.to_date("resume_ts")).repartition("day"), batch_id, out + "/matches", ["day"])
    finally:
        found.unpersist()
    write_batch(arrived.withColumn("day", F.to_date("resume_ts")).repartition("day"), batch_id, out + "/resumes", ["day"])
    return read_changes(spark, out + "/matches", MATCH_SCHEMA, F.col("batch_id") == batch_id)


def current_matches(spark: SparkSession, out: str, upto: int | None = None, since: dt.date | None = None) -> DataFrame:
    """Every fault that has a resume, with the earliest one known (after batch
    ``upto``, if given; from resume day ``since`` on)."""
    of = F.lit(True) if upto is None else F.col("batch_id") <= upto
    return standing(read_changes(spark, out + "/matches", MATCH_SCHEMA, of, since))


def open_faults(spark: SparkSession, out: str) -> DataFrame:
    """The faults without a resume after the latest batch."""
    log = read_written(spark, out + "/open", FAULT_SCHEMA + ", batch_id bigint")
    if log is None:
        return spark.createDataFrame([], FAULT_SCHEMA)
    latest = read_written(spark, out + "/clock", CLOCK_SCHEMA + ", batch_id bigint").agg(F.max("batch_id")).first()[0]
    return log.where(F.col("batch_id") == latest).drop("batch_id")


def emit_final(out: str, lateness: dt.timedelta) -> Step:
    """A step that emits each match once it is final: when the stream has come
    ``lateness`` past its resume, so that no earlier one is expected.

    A resume that comes later still and contradicts an emitted incident leaves
    it as it is and goes to the table ``too_late``.
    """
    def step(spark: SparkSession, changes: DataFrame, batch_id: int) -> None:
        clock = _snapshot(spark, out, "clock", batch_id, CLOCK_SCHEMA).first()
        if clock["now"] is None:
            return
        high = clock["now"] - lateness
        low = clock["before"] - lateness if clock["before"] else dt.datetime.min
        at = lambda t: F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")
        due = current_matches(spark, out, batch_id, low.date()).where(
            (F.col("resume_ts") > at(low)) & (F.col("resume_ts") <= at(high)))
        old = changes.where(F.col("resume_ts") <= at(low))
        emitted = old.where("change = -1").select(*POSITION, F.col("resume_ts").alias("emitted_ts"))
        late = standing(old.where("change = 1")).join(emitted, POSITION, "left_anti")
        write_batch(due.unionByName(late), batch_id, out + "/incidents")
        corrected = changes.where("change = 1").select(*FAULT, "resume_ts").join(emitted, POSITION)
        write_batch(corrected, batch_id, out + "/too_late")
    return step
