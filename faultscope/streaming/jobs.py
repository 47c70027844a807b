"""Streaming jobs over fetched log lines, and readers of their results.

Each ``start_*`` function starts one Structured Streaming query with its own
checkpoint; stopping it and starting it again with the same paths resumes
where it left off, without losing or repeating rows.  ``trigger`` is passed
to ``DataStreamWriter.trigger``: ``{"processingTime": "1 minute"}`` for the
scheduled refresh, ``{"availableNow": True}`` to drain what has arrived.

A micro-batch either adds to a table under its batch number or rewrites the
days it touches, so replaying a batch gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultscope.operators.events import POSITION
from faultscope.operators.incidents import upsert_history
from faultscope.operators.intervals import fault_times, join_bursts
from faultscope.plans.fleet import COOCCURRENCE_MINUTES, cooccurring_pairs
from faultscope.plans.report import plain_number
from faultscope.plans.store import estimates_from_history
from faultscope.sources.files import read_report, write_report
from faultscope.sources.store import read_written, write_parquet
from faultscope.sources.tables import SCHEMAS
from faultscope.streaming import events as sev
from faultscope.streaming import matching
from faultscope.streaming.sinks import batch_log_sink, latest_per_key, read_log, with_retry, write_batch
from faultscope.streaming.sources import LATENESS, use_rocksdb_state

DEDUP_SCHEMA = "asset_id string, file_name string, line_no bigint, first_fetched_at timestamp_ntz, line string"
EVENT_SCHEMA = ("asset_id string, file_name string, line_no bigint, is_fault boolean, is_resume boolean, "
                "ts timestamp_ntz, cause string")
HOURLY_SCHEMA = "asset_id string, window_start timestamp_ntz, n_faults bigint, n_causes bigint, day date"
BURST_SCHEMA = ("asset_id string, start_ts timestamp_ntz, end_ts timestamp_ntz, n_faults bigint, causes array<string>, "
                "gap_minutes int, day date")
INCIDENT_SCHEMA = matching.FAULT_SCHEMA + ", resume_ts timestamp_ntz, downtime double"
DAILY_SCHEMA = ("asset_id string, cause string, n_incidents bigint, total_downtime double, "
                "max_downtime double, day date")
STORE_SCHEMA = SCHEMAS["incident_store"] + ", part int"
LOGGED_SCHEMA = matching.FAULT_SCHEMA + ", resume_ts timestamp_ntz, change int, part int"
ESTIMATE_SCHEMA = "asset_id string, cause string, last_event_ts timestamp_ntz, estimate double"
FAULT_LOG_SCHEMA = "asset_id string, cause string, event_ts timestamp_ntz, day date"
PAIR_SCHEMA = "asset_id string, cause_a string, cause_b string, n_pairs bigint, last_ts timestamp_ntz"
PARTS = 64          # the merged history is kept in so many parts by asset


def _start(df: DataFrame, name: str, checkpoint: str, trigger: dict, mode: str, batch_fn) -> StreamingQuery:
    use_rocksdb_state(df.sparkSession)
    return (df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
            .trigger(**trigger).foreachBatch(batch_fn).start())


def _start_on_events(lines: DataFrame, name: str, out: str, checkpoint: str, trigger: dict,
                     step: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Runs ``step`` on the new fault and resume positions of each batch, retried once."""
    def batch(df: DataFrame, batch_id: int) -> None:
        step(sev.new_events(df, batch_id, out + "/_seen"), batch_id)
    return _start(lines, name, checkpoint, trigger, "append", with_retry(batch))


def _written_first(out: str, step: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Writes the batch's events down before ``step`` reads them several times,
    since each reading would parse the lines again."""
    def run(df: DataFrame, batch_id: int) -> None:
        path = f"{out}/events/batch_id={batch_id}"
        write_parquet(df, path, mode="overwrite")
        step(df.sparkSession.read.schema(df.schema).parquet(path), batch_id)
    return run


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that may not have been written yet (read as empty)."""
    table = read_written(spark, path, schema)
    return spark.createDataFrame([], schema) if table is None else table


# line positions -------------------------------------------------------------

def start_line_dedup(lines: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Each line position once, with its first fetch."""
    return _start(sev.dedup_positions(lines), "line-dedup", checkpoint, trigger, "update", batch_log_sink(out))


def read_line_dedup(spark: SparkSession, out: str) -> DataFrame:
    return read_log(spark, out, DEDUP_SCHEMA).select(*POSITION, "line", "first_fetched_at")


def start_events(lines: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Fault and resume positions, each emitted once, parsed from its first fetch."""
    sink = batch_log_sink(out)
    return _start_on_events(lines, "events", out, checkpoint, trigger, lambda df, batch_id: sink(df.drop("fetched_at"), batch_id))


def read_events(spark: SparkSession, out: str) -> DataFrame:
    """Final events: one row per fault position and one per resume position."""
    pos = read_log(spark, out, EVENT_SCHEMA)
    faults = pos.where("is_fault").select(F.lit("fault").alias("kind"), *POSITION, "cause", "ts")
    resumes = pos.where("is_resume").select(F.lit("resume").alias("kind"), *POSITION,
                                            F.lit(None).cast("string").alias("cause"), "ts")
    return faults.unionByName(resumes)


# faults by day ----------------------------------------------------------------

def _fault_days_step(out: str, name: str, derive: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """Batch step: add the batch's faults to those kept by day, and derive the
    table ``name`` anew for the days that gained some.

    A day holds all assets, so the number of files does not grow with the fleet."""
    def step(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        new = df.where("is_fault").select("asset_id", "cause", F.col("ts").alias("event_ts"), F.to_date("ts").alias("day"))
        write_batch(new.repartition("day"), batch_id, out + "/faults", ["day"])
        faults = lambda batches, since=None: matching.read_changes(spark, out + "/faults", FAULT_LOG_SCHEMA, batches, since)
        days = [r["day"] for r in faults(F.col("batch_id") == batch_id).select("day").distinct().collect()]     # one per calendar day
        if days:
            table = derive(faults(F.col("batch_id") <= batch_id, min(days)).where(F.col("day").isin(days)))
            write_parquet(table.repartition("day"), f"{out}/{name}", partition_by=["day"], dynamic=True)
    return step


def start_hourly_counts(lines: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Fault positions and causes per asset and hour of fault time; a late
    line updates its hour whenever it arrives."""
    def derive(faults: DataFrame) -> DataFrame:
        return (faults.groupBy("asset_id", F.date_trunc("HOUR", "event_ts").alias("window_start"), "day")
                .agg(F.count(F.lit(1)).alias("n_faults"), F.countDistinct("cause").alias("n_causes")))
    return _start_on_events(lines, "hourly-fault-counts", out, checkpoint, trigger, _fault_days_step(out, "hourly", derive))


def read_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    return _read(spark, out + "/hourly", HOURLY_SCHEMA).select("asset_id", "window_start", "n_faults", "n_causes")


def start_bursts(lines: DataFrame, out: str, checkpoint: str, trigger: dict, gap_minutes: int = 10) -> StreamingQuery:
    """Fault bursts per asset.  The bursts within each day are kept current;
    ``read_bursts`` joins those that go on past midnight."""
    def derive(faults: DataFrame) -> DataFrame:
        of = ["asset_id", "day"]
        return join_bursts(fault_times(faults, of), of, gap_minutes).withColumn("gap_minutes", F.lit(gap_minutes))
    return _start_on_events(lines, "fault-bursts", out, checkpoint, trigger, _fault_days_step(out, "bursts", derive))


def read_bursts(spark: SparkSession, out: str) -> DataFrame:
    joined = join_bursts(_read(spark, out + "/bursts", BURST_SCHEMA), ["asset_id"], F.col("gap_minutes"))
    return joined.select("asset_id", "start_ts", "end_ts", "n_faults", F.size("causes").cast("bigint").alias("n_causes"))


# matched incidents and what is built on them --------------------------------

def start_matches(lines: DataFrame, out: str, checkpoint: str, trigger: dict, *steps: matching.Step) -> StreamingQuery:
    """Faults with the earliest resume known, corrected as earlier ones arrive,
    and after each batch the ``steps`` on what it changed."""
    def batch(df: DataFrame, batch_id: int) -> None:
        changes = matching.match_batch(df, batch_id, out)
        for step in steps:
            step(df.sparkSession, changes, batch_id)
    return _start_on_events(lines, "incidents", out, checkpoint, trigger, _written_first(out, batch))


def start_incidents(lines: DataFrame, out: str, checkpoint: str, trigger: dict,
                    lateness: dt.timedelta = LATENESS) -> StreamingQuery:
    """Closed incidents, each emitted once and never changed, ``lateness`` after its resume."""
    return start_matches(lines, out, checkpoint, trigger, matching.emit_final(out, lateness))


def read_incidents(spark: SparkSession, out: str, ended: bool = False) -> DataFrame:
    """The incidents emitted so far.  Once the source has ended no earlier resume
    can arrive, and with ``ended`` those still held back are added."""
    emitted = read_written(spark, out + "/incidents", INCIDENT_SCHEMA)
    emitted = spark.createDataFrame([], INCIDENT_SCHEMA) if emitted is None else emitted.drop("batch_id")
    if not ended:
        return emitted
    return emitted.unionByName(matching.current_matches(spark, out).join(emitted.select(*POSITION), POSITION, "left_anti"))


def read_open_faults(spark: SparkSession, out: str) -> DataFrame:
    """Per asset the faults awaiting a resume now, and since when."""
    return (matching.open_faults(spark, out).groupBy("asset_id")
            .agg(F.count(F.lit(1)).alias("n_open"), F.min("event_ts").alias("oldest_open_ts")))


def daily_totals_step(out: str) -> matching.Step:
    """Recomputes the totals of the days whose incidents the batch changed."""
    def step(spark: SparkSession, changes: DataFrame, batch_id: int) -> None:
        day = F.to_date("event_ts")
        days = [r["day"] for r in changes.select(day.alias("day")).distinct().collect()]     # one per calendar day
        if not days:
            return
        incidents = matching.current_matches(spark, out, batch_id, min(days)).withColumn("day", day).where(F.col("day").isin(days))
        totals = (incidents.groupBy("asset_id", "cause", "day")
                  .agg(F.count(F.lit(1)).alias("n_incidents"), F.sum("downtime").alias("total_downtime"),
                       F.max("downtime").alias("max_downtime")))
        write_parquet(totals.repartition("day"), out + "/daily", partition_by=["day"], dynamic=True)
    return step


def read_daily_totals(spark: SparkSession, out: str) -> DataFrame:
    return _read(spark, out + "/daily", DAILY_SCHEMA).select(
        "asset_id", "cause", "day", "n_incidents", "total_downtime", "max_downtime")


def start_daily_downtime(lines: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    return start_matches(lines, out, checkpoint, trigger, daily_totals_step(out))


# causes that fault together ---------------------------------------------------

def start_cooccurrence(lines: DataFrame, out: str, checkpoint: str, trigger: dict,
                       minutes: int = COOCCURRENCE_MINUTES) -> StreamingQuery:
    """Pairs of different causes on one asset at most ``minutes`` apart.  Each
    batch writes the pairs it completes, for alerts, under its number."""
    def step(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        new = df.where("is_fault").select("asset_id", "cause", F.col("ts").alias("event_ts"))
        first = new.agg(F.min("event_ts")).first()[0]
        if first is None:
            return
        known = matching.read_changes(spark, out + "/faults", FAULT_LOG_SCHEMA, F.col("batch_id") < batch_id,
                                      (first - dt.timedelta(minutes=minutes)).date()).drop("day")
        known = known.join(new.select("asset_id").distinct(), "asset_id", "left_semi")
        both = new.withColumn("known", F.lit(False)).unionByName(known.withColumn("known", F.lit(True)))
        pairs = (cooccurring_pairs(both, minutes, known="known").groupBy("asset_id", "cause_a", "cause_b")
                 .agg(F.sum("weight").alias("n_pairs"), F.max("last_ts").alias("last_ts")))
        write_batch(pairs, batch_id, out + "/pairs")
        write_batch(new.withColumn("day", F.to_date("event_ts")).repartition("day"), batch_id, out + "/faults", ["day"])
    return _start_on_events(lines, "cause-pairs", out, checkpoint, trigger, _written_first(out, step))


def read_new_pairs(spark: SparkSession, out: str) -> DataFrame:
    """The pairs each batch completed, with its ``batch_id``."""
    return _read(spark, out + "/pairs", PAIR_SCHEMA + ", batch_id bigint")


def read_cooccurrence(spark: SparkSession, out: str) -> DataFrame:
    return (read_new_pairs(spark, out).groupBy("asset_id", "cause_a", "cause_b")
            .agg(F.sum("n_pairs").alias("n_pairs"), F.max("last_ts").alias("last_ts")))


# merged history, estimates and the report ----------------------------------

def _part():
    return F.pmod(F.xxhash64("asset_id"), F.lit(PARTS)).cast("int")


def init_history(store: DataFrame, out: str) -> None:
    """Lay the stored incidents down at ``out``/store, where the merged history
    starts from, and the estimates of every series at ``out``/estimates."""
    write_parquet(store.withColumn("part", _part()).repartition("part"), out + "/store", partition_by=["part"])
    write_batch(estimates_from_history(read_history(store.sparkSession, out)), -1, out + "/estimates")


def _merged(spark: SparkSession, out: str, batches, parts: list[int] | None = None, series: DataFrame | None = None) -> DataFrame:
    """The stored incidents merged with those from the logs."""
    store = spark.read.schema(STORE_SCHEMA).parquet(out + "/store")
    logged = matching.read_changes(spark, out + "/logged", LOGGED_SCHEMA, batches)
    if parts is not None:
        store, logged = (rows.where(F.col("part").isin(parts)).join(series, ["asset_id", "cause"], "left_semi")
                         for rows in (store, logged))
    return upsert_history(store, matching.standing(logged))


def estimates_step(out: str) -> matching.Step:
    """Takes the batch's changes into the history, refits the series they touch
    and replaces the one-row report."""
    def step(spark: SparkSession, changes: DataFrame, batch_id: int) -> None:
        logged = changes.drop("day").withColumn("part", _part())
        write_batch(logged.repartition("part"), batch_id, out + "/logged", ["part"])
        parts = [r["part"] for r in logged.select("part").distinct().collect()]       # at most PARTS
        if parts:
            series = changes.select("asset_id", "cause").distinct()
            write_batch(estimates_from_history(_merged(spark, out, F.col("batch_id") <= batch_id, parts, series)),
                        batch_id, out + "/estimates")
        latest = newest(read_estimates(spark, out))
        text = F.concat_ws(" - ", F.date_format("last_event_ts", "yyyy-MM-dd HH:mm:ss"), plain_number("estimate"))
        write_report(latest.select("cause", text.alias("downtime")), out + "/report")
    return step


def newest(estimates: DataFrame) -> DataFrame:
    """The one estimate of the latest fault."""
    return estimates.orderBy(F.col("last_event_ts").desc(), F.col("asset_id"), F.col("cause")).limit(1)


def read_history(spark: SparkSession, out: str) -> DataFrame:
    return _merged(spark, out, F.lit(True))


def read_estimates(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(read_log(spark, out + "/estimates", ESTIMATE_SCHEMA), ["asset_id", "cause"])


def start_estimates(lines: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Merge closed incidents into the history (created with
    ``init_history(store, out)``) and keep the estimates and report current."""
    return start_matches(lines, out, checkpoint, trigger, estimates_step(out))


def read_report_rows(spark: SparkSession, out: str) -> DataFrame:
    return read_report(spark, out + "/report")
