"""Interval operators: merging downtime intervals, splitting them by day,
grouping faults into bursts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.functions.text import micros_between, minutes_between
from faultscope.operators.series import prefix_aggregate

MINUTES_PER_DAY = 1440.0


def merge_intervals(intervals: DataFrame, keys: list[str], start: str = "event_ts",
                    end: str = "resume_ts", label: str = "cause", bucket_unit: str = "DAY") -> DataFrame:
    """Merge intervals of each key that overlap or touch, directly or through
    a chain, into episodes.

    Intervals sharing an end point all contain it, so they are first reduced
    to one row per ``(keys, end)``.  Ordered by start, a row opens a new
    episode when it starts after every earlier end; the running maximum of
    ends and the running count of openings are bucketed prefix aggregates
    (``prefix_aggregate``), so no window holds a whole key.  Returns ``keys,
    start_ts, end_ts, minutes, n_incidents, n_causes``.
    """
    by_end = (intervals.groupBy(*keys, F.col(end).alias("_end"))
              .agg(F.min(start).alias("_start"), F.count(F.lit(1)).alias("_n"),
                   F.collect_set(label).alias("_labels"))
              .withColumn("_bucket", F.date_trunc(bucket_unit, "_start")))
    order = ["_start", "_end"]
    reach = prefix_aggregate(by_end, keys, "_bucket", order, "_end", "max", "_reach")
    marked = (reach.withColumn("_new", F.when(F.col("_reach").isNull() | (F.col("_start") > F.col("_reach")), 1)
                               .otherwise(0)))
    marked = prefix_aggregate(marked, keys, "_bucket", order, "_new", "sum", "_episode", inclusive=True)
    return (marked.groupBy(*keys, "_episode")
            .agg(F.min("_start").alias("start_ts"), F.max("_end").alias("end_ts"),
                 F.sum("_n").cast("bigint").alias("n_incidents"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("_labels")))).cast("bigint").alias("n_causes"))
            .select(*keys, "start_ts", "end_ts", minutes_between("start_ts", "end_ts").alias("minutes"),
                    "n_incidents", "n_causes"))


def overlap_counts(intervals: DataFrame, start: str = "start_ts", end: str = "end_ts", bucket_unit: str = "DAY") -> DataFrame:
    """How many intervals hold at each moment: one row ``start_ts, end_ts, n`` per
    longest stretch with the same count of at least one.

    Beginnings and ends are added up per time first, so a time at which as many
    begin as end changes nothing; the running sum then goes day by day.
    """
    change = F.explode(F.array(F.struct(F.col(start).alias("end_ts"), F.lit(1).alias("_change")),
                               F.struct(F.col(end).alias("end_ts"), F.lit(-1).alias("_change"))))
    times = (intervals.select(change.alias("_c")).select("_c.*").groupBy("end_ts").agg(F.sum("_change").alias("_change"))
             .where(F.col("_change") != 0).withColumn("_bucket", F.date_trunc(bucket_unit, "end_ts")))
    counted = prefix_aggregate(times, [], "_bucket", ["end_ts"], "_change", "sum", "n")
    return (prefix_aggregate(counted, [], "_bucket", ["end_ts"], "end_ts", "max", "start_ts")
            .where(F.col("n") > 0).select("start_ts", "end_ts", F.col("n").cast("bigint")))


def daily_downtime(episodes: DataFrame, keys: list[str], start: str = "start_ts",
                   end: str = "end_ts") -> DataFrame:
    """Minutes of each day covered by episodes, clipped at midnight, and the
    day's availability.  Days with no downtime have no row."""
    days = F.explode(F.sequence(F.to_date(start), F.to_date(end)))
    split = episodes.select(*keys, start, end, days.alias("day"))
    day_start = F.col("day").cast("timestamp_ntz")
    day_end = F.date_add("day", 1).cast("timestamp_ntz")
    lo = F.greatest(F.col(start), day_start)
    hi = F.least(F.col(end), day_end)
    inside = split.select(*keys, "day", minutes_between(lo, hi).alias("_minutes")).where(F.col("_minutes") > 0)
    return (inside.groupBy(*keys, "day").agg(F.sum("_minutes").alias("down_minutes"))
            .withColumn("availability", 1 - F.col("down_minutes") / F.lit(MINUTES_PER_DAY)))


def fault_times(faults: DataFrame, keys: list[str], ts: str = "event_ts", label: str = "cause") -> DataFrame:
    """The smallest bursts: one row per time with faults, with their number and causes."""
    return (faults.groupBy(*keys, F.col(ts).alias("start_ts"))
            .agg(F.count(F.lit(1)).alias("n_faults"), F.collect_set(label).alias("causes"))
            .withColumn("end_ts", F.col("start_ts")))


def join_bursts(parts: DataFrame, keys: list[str], gap_minutes: int | Column = 10, bucket_unit: str = "DAY") -> DataFrame:
    """Join bursts, no two of which overlap, unless ``gap_minutes`` quiet minutes lie between them."""
    parts = parts.withColumn("_bucket", F.date_trunc(bucket_unit, "start_ts"))
    prev = prefix_aggregate(parts, keys, "_bucket", ["start_ts"], "end_ts", "max", "_prev")
    gap = micros_between("_prev", "start_ts")
    quiet = F.lit(gap_minutes).cast("bigint") * F.lit(60_000_000)
    marked = prev.withColumn("_new", F.when(gap.isNull() | (gap >= quiet), 1).otherwise(0))
    marked = prefix_aggregate(marked, keys, "_bucket", ["start_ts"], "_new", "sum", "_burst", inclusive=True)
    return (marked.groupBy(*keys, "_burst")
            .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                 F.sum("n_faults").cast("bigint").alias("n_faults"),
                 F.array_distinct(F.flatten(F.collect_list("causes"))).alias("causes"))
            .drop("_burst"))


def bursts(faults: DataFrame, keys: list[str], ts: str = "event_ts", gap_minutes: int = 10,
           label: str = "cause", bucket_unit: str = "DAY") -> DataFrame:
    """Group faults into bursts separated by at least ``gap_minutes`` quiet
    minutes.  Faults at the same time are reduced to one row first."""
    joined = join_bursts(fault_times(faults, keys, ts, label), keys, gap_minutes, bucket_unit)
    return joined.select(*keys, "start_ts", "end_ts", "n_faults", F.size("causes").cast("bigint").alias("n_causes"))
