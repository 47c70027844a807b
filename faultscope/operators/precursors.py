"""Log messages that appear before faults more often than at other times.

Whether a kind of message appears within a span before a fault is read from the
earliest and latest such message of each stretch of time as long as the span, so a
fault meets one row per kind, however chatty the log is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.functions.text import contains_word, epoch_micros, fault_tag, is_log_file, log_time_prefix, time_from_prefix
from faultscope.operators.events import ERROR_WORD, POSITION

MICROS_PER_MINUTE = 60_000_000


def message_kind(line: str | Column = "line") -> Column:
    """What kind of message a timed line is: its text after the time, without
    tags in brackets, up to the first digit."""
    text = F.regexp_replace(line, r"^[^ ]* [^ ]* ?", "")
    text = F.regexp_extract(F.regexp_replace(text, r"\([^()]*\)", ""), r"^[^0-9]*", 0)
    return F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " "))


def timed_lines(log_lines: DataFrame) -> DataFrame:
    """Timed lines of log files, once per position as first fetched: ``asset_id``,
    ``us`` (the time in microseconds), the ``cause`` of a fault or null, and ``kind``."""
    parsed = F.struct(log_time_prefix("line").alias("time"), F.when(contains_word("line", ERROR_WORD), fault_tag("line")).alias("cause"),
                      message_kind("line").alias("kind"))
    return (log_lines.where(is_log_file("file_name")).select(*POSITION, "fetched_at", parsed.alias("p"))
            .groupBy(*POSITION).agg(F.min_by("p", "fetched_at").alias("p"))
            .select("asset_id", epoch_micros(time_from_prefix("p.time")).alias("us"), "p.cause", "p.kind")
            .where(F.col("us").isNotNull()))


def fault_precursors(lines: DataFrame, minutes: int = 30, control_days: int = 7) -> DataFrame:
    """Per cause and kind of message: the cause's faults, those with such a message
    in the ``minutes`` before them, and those with one in the same span
    ``control_days`` earlier.

    ``lines`` come from ``timed_lines``.  Faults whose earlier span begins before
    their asset's first message are left out, as nothing is known about it.
    """
    span, back = minutes * MICROS_PER_MINUTE, control_days * 1440 * MICROS_PER_MINUTE
    messages = lines.where(F.col("cause").isNull())
    stretch = F.floor(F.col("us") / F.lit(span))
    seen = (messages.groupBy("asset_id", stretch.alias("b"), "kind").agg(F.min("us").alias("low"), F.max("us").alias("high")))
    # a message counts in its own stretch from its time on, and in the next one for as long as the span reaches back
    near = (seen.select("asset_id", "kind", F.explode(F.array(F.struct("b", "low", F.lit(None).cast("bigint").alias("high")),
                                                              F.struct((F.col("b") + 1).alias("b"), F.lit(None).cast("bigint").alias("low"), "high"))))
            .select("asset_id", "kind", "col.*").groupBy("asset_id", "b", "kind").agg(F.min("low").alias("low"), F.max("high").alias("high")))
    first = seen.groupBy("asset_id").agg(F.min("low").alias("first"))
    faults = (lines.where(F.col("cause").isNotNull()).groupBy("asset_id", "cause", "us").agg(F.count(F.lit(1)).alias("n"))
              .join(first, on="asset_id").where(F.col("us") - back - span >= F.col("first")))
    totals = faults.groupBy("cause").agg(F.sum("n").alias("n_faults"))
    spans = (faults.select("asset_id", "cause", "n", F.posexplode(F.array(F.col("us"), F.col("us") - back)).alias("earlier", "us"))
             .withColumn("b", stretch))
    found = (spans.join(near, on=["asset_id", "b"])
             .where((F.col("low") < F.col("us")) | (F.col("high") >= F.col("us") - span)))
    times = lambda earlier: F.sum(F.when(F.col("earlier") == earlier, F.col("n")).otherwise(0))
    return (found.groupBy("cause", "kind").agg(times(0).alias("n_before"), times(1).alias("n_control"))
            .join(totals, on="cause").select("cause", "kind", "n_faults", "n_before", "n_control"))
