"""Ordered series: row positions and trailing windows without one task per series.

A series is the rows sharing ``keys`` (one cause on one asset), in a total
order.  A plain ``Window.partitionBy(*keys)`` would send a whole series to one
task, so a series holding a large share of all rows would stall its stage.
Here positions are computed per ``(keys, time bucket)`` and shifted by the
row counts of earlier buckets, taken from a small per-bucket table; trailing
windows run over blocks of positions.  Every shuffle is keyed by bucket, block or
position, never by the series alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096        # of a series in one trailing window; more than any window is long


def _order_columns(order: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def number_rows(df: DataFrame, keys: list[str], order: list[str | Column],
                time_col: str, bucket_unit: str | None = "MONTH",
                position: str = "position", size: str = "series_rows") -> DataFrame:
    """Add the 1-based ``position`` of each row in its series and the series
    row count ``size``.

    ``order`` must start with ``time_col``; rows are grouped into buckets of
    ``date_trunc(bucket_unit, time_col)``.  With ``bucket_unit=None`` a single
    window per series is used instead.
    """
    order_cols = _order_columns(order)
    if bucket_unit is None:
        w = Window.partitionBy(*keys).orderBy(*order_cols)
        return (df.withColumn(position, F.row_number().over(w).cast("bigint"))
                .withColumn(size, F.count(F.lit(1)).over(Window.partitionBy(*keys))))

    bucketed = df.withColumn("_bucket", F.date_trunc(bucket_unit, F.col(time_col)))
    local = Window.partitionBy(*keys, "_bucket").orderBy(*order_cols)
    bucketed = bucketed.withColumn("_local", F.row_number().over(local))

    earlier = (Window.partitionBy(*keys).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    counts = (bucketed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
              .withColumn(size, F.sum("_rows").over(Window.partitionBy(*keys)).cast("bigint"))
              .drop("_rows"))
    return (bucketed.join(counts, on=[*keys, "_bucket"], how="inner")
            .withColumn(position, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_bucket", "_local", "_offset"))


def trailing_mean(df: DataFrame, keys: list[str], value: str, window: int,
                  position: str = "position", out: str = "trailing_mean") -> DataFrame:
    """Add ``out``: the mean of ``value`` over the ``window`` rows before each
    row (positions p-window .. p-1), null unless all of them exist.

    A series is cut into blocks of ``BLOCK_ROWS`` positions.  The last
    ``window`` rows of a block also go to the next one, so each block is a
    window of its own and no series has to sit in one task.
    """
    place = F.col(position) - 1
    own = F.floor(place / BLOCK_ROWS)
    last = place % BLOCK_ROWS >= BLOCK_ROWS - window
    blocks = df.withColumn("_block", F.explode(F.when(last, F.array(own, own + 1)).otherwise(F.array(own))))
    before = Window.partitionBy(*keys, "_block").orderBy(position).rowsBetween(-window, -1)
    mean = F.when(F.count(value).over(before) == window, F.sum(value).over(before) / F.lit(float(window)))
    return blocks.withColumn(out, mean).where(F.col("_block") == own).drop("_block")


def previous_value(df: DataFrame, keys: list[str], value: str, position: str = "position",
                   out: str = "previous") -> DataFrame:
    """Add ``out``: ``value`` of the row one position earlier, null for the first."""
    prev = df.select(*keys, (F.col(position) + 1).alias(position), F.col(value).alias(out))
    return df.join(prev, on=[*keys, position], how="left")


def prefix_aggregate(df: DataFrame, keys: list[str], bucket: str, order: list[str | Column], value: str,
                     how: str, out: str, inclusive: bool = False) -> DataFrame:
    """Add ``out``: the running ``max`` or ``sum`` of ``value`` over the rows
    of the same keys before each row (and the row itself with ``inclusive``).

    ``bucket`` must not decrease along ``order``.  The running value is taken
    within each ``(keys, bucket)`` and combined with the totals of the earlier
    buckets from a table with one row per bucket, so no window holds more than
    one bucket of a key.
    """
    agg = {"max": F.max, "sum": F.sum}[how]
    order_cols = _order_columns(order)
    end = Window.currentRow if inclusive else -1
    local = (Window.partitionBy(*keys, bucket).orderBy(*order_cols)
             .rowsBetween(Window.unboundedPreceding, end))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = (df.groupBy(*keys, bucket).agg(agg(value).alias("_bucket_total"))
               .withColumn("_carried", agg("_bucket_total").over(earlier))
               .drop("_bucket_total"))
    within = df.withColumn("_within", agg(value).over(local))
    joined = within.join(carried, on=[*keys, bucket], how="inner")
    if how == "max":
        combined = F.greatest("_carried", "_within")
    else:
        combined = F.coalesce("_carried", F.lit(0)) + F.coalesce("_within", F.lit(0))
    return joined.withColumn(out, combined).drop("_carried", "_within")
