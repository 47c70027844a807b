"""Idempotent micro-batch sinks.

``foreachBatch`` may run a batch again after a failure, so every sink here
overwrites exactly the output of the batch it is given: rows are written
under ``batch_id=<n>`` with dynamic partition overwrite, and a replay of
batch n replaces what the first attempt wrote.  Readers fold the batch log
into the current table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultscope.sources.store import write_parquet


def write_batch(df: DataFrame, batch_id: int, path: str, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows, replacing an earlier attempt of it."""
    write_parquet(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path,
                  partition_by=[*(partition_by or []), "batch_id"], dynamic=True)


def batch_log_sink(path: str, partition_by: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch to the log at ``path``."""
    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, batch_id, path, partition_by)
    return sink


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of a batch log, with ``batch_id``."""
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(path)


def latest_per_key(log: DataFrame, keys: list[str], order: list[str | Column] | None = None) -> DataFrame:
    """The current table of an update log: per key, the row of the last batch
    (ties broken by ``order``)."""
    order_cols = [F.col("batch_id").desc()] + [F.col(c).desc() if isinstance(c, str) else c
                                               for c in (order or [])]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


def with_retry(step: Callable[[DataFrame, int], None], attempts: int = 2) -> Callable[[DataFrame, int], None]:
    """Run a batch step again once if it fails; the steps are idempotent."""
    def run(df: DataFrame, batch_id: int) -> None:
        for attempt in range(attempts):
            try:
                step(df, batch_id)
                return
            except Exception:
                if attempt == attempts - 1:
                    raise
    return run
