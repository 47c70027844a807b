"""The corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.session import stored


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "documents")


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``rows`` has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def in_order(rows: DataFrame, keys: list[str], label: str) -> DataFrame:
    """``rows`` stored in ascending order of ``keys`` (nulls first), with a
    column ``place`` that ascends along it: its upper bits number the part of
    the table, the lower 33 the row in that part."""
    return stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn("place", F.monotonically_increasing_id()), label)
