"""Tables replaced as a whole: each version in its own folder, switched to last.

A version's folder is complete before a one-row file under ``commits`` names it,
and that file appears by a single rename.  Readers follow the latest commit, so
they see the old version or the new one, never a part, and a job that dies
half-way leaves the table as it was.  One writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from faultscope.sources.store import read_written, write_parquet

COMMIT_SCHEMA = "version bigint, folder string"


def latest_commit(spark: SparkSession, path: str, schema: str = COMMIT_SCHEMA) -> Row | None:
    """The row of the last commit under ``path``; None before the first."""
    commits = read_written(spark, path + "/commits", schema)
    return None if commits is None else commits.orderBy(F.col("version").desc(), commits.columns[1]).first()


def write_commit(spark: SparkSession, path: str, commit: tuple, schema: str = COMMIT_SCHEMA) -> None:
    """Add a commit, as one file that appears by a single rename."""
    write_parquet(spark.createDataFrame([commit], schema).coalesce(1), path + "/commits", mode="append")


def current_version(spark: SparkSession, path: str) -> int:
    """The number of the table's current version; 0 before the first."""
    latest = latest_commit(spark, path)
    return latest["version"] if latest else 0


def read_current(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The current version of the table at ``path``; None before the first."""
    latest = latest_commit(spark, path)
    return spark.read.schema(schema).parquet(f"{path}/{latest['folder']}") if latest else None


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Make ``rows``, which may read the table itself, its new current version,
    and return it as stored."""
    spark = rows.sparkSession
    version = current_version(spark, path) + 1
    folder = f"versions/{version}-{uuid.uuid4().hex[:12]}"
    write_parquet(rows, f"{path}/{folder}")
    write_commit(spark, path, (version, folder))
    return spark.read.schema(rows.schema).parquet(f"{path}/{folder}").select(*rows.columns)
