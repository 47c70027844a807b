"""Writing job outputs to shared storage and reading them back."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists", dynamic: bool = False) -> None:
    """Write ``df`` as Parquet to a new folder, or append with ``mode``.

    With ``dynamic`` the write replaces only the partitions present in ``df``
    and leaves the others in place: for tables a job keeps up to date itself.
    """
    writer = df.write.mode("overwrite" if dynamic else mode)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and return it read back with
    the same schema and column order: the lineage is cut, and a lost executor
    recomputes from the written files, not from the sources."""
    write_parquet(df, path, partition_by, mode="errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_written(spark: SparkSession, path: str, schema: str | StructType, base: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet; any
    other failure to read it is raised.  ``base`` is the folder whose subfolders
    name partition columns, if that is not ``path``."""
    reader = spark.read.schema(schema)
    if base:
        reader = reader.option("basePath", base)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
