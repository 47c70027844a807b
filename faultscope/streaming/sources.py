"""Stream sources and the shared settings of the streaming jobs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from faultscope.session import checkpoint_root
from faultscope.sources.tables import SCHEMAS

# First arrivals of a line are expected at most this long after the line's own
# time; incidents that may not change any more are held back for so long.
LATENESS = dt.timedelta(days=7)

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# The state has a row for every line position: counting them would look each one up
# once more, and a batch uploads only what it changed.
ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed with the
    query) instead of on the JVM heap, unless a provider is already set.
    Settings of RocksDB that the session has stay as they are."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    for setting, value in ROCKSDB_SETTINGS.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)


def line_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Fetched log lines arriving as Parquet files in ``landing``, read with
    the declared ``log_lines`` schema.  Files are taken oldest first."""
    reader = spark.readStream.schema(SCHEMAS["log_lines"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(landing)


def checkpoint_location(spark: SparkSession, name: str) -> str:
    """The checkpoint folder of the streaming query ``name``; a restarted
    query given the same name resumes from it."""
    return os.path.join(checkpoint_root(spark), "streams", name)
