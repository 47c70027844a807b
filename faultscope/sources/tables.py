"""Typed readers for the Parquet tables a deployment keeps in one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Declared schemas: no inference, so a changed file fails loudly instead of
# silently changing types.
SCHEMAS = {
    "log_lines": "asset_id string, file_name string, line_no bigint, fetched_at timestamp_ntz, line string",
    "log_files": ("file_id bigint, asset_id string, path string, file_name string, size bigint, "
                  "modified timestamp_ntz, listed_at timestamp_ntz"),
    "log_types": "type_id bigint, pattern string",
    "history_rows": "asset_id string, file_name string, row_no bigint, date_text string, downtime_text string",
    "incident_store": ("incident_id bigint, asset_id string, cause string, event_ts timestamp_ntz, "
                       "resume_ts timestamp_ntz, downtime double, stored_at timestamp_ntz"),
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_lines")


def log_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_files")


def log_types(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_types")


def history_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "history_rows")


def incident_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "incident_store")


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "events")
