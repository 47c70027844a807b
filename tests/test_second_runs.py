"""Jobs that keep tables up to date change nothing they should not on a second run."""

import datetime as dt

from pyspark.sql import functions as F

from faultscope.plans import collection, store
from faultscope.plans.report import plain_number
from faultscope.session import scratch_path
from faultscope.sources import tables


def test_snapshot_keeps_stored_positions(spark):
    day = lambda d, h: dt.datetime(2025, 1, d, h)
    make = lambda rows: spark.createDataFrame(rows, tables.SCHEMAS["log_lines"])
    path = scratch_path(spark, "snapshot-test")
    collection.ingest(make([("a", "x.log", 1, day(1, 1), "one"), ("a", "x.log", 2, day(1, 1), "two")]), [(1, "log")], path)
    got = collection.ingest(make([("a", "y.log", 1, day(1, 5), "other"), ("a", "x.log", 1, day(2, 1), "one")]), [(1, "log")], path)
    assert sorted((r.file_name, r.line_no, r.first_fetched_at.day) for r in got.collect()) == [
        ("x.log", 1, 1), ("x.log", 2, 1), ("y.log", 1, 1)]


def test_extraction_twice_adds_nothing(spark, small):
    out = scratch_path(spark, "extract-test")
    args = (tables.log_lines(spark, small), tables.incident_store(spark, small), f"{out}/history", f"{out}/quarantine")
    assert store.extract_new_incidents(*args).count() > 0
    rejected = spark.read.parquet(f"{out}/quarantine").count()
    assert store.extract_new_incidents(*args).count() == 0
    assert spark.read.parquet(f"{out}/quarantine").count() == rejected


def test_numbers_without_exponent(spark):
    values = [3e-16, 1.5e24, -2.5e-5, 20.1455223880597, 1e7, 12345678.9, 0.0]
    text = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(plain_number(F.col("v"))).collect()]
    assert all("E" not in t and float(t) == v for t, v in zip(text, values))
