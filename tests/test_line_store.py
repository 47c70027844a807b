"""The stored log lines: earlier fetches, files that fail, and merged files."""

import datetime as dt
import gzip

import pytest

from faultscope.plans import collection
from faultscope.sources import tables
from faultscope.sources.day_store import change_days, read_days, unused_folders

ALL_LOGS = [(1, "log")]


def day(d, hour=0):
    return dt.datetime(2025, 1, d, hour)


def stored_lines(spark, path):
    return sorted((r.file_name, r.line_no, r.line, r.snapshot_day.day)
                  for r in read_days(spark, path, collection.STORE_SCHEMA).collect())


def test_an_earlier_fetch_takes_the_place_of_a_later_one(spark, tmp_path):
    path = str(tmp_path / "store")
    ingest = lambda rows: collection.ingest(spark.createDataFrame(rows, tables.SCHEMAS["log_lines"]), ALL_LOGS, path)
    assert ingest([]).count() == 0
    ingest([("a", "x.log", 1, day(3), "new text"), ("a", "x.log", 2, day(3), "two"), ("a", "y.log", 1, day(5), "y")])
    ingest([("a", "x.log", 1, day(2), "old text"), ("a", "x.log", 2, day(4), "later"), ("a", "x.log", 3, day(3), "three")])
    want = [("x.log", 1, "old text", 2), ("x.log", 2, "two", 3), ("x.log", 3, "three", 3), ("y.log", 1, "y", 5)]
    assert stored_lines(spark, path) == want
    # the only line of a day moves to another one
    ingest([("a", "y.log", 1, day(4), "y"), ("a", "x.log", 1, day(2), "old text")])
    assert stored_lines(spark, path) == want[:3] + [("y.log", 1, "y", 4)]


@pytest.mark.parametrize("target", [1 << 20, 150_000])
def test_merged_files_hold_the_same_lines(spark, tmp_path, target):
    path = str(tmp_path / "store")
    lines = spark.range(6000).selectExpr(
        "'a' asset_id", "concat('f', id % 7, '.log') file_name", "id line_no", "sha2(string(id), 256) line",
        "timestamp_ntz'2025-01-01 00:00:00' + make_interval(0, 0, 0, 0, int(if(id < 5900, id % 24, 24 + id % 2))) first_fetched_at")
    lines = lines.selectExpr("*", "date(first_fetched_at) snapshot_day", "'x' snapshot_label")
    for part in range(6):
        change_days(lines.where(f"line_no % 6 = {part}").coalesce(1), path, "snapshot_day")
    before = read_days(spark, path, collection.STORE_SCHEMA)
    got = {r.snapshot_day.day: r[1:] for r in collection.merge_store_files(spark, path, target).collect()}
    after = read_days(spark, path, collection.STORE_SCHEMA)
    assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0 and after.count() == 6000
    assert got[2] == (100, 6, 1) and got[1][:2] == (5900, 6)
    sizes = [r[0] for r in after.where("day(snapshot_day) = 1").select("_metadata.file_path", "_metadata.file_size")
             .distinct().select("file_size").collect()]
    assert len(sizes) == got[1][2]
    assert len(sizes) == 1 if sum(sizes) <= target else sum(size < target / 2 for size in sizes) <= 1

    unused = unused_folders(spark, path)
    assert len(unused) >= 7 and not any(folder in file for folder in unused for file in after.inputFiles())
    again = collection.merge_store_files(spark, path, target).collect()
    assert all(r.files_before == r.files_after for r in again) and unused_folders(spark, path) == unused
