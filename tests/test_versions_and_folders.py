"""Versioned tables, corrected histories, reports per folder and custom log formats."""

import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F

from faultscope.operators import events as ev
from faultscope.operators.log_format import LogFormat
from faultscope.operators.series import trailing_mean
from faultscope.plans import report
from faultscope.sources.tables import SCHEMAS
from faultscope.sources.versions import current_version, read_current, replace_table
from tests.conftest import rows

T0 = dt.datetime(2025, 1, 6, 8)


def test_a_table_switches_to_a_whole_new_version(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_current(spark, path, "id bigint") is None
    replace_table(spark.range(3), path)
    replace_table(read_current(spark, path, "id bigint").where("id > 0"), path)
    assert rows(read_current(spark, path, "id bigint")) == [(1,), (2,)]
    # a job that dies after writing its data but before the switch changes nothing
    spark.range(9).write.parquet(path + "/versions/3-unfinished")
    assert rows(read_current(spark, path, "id bigint")) == [(1,), (2,)]

    broken = spark.range(5).select(F.raise_error(F.lit("stopped")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        replace_table(broken, path)
    assert current_version(spark, path) == 2


def write_history(folder, values):
    """Made-up history files: one downtime a day."""
    folder.mkdir(parents=True)
    with open(folder / "part-0.csv", "w", newline="") as file:
        out = csv.writer(file)
        out.writerow(["Date", "downtime"])
        out.writerows([f"2025-01-{k + 1:02} 08:00:00", v] for k, v in enumerate(values))


def test_one_report_per_folder(spark, tmp_path):
    # the folder names are the encoded names of files
    write_history(tmp_path / "in/asset_id=a/file_name=door%2C 1+2 é%252B.event.csv", [1, 2, 3, 4, 5, 6, 7])
    write_history(tmp_path / "in/asset_id=a/file_name=old.event.csv", [2, 2, 2, 2, 2, 5])
    write_history(tmp_path / "in/asset_id=b/file_name=short.event.csv", [1, "NA", 3, 4, 5, 6])
    write_history(tmp_path / "in/asset_id=c/file_name=x.event.csv", [2, 2, 2, 2, 2, 5])
    for _ in range(2):
        got = report.report_folders(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        assert rows(got) == [("a", "door, 1+2 é%2B", "2025-01-07 08:00:00 - 7.0"), ("c", "x", "2025-01-06 08:00:00 - 5.0")]
    files = list((tmp_path / "out/asset_id=a").glob("*.csv"))
    assert len(files) == 1
    assert files[0].read_text().splitlines()[0] == "cause,downtime" or "cause, downtime" in files[0].read_text()


def test_a_sites_own_log_format(spark):
    # made-up lines of a site that writes ISO days first
    layout = LogFormat(error_word="alarm", resume_word="back up", resume_marker="beam", tag_marks="-.",
                       time_layouts=("yyyy/MM/dd HH:mm:ss", "M-d-y H:m:s"))
    lines = ["2025/01/06 08:00:00 ALARM (a b) (PUMP-1.x) on", "1-6-25 8:05:00 alarm (V_1) (V) off", "2025/1/6 08:00:00 alarm (P) short",
             "2025/02/30 08:00:00 alarm (P) no such day", "2025/01/06 08:00:00alarm (P)", "error (P) 2025/01/06 08:00:00"]
    table = [("s", "x.log", n, T0, line) for n, line in enumerate(lines)] + [("s", "beam.txt", 1, T0, "2025/01/06 09:00:00 Back Up")]
    pos = ev.classify_positions(spark.createDataFrame(table, SCHEMAS["log_lines"]), layout)
    assert rows(ev.fault_events(pos).select("line_no", "cause", "event_ts")) == [
        (0, "PUMP-1.x", T0), (1, "V", T0 + dt.timedelta(minutes=5))]
    assert rows(ev.resume_events(pos).select("resume_ts")) == [(T0 + dt.timedelta(hours=1),)]


def test_trailing_means_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("faultscope.operators.series.BLOCK_ROWS", 7)
    series = spark.range(1, 40).selectExpr("'k' as k", "id as position", "cast(id * id as double) as v")
    got = {r.position: r.trailing_mean for r in trailing_mean(series, ["k"], "v", 5).collect()}
    assert got == {p: sum(q * q for q in range(p - 5, p)) / 5 if p > 5 else None for p in range(1, 40)}
