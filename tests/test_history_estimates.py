"""The per-series estimate on the seven sample histories and edge cases.

Each history is built as CSV rows in the test; dates only need to ascend.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faultscope.operators import estimate as est
from faultscope.operators.history import HISTORY_KEYS, HISTORY_ORDER, read_history, select_history_files
from faultscope.plans import report

SCHEMA = "asset_id string, file_name string, row_no bigint, date_text string, downtime_text string"

# Downtimes in file order, last Date, and the expected estimate (window 5).
SAMPLES = [
    ("positioning touch sensor", [30, 26, 15, 21, 15, 21, 19, 20, 21], "2022-12-17 07:29:56", 5399 / 268),
    ("Beam, x-position", [1, 1, 2, 2, 1, 2, 3, 2, 3, 1, 2, 1, 3, 1, 2, 2], "2022-12-11 08:06:12", 437 / 206),
    ("Ess, slits feadback mismatch", [3, 1, 2, 2, 3, 4, 3, 4], "2022-11-21 08:11:55", 53 / 14),
    ("Imaging, flat panel unknown state", [5, 6, 5, 20, 3, 4, 11, 173], "2022-11-18 08:10:19", 7069 / 42),
    ("Beam, y-width", [1, 1, 2, 2, 2, 2], "2022-11-16 12:01:23", 2.0),
    ("cyclo, piran vacuum", [20, 27, 25, 20, 19, 20, 21], "2022-11-07 19:05:39", 41 / 2),
    ("cyclo vacuum gague penning", [20, 28, 26, 18, 18, 25, 27], "2022-11-07 19:03:36", 27.0),
]


def history_rows(spark, series, asset="unit-1"):
    out = []
    for cause, values, last, *_ in series:
        end = dt.datetime.strptime(last, "%Y-%m-%d %H:%M:%S")
        for i, v in enumerate(values):
            when = end - dt.timedelta(days=len(values) - 1 - i)
            text = when.strftime("%Y-%m-%d %H:%M:%S") if i else when.strftime("%Y-%m-%d %H-%M-%S")
            out.append((asset, f"{cause}.event.csv", i + 2, text, str(v)))
    return spark.createDataFrame(out, SCHEMA)


def estimates(df):
    rows = est.windowed(est.with_positions(read_history(df), HISTORY_KEYS, HISTORY_ORDER, "event_ts"),
                        HISTORY_KEYS)
    return est.latest_estimates(rows, HISTORY_KEYS, ["event_ts", "date_text"])


@pytest.mark.parametrize("bucket", ["MONTH", "DAY", None])
def test_seven_sample_estimates(spark, bucket):
    rows = est.windowed(est.with_positions(read_history(history_rows(spark, SAMPLES)), HISTORY_KEYS,
                                           HISTORY_ORDER, "event_ts", bucket), HISTORY_KEYS)
    got = {r["cause"]: r for r in est.latest_estimates(rows, HISTORY_KEYS, ["date_text"]).collect()}
    assert set(got) == {s[0] for s in SAMPLES}
    for cause, _, last, expected in SAMPLES:
        assert got[cause]["estimate"] == pytest.approx(expected, rel=1e-9)
        assert got[cause]["date_text"] == last


def test_short_series_is_omitted_and_constant_feature_gets_zero_slope(spark):
    series = [("short", [1, 2, 3, 4, 5], "2023-01-05 00:00:00"),
              ("flat", [0.1, 0.2, 0.3, 0.7, 1.1, 0.1, 0.2, 0.3, 0.7, 1.1, 0.1, 5.0], "2023-02-01 00:00:00")]
    got = {r["cause"]: r["estimate"] for r in estimates(history_rows(spark, series)).collect()}
    assert set(got) == {"flat"}
    assert got["flat"] == pytest.approx(1.0714285714, rel=1e-9)


def test_examples_from_the_definition(spark):
    series = [("rising", [1, 2, 3, 4, 5, 6, 7], "2023-01-07 00:00:00"),
              ("jump", [2, 2, 2, 2, 2, 5], "2023-01-06 00:00:00")]
    got = {r["cause"]: r["estimate"] for r in estimates(history_rows(spark, series)).collect()}
    assert got["rising"] == pytest.approx(7.0)
    assert got["jump"] == pytest.approx(5.0)


def test_unusable_rows_are_dropped_before_windowing(spark):
    rows = [("a", "x.event.csv", i + 2, f"2023-01-0{i + 1} 00:00:00", str(v)) for i, v in enumerate([1, 2, 3, 4, 5, 6])]
    rows += [("a", "x.event.csv", 20, None, "7"), ("a", "x.event.csv", 21, "2023-01-09 00:00:00", "NA"),
             ("a", "x.event.csv", 22, "2023-02-30 00:00:00", "3"), ("a", "x.event.csv", 23, "TBD", " 4 ")]
    typed = read_history(spark.createDataFrame(rows, SCHEMA))
    assert typed.count() == 6
    assert [r["estimate"] for r in estimates(spark.createDataFrame(rows, SCHEMA)).collect()] == [pytest.approx(6.0)]


def test_history_file_names(spark):
    names = ["a.event.logs", "a.b.event.csv", "event.csv", "output.csv", "A, b+c d.event.csv", "n.event.bak"]
    df = spark.createDataFrame([("u", n, 2, "2023-01-01 00:00:00", "1") for n in names], SCHEMA)
    got = {r["file_name"]: (r["is_history"], r["cause"]) for r in select_history_files(df).collect()}
    assert got == {"a.event.logs": (True, "a"), "a.b.event.csv": (True, "a"), "event.csv": (False, None),
                   "output.csv": (False, None), "A, b+c d.event.csv": (True, "A, b+c d"),
                   "n.event.bak": (True, "n")}


def test_ties_for_latest_pick_smaller_key(spark):
    series = [("b", [1, 2, 3, 4, 5, 6], "2023-01-06 00:00:00"), ("a", [1, 1, 1, 1, 1, 1], "2023-01-06 00:00:00")]
    (top,) = report.latest_first(estimates(history_rows(spark, series)), 1).collect()
    assert top["cause"] == "a"


def test_plain_number_has_no_exponent(spark):
    df = spark.createDataFrame([(12345678.9,), (0.000123,), (20.1455223880597,), (-3.5,)], "x double")
    got = [r[0] for r in df.select(report.plain_number("x")).collect()]
    assert got == ["12345678.9", "0.000123", "20.1455223880597", "-3.5"]
    assert all("E" not in g for g in got)


def test_bucketed_positions_equal_a_plain_window(spark, medium):
    from faultscope.sources import tables

    hist = read_history(tables.history_rows(spark, medium))
    a = est.with_positions(hist, HISTORY_KEYS, HISTORY_ORDER, "event_ts", "MONTH")
    b = est.with_positions(hist, HISTORY_KEYS, HISTORY_ORDER, "event_ts", None)
    key = ["asset_id", "file_name", "row_no", "position", "series_rows"]
    assert a.select(*key).exceptAll(b.select(*key)).count() == 0
    assert b.select(*key).exceptAll(a.select(*key)).count() == 0
    assert a.where(F.col("position") > F.col("series_rows")).count() == 0
