"""Fault and resume extraction, rejects, and resume matching on small logs.

The log lines below are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faultscope.operators import events as ev
from faultscope.operators.matching import match_resumes, resume_candidates
from tests.conftest import rows

UNIT_A = [
    "12-01-22 08:00:00 ERROR (PUMP_1) pressure high",
    "12-01-22 08:01:00 INFO (PUMP_1) retrying",
    "12-01-22 08:02:30 Error (VALVE_2) stuck (code_7)",
    "12-01-22 09:00:00 ERROR (PUMP_1) pressure high",
    "12-01-22 10:00:00 ERROR no tag on this line",
    "garbage ERROR (PUMP_1) no timestamp",
    "12-03-22 12:00:00 WARN (VALVE_2) 0 errors cleared",
]
TREATMENT = [
    "12-01-22 07:00:00 INFO resume",
    "12-01-22 08:10:00 INFO session RESUMED",
    "12-01-22 09:00:00 INFO resume",
    "12-02-22 10:00:00 INFO resume",
]
SCHEMA = "asset_id string, file_name string, line_no bigint, fetched_at timestamp_ntz, line string"
FETCH = dt.datetime(2022, 12, 4)


def lines_df(spark, extra=()):
    data = [("a", "unit-a.log", i + 1, FETCH, t) for i, t in enumerate(UNIT_A)]
    data += [("a", "treatment.log", i + 1, FETCH, t) for i, t in enumerate(TREATMENT)]
    return spark.createDataFrame(data + list(extra), SCHEMA)


def ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


def test_faults_rejects_and_resumes(spark):
    pos = ev.classify_positions(lines_df(spark))
    faults = ev.fault_events(pos)
    assert rows(faults.select("cause", "event_ts")) == sorted(
        [("PUMP_1", ts("2022-12-01 08:00:00")), ("VALVE_2", ts("2022-12-01 08:02:30")),
         ("PUMP_1", ts("2022-12-01 09:00:00")), ("VALVE_2", ts("2022-12-03 12:00:00"))], key=lambda r: [str(x) for x in r])
    rejects = {r["line_no"]: r["reason"] for r in ev.fault_line_rejects(pos).collect()}
    assert rejects == {5: "no_cause", 6: "no_time"}
    assert ev.resume_events(pos).count() == 4


def test_incidents_match_first_strictly_later_resume(spark):
    pos = ev.classify_positions(lines_df(spark))
    inc = match_resumes(ev.fault_events(pos), ev.resume_events(pos).select("asset_id", "resume_ts"))
    got = {(r["cause"], r["event_ts"]): (r["resume_ts"], r["downtime"]) for r in inc.collect()}
    assert got[("PUMP_1", ts("2022-12-01 08:00:00"))] == (ts("2022-12-01 08:10:00"), 10.0)
    assert got[("VALVE_2", ts("2022-12-01 08:02:30"))] == (ts("2022-12-01 08:10:00"), 7.5)
    assert got[("PUMP_1", ts("2022-12-01 09:00:00"))] == (ts("2022-12-02 10:00:00"), 1500.0)
    assert got[("VALVE_2", ts("2022-12-03 12:00:00"))] == (None, None)


@pytest.mark.parametrize("unit", ["DAY", "HOUR", "MONTH"])
def test_matching_equals_brute_force_minimum(spark, medium, unit):
    from faultscope.plans import logs

    faults, resumes = logs.faults_and_resumes(spark, medium)
    fast = match_resumes(faults, resumes.select("asset_id", "resume_ts"), bucket_unit=unit)
    slow = (faults.alias("f").join(resumes.alias("r"), (F.col("f.asset_id") == F.col("r.asset_id"))
                                   & (F.col("r.resume_ts") > F.col("f.event_ts")), "left")
            .groupBy("f.asset_id", "f.file_name", "f.line_no").agg(F.min("r.resume_ts").alias("resume_ts")))
    assert rows(fast.select("asset_id", "file_name", "line_no", "resume_ts")) == rows(slow)


def test_candidates_within_horizon_include_the_match(spark, medium):
    from faultscope.plans import logs

    faults, resumes = logs.faults_and_resumes(spark, medium)
    cands = resume_candidates(faults, resumes.select("asset_id", "resume_ts"), 24)
    first = cands.groupBy("asset_id", "file_name", "line_no").agg(F.min("resume_ts").alias("first"))
    inc = logs.incidents(spark, medium).where(
        F.col("resume_ts") <= F.col("event_ts") + F.expr("INTERVAL 24 HOURS"))
    joined = inc.join(first, ["asset_id", "file_name", "line_no"], "left")
    assert joined.where(F.col("first").isNull() | (F.col("first") != F.col("resume_ts"))).count() == 0
    assert cands.where((F.col("gap_minutes") <= 0) | (F.col("gap_minutes") > 24 * 60)).count() == 0


def test_refetched_positions_count_once_and_first_fetch_wins(spark):
    later = FETCH + dt.timedelta(days=1)
    extra = [("a", "unit-a.log", 1, later, UNIT_A[0]),
             ("a", "scratch.log", 1, later, "12-05-22 08:00:00 ERROR (LATE_1) second text"),
             ("a", "scratch.log", 1, FETCH, "12-05-22 08:00:00 INFO (EARLY_1) first text")]
    pos = ev.classify_positions(lines_df(spark, extra))
    faults = ev.fault_events(pos)
    assert faults.where("file_name = 'unit-a.log' AND line_no = 1").count() == 1
    assert faults.where("file_name = 'scratch.log'").count() == 0


def test_time_parsing_edge_cases(spark):
    from faultscope.functions.text import log_time

    cases = {"1-6-25 8:04:11 ERROR (A) x": ts("2025-01-06 08:04:11"),
             "2025-01-06 08:04:11 ERROR (A) x": None,
             " 01-06-25 08:04:11 ERROR (A) x": None,
             "02-30-25 08:04:11 ERROR (A) x": None,
             "01-06-25 24:00:00 ERROR (A) x": None,
             "01-06-25 08:04:11": ts("2025-01-06 08:04:11"),
             "01-06-25 08:04:11\r": None,
             "01-06-25  08:04:11 x": None}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r["line"]: r["t"] for r in df.select("line", log_time("line").alias("t")).collect()}
    assert got == cases


def test_tag_skips_malformed_groups(spark):
    from faultscope.functions.text import fault_tag

    df = spark.createDataFrame([("x (gnt-axis) (GNT_AXIS_2) y",), ("x () y",), ("(A1)(B2)",)], "line string")
    assert [r[0] for r in df.select(fault_tag("line")).collect()] == ["GNT_AXIS_2", None, "A1"]


def test_durations_ignore_session_time_zone(spark):
    from faultscope.functions.text import epoch_micros, from_epoch_micros, minutes_between

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 2025-03-09 02:46 does not exist in New York; wall-clock times must not care.
        df = spark.createDataFrame([(ts("2025-03-09 02:46:52"), ts("2025-03-09 03:25:01"))],
                                   "a timestamp_ntz, b timestamp_ntz")
        (r,) = df.select(minutes_between("a", "b").alias("m"),
                         from_epoch_micros(epoch_micros("a")).alias("back")).collect()
        assert r["m"] == pytest.approx(38.15)
        assert r["back"] == ts("2025-03-09 02:46:52")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_overwritten_lines(spark):
    # log lines made up for the test
    fault, plain = "01-06-25 08:00:00 ERROR (GNT) stopped", "01-06-25 08:00:00 INFO idle"
    day = lambda d: dt.datetime(2025, 1, d)
    rows = [("a", "x.log", 1, day(6), plain), ("a", "x.log", 1, day(7), fault), ("a", "x.log", 1, day(8), fault),
            ("a", "x.log", 1, day(9), plain), ("a", "x.log", 1, day(9), plain + " "),
            ("a", "x.log", 2, day(6), fault), ("a", "x.log", 2, day(7), fault),
            ("a", "x.txt", 1, day(6), plain), ("a", "x.txt", 1, day(7), fault)]
    lines = spark.createDataFrame(rows, "asset_id string, file_name string, line_no bigint, fetched_at timestamp_ntz, line string")
    got = {(r.line_no, r.line, r.first_fetched_at, r.is_fault) for r in ev.overwritten_lines(lines).collect()}
    assert got == {(1, fault, day(7), True), (1, plain + " ", day(9), False)}


def test_candidate_pairs_are_compared_by_number(spark, capsys):
    # made-up times at both ends of the horizon
    at = lambda seconds, micros=0: dt.datetime(2025, 3, 30) + dt.timedelta(seconds=seconds, microseconds=micros)
    faults = spark.createDataFrame([("a", 1, at(5, 1))], "asset_id string, line_no int, event_ts timestamp_ntz")
    resumes = spark.createDataFrame([("a", at(5, 1)), ("a", at(5, 2)), ("a", at(7205, 1)), ("a", at(7205, 2)), ("b", at(9))],
                                    "asset_id string, resume_ts timestamp_ntz")
    pairs = resume_candidates(faults, resumes, 2)
    assert sorted((r["resume_ts"], r["gap_minutes"]) for r in pairs.collect()) == [(at(5, 2), 1 / 60_000_000), (at(7205, 1), 120.0)]
    pairs.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert joins and not any("INTERVAL" in line.upper() for line in joins)
