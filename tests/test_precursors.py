"""Messages before faults and machines down together, worked out by hand."""

import datetime as dt

from faultscope.operators.intervals import overlap_counts
from faultscope.operators.precursors import fault_precursors, message_kind, timed_lines
from faultscope.sources.tables import SCHEMAS
from tests.conftest import rows


def at(hour, minute=0, day=10):
    return dt.datetime(2025, 1, day, hour, minute)


def test_kinds_of_messages(spark):
    # made-up log lines
    lines = ["1-6-25 8:04:11 WARN (VAC_1) reading 0.4 A", "1-6-25 8:04:11", "1-6-25 8:04:11  a (b (c) d)\t e\r", "1-6-25 8:04:11 7 up"]
    table = spark.createDataFrame([(line,) for line in lines], "line string")
    assert [r[0] for r in table.select(message_kind("line")).collect()] == ["WARN reading", "", "a (b d) e", ""]


def test_precursors_by_hand(spark):
    # made-up log lines: a leak is reported before two of three pump faults, and once a week before
    line = lambda day, clock, text: f"1-{day}-25 {clock} {text}"
    texts = [line(1, "0:00:00", "INFO start"), line(10, "8:00:00", "WARN leak 3"), line(10, "8:29:59", "WARN leak 4"),
             line(10, "8:30:00", "ERROR (PUMP) off"), line(10, "8:30:00", "WARN leak 5"), line(10, "9:00:01", "ERROR (PUMP) off"),
             line(13, "9:00:00", "WARN leak"), line(20, "9:10:00", "ERROR (PUMP) off"), line(2, "1:00:00", "ERROR (PUMP) too early"),
             line(20, "9:05:00", "ERROR no tag")]
    table = spark.createDataFrame([("a", "x.log", n, at(0), text) for n, text in enumerate(texts)], SCHEMAS["log_lines"])
    assert rows(fault_precursors(timed_lines(table))) == [("PUMP", "ERROR no tag", 3, 1, 0), ("PUMP", "WARN leak", 3, 1, 1)]
    assert fault_precursors(timed_lines(table.limit(0))).count() == 0


def test_machines_down_together(spark):
    count = lambda spans: rows(overlap_counts(spark.createDataFrame(spans, "start_ts timestamp_ntz, end_ts timestamp_ntz")))
    assert count([(at(8), at(9)), (at(8, 30), at(9, 30))]) == [
        (at(8), at(8, 30), 1), (at(8, 30), at(9), 2), (at(9), at(9, 30), 1)]
    # one ends as another begins; the last goes over midnight after a gap
    assert count([(at(8), at(9)), (at(9), at(10)), (at(23), at(1, day=12))]) == [(at(8), at(10), 1), (at(23), at(1, day=12), 1)]
    assert count([]) == []
