"""Streaming jobs over a small made-up line stream, with a restart."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from faultscope.operators import events as ev
from faultscope.operators.intervals import bursts
from faultscope.operators.matching import match_resumes
from faultscope.sources.tables import SCHEMAS
from faultscope.streaming import jobs
from faultscope.streaming.refresh import refreshed_estimates
from faultscope.streaming.sources import line_stream
from tests.conftest import rows

T0 = dt.datetime(2025, 1, 6, 8, 0, 0)
DRAIN = {"availableNow": True}


def stamp(t):
    return t.strftime("%m-%d-%y %H:%M:%S")


def batches():
    # Made-up fetches: a fault, its resume a day later, a refetch of the fault
    # file, a late resume line, and a position rewritten as a fault, at once and later.
    f1 = ("a", "gantry.log", 1, T0 + dt.timedelta(minutes=1), f"{stamp(T0)} ERROR (GNT_1) axis")
    f2 = ("a", "gantry.log", 2, T0 + dt.timedelta(hours=2), f"{stamp(T0 + dt.timedelta(hours=2))} error (GNT_2) x")
    r1 = ("a", "treatment.log", 1, T0 + dt.timedelta(days=1),
          f"{stamp(T0 + dt.timedelta(hours=20))} INFO Resume requested")
    plain = ("a", "gantry.log", 3, T0 + dt.timedelta(hours=3), f"{stamp(T0)} INFO nothing wrong")
    rewritten = [(*plain[:3], T0 + dt.timedelta(days=n), f"{stamp(T0)} ERROR (GNT_3) rewritten") for n in (1, 30)]
    refetch = [(a, f, n, T0 + dt.timedelta(days=2), line) for a, f, n, _, line in (f1, f2)]
    late = ("a", "treatment.log", 2, T0 + dt.timedelta(days=3),
            f"{stamp(T0 + dt.timedelta(hours=1))} INFO session RESUMED")
    other = ("b", "couch.log", 1, T0 + dt.timedelta(days=3), f"{stamp(T0 + dt.timedelta(days=3))} ERROR (CP_1) y")
    return [[f1, f2, plain, rewritten[0]], [r1], refetch, [late, other], rewritten[1:]]


def replay(spark, tmp_path, start, parts, stop=3):
    """Feeds the parts as one file each; with a restart after ``stop`` of them."""
    landing, out, cp = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "cp")
    for some in (parts[:stop], parts[stop:]):
        for part in some:
            spark.createDataFrame(part, SCHEMAS["log_lines"]).coalesce(1).write.mode("append").parquet(landing)
        start(line_stream(spark, landing, 1), out, cp, DRAIN).awaitTermination()
    all_rows = [r for p in parts for r in p]
    return out, spark.createDataFrame(all_rows, SCHEMAS["log_lines"])


def batch_incidents(table):
    pos = ev.classify_positions(table)
    return match_resumes(ev.fault_events(pos), ev.resume_events(pos).select("asset_id", "resume_ts"))


@pytest.mark.parametrize("together", [False, True])
def test_stream_incidents_equal_batch_and_never_change(spark, tmp_path, together):
    parts = batches()
    out, table = replay(spark, tmp_path, jobs.start_incidents, [sum(parts, [])] if together else parts)
    got = jobs.read_incidents(spark, out, ended=True)
    want = batch_incidents(table).where("resume_ts IS NOT NULL")
    assert rows(got) == rows(want.select(*got.columns))
    # GNT_1 closes on the late resume at 09:00, not on the first one to arrive,
    # and the rewritten position never counts as a fault.
    closed = {r["cause"]: r["resume_ts"] for r in got.collect()}
    assert closed == {"GNT_1": T0 + dt.timedelta(hours=1), "GNT_2": T0 + dt.timedelta(hours=20)}
    assert rows(jobs.read_open_faults(spark, out).select("asset_id", "n_open")) == [("b", 1)]


def test_incidents_are_held_back_then_final(spark, tmp_path):
    # Made-up lines: the stream passes the fault's resume by over a week, and only
    # then an earlier resume arrives.
    line = lambda file, n, fetched, at, text: ("a", file, n, T0 + dt.timedelta(days=fetched), f"{stamp(T0 + dt.timedelta(days=at))} {text}")
    parts = [[line("g.log", 1, 0, 0, "ERROR (G_1) x")], [line("treatment.log", 1, 2, 2, "resume")],
             [line("g.log", 2, 8, 8, "ERROR (G_2) y")], [line("g.log", 3, 10, 10, "ERROR (G_3) z")],
             [line("treatment.log", 2, 11, 1, "resume")], [line("g.log", 4, 12, 0, "ERROR (G_4) late")]]
    seen = []

    def start(lines, out, cp, trigger):
        seen.append(len(jobs.read_incidents(spark, out).collect()))
        return jobs.start_incidents(lines, out, cp, trigger)
    out, _ = replay(spark, tmp_path, start, parts, stop=3)
    assert seen == [0, 0]
    final = {r["cause"]: r["resume_ts"] for r in jobs.read_incidents(spark, out).collect()}
    assert final == {"G_1": T0 + dt.timedelta(days=2), "G_4": T0 + dt.timedelta(days=1)}
    late = spark.read.parquet(out + "/too_late").collect()
    assert [(r["cause"], r["emitted_ts"], r["resume_ts"]) for r in late] == [
        ("G_1", T0 + dt.timedelta(days=2), T0 + dt.timedelta(days=1))]


def random_parts(seed):
    """Made-up fetches of three assets, many of them late, in fetch order."""
    rng = random.Random(seed)
    table = []
    for n in range(160):
        at = T0 + dt.timedelta(minutes=rng.randrange(12 * 24 * 60))
        fetched = at + dt.timedelta(minutes=rng.choice([1, 5, 60 * 24 * 3, 60 * 24 * 9]))
        file, text = rng.choice([("gantry.log", f"ERROR (C_{n % 4}) x"), ("treatment.log", "resume")])
        table.append((rng.choice("abc"), file, n, fetched, f"{stamp(at)} {text}"))
        if n % 7 == 0:
            table.append((*table[-1][:3], fetched + dt.timedelta(days=rng.randrange(9)), f"{stamp(at)} ERROR (X) rewritten"))
    table.sort(key=lambda r: r[3])
    cuts = sorted(rng.sample(range(1, len(table)), 4))
    return [table[a:b] for a, b in zip([0, *cuts], [*cuts, len(table)])]


def test_cause_pairs_add_up_over_batches(spark, tmp_path):
    # made-up faults a minute or so apart, in fetches that split the pairs
    rng = random.Random(4)
    faults = [(rng.choice("ab"), T0 + dt.timedelta(seconds=rng.randrange(9000)), f"C_{rng.randrange(4)}") for _ in range(120)]
    table = [(a, "g.log", n, T0 + dt.timedelta(days=1, minutes=n // 30), f"{stamp(t)} ERROR ({c}) x") for n, (a, t, c) in enumerate(faults)]
    parts = [table[k:k + 30] for k in range(0, 120, 30)]
    out, _ = replay(spark, tmp_path, jobs.start_cooccurrence, [*parts, table[:50]])
    want = {}
    for i, (a, t, c) in enumerate(faults):
        for b, u, d in faults[i + 1:]:
            if a == b and c != d and abs(t - u) <= dt.timedelta(minutes=5):
                n, last = want.get((a, min(c, d), max(c, d)), (0, t))
                want[a, min(c, d), max(c, d)] = n + 1, max(last, t, u)
    assert rows(jobs.read_cooccurrence(spark, out)) == sorted((*k, *v) for k, v in want.items())
    assert jobs.read_new_pairs(spark, out).select("batch_id").distinct().count() == 4


def test_hours_and_bursts_follow_late_faults_past_midnight(spark, tmp_path):
    # made-up faults of two assets every few minutes around midnight, in fetches that split the bursts
    rng = random.Random(5)
    night = T0.replace(hour=22)
    faults = [(rng.choice("ab"), night + dt.timedelta(seconds=rng.randrange(4 * 3600)), f"C_{rng.randrange(4)}") for _ in range(120)]
    table = [(a, "g.log", n, T0 + dt.timedelta(days=2, minutes=n // 30), f"{stamp(t)} ERROR ({c}) x") for n, (a, t, c) in enumerate(faults)]
    parts = [*(table[k:k + 40] for k in range(0, 120, 40)), table[:50]]
    (tmp_path / "hours").mkdir(), (tmp_path / "bursts").mkdir()
    hours, lines = replay(spark, tmp_path / "hours", jobs.start_hourly_counts, parts)
    found = ev.fault_events(ev.classify_positions(lines))
    want = found.groupBy("asset_id", F.date_trunc("HOUR", "event_ts")).agg(F.count("*"), F.countDistinct("cause"))
    assert rows(jobs.read_hourly_counts(spark, hours)) == rows(want)
    out, _ = replay(spark, tmp_path / "bursts", jobs.start_bursts, parts)
    want = rows(bursts(found, ["asset_id"]))
    assert rows(jobs.read_bursts(spark, out)) == want
    assert any(start.date() < end.date() for _, start, end, *_ in want)


@pytest.mark.parametrize("start", [jobs.start_hourly_counts, jobs.start_bursts])
def test_files_of_fault_tables_do_not_grow_with_the_fleet(spark, tmp_path, start):
    # made-up faults of 60 assets on one day
    faults = [(f"a{n}", "g.log", 1, T0 + dt.timedelta(days=1), f"{stamp(T0)} ERROR (C_1) x") for n in range(60)]
    out, _ = replay(spark, tmp_path, start, [faults])
    written = [p for p in (tmp_path / "out").rglob("part-*.parquet")]
    assert 2 <= len(written) <= 4


def test_stream_dedup_keeps_first_fetch(spark, tmp_path):
    out, table = replay(spark, tmp_path, jobs.start_line_dedup, batches())
    assert rows(jobs.read_line_dedup(spark, out)) == rows(ev.first_fetch(table))


@pytest.mark.parametrize("per_batch", [1, 6])
def test_stream_events_take_each_position_once_by_its_first_fetch(spark, tmp_path, per_batch):
    # Made-up fetches: a fault ten days late, a position rewritten at once, and
    # an event and a plain line rewritten 25 days later.
    day = lambda n: T0 + dt.timedelta(days=n)
    table = [("a", "gantry.log", 1, day(0), f"{stamp(T0)} INFO started"),
             ("a", "gantry.log", 1, day(1), f"{stamp(T0)} ERROR (GNT_1) rewritten"),
             ("a", "gantry.log", 2, day(1), f"{stamp(T0)} ERROR (GNT_2) axis"),
             ("a", "couch.log", 1, day(10), f"{stamp(T0)} ERROR (CP_1) late"),
             ("a", "gantry.log", 2, day(26), f"{stamp(T0)} ERROR (GNT_3) rewritten"),
             ("a", "gantry.log", 1, day(26), f"{stamp(T0)} ERROR (GNT_4) rewritten")]
    landing, out, cp = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "cp")
    for k in range(0, len(table), per_batch):
        spark.createDataFrame(table[k:k + per_batch], SCHEMAS["log_lines"]).coalesce(1).write.mode("append").parquet(landing)
    jobs.start_events(line_stream(spark, landing, 1), out, cp, DRAIN).awaitTermination()
    got = jobs.read_events(spark, out).select("kind", "file_name", "line_no", "cause", "ts")
    assert rows(got) == [("fault", "couch.log", 1, "CP_1", T0), ("fault", "gantry.log", 2, "GNT_2", T0)]


def test_seen_lines_take_a_bit_each(spark, tmp_path):
    # made-up lines of one file, fetched anew as it grows; every tenth is a fault
    fetch = lambda n, length: [("a", "g.log", k, T0 + dt.timedelta(days=n), f"{stamp(T0)} {'ERROR (C_1)' if k % 10 == 0 else 'INFO'} x")
                               for k in range(length)]
    out, _ = replay(spark, tmp_path, jobs.start_events, [fetch(1, 100), fetch(2, 300), fetch(3, 300)], stop=1)
    assert sorted(r["line_no"] for r in jobs.read_events(spark, out).collect()) == list(range(0, 300, 10))
    seen = spark.read.parquet(out + "/_seen").select("batch_id", "block", F.bit_count("bits").alias("n")).collect()
    assert len(seen) == 6 and sum(r["n"] for r in seen) == 300
