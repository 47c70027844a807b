"""Laws of the history-store jobs: reruns add nothing, merges are stable."""

import datetime as dt
from faultscope.operators.graph import connected_components
from faultscope.operators.intervals import merge_intervals
from faultscope.plans import logs
from tests.conftest import rows


def test_interval_merge_matches_a_sweep(spark, small):
    closed = logs.closed_incidents(spark, small)
    got = rows(merge_intervals(closed, ["asset_id"]).select("asset_id", "start_ts", "end_ts", "n_incidents"))
    by_asset = {}
    for r in closed.select("asset_id", "event_ts", "resume_ts").collect():
        by_asset.setdefault(r[0], []).append((r[1], r[2]))
    want = []
    for asset, spans in by_asset.items():
        spans.sort()
        cur = None
        for s, e in spans:
            if cur and s <= cur[1]:
                cur = [cur[0], max(cur[1], e), cur[2] + 1]
            else:
                if cur:
                    want.append((asset, cur[0], cur[1], cur[2]))
                cur = [s, e, 1]
        want.append((asset, cur[0], cur[1], cur[2]))
    assert got == sorted(want, key=lambda r: [(x is None, str(x)) for x in r])


def test_connected_components_small_graph(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcdefg"], "node string")
    edges = spark.createDataFrame([("b", "c"), ("c", "d"), ("a", "d"), ("f", "g")], "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "f", "g": "f"}


def test_bursts_match_a_sweep(spark, small):
    from faultscope.operators.intervals import bursts

    faults = logs.fault_events(spark, small)
    got = rows(bursts(faults, ["asset_id"]).select("asset_id", "start_ts", "end_ts", "n_faults"))
    by_asset = {}
    for r in faults.select("asset_id", "event_ts").collect():
        by_asset.setdefault(r[0], []).append(r[1])
    want = []
    for asset, times in by_asset.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() >= 600:
                want.append((asset, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        want.append((asset, start, prev, n))
    assert got == sorted(want, key=lambda r: [(x is None, str(x)) for x in r])


def test_components_of_a_long_path_and_a_hub(spark):
    path = [(k, k + 1) for k in range(100, 140)]
    hub = [(7, k) for k in range(1000, 1200)] + [(1100, 1)]
    edges = spark.createDataFrame(path + hub + [(5, 5)], "src bigint, dst bigint")
    nodes = spark.createDataFrame([(k,) for k in (5, 7, 1, 1199, 100, 139)], "node bigint")
    got = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert got == {5: 5, 7: 1, 1: 1, 1199: 1, 100: 100, 139: 100}
