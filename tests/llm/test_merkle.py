import hashlib

import pytest

from faultscope.llm.merkle import build_manifest, verify

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string"


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def grow(hashes):
    """The top of a tree and, per lowest node, its siblings on the way there."""
    proofs, level = [[] for _ in hashes], [(h, [i]) for i, h in enumerate(hashes)]
    while len(level) > 1:
        up = []
        for k in range(0, len(level), 16):
            run = level[k:k + 16]
            for j, (_, below) in enumerate(run):
                for i in below:
                    proofs[i] += [(j, [h for h, _ in run])]
            up.append((H(*(h for h, _ in run)), [i for _, b in run for i in b]))
        level = up
    return level[0][0], proofs


def fold(start, proof):
    for j, run in proof:
        start = H(*run[:j], start, *run[j + 1:])
    return start


def expected(rows, now):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        own = sorted((r for r in rows if r[1] == s), key=lambda r: r[0])
        trees[s] = own, *grow([leaf(r) for r in own])
    root, above = grow([trees[s][1] for s in sources])
    out = {}
    for k, s in enumerate(sources):
        own, top, proofs = trees[s]
        for r, proof in zip(own, proofs):
            whole = proof + above[k]
            folded = fold(leaf(now[r[0]]), whole)
            siblings = [h for j, run in whole for i, h in enumerate(run) if i != j]
            out[r[0]] = (r[0], leaf(r), top, root, H(*siblings), folded, folded == root)
    return out


@pytest.mark.parametrize("n, sources", [(1, 1), (16, 1), (17, 1), (700, 3), (120, 40)])
def test_manifest_equals_one_built_by_hand(spark, n, sources):
    # documents made up for the test: one source holds over half of them, one has no name
    names = [None, "Zoo", "a", "é"] + [f"s{i}" for i in range(sources)]
    rows = [(7 * i % 1009, names[0 if i % 2 and sources > 1 else i % sources], None if i % 5 else "en", i, f"Text {i}")
            for i in range(n)]
    now = {r[0]: (*r[:4], r[4].lower()) if r[0] % 3 == 0 else r for r in rows}
    docs = spark.createDataFrame(rows, SCHEMA)
    got = verify(build_manifest(docs), spark.createDataFrame(list(now.values()), SCHEMA)).collect()
    assert {r.doc_id: tuple(r) for r in got} == expected(rows, now)


def test_odd_rows(spark):
    rows = [(1, "s", None, 1, None), (1, "s", None, 1, None), (None, None, None, None, None), (2, "s", "en", 3, "x" * 100_000)]
    wide = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as leaf", "2 as parent", "3 as tree", "4 as hash")
    manifest = build_manifest(wide)
    got = verify(manifest, wide.union(wide.selectExpr("99", "source", "lang", "n_chars", "text", "1", "2", "3", "4").limit(1))).collect()
    assert sorted((r.doc_id or 0, r.verified) for r in got) == [(0, True), (1, True), (1, True), (2, True), (99, False)]
    assert next(r for r in got if r.doc_id == 99).leaf is None


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    manifest = build_manifest(docs)
    assert manifest.root is None and verify(manifest, docs).count() == 0
