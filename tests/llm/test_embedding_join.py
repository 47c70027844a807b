import math

import numpy as np

from faultscope.llm import embedding_join
from faultscope.llm.corpus import table


def brute(rows, cosine):
    usable = {}
    for i, v, label in rows:
        if i is None or label is None or not v or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            continue
        usable[i] = min(usable.get(i, (label, v)), (label, v))
    ids = sorted(usable)
    links = {i: set() for i in ids}
    groups = {}
    for i in ids:
        groups.setdefault((usable[i][0], len(usable[i][1])), []).append(i)
    for own in groups.values():
        x = np.array([usable[i][1] for i in own], float)
        x /= np.linalg.norm(x, axis=1)[:, None]
        for a, b in zip(*np.nonzero(x @ x.T >= cosine)):
            if a != b:
                links[own[a]].add(own[b])
    out = {}
    for i in {r[0] for r in rows}:
        seen, todo = {i}, [i]
        while todo:
            for j in links.get(todo.pop(), ()):
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        out[i] = (len(links.get(i, ())), min(seen) if i is not None else None)
    return out


def test_links_equal_brute_force(spark, data_dir, small, monkeypatch):
    monkeypatch.setattr(embedding_join, "CHUNK", 40)      # so that slabs are split
    for folder in (small, f"{data_dir}/sf0.01"):
        vectors = table(spark, folder, "embeddings")
        want = brute([(r.vec_id, r.embedding, r.label) for r in vectors.collect()], 0.93)
        got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_join.near_vectors(vectors).collect()}
        assert got == want


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.1], 1), (4, [0.0, 0.0], 1),
            (5, [nan, 1.0], 1), (6, None, 1), (7, [1.0, 0.0], None), (8, [1.0, None], 1), (9, [1.0, 0.0, 0.0], 1),
            (10, [], 1), (None, [1.0, 0.0], 1), (11, [1.0, 0.0], 2), (12, [float("inf"), 1.0], 1), (13, [3.0], 1), (14, [2.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_join.near_vectors(vectors).collect()}
    assert got == brute(rows, 0.93)
    assert embedding_join.near_vectors(vectors.limit(0)).count() == 0
