import random
import re
from collections import Counter

from faultscope.llm import jaccard_join
from faultscope.llm.corpus import documents


def brute(rows):
    sets = []
    for i, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets.append((i, frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset()))
    distinct = list({s for i, s in sets if s and i is not None})
    at = {s: k for k, s in enumerate(distinct)}
    holders = {}
    for k, s in enumerate(distinct):
        for t in s:
            holders.setdefault(t, []).append(k)
    root = list(range(len(distinct)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k
    for k, s in enumerate(distinct):
        for j, both in Counter(j for t in s for j in holders[t] if j > k).items():
            if 100 * both >= 80 * (len(s) + len(distinct[j]) - both):
                a, b = find(k), find(j)
                root[max(a, b)] = min(a, b)
    least = {}
    for i, s in sets:
        if s and i is not None:
            k = find(at[s])
            least[k] = min(i, least.get(k, i))
    return Counter((i, len(s), None if i is None else least[find(at[s])] if s else i) for i, s in sets)


def test_components_equal_brute_force(spark, small, odd_docs):
    for docs in (documents(spark, small).select("doc_id", "text"), odd_docs.select("doc_id", "text")):
        want = brute(map(tuple, docs.collect()))
        assert Counter(map(tuple, jaccard_join.similar_documents(docs).collect())) == want


def test_edited_copies_and_a_common_passage(spark, monkeypatch):
    # common tokens from a few documents on
    monkeypatch.setattr(jaccard_join, "BUCKET_TOKENS", 3000)
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(10**6)}"
    passage, rows = [word() for _ in range(60)], []
    for _ in range(12):
        base = [word() for _ in range(rng.choice((20, 60, 150)))]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rows += [" ".join(passage + [word() for _ in range(rng.randint(0, 40))]) for _ in range(1200)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    got = Counter(map(tuple, jaccard_join.similar_documents(docs).collect()))
    assert got == brute(enumerate(rows))


def test_no_rows(spark, odd_docs):
    assert jaccard_join.similar_documents(odd_docs.limit(0)).count() == 0
