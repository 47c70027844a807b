import random
from collections import Counter

from faultscope.llm import line_dedup
from faultscope.llm.corpus import documents


def alike(a, b):
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1:
        return False
    k = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def brute(rows):
    seen, drops, out = [], set(), []
    for i, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        for k, line in enumerate((text or "").split("\n")):
            w = line.split()
            if w:
                if any(w == x or min(len(w), len(x)) >= 5 and alike(w, x) for x in seen):
                    drops.add((i, text, k))
                seen.append(w)
    for i, text in rows:
        gone = [k for k in range((text or "").count("\n") + 1) if (i, text, k) in drops]
        left = None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone)
        out.append((i, left, len(gone)))
    return Counter(out)


def test_edited_lines_equal_brute_force(spark, odd_docs):
    rng = random.Random(8)
    bases = [[rng.choice("abcdefgh") * 2 for _ in range(rng.randint(3, 9))] for _ in range(25)]
    texts = []
    for _ in range(150):
        lines = []
        for _ in range(rng.randint(0, 6)):
            w = list(rng.choice(bases))
            for _ in range(rng.randint(0, 2)):
                k = rng.randrange(len(w))
                w[k:k + rng.randint(0, 1)] = [rng.choice("xyz")] * rng.randint(0, 1)
            lines.append(" ".join(w))
        texts.append("\n".join(lines))
    rows = list(enumerate(texts))
    got = Counter(map(tuple, line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()))
    assert got == brute(rows)
    odd = odd_docs.select("doc_id", "text")
    assert Counter(map(tuple, line_dedup.dedup_lines(odd).collect())) == brute(list(map(tuple, odd.collect())))


def test_columns_stay_and_copies_go(spark):
    text = "a b c d e f\nshort"
    docs = spark.createDataFrame([(1, text, "x", 5), (2, "a b c d e f", "y", 6), (3, "", "z", 7)],
                                 "doc_id bigint, text string, dropped string, row int")
    left = line_dedup.without_repeats(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect())) == [(1, text, "x", 5), (3, "", "z", 7)]
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


def test_short_lines_match_whole(spark):
    rows = [(1, "All rights reserved.\n\na b c d e f"), (2, "a b c d e f\n\nAll  rights reserved."), (3, "All rights\nreserved.")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(map(tuple, line_dedup.dedup_lines(docs).collect())) == [(1, rows[0][1], 0), (2, "", 2), (3, rows[2][1], 0)]
    assert sorted(r.doc_id for r in line_dedup.without_repeats(docs).collect()) == [1, 3]
