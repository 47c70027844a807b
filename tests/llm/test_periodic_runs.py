import random
import re

from faultscope.llm.periodic_runs import periodic_runs, run_report


def plain_runs(words):
    """Every run by trying all periods at all places."""
    n, found = len(words), set()
    for q in range(1, n // 4 + 1):
        i = q
        while i < n:
            j = i
            while j < n and words[j] == words[j - q]:
                j += 1
            start, length = i - q, j - i + q
            stretch = words[start:j]
            smallest = next(p for p in range(1, q + 1) if all(a == b for a, b in zip(stretch, stretch[p:])))
            if length >= max(6, 4 * q) and smallest == q:
                found.add((start, length, q))
            i = max(j, i) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def check(spark, texts):
    rows = list(enumerate(texts))
    got = {r.doc_id: r for r in periodic_runs(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert len(got) == len(rows)
    for k, text in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        want = plain_runs(words)
        assert [tuple(r) for r in got[k].runs] == want, text
        assert got[k].collapsed == collapsed(words, want)
        assert got[k].n_words == len(words)


def test_runs_equal_those_of_trying_all_periods(spark):
    # texts made up for the test from few words, so that periods nest and touch
    rng = random.Random(5)
    texts = []
    for _ in range(600):
        letters = "ab" if rng.random() < 0.5 else "abcdé"
        parts = []
        for _ in range(rng.randint(1, 5)):
            part = [rng.choice(letters) for _ in range(rng.randint(1, 9))]
            parts += part * rng.randint(1, 7) + part[:rng.randint(0, len(part))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(parts))
    check(spark, texts)


def test_nested_runs(spark):
    inner = "a a a a a a a b"
    check(spark, [" ".join([inner] * 5), " ".join(["x y " * 6 + "z"] * 4), "a " * 5, "a " * 6, "a b " * 4, "a b c " * 4,
                  "  a b c d " * 3 + "a b c"])


def test_odd_texts(spark, odd_docs):
    wide = odd_docs.selectExpr("*", "1 as runs", "'x' as collapsed")
    got = periodic_runs(wide).collect()
    assert len(got) == odd_docs.count()
    by_id = {r.doc_id: r for r in got}
    assert by_id[1].runs == by_id[2].runs == by_id[3].runs == [] and by_id[1].collapsed == ""
    assert by_id[None].collapsed == "no id here at all"
    # the first 30,000 words repeat every 977
    assert [tuple(r) for r in by_id[8].runs] == [(0, 30_000, 977)]
    assert periodic_runs(odd_docs.limit(0)).count() == 0


def test_one_word_a_million_times(spark):
    docs = spark.range(1).selectExpr("id doc_id", "repeat('la ', 1000000) text")
    row = run_report(docs).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (1, 0, 1_000_000, 1, 1_000_000_000)


def test_report_takes_the_run_with_most_periods(spark):
    text = "x " + "a b " * 5 + "y " + "c " * 6 + "z " + "d " * 6
    row = run_report(spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string")).collect()
    assert row[0][1:6] == (3, 12, 6, 1, 6000)
    assert row[1][1:6] == (0, None, None, None, None)
