import re
from collections import Counter

from pyspark.sql import functions as F

from faultscope.llm import quality
from faultscope.llm.corpus import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    found = WORD.findall(text)
    windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_plain_python(spark, small, odd_docs):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for docs in (documents(spark, small).select("doc_id", "text"), odd_docs):
        got = Counter((r.doc_id, *(r[c] for c in columns)) for r in quality.ledger(docs).collect())
        assert got == Counter((r.doc_id, *expected(r.text)) for r in docs.collect())


def test_policies_and_ablations(spark):
    clean = " ".join(f"word{i}" for i in range(40))
    # made up: a clean text, a symbol-laden one, one that is too short and laden
    docs = spark.createDataFrame([(1, clean, 7), (2, clean.replace(" ", "*** "), 7), (3, "$$$ x", 7)],
                                 "doc_id bigint, text string, measures int")
    kept = quality.keep_good(docs)
    assert [tuple(r) for r in kept.collect()] == [(1, clean, 7)] and kept.columns == docs.columns
    lost = {r.rule: (r.failed, r.failed_alone) for r in quality.ablations(quality.ledger(docs), "v1").collect()}
    assert lost["symbols"] == (2, 1) and lost["few_words"] == (1, 0)
    assert quality.ledger(docs.filter(F.lit(False))).count() == 0
