import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_keep_clean_documents(spark):
    text = lambda k, n=60: " ".join(f"word{k}x{i}" for i in range(n))
    rows = [(1, text(1), "en"), (2, text(1), "en"), (3, text(2) + " mail me.43@mail7.example.com", "en"), (4, "$ % # " * 30, "en"),
            (5, text(5).replace("word5x30", "other\nnew"), "en"), (None, text(6), "en")]        # made up
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang"], name
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {1, 3, 5, None} and kept[1] == text(1) and "me.43@mail7" not in kept[3]
