import hashlib
import random
from collections import Counter

from faultscope.llm import warc
from faultscope.llm.corpus import table


def test_loser_tree_merges_runs():
    rng = random.Random(2)
    for k in range(30):
        runs = [sorted((rng.choice("abc"), "t", rng.randrange(9), "", "", None, 0, "", str(i), j) for j in range(rng.randrange(8)))
                for i in range(k % 9)]
        runs = [sorted(r, key=warc._order) for r in runs]
        assert list(warc.merge_runs(runs)) == sorted((c for r in runs for c in r), key=warc._order)


def test_archives_round_trip(spark, data_dir, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_CAPTURES", 60)
    for folder in ("sf0.001", "odd"):
        pages = table(spark, f"{data_dir}/{folder}", "pages").collect()
        first = {}
        for r in pages:
            if r.page_id is not None:
                body = r.html or ""
                first[body] = min(r.page_id, first.get(body, r.page_id))
        want = Counter()
        for r in pages:
            raw = (r.html or "").encode()
            again = len(raw) >= 100 and r.page_id is not None and first[r.html or ""] != r.page_id
            want[r.page_id, len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if again else "response",
                 first[r.html or ""] if again else None] += 1
        got = warc.archived_pages(spark, f"{data_dir}/{folder}").orderBy("part", "position").collect()
        assert Counter(tuple(r)[:5] for r in got) == want
        order = [(r.url_key, r.captured_at, r.page_id or 0) for r in got]
        assert order == sorted(order)


def test_separators_in_a_payload_and_no_rows(spark):
    html = "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n" * 9 + "é"
    pages = spark.sql("select 1L page_id, 'http://x/ y' url, timestamp'2025-01-01 00:00:00' captured_at").selectExpr("*", f"'{html}' html")
    for rows in (pages, pages.limit(0)):
        path = warc.scratch_path(spark, "warc-test")
        warc.write_archives(rows, path)
        found = warc.capture_index(spark, path).collect()
        assert [r.payload_digest for r in found] == [hashlib.sha256(html.encode()).hexdigest()] * rows.count()
