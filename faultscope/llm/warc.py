"""Web archives of captured pages, and their index.

Pages become WARC records; a payload seen before is stored once and revisited.
Each archive file read back gives a run of captures sorted by URL key and time,
and the runs are merged, range by range, into one globally ordered index.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm.corpus import table
from faultscope.session import scratch_path, stored

REVISIT_BYTES = 100           # smaller payloads are stored each time
RECORDS_PER_FILE = 4000
SMALL_REPEATS = 1_000_000     # up to so many repeated payloads are broadcast
RANGE_CAPTURES = 100_000      # captures that one task merges
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
FIELDS = ("url_key", "captured_at", "page_id", "url", "record_type", "refers_to", "payload_bytes",
          "payload_digest", "file", "offset")
SCHEMA = ("url_key string, captured_at string, page_id bigint, url string, record_type string, refers_to bigint, "
          "payload_bytes bigint, payload_digest string, file string, offset bigint")


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes a record per row of ``pages`` (page_id, url, html, captured_at) to WARC files at ``path``.

    Among equal payloads of ``REVISIT_BYTES`` or more, the least page_id's is a
    response and the others revisit it.  A null html is an empty payload; a
    null url is left out.  Other columns are not read.
    """
    rows = pages.select("page_id", "url", "captured_at", F.coalesce("html", F.lit("")).alias("body")).select(
        "*", F.sha2("body", 256).alias("digest"), F.octet_length("body").alias("size"))
    again = stored(rows.where(F.col("size") >= REVISIT_BYTES).groupBy("digest")
                   .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeats")
    if again.count() <= SMALL_REPEATS:       # the payloads then stay where they are read
        again = F.broadcast(again)
    revisit = F.col("first").isNotNull() & (F.col("first") != F.col("page_id"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    block = F.when(revisit, F.lit("")).otherwise(F.concat(F.lit(HTTP), "body"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")), F.lit("")),
        line("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("Payload-Length", F.col("size")),
        F.when(revisit, line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block)), F.lit("\r\n"), block)
    # a record ends with two line ends, which the text writer puts after each row
    (rows.join(again, "digest", "left").select(record.alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def url_key(url: str) -> str:
    """A URL's sort key: host labels from the right, then the path, in lower case."""
    host, _, path = url.split("://", 1)[-1].partition("/")
    return (",".join(reversed(host.lower().removeprefix("www.").split("."))) + ")/" + path.lower()) if url else ""


def _captures(file: str, content: bytes) -> Iterator[tuple]:
    """The captures of one archive file in file order; responses' payloads are measured anew."""
    at = 0
    number = lambda urn: int(urn[10:-1]) if urn[10:-1] else None
    while at < len(content):
        body = content.index(b"\r\n\r\n", at) + 4
        head = dict(x.split(": ", 1) for x in content[at:body - 4].decode().split("\r\n")[1:])
        end = body + int(head["Content-Length"])
        size, digest = int(head["Payload-Length"]), head["WARC-Payload-Digest"].removeprefix("sha256:")
        if head["WARC-Type"] == "response":
            payload = content[content.index(b"\r\n\r\n", body) + 4:end]
            size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        url = head.get("WARC-Target-URI")
        refers = head.get("WARC-Refers-To")
        yield (url_key(url or ""), head["WARC-Date"], number(head["WARC-Record-ID"]), url, head["WARC-Type"],
               refers and number(refers), size, digest, file, at)
        at = end + 4


def _order(capture: tuple) -> tuple:
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0, capture[8], capture[9]


def _table(captures: list[tuple]) -> pa.Table:
    kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    columns = zip(*captures) if captures else [[]] * len(kinds)
    return pa.table({n: pa.array(c, k) for n, c, k in zip(FIELDS, columns, kinds)})


def _sorted_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, content in zip(batch.column(0), batch.column(1)):
            run = sorted(_captures(file.as_py(), content.as_py()), key=_order)
            if run:
                yield from _table(run).append_column("place", pa.array(range(len(run)), pa.int64())).to_batches()


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merges sorted runs with a loser tree: each inner node keeps the loser of
    its match, so a new head is played only against the losers on its way up."""
    k = len(runs)
    heads = [iter(r) for r in runs]
    done = (True,)
    take = lambda i: next(((False, _order(c), i, c) for c in heads[i]), done)
    losers: list = [None] * k

    def play(node: int) -> tuple[tuple, int]:
        if node >= k:
            return take(node - k), node - k
        a, b = play(2 * node), play(2 * node + 1)
        losers[node] = max(a, b)
        return min(a, b)
    if not k:
        return
    head, run = play(1)
    while head is not done:
        yield head[3]
        winner, node = (take(run), run), (run + k) // 2
        while node:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
            node //= 2
        head, run = winner


def _merge(part: int, rows: pa.Table) -> pa.Table:
    runs: dict[str, list[tuple]] = {}
    rows = rows.sort_by([("file", "ascending"), ("place", "ascending")])
    for capture in zip(*(rows[f].to_pylist() for f in FIELDS)):
        runs.setdefault(capture[8], []).append(capture)
    merged = _table(list(merge_runs(list(runs.values()))))
    return merged.append_column("part", pa.array([part] * len(merged), pa.int32())).append_column(
        "position", pa.array(range(len(merged)), pa.int64()))


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """The captures of all archives at ``path``, globally ordered by (part, position)
    along URL key, time and page."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    captures = stored(files.mapInArrow(_sorted_run, SCHEMA + ", place bigint"), "runs")
    # as many bounds as tasks, from a sample of some twenty captures a task
    total = captures.count()
    tasks = total // RANGE_CAPTURES + 1
    sample = sorted((r[0], r[1], r[2] or 0) for r in captures.sample(min(1.0, 20 * tasks / max(total, 1)), 7)
                    .select("url_key", "captured_at", "page_id").collect()) if tasks > 1 else []
    bounds = sample[len(sample) // tasks::max(1, len(sample) // tasks)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(*(batch.column(k).to_pylist() for k in range(3)))
            yield batch.append_column("part", pa.array([bisect_right(bounds, (u, t, p or 0)) for u, t, p in keys], pa.int32()))

    return (captures.mapInArrow(place, SCHEMA + ", place bigint, part int").groupBy("part")
            .applyInArrow(lambda key, rows: _merge(key[0].as_py(), rows), SCHEMA + ", part int, position bigint"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives all pages, reads the archives back and returns the merged index.

    The table has no capture times; ids stand in for them, one second apart."""
    path = scratch_path(spark, "warc")
    since = F.timestamp_seconds(F.lit(1_735_689_600) + F.coalesce("page_id", F.lit(0)))
    write_archives(table(spark, root, "pages").withColumn("captured_at", since), path)
    return capture_index(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                             "url_key", "captured_at", "part", "position")
