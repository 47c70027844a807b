"""Tables kept by day and changed a few days at a time.

Every write puts its rows into new folders, one for each day, below ``days``.  A
commit, written last, lists the folders that make up the table, so readers see a
change as a whole or not at all, and a job that dies half-way changes nothing.
Folders that no commit uses any more stay until the store's owner deletes them;
``unused_folders`` lists them.  One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultscope.sources.store import read_written, write_parquet
from faultscope.sources.versions import latest_commit, write_commit

COMMIT_SCHEMA = "version bigint, folders array<string>"


def _folders(spark: SparkSession, path: str) -> tuple[int, list[str]]:
    latest = latest_commit(spark, path, COMMIT_SCHEMA)
    return (latest["version"], latest["folders"]) if latest else (0, [])


def read_days(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty before its first write; filters on the day
    column leave the other days' files unread."""
    folders = _folders(spark, path)[1]
    if not folders:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", path + "/days")
            .parquet(*[f"{path}/days/{folder}" for folder in folders])
            .select(*StructType.fromDDL(schema).fieldNames()))


def change_days(rows: DataFrame, path: str, day: str, replaced: Iterable = ()) -> None:
    """Add ``rows``, which may read the table itself, and in the same step drop
    what the table held for the ``replaced`` days.  Nothing to do, no commit."""
    spark, run = rows.sparkSession, "r" + uuid.uuid4().hex[:12]
    write_parquet(rows.withColumn("run", F.lit(run)), path + "/days", partition_by=[day, "run"], mode="append")
    written = read_written(spark, f"{path}/days/{day}=*/run={run}", rows.schema, base=path + "/days")
    added = [] if written is None else [f"{day}={r[0]}/run={run}" for r in written.select(day).distinct().collect()]
    gone = tuple(f"{day}={d}/" for d in replaced)
    if added or gone:
        version, before = _folders(spark, path)
        kept = [folder for folder in before if not folder.startswith(gone)]
        write_commit(spark, path, (version + 1, sorted(kept + added)), COMMIT_SCHEMA)


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders below ``path`` that hold data of replaced days or of runs cut
    short; they may be deleted once no reader or writer is at work."""
    used = set(_folders(spark, path)[1])
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path + "/days")
    parts = F.split("path", "/")
    folders = files.select(F.concat_ws("/", F.element_at(parts, -3), F.element_at(parts, -2))).distinct()
    return sorted(f"{path}/days/{r[0]}" for r in folders.collect() if r[0] not in used)


def _file_sizes(stored: DataFrame, day: str, target: int) -> DataFrame:
    """Per day its rows, files and bytes, and whether its files are merged."""
    files = (stored.select(day, "_metadata.file_path", "_metadata.file_size").groupBy(day, "file_path", "file_size")
             .agg(F.count(F.lit(1)).alias("n")))
    merged = (F.col("files") == 1) | ((F.col("bytes") > target) & (F.col("small") <= 1))
    return (files.groupBy(day).agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"),
                                   F.count_if(F.col("file_size") < target / 2).alias("small"))
            .withColumn("merged", merged))


def merge_files(spark: SparkSession, path: str, schema: str, day: str, spread: list[str], target: int) -> DataFrame:
    """Merge small files until each day has one file, or files of about
    ``target`` bytes with at most one under half of that; rows stay as they are.

    Only days that are not so yet are rewritten, their rows spread over the new
    files by a hash of the ``spread`` columns.  Merged files compress better, so a
    day may turn out smaller than planned and is then merged once more into fewer
    files.  Returns per day ``n_rows, files_before, files_after``.
    """
    sizes = lambda: {r[day]: r for r in _file_sizes(read_days(spark, path, schema), day, target).collect()}   # one row a day
    if not _folders(spark, path)[1]:
        return spark.createDataFrame([], f"{day} date, n_rows bigint, files_before bigint, files_after bigint")
    before = after = sizes()
    planned: dict = {}
    while todo := [r for r in after.values() if not r["merged"]]:
        slots, first = [], 0
        for r in todo:
            files = min(-(-r["bytes"] // target), planned.get(r[day], r["files"]) - 1)
            planned[r[day]] = files = max(files, 1)
            slots.append((r[day], first, files))
            first += files
        stored = read_days(spark, path, schema)
        plan = spark.createDataFrame(slots, f"{day} date, _first int, _files int")
        slot = F.col("_first") + F.pmod(F.xxhash64(*spread), F.col("_files")).cast("int")
        rows = (stored.where(F.col(day).isin([s[0] for s in slots])).join(F.broadcast(plan), day)
                .repartitionById(first, slot).select(*stored.columns))
        change_days(rows, path, day, replaced=[s[0] for s in slots])
        after = sizes()
    return spark.createDataFrame([(d, r["n_rows"], r["files"], after[d]["files"]) for d, r in before.items()],
                                 f"{day} date, n_rows bigint, files_before bigint, files_after bigint")
