"""Log collection: listing log servers, choosing subsystem logs, storing lines.

The subsystem patterns are configuration (a few dozen rows at most); they
are read once and become literal regular expressions in the plan, so
matching them is a projection over the listing, not a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultscope.functions.text import is_history_file, is_log_file, minutes_between, snapshot_label
from faultscope.operators.events import POSITION, first_fetch, is_resume_source
from faultscope.session import scratch_path
from faultscope.sources import tables
from faultscope.sources.day_store import change_days, merge_files, read_days
from faultscope.sources.files import read_fetched_files, read_log_files
from faultscope.sources.store import materialize, write_parquet
from faultscope.sources.versions import replace_table

MAX_PATTERNS = 10_000
STORE_SCHEMA = ("asset_id string, file_name string, line_no bigint, line string, "
                "first_fetched_at timestamp_ntz, snapshot_day date, snapshot_label string")


def load_patterns(log_types: DataFrame) -> list[tuple[int, str]]:
    """The ``(type_id, pattern)`` list, refusing an unexpectedly large table."""
    if log_types.limit(MAX_PATTERNS + 1).count() > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} log type patterns")
    return sorted((r["type_id"], r["pattern"]) for r in log_types.select("type_id", "pattern").collect())


def matched_types(patterns: list[tuple[int, str]], file_name: str = "file_name") -> Column:
    """Sorted ids of the patterns found anywhere in the file name."""
    if not patterns:
        return F.array().cast("array<bigint>")
    hits = F.array(*[F.when(F.col(file_name).rlike(p), F.lit(i).cast("bigint")) for i, p in patterns])
    return F.array_sort(F.filter(hits, lambda x: x.isNotNull()))


def matches_any(patterns: list[tuple[int, str]], file_name: str = "file_name") -> Column:
    """Whether any pattern is found in the file name; true for an empty list."""
    if not patterns:
        return F.lit(True)
    test = None
    for _, p in patterns:
        hit = F.col(file_name).rlike(p)
        test = hit if test is None else test | hit
    return test


def select_log_types(files: DataFrame, patterns: list[tuple[int, str]]) -> DataFrame:
    """Log files of the listing whose names match a subsystem pattern."""
    logs = files.where(is_log_file("file_name") & ~F.col("path").endswith("/"))
    return (logs.select("asset_id", "file_name").distinct()
            .where(matches_any(patterns))
            .withColumn("matched_types", matched_types(patterns)))


def catalog(files: DataFrame, patterns: list[tuple[int, str]]) -> DataFrame:
    """Every listed path with its latest size and time and its roles."""
    latest = (files.groupBy("asset_id", "path")
              .agg(F.max_by(F.struct("file_name", "size", "modified", "listed_at"),
                            F.struct("listed_at", "file_id")).alias("_l")))
    is_dir = F.col("path").endswith("/")
    is_log = ~is_dir & is_log_file("file_name")
    return latest.select(
        "asset_id", "path", "_l.file_name", "_l.size", "_l.modified",
        F.col("_l.listed_at").alias("last_listed_at"),
        is_dir.alias("is_dir"), is_log.alias("is_log"),
        (is_log & matches_any(patterns)).alias("is_selected") if patterns else F.lit(False).alias("is_selected"),
        is_resume_source("file_name").alias("is_resume_source"),
        is_history_file("file_name").alias("is_history"))


def snapshot_lines(lines: DataFrame, patterns: list[tuple[int, str]]) -> DataFrame:
    """Lines of selected log files once per position, labelled with the day
    of their first fetch."""
    selected = lines.where(is_log_file("file_name") & matches_any(patterns))
    return (first_fetch(selected)
            .withColumn("snapshot_day", F.to_date("first_fetched_at"))
            .withColumn("snapshot_label", snapshot_label("snapshot_day"))
            .select(*POSITION, "line", "first_fetched_at", "snapshot_day", "snapshot_label"))


def ingest(lines: DataFrame, patterns: list[tuple[int, str]], store_path: str) -> DataFrame:
    """Add the positions that the store at ``store_path`` lacks, kept by day, and
    return the store.

    A stored position keeps its text and first fetch time, so a run on a later
    fetch or on the same input again changes nothing.  Where ``lines`` hold an
    earlier fetch of it, that one takes its place, and only the days that lose
    or gain such lines are written anew.
    """
    spark, found = lines.sparkSession, snapshot_lines(lines, patterns)
    stored = read_days(spark, store_path, STORE_SCHEMA)
    known = stored.select(*POSITION, F.col("first_fetched_at").alias("_known_at"), F.col("snapshot_day").alias("_known_day"))
    news = materialize(found.join(known, on=POSITION, how="left")
                       .where(F.col("_known_at").isNull() | (F.col("first_fetched_at") < F.col("_known_at"))),
                       scratch_path(spark, "new-lines"))
    corrected = news.where(F.col("_known_day").isNotNull())
    days = [r[0] for r in corrected.select("_known_day").distinct().collect()]
    rows = news.select(*stored.columns)
    if days:
        rows = rows.unionByName(stored.where(F.col("snapshot_day").isin(days))
                                .join(corrected.select(*POSITION), on=POSITION, how="left_anti"))
    change_days(rows, store_path, "snapshot_day", replaced=days)
    return read_days(spark, store_path, STORE_SCHEMA)


def ingest_listed(spark: SparkSession, src: str, listing: DataFrame, patterns: list[tuple[int, str]],
                  store_path: str, outcomes_path: str) -> DataFrame:
    """Store the lines of fetched log files and account for each file listed.

    ``listing`` comes from ``list_fetched_files`` over the same ``src``.  A file is
    ``stored`` with all its lines, or ``damaged`` or ``missing`` with none and the
    reason; the others go on.  The outcomes become the current version of the table
    at ``outcomes_path``.  Every run tries all files again, so one that failed is
    stored as soon as it is whole.
    """
    file = ["asset_id", "file_name"]
    chosen = is_log_file("file_name") & matches_any(patterns)
    read = materialize(read_fetched_files(spark, src, chosen), scratch_path(spark, "fetched-lines"))
    ends = read.where(F.col("line_no").isNull()).select(*file, "n_lines", "problem")
    gone, damaged = F.col("n_lines").isNull(), F.col("problem").isNotNull()
    outcomes = replace_table(
        listing.where(chosen).select(*file).distinct().join(ends, on=file, how="left")
        .select(*file, F.when(gone, "missing").when(damaged, "damaged").otherwise("stored").alias("outcome"),
                F.when(gone | damaged, 0).otherwise(F.col("n_lines")).cast("bigint").alias("n_lines"),
                F.when(gone, "gone or unreadable when it was to be read").otherwise(F.col("problem")).alias("reason")),
        outcomes_path)
    whole = outcomes.where(F.col("outcome") == "stored").select(*file)
    ingest(read.where(F.col("line_no").isNotNull()).join(whole, on=file, how="left_semi"), patterns, store_path)
    return outcomes


def merge_store_files(spark: SparkSession, store_path: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Merge the small files that frequent runs leave in the line store: per day
    its lines and its data files before and after.  Rows stay as they are."""
    return (merge_files(spark, store_path, STORE_SCHEMA, "snapshot_day", POSITION, target_bytes)
            .withColumnRenamed("n_rows", "n_lines"))


def _fetched_lines(spark: SparkSession, root: str) -> DataFrame:
    # Files that vanish or cannot be decoded between listing and reading are
    # skipped rather than failing the whole collection; other reads are not affected.
    return (spark.read.schema(tables.SCHEMAS["log_lines"]).option("ignoreMissingFiles", "true")
            .option("ignoreCorruptFiles", "true").parquet(tables.table_path(root, "log_lines")))


def log_file_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every listed path with its latest size and time and its roles."""
    return catalog(tables.log_files(spark, root), load_patterns(tables.log_types(spark, root)))


def log_type_selection(spark: SparkSession, root: str) -> DataFrame:
    """Listed log files matching any subsystem pattern, with the matches."""
    return select_log_types(tables.log_files(spark, root), load_patterns(tables.log_types(spark, root)))


def fetch_waits(files: DataFrame, lines: DataFrame, patterns: list[tuple[int, str]]) -> DataFrame:
    """Each listed change of a selected log file with the next fetch of that file.

    A fetch is booked under the latest change before it, so only the earliest
    fetch of each change leaves a task, however many lines a file has.
    """
    file = ["asset_id", "file_name"]
    selected = (is_log_file("file_name") & ~F.col("path").endswith("/") & matches_any(patterns)) if patterns else F.lit(False)
    changes = (files.where(selected & F.col("modified").isNotNull() & (F.coalesce("size", F.lit(1)) != 0))
               .select("asset_id", "path", "file_name", "modified").distinct())
    times = changes.groupBy(*file).agg(F.collect_set("modified").alias("times"))      # at most one per listing
    booked = (lines.select(*file, "fetched_at").distinct().join(times, on=file)
              .withColumn("modified", F.array_max(F.filter("times", lambda t: t <= F.col("fetched_at"))))
              .groupBy(*file, "modified").agg(F.min("fetched_at").alias("fetched_at")))
    later = Window.partitionBy(*file).orderBy(F.col("modified").desc())
    waits = (changes.select(*file, "modified").distinct().join(booked, on=[*file, "modified"], how="left")
             .withColumn("next_fetched_at", F.min("fetched_at").over(later)))
    return (changes.join(waits, on=[*file, "modified"])
            .select("asset_id", "path", "file_name", "modified", "next_fetched_at",
                    minutes_between("modified", "next_fetched_at").alias("wait_minutes")))


def collection_lag(spark: SparkSession, root: str) -> DataFrame:
    """How long each change of a selected log file waited for its next fetch;
    a change never fetched has no time."""
    return fetch_waits(tables.log_files(spark, root), tables.log_lines(spark, root),
                       load_patterns(tables.log_types(spark, root)))


def log_ingest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Lines of selected log files stored by first-fetch day."""
    patterns = load_patterns(tables.log_types(spark, root))
    return ingest(_fetched_lines(spark, root), patterns, scratch_path(spark, "log-snapshot"))


def log_collection(spark: SparkSession, root: str) -> DataFrame:
    """The collection job: catalog the listings, select log files by suffix
    and subsystem pattern, and store their fetched lines by day.

    Listings cover only some servers, so fetched lines are selected by the
    same name rules rather than by presence in a listing; the catalog is
    written beside the store for inspection.
    """
    run = scratch_path(spark, "log-collection")
    patterns = load_patterns(tables.log_types(spark, root))
    write_parquet(catalog(tables.log_files(spark, root), patterns), run + "/catalog")
    return ingest(_fetched_lines(spark, root), patterns, run + "/lines")


# Reference SQL (DuckDB) for the collection jobs.
LOG_TYPE_SELECTION_SQL = """
WITH f AS (SELECT DISTINCT asset_id, file_name FROM log_files
           WHERE file_name LIKE '%.log' AND NOT path LIKE '%/'),
m AS (SELECT f.asset_id, f.file_name, t.type_id FROM f JOIN log_types t ON regexp_matches(f.file_name, t.pattern))
SELECT asset_id, file_name, list_sort(list(type_id)) AS matched_types FROM m GROUP BY ALL
"""

LOG_FILE_CATALOG_SQL = """
WITH l AS (SELECT asset_id, path, arg_max({'file_name': file_name, 'size': size, 'modified': modified,
                                           'listed_at': listed_at}, (listed_at, file_id)) AS r
           FROM log_files GROUP BY ALL)
SELECT asset_id, path, r.file_name, r.size, r.modified, r.listed_at AS last_listed_at,
       path LIKE '%/' AS is_dir,
       NOT path LIKE '%/' AND r.file_name LIKE '%.log' AS is_log,
       NOT path LIKE '%/' AND r.file_name LIKE '%.log'
         AND EXISTS (SELECT 1 FROM log_types t WHERE regexp_matches(r.file_name, t.pattern)) AS is_selected,
       contains(r.file_name, 'treatment') AS is_resume_source,
       len(string_split(r.file_name, '.')) >= 3 AND string_split(r.file_name, '.')[-2] = 'event' AS is_history
FROM l
"""

LOG_INGEST_SNAPSHOT_SQL = """
WITH sel AS (SELECT * FROM log_lines WHERE file_name LIKE '%.log'
               AND EXISTS (SELECT 1 FROM log_types t WHERE regexp_matches(file_name, t.pattern))),
p AS (SELECT asset_id, file_name, line_no, arg_min(line, fetched_at) AS line, min(fetched_at) AS first_fetched_at
      FROM sel GROUP BY ALL)
SELECT *, CAST(first_fetched_at AS DATE) AS snapshot_day, strftime(first_fetched_at, '%Y-%b-%d') AS snapshot_label
FROM p
"""

LOG_COLLECTION_SQL = LOG_INGEST_SNAPSHOT_SQL

COLLECTION_LAG_SQL = """
WITH c AS (SELECT DISTINCT asset_id, path, file_name, modified FROM log_files
           WHERE file_name LIKE '%.log' AND NOT path LIKE '%/' AND modified IS NOT NULL AND (size IS NULL OR size <> 0)
             AND EXISTS (SELECT 1 FROM log_types t WHERE regexp_matches(file_name, t.pattern))),
f AS (SELECT DISTINCT asset_id, file_name, fetched_at FROM log_lines)
SELECT *, date_diff('microsecond', modified, next_fetched_at) / 6e7 AS wait_minutes
FROM (SELECT c.asset_id, c.path, c.file_name, c.modified, min(f.fetched_at) AS next_fetched_at
      FROM c LEFT JOIN f ON f.asset_id = c.asset_id AND f.file_name = c.file_name AND f.fetched_at >= c.modified
      GROUP BY ALL)
"""


def ingest_log_files(spark: SparkSession, src: str, patterns: list[tuple[int, str]], store_path: str) -> DataFrame:
    """Ingest raw log files copied as ``<src>/<asset>/<file>``: keep the
    selected log files and store their lines by day.  The copy time of each
    file stands for its fetch time; unreadable files are skipped."""
    return ingest(read_log_files(spark, src, skip_unreadable=True), patterns, store_path)
