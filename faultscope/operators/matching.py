"""Pairing faults with resumes.

``match_resumes`` is a forward as-of join: each fault takes the earliest resume
of its asset strictly later than the fault.  Spark has no as-of join and a
theta join would be quadratic per asset, so the match is written as two
windows over time buckets:

1. Faults and resumes of one ``(asset, bucket)`` are ordered newest first and
   a running minimum of resume times gives each fault its in-bucket match.
2. A small table with one row per bucket (its first resume), windowed per
   asset over its buckets, gives the first resume of any later bucket; it
   fills faults whose bucket holds no later resume.

No window partition holds more than one bucket of one asset, so a hot asset
is spread over as many tasks as it has buckets, and the per-asset window runs
over one row per bucket, which grows with the time span, not the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultscope.functions.text import MICROS_PER_MINUTE, epoch_micros, minutes_between

_FAULT, _RESUME = 0, 1


def _bucket(ts: str, unit: str):
    return F.date_trunc(unit, F.col(ts))


def match_resumes(faults: DataFrame, resumes: DataFrame, keys: list[str] | None = None,
                  fault_ts: str = "event_ts", resume_ts: str = "resume_ts",
                  bucket_unit: str = "DAY") -> DataFrame:
    """Attach to each fault ``resume_ts``: the least resume time of the same
    keys strictly after ``fault_ts`` (null when none), and ``downtime`` in
    minutes.  All fault columns are kept."""
    keys = keys or ["asset_id"]
    fault_cols = faults.columns
    f = faults.select(*fault_cols, F.col(fault_ts).alias("_t"),
                      _bucket(fault_ts, bucket_unit).alias("_b"),
                      F.lit(_FAULT).alias("_kind"), F.lit(None).cast("timestamp_ntz").alias("_r"))
    r = resumes.select(*keys, F.col(resume_ts).alias("_t")).where(F.col("_t").isNotNull())
    r = r.select(*keys, "_t", _bucket("_t", bucket_unit).alias("_b"),
                 F.lit(_RESUME).alias("_kind"), F.col("_t").alias("_r"))
    payload = [c for c in fault_cols if c not in keys]
    for c in payload:
        r = r.withColumn(c, F.lit(None).cast(faults.schema[c].dataType))
    both = f.unionByName(r)

    newest_first = (Window.partitionBy(*keys, "_b")
                    .orderBy(F.col("_t").desc(), F.col("_kind").asc())
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    windowed = both.withColumn("_in", F.min("_r").over(newest_first))

    # One row per (keys, bucket), aggregated from the windowed rows, which are
    # already partitioned by (keys, bucket): no second pass over the inputs.
    buckets = (windowed.groupBy(*keys, "_b")
               .agg(F.min("_r").alias("_first"), F.max(F.col("_kind") == _FAULT).alias("_has_fault")))
    later_buckets = (Window.partitionBy(*keys).orderBy(F.col("_b").desc())
                     .rowsBetween(Window.unboundedPreceding, -1))
    next_bucket = (buckets.withColumn("_next", F.min("_first").over(later_buckets))
                   .where(F.col("_has_fault"))
                   .select(*keys, "_b", "_next"))

    # A null-safe key comparison adds no inferred not-null filter to one side,
    # so both sides keep the same plan and share one scan of the inputs.
    left = windowed.where(F.col("_kind") == _FAULT)
    right = next_bucket.select(*[F.col(k).alias(f"_nb_{k}") for k in [*keys, "_b"]], "_next")
    cond = [left[k].eqNullSafe(right[f"_nb_{k}"]) for k in [*keys, "_b"]]
    matched = left.join(right, on=cond, how="left").drop(*[f"_nb_{k}" for k in [*keys, "_b"]])
    return (matched
            .withColumn(resume_ts, F.coalesce("_in", "_next"))
            .withColumn("downtime", minutes_between(fault_ts, resume_ts))
            .select(*fault_cols, resume_ts, "downtime"))


def resume_candidates(faults: DataFrame, resumes: DataFrame, horizon_hours: int = 24,
                      keys: list[str] | None = None, fault_ts: str = "event_ts",
                      resume_ts: str = "resume_ts") -> DataFrame:
    """Every distinct later resume time within ``horizon_hours`` of each fault.

    Resume times are bucketed by the horizon, so each fault meets only the
    resumes of its own bucket and the next one through an equi-join on
    ``(keys, bucket)``, never all resumes of its asset.  A busy asset has far more
    pairs than rows, so times become numbers before the join.
    """
    keys = keys or ["asset_id"]
    span = horizon_hours * 3600 * 1_000_000
    bucket_of = lambda micros: F.floor(F.col(micros) / F.lit(span))
    r = (resumes.where(F.col(resume_ts).isNotNull())
         .select(*keys, resume_ts).distinct()
         .withColumn("_r", epoch_micros(resume_ts)).withColumn("_b", bucket_of("_r")))
    f = (faults.withColumn("_t", epoch_micros(fault_ts)).withColumn("_b0", bucket_of("_t"))
         .withColumn("_b", F.explode(F.array(F.col("_b0"), F.col("_b0") + 1)))
         .drop("_b0"))
    gap = F.col("_r") - F.col("_t")
    return (f.join(r, on=[*keys, "_b"], how="inner").where((gap > 0) & (gap <= F.lit(span)))
            .select(*faults.columns, resume_ts, (gap / F.lit(MICROS_PER_MINUTE)).alias("gap_minutes")))
