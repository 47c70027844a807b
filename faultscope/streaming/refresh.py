"""The scheduled refresh: every minute, take the newly fetched lines, extract
and merge incidents, refit the touched series and replace the report.

It is one Structured Streaming query with a one-minute processing-time
trigger.  Its checkpoint records which input files were processed and the
matching state, so a restart continues with the first unprocessed file;
each batch step is idempotent and retried once on failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultscope.streaming import jobs

EVERY_MINUTE = {"processingTime": "1 minute"}


def start_refresh(lines: DataFrame, store: DataFrame, out: str, checkpoint: str,
                  trigger: dict | None = None, initialise: bool = True) -> StreamingQuery:
    """Start the refresh over the line stream ``lines``.

    ``store`` is the stored incident history; with ``initialise`` it seeds the
    merged history and the estimates under ``out`` (a restart passes ``False``).
    """
    if initialise:
        jobs.init_history(store, out)
    return jobs.start_estimates(lines, out, checkpoint, trigger or EVERY_MINUTE)


def refreshed_estimates(spark: SparkSession, out: str) -> DataFrame:
    """The current estimates, flagging the one latest row reported."""
    estimates = jobs.read_estimates(spark, out)
    latest = jobs.newest(estimates).select("asset_id", "cause", F.lit(True).alias("is_latest"))
    return estimates.join(latest, ["asset_id", "cause"], "left").select(
        "asset_id", "cause", "last_event_ts", "estimate", F.coalesce("is_latest", F.lit(False)).alias("is_latest"))
