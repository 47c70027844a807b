"""Jobs over the incident history CSV rows: reading, checks and the per-series model.

Every function takes a session and the folder holding the tables and returns
a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.operators import estimate as est
from faultscope.operators.history import (
    HISTORY_KEYS,
    HISTORY_ORDER,
    history_rejects,
    out_of_order_rows,
    read_history,
    select_history_files,
)
from faultscope.operators.series import trailing_mean as add_trailing_mean
from faultscope.plans.sql_common import HISTORY_READ_CTE
from faultscope.session import scratch_path
from faultscope.sources import tables
from faultscope.sources.files import read_history_csv, write_history_csv
from faultscope.sources.store import materialize

WINDOW = 5
HOLDOUT_RATIO = 0.75


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_history(tables.history_rows(spark, root))


def numbered_history(spark: SparkSession, root: str) -> DataFrame:
    """Usable history rows with their 1-based ``position`` in the series."""
    return est.with_positions(_history(spark, root), HISTORY_KEYS, HISTORY_ORDER, "event_ts")


def windowed_history(spark: SparkSession, root: str, window: int = WINDOW) -> DataFrame:
    return est.windowed(numbered_history(spark, root), HISTORY_KEYS, "downtime", window)


def history_file_selection(spark: SparkSession, root: str) -> DataFrame:
    """Which history CSV files hold incident histories, and of which cause."""
    return select_history_files(tables.history_rows(spark, root))


def history_read(spark: SparkSession, root: str) -> DataFrame:
    """Typed, usable history rows; unreadable times or downtimes are dropped."""
    return _history(spark, root)


def history_validation(spark: SparkSession, root: str) -> DataFrame:
    """History rows set aside because their time or downtime cannot be read,
    written to a quarantine table and returned from it."""
    return materialize(history_rejects(tables.history_rows(spark, root)), scratch_path(spark, "history-rejects"))


def history_order_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows of a file not later than an earlier row, such as a tail appended twice."""
    return out_of_order_rows(_history(spark, root))


def history_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Typed history written as one CSV folder per cause and read back."""
    path = scratch_path(spark, "history-csv")
    write_history_csv(_history(spark, root), path)
    return read_history_csv(spark, path)


def history_series_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per series: rows, files, time range, downtime statistics, estimability."""
    return (_history(spark, root).groupBy(*HISTORY_KEYS)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("file_name").alias("n_files"),
                 F.min("event_ts").alias("first_event_ts"),
                 F.max("event_ts").alias("last_event_ts"),
                 F.avg("downtime").alias("mean_downtime"),
                 F.max("downtime").alias("max_downtime"))
            .withColumn("estimable", F.col("n_rows") > WINDOW))


def previous_downtime(spark: SparkSession, root: str) -> DataFrame:
    """Every history row with the downtime of the row before it in its series."""
    numbered = numbered_history(spark, root)
    return (est.with_previous(numbered, HISTORY_KEYS, "downtime", "prev_downtime")
            .select("asset_id", "cause", "file_name", "row_no", "event_ts", "downtime", "prev_downtime"))


def trailing_mean(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a full window of five earlier downtimes, and their mean."""
    return (windowed_history(spark, root)
            .select("asset_id", "cause", "file_name", "row_no", "position", "event_ts",
                    "downtime", "trailing_mean"))


def train_prefix(spark: SparkSession, root: str, ratio: float = HOLDOUT_RATIO) -> DataFrame:
    """Which windowed rows form each series' training prefix for ``ratio``."""
    return (est.train_flags(windowed_history(spark, root), WINDOW, ratio)
            .select("asset_id", "cause", "file_name", "row_no", "k", "m", "is_train"))


def downtime_models(spark: SparkSession, root: str) -> DataFrame:
    """The guarded least-squares line of each series."""
    return est.fit_lines(windowed_history(spark, root), HISTORY_KEYS)


def _fitted(spark: SparkSession, root: str) -> DataFrame:
    rows = windowed_history(spark, root)
    models = est.fit_lines(rows, HISTORY_KEYS)
    return (rows.join(models, on=HISTORY_KEYS, how="inner")
            .withColumn("fitted", est.fitted_value("trailing_mean"))
            .withColumn("residual", F.col("downtime") - F.col("fitted")))


def fitted_downtimes(spark: SparkSession, root: str) -> DataFrame:
    """Every windowed row scored by its series' line, with the residual."""
    return _fitted(spark, root).select("asset_id", "cause", "file_name", "row_no", "fitted", "residual")


def downtime_anomalies(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """Rows whose residual exceeds ``threshold`` residual standard deviations."""
    fitted = _fitted(spark, root)
    spread = fitted.groupBy(*HISTORY_KEYS).agg(F.stddev_pop("residual").alias("sd"))
    return (fitted.join(spread, on=HISTORY_KEYS, how="inner")
            .where((F.col("sd") > 0) & (F.abs("residual") > F.lit(threshold) * F.col("sd")))
            .select("asset_id", "cause", "file_name", "row_no", "residual",
                    (F.col("residual") / F.col("sd")).alias("z")))


def model_fit_quality(spark: SparkSession, root: str) -> DataFrame:
    """R squared and residual spread of each series' line on its training rows."""
    quality = _fitted(spark, root).groupBy(*HISTORY_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("residual") * F.col("residual")).alias("_sse"),
        F.var_pop("downtime").alias("_var_y"),
        F.stddev_pop("residual").alias("resid_sd"))
    r2 = F.when(F.col("_var_y") > 0, 1 - F.col("_sse") / (F.col("_var_y") * F.col("n")))
    return quality.select(*HISTORY_KEYS, "n", r2.alias("r2"), "resid_sd")


def latest_per_cause(spark: SparkSession, root: str) -> DataFrame:
    """The last usable row of every series with its trailing mean, if any."""
    numbered = numbered_history(spark, root)
    rows = add_trailing_mean(numbered, HISTORY_KEYS, "downtime", WINDOW)
    return (rows.where(F.col("position") == F.col("series_rows"))
            .select("asset_id", "cause", "event_ts", "date_text", "downtime",
                    F.col("series_rows").alias("n_rows"), "trailing_mean"))


def estimates_from(rows: DataFrame, window: int = WINDOW) -> DataFrame:
    """The estimate of each series' latest fault from raw history CSV rows."""
    numbered = est.with_positions(read_history(rows), HISTORY_KEYS, HISTORY_ORDER, "event_ts")
    return est.latest_estimates(est.windowed(numbered, HISTORY_KEYS, "downtime", window), HISTORY_KEYS,
                                ["event_ts", "date_text"])


def estimates(spark: SparkSession, root: str, window: int = WINDOW) -> DataFrame:
    """Per series, the estimated downtime of its latest fault (window rows)."""
    return estimates_from(tables.history_rows(spark, root), window)


def downtime_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Estimated downtime of each series' latest fault: the flagship estimate."""
    return estimates(spark, root).select("asset_id", "cause", "event_ts", "date_text", "estimate")


def estimate_holdout(spark: SparkSession, root: str, ratio: float = HOLDOUT_RATIO) -> DataFrame:
    """Backtest: fit on the first ``ratio`` of windowed rows, score the rest."""
    rows = est.train_flags(windowed_history(spark, root), WINDOW, ratio)
    models = est.fit_lines(rows, HISTORY_KEYS, train=F.col("is_train"))
    test = (rows.where(~F.col("is_train")).join(models, on=HISTORY_KEYS, how="inner")
            .withColumn("_err", F.col("downtime") - est.fitted_value("trailing_mean")))
    return (test.groupBy(*HISTORY_KEYS)
            .agg(F.first("n").alias("n_train"),
                 F.count(F.lit(1)).alias("n_test"),
                 F.avg(F.abs("_err")).alias("mae"),
                 F.sqrt(F.avg(F.col("_err") * F.col("_err"))).alias("rmse"),
                 F.avg(F.abs(F.col("downtime") - F.col("trailing_mean"))).alias("baseline_mae")))


def estimate_window_sweep(spark: SparkSession, root: str, windows: tuple[int, ...] = (3, 5, 10)) -> DataFrame:
    """Latest-downtime estimates for several trailing window lengths."""
    numbered = numbered_history(spark, root)
    out = None
    for w in windows:
        rows = est.windowed(numbered, HISTORY_KEYS, "downtime", w)
        part = (est.latest_estimates(rows, HISTORY_KEYS, [])
                .select(*HISTORY_KEYS, F.lit(w).cast("bigint").alias("w"), "n_train", "estimate"))
        out = part if out is None else out.unionByName(part)
    return out


def downtime_forecast_rollforward(spark: SparkSession, root: str, steps: int = 3) -> DataFrame:
    """Forecast the next ``steps`` downtimes, feeding each forecast back into
    the trailing mean of the last five values."""
    numbered = numbered_history(spark, root)
    rows = est.windowed(numbered, HISTORY_KEYS, "downtime", WINDOW)
    models = est.fit_lines(rows, HISTORY_KEYS)
    tail = (numbered.where(F.col("position") > F.col("series_rows") - WINDOW)
            .groupBy(*HISTORY_KEYS)
            .agg(F.array_sort(F.collect_list(F.struct("position", "downtime"))).alias("_tail")))
    series = tail.join(models, on=HISTORY_KEYS, how="inner")
    values = [F.col("_tail")[i]["downtime"] for i in range(WINDOW)]
    forecasts = []
    for _ in range(steps):
        window_values = values[-WINDOW:]
        x = sum(window_values[1:], window_values[0]) / F.lit(float(WINDOW))
        f = est.fitted_value(x)
        forecasts.append(f)
        values = values + [f]
    rows_out = F.explode(F.array(*[F.struct(F.lit(i + 1).cast("bigint").alias("step"), f.alias("forecast"))
                                   for i, f in enumerate(forecasts)]))
    return series.select(*HISTORY_KEYS, rows_out.alias("_f")).select(*HISTORY_KEYS, "_f.step", "_f.forecast")


# Reference SQL (DuckDB) for the estimate of each series' latest fault.
DOWNTIME_ESTIMATES_SQL = "WITH " + HISTORY_READ_CTE + """
SELECT asset_id, cause, event_ts, date_text, estimate FROM history_estimates
"""

DOWNTIME_MODELS_SQL = "WITH " + HISTORY_READ_CTE + """
SELECT asset_id, cause, n, mean_x, mean_y, slope, mean_y - slope * mean_x AS intercept FROM history_models
"""

HISTORY_ROUNDTRIP_SQL = "WITH " + HISTORY_READ_CTE + """
SELECT * FROM history_read
"""

HISTORY_READ_SQL = "WITH " + HISTORY_READ_CTE + """
SELECT * FROM history_read
"""

TRAILING_MEAN_SQL = "WITH " + HISTORY_READ_CTE + """
SELECT asset_id, cause, file_name, row_no, position, event_ts, downtime, trailing_mean FROM history_win
"""

PREVIOUS_DOWNTIME_SQL = "WITH " + HISTORY_READ_CTE + """
SELECT asset_id, cause, file_name, row_no, event_ts, downtime,
       lag(downtime) OVER (PARTITION BY asset_id, cause ORDER BY position) AS prev_downtime
FROM history_pos
"""

TRAIN_PREFIX_SQL = "WITH " + HISTORY_READ_CTE + """
SELECT asset_id, cause, file_name, row_no, position - 5 AS k, series_rows - 5 AS m,
       (position - 5) * 4 <= (series_rows - 5) * 3 AS is_train
FROM history_win
"""

HISTORY_VALIDATION_SQL = "WITH " + HISTORY_READ_CTE + """
SELECT asset_id, file_name, row_no, date_text, downtime_text,
       CASE WHEN event_ts IS NULL AND downtime IS NULL THEN 'bad_date_and_downtime'
            WHEN event_ts IS NULL THEN 'bad_date' ELSE 'bad_downtime' END AS reason
FROM history_typed WHERE event_ts IS NULL OR downtime IS NULL
"""

HISTORY_FILE_SELECTION_SQL = """
SELECT asset_id, file_name,
       len(string_split(file_name, '.')) >= 3 AND string_split(file_name, '.')[-2] = 'event' AS is_history,
       CASE WHEN len(string_split(file_name, '.')) >= 3 AND string_split(file_name, '.')[-2] = 'event'
            THEN split_part(file_name, '.', 1) END AS cause
FROM (SELECT DISTINCT asset_id, file_name FROM history_rows)
"""

LATEST_PER_CAUSE_SQL = "WITH " + HISTORY_READ_CTE + """
SELECT p.asset_id, p.cause, p.event_ts, p.date_text, p.downtime, p.series_rows AS n_rows, w.trailing_mean
FROM history_pos p LEFT JOIN history_win w USING (asset_id, cause, position)
WHERE p.position = p.series_rows
"""

FITTED_DOWNTIMES_SQL = "WITH " + HISTORY_READ_CTE + """
SELECT w.asset_id, w.cause, w.file_name, w.row_no,
       m.mean_y + m.slope * (w.trailing_mean - m.mean_x) AS fitted,
       w.downtime - (m.mean_y + m.slope * (w.trailing_mean - m.mean_x)) AS residual
FROM history_win w JOIN history_models m USING (asset_id, cause)
"""

HISTORY_SERIES_SUMMARY_SQL = "WITH " + HISTORY_READ_CTE + """
SELECT asset_id, cause, count(*) AS n_rows, count(DISTINCT file_name) AS n_files,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
       avg(downtime) AS mean_downtime, max(downtime) AS max_downtime, count(*) > 5 AS estimable
FROM history_read GROUP BY asset_id, cause
"""

HISTORY_ORDER_CHECK_SQL = "WITH " + HISTORY_READ_CTE + """
SELECT asset_id, file_name, row_no, event_ts, prev_max_ts FROM (
  SELECT *, max(event_ts) OVER (PARTITION BY asset_id, file_name ORDER BY row_no
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max_ts
  FROM history_read) WHERE event_ts <= prev_max_ts
"""
