"""Per-series downtime model: least squares of downtime on its trailing mean.

For one series with downtimes ``y[1..n]`` in order::

    x[i]     = mean(y[i-w], ..., y[i-1])            for i = w+1 .. n
    train    = the first floor(ratio * (n - w)) pairs (x[i], y[i])
    slope    = cov(x, y) / var(x) over train, population moments;
               0 when var(x) <= 1e-24 * max(mean_x^2, 1)
    estimate = mean_y + slope * (x[n] - mean_x)

The estimate is the fitted value of the last row, which is itself trained on
when ``ratio`` is 1.  Everything after the trailing mean is an aggregation per
series, so a long series costs partial aggregates, not one task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultscope.operators.series import number_rows, previous_value, trailing_mean

# Relative variance below which the feature counts as constant: the slope is
# then 0, as a minimum-norm least-squares solution gives.
DEGENERATE_VARIANCE = 1e-24


def with_positions(series: DataFrame, keys: list[str], order: list[str | Column],
                   time_col: str, bucket_unit: str | None = "MONTH") -> DataFrame:
    """Number each series' rows 1..n (``position``) and add ``series_rows`` = n."""
    return number_rows(series, keys, order, time_col, bucket_unit)


def windowed(numbered: DataFrame, keys: list[str], value: str = "downtime",
             window: int = 5) -> DataFrame:
    """Rows with a full trailing window, with ``trailing_mean``."""
    return (trailing_mean(numbered, keys, value, window)
            .where(F.col("trailing_mean").isNotNull()))


def with_previous(numbered: DataFrame, keys: list[str], value: str = "downtime",
                  out: str = "prev_downtime") -> DataFrame:
    return previous_value(numbered, keys, value, out=out)


def train_flags(windowed_rows: DataFrame, window: int = 5, ratio: float = 0.75) -> DataFrame:
    """Add ``k`` (1-based order among windowed rows), ``m`` (their number) and
    ``is_train``: k <= floor(ratio * m), compared exactly in integers."""
    frac = Fraction(str(ratio))
    k = F.col("position") - F.lit(window)
    m = F.col("series_rows") - F.lit(window)
    return (windowed_rows.withColumn("k", k.cast("bigint"))
            .withColumn("m", m.cast("bigint"))
            .withColumn("is_train", F.col("k") * F.lit(frac.denominator)
                        <= F.col("m") * F.lit(frac.numerator)))


def _guarded_slope(var_x: Column, cov_xy: Column, mean_x: Column) -> Column:
    degenerate = var_x <= F.lit(DEGENERATE_VARIANCE) * F.greatest(mean_x * mean_x, F.lit(1.0))
    return F.when(degenerate, F.lit(0.0)).otherwise(cov_xy / var_x)


def line_aggregates(x: str = "trailing_mean", y: str = "downtime",
                    train: Column | None = None) -> list[Column]:
    """Aggregates giving ``n``, ``mean_x``, ``mean_y``, ``var_x`` and ``cov_xy``
    over the rows where ``train`` holds (all rows when it is None)."""
    xs = F.col(x) if train is None else F.when(train, F.col(x))
    ys = F.col(y) if train is None else F.when(train, F.col(y))
    return [
        F.count(xs).alias("n"),
        F.avg(xs).alias("mean_x"),
        F.avg(ys).alias("mean_y"),
        F.var_pop(xs).alias("_var_x"),
        F.covar_pop(xs, ys).alias("_cov_xy"),
    ]


def finish_line(df: DataFrame) -> DataFrame:
    """Turn the moments from ``line_aggregates`` into ``slope`` and ``intercept``."""
    slope = _guarded_slope(F.col("_var_x"), F.col("_cov_xy"), F.col("mean_x"))
    return (df.withColumn("slope", slope)
            .withColumn("intercept", F.col("mean_y") - F.col("slope") * F.col("mean_x"))
            .drop("_var_x", "_cov_xy"))


def fit_lines(windowed_rows: DataFrame, keys: list[str], x: str = "trailing_mean",
              y: str = "downtime", train: Column | None = None) -> DataFrame:
    """One line per series with at least one training row:
    ``n, mean_x, mean_y, slope, intercept``."""
    moments = windowed_rows.groupBy(*keys).agg(*line_aggregates(x, y, train))
    return (finish_line(moments).where(F.col("n") > 0)
            .select(*keys, "n", "mean_x", "mean_y", "slope", "intercept"))


def fitted_value(x: str | Column = "trailing_mean") -> Column:
    xc = F.col(x) if isinstance(x, str) else x
    return F.col("mean_y") + F.col("slope") * (xc - F.col("mean_x"))


def latest_estimates(windowed_rows: DataFrame, keys: list[str], carry: list[str],
                     x: str = "trailing_mean", y: str = "downtime",
                     train: Column | None = None) -> DataFrame:
    """Fit each series and score its last row in one aggregation.

    Returns ``keys``, the ``carry`` columns of the last row, ``n_train`` and
    ``estimate``.  A series whose windowed rows include no training row is
    left out.
    """
    last = F.max_by(F.struct(F.col(x).alias("_x"), *[F.col(c) for c in carry]), F.col("position"))
    agg = windowed_rows.groupBy(*keys).agg(*line_aggregates(x, y, train), last.alias("_last"))
    return (finish_line(agg).where(F.col("n") > 0)
            .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in carry],
                    F.col("n").alias("n_train"),
                    fitted_value(F.col("_last._x")).alias("estimate")))


def estimate_series(series: DataFrame, keys: list[str], order: list[str | Column], time_col: str,
                    carry: list[str], value: str = "downtime", window: int = 5,
                    ratio: float = 1.0, bucket_unit: str | None = "MONTH") -> DataFrame:
    """The whole estimate for every series with more than ``window`` rows."""
    numbered = with_positions(series, keys, order, time_col, bucket_unit)
    rows = windowed(numbered, keys, value, window)
    train = None
    if ratio != 1.0:
        rows = train_flags(rows, window, ratio)
        train = F.col("is_train")
    return latest_estimates(rows, keys, carry, "trailing_mean", value, train)


def running_estimates(windowed_rows: DataFrame, keys: list[str], carry: list[str], day: str,
                      x: str = "trailing_mean", y: str = "downtime") -> DataFrame:
    """What ``latest_estimates`` would have said at the end of each day with
    windowed rows: ``keys``, the day, the last row's ``carry`` columns and ``estimate``.

    Each day's moments are taken once and added up along the days, around the
    first day's means so that no digits are lost; nothing is fitted anew.
    """
    last = F.max_by(F.struct(F.col(x).alias("_x"), *carry), "position")
    days = windowed_rows.groupBy(*keys, day).agg(
        *line_aggregates(x, y), F.min(x).alias("_low"), F.max(x).alias("_high"), last.alias("_last"))
    so_far = Window.partitionBy(*keys).orderBy(day)           # one row per day
    total = lambda c: F.sum(c).over(so_far)
    days = (days.withColumn("_x0", F.first("mean_x").over(so_far)).withColumn("_y0", F.first("mean_y").over(so_far))
            .withColumn("_dx", F.col("mean_x") - F.col("_x0")).withColumn("_dy", F.col("mean_y") - F.col("_y0")))
    n, dx, dy = F.col("n"), F.col("_dx"), F.col("_dy")
    summed = days.select(
        *keys, day, "_last", "_x0", "_y0", total(n).alias("n"), total(n * dx).alias("_sx"), total(n * dy).alias("_sy"),
        total(n * (F.col("_var_x") + dx * dx)).alias("_sxx"), total(n * (F.col("_cov_xy") + dx * dy)).alias("_sxy"),
        (F.max("_high").over(so_far) - F.min("_low").over(so_far)).alias("_range"))
    mx, my = F.col("_sx") / n, F.col("_sy") / n
    # sums of equal features can differ from zero by rounding; their range cannot
    var_x = F.least(F.col("_sxx") / n - mx * mx, F.col("_range") * F.col("_range") / 4)
    return (finish_line(summed.select(*keys, day, "_last", (F.col("_x0") + mx).alias("mean_x"), (F.col("_y0") + my).alias("mean_y"),
                                      var_x.alias("_var_x"), (F.col("_sxy") / n - mx * my).alias("_cov_xy")))
            .select(*keys, day, *[F.col(f"_last.{c}").alias(c) for c in carry], fitted_value(F.col("_last._x")).alias("estimate")))


def next_values(series: DataFrame, keys: list[str], time_col: str, value: str = "downtime", window: int = 5) -> DataFrame:
    """The value each series' line expects next, from the mean of its last
    ``window`` values: ``keys, forecast``; shorter series have no row."""
    numbered = with_positions(series, keys, [time_col], time_col)
    last = (numbered.where(F.col("position") > F.col("series_rows") - window)
            .groupBy(*keys).agg(F.avg(value).alias("_next_x")))
    return (fit_lines(windowed(numbered, keys, value, window), keys, y=value).join(last, on=keys)
            .select(*keys, fitted_value("_next_x").alias("forecast")))
