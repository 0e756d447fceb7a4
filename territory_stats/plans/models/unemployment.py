"""Least-squares trend, seasonality and forecast models for unemployment by department."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    sqrt,
    try_divide,
    when,
)

from territory_stats.functions.codes import quarter_number
from territory_stats.plans.keys import CODE
from territory_stats.plans.silver.sheet_cells import (
    DEPARTMENT_QUARTER_KEY,
    calendar_quarter,
    read_series,
)
from territory_stats.sources.tables import create_small_dataframe
from territory_stats.storage.scratch import truncate_lineage

SEASONS = [1, 2, 3, 4]
MIN_RATES_PER_SEASON = 2
MIN_TRAINING_RATES = 12
FORECAST_HORIZON = 4

# National autoregression hyperparameters, tuned by backtesting on years before the holdout year.
MAX_LAGS = 16
RIDGE_PENALTY = 0.001


def unemployment_trend_and_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each department's rate with a linear trend and one intercept per quarter of the year.

    ``seasonal_range`` is the difference between the highest and lowest of the four intercepts.
    Departments with fewer than two observations in any season are excluded.
    """
    min_season_count = least(*[count_if(col("season") == season) for season in SEASONS])
    fits = (
        with_seasonal_fit(read_series(spark, data_dir))
        .groupBy(CODE)
        .agg(
            count("*").cast("int").alias("quarters"),
            (4 * F.max("slope")).alias("slope_per_year"),
            (F.max("level") - F.min("level")).alias("seasonal_range"),
            sqrt(avg(col("residual") ** 2)).alias("rmse"),
            min_season_count.alias("scarcest"),
        )
    )
    return fits.filter(col("scarcest") >= MIN_RATES_PER_SEASON).drop("scarcest")


def with_seasonal_fit(series: DataFrame) -> DataFrame:
    """Add the department's quarterly ``slope``, seasonal intercept (``level``) and ``residual``.

    All windows share one shuffle. Their size is bounded, as a department has at most four rows per
    four-digit year.
    """
    department_window = Window.partitionBy(CODE)
    season_window = Window.partitionBy(CODE, "season")
    time_dev = col("quarter") - col("mean_time")
    rate_dev = col("rate") - col("mean_rate")
    slope = try_divide(
        F.sum(time_dev * rate_dev).over(department_window),
        F.sum(time_dev * time_dev).over(department_window),
    )
    return (
        series.repartition(CODE)
        .withColumn("season", quarter_number("quarter"))
        .withColumns(
            {
                "mean_time": avg("quarter").over(season_window),
                "mean_rate": avg("rate").over(season_window),
            }
        )
        .withColumn("slope", coalesce(slope, lit(0.0)))
        .withColumns(
            {
                "level": col("mean_rate") - col("slope") * col("mean_time"),
                "residual": rate_dev - col("slope") * time_dev,
            }
        )
    )


def unemployment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each department's rate four quarters ahead, using the latest year as a holdout.

    Each row contains the forecast, the actual rate and a naive baseline that carries forward the
    department's last training observation.
    """
    return backtest_forecast(read_series(spark, data_dir))


def backtest_forecast(series: DataFrame) -> DataFrame:
    """Hold out the last four quarters and forecast them from the earlier ones.

    Only the national trend is forecast. Each department then adds its latest offset from that
    trend and its own seasonal component.
    """
    series = truncate_lineage(series)
    origin = (series.agg(F.max("quarter")).first()[0] or 0) - FORECAST_HORIZON
    history = series.filter(col("quarter") <= origin)
    national_trend = broadcast(_forecast_national_trend(history, origin))
    offsets = history.join(national_trend, "quarter").withColumns(
        {"own_rate": col("rate"), "rate": col("rate") - col("national")}
    )
    levels = [F.max(when(col("season") == season, col("level"))) for season in SEASONS]
    department_fits = (
        with_seasonal_fit(offsets)
        .groupBy(CODE)
        .agg(
            count("*").alias("rates"),
            max_by("own_rate", "quarter").alias("baseline_rate"),
            max_by(col("rate") - col("level"), "quarter").alias("distance"),
            array(*[coalesce(level, avg("level")) for level in levels]).alias("levels"),
        )
        .filter(col("rates") >= MIN_TRAINING_RATES)
    )

    holdout_quarters = explode(
        sequence(lit(origin + 1), lit(origin + FORECAST_HORIZON))
    )
    level = element_at("levels", quarter_number("quarter"))
    forecast = col("national") + col("distance") + level
    return (
        department_fits.withColumn("quarter", holdout_quarters)
        .join(national_trend, "quarter")
        .join(series.filter(col("quarter") > origin), DEPARTMENT_QUARTER_KEY, "left")
        .select(
            CODE,
            *calendar_quarter(),
            col("rate").alias("actual_rate"),
            "baseline_rate",
            least(greatest(F.round(forecast, 4), lit(0)), lit(100)).alias(
                "forecast_rate"
            ),
        )
    )


def _forecast_national_trend(history: DataFrame, origin: int) -> DataFrame:
    """Return the national trend per calendar quarter, extended over the forecast horizon.

    The trend is the cumulative sum of the mean quarterly change across departments.
    """
    lag_window = Window.partitionBy(CODE).orderBy("quarter").rangeBetween(-1, -1)
    differenced = history.withColumn(
        "change", col("rate") - F.max("rate").over(lag_window)
    )
    mean_changes = dict(differenced.groupBy("quarter").avg("change").collect())
    first_quarter = min(mean_changes, default=origin)
    changes = _append_forecasts(
        [
            mean_changes.get(quarter) or 0.0
            for quarter in range(first_quarter + 1, origin + 1)
        ]
    )
    trend_rows = enumerate(np.cumsum([0.0, *changes]).tolist(), start=first_quarter)
    return create_small_dataframe(
        history.sparkSession, trend_rows, "quarter int, national double"
    )


def _append_forecasts(changes: list[float]) -> list[float]:
    """Append ridge autoregression forecasts, clipped to the observed range."""
    lags = min(MAX_LAGS, len(changes) // 3)
    if lags == 0:
        return changes + [0.0] * FORECAST_HORIZON
    lag_matrix = sliding_window_view(changes[:-1], lags)
    gram = lag_matrix.T @ lag_matrix
    ridge = RIDGE_PENALTY * gram.diagonal().mean() * np.eye(lags)
    weights = np.linalg.lstsq(gram + ridge, lag_matrix.T @ changes[lags:], rcond=None)[
        0
    ]
    for _ in range(FORECAST_HORIZON):
        changes = [
            *changes,
            np.clip(weights @ changes[-lags:], min(changes), max(changes)),
        ]
    return changes
