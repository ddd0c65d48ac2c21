"""Forecast weekly trip counts per region.

One ridge regression per horizon step is fitted on the pooled history of all regions. It predicts a
week's deviation from the region's eight-week moving average, using the deviations of shorter and
longer moving averages as features. Pooling stabilizes estimates for small regions, and
regularization shrinks the forecast toward the eight-week average when history has little signal.
"""

import logging
from datetime import date, timedelta
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    element_at,
    explode,
    floor,
    greatest,
    hour,
    isnotnull,
    lead,
    lit,
    percentile,
    posexplode,
    weekday,
)

from tripyard.functions.clock import to_calendar_date
from tripyard.operators.counting import count_by_monday, fill_gaps
from tripyard.schemas import DOUBLE, LONG, schema
from tripyard.sources.inputs import read_input
from tripyard.sources.scratch import materialize
from tripyard.sources.warehouse import Warehouse

HORIZON = 4
BASELINE_WEEKS = 8
# Window sizes, in weeks, of the moving averages that are compared with the baseline average.
FEATURE_WEEKS = (2, 4, 16, 26)
RIDGE_PENALTY = 50.0

FORECAST_ERRORS_SCHEMA = schema(
    forecasts=LONG, model_error=DOUBLE, baseline_error=DOUBLE
)

_FAIR_SHARE, _HARDLY_ANY = 1 / 5, 1 / 50
_FEATURES = tuple(f"lead_of_{weeks}" for weeks in FEATURE_WEEKS)

log = logging.getLogger(__name__)


def forecast_weekly_trips(trips: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Backtest the model on the latest ``horizon`` weeks, training on the weeks before them."""
    examples = materialize(_build_examples(trips, horizon))
    age = col("age")
    weights = _fit(examples.where(age - col("ahead") >= horizon), horizon)
    return examples.where((age == horizon) & col("has_begun")).select(
        "region",
        date_add("week_start", 7 * col("ahead")).alias("week_start"),
        "actual",
        "baseline",
        _predict(weights).alias("forecast"),
    )


def forecast_coming_weeks(
    trips: DataFrame, horizon: int = HORIZON, as_of: date | None = None
) -> DataFrame:
    """Forecast ``horizon`` weeks starting with the week of ``as_of``, training on earlier weeks.

    ``as_of`` is the first day with incomplete data and defaults to the result of
    ``find_first_incomplete_day``. Its week is partial and any later trips are future-dated, so both
    are excluded from training.
    """
    if as_of := as_of or find_first_incomplete_day(trips):
        monday = as_of - timedelta(days=as_of.weekday())
        trips = trips.where(to_calendar_date("datetime") < monday)
    examples = materialize(
        _build_examples(trips, horizon, as_of and date_sub(lit(monday), 7))
    )
    weights = _fit(examples.where(isnotnull("actual")), horizon)
    return examples.where(col("age") == 0).select(
        "region",
        date_add("week_start", 7 * col("ahead")).alias("week_start"),
        _predict(weights).alias("forecast"),
    )


def find_first_incomplete_day(trips: DataFrame) -> date | None:
    """Return the first incomplete day, ignoring outlier dates, or None if all timestamps are null.

    This is the last day with at least ``_FAIR_SHARE`` of the median daily trip count, or the next
    Monday if less than ``_HARDLY_ANY`` of all trips fall later in the week than that day's last
    active hour. The median is weighted by trip count, so low-volume outlier days do not skew it.
    """
    group_cols = to_calendar_date("datetime").alias("day"), hour("datetime").alias(
        "hour"
    )
    hourly_counts = materialize(
        trips.dropna(subset="datetime").groupBy(*group_cols).count()
    )
    daily_counts = hourly_counts.groupBy("day").agg(
        F.sum("count").alias("trips"), F.max("hour").alias("hour")
    )
    median_trips = daily_counts.agg(percentile("trips", 0.5, col("trips"))).first()[0]
    if median_trips is None:
        return None
    latest = (
        daily_counts.where(col("trips") >= median_trips * _FAIR_SHARE)
        .orderBy(desc("day"))
        .first()
    )
    is_later = (
        weekday("day") * 24 + col("hour") > latest.day.weekday() * 24 + latest.hour
    )
    later_share = hourly_counts.agg(
        F.sum(is_later.cast("int") * col("count")) / F.sum("count")
    ).first()[0]
    return latest.day + timedelta(
        days=7 - latest.day.weekday() if later_share < _HARDLY_ANY else 0
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the total absolute error of the model and of the baseline."""
    actual = col("actual")
    return forecasts.agg(
        count("*").alias("forecasts"),
        F.sum(F.abs(col("forecast") - actual)).alias("model_error"),
        F.sum(F.abs(col("baseline") - actual)).alias("baseline_error"),
    )


def run_forecast_weekly_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the latest four weeks; append model and baseline errors to ``forecast_errors``."""
    forecasts = forecast_weekly_trips(read_input(spark, data_dir, "trips_ldw"))
    table = Warehouse(spark, output_dir).table(
        "forecast_errors", FORECAST_ERRORS_SCHEMA
    )
    log.info(
        "forecast: %s", table.append(forecast_errors(forecasts)).rows.first().asDict()
    )
    return forecasts


def run_forecast_coming_weeks(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> DataFrame:
    """Forecast each region's trips for the four weeks after the warehouse's last complete week."""
    as_of_date = date.fromisoformat(as_of) if as_of else None
    return forecast_coming_weeks(
        read_input(spark, data_dir, "trips_ldw"), as_of=as_of_date
    )


def _build_examples(
    trips: DataFrame, horizon: int, end_week: Column | None = None
) -> DataFrame:
    """Build point-in-time features and the ``actual`` label per region, week and step ``ahead``.

    ``age`` is the number of weeks from the row's week to ``end_week``, a Monday that defaults to
    the start of the latest week in the data.
    """
    counts = materialize(count_by_monday(trips))
    week_bounds = counts.agg(F.min("week_start"), F.max("week_start")).first()
    first_week, latest_week = (lit(monday).cast("date") for monday in week_bounds)
    end_week = latest_week if end_week is None else end_week
    padding = counts.select(
        "region",
        explode(array(first_week, end_week)).alias("week_start"),
        lit(0).alias("trips"),
    )
    padded_by_week = counts.unionByName(padding).groupBy("region", "week_start")
    fill_weeks = max(FEATURE_WEEKS) + horizon
    series = fill_gaps(
        padded_by_week.agg(F.sum("trips").alias("trips")), "week_start", 7, fill_weeks
    )

    region_window = Window.partitionBy("region").orderBy("week_start")

    def rolling(aggregate: Column, weeks: int) -> Column:
        return aggregate.over(region_window.rowsBetween(1 - weeks, 0))

    level = rolling(avg("trips"), BASELINE_WEEKS)
    deviations = (rolling(avg("trips"), weeks) - level for weeks in FEATURE_WEEKS)
    future_counts = (
        lead("trips", step).over(region_window) for step in range(1, horizon + 1)
    )
    features = series.withColumns(
        {
            "age": floor(datediff(end_week, "week_start") / 7),
            "has_begun": F.sum("trips").over(region_window) > 0,
            "baseline": rolling(F.sum("trips"), BASELINE_WEEKS) / BASELINE_WEEKS,
            "level": level,
            "future": array(*future_counts),
            **dict(zip(_FEATURES, deviations)),
        }
    )
    examples = features.select("*", posexplode("future").alias("step", "actual"))
    return examples.withColumn("ahead", col("step") + 1).drop("trips", "future", "step")


def _fit(examples: DataFrame, horizon: int) -> np.ndarray:
    """Fit the ridge weights for each horizon step.

    Spark aggregates the normal equations, which are small enough to solve on the driver.
    """
    target = col("actual") - col("level")
    terms = [*map(col, _FEATURES), target]
    # Variance grows with the level, so downweight busy weeks to stop them dominating the fit.
    moments = [F.sum(a * b / (1 + col("level"))) for a, b in product(terms[:-1], terms)]
    weights = np.zeros((horizon, len(_FEATURES)))
    for step, *sums in examples.groupBy("ahead").agg(*moments).collect():
        system = np.reshape(sums, (len(_FEATURES), len(terms)))
        regularized_gram = system[:, :-1] + RIDGE_PENALTY * np.eye(len(_FEATURES))
        weights[step - 1] = np.linalg.solve(regularized_gram, system[:, -1])
    return weights


def _predict(weights: np.ndarray) -> Column:
    correction = sum(
        element_at(lit(step_weights), col("ahead")) * col(name)
        for name, step_weights in zip(_FEATURES, weights.T.tolist())
    )
    return greatest(col("level") + correction, lit(0.0))
