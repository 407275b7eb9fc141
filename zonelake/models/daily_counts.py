"""Forecast daily counts of mechanical failures per state and of shop orders.

Both models are Poisson regressions that scale a series' mean level by weekday, holiday,
seasonality and trend factors. Every training day is used with its actual count. A robust loss
prevents outliers, such as a bulk load or a month-long closure, from skewing the weekday and
seasonal effects.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.accidents import facts
from zonelake.demand.shop_activity import failures_per_day, orders_per_day
from zonelake.functions.dates import explode_date_range
from zonelake.holidays.days_off import HolidayCalendar
from zonelake.operators.columns import union_by_name, with_global_aggregates
from zonelake.settings import HOME_STATE
from zonelake.workspace import materialize

DAYS_PER_YEAR = 365.25
LOOKBACK_DAYS = 7
# Regularisation strength in events: a factor needs about this many to outweigh the prior.
PRIOR_EVENTS = 10
# Days with a residual beyond this many standard deviations are increasingly downweighted.
OUTLIER_DEVIATIONS = 3
MAX_REWEIGHTINGS = 5


def forecast_failures(
    records: DataFrame,
    calendar: HolidayCalendar,
    first_day: date,
    last_day: date,
    model_path: str,
) -> DataFrame:
    """Return the daily ``forecast`` and ``actual`` failure counts for each state.

    The model is trained only on days before ``first_day``. Coefficients are pooled across states,
    so small states benefit from the history of large ones.
    """
    daily_df = facts.daily_counts(facts.filter_mechanical_failures(records)).select(
        "estado", F.col("accident_date").alias("day"), F.col("failures").alias("actual")
    )
    daily_df = materialize(daily_df, "daily-failures")
    history_df = daily_df.filter(F.col("day") < first_day)
    state_totals = history_df.groupBy("estado").agg(F.sum("actual").alias("total"))
    state_totals = with_global_aggregates(state_totals, history_df, start=F.min("day"))
    holidays_df = calendar.observed_in(history_df).withColumn("holiday", F.lit(1))
    series = (
        state_totals.withColumn(
            "level", F.col("total") / F.datediff(F.lit(first_day), "start")
        )
        .withColumn("day", explode_date_range("start", F.lit(last_day)))
        .join(daily_df, ["estado", "day"], "left")
        .join(holidays_df, ["estado", "day"], "left")
        .fillna(0)
    )
    series = _with_features(series, first_day, [F.col("holiday")])
    train(series.filter(F.col("day") < first_day), model_path)
    forecasts = predict(series.filter(F.col("day") >= first_day), model_path)
    return forecasts.select(
        "estado", F.col("day").alias("forecast_date"), "actual", "forecast"
    )


def forecast_orders(
    orders: DataFrame,
    records: DataFrame,
    calendar: HolidayCalendar,
    first_day: date,
    last_day: date,
    model_path: str,
    state: str = HOME_STATE,
) -> DataFrame:
    """Return the shop's one-day-ahead ``forecast`` and ``actual`` order count for each day.

    The model is trained on days before ``first_day``. It uses calendar features plus the shop's
    orders and the state's failures over the preceding week.
    """
    observed_df = union_by_name(
        [
            orders_per_day(orders).select("day", F.col("order_count").alias("actual")),
            failures_per_day(records, state),
            calendar.observed_in_state(state).withColumn("holiday", F.lit(1)),
        ]
    )
    observed_df = materialize(observed_df, "observed-days")
    history_df = observed_df.dropna(subset="actual").filter(F.col("day") < first_day)
    days = history_df.agg(
        F.coalesce(F.min("day"), F.lit(first_day)).alias("start"),
        F.try_divide(F.sum("actual"), F.datediff(F.lit(first_day), F.min("day"))).alias(
            "level"
        ),
    ).withColumn("day", explode_date_range("start", F.lit(last_day)))
    series = days.join(_with_lag_features(observed_df), "day", "left").fillna(0)

    failure_lags = [F.log1p(f"failures_{lag}") for lag in range(1, LOOKBACK_DAYS + 1)]
    momentum = F.log1p("recent_orders") - F.log1p(F.col("level") * LOOKBACK_DAYS)
    features = [
        F.col("holiday"),
        F.col("after_holiday"),
        F.tanh(momentum),
        *failure_lags,
    ]
    series = _with_features(series, first_day, features)
    train(series.filter(F.col("day") < first_day), model_path)
    forecasts = predict(series.filter(F.col("day") >= first_day), model_path)
    return forecasts.select(F.col("day").alias("forecast_date"), "actual", "forecast")


def train(days: DataFrame, path: str) -> None:
    """Fit and save a Poisson regression of ``actual`` on ``inputs``, offset by ``log(level)``."""
    label = F.col("actual").cast("double").alias("label")
    # Add one neutral row so the fit is defined even when there is no history.
    dummy_df = days.sparkSession.range(1, numPartitions=1).selectExpr(
        "1D AS label", "1D AS level"
    )
    examples = union_by_name(
        [days.select(label, "level", "inputs.*"), dummy_df]
    ).fillna(0)
    examples = materialize(examples.withColumn("offset", F.log("level")), "training")
    reg_param = PRIOR_EVENTS / examples.agg(F.sum("label")).first()[0]
    assembler = VectorAssembler(
        inputCols=days.select("inputs.*").columns, outputCol="features"
    )
    regression = GeneralizedLinearRegression(
        family="poisson",
        offsetCol="offset",
        weightCol="weight",
        regParam=reg_param,
        tol=1e-3,
    )
    fitted = examples.withColumn("prediction", F.col("level"))
    prev_total_weight = 0
    for _ in range(MAX_REWEIGHTINGS):
        weighted_df = materialize(
            _with_weights(fitted).select(*examples.columns, "weight")
        )
        total_weight = weighted_df.agg(F.sum("weight")).first()[0]
        if math.isclose(total_weight, prev_total_weight, rel_tol=2e-3):
            break
        model = Pipeline(stages=[assembler, regression]).fit(weighted_df)
        fitted = model.transform(examples)
        prev_total_weight = total_weight
    model.save(path)


def predict(days: DataFrame, path: str) -> DataFrame:
    """Add the saved model's ``forecast``, which is 0 for a series with no history."""
    zero_offset_df = days.select("*", "inputs.*", F.lit(0.0).alias("offset"))
    scored_df = PipelineModel.load(path).transform(zero_offset_df)
    return scored_df.withColumn("forecast", F.col("prediction") * F.col("level"))


def _with_weights(fitted: DataFrame) -> DataFrame:
    """Add a ``weight`` that downweights days whose ``label`` is far from their ``prediction``.

    Residuals are computed after the Anscombe transform, which gives Poisson counts a standard
    deviation of about 1. For noisier series, the median absolute residual increases that scale.
    """
    residual = 2 * F.abs(
        F.sqrt(F.col("label") + 3 / 8) - F.sqrt(F.col("prediction") + 3 / 8)
    )
    robust_std = F.greatest(F.lit(1.0), 1.4826 * F.percentile_approx(residual, 0.5))
    with_threshold = with_global_aggregates(
        fitted, ordinary=OUTLIER_DEVIATIONS * robust_std
    )
    return with_threshold.withColumn(
        "weight", F.greatest(F.lit(1.0), residual / F.col("ordinary")) ** -3
    )


def _with_features(
    series: DataFrame, first_day: date, extra_features: Sequence[Column]
) -> DataFrame:
    """Add an ``inputs`` struct of ``extra_features`` plus weekday, trend and seasonal features."""
    weekday_flags = [F.weekday("day") == weekday for weekday in range(7)]
    years = F.datediff("day", F.lit(first_day)) / DAYS_PER_YEAR
    # A scaled-down feature needs a larger coefficient, so trend and seasonality are regularised
    # more strongly when the history is short.
    history_years = F.datediff(F.lit(first_day), "start") / DAYS_PER_YEAR
    damping = history_years**4 / (history_years**4 + 1)
    trend_and_seasonality = [
        years,
        F.sin(2 * math.pi * years),
        F.cos(2 * math.pi * years),
    ]
    features = [
        *extra_features,
        *weekday_flags,
        *(damping * term for term in trend_and_seasonality),
    ]
    fields = (
        feature.cast("double").alias(f"input_{i}") for i, feature in enumerate(features)
    )
    return materialize(series.withColumn("inputs", F.struct(*fields)), "series")


def _with_lag_features(observed_df: DataFrame) -> DataFrame:
    """Return each day's values and lag features by exploding rows forward and grouping by day."""

    def sum_lags(col_name: str, min_lag: int, max_lag: int | None = None) -> Column:
        return F.sum(
            F.when(F.col("age").between(min_lag, max_lag or min_lag), F.col(col_name))
        )

    exploded_df = observed_df.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(LOOKBACK_DAYS)))
    )
    return exploded_df.groupBy(F.date_add("day", "age").alias("day")).agg(
        sum_lags("actual", 0).alias("actual"),
        sum_lags("holiday", 0).alias("holiday"),
        sum_lags("holiday", 1).alias("after_holiday"),
        sum_lags("actual", 1, LOOKBACK_DAYS).alias("recent_orders"),
        *(
            sum_lags("failures", lag).alias(f"failures_{lag}")
            for lag in range(1, LOOKBACK_DAYS + 1)
        ),
    )
