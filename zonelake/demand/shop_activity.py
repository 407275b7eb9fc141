"""Comparison of the shop's orders with mechanical failures in its state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.accidents import facts
from zonelake.functions.dates import explode_date_range, first_of_month
from zonelake.holidays.days_off import HolidayCalendar
from zonelake.operators.columns import union_by_name
from zonelake.settings import HOME_STATE
from zonelake.shop.panels import filter_active_orders
from zonelake.workspace import materialize


def failures_per_day(records: DataFrame, state: str = HOME_STATE) -> DataFrame:
    """Count the state's ``failures`` per ``day``, omitting days with none."""
    failures = facts.filter_mechanical_failures(facts.in_state(records, state))
    failure_dates = facts.parse_facts(failures, "accident_date").toDF("day").dropna()
    return failure_dates.groupBy("day").agg(F.count("*").alias("failures"))


def orders_per_day(orders: DataFrame) -> DataFrame:
    """Compute the ``order_count`` and revenue of active orders by ``day`` of last update."""
    dated_orders = filter_active_orders(orders).dropna(subset="data_atualizacao")
    return dated_orders.groupBy(
        F.col("data_atualizacao").cast("date").alias("day")
    ).agg(F.count("*").alias("order_count"), F.sum("valor_total").alias("faturamento"))


def build_monthly_overview(
    records: DataFrame,
    calendar: HolidayCalendar,
    orders: DataFrame,
    state: str = HOME_STATE,
) -> DataFrame:
    """Aggregate failures, holidays, orders and revenue by month.

    The sources are unioned and summed rather than joined, so join fan-out cannot inflate totals.
    """
    holidays = calendar.observed_in_state(state).withColumn("holidays", F.lit(1))
    daily = union_by_name(
        [failures_per_day(records, state), holidays, orders_per_day(orders)]
    )
    measures = ["failures", "holidays", "order_count", "faturamento"]
    monthly = daily.groupBy(first_of_month("day").alias("month_start")).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures)
    )
    return monthly.withColumn("faturamento", F.col("faturamento").cast("decimal(28,2)"))


def compute_lag_correlation(
    records: DataFrame, orders: DataFrame, state: str = HOME_STATE, max_lag: int = 14
) -> DataFrame:
    """Compute the Pearson correlation of daily failures with orders 0 to ``max_lag`` days later.

    Both dates must fall between the first and last failure dates. Missing days are zero-filled.
    """
    failures = materialize(failures_per_day(records, state), "daily-failures")
    lags = failures.agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    ).withColumn("lag_days", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
    later_orders = orders_per_day(orders).withColumnRenamed("day", "later")
    pairs = (
        lags.withColumn(
            "day", explode_date_range("first", F.date_sub("last", "lag_days"))
        )
        .withColumn("later", F.date_add("day", "lag_days"))
        .join(failures, "day", "left")
        .join(later_orders, "later", "left")
        .fillna(0, ["failures", "order_count"])
    )
    stddev_product = F.stddev_pop("failures") * F.stddev_pop("order_count")
    correlations = pairs.groupBy("lag_days").agg(
        F.count("*").alias("day_count"),
        F.try_divide(F.covar_pop("failures", "order_count"), stddev_product).alias(
            "correlation"
        ),
    )
    return (
        lags.select("lag_days")
        .join(correlations, "lag_days", "left")
        .fillna(0, ["day_count"])
    )
