"""Time series of revenue and order value."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelake.functions.dates import explode_month_range, timestamp_ntz_literal
from zonelake.operators.ranking import last_not_null
from zonelake.shop import panels
from zonelake.workspace import materialize

# The dashboard's default time range, inclusive at both ends.
DISPLAY_FROM = datetime(2025, 8, 30, 12, 0, 0)
DISPLAY_TO = datetime(2026, 8, 30, 11, 59, 59, 999_000)

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A KLL sketch of this size has a rank error of about 0.1%, regardless of input size.
SKETCH_SIZE = 2048


def filter_by_month_range(
    orders: DataFrame, start: datetime = DISPLAY_FROM, end: datetime = DISPLAY_TO
) -> DataFrame:
    """Return all orders from the months whose start falls within the range."""
    # This filter does not affect the result, but lets the scan skip files from other months.
    upper_bound = F.date_add(F.last_day(timestamp_ntz_literal(end)), 1).cast(
        "timestamp_ntz"
    )
    prefiltered = orders.filter(
        F.col("data_atualizacao").between(timestamp_ntz_literal(start), upper_bound)
    )
    return prefiltered.filter(
        panels.order_month().between(
            timestamp_ntz_literal(start), timestamp_ntz_literal(end)
        )
    )


def revenue_in_range(
    orders: DataFrame, start: datetime = DISPLAY_FROM, end: datetime = DISPLAY_TO
) -> DataFrame:
    """Return monthly revenue for the months whose start falls within the range."""
    return panels.monthly_revenue(filter_by_month_range(orders, start, end))


def latest_mean_order_value(orders: DataFrame) -> DataFrame:
    """Return one row with the latest non-null monthly mean of finished orders and its month."""
    dated_orders = panels.filter_finished_orders(orders).dropna(
        subset="data_atualizacao"
    )
    monthly_means = dated_orders.groupBy(panels.order_month()).agg(
        panels.mean_order_value()
    )
    return monthly_means.agg(
        F.max(F.when(F.col("ticket_medio").isNotNull(), F.col("time"))).alias("time"),
        last_not_null("ticket_medio", "time").alias("ticket_medio"),
    )


def revenue_growth(orders: DataFrame) -> DataFrame:
    """Return gap-filled monthly revenue with year-to-date totals and MoM and YoY ratios."""
    revenue = panels.revenue_by_month(orders.dropna(subset="data_atualizacao"))
    revenue = materialize(
        revenue.withColumn("time", F.col("time").cast("date")), "revenue"
    )
    bounds = revenue.agg(F.min("time").alias("first"), F.max("time").alias("last"))
    series = bounds.select(explode_month_range("first", "last").alias("time")).join(
        revenue, "time", "left"
    )
    series = series.withColumn("faturamento", F.coalesce("faturamento", F.lit(0)))

    ratio_lags = {"month_ratio": 1, "year_ratio": 12}
    for name, months in ratio_lags.items():
        lagged = revenue.select(F.add_months("time", months), "faturamento").toDF(
            "time", name
        )
        ratio = F.try_divide(
            F.col("faturamento").cast("double"), F.col(name).cast("double")
        )
        series = series.join(lagged, "time", "left").withColumn(name, ratio)

    ytd_window = Window.partitionBy(F.year("time")).orderBy("time")
    series = series.withColumn("year_to_date", F.sum("faturamento").over(ytd_window))
    return series.select(
        F.col("time").cast("timestamp_ntz"), "faturamento", "year_to_date", *ratio_lags
    )


def order_value_percentiles(orders: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of finished order values per month.

    Sketches are merged before the shuffle, and store integer cents so each estimate is a real price.
    """
    priced_orders = panels.filter_finished_orders(orders).dropna(
        subset=["valor_total", "data_atualizacao"]
    )
    cents = (F.col("valor_total") * 100).cast("bigint")
    monthly_sketches = priced_orders.groupBy(panels.order_month()).agg(
        F.count("*").alias("order_count"),
        F.kll_sketch_agg_bigint(cents, SKETCH_SIZE).alias("sketch"),
    )
    estimates = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(quantile)).cast(
            "decimal(20,0)"
        )
        / 100
        for name, quantile in PERCENTILES.items()
    }
    prices = {
        name: estimate.cast("decimal(18,2)") for name, estimate in estimates.items()
    }
    return monthly_sketches.withColumns(prices).drop("sketch")
