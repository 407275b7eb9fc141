"""Demand analysis queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from zonelake.demand import holiday_effects, shop_activity
from zonelake.holidays.days_off import HolidayCalendar
from zonelake.sources.tables import (
    accident_records,
    holiday_records,
    municipalities,
    orders,
)


def tag_holiday_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each report whose accident date is a holiday at its location."""
    records, calendar = _load_records_and_calendar(spark, data_dir)
    return holiday_effects.tag_holidays(
        records, calendar, municipalities(spark, data_dir)
    )


def holiday_accident_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's accidents per day on holidays and non-holidays."""
    return holiday_effects.compute_holiday_rates(
        *_load_records_and_calendar(spark, data_dir)
    )


def failures_around_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures by offset in days from the nearest holiday."""
    return holiday_effects.failures_by_holiday_offset(
        *_load_records_and_calendar(spark, data_dir)
    )


def long_weekend_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each state's long weekends with their accident counts."""
    records, calendar = _load_records_and_calendar(spark, data_dir)
    return holiday_effects.find_long_weekends(
        records, calendar, municipalities(spark, data_dir)
    )


def monthly_demand_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, revenue, failures and holidays by month."""
    records, calendar = _load_records_and_calendar(spark, data_dir)
    return shop_activity.build_monthly_overview(
        records, calendar, orders(spark, data_dir)
    )


def failure_order_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lagged correlation between daily failures and orders."""
    return shop_activity.compute_lag_correlation(
        accident_records(spark, data_dir), orders(spark, data_dir)
    )


def _load_records_and_calendar(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, HolidayCalendar]:
    return accident_records(spark, data_dir), HolidayCalendar(
        holiday_records(spark, data_dir)
    )
