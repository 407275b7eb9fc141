"""Analysis of the effect of holidays on accidents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelake.accidents import facts
from zonelake.functions.dates import explode_date_range, is_weekend
from zonelake.functions.text import normalize_upper
from zonelake.holidays.days_off import HolidayCalendar
from zonelake.operators.columns import union_by_name, with_global_aggregates
from zonelake.operators.joins import lookup_join, materialize_lookup
from zonelake.workspace import materialize


def tag_holidays(
    records: DataFrame, calendar: HolidayCalendar, municipalities: DataFrame
) -> DataFrame:
    """Flag whether each record's date is a national, state or city holiday at its location."""
    holidays_by_flag = {
        "national_holiday": calendar.national(),
        "state_holiday": calendar.of_states(),
        "city_holiday": materialize_lookup(
            calendar.of_cities(municipalities)
            .select("estado", "cidade", "day")
            .distinct()
        ),
    }
    tagged = facts.parse_facts(
        records, "record_id", "accident_date", "estado", "cidade"
    )
    for flag, holidays in holidays_by_flag.items():
        holidays = holidays.withColumnRenamed("day", "accident_date")
        lookup = holidays.withColumn(flag, F.lit(True))
        tagged = lookup_join(tagged, lookup, holidays.columns, ["record_id"], "left")
    return tagged.select("record_id", "accident_date", *holidays_by_flag).fillna(False)


def compute_holiday_rates(records: DataFrame, calendar: HolidayCalendar) -> DataFrame:
    """Compare each state's holiday and non-holiday accidents per day over the full date range."""
    daily = _daily_counts(records)
    holidays = calendar.observed_in(daily).withColumn("holiday", F.lit(True))
    holidays = with_global_aggregates(
        holidays, daily, first=F.min("day"), last=F.max("day")
    )
    flagged_days = daily.join(
        holidays.filter("day BETWEEN first AND last"), ["estado", "day"], "full"
    )
    flagged_days = flagged_days.fillna({"holiday": False, "accidents": 0})

    is_holiday = F.col("holiday")
    state_totals = flagged_days.groupBy("estado").agg(
        F.count_if(is_holiday).alias("holiday_days"),
        F.sum(F.when(is_holiday, F.col("accidents")).otherwise(0)).alias(
            "holiday_accidents"
        ),
        F.sum(F.when(~is_holiday, F.col("accidents")).otherwise(0)).alias(
            "other_accidents"
        ),
    )
    state_totals = with_global_aggregates(
        state_totals, daily, span=F.datediff(F.max("day"), F.min("day")) + 1
    )
    state_totals = state_totals.withColumn(
        "other_days", F.col("span") - F.col("holiday_days")
    )
    rates = (
        F.try_divide(f"{day_type}_accidents", f"{day_type}_days")
        for day_type in ("holiday", "other")
    )
    return state_totals.select(
        "estado",
        "holiday_days",
        "other_days",
        "holiday_accidents",
        "other_accidents",
        F.try_divide(*rates).alias("rate_ratio"),
    )


def failures_by_holiday_offset(
    records: DataFrame, calendar: HolidayCalendar
) -> DataFrame:
    """Count failures by state and offset in days from the state's nearest holiday.

    Offsets are negative before the holiday and positive after; ties go to the earlier holiday.
    Daily counts and holidays are unioned into one timeline per state, so window functions can find
    the previous and next holiday without joining every day to every holiday.
    """
    daily = _daily_counts(facts.filter_mechanical_failures(records))
    holidays = calendar.observed_in(daily).withColumn("holiday", F.col("day"))
    state_window = Window.partitionBy("estado")
    timeline = union_by_name([daily, holidays]).withColumns(
        {
            "after": F.datediff(
                "day", F.max("holiday").over(state_window.orderBy("day"))
            ),
            "before": F.datediff(
                "day", F.min("holiday").over(state_window.orderBy(F.desc("day")))
            ),
        }
    )
    next_is_nearer = F.col("after").isNull() | (-F.col("before") < F.col("after"))
    offset = F.when(next_is_nearer, F.col("before")).otherwise(F.col("after"))
    return (
        timeline.dropna(subset="failures")
        .groupBy("estado", offset.alias("offset_days"))
        .agg(F.sum("failures").alias("failures"))
    )


def find_long_weekends(
    records: DataFrame, calendar: HolidayCalendar, municipalities: DataFrame
) -> DataFrame:
    """Find each state's runs of three or more consecutive days off, with accident and failure counts.

    Every weekend in such a run overlaps or is adjacent to a holiday, so only dates within two days
    of a holiday are generated.
    """
    holidays = calendar.observed_in(
        municipalities.select(normalize_upper("estado").alias("estado"))
    )
    candidate_days = holidays.toDF("estado", "holiday").withColumn(
        "day", explode_date_range(F.date_sub("holiday", 2), F.date_add("holiday", 2))
    )
    is_day_off = (F.col("day") == F.col("holiday")) | is_weekend("day")
    days_off = candidate_days.filter(is_day_off).select("estado", "day").distinct()

    run_key = F.date_sub(
        "day", F.row_number().over(Window.partitionBy("estado").orderBy("day"))
    )
    daily = facts.daily_counts(records).withColumnRenamed("accident_date", "day")
    runs = (
        days_off.withColumn("run", run_key)
        .join(daily, ["estado", "day"], "left")
        .fillna(0)
        .groupBy("estado", "run")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            F.count("*").cast("int").alias("day_count"),
            F.sum("accidents").alias("accidents"),
            F.sum("failures").alias("failures"),
        )
    )
    return runs.filter(F.col("day_count") >= 3).drop("run")


def _daily_counts(records: DataFrame) -> DataFrame:
    daily = facts.daily_counts(records).withColumnRenamed("accident_date", "day")
    return materialize(daily, "daily-counts")
