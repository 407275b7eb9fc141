"""Accident statistics by location, time and cause. Records are not deduplicated by accident id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelake.accidents import facts
from zonelake.functions.dates import explode_date_range
from zonelake.operators.columns import union_by_name, with_global_aggregates
from zonelake.operators.joins import lookup_join
from zonelake.operators.ordered import with_running_totals
from zonelake.operators.ranking import top_k_per_group
from zonelake.settings import HOME_STATE
from zonelake.workspace import materialize

# 2^14 HyperLogLog registers take 8 KB and give a standard error of 0.8%.
SKETCH_BITS = 14


def rollup(records: DataFrame) -> DataFrame:
    """Count accidents, failures and victims by state, year and month, with subtotals.

    ``grain`` distinguishes the nulls in subtotal rows from groups with a missing state or date.
    """
    parsed = facts.parse_facts(
        records, "estado", "accident_date", "mechanical", "dead", "injured"
    )
    monthly = parsed.groupBy(
        "estado",
        F.year("accident_date").alias("ano"),
        F.month("accident_date").alias("mes"),
    ).agg(
        *facts.accident_count_aggregates(),
        F.sum("dead").alias("dead"),
        F.sum("injured").alias("injured"),
    )

    # Roll up the monthly aggregates to avoid expanding every record into four grouping sets.
    dimensions = ["estado", "ano", "mes"]
    measures = ["accidents", "failures", "dead", "injured"]
    rollup_level = F.bit_count(F.grouping_id())
    totals = monthly.rollup(*dimensions).agg(
        F.get(F.lit(["month", "year", "state", "total"]), rollup_level).alias("grain"),
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures),
    )
    return totals.select("grain", *dimensions, *measures)


def failures_by_city(records: DataFrame, state: str = HOME_STATE) -> DataFrame:
    """Rank the state's cities by mechanical failures; tied cities share a rank (``place``)."""
    located = facts.parse_facts(
        facts.in_state(records, state), "cidade", "mechanical"
    ).dropna()
    city_counts = materialize(
        located.groupBy("cidade").agg(*facts.accident_count_aggregates()), "cities"
    )
    tie_counts = city_counts.groupBy("failures").count()
    running_totals = with_running_totals(
        tie_counts, [], [F.desc("failures")], {"cities": F.col("count")}
    )
    ranks = running_totals.select(
        "failures", (F.col("cities_before") + 1).alias("place")
    )
    return lookup_join(city_counts, ranks, ["failures"], spread_by=["cidade"]).select(
        "cidade",
        "accidents",
        "failures",
        (F.col("failures") / F.col("accidents")).alias("failure_share"),
        "place",
    )


def top_causes_by_state(records: DataFrame, k: int = 5) -> DataFrame:
    """Return each state's top ``k`` causes and their share of its records with a non-null cause."""
    causes = facts.parse_facts(records, "estado", "cause").dropna()
    counts = causes.groupBy("estado", "cause").agg(F.count("*").alias("accidents"))
    counts = materialize(counts, "causes")
    totals = counts.groupBy("estado").agg(F.sum("accidents").alias("total"))
    top_causes = top_k_per_group(counts, ["estado"], [F.desc("accidents"), "cause"], k)
    share = (F.col("accidents") / F.col("total")).alias("share")
    return top_causes.join(totals, "estado").select(
        "estado", "place", "cause", "accidents", share
    )


def severity_by_conditions(records: DataFrame) -> DataFrame:
    """Compute casualty and fatality rates by weather, lanes, phase of day and mechanical flag."""
    dimensions = ["weather", "lanes", "day_phase", "mechanical"]
    return (
        facts.parse_facts_with_victims(records, *dimensions)
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("accidents"),
            F.avg((F.col("victims") > 0).cast("int")).alias("victim_rate"),
            F.avg((F.col("dead") > 0).cast("int")).alias("fatal_rate"),
            F.avg("victims").alias("mean_victims"),
        )
    )


def count_by_weekday_hour(records: DataFrame, state: str = HOME_STATE) -> DataFrame:
    """Count the state's accidents and failures for all 168 hours of the week (Monday = 1)."""
    parsed = facts.parse_facts(
        facts.in_state(records, state), "accident_date", "second_of_day", "mechanical"
    )
    hour_of_week = F.weekday("accident_date") * 24 + F.floor(
        F.col("second_of_day") / 3600
    )
    counts = (
        parsed.dropna()
        .groupBy(hour_of_week.alias("hour"))
        .agg(*facts.accident_count_aggregates())
    )
    all_hours = records.sparkSession.range(7 * 24, numPartitions=1).toDF("hour")
    all_hours = materialize(all_hours.join(counts, "hour", "left").fillna(0), "week")
    return with_global_aggregates(all_hours, total=F.sum("failures")).select(
        (F.floor(F.col("hour") / 24) + 1).cast("int").alias("weekday_no"),
        F.pmod("hour", F.lit(24)).cast("int").alias("hour_no"),
        "accidents",
        "failures",
        F.try_divide("failures", "total").alias("week_share"),
    )


def score_daily_anomalies(records: DataFrame, baseline_days: int = 28) -> DataFrame:
    """Compute the z-score of each state's daily count against the preceding ``baseline_days``.

    Days without records are zero-filled, so a missing delivery shows up as a drop.
    """
    counts = materialize(facts.daily_counts(records).drop("failures"), "daily-counts")
    states = with_global_aggregates(
        counts.select("estado").distinct(),
        counts,
        first_day=F.min("accident_date"),
        last_day=F.max("accident_date"),
    )
    date_spine = states.select(
        "estado", explode_date_range("first_day", "last_day").alias("accident_date")
    )
    series = date_spine.join(counts, ["estado", "accident_date"], "left").fillna(0)

    state_window = Window.partitionBy("estado").orderBy("accident_date")
    baseline_window = state_window.rowsBetween(-baseline_days, -1)
    with_baseline = series.withColumns(
        {
            "day_no": F.row_number().over(state_window),
            "baseline_mean": F.avg("accidents").over(baseline_window),
            "baseline_sd": F.stddev_samp("accidents").over(baseline_window),
        }
    )
    z_score = F.try_divide(F.col("accidents") - F.col("baseline_mean"), "baseline_sd")
    return (
        with_baseline.filter(F.col("day_no") > baseline_days)
        .drop("day_no")
        .withColumn("score", z_score)
    )


def build_id_sketches(records: DataFrame) -> DataFrame:
    """Compute the record count and a mergeable HLL sketch of accident ids per state and year."""
    parsed = facts.parse_facts(
        records, "accident_id", "estado", "accident_date"
    ).dropna()
    return parsed.groupBy("estado", F.year("accident_date").alias("ano")).agg(
        F.count("*").alias("record_count"),
        F.hll_sketch_agg("accident_id", SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_accidents(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accidents from HLL sketches per state and year, per state and overall."""
    measures = [
        F.coalesce(F.sum("record_count"), F.lit(0)).alias("record_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("accidents"),
    ]
    grouping_sets = (["estado", "ano"], ["estado"], [])
    return union_by_name(
        sketches.groupBy(*keys).agg(*measures) for keys in grouping_sets
    )
