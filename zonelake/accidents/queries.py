"""Accident queries that run against a data directory. Outputs are written to scratch storage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.accidents import cleaning, places, quality, statistics
from zonelake.accidents.corrections import CurrentAccidents
from zonelake.functions.dates import timestamp_ntz_literal
from zonelake.sources.tables import accident_records
from zonelake.workspace import new_scratch_path


def clean_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the typed accident table from the archive, one row per record."""
    records = accident_records(spark, data_dir)
    return cleaning.backfill_trusted_table(
        records, new_scratch_path(spark, "accidents")
    )


def profile_accident_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, padding, cardinality and length of each raw column."""
    return quality.profile_columns(accident_records(spark, data_dir))


def report_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize report arrival delays per month to show when a month is complete."""
    return quality.summarize_arrival_delays(accident_records(spark, data_dir))


def overlooked_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mechanical cause variants that the client extract's filter misses."""
    return quality.find_unmatched_mechanical_causes(accident_records(spark, data_dir))


def find_double_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of records that are likely duplicates with different accident ids."""
    return quality.find_duplicate_reports(accident_records(spark, data_dir))


def upsert_accident_corrections(
    spark: SparkSession,
    data_dir: str,
    initial_load_cutoff: datetime = datetime(2026, 1, 1),
) -> DataFrame:
    """Run an initial load, upsert the later reports, and return one row per accident."""
    records = accident_records(spark, data_dir)
    is_initial_load = F.col("received_at") < timestamp_ntz_literal(initial_load_cutoff)
    table = CurrentAccidents(spark, new_scratch_path(spark, "current-accidents"))
    table.merge(records.filter(is_initial_load))
    table.merge(records.filter(~is_initial_load))
    return table.read()


def accident_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents, failures and victims by state, year and month, with subtotals."""
    return statistics.rollup(accident_records(spark, data_dir))


def failures_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the home state's cities by mechanical failures."""
    return statistics.failures_by_city(accident_records(spark, data_dir))


def top_causes_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most frequent causes in each state."""
    return statistics.top_causes_by_state(accident_records(spark, data_dir))


def severity_by_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the severity of mechanical failures and other accidents by road condition."""
    return statistics.severity_by_conditions(accident_records(spark, data_dir))


def failures_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the home state's failures by weekday and hour, for shift planning."""
    return statistics.count_by_weekday_hour(accident_records(spark, data_dir))


def daily_accident_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each state's daily accident count against a trailing four-week baseline."""
    return statistics.score_daily_anomalies(accident_records(spark, data_dir))


def worst_road_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 km segment of each road with the most accidents."""
    return places.find_worst_stretches(accident_records(spark, data_dir))


def accident_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with high accident counts into hotspots."""
    return places.find_hotspots(accident_records(spark, data_dir))


def place_service_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place eight service bases near the home state's mechanical failures."""
    return places.locate_service_bases(accident_records(spark, data_dir))
