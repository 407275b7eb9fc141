"""Steps that clean and refine the accident and holiday data."""

from pyspark.sql import DataFrame, SparkSession

from zonelake.accidents import cleaning as accidents
from zonelake.functions import keys
from zonelake.functions.parsing import parse_date
from zonelake.functions.text import (
    is_state,
    contains_ignore_case,
    without_holiday_prefix,
)
from zonelake.holidays import cleaning as holidays
from zonelake.operators import columns
from zonelake.schemas import (
    CLIENT_HOLIDAY_TYPES,
    DELIVERY_KEY,
    HOLIDAY_COLUMNS,
    UNUSED_ACCIDENT_COLUMNS,
)
from zonelake.settings import HOME_STATE, MECHANICAL_CAUSE
from zonelake.sources.deliveries import (
    filter_by_dataset,
    read_columns,
    infer_trusted_layouts,
)
from zonelake.sources.tables import accident_records, holiday_records, trusted_lines


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the accident archive's columns to their trusted zone names."""
    return accidents.rename_to_trusted_columns(accident_records(spark, data_dir))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the ten columns that the trusted zone excludes from the renamed archive."""
    return rename_columns(spark, data_dir).drop(*UNUSED_ACCIDENT_COLUMNS)


def strip_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from the remaining accident columns without casting them."""
    return columns.strip_strings(drop_columns(spark, data_dir))


def parse_dayfirst_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's raw date string and parsed date."""
    parsed_date = parse_date("data_inversa").alias("DATA")
    return accident_records(spark, data_dir).select(
        "record_id", "data_inversa", parsed_date
    )


def extract_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's date and the month derived during cleaning."""
    return _load_trusted_accidents(spark, data_dir).select("RECORD_ID", "DATA", "MES")


def filter_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the cleaned reports to the home state."""
    return _load_trusted_accidents(spark, data_dir).filter(
        is_state("ESTADO", HOME_STATE)
    )


def filter_cause_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the cleaned reports to mechanical failures, in any state."""
    return _load_trusted_accidents(spark, data_dir).filter(
        contains_ignore_case("CAUSA_ACIDENTE", MECHANICAL_CAUSE)
    )


def refine_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned reports that pass the state and cause filters for the client zone."""
    return accidents.refine_accidents(_load_trusted_accidents(spark, data_dir))


def assign_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each archived holiday row to the four, five or six columns of its holiday type."""
    return holidays.map_to_trusted_columns(holiday_records(spark, data_dir))


def strip_holiday_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holiday's name with and without its prefix."""
    short_name = without_holiday_prefix("dia").alias("short_name")
    return holiday_records(spark, data_dir).select("source_key", "dia", short_name)


def clean_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the holiday archive into trusted zone rows."""
    return holidays.clean_holidays(assign_headers(spark, data_dir))


def union_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the four-, five- and six-column trusted holiday tables into one calendar."""
    trusted = clean_holidays(spark, data_dir)
    return holidays.union_holiday_tables(
        trusted.filter(keys.holiday_column_count("source_key") == column_count).select(
            *HOLIDAY_COLUMNS[:column_count]
        )
        for column_count in (4, 5, 6)
    )


def filter_state_if_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trusted holiday rows that match the home state or have no state column."""
    lines = filter_by_dataset(trusted_lines(spark, data_dir), keys.HOLIDAYS)
    rows = read_columns(lines, infer_trusted_layouts(lines), HOLIDAY_COLUMNS)
    client_holidays = rows.filter(holidays.is_client_holiday())
    return client_holidays.select(*DELIVERY_KEY, "line_no", *HOLIDAY_COLUMNS)


def refine_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived holidays selected for the client zone, cast to the client schema."""
    trusted = clean_holidays(spark, data_dir)
    trusted = trusted.withColumn("nationwide", keys.is_national("source_key"))
    return holidays.refine_holidays(trusted).select(*CLIENT_HOLIDAY_TYPES)


def _load_trusted_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return accidents.clean_accidents(accident_records(spark, data_dir)).drop(
        "RECEIVED_AT"
    )
