"""Holiday jobs that read from a data directory and write any output to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from zonelake.holidays import cleaning, counts, days_off, names, quality
from zonelake.schemas import HOLIDAY_TYPES
from zonelake.sinks.csv import write_csv
from zonelake.sources.csv import read_csv
from zonelake.sources.tables import holiday_records, municipalities
from zonelake.workspace import new_scratch_path


def export_holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and merge the archive into one calendar, export it as CSV and read the export back."""
    holidays_df = cleaning.map_to_trusted_columns(holiday_records(spark, data_dir))
    path = f"{new_scratch_path(spark, 'export')}/feriados.csv"
    write_csv(
        cleaning.union_holiday_tables([cleaning.clean_holidays(holidays_df)]), path
    )
    return read_csv(spark, path, HOLIDAY_TYPES, multiline=True)


def holidays_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and export holiday counts by category."""
    return _publish_counts(spark, data_dir, "TIPO")


def holidays_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and export holiday counts by state. National holidays have a null state."""
    return _publish_counts(spark, data_dir, "ESTADO")


def holidays_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and export holiday counts by month, across all years."""
    return _publish_counts(spark, data_dir, "MES")


def dedupe_holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive to one row per date and location."""
    return days_off.deduplicate_by_day_and_location(holiday_records(spark, data_dir))


def working_days_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holidays and working days per city and year."""
    calendar = days_off.HolidayCalendar(holiday_records(spark, data_dir))
    return days_off.working_days(municipalities(spark, data_dir), calendar)


def validate_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with invalid dates, names, categories, codes and states per source file."""
    records = holiday_records(spark, data_dir)
    return quality.count_errors_by_source(records, municipalities(spark, data_dir))


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each source without its all-null columns, and list the kept and dropped columns."""
    records = holiday_records(spark, data_dir)
    return quality.export_without_empty_columns(
        records, new_scratch_path(spark, "holiday-sources")
    )


def unify_holiday_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a holiday name to its canonical name."""
    return names.canonicalize_names(holiday_records(spark, data_dir))


def _publish_counts(spark: SparkSession, data_dir: str, by: str) -> DataFrame:
    calendar = cleaning.map_to_trusted_columns(holiday_records(spark, data_dir))
    return counts.publish_counts(calendar, by, new_scratch_path(spark, "refined"))
