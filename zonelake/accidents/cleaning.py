"""Clean raw accident records for the trusted zone and filter them for the refined zone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions.parsing import parse_date
from zonelake.functions.text import is_state, contains_ignore_case
from zonelake.operators.columns import (
    apply_types,
    normalize_headers,
    rename_columns,
    strip_strings,
)
from zonelake.schemas import ACCIDENT_RENAMES, ACCIDENT_TYPES, UNUSED_ACCIDENT_COLUMNS
from zonelake.settings import HOME_STATE, MECHANICAL_CAUSE
from zonelake.sinks.parquet import replace_table


def clean_accidents(
    raw_df: DataFrame, extra_date_formats: Sequence[str] = ()
) -> DataFrame:
    """Rename and cast raw records to the trusted schema, without dropping rows or shuffling.

    Input column names may use any case and contain padding or commas. Missing columns are not
    added, and unknown columns pass through. Unparseable dates and numbers become null. The month
    column ``MES`` is added if there is a date column.
    """
    renamed_df = rename_to_trusted_columns(raw_df).drop(*UNUSED_ACCIDENT_COLUMNS)
    return clean_values(renamed_df, renamed_df.columns, extra_date_formats)


def rename_to_trusted_columns(raw_df: DataFrame) -> DataFrame:
    """Normalize the raw headers and rename the columns to their trusted-zone names."""
    return rename_columns(normalize_headers(raw_df), ACCIDENT_RENAMES)


def clean_values(
    df: DataFrame, columns: Sequence[str], extra_date_formats: Sequence[str] = ()
) -> DataFrame:
    """Trim and cast string ``columns`` that already have their trusted names, and add ``MES``."""
    if "DATA" in columns:
        with_date_df = df.withColumn("DATA", parse_date("DATA", extra_date_formats))
        df = with_date_df.withColumn("MES", F.month("DATA"))
    return strip_strings(apply_types(df, ACCIDENT_TYPES), columns)


def backfill_trusted_table(records_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the typed table at ``path`` with the full cleaned archive and return it."""
    cleaned_df = clean_accidents(records_df).drop("RECEIVED_AT")
    return replace_table(cleaned_df.withColumnRenamed("RECORD_ID", "record_id"), path)


def is_client_failure(state: str = HOME_STATE, cause: str = MECHANICAL_CAUSE) -> Column:
    """Return a predicate for trusted rows in ``state`` whose cause contains ``cause``.

    Rows with a null state or cause never match.
    """
    return is_state("ESTADO", state) & contains_ignore_case("CAUSA_ACIDENTE", cause)


def refine_accidents(
    trusted_df: DataFrame, state: str = HOME_STATE, cause: str = MECHANICAL_CAUSE
) -> DataFrame:
    """Filter trusted rows to one state's mechanical failures for delivery to the client."""
    return trusted_df.filter(is_client_failure(state, cause))
