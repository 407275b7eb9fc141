"""Transform raw holiday records into the merged calendar and the client's filtered subset."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions.keys import holiday_column_count
from zonelake.functions.parsing import parse_date
from zonelake.functions.text import is_state, strip_float_suffix, without_holiday_prefix
from zonelake.operators.columns import union_by_name
from zonelake.schemas import HOLIDAY_COLUMNS
from zonelake.settings import HOME_STATE

# Names of the six holiday columns in the archive schema.
ARCHIVE_FIELDS = (
    "data_feriado",
    "dia",
    "tipo",
    "descricao",
    "estado",
    "codigo_municipio",
)


def map_to_trusted_columns(records: DataFrame) -> DataFrame:
    """Rename archive columns to the trusted schema, nulling those the source file type lacks."""
    column_count = holiday_column_count("source_key")
    columns = (
        F.when(column_count > position, F.col(field)).alias(name)
        for position, (field, name) in enumerate(zip(ARCHIVE_FIELDS, HOLIDAY_COLUMNS))
    )
    return records.select("source_key", *columns)


def clean_holidays(holidays_df: DataFrame) -> DataFrame:
    """Trim holiday names and strip their prefix. Dates remain strings in the trusted zone."""
    return holidays_df.withColumn("DIA", without_holiday_prefix("DIA"))


def union_holiday_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union trusted holiday tables with four, five or six columns into one calendar.

    Duplicates are kept, so the output row count equals the total input row count.
    """
    return with_calendar_columns(union_by_name(tables)).select(*HOLIDAY_COLUMNS)


def is_client_holiday(state: str = HOME_STATE) -> Column:
    """Check whether a trusted row applies in ``state``.

    Rows flagged ``nationwide``, meaning their source file has no state column, apply in every
    state. An empty state value alone, as in some optional holidays, does not make a row nationwide.
    """
    return F.col("nationwide") | is_state("ESTADO", state)


def refine_holidays(trusted_df: DataFrame, state: str = HOME_STATE) -> DataFrame:
    """Filter to holidays that apply in ``state``, parse ``DATA`` and add its month as ``MES``.

    Input from multiple files must include a ``nationwide`` column. Without one, the input is
    treated as a single file, and all rows are kept if it has no ``ESTADO`` column.
    """
    if "nationwide" not in trusted_df.columns:
        trusted_df = trusted_df.withColumn(
            "nationwide", F.lit("ESTADO" not in trusted_df.columns)
        )
    filtered_df = (
        with_calendar_columns(trusted_df)
        .filter(is_client_holiday(state))
        .drop("nationwide")
    )
    return filtered_df.withColumn("DATA", parse_date("DATA")).withColumn(
        "MES", F.month("DATA")
    )


def with_calendar_columns(trusted_df: DataFrame) -> DataFrame:
    """Add missing holiday columns as nulls and strip the ``.0`` suffix from municipality codes."""
    missing_columns = [
        name for name in HOLIDAY_COLUMNS if name not in trusted_df.columns
    ]
    padded_df = trusted_df.withColumns(
        dict.fromkeys(missing_columns, F.lit(None).cast("string"))
    )
    return padded_df.withColumn(
        "CODIGO_MUNICIPIO", strip_float_suffix("CODIGO_MUNICIPIO")
    )
