"""Shared parsing of raw accident fields, so that all analyses use the same definitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions.parsing import (
    parse_date,
    parse_decimal,
    parse_integer,
    parse_second_of_day,
)
from zonelake.functions.text import (
    is_state,
    contains_ignore_case,
    tidy,
    normalize_lower,
    normalize_upper,
)
from zonelake.operators.columns import with_columns_no_pushdown
from zonelake.settings import MECHANICAL_CAUSE

_FACT_EXPRESSIONS = {
    "accident_id": lambda: parse_integer("id", "bigint"),
    "accident_date": lambda: parse_date("data_inversa"),
    "second_of_day": lambda: parse_second_of_day("horario"),
    "estado": lambda: normalize_upper("uf"),
    "cidade": lambda: normalize_upper("municipio"),
    "br": lambda: tidy("br"),
    "km": lambda: parse_decimal("km"),
    "latitude": lambda: parse_decimal("latitude", "decimal(33,30)"),
    "longitude": lambda: parse_decimal("longitude", "decimal(33,30)"),
    "cause": lambda: normalize_lower("causa_acidente"),
    "mechanical": lambda: F.coalesce(_is_mechanical(), F.lit(False)),
    "crash_kind": lambda: normalize_lower("tipo_acidente"),
    "weather": lambda: normalize_lower("condicao_metereologica"),
    "lanes": lambda: normalize_lower("tipo_pista"),
    "road_shape": lambda: normalize_lower("tracado_via"),
    "land_use": lambda: normalize_lower("uso_solo"),
    "day_phase": lambda: normalize_lower("fase_dia"),
    "outcome": lambda: normalize_lower("classificacao_acidente"),
    "vehicles": lambda: parse_integer("veiculos"),
    "dead": lambda: parse_integer("mortos").cast("bigint"),
    "injured": lambda: parse_integer("feridos").cast("bigint"),
}


def parse_facts(records_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, parsing each fact column once and passing other columns through."""
    parsed_df = with_columns_no_pushdown(
        records_df,
        **{
            name: _FACT_EXPRESSIONS[name]()
            for name in columns
            if name in _FACT_EXPRESSIONS
        }
    )
    return parsed_df.select(*columns)


def in_state(records_df: DataFrame, state: str) -> DataFrame:
    """Filter raw records to one state. Apply this first to avoid parsing the other rows."""
    return records_df.filter(is_state("uf", state))


def filter_mechanical_failures(records_df: DataFrame) -> DataFrame:
    """Return the raw records whose cause is a mechanical failure."""
    return records_df.filter(_is_mechanical())


def parse_facts_with_coordinates(records_df: DataFrame, *columns: str) -> DataFrame:
    """Return exact ``latitude``, ``longitude`` and ``columns`` for rows with valid coordinates.

    A coordinate of 0 is a placeholder for a missing value, so those rows are dropped.
    """
    parsed_df = parse_facts(records_df, "latitude", "longitude", *columns)
    return parsed_df.filter(
        "latitude != 0 AND longitude != 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180"
    )


def parse_facts_with_victims(records_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``dead``, ``injured``, ``victims`` and ``columns`` for rows with valid counts.

    Rows where ``dead`` or ``injured`` is null or negative are dropped.
    """
    valid_df = parse_facts(records_df, "dead", "injured", *columns).filter(
        "dead >= 0 AND injured >= 0"
    )
    return valid_df.withColumn("victims", F.col("dead") + F.col("injured"))


def accident_count_aggregates() -> list[Column]:
    """Return the ``accidents`` and ``failures`` aggregates. Requires a ``mechanical`` column."""
    return [F.count("*").alias("accidents"), F.count_if("mechanical").alias("failures")]


def daily_counts(records_df: DataFrame) -> DataFrame:
    """Count accidents and failures per ``estado`` and ``accident_date``, excluding null keys.

    The output grows with the date range rather than the record count, so time series analyses
    use it as their input.
    """
    facts_df = parse_facts(records_df, "estado", "accident_date", "mechanical").dropna()
    return facts_df.groupBy("estado", "accident_date").agg(*accident_count_aggregates())


def _is_mechanical() -> Column:
    return contains_ignore_case("causa_acidente", MECHANICAL_CAUSE)
