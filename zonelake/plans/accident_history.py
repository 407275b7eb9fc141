"""Consolidate accidents from trusted files, raw files and the archive into one typed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.accidents.cleaning import clean_accidents
from zonelake.functions.keys import ACCIDENTS, encode_folder_label
from zonelake.functions.text import contains_ignore_case
from zonelake.operators.columns import apply_types, strip_strings, union_by_name
from zonelake.plans.accident_table import parse_accidents
from zonelake.schemas import ACCIDENT_COLUMNS, ACCIDENT_TYPES
from zonelake.settings import MECHANICAL_CAUSE
from zonelake.sources import deliveries


def consolidate_history(
    trusted_lines: DataFrame,
    raw_lines: DataFrame,
    archive_records: DataFrame,
    path: str,
) -> DataFrame:
    """Overwrite the history at ``path`` and read it back. Duplicate rows and ids are kept.

    Each row has the trusted columns, trimmed and with the state uppercased, plus its ``source``.
    The table is partitioned by ``ano`` (the year) and ``uf`` (the state encoded as a folder name),
    so a filter on either prunes partitions.
    """
    trusted_lines, raw_lines = (
        deliveries.filter_by_dataset(lines, ACCIDENTS)
        for lines in (trusted_lines, raw_lines)
    )
    latest_layouts = deliveries.current(deliveries.infer_trusted_layouts(trusted_lines))
    trusted_df = deliveries.read_columns(
        trusted_lines, latest_layouts, ACCIDENT_COLUMNS
    )
    sources = {
        "trusted": strip_strings(
            apply_types(trusted_df, ACCIDENT_TYPES), ACCIDENT_COLUMNS
        ),
        "raw": parse_accidents(
            raw_lines, deliveries.current(deliveries.infer_raw_layouts(raw_lines))
        ),
        "archive": clean_accidents(archive_records),
    }
    history = (
        union_by_name(
            source_df.select(*ACCIDENT_COLUMNS, F.lit(name).alias("source"))
            for name, source_df in sources.items()
        )
        .withColumn("ESTADO", F.upper("ESTADO"))
        .withColumns({"ano": F.year("DATA"), "uf": encode_folder_label("ESTADO")})
    )
    # Rebalance to avoid small files while still splitting large partitions.
    history.hint("rebalance", "ano", "uf").write.parquet(
        path, "overwrite", ["ano", "uf"]
    )
    return history.sparkSession.read.schema(history.schema).parquet(path)


def control_totals(history: DataFrame, cause: str = MECHANICAL_CAUSE) -> DataFrame:
    """Count rows, distinct ids, failures and deaths per source, year and state, including null keys."""
    return history.groupBy("source", "ano", "ESTADO").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("ID").alias("distinct_ids"),
        F.count_if(contains_ignore_case("CAUSA_ACIDENTE", cause)).alias("failures"),
        F.coalesce(F.sum("MORTOS"), F.lit(0)).alias("dead"),
    )
