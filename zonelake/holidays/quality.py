"""Data quality checks for the holiday source files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions.keys import encode_folder_label, decode_label
from zonelake.functions.parsing import parse_date
from zonelake.functions.text import (
    tidy,
    normalize_lower,
    normalize_upper,
    strip_float_suffix,
)
from zonelake.holidays.cleaning import ARCHIVE_FIELDS
from zonelake.operators.joins import lookup_join, materialize_lookup


def count_errors_by_source(records: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Count the rows that fail each check, per source file. A row can fail multiple checks."""
    category = normalize_lower("tipo")
    row_checks = {
        "bad_dates": parse_date("data_feriado").isNull(),
        "missing_names": tidy("dia").isNull(),
        "wrong_categories": category.isNull()
        | ~F.lower("source_key").contains(category),
    }
    location_counts = records.groupBy(
        "source_key",
        strip_float_suffix(tidy("codigo_municipio")).alias("code"),
        normalize_upper("estado").alias("estado"),
    ).agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(is_invalid).alias(name)
            for name, is_invalid in row_checks.items()
        ),
    )
    states_by_code = municipalities.groupBy(tidy("codigo_municipio").alias("code")).agg(
        F.collect_set(normalize_upper("estado")).alias("states")
    )
    joined_df = lookup_join(
        location_counts,
        materialize_lookup(states_by_code),
        ["code"],
        ["source_key", "estado"],
        "left",
    )

    is_known_code = F.col("states").isNotNull()
    state_matches = F.coalesce(
        F.array_contains("states", F.col("estado")), F.lit(False)
    )
    lookup_checks = {
        "unknown_codes": F.col("code").isNotNull() & ~is_known_code,
        "wrong_states": is_known_code & ~state_matches,
    }
    return joined_df.groupBy("source_key").agg(
        *(F.sum(name).alias(name) for name in ["row_count", *row_checks]),
        *(
            F.sum(F.when(is_invalid, F.col("row_count")).otherwise(0)).alias(name)
            for name, is_invalid in lookup_checks.items()
        ),
    )


def populated_columns_by_source(records: DataFrame) -> DataFrame:
    """List the populated and all-null columns of each source file."""

    def column_names(is_populated: bool) -> Column:
        matching_names = (
            F.when((F.count(name) > 0) == is_populated, name) for name in ARCHIVE_FIELDS
        )
        return F.array_compact(F.array(*matching_names))

    return records.groupBy("source_key").agg(
        F.count("*").alias("row_count"),
        column_names(True).alias("kept_columns"),
        column_names(False).alias("dropped_columns"),
    )


def export_without_empty_columns(records: DataFrame, path: str) -> DataFrame:
    """Write records partitioned by source, omitting all-null columns, and return a column summary.

    The output is JSON Lines with null fields omitted. An all-null column therefore never appears in
    its source's partition, and sources with different columns are written in one pass without a
    shuffle. If a key is too long for the partition directory name, it is stored in ``source_key``.
    """
    label = encode_folder_label("source_key")
    long_key = F.when(decode_label(label).isNull(), F.col("source_key")).alias(
        "source_key"
    )
    output_df = records.select(label.alias("source"), long_key, *ARCHIVE_FIELDS)
    output_df.write.mode("overwrite").partitionBy("source").json(
        path, ignoreNullFields=True
    )
    return populated_columns_by_source(records)
