"""Steps that read and write files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.accidents.cleaning import clean_accidents
from zonelake.functions import keys, string_array_literal
from zonelake.operators.columns import apply_types
from zonelake.plans.accident_table import AccidentTable
from zonelake.plans.raw_stage import report_deliveries
from zonelake.schemas import (
    ACCIDENT_COLUMNS,
    ACCIDENT_TYPES,
    DELIVERY_KEY,
    HOLIDAY_COLUMNS,
    RAW_ACCIDENT_FIELDS,
)
from zonelake.settings import RAW_PREFIX
from zonelake.sinks.csv import write_csv
from zonelake.sinks.restore import restore_deliveries
from zonelake.sources import deliveries
from zonelake.sources.csv import read_csv
from zonelake.sources.files import read_deliveries
from zonelake.sources.listing import list_deliveries
from zonelake.sources.tables import accident_records, raw_lines, trusted_lines
from zonelake.workspace import materialize, new_scratch_path

LINE_KEY_COLUMNS = (*DELIVERY_KEY, "line_no")


def scan_zone_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the raw zone's CSV files to a directory and read their lines as the jobs do."""
    return read_deliveries(
        spark, restore_deliveries(raw_lines(spark, data_dir)), RAW_PREFIX
    )


def route_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw key with its inferred dataset and, for holidays, expected column count."""
    routed = raw_lines(spark, data_dir).select("object_key").distinct()
    routed = routed.withColumn("dataset", keys.infer_dataset("object_key"))
    column_count = F.when(
        F.col("dataset") == keys.HOLIDAYS, keys.holiday_column_count("object_key")
    )
    return routed.withColumn("holiday_columns", column_count)


def scan_mixed_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw lines as UTF-8, falling back to Latin-1 for files that are not valid UTF-8."""
    return _decode_lines(raw_lines(spark, data_dir), repair=False).select(
        *LINE_KEY_COLUMNS, "latin1", "text"
    )


def repair_trailing_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw line with one trailing comma removed, if present."""
    return _decode_lines(raw_lines(spark, data_dir), repair=True).select(
        *LINE_KEY_COLUMNS, "text"
    )


def scan_delimiter_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw file's inferred delimiter, which may differ from its dataset's default."""
    layouts = deliveries.infer_raw_layouts(raw_lines(spark, data_dir)).dropna(
        subset="dataset"
    )
    return layouts.select(*DELIVERY_KEY, "dataset", "delimiter")


def scan_skip_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid raw lines and the number of null fields each is padded with."""
    lines = raw_lines(spark, data_dir)
    valid_lines = deliveries.filter_valid_lines(
        lines, deliveries.infer_raw_layouts(lines).dropna(subset="dataset")
    )
    return valid_lines.select(
        *LINE_KEY_COLUMNS, (F.col("width") - F.size("tokens")).alias("padded_fields")
    )


def scan_csv_headerless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the six fields of every raw holiday row by position."""
    lines = deliveries.filter_by_dataset(raw_lines(spark, data_dir), keys.HOLIDAYS)
    layouts = deliveries.infer_raw_layouts(lines).withColumn(
        "names", string_array_literal(HOLIDAY_COLUMNS)
    )
    return deliveries.read_columns(lines, layouts, HOLIDAY_COLUMNS).select(
        *LINE_KEY_COLUMNS, *HOLIDAY_COLUMNS
    )


def scan_csv_semicolon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all thirty fields of every raw accident row by header name."""
    lines = deliveries.filter_by_dataset(raw_lines(spark, data_dir), keys.ACCIDENTS)
    layouts = deliveries.infer_raw_layouts(lines).withColumn("names", F.col("header"))
    columns = [name.upper() for name in RAW_ACCIDENT_FIELDS]
    return deliveries.read_columns(lines, layouts, columns).select(
        *LINE_KEY_COLUMNS, *columns
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw accident file's column names, trimmed, upper-cased and without commas."""
    lines = deliveries.filter_by_dataset(raw_lines(spark, data_dir), keys.ACCIDENTS)
    exploded_header = F.posexplode("header").alias("column_no", "column_name")
    headers = deliveries.infer_raw_layouts(lines).select(*DELIVERY_KEY, exploded_header)
    return headers.withColumn("column_no", F.col("column_no") + 1)


def scan_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trusted accident rows as strings, converting tokens such as ``nan`` to null."""
    lines = deliveries.filter_by_dataset(trusted_lines(spark, data_dir), keys.ACCIDENTS)
    rows = deliveries.read_columns(
        lines, deliveries.infer_trusted_layouts(lines), ACCIDENT_COLUMNS
    )
    return rows.select(*LINE_KEY_COLUMNS, *ACCIDENT_COLUMNS)


def scan_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trusted accident rows and cast them to the declared schema."""
    return apply_types(scan_null_tokens(spark, data_dir), ACCIDENT_TYPES)


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned accident archive to CSV and read it back."""
    path = f"{new_scratch_path(spark, 'export')}/acidentes.csv"
    write_csv(
        clean_accidents(accident_records(spark, data_dir)).select(*ACCIDENT_COLUMNS),
        path,
    )
    return read_csv(spark, path, ACCIDENT_TYPES, multiline=True)


def sink_replace_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each accident file's first version, then all versions, and count rows per file."""
    raw_root = restore_deliveries(
        deliveries.filter_by_dataset(raw_lines(spark, data_dir), keys.ACCIDENTS)
    )
    listing = list_deliveries(spark, raw_root, RAW_PREFIX)
    first_deliveries = listing.groupBy("object_key").agg(
        F.min("delivered_at").alias("delivered_at")
    )
    table = AccidentTable(spark, new_scratch_path(spark, "accident-table"))
    table.load(listing.join(first_deliveries, list(DELIVERY_KEY)))
    table.load(listing)
    return table.read().groupBy("file_name").agg(F.count("*").alias("row_count"))


def run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw stage's report for each delivery as a dry run, without writing a zone."""
    lines = raw_lines(spark, data_dir)
    return report_deliveries(
        lines, materialize(deliveries.infer_raw_layouts(lines), "layouts")
    ).processed


def _decode_lines(lines: DataFrame, repair: bool) -> DataFrame:
    return deliveries.decode_lines(
        lines, deliveries.profile_deliveries(lines, repair=repair)
    )
