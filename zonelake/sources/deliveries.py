"""Parse CSV rows from a line table in which each delivery may have a different format.

Parsing takes two passes. The first infers each delivery's *layout*: encoding, delimiter and
column names. The second joins the layouts back to the lines and tokenizes each line
independently. No delivery is ever collected into a single task, so files can be of any size.

The larger expressions are cached because streaming jobs reuse them for every micro-batch.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions import csv_text, keys, string_array_literal, quote_identifier
from zonelake.functions.text import strip
from zonelake.operators.columns import with_columns_no_pushdown
from zonelake.operators.joins import lookup_join, materialize_lookup
from zonelake.operators.ranking import keep_latest_per_key
from zonelake.schemas import ACCIDENT_RENAMES, DELIVERY_KEY, HOLIDAY_COLUMNS
from zonelake.settings import RAW_PREFIX, TRUSTED_PREFIX

MISQUOTED = "misquoted"
BAD_HEADER = "bad_header"
TOO_WIDE = "too_wide"

# Deliveries with the same FILE_KEY are versions of one file; the latest by VERSION_COLUMNS is current.
FILE_KEY = ("dataset", "file_name")
VERSION_COLUMNS = ("delivered_at", "object_key")


def profile_deliveries(
    lines: DataFrame, *extra_aggs: Column, repair: bool
) -> DataFrame:
    """Return one row per delivery with its encoding and ``head``, its first non-blank line.

    With ``repair``, one trailing comma is stripped from each line first. ``extra_aggs`` are
    additional aggregates to compute per delivery.
    """
    files = lines.groupBy(*DELIVERY_KEY).agg(*_file_summary_aggs(repair), *extra_aggs)
    head_lines = files.selectExpr(
        "* EXCEPT (utf8_head, latin1_head)",
        "inline(array(if(latin1, latin1_head, utf8_head)))",
    )
    profiles = _with_decoded_text(head_lines).withColumnsRenamed(
        {"line_no": "head_no", "text": "head"}
    )
    return profiles.drop("content")


@cache
def telling_lines(repair: bool) -> list[Column]:
    """Return predicates whose first matches, plus a delivery's first line, determine its layout."""
    content = F.col("content")
    first_byte = F.substring(content, 1, 1)
    starts_with_text = first_byte.between(b"!", b"~") & (first_byte != b",")

    # Blankness depends on the encoding, which is only known after a full scan, so check both.
    def is_non_blank_line(latin1: bool) -> Column:
        text = csv_text.decode_line(content, F.lit(latin1), is_first=F.lit(True))
        repaired = csv_text.strip_trailing_comma(text) if repair else text
        return starts_with_text | csv_text.is_non_blank(repaired)

    return [
        ~csv_text.is_utf8(content),
        is_non_blank_line(latin1=False),
        is_non_blank_line(latin1=True),
    ]


@cache
def raw_slot() -> dict[str, Column]:
    """Derive the target ``dataset`` (null if unknown) and ``file_name`` from a raw object key."""
    return {
        "dataset": keys.infer_dataset("object_key"),
        "file_name": keys.trusted_file_name("object_key"),
    }


def infer_raw_layouts(lines: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """Infer the layout of each CSV in the raw zone; ``dataset`` is null for unrecognised files.

    Accident files have a header: ``header`` holds its normalised column names and ``names`` their
    trusted zone equivalents. Holiday files have none: their type determines their columns, up to six.
    """
    files = profile_deliveries(
        lines.filter(keys.is_zone_csv("object_key", prefix)), repair=True
    )
    layouts = _parse_header(files.withColumns(_raw_routing_columns()))
    return layouts.withColumns(_raw_metadata_columns()).drop("head", "head_no")


def infer_trusted_layouts(lines: DataFrame, prefix: str = TRUSTED_PREFIX) -> DataFrame:
    """Infer the layout of each CSV in the trusted zone: comma-delimited, with the header used as is.

    A trusted file is only replaced under the same key, so its ``file_name`` is the full key.
    ``names`` maps the legacy ``MUNICIPIO`` column to ``CIDADE`` if the latter is missing. Files
    without a state column are flagged as ``nationwide``.
    """
    files = profile_deliveries(
        lines.filter(keys.is_zone_csv("object_key", prefix)), repair=False
    )
    layouts = _parse_header(files.withColumn("delimiter", F.lit(",")))
    return layouts.withColumns(_trusted_metadata_columns()).drop("head", "head_no")


def filter_by_dataset(df: DataFrame, dataset: str) -> DataFrame:
    """Filter lines or layouts to the deliveries that belong to ``dataset``."""
    return df.filter(keys.infer_dataset("object_key") == dataset)


def current(layouts: DataFrame) -> DataFrame:
    """Return the layout of the latest delivery of each file."""
    return keep_latest_per_key(layouts, FILE_KEY, VERSION_COLUMNS)


def decode_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join each line of the given deliveries to its layout and add its decoded, repaired ``text``."""
    return _with_decoded_text(
        lookup_join(
            lines, materialize_lookup(layouts), DELIVERY_KEY, spread_by=["line_no"]
        )
    )


def validate_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the non-blank, non-header lines with their ``tokens``.

    ``problem`` holds the rejection reason. It is null for valid lines, even those missing fields.
    """
    body = decode_lines(lines, layouts).filter("NOT line_no <=> header_no")
    tokens, error = _tokens_and_error_exprs()
    tokenized = with_columns_no_pushdown(
        body.filter(csv_text.is_non_blank("text")), tokens=tokens
    )
    return tokenized.withColumn("problem", error)


def filter_valid_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the data lines that pass validation."""
    return validate_lines(lines, layouts).filter("problem IS NULL")


def with_column_positions(layouts: DataFrame, column_names: Column) -> DataFrame:
    """Add ``positions``: the zero-based index of each name's first occurrence, or -1 if absent."""
    positions = F.transform(
        column_names, lambda name: (F.array_position("names", name) - 1).cast("int")
    )
    return layouts.withColumn("positions", positions)


def read_values(lines: DataFrame, layouts_with_positions: DataFrame) -> DataFrame:
    """Return the valid lines with the ``values`` at their layout's ``positions``.

    Missing fields, empty fields and null tokens become null.
    """
    return with_columns_no_pushdown(
        filter_valid_lines(lines, layouts_with_positions), values=_field_values_expr()
    )


def read_columns(
    lines: DataFrame, layouts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the valid lines with ``columns`` as strings, resolved through each file's layout."""
    return with_named_values(
        read_values(
            lines, with_column_positions(layouts, string_array_literal(columns))
        ),
        columns,
    )


def parse_batch_lines(
    lines: DataFrame,
    layouts_with_positions: DataFrame,
    batch_df: DataFrame,
    prefilter: Column | bool = True,
) -> DataFrame:
    """Parse a batch's lines without shuffling them, returning all lines with the batch's columns.

    Valid lines get ``values`` and rejected lines get a ``problem``. Lines whose ``text`` fails
    ``prefilter`` are not tokenized. Batch size is bounded, so the layouts can always be
    broadcast.
    """
    files = layouts_with_positions.drop(
        *(set(batch_df.columns) - set(DELIVERY_KEY))
    ).join(batch_df, list(DELIVERY_KEY))
    decoded = _with_decoded_text(lines.join(F.broadcast(files), list(DELIVERY_KEY)))
    tokens, error = _tokens_and_error_exprs()
    should_parse = (
        F.expr("NOT line_no <=> header_no") & csv_text.is_non_blank("text") & prefilter
    )
    validated = with_columns_no_pushdown(
        decoded, tokens=F.when(should_parse, tokens)
    ).withColumn("problem", error)
    is_valid = F.expr("tokens IS NOT NULL AND problem IS NULL")
    return with_columns_no_pushdown(
        validated, values=F.when(is_valid, _field_values_expr())
    )


def with_named_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Expand the ``values`` array into one string column per name in ``columns``."""
    return df.selectExpr(
        "*",
        *(
            f"`values`[{index}] AS {quote_identifier(name)}"
            for index, name in enumerate(columns)
        ),
    )


def _with_decoded_text(lines: DataFrame) -> DataFrame:
    decoded, repaired = _decoded_text_exprs()
    return with_columns_no_pushdown(lines.withColumn("text", decoded), text=repaired)


def _parse_header(files: DataFrame) -> DataFrame:
    """Parse ``head`` into ``header`` and its ``width``; malformed quoting yields a null header."""
    tokens, header = _header_field_exprs()
    parsed = with_columns_no_pushdown(files.withColumn("header", tokens), header=header)
    return parsed.withColumn("width", F.expr("coalesce(array_size(header), 0)"))


@cache
def _file_summary_aggs(repair: bool) -> list[Column]:
    is_not_utf8, has_utf8_text, has_latin1_text = telling_lines(repair)
    line = F.struct("line_no", "content")
    return [
        F.min("line_no").alias("first_line_no"),
        F.bool_or(is_not_utf8).alias("latin1"),
        F.lit(repair).alias("repair"),
        F.min(F.when(has_utf8_text, line)).alias("utf8_head"),
        F.min(F.when(has_latin1_text, line)).alias("latin1_head"),
    ]


@cache
def _decoded_text_exprs() -> tuple[Column, Column]:
    is_first = F.expr("line_no = first_line_no")
    text = F.col("text")
    return (
        csv_text.decode_line(F.col("content"), F.col("latin1"), is_first),
        F.when(F.col("repair"), csv_text.strip_trailing_comma(text)).otherwise(text),
    )


@cache
def _header_field_exprs() -> tuple[Column, Column]:
    delimiter = F.col("delimiter")
    is_well_formed = ~csv_text.has_malformed_quotes("header", delimiter)
    return (
        csv_text.tokenize(F.col("head"), delimiter),
        F.when(is_well_formed, F.transform("header", csv_text.unquote)),
    )


@cache
def _tokens_and_error_exprs() -> tuple[Column, Column]:
    delimiter = F.col("delimiter")
    quote_error = F.when(csv_text.has_malformed_quotes("tokens", delimiter), MISQUOTED)
    width_error = F.when(F.col("width") == 0, BAD_HEADER).otherwise(TOO_WIDE)
    return (
        csv_text.tokenize(F.col("text"), delimiter),
        quote_error.when(F.expr("size(tokens) > width"), width_error),
    )


@cache
def _field_values_expr() -> Column:
    fields = F.transform(
        "positions", lambda position: csv_text.unquote(F.get("tokens", position))
    )
    return F.transform(fields, csv_text.unless_missing)


@cache
def _raw_routing_columns() -> dict[str, Column]:
    head = F.col("head")
    dataset = keys.infer_dataset("object_key")
    detected_delimiter = F.when(
        dataset == keys.ACCIDENTS, F.when(head.contains(";"), ";")
    ).otherwise(csv_text.detect_delimiter(head, [",", ";"]))
    return {**raw_slot(), "delimiter": F.coalesce(detected_delimiter, F.lit(","))}


@cache
def _raw_metadata_columns() -> dict[str, Column]:
    def rename_column(name: Column) -> Column:
        new_names = (F.when(name == old, new) for old, new in ACCIDENT_RENAMES.items())
        return F.coalesce(*new_names, name)

    has_header = F.col("dataset") == keys.ACCIDENTS
    header = F.transform(
        "header", lambda name: F.replace(F.upper(strip(name)), F.lit(","))
    )
    holiday_names = F.slice(
        string_array_literal(HOLIDAY_COLUMNS),
        1,
        keys.holiday_column_count("object_key"),
    )
    return {
        "header_no": F.when(has_header, F.col("head_no")),
        "header": F.when(has_header, header),
        "names": F.when(has_header, F.transform(header, rename_column)).otherwise(
            holiday_names
        ),
        "width": F.when(has_header, F.col("width")).otherwise(len(HOLIDAY_COLUMNS)),
    }


@cache
def _trusted_metadata_columns() -> dict[str, Column]:
    def rename_column(name: Column) -> Column:
        is_legacy_city_column = (name == "MUNICIPIO") & ~F.array_contains(
            "header", "CIDADE"
        )
        return F.when(is_legacy_city_column, "CIDADE").otherwise(name)

    return {
        "dataset": keys.infer_dataset("object_key"),
        "file_name": F.col("object_key"),
        "header_no": F.col("head_no"),
        "names": F.transform("header", rename_column),
        "nationwide": ~F.array_contains("header", "ESTADO"),
    }
