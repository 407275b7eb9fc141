"""Column expressions for parsing and formatting individual CSV lines.

Spark's CSV reader applies one encoding, delimiter and header to a whole scan and parses malformed
quotes leniently. These settings vary between input files, so the expressions take them as columns.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonelake.functions import ColumnOrName, as_column
from zonelake.functions.text import WHITE_SPACE

BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# Null markers written by spreadsheet and pandas exports, matched against the whole field.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_utf8(content: Column) -> Column:
    """Return whether the bytes are valid UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def starts_with_bom(content: Column) -> Column:
    """Return whether the bytes start with a UTF-8 byte order mark (BOM)."""
    return F.substring(content, 1, len(BYTE_ORDER_MARK)) == F.lit(BYTE_ORDER_MARK)


def ends_with_cr(content: Column) -> Column:
    """Return whether the line's last byte is the CR of a CRLF line ending."""
    return F.substring(content, -1, 1) == F.lit(b"\r")


def decode_line(content: Column, is_latin1: Column, is_first: Column) -> Column:
    """Decode a line's bytes, stripping a trailing CR and, on the first line, the BOM."""
    bom_length = F.when(
        is_first & starts_with_bom(content), len(BYTE_ORDER_MARK)
    ).otherwise(0)
    length = F.length(content) - bom_length - ends_with_cr(content).cast("int")
    body = F.substring(content, bom_length + 1, length)
    return F.when(is_latin1, F.decode(body, "ISO-8859-1")).otherwise(
        body.cast("string")
    )


def has_trailing_comma(line: Column) -> Column:
    """Return whether the line ends with a comma, ignoring trailing whitespace."""
    return _strip_trailing_whitespace(line).endswith(",")


def strip_trailing_comma(line: Column) -> Column:
    """Remove one trailing comma, which some exporters add, and any whitespace after it."""
    trimmed = _strip_trailing_whitespace(line)
    return F.when(
        trimmed.endswith(","), F.left(trimmed, F.length(trimmed) - 1)
    ).otherwise(line)


def is_non_blank(line: ColumnOrName) -> Column:
    """Return whether the line contains a non-whitespace character."""
    return as_column(line).rlike(r"(?U)\S")


def remove_quoted_text(line: ColumnOrName) -> Column:
    """Remove double-quoted substrings from the line, pairing quotes from left to right."""
    return F.regexp_replace(line, '"[^"]*+"', "")


def detect_delimiter(line: Column, candidates: Sequence[str]) -> Column:
    """Return the first candidate delimiter that occurs outside quotes, or null if none does."""
    unquoted_text = remove_quoted_text(line)
    return F.coalesce(
        *(
            F.when(unquoted_text.contains(delimiter), delimiter)
            for delimiter in candidates
        )
    )


def tokenize(line: Column, delimiter: Column) -> Column:
    """Split the line into raw tokens, keeping quotes, on a delimiter such as ``,`` or ``;``.

    A quoted field that does not end with its closing quote consumes the rest of the line, which
    :func:`has_malformed_quotes` detects.
    """
    # Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
    field_regex = r'(?s)\G("(?:[^"]++|"")*+"(?=;)|".*+|[^;]*+(?=;));?'
    pattern = F.replace(F.lit(field_regex), F.lit(";"), delimiter)
    quote_aware_tokens = F.regexp_extract_all(F.concat(line, delimiter), pattern, 1)
    return F.when(line.contains('"'), quote_aware_tokens).otherwise(
        F.split(line, delimiter)
    )


def has_malformed_quotes(tokens: ColumnOrName, delimiter: Column) -> Column:
    """Detect malformed quotes in :func:`tokenize` output; no valid token ends with the delimiter."""
    return F.element_at(tokens, -1).endswith(delimiter)


def unquote(token: Column) -> Column:
    """If the token is quoted, strip the enclosing quotes and unescape doubled quotes."""
    inner = F.substring(token, 2, F.length(token) - 2)
    return F.when(
        token.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(token)


def unless_missing(field: ColumnOrName) -> Column:
    """Return the field, or null if it is empty or one of ``NULL_TOKENS``."""
    value = as_column(field)
    return F.when(~value.isin("", *NULL_TOKENS), value)


def format_field(value: ColumnOrName) -> Column:
    """Format a value as a comma-delimited CSV field: empty for null, quoted only when needed."""
    text = as_column(value).cast("string")
    needs_quoting = (
        text.contains(",")
        | text.contains('"')
        | text.contains("\r")
        | text.contains("\n")
    )
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quoting, quoted).otherwise(text), F.lit(""))


@cache
def format_line(values: str) -> Column:
    """Format the string array column named by ``values`` as a comma-delimited CSV line."""
    return F.array_join(F.transform(values, format_field), ",")


def _strip_trailing_whitespace(line: Column) -> Column:
    # rtrim scans the whole line, so skip it when the last byte is printable, non-space ASCII.
    ends_with_visible_ascii = F.substring(line.cast("binary"), -1, 1).between(
        b"!", b"~"
    )
    return F.when(ends_with_visible_ascii, line).otherwise(
        F.rtrim(line, F.lit(WHITE_SPACE))
    )
