"""Strict parsers for date, time and numeric strings.

All parsers ignore surrounding whitespace and return null for invalid input, regardless of ANSI mode.
A regex validates the format first, because Spark's casts are far more lenient (``1e3``, ``2024-1``).
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonelake.functions import ColumnOrName, as_column
from zonelake.functions.text import strip

# One digit below Spark's maximum precision, so sums and differences keep all 18 decimal places.
EXACT_DECIMAL = "decimal(37,18)"

_YEAR_PATTERN = "((?!0000)[0-9]{4})"
_DAY_FIRST_DATE_PATTERN = "([0-9]{1,2})/([0-9]{1,2})/" + _YEAR_PATTERN
_ISO_DATE_PATTERN = _YEAR_PATTERN + "-([0-9]{2})-([0-9]{2})"


def parse_date(text: ColumnOrName, extra_formats: Sequence[str] = ()) -> Column:
    """Parse ``d/M/yyyy`` or ``yyyy-MM-dd``, falling back to the Spark patterns in ``extra_formats``."""
    date_regex = (
        rf"(?sU)\A(?:\s*+(?:{_DAY_FIRST_DATE_PATTERN}|{_ISO_DATE_PATTERN})\s*+|.*)\z"
    )
    date = F.regexp_replace(text, date_regex, "$3$4-$2$5-$1$6").try_cast("date")
    return F.coalesce(
        date, *(F.try_to_date(strip(text), pattern) for pattern in extra_formats)
    )


def parse_second_of_day(text: ColumnOrName) -> Column:
    """Parse ``HH:mm:ss`` into seconds since midnight."""
    time_str = _extract_full_match(text, "((?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])")
    return F.unix_seconds(
        F.concat(F.lit("1970-01-01T"), time_str, F.lit("Z")).cast("timestamp")
    )


def parse_integer(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse an integer with an optional ``-`` sign and ``.0`` suffix. Returns null on overflow."""
    return _extract_full_match(text, r"(-?[0-9]++)(?:\.0)?").try_cast(data_type)


def parse_decimal(text: ColumnOrName, data_type: str = EXACT_DECIMAL) -> Column:
    """Parse a number that uses a comma or a point as its decimal separator."""
    number = _extract_full_match(text, "(-?[0-9]++(?:[,.][0-9]++)?)")
    return F.replace(number, F.lit(","), F.lit(".")).try_cast(data_type)


def parse_as(text: ColumnOrName, data_type: str) -> Column:
    """Parse text into its declared schema type: ``string``, ``date``, ``int`` or ``bigint``."""
    if data_type == "string":
        return as_column(text)
    return parse_date(text) if data_type == "date" else parse_integer(text, data_type)


def _extract_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return the first capture group if the pattern matches the entire trimmed text, else null."""
    return F.get(F.regexp_extract_all(text, F.lit(rf"(?U)\A\s*+{pattern}\s*+\z"), 1), 0)
