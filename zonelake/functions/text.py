"""String normalization and comparison helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonelake.functions import ColumnOrName, quote_identifier

# All characters with the Unicode White_Space property. Spark's trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Fast path: most values start and end with visible ASCII, and checking that is 10x faster than
# trimming by a character set. It re-evaluates the input, so it is only used for stored columns.
_IS_UNPADDED_SQL = (
    "{0} >= '!' AND {0} < '~' AND substring(binary({0}), -1, 1) BETWEEN X'21' AND X'7E'"
)
_TRIM_SQL = f"btrim({{0}}, '{WHITE_SPACE}')"
_STRIP_SQL = f"if({_IS_UNPADDED_SQL}, {{0}}, {_TRIM_SQL})"
_TRIM_TO_NULL_SQL = f"if({_IS_UNPADDED_SQL}, {{0}}, nullif({_TRIM_SQL}, ''))"

# Prefix removed from holiday names: "Dia d", "Dia de", "Dia do" or "Dia da".
HOLIDAY_PREFIX_PATTERN = r"(?iU)^\s*Dia d[eoa]?\s+"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    if isinstance(text, str):
        return F.expr(_STRIP_SQL.format(quote_identifier(text)))
    return F.btrim(text, F.lit(WHITE_SPACE))


def tidy(text: ColumnOrName) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return F.nullif(strip(text), F.lit(""))


def trim_elements_to_null(array_expr: str) -> Column:
    """Apply :func:`tidy` to each element of an array given as a SQL expression."""
    return F.expr(
        f"transform({array_expr}, element -> {_TRIM_TO_NULL_SQL.format('element')})"
    )


def normalize_upper(text: ColumnOrName) -> Column:
    """Trim to null and uppercase. Used to compare states, cities and categories."""
    return F.upper(tidy(text))


def normalize_lower(text: ColumnOrName) -> Column:
    """Trim to null and lowercase. Used to compare causes and road conditions."""
    return F.lower(tidy(text))


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    """Check whether the text contains ``substring``. Case-insensitive but accent-sensitive."""
    return F.lower(text).contains(substring.lower())


def is_state(text: ColumnOrName, state: str) -> Column:
    """Check whether the text equals ``state``, ignoring case and surrounding whitespace."""
    return F.upper(strip(text)) == state.upper()


def strip_float_suffix(code: ColumnOrName) -> Column:
    """Remove the trailing ``.0`` from a code that was previously stored as a float."""
    return F.regexp_replace(code, r"\.0\z", "")


def without_holiday_prefix(name: ColumnOrName) -> Column:
    """Shorten ``Dia de Finados`` to ``Finados``; ``Dia dos`` and ``Dia das`` stay."""
    return tidy(F.regexp_replace(name, HOLIDAY_PREFIX_PATTERN, ""))
