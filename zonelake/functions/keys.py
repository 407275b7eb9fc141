"""Column expressions that derive metadata from object keys. A key includes its directory names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonelake.functions import ColumnOrName, as_column
from zonelake.functions.text import contains_ignore_case

ACCIDENTS = "accidents"
HOLIDAYS = "holidays"

# Keywords used to route object keys.
ACCIDENT_KEYWORD = "datatran"
HOLIDAY_KEYWORD = "feriado"
NATIONAL_KEYWORD = "nacional"
STATE_KEYWORD = "estadual"
CALENDAR_KINDS = ("nacional", "estadual", "facultativo", "municipal")

# Most file systems limit names to 255 bytes; leave room for the partition column name prefix.
MAX_LABEL_LENGTH = 240


def is_csv(key: ColumnOrName) -> Column:
    """Check whether the key ends with ``.csv``, ignoring case."""
    return F.lower(key).endswith(".csv")


def is_zone_csv(key: ColumnOrName, prefix: str) -> Column:
    """Check whether the key is a CSV file at any depth under the case-sensitive prefix."""
    return as_column(key).startswith(prefix) & is_csv(key)


def infer_dataset(key: ColumnOrName) -> Column:
    """Return ``accidents`` or ``holidays``, in that order of precedence, or null for other files."""
    return F.when(contains_ignore_case(key, ACCIDENT_KEYWORD), ACCIDENTS).when(
        contains_ignore_case(key, HOLIDAY_KEYWORD), HOLIDAYS
    )


def is_national(key: ColumnOrName) -> Column:
    """Check whether the key refers to a national holiday file."""
    return contains_ignore_case(key, NATIONAL_KEYWORD)


def holiday_column_count(key: ColumnOrName) -> Column:
    """Return how many of the six holiday columns this type of file contains."""
    return (
        F.when(is_national(key), 4)
        .when(contains_ignore_case(key, STATE_KEYWORD), 5)
        .otherwise(6)
    )


def is_calendar_source(key: ColumnOrName) -> Column:
    """Check whether the file is an input to the merged calendar. Excludes the calendar itself."""
    return F.lower(key).rlike(f"{HOLIDAY_KEYWORD}_({'|'.join(CALENDAR_KINDS)})")


def basename(key: ColumnOrName) -> Column:
    """Return the last path segment of the key."""
    return F.substring_index(key, "/", -1)


def trusted_file_name(key: ColumnOrName) -> Column:
    """Return the output name for a raw file. Files with the same output name overwrite each other."""
    return F.replace(basename(key), F.lit("raw_"), F.lit("trusted_"))


def encode_label(text: ColumnOrName) -> Column:
    """Encode text as an ASCII directory name that is safe in file systems, URIs and globs.

    Uses URL encoding with ``~`` in place of ``%``, so ordinary file names are unchanged.
    """
    encoded = F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%"), F.lit("~"))


def encode_folder_label(text: ColumnOrName) -> Column:
    """Encode text as a label. If too long for a directory name, truncate it and append a hash."""
    label = encode_label(text)
    digest = F.sha2(text, 256)
    truncated = F.concat(
        F.left(label, F.lit(MAX_LABEL_LENGTH - 66)), F.lit("~~"), digest
    )
    return F.when(F.length(label) > MAX_LABEL_LENGTH, truncated).otherwise(label)


def decode_label(label: ColumnOrName) -> Column:
    """Reverse :func:`encode_label`. Returns null for a truncated label."""
    return F.try_url_decode(F.replace(label, F.lit("~"), F.lit("%")))
