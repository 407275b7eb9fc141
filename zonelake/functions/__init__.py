"""Column expressions that use only built-in Spark functions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Return the value as a Column, treating a string as an exact column name."""
    return F.expr(quote_identifier(value)) if isinstance(value, str) else value


def string_array_literal(names: Iterable[str]) -> Column:
    """Build an array literal from simple names that need no SQL escaping."""
    return F.expr(f"array({', '.join(map(repr, names))})")
