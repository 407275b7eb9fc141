"""Top-k and latest-record selection, over a whole table or per group.

Every operator here reduces its input on the map side, before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelake.functions import ColumnOrName, as_column


def top_k(df: DataFrame, by: str, tiebreaker: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by descending ``by``, nulls last, then ascending ``tiebreaker``."""
    return df.orderBy(F.desc_nulls_last(by), tiebreaker).limit(k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def latest_row(columns: Sequence[str], version_cols: Sequence[str]) -> Column:
    """Aggregate to the struct of ``columns`` with the greatest ``version_cols``; null is oldest."""
    return F.max_by(F.struct(*columns), F.struct(*version_cols))


def keep_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``version_cols``. Supports streaming."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        latest_row(value_cols, version_cols).alias("newest")
    )
    return latest_df.select(*keys, "newest.*").select(*df.columns)


def last_not_null(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Aggregate to the last non-null ``value``, ordered by ``order_by``."""
    return F.max_by(value, F.when(as_column(value).isNotNull(), as_column(order_by)))
