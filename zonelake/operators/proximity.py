"""Proximity self-join that finds pairs of rows within given tolerances."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.operators.joins import many_to_many_join

# Grid cell width in tolerances. Per dimension, only one row in four also probes a second cell.
CELL_WIDTH = 8


def find_close_pairs(
    df: DataFrame,
    keys: Sequence[str],
    tolerances: Mapping[str, int | Decimal],
    identity: str,
) -> DataFrame:
    """Find row pairs with equal ``keys`` that differ by at most the tolerance in each named column.

    The result holds the two rows as structs ``a`` and ``b``, where ``a`` has the smaller
    ``identity``. Rows with the same identity are never paired.

    An equi-join on grid cells compares each row only with its neighbours and spreads a hot key
    over its cells. A cell that is still skewed is split across tasks.
    Deduplicate the input first.
    """

    def cell_index(name: str, offset: int) -> Column:
        shifted_value = F.col(name) + F.lit(offset * tolerances[name])
        return F.floor(
            shifted_value.cast("double") / float(CELL_WIDTH * tolerances[name] or 1)
        )

    cell_cols = {f"_{name}_cell": name for name in tolerances}
    indexed_df = df.withColumns(
        {cell_col: cell_index(name, 0) for cell_col, name in cell_cols.items()}
    )
    probe_df = df
    for cell_col, name in cell_cols.items():
        probe_df = probe_df.withColumn(
            cell_col, F.explode(F.sequence(cell_index(name, -1), cell_index(name, 1)))
        )

    join_keys = [*keys, *cell_cols]
    row_struct = F.struct(*df.columns)
    join_inputs = probe_df.select(*join_keys, row_struct.alias("a")), indexed_df.select(
        *join_keys, row_struct.alias("b")
    )
    pairs = many_to_many_join(*join_inputs, join_keys, spread_by=["b"])
    for name, tolerance in tolerances.items():
        pairs = pairs.filter(
            F.abs(F.col("a")[name] - F.col("b")[name]) <= F.lit(tolerance)
        )
    return pairs.filter(F.col("a")[identity] < F.col("b")[identity]).select("a", "b")
