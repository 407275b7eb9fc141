"""Skew-tolerant running totals, medians and run-length encoding.

A window function processes each group in a single task. These operators instead range-partition
the table into equally sized slices, compute within each slice, and carry one summary row from
slice to slice. A group that holds most of the table is therefore spread over most of the tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from zonelake.functions import ColumnOrName
from zonelake.operators.columns import union_by_name
from zonelake.operators.heavy_hitters import HotKeys
from zonelake.workspace import materialize

_SLICE_COLUMN = "_slice"


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` columns for each named amount.

    The first sums the amount over the group's preceding rows, the second over all its rows.
    ``order_by`` must be unique within a group, and amounts must not be null.
    """
    temp_cols = {name: f"_{name}" for name in amounts}
    partitioned_df = _range_partition(
        df.withColumns({temp_cols[name]: amounts[name] for name in temp_cols}),
        keys,
        order_by,
    )
    slice_sums = partitioned_df.groupBy(_SLICE_COLUMN, *keys).agg(
        *(F.sum(temp_cols[name]).alias(temp_cols[name]) for name in temp_cols)
    )

    # This window sees one row per slice, so it stays small even without keys.
    slice_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_df = slice_sums.select(
        _SLICE_COLUMN,
        *keys,
        *(
            F.coalesce(F.sum(temp_cols[name]).over(preceding_slices), F.lit(0)).alias(
                temp_cols[name]
            )
            for name in temp_cols
        ),
        *(
            F.sum(temp_cols[name]).over(all_slices).alias(f"{name}_total")
            for name in temp_cols
        ),
    )

    combined_df, row_window = _prepend_carry_rows(
        partitioned_df, carry_df, keys, order_by
    )
    preceding_rows = row_window.rowsBetween(Window.unboundedPreceding, -1)
    totals = {
        f"{name}_before": F.sum(temp_cols[name]).over(preceding_rows)
        for name in temp_cols
    }
    totals |= {
        f"{name}_total": F.first(f"{name}_total").over(preceding_rows)
        for name in temp_cols
    }
    return (
        combined_df.withColumns(totals)
        .filter("NOT _carried")
        .select(*df.columns, *totals)
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute each group's ``median`` from one row per distinct value and its count in ``weight_col``."""
    cumulative_df = with_running_totals(
        df, keys, [value_col], {"rows": F.col(weight_col)}
    )
    starts_at_or_before_midpoint = 2 * F.col("rows_before") <= F.col("rows_total")
    ends_at_or_after_midpoint = 2 * (F.col("rows_before") + F.col(weight_col)) >= F.col(
        "rows_total"
    )
    midpoint_df = cumulative_df.filter(
        starts_at_or_before_midpoint & ends_at_or_after_midpoint
    )
    return midpoint_df.groupBy(*keys).agg(
        F.avg(F.col(value_col).cast("double")).alias("median")
    )


def run_length_encode(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with null-safe equal ``value_col``.

    Besides the keys and the value, each run has a 1-based ``run_no``, its ``run_length`` in rows,
    its ``run_start`` (the first ``order_by`` column of its first row), and the following run's
    ``next_start`` and ``next_value``. Duplicate rows count once.

    Only hot keys are range-partitioned. All others use a single shuffle and a regular window.
    """
    input_df = df.select(*keys, *order_by, value_col)
    hot_keys = HotKeys(input_df, keys)
    if not hot_keys.exist():
        return _encode_small_group_runs(input_df, keys, order_by, value_col)
    input_df = hot_keys.with_parts(input_df)
    small_group_runs = _encode_small_group_runs(
        input_df.filter("_parts = 1"), keys, order_by, value_col
    )
    return small_group_runs.unionByName(
        _encode_large_group_runs(
            input_df.filter("_parts > 1"), keys, order_by, value_col
        )
    )


def _encode_small_group_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    runs = _compute_partial_runs(
        df.repartition(*keys).distinct(), keys, order_by, value_col
    )
    run_window = Window.partitionBy(*keys).orderBy("_piece")
    return runs.select(
        *keys,
        F.col("_piece").alias("run_no"),
        value_col,
        "run_length",
        "run_start",
        F.lead("run_start").over(run_window).alias("next_start"),
        F.lead(value_col).over(run_window).alias("next_value"),
    )


def _encode_large_group_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    partitioned_df = _range_partition(df.distinct(), keys, order_by)
    partial_runs = materialize(
        _compute_partial_runs(
            partitioned_df, [_SLICE_COLUMN, *keys], order_by, value_col
        ),
        "run-pieces",
    )

    # A run may span slices, in which case a slice's first partial run continues the previous one.
    slice_summaries = partial_runs.groupBy(_SLICE_COLUMN, *keys).agg(
        F.min_by(value_col, "_piece").alias("_first"),
        F.max_by(value_col, "_piece").alias("_last"),
        F.count("*").alias("_pieces"),
    )
    slice_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    continues_previous_run = (F.row_number().over(slice_window) > 1) & F.lag(
        "_last"
    ).over(slice_window).eqNullSafe(F.col("_first"))
    cumulative_runs = F.sum(F.col("_pieces") - F.col("_continues").cast("int")).over(
        slice_window
    )
    carry_df = slice_summaries.withColumn("_continues", continues_previous_run).select(
        _SLICE_COLUMN, *keys, (cumulative_runs - F.col("_pieces")).alias("_offset")
    )
    combined_df, row_window = _prepend_carry_rows(
        partial_runs, carry_df, keys, ["_piece"]
    )
    numbered_df = combined_df.withColumn(
        "_run", F.first("_offset").over(row_window) + F.col("_piece")
    )

    # Emit each partial run twice: for its own run, and for the previous run's next_* columns.
    exploded_df = numbered_df.filter("NOT _carried").withColumn(
        "run_no", F.explode(F.array("_run", F.col("_run") - 1))
    )
    is_current_run = F.col("run_no") == F.col("_run")
    return (
        exploded_df.filter(F.col("run_no") > 0)
        .groupBy(*keys, "run_no")
        .agg(
            F.max(F.when(is_current_run, F.col(value_col))).alias(value_col),
            F.sum(F.when(is_current_run, F.col("run_length"))).alias("run_length"),
            F.min(F.when(is_current_run, F.col("run_start"))).alias("run_start"),
            F.min(F.when(~is_current_run, F.col("run_start"))).alias("next_start"),
            F.max(F.when(~is_current_run, F.col(value_col))).alias("next_value"),
        )
    )


def _compute_partial_runs(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the runs within each ``group_cols`` group, numbered from 1 in ``_piece``."""
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    equals_previous = F.lag(value_col).over(window).eqNullSafe(F.col(value_col))
    return (
        df.withColumn("_changes", (F.row_number().over(window) == 1) | ~equals_previous)
        .withColumn("_piece", F.count_if("_changes").over(window))
        .groupBy(*group_cols, "_piece", value_col)
        .agg(F.min(order_by[0]).alias("run_start"), F.count("*").alias("run_length"))
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    # Range bounds are sampled, so materialize the result to give every consumer the same slices.
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return materialize(
        partitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id()), "slices"
    )


def _prepend_carry_rows(
    partitioned_df: DataFrame,
    carry_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> tuple[DataFrame, WindowSpec]:
    """Return the union of both inputs and a window that sorts the carry row first per slice and key."""
    combined_df = union_by_name(
        [
            partitioned_df.withColumn("_carried", F.lit(False)),
            carry_df.withColumn("_carried", F.lit(True)),
        ]
    )
    return combined_df, Window.partitionBy(_SLICE_COLUMN, *keys).orderBy(
        F.desc("_carried"), *order_by
    )
