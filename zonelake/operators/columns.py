"""Column-level DataFrame transformations."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions import quote_identifier
from zonelake.functions.parsing import parse_as
from zonelake.functions.text import WHITE_SPACE, trim_elements_to_null


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip and upper-case the column names and remove their commas."""
    names = [name.strip(WHITE_SPACE).upper().replace(",", "") for name in df.columns]
    return _rename_by_position(df, names)


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns, ignoring mapping entries for columns that do not exist."""
    return _rename_by_position(df, [renames.get(name, name) for name in df.columns])


def strip_strings(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Trim all string columns, or only those in ``subset``; empty results become null."""
    selected = df.columns if subset is None else subset
    names = [
        name for name, dtype in df.dtypes if dtype == "string" and name in selected
    ]
    # An array function excludes the projection from whole-stage codegen. On a wide table, codegen
    # would produce a method too large for the JVM to JIT-compile, which runs four times slower.
    # In a session that sets ``hugeMethodLimit``, both forms are equally fast.
    return df.withColumns(
        {
            name: trim_elements_to_null(f"array({quote_identifier(name)})")[0]
            for name in names
        }
    )


def apply_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse string columns as their declared types; invalid values become null."""
    return df.withColumns(
        {
            name: parse_as(name, types[name])
            for name, dtype in df.dtypes
            if dtype == "string" and types.get(name, "string") != "string"
        }
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There is no table to stack.")
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not recompute them.

    Predicate pushdown inlines a column's expression into the filter once per reference. Spark
    does not inline generator output, so the columns are produced by a single-row generator.
    """
    columns_struct = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    new_names = {name.lower() for name in columns}
    excluded = ", ".join(
        quote_identifier(name) for name in df.columns if name.lower() in new_names
    )
    return df.select(
        F.expr(f"* EXCEPT ({excluded})" if excluded else "*"),
        F.inline(F.array(columns_struct)),
    )


def with_global_aggregates(
    df: DataFrame, source_df: DataFrame | None = None, **aggregates: Column
) -> DataFrame:
    """Add aggregates over all of ``source_df`` (``df`` by default) to every row.

    They are computed once, as a scalar subquery; an unpartitioned window would instead shuffle all
    rows to one task.
    """
    agg_struct = F.struct(*(expr.alias(name) for name, expr in aggregates.items()))
    subquery = (df if source_df is None else source_df).agg(agg_struct).scalar()
    return (
        df.withColumn("_overall", subquery).select("*", "_overall.*").drop("_overall")
    )


def _rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename columns by position, keeping only the first column for each duplicate name."""
    if len(set(names)) == len(names):
        return df.toDF(*names)
    indexed_df = df.toDF(*(f"column_{position}" for position in range(len(names))))
    return indexed_df.select(
        *(
            F.col(f"column_{names.index(name)}").alias(name)
            for name in dict.fromkeys(names)
        )
    )
