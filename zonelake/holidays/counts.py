"""Holiday counts by category, state and month.

Duplicates are counted and nulls form their own group, so each breakdown sums to the total row count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions.parsing import parse_date
from zonelake.sinks.csv import write_csv
from zonelake.workspace import materialize

# Output file name for each grouping column.
COUNT_FILES = {
    "TIPO": "refined_feriados_por_categoria.csv",
    "ESTADO": "refined_feriados_por_estado.csv",
    "MES": "refined_feriados_por_mes.csv",
}


def count_holidays(calendar: DataFrame, by: str) -> DataFrame:
    """Count rows as ``Quantidade_Feriados`` by ``TIPO``, ``ESTADO`` or ``MES`` (month of ``DATA``)."""
    return calendar.groupBy(_grouping_column(by).alias(by)).agg(
        F.count("*").alias("Quantidade_Feriados")
    )


def publish_counts(calendar: DataFrame, by: str, output_dir: str) -> DataFrame:
    """Write the counts as CSV to ``output_dir``, sorted with nulls last, and return them."""
    counts = materialize(count_holidays(calendar, by), "counts").orderBy(
        F.asc_nulls_last(by)
    )
    write_csv(counts, f"{output_dir}/{COUNT_FILES[by]}")
    return counts


def _grouping_column(by: str) -> Column:
    return F.month(parse_date("DATA")) if by == "MES" else F.col(by)
