"""Refresh the stored panels that the shop's dashboard reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.operators.columns import union_by_name
from zonelake.schemas import ITEMS_TABLE, ORDERS_TABLE, PRODUCTS_TABLE, SHOP_TYPES
from zonelake.shop import panels
from zonelake.sinks.snapshots import SnapshotStore
from zonelake.sources.tables import read_table

# No panel uses these columns, so schema validation skips them.
OPTIONAL_COLUMNS = ("id_item", "fk_ordem_servico")
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def refresh_dashboard(spark: SparkSession, data_dir: str, path: str) -> SnapshotStore:
    """Recompute all five panels from the tables in ``data_dir`` and store them at ``path``.

    Each table's files are listed once, so all panels reflect the same input. Panels are published
    atomically: during the refresh, or if it fails, readers see the previous snapshot.
    """
    orders, items, products = (
        validate_schema(read_table(spark, data_dir, table_name), table_name)
        for table_name in (ORDERS_TABLE, ITEMS_TABLE, PRODUCTS_TABLE)
    )
    store = SnapshotStore(spark, path)
    store.publish(
        {
            "monthly_revenue": panels.monthly_revenue(orders),
            "orders_by_status": panels.orders_by_status(orders),
            "top_orders": panels.top_orders(orders),
            "average_ticket": panels.average_ticket(orders),
            "top_products": panels.top_products(items, products),
        }
    )
    return store


def validate_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` if a required column is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{column} is {actual_types.get(column, 'missing')}, not {expected_type}"
        for column, expected_type in SHOP_TYPES[table_name].items()
        if column not in OPTIONAL_COLUMNS
        and _base_type(actual_types.get(column, "")) != _base_type(expected_type)
    ]
    if errors:
        raise ValueError(
            f"Table {table_name} does not fit the dashboard: {'; '.join(errors)}."
        )
    return df


def build_overview(store: SnapshotStore) -> DataFrame:
    """Union all stored panels into one DataFrame of ``panel``, ``label`` and ``value``."""
    panel_columns = {
        "monthly_revenue": (F.date_format("time", "yyyy-MM"), "faturamento"),
        "orders_by_status": (F.col("status"), "quantidade"),
        "top_orders": (F.col("id_ordem_servico"), "valor_total"),
        "average_ticket": (F.lit(None), "ticket_medio"),
        "top_products": (F.col("produto"), "total_vendido"),
    }
    return union_by_name(
        store.read(panel).select(
            F.lit(panel).alias("panel"),
            label.cast("string").alias("label"),
            F.col(value_col).cast("double").alias("value"),
        )
        for panel, (label, value_col) in panel_columns.items()
    )


def _base_type(dtype: str) -> str:
    """Return the type without its width or precision, which no panel depends on."""
    return "integer" if dtype in INTEGER_TYPES else dtype.partition("(")[0]
