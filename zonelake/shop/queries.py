"""Shop job entry points. Each reads from a data directory and writes any output to scratch."""

from pyspark.sql import DataFrame, SparkSession

from zonelake.shop import dashboard, history, panels, products, trends
from zonelake.sources import tables
from zonelake.workspace import new_scratch_path


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue from active orders by the month of their last update."""
    return panels.monthly_revenue(tables.orders(spark, data_dir))


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active orders by status."""
    return panels.orders_by_status(tables.orders(spark, data_dir))


def top_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five active orders by value."""
    return panels.top_orders(tables.orders(spark, data_dir))


def average_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average value of finished orders."""
    return panels.average_ticket(tables.orders(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products."""
    return panels.top_products(
        tables.items(spark, data_dir), tables.products(spark, data_dir)
    )


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all five dashboard panels and return an overview of their rows."""
    stored_panels = dashboard.refresh_dashboard(
        spark, data_dir, new_scratch_path(spark, "dashboard")
    )
    return dashboard.build_overview(stored_panels)


def revenue_in_display_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue for the dashboard's display range."""
    return trends.revenue_in_range(tables.orders(spark, data_dir))


def latest_ticket_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest monthly mean order value for a gauge panel."""
    return trends.latest_mean_order_value(tables.orders(spark, data_dir))


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue ratios."""
    return trends.revenue_growth(tables.orders(spark, data_dir))


def approx_ticket_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month."""
    return trends.order_value_percentiles(tables.orders(spark, data_dir))


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per month."""
    return products.top_products_by_month(*_read_shop_tables(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by units sold, for inventory planning."""
    return products.classify_products_abc(
        tables.items(spark, data_dir), tables.products(spark, data_dir)
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear in at least 1% of item rows, using bounded memory."""
    return products.find_frequent_products(tables.items(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders."""
    return products.find_product_pairs(tables.items(spark, data_dir))


def frequent_product_kits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of products that could be sold as kits."""
    return products.find_frequent_kits(tables.items(spark, data_dir))


def upsert_service_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders, upsert the change feed into them and return the result."""
    orders_table = history.OrdersTable(spark, new_scratch_path(spark, "orders"))
    orders_table.load(tables.orders(spark, data_dir))
    orders_table.merge(tables.order_updates(spark, data_dir))
    return orders_table.read()


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions and measure the time spent in the preceding status."""
    return history.status_transitions(tables.order_updates(spark, data_dir))


def orders_by_status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status as of each past month end."""
    return history.status_counts_by_month(tables.order_updates(spark, data_dir))


def _read_shop_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read(spark, data_dir) for read in (tables.items, tables.products, tables.orders)
    ]
