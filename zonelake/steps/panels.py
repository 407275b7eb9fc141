"""Intermediate steps of the shop's dashboard panels, before the panels limit their results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.operators import ranking
from zonelake.operators.joins import lookup_join
from zonelake.shop import panels, trends
from zonelake.shop.history import ORDER_VERSION
from zonelake.sources.tables import items, order_updates, orders, products


def filter_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active orders that the panels aggregate."""
    return panels.filter_active_orders(orders(spark, data_dir))


def filter_active_finished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active, finished orders used for the average order value."""
    return panels.filter_finished_orders(orders(spark, data_dir))


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active orders within the dashboard's month range."""
    return trends.filter_by_month_range(filter_active(spark, data_dir))


def month_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its month bucket."""
    return orders(spark, data_dir).select(
        "id_ordem_servico", "data_atualizacao", panels.order_month()
    )


def sort_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the active orders by month, as in the revenue series, then by order ID."""
    active_orders = filter_active(spark, data_dir)
    order_values = active_orders.select(
        panels.order_month(), "id_ordem_servico", "valor_total"
    )
    return order_values.orderBy("time", "id_ordem_servico")


def join_items_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join items to their product names, dropping items with no matching product."""
    product_lookup = products(spark, data_dir).withColumnRenamed(
        "id_produto", "fk_produto"
    )
    joined = lookup_join(
        items(spark, data_dir), product_lookup, ["fk_produto"], spread_by=["id_item"]
    )
    return joined.select("id_item", "fk_produto", "nome", "quantidade")


def grouped_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the units sold for each product referenced by an item."""
    return panels.units_sold(items(spark, data_dir))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by units sold, with IDs to distinguish duplicate names."""
    return panels.best_sellers(grouped_sum(spark, data_dir), products(spark, data_dir))


def grouped_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status and ``ativo`` flag, including those the status panel excludes."""
    return (
        orders(spark, data_dir)
        .groupBy("status", "ativo")
        .agg(F.count("*").alias("quantidade"))
    )


def global_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean value of all active orders, finished or not."""
    return filter_active(spark, data_dir).agg(panels.mean_order_value())


def last_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's last non-null price in the change feed."""
    last_price = ranking.last_not_null("valor_total", F.struct(*ORDER_VERSION)).alias(
        "valor_total"
    )
    return order_updates(spark, data_dir).groupBy("id_ordem_servico").agg(last_price)
