"""Queries for the five panels of the shop's dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions.dates import month_bucket
from zonelake.operators.ranking import top_k
from zonelake.settings import STATUS_FINISHED

TOP_K = 5


def filter_active_orders(orders: DataFrame) -> DataFrame:
    """Filter out soft-deleted orders. Any ``ativo`` value other than 1 is inactive."""
    return orders.filter(F.col("ativo") == 1)


def filter_finished_orders(
    orders: DataFrame, status: str = STATUS_FINISHED, collation: str | None = None
) -> DataFrame:
    """Return the active orders in the final status.

    Statuses are compared exactly, unless a ``collation`` such as ``UNICODE_CI_AI`` is given to
    match a case- and accent-insensitive database.
    """
    return filter_active_orders(orders).filter(_status_column(collation) == status)


def order_month() -> Column:
    """Return an order's reporting month, which is the month of its last update."""
    return month_bucket("data_atualizacao").alias("time")


def mean_order_value() -> Column:
    """Compute the mean order value from the exact sum; ``avg`` would round to six decimal places."""
    mean = F.try_divide(F.sum("valor_total").cast("double"), F.count("valor_total"))
    return mean.alias("ticket_medio")


def revenue_by_month(orders: DataFrame) -> DataFrame:
    """Sum the revenue of active orders per month, regardless of status. The result is unsorted."""
    return (
        filter_active_orders(orders)
        .groupBy(order_month())
        .agg(F.sum("valor_total").alias("faturamento"))
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Return revenue sorted by month, undated orders first. Months without orders are omitted."""
    return revenue_by_month(orders).orderBy("time")


def orders_by_status(orders: DataFrame, collation: str | None = None) -> DataFrame:
    """Count active orders per status, including the null status."""
    grouped_by_status = filter_active_orders(orders).groupBy(
        _status_column(collation).alias("status")
    )
    return grouped_by_status.agg(F.count("*").alias("quantidade"))


def top_orders(orders: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` highest-value active orders, breaking ties by ascending id."""
    order_values = filter_active_orders(orders).select(
        "id_ordem_servico", "valor_total"
    )
    return top_k(order_values, "valor_total", "id_ordem_servico", k)


def average_ticket(
    orders: DataFrame, status: str = STATUS_FINISHED, collation: str | None = None
) -> DataFrame:
    """Return one row with the mean value of finished orders, or null if none has a price."""
    return filter_finished_orders(orders, status, collation).agg(mean_order_value())


def units_sold(items: DataFrame) -> DataFrame:
    """Sum the units sold per product over all items, net of returns. Supports streaming."""
    quantities = items.select(F.col("fk_produto").alias("id_produto"), "quantidade")
    grouped_by_product = quantities.dropna(subset="id_produto").groupBy("id_produto")
    return grouped_by_product.agg(F.sum("quantidade").alias("total_vendido"))


def best_sellers(
    product_totals: DataFrame, products: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` catalogue products by :func:`units_sold`, with id and name."""
    totals_with_names = product_totals.join(products, "id_produto").select(
        "id_produto", F.col("nome").alias("produto"), "total_vendido"
    )
    return top_k(totals_with_names, "total_vendido", "id_produto", k)


def top_products(items: DataFrame, products: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` best sellers. Products with the same name are ranked separately.

    Items are aggregated before the join, so a dominant product cannot skew it.
    """
    return best_sellers(units_sold(items), products, k).drop("id_produto")


def _status_column(collation: str | None) -> Column:
    return F.collate("status", collation) if collation else F.col("status")
