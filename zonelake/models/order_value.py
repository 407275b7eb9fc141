"""Estimate an order's price from the products it uses.

The source tables have no unit prices, so they are learned. An order's price is modelled as a sum
of *terms*: labour, a base price per item and per unit, and a per-unit adjustment for each of its
products. The model is stored as a table with one row per term, so every product has its own price.

Every training order is used with its actual price and all its products. Residuals are measured per
unit, and the loss is linear for large residuals, so neither a data entry error nor a bulk order
can dominate the fit. The loss is minimised by ``robust_fit``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.models.robust_fit import minimise_robust_loss
from zonelake.operators.joins import lookup_join
from zonelake.sinks.parquet import replace_table
from zonelake.workspace import materialize

ORDER_ID = "id_ordem_servico"
# Each product's adjustment is shrunk towards zero by a pseudo-order in which it has this share.
PRIOR_SHARE = 0.3
MAX_STEPS = 30
# The fit has converged once a step lowers the mean loss by less than this.
TOLERANCE = 1e-4


def build_order_terms(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per order and ``term``, with its ``amount`` and the order's ``item_count``.

    A product's term is its ID cast to string. A null quantity counts as one unit. ``size`` is the
    order's number of units, including returns, plus one for labour.
    """
    product_totals = items.groupBy(
        F.col("fk_ordem_servico").alias(ORDER_ID), "fk_produto"
    ).agg(
        F.count("*").alias("item_count"),
        F.sum(F.coalesce("quantidade", F.lit(1)).cast("double")).alias("units"),
    )
    product_totals = materialize(product_totals, "order-products")
    order_totals = product_totals.groupBy(ORDER_ID).agg(
        F.sum("item_count").alias("item_count"),
        F.sum("units").alias("all_units"),
        (F.sum(F.abs("units")) + 1).alias("size"),
    )
    empty_order_defaults = {"item_count": 0, "all_units": 0, "size": 1}
    enriched_df = materialize(
        orders.join(order_totals, ORDER_ID, "left").fillna(empty_order_defaults),
        "order-totals",
    )
    base_terms_expr = (
        "stack(3, 'labour', 1D, 'item', double(item_count), 'unit', all_units)"
    )
    product_terms = enriched_df.join(
        product_totals.drop("item_count").dropna(subset="fk_produto"), ORDER_ID
    )
    order_cols = [*orders.columns, "item_count", "size"]
    return enriched_df.selectExpr(
        *order_cols, f"{base_terms_expr} AS (term, amount)"
    ).union(product_terms.selectExpr(*order_cols, "string(fk_produto)", "units"))


def train(training_df: DataFrame, path: str) -> None:
    """Fit prices from the terms of orders with a ``valor_total`` and save them to ``path``."""
    price_per_unit = (F.col("valor_total").cast("double") / F.col("size")).alias(
        "per_unit"
    )
    orders = training_df.filter("term = 'labour'").select(ORDER_ID, price_per_unit)
    q1, median, q3 = (
        orders.approxQuantile("per_unit", [0.25, 0.5, 0.75], 1e-4) or [0.0] * 3
    )
    scale = (q3 - q1) / 2 or abs(median) or 1.0

    # There is one equation per order (its terms sum to its price) and one prior equation per
    # product (its adjustment is zero).
    equation_id = F.col(ORDER_ID).cast("string").alias("equation")
    products = (
        training_df.select("term")
        .filter("term NOT IN ('labour', 'item', 'unit')")
        .distinct()
    )
    priors = products.selectExpr(
        "'~' || term AS equation", "term", f"{PRIOR_SHARE}D AS share"
    )
    shares = training_df.select(
        equation_id, "term", (F.col("amount") / F.col("size")).alias("share")
    )
    shares = materialize(shares.union(priors), "shares")
    targets = orders.select(equation_id, (F.col("per_unit") / scale).alias("target"))
    prices = minimise_robust_loss(shares, targets, MAX_STEPS, TOLERANCE)
    replace_table(prices.select("term", (F.col("value") * scale).alias("price")), path)


def predict(terms: DataFrame, path: str) -> DataFrame:
    """Return one row per order in ``terms`` with the saved model's price ``estimate``.

    Products not seen in training fall back to the base price.
    """
    priced_terms = lookup_join(
        terms, terms.sparkSession.read.parquet(path), ["term"], [ORDER_ID], "left"
    )
    estimate = F.coalesce(F.sum(F.col("amount") * F.col("price")), F.lit(0.0))
    order_cols = [
        name for name in terms.columns if name not in ("term", "amount", "size")
    ]
    return priced_terms.groupBy(*order_cols).agg(estimate.alias("estimate"))
