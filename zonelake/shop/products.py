"""Product sales rankings, ABC classification and market basket analysis."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.operators import itemsets
from zonelake.operators.columns import with_global_aggregates
from zonelake.operators.heavy_hitters import find_heavy_hitters
from zonelake.operators.joins import lookup_join, materialize_lookup
from zonelake.operators.ordered import with_running_totals
from zonelake.operators.ranking import top_k_per_group
from zonelake.shop import panels
from zonelake.workspace import materialize

# A product gets the first class whose threshold exceeds the cumulative percentage of units sold
# by higher-ranked products.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}


def top_products_by_month(
    items: DataFrame, products: DataFrame, orders: DataFrame, k: int = panels.TOP_K
) -> DataFrame:
    """Return each month's ``k`` best sellers, based on the active orders updated in that month."""
    dated_orders = panels.filter_active_orders(orders).dropna(subset="data_atualizacao")
    order_months = dated_orders.select(
        F.col("id_ordem_servico").alias("fk_ordem_servico"), panels.order_month()
    )
    valid_items = items.dropna(subset=["fk_ordem_servico", "fk_produto", "quantidade"])
    monthly_totals = (
        lookup_join(
            valid_items, order_months, ["fk_ordem_servico"], spread_by=["id_item"]
        )
        .groupBy("time", F.col("fk_produto").alias("id_produto"))
        .agg(F.sum("quantidade").alias("total_vendido"))
    )
    totals_with_names = monthly_totals.join(
        products.withColumnRenamed("nome", "produto"), "id_produto"
    )
    top_df = top_k_per_group(
        totals_with_names, ["time"], [F.desc("total_vendido"), "id_produto"], k
    )
    return top_df.select("time", "place", "id_produto", "produto", "total_vendido")


def classify_products_abc(items: DataFrame, products: DataFrame) -> DataFrame:
    """Rank all products by units sold, ignoring returns, and classify each as A, B, C or unsold."""
    product_totals = panels.units_sold(items.filter(F.col("quantidade") > 0))
    catalogue = products.join(product_totals, "id_produto", "left").select(
        "id_produto", F.coalesce("total_vendido", F.lit(0)).alias("units")
    )
    amounts = {"products": F.lit(1), "units": F.col("units").cast("decimal(20,0)")}
    ranked_df = with_running_totals(
        catalogue, [], [F.desc("units"), "id_produto"], amounts
    )

    units_before = F.col("units_before")
    units_total = F.col("units_total")
    stock_class = F.when(F.col("units") == 0, "unsold")
    for class_name, threshold_pct in ABC_CLASS_THRESHOLDS.items():
        stock_class = stock_class.when(
            units_before * 100 < units_total * threshold_pct, class_name
        )
    cumulative_share = F.try_divide(
        (units_before + F.col("units")).cast("double"), units_total.cast("double")
    )
    return ranked_df.select(
        "id_produto",
        "units",
        (F.col("products_before") + 1).alias("place"),
        cumulative_share.alias("cumulative_share"),
        stock_class.otherwise("C").alias("stock_class"),
    )


def find_frequent_products(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find products in at least ``min_share`` of the item rows, using a single bounded-size sketch.

    The threshold is lowered by 25% so that the sketch's error cannot cause false negatives.
    """
    heavy_hitters_df = find_heavy_hitters(items, F.col("fk_produto"), 0.75 * min_share)
    return heavy_hitters_df.select(
        F.col("value").alias("fk_produto"), F.col("rows").alias("item_count")
    )


def basket_members(items: DataFrame) -> DataFrame:
    """Return distinct order and product pairs as ``basket`` and ``item``."""
    basket_items = items.select("fk_ordem_servico", "fk_produto").toDF("basket", "item")
    return materialize(basket_items.dropna().distinct(), "basket-members")


def find_product_pairs(items: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` orders, with their ``lift``."""
    basket_items = basket_members(items)
    basket_counts = materialize_lookup(itemsets.count_baskets_per_item(basket_items))
    pairs = itemsets.find_frequent_pairs(basket_items, min_baskets)
    pairs = pairs.toDF("product_a", "product_b", "baskets_both")
    for side, other_side in ("ab", "ba"):
        lookup_df = basket_counts.toDF(f"product_{side}", f"baskets_{side}")
        pairs = lookup_join(
            pairs, lookup_df, [f"product_{side}"], spread_by=[f"product_{other_side}"]
        )
    pairs = with_global_aggregates(
        pairs, basket_items, baskets=F.count_distinct("basket")
    )
    marginal_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    lift = F.col("baskets_both").cast("double") * F.col("baskets") / marginal_product
    return pairs.select(
        "product_a",
        "product_b",
        "baskets_both",
        "baskets_a",
        "baskets_b",
        lift.alias("lift"),
    )


def find_frequent_kits(
    items: DataFrame, min_baskets: int = 3, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Find all frequent itemsets of two or more products, as candidates to sell as kits."""
    basket_items = basket_members(items)
    total_baskets = basket_items.select("basket").distinct().count()
    frequent_itemsets = itemsets.find_frequent_itemsets(
        basket_items, max(min_baskets, math.ceil(min_support * total_baskets))
    )
    return frequent_itemsets.filter(F.size("items") > 1).select(
        F.col("items").alias("products"),
        F.size("items").alias("product_count"),
        "baskets",
        F.try_divide("baskets", F.lit(total_baskets)).alias("support"),
    )
