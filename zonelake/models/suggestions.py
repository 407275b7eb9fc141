"""Recommend products that are likely to be missing from an order.

For each product, the model ranks co-occurring products by the fraction of its orders that also
contain them. An order's recommendations are the top-scoring co-occurrences of any of its products,
supplemented by the most popular products overall.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions import ColumnOrName
from zonelake.operators import itemsets
from zonelake.operators.columns import union_by_name, with_global_aggregates
from zonelake.operators.joins import lookup_join, materialize_lookup
from zonelake.operators.ordered import with_running_totals
from zonelake.operators.ranking import top_k_per_group
from zonelake.workspace import materialize

# Smoothing prior added to each product's order count, so that a score based on few orders does
# not outrank a well-supported one.
PRIOR_ORDERS = 5


def used_products(
    items: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the distinct pairs of dated order (``basket``) and catalogue product (``item``).

    ``last_item`` is the product's highest item id in the order; ``updated_at`` is the order's time.
    """
    basket_items = (
        items.groupBy(
            F.col("fk_ordem_servico").alias("basket"), F.col("fk_produto").alias("item")
        )
        .agg(F.max("id_item").alias("last_item"))
        .dropna()
    )
    order_dates = orders.select("id_ordem_servico", "data_atualizacao").toDF(
        "basket", "updated_at"
    )
    catalogue = products.select(F.col("id_produto").alias("item"))
    basket_items = lookup_join(
        basket_items, catalogue, ["item"], ["basket"], "left_semi"
    )
    return materialize(
        lookup_join(basket_items, order_dates.dropna(), ["basket"], ["item"]),
        "used-products",
    )


def train(basket_items: DataFrame, path: str, min_orders: int = 3) -> None:
    """Rank the items that co-occur with each ``leader`` by ``score`` and write them to ``path``.

    The list with a null ``leader`` ranks all products by the fraction of orders containing them.
    """
    item_counts = materialize_lookup(itemsets.count_baskets_per_item(basket_items))
    pairs = itemsets.find_frequent_pairs(basket_items, min_orders)
    both_directions = F.stack(F.lit(2), "item_a", "item_b", "item_b", "item_a").alias(
        "leader", "item"
    )
    cooccurrences = lookup_join(
        pairs.select(both_directions, "baskets"),
        item_counts.toDF("leader", "orders"),
        ["leader"],
        ["item"],
    )
    popularity = with_global_aggregates(
        item_counts, basket_items, orders=F.count_distinct("basket")
    )
    score = F.col("baskets") / (F.col("orders") + PRIOR_ORDERS)
    scored = union_by_name([cooccurrences, popularity]).select(
        "leader", "item", score.alias("score")
    )
    ranked = with_running_totals(
        scored, ["leader"], [F.desc("score"), "item"], {"entries": F.lit(1)}
    )
    ranked.write.parquet(path)


def recommend_items(basket_items: DataFrame, path: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` items not already in each ``basket``, with their rank in ``place``.

    A basket of n items excludes at most n entries of a ranked list, so the first n + k entries
    are guaranteed to contain the top k and the rest can be skipped.
    """
    rankings = basket_items.sparkSession.read.parquet(path)
    depths = materialize_lookup(
        basket_items.groupBy("basket").agg((F.count("*") + k).alias("depth"))
    )
    items_with_depth = lookup_join(
        basket_items.select("basket", "item"), depths, ["basket"], ["item"]
    )
    queries = union_by_name(
        [items_with_depth.withColumnRenamed("item", "leader"), depths]
    )

    # Split each list into pages that double in size, so fetching the top n becomes an equi-join.
    def page_number(rank: ColumnOrName) -> Column:
        return F.length(F.bin(rank))

    list_key = F.struct("leader").alias("list")
    pages = F.explode(F.sequence(F.lit(1), page_number("depth"))).alias("page")
    entries = rankings.select(
        list_key,
        page_number(F.col("entries_before") + 1).alias("page"),
        "item",
        "score",
        "entries_before",
    )
    matches = lookup_join(
        queries.select("basket", "depth", list_key, pages),
        entries,
        ["list", "page"],
        ["basket"],
    ).filter(F.col("entries_before") < F.col("depth"))

    existing_items = basket_items.select("basket", "item", F.lit(True).alias("held"))
    candidates = (
        union_by_name([matches.select("basket", "item", "score"), existing_items])
        .groupBy("basket", "item")
        .agg(F.max("score").alias("score"), F.max("held").alias("held"))
        .filter(F.col("held").isNull())
    )
    top_items = top_k_per_group(candidates, ["basket"], [F.desc("score"), "item"], k)
    return top_items.select("basket", "place", "item")


def recommend_for_holdout(basket_items: DataFrame, path: str, k: int = 5) -> DataFrame:
    """Hold out each basket's last product for evaluation and run :func:`recommend_items` on the rest."""
    holdout = materialize_lookup(
        basket_items.groupBy("basket").agg(
            F.max_by("item", "last_item").alias("hidden")
        )
    )
    observed = lookup_join(basket_items, holdout, ["basket"], ["item"]).filter(
        "item != hidden"
    )
    return recommend_items(materialize(observed, "shown"), path, k).join(
        holdout, "basket"
    )
