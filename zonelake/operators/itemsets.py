"""Frequent pair and itemset mining over baskets.

The operators take ``basket_items``, a materialized table of distinct ``basket`` and ``item`` pairs.
"""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.operators.columns import union_by_name
from zonelake.operators.joins import lookup_join, materialize_lookup
from zonelake.operators.ranking import top_k_per_group
from zonelake.session import shuffle_partitions
from zonelake.sources.tables import create_empty_table
from zonelake.workspace import materialize

# Baskets up to this size are paired within one row; larger ones in chunks of about this size.
CHUNK_SIZE = 64
PAIR_COLUMNS = ("item_a", "item_b")


def count_baskets_per_item(basket_items: DataFrame) -> DataFrame:
    """Count the ``baskets`` that contain each item."""
    return basket_items.groupBy("item").agg(F.count("*").alias("baskets"))


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return each pair ``item_a < item_b`` found in at least ``min_baskets``, with its exact count.

    A very large basket yields quadratically many pairs, nearly all of them infrequent. So each
    item defers its ``min_baskets - 1`` largest baskets above ``chunk_size``. A frequent pair must
    still co-occur in a basket that neither item deferred (prefix filtering), and only those
    candidate pairs are looked up in the deferred baskets.
    """
    frequent_items = _filter_frequent_items(basket_items, min_baskets)
    basket_sizes = frequent_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = materialize(
        basket_sizes.filter(F.col("size") > chunk_size), "big-baskets"
    )
    small_basket_items = lookup_join(
        frequent_items, large_baskets, ["basket"], ["item"], "left_anti"
    )
    large_basket_items = materialize(
        lookup_join(frequent_items, large_baskets, ["basket"], ["item"]), "big-members"
    )

    largest_per_item = top_k_per_group(
        large_basket_items, ["item"], [F.desc("size"), "basket"], min_baskets - 1
    )
    deferred = materialize_lookup(
        largest_per_item.groupBy("item").agg(F.collect_list("basket").alias("aside"))
    )
    prefix_items = lookup_join(
        large_basket_items, deferred, ["item"], ["basket"], "left"
    ).filter(F.col("aside").isNull() | ~F.array_contains("aside", F.col("basket")))
    cooccurrences = _generate_basket_pairs(small_basket_items).unionByName(
        _generate_chunked_pairs(prefix_items, chunk_size)
    )
    candidates = materialize(
        cooccurrences.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("baskets")), "pairs"
    )

    partial_counts = union_by_name(
        [
            candidates,
            _find_deferred_cooccurrences(candidates, deferred, large_basket_items),
        ]
    )
    totals = partial_counts.groupBy(*PAIR_COLUMNS).agg(
        F.sum("baskets").alias("baskets")
    )
    return totals.filter(F.col("baskets") >= min_baskets)


def find_frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return each sorted set of ``items`` contained in at least ``min_baskets`` ``baskets``.

    Infrequent items are filtered out before baskets are aggregated, so basket size is bounded by
    the number of frequent items.
    """
    frequent_items = _filter_frequent_items(basket_items, min_baskets)
    baskets = frequent_items.groupBy("basket").agg(
        F.collect_list("item").alias("items")
    )
    baskets = materialize(baskets.select("items"), "baskets")
    num_baskets = baskets.count()
    if num_baskets == 0:
        return create_empty_table(
            basket_items.sparkSession, {**dict(baskets.dtypes), "baskets": "bigint"}
        )
    # FPGrowth converts minSupport from a fraction to a count; subtracting 0.5 makes that exact.
    fp_growth = FPGrowth(
        minSupport=(min_baskets - 0.5) / num_baskets,
        numPartitions=shuffle_partitions(basket_items.sparkSession),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.select(
        F.sort_array("items").alias("items"), F.col("freq").alias("baskets")
    )


def _filter_frequent_items(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    frequent_items = (
        count_baskets_per_item(basket_items)
        .filter(F.col("baskets") >= min_baskets)
        .select("item")
    )
    return lookup_join(
        basket_items,
        materialize_lookup(frequent_items),
        ["item"],
        ["basket"],
        "left_semi",
    )


def _generate_basket_pairs(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(F.collect_list("item").alias("items"))
    return _explode_pairs(baskets, "items", "items")


def _generate_chunked_pairs(basket_items: DataFrame, chunk_size: int) -> DataFrame:
    basket_items = materialize(basket_items.select("basket", "item"), "paired-members")
    chunk_counts = basket_items.groupBy("basket").agg(
        F.ceil(F.count("*") / chunk_size).alias("chunks")
    )
    chunks = (
        lookup_join(
            basket_items, materialize_lookup(chunk_counts), ["basket"], ["item"]
        )
        .groupBy(
            "basket", "chunks", F.pmod(F.xxhash64("item"), "chunks").alias("chunk")
        )
        .agg(F.collect_list("item").alias("items"))
    )
    replicated_chunks = chunks.select(
        "basket",
        F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"),
        F.col("items").alias("visitors"),
    )
    return _explode_pairs(
        chunks.join(replicated_chunks, ["basket", "chunk"]), "items", "visitors"
    )


def _explode_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    exploded = df.withColumn("item_a", F.explode(left_col)).withColumn(
        "item_b", F.explode(right_col)
    )
    return exploded.filter("item_a < item_b").select(*PAIR_COLUMNS)


def _find_deferred_cooccurrences(
    candidates: DataFrame, deferred: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and basket that contains both items but was deferred by either."""
    pairs = candidates
    for item_col, other_col in (PAIR_COLUMNS, PAIR_COLUMNS[::-1]):
        lookup = deferred.select(
            F.col("item").alias(item_col), F.col("aside").alias(f"{item_col}_aside")
        )
        pairs = lookup_join(pairs, lookup, [item_col], [other_col], "left")
        pairs = pairs.withColumn(
            f"{item_col}_aside", F.coalesce(f"{item_col}_aside", F.array())
        )
    probes = pairs.withColumn(
        "basket", F.explode(F.array_union("item_a_aside", "item_b_aside"))
    )
    item_to_check = F.when(
        F.array_contains("item_a_aside", F.col("basket")), F.col("item_b")
    )
    probes = probes.select(
        *PAIR_COLUMNS, "basket", item_to_check.otherwise(F.col("item_a")).alias("item")
    )
    matches = lookup_join(
        probes,
        large_basket_items.select("basket", "item"),
        ["basket", "item"],
        PAIR_COLUMNS,
        "left_semi",
    )
    return matches.select(*PAIR_COLUMNS, F.lit(1).alias("baskets"))
