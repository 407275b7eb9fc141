"""Tests that compare the generic operators with brute-force results on skewed data."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import in_any_order, get_physical_plan, collect_sorted_rows
from tests.made_up import NBSP, table
from zonelake.operators import columns, heavy_hitters, itemsets, joins, ordered, ranking
from zonelake.operators.grid_clusters import cluster_cells
from zonelake.operators.kmeans import cluster_points
from zonelake.operators.merge import merge_changes
from zonelake.operators.proximity import find_close_pairs
from zonelake.workspace import materialize


def test_header_normalization_keeps_first_duplicate_column(spark):
    df = spark.sql("SELECT 1, 2, 3, 4").toDF(" uf ", "u.op,", "UF", "estado")
    renamed_df = columns.rename_columns(
        columns.normalize_headers(df), {"UF": "ESTADO", "X": "Y"}
    )
    assert renamed_df.first().asDict() == {"ESTADO": 1, "U.OP": 2}


def test_only_string_columns_are_stripped(spark):
    df = table(spark, "a string, n int", [(f"\tx y{NBSP}", 1), (" ", 2), (None, 3)])
    stripped_df = columns.strip_strings(df.toDF("a.`b", "n"))
    assert collect_sorted_rows(stripped_df) == in_any_order(
        [("x y", 1), (None, 2), (None, 3)]
    )


def test_union_by_name_rejects_empty_input():
    with pytest.raises(ValueError, match="no table"):
        columns.union_by_name([])


def test_filter_does_not_recompute_no_pushdown_columns(spark):
    hashed_df = columns.with_columns_no_pushdown(
        spark.range(9), digest=F.md5(F.col("id").cast("string"))
    )
    assert (
        get_physical_plan(hashed_df.filter("digest > 'a' AND digest < 'd'")).count(
            "md5"
        )
        == 1
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    facts_df = spark.range(400).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN id WHEN 1 THEN 8 END AS key"
    )
    lookup_df = table(
        spark, "key bigint, name string", [(8, "a"), (8, "b"), (4, "c"), (None, "d")]
    )
    joined_df = joins.lookup_join(facts_df, lookup_df, ["key"], ["id"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_lookup_join_salts_hot_key_when_too_large_to_broadcast(spark, as_if_large):
    facts_df = spark.range(8000).selectExpr("id", "if(id < 7000, 1, id) AS key")
    joined_df = joins.lookup_join(
        facts_df, spark.range(8000).toDF("key"), ["key"], ["id"]
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert sum(partition_sizes.values()) == 8000
    assert max(partition_sizes.values()) < 2000


def test_heavy_hitter_counts_are_summed_across_both_merge_levels(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(heavy_hitters, "MERGE_FAN_IN", 2)
    value = F.expr("CASE id % 4 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id END")
    actual = heavy_hitters.find_heavy_hitters(
        spark.range(1200, numPartitions=7), value, 0.1
    )
    assert collect_sorted_rows(actual) == [(-1, 300, pytest.approx(1 / 3))]
    assert heavy_hitters.find_heavy_hitters(spark.range(0), value, 0.1).isEmpty()


def test_latest_per_key_top_k_and_last_not_null(spark):
    rows = [
        ("a", None, 9, "old"),
        ("a", 1, 1, "tied"),
        ("a", 1, 2, None),
        (None, None, 3, "only"),
    ]
    df = table(spark, "key string, time int, id int, value string", rows)
    assert collect_sorted_rows(
        ranking.keep_latest_per_key(df, ["key"], ["time", "id"])
    ) == in_any_order(rows[2:])
    assert [row.id for row in ranking.top_k(df, "time", "id", 3).collect()] == [1, 2, 3]
    last_value = ranking.last_not_null("value", F.struct("time", "id"))
    assert df.agg(last_value).first()[0] == "tied"


@pytest.fixture
def skewed_groups(spark, as_if_large):
    """Return a skewed ``key``/``position``/``value`` DataFrame and the ordered values per key."""
    rng = random.Random(1)
    groups = {
        "hot": [rng.choice([1, 1, 1, 2, None]) for _ in range(150)]
        + [7] * 200
        + [None] * 90
    }
    groups |= {
        key: [rng.choice([1, 2, None]) for _ in range(5)] for key in (None, *"abxyz")
    }
    rows = [
        (key, *entry) for key, values in groups.items() for entry in enumerate(values)
    ]
    rng.shuffle(rows)
    return table(spark, "key string, position int, value int", rows), groups


def test_running_totals_carry_over_slice_boundaries(skewed_groups):
    df, groups = skewed_groups
    actual = ordered.with_running_totals(
        df, ["key"], ["position"], {"sum": F.expr("nvl(value, 0)")}
    )
    assert collect_sorted_rows(actual) == in_any_order(
        (
            key,
            position,
            value,
            sum(filter(None, values[:position])),
            sum(filter(None, values)),
        )
        for key, values in groups.items()
        for position, value in enumerate(values)
    )


def test_run_length_encoding_merges_runs_across_slices(skewed_groups):
    df, groups = skewed_groups
    expected = []
    for key, values in groups.items():
        start = 0
        for run_number, (value, run) in enumerate(itertools.groupby(values), 1):
            end = start + len(list(run))
            next_run = (end, values[end]) if end < len(values) else (None, None)
            expected.append((key, run_number, value, end - start, start, *next_run))
            start = end
    actual = ordered.run_length_encode(df, ["key"], ["position"], "value")
    assert collect_sorted_rows(actual) == in_any_order(expected)


def test_exact_medians(spark, as_if_large):
    rng = random.Random(2)
    groups = {
        size: [rng.randrange(size + 1) for _ in range(size)]
        for size in (1, 2, 3, 4, 300, 301)
    }
    rows = [
        (key, *entry)
        for key, values in groups.items()
        for entry in Counter(values).items()
    ]
    actual = ordered.exact_median(
        table(spark, "key int, value int, n int", rows), ["key"], "value", "n"
    )
    assert dict(actual.collect()) == {
        key: statistics.median(values) for key, values in groups.items()
    }


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_merge_changes_with_and_without_broadcast(spark, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    target_df = table(spark, "key int, n bigint", [(1, 10), (2, 20)])
    changes_df = table(spark, "key int, n bigint", [(2, 1), (2, 2), (3, 3)])
    merged_df = merge_changes(
        target_df,
        changes_df,
        "key",
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
    )
    assert dict(merged_df.collect()) == {1: 10, 2: 23, 3: 3}


def test_close_pairs_are_found_once_across_cell_boundaries(spark, as_if_large):
    rng = random.Random(3)
    points = [
        (
            i,
            i // 2,
            rng.choice("aab"),
            rng.randrange(-20, 20),
            Decimal(rng.randrange(-30, 30)) / 10,
        )
        for i in range(200)
    ]
    df = table(spark, "n int, id int, key string, t int, x decimal(18,2)", points)
    actual = find_close_pairs(df, ["key"], {"t": 3, "x": Decimal("0.5")}, "id").select(
        "a.n", "b.n"
    )
    assert collect_sorted_rows(actual) == in_any_order(
        (a[0], b[0])
        for a, b in itertools.combinations(points, 2)
        if a[1] != b[1]
        and a[2] == b[2]
        and abs(a[3] - b[3]) <= 3
        and abs(a[4] - b[4]) <= 0.5
    )


def test_dense_cell_is_spread_across_partitions(spark):
    points_df = materialize(spark.range(6000).selectExpr("id", "1 AS key", "id AS t"))
    pairs_df = find_close_pairs(points_df, ["key"], {"t": 1000}, "id")
    partition_sizes = dict(pairs_df.groupBy(F.spark_partition_id()).count().collect())
    assert sum(partition_sizes.values()) == sum(6000 - gap for gap in range(1, 1001))
    assert max(partition_sizes.values()) < 0.3 * sum(partition_sizes.values())


def test_lookup_that_is_small_only_when_compressed_is_not_broadcast(spark):
    wide_df, narrow_df = (
        materialize(
            spark.range(20_000).selectExpr("id", f"repeat('x', {width}) AS text")
        )
        for width in (1000, 10)
    )
    assert not joins.fits_broadcast(wide_df)
    assert joins.fits_broadcast(narrow_df)


def flood_fill(cells):
    unvisited, clusters = set(cells), []
    while unvisited:
        cluster = [unvisited.pop()]
        for row, col in cluster:
            neighbors = {
                (row + dr, col + dc) for dr in (-1, 0, 1) for dc in (-1, 0, 1)
            } & unvisited
            unvisited -= neighbors
            cluster.extend(neighbors)
        clusters.append((*min(cluster), len(cluster)))
    return clusters


@pytest.mark.parametrize("shape", ["scattered", "snake"])
def test_clusters_span_any_number_of_tiles(spark, shape):
    grid = list(itertools.product(range(32), repeat=2))
    snake = [
        (row, col) for row, col in grid if row % 2 == 0 or col == (0, 31)[row // 2 % 2]
    ]
    cells = snake if shape == "snake" else random.Random(4).sample(grid, 330)
    df = table(spark, "row int, col int, n int", [(*cell, 1) for cell in cells])
    actual = cluster_cells(df, ["n"], tile_sides=(4, 16, 32))
    assert collect_sorted_rows(actual) == in_any_order(flood_fill(cells))


@pytest.mark.parametrize("distinct", [0, 1, 3])
def test_kmeans_returns_one_centroid_per_point_when_fewer_than_k(spark, distinct):
    points = [(float(i), -1.0) for i in range(distinct)]
    actual = cluster_points(table(spark, "x double, y double", points * 2), 8, 0.001)
    assert collect_sorted_rows(actual) == [
        (n, *point, 2, 0.0) for n, point in enumerate(points, 1)
    ]


def test_kmeans_finds_centroids_among_near_duplicate_points(spark):
    points = [
        (90.0, 90.0),
        *((1 + offset, 1.0) for offset in np.linspace(0, 1e-9, 20).tolist()),
    ]
    centroids = cluster_points(
        table(spark, "x double, y double", points), 4, 0.001
    ).collect()
    assert sorted(row.centre_no for row in centroids) == [1, 2, 3, 4]
    assert sum(row.points for row in centroids) == len(points)


@pytest.fixture
def baskets(spark):
    rng = random.Random(5)
    transactions = [
        sorted(rng.sample(range(30), size)) for size in [2, 3, 4] * 15 + [9, 10, 12, 14]
    ]
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(transactions)
        for item in items
    ]
    return table(spark, "basket bigint, item bigint", rows), transactions


def count_frequent_itemsets(transactions, sizes, min_baskets):
    counts = defaultdict(int)
    for items, size in itertools.product(transactions, sizes):
        for subset in itertools.combinations(items, size):
            counts[subset] += 1
    return {subset: count for subset, count in counts.items() if count >= min_baskets}


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_are_exact_with_large_baskets(baskets, min_baskets):
    items_df, transactions = baskets
    actual = itemsets.find_frequent_pairs(items_df, min_baskets, chunk_size=3).collect()
    assert {(a, b): count for a, b, count in actual} == count_frequent_itemsets(
        transactions, [2], min_baskets
    )


def test_huge_basket_is_counted_without_enumerating_all_pairs(spark):
    huge_df = spark.range(100_000).selectExpr("0L AS basket", "id AS item")
    small_df = table(
        spark, "basket bigint, item bigint", [(1, 5), (1, 6), (2, 5), (2, 6)]
    )
    singletons_df = spark.range(200_000).selectExpr(
        "id + 10 AS basket", "id DIV 2 AS item"
    )
    items_df = columns.union_by_name([huge_df, small_df, singletons_df])
    assert collect_sorted_rows(itemsets.find_frequent_pairs(items_df, 3)) == [(5, 6, 3)]


def test_frequent_itemsets_of_any_size(baskets):
    items_df, transactions = baskets
    actual = itemsets.find_frequent_itemsets(items_df, 2).collect()
    assert {tuple(items): count for items, count in actual} == count_frequent_itemsets(
        transactions, range(1, 15), 2
    )
