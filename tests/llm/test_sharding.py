"""Test that shards are complete, balanced and compact, and split at exact weighted medians."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.comparing import in_any_order, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import generate_text, table
from zonelake.llm import queries
from zonelake.llm.kd_tree import assign_leaves
from zonelake.llm.sharding import assign_shards, write_shards


def assert_manifest_complete(manifest, rows):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    assert in_any_order(
        (row.doc_id, row.size, row.text_crc32) for row in manifest
    ) == in_any_order(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts
    )
    row_counts = Counter(row.shard for row in manifest)
    assert sorted((row.shard, row.slot) for row in manifest) == [
        (shard, slot)
        for shard in sorted(row_counts)
        for slot in range(row_counts[shard])
    ]


def bytes_by_shard(manifest):
    sizes = Counter()
    for row in manifest:
        sizes[row.shard] += row.size
    return sizes


def test_builds_sixteen_balanced_shards_and_colocates_duplicates(spark, sample_dir):
    rows = corpora.load_sample_rows(sample_dir)
    manifest = queries.shard_manifest(spark, sample_dir).collect()
    assert_manifest_complete(manifest, rows)
    assert {(row.law, row.grown_shard) for row in manifest} == {("bytes", None)}
    sizes = bytes_by_shard(manifest)
    max_doc_size = max(row.size for row in manifest)
    assert sorted(sizes) == list(range(16))
    assert all(
        abs(size - sizes.total() / 16) <= max_doc_size for size in sizes.values()
    )
    texts = dict(rows)
    assert len({(texts[row.doc_id], row.shard) for row in manifest}) == len(
        set(texts.values())
    )


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_cases_and_skew_from_duplicate_texts(spark):
    edge_cases = [
        (doc_id, text, None)
        for doc_id, text in corpora.edge_case_rows()
        if len(text or "") < 500
    ]
    rows = edge_cases + [
        (n, generate_text(n if n % 2 else 0, 50), "north") for n in range(400)
    ]
    documents = corpora.with_conflicting_columns(
        table(spark, rows, ["doc_id", "text", "lang"])
    )
    manifest = assign_shards(
        documents, target_bytes=45_000, dimensions=["lang"]
    ).collect()
    assert_manifest_complete(manifest, rows)
    sizes = bytes_by_shard(manifest)
    assert len(sizes) == 3
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(
        row.size for row in manifest
    )


def test_kd_tree_matches_sort_based_reference(spark):
    rng = random.Random(0)
    points = [
        (
            rng.getrandbits(63),
            rng.randint(1, 99),
            [rng.random(), 1000 * rng.random() ** 3],
        )
        for _ in range(400)
    ]

    def compute_extent(subset, axis):
        return max(point[2][axis] for point in subset) - min(
            point[2][axis] for point in subset
        )

    def split(subset, first_leaf, n_leaves):
        if n_leaves == 1:
            return {point_id: first_leaf for point_id, _, _ in subset}
        axis = max(
            (0, 1),
            key=lambda axis: compute_extent(subset, axis)
            / compute_extent(points, axis),
        )
        subset, n_left = sorted(subset, key=lambda point: point[2][axis]), n_leaves // 2
        weights = [weight for _, weight, _ in subset]
        target_weight = sum(weights) * n_left / n_leaves
        split_idx = min(
            range(len(subset), 0, -1),
            key=lambda i: abs(sum(weights[:i]) - target_weight),
        )
        return split(subset[:split_idx], first_leaf, n_left) | split(
            subset[split_idx:], first_leaf + n_left, n_leaves - n_left
        )

    points_df = spark.createDataFrame(
        points, "point long, weight long, coordinates array<double>"
    )
    assert dict(assign_leaves(points_df, 5).collect()) == split(points, 0, 5)


def test_write_shards_preserves_rows_and_partitions_by_language(spark, tmp_path):
    rows = [(n, f"{n:04}", ("north", "south")[n % 2]) for n in range(38)]
    rows += [rows[0], (None, "0039", "south")]
    documents = corpora.with_conflicting_columns(
        table(spark, rows, ["doc_id", "text", "lang"])
    )
    write_shards(documents, str(tmp_path / "shards"), shards=2, dimensions=["lang"])
    shards_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(shards_df.drop("shard_")) == collect_sorted_rows(
        documents
    )
    languages_by_shard = defaultdict(set)
    for row in shards_df.collect():
        languages_by_shard[row.shard_].add(row.lang)
    assert sorted(map(sorted, languages_by_shard.values())) == [["north"], ["south"]]


@pytest.mark.parametrize("rows", [[], [(1, "a")]])
def test_handles_fewer_rows_than_shards(spark, rows):
    assert_manifest_complete(
        assign_shards(table(spark, rows), shards=4, dimensions=[]).collect(), rows
    )
