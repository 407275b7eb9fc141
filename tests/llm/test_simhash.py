"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.comparing import in_any_order, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import generate_text, table
from zonelake.llm import queries
from zonelake.llm.components import connected_components
from zonelake.llm.hamming import build_hamming_edges
from zonelake.llm.simhash import drop_near_duplicates, find_near_duplicates

UINT64_MASK = (1 << 64) - 1


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    majority_bits = [
        "01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)
    ]
    return int("".join(majority_bits) or "0", 2)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(fingerprints, radius):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= radius]


def reference_simhash_clusters(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    distinct = {fp for _, fp in fingerprints}
    components = reference_components(distinct, find_pairs_within_radius(distinct, 3))
    for doc_id, fp in fingerprints:
        member_ids = [
            other_id
            for other_id, other_fp in fingerprints
            if other_fp in components[fp]
        ]
        yield doc_id, fp, min(set(member_ids) - {None}, default=None)


def make_near_duplicates(count):
    words = generate_text("original", 400).split()
    return [(n, " ".join([*words[:n], "edit", *words[n + 1 :]])) for n in range(count)]


def test_query_matches_brute_force(spark, sample_dir):
    expected = reference_simhash_clusters(corpora.load_sample_rows(sample_dir))
    assert collect_sorted_rows(
        queries.near_duplicates(spark, sample_dir)
    ) == in_any_order(
        (doc_id, f"{fp:016x}", cluster_id) for doc_id, fp, cluster_id in expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_cases_and_large_duplicate_clusters(spark):
    rows = (
        corpora.edge_case_rows()
        + make_near_duplicates(60)
        + [(100 + n, generate_text(0, 30)) for n in range(60)]
    )
    clusters = find_near_duplicates(
        corpora.with_conflicting_columns(table(spark, rows))
    ).collect()
    unsigned = [
        (doc_id, fp & UINT64_MASK, cluster_id) for doc_id, fp, cluster_id in clusters
    ]
    assert in_any_order(unsigned) == in_any_order(reference_simhash_clusters(rows))


@pytest.mark.parametrize(
    ("radius", "limit"), [*enumerate([50, 3000, 3000, 60_000, 10**6])]
)
def test_hamming_edges_match_brute_force_components_with_skewed_prefixes(
    spark, radius, limit
):
    rng = random.Random(radius)
    fingerprints = {0, UINT64_MASK}
    for current_fp in [rng.getrandbits(64) for _ in range(25)] + [1 << 63] * 12:
        for _ in range(5):
            current_fp ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
            fingerprints.add(current_fp)
    signed = [fp - (fp >> 63 << 64) for fp in fingerprints]
    df = spark.createDataFrame([(fp,) for fp in signed], "fingerprint long")
    edges = build_hamming_edges(df, radius, limit).collect()
    assert reference_components(signed, edges) == reference_components(
        signed, find_pairs_within_radius(signed, radius)
    )


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_span_partitions(spark):
    nodes = random.Random(0).sample(range(-500, 500), 300)
    edges = list(zip(nodes[:200], nodes[1:200])) + [
        (nodes[200], node) for node in nodes[201:]
    ]
    edges_df = spark.createDataFrame(edges, "high long, low long").repartition(8)
    roots = {
        node: min(component)
        for node, component in reference_components(nodes, edges).items()
    }
    assert dict(connected_components(edges_df).collect()) == {
        node: root for node, root in roots.items() if node != root
    }


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = corpora.edge_case_rows() + make_near_duplicates(20)
    documents = corpora.with_conflicting_columns(table(spark, rows))
    result = drop_near_duplicates(documents)
    assert result.columns == documents.columns
    deduped_rows = result.collect()
    expected = {
        (doc_id, fp)
        for doc_id, fp, cluster_id in reference_simhash_clusters(rows)
        if doc_id == cluster_id
    }
    assert in_any_order(
        (row.doc_id, fingerprint(row.text)) for row in deduped_rows
    ) == in_any_order(expected)
    corpora.assert_conflicting_columns_preserved(deduped_rows)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []
