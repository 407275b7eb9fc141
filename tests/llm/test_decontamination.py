"""Test benchmark decontamination against a brute-force word n-gram lookup."""

import hashlib
from collections import defaultdict

import pytest

from tests.comparing import in_any_order, get_physical_plan, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import alphanumeric_words, generate_text, table
from zonelake.llm import queries
from zonelake.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_WORDS = generate_text("item", 30).split()
BENCHMARK_ITEMS = [
    (2, " ".join(BENCHMARK_WORDS)),
    (10, " ".join(BENCHMARK_WORDS[5:20]).upper()),
    (10, "Two, words!"),
    (3, "one"),
    (3, "one"),
    (4, "a b a b a"),
    (None, generate_text("no id", 14)),
    (5, None),
    (6, " ... "),
    (7, " ".join(generate_text("very long", 180_000).split()[-13:])),
]
DOCUMENTS = corpora.edge_case_rows() + [
    (1, " ".join(BENCHMARK_WORDS[:12])),
    (2, " ".join(BENCHMARK_WORDS[12:24])),
    (3, "-".join(BENCHMARK_WORDS[:13] + BENCHMARK_WORDS[4:19])),
    (4, "x a b a b a b a x a b a b"),
    (5, "one" + " x" * 19),
    (6, "one" + " x" * 20),
    (7, " ".join([*BENCHMARK_WORDS[:6], "edit", *BENCHMARK_WORDS[7:13]])),
    (8, " ".join(reversed(BENCHMARK_WORDS))),
]


def reference_contamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = alphanumeric_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[tuple(words[start : start + 13])].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in rows:
        words = alphanumeric_words(text)
        hits = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in ngram_index:
                    hits.update(range(start, start + length))
                    item_ids |= ngram_index[ngram]
        contaminated = bool(hits) and 20 * len(hits) >= len(words)
        yield doc_id, len(words), sorted(hits), sorted(
            map(str, item_ids - {None})
        ), contaminated


def test_query_matches_brute_force_without_shuffle(spark, sample_dir):
    items = corpora.load_sample_rows(sample_dir, "benchmark", ["item_id", "text"])
    overlaps_df = queries.benchmark_overlaps(spark, sample_dir)
    assert collect_sorted_rows(overlaps_df) == in_any_order(
        (
            doc_id,
            n_words,
            len(hits),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, hits, ids, contaminated in reference_contamination(
            corpora.load_sample_rows(sample_dir), items
        )
    )
    assert "Exchange" not in get_physical_plan(overlaps_df)


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_handles_edge_cases_and_short_items_across_block_sizes(spark, block_bytes):
    documents = corpora.with_conflicting_columns(table(spark, DOCUMENTS))
    benchmark = corpora.with_conflicting_columns(
        table(spark, BENCHMARK_ITEMS, ["item_id", "text"])
    )
    expected = list(reference_contamination(DOCUMENTS, BENCHMARK_ITEMS))
    actual_df = find_contamination(documents, benchmark, block_bytes=block_bytes)
    assert collect_sorted_rows(actual_df) == in_any_order(expected)

    clean_df = drop_contaminated(documents, benchmark, block_bytes=block_bytes)
    assert clean_df.columns == documents.columns
    assert get_physical_plan(clean_df).count("by_chunk(") == 1
    clean_rows = clean_df.collect()
    assert in_any_order(row[:2] for row in clean_rows) == in_any_order(
        row for row, (*_, contaminated) in zip(DOCUMENTS, expected) if not contaminated
    )
    corpora.assert_conflicting_columns_preserved(clean_rows)


def test_handles_empty_tables(spark):
    empty_benchmark, benchmark = (
        table(spark, rows, ["item_id", "text"]) for rows in ([], BENCHMARK_ITEMS)
    )
    documents = table(spark, [(1, "a")])
    assert collect_sorted_rows(find_contamination(documents, empty_benchmark)) == [
        (1, 1, [], [], False)
    ]
    assert collect_sorted_rows(find_contamination(table(spark, []), benchmark)) == []
