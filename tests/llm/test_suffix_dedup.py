"""Test suffix-array deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tests.comparing import in_any_order, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import generate_text, table
from zonelake.llm import prefix_doubling, queries
from zonelake.llm.prefix_doubling import STRIDE, rank_suffixes
from zonelake.llm.suffix_dedup import find_repeats, remove_repeats
from zonelake.workspace import ship_library


def reference_suffix_dedup(rows, length=50):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for offset in range(len(text) - length + 1):
            first_doc_ids.setdefault(text[offset : offset + length], doc_id)
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for offset in range(len(text) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[offset : offset + length]] < doc_id
            ):
                duplicate_mask[offset : offset + length] = b"x" * length
        deduped = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [
            run.span() for run in re.finditer(b"x+", duplicate_mask)
        ], deduped


def collect_dedup_results(df):
    return in_any_order(
        (*row[:2], [*map(tuple, row.spans)], row.kept) for row in df.collect()
    )


def test_query_matches_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in reference_suffix_dedup(
            corpora.load_sample_rows(sample_dir)
        )
    ]
    assert collect_sorted_rows(
        queries.repeated_passages(spark, sample_dir)
    ) == in_any_order(expected)


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_cases_boundaries_and_widely_shared_passage(spark):
    passage = generate_text("passage", 40)
    letters = "".join(generate_text("letters", 60).split())
    long_text = generate_text("very long", 180_000)
    rows = corpora.edge_case_rows() + [
        (1, letters),
        (2, f"1{letters[:49]}2{letters[60:110]}3{letters[120:171]}"),
        (3, letters[100:150] + letters[:50]),
        (4, "q" * 30),
        (5, "q" * 30),
        (6, "q" * 60),
        (7, generate_text("no id", 60)),
        (9500, "b" + "a" * 70),
        (9501, long_text[65_400:65_700] + long_text[131_050:131_100]),
        (9502, generate_text("second under one id", 60)),
        (8, generate_text("first under one id", 30)),
    ]
    rows += [
        (100 + n, f"{generate_text(n, n % 7)} {passage} {generate_text(-n, n % 5)}")
        for n in range(150)
    ]
    documents = corpora.with_conflicting_columns(table(spark, rows))
    assert collect_dedup_results(find_repeats(documents)) == in_any_order(
        reference_suffix_dedup(rows)
    )


@pytest.mark.parametrize("length", [9, 17, 130])
def test_custom_min_bytes_on_highly_repetitive_text(spark, length):
    rng = random.Random(length)
    fragments = ["".join(rng.choices("ab", k=1 + length // 6)) for _ in range(4)]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 40)))) for n in range(80)
    ]
    repeats = find_repeats(table(spark, rows), length)
    assert collect_dedup_results(repeats) == in_any_order(
        reference_suffix_dedup(rows, length)
    )


@pytest.mark.usefixtures("as_if_large")
def test_ranks_match_suffix_order_when_equal_suffixes_span_partitions(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = random.Random(1)
    strings = [b"a" * 90] * 40 + [
        bytes(rng.choices(b"aaaaaaab\xff", k=90)) for _ in range(40)
    ]
    rows = [(n * STRIDE, string) for n, string in enumerate(strings)]
    prefixes = {
        start + i: string[i : i + 30] for start, string in rows for i in range(61)
    }
    ship_library(spark)
    ranked_df = rank_suffixes(
        spark.createDataFrame(rows, "origin long, bytes binary"), 30
    )
    suffixes = ranked_df.selectExpr(
        "origin", "inline(arrays_zip(offsets, ranks, leaders))"
    ).collect()
    ranks = {origin + offset: rank for origin, offset, rank, _ in suffixes}
    first_positions = {
        prefix: position for position, prefix in reversed(prefixes.items())
    }
    assert all(
        first_positions[prefixes[origin + offset]] == leader
        for origin, offset, _, leader in suffixes
    )

    prefix_counts = Counter(prefixes.values())
    assert {
        position for position, prefix in prefixes.items() if prefix_counts[prefix] > 1
    } <= set(ranks)
    rank_classes = sorted(
        {(rank, prefixes[position]) for position, rank in ranks.items()}
    )
    assert all(
        a[0] < b[0] and a[1] < b[1] for a, b in zip(rank_classes, rank_classes[1:])
    )


def test_suffixes_are_shuffled_packed_into_balanced_buckets_despite_skew(
    spark, monkeypatch
):
    rng = random.Random(2)
    strings = [bytes(120)] * 300 + [bytes(rng.choices(b"\0\0\0\0\0 \xff", k=120))] * 2
    strings += [bytes(rng.choices(b"\0" * 30 + b"\x80", k=120)) for _ in range(100)] + [
        b"",
        b"a",
    ]
    rows = [(n * STRIDE, string) for n, string in enumerate(strings)]
    prefixes = {
        start + i: string[i : i + 50]
        for start, string in rows
        for i in range(len(string) - 49)
    }
    shuffles = []

    def spy_by_bucket(df, buckets, original=prefix_doubling.by_bucket):
        if "entry" in df.columns:
            shuffles.append(
                df.selectExpr("bucket", "length(entry) AS bytes").toPandas()
            )
        return original(df, buckets)

    monkeypatch.setattr(prefix_doubling, "by_bucket", spy_by_bucket)
    monkeypatch.setattr(prefix_doubling, "SUFFIXES_PER_BUCKET", 2000)
    ship_library(spark)
    ranked_df = rank_suffixes(
        spark.createDataFrame(rows, "origin long, bytes binary").coalesce(4), 50
    )
    suffixes = ranked_df.selectExpr(
        "origin", "inline(arrays_zip(offsets, leaders))"
    ).collect()
    leaders = {origin + offset: leader for origin, offset, leader in suffixes}
    first_positions = {
        prefix: position for position, prefix in reversed(prefixes.items())
    }
    assert all(
        leaders.get(position, position) == first_positions[prefix]
        for position, prefix in prefixes.items()
    )

    assert len(shuffles) == 2
    for entry_sizes in shuffles:
        assert len(entry_sizes) < len(prefixes) / 10
        assert (
            entry_sizes.groupby("bucket").bytes.sum().max()
            < entry_sizes.bytes.sum() / 3
        )


def test_remove_repeats_preserves_utf8_boundaries_and_other_columns(spark):
    shared = generate_text("shared", 30)
    rows = [(1, f"é{shared}é"), (2, f"xũ{shared}èy"), (3, shared), (4, None), (5, "")]
    documents = corpora.with_conflicting_columns(table(spark, rows))
    result = remove_repeats(documents)
    assert result.columns == documents.columns
    deduped_rows = result.collect()
    assert {row.doc_id: row.text for row in deduped_rows} == {
        1: rows[0][1],
        2: "xy",
        4: None,
        5: "",
    }
    corpora.assert_conflicting_columns_preserved(deduped_rows)


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(table(spark, [])).collect() == []


def test_rejects_out_of_range_min_bytes(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        find_repeats(table(spark, []), 8)
