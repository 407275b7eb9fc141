"""Test quality metrics against brute-force counts, and rule thresholds on synthetic sources."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.comparing import in_any_order, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import generate_text, table
from zonelake.llm import queries
from zonelake.llm.quality_rules import QualityRule, filter_documents, evaluate_documents

COLUMNS = ("doc_id", "text", "lang", "source")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_quality_metrics(rows):
    for doc_id, text, *_ in rows:
        words = re.findall(WORD_PATTERN, text or "")
        lines = [
            line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)
        ]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        repeated_positions = {
            i + n
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
        n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        counts = (
            sum(map(len, words)),
            n_symbols,
            len(lines) - len(set(lines)),
            len(repeated_positions),
        )
        yield doc_id, len(words), *counts, len(words) < 50 or 2 * len(
            repeated_positions
        ) > len(words)


def test_metrics_match_brute_force_and_results_agree_with_labels(
    spark, sample_dir, tmp_path
):
    rows = (
        corpora.load_sample_rows(sample_dir, columns=COLUMNS) + corpora.edge_case_rows()
    )
    rows += [(-1, "a a a"), (-2, "a a a a"), (-3, "a b\n \n \na b\na b\r\na\xa0b")]
    rows += [(-4, "x y " * 50_000)]
    results_df = queries.quality_verdicts(
        spark, corpora.write_data_dir(tmp_path, documents=rows)
    )
    assert collect_sorted_rows(results_df.drop("kept", "failed_rules")) == in_any_order(
        reference_quality_metrics(rows)
    )

    assert results_df.filter("base_failed AND kept").isEmpty()
    labels = dict(corpora.load_sample_rows(sample_dir, "labels", ["doc_id", "quality"]))
    labeled_rows = [
        row
        for row in results_df.filter("NOT base_failed").collect()
        if row.doc_id in labels
    ]
    assert np.mean([row.kept for row in labeled_rows if labels[row.doc_id] == 1]) > 0.98
    assert np.mean([row.kept for row in labeled_rows if labels[row.doc_id] == 0]) < 0.05


@pytest.mark.usefixtures("as_if_large")
def test_thresholds_adapt_per_source_with_fallback_for_small_groups(spark):
    def generate_tabular_text(seed):
        return generate_text(seed, 60).replace(" ", "| ")

    rows = [(n, generate_text(n, 60), "north", "books") for n in range(300)]
    rows += [(1000 + n, generate_tabular_text(n), None, "tables") for n in range(60)]
    rows += [
        (-1, generate_tabular_text(-1), "north", "books"),
        (-2, generate_tabular_text(-2), "north", None),
        (-3, generate_tabular_text(-3), None, "other tables"),
        (-4, generate_tabular_text(-4), "south", "tables"),
        (None, None, None, None),
    ]
    documents = corpora.with_conflicting_columns(table(spark, rows, COLUMNS))
    failed_df = (
        evaluate_documents(documents)
        .filter("NOT kept")
        .select("doc_id", "failed_rules")
    )
    assert dict(failed_df.collect()) == {
        -1: ["symbols"],
        -2: ["symbols"],
        -4: ["symbols"],
        None: [],
    }

    filtered_rows = filter_documents(documents).collect()
    assert len(filtered_rows) == len(rows) - 4
    corpora.assert_conflicting_columns_preserved(filtered_rows)


def test_results_are_independent_of_partitioning(spark):
    prefix = generate_text("opening", 60)
    rows = [(n, prefix + "b" * n, "north", "books") for n in range(5000)]
    # With fence=0 the thresholds equal the quartiles, so any quartile change affects the result.
    strict_options = {
        "rules": [QualityRule("word_length", "word_chars", "n_words", 0, True)],
        "fence": 0,
    }
    single_partition_rows, multi_partition_rows = (
        collect_sorted_rows(
            evaluate_documents(
                table(spark, rows, COLUMNS, n_partitions), **strict_options
            ).filter("kept")
        )
        for n_partitions in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows
    assert len(single_partition_rows) == pytest.approx(len(rows) / 2, rel=0.02)


def test_handles_null_text_and_empty_input(spark):
    null_text_df = evaluate_documents(table(spark, [(1, None, None, None)], COLUMNS))
    assert collect_sorted_rows(null_text_df) == [(1, 0, 0, 0, 0, 0, True, False, [])]
    assert collect_sorted_rows(evaluate_documents(table(spark, [], COLUMNS))) == []
