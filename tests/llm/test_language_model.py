"""Test the deleted-interpolation language model against a dict-based reference implementation."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.comparing import in_any_order, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import generate_text, table
from zonelake.llm import language_model, queries
from zonelake.llm.language_model import score_documents


def extract_ngrams(text, order):
    tokens = ["start"] * (order - 1) + (text or "").encode().lower().split() + ["end"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class NgramCounts:
    def __init__(self, texts, order):
        grams = [
            ngram[i:]
            for text in texts
            for ngram in extract_ngrams(text, order)
            for i in range(order)
        ]
        self.grams = Counter(grams)
        self.contexts = Counter(gram[:-1] for gram in grams)

    def estimate(self, ngram, vocab_size):
        bucket, estimates = (0, 0), [1 / vocab_size]
        for suffix in (ngram[-length:] for length in range(1, len(ngram) + 1)):
            if context_count := self.contexts[suffix[:-1]]:
                bucket = len(suffix), context_count.bit_length()
                estimates.append(self.grams[suffix] / context_count)
        return bucket, np.array(estimates)


def is_deleted(text):
    digest = xxhash.xxh64_digest((text or "").encode(), 42)
    return int.from_bytes(digest, "big", signed=True) % 10 == 0


def reference_scores(rows, train_texts, order=3):
    counts = NgramCounts(train_texts, order)
    vocab_size = sum(len(gram) == 1 for gram in counts.grams) + 1
    retained_counts = NgramCounts(
        [text for text in train_texts if not is_deleted(text)], order
    )
    deleted = [
        ngram
        for text in filter(is_deleted, train_texts)
        for ngram in extract_ngrams(text, order)
    ]
    deleted = [retained_counts.estimate(ngram, vocab_size) for ngram in deleted]

    def compute_weights(bucket):
        candidates = [
            other
            for other in expected_counts
            if other[0] == bucket[0] and other <= bucket
        ]
        smoothed = np.ones(bucket[0] + 1) + (
            expected_counts[max(candidates)] if candidates else 0
        )
        return smoothed / smoothed.sum()

    expected_counts, log_likelihood = {}, -math.inf
    for _ in range(language_model.MAX_ITERATIONS):
        weights = {
            bucket: compute_weights(bucket)
            for bucket in {bucket for bucket, _ in deleted}
        }
        expected_counts, prev_log_likelihood, log_likelihood = {}, log_likelihood, 0
        for bucket, estimates in deleted:
            weighted = weights[bucket] * estimates
            expected_counts[bucket] = (
                expected_counts.get(bucket, 0) + weighted / weighted.sum()
            )
            log_likelihood += math.log(weighted.sum())
        if log_likelihood - prev_log_likelihood <= language_model.TOLERANCE * len(
            deleted
        ):
            break

    final_weights = {
        (n, bits): compute_weights((n, bits))
        for n in range(order + 1)
        for bits in range(32)
    }
    total_tokens = counts.contexts[()]
    for doc_id, text in rows:
        unigram_counts = [
            counts.grams[ngram[-1:]] for ngram in extract_ngrams(text, order)
        ]
        base_score = sum(
            math.log10((count + 0.1) / (total_tokens + 0.1 * vocab_size))
            for count in unigram_counts
        )
        ngram_estimates = (
            counts.estimate(ngram, vocab_size) for ngram in extract_ngrams(text, order)
        )
        score = sum(
            math.log10(final_weights[bucket] @ estimates)
            for bucket, estimates in ngram_estimates
        )
        yield doc_id, len(unigram_counts), sum(
            map(bool, unigram_counts)
        ), total_tokens, base_score, score


def assert_close(df, expected):
    assert [(row[:4], row[4:]) for row in collect_sorted_rows(df)] == [
        (row[:4], pytest.approx(row[4:], rel=1e-6)) for row in in_any_order(expected)
    ]


def test_query_matches_brute_force_and_outperforms_baseline(spark, sample_dir):
    rows = corpora.load_sample_rows(sample_dir)
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    scores_df = queries.language_model_scores(spark, sample_dir)
    train_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    assert_close(scores_df.drop("held_out"), reference_scores(rows, train_texts))
    held_out_rows = scores_df.filter("held_out").collect()
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_cases_and_skew_from_duplicate_texts(spark):
    rows = [
        (n, generate_text(n if n % 3 else 0, 40)) for n in range(900)
    ] + corpora.edge_case_rows()
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 4]
    documents = corpora.with_conflicting_columns(table(spark, rows))
    scores_df = score_documents(documents, F.col("doc_id") % 4 != 0, order=4)
    assert_close(scores_df, reference_scores(rows, train_texts, order=4))


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    scores_df = score_documents(table(spark, [(1, "a b"), (2, None)]), F.lit(False))
    assert_close(scores_df, [(1, 3, 0, 0, 0.0, 0.0), (2, 1, 0, 0, 0.0, 0.0)])


def test_empty_input_returns_no_rows(spark):
    assert score_documents(table(spark, []), F.lit(True)).collect() == []
