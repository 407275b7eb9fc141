"""Score documents with an n-gram language model smoothed by deleted interpolation.

A token's probability is a weighted sum of a uniform estimate and the maximum-likelihood estimates
of each order (Jelinek and Mercer, 1980). The weights are bucketed by the longest context seen in
training and the base-2 logarithm of its count. They are fitted by expectation-maximisation (EM) on
a held-out tenth of the training texts (``DELETED``), using counts from the other nine tenths
(``RETAINED``). Scoring then uses the counts from the full training set.

Tokens are the lower-cased, whitespace-separated words plus an end-of-text token. A null or empty
text has only that token. Duplicate rows are counted and scored once per occurrence, and ``doc_id``
is only passed through. With no training data, the vocabulary is just the unknown token, which has
probability 1.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.llm.arrays import lengths_to_offsets, split_by_weight
from zonelake.llm.frames import store, text_bytes
from zonelake.llm.ngram_counts import (
    DELETED,
    RETAINED,
    UNSEEN,
    CountedBlock,
    NgramCounts,
)
from zonelake.llm.packed import pack, unpack
from zonelake.workspace import release

ORDER = 3
HOLDOUT_MODULUS = 10
MAX_ITERATIONS = 20
# EM stops once an iteration improves the log-likelihood by at most this, in nats per token.
TOLERANCE = 1e-3
# Additive smoothing constant for the baseline unigram model.
PSEUDO_COUNT = 0.1

_NUM_MAGNITUDE_BUCKETS = 64
_TOKEN_BATCH_SIZE = 1 << 15
_EVENTS_PER_ROW = 256


def score_documents(
    documents: DataFrame, is_training: Column, order: int = ORDER
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score every row.

    Returns ``doc_id``, ``n_tokens``, the number of those tokens seen in training (``n_known``),
    the training set size (``train_tokens``), and the text's log10 probability under an additively
    smoothed unigram model (``base_score``) and under the interpolated model (``score``).
    """
    # Split by text hash so that duplicates cannot leak long n-grams into the held-out set.
    is_held_out = F.pmod(F.xxhash64(text_bytes()), F.lit(HOLDOUT_MODULUS)) == 0
    role = F.when(
        is_training, F.when(is_held_out, DELETED).otherwise(RETAINED)
    ).otherwise(UNSEEN)
    counts = NgramCounts(documents, role, order)
    weights = fit_interpolation_weights(counts)
    corpus = _Corpus.of(counts, [RETAINED, DELETED])
    base_denominator = corpus.tokens + PSEUDO_COUNT * corpus.outcomes

    def score_batch(block: CountedBlock, batch: slice) -> pa.Table:
        offsets = block.bounds[batch.start : batch.stop + 1]
        counts_by_order = [
            order_counts[offsets[0] : offsets[-1]] for order_counts in block.training
        ]
        doc_starts = offsets[:-1] - offsets[0]
        buckets, estimates = corpus.estimate(counts_by_order, doc_starts)
        interpolated_probs = np.einsum(
            "ij,ji->i", weights.take(buckets, axis=0), estimates
        )
        base_probs = (counts_by_order[0] + PSEUDO_COUNT) / base_denominator
        return pa.table(
            {
                "doc_id": block.doc_ids[batch],
                "n_tokens": np.diff(offsets),
                "n_known": np.add.reduceat(
                    counts_by_order[0] > 0, doc_starts, dtype=np.int64
                ),
                "train_tokens": np.full(len(doc_starts), corpus.tokens),
                "base_score": np.add.reduceat(np.log10(base_probs), doc_starts),
                "score": np.add.reduceat(np.log10(interpolated_probs), doc_starts),
            }
        )

    def score_block(block: CountedBlock) -> pa.Table:
        batches = split_by_weight(np.diff(block.bounds), _TOKEN_BATCH_SIZE)
        return pa.concat_tables(
            score_batch(block, batch) for batch in batches
        ).combine_chunks()

    metrics_schema = "n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return counts.map_blocks(score_block, f"doc_id {counts.id_type}, {metrics_schema}")


def fit_interpolation_weights(counts: NgramCounts) -> np.ndarray:
    """Fit each bucket's weights for the uniform estimate and each n-gram order using EM."""
    max_orders = (
        np.arange((counts.order + 1) * _NUM_MAGNITUDE_BUCKETS) // _NUM_MAGNITUDE_BUCKETS
    )
    valid_mask = np.arange(counts.order + 1) <= max_orders[:, None]
    weights = _maximization_step(np.zeros(valid_mask.shape), valid_mask)
    events = store(_held_out_events(counts), "deleted-events")
    prev_log_likelihood = -np.inf
    for _ in range(MAX_ITERATIONS):
        expected_counts, log_likelihood = _expectation_step(events, weights)
        weights = _maximization_step(expected_counts, valid_mask)
        if log_likelihood - prev_log_likelihood <= TOLERANCE * counts.tokens[DELETED]:
            break
        prev_log_likelihood = log_likelihood
    release(events)
    return weights


@dataclass(frozen=True)
class _Corpus:
    """Document, token and vocabulary counts of the corpus used to estimate probabilities."""

    documents: int
    tokens: int
    outcomes: int

    @classmethod
    def of(cls, counts: NgramCounts, roles: list[int]) -> "_Corpus":
        num_documents = int(counts.documents[roles].sum())
        num_tokens = int(counts.tokens[roles].sum())
        return cls(num_documents, num_tokens, counts.distinct_tokens + 1)

    def estimate(
        self, counts_by_order: list[np.ndarray], doc_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's bucket, and a row of estimates for the uniform model and each order.

        A context's count is that of the lower-order n-gram ending at the previous token, or the
        number of documents if the token starts a document.
        """
        estimates = np.full(
            (len(counts_by_order) + 1, len(counts_by_order[0])), 1 / self.outcomes
        )
        buckets = np.zeros(len(counts_by_order[0]), np.int32)
        context_counts = np.full(len(counts_by_order[0]), float(self.tokens))
        for order, order_counts in enumerate(counts_by_order, start=1):
            estimates[order] = order_counts / np.maximum(context_counts, 1)
            buckets = np.where(
                context_counts > 0,
                order * _NUM_MAGNITUDE_BUCKETS + np.frexp(context_counts)[1],
                buckets,
            )
            context_counts = np.roll(order_counts, 1).astype(float)
            context_counts[doc_starts] = self.documents
        return buckets, estimates


def _held_out_events(counts: NgramCounts) -> DataFrame:
    """Return the buckets and estimates of the held-out tokens, based on the retained counts."""
    corpus = _Corpus.of(counts, [RETAINED])

    def extract_events(block: CountedBlock) -> pa.Table:
        lengths = np.diff(block.bounds)
        is_held_out = block.roles == DELETED
        indices = np.flatnonzero(np.repeat(is_held_out, lengths))
        retained_counts = [
            total[indices] - held_out[indices]
            for total, held_out in zip(block.training, block.deleted)
        ]
        buckets, estimates = corpus.estimate(
            retained_counts, lengths_to_offsets(lengths[is_held_out])[:-1]
        )
        row_offsets = np.append(
            np.arange(0, len(indices), _EVENTS_PER_ROW), len(indices)
        )
        return pa.table(
            {
                "buckets": pack(buckets.astype(np.int16), row_offsets),
                "estimates": pack(
                    estimates.T.astype(np.float32).ravel(), row_offsets * len(estimates)
                ),
            }
        )

    return counts.map_blocks(extract_events, "buckets binary, estimates binary")


def _expectation_step(
    events: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the held-out tokens' expected counts per bucket and estimate, and log-likelihood."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ratio_sums = np.zeros(weights.shape)
        log_likelihood = 0.0
        for batch in batches:
            buckets = unpack(batch["buckets"], np.int16).astype(np.intp)
            estimates = unpack(batch["estimates"], np.float32).reshape(len(buckets), -1)
            interpolated_probs = np.einsum(
                "ij,ij->i", weights.take(buckets, axis=0), estimates
            )
            for order, estimate in enumerate(estimates.T):
                ratio_sums[:, order] += np.bincount(
                    buckets, estimate / interpolated_probs, len(weights)
                )
            log_likelihood += np.log(interpolated_probs).sum()
        sums = np.append(ratio_sums * weights, log_likelihood)
        yield pa.record_batch({"cell": np.flatnonzero(sums), "amount": sums[sums != 0]})

    partial_sums = events.mapInArrow(aggregate_partition, "cell long, amount double")
    sums = np.zeros(weights.size + 1)
    for index, total in partial_sums.groupBy("cell").sum("amount").collect():
        sums[index] = total
    return sums[:-1].reshape(weights.shape), sums[-1]


def _maximization_step(
    expected_counts: np.ndarray, valid_mask: np.ndarray
) -> np.ndarray:
    """Normalize expected counts into weights, with add-one smoothing so no valid weight is zero.

    A bucket with no held-out tokens falls back to the next lower-frequency bucket of its order.
    """
    expected_counts = expected_counts.copy()
    for bucket in range(len(expected_counts)):
        if bucket % _NUM_MAGNITUDE_BUCKETS and not expected_counts[bucket].any():
            expected_counts[bucket] = expected_counts[bucket - 1]
    smoothed = expected_counts + valid_mask
    return smoothed / smoothed.sum(axis=1, keepdims=True)
