"""Identify the language of a text from its character n-grams.

Each text is encoded as a unit vector of hashed n-grams of one to three characters, weighted by
sublinear TF-IDF. A sparse softmax regression is fitted on these vectors (see ``ftrl``), and a fifth
of the examples is held out to calibrate the probabilities by temperature scaling.

Null texts and texts without letters are classified as ``und`` with score 0, as is every text if no
language was learned. Training skips rows with a null ``lang`` or no letters and deduplicates the
examples. Ties go to the alphabetically first language. Each input row gets its own result.
"""

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelake.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    find_run_offsets,
)
from zonelake.llm.batches import bincount_texts, map_text_chunks
from zonelake.llm.frames import is_in_hash_sample, store
from zonelake.llm.ftrl import Ftrl, fit_temperature, iter_examples, softmax
from zonelake.workspace import release

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
MAX_EXAMPLES = 20_000
# Limits the size of the model, which has one weight per n-gram hash and language.
MAX_LANGUAGES = 256
MIN_SCORE = 0.5

_EXAMPLES_PER_SHARD = 2500
_HOLDOUT_MODULUS = 5
_CHARS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class LanguageClassifier:
    """A trained language classifier. ``rows`` maps each feature to its row in ``weights``."""

    languages: list[str]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self) -> Column:
        """Predict the language of ``text`` (``lang_pred``) and its probability (``score``)."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def predict_batch(texts: pa.Array) -> pa.Array:
            languages, scores = zip(
                *map(broadcast_model.value._classify, texts.to_pylist())
            )
            return to_struct_array(
                lang_pred=pa.array(languages), score=pa.array(scores)
            )

        return map_text_chunks(predict_batch, "lang_pred string, score double")

    def _classify(self, text: bytes) -> tuple[str, float]:
        if not self.languages or not any(
            map(str.isalpha, text.decode(errors="replace"))
        ):
            return UNDETERMINED, 0.0
        features, values = _tfidf_vector(text, self.idf)
        logits = values @ self.weights.take(self.rows[features], axis=0)
        probabilities = softmax(logits.astype(float) / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())


def train_language_classifier(
    documents: DataFrame, max_examples: int = MAX_EXAMPLES, learner: Ftrl = Ftrl()
) -> LanguageClassifier:
    """Train a classifier on the ``text`` and ``lang`` columns.

    Document frequencies are counted over all labelled rows. The regression is fitted on at most
    ``max_examples`` full texts, sampled by hash with an equal quota per language.
    """
    labelled = documents.select(
        *(F.col(name).cast("string") for name in ("lang", "text"))
    )
    labelled = labelled.filter(F.col("lang").isNotNull() & _has_letter())
    lang_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    doc_freqs = bincount_texts(labelled, _extract_features, 1 << FEATURE_BITS)
    idf = (1 + np.log((1 + sum(lang_counts.values())) / (1 + doc_freqs))).astype(
        np.float32
    )
    # Row 0 is reserved for n-grams not seen in training, and its weights stay zero.
    feature_rows = (np.cumsum(doc_freqs > 0) * (doc_freqs > 0)).astype(np.int32)
    idf[doc_freqs == 0] = 0
    if not lang_counts:
        return LanguageClassifier(
            [], idf, feature_rows, np.zeros((1, 0), np.float32), 1.0
        )

    num_shards = math.ceil(
        min(sum(lang_counts.values()), max_examples) / _EXAMPLES_PER_SHARD
    )
    sampled = _sample_examples(
        labelled, lang_counts, max(1, max_examples // len(lang_counts)), num_shards
    )
    examples = store(
        _vectorize_examples(sampled, idf, feature_rows), "language-examples"
    )
    weights = learner.fit(
        examples.filter("NOT held_back"),
        num_shards,
        feature_rows.max() + 1,
        len(lang_counts),
    )
    temperature = _calibrate(examples.filter("held_back"), weights)
    release(examples)

    is_active = np.append(True, weights[1:].any(axis=1))
    compacted_rows = ((np.cumsum(is_active) - 1) * is_active).astype(np.int32)
    return LanguageClassifier(
        list(lang_counts),
        idf,
        compacted_rows[feature_rows],
        weights[is_active],
        temperature,
    )


def identify_languages(
    documents: DataFrame, classifier: LanguageClassifier
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row."""
    predictions = documents.select("doc_id", classifier.predict().alias("prediction"))
    return predictions.select("doc_id", "prediction.*")


def filter_by_language(
    documents: DataFrame,
    classifier: LanguageClassifier,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep documents classified as one of ``languages`` with a score of at least ``min_score``.

    All learned languages are allowed by default. If the classifier learned none, only texts
    without letters are dropped.
    """
    if not classifier.languages:
        return documents.filter(_has_letter())
    allowed_languages = set(
        classifier.languages if languages is None else languages
    ) - {UNDETERMINED}
    prediction = classifier.predict()
    is_allowed = prediction["lang_pred"].isin(sorted(allowed_languages))
    return documents.filter(F.when(is_allowed, prediction["score"] >= min_score))


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _ngram_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram hashes of the full text and their counts."""
    padded = f" {text.decode(errors='replace').lower()} ".replace("\n", " ")
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    if len(code_points) <= _CHARS_PER_CHUNK:
        hashes = np.sort(_ngram_hashes(code_points))
        run_offsets = find_run_offsets(hashes)
        return hashes[run_offsets[:-1]].astype(np.intp), np.diff(run_offsets)
    counts = sum(
        np.bincount(_ngram_hashes(code_points[start:]), minlength=1 << FEATURE_BITS)
        for start in range(0, len(code_points), _CHARS_PER_CHUNK)
    )
    return np.flatnonzero(counts), counts[counts > 0]


def _ngram_hashes(code_points: np.ndarray) -> np.ndarray:
    """Hash the n-grams that start within the first ``_CHARS_PER_CHUNK`` code points."""
    hashes = np.ones(min(len(code_points), _CHARS_PER_CHUNK), np.uint32)
    hashes_by_length = []
    for offset in range(MAX_NGRAM_LENGTH):
        next_chars = code_points[offset : offset + len(hashes)]
        hashes = (hashes[: len(next_chars)] ^ next_chars) * np.uint32(0x9E3779B1)
        hashes_by_length.append(hashes)
    return np.concatenate(hashes_by_length) >> np.uint32(32 - FEATURE_BITS)


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.concatenate([_ngram_counts(text)[0] for text in texts.to_pylist()])


def _tfidf_vector(text: bytes, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features, counts = _ngram_counts(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, values / (np.sqrt(values @ values) or 1)


def _sample_examples(
    labelled: DataFrame, lang_counts: dict[str, int], quota: int, num_shards: int
) -> DataFrame:
    """Sample up to ``quota`` distinct texts per language, shuffling only about that many rows."""
    label = F.array_position(F.lit(list(lang_counts)), F.col("lang")).cast("int") - 1
    fractions = F.lit([min(1.0, quota / count) for count in lang_counts.values()])
    sampled = labelled.select(
        label.alias("label"), F.xxhash64("text", "lang").alias("turn"), "text"
    )
    sampled = sampled.filter(
        is_in_hash_sample(F.col("turn"), fractions[F.col("label")])
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy("turn"))
    ranked = sampled.select("label", "turn").distinct().withColumn("rank", rank)
    assignments = ranked.filter(F.col("rank") <= quota).select(
        "turn",
        (F.col("rank") % _HOLDOUT_MODULUS == 0).alias("held_back"),
        (F.floor(F.col("rank") / _HOLDOUT_MODULUS) % num_shards).alias("shard"),
    )
    return sampled.join(F.broadcast(assignments), "turn").dropDuplicates(["turn"])


def _vectorize_examples(
    sampled: DataFrame, idf: np.ndarray, feature_rows: np.ndarray
) -> DataFrame:
    def vectorize_batch(texts: pa.Array) -> pa.Array:
        features, values = zip(
            *(_tfidf_vector(text, idf) for text in texts.to_pylist())
        )
        offsets = lengths_to_offsets([len(doc_features) for doc_features in features])
        return to_struct_array(
            features=to_list_array(feature_rows[np.concatenate(features)], offsets),
            values=to_list_array(np.concatenate(values), offsets),
        )

    vector = map_text_chunks(
        vectorize_batch, "features array<int>, values array<float>"
    )
    vectorized = sampled.withColumn("vector", vector)
    return vectorized.select("label", "turn", "held_back", "shard", "vector.*")


def _calibrate(holdout_df: DataFrame, weights: np.ndarray) -> float:
    def compute_logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = [
                values @ weights[features]
                for _, features, values in iter_examples(batch)
            ]
            yield pa.record_batch(
                {"turn": batch["turn"], "label": batch["label"], "logits": logits}
            )

    scored = holdout_df.mapInArrow(
        compute_logits, "turn long, label int, logits array<float>"
    )
    rows = sorted(scored.collect())
    logit_matrix = np.array([row.logits for row in rows]).reshape(
        len(rows), weights.shape[1]
    )
    return fit_temperature(logit_matrix, np.array([row.label for row in rows], int))
