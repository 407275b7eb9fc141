"""Score text quality with an additive model over surface-level features.

The model (``additive_model``) is interpretable: each of its tables shows how much one feature, or
one pair of features, contributes to the log odds of good quality. Scoring takes a single pass with
no shuffle.

Null text is scored as an empty string, whose features are all zero. Training ignores rows with a
null label and counts duplicates with the same label once. With no training examples, every score
is 0.5. Each row is scored independently, based only on its text.
"""

import math
import operator
import string
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.llm.additive_model import AdditiveModel, fit_additive_model
from zonelake.llm.batches import map_text_chunks
from zonelake.llm.frames import is_in_hash_sample

MAX_EXAMPLES = 50_000

# Each byte class yields one feature: the fraction of the text's bytes in that class.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".?",
    "commas": b",;:",
    "exclamations": b"!",
    "symbols": b"#$%&*+<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MASKS = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()]
)

FEATURES = (
    "log_words",
    "word_bytes",
    "distinct_words",
    "doubled_words",
    "log_words_per_line",
    "repeated_lines",
    "finished_lines",
    "compressed",
    *_BYTE_CLASSES,
)


def train_quality_classifier(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> AdditiveModel:
    """Train a classifier on ``labels.quality`` (0 or 1), joined to the documents on ``doc_id``.

    Uses at most ``max_examples`` labelled documents, sampled by a hash of their id.
    """
    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    ).distinct()
    fraction = max_examples / max(matched_labels.count(), 1)
    sampled_labels = matched_labels.filter(
        is_in_hash_sample(F.xxhash64("doc_id"), F.lit(fraction))
    )
    train_labels = sampled_labels.orderBy(F.xxhash64("doc_id"), "quality").limit(
        max_examples
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(train_labels), "doc_id")
    features_col = map_text_chunks(
        lambda chunk: pa.array(list(extract_text_features(chunk))), "array<double>"
    )
    examples = texts.select("quality", features_col.alias("values")).distinct()
    sample = (
        examples.orderBy(F.xxhash64("values"), "quality").limit(max_examples).toArrow()
    )
    features = (
        sample["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, sample["quality"].to_numpy())


def quality_score(model: AdditiveModel) -> Column:
    """Return a column with the probability that ``text`` is of good quality."""
    return map_text_chunks(
        lambda texts: pa.array(model.probabilities(extract_text_features(texts))),
        "double",
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURES`` order."""
    return np.array([_compute_features(text) for text in texts.to_pylist()])


def _compute_features(text: bytes) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    class_counts = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return [
        math.log1p(len(words)),
        len(text) / len(words),
        len(set(words)) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        math.log1p(len(words) / len(lines)),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines) / len(lines),
        len(zlib.compress(text, 1)) / len(text),
        *(class_counts / len(text)).tolist(),
    ]
