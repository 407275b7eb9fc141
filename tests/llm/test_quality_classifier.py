"""Test the additive quality classifier for held-out accuracy."""

import zlib

import numpy as np

from tests.comparing import in_any_order, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import generate_text
from zonelake.llm import queries
from zonelake.llm.additive_model import fit_additive_model


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_held_out_predictions_are_accurate(spark, sample_dir):
    labels = dict(corpora.load_sample_rows(sample_dir, "labels", ["doc_id", "quality"]))
    scores = queries.quality_scores(spark, sample_dir).collect()
    assert len(scores) == len(corpora.load_sample_rows(sample_dir))
    assert all(row.held_out == is_held_out(row.doc_id) for row in scores)
    assert all(row.predicted == (row.score >= 0.5) for row in scores)
    held_out_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.97
    )


def test_pairwise_terms_capture_feature_interactions():
    features = np.random.default_rng(0).normal(size=(6000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def compute_accuracy(model):
        return np.mean((model.probabilities(features[4000:]) > 0.5) == labels[4000:])

    main_effects_model, pairwise_model = (
        fit_additive_model(features[:4000], labels[:4000], pairs=n) for n in (0, 1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert (
        compute_accuracy(main_effects_model) < 0.6
        and compute_accuracy(pairwise_model) > 0.9
    )


def test_scores_edge_cases_without_leaking_held_out_labels(spark, tmp_path_factory):
    # Every third document is synthetic low-quality text.
    rows = [
        (n, generate_text(n, 50).replace(" ", " " if n % 3 else "### "))
        for n in range(120)
    ]
    rows += corpora.edge_case_rows()
    labels = [(n, min(n % 3, 1)) for n in range(120)]
    labels += [(None, 1), (5, None), (9001, 0), (9006, 1), (9006, 1), (12345, 0)]
    flipped_labels = [
        (n, 1 - label if label is not None and is_held_out(n) else label)
        for n, label in labels
    ]
    data_dirs = (
        corpora.write_data_dir(
            tmp_path_factory.mktemp("corpus"), documents=rows, labels=label_rows
        )
        for label_rows in (labels, flipped_labels)
    )
    scores, flipped_scores = (
        collect_sorted_rows(queries.quality_scores(spark, data_dir))
        for data_dir in data_dirs
    )
    assert scores == flipped_scores
    assert in_any_order(row[:1] for row in scores) == in_any_order(
        row[:1] for row in rows
    )
    assert all(0 <= score <= 1 for _, _, score, _ in scores)
    assert all(
        predicted == min(n % 3, 1) for n, _, _, predicted in scores if n in range(120)
    )


def test_score_defaults_to_one_half_without_labels(spark, tmp_path):
    data_dir = corpora.write_data_dir(tmp_path, documents=[(0, "a")], labels=[])
    assert collect_sorted_rows(
        queries.quality_scores(spark, data_dir).drop("held_out")
    ) == [(0, 0.5, 1)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = corpora.write_data_dir(tmp_path, documents=[], labels=[(0, 1)])
    assert collect_sorted_rows(queries.quality_scores(spark, data_dir)) == []
