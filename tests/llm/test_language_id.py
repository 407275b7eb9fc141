"""Test language identification for held-out accuracy and calibration."""

import zlib

import numpy as np
import pytest

from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import generate_text, table
from zonelake.llm import queries
from zonelake.llm.ftrl import Ftrl, fit_temperature, softmax
from zonelake.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_classifier,
)

COLUMNS = ("doc_id", "text", "lang")
LANGUAGES = sorted(corpora.SYLLABLES)
EXAMPLES = [
    (n, generate_text(n, 30, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(90)
]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def classifier(spark):
    edge_cases = [
        (None, None, "north"),
        (1, "123", "digits"),
        (2, generate_text(0, 9), None),
        *EXAMPLES[:1] * 50,
    ]
    documents = corpora.with_conflicting_columns(
        table(spark, EXAMPLES + edge_cases, COLUMNS)
    )
    return train_language_classifier(documents)


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    labels = dict(corpora.load_sample_rows(sample_dir, columns=["doc_id", "lang"]))
    held_out_rows = (
        queries.predicted_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert {row.doc_id for row in held_out_rows} == set(filter(is_held_out, labels))
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in held_out_rows])
    assert accuracy > 0.98
    assert np.mean([row.score for row in held_out_rows]) == pytest.approx(
        accuracy, abs=0.03
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    relabeled = [
        (n, text, "west" if is_held_out(n) else lang) for n, text, lang in EXAMPLES
    ]
    original_dir, relabeled_dir = (
        corpora.write_data_dir(tmp_path_factory.mktemp("corpus"), documents=rows)
        for rows in (EXAMPLES, relabeled[::-1])
    )
    predict = queries.predicted_languages
    assert collect_sorted_rows(predict(spark, original_dir)) == collect_sorted_rows(
        predict(spark, relabeled_dir)
    )


def test_handles_edge_cases_and_long_mixed_language_text(spark, classifier):
    long_text = (
        f"{generate_text(1, 160_000, 'east')} {generate_text(2, 700_000, 'south')}"
    )
    rows = [(1, None), (2, ""), (3, "12 ... 😀"), (4, long_text)]
    rows += [(5, "КОЛИ"), (5, "КОЛИ"), (None, "the")]
    assert classifier.languages == LANGUAGES
    actual = collect_sorted_rows(identify_languages(table(spark, rows), classifier))
    assert actual[:3] == [(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0)]
    assert [row[:2] for row in actual[3:]] == [
        (4, "south"),
        *[(5, "east")] * 2,
        (None, "north"),
    ]


def test_filter_drops_excluded_and_unknown_languages(spark, classifier):
    rows = [(1, generate_text(1, 20)), (2, generate_text(2, 20, "east"))]
    rows += [(3, "漢字仮名交じり文"), (4, "42"), (5, None)]
    documents = corpora.with_conflicting_columns(table(spark, rows))
    filtered_df = filter_by_language(documents, classifier)
    assert get_physical_plan(filtered_df).count("by_chunk(") == 1
    filtered_rows = filtered_df.collect()
    assert sorted(row.doc_id for row in filtered_rows) == [1, 2]
    corpora.assert_conflicting_columns_preserved(filtered_rows)
    assert [
        row.doc_id
        for row in filter_by_language(documents, classifier, ["east"]).collect()
    ] == [2]


def test_stronger_l1_penalty_produces_sparser_model(spark, classifier):
    sparse_model = train_language_classifier(
        table(spark, EXAMPLES, COLUMNS), learner=Ftrl(l1=0.2)
    )
    assert 1 < len(sparse_model.weights) < len(classifier.weights) / 2


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((20_000, 1))).sum(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.05)


def test_empty_training_set_predicts_undetermined(spark):
    untrained = train_language_classifier(table(spark, [], COLUMNS))
    documents = table(spark, [(1, "the"), (2, "42")])
    assert collect_sorted_rows(identify_languages(documents, untrained)) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert collect_sorted_rows(filter_by_language(documents, untrained)) == [(1, "the")]
    assert collect_sorted_rows(identify_languages(table(spark, []), untrained)) == []
