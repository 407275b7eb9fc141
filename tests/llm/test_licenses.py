"""Test license detection against a brute-force phrase search and on edited license notices."""

import re

import pytest

from tests.comparing import in_any_order, get_physical_plan, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import generate_text, table
from zonelake.llm import queries
from zonelake.llm.license_templates import TEMPLATES, LicenseTemplate
from zonelake.llm.licenses import scan_licenses

LICENSE_FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def reference_license_matches(rows):
    for doc_id, text in rows:
        words = corpora.alphanumeric_words(text)
        matches = [
            (start, label)
            for phrase, label in LICENSE_FAMILIES.items()
            for phrase_words in [phrase.encode().split()]
            for start, word in enumerate(words)
            if word == phrase_words[0]
            and words[start : start + len(phrase_words)] == phrase_words
        ]
        starts = [start for start, _ in matches]
        span = min(starts, default=None), max(starts, default=None)
        yield doc_id, len(words), len(matches), *span, ",".join(
            sorted({label for _, label in matches})
        )


def detect_license_labels(spark, texts, **kwargs):
    scanned_df = scan_licenses(table(spark, list(enumerate(texts))), **kwargs)
    return [
        {match.label for match in row.matches} for row in sorted(scanned_df.collect())
    ]


def test_detects_license_family_names_at_any_position(spark, sample_dir, tmp_path):
    rows = corpora.load_sample_rows(sample_dir) + corpora.edge_case_rows()
    rows += [
        (-1, "cc CC-BY cc_by\ncc.by by"),
        (-2, "MIT license " * 3000),
        (-3, "ends with the gnu general"),
        (-4, "public license; mit licenses, mité license, apache x license"),
        (-6, f"{generate_text(1, 200_000)} (GNU General\nPublic License)"),
    ]
    mentions_df = queries.license_mentions(
        spark, corpora.write_data_dir(tmp_path, documents=rows)
    )
    assert collect_sorted_rows(mentions_df.drop("labels", "score")) == in_any_order(
        reference_license_matches(rows)
    )
    assert "Exchange" not in get_physical_plan(mentions_df)
    for row in mentions_df.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert (0 < row.score <= 1) if row.labels else row.score == 0


def test_every_template_matches_its_own_text(spark):
    texts = [
        f"{generate_text(1, 9)} {re.sub('[{}]', '', template.wording)} {generate_text(2, 9)}"
        for template in TEMPLATES
    ]
    assert all(
        template.label in labels
        for template, labels in zip(TEMPLATES, detect_license_labels(spark, texts))
    )


def test_tolerates_edits_only_outside_key_phrases(spark):
    notice = (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    )
    texts = [
        notice.replace("or without", "or indeed even without").replace(
            "following", "next"
        ),
        notice.replace("are permitted", "are not permitted"),
        "Redistribution and use in source and binary forms of all sorts are permitted",
        "Licensed under CC BY-NC 4.0.",
    ]
    assert detect_license_labels(spark, texts) == [
        {"bsd"},
        set(),
        set(),
        {"cc-by", "cc-by-nc"},
    ]


def test_matches_when_rarest_template_word_is_missing(spark):
    templates = [
        LicenseTemplate("own", "{use it} as you see fit and do so quite unreservedly")
    ]
    texts = ["use it as you see fit and do so quite"] * 3 + ["unreservedly"]
    assert detect_license_labels(spark, texts, templates=templates) == [{"own"}] * 3 + [
        set()
    ]


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrases"):
        detect_license_labels(
            spark, ["a"], templates=[LicenseTemplate("own", "no braces")]
        )


def test_empty_input_returns_no_rows(spark):
    assert detect_license_labels(spark, []) == []
