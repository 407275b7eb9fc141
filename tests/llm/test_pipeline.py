"""Test the corpus pipeline on a synthetic corpus with a test case for each stage."""

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import generate_text
from zonelake.llm.pieces import decode_documents
from zonelake.sources.tables import read_table
from zonelake.workspace import materialize

PASSAGE = generate_text("passage", 60)
QUESTION = generate_text("question", 20)
CLEAN_DOCUMENTS = [
    (n, generate_text(n, 120, lang), lang)
    for n, lang in enumerate(["north", "south"] * 20)
]


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rows = CLEAN_DOCUMENTS + [
        (100, "1234 5678", "north"),
        (101, None, None),
        (102, CLEAN_DOCUMENTS[0][1], "north"),
        (103, CLEAN_DOCUMENTS[2][1].upper().replace(" ", "\n"), None),
        CLEAN_DOCUMENTS[4],
        (104, f"{generate_text(104, 200)}.{PASSAGE}", "north"),
        (105, f"{PASSAGE}!{generate_text(105, 200)}", "north"),
        (106, f"{generate_text(106, 50)} {QUESTION}", "north"),
        (None, generate_text("no id", 100), "north"),
    ]
    data_dir = corpora.write_data_dir(
        tmp_path, documents=rows, benchmark=[(1, QUESTION)]
    )
    docs = input_df = read_table(spark, data_dir, "documents")
    expected_ids = {row[0] for row in rows}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{100, 101}, {102, 103}, set(), {106}]
    ):
        docs, expected_ids = (
            materialize(stage(spark, docs, data_dir)),
            expected_ids - dropped_ids,
        )
        assert docs.dtypes == input_df.dtypes
        assert {row.doc_id for row in docs.collect()} == expected_ids

    output_rows = docs.collect()
    assert len(output_rows) == len(expected_ids) and all(
        row.n_chars == len(row.text) for row in output_rows
    )
    corpora.assert_conflicting_columns_preserved(output_rows)
    expected_texts = {row[0]: row[1] for row in rows if row[0] in expected_ids} | {
        105: f"!{generate_text(105, 200)}"
    }
    _, encode = corpus_pipeline.STAGES[-1]
    assert (
        dict(decode_documents(encode(spark, docs, data_dir)).collect())
        == expected_texts
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    encoded_df = corpus_pipeline.run(
        spark, corpora.write_data_dir(tmp_path, documents=[], benchmark=[])
    )
    assert "token_ids" in encoded_df.columns and encoded_df.collect() == []
