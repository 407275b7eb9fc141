"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SYLLABLES = {
    "north": ["th", "er", "ing", "on", "an", "sh", "ble", "ly", "wh", "ea"],
    "south": ["ción", "ñ", "os", "que", "ado", "ll", "ez", "ue", "ja", "rr"],
    "east": ["ко", "ли", "ст", "на", "ов", "ый", "пр", "же", "ч", "ть"],
}

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
}

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "key tag spans stays bucket score kept shard slot size weight digest node root fingerprint "
    "n_words words hits doc_id_ _salt _parts a.b"
).split()


def generate_text(seed, n_words, language="north"):
    """Generate seeded random text made of words with one to four syllables."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_rows():
    """Return (id, text) rows with nulls, blanks, duplicate rows and ids, and a very long text."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (9004, "one"),
        (9005, "ÉCOLE école x \x00 😀 TWO\vwords"),
        (9006, generate_text("twice", 70)),
        (9006, generate_text("twice", 70)),
        (9007, generate_text("first under one id", 60)),
        (9007, generate_text("second under one id", 60)),
        (None, generate_text("no id", 60)),
        (None, None),
        (-5, generate_text("negative id", 60)),
        (9008, generate_text("very long", 180_000)),
        (9009, "a" * 3000),
    ]


def table(spark, rows, names=("doc_id", "text"), partitions=3):
    """Create a repartitioned DataFrame with one integer column followed by string columns."""
    dtypes = [pa.int64()] + [pa.string()] * (len(names) - 1)
    columns = [
        pa.array([row[i] for row in rows], dtype) for i, dtype in enumerate(dtypes)
    ]
    return spark.createDataFrame(pa.table(columns, names=list(names))).repartition(
        partitions
    )


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def assert_conflicting_columns_preserved(rows):
    assert rows
    assert {row[name] for row in rows for name in CONFLICTING_COLUMN_NAMES} == {"mine"}


def load_sample_rows(data_dir, name="documents", columns=("doc_id", "text")):
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def alphanumeric_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def write_data_dir(data_dir, **tables):
    """Write Parquet tables, padding short rows with nulls and adding the conflicting columns."""
    for name, rows in tables.items():
        columns = {
            field: pa.array([row[i] if i < len(row) else None for row in rows], dtype)
            for i, (field, dtype) in enumerate(SCHEMAS[name].items())
        }
        columns |= dict.fromkeys(
            CONFLICTING_COLUMN_NAMES, pa.array(["mine"] * len(rows), pa.string())
        )
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)
