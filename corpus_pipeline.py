"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate, encode.

Each stage takes the Spark session, the previous stage's output, and the data directory.
All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.llm import decontamination, language_id, pieces, simhash, suffix_dedup
from zonelake.llm.frames import store
from zonelake.sources.tables import read_table
from zonelake.workspace import release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not classified as one of the corpus languages."""
    return language_id.filter_by_language(
        docs, language_id.train_language_classifier(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each repeated passage only in its first document, dropping documents left empty."""
    deduplicated_df = suffix_dedup.remove_repeats(docs)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by the benchmark table in the data directory."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with parity and round-trip checks."""
    return pieces.encode_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs
