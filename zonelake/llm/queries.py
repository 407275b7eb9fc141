"""Queries that run the corpus operators on a data directory and return one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.llm import (
    decontamination,
    language_id,
    language_model,
    licenses,
    pieces,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    suffix_dedup,
)
from zonelake.llm.license_templates import FAMILY_TEMPLATES, NOTICE_TEMPLATES
from zonelake.sources.tables import read_table

SHARDS = 16


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licenses each document mentions and locate mentions of the four major families."""
    scanned = licenses.scan_licenses(
        _read_documents(spark, data_dir), FAMILY_TEMPLATES + NOTICE_TEMPLATES
    )
    family_matches = F.filter(
        "matches", lambda match: match["template"] < len(FAMILY_TEMPLATES)
    )
    return scanned.withColumn("names", family_matches).select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min("names.start").alias("first_word"),
        F.array_max("names.start").alias("last_word"),
        _join_sorted_distinct("names.label").alias("base_labels"),
        _join_sorted_distinct("matches.label").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document duplicates earlier ones, and hash the remaining text."""
    return suffix_dedup.find_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on two thirds of the corpus."""
    documents = _read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    classifier = language_id.train_language_classifier(documents.filter(~held_out))
    predictions = language_id.identify_languages(documents, classifier)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(_read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with parity and round-trip checks."""
    return pieces.encode_documents(_read_documents(spark, data_dir))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of roughly equal byte size."""
    return sharding.assign_shards(_read_documents(spark, data_dir), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training on two thirds of the ids."""
    documents = _read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = quality_classifier.train_quality_classifier(documents, labels)
    score = quality_classifier.quality_score(model).alias("score")
    scored = documents.select("doc_id", held_out.alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether they pass its language and source thresholds."""
    return quality_rules.evaluate_documents(_read_documents(spark, data_dir))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, and hash the matched item ids."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(_join_sorted_distinct("item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on 90% of the corpus."""
    held_out = _in_fold(0, of=10)
    scores = language_model.score_documents(_read_documents(spark, data_dir), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``of`` folds; null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _join_sorted_distinct(array_col: str) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(array_col)), ",")
