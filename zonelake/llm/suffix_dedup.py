"""Exact substring deduplication: remove passages that already appear in an earlier document.

A byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs in a document
with a smaller ``doc_id``. Matches are computed on the original input and never cross document
boundaries. The corpus is first reduced to its distinct shared phrases (``phrases``); prefix
doubling then sorts their suffixes (``prefix_doubling``), and each run of equal ranks is assigned
to its earliest document.

Null text is treated as empty. Repeats within a single document are kept. Rows with the same
``doc_id`` are not deduplicated against each other, and each gets its own result. Rows with a null
``doc_id`` cannot be ordered, so they are excluded from matching and pass through unchanged.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelake.llm.arrays import split_by_weight
from zonelake.llm.batches import CHUNK_BYTES
from zonelake.llm.frames import store, text_bytes, unique_column_name
from zonelake.llm.phrases import shared_phrases
from zonelake.llm.prefix_doubling import STRIDE, rank_suffixes
from zonelake.operators.ordered import with_running_totals
from zonelake.workspace import release, ship_library

MIN_BYTES = 50

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def find_repeats(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the duplicate ``spans`` and the ``kept`` bytes for each row.

    Spans are maximal, sorted, half-open byte ranges ``[start, end)``.
    """
    result_df, spans_col = _with_spans(documents.select("doc_id", "text"), min_bytes)
    return result_df.select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        F.coalesce(spans_col, F.array().cast(_SPANS_TYPE)).alias("spans"),
        _remove_spans(spans_col, whole_characters=False).alias("kept"),
    )


def remove_repeats(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove duplicate passages from each document, leaving all other columns unchanged.

    Partially removed characters are removed entirely, so the text stays valid UTF-8. Documents
    that become empty are dropped; those that were already null or empty are kept as is.
    """
    result_df, spans_col = _with_spans(documents, min_bytes)
    deduped_text = _remove_spans(spans_col, whole_characters=True).cast("string")
    result_df = result_df.withColumn(
        "text", F.when(F.col("text").isNotNull(), deduped_text)
    )
    # Filter with explode: Spark would push a regular filter on the new text below the projection
    # and evaluate the UDF twice per row.
    should_keep = F.col(spans_col).isNull() | (F.col("text") != "")
    marker_col = unique_column_name(result_df, "stays")
    explode_filter = F.explode(F.when(should_keep, F.array(F.lit(True))))
    return result_df.withColumn(marker_col, explode_filter).drop(spans_col, marker_col)


def _with_spans(documents: DataFrame, min_bytes: int) -> tuple[DataFrame, str]:
    """Add a column of duplicate spans (null if none); return the DataFrame and the column name."""
    if not 9 <= min_bytes <= STRIDE // 2:
        raise ValueError(
            f"min_bytes must be between 9 and {STRIDE // 2}, not {min_bytes}."
        )
    ship_library(documents.sparkSession)
    doc_id = F.col("doc_id").cast("long")
    text_hash = F.hash(text_bytes())
    texts = documents.select(
        doc_id.alias("doc_id"), text_hash.alias("tag"), text_bytes().alias("text")
    )
    spans_df = _find_duplicate_spans(texts.filter("doc_id IS NOT NULL"), min_bytes)

    id_col, hash_col, spans_col = (
        unique_column_name(documents, name) for name in spans_df.columns
    )
    join_condition = (doc_id == F.col(id_col)) & (text_hash == F.col(hash_col))
    joined_df = documents.join(
        spans_df.toDF(id_col, hash_col, spans_col), join_condition, "left"
    )
    return joined_df.drop(id_col, hash_col), spans_col


def _find_duplicate_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    shared_df = store(shared_phrases(texts, min_bytes), "shared-phrases")
    phrases_df = store(
        _extract_candidate_phrases(shared_df.filter("contested"), texts), "phrases"
    )
    ranked_df = rank_suffixes(phrases_df, min_bytes).join(phrases_df, "origin")
    duplicate_offsets = F.filter(
        "offsets", lambda _, i: F.col("leaders")[i] < F.col("document_origin")
    )
    # All windows of a phrase overlap, so its duplicate windows form one contiguous range.
    occurrences_df = ranked_df.withColumn("repeats", duplicate_offsets).select(
        "doc_id",
        "tag",
        F.explode(F.when(F.size("repeats") > 0, F.col("places"))).alias("place"),
        F.array_min("repeats").alias("first"),
        (F.array_max("repeats") + min_bytes).alias("after"),
    )
    partial_ranges = occurrences_df.selectExpr(
        "doc_id", "tag", "place + first AS start", "place + after AS end"
    )
    ranges = partial_ranges.unionByName(
        shared_df.filter("NOT contested").drop("contested")
    )
    merged_spans = F.arrow_udf(_merge_ranges, _SPANS_TYPE)("ranges").alias("spans")
    spans_df = store(
        _group_ranges_by_document(ranges).select("doc_id", "tag", merged_spans),
        "repeated-spans",
    )
    release(shared_df, phrases_df)
    return spans_df


def _group_ranges_by_document(ranges: DataFrame) -> DataFrame:
    doc_ranges = F.collect_list(F.struct("start", "end")).alias("ranges")
    return ranges.repartition("doc_id", "tag").groupBy("doc_id", "tag").agg(doc_ranges)


def _extract_candidate_phrases(
    candidate_ranges: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return each document's distinct candidate phrases with ``bytes``, ``places`` and ``origin``.

    Global positions increase with ``doc_id``, so any position below ``document_origin`` belongs to
    an earlier document.
    """
    phrase_type = pa.struct({"bytes": pa.binary(), "places": pa.list_(pa.int32())})

    def extract_phrases(contents: pa.Array, ranges: pa.Array) -> pa.Array:
        phrases_per_doc = []
        for content, doc_ranges in zip(contents, ranges):
            text, starts_by_phrase = content.as_py(), {}
            for start, end in sorted(set(_iter_range_bounds(doc_ranges))):
                starts_by_phrase.setdefault(text[start:end], []).append(start)
            phrases_per_doc.append(list(starts_by_phrase.items()))
        return pa.array(phrases_per_doc, pa.list_(phrase_type))

    extract_phrases_udf = F.arrow_udf(
        extract_phrases, "array<struct<bytes: binary, places: array<int>>>"
    )
    reserved_size = {"room": F.size("ranges").cast("long") * STRIDE}
    offsets_df = with_running_totals(
        _group_ranges_by_document(candidate_ranges),
        [],
        ["doc_id", "tag"],
        reserved_size,
    )
    document_origin = F.min("room_before").over(Window.partitionBy("doc_id"))
    return (
        texts.join(
            offsets_df.withColumn("document_origin", document_origin), ["doc_id", "tag"]
        )
        .withColumn("phrases", extract_phrases_udf("text", "ranges"))
        .drop("text", "ranges")
        .dropDuplicates(["doc_id", "tag"])
        .select("*", F.posexplode_outer("phrases"))
        .withColumn("origin", F.col("room_before") + F.col("pos").cast("long") * STRIDE)
        .select("doc_id", "tag", "document_origin", "origin", "col.*")
    )


def _iter_range_bounds(ranges: pa.ListScalar) -> Iterator[tuple[int, int]]:
    return zip(*(field.to_numpy().tolist() for field in ranges.values.flatten()))


def _merge_ranges(ranges: pa.Array) -> pa.Array:
    merged = []
    for doc_ranges in ranges:
        spans = []
        for start, end in sorted(_iter_range_bounds(doc_ranges)):
            if spans and start <= spans[-1][1]:
                spans[-1] = spans[-1][0], max(spans[-1][1], end)
            else:
                spans.append((start, end))
        merged.append(spans)
    return pa.array(merged, _SPANS_ARROW_TYPE)


def _remove_spans(spans_col: str, whole_characters: bool) -> Column:
    """Return the text bytes outside the spans. Texts without spans never leave the JVM."""

    def remove_from_text(text: bytes, doc_spans: pa.ListScalar) -> bytes:
        starts, ends = zip(*_iter_range_bounds(doc_spans))
        segments = [
            text[start:end] for start, end in zip((0, *ends), (*starts, len(text)))
        ]
        if whole_characters:
            segments = [
                segment.decode(errors="ignore").encode() for segment in segments
            ]
        return b"".join(segments)

    def remove_from_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, batch_spans in batches:
            for chunk in split_by_weight(
                pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES
            ):
                rows = zip(texts[chunk].to_pylist(), batch_spans[chunk])
                yield pa.array(
                    [text and remove_from_text(text, spans) for text, spans in rows],
                    pa.binary(),
                )

    affected_text = F.when(F.col(spans_col).isNotNull(), text_bytes())
    return F.coalesce(
        F.arrow_udf(remove_from_batches, "binary")(affected_text, spans_col),
        text_bytes(),
    )
