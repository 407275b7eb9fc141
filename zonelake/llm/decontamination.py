"""Find and drop documents that overlap with benchmark items.

A *window* is ``window_words`` consecutive words of an item, or all words of a shorter item. A
word in a document is a *hit* if it lies within an occurrence of a window. The first pass over the
corpus counts the frequency of each benchmark shingle. The second joins on each window's rarest
shingle and verifies the candidates (see ``window_index``). The benchmark is broadcast in blocks of
bounded size. A single block needs no shuffle; each additional block takes two more passes, and its
hits are joined back to the documents.

Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased. Null and empty
texts have no words, so they never match. An item with a null id still matches but is omitted from
``item_ids``, and duplicate ids are listed once. Each input row gets its own result.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.llm.batches import bincount_texts, map_text_chunks
from zonelake.llm.frames import document_key, store, text_bytes, unique_column_name
from zonelake.llm.window_index import HITS_SCHEMA, BenchmarkWindows, PrefixIndex
from zonelake.operators.ordered import with_running_totals

WINDOW_WORDS = 13
# A document is contaminated if at least 1/N of its words are hits, where N is this value.
CONTAMINATION_RATIO_DENOMINATOR = 20
BLOCK_BYTES = 8 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    ratio_denominator: int = CONTAMINATION_RATIO_DENOMINATOR,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` per row.

    ``benchmark`` has the columns ``item_id`` and ``text``. ``hit_words`` holds zero-based word
    positions and ``item_ids`` holds the ids of the matching items as strings; both are sorted.
    """
    texts = documents.select("doc_id", "text")
    annotated_df, hits = _with_hits(texts, benchmark, window_words, block_bytes)
    return annotated_df.select("doc_id", hits.alias("hits")).select(
        "doc_id",
        "hits.n_words",
        F.sort_array("hits.hit_words").alias("hit_words"),
        F.sort_array("hits.item_ids").alias("item_ids"),
        _is_contaminated(F.col("hits"), ratio_denominator).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    ratio_denominator: int = CONTAMINATION_RATIO_DENOMINATOR,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Filter out contaminated documents, preserving all input columns."""
    annotated_df, hits = _with_hits(documents, benchmark, window_words, block_bytes)
    temp_columns = annotated_df.columns[len(documents.columns) :]
    return annotated_df.filter(~_is_contaminated(hits, ratio_denominator)).drop(
        *temp_columns
    )


def _is_contaminated(hits: Column, ratio_denominator: int) -> Column:
    hit_count = F.size(hits["hit_words"]).cast("long")
    return F.when(
        hit_count > 0, hit_count * ratio_denominator >= hits["n_words"]
    ).otherwise(False)


def _with_hits(
    documents: DataFrame, benchmark: DataFrame, window_words: int, block_bytes: int
) -> tuple[DataFrame, Column]:
    """Return the documents, with any temporary columns, and a column of hits across all blocks."""
    key_col = unique_column_name(documents, "key")
    other_hits_col = unique_column_name(documents, "hits")
    first_block, *other_blocks = _blocks(benchmark, block_bytes)
    hits = _match_benchmark_block(first_block, documents, window_words)
    if not other_blocks:
        return documents, hits

    hit_dfs = []
    for block in other_blocks:
        block_hits = F.filter(
            F.array(_match_benchmark_block(block, documents, window_words)), _has_hits
        )
        hit_dfs.append(
            store(
                documents.select(document_key().alias(key_col), F.inline(block_hits)),
                "hits",
            )
        )
    array_fields = "hit_words", "item_ids"
    merged_hits = F.struct(
        *(F.flatten(F.collect_set(name)).alias(name) for name in array_fields)
    )
    hits_by_document = (
        reduce(DataFrame.union, hit_dfs)
        .groupBy(key_col)
        .agg(merged_hits.alias(other_hits_col))
    )
    combined_fields = (
        F.array_union(
            hits[name], F.coalesce(F.col(other_hits_col)[name], F.array())
        ).alias(name)
        for name in array_fields
    )
    joined = documents.join(hits_by_document, document_key() == F.col(key_col), "left")
    return joined, F.struct(hits["n_words"].alias("n_words"), *combined_fields)


def _has_hits(hits: Column) -> Column:
    return F.size(hits["hit_words"]) > 0


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    """Split the benchmark into one or more blocks of at most ``block_bytes`` plus one item."""
    items = benchmark.select(F.col("item_id").cast("string"), text_bytes()).toDF(
        "item_id", "text"
    )
    item_bytes = F.length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0)) + 1
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= block_bytes:
        yield items
        return
    blocks_df = with_running_totals(
        items.distinct(), [], ["item_id", "text"], {"bytes": item_bytes}
    )
    blocks_df = store(
        blocks_df.withColumn("block", F.expr(f"bytes_before div {block_bytes}")),
        "items",
    )
    for (block_id,) in blocks_df.select("block").distinct().collect():
        yield blocks_df.filter(F.col("block") == block_id).select("item_id", "text")


def _match_benchmark_block(
    items: DataFrame, documents: DataFrame, window_words: int
) -> Column:
    sc = documents.sparkSession.sparkContext
    item_ids, texts = (column.combine_chunks() for column in items.toArrow().columns)
    windows = BenchmarkWindows(item_ids, texts, window_words)
    broadcast_windows = sc.broadcast(windows)
    frequencies = bincount_texts(
        documents,
        lambda chunk: broadcast_windows.value.shingles_in(chunk),
        len(windows.shingles),
    )
    broadcast_windows.destroy()
    broadcast_index = sc.broadcast(PrefixIndex(windows, frequencies))
    return map_text_chunks(lambda chunk: broadcast_index.value.hits(chunk), HITS_SCHEMA)
