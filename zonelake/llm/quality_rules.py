"""Filter documents using quality rules with adaptive thresholds per language and source.

An outlier in one language or source can be normal in another, so the adaptive rules have no fixed
cutoffs. The quartiles of each ratio are estimated with mergeable quantile sketches over all
documents in a group, and a document fails a rule if its ratio is far outside them. Groups that are
too small fall back to the quartiles of their language, then of the whole corpus. Only built-in
Spark functions are used, and only one row of counts per document is materialized or shuffled.

Words are split on ASCII whitespace. Null or empty text has no words, so it fails the base rule. A
null ``lang`` or ``source`` is treated as a regular value. Thresholds are inclusive. Duplicate rows
are all counted, and each gets its own result. Results are deterministic for the same input rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.llm.frames import document_key, store, unique_column_name
from zonelake.llm.quantile_sketch import merge, quantiles, sketch
from zonelake.operators.joins import lookup_join

# Base rule: a minimum word count, and a maximum percentage of words in repeated windows (n-grams).
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3

# Each threshold is this many interquartile ranges (IQRs) beyond its quartile.
IQR_MULTIPLIER = 3.0
MIN_GROUP_SIZE = 50

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRule:
    """An adaptive threshold on the ratio of the ``count`` column to the ``unit`` column.

    ``least_spread`` is a lower bound on the IQR. It is needed because most clean documents, or a
    large group of duplicates, may have exactly the same value.
    """

    name: str
    count: str
    unit: str
    least_spread: float
    two_sided: bool = False

    @property
    def ratio(self) -> Column:
        return F.try_divide(self.count, self.unit)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.04),
    QualityRule("capitals", "n_capitals", "word_chars", 0.06),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", 0.15),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.12),
)


def evaluate_documents(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    fence: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Evaluate the quality rules for each row.

    Returns ``doc_id``, the ``METRIC_COLUMNS``, ``base_failed``, ``kept`` and ``failed_rules``.
    """
    results = _apply_rules(documents, rules, fence, min_group_size)
    return results.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def filter_documents(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    fence: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return the documents that pass the base rule and all adaptive rules, keeping all columns."""
    key_col = unique_column_name(documents, "key")
    failed = _apply_rules(documents, rules, fence, min_group_size).filter("NOT kept")
    failed_keys = store(
        failed.select(F.col("key").alias(key_col)).distinct(), "failed-documents"
    )
    return documents.join(failed_keys, _row_key() == F.col(key_col), "left_anti")


def _row_key() -> Column:
    return F.concat(document_key(), _group_key("lang", "source"))


def _group_key(*columns: str) -> Column:
    """Build a non-null grouping key that distinguishes null from every other value."""
    return F.to_json(F.array(*(F.col(name).cast("string") for name in columns)))


def _apply_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule],
    fence: float,
    min_group_size: int,
) -> DataFrame:
    metrics = store(_compute_metrics(documents), "measures")
    thresholds = store(
        _compute_thresholds(metrics, rules, fence, min_group_size), "thresholds"
    )
    violations = (
        F.when(~rule.ratio.between(F.col("low")[i], F.col("high")[i]), rule.name)
        for i, rule in enumerate(rules)
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        lookup_join(metrics, thresholds, ["group"], ["key"], "left")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
        .withColumn("failed_rules", F.array_compact(F.array(*violations)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def _compute_metrics(documents: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    tokenized = documents.select(
        "doc_id",
        _row_key().alias("key"),
        _group_key("lang").alias("language"),
        _group_key("lang", "source").alias("group"),
        text.alias("text"),
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]"), "").alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
        ).alias("lines"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": _count_matching_chars("[#*$%&|<>]"),
        "n_capitals": _count_matching_chars(r"\p{Lu}"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_windows(F.col("words")),
    }
    metric_cols = (count.cast("long").alias(name) for name, count in counts.items())
    return tokenized.select("doc_id", "key", "language", "group", *metric_cols)


def _count_matching_chars(pattern: str) -> Column:
    return F.length("text") - F.length(F.regexp_replace("text", f"{pattern}+", ""))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    Sorting integers is cheap, so only windows with a duplicate hash are compared by their words.
    """

    def get_window(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return F.shiftleft(F.hash(*get_window(start)).cast("long"), 32) + start

    def to_window_struct(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_window(start)).alias("words"), start.alias("start")
        )

    # Trailing windows are truncated at the end of the text, so they never match another window.
    candidates = _filter_repeated_elements(
        F.transform(words, pack_hash_and_start), lambda x: F.shiftright(x, 32)
    )
    repeats = _filter_repeated_elements(
        F.transform(candidates, to_window_struct), lambda x: x["words"]
    )
    covered_positions = F.transform(
        repeats,
        lambda x: F.array(*(x["start"] + offset for offset in range(WINDOW_WORDS))),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_repeated_elements(
    elements: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements with a duplicate ``key``, which must be their primary sort key."""

    def filter_adjacent_duplicates(sorted_array: Column) -> Column:
        def is_duplicate(x: Column, i: Column) -> Column:
            return key(x).isin(
                key(F.get(sorted_array, i - 1)), key(F.get(sorted_array, i + 1))
            )

        return F.filter(sorted_array, is_duplicate)

    # Bind the array to a lambda argument so it is sorted once rather than once per element.
    return F.transform(F.array(F.sort_array(elements)), filter_adjacent_duplicates)[0]


def _compute_thresholds(
    metrics: DataFrame, rules: Sequence[QualityRule], fence: float, min_group_size: int
) -> DataFrame:
    """Compute every rule's ``low`` and ``high`` thresholds for each ``group`` that has words."""
    exploded_ratios = F.posexplode(F.array(*(rule.ratio for rule in rules))).alias(
        "rule", "ratio"
    )
    ratios = metrics.select("language", "group", exploded_ratios)
    sketches = store(sketch(ratios, ["language", "group", "rule"], "ratio"), "sketches")

    def compute_quartiles(output_col: str, keys: list[str], min_size: int) -> DataFrame:
        quartiles = quantiles(
            merge(sketches, [*keys, "rule"]), [*keys, "rule"], [0.25, 0.75]
        )
        entry = F.struct("rule", F.when(F.col("size") >= min_size, F.col("quantiles")))
        return quartiles.groupBy(*keys).agg(
            F.map_from_entries(F.collect_list(entry)).alias(output_col)
        )

    group_quartiles = compute_quartiles(
        "of_group", ["language", "group"], min_group_size
    )
    language_quartiles = store(
        compute_quartiles("of_language", ["language"], min_group_size), "quartiles"
    )
    all_quartiles = lookup_join(
        group_quartiles, language_quartiles, ["language"], ["group"]
    )
    all_quartiles = all_quartiles.withColumn(
        "of_corpus", compute_quartiles("of_corpus", [], 1).scalar()
    )

    lower_bounds, upper_bounds = [], []
    for i, rule in enumerate(rules):
        rule_quartiles = F.coalesce(
            *(F.col(level)[i] for level in ("of_group", "of_language", "of_corpus"))
        )
        q1, q3 = rule_quartiles[0], rule_quartiles[1]
        margin = fence * F.greatest(q3 - q1, F.lit(rule.least_spread))
        lower_bounds.append(q1 - margin if rule.two_sided else F.lit(0.0))
        upper_bounds.append(q3 + margin)
    return all_quartiles.select(
        "group",
        F.array(*lower_bounds).alias("low"),
        F.array(*upper_bounds).alias("high"),
    )
