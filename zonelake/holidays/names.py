"""Map spelling variants of holiday names to one canonical name per holiday.

Variants differ in case, accents, spacing, prefixes such as "Festa da", and typos. String
similarity alone is not enough for a match, so dates are used as evidence: two variants are
merged only if they occur on the same day of the year, or if the less frequent one has no date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions import ColumnOrName
from zonelake.functions.parsing import parse_date
from zonelake.functions.text import tidy
from zonelake.operators.joins import lookup_join, materialize_lookup
from zonelake.session import shuffle_partitions
from zonelake.workspace import materialize

ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
PLAIN = "aaaaaeeeeiiiiooooouuuucn"
# Prefixes that are always stripped; all others are learned from the data.
COMMON_PREFIX_PATTERN = r"(?i)^(?:(?:dia|festa) d(?:[eoa]? |'))++(?=.)"
# Positions where a prefix can end: after de, do, da, dos, das, d or d'.
AFTER_PREPOSITION_PATTERN = r"(?i)(?<= d[eoa] | d[oa]s | d | d')(?=.)"
ANY_DAY = 0


def canonicalize_names(records: DataFrame) -> DataFrame:
    """Return one row per raw ``dia`` with its canonical name (``feast``) and count (``entries``).

    The canonical name is the most frequent spelling after prefix removal, or null for blank names.
    """
    date = parse_date("data_feriado")
    occurrences = (
        records.dropna(subset="dia")
        .groupBy("dia", (F.month(date) * 100 + F.day(date)).alias("day"))
        .agg(F.count("*").alias("entries"))
    )
    cleaned_name = tidy(F.regexp_replace("dia", r"(?U)\s+", " "))
    occurrences = occurrences.withColumn(
        "name", F.regexp_replace(cleaned_name, COMMON_PREFIX_PATTERN, "")
    )
    occurrences = _strip_learned_prefixes(materialize(occurrences, "sightings"))
    occurrences = materialize(
        occurrences.withColumn("key", _normalize_name("name")), "sightings"
    )

    corrected = occurrences.join(_find_typo_corrections(occurrences), "key", "left")
    spellings = corrected.groupBy("dia", F.coalesce("meant", "key").alias("key")).agg(
        F.sum("entries").alias("entries")
    )
    canonical_names = materialize_lookup(_most_frequent_spellings(occurrences))
    joined_df = lookup_join(spellings, canonical_names, ["key"], ["dia"], "left")
    return joined_df.select("dia", "feast", "entries")


def _normalize_name(name: ColumnOrName) -> Column:
    """Lowercase the name and remove accents, spaces and punctuation."""
    return F.regexp_replace(
        F.translate(F.lower(name), ACCENTED, PLAIN), r"[\p{M}\p{P} ]", ""
    )


def _strip_learned_prefixes(occurrences: DataFrame) -> DataFrame:
    """Strip the longest prefix that usually precedes a name also seen on the same day of the year."""
    names = occurrences.select("name").distinct()
    names = names.withColumn(
        "pieces", F.split("name", AFTER_PREPOSITION_PATTERN)
    ).filter("size(pieces) > 1")
    prefix = F.array_join(F.slice("pieces", 1, F.col("cut")), "")
    splits = names.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.size("pieces") - 1))
    ).select(
        "name",
        _normalize_name(prefix).alias("lead"),
        F.substr("name", F.length(prefix) + 1).alias("rest"),
    )

    dated = occurrences.dropna(subset="day")
    known = dated.select(
        _normalize_name("name").alias("key"), "day", F.lit(True).alias("known")
    ).distinct()
    evidence = (
        splits.join(dated, "name")
        .withColumn("key", _normalize_name("rest"))
        .join(known, ["key", "day"], "left")
        .groupBy("lead", "key")
        .agg((F.count("known") > 0).cast("int").alias("proven"))
    )
    learned_prefixes = (
        evidence.groupBy("lead")
        .agg(F.avg("proven").alias("share"))
        .filter("share >= 0.5")
    )
    stripped_names = (
        lookup_join(
            splits,
            materialize_lookup(learned_prefixes),
            ["lead"],
            ["name"],
            "left_semi",
        )
        .groupBy("name")
        .agg(F.min_by("rest", F.length("rest")).alias("rest"))
    )
    joined_df = occurrences.join(stripped_names, "name", "left")
    return joined_df.withColumn("name", F.coalesce("rest", "name")).drop("rest")


def _find_typo_corrections(occurrences: DataFrame) -> DataFrame:
    """Map each rare, misspelled ``key`` to its correction (``meant``).

    Uses symmetric delete matching: two keys match if deleting at most one character from each
    makes them equal. The most frequent key per deletion variant is the candidate correction,
    which avoids comparing all pairs of similar keys.
    """
    keys = (
        occurrences.filter(F.col("key") != "")
        .groupBy("key")
        .agg(F.sum("entries").alias("entries"), F.collect_set("day").alias("days"))
    )
    deletion_hashes = F.transform(
        F.sequence(F.lit(1), F.length("key") + 1),
        lambda position: F.xxhash64(F.overlay("key", F.lit(""), position, F.lit(1))),
    )
    # Typos drop characters more often than they add them, so break ties in favor of the longer key.
    priority = F.struct("entries", F.length("key").alias("length"), "key")
    # The keys are small but explode into many variants, so stop AQE from coalescing the partitions.
    keys = keys.repartition(shuffle_partitions(keys.sparkSession), F.xxhash64("key"))
    variants = keys.withColumn(
        "stub", F.explode(F.array_distinct(deletion_hashes))
    ).select(
        "stub",
        priority.alias("own"),
        (F.size("days") == 0).alias("undated"),
        F.explode(F.array_append("days", ANY_DAY)).alias("day"),
    )
    candidates = variants.groupBy("stub", "day").agg(F.max("own").alias("best"))
    is_rare = (F.col("own.entries") == 1) | (
        2 * F.col("own.entries") <= F.col("best.entries")
    )
    corrections = (
        variants.filter(F.col("undated") | (F.col("day") != ANY_DAY))
        .join(candidates, ["stub", "day"])
        .filter((F.col("best") > F.col("own")) & is_rare)
        .groupBy(F.col("own.key").alias("key"))
        .agg(F.max("best")["key"].alias("meant"))
    )
    return _resolve_correction_chains(materialize(corrections, "typos"))


def _resolve_correction_chains(corrections: DataFrame) -> DataFrame:
    """Resolve transitive corrections by pointer jumping, halving each chain per iteration.

    Corrections always point to a higher-priority key, so there are no cycles.
    """
    while True:
        joined_df = corrections.join(
            corrections.toDF("meant", "onward"), "meant", "left"
        )
        if joined_df.dropna(subset="onward").isEmpty():
            return corrections
        corrections = joined_df.select(
            "key", F.coalesce("onward", "meant").alias("meant")
        )
        corrections = materialize(corrections, "typos")


def _most_frequent_spellings(occurrences: DataFrame) -> DataFrame:
    counts = occurrences.groupBy("key", "name").agg((-F.sum("entries")).alias("rank"))
    return counts.groupBy("key").agg(
        F.min(F.struct("rank", "name"))["name"].alias("feast")
    )
