"""Connect 64-bit fingerprints within a Hamming radius using a meet-in-the-middle search.

Two fingerprints are within ``radius`` bits if and only if some *variant* is within half the radius
of both, rounded down for one and up for the other. Each fingerprint therefore emits every variant
in its Hamming ball, and equal variants are matched.

The shuffle key is the variant's prefix (its leading bits). All variants of a fingerprint with the
same prefix are shuffled as one row and expanded afterwards, so radius 3 needs a few dozen rows
instead of 2,081. A skewed prefix is extended until its variant count is within the limit.
"""

import math
from functools import cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.llm.arrays import split_by_weight
from zonelake.llm.components import EDGE_SCHEMA, to_star_edges
from zonelake.llm.frames import store
from zonelake.operators.joins import lookup_join
from zonelake.workspace import ship_library

MAX_VARIANTS_PER_GROUP = 2_000_000
# A skewed prefix is extended by this many bits at a time.
PREFIX_STEP_BITS = 8

_VARIANT_BATCH_SIZE = 1 << 18


def build_hamming_edges(
    fingerprints: DataFrame,
    radius: int,
    variants_per_group: int = MAX_VARIANTS_PER_GROUP,
) -> DataFrame:
    """Return ``high``, ``low`` edges with the same components as all pairs within ``radius``.

    ``fingerprints`` must be unique on ``fingerprint``. No task expands more than
    ``variants_per_group`` variants at a time, unless they are all the same variant.
    """
    ship_library(fingerprints.sparkSession)
    max_flips = math.ceil(radius / 2)
    num_groups = (
        2
        * fingerprints.count()
        * _hamming_ball_sizes(64, max_flips)[-1]
        / variants_per_group
    )
    bits = min(64, math.ceil(math.log2(max(num_groups, 2))))
    initial_df = fingerprints.selectExpr(
        "fingerprint", "0L AS prefix", f"{max_flips} AS flips_left"
    )
    prefixed_df = _extend_prefixes(initial_df, 0, bits, max_flips)
    unskewed_dfs = []
    while bits < 64:
        skewed_prefixes = _find_skewed_prefixes(
            prefixed_df, bits, max_flips, variants_per_group
        )
        if skewed_prefixes.isEmpty():
            break
        unskewed_dfs.append(
            lookup_join(
                prefixed_df, skewed_prefixes, ["prefix"], ["fingerprint"], "left_anti"
            )
        )
        skewed_df = lookup_join(
            prefixed_df, skewed_prefixes, ["prefix"], ["fingerprint"], "left_semi"
        )
        new_bits = min(64, bits + PREFIX_STEP_BITS)
        prefixed_df = _extend_prefixes(
            store(skewed_df, "crowded-routes"), bits, new_bits, max_flips
        )
        bits = new_bits

    def find_group_edges(group: pa.Table) -> pa.Table:
        return pa.table(_find_collision_edges(group, radius))

    combined_df = reduce(DataFrame.unionByName, unskewed_dfs, prefixed_df)
    return combined_df.groupBy("bits", "prefix").applyInArrow(
        find_group_edges, EDGE_SCHEMA
    )


def _hamming_ball_sizes(bits: int, max_flips: int) -> np.ndarray:
    """Return the size of the Hamming ball for each radius from 0 to ``max_flips``."""
    return np.cumsum([math.comb(bits, flips) for flips in range(max_flips + 1)])


@cache
def _flip_masks(bits: int, flips: int) -> np.ndarray:
    """Return every XOR mask that flips at most ``flips`` of the lowest ``bits`` bits."""
    bit_sets = (
        bit_set
        for count in range(flips + 1)
        for bit_set in combinations(range(bits), count)
    )
    return np.array(
        [sum(1 << bit for bit in bit_set) for bit_set in bit_sets], np.uint64
    )


def _extend_prefixes(
    prefixed_df: DataFrame, bits: int, new_bits: int, max_flips: int
) -> DataFrame:
    """Explode each row into every ``new_bits``-bit prefix that its remaining flips allow."""
    step = new_bits - bits
    next_segment = F.shiftrightunsigned(F.shiftleft("fingerprint", bits), 64 - step)
    masks = ", ".join(
        f"{mask}L" for mask in _flip_masks(step, max_flips).view(np.int64)
    )
    prefix = F.shiftleft("prefix", step).bitwiseOR(
        next_segment.bitwiseXOR(F.col("mask"))
    )
    return (
        prefixed_df.withColumn("mask", F.expr(f"explode(array({masks}))"))
        .select(
            "fingerprint",
            F.lit(new_bits).alias("bits"),
            prefix.alias("prefix"),
            (F.col("flips_left") - F.bit_count("mask")).alias("flips_left"),
        )
        .filter("flips_left >= 0")
    )


def _find_skewed_prefixes(
    prefixed_df: DataFrame, bits: int, max_flips: int, max_variants: int
) -> DataFrame:
    ball_sizes = F.lit(_hamming_ball_sizes(64 - bits, max_flips).tolist())
    counts = prefixed_df.groupBy("prefix").agg(
        F.sum(ball_sizes[F.col("flips_left")]).alias("variants")
    )
    return store(
        counts.filter(F.col("variants") > max_variants).select("prefix"),
        "crowded-prefixes",
    )


def _find_collision_edges(group: pa.Table, radius: int) -> pa.RecordBatch:
    """Return edges between fingerprints that share a variant within one prefix group.

    A fingerprint within ``radius // 2`` of a variant is within ``radius`` of every other one that
    emits it. Using one such fingerprint as a hub connects them all without generating every pair.
    """
    suffix_bits = 64 - group["bits"][0].as_py()
    fingerprints = group["fingerprint"].to_numpy().view(np.uint64)
    flips_left = group["flips_left"].to_numpy()
    hub_rows, hub_variants = _generate_variants(
        fingerprints, flips_left - radius % 2, suffix_bits
    )

    packed_pairs = []
    for batch in split_by_weight(
        _hamming_ball_sizes(suffix_bits, flips_left.max())[flips_left],
        _VARIANT_BATCH_SIZE,
    ):
        rows, variants = _generate_variants(
            fingerprints[batch], flips_left[batch], suffix_bits
        )
        match_idx = (
            pc.index_in(variants, pa.array(hub_variants)).fill_null(-1).to_numpy()
        )
        packed_pairs.append(
            (batch.start + rows[match_idx >= 0].astype(np.int64)) << 32
            | hub_rows[match_idx[match_idx >= 0]]
        )
    pairs = np.unique(np.concatenate(packed_pairs))
    left = fingerprints[pairs >> 32]
    right = fingerprints[pairs & 0xFFFFFFFF]
    is_edge = (left != right) & (np.bitwise_count(left ^ right) <= radius)
    return to_star_edges(left[is_edge].view(np.int64), right[is_edge].view(np.int64))


def _generate_variants(
    fingerprints: np.ndarray, flips: np.ndarray, suffix_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each variant's source row index and its suffix (the bits below the prefix)."""
    suffixes = fingerprints & np.uint64((1 << suffix_bits) - 1)
    rows = [np.empty(0, np.int32)]
    variants = [np.empty(0, np.uint64)]
    for count in range(flips.max() + 1):
        indices = np.flatnonzero(flips == count).astype(np.int32)
        masks = _flip_masks(suffix_bits, count)
        rows.append(np.repeat(indices, len(masks)))
        variants.append((suffixes[indices, None] ^ masks).ravel())
    return np.concatenate(rows), np.concatenate(variants)
