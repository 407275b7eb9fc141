"""Solve a large sparse system of equations under a robust (pseudo-Huber) loss.

The loss is minimised by preconditioned conjugate gradients. Equations are partitioned into *blocks*
once and never reshuffled; terms are partitioned into *groups*. In each iteration a group sends each
block the values of only the terms it uses, and receives their summed gradients. An iteration thus
shuffles four numbers per block and term, however many of the block's equations contain that term.

Each block, group and message is a single row, with its arrays serialised into binary columns.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.workspace import materialize, release, ship_library

SHARES_PER_BLOCK = 1 << 20
# Below this fraction of its capacity, a block does not justify the overhead of a separate task.
MIN_BLOCK_FILL_RATIO = 1 / 16

_STEP_SIZES = np.append(0.0, 2.0 ** np.arange(-6, 5)).tolist()

# A block's peers are groups and vice versa; ``cuts`` holds the offsets that split a vector by peer.
_ROUTING_SCHEMA = "id int, peers binary, cuts binary"
_BLOCK_SCHEMA = (
    f"{_ROUTING_SCHEMA}, equations binary, slots binary, share binary, target binary"
)
_GROUP_SCHEMA = (
    f"{_ROUTING_SCHEMA}, slots binary, value binary, direction binary, pull binary"
)
_MESSAGE_SCHEMA = "id int, sender int"
_INDEX_COLUMNS = ("peers", "cuts", "equations", "slots")


def minimise_robust_loss(
    coefficients: DataFrame, targets: DataFrame, max_iter: int, tolerance: float
) -> DataFrame:
    """Fit a ``value`` for each ``term`` so that every ``equation`` approximates its ``target``.

    An equation sums ``share * value`` over its rows in ``coefficients``; a missing target defaults
    to zero. Fitting stops once an iteration reduces the mean loss by less than ``tolerance``.
    """
    spark = coefficients.sparkSession
    ship_library(spark)
    min_blocks = max(coefficients.count(), 1) / SHARES_PER_BLOCK
    num_blocks = math.ceil(
        max(
            min_blocks,
            min(
                min_blocks / MIN_BLOCK_FILL_RATIO, spark.sparkContext.defaultParallelism
            ),
        )
    )
    blocks_with_terms = materialize(
        _blocks(coefficients, targets, num_blocks), "equation-blocks"
    )
    groups_with_terms = materialize(_init_term_groups(blocks_with_terms), "term-groups")

    # Blocks and their incoming messages are co-partitioned, so the cogroup needs no extra shuffle.
    blocks = blocks_with_terms.drop("terms").repartitionById(num_blocks, "id").persist()
    groups = groups_with_terms.drop("terms")
    to_release = []
    momentum, step_size, prev_descent = 0.0, 0.0, np.inf
    messages = _build_step_messages(groups, momentum).repartitionById(num_blocks, "id")
    try:
        blocks.count()
        for _ in range(max_iter):
            gradients = _compute_gradients(blocks, messages, step_size)
            groups = materialize(
                _apply_step(groups, gradients, momentum, step_size), "term-groups"
            )
            messages.unpersist()
            release(*to_release)
            to_release, step_size = [groups], 0.0
            descent, overlap = groups.selectExpr("sum(descent)", "sum(overlap)").first()
            if not descent:
                break
            # Polak-Ribiere update.
            momentum, prev_descent = (
                max(0.0, (descent - overlap) / prev_descent),
                descent,
            )
            messages = (
                _build_step_messages(groups, momentum)
                .repartitionById(num_blocks, "id")
                .persist()
            )
            step_size, loss_reduction = _line_search(blocks, messages)
            if loss_reduction < tolerance:
                break
    finally:
        messages.unpersist()
        blocks.unpersist()
    release(blocks_with_terms)

    def extract_term_values(group: pa.Table, term_names: pa.Table) -> pa.Table:
        value = _unpack_column(group, "value") + step_size * _search_direction(
            group, momentum
        )
        return pa.table({"term": pc.list_flatten(term_names["terms"]), "value": value})

    return _cogroup_apply(
        groups,
        groups_with_terms.select("id", "terms"),
        extract_term_values,
        "term string, value double",
    )


def _blocks(coefficients: DataFrame, targets: DataFrame, num_blocks: int) -> DataFrame:
    """Build each block's sparse matrix. ``slots`` indexes the flattened per-peer ``terms`` lists."""

    def pack_block(entries: pa.Table, block_targets: pa.Table) -> pa.Table:
        entries = entries.sort_by("peer")
        equations = (
            entries["equation"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        terms = entries["term"].combine_chunks().dictionary_encode()
        peer_of_term = np.empty(len(terms.dictionary), np.int32)
        peer_of_term[terms.indices.to_numpy()] = entries["peer"].to_numpy()
        peers, offsets = np.unique(peer_of_term, return_index=True)
        target_indices = pc.index_in(
            block_targets["equation"], equations.dictionary
        ).to_numpy()
        block = _pack_row(
            entries,
            peers=peers,
            cuts=offsets[1:],
            equations=equations.indices,
            slots=terms.indices,
            share=entries["share"],
            target=np.bincount(
                target_indices,
                block_targets["target"].to_numpy(),
                len(equations.dictionary),
            ),
        )
        terms_by_peer = pa.ListArray.from_arrays(
            [*offsets, len(peer_of_term)], terms.dictionary
        )
        return block.append_column("terms", _to_list_array(terms_by_peer))

    block_id, group_id = (
        F.pmod(F.hash(name), F.lit(num_blocks)) for name in ("equation", "term")
    )
    keyed_coefficients = coefficients.withColumns({"id": block_id, "peer": group_id})
    schema = f"{_BLOCK_SCHEMA}, terms array<array<string>>"
    return _cogroup_apply(
        keyed_coefficients, targets.withColumn("id", block_id), pack_block, schema
    )


def _init_term_groups(blocks: DataFrame) -> DataFrame:
    """Initialise each group's ``terms`` to zero. ``slots`` indexes each peer's terms, in peer order."""

    def pack_group(term_usage: pa.Table) -> pa.Table:
        term_usage = term_usage.sort_by("sender")
        terms = (
            pc.list_flatten(term_usage["terms"]).combine_chunks().dictionary_encode()
        )
        offsets = np.cumsum(pc.list_value_length(term_usage["terms"]).to_numpy())[:-1]
        zeros = dict.fromkeys(
            ("value", "direction", "pull"), np.zeros(len(terms.dictionary))
        )
        group = _pack_row(
            term_usage,
            peers=term_usage["sender"],
            cuts=offsets,
            slots=terms.indices,
            **zeros,
        )
        return group.append_column("terms", _to_list_array(terms.dictionary))

    def emit_term_usage(block: pa.Table) -> pa.Table:
        return _build_messages(block).append_column(
            "terms", pc.list_flatten(block["terms"])
        )

    routing = blocks.select("id", "peers", "cuts", "terms")
    term_usage = _map_rows(
        routing, emit_term_usage, f"{_MESSAGE_SCHEMA}, terms array<string>"
    )
    return term_usage.groupBy("id").applyInArrow(
        pack_group, f"{_GROUP_SCHEMA}, terms array<string>"
    )


def _build_step_messages(groups: DataFrame, momentum: float) -> DataFrame:
    """Build the messages that send each block its terms' current values and search direction."""

    def emit_messages(group: pa.Table) -> pa.Table:
        slots = _unpack_column(group, "slots")
        direction = _search_direction(group, momentum)
        return _build_messages(
            group,
            value=_unpack_column(group, "value")[slots],
            direction=direction[slots],
        )

    return _map_rows(
        groups, emit_messages, f"{_MESSAGE_SCHEMA}, value binary, direction binary"
    )


def _compute_gradients(
    blocks: DataFrame, messages: DataFrame, step_size: float
) -> DataFrame:
    """Compute each block's per-term slope and curvature after the step, as messages to the groups."""

    def emit_gradients(block: pa.Table, block_messages: pa.Table) -> pa.Table:
        residuals, deltas = _compute_residuals_and_deltas(block, block_messages)
        residuals -= step_size * deltas
        equations, slots, coefficients = (
            _unpack_column(block, name) for name in ("equations", "slots", "share")
        )
        weighted = _robust_weight(residuals)[equations] * coefficients
        slope = np.bincount(slots, weighted * residuals[equations])
        return _build_messages(
            block, slope=slope, curvature=np.bincount(slots, weighted * coefficients)
        )

    return _cogroup_apply(
        blocks,
        messages,
        emit_gradients,
        f"{_MESSAGE_SCHEMA}, slope binary, curvature binary",
    )


def _apply_step(
    groups: DataFrame, gradients: DataFrame, momentum: float, step_size: float
) -> DataFrame:
    """Apply the step to each group and store the new preconditioned negative gradient in ``pull``."""

    def update_group(group: pa.Table, group_messages: pa.Table) -> pa.Table:
        group_messages = group_messages.sort_by("sender")
        routing = {
            name: _unpack_column(group, name) for name in ("peers", "cuts", "slots")
        }
        slope = np.bincount(routing["slots"], _unpack_column(group_messages, "slope"))
        curvature = np.bincount(
            routing["slots"], _unpack_column(group_messages, "curvature")
        )
        preconditioned_slope = np.divide(
            slope, curvature, out=np.zeros(len(slope)), where=curvature != 0
        )
        direction = _search_direction(group, momentum)
        value = _unpack_column(group, "value") + step_size * direction
        return (
            _pack_row(
                group,
                **routing,
                value=value,
                direction=direction,
                pull=preconditioned_slope,
            )
            .append_column("descent", [[np.sum(slope * preconditioned_slope)]])
            .append_column("overlap", [[np.sum(slope * _unpack_column(group, "pull"))]])
        )

    return _cogroup_apply(
        groups,
        gradients,
        update_group,
        f"{_GROUP_SCHEMA}, descent double, overlap double",
    )


def _line_search(blocks: DataFrame, messages: DataFrame) -> tuple[float, float]:
    """Estimate the best step size along the search direction and the resulting drop in mean loss."""

    def evaluate_step_sizes(block: pa.Table, block_messages: pa.Table) -> pa.Table:
        residuals, deltas = _compute_residuals_and_deltas(block, block_messages)
        trial_residuals = (residuals - step_size * deltas for step_size in _STEP_SIZES)
        slopes = [
            np.sum(-deltas * trial * _robust_weight(trial)) for trial in trial_residuals
        ]
        return pa.table({"equations": [len(residuals)], "slopes": [slopes]})

    block_sums = _cogroup_apply(
        blocks, messages, evaluate_step_sizes, "equations long, slopes array<double>"
    )
    mean_exprs = (f"sum(slopes[{i}]) / sum(equations)" for i in range(len(_STEP_SIZES)))
    slopes = block_sums.selectExpr(*mean_exprs).first()
    step_size = float(np.interp(0, slopes, _STEP_SIZES))
    return step_size, -step_size * slopes[0] / 2


def _compute_residuals_and_deltas(
    block: pa.Table, block_messages: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each equation's residual before the step and its decrease per unit step size."""
    block_messages = block_messages.sort_by("sender")
    equations, slots, coefficients = (
        _unpack_column(block, name) for name in ("equations", "slots", "share")
    )
    fitted = np.bincount(
        equations, coefficients * _unpack_column(block_messages, "value")[slots]
    )
    deltas = np.bincount(
        equations, coefficients * _unpack_column(block_messages, "direction")[slots]
    )
    return _unpack_column(block, "target") - fitted, deltas


def _robust_weight(residuals: np.ndarray) -> np.ndarray:
    """Return ``loss'(r) / r`` for the loss ``sqrt(1 + r ** 2)``, which also bounds its curvature."""
    return 1 / np.hypot(residuals, 1.0)


def _search_direction(group: pa.Table, momentum: float) -> np.ndarray:
    return _unpack_column(group, "pull") + momentum * _unpack_column(group, "direction")


def _cogroup_apply(
    left: DataFrame, right: DataFrame, func: Callable, schema: str
) -> DataFrame:
    return left.groupBy("id").cogroup(right.groupBy("id")).applyInArrow(func, schema)


def _map_rows(
    rows: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    def apply_per_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from func(pa.table(batch).take([i])).to_batches()

    return rows.mapInArrow(apply_per_row, schema)


def _build_messages(sender: pa.Table, **vectors: np.ndarray) -> pa.Table:
    """Build one row per peer of the sender, containing that peer's slice of each vector."""
    peers = _unpack_column(sender, "peers")
    offsets = _unpack_column(sender, "cuts")
    payloads = {
        name: [segment.tobytes() for segment in np.split(vectors[name], offsets)]
        for name in vectors
    }
    return pa.table(
        {"id": peers, "sender": pa.repeat(sender["id"][0], len(peers)), **payloads}
    )


def _pack_row(source: pa.Table, **arrays) -> pa.Table:
    """Serialise the arrays into binary columns of a single row with the source's ``id``."""
    columns = {
        name: [np.asarray(arrays[name], _column_dtype(name)).tobytes()]
        for name in arrays
    }
    return pa.table({"id": source["id"][:1], **columns})


def _unpack_column(rows: pa.Table, name: str) -> np.ndarray:
    """Deserialise a binary column into one array, concatenated in row order."""
    return np.frombuffer(b"".join(rows[name].to_pylist()), _column_dtype(name))


def _column_dtype(name: str) -> type:
    return np.int32 if name in _INDEX_COLUMNS else np.float64


def _to_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)
