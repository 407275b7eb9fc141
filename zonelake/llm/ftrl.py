"""Sparse multinomial logistic regression trained with follow-the-regularised-leader (FTRL).

The update is FTRL-Proximal with L1 and L2 penalties (McMahan et al., 2013). Each epoch trains on
all shards in parallel and then averages their optimizer states (McDonald et al., 2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Deltas are summed in fixed point at this resolution, so the sum is independent of task order.
_RESOLUTION = 2.0**-32


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal learner. The default hyperparameters suit unit-norm feature vectors."""

    rate: float = 1.0
    damping: float = 0.05
    l1: float = 0.002
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self, examples: DataFrame, num_shards: int, num_features: int, num_classes: int
    ) -> np.ndarray:
        """Train the model and return a weight matrix of shape ``(num_features, num_classes)``.

        Each example has a ``label``, distinct ``features`` with their ``values``, a ``shard`` and
        a ``turn``, which is the sort key within the shard.
        """
        state = np.zeros((2, num_features, num_classes), np.float32)
        for _ in range(self.epochs):
            indices, deltas = self._epoch(examples, state).columns
            state.ravel()[indices.to_numpy()] += (
                deltas.to_numpy() * _RESOLUTION / num_shards
            )
        return self._weights(*state)

    def _epoch(self, examples: DataFrame, state: np.ndarray) -> pa.Table:
        broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

        def train_shard(shard: pa.Table) -> pa.Table:
            local_state = broadcast_state.value.copy()
            for label, features, values in iter_examples(shard.sort_by("turn")):
                self._update(local_state, label, features, values)
            delta = (local_state - broadcast_state.value).ravel()
            indices = np.flatnonzero(delta)
            return pa.table(
                {"cell": indices, "change": (delta[indices] / _RESOLUTION).astype("i8")}
            )

        shard_deltas = examples.groupBy("shard").applyInArrow(
            train_shard, "cell long, change long"
        )
        total_deltas = shard_deltas.groupBy("cell").agg(F.sum("change")).toArrow()
        broadcast_state.destroy()
        return total_deltas

    def _update(
        self, state: np.ndarray, label: int, features: np.ndarray, values: np.ndarray
    ) -> None:
        z, grad_sq_sum = state.take(features, axis=1)
        weights = self._weights(z, grad_sq_sum)
        errors = softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        new_grad_sq_sum = grad_sq_sum + gradient**2
        state[0, features] = (
            z
            + gradient
            - (new_grad_sq_sum**0.5 - grad_sq_sum**0.5) / self.rate * weights
        )
        state[1, features] = new_grad_sq_sum

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / (
            (self.damping + np.sqrt(grad_sq_sum)) / self.rate + self.l2
        )


def iter_examples(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the label, features and values of each row."""
    for label, features, values in zip(
        rows["label"].to_pylist(), rows["features"], rows["values"]
    ):
        yield label, features.values.to_numpy(), values.values.to_numpy()


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimizes log loss on the given held-out examples.

    Labels are smoothed by one pseudo-example, or a model with no errors would be overconfident.
    """
    num_examples, num_classes = logits.shape
    if num_examples == 0:
        return 1.0
    targets = np.full(logits.shape, 1 / num_classes / (num_examples + 1))
    targets[np.arange(num_examples), labels] += num_examples / (num_examples + 1)
    low, high = 1e-2, 1e2
    for _ in range(40):
        mid = (low * high) ** 0.5
        is_overconfident = ((softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return low
