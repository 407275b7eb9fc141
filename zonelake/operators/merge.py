"""Upsert changes into a table with one row per key."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.operators.joins import fits_broadcast
from zonelake.workspace import materialize


def merge_changes(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``target`` with ``changes`` upserted, using ``combine`` to reduce each key to one row.

    If the changed keys are few enough to broadcast, only the matching target rows are shuffled and
    the rest pass through unchanged.
    """
    changes = materialize(combine(changes), "changes")
    changed_keys = changes.select(key)
    if not fits_broadcast(changed_keys):
        return combine(target.unionByName(changes))
    matched = target.join(F.broadcast(changed_keys), key, "left_semi")
    unmatched = target.join(F.broadcast(changed_keys), key, "left_anti")
    return unmatched.unionByName(combine(matched.unionByName(changes)))
