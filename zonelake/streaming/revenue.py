"""Incrementally update the monthly revenue panel from the order change feed.

A change can move an order to another month or delete it, so a streaming sum is not enough. The
streaming state tracks each order's latest version. Each order's contribution is stored alongside
the panel, so a batch can retract the changed orders' old values and add their new ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonelake.functions.dates import month_bucket
from zonelake.shop.history import ORDER_ID, get_latest_versions
from zonelake.shop.panels import filter_active_orders
from zonelake.sinks.buckets import BucketedTable
from zonelake.sinks.snapshots import SnapshotStore
from zonelake.streaming.batches import publish_each_batch
from zonelake.workspace import materialize


def start_monthly_revenue_stream(
    updates: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Update the panel at ``path`` after each batch. ``updates`` may arrive out of order."""
    return publish_each_batch(
        get_latest_versions(updates), _apply_batch, path, interval, "update"
    )


def read_monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored panel: ``order_count`` and ``faturamento`` of active orders per month."""
    return SnapshotStore(spark, path).read("panel").drop("priced_count")


def _apply_batch(batch: DataFrame, store: SnapshotStore) -> dict[str, DataFrame]:
    changed = materialize(batch, "changed-orders")
    month = month_bucket("data_atualizacao").alias("time")
    upserts = filter_active_orders(changed).select(ORDER_ID, month, "valor_total")
    contributions = BucketedTable(store, "counted", ORDER_ID)
    buckets = contributions.touched_by(changed)
    existing = contributions.read_like(upserts, buckets)
    retractions, unchanged = (
        existing.join(changed, ORDER_ID, how) for how in ("left_semi", "left_anti")
    )

    deltas = _compute_revenue_deltas(upserts, 1).unionByName(
        _compute_revenue_deltas(retractions, -1)
    )
    revenue = F.when(F.sum("priced_count") > 0, F.sum("faturamento"))
    monthly_totals = (
        store.read_like("panel", deltas)
        .unionByName(deltas)
        .groupBy("time")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("priced_count").alias("priced_count"),
            revenue.cast("decimal(28,2)").alias("faturamento"),
        )
    )
    panel = monthly_totals.filter(F.col("order_count") > 0)
    return {
        "panel": panel,
        **contributions.stage(unchanged.unionByName(upserts), buckets),
    }


def _compute_revenue_deltas(orders: DataFrame, sign: int) -> DataFrame:
    return orders.select(
        "time",
        F.lit(sign).cast("bigint").alias("order_count"),
        (F.col("valor_total").isNotNull().cast("bigint") * sign).alias("priced_count"),
        (F.col("valor_total") * sign).cast("decimal(28,2)").alias("faturamento"),
    )
