"""Derive status history from the order change feed and upsert the feed into the orders table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelake.functions.dates import (
    explode_month_range,
    first_of_month,
    seconds_between,
)
from zonelake.operators.columns import with_global_aggregates
from zonelake.operators.merge import merge_changes
from zonelake.operators.ordered import exact_median, run_length_encode
from zonelake.operators.ranking import keep_latest_per_key, latest_row
from zonelake.schemas import ORDERS_TABLE, SHOP_TYPES
from zonelake.shop.panels import filter_active_orders
from zonelake.sinks.buckets import BucketedTable
from zonelake.sinks.snapshots import SnapshotStore
from zonelake.workspace import materialize

ORDER_ID, *ORDER_VALUES = SHOP_TYPES[ORDERS_TABLE]
# Versions are ordered by event time, nulls first, and never by arrival order.
ORDER_VERSION = ("data_atualizacao", "update_id")


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest version of each order in the change feed. Supports streaming."""
    versions = updates.select(ORDER_ID, *ORDER_VALUES, "update_id")
    return keep_latest_per_key(versions, [ORDER_ID], ORDER_VERSION)


def status_periods(updates: DataFrame) -> DataFrame:
    """Return each order's consecutive status periods; the current one has a null ``valid_to``."""
    return _status_runs(updates).select(
        ORDER_ID,
        F.col("run_no").cast("int").alias("period_no"),
        "status",
        F.col("run_start").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.col("run_length").alias("update_count"),
    )


def status_transitions(updates: DataFrame) -> DataFrame:
    """Count transitions per status pair, with the mean and median hours in the source status."""
    transitions = (
        _status_runs(updates)
        .dropna(subset="next_start")
        .select(
            # Wrap the statuses in a struct to make the join below null-safe.
            F.struct(
                F.col("status").alias("from_status"),
                F.col("next_value").alias("to_status"),
            ),
            ORDER_ID,
            seconds_between("run_start", "next_start").cast("double") / 3600,
        )
    )
    transitions = materialize(transitions.toDF("move", ORDER_ID, "hours"), "moves")
    totals = transitions.groupBy("move").agg(
        F.count("*").alias("moves"),
        F.count_distinct(ORDER_ID).alias("order_count"),
        F.avg("hours").alias("mean_hours"),
    )
    medians = exact_median(
        transitions.groupBy("move", "hours").count(), ["move"], "hours", "count"
    )
    return totals.join(medians, "move").select(
        "move.*",
        "moves",
        "order_count",
        "mean_hours",
        F.col("median").alias("median_hours"),
    )


def status_counts_by_month(updates: DataFrame) -> DataFrame:
    """Count active orders per status as of the end of each month in the change feed.

    Each version contributes +1 to its status when it takes effect and -1 when it is superseded.
    A running sum of these deltas avoids replicating every order into every later month.
    """
    month = first_of_month("data_atualizacao").alias("month")
    dated_updates = updates.dropna(subset="data_atualizacao")
    dated_updates = dated_updates.select(
        ORDER_ID, month, "status", "ativo", *ORDER_VERSION
    )
    month_end_versions = keep_latest_per_key(
        dated_updates, [ORDER_ID, "month"], ORDER_VERSION
    )
    superseded_month = F.lead("month").over(
        Window.partitionBy(ORDER_ID).orderBy("month")
    )
    deltas = F.stack(F.lit(2), "month", F.lit(1), "until", F.lit(-1)).alias(
        "month", "change"
    )
    monthly_deltas = (
        filter_active_orders(month_end_versions.withColumn("until", superseded_month))
        .select("status", deltas)
        .dropna(subset="month")
        .groupBy("status", "month")
        .agg(F.sum("change").alias("change"))
    )
    status_window = Window.partitionBy("status").orderBy("month")
    running_counts = with_global_aggregates(
        monthly_deltas, dated_updates, last_month=F.max("month")
    ).withColumns(
        {
            "quantidade": F.sum("change").over(status_window),
            "through": F.coalesce(
                F.add_months(F.lead("month").over(status_window), -1), "last_month"
            ),
        }
    )
    return running_counts.filter(F.col("quantidade") > 0).select(
        explode_month_range("month", "through").alias("month_start"),
        "status",
        "quantidade",
    )


class OrdersTable:
    """Stored table of service orders, kept current by upserts from the change feed.

    Each row records its source ``update_id``, so stale and duplicate updates are ignored whichever
    merge they arrive in. A merge reads and rewrites only the affected buckets.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.store = SnapshotStore(spark, path)

    def read(self) -> DataFrame:
        """Return the orders with the ``action`` of the last merge: inserted, updated or kept."""
        is_latest_write = F.col("written_in") == self.store.version()
        action = F.when(is_latest_write, F.col("action")).otherwise("kept")
        return (
            self._table()
            .read()
            .withColumn("action", action)
            .drop("update_id", "written_in")
        )

    def load(self, orders: DataFrame) -> None:
        """Overwrite the table with a full extract of the orders."""
        extract_df = _to_stored_schema(orders, F.lit(None), "kept")
        self.store.publish(self._table().stage(self._stamped(extract_df)))

    def merge(self, updates: DataFrame) -> None:
        """Upsert a change feed atomically. On failure, the table is left unchanged."""
        table = self._table()
        changes = _to_stored_schema(updates, F.col("update_id"), "inserted")
        affected_buckets = table.touched_by(changes)
        existing_df = table.read_like(changes, affected_buckets).withColumn(
            "action", F.lit("kept")
        )
        merged_df = merge_changes(
            existing_df, changes, ORDER_ID, _resolve_latest_versions
        )
        self.store.publish(table.stage(self._stamped(merged_df), affected_buckets))

    def _table(self) -> BucketedTable:
        return BucketedTable(self.store, "orders", ORDER_ID)

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn("written_in", F.lit(self.store.next_version()))


def _status_runs(updates: DataFrame) -> DataFrame:
    dated_updates = updates.dropna(subset="data_atualizacao")
    return run_length_encode(dated_updates, [ORDER_ID], ORDER_VERSION, "status")


def _to_stored_schema(versions: DataFrame, update_id: Column, action: str) -> DataFrame:
    return versions.select(
        ORDER_ID,
        *ORDER_VALUES,
        update_id.cast("bigint").alias("update_id"),
        F.lit(action).alias("action"),
    )


def _resolve_latest_versions(versions: DataFrame) -> DataFrame:
    flagged_df = versions.withColumn("is_stored", F.col("action") == "kept")
    latest_version = latest_row(
        [*ORDER_VALUES, "update_id", "is_stored"], [*ORDER_VERSION, "is_stored"]
    )
    orders = flagged_df.groupBy(ORDER_ID).agg(
        latest_version.alias("winner"), F.bool_or("is_stored").alias("existed")
    )
    action = F.when(F.col("winner.is_stored"), "kept").when(F.col("existed"), "updated")
    orders = orders.select(
        ORDER_ID, "winner.*", action.otherwise("inserted").alias("action")
    )
    return orders.drop("is_stored")
