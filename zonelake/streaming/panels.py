"""Live panels using Spark's built-in streaming aggregates, which pre-aggregate before shuffling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonelake.accidents.facts import parse_facts
from zonelake.functions.dates import SECONDS_PER_DAY, seconds_between
from zonelake.operators.columns import with_global_aggregates
from zonelake.settings import STATUS_CANCELLED, STATUS_FINISHED
from zonelake.shop import panels
from zonelake.shop.history import ORDER_ID, get_latest_versions
from zonelake.sinks.buckets import BucketedTable
from zonelake.sinks.snapshots import SnapshotStore
from zonelake.streaming.batches import commit_state, publish_each_batch
from zonelake.workspace import materialize


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of the top products or daily failures panel at ``path``."""
    return SnapshotStore(spark, path).read("panel")


def start_top_products_stream(
    items: DataFrame,
    products: DataFrame,
    path: str,
    k: int = panels.TOP_K,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the top ``k`` products of the static catalogue by units sold as ``items`` arrive.

    Returns can lower a product's total, so each batch ranks all products, not only updated ones.
    Each task emits only its top ``k`` from the state store; the full totals are not written out.
    """

    def rank_products(totals: DataFrame, _store: SnapshotStore) -> dict[str, DataFrame]:
        if products.isEmpty():
            commit_state(totals)
        top_products = panels.best_sellers(totals, products, k)
        total = F.col("total_vendido")
        # Rank the k rows by sorting them in one array: nulls last, totals descending, then by ID.
        sort_struct = F.struct(
            total.isNull(), F.bitwise_not(total), *top_products.columns
        )
        ranked = top_products.agg(
            F.posexplode(F.sort_array(F.collect_list(sort_struct)))
        )
        columns = (f"col.{name}" for name in top_products.columns)
        return {"panel": ranked.select((F.col("pos") + 1).alias("place"), *columns)}

    return publish_each_batch(
        panels.units_sold(items), rank_products, path, interval, "complete"
    )


def start_daily_failures_stream(
    records: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain distinct counts of accidents and mechanical failures per state and day.

    The state store tracks the first and last batch in which each ID appeared; an ID is new if
    they are the same batch. This is equivalent to ``dropDuplicates``, but merges duplicate reports
    before the shuffle.
    """
    group_keys = ["estado", "accident_date"]
    reports = parse_facts(records, *group_keys, "accident_id", "mechanical")
    failure_flags = F.when(F.col("mechanical"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    deduplicated = (
        reports.dropna(subset=["accident_id", "accident_date"])
        .withColumn("as_failure", F.explode(failure_flags))
        .withColumn("batch", F.current_timestamp())
        .groupBy(*group_keys, "accident_id", "as_failure")
        .agg((F.min("batch") == F.max("batch")).alias("is_new"))
    )

    def update_counts(batch: DataFrame, store: SnapshotStore) -> dict[str, DataFrame]:
        increments = batch.filter("is_new").select(
            *group_keys,
            (~F.col("as_failure")).cast("bigint").alias("accidents"),
            F.col("as_failure").cast("bigint").alias("failures"),
        )
        grouped = (
            store.read_like("panel", increments)
            .unionByName(increments)
            .groupBy(*group_keys)
        )
        return {
            "panel": grouped.agg(
                *(F.sum(name).alias(name) for name in ("accidents", "failures"))
            )
        }

    return publish_each_batch(deduplicated, update_counts, path, interval, "update")


def start_stalled_orders_stream(
    updates: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the tables read by :func:`read_stalled_orders`.

    Every order's idle time changes with each batch, so the job instead stores the open orders and
    the feed's latest event time. A batch rewrites only the buckets containing changed orders.
    """

    def update_open_orders(
        batch: DataFrame, store: SnapshotStore
    ) -> dict[str, DataFrame]:
        changed = materialize(batch, "changed-orders")
        event_times = changed.select(F.col("data_atualizacao").alias("now"))
        max_event_time = (
            store.read_like("clock", event_times)
            .unionByName(event_times)
            .agg(F.max("now").alias("now"))
        )

        is_open = F.col("status").isNull() | ~F.col("status").isin(
            STATUS_FINISHED, STATUS_CANCELLED
        )
        upserts = panels.filter_active_orders(changed).filter(is_open)
        upserts = upserts.select(ORDER_ID, "status", "data_atualizacao")
        open_orders = BucketedTable(store, "open", ORDER_ID)
        buckets = open_orders.touched_by(changed)
        unchanged = open_orders.read_like(upserts, buckets).join(
            changed, ORDER_ID, "left_anti"
        )
        return {
            "clock": max_event_time,
            **open_orders.stage(unchanged.unionByName(upserts), buckets),
        }

    return publish_each_batch(
        get_latest_versions(updates), update_open_orders, path, interval, "update"
    )


def read_stalled_orders(
    spark: SparkSession, path: str, max_idle_days: int = 30
) -> DataFrame:
    """Return the open orders idle for more than ``max_idle_days``, as of the latest batch.

    Idle time is measured against the feed's latest event time, so replays are deterministic.
    """
    store = SnapshotStore(spark, path)
    open_orders = BucketedTable(store, "open", ORDER_ID).read()
    idle_seconds = seconds_between("data_atualizacao", "now")
    stalled = with_global_aggregates(open_orders, store.read("clock"), now=F.max("now"))
    stalled = stalled.filter(idle_seconds > max_idle_days * SECONDS_PER_DAY)
    idle_days = F.floor(F.floor(idle_seconds) / SECONDS_PER_DAY).cast("int")
    return stalled.withColumn("idle_days", idle_days).drop("now")
