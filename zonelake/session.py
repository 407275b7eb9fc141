"""Spark session builder with defaults tuned for the jobs, and session utilities."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries rerun the same plans, which overflow the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, so Spark is faster with several small ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state covers every order or accident ever seen and does not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the launcher's setting applies.

    No job depends on these settings for correctness, so any other session works too.
    """
    builder = SparkSession.builder.appName("zonelake").config(
        map={**DEFAULT_SPARK_CONFIG, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # Spark lists files with one task per path. In local mode that overhead exceeds the listing cost.
    if spark.sparkContext.master.startswith("local[") and not spark.conf.get(
        _LISTING_PARALLELISM_KEY, None
    ):
        spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    return spark


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> None:
    """Run a few independent actions concurrently, so that small ones don't leave the cluster idle.

    Waits for all actions to finish, then re-raises the first failure in submission order, if any.
    """
    inherit_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inherit_session(action))
            for action in actions
        ]
    for future in futures:
        future.result()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is its total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def with_stable_partitions(df: DataFrame) -> DataFrame:
    """Pin the DataFrame's partitioning so that every job reading it sees the same partitions.

    Spark otherwise replans the scan each time, based on the current number of executors.
    """
    spark = df.sparkSession
    internal_rdd = df._jdf.queryExecution().toRdd()
    pinned_jdf = spark._jsparkSession.internalCreateDataFrame(
        internal_rdd, df._jdf.schema(), False
    )
    return DataFrame(pinned_jdf, spark)


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
