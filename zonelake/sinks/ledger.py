"""Track which deliveries have been ingested into an output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.operators.columns import union_by_name
from zonelake.operators.ranking import keep_latest_per_key
from zonelake.sources.deliveries import FILE_KEY, VERSION_COLUMNS
from zonelake.sources.listing import DeliveryBatch, iter_batches
from zonelake.sources.tables import read_or_empty
from zonelake.workspace import new_scratch_path, scratch_scope

ENTRY_TYPES = {
    "dataset": "string",
    "file_name": "string",
    "object_key": "string",
    "delivered_at": "timestamp_ntz",
    "fingerprint": "string",
    "stored_key": "string",
    "row_count": "bigint",
    "skipped_lines": "bigint",
}
LEDGER_TYPES = {**ENTRY_TYPES, "noted_at": "timestamp"}


class IngestionLedger:
    """An append-only Parquet table with one entry per ingested delivery, including row counts.

    A delivery is recorded only after its rows are written. If a job fails in between, the next run
    rewrites the same files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def current(self) -> DataFrame:
        """Return the latest entry per stored file, as a snapshot unaffected by later loads."""
        return keep_latest_per_key(
            self._entries(), FILE_KEY, [*VERSION_COLUMNS, "noted_at"]
        )

    def judge(self, listing: DataFrame) -> DataFrame:
        """Deduplicate and flag the listed deliveries that have a ``dataset`` and a ``file_name``.

        ``is_due`` is true for the latest version of a file if its current content has not been
        ingested, including files overwritten or emptied in place. When both datasets use the same
        file name, ``holds_name`` is true for the dataset ingested first or, if neither has been
        ingested, the one delivered last.
        """
        candidates = listing.filter("dataset IS NOT NULL").withColumn(
            "offered", F.lit(True)
        )
        version = f"struct({', '.join(VERSION_COLUMNS)})"
        newest_first = "ORDER BY delivered_at DESC, object_key DESC, place"
        return (
            union_by_name([candidates, self._entries()])
            .repartition("file_name")
            .selectExpr(
                *candidates.columns,
                f"{version} AS own",
                f"max(if(offered, NULL, struct({version} AS version, noted_at, fingerprint)))"
                " OVER (PARTITION BY file_name, dataset) AS stored",
                f"lag({version}) OVER (PARTITION BY file_name, dataset, offered {newest_first})"
                " AS newer",
                "coalesce(min_by(dataset, if(offered, NULL, struct(noted_at, length(stored_key))))"
                f" OVER (PARTITION BY file_name), max_by(dataset, {version})"
                " OVER (PARTITION BY file_name)) AS holder",
            )
            .filter("offered AND NOT own <=> newer")
            .selectExpr(
                *listing.columns,
                "newer IS NULL AND (stored IS NULL OR own > stored.version"
                " OR own = stored.version AND fingerprint != stored.fingerprint) AS is_due",
                "dataset = holder AS holds_name",
            )
        )

    def apply(
        self, deliveries: DataFrame, write_batch: Callable[[DeliveryBatch], DataFrame]
    ) -> DataFrame:
        """Call ``write_batch`` on each batch, record its due deliveries, and return all entries.

        ``deliveries`` must be flagged by :meth:`judge`. ``write_batch`` writes the due deliveries
        and returns the batch's DataFrame with any available counts.
        """
        results_dir = new_scratch_path(self.spark, "applied")
        for batch_no, batch in enumerate(iter_batches(deliveries)):
            path = f"{results_dir}/lot={batch_no}"
            with scratch_scope(self.spark):
                write_batch(batch).coalesce(1).write.parquet(path)
            if any(row.is_due for row in batch.rows):
                batch_entries = read_or_empty(
                    self.spark, path, {**ENTRY_TYPES, "is_due": "boolean"}
                )
                self.record(batch_entries.filter("is_due"))
        return read_or_empty(self.spark, results_dir, ENTRY_TYPES).select(*ENTRY_TYPES)

    def record(self, deliveries: DataFrame) -> None:
        """Append ledger entries marking these deliveries as ingested."""
        entries = deliveries.select(
            *ENTRY_TYPES, F.current_timestamp().alias("noted_at")
        )
        entries.write.mode("append").parquet(self.path)

    def changes_since(self, previous_entries: DataFrame) -> DataFrame:
        """Diff the current entries against ``previous_entries``, adding ``action`` and ``rows_before``.

        The action is ``added``, ``replaced`` or ``kept``. No data files are read.
        """
        before = previous_entries.selectExpr(
            *FILE_KEY, "noted_at AS noted_before", "row_count AS rows_before"
        )
        action = F.when(F.col("noted_before").isNull(), "added").when(
            F.col("noted_before") == F.col("noted_at"), "kept"
        )
        joined = self.current().join(before, list(FILE_KEY), "left")
        return joined.withColumn("action", action.otherwise("replaced")).drop(
            "noted_before"
        )

    def _entries(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, LEDGER_TYPES)
