"""Restore files from an archived line table, byte for byte, for reprocessing."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake import storage
from zonelake.key_paths import METADATA_DIR, path_of, format_delivery_partition
from zonelake.operators.ranking import keep_latest_per_key
from zonelake.schemas import DELIVERY_KEY
from zonelake.session import estimated_bytes, shuffle_partitions
from zonelake.sinks.folders import write_folders
from zonelake.sources.listing import FILES_PER_BATCH, list_deliveries
from zonelake.sources.tables import create_local_table
from zonelake.workspace import new_scratch_path

STORED_BYTES_PER_TASK = 32 * 2**20

_NUMBERED_DELIVERY_TYPES = {
    "folder_no": "int",
    "object_key": "string",
    "delivered_at": "timestamp_ntz",
}


class RestoredFolder:
    """A new scratch folder where archived deliveries are restored under their original keys.

    Each delivery becomes a folder of ordered part files, so large ones are written in parallel.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = new_scratch_path(spark, "restored")
        storage.make_folder(spark, self.root)

    def deliver(self, lines: DataFrame, overwrite: bool = False) -> None:
        """Restore the deliveries. With ``overwrite``, each key keeps only its latest in ``lines``."""
        deliveries = lines.select(*DELIVERY_KEY).distinct()
        if overwrite:
            deliveries = keep_latest_per_key(
                deliveries, ["object_key"], ["delivered_at"]
            )
        delivery_iter = deliveries.toLocalIterator()
        while batch := list(islice(delivery_iter, FILES_PER_BATCH)):
            paths = [
                f"{path_of(key)}/{format_delivery_partition(delivered_at)}"
                for key, delivered_at in batch
            ]
            if overwrite:
                existing = list_deliveries(
                    self.spark, self.root, only=[key for key, _ in batch]
                )
                keys = {key for key, _ in batch}
                paths += {
                    row.place for row in existing.collect() if row.object_key in keys
                }
            self._write(lines, batch, paths)

    def _write(self, lines: DataFrame, deliveries: list, paths: list[str]) -> None:
        spark = self.spark
        folder_lookup = create_local_table(
            spark,
            _NUMBERED_DELIVERY_TYPES,
            [(n, *row) for n, row in enumerate(deliveries)],
        )
        estimated_tasks = estimated_bytes(lines) // STORED_BYTES_PER_TASK
        num_partitions = min(
            max(estimated_tasks, spark.sparkContext.defaultParallelism),
            shuffle_partitions(spark),
        )
        partitioned_lines = (
            lines.join(F.broadcast(folder_lookup), list(DELIVERY_KEY))
            .selectExpr("folder_no", "line_no", "string(content) AS line")
            .repartitionByRange(num_partitions, "folder_no", "line_no")
        )
        staging_path = f"{self.root}/{METADATA_DIR}"
        write_folders(
            partitioned_lines,
            self.root,
            dict(enumerate(paths)),
            staging_path,
            clear_first=True,
        )


def restore_deliveries(lines: DataFrame) -> str:
    """Restore every archived delivery into a new folder and return its root path."""
    folder = RestoredFolder(lines.sparkSession)
    folder.deliver(lines)
    return folder.root
