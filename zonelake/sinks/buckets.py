"""Hash-bucketed tables, where an update rewrites only the affected buckets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.operators.columns import union_by_name
from zonelake.session import shuffle_partitions
from zonelake.sinks.snapshots import NUM_SLOTS, SnapshotStore
from zonelake.sources.tables import create_local_table

_MANIFEST_TYPES = {"bucket": "int", "copy": "int"}


class BucketedTable:
    """The current version of a snapshot store table, hash-partitioned into buckets by ``key``.

    Writes to a bucket rotate through a fixed set of folders. The snapshot stores only a manifest
    of the current folders, so bucket updates take effect atomically when it is published. The
    first version gets one bucket per shuffle partition, and later versions keep that count. Keys
    must be non-null integers.
    """

    def __init__(self, store: SnapshotStore, name: str, key: str):
        self.spark = store.spark
        self.name = name
        self.key = key
        self.path = f"{store.path}/{name}"
        manifest = store.read_like(
            name, create_local_table(self.spark, _MANIFEST_TYPES, [])
        )
        self._copies = dict(manifest.collect())
        self._count = len(self._copies) or shuffle_partitions(self.spark)

    def touched_by(self, changes: DataFrame) -> Sequence[int]:
        """Return the buckets affected by ``changes``, or all buckets if nothing is published yet."""
        if not self._copies:
            return range(self._count)
        return changes.agg(F.collect_set(self._bucket())).first()[0]

    def read(self) -> DataFrame:
        """Read all rows."""
        if not self._copies:
            raise FileNotFoundError(f"Nothing has been published at {self.path}.")
        return self.spark.read.parquet(*self._folders(self._copies)).dropna(
            subset=self.key
        )

    def read_like(self, template: DataFrame, buckets: Sequence[int]) -> DataFrame:
        """Read the given buckets using the schema of ``template``."""
        if not (self._copies and buckets):
            return template.limit(0)
        df = self.spark.read.schema(template.schema).parquet(*self._folders(buckets))
        return df.dropna(subset=self.key)

    def stage(
        self, df: DataFrame, buckets: Sequence[int] | None = None
    ) -> dict[str, DataFrame]:
        """Write ``df`` to the given buckets (all by default) and return the manifest to publish."""
        buckets = range(self._count) if buckets is None else buckets
        next_copies = {
            bucket: (self._copies.get(bucket, -1) + 1) % NUM_SLOTS for bucket in buckets
        }
        if next_copies:
            targets = create_local_table(
                self.spark, _MANIFEST_TYPES, list(next_copies.items())
            )
            bucketed = df.withColumn("bucket", self._bucket()).join(
                F.broadcast(targets), "bucket"
            )
            # Add a null-key placeholder row per folder so that empty buckets are overwritten too.
            writer = (
                union_by_name([bucketed, targets]).hint("rebalance", "bucket").write
            )
            writer = writer.option("partitionOverwriteMode", "dynamic")
            writer.parquet(self.path, "overwrite", list(_MANIFEST_TYPES))
        manifest = create_local_table(
            self.spark, _MANIFEST_TYPES, list((self._copies | next_copies).items())
        )
        return {self.name: manifest.coalesce(1)}

    def _bucket(self) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self.key).cast("bigint")), F.lit(self._count)
        ).cast("int")

    def _folders(self, buckets: Sequence[int]) -> list[str]:
        return [
            f"{self.path}/bucket={bucket}/copy={self._copies[bucket]}"
            for bucket in buckets
        ]
