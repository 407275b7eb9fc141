"""Atomic, versioned snapshots of multiple Parquet tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake import storage
from zonelake.session import run_concurrently
from zonelake.sinks.parquet import replace_table

NUM_SLOTS = 3


class SnapshotStore:
    """Numbered versions of a set of tables, written round-robin to a fixed set of slot folders.

    A version is committed by writing its marker after all of its tables. A failed write therefore
    leaves the current version readable, and the next write does not affect readers of the
    previous version. Reusing slots keeps storage bounded. Concurrent writers are not
    supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def version(self) -> int | None:
        """Return the current zero-based version number, or None if nothing is published yet."""
        slot_versions = [
            storage.read_marker(self.spark, self._marker(slot))
            for slot in range(NUM_SLOTS)
        ]
        return max(
            (version for version in slot_versions if version is not None), default=None
        )

    def next_version(self) -> int:
        """Return the next version number."""
        current = self.version()
        return 0 if current is None else current + 1

    def read(self, name: str) -> DataFrame:
        """Read a table from the current version."""
        return self.spark.read.parquet(f"{self._folder(self._published())}/{name}")

    def read_like(self, name: str, template: DataFrame) -> DataFrame:
        """Read a table using the schema of ``template``; empty if nothing is published yet."""
        version = self.version()
        if version is None:
            return template.limit(0)
        return self.spark.read.schema(template.schema).parquet(
            f"{self._folder(version)}/{name}"
        )

    def read_log(self, name: str) -> DataFrame:
        """Read all rows appended to a log by committed versions."""
        df = self.spark.read.parquet(f"{self.path}/{name}")
        return df.filter(F.col("version") <= self._published()).drop("version")

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        logs: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Write and commit the next version, which may be derived from the current one.

        ``tables`` are overwritten, while ``logs`` are appended to.
        """
        version = self.next_version()
        targets = {f"{self._folder(version)}/{name}": df for name, df in tables.items()}
        for name, df in (logs or {}).items():
            targets[f"{self.path}/{name}/version={version}"] = df
        writes = (partial(replace_table, df, path) for path, df in targets.items())
        run_concurrently(self.spark, writes)
        storage.write_marker(self.spark, self._marker(version), version)

    def _published(self) -> int:
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published at {self.path}.")
        return version

    def _folder(self, version: int) -> str:
        return f"{self.path}/slot-{version % NUM_SLOTS}"

    def _marker(self, version: int) -> str:
        return f"{self._folder(version)}/_VERSION"
