"""Maintain a table with the latest record per accident by upserting corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.accidents.cleaning import clean_accidents
from zonelake.functions.parsing import parse_integer
from zonelake.operators.merge import merge_changes
from zonelake.operators.ranking import latest_row
from zonelake.sinks.buckets import BucketedTable
from zonelake.sinks.snapshots import SnapshotStore
from zonelake.workspace import materialize

VALUE_COLUMNS = ("DATA", "ESTADO", "CAUSA_ACIDENTE", "MORTOS")


class CurrentAccidents:
    """Table of the most recently received record and the ``versions`` count per accident ``ID``.

    Merges are idempotent: processed ``record_id`` values are tracked, so a record that is
    replayed, alone or in another batch, is not counted twice. Both the accidents and the
    processed IDs are bucketed, and a merge reads and rewrites only the affected buckets.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.store = SnapshotStore(spark, path)

    def read(self) -> DataFrame:
        """Return the current row for each accident."""
        return BucketedTable(self.store, "accidents", "ID").read()

    def set_aside(self) -> DataFrame:
        """Return the raw records quarantined because their ID is not a valid integer."""
        return self.store.read_log("set_aside")

    def merge(self, records_df: DataFrame) -> None:
        """Upsert raw records, including late ones. On failure, the table is left unchanged."""
        processed_table = BucketedTable(self.store, "merged_records", "record_id")
        incoming_ids_df = records_df.select("record_id")
        id_buckets = processed_table.touched_by(incoming_ids_df)
        processed_ids_df = processed_table.read_like(incoming_ids_df, id_buckets)
        duplicate_ids_df = materialize(
            processed_ids_df.join(incoming_ids_df, "record_id", "left_semi"),
            "repeated-records",
        )
        new_records_df = records_df.join(duplicate_ids_df, "record_id", "left_anti")
        cleaned_df = clean_accidents(new_records_df).select(
            "ID",
            F.col("RECORD_ID").alias("record_id"),
            F.col("RECEIVED_AT").alias("received_at"),
            F.lit(1).cast("bigint").alias("versions"),
            *VALUE_COLUMNS,
        )
        cleaned_df = materialize(cleaned_df, "cleaned-reports")
        valid_df = cleaned_df.dropna(subset="ID")
        accidents_table = BucketedTable(self.store, "accidents", "ID")
        accident_buckets = accidents_table.touched_by(valid_df)
        merged_df = merge_changes(
            accidents_table.read_like(valid_df, accident_buckets),
            valid_df,
            "ID",
            _merge_versions,
        )
        self.store.publish(
            accidents_table.stage(merged_df, accident_buckets)
            | processed_table.stage(
                processed_ids_df.union(cleaned_df.select("record_id")), id_buckets
            ),
            logs={
                "set_aside": new_records_df.filter(
                    parse_integer("id", "bigint").isNull()
                )
            },
        )


def _merge_versions(versions: DataFrame) -> DataFrame:
    latest = latest_row(
        ["record_id", "received_at", *VALUE_COLUMNS], ["received_at", "record_id"]
    )
    merged_df = versions.groupBy("ID").agg(
        latest.alias("last"), F.sum("versions").alias("versions")
    )
    return merged_df.select("ID", "versions", "last.*").select(*versions.columns)
