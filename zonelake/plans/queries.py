"""Run the zone jobs and audits over the archived deliveries of a data folder.

For jobs that read a folder of files, the archive is first restored to one. Zones are built in
scratch space, so each query is a dry run that does not touch a live zone.
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.functions import keys
from zonelake.functions.dates import timestamp_ntz_literal
from zonelake.functions.text import contains_ignore_case
from zonelake.operators.columns import union_by_name
from zonelake.plans import accident_history
from zonelake.plans.accident_table import AccidentTable
from zonelake.settings import RAW_PREFIX, Zones
from zonelake.sinks.restore import RestoredFolder, restore_deliveries
from zonelake.sources import deliveries
from zonelake.sources.csv import read_csv_at_keys
from zonelake.sources.listing import list_deliveries
from zonelake.sources.tables import accident_records, raw_lines, trusted_lines
from zonelake.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

INITIAL_LOAD_CUTOFF = datetime(2025, 1, 1)


def ingest_accident_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accident files into the typed table and return it."""
    table = AccidentTable(spark, new_scratch_path(spark, "accident-table"))
    table.load(
        _restore_raw_files(
            deliveries.filter_by_dataset(raw_lines(spark, data_dir), keys.ACCIDENTS)
        )
    )
    return table.read()


def consolidate_accident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accidents from all three sources to one table and return its control totals."""
    sources = (
        reader(spark, data_dir)
        for reader in (trusted_lines, raw_lines, accident_records)
    )
    history = accident_history.consolidate_history(
        *sources, new_scratch_path(spark, "accident-history")
    )
    return accident_history.control_totals(history)


def _restore_raw_files(archive: DataFrame) -> DataFrame:
    """Restore archived deliveries as files and return the listing a job would see."""
    return list_deliveries(
        archive.sparkSession, restore_deliveries(archive), RAW_PREFIX
    )


def _split_by_delivery_time(
    archive: DataFrame, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split deliveries into ``len(cutoffs) + 1`` batches; each cutoff starts a new one, inclusively."""
    batch_index = sum(
        (F.col("delivered_at") >= timestamp_ntz_literal(cutoff)).cast("int")
        for cutoff in cutoffs
    )
    return [
        archive.filter(F.lit(batch_index) == index) for index in range(len(cutoffs) + 1)
    ]


def _log_skipped(skipped_df: DataFrame) -> None:
    for key, delivered_at in skipped_df.coalesce(1).toLocalIterator():
        log.warning("Skipped %s of %s, as its kind is unknown.", key, delivered_at)
