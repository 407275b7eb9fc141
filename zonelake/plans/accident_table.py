"""The trusted accidents as a typed Parquet table, for analysis."""

from pyspark.sql import DataFrame, SparkSession

from zonelake.accidents.cleaning import clean_values
from zonelake.functions.keys import ACCIDENTS
from zonelake.schemas import ACCIDENT_COLUMNS, ACCIDENT_TYPES
from zonelake.sinks.by_file import read_table_files, replace_table_files
from zonelake.sinks.ledger import IngestionLedger
from zonelake.sources import deliveries
from zonelake.sources.files import scan
from zonelake.sources.listing import DeliveryBatch


class AccidentTable:
    """Accident table with one partition per delivered file in ``rows/`` and an ingestion ledger."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.rows_path = f"{path}/rows"
        self.ledger = IngestionLedger(spark, f"{path}/ledger")

    def load(self, listing: DataFrame) -> None:
        """Ingest the listed accident deliveries that are newer than their stored versions."""
        accident_deliveries = deliveries.filter_by_dataset(
            listing, ACCIDENTS
        ).withColumns(deliveries.raw_slot())
        self.ledger.apply(
            self.ledger.judge(accident_deliveries).filter("is_due"), self._store
        )

    def read(self) -> DataFrame:
        """Return the rows of each file's latest delivery, with their ``file_name``."""
        return read_table_files(self.spark, self.rows_path, ACCIDENT_TYPES)

    def _store(self, batch: DeliveryBatch) -> DataFrame:
        scan_result = scan(batch, deliveries.telling_lines(repair=True))
        layouts = deliveries.infer_raw_layouts(scan_result.witnesses, prefix="")
        replace_table_files(
            parse_accidents(scan_result.lines, layouts), batch.table, self.rows_path
        )
        return batch.table


def parse_accidents(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse raw accident deliveries into cleaned rows with their ``file_name`` and ``line_no``."""
    parsed_df = deliveries.read_columns(lines, layouts, ACCIDENT_COLUMNS)
    return clean_values(parsed_df, ACCIDENT_COLUMNS).select(
        "file_name", "line_no", *ACCIDENT_COLUMNS
    )
