"""CSV exports."""

from pyspark.sql import DataFrame

from zonelake.sources.csv import CSV_OPTIONS


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a folder of CSV part files, each with a header.

    Nulls are written as empty fields and dates in ISO format. Sort order is preserved across parts.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS, emptyValue="").csv(path)
