"""The landed station rows as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climetrics.session import is_file
from climetrics.tables import SCHEMAS


def station_row_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                       files_per_batch: int | None = None) -> DataFrame:
    """Landed station-row Parquet files of ``folder`` whose names match ``pattern``, as a stream.

    ``folder`` may be a single file too. Files are picked up as they land, in any order;
    ``files_per_batch`` caps how many files one micro-batch reads.
    """
    if is_file(spark, folder):  # streams read folders only
        folder, _, pattern = folder.rpartition("/")
    reader = spark.readStream.schema(SCHEMAS["station_days"]).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)
