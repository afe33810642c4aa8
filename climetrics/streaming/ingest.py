"""Continuous load of station rows into the observation table.

Each micro-batch is stamped with its listed file (a join with the static
station-file selection), cleaned by the batch rules, and added to the table in one
write and one step. A batch that is replayed after a restart finds itself added, or
nothing of it: no row is written twice and none is lost, and the stream's
checkpoint keeps the progress. The small files that batches leave are merged by
``sources.store.compact_observations``.

Rows of a file with no date column must not appear, but a stream cannot know
that until the file's last row has arrived. Rows without a date text are therefore
set apart, and the table's readers see them once another row of their file has
one. Nothing is dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetrics.operators.joins import bounded
from climetrics.session import new_work_dir
from climetrics.sources.catalog import select_station_resources
from climetrics.sources.geography import flatten_geography
from climetrics.sources.stations import clean_rows, file_places
from climetrics.sources.store import append_observations, read_observations
from climetrics.streaming.sources import station_row_stream
from climetrics.tables import read_table, table_path


def batch_writer(table: str, selected: DataFrame, geography: DataFrame):
    """The foreachBatch function: clean one micro-batch and add it to the table under its batch id."""
    sel = bounded(selected.select(F.col("url").alias("source_file"), "dept_code", "span"))
    places = file_places(selected, geography)

    def write(batch: DataFrame, batch_id: int) -> None:
        has_date = F.col("aaaammjj").isNotNull() | F.col("date").isNotNull()
        rows = clean_rows(batch.join(sel, "source_file").withColumn("dated", has_date), geography, "dated")
        append_observations(rows, table, f"batch-{batch_id}", places)

    return write


def start_station_ingest(spark: SparkSession, data_dir: str, landing: str, table: str, pattern: str = "*.parquet",
                         files_per_batch: int | None = None, available_now: bool = True):
    """Start the continuous load of landed station rows from ``landing`` into the observation table ``table``.

    ``data_dir`` provides the static listing and geography. The table belongs to this
    stream, whose progress is kept beside it, in a folder ending in ``-progress``. With
    ``available_now`` the query processes what has landed and stops.
    """
    selected = select_station_resources(spark, data_dir)
    geo = flatten_geography(read_table(spark, data_dir, "departments"))
    stream = station_row_stream(spark, landing, pattern, files_per_batch)
    writer = (stream.writeStream.foreachBatch(batch_writer(table, selected, geo))
              .option("checkpointLocation", f"{table}-progress"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_station_ingest(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load the station rows of ``data_dir`` as a stream and return the observation table it builds."""
    table = table or new_work_dir(spark, "stream-observations")
    start_station_ingest(spark, data_dir, table_path(data_dir, "station_days"), table).awaitTermination()
    return read_observations(spark, table)
