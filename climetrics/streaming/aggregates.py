"""Live daily zone aggregates over a stream of station rows.

The stream is cleaned like the batch load, expanded to the national, region
and department levels, and aggregated per zone-day into sums and counts of
each measure. Spark keeps those running sums in its state store (checkpointed,
so a restart resumes without counting a row twice); there is no watermark,
because a zone-day must change whenever a row for it arrives, however late.
The state holds one entry per zone and day, so it grows with the calendar,
not with the number of stations.

Each micro-batch emits the zone-days it changed, with their absolute values,
and merges them into the stored daily table: only the (level, year)
partitions holding a changed zone-day are written anew and published in one
step, so replaying a batch writes the same values again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetrics.operators.aggregate import DAILY_LEVELS, expand_levels
from climetrics.operators.joins import bounded, join_on_keys
from climetrics.session import new_work_dir
from climetrics.sources.catalog import select_station_resources
from climetrics.sources.geography import flatten_geography
from climetrics.sources.stations import clean_rows
from climetrics.sources.store import DAILY_COLUMNS, read_daily, write_daily
from climetrics.streaming.sources import station_row_stream
from climetrics.tables import SERIES_COLUMNS, read_table, table_path

MEASURES = ("tm", "tn", "tx", "rr")


def running_sums(rows: DataFrame, levels=DAILY_LEVELS) -> DataFrame:
    """Per level, zone and day: the sum and count of each measure (a streaming aggregate)."""
    expanded = expand_levels(rows.where(F.col("obs_date").isNotNull()), levels)
    return expanded.groupBy("level", "zone", F.col("obs_date").alias("period")).agg(
        *[agg for m in MEASURES for agg in (F.sum(m).alias(f"s_{m}"), F.count(m).alias(f"c_{m}"))])


def daily_values(sums: DataFrame) -> DataFrame:
    """Daily aggregates from running sums: means of the readings, missing rain as 0."""
    def mean(m):
        return F.when(F.col(f"c_{m}") > 0, F.col(f"s_{m}") / F.col(f"c_{m}"))

    return sums.select(
        "level", "zone", "period", mean("tm").alias("temp_mean"), mean("tn").alias("temp_min"),
        mean("tx").alias("temp_max"), F.coalesce(mean("rr"), F.lit(0.0)).alias("precip_mm"),
        F.lit(1).cast("long").alias("n_days"), (F.col("c_rr") > 0).cast("long").alias("rain_days"))


def upsert_zone_days(spark: SparkSession, daily_path: str, fresh: DataFrame) -> None:
    """Replace (or add) the given zone-days in the stored daily table, touching only their partitions."""
    stage = new_work_dir(spark, "daily-upsert")
    fresh.select(*DAILY_COLUMNS).write.parquet(stage)
    changed = spark.read.parquet(stage)
    held = [tuple(row) for row in changed.select("level", F.year("period")).distinct().collect()]
    if not held:
        return
    in_held = F.struct("level", F.year("period")).isin([F.struct(F.lit(level), F.lit(year)) for level, year in held])
    kept = join_on_keys(read_daily(spark, daily_path, internal=True).where(in_held),
                        changed.select("level", "zone", "period"), ["level", "zone", "period"], "left_anti")
    write_daily(kept.unionByName(changed), daily_path, replaced=held)


def start_daily_aggregates(spark: SparkSession, data_dir: str, landing: str, daily_path: str, checkpoint: str,
                           pattern: str = "*.parquet", files_per_batch: int | None = None,
                           available_now: bool = True):
    """Start keeping the daily aggregates at ``daily_path`` current from rows landing in ``landing``."""
    selected = select_station_resources(spark, data_dir)
    sel = bounded(selected.select(F.col("url").alias("source_file"), "dept_code", "span"))
    geo = flatten_geography(read_table(spark, data_dir, "departments"))
    rows = clean_rows(station_row_stream(spark, landing, pattern, files_per_batch).join(sel, "source_file"), geo)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_zone_days(spark, daily_path, daily_values(batch))

    writer = (running_sums(rows).writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_daily_aggregates(spark: SparkSession, data_dir: str, daily_path: str | None = None) -> DataFrame:
    """Keep daily aggregates current from the station rows of ``data_dir`` read as a stream; return them."""
    root = new_work_dir(spark, "stream-daily")
    daily_path = daily_path or f"{root}/daily"
    query = start_daily_aggregates(spark, data_dir, table_path(data_dir, "station_days"), daily_path, f"{root}/_checkpoint")
    query.awaitTermination()
    return read_daily(spark, daily_path).select(*SERIES_COLUMNS)
