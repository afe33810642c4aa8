"""Streaming jobs end with the batch results, across batches, reordering and restarts."""

import pytest
from pyspark.sql import functions as F

from climetrics.plans.series import build_daily_aggregates
from climetrics.sources.stations import observations
from climetrics.sources.store import read_observations
from climetrics.streaming import aggregates as A
from climetrics.streaming import ingest as S
from climetrics.tables import SERIES_COLUMNS, read_table
from tests.helpers import assert_same_rows


def _land(spark, data_dir, landing, parts, reverse=False):
    """Split the station rows into several landed files, so the stream sees several batches."""
    raw = read_table(spark, data_dir, "station_days")
    bucket = F.abs(F.xxhash64("source_file", "num_poste", "aaaammjj", "date", "tm")) % parts
    order = range(parts - 1, -1, -1) if reverse else range(parts)
    for i in order:
        (raw.where(bucket == i).coalesce(1).write.mode("overwrite")
         .parquet(f"{landing}/part{i}"))
    return [f"{landing}/part{i}" for i in order]


@pytest.fixture(scope="module")
def expected_obs(spark, small_dir):
    return observations(spark, small_dir).toPandas()


def test_stream_ingest_equals_batch_load_with_restart(spark, small_dir, scratch, expected_obs):
    parts = _land(spark, small_dir, f"{scratch}/staging", 4, reverse=True)
    landing, target = f"{scratch}/landing", f"{scratch}/target"
    import os
    import shutil
    os.makedirs(landing)
    for i, p in enumerate(parts[:2]):
        f = [n for n in os.listdir(p) if n.endswith(".parquet")][0]
        shutil.copy(f"{p}/{f}", f"{landing}/station_days-{i}.parquet")
    S.start_station_ingest(spark, small_dir, landing, target, files_per_batch=1).awaitTermination()
    # A restart of the same query picks up only the files landed since.
    for i, p in enumerate(parts[2:], start=2):
        f = [n for n in os.listdir(p) if n.endswith(".parquet")][0]
        shutil.copy(f"{p}/{f}", f"{landing}/station_days-{i}.parquet")
    S.start_station_ingest(spark, small_dir, landing, target, files_per_batch=1).awaitTermination()
    S.start_station_ingest(spark, small_dir, landing, target, files_per_batch=1).awaitTermination()
    got = read_observations(spark, target).toPandas()
    assert_same_rows(got, expected_obs)


def test_registered_stream_ingest(spark, small_dir, expected_obs):
    assert_same_rows(S.stream_station_ingest(spark, small_dir).toPandas(), expected_obs)


def test_streams_read_a_folder_of_part_files(spark, small_dir, scratch, expected_obs):
    for name in ("resource_pages", "departments"):
        read_table(spark, small_dir, name).write.parquet(f"{scratch}/{name}.parquet")
    read_table(spark, small_dir, "station_days").repartition(5).write.parquet(f"{scratch}/station_days.parquet")
    assert_same_rows(S.stream_station_ingest(spark, scratch).toPandas(), expected_obs)
    assert_same_rows(A.stream_daily_aggregates(spark, scratch).toPandas(), build_daily_aggregates(spark, small_dir).toPandas())


def test_stream_aggregates_equal_batch_with_late_rows(spark, small_dir, scratch):
    import os
    import shutil
    parts = _land(spark, small_dir, f"{scratch}/staging", 3)
    landing, daily, ckpt = f"{scratch}/landing", f"{scratch}/daily", f"{scratch}/ckpt"
    os.makedirs(landing)
    for i, p in enumerate(parts):
        f = [n for n in os.listdir(p) if n.endswith(".parquet")][0]
        shutil.copy(f"{p}/{f}", f"{landing}/station_days-{i}.parquet")
        A.start_daily_aggregates(spark, small_dir, landing, daily, ckpt, files_per_batch=1).awaitTermination()
    got = A.read_daily(spark, daily).select(*SERIES_COLUMNS)
    assert_same_rows(got.toPandas(), build_daily_aggregates(spark, small_dir).toPandas())


def test_registered_stream_aggregates(spark, small_dir):
    assert_same_rows(A.stream_daily_aggregates(spark, small_dir).toPandas(),
                     build_daily_aggregates(spark, small_dir).toPandas())
