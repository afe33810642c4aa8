"""Binary files that tasks write to and read from the cluster's shared storage.

Spark has no writer for formats such as WARC, so tasks open these files
themselves, through Arrow's file systems (local or mounted paths, HDFS, object
stores). Each attempt of a task writes a file with a new name, and only the names
in a committed manifest count: what a lost or repeated attempt leaves behind is
never read.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def _located(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def create_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Open a new file of a unique name in ``folder``; returns its path and the stream."""
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, place = _located(path)
    system.create_dir(place.rpartition("/")[0], recursive=True)
    return path, system.open_output_stream(place)


def open_stream(path: str) -> pa.NativeFile:
    """Read a file from its beginning, a buffer at a time."""
    system, place = _located(path)
    return system.open_input_stream(place, buffer_size=1 << 20)


def open_random(path: str) -> pa.NativeFile:
    """Read a file at any place."""
    system, place = _located(path)
    return system.open_input_file(place)


def commit_manifest(written: DataFrame, folder: str) -> DataFrame:
    """Run the tasks that write files and keep the rows they return, a manifest, in ``folder``."""
    written.write.parquet(f"{folder}/manifest")
    return read_manifest(written.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The committed files of ``folder``."""
    return spark.read.parquet(f"{folder}/manifest")


def dealt_files(manifest: DataFrame) -> DataFrame:
    """The manifest dealt out evenly, so that each file is read by a task of its own."""
    return manifest.coalesce(1).repartition(max(1, manifest.count()))
