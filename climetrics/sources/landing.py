"""Readers for landed files in their original formats.

* Daily station files: ';'-separated text (gzipped or not) with a header, every
  field kept as text. Files are grouped by header layout and each group is read
  with its own header, so columns are bound by name, never by position (a
  multi-file CSV read binds by the first file's layout). A file whose header
  has neither date column is skipped and reported.
* Projection files: ';'-separated text with '.' decimals.
* The dataset listing (JSON pages), the department reference (a JSON array)
  and boundary layers (GeoJSON feature collections, geometry kept as text).

All of them return DataFrames in the shape of the corresponding input table
(see :mod:`climetrics.tables`), so every job can start from landed files.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climetrics.operators.joins import bounded
from climetrics.tables import SCHEMAS, STATION_DAY_COLUMNS

DATE_COLUMNS = ("AAAAMMJJ", "DATE")
HEADER_BYTES = 1 << 12


@dataclass
class LandedStationRows:
    """Station rows read from landed files, and the files skipped for lack of a date column."""
    rows: DataFrame
    skipped: list[str]


def placed(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that tasks reach ``path`` by, and its place there."""
    scheme, _, rest = path.partition(":")
    if scheme == "file" or path.startswith("/"):
        return fs.LocalFileSystem(), "/" + (rest or path).lstrip("/")
    authority, _, name = rest.lstrip("/").partition("/")
    system, root = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return system, f"{root.rstrip('/')}/{name}"


def _opened(path: str) -> pa.NativeFile:
    """A landed file as a stream of its text, unpacked if its name ends in .gz."""
    system, place = placed(path)
    return system.open_input_stream(place, compression="gzip" if path.endswith(".gz") else None, buffer_size=HEADER_BYTES)


def _first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first line of each file (path); nothing after it is read."""
    for batch in batches:
        lines = []
        for path in batch.column(0).to_pylist():
            line = b""
            with _opened(path) as source:
                while b"\n" not in line and (more := source.read(HEADER_BYTES)):
                    line += more
            lines.append(line.partition(b"\n")[0].decode("utf-8-sig", errors="replace").rstrip("\r"))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lines, pa.string())], ["file", "header"])


def file_headers(spark: SparkSession, paths: Sequence[str] | str) -> list[tuple[str, str]]:
    """(file, first line) of every landed text file. Tasks open the files and stop after that line."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load(paths if isinstance(paths, str) else list(paths)).select("path"))
    return [tuple(row) for row in files.mapInArrow(_first_lines, "file string, header string").collect()]


def _unescaped(text: Column) -> Column:
    """Text without percent escapes; a plus stays."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def with_listed_urls(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Landed station rows with the listed URL of their file as ``source_file``, which selections go by.

    A landed file keeps the name at the end of its URL. Rows that have a listed URL
    already keep it, and those of files that the listing doesn't have keep their path; of
    several URLs that end alike, the least counts.
    """
    def name(column: str) -> Column:
        return F.regexp_extract(column, r"([^/]+)$", 1)

    urls = listing.where("url IS NOT NULL").select("url")
    keys = (urls.select(F.col("url").alias("known_as"), "url")
            .union(urls.groupBy(name("url")).agg(F.min("url"))).groupBy("known_as").agg(F.min("url").alias("listed_url")))
    exact = keys.where("known_as = listed_url")
    named = rows.join(bounded(exact), F.expr("source_file = known_as"), "left").drop("known_as").withColumnRenamed("listed_url", "own_url")
    by_name = named.join(bounded(keys), _unescaped(name("source_file")) == F.col("known_as"), "left")
    return by_name.withColumn("source_file", F.coalesce("own_url", "listed_url", "source_file")).select(*rows.columns)


def _header_names(line: str, sep: str) -> list[str]:
    return [name.strip() for name in next(csv.reader([line], delimiter=sep), [])]


def read_station_csv(spark: SparkSession, paths: Sequence[str] | str, sep: str = ";") -> LandedStationRows:
    """Landed daily station files as rows in the ``station_days`` shape (all text, with ``source_file``).

    The date is in AAAAMMJJ or DATE; of both in one file, the first in its header counts
    where it isn't empty. A file with neither is skipped and reported. Fields may be quoted, with
    a quote inside doubled, and then hold separators and line breaks; an empty field is
    read as NULL. Files in folders named ``source_file=<url>``, as Spark partitions
    them, have that URL as ``source_file``, others their path.
    """
    layouts: dict[tuple[str, ...], list[str]] = {}
    skipped = []
    for path, header in file_headers(spark, paths):
        names = tuple(_header_names(header or "", sep))
        upper = [n.upper() for n in names]
        if not any(d in upper for d in DATE_COLUMNS):
            skipped.append(path)
            continue
        layouts.setdefault(names, []).append(path)
    parts = []
    for names, files in layouts.items():
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        # A file is read whole by one task, as a line break may belong to a field.
        df = (spark.read.schema(schema).option("header", True).option("sep", sep).option("encoding", "UTF-8")
              .option("multiLine", True).option("quote", '"').option("escape", '"').csv(files))
        fields = {name.upper(): F.when(F.col(f"`{name}`") != "", F.col(f"`{name}`")) for name in reversed(names)}
        dates = [name.upper() for name in names if name.upper() in DATE_COLUMNS]
        if len(dates) > 1:
            fields[dates[1]] = F.when(fields[dates[0]].isNull(), fields[dates[1]])
        # Escaped once as a folder's name and once more as a path.
        url = F.regexp_extract("_metadata.file_path", "/source_file=([^/]+)/", 1)
        fields["SOURCE_FILE"] = F.when(url != "", _unescaped(_unescaped(url))).otherwise(F.col("_metadata.file_path"))
        cols = [fields.get(c.upper(), F.lit(None).cast("string")).alias(c) for c in STATION_DAY_COLUMNS]
        parts.append(df.select(*cols))
    if not parts:
        return LandedStationRows(spark.createDataFrame([], SCHEMAS["station_days"]), skipped)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return LandedStationRows(rows, sorted(skipped))


PROJECTION_FIELDS = {"contexte": "contexte", "periode": "periode", "temp_moy": "temp_moy",
                     "temp_min": "temp_min", "temp_max": "temp_max", "latitude": "latitude",
                     "longitude": "longitude", "point": "point_id"}


def read_projection_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """A gridded scenario file as rows in the ``projection_rows`` shape (columns matched by name, any case)."""
    raw = spark.read.option("header", True).option("sep", sep).option("inferSchema", False).csv(path)
    by_lower = {c.lower(): c for c in raw.columns}
    out = []
    for field in SCHEMAS["projection_rows"].fields:
        source = next((by_lower[k] for k, v in PROJECTION_FIELDS.items() if v == field.name and k in by_lower), None)
        if source is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            out.append(F.col(f"`{source}`").alias(field.name))
        else:
            out.append(F.trim(F.col(f"`{source}`")).try_cast(field.dataType).alias(field.name))
    return raw.select(*out)


def read_resource_pages_json(spark: SparkSession, path: str) -> DataFrame:
    """Pages of the dataset listing landed as JSON documents (one object per file)."""
    return spark.read.schema(SCHEMAS["resource_pages"]).option("multiLine", True).json(path)


def read_departments_json(spark: SparkSession, path: str) -> DataFrame:
    """The department reference landed as a JSON array of {code, nom, region: {code, nom}}."""
    return spark.read.schema(SCHEMAS["departments"]).option("multiLine", True).json(path)


_FEATURES = T.StructType([T.StructField("features", T.ArrayType(T.StructType([
    T.StructField("properties", T.StructType([T.StructField("code", T.StringType()),
                                              T.StructField("nom", T.StringType())])),
    T.StructField("geometry", T.StringType()),
])))])


def read_boundaries_geojson(spark: SparkSession, path: str, layer: str) -> DataFrame:
    """A GeoJSON feature collection as boundary rows of ``layer``; each geometry stays JSON text."""
    fc = spark.read.schema(_FEATURES).option("multiLine", True).json(path)
    return fc.select(F.inline("features")).select(F.lit(layer).alias("layer"), "properties", "geometry")
