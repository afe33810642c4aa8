"""Loading landed station files into the observation table.

The load chooses files from the dataset listing, skips the ones already
stored, cleans every row of the rest in one multi-file job and writes it
partitioned by span and department. Every selected file gets a status row, so
a failure is visible instead of being reported as success.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetrics.functions.parsing import date_text, parse_date, parse_decimal, unreadable_text
from climetrics.operators.joins import bounded, is_small
from climetrics.session import materialize, new_work_dir
from climetrics.sources.catalog import (CORSICA_DEPARTMENTS, CORSICA_FILE_CODE, flatten_catalog,
                                        select_station_resources)
from climetrics.sources.geography import flatten_geography
from climetrics.sources.landing import read_station_csv, with_listed_urls
from climetrics.sources.stations import clean_rows, dated_files, file_places, selected_rows
from climetrics.sources.store import (read_observations, retired_partitions, stored_partitions, write_observations,
                                      write_small_table)
from climetrics.tables import read_table

STATUS_COLUMNS = ["resource_id", "dept_code", "span", "status", "rows_read", "rows_written", "bad_dates"]


@dataclass
class IngestResult:
    """What a load did: the stored table and one status row per selected file."""
    path: str
    status: DataFrame
    loaded_partitions: list


def file_status(raw: DataFrame, selected: DataFrame) -> DataFrame:
    """One status row per selected file: rows read and written, and rows with a bad date.

    ``status`` is 'missing' when the file has no rows, 'no_date_column' when
    none of its rows has a date in either column, else 'loaded'.
    """
    sel = selected.select("resource_id", "dept_code", "span", F.col("url").alias("source_file"))
    text = date_text()
    stats = (raw.join(bounded(selected.select(F.col("url").alias("source_file"))), "source_file", "left_semi")
             .groupBy("source_file")
             .agg(F.count(F.lit(1)).alias("rows_read"),
                  F.count(text).alias("dated_rows"),
                  F.count_if(parse_date(text).isNull()).alias("null_dates")))
    joined = sel.join(stats, "source_file", "left")
    rows_read = F.coalesce(F.col("rows_read"), F.lit(0)).cast("long")
    status = (F.when(rows_read == 0, "missing")
              .when(F.col("dated_rows") == 0, "no_date_column")
              .otherwise("loaded"))
    loaded = status == "loaded"
    return joined.select(
        "resource_id", "dept_code", "span",
        status.alias("status"),
        rows_read.alias("rows_read"),
        F.when(loaded, rows_read).otherwise(F.lit(0)).cast("long").alias("rows_written"),
        F.when(loaded, F.col("null_dates")).otherwise(F.lit(0)).cast("long").alias("bad_dates"),
    )


@dataclass
class CheckedFiles:
    """Files whose rows have been counted: a status row for each, and the listed rows of those that can be loaded."""
    status: DataFrame
    loadable: list

    @property
    def partitions(self) -> list[tuple[str, str]]:
        return sorted({(row["span"], row["dept_code"]) for row in self.loadable})


def check_files(raw: DataFrame, files: DataFrame) -> CheckedFiles:
    """Count the rows of ``files`` once. The result has a row per listed file, so the listing bounds it, not the data."""
    status = file_status(raw, files)
    found = status.collect()
    loaded = {row["resource_id"] for row in found if row["status"] == "loaded"}
    listed = [row for row in files.where("url IS NOT NULL").collect() if row["resource_id"] in loaded] if loaded else []
    return CheckedFiles(raw.sparkSession.createDataFrame(found, status.schema), listed)


def load_files(spark: SparkSession, data_dir: str, raw: DataFrame, files: CheckedFiles, target: str,
               retired: Iterable[tuple[str, str]] = ()) -> list[tuple[str, str]]:
    """Clean and store the rows of files that can be loaded, in place of their partitions; returns these.

    The chosen files filter the scan. The partitions in ``retired`` are retired in
    the same step. Where no file can be loaded nothing is written.
    """
    if not files.loadable:
        return []
    urls = sorted({row["url"] for row in files.loadable})
    chosen = spark.createDataFrame([tuple(row[name] for name in ("dept_code", "span", "url")) for row in files.loadable],
                                   "dept_code string, span string, url string")
    geo = flatten_geography(read_table(spark, data_dir, "departments"))
    rows = selected_rows(raw.where(F.col("source_file").isin(urls)), chosen, skip_undated=False)
    return write_observations(clean_rows(rows, geo), target, retired, file_places(chosen, geo))


def superseded_by(stored: Iterable[tuple[str, str]], replacing: Iterable[tuple[str, str]]) -> list[tuple[str, str]]:
    """Stored partitions (span a-b) within the years of another span of the same department in ``replacing``."""
    def years(span: str) -> list[int]:
        return [int(year) for year in span.split("-")]

    return sorted({(span, code) for span, code in stored if re.fullmatch(r"[0-9]+-[0-9]+", span)
                   for wide, other in replacing if other == code and wide != span
                   and years(wide)[0] <= years(span)[0] and years(span)[1] <= years(wide)[1]})


def ingest(spark: SparkSession, data_dir: str, target: str, mode: str = "full", year: int | None = None, codes=None,
           raw: DataFrame | None = None, replace_covered: bool = False) -> IngestResult:
    """Load every selected file whose (department, span) is not stored yet into ``target``.

    Files are read by column name. A second run with unchanged inputs finds
    nothing pending and writes nothing. ``raw`` are station rows from elsewhere,
    such as landed files (see :func:`ingest_landed_files`).

    All rows of all files are kept, also where a department's spans overlap. With
    ``replace_covered`` the spans that another loaded span covers are retired in the
    same step, and stay where that span's file can't be loaded.
    """
    raw = read_table(spark, data_dir, "station_days") if raw is None else raw
    selected = select_station_resources(spark, data_dir, mode=mode, year=year, codes=codes)
    present = stored_partitions(spark, target)
    # A retired span is covered by a stored one: it isn't loaded again.
    known = present + retired_partitions(spark, target)
    pending = selected
    if known:
        done = spark.createDataFrame(known, "span string, dept_code string")
        pending = selected.join(done, ["span", "dept_code"], "left_anti")
    checked = check_files(raw, pending)
    covered = superseded_by({*present, *checked.partitions}, checked.partitions) if replace_covered else []
    loaded = load_files(spark, data_dir, raw, checked, target, covered)
    status = checked.status
    if known:
        status = status.unionByName(file_status(raw, selected.join(done, ["span", "dept_code"], "left_semi")))
    return IngestResult(target, status, loaded)


def ingest_station_files(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load every selected station file into an empty observation table and return it."""
    target = target or new_work_dir(spark, "observations")
    ingest(spark, data_dir, target)
    return read_observations(spark, target)


def update_store(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Bring the observation table up to date with the listing, and return it.

    Files whose span isn't stored yet are loaded. A span that lies within one of them is
    retired in the same step, so that no reading counts twice and none is missing for a
    moment; where the wider file has no usable rows, the narrow span stays. A status row
    for each listed file is stored beside the table, ending in ``-status``. A
    second run changes nothing.
    """
    result = ingest(spark, data_dir, table, replace_covered=True)
    if result.loaded_partitions:
        write_small_table(result.status, f"{table}-status")
    return read_observations(spark, table)


def ingest_landed_files(spark: SparkSession, data_dir: str, paths: list[str] | str,
                        target: str) -> tuple[IngestResult, list[str]]:
    """Load station files as they land, and name those skipped for having no date column.

    ``data_dir`` holds the listing and the department reference.
    """
    landed = read_station_csv(spark, paths)
    raw = with_listed_urls(landed.rows, flatten_catalog(read_table(spark, data_dir, "resource_pages")))
    return ingest(spark, data_dir, target, raw=raw), landed.skipped


def ingest_year_span(spark: SparkSession, data_dir: str, year: int = 2024, target: str | None = None) -> DataFrame:
    """Load only the station files whose span contains ``year``, for every department."""
    target = target or new_work_dir(spark, "observations-year")
    ingest(spark, data_dir, target, mode="full", year=year)
    return read_observations(spark, target)


def ingest_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every selected station file for a load into an empty target."""
    raw = read_table(spark, data_dir, "station_days")
    return file_status(raw, select_station_resources(spark, data_dir)).select(*STATUS_COLUMNS)


def quarantined_rows(raw: DataFrame, selected: DataFrame) -> DataFrame:
    """Rows of selected files that cannot be placed on a day, with the reason."""
    rows = selected_rows(raw, selected, skip_undated=False)
    rows = rows.where(parse_date(date_text()).isNull())
    # Looked up for rows without a day only. Files that carry dates are no more than the (size-checked) selection.
    dated = dated_files(raw.join(bounded(selected.select(F.col("url").alias("source_file"))), "source_file", "left_semi")).withColumn("has_date_column", F.lit(True))
    flagged = rows.join(F.broadcast(dated) if is_small(selected) else dated, "source_file", "left")
    text = date_text()
    reason = (F.when(F.col("has_date_column").isNull(), "no_date_column")
              .when(parse_date(text).isNull(), "bad_date"))
    return (flagged.select("source_file", "num_poste", "nom_usuel", text.alias("date_text"),
                           reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def quarantine_station_rows(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Set aside undatable rows of the selected files in their own table, and return them."""
    target = target or new_work_dir(spark, "quarantine")
    raw = read_table(spark, data_dir, "station_days")
    q = quarantined_rows(raw, select_station_resources(spark, data_dir))
    q.write.mode("overwrite").parquet(target)
    return spark.read.schema(q.schema).parquet(target)


STORED_NAME = r"^meteo_(.+)_([0-9]{4})-([0-9]{4})\.parquet$"


def stored_codes(dept_code):
    """Department codes a selected file may be stored under: Corsica's file under 2A or 2B."""
    return F.when(dept_code == CORSICA_FILE_CODE,
                  F.array(*[F.lit(c) for c in CORSICA_DEPARTMENTS])).otherwise(F.array(dept_code))


def pending_resources(selected: DataFrame, listing: DataFrame) -> DataFrame:
    """Selected files not proven stored by an output folder listing, with the reason.

    A file is proven stored by a non-empty ``meteo_<code>_<span>.parquet``;
    a listing entry starting with that name but empty or with a suffix (an
    interrupted write) makes it 'incomplete', else it is 'absent'. The prefix
    test is an equi-join on the name up to its first '.parquet'.
    """
    expected = selected.select("*", F.explode(stored_codes(F.col("dept_code"))).alias("code")).select(
        "*", F.concat(F.lit("meteo_"), F.col("code"), F.lit("_"), F.col("span"), F.lit(".parquet")).alias("name"))
    files = (listing.select(
        F.regexp_extract("path", r"^(.*?\.parquet)", 1).alias("name"),
        (F.col("path") == F.regexp_extract("path", r"^(.*?\.parquet)", 1)).alias("exact"),
        F.col("size_bytes")))
    matched = expected.join(files, "name", "left")
    per_resource = matched.groupBy("resource_id", "dept_code", "span", "url").agg(
        F.max(F.coalesce(F.col("exact") & (F.col("size_bytes") > 0), F.lit(False))).alias("proven"),
        F.max(F.col("exact").isNotNull()).alias("seen"))
    return (per_resource.where(~F.col("proven"))
            .select("resource_id", "dept_code", "span", "url",
                    F.when(F.col("seen"), "incomplete").otherwise("absent").alias("reason")))


def resume_ingest_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected station files still to load after an interrupted load."""
    selected = select_station_resources(spark, data_dir)
    return pending_resources(selected, read_table(spark, data_dir, "stored_files"))


def resume_ingest(spark: SparkSession, data_dir: str, target: str, listing: DataFrame) -> IngestResult:
    """Load only the files still pending by ``listing``; their partitions are replaced whole."""
    raw = read_table(spark, data_dir, "station_days")
    pending = pending_resources(select_station_resources(spark, data_dir), listing)
    checked = check_files(raw, pending.select("resource_id", "dept_code", "span", "url"))
    return IngestResult(target, checked.status, load_files(spark, data_dir, raw, checked, target))


def superseded_outputs(selected: DataFrame, listing: DataFrame) -> DataFrame:
    """Stored outputs whose years a selected wider span of the same department covers.

    Only names ``meteo_<code>_<a>-<b>.parquet`` count; Corsica's 2A and 2B
    stand for file code 20. The covering span is the one with the earliest
    start, then the earliest end.
    """
    stored = listing.where(F.col("path").rlike(STORED_NAME)).select(
        "path",
        F.regexp_extract("path", STORED_NAME, 1).alias("dept_code"),
        F.regexp_extract("path", STORED_NAME, 2).cast("int").alias("a"),
        F.regexp_extract("path", STORED_NAME, 3).cast("int").alias("b"),
        F.concat(F.regexp_extract("path", STORED_NAME, 2), F.lit("-"),
                 F.regexp_extract("path", STORED_NAME, 3)).alias("stored_span"),
    ).select("*", F.when(F.col("dept_code").isin(*CORSICA_DEPARTMENTS), F.lit(CORSICA_FILE_CODE))
             .otherwise(F.col("dept_code")).alias("file_code"))
    sel = selected.select(F.col("dept_code").alias("file_code"), "span", "start_year", "end_year")
    covered = stored.join(sel, "file_code").where(
        (F.col("start_year") <= F.col("a")) & (F.col("b") <= F.col("end_year"))
        & (F.col("span") != F.col("stored_span")))
    return (covered.groupBy("path", "dept_code", "stored_span")
            .agg(F.min_by("span", F.struct("start_year", "end_year")).alias("covering_span")))


def prune_superseded_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored outputs that a selected wider span now covers, so their rows would not count twice."""
    selected = select_station_resources(spark, data_dir)
    return superseded_outputs(selected, read_table(spark, data_dir, "stored_files"))


def station_row_quality(raw: DataFrame, selected: DataFrame) -> DataFrame:
    """Per selected landed file with rows: repeated lines, bad dates, unreadable measures and more.

    Identical lines are counted by one grouping on the first 128 bits of the
    SHA-256 digest of the whole line (its JSON form, NULL kept apart from empty
    text). Files go by number and the figures of a line are packed into bits, so a line
    takes a few dozen bytes in the shuffle; they ride along as keys, since identical
    lines share them. Each is then weighted by the number of copies.
    """
    sel = selected.select(F.col("url").alias("source_file"), "dept_code", "span", "start_year", "end_year")
    files = materialize(sel.select("source_file").distinct().withColumn("file", F.monotonically_increasing_id()))
    line = F.to_json(F.struct(*[F.col(c) for c in raw.columns]), {"ignoreNullFields": "false"})
    measures = ["tm", "tn", "tx", "rr"]
    facts = {"bad_text": F.greatest(*[unreadable_text(m) for m in measures])} | {f"has_{m}": parse_decimal(m).isNotNull() for m in measures}
    bits = {name: 1 << place for place, name in enumerate(facts)}
    per_row = raw.join(bounded(files), "source_file").select(
        "file", F.substring(F.unhex(F.sha2(line, 256)), 1, 16).alias("digest"), parse_date(date_text()).alias("obs_date"),
        sum(F.when(fact, bits[name]).otherwise(0) for name, fact in facts.items()).alias("facts"))
    per_line = per_row.groupBy(*per_row.columns).agg(F.count(F.lit(1)).alias("copies"))

    def weighted(cond):
        return F.sum(F.when(cond, F.col("copies")).otherwise(F.lit(0))).cast("long")

    def holds(name):
        return F.col("facts").bitwiseAND(bits[name]) != 0

    per_file = per_line.join(bounded(sel.join(files, "source_file")), "file").groupBy("source_file", "dept_code", "span").agg(
        F.sum("copies").cast("long").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeated_lines"),
        weighted(F.col("obs_date").isNull()).alias("bad_dates"),
        weighted(holds("bad_text")).alias("bad_measure_text"),
        *[weighted(holds(f"has_{m}")).alias(f"n_{m}") for m in measures],
        weighted(F.year("obs_date") < F.col("start_year")).alias("_before"),
        weighted(F.year("obs_date") > F.col("end_year")).alias("_after"),
        F.min("obs_date").alias("min_date"),
        F.max("obs_date").alias("max_date"),
    )
    return per_file.select(
        "source_file", "dept_code", "span", "rows", "repeated_lines", "bad_dates", "bad_measure_text",
        *[f"n_{m}" for m in measures],
        (F.col("_before") + F.col("_after")).alias("rows_outside_span"),
        "min_date", "max_date")


def station_row_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load validation figures for every selected landed station file that has rows."""
    raw = read_table(spark, data_dir, "station_days")
    return station_row_quality(raw, select_station_resources(spark, data_dir))


# Reference SQL (DuckDB).

def _ingest_sql():
    from climetrics.sources.catalog import SELECTED_RESOURCES_SQL
    from climetrics.sources.stations import measure_sql, parsed_date_sql, unreadable_sql

    return SELECTED_RESOURCES_SQL, measure_sql, parsed_date_sql, unreadable_sql


_SEL, _MEASURE, _DATE, _UNREADABLE = _ingest_sql()

INGEST_STATUS_SQL = f"""
WITH selected AS ({_SEL}),
stats AS (SELECT source_file, count(*) AS rows_read, count(coalesce(aaaammjj, date)) AS dated_rows,
                 count(*) FILTER (WHERE {_DATE("coalesce(aaaammjj, date)")} IS NULL) AS null_dates
          FROM station_days GROUP BY source_file),
j AS (SELECT s.resource_id, s.dept_code, s.span, coalesce(t.rows_read, 0) AS rows_read, t.dated_rows, t.null_dates
      FROM selected s LEFT JOIN stats t ON s.url = t.source_file),
k AS (SELECT *, CASE WHEN rows_read = 0 THEN 'missing' WHEN dated_rows = 0 THEN 'no_date_column'
                     ELSE 'loaded' END AS status FROM j)
SELECT resource_id, dept_code, span, status, rows_read,
       CASE WHEN status = 'loaded' THEN rows_read ELSE 0 END AS rows_written,
       CASE WHEN status = 'loaded' THEN null_dates ELSE 0 END AS bad_dates
FROM k
"""

QUARANTINE_SQL = f"""
WITH selected AS ({_SEL}),
dated AS (SELECT DISTINCT source_file FROM station_days WHERE aaaammjj IS NOT NULL OR date IS NOT NULL),
r AS (SELECT s.source_file, s.num_poste, s.nom_usuel, coalesce(s.aaaammjj, s.date) AS date_text,
             CASE WHEN s.source_file NOT IN (SELECT source_file FROM dated) THEN 'no_date_column'
                  WHEN {_DATE("coalesce(s.aaaammjj, s.date)")} IS NULL THEN 'bad_date' END AS reason
      FROM station_days s JOIN selected sel ON s.source_file = sel.url)
SELECT * FROM r WHERE reason IS NOT NULL
"""

RESUME_SQL = f"""
WITH selected AS ({_SEL}),
e AS (SELECT resource_id, dept_code, span, url, 'meteo_' || c || '_' || span || '.parquet' AS name
      FROM selected, unnest(CASE WHEN dept_code = '20' THEN ['2A', '2B'] ELSE [dept_code] END) t(c)),
per AS (SELECT e.resource_id, e.dept_code, e.span, e.url,
               coalesce(bool_or(f.path = e.name AND f.size_bytes > 0), false) AS proven,
               coalesce(bool_or(f.path IS NOT NULL), false) AS seen
        FROM e LEFT JOIN stored_files f ON starts_with(f.path, e.name)
        GROUP BY e.resource_id, e.dept_code, e.span, e.url)
SELECT resource_id, dept_code, span, url, CASE WHEN seen THEN 'incomplete' ELSE 'absent' END AS reason
FROM per WHERE NOT proven
"""

PRUNE_SQL = f"""
WITH selected AS ({_SEL}),
st AS (SELECT path, regexp_extract(path, '{STORED_NAME}', 1) AS dept_code,
              CAST(regexp_extract(path, '{STORED_NAME}', 2) AS INTEGER) AS a,
              CAST(regexp_extract(path, '{STORED_NAME}', 3) AS INTEGER) AS b,
              regexp_extract(path, '{STORED_NAME}', 2) || '-' || regexp_extract(path, '{STORED_NAME}', 3)
                AS stored_span
       FROM stored_files WHERE regexp_matches(path, '{STORED_NAME}')),
c AS (SELECT st.path, st.dept_code, st.stored_span, s.span,
             row_number() OVER (PARTITION BY st.path ORDER BY s.start_year, s.end_year) AS rn
      FROM st JOIN selected s
        ON s.dept_code = CASE WHEN st.dept_code IN ('2A', '2B') THEN '20' ELSE st.dept_code END
       AND s.start_year <= st.a AND st.b <= s.end_year AND s.span <> st.stored_span)
SELECT path, dept_code, stored_span, span AS covering_span FROM c WHERE rn = 1
"""

_PARSED = _DATE("coalesce(aaaammjj, date)")

QUALITY_SQL = f"""
WITH selected AS ({_SEL}),
lines AS (SELECT *, count(*) AS copies FROM station_days
          WHERE source_file IN (SELECT url FROM selected) GROUP BY ALL),
per AS (SELECT source_file, copies, {_PARSED} AS obs_date,
               ({_UNREADABLE("tm")} OR {_UNREADABLE("tn")} OR {_UNREADABLE("tx")} OR {_UNREADABLE("rr")}) AS bad_text,
               {_MEASURE("tm")} IS NOT NULL AS has_tm, {_MEASURE("tn")} IS NOT NULL AS has_tn,
               {_MEASURE("tx")} IS NOT NULL AS has_tx, {_MEASURE("rr")} IS NOT NULL AS has_rr
        FROM lines)
SELECT p.source_file, s.dept_code, s.span, sum(copies) AS rows, sum(copies) - count(*) AS repeated_lines,
       sum(CASE WHEN obs_date IS NULL THEN copies ELSE 0 END) AS bad_dates,
       sum(CASE WHEN bad_text THEN copies ELSE 0 END) AS bad_measure_text,
       sum(CASE WHEN has_tm THEN copies ELSE 0 END) AS n_tm, sum(CASE WHEN has_tn THEN copies ELSE 0 END) AS n_tn,
       sum(CASE WHEN has_tx THEN copies ELSE 0 END) AS n_tx, sum(CASE WHEN has_rr THEN copies ELSE 0 END) AS n_rr,
       sum(CASE WHEN year(obs_date) < s.start_year OR year(obs_date) > s.end_year THEN copies ELSE 0 END)
         AS rows_outside_span,
       min(obs_date) AS min_date, max(obs_date) AS max_date
FROM per p JOIN selected s ON p.source_file = s.url
GROUP BY p.source_file, s.dept_code, s.span
"""
