"""Column rules that the corpus operators share, and the reader of their input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climetrics.tables import table_path

# Words are runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
GAP_CHARACTERS = " \t\n\x0b\x0c\r"


def read_corpus(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read one of the corpus tables: documents, pages or labels."""
    return spark.read.parquet(table_path(data_dir, table))


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), rf"^{GAP}|{GAP}\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP))


def word_count(text: Column) -> Column:
    """Number of words in a text as a long; 0 for null."""
    return F.size(words(text)).cast("long")
