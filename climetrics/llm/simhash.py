"""SimHash near-duplicates by the fingerprints around each one.

A document's fingerprint has 64 bits; near-duplicates differ in few of them.
Each fingerprint is stored under all keys that differ from it in at most one bit,
and fingerprints that meet under a key are compared in full. Two fingerprints within two bits
always meet: halfway between them.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from climetrics.llm.components import components
from climetrics.llm.text import read_corpus
from climetrics.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BITS = 64
SLICE_BYTES = 1 << 20

GAP = re.compile(rb"[\x20\x09-\x0D]")


def _bit_counts(hashes: list[int]) -> np.ndarray:
    octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a UTF-8 text: bit i is set when it is set in over half of the shingle hashes.

    A-Z count as a-z. The words are read a slice at a time, so a text of any
    length needs little memory. A text with fewer words than a shingle is one shingle.
    """
    digest = xxhash.xxh64_intdigest
    ones, total, start, tail = np.zeros(64, np.int64), 0, 0, []
    while start < len(text):
        gap = GAP.search(text, start + SLICE_BYTES)
        end = gap.end() if gap else len(text)
        words = tail + text[start:end].lower().split()
        shingles = map(b" ".join, zip(*(words[at:] for at in range(shingle_words))))
        if hashes := [digest(shingle, HASH_SEED) for shingle in shingles]:
            ones += _bit_counts(hashes)
            total += len(hashes)
        start, tail = end, words[max(0, len(words) - shingle_words + 1):]
    if not total and tail:
        return digest(b" ".join(tail), HASH_SEED)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


@F.arrow_udf(LongType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """SimHash of each UTF-8 text (binary) as a signed long; 0 for null and for texts without words."""
    return pa.array(np.array([simhash(text.as_py() or b"") for text in texts], np.uint64).view(np.int64))


def near_links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within two bits of each other.

    A key is reached from at most 65 fingerprints (itself and one for each bit),
    so no key can be hot. Under each key the fingerprints are chained in order
    instead of paired, which connects the same ones.
    """
    one_bit = [F.lit((1 << bit) - (1 << 64 if bit == 63 else 0)) for bit in range(BITS)]
    keys = F.array("fingerprint", *(F.col("fingerprint").bitwiseXOR(bit) for bit in one_bit))
    stored = fingerprints.select("fingerprint", F.explode(keys).alias("key"))
    chained = stored.withColumn("other", F.lag("fingerprint").over(Window.partitionBy("key").orderBy("fingerprint")))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    return chained.where(distance <= MAX_BITS).select(F.col("fingerprint").alias("a"), F.col("other").alias("b"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id), one per row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that can be reached over links of at most
    two bits, the document itself included. Copies share a fingerprint and are
    linked through it, however many they are. Texts without words, null texts
    included, have fingerprint 0 and are linked like any other. Rows without a
    doc_id take part but never name a component, unless none has an id.
    """
    marked = materialize(docs.select("doc_id", fingerprint(F.col("text").cast("binary")).alias("fingerprint")))
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    rooted = (distinct.join(components(near_links(distinct)), F.expr("fingerprint = node"), "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_fingerprint = materialize(rooted.join(named, "root").select("fingerprint", "component_id"))
    return marked.join(of_fingerprint, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without those that have a near-duplicate with a smaller doc_id in their group.

    Rows that share the id of a group's first document stay with it; rows
    without an id stay only where their whole group has none.
    """
    groups = near_duplicate_groups(docs)
    kept = groups.where("doc_id <=> component_id").select("doc_id").distinct()
    return docs.join(kept.withColumnRenamed("doc_id", "kept_id"), F.expr("doc_id <=> kept_id"), "left_semi")
