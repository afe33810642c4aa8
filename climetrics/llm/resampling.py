"""Quality selection by importance resampling.

Two generative models count hashed words and word pairs: one of documents of the
wanted kind, one of the whole corpus. A document's weight is the ratio of its
probabilities under the two. Adding Gumbel noise to the logarithm of the weights
and taking the largest sums draws documents in proportion to their weights,
without replacement.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from climetrics.llm.text import read_corpus
from climetrics.session import materialize

BUCKETS = 1 << 16
SLICE_BYTES = 1 << 22
SMOOTHING = 1.0
# The model of the wanted kind is fitted on about so many wanted documents at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
SEED = 11


def features(text: bytes) -> Iterator[np.ndarray]:
    """Buckets of the words and word pairs of a text in UTF-8, a slice at a time. Pairs don't cross slices."""
    start = 0
    while start < len(text):
        end = len(text) if len(text) - start <= SLICE_BYTES else text.find(b" ", start + SLICE_BYTES)
        end = len(text) if end < 0 else end
        words = np.array([*map(zlib.crc32, text[start:end].lower().split())], np.uint64)
        pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]) >> np.uint64(40)
        yield np.concatenate([words, pairs]) % np.uint64(BUCKETS)
        start = end


def feature_counts(docs: DataFrame) -> DataFrame:
    """Rows (bucket, wanted, total): how often each bucket occurs in wanted documents and in all.

    ``docs`` has text and a boolean ``wanted``. Each task sends at most BUCKETS rows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, wanted in zip(batch.column(0), batch.column(1).to_pylist()):
                for found in features(text.as_py() or b""):
                    own = np.bincount(found.astype(np.int64), minlength=BUCKETS) if len(found) > BUCKETS else None
                    for row in (0, 1) if wanted else (1,):
                        if own is None:
                            np.add.at(counts[row], found, 1)
                        else:
                            counts[row] += own
        seen = np.nonzero(counts[1])[0]
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0][seen]), pa.array(counts[1][seen])],
                                         ["bucket", "wanted", "total"])

    parts = docs.select(F.col("text").cast("binary"), "wanted").mapInArrow(count, "bucket long, wanted long, total long")
    return parts.groupBy("bucket").agg(F.sum("wanted").alias("wanted"), F.sum("total").alias("total"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """Logarithm of wanted over overall probability for each bucket; BUCKETS numbers whatever the corpus."""
    table = np.zeros((2, BUCKETS))
    for bucket, wanted, total in counts.collect():
        table[:, bucket] = wanted, total
    shares = (table + SMOOTHING) / (table + SMOOTHING).sum(axis=1, keepdims=True)
    return np.log(shares[0] / shares[1])


def weigher(spark: SparkSession, ratios: np.ndarray) -> Callable:
    """A column function from text (binary) to the logarithm of its importance weight; 0 for an empty or null text."""
    shared = spark.sparkContext.broadcast(ratios)

    @F.arrow_udf(DoubleType())
    def weigh(texts: pa.Array) -> pa.Array:
        return pa.array([float(sum(shared.value[found].sum() for found in features(text.as_py() or b"")))
                         for text in texts], pa.float64())

    return weigh


def largest(rows: DataFrame, key: str, count: int) -> DataFrame:
    """The ``count`` rows with the largest ``key`` (double); rows that tie at the end are all in.

    The limit is found by counting rows in ever finer ranges of the key, without a sort.
    """
    low, high, above = *rows.agg(F.min(key), F.max(key)).first(), 0
    if count <= 0 or low is None:
        return rows.where("false")
    steps = 1000
    while low < high:
        width = (high - low) / steps
        if low + width == low or high - width == high:
            break
        step = F.least(F.floor((F.col(key) - low) / width), F.lit(steps - 1))
        counted = dict(rows.where(F.col(key).between(low, high)).groupBy(step.alias("step")).count().collect())
        for place in range(steps - 1, -1, -1):
            if above + counted.get(place, 0) >= count or not place:
                break
            above += counted.get(place, 0)
        ends = (rows.where(F.col(key).between(low, high) & (step == place)).agg(F.min(key), F.max(key)).first())
        if ends[0] is None or tuple(ends) == (low, high):
            break
        low, high = ends
        if above + counted[place] == count:
            break
    return rows.where(F.col(key) >= low)


def resample(docs: DataFrame, wanted: DataFrame, share: float | None = None, seed: int = SEED,
             training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Draw documents (doc_id, text) that resemble the ``wanted`` ones (doc_id, wanted boolean).

    ``share`` of the documents are drawn; by default the share of wanted ones
    among those that ``wanted`` judges. Returns (doc_id, log_weight, kept) of the
    drawn documents. The noise depends on seed, id and text only, so reruns agree.
    Without any wanted document all weights are equal.

    The model of the wanted kind is fitted on about ``training_rows`` documents at
    most. Their ids are broadcast, so texts are never shuffled. The model of the
    corpus, the weights and the share cover all documents and labels.
    """
    judged = wanted.groupBy("doc_id").agg(F.min("wanted").alias("wanted")).withColumnRenamed("doc_id", "judged_id")
    known, good = judged.agg(F.count("wanted"), F.count_if("wanted")).first()
    part = int(min(1.0, training_rows / max(1, good)) * 1_000_000)
    examples = judged.where(F.col("wanted") & (F.pmod(F.xxhash64(F.lit(seed), "judged_id"), F.lit(1_000_000)) < part))
    marked = docs.select("doc_id", "text").join(F.broadcast(examples), F.expr("doc_id = judged_id"), "left")
    weigh = weigher(docs.sparkSession, log_ratios(feature_counts(marked)))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    scored = materialize(docs.select("doc_id", weigh(F.col("text").cast("binary")).alias("log_weight"),
                                     (-F.log(-F.log(uniform))).alias("noise"))
                         .withColumn("drawn_by", F.col("log_weight") + F.col("noise")))
    if share is None:
        share = good / known if known else 1.0
    count = round(share * scored.count())
    return largest(scored, "drawn_by", count).select("doc_id", "log_weight", F.lit(True).alias("kept"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn for resembling those labelled as good."""
    labels = read_corpus(spark, data_dir, "labels").where("quality IS NOT NULL")
    return resample(read_corpus(spark, data_dir), labels.select("doc_id", (F.col("quality") == 1).alias("wanted")))
