"""Importance resampling towards the distribution of a target text collection.

Runs of one to three words are hashed into buckets. A bucket's gain tells how much
more frequent it is in the target than in the corpus, and a document's weight is
the sum over its runs. Gumbel noise is added and the highest scores are drawn.

The lowest score that is drawn is found without sorting them all: a quantile
sketch gives a narrow bracket, exact counts outside it show whether the limit lies
inside, else it is widened, and only the rows in the bracket are sorted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climetrics.llm.text import read_corpus
from climetrics.session import materialize

BUCKETS = 10_000
LONGEST_RUN = 3
SLICE_BYTES = 1 << 20
SEED = 42
LEAST_WORDS = 20
PERCENT = 5
SKETCH_ACCURACY = 10_000

# Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
LETTERS = bytes(byte if chr(byte).isalnum() or byte > 127 else 32 for byte in range(256)).lower()
GAP = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")


def run_buckets(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and buckets of all runs of words in a UTF-8 text, a slice at a time."""
    start, tail = 0, []
    while start < len(text):
        gap = GAP.search(text, start + SLICE_BYTES)
        end = gap.end() if gap else len(text)
        words = tail + text[start:end].translate(LETTERS).split()
        spaced = [b" " + word for word in words]
        hashes, found = [*map(crc32, words)], []
        for length in range(1, LONGEST_RUN + 1):
            # Runs that end in an earlier slice have been counted there. A longer run carries on the hash of a shorter one.
            found += hashes[max(0, len(tail) - length + 1):]
            hashes = [*map(crc32, spaced[length:], hashes)]
        yield len(words) - len(tail), np.array(found, np.int64) % BUCKETS
        start, tail = end, words[max(0, len(words) - LONGEST_RUN + 1):]


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all of the texts (text, ...); BUCKETS numbers whatever the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            found, held = [], 0
            for text in batch.column(0):
                for _, buckets in run_buckets(text.as_py()):
                    found.append(buckets)
                    held += len(buckets)
                    if held > BUCKETS:
                        counts += np.bincount(np.concatenate(found), minlength=BUCKETS)
                        found, held = [], 0
            if found:
                counts += np.bincount(np.concatenate(found), minlength=BUCKETS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["bucket", "runs"])

    counts = np.zeros(BUCKETS, np.int64)
    parts = texts.where("text IS NOT NULL").select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, runs long")
    for bucket, runs in parts.groupBy("bucket").agg(F.sum("runs")).collect():
        counts[bucket] = runs
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of target over corpus frequency, each count one higher, rounded down."""
    total, wanted = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * total / ((s + 1.0) * wanted)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigher(spark: SparkSession, gains: np.ndarray) -> Callable:
    """A column function from text (binary) to (n_words, n_features, weight); all 0 for an empty or null text."""
    shared = spark.sparkContext.broadcast(gains)

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = np.zeros((3, len(texts)), np.int64)
        for at, text in enumerate(texts):
            for n_words, buckets in run_buckets(text.as_py() or b""):
                rows[:, at] += n_words, len(buckets), shared.value[buckets].sum()
        return pa.StructArray.from_arrays([*map(pa.array, rows)], ["n_words", "n_features", "weight"])

    return weigh


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Thousandths of Gumbel noise, rounded down, that depend on seed and id only. A null id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def lowest_drawn(scores: DataFrame, count: int, accuracy: int = SKETCH_ACCURACY) -> int | None:
    """The ``count``-th highest ``score`` (long); None where there are none to draw."""
    total = scores.count()
    if count <= 0 or not total:
        return None
    count, margin = min(count, total), 2 / accuracy
    while True:
        place = 1 - count / total
        ends = [max(0.0, place - margin), min(1.0, place + margin)]
        low, high = scores.agg(F.percentile_approx("score", ends, accuracy)).first()[0]
        inside = F.col("score").between(low, high)
        above, held = scores.agg(F.count_if(F.col("score") > high), F.count_if(inside)).first()
        if above < count <= above + held:
            break
        margin *= 4
    return numbered(scores.where(inside).select("score"), F.desc("score")).where(F.col("rank") == count - above).first()["score"]


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their place 1, 2, 3... in an order, as ``rank``.

    They are sorted in ranges, and only the number of rows in each range is
    brought together, so no task holds more than a range.
    """
    places = materialize(rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    counts, before = sorted(places.groupBy(part.alias("part")).count().collect()), 0
    starts = []
    for number, held in counts:
        starts.append((number, before))
        before += held
    ranges = F.broadcast(rows.sparkSession.createDataFrame(starts, "part long, before long"))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return places.join(ranges, part == F.col("part")).select(*rows.columns, rank.alias("rank"))


def resample_towards(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
                     seed: int = SEED) -> DataFrame:
    """Rows (doc_id, n_features, weight, score, rank) for each document (doc_id, text, ...).

    Of the documents with ``least_words`` or more, ``percent`` in a hundred are drawn by
    highest score, the smaller doc_id first on ties (a null one last). Those drawn are
    ranked from 1; the others' rank is null. ``target`` (text, ...) may be empty. Reruns agree.
    """
    weigh = weigher(docs.sparkSession, bucket_gains(bucket_counts(docs), bucket_counts(target)))
    scored = materialize(docs.select("doc_id", weigh(F.col("text").cast("binary")).alias("found"))
                         .select("doc_id", "found.*", (F.col("found.weight") + gumbel_noise(F.col("doc_id"), seed)).alias("score")))
    able = F.col("n_words") >= least_words
    count = scored.where(able).count() * percent // 100
    limit = lowest_drawn(scored.where(able), count)
    columns = ["doc_id", "n_features", "weight", "score"]
    if limit is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    high = able & (F.col("score") >= limit)
    drawn = numbered(scored.where(high).select(*columns), F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = drawn.withColumn("rank", F.when(F.col("rank") <= count, F.col("rank")))
    return ranked.union(scored.where(~high).select(*columns, F.lit(None).cast("long")))


def documents_like_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document for its likeness to the benchmark texts."""
    return resample_towards(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))
