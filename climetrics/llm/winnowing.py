"""Document fingerprints by winnowing.

A text is read as a row of short words. Every run of a few words is hashed, and
of each window of neighbouring runs the smallest hash is marked, the rightmost
one on ties. Two texts that share a passage of GUARANTEED_WORDS words share a
mark in it, wherever the passage stands. Words of more than 16 characters, and
texts written without spaces, are read character by character, each as a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climetrics.llm.text import read_corpus

GRAM_WORDS = 4
WINDOW_GRAMS = 8
GUARANTEED_WORDS = GRAM_WORDS + WINDOW_GRAMS - 1

# A whole word of up to 16 characters, or one character of a longer one.
SHORT_WORD = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]{1,16}+(?![^\x20\x09-\x0D])|[^\x20\x09-\x0D]"

# A mark packs 40 bits of the hash above 23 bits for the place, counted down so that the rightmost of equal hashes is least.
PLACE_BITS = 23
PLACES = 1 << PLACE_BITS


def with_marks(docs: DataFrame, text: str, marks: str) -> DataFrame:
    """``docs`` with the array ``marks`` of the marks of the column ``text``, in order of place.

    A text shorter than a run or a window has one mark; a null text and one
    without words have none. Texts that differ in white space only are equal here.
    """
    short = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(SHORT_WORD), F.lit(0))
    last = F.greatest(F.size("w_words") - GRAM_WORDS, F.lit(0))
    gram = F.transform(F.sequence(F.lit(0), last), lambda at: F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(*(F.get("w_words", at + i) for i in range(GRAM_WORDS))), 24), PLACE_BITS)
        + (PLACES - 1 - at % PLACES))
    least = F.transform(F.sequence(F.lit(1), F.greatest(F.size("w_grams") - WINDOW_GRAMS + 1, F.lit(1))),
                        lambda at: F.array_min(F.slice("w_grams", at, WINDOW_GRAMS)))
    return (docs.withColumn("w_words", short).withColumn("w_grams", gram)
            .withColumn(marks, F.when(F.size("w_words") > 0, F.array_distinct(least))
                        .otherwise(F.array().cast("array<bigint>")))
            .drop("w_words", "w_grams"))


def mark_hashes(marks: str) -> Column:
    """The distinct hashes of an array of marks."""
    return F.array_distinct(F.transform(marks, lambda mark: F.shiftright(mark, PLACE_BITS)))


def likeness(left: str, right: str) -> Column:
    """Share of the hashes of two columns of distinct hashes that both have; 1 when both have none."""
    common = F.size(F.array_intersect(left, right))
    either = F.size(left) + F.size(right) - common
    return F.when(either == 0, 1.0).otherwise(common / either).cast("double")


def fingerprint(marks: str) -> Column:
    """Marks as text: ``hash@place`` for each, the hash in hexadecimal."""
    return F.array_join(F.transform(marks, lambda mark: F.concat(
        F.lower(F.hex(F.shiftright(mark, PLACE_BITS))), F.lit("@"),
        (PLACES - 1 - mark.bitwiseAND(F.lit(PLACES - 1))).cast("string"))), " ")


def _range_of(doc_id: Column, bounds: list) -> Column:
    """Number of the range between ``bounds`` that an id falls in, found in two steps; null ids are in the lowest."""
    step = max(1, int(len(bounds) ** 0.5))
    groups = [bounds[at:at + step] for at in range(0, len(bounds), step)]
    if not groups:
        return F.lit(0)

    def below(found: Column) -> Column:
        return F.size(F.filter(found, lambda bound: bound < doc_id))

    group = F.greatest(below(F.array(*(F.lit(own[0]) for own in groups))) - 1, F.lit(0))
    own = F.get(F.array(*(F.array(*map(F.lit, own)) for own in groups)), group)
    return F.when(doc_id.isNull(), 0).otherwise(group * step + below(own))


def with_next(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, text, range, guest) dealt into ranges of doc_id, such that each text's successor is at hand.

    In descending order of doc_id, the last row of a range is followed by the
    first of the next lower one, which is sent along as a guest; the very last
    row is followed by the first. Texts are shuffled once.
    """
    ids, ranges = docs.select("doc_id"), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = ids.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5],
                                        max(10_000, 10 * ranges))).first()[0]
    placed = docs.select("doc_id", "text", _range_of(F.col("doc_id"), sorted(set(found or []))).alias("range"))
    tops = sorted(placed.groupBy("range").agg(F.max("doc_id")).collect())
    hosts = [(top, tops[(n + 1) % len(tops)][0]) for n, (_, top) in enumerate(tops)]
    kind = docs.schema["doc_id"].dataType.simpleString()
    guests = docs.sparkSession.createDataFrame(hosts, f"top {kind}, host int")
    hosted = placed.join(F.broadcast(guests), F.expr("doc_id <=> top"), "left")
    seats = F.array(F.struct(F.col("range"), F.lit(False).alias("guest")),
                    F.when(F.expr("host IS NOT NULL"), F.struct(F.col("host").alias("range"), F.lit(True).alias("guest"))))
    return (hosted.select("doc_id", "text", F.explode(F.array_compact(seats)).alias("seat"))
            .select("doc_id", "text", "seat.*").repartition("range"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint of every text and of an edited version, whose last half comes from the next document.

    The next document is the one before in order of doc_id; the first is
    followed by the last. A null text is empty. Rows that share an id are ordered
    by a hash of their text; rows without an id come last.
    """
    order = Window.partitionBy("range").orderBy("guest", F.col("doc_id").desc_nulls_last(), F.xxhash64("text"))
    texts = with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    marked = with_marks(texts, "text", "marks")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = (marked.withColumn("next_text", F.lead("text").over(order)).withColumn("next_marks", F.lead("marks").over(order))
              .where("NOT guest")
              .withColumn("n_chars", F.length("text").cast("long"))
              .withColumn("edited", F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))))
    both = (with_marks(edited.select("doc_id", "n_chars", "marks", "next_marks", "edited"), "edited", "edited_marks")
            .withColumn("own_hashes", mark_hashes("marks")).withColumn("next_hashes", mark_hashes("next_marks"))
            .withColumn("edited_hashes", mark_hashes("edited_marks")))
    return both.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       fingerprint("marks").alias("fingerprint"), fingerprint("edited_marks").alias("edited_fingerprint"),
                       likeness("own_hashes", "edited_hashes").alias("near_edited"),
                       likeness("own_hashes", "next_hashes").alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they hold up when half of the text is replaced."""
    return edited_fingerprints(read_corpus(spark, data_dir))
