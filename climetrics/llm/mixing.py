"""Mixing the sources of a corpus to target weights.

Every source gets a budget of words. Its documents are drawn in the order of a
hash key until the budget is spent exactly; a budget above the source's size
repeats the source in whole epochs first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climetrics.llm.text import GAP_CHARACTERS, read_corpus, word_count
from climetrics.operators.joins import bounded
from climetrics.session import materialize

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
SEED = 20240501
# Ranges of the hash key per source. Keys are uniform, so ranges are even; only one range per source is sorted.
KEY_RANGES = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Budget of each source, from rows (source, source_size).

    The sources in code point order, null last, take the weights in turn and
    share the total size of the corpus by weight. No target exceeds
    ``max_epochs`` times its source: what a capped source can't take is shared
    by weight among the others. Taking the sources in the order in which they
    reach their cap gives every one its share in a single pass.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(in_order) - 1) % len(weights)
    by_cap = Window.orderBy("cap_ratio", F.col("source").asc_nulls_last())
    earlier = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    shares = (sizes
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
              .withColumn("cap", max_epochs * F.col("source_size"))
              .withColumn("cap_ratio", F.col("cap") / F.col("weight"))
              .withColumn("left_over", F.sum("source_size").over(everywhere)
                          - F.coalesce(F.sum("cap").over(earlier), F.lit(0)))
              .withColumn("weight_left", F.sum("weight").over(everywhere)
                          - F.coalesce(F.sum("weight").over(earlier), F.lit(0)))
              .withColumn("level", F.col("left_over") / F.col("weight_left")))
    # Beyond the first source that stays below its cap, all take the same level.
    level = F.min(F.when(F.col("cap_ratio") > F.col("level"), F.struct("cap_ratio", "level"))).over(everywhere)["level"]
    return (shares.withColumn("common_level", level)
            .select("source", "source_size",
                    F.least(F.col("cap").cast("double"),
                            F.coalesce(F.col("common_level") * F.col("weight"), F.col("cap"))).alias("target")))


def _keyed(docs: DataFrame, seed: int) -> DataFrame:
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("size"))
    return (docs.withColumn("mix_key", key)
            .withColumn("mix_range", F.pmod(F.shiftrightunsigned("mix_key", 40), F.lit(KEY_RANGES))))


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
                seed: int = SEED) -> DataFrame:
    """For each source, how often it is taken whole and at which key its budget ends.

    ``docs`` has doc_id, source and size (words), and is read three times. Only
    the one key range in which a source's budget ends is sorted, so a source may
    hold any share of the corpus.
    """
    keyed = _keyed(docs.select("doc_id", "source", "size"), seed)
    ranges = keyed.groupBy("source", "mix_range").agg(F.sum("size").alias("range_size"))
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    budget = (source_targets(sizes, weights, max_epochs)
              .withColumn("words", F.round("target").cast("long"))
              .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("words") / F.col("source_size")))
                          .otherwise(0))
              .withColumn("rest", F.col("words") - F.col("epochs") * F.col("source_size")))
    up_to = Window.unboundedPreceding, Window.currentRow
    by_range = Window.partitionBy("source").orderBy("mix_range").rowsBetween(*up_to)
    ends = (ranges.withColumn("range_end", F.sum("range_size").over(by_range)).alias("r")
            .join(budget.alias("b"), F.expr("r.source <=> b.source AND range_end > rest "
                                            "AND range_end - range_size <= rest"))
            .select("b.source", F.col("mix_range").alias("end_range"),
                    (F.col("rest") - F.col("range_end") + F.col("range_size")).alias("range_rest")))
    by_key = Window.partitionBy("source").orderBy("mix_key").rowsBetween(*up_to)
    last = (keyed.alias("k").join(ends.alias("e"), F.expr("k.source <=> e.source AND mix_range = end_range "
                                                          "AND size > 0"))
            .groupBy("k.source", "mix_key").agg(F.max("size").alias("size"), F.count("*").alias("copies"),
                                                F.max("range_rest").alias("range_rest"))
            .withColumn("key_end", F.sum(F.col("size") * F.col("copies")).over(by_key))
            .withColumn("key_rest", F.col("range_rest") - F.col("key_end") + F.col("size") * F.col("copies"))
            .where("key_rest >= 0 AND key_end > range_rest")
            .select("source", F.col("mix_key").alias("end_key"),
                    F.floor(F.col("key_rest") / F.col("copies")).alias("end_part")))
    return (budget.alias("b").join(ends.alias("e"), F.expr("b.source <=> e.source"), "left")
            .join(last.alias("l"), F.expr("b.source <=> l.source"), "left")
            .select(F.col("b.source").alias("mix_source"), "source_size", "target", F.col("epochs").alias("mix_epochs"),
                    "end_range", "end_key", "end_part"))


def mix(docs: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` with what the mix takes of each row, by the plan of the same documents.

    Adds source_size, target, ``epochs`` (whole copies of the document) and
    ``part`` (words of one more copy: 0 for all but the document at which its
    source's budget ends). Documents without words are never drawn. Rows that
    share doc_id and size are taken alike and share what is left of a budget.

    The plan has a row for each source; it is broadcast once its row count has
    been checked, so the documents stay where they are.
    """
    before = F.expr("mix_range < end_range OR (mix_range = end_range AND mix_key < end_key)")
    return (_keyed(docs, seed).join(bounded(materialize(plan)), F.expr("source <=> mix_source"), "left")
            .withColumn("epochs", F.when(F.col("size") > 0, F.col("mix_epochs") + F.when(before, 1).otherwise(0))
                        .otherwise(0))
            .withColumn("part", F.when(F.expr("mix_key = end_key AND size > 0"), F.col("end_part")).otherwise(0))
            .drop("mix_key", "mix_range", "mix_source", "mix_epochs", "end_range", "end_key", "end_part"))


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word, white space kept."""
    gap = "[" + GAP_CHARACTERS + "]"
    runs = F.regexp_extract_all(text, F.lit(f"{gap}*[^{gap[1:-1]}]+"), F.lit(0))
    return F.array_join(F.slice(runs, 1, count.cast("int")), "")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The documents that the mix takes, each as often as it is taken, with the columns of ``docs``.

    The document at which a source's budget ends is cut there. Documents without
    words go.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("doc"))
    taken = mix(sized, mixing_plan(materialize(sized.drop("doc")), weights))
    copies = taken.withColumn("words", F.explode(F.concat(
        F.array_repeat("size", F.col("epochs").cast("int")),
        F.when(F.col("part") > 0, F.array("part")).otherwise(F.array().cast("array<bigint>")))))
    cut = F.col("words") < F.col("size")
    text = F.when(cut, first_words(F.col("doc.text"), F.col("words"))).otherwise(F.col("doc.text"))
    changed = {"text": text, "n_chars": F.when(cut, F.length(text)).otherwise(F.col("doc")["n_chars"]).cast("long")
               if "n_chars" in docs.columns else None}
    return copies.select([changed[c].alias(c) if c in changed else F.col("doc")[c].alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all sources by weights 1, 2, 3 takes of each document."""
    docs = materialize(read_corpus(spark, data_dir)
                       .select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return (mix(docs, mixing_plan(docs))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + F.col("part")).cast("long").alias("taken")))
