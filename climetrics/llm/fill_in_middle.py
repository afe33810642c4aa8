"""Fill-in-the-middle examples: texts whose middle part is moved to the end.

A model that reads the beginning and the end first learns to write what stands
between. Texts are cut between lines or words. Both cuts are found by ranks of
character classes (see ``class_ranks``), for all texts of a batch together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climetrics.llm.class_ranks import ClassRanks
from climetrics.llm.text import read_corpus

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"
PERCENT = 100
SUFFIX_FIRST_PERCENT = 50
SEED = 7
SLICE_BYTES = 1 << 22

# Classes of UTF-8 bytes: within a character, visible, white space or line feed, the last two after another gap or after a word.
INSIDE, VISIBLE, GAP, LINE_END, GAP_OF_WORD, LINE_END_OF_WORD = range(6)
# A unit ends with one of these.
UNITS = {"line": (LINE_END, LINE_END_OF_WORD), "word": (GAP_OF_WORD, LINE_END_OF_WORD)}


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Class of each byte of texts that begin at ``starts``."""
    gap = (data == 32) | (data >= 9) & (data <= 13)
    classes = np.where(data & 0xC0 == 0x80, INSIDE, np.where(gap, GAP, VISIBLE)).astype(np.uint8)
    classes[data == 10] = LINE_END
    after_word = np.concatenate([[False], ~gap[:-1]])
    after_word[starts[starts < len(data)]] = False
    classes[gap & after_word] += GAP_OF_WORD - GAP
    return classes


def cuts(data: np.ndarray, ends: np.ndarray, first: np.ndarray, second: np.ndarray, unit: str) -> np.ndarray:
    """Units of each text, and bytes and characters of its prefix and middle, one row for each text.

    The cuts lie after ``first`` and ``second`` units, taken modulo one more than there are.
    """
    starts = np.concatenate([[0], ends[:-1]])
    ranks, closing = ClassRanks(byte_classes(data, starts), 3), UNITS[unit]
    before = ranks.count(closing, starts)
    closed = ranks.count(closing, ends) - before
    # What follows the last end of a unit is a unit too.
    units = closed + (ranks.locate(closing, before + closed, starts, ends) < ends)
    low, high = np.sort([first % (units + 1), second % (units + 1)], axis=0)
    at = [np.where(cut > closed, ends, ranks.locate(closing, before + cut, starts, ends)) for cut in (low, high)]
    lengths = np.diff([starts, *at], axis=0)
    letters = np.diff([place - ranks.rank(INSIDE, place) for place in (starts, *at)], axis=0)
    return np.stack([units, *lengths, *letters], axis=1)


def _cut_texts(unit: str):
    kind = "n long, prefix_bytes long, middle_bytes long, prefix_chars long, middle_chars long"

    @F.arrow_udf(kind)
    def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first, second = first.to_numpy(), second.to_numpy()
        found, start = [np.zeros((0, 5), np.int64)], 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES)) - 1)
            found.append(cuts(data[offsets[start]:offsets[stop]], offsets[start + 1:stop + 1] - offsets[start],
                              first[start:stop], second[start:stop], unit))
            start = stop
        return pa.StructArray.from_arrays([*map(pa.array, np.concatenate(found).T)], [name.split()[0] for name in kind.split(", ")])

    return cut


def _draws(doc_id: Column, seed: int) -> Iterator[Column]:
    """Four numbers below 2 to the 32nd that depend on seed and id only. A null id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return (F.conv(F.substring(digest, 8 * at + 1, 8), 16, 10).cast("long") for at in range(4))


def with_middle_last(docs: DataFrame, unit: str = "line", percent: int = PERCENT,
                     suffix_first_percent: int = SUFFIX_FIRST_PERCENT, seed: int = SEED) -> DataFrame:
    """Rows (doc_id, n, form, prefix_chars, middle_chars, text) for each document (doc_id, text, ...).

    ``percent`` in a hundred texts are cut in three after random numbers of their n units
    ("line" or "word"), any part possibly empty. Form "psm" has prefix, suffix and
    middle in this order, each after its mark, "spm" the suffix first. Texts that are
    empty or null, that hold a mark, or are not chosen stay as they are: form "plain",
    without numbers of characters. Reruns agree.
    """
    first, second, chosen, order = _draws(F.col("doc_id"), seed)
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", text.alias("text"), _cut_texts(unit)(text.cast("binary"), first, second).alias("cut"),
                        F.when((text == "") | text.rlike(MARKS) | (chosen % 100 >= percent), "plain")
                        .when(order % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"))
    data, start, length = F.col("text").cast("binary"), F.col("cut.prefix_bytes"), F.col("cut.middle_bytes")

    def part(begin: Column, size: Column) -> Column:
        return F.substring(data, (begin + 1).cast("int"), size.cast("int")).cast("string")

    prefix = F.concat(F.lit(PREFIX), part(F.lit(0), start))
    middle = F.concat(F.lit(MIDDLE), part(start, length))
    suffix = F.concat(F.lit(SUFFIX), part(start + length, F.octet_length("text")))
    cut = F.col("form") != "plain"
    return found.select(
        "doc_id", F.col("cut.n").alias("n"), "form", F.when(cut, F.col("cut.prefix_chars")).alias("prefix_chars"),
        F.when(cut, F.col("cut.middle_chars")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("text")).alias("text"))


def restored(text: Column, form: Column) -> Column:
    """The original text of an example, from its marks and form."""
    parts = F.split(text, MARKS, -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(text))


def middle_last_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut, with digests of the example and of the text restored from it."""
    examples = with_middle_last(read_corpus(spark, data_dir))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                           F.sha2(restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
