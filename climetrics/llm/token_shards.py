"""Token shards: the ids of a corpus as compressed binary files for training readers.

Every document is compressed on its own with a dictionary that all shards share,
so a short document can be read without its neighbours. A shard holds the
compressed documents one after the other, then an index (an Arrow table of id,
offset, length and number of tokens) and a fixed-size tail with the place of the
index and the SHA-256 of the dictionary. Ids are unsigned integers of 16 bits
where the vocabulary allows it, else 32, little-endian.
"""

from __future__ import annotations

import hashlib
import os
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from climetrics.llm.files import commit_manifest, create_file, dealt_files, open_random
from climetrics.llm.text import read_corpus
from climetrics.session import new_work_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0

# The dictionary is trained on the beginnings of about so many documents (twice as many at most), chosen by a hash of their id.
SAMPLE_DOCS = 2000
SAMPLE_CHARS = 4000
DICTIONARY_BYTES = 64 << 10
LEVEL = 3

TAIL = "<QQB32s8s"  # start and length of the index, bytes per id, dictionary hash, mark
MARK = b"TOKSHARD"
INDEX = pa.schema([("doc_id", pa.int64()), ("offset", pa.int64()), ("length", pa.int64()), ("n_tokens", pa.int64())])

# A word with the space before it is encoded alike wherever it stands, unless other white space comes before the space.
SPACE_AFTER_GAP = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}] "
# How a byte-level vocabulary writes a space.
SPACE_SIGN = "\u0120"
JOINED_WORDS = 1000
SLICE_ROWS = 5000


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder:
    """Encodes texts by their distinct words, each once.

    Most words of a corpus are repeats, and a byte-level tokenizer never merges
    across the space before a word, so the result equals encoding the whole text.
    Nothing is remembered between calls.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        size = self.tokenizer.get_vocab_size()
        self.kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.opens_word = np.array([(self.tokenizer.id_to_token(i) or "").startswith(SPACE_SIGN) for i in range(size)])

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each."""
        code = "H" if self.kind.itemsize == 2 else "I"
        found = [array(code, one.ids) for one in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.frombuffer(b"".join(found), self.kind), np.array([*map(len, found)], np.int64)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words with a space before each. They are joined, and told apart by the ids that begin with a space."""
        ids, _ = self._encode([" " + " ".join(words[at:at + JOINED_WORDS]) for at in range(0, len(words), JOINED_WORDS)])
        starts = np.flatnonzero(self.opens_word[ids])
        if len(starts) != len(words):
            raise ValueError("the tokenizer is not a byte-level one")
        return ids, np.diff(starts, append=len(ids))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Serialized ids of each text."""
        if not texts:
            return []
        whole = pa.array(texts, pa.string())
        uneven = pc.match_substring_regex(whole, SPACE_AFTER_GAP)
        split = pc.split_pattern(pc.if_else(uneven, "", whole), " ")
        first = split.offsets.to_numpy()[:-1]
        words = split.flatten().dictionary_encode()
        # The last word of a text may end in white space; such words, first words and uneven texts are encoded singly.
        distinct = words.dictionary.to_pylist()
        single = np.array([not word or word[-1].isspace() for word in distinct], bool)
        alone = [" " + distinct[at] for at in np.flatnonzero(single)]
        heads = pc.if_else(uneven, whole, split.flatten().take(pa.array(first))).to_pylist()
        joined_ids, joined_counts = self._encode_words([distinct[at] for at in np.flatnonzero(~single)])
        single_ids, single_counts = self._encode(alone + heads)

        counts = np.concatenate([joined_counts, single_counts])
        entry = np.empty(len(distinct), np.int64)
        entry[np.argsort(single, kind="stable")] = np.arange(len(distinct))
        entries = entry[words.indices.to_numpy()]
        entries[first] = len(distinct) + np.arange(len(texts))
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        known = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([joined_ids, single_ids])))
        ids = known.take(pa.array(entries)).flatten().to_numpy()
        ends = np.cumsum(np.add.reduceat(counts[entries], first))
        return [ids[start:end].tobytes() for start, end in zip([0, *ends], ends)]


@lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    return WordEncoder(tokenizer)


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A dictionary for the ids of ``docs``, from a bounded sample. Empty when there is too little to learn from."""
    one_in = max(1, docs.count() // SAMPLE_DOCS)
    sample = (docs.where((F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0) & (F.col("text") != ""))
              .select(F.left("text", F.lit(SAMPLE_CHARS)).alias("text")).limit(2 * SAMPLE_DOCS).collect())
    ids = _encoder(tokenizer).encode([row["text"] for row in sample])
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, ids)) // 8), ids).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_shards(docs: DataFrame, folder: str, tokenizer: str, dictionary: bytes, end_id: int = END_ID) -> DataFrame:
    """Encode (doc_id, text) and write the ids in ascending doc_id order; returns the manifest of the shards.

    ``end_id`` closes each document. Null texts are empty; documents without an
    id come first; those that share an id are ordered by text. The manifest has
    each shard's place, number of ids and ``start``, the ids of all shards before it.
    """
    ordered = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out = _encoder(tokenizer), None
        end = np.array([end_id], encoder.kind).tobytes()
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared)
        index, offset = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(at, SLICE_ROWS)
                for doc_id, ids in zip(rows.column(0).to_pylist(), encoder.encode(rows.column(1).to_pylist())):
                    if out is None:
                        path, out = create_file(folder, ".tok")
                    frame = compressor.compress(ids + end)
                    out.write(frame)
                    index.append((doc_id, offset, len(frame), len(ids) // encoder.kind.itemsize + 1))
                    offset += len(frame)
        if out is not None:
            table = pa.table([pa.array(column, kind.type) for column, kind in zip(zip(*index), INDEX)], schema=INDEX)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, INDEX) as writer:
                writer.write_table(table)
            block = sink.getvalue()
            out.write(block)
            out.write(struct.pack(TAIL, offset, len(block), encoder.kind.itemsize, hashlib.sha256(dictionary).digest(), MARK))
            out.close()
            yield pa.RecordBatch.from_pydict({
                "file": [path], "first_id": pa.array([index[0][0]], pa.int64()),
                "n_tokens": pa.array([sum(row[3] for row in index)], pa.int64())})

    written = commit_manifest(ordered.mapInArrow(write, "file string, first_id long, n_tokens long"), folder)
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


class Shard:
    """One shard, open for reading single documents."""

    def __init__(self, path: str, dictionary: bytes):
        self.source = open_random(path)
        size = self.source.size()
        start, length, width, used, mark = struct.unpack(TAIL, self.source.read_at(struct.calcsize(TAIL), size - struct.calcsize(TAIL)))
        if mark != MARK or used != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} is not a token shard of this dictionary")
        self.kind = np.dtype(f"<u{width}")
        self.index = pa.ipc.open_stream(self.source.read_at(length, start)).read_all()
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self.decompressor = zstandard.ZstdDecompressor(dict_data=shared)

    def ids(self, offset: int, length: int) -> np.ndarray:
        """Ids of the document whose compressed bytes lie there."""
        return np.frombuffer(self.decompressor.decompress(self.source.read_at(length, offset)), self.kind)


def read_shards(manifest: DataFrame, dictionary: bytes) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids_crc32) of all documents in the shards.

    ``start`` counts the ids of all documents before; the checksum covers the
    ids as little-endian unsigned 32-bit integers.
    """
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids_crc32": pa.int64()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                shard = Shard(path, dictionary)
                for part in shard.index.to_batches(max_chunksize=10_000):
                    rows = []
                    for row in part.to_pylist():
                        ids = shard.ids(row["offset"], row["length"])
                        rows.append((row["doc_id"], start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds.values())], list(kinds))

    return dealt_files(manifest.select("file", "start")).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_token_ids(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token ids of all documents as shards, read them back, and return place and checksum of each document."""
    with open(tokenizer_file(tokenizer_path), encoding="utf-8") as source:
        tokenizer = source.read()
    docs = read_corpus(spark, data_dir)
    dictionary = train_dictionary(docs, tokenizer)
    return read_shards(write_shards(docs, new_work_dir(spark, "tokens"), tokenizer, dictionary), dictionary)
