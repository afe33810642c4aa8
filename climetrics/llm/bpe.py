"""Byte-level BPE encoding and decoding with a local rank file.

Token ids travel as little-endian unsigned 32-bit integers in one binary
column, the layout that training readers map into memory. Any text survives the
round trip byte for byte.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetrics.llm.text import read_corpus

RANK_FILE = "byte_bpe_50k.tiktoken"

# How a text is cut before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# No match of the pattern spans the place between a visible character and a following space or line feed.
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")
PIECE_CHARS = 1 << 18
# White space as the pattern knows it. The pattern steps back through a run of it, which fails on very long ones.
LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
DECODE_IDS = 1 << 20


def rank_file(path: str | None = None) -> str:
    """``path``, or the rank file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@lru_cache(maxsize=4)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text at safe places, at the first one after every ``size`` characters."""
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def token_ids(encoding: tiktoken.Encoding, text: str) -> Iterator[np.ndarray]:
    """Token ids of a text of any length, a piece at a time.

    A run of white space is one match of the pattern, up to the last character
    where a word follows. Long runs are cut out by that rule and merged as they are.
    """
    start = 0
    for gap in LONG_GAP.finditer(text):
        for piece in pieces(text[start:gap.start()]):
            yield encoding.encode_to_numpy(piece, disallowed_special=())
        start = gap.end() - (gap.end() < len(text))
        yield np.array(encoding._encode_single_piece(text[gap.start():start]))
    for piece in pieces(text[start:]):
        yield encoding.encode_to_numpy(piece, disallowed_special=())


def bpe_encoder(spark: SparkSession, ranks_path: str | None = None) -> Callable:
    """A column function from text to its token ids (binary).

    Null and empty texts give no ids. The rank file is read once on the driver
    and broadcast; it holds one vocabulary, a few megabytes whatever the corpus.
    """
    with open(rank_file(ranks_path), "rb") as ranks_file:
        ranks = spark.sparkContext.broadcast(ranks_file.read())

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks.value)
        return pa.array([b"".join(ids.astype("<u4").tobytes() for ids in token_ids(encoding, text.as_py() or ""))
                         for text in texts], pa.binary())

    return encode


def bpe_decoder(spark: SparkSession, ranks_path: str | None = None) -> Callable:
    """A column function from token ids (binary) to the raw bytes of their text; null gives no bytes."""
    with open(rank_file(ranks_path), "rb") as ranks_file:
        ranks = spark.sparkContext.broadcast(ranks_file.read())

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        encoding = _encoding(ranks.value)
        texts = []
        for row in rows:
            ids = np.frombuffer(row.as_py() or b"", "<u4")
            texts.append(b"".join(encoding.decode_bytes(ids[at:at + DECODE_IDS].tolist())
                                  for at in range(0, len(ids), DECODE_IDS)))
        return pa.array(texts, pa.binary())

    return decode


def with_token_ids(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """The documents with their token ids and number of tokens.

    Columns of ``docs`` that are called ``token_ids`` or ``n_tokens`` are replaced.
    """
    encode = bpe_encoder(docs.sparkSession, ranks_path)
    return (docs.withColumn("token_ids", encode(F.col("text")))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))


def token_round_trip(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    encoded = with_token_ids(read_corpus(spark, data_dir).select("doc_id", "text"), ranks_path)
    decode = bpe_decoder(spark, ranks_path)
    return (encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                           F.sha2(decode(F.col("token_ids")), 256).alias("decoded_sha256")))
