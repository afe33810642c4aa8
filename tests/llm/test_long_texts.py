"""Corpus operators on texts that strain them: long white space, unusual line ends, blocks that repeat whole."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from climetrics.llm import bpe, repeats
from climetrics.llm.text import word_count


def test_long_white_space_gets_the_ids_of_its_single_match():
    encoding = bpe._encoding(open(bpe.rank_file(), "rb").read())
    for gap in (" " * 12_000, " \n\t  " * 3000, "\r\n" * 6000):
        for text in (gap, f"a{gap}", f"{gap}b", f"one{gap}two {gap}3{gap}."):
            assert np.concatenate([*bpe.token_ids(encoding, text)]).tolist() == encoding.encode_ordinary(text)
    ids = np.concatenate([*bpe.token_ids(encoding, "a" + " " * 3_000_000 + "b")])
    assert encoding.decode(ids.tolist()) == "a" + " " * 3_000_000 + "b"


def test_line_ends_beyond_ascii_count_as_words(spark):
    texts = ["abc \u0085", "abc \u2028", " abc \u2029 \n", "abc  \n", " ", " \r\n", "", None]
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select(word_count("text")).collect()
    assert [row[0] for row in rows] == [2, 2, 2, 1, 0, 0, 0, 0]


def test_block_that_repeats_whole_needs_little_memory(tmp_path):
    text = bytes(random.Random(5).choices(range(97, 123), k=4 << 20))
    rows = pa.table({"doc_id": pa.array([7, 8], pa.int64()), "text": pa.array([text[:1 << 21], text[1 << 21:]], pa.binary())})
    path = str(tmp_path / "a.block")
    with open(path, "wb") as out:
        out.write(repeats._pack(rows))
    block = repeats.Block(path)
    triggers, counts = np.unique(block.phrases.trigger, return_counts=True)
    asked = pa.RecordBatch.from_pydict({"file": [path], "packed": [[repeats._pack_counts(triggers, 2 * counts)]]})
    tracemalloc.start()
    sent = pa.Table.from_batches(repeats._phrases_by_part(1, repeats.OFTEN)(iter([asked])))
    phrases = tracemalloc.get_traced_memory()[1]
    earlier = repeats._unpack(sent.column("packed")[0].as_py())
    earlier = repeats._pack(earlier.set_column(2, "first_doc", pa.array(np.full(len(earlier), 3))))
    group = pa.table({"file": ["b", path], "packed": pa.array([earlier, sent.column("packed")[0].as_py()], pa.binary())})
    tracemalloc.reset_peak()
    answers = repeats.look_up(group).column("packed").to_pylist()
    found = tracemalloc.get_traced_memory()[1]
    tracemalloc.reset_peak()
    assert repeats.covered(block, answers[1:]).all()
    taken = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert max(phrases, found, taken) < 150 << 20, [used >> 20 for used in (phrases, found, taken)]
