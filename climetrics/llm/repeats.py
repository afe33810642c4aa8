"""Removal of passages that an earlier document has, by prefix-free parsing and suffix sorting.

Suffix-sorting a whole corpus would move many times its size. Instead each
text is parsed into phrases at rolling-hash triggers (see ``phrases``), and only
the dictionary of phrases that may repeat is sorted:

1. Documents are stored in blocks, one file each. Texts aren't shuffled after that.
2. Blocks send their trigger hashes to parts of the hash space, which answer with
   those that more than one block has.
3. Blocks send their distinct phrases at such triggers. Each part joins them into
   a dictionary, with the first document that has each phrase. Suffixes of phrases
   that differ at the same trigger are sorted; those that begin with the same
   passage lie side by side, and the least of their documents has it first.
4. Blocks look up their phrases and take out what an earlier document has.

Copies of a passage cost each block one entry, however many documents share it.
Phrases at its edges also hold the text beside it, so each document may have its
own. Where a trigger has more than OFTEN phrases, blocks send hashes of the
passages in them instead, which are dealt out one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetrics.llm.files import commit_manifest, create_file, dealt_files, open_stream
from climetrics.llm.phrases import GRAM, PASSAGE, Phrases, hash_at, parse
from climetrics.llm.text import read_corpus
from climetrics.session import new_work_dir

BLOCK_BYTES = 8 << 20
SLICE_BYTES = 1 << 20
PART_BYTES = 16 << 20
OFTEN = 1 << 15
NO_ID = np.iinfo(np.int64).max

PHRASES = pa.schema([("key", pa.uint64()), ("offset", pa.uint8()), ("first_doc", pa.int64()),
                     ("shared", pa.bool_()), ("text", pa.binary())])


def _pack_counts(triggers: np.ndarray, counts: np.ndarray) -> bytes:
    return triggers.tobytes() + np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32).tobytes()


def _unpack_counts(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Triggers and their counts from several packed messages, one after the other."""
    sizes = [len(own) // 12 for own in packed]
    triggers = [np.frombuffer(own, np.uint64, size) for own, size in zip(packed, sizes)]
    counts = [np.frombuffer(own, np.uint32, size, 8 * size) for own, size in zip(packed, sizes)]
    return (np.concatenate([np.empty(0, np.uint64), *triggers]),
            np.concatenate([np.empty(0, np.uint32), *counts]).astype(np.int64))


def _pack(table: pa.Table | pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def _unpack(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(packed).read_all()


def _bytes_and_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts as one array of bytes, and where each ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets[1:] - offsets[0]


def _stretches(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Places first, first + 1, ... of each stretch, one stretch after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + lengths, lengths)


def _slices(ends: np.ndarray, size: int) -> Iterator[slice]:
    """Neighbouring stretches, which end at ``ends``, in groups of about ``size`` together, or of one longer stretch."""
    start = 0
    while start < len(ends):
        stop = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, side="right"))
        yield slice(start, start := max(stop, start + 1))


def _cut_out(data: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """The bytes of each stretch, copied a slice at a time, as the places of single bytes take many times their room."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    copied = np.empty(offsets[-1], np.uint8)
    for own in _slices(offsets[1:], SLICE_BYTES):
        copied[offsets[own.start]:offsets[own.stop]] = data[_stretches(first[own], lengths[own])]
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(copied)])


def store_blocks(docs: DataFrame, folder: str) -> DataFrame:
    """Store the rows (doc_id, text binary, ...) in block files; returns (file, bytes). A longer text has its own block."""
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def block() -> pa.RecordBatch:
            path, out = create_file(folder, ".block")
            with out:
                out.write(_pack(pa.Table.from_batches(held).combine_chunks()))
            return pa.RecordBatch.from_pydict({"file": [path], "bytes": pa.array([size], pa.int64())})

        for batch in batches:
            ends, start = _bytes_and_ends(batch.column(1))[1], 0
            while start < batch.num_rows:
                before = ends[start - 1] if start else 0
                stop = max(start + (not held), int(np.searchsorted(ends, before + BLOCK_BYTES - size, side="right")))
                if stop > start:
                    held.append(batch.slice(start, stop - start))
                    size += int(ends[stop - 1] - before)
                if stop < batch.num_rows or size >= BLOCK_BYTES:
                    yield block()
                    held, size = [], 0
                start = stop
        if held:
            yield block()

    return commit_manifest(docs.mapInArrow(store, "file string, bytes long"), folder)


class Block:
    """A stored block with its parse and the document of each phrase. Documents without an id count as the last."""

    def __init__(self, path: str):
        with open_stream(path) as source:
            self.rows = _unpack(source.read()).combine_chunks()
        self.data, self.ends = _bytes_and_ends(self.rows.column(1).combine_chunks()
                                               if self.rows.num_rows else pa.array([], pa.binary()))
        self.phrases: Phrases = parse(self.data, self.ends)
        ids = self.rows.column(0).fill_null(NO_ID).to_numpy()
        self.docs = ids[np.searchsorted(self.ends, self.phrases.first, side="right")]


def _by_part(path: str, triggers: np.ndarray, parts: int, pack: Callable[[np.ndarray], bytes]) -> Iterator[pa.RecordBatch]:
    """A row (part, file, packed) for each part that the triggers fall in; ``pack`` gets the places of its triggers."""
    part = (triggers >> np.uint64(20)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        if len(own):
            yield pa.RecordBatch.from_pydict({"part": pa.array([int(part[own[0]])], pa.int64()), "file": [path],
                                              "packed": pa.array([pack(own)], pa.binary())})


def shared_triggers(group: pa.Table) -> pa.Table:
    """For each file of a part, those of its triggers that another file has too, with the number of phrases in all files."""
    packed = group.column("packed").to_pylist()
    triggers, counts = _unpack_counts(packed)
    order = np.argsort(triggers, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(triggers[order]) != 0]))
    repeated = np.diff(np.append(starts, len(order))) > 1
    known, totals = triggers[order][starts][repeated], np.add.reduceat(counts[order], starts)[repeated]
    found, start = [], 0
    for size in (len(own) // 12 for own in packed):
        own = triggers[start:start + size]
        place = np.minimum(np.searchsorted(known, own), max(0, len(known) - 1))
        has = np.flatnonzero(known[place] == own) if len(known) else np.empty(0, np.int64)
        found.append(_pack_counts(own[has], totals[place[has]]))
        start += size
    return pa.table({"file": group.column("file"), "packed": pa.array(found, pa.binary())})


def first_documents(trigger: np.ndarray, key: np.ndarray, doc: np.ndarray,
                    texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
    """The dictionary of a part: which entry each phrase is, and for each entry the first document of every window.

    A phrase that is alone at its trigger has the same first document in all
    windows. Where several differ, the suffixes of all are sorted by their first
    PASSAGE bytes; equal ones share the least of their documents.
    """
    order = np.lexsort((key, trigger))
    is_new = np.ones(len(order), bool)
    is_new[1:] = (trigger[order][1:] != trigger[order][:-1]) | (key[order][1:] != key[order][:-1])
    starts = np.flatnonzero(is_new)
    entry = np.empty(len(order), np.int64)
    entry[order] = np.cumsum(is_new) - 1
    first = np.minimum.reduceat(doc[order], starts)
    data, ends = _bytes_and_ends(texts.take(pa.array(order[starts])))
    lengths = np.diff(ends, prepend=0)
    windows = lengths - PASSAGE + 1
    firsts = np.repeat(first, windows)
    triggers = trigger[order][starts]
    begins = np.flatnonzero(np.concatenate([[True], triggers[1:] != triggers[:-1]]))
    window_ends = np.cumsum(windows)
    last = np.append(begins[1:], len(triggers)) - 1
    # Equal passages have equal triggers, so the suffixes of some triggers can be sorted apart from the rest.
    for own in _slices(window_ends[last], SLICE_BYTES):
        several = last[own] > begins[own]
        entries = _stretches(begins[own][several], (last[own] - begins[own] + 1)[several])
        places = _stretches((ends - lengths)[entries], windows[entries])
        if not len(places):
            continue
        suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, PASSAGE)[places])
        suffixes = suffixes.view(f"S{PASSAGE}").ravel()
        rank = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[rank]
        runs = np.concatenate([[0], np.flatnonzero(suffixes[1:] != suffixes[:-1]) + 1])
        at = _stretches((window_ends - windows)[entries], windows[entries])[rank]
        firsts[at] = np.repeat(np.minimum.reduceat(firsts[at], runs), np.diff(np.append(runs, len(at))))
    offsets = np.concatenate([[0], np.cumsum(windows)]).astype(np.int32)
    return entry, pa.ListArray.from_arrays(pa.array(offsets), pa.array(firsts))


def look_up(group: pa.Table) -> pa.Table:
    """For each file of a part, its phrases of which something may go, with the first document of every window."""
    tables = [_unpack(packed.as_py()) for packed in group.column("packed")]
    if "window" in tables[0].column_names:
        return _look_up_windows(group, tables)
    phrases = pa.concat_tables(tables).combine_chunks()
    key, offset, doc = (phrases.column(name).to_numpy() for name in ("key", "offset", "first_doc"))
    texts = phrases.column("text").combine_chunks()
    data, ends = _bytes_and_ends(texts)
    trigger = hash_at(data, np.concatenate([[0], ends[:-1]]) + offset, GRAM)
    entry, firsts = first_documents(trigger, key, doc, texts)
    least = np.minimum.reduceat(firsts.values.to_numpy(), firsts.offsets.to_numpy()[:-1])
    goes = phrases.column("shared").to_numpy() | (least[entry] < doc)
    answers, start = [], 0
    for table in tables:
        own = start + np.flatnonzero(goes[start:start + table.num_rows])
        answers.append(_pack(pa.table({"key": key[own], "firsts": firsts.take(pa.array(entry[own]))})))
        start += table.num_rows
    return pa.table({"file": group.column("file"), "packed": pa.array(answers, pa.binary())})


def _runs(trigger: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order in which equal passages lie side by side, and where each run of them starts."""
    order = np.lexsort((window, trigger))
    is_new = np.ones(len(order), bool)
    is_new[1:] = (np.diff(trigger[order]) != 0) | (np.diff(window[order]) != 0)
    return order, np.flatnonzero(is_new)


def _look_up_windows(group: pa.Table, tables: list[pa.Table]) -> pa.Table:
    """For each file of a part, its single passages that may go, with the first document of each."""
    trigger, window, doc, shared = (column.to_numpy() for column in pa.concat_tables(tables).columns)
    order, starts = _runs(trigger, window)
    first = np.empty_like(doc)
    first[order] = np.repeat(np.minimum.reduceat(doc[order], starts), np.diff(np.append(starts, len(order))))
    goes = shared | (first < doc)
    answers, start = [], 0
    for table in tables:
        own = start + np.flatnonzero(goes[start:start + table.num_rows])
        answers.append(_pack(pa.table({"trigger": trigger[own], "window": window[own], "first": first[own]})))
        start += table.num_rows
    return pa.table({"file": group.column("file"), "packed": pa.array(answers, pa.binary())})


def _triggers_by_part(parts: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("file").to_pylist():
                phrases = Block(path).phrases
                distinct = np.unique(phrases.key, return_index=True)[1]
                triggers, counts = np.unique(phrases.trigger[distinct], return_counts=True)
                yield from _by_part(path, triggers, parts, lambda own: _pack_counts(triggers[own], counts[own]))
    return send


def _windows_by_part(path: str, block: Block, chosen: np.ndarray, least: np.ndarray, last: np.ndarray,
                     parts: int) -> Iterator[pa.RecordBatch]:
    """The passages of the chosen phrases, dealt out by their hashes to the parts from ``parts`` on."""
    for own in _slices(np.cumsum(block.phrases.windows[chosen]), SLICE_BYTES):
        windows = block.phrases.windows[chosen[own]]
        window = hash_at(block.data, _stretches(block.phrases.first[chosen[own]], windows), PASSAGE)
        trigger, first, final = (np.repeat(each, windows) for each in (block.phrases.trigger[chosen[own]], least[own], last[own]))
        order, starts = _runs(trigger, window)
        trigger, window = trigger[order][starts], window[order][starts]
        first, final = np.minimum.reduceat(first[order], starts), np.maximum.reduceat(final[order], starts)

        def pack(at: np.ndarray) -> bytes:
            return _pack(pa.table({"trigger": trigger[at], "window": window[at], "first_doc": first[at],
                                   "shared": first[at] < final[at]}))

        for sent in _by_part(path, window, parts, pack):
            yield sent.set_column(0, "part", pa.array([sent.column(0)[0].as_py() + parts], pa.int64()))


def _phrases_by_part(parts: int, often: int):
    """Phrases go to the part of their trigger. Passages at triggers with more phrases than ``often`` go to further parts."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row["file"])
                first, windows, offset, trigger, key = block.phrases
                if not len(trigger):
                    continue
                elsewhere, counts = _unpack_counts(row["packed"] or [])
                order = np.argsort(trigger, kind="stable")
                starts = np.flatnonzero(np.concatenate([[True], np.diff(trigger[order]) != 0]))
                several = np.minimum.reduceat(block.docs[order], starts) < np.maximum.reduceat(block.docs[order], starts)
                wanted = np.union1d(elsewhere, trigger[order][starts][several])
                place = np.minimum(np.searchsorted(wanted, trigger), max(0, len(wanted) - 1))
                chosen = np.flatnonzero(wanted[place] == trigger) if len(wanted) else np.empty(0, np.int64)
                chosen = chosen[np.argsort(key[chosen], kind="stable")]
                starts = np.flatnonzero(np.concatenate([[True], np.diff(key[chosen]) != 0])) if len(chosen) else chosen
                if not len(starts):
                    continue
                least = np.minimum.reduceat(block.docs[chosen], starts)
                last = np.maximum.reduceat(block.docs[chosen], starts)
                one = chosen[starts]
                frequent = np.isin(trigger[one], elsewhere[counts > often])
                if frequent.any():
                    yield from _windows_by_part(row["file"], block, one[frequent], least[frequent], last[frequent], parts)
                    one, least, last = one[~frequent], least[~frequent], last[~frequent]
                shared = least < last

                def pack(own: np.ndarray) -> bytes:
                    texts = _cut_out(block.data, first[one[own]], windows[one[own]] + PASSAGE - 1)
                    return _pack(pa.record_batch([key[one[own]], offset[one[own]].astype(np.uint8), least[own], shared[own], texts],
                                                 schema=PHRASES))

                yield from _by_part(row["file"], trigger[one], parts, pack)
    return send


def covered(block: Block, answers: list[bytes]) -> np.ndarray:
    """Which bytes of a block belong to a passage that an earlier document has."""
    begins = np.zeros(len(block.data) + 1, np.int32)
    tables = [_unpack(answer) for answer in answers]

    def look_for(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the wanted hashes are known, and where."""
        order = np.argsort(known, kind="stable")
        place = order[np.minimum(np.searchsorted(known, wanted, sorter=order), len(known) - 1)]
        found = np.flatnonzero(known[place] == wanted)
        return found, place[found]

    phrases = [table for table in tables if "firsts" in table.column_names and table.num_rows]
    if phrases:
        known = pa.concat_tables(phrases).combine_chunks()
        found, place = look_for(known.column("key").to_numpy(), block.phrases.key)
        windows, firsts = block.phrases.windows[found], known.column("firsts").combine_chunks()
        for own in _slices(np.cumsum(windows), SLICE_BYTES):
            at = _stretches(block.phrases.first[found[own]], windows[own])
            first = firsts.take(pa.array(place[own])).flatten().to_numpy()
            begins[at[first < np.repeat(block.docs[found[own]], windows[own])] + 1] = 1
    single = [table for table in tables if "window" in table.column_names and table.num_rows]
    if single:
        known = pa.concat_tables(single)
        chosen = np.flatnonzero(np.isin(block.phrases.trigger, known.column("trigger").to_numpy()))
        windows = block.phrases.windows[chosen]
        for own in _slices(np.cumsum(windows), SLICE_BYTES):
            at = _stretches(block.phrases.first[chosen[own]], windows[own])
            found, place = look_for(known.column("window").to_numpy(), hash_at(block.data, at, PASSAGE))
            earlier = known.column("first").to_numpy()[place] < np.repeat(block.docs[chosen[own]], windows[own])[found]
            begins[at[found[earlier]] + 1] = 1
    np.cumsum(begins, out=begins)
    return begins[1:] > np.concatenate([np.zeros(min(PASSAGE, len(block.data)), np.int32), begins[1:-PASSAGE]])


def _counts(marks: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of marked bytes of each text."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[ends], prepend=0)


def _readable(kept: pa.Array) -> pa.Array:
    """The texts without what is left of characters that were cut."""
    return pa.array([text.as_py().decode(errors="ignore") for text in kept], pa.string())


def _take_out(batches: Iterator[pa.RecordBatch], as_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            block = Block(row["file"])
            gone = covered(block, row["packed"] or [])
            starts = np.concatenate([[0], block.ends[:-1]])
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            inner = starts[(starts > 0) & (starts < len(gone))]
            opens[inner] = gone[inner]
            removed, lengths = _counts(gone, block.ends), block.ends - starts
            offsets = np.concatenate([[0], np.cumsum(lengths - removed)]).astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(lengths),
                                         [None, pa.py_buffer(offsets), pa.py_buffer(block.data[~gone])])
            columns = {name: block.rows.column(name) for name in block.rows.column_names} | {
                "text": kept, "n_bytes": lengths, "n_removed": removed, "n_spans": _counts(opens, block.ends)}
            for rows in pa.table(columns).to_batches(max_chunksize=1000):
                yield rows.set_column(1, "text", _readable(rows.column(1))) if as_text else rows


def without_repeats(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """Rows (doc_id, text binary, ...) without the passages that a document with a smaller doc_id has.

    A byte goes when it lies in a string of PASSAGE bytes that also starts in
    such a document; strings are judged on the texts as given. Adds n_bytes,
    n_removed and n_spans (maximal removed runs). A null text is empty. Rows that
    share a doc_id don't count as earlier than each other; a null doc_id is later
    than any other. doc_id and text are the first two columns; what follows is
    passed through. With ``as_text`` what is left is returned as a string,
    without the rest of characters that were cut.
    """
    docs = docs.withColumn("text", F.coalesce("text", F.lit("").cast("binary")))
    files = store_blocks(docs, new_work_dir(docs.sparkSession, "repeats"))
    blocks, size = files.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    parts = size // PART_BYTES + 1
    answer, sent = "file string, packed binary", "part long, file string, packed binary"

    def with_answers(answers: DataFrame) -> DataFrame:
        """Each block with the answers to it. Blocks keep a task each, however little the answers weigh."""
        asked = files.select("file", F.lit(None).cast("binary").alias("packed"))
        return (asked.union(answers).repartition(max(1, blocks), "file")
                .groupBy("file").agg(F.collect_list("packed").alias("packed")))

    triggers = dealt_files(files).mapInArrow(_triggers_by_part(parts), sent)
    shared = triggers.groupBy("part").applyInArrow(shared_triggers, answer)
    phrases = with_answers(shared).mapInArrow(_phrases_by_part(parts, OFTEN), sent)
    found = phrases.groupBy("part").applyInArrow(look_up, answer)
    kinds = {field.name: field.dataType.simpleString() for field in docs.schema} | ({"text": "string"} if as_text else {})
    schema = ", ".join(f"`{name}` {kind}" for name, kind in kinds.items())
    return with_answers(found).mapInArrow(lambda batches: _take_out(batches, as_text),
                                          f"{schema}, n_bytes long, n_removed long, n_spans long")


def removed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to earlier ones, with a digest of what is left."""
    docs = read_corpus(spark, data_dir).select("doc_id", F.col("text").cast("binary").alias("text"))
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                        F.sha2("text", 256).alias("kept_sha256"))


def documents_without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with their own columns and the repeated passages taken out of their texts.

    What is left of a character that was cut goes too. A null text becomes empty,
    and ``n_chars`` follows the text.
    """
    others = [name for name in docs.columns if name != "text"]
    cleaned = without_repeats(docs.select("doc_id", F.col("text").cast("binary").alias("text"),
                                          F.struct(*others).alias("doc")), as_text=True)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(
        [changed.get(name, F.col("doc")[name] if name in others else None).alias(name) for name in docs.columns])
