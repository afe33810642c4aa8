"""Corpus operators against brute force on small made-up texts, odd rows included: nulls, empty and long texts, repeats."""

import base64
import hashlib
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from climetrics.llm import bpe, mixing, page_text, quality_rules, repeats, resampling, simhash, token_shards, warc, winnowing
from climetrics.llm.components import components

SCHEMA = "doc_id long, text string, source string, size string, n_chars long, doc string"
WORDS = [a + b for a in ("ka", "lo", "mi", "te", "ru", "so", "né") for b in ("n", "ra", "st", "vel", "x", "mo", "ß")]


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    shared = prose(1, 40)
    near = prose(2, 300)
    return {
        0: near, 1: near + " end", 2: near, 3: None, 4: "", 5: " \n\t ", 6: "a", 7: prose(3, 80) + shared + prose(4, 70),
        8: prose(5, 90) + " " + shared + "  " + prose(6, 60), 9: "x" * 5000, 10: "x" * 4000 + "y", 11: prose(7, 4000),
        12: "line one\nline one\n\nline one\n" + prose(8, 60), 13: "### $$ " * 40 + prose(9, 60), 14: "日本語のテキスト" * 20,
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns other than doc_id and text have names that the operators use themselves."""
    rows = [(i, text, [None, "a", "b", "é"][i % 4], "s", len(text or ""), "d") for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd_docs(docs):
    """Repeated rows, and rows without an id."""
    return docs.union(docs.where("doc_id < 9")).union(docs.where("doc_id < 2").withColumn("doc_id", F.lit(None).cast("long")))


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_bpe_round_trip_and_safe_cuts(docs, texts):
    rows = by_id(bpe.with_token_ids(docs).withColumn("back", bpe.bpe_decoder(docs.sparkSession)(F.col("token_ids"))))
    encoding = bpe._encoding(open(bpe.rank_file(), "rb").read())
    for i, text in texts.items():
        assert rows[i]["back"] == (text or "").encode()
        assert np.frombuffer(rows[i]["token_ids"], "<u4").tolist() == encoding.encode_ordinary(text or "")
    text = "  It's  12\n\n three...  \t x's" * 50
    parts = list(bpe.pieces(text, 7))
    assert len(parts) > 50 and "".join(parts) == text
    assert [i for part in parts for i in encoding.encode_ordinary(part)] == encoding.encode_ordinary(text)


def test_shards_hold_the_ids_of_the_tokenizer(docs, texts, scratch):
    source = open(token_shards.tokenizer_file(), encoding="utf-8").read()
    shared = token_shards.train_dictionary(docs, source)
    rows = by_id(token_shards.read_shards(token_shards.write_shards(docs, scratch, source, shared), shared))
    tokenizer, start = token_shards.WordEncoder(source).tokenizer, 0
    for i, text in sorted(texts.items()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert tuple(rows[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_word_encoder_equals_whole_texts():
    encoder = token_shards.WordEncoder(open(token_shards.tokenizer_file(), encoding="utf-8").read())
    odd = ["", " ", "   a  b   c ", "a\n b\n  c", " x", "\t\t y's 12,5", "é ß 日本 <|endoftext|> z", "a" * 300 + " b"]
    signs = [" ", " ", "\n", "\t", "\u00a0", "\u3000", "\x1c", "\x85", "a", "b", "'s", "12", ",", "é", "日", "\u0120", "\x00"]
    pick = random.Random(1)
    odd += ["".join(pick.choices(signs, k=pick.randrange(12))) for _ in range(5000)]
    whole = encoder.tokenizer.encode_batch(odd, add_special_tokens=False)
    assert encoder.encode(odd) == [np.array(one.ids, encoder.kind).tobytes() for one in whole]


def slow_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(gram, 42) for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, texts, monkeypatch):
    prints = {i: slow_fingerprint(text) for i, text in texts.items()}
    rows = by_id(simhash.near_duplicate_groups(docs))
    assert {i: row["fingerprint"] % (1 << 64) for i, row in rows.items()} == prints
    assert rows[2]["component_id"] == 0 and rows[5]["component_id"] == 3
    monkeypatch.setattr(simhash, "SLICE_BYTES", 100)
    assert simhash.simhash(texts[11].encode()) == prints[11]


def test_near_links_find_every_pair_within_two_bits(spark):
    pick = random.Random(3)
    values = {pick.getrandbits(64) for _ in range(40)}
    values |= {value ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)) for value in list(values) for _ in range(3)}
    signed = [value - (1 << 64) if value >> 63 else value for value in values]
    roots = dict(components(simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))).collect())
    same = {v: {v} for v in signed}
    for a in signed:
        for b in signed:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2 and same[a] is not same[b]:
                same[a] |= same[b]
                for v in same[b]:
                    same[v] = same[a]
    assert {v: roots.get(v, v) for v in signed} == {v: min(same[v]) for v in signed}


def test_long_chain_is_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {row["root"] for row in components(chain).collect()} == {0}


def test_repeats_equal_brute_force(docs, texts, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(repeats, "PART_BYTES", 6000)
    rows, seen = by_id(repeats.without_repeats(docs.select("doc_id", F.col("text").cast("binary").alias("text")))), set()
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        own = [data[at:at + 50] for at in range(len(data) - 49)]
        gone = {at + k for at, passage in enumerate(own) if passage in seen for k in range(50)}
        seen |= set(own)
        assert bytes(rows[i]["text"]) == bytes(b for at, b in enumerate(data) if at not in gone)
        assert (rows[i]["n_bytes"], rows[i]["n_removed"]) == (len(data), len(gone))
        assert rows[i]["n_spans"] == sum(at - 1 not in gone for at in gone)


def test_line_in_many_documents_fills_no_part(spark, monkeypatch):
    line, look_up = prose(900, 12), repeats.look_up
    texts = {i: f"{prose(1000 + i, 12)} {line} {prose(2000 + i, 12)}" for i in range(400)}

    def few_phrases(group):
        tables = [repeats._unpack(packed.as_py()) for packed in group.column("packed")]
        assert sum(table.num_rows for table in tables if "text" in table.column_names) < 200
        return look_up(group)

    monkeypatch.setattr(repeats, "BLOCK_BYTES", 8000)
    monkeypatch.setattr(repeats, "PART_BYTES", 8000)
    monkeypatch.setattr(repeats, "OFTEN", 50, raising=False)
    monkeypatch.setattr(repeats, "look_up", few_phrases)
    docs = spark.createDataFrame([(i, bytearray(text.encode())) for i, text in texts.items()], "doc_id long, text binary")
    rows, seen = by_id(repeats.without_repeats(docs)), set()
    for i, text in texts.items():
        data = text.encode()
        own = [data[at:at + 50] for at in range(len(data) - 49)]
        gone = {at + k for at, passage in enumerate(own) if passage in seen for k in range(50)}
        seen |= set(own)
        assert bytes(rows[i]["text"]) == bytes(b for at, b in enumerate(data) if at not in gone)


def test_mix_spends_each_budget_exactly(docs):
    sized = mixing.materialize(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    rows = mixing.mix(sized, mixing.mixing_plan(sized)).toPandas()
    rows["taken"] = rows["epochs"] * rows["size"] + rows["part"]
    for _, own in rows.groupby("source", dropna=False):
        assert own["taken"].sum() == round(own["target"].iloc[0])
        assert (own["taken"] <= 3 * own["size"]).all()
    copies = mixing.mixed_documents(docs)
    assert copies.columns == docs.columns
    assert copies.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == rows["taken"].sum()


def test_source_targets_share_what_capped_sources_leave(spark):
    sizes = {"a": 10, "b": 500, "c": 20, None: 470}
    targets = {row["source"]: row["target"] for row in
               mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    assert targets == {"a": 30, "c": 60, "b": pytest.approx(910 * 2 / 3), None: pytest.approx(910 / 3)}


def slow_measures(text):
    words, lines = (text or "").split(), [line for line in (text or "").split("\n") if line.split()]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))


def test_quality_measures_and_learned_rule(spark, docs, texts):
    rows = by_id(quality_rules.with_measures(docs.where("doc_id <> 11")))
    for i, row in rows.items():
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == slow_measures(texts[i])
    good = [(i, prose(i, 90)) for i in range(100, 220)]
    bad = [(i, prose(i, 90).replace(" ", " | ")) for i in range(220, 300)]
    labelled = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = labelled.select("doc_id", (F.col("doc_id") < 220).cast("int").alias("quality"))
    kept = quality_rules.documents_of_quality(labelled, labels)
    assert {row["doc_id"] for row in kept.collect()} == {i for i, _ in good}
    assert quality_rules.rules_from_labels(labelled, labels.where("false")) == []


def test_winnowing_marks_keep_the_guarantee(docs, texts):
    rows = by_id(winnowing.edited_fingerprints(docs))
    order = sorted(texts, reverse=True)
    for i, following in zip(order, order[1:] + order[:1]):
        text, other = texts[i] or "", texts[following] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[0]["fingerprint"] == rows[2]["fingerprint"] and rows[3]["near_next"] == 1 - bool(texts[2])
    passage = prose(50, winnowing.GUARANTEED_WORDS)
    two = docs.sparkSession.createDataFrame([(1, f"{prose(51, 60)} {passage} {prose(52, 9)}"), (2, f"{passage} {prose(53, 80)}")], "doc_id long, text string")
    left, right = (set(row["hashes"]) for row in winnowing.with_marks(two, "text", "marks").select(winnowing.mark_hashes("marks").alias("hashes")).collect())
    assert left & right


def test_winnowing_finds_passages_in_text_without_spaces(spark):
    def signs(seed, length):
        return "".join(map(chr, random.Random(seed).choices(range(0x4E00, 0x9000), k=length)))
    passage = signs(1, 17)
    rows = [(at, signs(at + 2, at) + passage + signs(at + 50, 30)) for at in range(20)]
    marked = winnowing.with_marks(spark.createDataFrame(rows, "doc_id long, text string"), "text", "marks")
    first, *others = (set(row["hashes"]) for row in marked.select(winnowing.mark_hashes("marks").alias("hashes")).collect())
    assert all(first & other for other in others)


def test_archives_return_chunks_with_running_digests(spark, scratch, monkeypatch):
    payloads = {1: b"abc" * 1000, 2: b"abc" * 1000, 3: None, 4: b"", 5: b"\xff\r\n\r\nWARC/1.1\r\n"}
    records = spark.createDataFrame([(i, f"http://h/{i} x", p and bytearray(p)) for i, p in payloads.items()], "record_id long, url string, payload binary")
    files = [row["file"] for row in warc.write_archives(records, scratch).collect()]
    chunks = [row for file in files for row in warc.archive_chunks(file, 700)]
    for i, full in {2: payloads[2], 4: b"", 5: payloads[5]}.items():
        own = [row for row in chunks if row["record_id"] == i]
        assert b"".join(row["data"] for row in own) == full and own[-1]["is_last"] and own[0]["record_type"] == "response"
        assert own[-1]["digest"] == own[-1]["declared_digest"] == base64.b32encode(hashlib.sha1(full).digest()).decode()
    assert {row["record_id"]: row["refers_to"] for row in chunks if row["record_type"] == "revisit"} == {1: 2, 3: 4}


def test_wrapper_finds_content_without_an_article_element(spark):
    def page(n):
        notes = "<p class='note'>Only here</p>" if n % 2 else ""
        body = "".join(f"<p>{prose(100 * n + k, 20)}</p>" for k in range(3 + n % 3))
        return (f"<html><head><title>t</title></head><body><div class=menu><a>Home</a></div><div id=top>Our site</div>{notes}"
                f"<div id=text><h2>Title {n} &amp; more</h2>{body}</div><footer>{n}</footer></body></html>")
    pages = spark.createDataFrame([(n, f"http://h.example/{n}", page(n)) for n in range(12)] + [(12, None, None), (13, "x", "")], "page_id long, url string, html string")
    rows = {row["page_id"]: row["text"] for row in page_text.with_main_text(pages).collect()}
    for n in range(12):
        assert rows[n] == "\n\n".join([f"Title {n} & more"] + [prose(100 * n + k, 20) for k in range(3 + n % 3)])
    assert rows[12] == rows[13] == ""


def test_article_keeps_all_its_blocks(spark):
    def page(n):
        items = "".join(f"<li>{prose(10 * n + k, 30)}</li>" for k in range(5))
        return f"<body><p>Site</p><article><h1>Title {n}</h1><p>Lead {n}</p><div class=body><ul>{items}</ul></div></article></body>"
    pages = spark.createDataFrame([(n, f"http://h.example/{n}", page(n)) for n in range(9)], "page_id long, url string, html string")
    for row in page_text.with_main_text(pages).collect():
        n = row["page_id"]
        assert row["text"].split("\n\n") == [f"Title {n}", f"Lead {n}"] + [prose(10 * n + k, 30) for k in range(5)]


@pytest.mark.parametrize("page, text", [
    ("<div class='layout has-sidebar'><p>Text of the page</p><div class=sidebar>Aside</div></div>", "Text of the page"),
    ("<div class=sidebar><article class='post category-social'>Body</article></div>", "Body"),
    ("<article><h2 id=search-results>Head</h2><section id=related-work>Body</section><div class=share-buttons>Send</div></article>", "Head|Body"),
    ("<form><nav><a>A menu that is longer than the text</a></nav><p>Body</p></form>", "Body"),
])
def test_elements_that_hold_the_text_stay(page, text):
    assert [part for _, part in page_text.blocks(page)] == text.split("|")


def test_rare_layout_of_a_host_has_its_own_wrapper(spark):
    def page(n):
        if n % 40:
            return f"<body><div id=text><p>{prose(n, 30)}</p></div></body>"
        return f"<body><div id=text><p>Summary {n}</p></div><div id=legal>All rights reserved</div><div id=more>{prose(n, 30)}</div></body>"
    pages = spark.createDataFrame([(n, f"http://h.example/{n}", page(n)) for n in range(200)], "page_id long, url string, html string")
    for row in page_text.with_main_text(pages).collect():
        n = row["page_id"]
        assert row["text"] == (prose(n, 30) if n % 40 else f"Summary {n}\n\n{prose(n, 30)}")


def test_resampling_prefers_the_wanted_kind(spark):
    rows = [(i, prose(i, 60) if i % 4 else " ".join(f"zz{k % 7}" for k in range(i, i + 60))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    judged = docs.where("doc_id < 120").select("doc_id", (F.col("doc_id") % 4 != 0).alias("wanted"))
    for training_rows in (resampling.TRAINING_ROWS, 45):
        drawn = resampling.resample(docs, judged, training_rows=training_rows)
        found = {row["doc_id"] for row in drawn.collect()}
        assert len(found) == 150 and sum(i % 4 == 0 for i in found) <= 3
    keys = spark.createDataFrame([(float(v),) for v in [1, 5, 5, 5, 9, -2, 1e9]], "k double")
    assert sorted(row[0] for row in resampling.largest(keys, "k", 3).collect()) == [5, 5, 5, 9, 1e9]


def test_odd_rows_pass_every_document_operator(odd_docs):
    empty = odd_docs.where("false")
    for docs in (odd_docs, empty):
        labels = docs.select("doc_id", F.lit(1).alias("quality"))
        for stage in (simhash.first_of_each_group, repeats.documents_without_repeats, mixing.mixed_documents,
                      lambda rows: quality_rules.documents_of_quality(rows, labels)):
            assert stage(docs).select(docs.columns).count() >= 0
        for stage in (winnowing.edited_fingerprints, bpe.with_token_ids):
            assert stage(docs).count() == docs.count()
