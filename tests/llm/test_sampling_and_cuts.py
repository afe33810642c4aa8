"""Target resampling, fill-in-the-middle and embedding groups against brute force on small made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from climetrics.llm import embedding_groups, fill_in_middle, target_sampling, vector_graph
from climetrics.llm.class_ranks import ClassRanks

TEXTS = [None, "", "\n", " \n\n a", "One line", "ends\n", "a\nb\n\nc", "x <P> y\nz\n", "é\n日本語\nß" * 9, "Abc, 12 d'E_f-GH " * 40,
         "two words\r\nand more\t\n" * 30, "ünï ABC abc 1a2 " * 25, "tie word " * 20, "tie word " * 20, "a" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns beside doc_id and text have names that the operators use themselves."""
    return spark.createDataFrame([(i, text, i, "x", 1) for i, text in enumerate(TEXTS)],
                                 "doc_id long, text string, rank long, found string, score int").repartition(3)


def buckets(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    runs = [" ".join(words[at:at + k]) for k in (1, 2, 3) for at in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]


def slow_sample(texts, target, percent):
    """(n_features, weight, score, rank) by id."""
    corpus, wanted = Counter(b for t in texts.values() for b in buckets(t)[1]), Counter(b for t in target for b in buckets(t)[1])
    total, other = corpus.total() + 10000, wanted.total() + 10000
    rows, able = {}, []
    for i, text in texts.items():
        words, found = buckets(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * total / ((corpus[b] + 1) * other))) for b in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [len(found), weight, score, None]
        able += [(-score, i)] * (words >= 20)
    for rank, (_, i) in enumerate(sorted(able)[:len(able) * percent // 100], 1):
        rows[i][3] = rank
    return {i: tuple(row) for i, row in rows.items()}


@pytest.mark.parametrize("percent", [0, 40, 100])
def test_target_sample_equals_brute_force(spark, docs, monkeypatch, percent):
    monkeypatch.setattr(target_sampling, "SLICE_BYTES", 40)
    target = [None, "", "abc 1a2, more words", "two words and more"]
    drawn = target_sampling.resample_towards(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert {row[0]: tuple(row[1:]) for row in drawn.collect()} == slow_sample(dict(enumerate(TEXTS)), target, percent)


def test_target_sample_of_odd_rows(docs):
    twice = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    rows = target_sampling.resample_towards(twice, docs.where("false"), 50).collect()
    ranks = sorted(row["rank"] for row in rows if row["rank"])
    assert len(rows) == 3 * len(TEXTS) and ranks == [*range(1, len(ranks) + 1)] and ranks
    assert target_sampling.resample_towards(docs.where("false"), docs).count() == 0


def test_limit_is_found_by_widening_the_bracket(spark):
    pick = random.Random(2)
    scores = [pick.choice([5, 5, 5, pick.randrange(-10**6, 10**6)]) for _ in range(3000)]
    rows = spark.createDataFrame([(score,) for score in scores], "score long").repartition(4)
    for count in (1, 700, 1500, 2999, 3000, 9999):
        found = target_sampling.lowest_drawn(rows, count, accuracy=50)
        assert found == sorted(scores, reverse=True)[min(count, 3000) - 1]


def slow_example(i, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = [int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[8 * k:8 * k + 8], 16) for k in range(4)]
    low, high = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_brute_force_and_can_be_undone(docs, monkeypatch):
    monkeypatch.setattr(fill_in_middle, "SLICE_BYTES", 300)
    more = docs.union(docs.withColumn("doc_id", F.col("doc_id") + 100))
    made = fill_in_middle.with_middle_last(more).withColumn("back", fill_in_middle.restored(F.col("text"), F.col("form"))).collect()
    assert len(made) == 2 * len(TEXTS) and {row["form"] for row in made} == {"plain", "psm", "spm"}
    for row in made:
        text = TEXTS[row["doc_id"] % 100]
        assert tuple(row[1:6]) == slow_example(row["doc_id"], text)
        assert row["back"] == (text or "")


def test_word_cuts_keep_words_whole(docs):
    made = fill_in_middle.with_middle_last(docs, "word", seed=3)
    for row in made.withColumn("back", fill_in_middle.restored(F.col("text"), F.col("form"))).collect():
        text = TEXTS[row["doc_id"]] or ""
        assert row["back"] == text and row["n"] == len(re.findall(r"\s*\S+\s|\s*\S+\Z|\s+\Z", text, re.A))
        if row["prefix_chars"]:
            assert row["prefix_chars"] == len(text) or text[row["prefix_chars"] - 1].isspace()
    assert {row["form"] for row in fill_in_middle.with_middle_last(docs, percent=0).collect()} == {"plain"}
    assert fill_in_middle.with_middle_last(docs.where("false")).count() == 0


def test_class_ranks_equal_counts():
    classes = np.random.default_rng(1).integers(0, 6, 1000).astype(np.uint8)
    ranks, places = ClassRanks(classes, 3), np.arange(1001)
    for one in range(6):
        assert (ranks.rank(one, places) == np.concatenate([[0], np.cumsum(classes == one)])).all()
    both = np.flatnonzero((classes == 2) | (classes == 5)) + 1
    assert (ranks.locate((2, 5), np.arange(1, len(both) + 1), 0 * both, 0 * both + 1000) == both).all()


def made_vectors():
    """Groups of near vectors of several sizes, copies, unrelated ones, and rows that link with nothing."""
    noise = np.random.default_rng(4)
    centres = noise.standard_normal((40, 16))
    near = [centre + 0.1 * noise.standard_normal(16) for at, centre in enumerate(centres) for _ in range(at)]
    rows = [list(map(float, vector)) for vector in [*near, *noise.standard_normal((300, 16))]]
    rows += [rows[5]] * 30 + [[2 * x for x in rows[5]], [1e200 * x for x in rows[6]]]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [math.nan] * 16, [math.inf] + [0.0] * 15, [1.0, 2.0], [1.0, 2.1], [3.0]]
    rows += odd
    random.Random(3).shuffle(rows)
    return rows


def test_embedding_groups_equal_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(embedding_groups, "SHARD_FACTOR", 12)
    rows = made_vectors()
    valid = [i for i, v in enumerate(rows) if v and None not in v and all(map(math.isfinite, v)) and any(v)]
    linked = {i: set() for i in range(len(rows))}
    for a in valid:
        for b in valid:
            if a != b and len(rows[a]) == len(rows[b]):
                x, y = (np.array(rows[i]) / max(map(abs, rows[i])) for i in (a, b))
                if x @ y / math.sqrt(x @ x * (y @ y)) >= 0.9:
                    linked[a].add(b)
    group = list(range(len(rows)))
    for _ in rows:
        group = [min([group[i], *(group[j] for j in linked[i])]) for i in range(len(rows))]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>").withColumn("links", F.lit(1))
    found = {row["vec_id"]: row for row in embedding_groups.near_vector_groups(table).collect()}
    assert len(found) == len(rows)
    right = [found[i]["n_links"] == len(linked[i]) and found[i]["component_id"] == group[i] for i in found]
    assert np.mean(right) > 0.97
    total = sum(map(len, linked.values()))
    assert 0.97 * total <= sum(row["n_links"] for row in found.values()) <= total
    assert all(row["kept"] == (row["component_id"] == i) for i, row in found.items())
    assert embedding_groups.near_vector_groups(table.where("false")).count() == 0


def test_beam_widens_until_the_audit_passes(monkeypatch):
    vectors = vector_graph.unit_vectors(np.random.default_rng(2).standard_normal((2000, 24))).astype(np.float32)
    graph = vector_graph.Graph.build(vectors)
    beam = vector_graph.audited_beam(graph, 0.8, 1.0, beam=1)
    assert beam > 1
    weak = vector_graph.Graph(vectors, [np.full_like(graph.layers[0], -1)])
    assert vector_graph.audited_beam(weak, 0.8, 0.9) >= len(vectors)
