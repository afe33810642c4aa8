"""Near-duplicates among embeddings, found by navigable small-world graphs.

Distinct vectors are dealt out to shards by a hash. Each shard is a graph of its own,
stored in a file, with a beam that an audit against a full comparison has
approved. Then every vector is searched for in every shard. What a search finds
counts only if the cosine in double precision is high enough.

A shard has 32 times the square root of the number of vectors. So the number of
searches through a whole shard grows in proportion to the vectors, and a thousand
million of them need a thousand shards of some 400 MB for 64 dimensions.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climetrics.llm.components import components
from climetrics.llm.files import commit_manifest, create_file, open_stream
from climetrics.llm.text import read_corpus
from climetrics.llm.vector_graph import Graph, audited_beam, unit_vectors
from climetrics.session import materialize, new_work_dir

LEAST_COSINE = 0.9
RECALL = 0.97
SHARD_FACTOR = 32
SEARCH_TASKS = 10_000
# Single precision finds pairs down to so much less than the wanted cosine; double precision decides.
MARGIN = 1e-5
PAIRS_AT_ONCE = 1 << 14


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _store_graphs(folder: str, least: float, recall: float):
    """Build a graph for the rows (id, copies, vector) of a partition, one for each number of dimensions."""
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_size: dict[int, list[tuple[np.ndarray, ...]]] = {}
        for batch in batches:
            vectors = batch.column(2)
            sizes = vectors.value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                own = batch.filter(pa.array(sizes == size))
                by_size.setdefault(size, []).append((own.column(0).to_numpy(), own.column(1).to_numpy(),
                                                     own.column(2).flatten().to_numpy().reshape(-1, size)))
        for size, parts in by_size.items():
            ids, copies, vectors = (np.concatenate(part) for part in zip(*parts))
            order = np.random.default_rng(0).permutation(np.argsort(ids))
            exact = unit_vectors(vectors[order])
            graph = Graph.build(exact.astype(np.float32))
            packed = io.BytesIO()
            np.savez(packed, ids=ids[order], copies=copies[order], vectors=exact, beam=audited_beam(graph, least, recall),
                     **{f"layer{level}": links for level, links in enumerate(graph.layers)})
            path, out = create_file(folder, ".graph")
            with out:
                out.write(packed.getbuffer())
            yield pa.RecordBatch.from_pydict({"size": [size], "file": [path]})
    return store


class Shard:
    """A stored graph with the ids and number of copies of its vectors."""

    def __init__(self, path: str):
        with open_stream(path) as source, np.load(io.BytesIO(source.read())) as stored:
            self.ids, self.copies, self.vectors, self.beam = (stored[name] for name in ("ids", "copies", "vectors", "beam"))
            layers = [stored[f"layer{level}"] for level in range(len(stored.files) - 4)]
        self.graph = Graph(self.vectors.astype(np.float32), layers)


def _joined(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots of all nodes after linking the pairs (a, b). The root of a group is its first node."""
    while len(a):
        a, b = roots[a], roots[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (further := roots[roots])).any():
            roots = further
    return roots


def links_between(asking: Shard, asked: Shard, least: float) -> pa.RecordBatch:
    """Rows (id, root, links): near vectors of each one that asks, copies counted, and groups that the links join.

    Every vector with a link in the other shard, and every one that is linked to
    from there, points to the first of its group, so rows don't grow with the pairs.
    """
    size, same = len(asking.ids), np.array_equal(asking.ids, asked.ids)
    roots, links = np.arange(size + len(asked.ids)), np.zeros(size, np.int64)
    for query, node in asked.graph.within(asking.graph.vectors, least - MARGIN, int(asked.beam)):
        for low in range(0, len(query), PAIRS_AT_ONCE):
            a, b = query[low:low + PAIRS_AT_ONCE], node[low:low + PAIRS_AT_ONCE]
            near = np.einsum("nd,nd->n", asking.vectors[a], asked.vectors[b]) >= least
            if same:
                near &= a != b
            a, b = a[near], b[near]
            np.add.at(links, a, asked.copies[b])
            roots = _joined(roots, a, b + size)
    ids, links = np.concatenate([asking.ids, asked.ids]), np.concatenate([links, np.zeros(len(asked.ids), np.int64)])
    told = np.flatnonzero((links > 0) | (roots != np.arange(len(roots))))
    return pa.RecordBatch.from_arrays([pa.array(ids[told]), pa.array(ids[roots[told]]), pa.array(links[told])], ["id", "root", "links"])


def _search(pairs: list[tuple[str, str]], least: float):
    """Search the vectors of one file in the graph of another, for each pair of files that a row numbers."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, asked = None, None
        for batch in batches:
            for number in batch.column(0).to_pylist():
                if pairs[number][0] != path:
                    path = pairs[number][0]
                    asked = Shard(path)
                yield links_between(Shard(pairs[number][1]), asked, least)
    return search


def near_vector_groups(vectors: DataFrame, least: float = LEAST_COSINE, recall: float = RECALL) -> DataFrame:
    """Rows (vec_id, n_links, component_id, kept), one for each row (vec_id, embedding, ...).

    n_links counts the other rows with a cosine of at least ``least``; component_id is the
    smallest vec_id that links lead to, the row's own included; the row with that id
    is kept. Copies are searched for once, however many there are. Vectors that are null
    or zero, or hold a null or non-finite component, have no links, and vectors link
    only with those of as many dimensions. Rows without a vec_id are linked only through
    equal vectors that have one.
    """
    spark = vectors.sparkSession
    vector = F.col("embedding").cast("array<double>")
    marked = vectors.select("vec_id", F.when(_usable(vector), vector).alias("vector")).withColumn(
        "digest", F.unhex(F.md5(F.col("vector").cast("string"))))
    usable = marked.where("vector IS NOT NULL")
    shards = max(1, round(math.sqrt(usable.count()) / SHARD_FACTOR))
    copies = usable.groupBy("digest").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = (usable.groupBy("digest").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"),
                                             F.first("vector").alias("vector"))
                .where("first_id IS NOT NULL")
                .withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int")))
    folder = new_work_dir(spark, "graphs")
    graphs = commit_manifest(distinct.repartitionById(shards, "shard").select("first_id", "copies", "vector")
                             .mapInArrow(_store_graphs(folder, least, recall), "size long, file string"), folder)
    files = [tuple(row) for row in graphs.orderBy("file").collect()]
    pairs = [(asked, asking) for size, asked in files for other, asking in files if size == other]
    found = materialize(spark.range(0, len(pairs), 1, max(1, min(len(pairs), SEARCH_TASKS)))
                        .mapInArrow(_search(pairs, least), "id long, root long, links long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    told = (copies.join(links, F.expr("first_id = id"), "left").join(roots, F.expr("first_id = node"), "left")
            .select(F.col("digest").alias("own"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("root", "first_id").alias("component_id")))
    return marked.join(told, F.expr("digest = own"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_vector_groups(read_corpus(spark, data_dir, "embeddings"))
