"""Approximate nearest neighbours by NN-descent and greedy graph search.

A graph links every vector to close ones. It starts from blocks of vectors that
random directions place side by side, and improves by joins: a neighbour of a
neighbour is likely a neighbour. Each round sends every vector to the nodes
that it is linked with, compares what meets there, and keeps the best links.
Queries walk the graph greedily: from a few entry points, the links of the
nearest nodes not yet followed are followed, some at a time, until all of the
best nodes found are. Nodes that nearer ones push out are never followed.

Equal vectors are one node, so a crowd of copies takes one place in the graph
and comes back whole in the answers. Vectors travel in half precision; the
answers are compared in double precision on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.llm.storage import stored

LINKS = 24                # links kept for each node
BLOCK = 256               # vectors compared at the start
STARTS = 3                # orders from which blocks are cut
ROUNDS = 8
BEAM = 384                # nodes that a query keeps
WAVE = 128                # nodes whose links a query follows in one step
ENTRIES = 32
MOST_STEPS = 12


def clean_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``vec`` (array of double) of the rows that have a direction.

    Left out are null ids, null or empty vectors, vectors with null or
    non-finite components, zero vectors, and those of another length than most.
    """
    vec = F.col("embedding").cast("array<double>")
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), vec.alias("vec")).where("vec_id is not null")
    good = F.forall("vec", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = rows.where((F.size("vec") > 0) & good & F.exists("vec", lambda x: x != 0))
    width = rows.groupBy(F.size("vec").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return rows.where(F.size("vec") == (width["width"] if width else 0))


def _unit(vectors) -> np.ndarray:
    x = np.stack(vectors).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Half-precision unit vectors and their places in a few random orders."""
    for pdf in batches:
        if len(pdf):
            x = _unit(pdf["vec"])
            rng = np.random.default_rng(3)
            places = []
            for _ in range(STARTS):
                side = x @ rng.standard_normal((x.shape[1], 12)).astype(np.float32)
                # Vectors on the same side of many directions come close together in this order.
                places.append((side[:, :11] > 0) @ (1 << np.arange(10, -1, -1)) + 1 / (1 + np.exp(-side[:, 11])))
            yield pd.DataFrame({"node": pdf["node"], "x": [v.tobytes() for v in x.astype(np.float16)],
                                "places": list(np.column_stack(places).astype(np.float64))})


def _best_pairs(ids: np.ndarray, x: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    near = x @ x.T
    near[ids[:, None] == ids[None, :]] = -2
    k = min(most, len(ids) - 1)
    best = np.argpartition(-near, k - 1, axis=1)[:, :k]
    rows = np.repeat(np.arange(len(ids)), k)
    return ids[rows], ids[best.ravel()], near[rows, best.ravel()]


def _frame(found: list[tuple]) -> pd.DataFrame:
    a, b, near = (np.concatenate(c) for c in zip(*found))
    keep = near > -2
    return pd.DataFrame({"a": a[keep], "b": b[keep], "near": near[keep]})


def _vectors(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float16).reshape(len(column), -1).astype(np.float32)


def _block_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        ids, x = pdf["node"].to_numpy(), _vectors(pdf["x"]) if len(pdf) else None
        found = [_best_pairs(ids[i:i + BLOCK], x[i:i + BLOCK], LINKS) for i in range(0, len(ids), BLOCK)
                 if len(ids[i:i + BLOCK]) > 1]
        if found:
            yield _frame(found)


def _met(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the vectors that meet at each node; rows come sorted by ``at``."""
    rest = None
    for pdf in batches:
        pdf = pdf if rest is None else pd.concat([rest, pdf])
        at = pdf["at"].to_numpy()
        if not len(at):
            continue
        cut = int(np.searchsorted(at, at[-1]))
        rest = pdf.iloc[cut:]
        if cut:
            yield from _compared(at[:cut], pdf.iloc[:cut])
    if rest is not None and len(rest):
        yield from _compared(rest["at"].to_numpy(), rest)


def _compared(at: np.ndarray, pdf: pd.DataFrame) -> Iterator[pd.DataFrame]:
    ids, x = pdf["node"].to_numpy(), _vectors(pdf["x"])
    bounds = np.append(np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])), len(at))
    found = [_best_pairs(ids[s:e], x[s:e], 6) for s, e in zip(bounds[:-1], bounds[1:]) if e - s > 1]
    if found:
        yield _frame(found)


def _top(links: DataFrame, by: str, most: int) -> DataFrame:
    order = Window.partitionBy(by).orderBy(F.desc("near"), "a", "b")
    return links.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most).drop("_rank")


def _improved(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """The links after one round in which neighbours of neighbours meet."""
    # A popular node hears from its closest admirers only, which bounds what meets anywhere.
    ends = links.select(F.col("a").alias("at"), F.col("b").alias("node")).union(
        _top(links, "b", LINKS).select(F.col("b").alias("at"), F.col("a").alias("node"))).distinct()
    ends = ends.union(nodes.select(F.col("node").alias("at"), "node"))
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = ends.join(nodes.select("node", "x"), "node").repartition(parts, "at").sortWithinPartitions("at")
    better = sent.select("at", "node", "x").mapInPandas(_met, "a long, b long, near float")
    return stored(_top(links.union(better).groupBy("a", "b").agg(F.max("near").alias("near")), "a", LINKS), "graph")


def build_graph(nodes: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Links ``a`` -> ``b`` of similarity ``near`` between ``nodes`` (``node``, ``x``, ``places``)."""
    spark = nodes.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = "a long, b long, near float"
    links = None
    for i in range(STARTS):
        ordered = nodes.select("node", "x", nodes["places"][i].alias("place")).repartitionByRange(
            parts, "place").sortWithinPartitions("place", "node")
        found = ordered.select("node", "x").mapInPandas(_block_links, schema)
        links = found if links is None else links.union(found)
    links = stored(_top(links.distinct(), "a", LINKS), "graph")
    for _ in range(rounds):
        links = _improved(links, nodes)
    return links


def search_graph(links: DataFrame, nodes: DataFrame, queries: DataFrame, beam: int = BEAM,
                 wave: int = WAVE) -> DataFrame:
    """The nodes that greedy search finds for ``queries`` (``query``, ``x``): ``query``, ``node``, ``near``."""
    both = links.select("a", "b").union(_top(links, "b", LINKS).select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.distinct(), "graph")
    vectors = nodes.select("node", "x")

    @F.pandas_udf("float")
    def nearness(q: pd.Series, x: pd.Series) -> pd.Series:
        return pd.Series(np.einsum("ij,ij->i", _vectors(q), _vectors(x)) if len(q) else np.empty(0, np.float32))

    def scored(pairs: DataFrame) -> DataFrame:
        return pairs.join(vectors, "node").join(queries.withColumnRenamed("x", "q"), "query").select(
            "query", "node", nearness("q", "x").alias("near"))

    # A fixed number of entry points; vectors that are nodes themselves also start from there.
    entries = nodes.select("node").orderBy(F.xxhash64("node")).limit(ENTRIES)
    own = queries.join(vectors, "x").select("query", "node")
    best = scored(queries.select("query").crossJoin(F.broadcast(entries)).union(own).distinct()).withColumn(
        "open", F.lit(True))
    order = Window.partitionBy("query").orderBy(F.desc("near"), "node")
    opened = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for _ in range(MOST_STEPS):
        best = stored(best.groupBy("query", "node").agg(F.max("near").alias("near"), F.min("open").alias("open"))
                      .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= beam).drop("_rank")
                      .withColumn("next", F.col("open") & (F.count_if("open").over(opened) <= wave)), "beam")
        front = best.where("next")
        if front.isEmpty():
            break
        reached = (front.select("query", F.col("node").alias("a")).join(both, "a")
                   .select("query", F.col("b").alias("node")).distinct()
                   .join(best.select("query", "node"), ["query", "node"], "left_anti"))
        best = best.select("query", "node", "near", F.expr("open and not next").alias("open")).union(
            scored(reached).withColumn("open", F.lit(True)))
    return best.select("query", "node", "near").distinct()


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by cosine.

    ``rows`` and ``queries`` have ``vec_id`` and ``embedding``; rows that
    ``clean_vectors`` leaves out take no part, nor does a row with the query's
    own id. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``,
    the nearest first and ties by smaller id; fewer than ``k`` only if there
    are fewer vectors. Repeated rows count once.
    """
    vectors = stored(clean_vectors(rows).dropDuplicates(["vec_id"]).withColumn("same", F.xxhash64("vec")), "vectors")
    # The k + 1 smallest ids of equal vectors can fill any answer.
    copies = vectors.withColumn("_rank", F.row_number().over(Window.partitionBy("same").orderBy("vec_id")))
    copies = stored(copies.where(F.col("_rank") <= k + 1), "copies")
    nodes = stored(copies.where("_rank = 1").select(F.col("same").alias("node"), "vec").mapInPandas(
        _packed, "node long, x binary, places array<double>"), "nodes")
    links = build_graph(nodes)
    asked = stored(vectors.join(queries.select(F.col("vec_id").cast("long").alias("vec_id")).distinct(), "vec_id"), "asked")
    wanted = asked.select("same").distinct().join(nodes, F.col("same") == F.col("node")).select(
        F.col("node").alias("query"), "x")
    found = search_graph(links, nodes, wanted)
    # Half precision can't order near ties, so more than k nodes are compared exactly.
    order = Window.partitionBy("query").orderBy(F.desc("near"), "node")
    found = found.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= 4 * k + 1).drop("_rank")

    @F.pandas_udf("double")
    def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=float)
        x, y = np.stack(a).astype(np.float64), np.stack(b).astype(np.float64)
        x, y = x / np.abs(x).max(axis=1, keepdims=True), y / np.abs(y).max(axis=1, keepdims=True)
        return pd.Series((x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1)))

    pairs = (found.join(copies.select(F.col("same").alias("node"), "vec_id", "vec"), "node")
             .join(asked.select(F.col("same").alias("query"), F.col("vec_id").alias("query_id"), F.col("vec").alias("q")),
                   "query").where("query_id <> vec_id").withColumn("score", cosine("q", "vec")))
    last = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.withColumn("rank", F.row_number().over(last).cast("int")).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
