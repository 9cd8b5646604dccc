"""Approximate nearest neighbours by inner product, over a robust-pruned directed graph per shard.

Distinct vectors are dealt to shards of bounded size.  In each shard greedy searches
propose neighbours for every vector; pruning keeps a near one only if no kept neighbour is
much closer to it, which leaves short and long edges.  Vectors of similar length share a
graph, and every vector can be reached in it.  A query walks each graph with a beam and the
best candidates of all are ranked together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicstats.sources.tables import cut_lineage

SHARD_VECTORS = 5_000
QUERY_BLOCK = 50_000
DEGREE = 32
BUILD_BEAM = 48
SEARCH_BEAM = 160
# A candidate is dropped once a kept neighbour is this many times closer to it than the vector itself.
RELAXATION = 1.2
EXPANDED_AT_ONCE = 4
# Vectors of one graph are at most this many times as long as each other, but for the shortest.
LENGTH_RATIO = 2.0
LENGTH_BANDS = 8
BATCH = 256


def _level(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component that gives all the same length.

    Among vectors of one length the largest inner product is the smallest distance.
    """
    squares = (vectors * vectors).sum(axis=1)
    return np.hstack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]]).astype(np.float32)


def beam_search(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, start: int, beam: int) -> np.ndarray:
    """The ``beam`` best nodes found for each query, best first; -1 where there are fewer.

    All queries walk together: each step expands the best few nodes of every beam that are
    not expanded yet, until no beam has any.
    """
    rows, n = len(queries), len(vectors)
    beam = min(beam, n)
    nodes = np.full((rows, beam), -1, np.int64)
    scores = np.full((rows, beam), -np.inf, np.float32)
    opened = np.ones((rows, beam), bool)
    nodes[:, 0], opened[:, 0] = start, False
    scores[:, 0] = queries @ vectors[start]
    seen = np.zeros((rows, n + 1), bool)
    seen[:, start] = seen[:, n] = True
    active = np.arange(rows)
    while len(active):
        order = np.argsort(opened[active], axis=1, kind="stable")[:, :EXPANDED_AT_ONCE]
        fresh = ~np.take_along_axis(opened[active], order, axis=1)
        going = fresh.any(axis=1)
        active, order, fresh = active[going], order[going], fresh[going]
        if not len(active):
            break
        picked = np.where(fresh, nodes[active[:, None], order], -1)
        opened[active[:, None], order] = True
        near = np.where(picked[:, :, None] >= 0, graph[picked], n).reshape(len(active), -1)
        near = np.where(near < 0, n, near)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = n
        near = np.where(seen[active[:, None], near], n, near)
        seen[active[:, None], near] = True
        found = near < n
        new = np.full(near.shape, -np.inf, np.float32)
        row, column = np.nonzero(found)
        new[row, column] = np.einsum("ij,ij->i", vectors[near[row, column]], queries[active[row]])
        all_scores = np.hstack([scores[active], new])
        best = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
        scores[active] = np.take_along_axis(all_scores, best, axis=1)
        nodes[active] = np.take_along_axis(np.hstack([nodes[active], np.where(found, near, -1)]), best, axis=1)
        opened[active] = np.take_along_axis(np.hstack([opened[active], ~found]), best, axis=1)
    return nodes


def robust_prune(vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """At most DEGREE diverse neighbours for each point out of its candidates (-1: none)."""
    ok = (candidates >= 0) & (candidates != points[:, None])
    near = vectors[candidates]
    to_point = np.where(ok, ((near - vectors[points][:, None]) ** 2).sum(axis=2), np.inf)
    order = np.argsort(to_point, axis=1, kind="stable")
    candidates, to_point = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(to_point, order, axis=1)
    near = np.take_along_axis(near, order[:, :, None], axis=1)
    squares = (near * near).sum(axis=2)
    between = squares[:, :, None] + squares[:, None, :] - 2 * near @ near.transpose(0, 2, 1)
    alive, rows = np.isfinite(to_point), np.arange(len(points))
    kept = np.full((len(points), DEGREE), -1, np.int64)
    for place in range(DEGREE):
        pick = alive.argmax(axis=1)
        some = alive[rows, pick]
        if not some.any():
            break
        kept[some, place] = candidates[rows, pick][some]
        alive &= RELAXATION**2 * between[rows, pick] > to_point
        alive[rows, pick] = False
    return kept


def build_graph(vectors: np.ndarray) -> np.ndarray:
    """Out-neighbours of every vector (-1 fills short lists), starting from a random graph."""
    n = len(vectors)
    draw = np.random.default_rng(0)
    graph = draw.integers(0, n, (n, DEGREE))
    start = central(vectors)
    for _ in range(2):
        for points in np.array_split(draw.permutation(n), max(1, n // BATCH)):
            found = beam_search(vectors, graph, vectors[points], start, BUILD_BEAM)
            graph[points] = robust_prune(vectors, points, np.hstack([found, graph[points]]))
            # Neighbours point back; a full list is pruned again.
            to, back = graph[points].ravel(), np.repeat(points, DEGREE)
            to, back = to[to >= 0], back[to >= 0]
            order = np.argsort(to, kind="stable")
            targets, first, counts = np.unique(to[order], return_index=True, return_counts=True)
            place = np.arange(len(to)) - np.repeat(first, counts)
            extra = np.full((len(targets), counts.max(initial=1)), -1, np.int64)
            extra[np.repeat(np.arange(len(targets)), counts), place] = back[order]
            for part in np.array_split(np.arange(len(targets)), max(1, len(targets) // BATCH)):
                graph[targets[part]] = robust_prune(vectors, targets[part], _distinct(np.hstack([graph[targets[part]], extra[part]])))
    return reachable(vectors, graph, start)


def _reached(graph: np.ndarray, known: np.ndarray, new: np.ndarray) -> None:
    """Mark in ``known`` every node that can be reached from ``new``."""
    while len(new):
        known[new] = True
        new = np.unique(graph[new])
        new = new[(new >= 0) & ~known[new]]


def reachable(vectors: np.ndarray, graph: np.ndarray, start: int) -> np.ndarray:
    """The graph with edges from near nodes to those that ``start`` doesn't lead to yet."""
    known = np.zeros(len(vectors), bool)
    _reached(graph, known, np.array([start]))
    while not known.all():
        far, near = np.flatnonzero(~known), np.flatnonzero(known)
        best = np.empty(len(far), np.int64)
        least = np.empty(len(far))
        squares = (vectors[near] ** 2).sum(axis=1)
        for part in np.array_split(np.arange(len(far)), -(-len(far) // BATCH)):
            apart = squares - 2 * vectors[far[part]] @ vectors[near].T
            best[part] = apart.argmin(axis=1)
            least[part] = apart.min(axis=1) + (vectors[far[part]] ** 2).sum(axis=1)
        # Each node gets one more edge at a time, to the nearest of those that need it.
        order = np.lexsort((least, best))
        origins, first = np.unique(best[order], return_index=True)
        edges = np.full((len(vectors), 1), -1, np.int64)
        edges[near[origins], 0] = far[order[first]]
        graph = np.hstack([graph, edges])
        _reached(graph, known, far[order[first]])
    return graph


def _distinct(candidates: np.ndarray) -> np.ndarray:
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    return candidates


def central(vectors: np.ndarray) -> int:
    """The vector nearest to the mean: where searches start."""
    return int((vectors @ vectors.mean(axis=0)).argmax())


def _usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Rows (id, vector) with an id and a finite vector other than zero, as doubles."""
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def build_index(vectors: DataFrame, k: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """A stored graph over every distinct usable vector, one row each, for the ``k`` nearest.

    Of equal vectors only the ``k + 1`` smallest ids are listed: no other can be among
    a query's ``k`` nearest.  Vectors of different lengths never share a shard.
    """
    ranked = _usable(vectors, id_column, vector_column).distinct().withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("id")))
    distinct = cut_lineage(ranked.where(F.col("place") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    shards = -(-distinct.count() // SHARD_VECTORS) or 1
    placed = distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")).withColumn("width", F.size("vector"))

    def graphs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = list(batches)
        for _, shard in pd.concat(rows).groupby("width") if rows else ():
            lengths = np.linalg.norm(np.stack(shard["vector"]), axis=1)
            bands = np.minimum(np.log(lengths.max() / lengths) // np.log(LENGTH_RATIO), LENGTH_BANDS - 1).astype(int)
            for band, part in shard.groupby(bands):
                part = part.assign(band=band, node=range(len(part)))
                yield part.assign(neighbours=list(build_graph(_level(np.stack(part["vector"])))))

    schema = "vector array<double>, ids array<bigint>, shard int, width int, band int, node int, neighbours array<bigint>"
    # One task for each shard: grouping by key would deal several shards to some tasks and none to others.
    return cut_lineage(placed.repartitionById(shards, "shard").mapInPandas(graphs, schema), "graph")


def search(index: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest found for each query: ``query_id``, ``rank`` from 1, the id column and ``score``.

    Scores are inner products of the original vectors in double precision; equal scores go
    to the smaller id.  Rows with the query's own id are no candidates.  Queries without a
    usable vector have no result, and an empty index gives an empty one.
    """
    asked = _usable(queries, id_column, vector_column).dropDuplicates(["id"]).withColumn("width", F.size("vector"))
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    shards = index.select(F.col("width").alias("of"), F.col("shard").alias("to")).distinct()
    asked = asked.join(shards, F.col("width") == F.col("of"))
    nodes = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def nearest(whole: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for _, shard in whole.groupby("band") if len(block) else ():
            shard = shard.sort_values("node")
            exact, graph = np.stack(shard["vector"]), np.stack(shard["neighbours"])
            level, ids = _level(exact), shard["ids"].tolist()
            start = central(level)
            for part in np.array_split(np.arange(len(block)), -(-len(block) // BATCH)):
                wanted = np.stack(block["vector"].iloc[part])
                flat = np.hstack([wanted, np.zeros((len(part), 1))]).astype(np.float32)
                found = beam_search(level, graph, flat, start, max(SEARCH_BEAM, 2 * k))[:, : k + 8]
                scores = np.einsum("ijk,ik->ij", exact[found], wanted)
                for query, nodes_found, score in zip(block["id"].iloc[part].tolist(), found.tolist(), scores.tolist()):
                    named = sorted((-s, i) for s, node in zip(score, nodes_found) if node >= 0 for i in ids[node] if i != query)[:k]
                    parts.append(pd.DataFrame({"query_id": query, "id": [i for _, i in named], "score": [-s for s, _ in named]}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "id": [], "score": []})

    found = nodes.groupBy("width", "shard", "part").cogroup(asked.groupBy("of", "to", "block")).applyInPandas(nearest, "query_id bigint, id bigint, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id")).cast("int"))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")
