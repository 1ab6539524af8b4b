"""Exact top-k search by inner product, with a ball tree for each batch of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kraal.llm.tables import stored

#: Queries searched in one pass over the vectors.
BLOCK_QUERIES = 8192
LEAF_ROWS = 128
SCALE = 256
#: Whole numbers up to here are exact in double precision.
_EXACT = float(1 << 53)
_NONE = -np.inf


class BallTree:
    """Leaves of a ball tree over the rows of a matrix, each with its centre and radius."""

    def __init__(self, vectors: np.ndarray):
        self.leaves = list(self._split(vectors, np.arange(len(vectors))))
        self.centres = np.array([vectors[rows].mean(0) for rows in self.leaves])
        self.radii = np.array([np.linalg.norm(vectors[rows] - centre, axis=1).max()
                               for rows, centre in zip(self.leaves, self.centres)])

    def _split(self, vectors: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Halve the rows along the line between two far points until they fit a leaf."""
        if len(rows) <= LEAF_ROWS:
            yield rows
            return
        own = vectors[rows]
        one = own[np.linalg.norm(own - own[0], axis=1).argmax()]
        other = own[np.linalg.norm(own - one, axis=1).argmax()]
        order = np.argsort(own @ (other - one), kind="stable")
        for half in np.array_split(order, 2):
            yield from self._split(vectors, rows[half])

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Highest inner product that each query can reach in each leaf, with room for rounding."""
        reach = np.linalg.norm(queries, axis=1)[:, None] * self.radii
        bound = queries @ self.centres.T + reach
        return bound + 1e-9 * (np.abs(bound) + reach) + 1e-6


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows; those beyond 64 bits become the nearest 64-bit number."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < _EXACT:
        return (a @ b.T).astype(np.int64)
    whole = np.array([[int(x) for x in row] for row in a], object) @ np.array([[int(x) for x in row] for row in b], object).T
    return np.clip(whole, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def best(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
         k: int, first_leaf_only: bool = False) -> pd.DataFrame:
    """The ``k`` best rows for each query among the vectors, leaving out scores below its ``floor``.

    Each query visits leaves in the order of their bounds and stops at the first one that cannot
    reach its current kth score. Rows with the query's own id are no candidates.
    """
    tree, floor = BallTree(vectors), floor.copy()
    bounds = tree.bounds(queries)
    order = np.argsort(-bounds, axis=1)
    scores, found = np.full((len(queries), k), np.iinfo(np.int64).min), np.full((len(queries), k), -1)
    for step in range(1 if first_leaf_only else len(tree.leaves)):
        live = np.flatnonzero(bounds[np.arange(len(queries)), order[:, step]] >= floor)
        if not len(live):
            break
        by_leaf = live[np.argsort(order[live, step], kind="stable")]
        for part in np.split(by_leaf, np.flatnonzero(np.diff(order[by_leaf, step])) + 1):
            rows = tree.leaves[order[part[0], step]]
            fresh = products(queries[part], vectors[rows])
            named = np.broadcast_to(rows, fresh.shape)
            valid = ids[named] != query_ids[part, None]
            all_scores = np.concatenate([scores[part], fresh], 1)
            all_rows = np.concatenate([found[part], np.where(valid, named, -1)], 1)
            # Highest score first (~x falls as x rises), then the smaller id; empty places last.
            top = np.lexsort((ids[all_rows], ~all_scores, all_rows < 0), axis=1)[:, :k]
            scores[part], found[part] = np.take_along_axis(all_scores, top, 1), np.take_along_axis(all_rows, top, 1)
            full = part[found[part, -1] >= 0]
            floor[full] = np.maximum(floor[full], scores[full, -1])
    query, place = np.nonzero((found >= 0) & (scores >= floor[:, None]))
    return pd.DataFrame({"query": query, "query_id": query_ids[query], "vec_id": ids[found[query, place]], "score": scores[query, place]})


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``: each component x as floor(256 * x).

    Vectors that are null, hold a null or a component that is not finite, and rows with a null id are
    left out; so are empty vectors.
    """
    x = F.col("embedding").cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & (F.size(x) > 0) & usable)
            .select("vec_id", F.transform(x, lambda v: F.floor(v * SCALE).cast("double")).alias("vector")))


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """For each query its ``k`` highest inner products with all vectors but its own, exactly.

    Both tables have ``vec_id`` (whole number) and ``vector`` (array of whole doubles). Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores go to the smaller vec_id, and
    a query with fewer candidates has fewer rows. Only vectors of equal length are compared. Rows that
    repeat an id are separate vectors, and a query never matches any row of its own id. A repeated
    query counts once; an id with several different query vectors has a ranking for each.

    Queries go in blocks of fixed size, each one pass over the vectors in place. A first, cheap pass
    searches only the best leaf of each batch and gives every query a kth score that all batches then
    share as their starting bound.
    """
    queries = stored(queries.select("vec_id", "vector").distinct(), "top_products")
    total = queries.count()
    blocks = 1 + total // BLOCK_QUERIES
    numbered = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    results = []
    for block in range(blocks):
        rows = numbered.where(F.col("block") == block).select("vec_id", "vector").collect()
        groups = {}
        for number, row in enumerate(rows):
            groups.setdefault(len(row["vector"]), []).append((number, row))
        shared = {size: (np.array([r["vector"] for _, r in own]), np.array([r["vec_id"] for _, r in own]), np.array([n for n, _ in own])) for size, own in groups.items()}
        first = _ranked(_search(vectors, shared, {}, k, True), k).where(F.col("rank") == k)
        floors = {row["query"]: row["score"] for row in first.collect()}
        results.append(_ranked(_search(vectors, shared, floors, k, False), k).drop("query"))
        if blocks > 1:
            results[-1] = stored(results[-1], "top_products")
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "query_id", "rank", "vec_id", "score")


def _search(vectors: DataFrame, queries: dict, floors: dict, k: int, first_leaf_only: bool) -> DataFrame:
    """Each batch's candidates for a block of queries (vectors, ids and numbers by length)."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, floors))

    def search(batches):
        by_size, known = shared.value
        bounds = {size: np.array([known.get(i, _NONE) for i in numbers.tolist()], float) for size, (_, _, numbers) in by_size.items()}
        for batch in batches:
            sizes = batch["vector"].map(len).to_numpy()
            for size in set(sizes.tolist()) & set(by_size):
                own = batch[sizes == size]
                asked, ids, numbers = by_size[size]
                found = best(asked, ids, bounds[size], np.stack(own["vector"]), own["vec_id"].to_numpy(), k, first_leaf_only)
                yield found.assign(query=numbers[found["query"]])

    return vectors.select("vec_id", "vector").mapInPandas(search, "query long, query_id long, vec_id long, score long")
