"""Hard negatives for contrastive training, by a vertical scan over the dimensions of the vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kraal.llm.inner_product import products
from kraal.llm.tables import stored

#: Anchors searched in one pass over the vectors, and dimensions read between two looks at the candidates.
BLOCK_ANCHORS = 8192
STEP_DIMENSIONS = 8
_NONE = -np.inf


class Columns:
    """Vectors stored by dimension, with the least and greatest value of each."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.values = vectors, np.ascontiguousarray(vectors.T)
        self.low, self.high = self.values.min(1), self.values.max(1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, keeps: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The rows that stay candidates to the end, with their exact inner products with the anchor.

        Dimensions are read in descending order of the anchor's magnitude there. What the unread ones can
        still add lies between their least and greatest contributions; ``keeps`` takes the lowest and
        highest inner product that each row can reach and says which rows stay.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.low, anchor * self.high], 0)[:, order]
        least, most = (np.append(np.cumsum(side[::-1])[::-1], 0) for side in ends)
        slack = 1e-12 * np.abs(ends).max(0).sum()
        so_far = np.zeros(len(rows))
        for start in range(0, len(order), STEP_DIMENSIONS):
            read = order[start:start + STEP_DIMENSIONS]
            so_far += anchor[read] @ (self.values[read] if len(rows) == len(self.vectors) else self.values[np.ix_(read, rows)])
            end = start + len(read)
            stay = keeps(so_far + least[end] - slack, so_far + most[end] + slack)
            if not stay.all():
                rows, so_far = rows[stay], so_far[stay]
            if not len(rows):
                break
        return rows, products(anchor[None], self.vectors[rows])[0]


def best_first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id."""
    return np.lexsort((ids, ~scores))[:k]


def kth(values: np.ndarray, k: int) -> float:
    """The kth highest value, or minus infinity if there are fewer."""
    return np.partition(values, -k)[-k] if len(values) >= k else _NONE


def windows(positive_scores: list[int], low: int, high: int) -> list[tuple[int, int]]:
    """For each positive, the scores from ``low`` to ``high`` percent of its own; empty if that is negative."""
    return [(-(-low * score // 100), high * score // 100) for score in positive_scores]


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that are clearly less alike.

    Both tables have ``vec_id`` (whole number), ``label`` and ``vector`` (array of whole doubles). An anchor's
    positives are the ``positives`` rows of its label with the highest inner products; its own id is no
    candidate. A negative has another label and an inner product of ``low`` to ``high`` percent of the
    positive's. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``; equal scores go to the smaller vec_id, and where fewer rows fit, fewer are returned.

    Rows with a null in any column are left out, and only vectors of equal length are compared. Other rows
    that repeat an id are separate vectors; a repeated anchor counts once, and an id with several
    different anchor rows is mined for each. Anchors go in blocks of fixed size. Each takes two passes over
    the vectors in place: one for the positives, whose scores then set the windows of the other.
    """
    vectors = vectors.select("vec_id", "label", "vector").dropna()
    anchors = stored(anchors.select("vec_id", "label", "vector").dropna().distinct(), "hard_negatives")
    blocks = 1 + anchors.count() // BLOCK_ANCHORS
    results = []
    for block in range(blocks):
        rows = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        near = _ranked(_searched(vectors, rows, _Positives, positives), positives, "anchor").collect()
        scores = {}
        for row in sorted(near, key=lambda row: row["rank"]):
            scores.setdefault(row["anchor"], []).append((row["vec_id"], row["score"]))
        found = _ranked(_searched(vectors, rows, _Negatives, negatives, scores, low, high), negatives, "anchor", "positive")
        results.append(found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
        if blocks > 1:
            results[-1] = stored(results[-1], "hard_negatives")
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def _ranked(found: DataFrame, k: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


class _Positives:
    """Finds the best rows of the anchor's label, keeping each anchor's bound from batch to batch."""

    schema = "anchor int, vec_id long, score long"

    def __init__(self, k: int):
        self.k, self.best = k, {}

    def search(self, number: int, anchor, columns: Columns, ids: np.ndarray, labels: np.ndarray) -> Iterator[pd.DataFrame]:
        known = self.best.get(number, np.array([], np.int64))
        floor = kth(known, self.k)
        rows = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
        rows, scores = columns.scan(np.array(anchor["vector"]), rows, lambda lowest, highest: highest >= max(floor, kth(lowest, self.k)))
        top = best_first(ids[rows], scores, self.k)
        self.best[number] = np.sort(np.append(known, scores[top]))[-self.k:]
        yield pd.DataFrame({"anchor": number, "vec_id": ids[rows[top]], "score": scores[top]})


class _Negatives:
    """Finds the best rows of other labels within the windows that an anchor's positives set."""

    schema = "anchor int, anchor_id long, positive int, positive_id long, positive_score long, vec_id long, score long"

    def __init__(self, k: int, positives: dict[int, list[tuple[int, int]]], low: int, high: int):
        self.k, self.positives = k, positives
        self.windows = {number: windows([score for _, score in own], low, high) for number, own in positives.items()}

    def search(self, number: int, anchor, columns: Columns, ids: np.ndarray, labels: np.ndarray) -> Iterator[pd.DataFrame]:
        wanted = [window for window in self.windows.get(number, ()) if window[0] <= window[1]]

        def keeps(lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
            stay = np.zeros(len(lowest), bool)
            for first, last in wanted:
                sure = lowest[(lowest >= first) & (highest <= last)]
                stay |= (highest >= max(first, kth(sure, self.k))) & (lowest <= last)
            return stay

        rows, scores = columns.scan(np.array(anchor["vector"]), np.flatnonzero(labels != anchor["label"]), keeps)
        for place, ((first, last), (positive_id, positive_score)) in enumerate(zip(self.windows.get(number, ()), self.positives.get(number, ()))):
            fits = np.flatnonzero((scores >= first) & (scores <= last))
            top = fits[best_first(ids[rows[fits]], scores[fits], self.k)]
            yield pd.DataFrame({"anchor": number, "anchor_id": anchor["vec_id"], "positive": place, "positive_id": positive_id,
                                "positive_score": positive_score, "vec_id": ids[rows[top]], "score": scores[top]})


def _searched(vectors: DataFrame, anchors: list, kind: type[_Positives] | type[_Negatives], *settings) -> DataFrame:
    """What a search of the given kind finds for each anchor in each batch of vectors; every task starts its own."""
    shared = vectors.sparkSession.sparkContext.broadcast((anchors, settings))

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors, settings = shared.value
        search = kind(*settings)
        for batch in batches:
            sizes = batch["vector"].map(len).to_numpy()
            for size in np.unique(sizes):
                own = batch[sizes == size]
                columns, ids, labels = Columns(np.stack(own["vector"])), own["vec_id"].to_numpy(), own["label"].to_numpy()
                parts = [part for number, anchor in enumerate(anchors) if len(anchor["vector"]) == size
                         for part in search.search(number, anchor, columns, ids, labels)]
                if parts:
                    yield pd.concat(parts)

    return vectors.mapInPandas(found, kind.schema)
