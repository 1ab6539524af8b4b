"""Text quality scores from an additive model with pairwise interactions."""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kraal.llm.text import words

#: Labelled rows drawn to learn from.
SAMPLE_ROWS = 20_000
BINS = 32
ROUNDS = 150
PAIRS = 6
RATE = 0.1
#: Keeps steps small where few rows fall into a leaf.
SHRINKAGE = 5.0
FEATURES = ("words", "word_length", "distinct_words", "upper", "digits", "symbols", "stops", "capitals_only",
            "symbol_words", "line_words", "distinct_lines", "wide")
_UPPER, _DIGIT = slice(65, 91), slice(48, 58)
_SYMBOLS = np.array([ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"])
_STOPS = np.array([ord(c) for c in ".,;:?"])


def features(text: str | None) -> list[float]:
    """Shape of a text: sizes, repetition and the shares of kinds of characters and words.

    All are 0 for a text that is null or has no word.
    """
    raw = (text or "").encode("utf-8", "replace")
    tokens, lower = raw.split(), words(text)
    if not tokens:
        return [0.0] * len(FEATURES)
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    shown = seen[33:].sum()
    return [float(np.log1p(len(tokens))), shown / len(tokens), len(set(lower)) / len(tokens), seen[_UPPER].sum() / shown,
            seen[_DIGIT].sum() / shown, seen[_SYMBOLS].sum() / shown, seen[_STOPS].sum() / shown,
            sum(map(bytes.isupper, tokens)) / len(tokens), 1 - sum(map(bytes.isalnum, tokens)) / len(tokens),
            float(np.log1p(len(tokens) / len(lines))), len(set(lines)) / len(lines), seen[128:].sum() / shown]


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + SHRINKAGE)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Step per bin of a tree that cuts one ordered feature up to ``depth`` times in a row."""
    steps = np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))
    if depth == 0 or len(gradient) < 2:
        return steps
    left_g, left_w = gradient.cumsum()[:-1], weight.cumsum()[:-1]
    right_g, right_w = gradient.sum() - left_g, weight.sum() - left_w
    cut = 1 + int(np.argmax(left_g * _leaf(left_g, left_w) + right_g * _leaf(right_g, right_w)))
    return np.concatenate([shallow_tree(gradient[part], weight[part], depth - 1) for part in (slice(0, cut), slice(cut, None))])


def pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Step per pair of bins of a tree that cuts the first feature once and each half by the second; its gain."""
    best, gain = np.zeros_like(gradient), -1.0
    for cut in range(1, len(gradient)):
        halves = [(part, gradient[part].sum(0), weight[part].sum(0)) for part in (slice(0, cut), slice(cut, None))]
        steps = [shallow_tree(g, w, 1) for _, g, w in halves]
        if (value := sum(float(g @ s) for (_, g, _), s in zip(halves, steps))) > gain:
            gain = value
            best = np.concatenate([np.broadcast_to(s, gradient[part].shape) for (part, _, _), s in zip(halves, steps)])
    return best, gain


@dataclass
class AdditiveModel:
    """Lookup tables over binned features: one per feature and one per chosen pair, added to ``base``."""

    cuts: list[np.ndarray] = field(default_factory=list)
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cuts, rows[:, k], "right") for k, cuts in enumerate(self.cuts)], 1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of features."""
        total = np.full(len(rows), self.base)
        if self.cuts:
            bins = self.bins(rows)
            for k, table in enumerate(self.tables):
                total += table[bins[:, k]]
            for (a, b), table in self.pairs.items():
                total += table[bins[:, a] // 4, bins[:, b] // 4]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost shallow trees on one feature after another, then on the pairs that explain most of the rest.

    Without rows every score is 0.5; with one label only, every score is near that label.
    """
    base = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(base=base)
    grid = np.linspace(0, 1, BINS + 1)[1:-1]
    model = AdditiveModel([np.unique(np.quantile(rows[:, k], grid)) for k in range(rows.shape[1])], base)
    model.tables = [np.zeros(BINS) for _ in model.cuts]
    bins, total = model.bins(rows), np.full(len(rows), base)

    def sums(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(cells, labels - chance, size), np.bincount(cells, chance * (1 - chance), size)

    for _ in range(ROUNDS):
        for k, table in enumerate(model.tables):
            step = RATE * shallow_tree(*sums(bins[:, k], BINS))
            table += step
            total += step[bins[:, k]]
    side = BINS // 4
    cells = {(a, b): bins[:, a] // 4 * side + bins[:, b] // 4 for a, b in combinations(range(rows.shape[1]), 2)}
    tree = {pair: pair_tree(*(part.reshape(side, side) for part in sums(cell, side * side))) for pair, cell in cells.items()}
    model.pairs = {pair: np.zeros((side, side)) for pair in sorted(tree, key=lambda pair: -tree[pair][1])[:PAIRS]}
    for _ in range(ROUNDS // 3):
        for pair, table in model.pairs.items():
            step = RATE * pair_tree(*(part.reshape(side, side) for part in sums(cells[pair], side * side)))[0]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit on documents joined with their ``quality`` labels by ``doc_id``.

    Rows with a null id or a label other than 0 and 1 are left out. At most about ``SAMPLE_ROWS``
    labels are drawn, by a hash of the id; a bounded table, so it is sent to the documents.
    """
    known = labels.select("doc_id", "quality").where("doc_id is not null and quality in (0, 1)").distinct()
    share = SAMPLE_ROWS / max(1, known.count())
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).limit(2 * SAMPLE_ROWS)
    shape = F.pandas_udf(lambda texts: texts.map(features), "array<double>").asNondeterministic()
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .select("doc_id", "quality", shape(F.coalesce("text", F.lit(""))).alias("shape")).collect())
    rows = sorted((row["doc_id"], row["quality"], row["shape"]) for row in rows)
    return fit(np.array([r[2] for r in rows]).reshape(-1, len(FEATURES)), np.array([r[1] for r in rows], float))


def quality(text: Column, model: AdditiveModel) -> Column:
    """Score from 0 to 1, higher for texts like those labelled 1; null texts score as empty ones."""
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([features(text) for text in texts]).reshape(-1, len(FEATURES))))

    return F.pandas_udf(scored, "double").asNondeterministic()(F.coalesce(text, F.lit("")))
