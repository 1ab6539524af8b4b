"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashed dimensions of an n-gram vector.
DIMENSIONS = 4096
#: Labelled rows drawn to learn from, over all languages.
SAMPLE_ROWS = 4000
SAMPLE_SEED = 17
CENTROIDS = 4
#: A text is rejected when its cosine is below what all but this share of its language's own texts reach,
#: times an allowance, since new texts lie a little further off than those learned from.
RARE = 0.005
ALLOWANCE = 0.9
#: Texts of about the same size that it takes to learn that cosine, and the least cosine in any case.
LEAST_ROWS = 100
LEAST_COSINE = 0.05
#: Size classes of texts, two for each doubling of the distinct n-grams.
SIZES = 2 * DIMENSIONS.bit_length()
UNKNOWN = "und"
_STEPS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def ngram_counts(text: str | None) -> np.ndarray:
    """Counts of the hashed 1- to 3-character runs of a text.

    Letters are lower-cased; each ASCII character that is no letter counts as a space.
    """
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), np.uint32)
    codes = np.where((codes < 128) & ((codes < 97) | (codes > 122)), np.uint32(32), codes)
    counts, run = np.zeros(DIMENSIONS), np.zeros(len(codes), np.uint32)
    for size, step in enumerate(_STEPS):
        run = (run[:-1] if size else run) * np.uint32(31) + codes[size:] * step
        counts += np.bincount((run * np.uint32(0x27D4EB2F)) >> np.uint32(20), minlength=DIMENSIONS)
    return counts


@dataclass
class LanguageModel:
    """Centroids (one unit row each), the language of each, and the weight of each dimension.

    ``least`` has the least cosine of each language's texts by size class.
    """

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    least: dict[str, np.ndarray]

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and its cosine, for each row of counts."""
        cosines = unit(np.log1p(counts) * self.weights) @ self.centroids.T
        return cosines.argmax(1), np.clip(cosines.max(1), 0, 1)

    def too_far(self, counts: np.ndarray, which: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Whether each row is further from its nearest centroid than texts of that language and size are."""
        return cosines < np.array([self.least[self.languages[c]][size] for c, size in zip(which, size_classes(counts))])


def size_classes(counts: np.ndarray) -> np.ndarray:
    """Size class of each row. Distinct n-grams tell how much a text shows of its language; repeats add nothing."""
    return (2 * np.log2(np.maximum((counts > 0).sum(1), 1))).astype(int)


def least_cosines(cosines: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The cosine that nearly all texts of a size class reach; a class with few texts takes that of the smaller ones."""
    least = np.full(SIZES, LEAST_COSINE)
    for size in range(SIZES):
        own = cosines[sizes == size]
        least[size] = max(LEAST_COSINE, ALLOWANCE * np.quantile(own, RARE)) if len(own) >= LEAST_ROWS else least[max(0, size - 1)]
    return least


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; rows of zeros stay."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def clustered(vectors: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Centroids of unit vectors by spherical k-means, started from rows far from each other."""
    chosen = [vectors.mean(0)]
    while len(chosen) <= min(clusters, len(vectors)):
        chosen.append(vectors[(vectors @ np.array(chosen[-clusters:]).T).max(1).argmin()])
    centroids = unit(np.array(chosen[1:]))
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(1)
        centroids = unit(np.array([vectors[own == c].sum(0) if (own == c).any() else centroids[c]
                                   for c in range(len(centroids))]))
    return centroids


def _pack(text: str) -> bytes:
    """A text's counts, compressed: most are zero."""
    return zlib.compress(ngram_counts(text).astype(np.uint32).tobytes(), 1)


def _opening(text: str) -> str:
    """The first 8 to 512 characters of a text, the number picked by its content."""
    return text[:8 << zlib.crc32(text.encode("utf-8", "replace")) % 7]


def _unpack(blobs: list[bytes]) -> np.ndarray:
    return np.array([np.frombuffer(zlib.decompress(blob), np.uint32) for blob in blobs], np.float64)


def _weighted(blobs: list[bytes], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of packed counts, and their size classes."""
    vectors = _unpack(blobs)
    sizes = size_classes(vectors)
    np.log1p(vectors, out=vectors)
    vectors *= weights
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    return vectors, sizes


def learn_languages(labelled: DataFrame) -> LanguageModel | None:
    """Learn from the ``text`` and ``lang`` of labelled rows; None when there are none.

    Rows with a null text or language are left out. About ``SAMPLE_ROWS`` rows at most are drawn, by
    chance, evenly over the languages, so that rare ones are as well covered. How near a text must be
    is learned from the same rows and from their openings, which stand for short texts.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    shares = {lang: min(1.0, SAMPLE_ROWS / len(sizes) / count) for lang, count in sizes.items()}
    packed = F.pandas_udf(lambda texts: texts.map(_pack), "binary")
    opened = F.pandas_udf(lambda texts: texts.map(lambda text: _pack(_opening(text))), "binary")
    drawn = labelled.sampleBy("lang", shares, SAMPLE_SEED).select("lang", packed("text").alias("counts"), opened("text").alias("opening"))
    rows = sorted((row["lang"], bytes(row["counts"]), bytes(row["opening"])) for row in drawn.collect())
    if not rows:
        return None
    holding = sum((_unpack([blob])[0] > 0).astype(int) for _, blob, _ in rows)
    weights = np.log((1 + len(rows)) / (1 + holding)) + 0.1
    parts, least = {}, {}
    # One language at a time, since counts take far more memory unpacked.
    for lang in sorted({lang for lang, _, _ in rows}):
        vectors, sizes = _weighted([blob for own, blob, _ in rows if own == lang], weights)
        parts[lang] = clustered(vectors, CENTROIDS)
        near = (vectors @ parts[lang].T).max(1)
        del vectors
        openings, opening_sizes = _weighted([blob for own, _, blob in rows if own == lang], weights)
        near = np.concatenate([near, (openings @ parts[lang].T).max(1)])
        del openings
        least[lang] = least_cosines(near, np.concatenate([sizes, opening_sizes]))
    return LanguageModel([lang for lang, own in parts.items() for _ in own], np.concatenate(list(parts.values())), weights, least)


def identify(text: Column, model: LanguageModel | None) -> Column:
    """Struct of ``lang`` (nearest centroid), ``score`` (its cosine) and ``rejected`` (too far from it).

    A text that is null or has no letter is ``und``, with score 0, and rejected; so is every text
    when nothing was learned.
    """
    def judge(texts: pd.Series) -> pd.DataFrame:
        langs, scores, rejected = [], [], []
        for start in range(0, len(texts), 256):
            counts = np.array([ngram_counts(t) for t in texts[start:start + 256]])
            which, cosines = model.nearest(counts)
            langs += [model.languages[c] for c in which]
            scores += cosines.tolist()
            rejected += model.too_far(counts, which, cosines).tolist()
        return pd.DataFrame({"lang": langs, "score": scores, "rejected": rejected})

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if model is None:
        return nothing
    judged = F.pandas_udf(judge, "lang string, score double, rejected boolean").asNondeterministic()
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), judged(F.coalesce(text, F.lit("")))).otherwise(nothing)
