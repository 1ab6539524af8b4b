"""Scoring texts with a smoothed backoff n-gram model that never leaves the cluster."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kraal.llm.text import mixed, word_hashes, words

#: Added to every word count, and to the total for each known word and one unknown word.
ADDED = 0.1
#: Weight of the shorter history against the counts seen after the longer one.
PRIOR = 300.0
#: Text bytes of one shard of documents, whose n-grams are scored together.
SHARD_BYTES = 8 << 20
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def ngram_keys(texts: list[str | None], order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Keys of the n-grams ending at each position, for each length up to ``order``, and text starts.

    Each text is a start mark, its words and an end mark. An n-gram that would reach over a text's
    start has key 0.
    """
    parts = [np.concatenate(([START], word_hashes(words(text)), [END])) for text in texts]
    starts = np.cumsum([0, *map(len, parts)])
    keys = [np.concatenate(parts)]
    for size in range(2, order + 1):
        longer = np.zeros_like(keys[0])
        longer[1:] = mixed(keys[-1][:-1] * _STEP + keys[0][1:])
        for skipped in range(size - 1):
            longer[np.minimum(starts[:-1] + skipped, starts[1:] - 1)] = 0
        keys.append(longer)
    return keys, starts


def log_arcs(counts: list[np.ndarray], total: int, vocabulary: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Weights of the automaton's arcs at each position of a text, as log10 probabilities.

    A state is a history of some length that the model has seen. ``arcs[n]`` reads the word from the
    state of the last ``n`` words (NaN: that state has no such arc); ``failures[n]`` falls back from
    it to the state of one word less.
    """
    chance = (counts[0] + ADDED) / (total + ADDED * (vocabulary + 1))
    arcs, failures = [np.log10(chance)], [np.zeros(len(chance))]
    for shorter, seen in zip(counts, counts[1:]):
        history = np.concatenate(([0], shorter[:-1]))
        chance = (seen + PRIOR * chance) / (history + PRIOR)
        arcs.append(np.where(seen > 0, np.log10(chance), np.nan))
        failures.append(np.log10(PRIOR / (history + PRIOR)))
    return arcs, failures


def traverse(arcs: list[list[float]], failures: list[list[float]]) -> float:
    """Read a text from left to right; the state carried is the length of the matched history."""
    longest, state, score = len(arcs) - 1, min(1, len(arcs) - 1), 0.0
    for position in range(len(arcs[0])):
        weight = arcs[state][position]
        while weight != weight:
            score += failures[state][position]
            state -= 1
            weight = arcs[state][position]
        score += weight
        if state < longest:
            state += 1
    return score


def score_texts(docs: DataFrame, learn: Column, order: int = 3) -> DataFrame:
    """Log10 probability of every text under a model learned from the rows where ``learn`` is true.

    The model knows runs of up to ``order`` words.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row with
    ``doc_id``, ``learned``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (single words
    only) and ``score``. A null text counts as empty, which is one end mark. A null ``learn`` is false.

    All n-grams of all learning rows count, none is pruned. The model is as large as the corpus, so it
    is never gathered: documents are dealt to shards, each shard sends the sorted hashes of its
    n-grams to the key range that counts them, and gets back the totals of just those. A frequent
    n-gram thus costs one entry per shard, however often it occurs. Texts, hashes and counts travel
    compressed without loss, as they make up all of the shuffled data.
    """
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learned"))
    size = own.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    total, vocabulary = _training_words(own, shards)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    dealt = (own.withColumn("shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards))).withColumn("text", F.col("text").cast("binary"))
             .mapInArrow(_compressed, f"doc_id {id_type}, text binary, learned boolean, shard long"))

    def counted(group: pd.DataFrame) -> pd.DataFrame:
        keys, starts = ngram_keys([zlib.decompress(text).decode("utf-8", "replace") for text in group["text"]], order)
        learned = np.repeat(group["learned"].to_numpy(), np.diff(starts))
        return pd.DataFrame([
            (int(group["shard"].iloc[0]), size, key_range, _packed_keys(some), *_packed(counts))
            for size, of_size in enumerate(keys)
            for key_range, some, counts in _by_range(*_distinct(of_size, learned), shards)
        ], columns=["shard", "size", "key_range", "keys", "width", "counts"])

    def summed(group: pd.DataFrame) -> pd.DataFrame:
        keys = [_unpacked_keys(blob) for blob in group["keys"]]
        counts = np.concatenate(_unpacked(group))
        _, which = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(which, weights=counts)[which]
        parts = np.split(totals, np.cumsum([len(part) for part in keys])[:-1])
        widths, blobs = zip(*map(_packed, parts))
        return group[["shard", "size", "key_range"]].assign(width=widths, counts=blobs)

    def scored(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        keys, starts = ngram_keys([zlib.decompress(text).decode("utf-8", "replace") for text in group["text"]], order)
        counts = []
        for size, of_size in enumerate(keys):
            totals = np.concatenate(_unpacked(answers[answers["size"] == size].sort_values("key_range")))
            counts.append(totals.astype(np.int64)[np.unique(of_size, return_inverse=True)[1]])
        arcs, failures = log_arcs(counts, total, vocabulary)
        rows = []
        for first, end in zip(starts[:-1] + 1, starts[1:]):
            steps = slice(first, end)
            rows.append((end - first, int((counts[0][steps] > 0).sum()), float(arcs[0][steps].sum()),
                         traverse([a[steps].tolist() for a in arcs], [f[steps].tolist() for f in failures])))
        out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score", "score"])
        return pd.concat([group[["doc_id", "learned"]].reset_index(drop=True), out], axis=1).assign(train_tokens=total)

    requests = dealt.groupBy("shard").applyInPandas(
        counted, "shard long, size int, key_range long, keys binary, width int, counts binary")
    answers = requests.groupBy("key_range").applyInPandas(
        summed, "shard long, size int, key_range long, width int, counts binary")
    return (dealt.groupBy("shard").cogroup(answers.groupBy("shard")).applyInPandas(
        scored, f"doc_id {id_type}, learned boolean, n_tokens long, n_known long, base_score double, "
                "score double, train_tokens long"))


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with their ``text`` compressed, one by one."""
    for batch in batches:
        texts = pa.array([zlib.compress(text, 1) for text in batch.column("text").to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([texts if name == "text" else batch.column(name) for name in batch.schema.names], batch.schema.names)


def _squeezed(planes: np.ndarray) -> bytes:
    """Compressed bytes; fast, and good for runs and for bytes of few values."""
    writer = zlib.compressobj(1, strategy=zlib.Z_RLE)
    return writer.compress(planes.tobytes()) + writer.flush()


def _packed(counts: np.ndarray) -> tuple[int, bytes]:
    """Compressed counts, and the bytes that their largest needs."""
    kind = np.min_scalar_type(int(counts.max(initial=0)))
    return kind.itemsize, _squeezed(counts.astype(kind).view(np.uint8).reshape(-1, kind.itemsize).T)


def _unpacked(rows: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(zlib.decompress(blob), np.uint8).reshape(width, -1).T.copy().view(f"u{width}").ravel()
            for width, blob in zip(rows["width"], rows["counts"])]


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them: the three high bytes of all, compressed, then the low ones, which are random."""
    planes = np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
    return _squeezed(planes[5:]) + planes[:5].tobytes()


def _unpacked_keys(blob: bytes) -> np.ndarray:
    reader = zlib.decompressobj()
    high = reader.decompress(blob)
    planes = np.frombuffer(reader.unused_data + high, np.uint8).reshape(8, -1)
    return np.cumsum(planes.T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def _distinct(keys: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and how often each occurs in learning rows."""
    distinct, which = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(which, weights=learned, minlength=len(distinct))


def _by_range(keys: np.ndarray, counts: np.ndarray, ranges: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut sorted keys into ``ranges`` even ranges of the 64-bit numbers; empty ones are left out."""
    width = (1 << 64) // ranges + 1
    bounds = np.searchsorted(keys, np.array([i * width for i in range(1, ranges)], np.uint64))
    for key_range, (start, end) in enumerate(zip([0, *bounds], [*bounds, len(keys)])):
        if end > start:
            yield key_range, keys[start:end], counts[start:end]


def _training_words(docs: DataFrame, ranges: int) -> tuple[int, int]:
    """Number of words and end marks in the learning rows, and how many of them are distinct."""
    def listed(batches):
        for batch in filter(len, batches):
            keys, starts = ngram_keys(batch["text"].tolist(), 1)
            real = np.delete(keys[0], starts[:-1])
            distinct = np.unique(real)
            yield pd.DataFrame([(key_range, _packed_keys(some), int(counts.sum())) for key_range, some, counts
                                in _by_range(distinct, np.zeros(len(distinct)), ranges)],
                               columns=["key_range", "keys", "tokens"]).assign(
                tokens=lambda rows: np.where(np.arange(len(rows)) == 0, len(real), 0))

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        distinct = np.unique(np.concatenate([_unpacked_keys(blob) for blob in group["keys"]]))
        return pd.DataFrame({"tokens": [group["tokens"].sum()], "words": [len(distinct)]})

    sums = (docs.where("learned").select("text").mapInPandas(listed, "key_range long, keys binary, tokens long")
            .groupBy("key_range").applyInPandas(merged, "tokens long, words long")
            .agg(F.sum("tokens"), F.sum("words")).first())
    return sums[0] or 0, sums[1] or 0
