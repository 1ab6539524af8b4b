"""Finding benchmark passages in training texts, even with some words replaced."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kraal.llm.tables import stored
from kraal.llm.text import mixed, word_hashes, words

#: A passage leaks if, of this many words in a row, at least the share below is the same.
PASSAGE_WORDS = 15
LEAST_SAME = 0.8
#: Items with fewer words must occur unchanged.
TOLERANT_WORDS = 6
#: Word offsets that a seed compares. The first two are for whole passages: whichever 3 words of any 15 are
#: replaced, one of them still fits somewhere. The third does so for shorter items, the last two for the shortest.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 2), (0, 1), (0,))
#: Places of the filter that keeps seeds which no benchmark item has from travelling, and places per seed.
FILTER_BITS = 23
FILTER_PLACES = 4
LEAKS = "array<struct<item_id:bigint,start:int,words:int,same:int>>"


def masks_for(length: int) -> tuple[int, ...]:
    """Numbers of the masks that find an item of so many words."""
    return (0, 1) if length >= PASSAGE_WORDS else (2,) if length > 2 else (3,) if length == 2 else (4,)


def seeds(hashes: np.ndarray, number: int) -> np.ndarray:
    """The key of a mask's seed at each word."""
    mask = MASKS[number]
    count = max(0, len(hashes) - mask[-1])
    key = np.full(count, number, np.uint64)
    for offset in mask:
        key = key * np.uint64(0x9E3779B97F4A7C15) + hashes[offset:offset + count]
    return mixed(key)


def leak(text: np.ndarray, passage: np.ndarray, shifts: np.ndarray) -> tuple[int, int, int] | None:
    """The best place of an item in a text, as (first word, words compared, words equal).

    Compares their word hashes one by one, with the item laid on the text from each of ``shifts`` on.
    """
    window = min(PASSAGE_WORDS, len(passage))
    least = window if window < TOLERANT_WORDS else int(np.ceil(LEAST_SAME * window))
    best = None
    for shift in np.unique(shifts).tolist():
        start, end = max(0, shift), min(len(text), shift + len(passage))
        if end - start < window:
            continue
        same = text[start:end] == passage[start - shift:end - shift]
        fits = np.flatnonzero(np.convolve(same, np.ones(window, int), "valid") >= least)
        if len(fits):
            equal = fits[0] + np.flatnonzero(same[fits[0]:fits[-1] + window])
            if best is None or len(equal) > best[2]:
                best = start + int(equal[0]), int(equal[-1] - equal[0]) + 1, len(equal)
    return best


def _places(keys: np.ndarray) -> Iterator[np.ndarray]:
    """The filter places of seeds, one array after another."""
    for turn in range(FILTER_PLACES):
        yield (mixed(keys + np.uint64(turn)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def item_seeds(items: DataFrame) -> DataFrame:
    """``seed``, ``mask``, ``item`` and ``at``, its first word, for all seeds of the items' ``hashes``."""
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, blob in zip(batch["item"], batch["hashes"]):
                hashes = np.frombuffer(blob, np.uint64)
                for mask in masks_for(len(hashes)):
                    keys = seeds(hashes, mask)
                    yield pd.DataFrame({"seed": keys.view(np.int64), "mask": mask, "item": item, "at": np.arange(len(keys))})

    return items.select("item", "hashes").mapInPandas(found, "seed long, mask int, item long, at int")


def _filter(known: DataFrame) -> Broadcast:
    """The masks in use and a filter of fixed size that all given seeds pass, with few others."""
    places = F.pandas_udf(lambda keys: pd.Series(list(np.stack(list(_places(keys.to_numpy().view(np.uint64))), 1))), "array<int>")
    table = np.zeros(1 << FILTER_BITS, bool)
    table[known.select(F.explode(places("seed")).alias("place")).distinct().toPandas()["place"].to_numpy(np.int64)] = True
    masks = sorted(row["mask"] for row in known.select("mask").distinct().collect())
    return known.sparkSession.sparkContext.broadcast((masks, table))


def mark_leaks(docs: DataFrame, benchmark: DataFrame, column: str = "leaks") -> DataFrame:
    """Add an array of the benchmark passages that each document's ``text`` holds; a column of that name is replaced.

    A passage leaks if ``PASSAGE_WORDS`` words in a row are at least ``LEAST_SAME`` equal, ignoring the case of A-Z. Of
    a shorter item the same share of all its words must be equal, and one of fewer than ``TOLERANT_WORDS`` words
    must occur unchanged. Each entry has the ``item_id``, the number of the first word in the text, and
    the number of words compared and equal. A null or empty text has none, nor does any text when the
    benchmark is empty; repeated documents are each marked, and repeated items each reported.

    Seeds of both tables are joined on their hash, which gives the places where a text and an item may
    overlap; there the words are compared one by one. A filter of fixed size first drops the seeds
    that no item has; for a very large benchmark more of them travel, with the same result.
    """
    hashed = F.pandas_udf(lambda texts: texts.map(lambda text: word_hashes(words(text)).tobytes()), "binary")
    items = stored(benchmark.where("text is not null").select(F.monotonically_increasing_id().alias("item"), F.col("item_id").cast("long").alias("item_id"), hashed("text").alias("hashes"))
                   .where("length(hashes) > 0"), "decontamination")
    known = stored(item_seeds(items), "decontamination")
    shared = _filter(known)

    def hits(texts: pd.Series) -> pd.Series:
        masks, table = shared.value

        def found(text: str) -> list[dict]:
            hashes, out = word_hashes(words(text)) if masks else None, []
            for mask in masks:
                keys = seeds(hashes, mask)
                at = np.arange(len(keys))
                for turn in range(FILTER_PLACES):
                    at = at[table[(mixed(keys[at] + np.uint64(turn)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]]
                out += [{"seed": seed, "place": place} for seed, place in zip(keys[at].view(np.int64).tolist(), at.tolist())]
            return out

        return texts.map(found)

    searched = F.pandas_udf(hits, "array<struct<seed:long,place:int>>").asNondeterministic()
    rows = stored(docs.drop(column).select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("number"), searched(F.coalesce("text", F.lit(""))).alias("hits")), "decontamination")
    suspects = rows.where(F.size("hits") > 0)
    pairs = (suspects.select("number", F.explode("hits").alias("hit")).select("number", "hit.*").join(known, "seed")
             .groupBy("number", "item").agg(F.collect_set(F.col("place") - F.col("at")).alias("shifts")))

    def compared(texts: pd.Series, passages: pd.Series, shifts: pd.Series) -> pd.DataFrame:
        found = [leak(word_hashes(words(text)), np.frombuffer(passage, np.uint64), places) for text, passage, places in zip(texts, passages, shifts)]
        return pd.DataFrame([row or (None, None, None) for row in found], columns=["start", "words", "same"]).astype("Int32")

    verified = F.pandas_udf(compared, "start int, words int, same int").asNondeterministic()
    leaks = (pairs.join(items, "item").join(suspects.select("number", "doc.text"), "number")
             .select("number", "item", "item_id", verified("text", "hashes", "shifts").alias("leak")).where("leak.same is not null")
             .groupBy("number").agg(F.array_sort(F.collect_list(F.struct("item", "item_id", "leak"))).alias("found"))
             .select("number", F.transform("found", lambda row: F.struct(row["item_id"].alias("item_id"), row["leak"]["start"].alias("start"),
                                                                         row["leak"]["words"].alias("words"), row["leak"]["same"].alias("same"))).alias("found")))
    none = F.array().cast(LEAKS)
    marked = suspects.join(leaks, "number", "left").select("doc.*", F.coalesce(F.col("found").cast(LEAKS), none).alias(column))
    return rows.where(F.size("hits") == 0).select("doc.*", none.alias(column)).unionByName(marked)
