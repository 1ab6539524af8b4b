"""Frequent phrases and their cohesion, counted by sorting the suffixes of all texts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kraal.llm.tables import stored
from kraal.llm.text import mixed

#: Words of a phrase at most, and how often it must occur.
MOST_WORDS = 4
LEAST_COUNT = 30
#: A phrase is dropped if a longer one around it occurs at least this percentage as often.
ABSORBED_PERCENT = 80
SCALE = 2_000_000
#: Suffixes that a task sorts at once, and words that it reads before sending their suffixes on.
BUCKET_SUFFIXES = 1 << 22
CHUNK_WORDS = 1 << 21
#: Bytes of a text that are split into words at once.
PART_BYTES = 1 << 22
#: Size of the bit table of very common words.
COMMON_BITS = 23
#: Ends a piece; no word holds a line break.
BREAK = b"\n"
_MARKS = bytes.maketrans(b".,;:!?\x0b\x0c\x0d\t", b"\n\n\n\n\n\n\n\n\n ")


def piece_words(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text in parts, with ``BREAK`` after each piece; A-Z are lower-cased."""
    data, start = (text or "").encode("utf-8", "replace").lower().translate(_MARKS), 0
    while start < len(data):
        end = data.find(b" ", start + PART_BYTES) if len(data) - start > PART_BYTES else -1
        end = len(data) if end < 0 else end
        yield data[start:end].replace(BREAK, b" \n ").split(b" ")
        start = end
    yield [BREAK]


class Suffixes:
    """Words of one language as numbers, from which each position's suffix of a few words is read."""

    def __init__(self):
        self.numbers = defaultdict(count(2).__next__, {BREAK: 0, b"": 1})
        self.parts, self.held = [], 0

    def add(self, words: list[bytes]) -> None:
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words))
        self.parts.append(numbers[numbers != 1])
        self.held += len(self.parts[-1])

    def take(self, finished: bool) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The distinct suffixes so far, as (words, numbers of each suffix's words, how often it occurs).

        Number 0 ends a suffix. Unless ``finished``, the last few words stay for what follows them.
        """
        numbers, words = np.concatenate([*self.parts, np.zeros(MOST_WORDS if finished else 0, np.int32)]), list(self.numbers)
        last = max(0, len(numbers) - MOST_WORDS + 1)
        self.__init__()
        self.add([words[number] for number in numbers[last:]])
        rows = np.stack([numbers[place:last + place] for place in range(MOST_WORDS)])[:, numbers[:last] > 0]
        for place in range(1, MOST_WORDS):
            rows[place][rows[place - 1] == 0] = 0
        front, back = (rows[place].astype(np.int64) << 32 | rows[place + 1] for place in (0, 2))
        order = np.lexsort((back, front))
        new = np.flatnonzero(np.append(True, (np.diff(front[order]) != 0) | (np.diff(back[order]) != 0))[:len(order)])
        return words, rows[:, order[new]], np.diff(np.append(new, len(order)))


def packed(words: list[bytes], rows: np.ndarray, counts: np.ndarray) -> bytes:
    """Suffixes with the words that they use, as compressed bytes."""
    used, rows = np.unique(rows, return_inverse=True)
    names = BREAK.join(words[number] for number in used if number)
    zero = np.uint32(0 if len(used) and used[0] == 0 else 1)
    numbers = np.stack([*(rows.reshape(MOST_WORDS, -1) + zero), counts]).astype("<u4")
    # Bytes of equal weight stand together, which compresses well.
    body = numbers.view(np.uint8).reshape(len(numbers), -1, 4).transpose(0, 2, 1).tobytes()
    return zstandard.compress(len(names).to_bytes(8, "little") + names + body, 1)


def unpacked(blob: bytes) -> tuple[list[bytes], np.ndarray]:
    """The words (numbered from 1) and the numbers and counts that ``packed`` stored."""
    data = zstandard.decompress(blob)
    body = 8 + int.from_bytes(data[:8], "little")
    numbers = np.frombuffer(data, np.uint8, offset=body).reshape(MOST_WORDS + 1, 4, -1).transpose(0, 2, 1)
    return data[8:body].split(BREAK), np.ascontiguousarray(numbers).view("<u4")[..., 0].astype(np.int32)


def frequent(rows: np.ndarray, counts: np.ndarray, common: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Phrases at the start of suffixes, as (a suffix that has it, its number of words, its count).

    Multikey three-way quicksort: pointers to suffixes are parted by their next word into lower, equal and
    higher ones. The equal part is one phrase, whose size is its count, and is parted again by the word after
    it, up to the full depth. Parts that occur less than ``least`` times are abandoned. Phrases of ``common``
    words alone also start suffixes elsewhere, so all of those are reported.
    """
    parts = [(np.flatnonzero(rows[0]), 0, True)]
    while parts:
        own, depth, spread = parts.pop()
        if not len(own) or not spread and counts[own].sum() < least:
            continue
        key = rows[depth][own]
        pivot = key[len(key) // 2]
        below, above = key < pivot, key > pivot
        if below.any():
            parts.append((own[below], depth, spread))
        if above.any():
            parts.append((own[above], depth, spread))
        if pivot:
            equal = own[~(below | above)] if below.any() or above.any() else own
            size, alike = int(counts[equal].sum()), spread and bool(common[pivot])
            if alike or size >= least:
                yield int(equal[0]), depth + 1, size
                if depth + 1 < MOST_WORDS:
                    parts.append((equal, depth + 1, alike))


def hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(word) for word in words), np.uint64, len(words))


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``word`` and its number of occurrences ``n``."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Suffixes] = defaultdict(Suffixes)
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(0, np.int64))

        def sums():
            for lang, own in found.items():
                names = pd.Series(list(own.numbers)[2:], dtype=object)
                yield pd.DataFrame({"lang": lang, "word": names, "n": np.append(totals[lang], np.zeros(len(names) + 2, np.int64))[2:len(names) + 2]})
            found.clear(), totals.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                own = found[lang]
                for words in piece_words(text):
                    own.add(words)
                if own.held >= CHUNK_WORDS // 8:
                    totals[lang] = _added(totals[lang], own)
            for lang, own in found.items():
                totals[lang] = _added(totals[lang], own)
            if sum(len(own.numbers) for own in found.values()) > CHUNK_WORDS:
                yield from sums()
        yield from sums()

    return docs.mapInPandas(counted, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _added(total: np.ndarray, own: Suffixes) -> np.ndarray:
    """Occurrences by word number, with those of the words held so far; these are let go."""
    fresh = np.bincount(np.concatenate(own.parts), minlength=len(total)) if own.parts else total * 0
    fresh[:len(total)] += total
    own.parts, own.held = [], 0
    return fresh


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Counts of all phrases of up to ``MOST_WORDS`` words that occur ``least`` times, and the words of each language.

    Takes ``lang`` and ``text``. The first table has ``lang``, ``phrase`` (words joined by spaces), its number of
    ``words`` and its count ``a``; the second ``lang`` and ``n``, all its word occurrences.

    Each position's suffix goes to a bucket by its leading words, up to the first that isn't very common: so a
    common word or pair is spread over many buckets, and no bucket outgrows a task. Phrases of common
    words alone are then counted in parts, which are added up. Repeated suffixes travel once with a count.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    single = stored(word_counts(docs), "phrases")
    sums = single.groupBy("lang").agg(F.sum("n").alias("n"))
    total = sum(row["n"] for row in sums.groupBy().agg(F.sum("n").alias("n")).collect() if row["n"])
    buckets = 1 + 2 * total // BUCKET_SUFFIXES
    spread = single.where(F.col("n") > BUCKET_SUFFIXES // 8).select("word").distinct()
    common = docs.sparkSession.sparkContext.broadcast(_bits(spread))

    def sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Suffixes] = defaultdict(Suffixes)
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                for words in piece_words(text):
                    found[lang].add(words)
                    if sum(own.held for own in found.values()) >= CHUNK_WORDS:
                        for name, own in found.items():
                            yield from _dealt(name, own.take(False), common.value, buckets)
        for name, own in found.items():
            yield from _dealt(name, own.take(True), common.value, buckets)

    def sorted_bucket(bucket: pd.DataFrame) -> pd.DataFrame:
        numbers, parts = defaultdict(count(1).__next__), []
        for blob in bucket["suffixes"]:
            words, rows = unpacked(blob)
            names = np.array([0, *map(numbers.__getitem__, words)], np.int32)
            parts.append(np.concatenate([names[rows[:-1]], rows[-1:]]))
        rows, words = np.concatenate(parts, axis=1), [b"", *numbers]
        found = list(frequent(rows[:-1], rows[-1].astype(np.int64), common.value[_places(words)], least))
        phrases = [b" ".join(words[number] for number in rows[:length, row]).decode("utf-8", "replace") for row, length, _ in found]
        return pd.DataFrame({"lang": bucket["lang"].iat[0], "phrase": phrases, "words": [length for _, length, _ in found], "a": [size for *_, size in found]})

    counted = (docs.mapInPandas(sent, "lang string, bucket long, suffixes binary").groupBy("lang", "bucket")
               .applyInPandas(sorted_bucket, "lang string, phrase string, words int, a long"))
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("a").alias("a")).where(F.col("a") >= least), sums


def _places(words: list[bytes]) -> np.ndarray:
    """Place of each word in the bit table."""
    return (hashed(words) >> np.uint64(64 - COMMON_BITS)).astype(np.int64)


def _bits(words: DataFrame) -> np.ndarray:
    """Table of fixed size that marks the words' places; another word at such a place counts as common too."""
    table = np.zeros(1 << COMMON_BITS, bool)
    places = F.pandas_udf(lambda names: pd.Series(_places(names.tolist())), "int")
    table[[row[0] for row in words.select(places("word").alias("place")).distinct().collect()]] = True
    return table


def _dealt(lang: str, suffixes: tuple[list[bytes], np.ndarray, np.ndarray], common: np.ndarray, buckets: int) -> Iterator[pd.DataFrame]:
    """Packed suffixes by bucket, from the hash of each one's leading words up to the first uncommon one."""
    words, rows, counts = suffixes
    hashes, route = hashed(words), np.zeros(rows.shape[1], np.uint64)
    alike, further = common[(hashes >> np.uint64(64 - COMMON_BITS)).astype(np.int64)], np.ones(rows.shape[1], bool)
    for row in rows:
        route = np.where(further, mixed(route + hashes[row]), route)
        further = further & alike[row] & (row > 0)
    bucket = (route % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        if len(own):
            yield pd.DataFrame({"lang": [lang], "bucket": bucket[own[:1]], "suffixes": [packed(words, rows[:, own], counts[own])]})


def collocations(docs: DataFrame, top: int = 2000, least: int = LEAST_COUNT) -> DataFrame:
    """The phrases of each language whose words belong together most.

    Takes ``lang`` (null: ``und``) and ``text`` (null: empty); other columns are ignored. Candidates are phrases of 2 to
    ``MOST_WORDS`` words within a piece, which ends at ``. , ; : ! ?`` or a line break, that occur ``least`` times.
    Cut in two, a candidate scores 2,000,000 times its count over the sum of both parts' counts; its lowest
    cut counts. A candidate is dropped if a longer one around it occurs ``ABSORBED_PERCENT`` percent as often.
    Returns the ``top`` phrases of each language by score, count and phrase, with the counts of phrase (``a``) and
    parts (``l``, ``r``) and the language's word occurrences ``n``.
    """
    counted, totals = phrase_counts(docs, least)
    counted = stored(counted, "phrases")
    split = F.split("phrase", " ")
    candidates = counted.where(F.col("words") > 1).withColumn("split", split)

    def run(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("split", start, length), " ")

    cuts = candidates.select("lang", "phrase", "words", "a", "split", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "words", "a", "k", run(F.lit(1), F.col("k")).alias("first"), run(F.col("k") + 1, F.col("words")).alias("rest"))
    part = lambda name, size: counted.select("lang", F.col("phrase").alias(name), F.col("a").alias(size))
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).withColumn(
        "score", F.expr(f"(cast(a as decimal(20)) * {SCALE}) div (cast(l as decimal(20)) + r)"))
    lowest = scored.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: F.array_join(F.slice("split", start, size), " "))))
    around = (candidates.where(F.col("words") > 2).select("lang", F.explode(spans).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    absorbed = F.expr(f"cast(longer as decimal(20)) * 100 >= cast(a as decimal(20)) * {ABSORBED_PERCENT}")
    kept = lowest.join(around, ["lang", "phrase"], "left").where(~F.coalesce(absorbed, F.lit(False)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
