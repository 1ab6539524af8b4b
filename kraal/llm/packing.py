"""Packing tokenized texts into sequences of fixed length, planned from a histogram of lengths."""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kraal.llm.tables import stored

SEQUENCE_TOKENS = 2048
#: Follows every text.
END_ID = 0
#: Bytes of a text that are split into words at once, and texts encoded at once.
PART_BYTES = 1_000_000
OUTPUT_ROWS = 256
#: Words whose ids a Python process remembers, and the longest of them.
KNOWN_WORDS, KNOWN_BYTES = 1_000_000, 64
_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_MARKS = string.punctuation.encode()
_PIECES = "doc_id {}, piece int, start long, length long, ids binary"


class WordEncoder:
    """Ids of whole texts, from remembered ids of their words.

    The vocabulary drops white space, ignores case and never joins characters across white space or letters
    with marks. So a text's ids are those of its words, and marks after a word have ids of their own.
    Ids are little-endian unsigned 32-bit numbers in a row.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, bytes] = {b"": b""}

    def ids(self, text: str) -> bytes:
        data, parts, start = text.encode("utf-8", "replace").lower().translate(_SPACES), [], 0
        while start < len(data):
            end = data.find(b" ", start + PART_BYTES) if len(data) - start > PART_BYTES else -1
            end = len(data) if end < 0 else end
            parts.append(self._part(data[start:end]))
            start = end
        return b"".join(parts)

    def _part(self, data: bytes) -> bytes:
        if len(self.known) > KNOWN_WORDS:
            self.known = {b"": b""}
        known = self.known.get
        return b"".join([ids if (ids := known(word)) is not None else self._new_word(word) for word in data.split(b" ")])

    def _new_word(self, word: bytes) -> bytes:
        if word.isalpha():
            ids = np.array([token.id for token in self.tokenizer.model.tokenize(word.decode())], "<u4").tobytes()
        elif (letters := word.rstrip(_MARKS)) != word and letters.decode().isalpha():
            ids = self._part(letters) + self._part(word[len(letters):])
        else:
            ids = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= KNOWN_BYTES:
            self.known[word] = ids
        return ids


@lru_cache(maxsize=2)
def encoder(tokenizer: str) -> WordEncoder:
    """The encoder of a tokenizer file's content, built once per Python process."""
    return WordEncoder(tokenizer)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of each row's ``text``, ended by ``END_ID`` and cut into pieces of at most ``capacity`` ids.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the text before it), ``length`` and ``ids``,
    which holds the piece's ids as little-endian unsigned 32-bit numbers. A null text counts as empty and
    is one piece with the end id alone; rows that repeat an id are texts of their own. Names of special
    tokens are ordinary text. ``tokenizer_path`` is read once, where the job is built; its vocabulary
    must drop white space and lower the case.
    """
    tokenizer, end = Path(tokenizer_path).read_text("utf-8"), np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, OUTPUT_ROWS):
                some = batch.slice(first, OUTPUT_ROWS)
                coded = [encoder(tokenizer).ids(text or "") + end for text in some.column("text").to_pylist()]
                rows = [(row, piece, start, ids[start:start + 4 * capacity]) for row, ids in enumerate(coded)
                        for piece, start in enumerate(range(0, len(ids), 4 * capacity))]
                row, piece, start, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(np.array(start, np.int64) // 4),
                     pa.array(np.array([len(i) // 4 for i in ids], np.int64)), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES.format(docs.schema["doc_id"].dataType.simpleString()))


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths, as runs of equal pieces.

    A run (length, first rank, first sequence, pieces per sequence, offset) places the pieces of that
    length from that rank on, up to the next run's, in sequences with consecutive numbers. Sequences with
    equal room are planned together, so the work depends on the number of lengths and not of pieces.
    """
    runs, used = [], 0
    with_room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        for room in range(length, capacity + 1):
            each = room // length
            if room == capacity and rank < total:
                new = -(-(total - rank) // each)
                with_room[room].append((used, new))
                used += new
            while with_room[room] and rank < total:
                first, sequences = with_room[room].pop()
                runs.append((length, rank, first, each, capacity - room))
                full, rest = divmod(min(total - rank, sequences * each), each)
                rank += full * each + rest
                for at, number, pieces in ((first, full, each), (first + full, int(rest > 0), rest), (first + full + (rest > 0), sequences - full - (rest > 0), 0)):
                    if number:
                        with_room[room - pieces * length].append((at, number))
                if not full and not rest:
                    break
    return runs


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: a place for each row in a sequence of ``capacity`` tokens.

    Takes any rows with a ``length``. The places of a sequence follow each other without a gap, from offset
    0. Columns of those two names are replaced. Rows whose length is null, below 1 or above the capacity
    fit nowhere and get nulls.

    Only the histogram of lengths, at most ``capacity`` numbers, reaches the driver, which plans it. Each row
    then takes the planned place of its rank among the rows of its length. Ranks are counted within the
    written parts and shifted by the parts before, so that a very common length is ranked by many tasks.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = stored(pieces.select(F.struct("*").alias("row"), F.col("length").cast("long").alias("length"), F.monotonically_increasing_id().alias("number")), "packing")
    rows = rows.withColumn("part", F.shiftright("number", 33))
    sizes = rows.groupBy("length", "part").agg(F.count("*").alias("size"))
    counts = {row["length"]: row["size"] for row in sizes.where(F.col("length").between(1, capacity)).groupBy("length").agg(F.sum("size").alias("size")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col("length").alias("of_length"), F.col("part").alias("of_part"), F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("length", "part").orderBy("number")) - 1
    ranked = rows.withColumn("place", place).join(starts, F.col("length").eqNullSafe(F.col("of_length")) & (F.col("part") == F.col("of_part")))
    slot = _slots(plan(counts, capacity), capacity)(F.col("length"), F.col("start") + F.col("place"))
    return ranked.select("row", slot.alias("slot")).select("row.*", "slot.*")


def _slots(runs: list[tuple[int, int, int, int, int]], capacity: int):
    """A function of the columns length and rank that looks up the planned place."""
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)

    def found(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        fits = lengths.between(1, capacity).to_numpy(bool)
        length, rank = lengths.to_numpy(float, na_value=0)[fits].astype(np.int64), ranks.to_numpy(np.int64)[fits]
        # Ranks stay below 2 ** 40, so that one number orders length and rank.
        run = table[np.searchsorted((table[:, 0] << 40) + table[:, 1], (length << 40) + rank, "right") - 1]
        number, place = np.divmod(rank - run[:, 1], run[:, 3])
        out = pd.DataFrame({"sequence_id": pd.array([None] * len(fits), "Int64"), "offset": pd.array([None] * len(fits), "Int64")})
        out.loc[fits, "sequence_id"], out.loc[fits, "offset"] = run[:, 2] + number, run[:, 4] + place * length
        return out

    return F.pandas_udf(found, "sequence_id long, offset long")
