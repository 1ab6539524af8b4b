"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

#: How a text is split before merging, as published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Columns of a tokenized table, and how many rows of it are sent on at once.
TOKENS = StructType().add("ids", ArrayType(IntegerType())).add("decoded", BinaryType())
OUTPUT_ROWS = 256
#: Characters after which a long text is cut at the next safe place.
PIECE_CHARS = 100_000
#: A single space between two other characters always starts a new match of the split pattern.
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
#: Runs of characters with the Unicode property White_Space.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(maxsize=4)
def encoding(rank_file: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content, built once per Python process."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text where the split pattern would split it anyway; joined, the pieces are the text."""
    start = 0
    while len(text) - start > piece_chars and (place := SAFE_CUT.search(text, start + piece_chars)):
        yield text[start:place.start()]
        start = place.start()
    yield text[start:]


def token_ids(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a whole text, of any length.

    The split pattern takes all but the last character of a run of white space that another character
    follows. Very long runs exceed the pattern's stack, so they are cut out here by that rule.
    """
    ids, start = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += [encoder.encode_to_numpy(piece, disallowed_special=()) for piece in pieces(text[start:run.start()])]
        ids.append(encoder._encode_single_piece(text[run.start():end]))
        start = end
    ids += [encoder.encode_to_numpy(piece, disallowed_special=()) for piece in pieces(text[start:])]
    return np.concatenate([np.asarray(part, np.int32) for part in ids])


def encode(text: Column, rank_path: str) -> Column:
    """Token ids of a text, as an array of integers; special tokens' names are ordinary text.

    A null or empty text gives an empty array. ``rank_path`` is read once, where the job is built.
    """
    rank_file = Path(rank_path).read_bytes()

    def ids(texts: pd.Series) -> pd.Series:
        encoder = encoding(rank_file)
        return texts.map(lambda text: token_ids(encoder, text))

    return F.pandas_udf(ids, "array<int>").asNondeterministic()(F.coalesce(text, F.lit("")))


def decode(ids: Column, rank_path: str) -> Column:
    """The bytes that token ids stand for; null ids give null.

    The result is binary, since ids that don't come from a whole text may end inside a character.
    """
    rank_file = Path(rank_path).read_bytes()

    def raw(rows: pd.Series) -> pd.Series:
        encoder = encoding(rank_file)
        return rows.map(lambda row: None if row is None else encoder.decode_bytes(row.tolist()))

    return F.pandas_udf(raw, "binary").asNondeterministic()(ids)


def with_tokens(docs: DataFrame, rank_path: str) -> DataFrame:
    """Add the token ``ids`` of each row's ``text`` and the bytes they decode to, as ``decoded``.

    Same values as ``encode`` and ``decode`` give; columns of those names are replaced. Rows leave Python
    a few at a time, so that memory depends on the texts at hand and not on the size of a batch.
    """
    rank_file = Path(rank_path).read_bytes()
    docs = docs.drop("ids", "decoded")
    place = docs.columns.index("text")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(rank_file)
        for batch in batches:
            for start in range(0, batch.num_rows, OUTPUT_ROWS):
                part = batch.slice(start, OUTPUT_ROWS)
                ids = [token_ids(encoder, text or "") for text in part.column(place).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                decoded = pa.array([encoder.decode_bytes(row.tolist()) for row in ids], pa.binary())
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*part.columns, lists, decoded], [*part.schema.names, "ids", "decoded"])

    return docs.mapInArrow(coded, StructType([*docs.schema, *TOKENS]))
