"""SimHash near-duplicates: fingerprints linked through vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kraal.llm.components import connected_components
from kraal.llm.tables import stored
from kraal.llm.text import words

HASH_SEED = 42
#: Fingerprints that one task compares, and fingerprints drawn at most to lay out the top tree.
SHARD_ROWS = 16_384
SAMPLE_ROWS = 65_536
#: Fingerprints in a leaf, where all are compared directly.
LEAF_ROWS = 256


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as a signed 64-bit number.

    Each run of ``shingle_words`` words (the whole sequence, if shorter) is hashed with XXH64; a bit
    is 1 if more than half of the hashes have it set. A text without words gives 0.
    """
    tokens = words(text)
    if not tokens:
        return 0
    runs = zip(*(tokens[i:] for i in range(shingle_words))) if len(tokens) >= shingle_words else [tokens]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start:start + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


@dataclass
class Node:
    """A vantage point: fingerprints within ``cut`` bits of it go left, the rest right."""

    vantage: np.uint64
    cut: int
    left: Node | int
    right: Node | int


def grow(prints: np.ndarray, leaf_rows: float) -> tuple[Node | int, int]:
    """A vantage-point tree over fingerprints, with numbered leaves, and its number of leaves.

    Of a few evenly spaced candidates, the vantage point is the one with the widest spread of
    distances. A part that no distance divides stays one leaf.
    """
    count = 0

    def part(rows: np.ndarray) -> Node | int:
        nonlocal count
        if len(rows) > leaf_rows:
            candidates = rows[:: max(1, len(rows) // 8)][:8]
            sample = rows[:: max(1, len(rows) // 512)]
            spread = [np.bitwise_count(sample ^ c).astype(float).std() for c in candidates]
            vantage = candidates[int(np.argmax(spread))]
            far = np.bitwise_count(rows ^ vantage).astype(int)
            cut = int(np.median(far))
            cut -= (far <= cut).all()
            if (far <= cut).any():
                return Node(vantage, cut, part(rows[far <= cut]), part(rows[far > cut]))
        count += 1
        return count - 1

    return part(prints), count


def route(tree: Node | int, prints: np.ndarray, home: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Leaves that fingerprints must visit, as (leaf, row numbers, whether the leaf is their home).

    Every fingerprint has one home. By the triangle bound it also visits, as a guest, leaves whose
    side of a cut its ball of ``radius`` bits reaches; of two linked fingerprints on different sides
    only the right one crosses over, so each linked pair meets in exactly one leaf's home rows.
    """
    parts = [(tree, np.arange(len(prints)), home)]
    while parts:
        node, rows, own = parts.pop()
        if not len(rows):
            continue
        if not isinstance(node, Node):
            yield node, rows, own
            continue
        far = np.bitwise_count(prints[rows] ^ node.vantage).astype(int)
        inside = far <= node.cut
        left = far <= node.cut + radius
        right = ~inside & own | (far > node.cut - radius) & ~own
        parts.append((node.left, rows[left], (own & inside)[left]))
        parts.append((node.right, rows[right], own[right]))


def links(prints: np.ndarray, home: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the row number of a representative it is linked to, directly or not.

    Searches all pairs with at least one home row. Rows of one group share a representative, so a
    dense group costs one link per row rather than one per pair.
    """
    root = np.arange(len(prints))
    tree, _ = grow(prints[home], LEAF_ROWS)
    for _, rows, own in route(tree, prints, home, radius):
        homes = rows[own]
        for start in range(0, len(homes), LEAF_ROWS):
            some = homes[start:start + LEAF_ROWS]
            a, b = np.nonzero(np.bitwise_count(prints[some, None] ^ prints[None, rows]) <= radius)
            _unite(root, some[a], rows[b])
    return root


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a[i] and b[i]; ``root`` stays fully resolved."""
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (higher := root[root] != root).any():
            root[higher] = root[root[higher]]


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``fingerprint``
    (long) and ``component_id``, the smallest doc_id of the group, one row per input row. Null and
    empty texts have fingerprint 0 and are linked like any other. A null doc_id is never the
    smallest; a group of only such rows has a null component_id. Equal fingerprints are merged
    before the search. A top tree laid out from a bounded sample deals the fingerprints to shards,
    with those near a border visiting several; each shard searches its own tree exactly.
    """
    hashed = F.pandas_udf(lambda texts: texts.map(lambda text: fingerprint(text, shingle_words)).astype("int64"), "long")
    prints = stored(docs.select("doc_id", hashed(F.coalesce("text", F.lit(""))).alias("fingerprint")), "simhash")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(_shard_links(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.select("fingerprint", "root").join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _shard_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``max_bits`` of each other."""
    total = prints.count()
    share = min(1.0, SAMPLE_ROWS / max(1, total))
    drawn = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1_000_000)) < share * 1_000_000)
    sample = np.array([row[0] for row in drawn.limit(2 * SAMPLE_ROWS).collect()], np.int64).view(np.uint64)
    tree, _ = grow(np.sort(sample), max(16, SHARD_ROWS * share))

    def dealt(batches):
        for batch in batches:
            own = batch["fingerprint"].to_numpy()
            for shard, rows, home in route(tree, own.view(np.uint64), np.ones(len(own), bool), max_bits):
                yield pd.DataFrame({"shard": np.int32(shard), "fingerprint": own[rows], "home": home})

    def searched(shard: pd.DataFrame) -> pd.DataFrame:
        own = shard["fingerprint"].to_numpy()
        root = links(own.view(np.uint64), shard["home"].to_numpy(), max_bits)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": own[linked], "b": own[root[linked]]})

    return (prints.mapInPandas(dealt, "shard int, fingerprint long, home boolean")
            .groupBy("shard").applyInPandas(searched, "a long, b long"))
