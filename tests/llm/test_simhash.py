import numpy as np
import pytest
import xxhash

from kraal.llm import simhash
from kraal.llm.components import connected_components
from kraal.llm.simhash import fingerprint, links, near_duplicate_groups


def plain_groups(prints, bits):
    """Smallest row number reachable by steps of at most ``bits`` bits."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for a in range(len(prints)):
            low = min(root[b] for b in range(len(prints)) if bin(prints[a] ^ prints[b]).count("1") <= bits)
            changed |= low < root[a]
            root[a] = min(root[a], low)
    return root


def clustered(count, seed):
    draw = np.random.default_rng(seed)
    centres = draw.integers(0, 1 << 63, 20, dtype=np.uint64)
    flips = [np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, draw.integers(1, 6), dtype=np.uint64)) for _ in range(count)]
    return np.unique(centres[draw.integers(0, 20, count)] ^ np.array(flips, np.uint64))


def test_fingerprint_bits():
    assert fingerprint(None, 3) == fingerprint(" \t\n", 3) == 0
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in (b"a b c", b"b c a", b"c a b", b"a b c")]
    want = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) > 2)
    assert fingerprint("A b\nc  a b C", 3) % (1 << 64) == want
    assert fingerprint("É x", 3) % (1 << 64) == xxhash.xxh64_intdigest("É x".encode(), 42)


@pytest.mark.parametrize("leaf", [4, 256])
def test_tree_search_equals_brute_force(monkeypatch, leaf):
    monkeypatch.setattr(simhash, "LEAF_ROWS", leaf)
    prints = clustered(300, leaf)
    assert links(prints, np.ones(len(prints), bool), 3).tolist() == plain_groups(prints.tolist(), 3)


def test_groups_over_many_shards_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 8)
    draw = np.random.default_rng(1)
    vocabulary = [f"w{n}" for n in range(50)]
    texts = [None, "", " "] + [" ".join(draw.choice(vocabulary, 400)) for _ in range(25)]
    texts += [text.replace("w1 ", "w2 ", n % 3) for n, text in enumerate(texts[3:] * 2)] + texts[3:5]
    rows = [(100 - n, text) for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as fingerprint", "2 as root")
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    ids = sorted(i for i, _ in rows)
    prints = [fingerprint(dict(rows)[i], 3) % (1 << 64) for i in ids]
    assert found == {i: ids[root] for i, root in zip(ids, plain_groups(prints, 3))}
    assert len(set(found.values())) < len(found) - 20


def test_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "x y z"), (5, "a b c")], "doc_id long, text string")
    assert sorted((r.component_id or 0) for r in near_duplicate_groups(docs).collect()) == [0, 5, 5]
    assert near_duplicate_groups(docs.limit(0)).collect() == []


def test_components_of_chains_and_hubs(spark):
    chain = [(n, n + 1) for n in range(100, 160)]
    edges = chain[::-1] + [(7, n) for n in range(10, 60)] + [(3, 7), (7, 3), (9, 9), (None, 4)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: 100 for n in range(100, 161)} | {n: 3 for n in [3, 7, *range(10, 60)]}
