import base64
import gzip
import hashlib
import random

from kraal.llm.warc import _END, page_number, page_urn, read_archives, record_bytes, salvage, write_archives
from kraal.session import run_folder

LONG = "é<p>" * 400


def made(number, payload):
    return record_bytes(page_urn(number), "http://a/", payload, hashlib.sha1(payload).hexdigest(), None, "2020-01-01T00:00:00Z")


def read(data):
    return [(start, end, record.record_id or record.damage) for start, end, record in salvage(data)]


def test_round_trip_with_revisits(spark):
    pages = [(1, "http://a/\r\nX: y", LONG), (2, "http://b/é", LONG), (3, None, LONG), (4, "u", "short"), (5, "u", "short"), (6, "u", None),
             (7, "u", "WARC/1.1\r\n\r\n\x1f\x8b\x08"), (None, "u", LONG), (8, "u", "x" * 999), (9, "u", "x" * 999)]
    folder = run_folder(spark, "archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    rows = read_archives(spark, folder).select("*", page_number("record_id").alias("page"), page_number("refers_to").alias("kept")).collect()
    assert all(row.damage is None for row in rows)
    found = {row.page: row for row in rows}
    assert len(rows) == len(pages)
    for page, _, html in pages:
        payload = (html or "").encode()
        row = found[page]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = page in (1, 2)
        assert (row.record_type, row.kept) == (("revisit", 3) if revisit else ("response", None))
        assert row.payload == (None if revisit else payload)


def test_damage_in_compressed_archives(spark):
    # Archives deliberately corrupted for this test.
    parts = [gzip.compress(made(n, bytes([n]) * 50), mtime=0) for n in range(4)]
    at = [sum(map(len, parts[:n])) for n in range(5)]
    whole = b"".join(parts)
    broken = bytearray(whole)
    broken[at[1] + 30] ^= 0xFF
    found = read(bytes(broken))
    assert [f[:2] for f in found] == list(zip(at, at[1:]))
    assert [f[2] for f in found][::2] == [page_urn(0), page_urn(2)] and not found[1][2].startswith("urn")
    assert read(whole[:-5])[-1] == (at[3], at[4] - 5, "cut off")
    assert [f[2] for f in read(b"junk" + whole)] == ["no version line", *map(page_urn, range(4))]


def test_damage_in_plain_archives():
    # Archives deliberately corrupted for this test.
    parts = [made(n, b"text %d" % n) for n in range(3)]
    whole = b"".join(parts)
    assert [f[2] for f in read(whole)] == list(map(page_urn, range(3)))
    assert [f[2] for f in read(whole.replace(b"text 1", b"text 9"))] == [page_urn(0), "wrong digest", page_urn(2)]
    assert [f[2] for f in read(whole.replace(b"text 1", b"text 10"))] == [page_urn(0), "wrong length", page_urn(2)]
    assert read(b"") == [] and read(b"\0" * 10) == [(0, 10, "no version line")]


def test_whole_records_of_a_damaged_member_are_kept():
    # Archives deliberately corrupted for this test.
    parts = [made(n, random.Random(n).randbytes(30_000)) for n in range(5)]
    names = list(map(page_urn, range(5)))
    whole = gzip.compress(b"".join(parts), mtime=0)
    assert [f[2] for f in read(whole)] == names
    assert [f[2] for f in read(whole[:100_000])] == [*names[:3], "cut off"]
    wrong = gzip.compress(b"".join([parts[0], parts[1][:-9] + b"?????" + _END, *parts[2:]]), mtime=0)
    assert [f[2] for f in read(wrong)] == [names[0], "wrong digest", *names[2:]]


def test_payload_and_digest_follow_the_record():
    text = b"plain text"
    sha256 = hashlib.sha256(text)
    for digest, value in ((f"sha256:{sha256.hexdigest()}", sha256.hexdigest()), ("sha1:" + hashlib.sha1(text).hexdigest(), hashlib.sha1(text).hexdigest()),
                          ("sha-256:" + base64.b32encode(sha256.digest()).decode(), sha256.hexdigest())):
        for kind in ("conversion", "resource"):
            head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Payload-Digest: {digest}\r\nContent-Length: {len(text)}\r\n\r\n"
            (_, _, record), = salvage(head.encode() + text + _END)
            assert (record.damage, record.payload, record.payload_digest) == (None, text, value)


def test_no_pages(spark):
    folder = run_folder(spark, "archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_archives(spark, folder).collect() == []
