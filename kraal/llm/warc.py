"""Writing web archives (WARC) and reading them back, damaged ones included."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads of at least this many bytes are stored once; equal later ones refer to it.
REVISIT_BYTES = 1000
#: Records per archive file, which a reader loads whole.
ARCHIVE_RECORDS = 10_000
#: Compressed bytes that a reader takes at once, so that it never copies the rest of an archive.
CHUNK_BYTES = 16_384
#: Fast compression; pages shrink nearly as much as with the default level.
LEVEL = 3
#: An empty compressed member. It separates records where the writer needs a separator.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
MEMBER = b"\x1f\x8b\x08"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records that hold an HTTP message, whose body is the payload; of others the whole block is.
HTTP_TYPES = ("response", "request", "revisit")
DIGEST_BYTES = {"md5": 16, "sha1": 20, "sha256": 32, "sha512": 64}
_NEXT = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_END = b"\r\n\r\n"

RECORDS = ("archive string, start long, end long, record_type string, record_id string, refers_to string, uri string, "
           "payload_digest string, payload_bytes long, payload binary, damage string")


class Damaged(ValueError):
    """Bytes that are no valid record."""


@dataclass
class Record:
    """A record, or a stretch of bytes without one; then only ``damage`` is set, to the reason."""

    record_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    uri: str | None = None
    payload_digest: str | None = None
    payload_bytes: int | None = None
    payload: bytes | None = None
    damage: str | None = None


def _headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def record_bytes(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One uncompressed record; with ``refers_to`` a revisit, which holds only the HTTP header.

    Line breaks and control characters in the address are left out.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x1f\x7f]", "", uri) if uri else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": refers_to and f"<{refers_to}>", "WARC-Profile": SAME_PAYLOAD if refers_to else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + _END


def _digest(field: str) -> tuple[str | None, str]:
    """Algorithm and lower-case hex value of a digest in base 32 or hex; other algorithms give None and the value as it is."""
    name, _, value = field.rpartition(":")
    algorithm = name.lower().replace("-", "") or "sha1"
    if not value or algorithm not in DIGEST_BYTES:
        return None, value
    try:
        size = DIGEST_BYTES[algorithm]
        found = bytes.fromhex(value) if len(value) == 2 * size else base64.b32decode(value.upper() + "=" * (-len(value) % 8))
    except ValueError:
        raise Damaged("unreadable digest") from None
    return algorithm, found.hex()


def _record(data: bytes, start: int) -> tuple[Record, int]:
    """The uncompressed record at ``start`` and where it ends; raises Damaged if a check fails."""
    if not _VERSION.match(data, start):
        raise Damaged("no version line")
    head = data.find(_END, start)
    fields = _headers(data[start:head].split(b"\r\n")[1:]) if head >= 0 else {}
    if not fields.get("content-length", "").isdecimal():
        raise Damaged("no length")
    end = head + 4 + int(fields["content-length"])
    if data[end:end + 4] != _END:
        raise Damaged("wrong length")
    kind, http, payload = fields.get("warc-type"), b"", data[head + 4:end]
    if kind in HTTP_TYPES and fields.get("content-type", "application/http").lower().startswith("application/http"):
        http, _, payload = payload.partition(_END)
    algorithm, digest = _digest(fields.get("warc-payload-digest", ""))
    size = len(payload)
    if kind == "revisit":
        length = _headers(http.split(b"\r\n")[1:]).get("content-length", "")
        size, payload = int(length) if length.isdecimal() else None, None
    elif algorithm and "warc-segment-number" not in fields and hashlib.new(algorithm, payload).hexdigest() != digest:
        raise Damaged("wrong digest")
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    return Record(kind, bare("warc-record-id"), bare("warc-refers-to"), fields.get("warc-target-uri"), digest or None, size, payload), end + 4


def _inflated(data: bytes, start: int) -> tuple[bytes, int, str | None]:
    """What can be read of the compressed member at ``start``, where reading ended, and the damage there if any."""
    reader, end, content = zlib.decompressobj(31), start, bytearray()
    while not reader.eof and end < len(data):
        before = reader.copy()
        try:
            content += reader.decompress(data[end:end + CHUNK_BYTES])
        except zlib.error:
            # Byte by byte, all that comes before the broken place can still be had.
            try:
                for place in range(end, len(data)):
                    content += before.decompress(data[place:place + 1])
            except zlib.error:
                return bytes(content), place, "broken compression"
        end = min(len(data), end + CHUNK_BYTES) - len(reader.unused_data)
    return bytes(content), end, None if reader.eof else "cut off"


def _member(data: bytes, start: int) -> tuple[list[Record], int, str | None]:
    """The records of the compressed member at ``start``, where reading ended, and the damage there if any.

    After a bad record, reading goes on at the next valid one of the same member.
    """
    content, end, damage = _inflated(data, start)
    records, place, bad = [], 0, False
    while place < len(content):
        try:
            record, place = _record(content, place)
            records.append(record)
            bad = False
        except Damaged as reason:
            following = _VERSION.search(content, place + 1)
            # The last record of a broken member is cut short by that damage, which is reported once.
            if not bad and (following or not damage):
                records.append(Record(damage=str(reason)))
            bad, place = True, following.start() if following else len(content)
    return records, end, damage


def salvage(data: bytes) -> Iterator[tuple[int, int, Record]]:
    """All readable records of an archive, compressed or not, with their first and last byte.

    Where a check fails, reading goes on at the next place that begins a valid member or record; the
    bytes between come as one record with only ``damage`` set. Records of a compressed member have the
    place of the member. Those before a broken place in it are kept.
    """
    def read(start: int) -> tuple[list[Record], int, str | None]:
        if data.startswith(MEMBER, start):
            return _member(data, start)
        try:
            record, end = _record(data, start)
        except Damaged as damage:
            return [], start, str(damage)
        return [record], end, None

    start = 0
    while start < len(data):
        found, end, damage = read(start)
        if damage:
            found, reached, end = [*found, Record(damage=damage)], max(end, start + 1) if found else start + 1, len(data)
            for place in _NEXT.finditer(data, reached):
                more, _, broken = read(place.start())
                if not broken or any(record.damage is None for record in more):
                    end = place.start()
                    break
        for record in found:
            yield start, end, record
        start = end


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page to compressed archives in a new ``folder``.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored. The payload is the html in UTF-8,
    empty for null. Of equal payloads of at least ``REVISIT_BYTES`` bytes, the one with the largest
    page_id is stored and the others become revisits of it; rows that repeat that id are stored too,
    as are pages without an id. Each record is a compressed member of its own.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    own = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    copies = (own.where(F.col("size") >= REVISIT_BYTES).groupBy("digest", "size")
              .agg(F.max("page_id").alias("kept"), F.count("*").alias("rows")).where("rows > 1").drop("rows"))
    sent = own.join(copies, ["digest", "size"], "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("page_id") < F.col("kept"), F.col("kept")).alias("kept"))

    def members(batches):
        for batch in batches:
            named = [None if pd.isna(kept) else page_urn(int(kept)) for kept in batch["kept"]]
            ids = ["urn:page:" if pd.isna(page) else page_urn(int(page)) for page in batch["page_id"]]
            yield pd.DataFrame({"member": [
                gzip.compress(record_bytes(own_id, url, bytes(payload), digest, kept, date), LEVEL, mtime=0)
                for own_id, url, payload, digest, kept in zip(ids, batch["url"], batch["payload"], batch["digest"], named)]})

    # Written as text in a one-byte encoding, where a line is a member and the separator an empty one.
    (sent.mapInPandas(members, "member binary").select(F.col("member").cast("string"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1"))
     .option("maxRecordsPerFile", ARCHIVE_RECORDS).text(folder))


def page_urn(page_id: int) -> str:
    """Record id of a page."""
    return f"urn:page:{page_id}"


def page_number(record_id: str) -> Column:
    """Page id in a column of record ids; null if there is none."""
    return F.regexp_extract(record_id, r"^urn:page:(-?\d+)$", 1).try_cast("long")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in a folder, and every stretch of bytes that holds none.

    Columns are those of ``RECORDS``. ``start`` and ``end`` are places in the file (those of the member, if
    compressed); digests are lower-case hex. ``damage`` is null for records and else the reason, with
    all other values but the place null. Revisits have no payload, only its digest and size.
    """
    def parsed(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = []
                for start, end, record in salvage(bytes(content)):
                    rows.append({"archive": path, "start": start, "end": end, **vars(record)})
                    if len(rows) == 1000:
                        yield _frame(rows)
                        rows = []
                yield _frame(rows)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", "content").mapInPandas(parsed, RECORDS)


def _frame(rows: list[dict]) -> pd.DataFrame:
    names = [part.split()[0] for part in RECORDS.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"start": "int64", "end": "int64", "payload_bytes": "Int64"})
