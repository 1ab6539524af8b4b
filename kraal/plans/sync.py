"""Bringing a copy in line with a source that has no update time, by comparing checksums of key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kraal.session import run_folder
from kraal.sources.tables import HistoryTable

#: Keys that share a checksum: 2 to these powers, first in the whole table, then in the ranges that differ.
RANGE_BITS = (12, 4)
#: Ranges that a single read names one by one; beyond that it reads from the lowest to the highest of them.
NAMED_RANGES = 500


class SyncError(RuntimeError):
    """Source and copy still differ after all differences were applied."""


def range_sums(rows: DataFrame, key: str, bits: int) -> DataFrame:
    """Per range of keys, the number of rows and a sum of their hashes, which differ if any value does."""
    values = [value for c in rows.columns for value in (F.col(c), F.col(c).isNull())]
    return rows.groupBy(F.shiftright(F.col(key).cast("bigint"), bits).alias("range")).agg(
        F.count("*").alias("rows"), F.sum(F.xxhash64(*values).cast("decimal(38,0)")).alias("hashes"))


def differing_ranges(source: DataFrame, copy: DataFrame, key: str, bits: int) -> DataFrame:
    """Ranges whose rows differ between the tables, as a column ``range``."""
    sums = range_sums(source, key, bits).withColumn("side", F.lit(1)).unionByName(range_sums(copy, key, bits).withColumn("side", F.lit(-1)))
    return (sums.groupBy("range").agg(F.sum(F.col("rows") * F.col("side")).alias("rows"), F.sum(F.col("hashes") * F.col("side")).alias("hashes"))
            .where("rows != 0 or hashes != 0").select("range"))


def within(rows: DataFrame, key: str, ranges: DataFrame, bits: int) -> DataFrame:
    """Rows with keys in the given ranges.

    Bounds on the key reach the source as plain conditions, so that it reads and sends little else.
    """
    few = sorted(row[0] for row in ranges.limit(NAMED_RANGES + 1).collect())
    if len(few) <= NAMED_RANGES:
        wanted = F.lit(False)
        for number in few:
            wanted = wanted | F.col(key).between(number << bits, (number + 1 << bits) - 1)
        return rows.where(wanted)
    first, last = ranges.agg(F.min("range"), F.max("range")).first()
    bounded = rows.where(F.col(key).between(first << bits, (last + 1 << bits) - 1))
    return bounded.join(ranges, F.shiftright(F.col(key).cast("bigint"), bits) == F.col("range"), "left_semi")


def sync(source: DataFrame, copy: HistoryTable, run: int) -> DataFrame:
    """Find what a source changed since the copy was made, apply it to the copy and return the changes.

    The source needs no update time: late rows, edits and deletions show in the checksums of key ranges. Only
    the ranges that differ are fetched and compared row by row, NULL being a value. Returns one row per key that
    differs: ``change`` (``new``, ``deleted`` or ``edited``) and the source's values, or the copy's if it is deleted
    there. Rows without a key take no part. A second call finds nothing.
    """
    key, columns = copy.key, copy.schema.names
    source, stored = source.select(*columns).where(F.col(key).isNotNull()), copy.read()
    theirs, ours = source, stored
    for bits in RANGE_BITS:
        ranges = differing_ranges(theirs, ours, key, bits)
        theirs, ours = within(theirs, key, ranges, bits), within(ours, key, ranges, bits)
    pairs = (theirs.select(F.col(key).alias("key"), F.struct(*columns).alias("theirs"))
             .join(ours.select(F.col(key).alias("key"), F.struct(*columns).alias("ours")), "key", "full_outer"))
    change = F.when(F.col("ours").isNull(), "new").when(F.col("theirs").isNull(), "deleted").when(~F.col("theirs").eqNullSafe(F.col("ours")), "edited")
    found = pairs.select(F.coalesce("theirs", "ours").alias("row"), change.alias("change")).where("change is not null").select("row.*", "change")
    folder = run_folder(copy.spark, "changes")
    found.write.parquet(folder)
    changes = copy.spark.read.schema(found.schema).parquet(folder)
    if not changes.isEmpty():
        touched = copy.slices(changes)
        kept = copy.read_current(touched).join(changes.select(key), key, "left_anti").select(*columns)
        copy.write(kept.unionByName(changes.where("change != 'deleted'").select(*columns)), run, touched)
        if not differing_ranges(source, copy.read(), key, RANGE_BITS[0]).isEmpty():
            raise SyncError(f"{copy.base} still differs from its source")
    return changes
