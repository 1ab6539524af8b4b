"""Reports over landed fact batches: quarantine counts, repeats, lateness, watermark gaps, revisions.

Batch-level results are tiny (one row per batch), so per-batch ordering is
computed on the distinct batch list and broadcast back; the row-level work
stays partitioned by key or by batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kraal.functions.typing import quarantine_flag
from kraal.specs import TableSpec


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def batch_ordinals(batches: DataFrame) -> DataFrame:
    """One row per batch with ``ord``, its 1-based position in landing order (landed_at, then batch_id)."""
    per_batch = batches.select("batch_id", "landed_at").distinct()
    # One row per batch: a small input for the ordering window.
    return per_batch.withColumn("ord", F.row_number().over(Window.orderBy("landed_at", "batch_id")))


def with_ordinal(batches: DataFrame) -> DataFrame:
    return batches.join(F.broadcast(batch_ordinals(batches)), ["batch_id", "landed_at"])


def keyed_only(df: DataFrame, key: str, add) -> DataFrame:
    """Apply window columns ``add`` to rows with a key; NULL-key rows get NULLs instead.

    Keeps all NULL-key rows out of the key's window partitions, where they would
    otherwise form one hot partition.
    """
    keyed = add(df.where(F.col(key).isNotNull()))
    extra = [c for c in keyed.columns if c not in df.columns]
    unkeyed = df.where(F.col(key).isNull()).select("*", *[F.lit(None).alias(c) for c in extra])
    return keyed.unionByName(unkeyed.select(*[unkeyed[c].cast(keyed.schema[c].dataType) for c in keyed.columns]))


def quarantine_counts(batches: DataFrame, spec: TableSpec) -> DataFrame:
    """Per batch: rows, NULL keys, NULL ``date_id`` and rows the table's rule quarantines."""
    return (batches.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 _count_if(F.col(spec.key).isNull()).alias("key_null"),
                 _count_if(F.col("date_id").isNull()).alias("date_id_null"),
                 _count_if(quarantine_flag(spec)).alias("quarantined"))
            .select(F.lit(spec.name).alias("fact"), "*"))


def duplicate_counts(batches: DataFrame, spec: TableSpec) -> DataFrame:
    """Per batch: rows, distinct rows, repeated copies and keys with conflicting versions."""
    copies = batches.groupBy(*batches.columns).agg(F.count(F.lit(1)).alias("_copies"))
    versions = copies.groupBy("batch_id", spec.key).agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
    return (versions.groupBy("batch_id")
            .agg(F.sum("_rows").alias("rows"), F.sum("_versions").alias("distinct_rows"),
                 _count_if(F.col(spec.key).isNotNull() & (F.col("_versions") > 1)).alias("conflicting_keys"))
            .select(F.lit(spec.name).alias("fact"), "batch_id", "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeated_copies"), "conflicting_keys"))


LATENESS_BANDS = (("0-1", 1), ("2-7", 7), ("8-30", 30), ("31-365", 365))


def lateness_profile(batches: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows per lateness band (days from business date to landing), with first landings and the maximum."""
    distinct = batches.distinct()
    at = F.struct("landed_at", "batch_id")
    first = F.min(at).over(Window.partitionBy(spec.key))
    marked = keyed_only(distinct, spec.key, lambda d: d.withColumn("_first", first))
    days = F.datediff(F.to_date("landed_at"), F.to_date("date"))
    band = F.lit(">365")
    for name, upper in reversed(LATENESS_BANDS):
        band = F.when(F.col("_days") <= upper, F.lit(name)).otherwise(band)
    return (marked.where(F.col("date").isNotNull())
            .withColumn("_days", days)
            .groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 _count_if(F.col("_first") == at).alias("first_landings"),
                 F.max("_days").cast("int").alias("max_days"))
            .select(F.lit(spec.name).alias("fact"), "band", "rows", "first_landings", "max_days"))


def watermark_gaps(batches: DataFrame, spec: TableSpec) -> DataFrame:
    """Per batch, rows a strictly-after business-date watermark would miss, and how many are changes."""
    cols = list(spec.columns)
    # Repeats collapse to one counted row first, so a key landed very often stays small in the windows.
    ordered = with_ordinal(batches).groupBy("batch_id", "ord", *cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_batch_max = ordered.groupBy("ord").agg(F.max("date").alias("_max"))
    prior = (per_batch_max
             .withColumn("prior_max", F.max("_max").over(Window.orderBy("ord").rowsBetween(
                 Window.unboundedPreceding, -1)))
             .select("ord", "prior_max"))
    earlier = Window.partitionBy(spec.key).orderBy("ord").rangeBetween(Window.unboundedPreceding, -1)
    same_earlier = Window.partitionBy(*cols).orderBy("ord").rangeBetween(Window.unboundedPreceding, -1)
    rows = keyed_only(ordered.join(F.broadcast(prior), "ord")
                      .withColumn("_missed", F.col("date").isNotNull() & (F.col("date") <= F.col("prior_max"))),
                      spec.key,
                      lambda d: d.withColumn("_before", F.coalesce(F.sum("_copies").over(earlier), F.lit(0)))
                      .withColumn("_same_before", F.coalesce(F.sum("_copies").over(same_earlier), F.lit(0))))
    changed = (F.col("_missed") & F.col(spec.key).isNotNull()
               & (F.col("_before") > F.col("_same_before")))
    total = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("_copies"))), F.lit(0)).cast("bigint")
    return (rows.groupBy("batch_id")
            .agg(F.sum("_copies").alias("rows"),
                 total(F.col("date").isNull()).alias("null_dates"),
                 total(F.col("_missed")).alias("missed"),
                 total(changed).alias("missed_changes")))


def change_classes(batches: DataFrame, spec: TableSpec) -> DataFrame:
    """Per batch, distinct rows classified against each key's version from the latest earlier batch."""
    cols = list(spec.columns)
    tracked = [c for c in cols if c != spec.key]
    rows = with_ordinal(batches.select(*cols, "batch_id", "landed_at").distinct())
    earlier = Window.partitionBy(spec.key).orderBy("ord").rangeBetween(Window.unboundedPreceding, -1)
    prev = F.last(F.struct(*tracked)).over(earlier)
    keyed = keyed_only(rows, spec.key, lambda d: d.withColumn("_prev", prev))
    same = F.lit(True)
    strict = F.lit(False)
    for c in tracked:
        same = same & F.col("_prev")[c].eqNullSafe(F.col(c))
        strict = strict | F.coalesce(F.col("_prev")[c] != F.col(c), F.lit(False))
    has_prev = F.col("_prev").isNotNull()
    return (keyed.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 _count_if(F.col(spec.key).isNull()).alias("null_keys"),
                 _count_if(F.col(spec.key).isNotNull() & ~has_prev).alias("new_keys"),
                 _count_if(has_prev & same).alias("unchanged"),
                 _count_if(has_prev & strict).alias("changed_strict"),
                 _count_if(has_prev & ~same & ~strict).alias("changed_null_only")))


def value_transitions(batches: DataFrame, spec: TableSpec, column: str) -> DataFrame:
    """Counts of consecutive landed versions of a key whose ``column`` changed, per (from, to)."""
    rows = with_ordinal(batches.where(F.col(spec.key).isNotNull())
                        .select(*spec.columns, "batch_id", "landed_at").distinct())
    w = Window.partitionBy(spec.key).orderBy("ord", *spec.columns)
    prev = F.lag(F.struct(F.col(column).alias("v"))).over(w)
    return (rows.withColumn("_prev", prev)
            .where(F.col("_prev").isNotNull() & ~F.col("_prev.v").eqNullSafe(F.col(column)))
            .groupBy(F.col("_prev.v").alias(f"from_{column}"), F.col(column).alias(f"to_{column}"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def merge_conflicts(batches: DataFrame, spec: TableSpec) -> DataFrame:
    """Every version of a key that has different rows in one batch, which type 2 merges refuse."""
    versions = batches.where(F.col(spec.key).isNotNull()).select("batch_id", *spec.columns).distinct()
    torn = versions.groupBy("batch_id", spec.key).agg(F.count(F.lit(1)).alias("_versions")).where("_versions > 1").drop("_versions")
    return (versions.join(torn, ["batch_id", spec.key], "left_semi")
            .select(F.lit(spec.name).alias("fact"), "batch_id", F.col(spec.key).alias("record_id"),
                    *[column for column in spec.columns if column != spec.key]))
