"""Data-quality checks on dimensions and facts: key conflicts, orphans, spelling variants, duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def key_conflicts(dim: DataFrame, key: str, name: str) -> DataFrame:
    """Key values that are NULL or held by two or more rows, with copies and distinct rows."""
    k = F.col(key).cast("bigint")
    per_row = dim.groupBy(*dim.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = (per_row.groupBy(k.alias("key_value"))
               .agg(F.sum("_copies").cast("bigint").alias("copies"),
                    F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
               .where(F.col("key_value").isNull() | (F.col("copies") >= 2)))
    kind = (F.when(F.col("key_value").isNull(), F.lit("null_key"))
            .when(F.col("distinct_rows") == 1, F.lit("repeated")).otherwise(F.lit("conflicting")))
    return per_key.select(F.lit(name).alias("dimension"), "key_value", "copies", "distinct_rows",
                          kind.alias("kind"))


def orphan_counts(fact: DataFrame, fact_name: str, column: str, dim: DataFrame, dim_column: str) -> DataFrame:
    """Fact rows whose non-NULL ``column`` matches no dimension row, distinct such values, and NULLs."""
    keys = (dim.where(F.col(dim_column).isNotNull())
                              .select(F.col(dim_column).cast("bigint").alias("_v")).distinct()
                              .withColumn("_found", F.lit(True)))
    # Count fact rows per value first: a hot value becomes one row before any join.
    values = fact.groupBy(F.col(column).cast("bigint").alias("_v")).agg(F.count(F.lit(1)).alias("_rows"))
    joined = values.join(keys, "_v", "left")
    orphan = F.col("_v").isNotNull() & F.col("_found").isNull()
    return joined.agg(F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
                      _count_if(orphan).alias("orphan_values"),
                      F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint")
                      .alias("null_values")) \
        .select(F.lit(fact_name).alias("fact"), F.lit(column).alias("fact_column"), "*")


def name_conflicts(zones: DataFrame) -> DataFrame:
    """Zone names held by two or more distinct zone ids, with the ids and their habitats."""
    keyed = zones.where(F.col("zone_id").isNotNull())
    return (keyed.groupBy("zone_name")
            .agg(F.array_sort(F.collect_set("zone_id")).alias("zone_ids"),
                 F.array_sort(F.collect_set("habitat_type")).alias("habitats"))
            .where(F.size("zone_ids") >= 2))


def canonical_text(column: str) -> Column:
    """Text with surrounding white space removed and in lower case (Unicode-aware)."""
    return F.lower(F.regexp_replace(F.col(column), r"(?U)^\s+|\s+$", ""))


def spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Canonical values with two or more raw spellings, the spellings and their total rows."""
    per_spelling = (df.groupBy(F.col(column).alias("_raw")).agg(F.count(F.lit(1)).alias("_rows"))
                    .where(F.col("_raw").isNotNull()))
    return (per_spelling.groupBy(canonical_text("_raw").alias("canonical"))
            .agg(F.array_sort(F.collect_list("_raw")).alias("variants"),
                 F.sum("_rows").cast("bigint").alias("rows"))
            .where(F.size("variants") >= 2))


def near_duplicates(incidents: DataFrame) -> DataFrame:
    """Groups of distinct incident ids sharing zone, date and type (exact text)."""
    return (incidents.where(F.col("date").isNotNull())
            .groupBy("zone_id", "date", "incident_type")
            .agg(F.array_sort(F.collect_set("incident_id")).alias("incident_ids"))
            .withColumn("n", F.size("incident_ids").cast("bigint"))
            .where(F.col("n") >= 2))
