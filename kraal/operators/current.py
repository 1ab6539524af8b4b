"""Current versions of landed facts.

Fact rows are landed again whenever the source re-sends them, so the
warehouse keeps several versions of a key. Reports read one version per key:
the row of the latest batch that holds it. These builders compute that in a
single shuffle on the key, with no sequential replay of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kraal.specs import BATCH_ORDER, FACT_INCIDENTS, FACT_PATROL, TableSpec


def latest_versions(batches: DataFrame, spec: TableSpec) -> DataFrame:
    """Per non-NULL key, its row from the latest batch (landed_at, then batch_id) holding it.

    One aggregation on the key keeps the greatest (landed_at, batch_id, values)
    struct. It is computed partially on the map side before the shuffle, so a
    key landed many times (even one holding a large share of all rows) leaves
    each map task as a single row. If a batch holds two different rows for one
    key, the greater row by value order is kept, so the result has exactly one
    row per key and does not depend on the plan.
    """
    others = [c for c in spec.columns if c != spec.key]
    keyed = batches.where(F.col(spec.key).isNotNull())
    best = keyed.groupBy(spec.key).agg(F.max(F.struct(*BATCH_ORDER, *others)).alias("_row"))
    return best.select(*[F.col(spec.key) if c == spec.key else F.col(f"_row.{c}").alias(c) for c in spec.columns])


def null_key_rows(batches: DataFrame, spec: TableSpec) -> DataFrame:
    """Distinct rows (over the source columns) whose key is NULL."""
    return batches.where(F.col(spec.key).isNull()).select(*spec.columns).distinct()


def clean_current_incidents(batches: DataFrame) -> DataFrame:
    """Latest version of every incident that the quarantine rule lets through.

    Incidents are quarantined when the key or ``date_id`` is NULL, so only keyed
    rows with a day remain. Columns keep their raw types.
    """
    return latest_versions(batches, FACT_INCIDENTS).where(F.col("date_id").isNotNull())


def clean_current_patrols(batches: DataFrame) -> DataFrame:
    """Latest version of every patrol, plus distinct NULL-key rows that still have a day.

    Patrols are quarantined only when both the key and ``date_id`` are NULL.
    """
    keyed = latest_versions(batches, FACT_PATROL)
    unkeyed = null_key_rows(batches.where(F.col("date_id").isNotNull()), FACT_PATROL)
    return keyed.unionByName(unkeyed)


def latest_saves(rows: DataFrame, key: str, updated_at: str) -> DataFrame:
    """Per key, the row with the latest update time; of several, the greatest by value order."""
    best = rows.groupBy(key).agg(F.max(F.struct(F.col(updated_at).alias("_at"), F.struct(*rows.columns).alias("row"))).alias("best"))
    return best.select("best.row.*")
