"""Silver layer jobs: reloaded dimensions, fact history, and views derived from the history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kraal.functions.typing import flag_rows
from kraal.operators import scd
from kraal.operators.current import latest_versions, null_key_rows
from kraal.functions.typing import silver_column
from kraal.operators.silver import as_of, labelled_current, load_dimension
from kraal.plans.common import INCIDENT_COLUMNS_SQL, INCIDENT_LATEST_ORDER_SQL, raw
from kraal.plans.history import resume_as_written
from kraal.session import run_folder
from kraal.sources.tables import HistoryTable, publish, published
from kraal.specs import DIM_DATE, DIM_RANGER, DIM_ZONE, FACT_INCIDENTS, FACT_PATROL, TableSpec

# Instant of the point-in-time incident snapshot.
SNAPSHOT_AS_OF = dt.datetime(2024, 1, 1)


def silver_dim_date(spark: SparkSession, root: str) -> DataFrame:
    return load_dimension(raw(spark, root, DIM_DATE.raw_table), DIM_DATE)


def silver_dim_ranger(spark: SparkSession, root: str) -> DataFrame:
    return load_dimension(raw(spark, root, DIM_RANGER.raw_table), DIM_RANGER)


def silver_dim_zone(spark: SparkSession, root: str) -> DataFrame:
    return load_dimension(raw(spark, root, DIM_ZONE.raw_table), DIM_ZONE)


def silver_fact_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incident history as the as-written merge leaves it after every landed batch, stored as a history table."""
    return _stored_as_written(spark, root, FACT_INCIDENTS)


def silver_fact_patrol(spark: SparkSession, root: str) -> DataFrame:
    """Patrol history as the as-written merge leaves it after every landed batch, stored as a history table."""
    return _stored_as_written(spark, root, FACT_PATROL)


def _stored_as_written(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    history = HistoryTable(spark, f"{run_folder(spark, 'as_written')}/{spec.name}", scd.history_schema(spec))
    resume_as_written(raw(spark, root, spec.raw_table), spec, history)
    return history.read()


def scd2_complete_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Correct type 2 incident history: changed rows expired and re-inserted in the same run."""
    return scd.replay_complete(raw(spark, root, FACT_INCIDENTS.raw_table), FACT_INCIDENTS)


def scd2_complete_patrol(spark: SparkSession, root: str) -> DataFrame:
    """Correct type 2 patrol history."""
    return scd.replay_complete(raw(spark, root, FACT_PATROL.raw_table), FACT_PATROL)


def history_growth_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows that each landed batch adds to the type 2 histories, expires, and leaves current."""
    incidents, patrols = (scd.growth_per_batch(raw(spark, root, spec.raw_table), spec).select(F.lit(spec.name).alias("fact"), "*")
                          for spec in (FACT_INCIDENTS, FACT_PATROL))
    return incidents.unionByName(patrols)


def clean_current_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current incident rows, written to one table for reporting and one for review, and labelled by it.

    Where a batch holds different rows for a key, the greatest counts: unlike a merge, this job never fails on them.
    """
    current = full_load_current(raw(spark, root, FACT_INCIDENTS.raw_table), FACT_INCIDENTS).withColumn("is_current", F.lit(True))
    folder, labelled = run_folder(spark, "current_incidents"), labelled_current(current, FACT_INCIDENTS)
    clean, quarantined = (published(spark, f"{folder}/{side}") for side in ("clean", "quarantined")
                          if publish(labelled.where(F.col("side") == side), f"{folder}/{side}"))
    return clean.unionByName(quarantined)


def point_in_time_snapshot(spark: SparkSession, root: str, instant: dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Incidents as the warehouse knew them at ``instant``: the latest landed version of each key by then.

    Equal to reading the type 2 history as of ``instant`` (``operators.silver.as_of``),
    but needs only the batches landed by then and one shuffle on the key.
    """
    landed = raw(spark, root, FACT_INCIDENTS.raw_table).where(
        F.col("landed_at") <= F.lit(instant).cast("timestamp"))
    return full_load_current(landed, FACT_INCIDENTS).select(*FACT_INCIDENTS.columns)


def history_as_of(spark: SparkSession, root: str, instant: dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """The same snapshot read from the complete type 2 history (time travel over InsertedDate/ModifiedDate)."""
    return as_of(scd2_complete_incidents(spark, root), FACT_INCIDENTS, instant)


def full_load_current(batches: DataFrame, spec: TableSpec) -> DataFrame:
    """One full load of the latest versions: latest row per key plus distinct NULL-key rows, flagged."""
    typed = batches.select(*[silver_column(spec, c) for c in spec.columns], "landed_at", "batch_id")
    rows = latest_versions(typed, spec).unionByName(null_key_rows(typed, spec))
    return flag_rows(rows, spec)


def full_vs_incremental_equivalence(spark: SparkSession, root: str) -> DataFrame:
    """Rows in only one of: current history after all merges, or one full load. Expected empty."""
    spec = FACT_INCIDENTS
    cols = [*spec.columns, "is_quarantined"]
    incremental = scd2_complete_incidents(spark, root).where(F.col("is_current")).select(*cols)
    full = full_load_current(raw(spark, root, spec.raw_table), spec).select(*cols)
    return (incremental.exceptAll(full).withColumn("side", F.lit("incremental_only"))
            .unionByName(full.exceptAll(incremental).withColumn("side", F.lit("full_only")))
            .select("side", *cols))


SILVER_DIM_DATE_SQL = """
SELECT CAST(date_id AS BIGINT) AS date_id, epoch_ms(date) AS date, CAST(month AS BIGINT) AS month,
       season, is_weekend, date_id IS NULL AS is_quarantined
FROM calendar_days"""

SILVER_DIM_RANGER_SQL = """
SELECT CAST(ranger_id AS BIGINT) AS ranger_id, ranger_name,
       CAST(years_of_experience AS BIGINT) AS years_of_experience, ranger_id IS NULL AS is_quarantined
FROM park_rangers"""

SILVER_DIM_ZONE_SQL = """
SELECT CAST(zone_id AS BIGINT) AS zone_id, zone_name, habitat_type,
       CAST(distance_from_gate AS BIGINT) AS distance_from_gate,
       CAST(historical_poaching_count AS BIGINT) AS historical_poaching_count,
       zone_id IS NULL AS is_quarantined
FROM park_zones"""

_STAGED_INCIDENTS_SQL = """
staged AS (
  SELECT DISTINCT CAST(incident_id AS BIGINT) AS incident_id, CAST(date_id AS BIGINT) AS date_id,
         epoch_ms(date) AS date, CAST(zone_id AS BIGINT) AS zone_id, incident_type,
         CAST(animals_involved AS BIGINT) AS animals_involved, outcome, animals,
         (incident_id IS NULL OR date_id IS NULL) AS is_quarantined, landed_at AS t, batch_id
  FROM incident_batches)"""

SCD2_COMPLETE_INCIDENTS_SQL = f"""
WITH {_STAGED_INCIDENTS_SQL},
keyed AS (
  SELECT *, lag(struct_pack(date_id, date, zone_id, incident_type, animals_involved, outcome, animals,
                            is_quarantined)) OVER w AS prev
  FROM staged WHERE incident_id IS NOT NULL
  WINDOW w AS (PARTITION BY incident_id ORDER BY t, batch_id)),
starts AS (
  SELECT * FROM keyed
  WHERE prev IS NULL OR prev.date_id IS DISTINCT FROM date_id OR prev.date IS DISTINCT FROM date
     OR prev.zone_id IS DISTINCT FROM zone_id OR prev.incident_type IS DISTINCT FROM incident_type
     OR prev.animals_involved IS DISTINCT FROM animals_involved OR prev.outcome IS DISTINCT FROM outcome
     OR prev.animals IS DISTINCT FROM animals OR prev.is_quarantined IS DISTINCT FROM is_quarantined),
versions AS (
  SELECT *, lead(t) OVER (PARTITION BY incident_id ORDER BY t, batch_id) AS nxt FROM starts)
SELECT {INCIDENT_COLUMNS_SQL}, is_quarantined, nxt IS NULL AS is_current,
       t AS InsertedDate, coalesce(nxt, t) AS ModifiedDate
FROM versions
UNION ALL
SELECT {INCIDENT_COLUMNS_SQL}, is_quarantined, true, min(t), min(t)
FROM staged WHERE incident_id IS NULL GROUP BY ALL"""

_LATEST_SQL = f"""
SELECT {INCIDENT_COLUMNS_SQL}
FROM (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY {INCIDENT_LATEST_ORDER_SQL}) AS r
      FROM typed WHERE incident_id IS NOT NULL) WHERE r = 1
UNION ALL
SELECT DISTINCT {INCIDENT_COLUMNS_SQL} FROM typed WHERE incident_id IS NULL"""

CLEAN_CURRENT_ROWS_SQL = f"""
WITH {_STAGED_INCIDENTS_SQL}, typed AS (SELECT *, t AS landed_at FROM staged)
SELECT *, CASE WHEN incident_id IS NULL OR date_id IS NULL THEN 'quarantined' ELSE 'clean' END AS side FROM ({_LATEST_SQL})"""

POINT_IN_TIME_SNAPSHOT_SQL = f"""
WITH b AS (SELECT * FROM incident_batches WHERE landed_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00'),
typed AS (
  SELECT CAST(incident_id AS BIGINT) AS incident_id, CAST(date_id AS BIGINT) AS date_id,
         epoch_ms(date) AS date, CAST(zone_id AS BIGINT) AS zone_id, incident_type,
         CAST(animals_involved AS BIGINT) AS animals_involved, outcome, animals, landed_at, batch_id FROM b)
{_LATEST_SQL}"""


def calendar_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The day dimension rebuilt by rule over the span of the raw calendar (ids from its first day)."""
    from kraal.operators.calendar import calendar_like
    return calendar_like(raw(spark, root, DIM_DATE.raw_table))


CALENDAR_DIMENSION_SQL = """
SELECT DISTINCT date_id, date, month, season, is_weekend FROM calendar_days"""
