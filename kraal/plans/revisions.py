"""Jobs for late, failed and revised loads: restated figures, backfills, and repairs of days and histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kraal.functions.typing import silver_column
from kraal.operators import revisions, scd
from kraal.operators.current import latest_versions, null_key_rows
from kraal.plans.common import (INCIDENT_COLUMNS_SQL, INCIDENT_LATEST_ORDER_SQL, PATROL_COLUMNS_SQL, PATROL_LATEST_ORDER_SQL, raw)
from kraal.plans.history import catch_up, resume_as_written
from kraal.plans.silver import SCD2_COMPLETE_INCIDENTS_SQL
from kraal.session import run_folder
from kraal.sources.tables import HistoryTable, publish, publish_names, published
from kraal.specs import FACT_INCIDENTS, FACTS, TableSpec


def restated_month_figures(spark: SparkSession, root: str) -> DataFrame:
    """Each month's incidents and arrests as first reported, a week after its end, beside today's figures."""
    return revisions.restated_months(raw(spark, root, FACT_INCIDENTS.raw_table))


def backfill(batches: DataFrame, late: list[int], history: HistoryTable, spec: TableSpec) -> DataFrame:
    """Load late batches into a stored history at the place that their landing time gives them.

    Only the key ranges that they touch are rebuilt and rewritten, from all their landings. The batches are marked as
    loaded after the write. Returns the rows ``removed`` from and ``added`` to the history; batches that
    are loaded already change nothing.
    """
    done = history.merged_batches()
    new = [batch for batch in late if batch not in done]
    touched = history.slices(batches.where(F.col("batch_id").isin(new)))
    before = history.read(touched)
    if new:
        loaded = batches.where(F.col("batch_id").isin([*done, *new]) & history.within(touched))
        history.rewrite(scd.replay_complete(loaded, spec).select(*history.schema.names), new, touched)
    after = history.read(touched)
    return (before.exceptAll(after).select(F.lit("removed").alias("side"), "*")
            .unionByName(after.exceptAll(before).select(F.lit("added").alias("side"), "*")))


def backfill_failed_loads(spark: SparkSession, root: str) -> DataFrame:
    """Load the incident batches that the audit doesn't call successful after all others; what that changes in the history."""
    spec = FACT_INCIDENTS
    batches = raw(spark, root, spec.raw_table)
    loaded = raw(spark, root, "load_audit").where((F.col("tablename") == spec.name) & (F.col("status") == "SUCCESS")).select("batch_id")
    late = [row["batch_id"] for row in batches.select("batch_id").distinct().join(loaded, "batch_id", "left_anti").collect()]
    history = HistoryTable(spark, f"{run_folder(spark, 'backfill')}/{spec.name}", scd.history_schema(spec))
    catch_up(batches.where(~F.col("batch_id").isin(late)), spec, history)
    return backfill(batches, late, history, spec)


def migrate(written: HistoryTable, batches: DataFrame, repaired: HistoryTable, spec: TableSpec) -> DataFrame:
    """Write a repaired copy of a history that the as-written merge built; returns the current rows it lacked.

    Expired rows are kept. Raises if the copy still differs from the right current rows, so switch readers
    to it once this returns.
    """
    right = scd.replay_complete(batches, spec)
    found = f"{repaired.base}/problems"
    publish(revisions.lost_or_stale(written.read(), right, spec), found)
    problems = published(batches.sparkSession, found)
    repaired.write(revisions.with_repairs(written.read(), problems, spec), list(written.merged_batches()))
    left = revisions.lost_or_stale(repaired.read(), right, spec).first()
    if left:
        raise RuntimeError(f"{spec.name}: the repaired history still has a {left['problem']} row for {spec.key}={left[spec.key]}")
    return problems


def migrate_written_history(spark: SparkSession, root: str, dataset: str = "repaired_dataset") -> DataFrame:
    """Current incidents that the as-written merge lost or left out of date; the repaired history is then open to SQL."""
    spec, base = FACT_INCIDENTS, run_folder(spark, "migration")
    batches = raw(spark, root, spec.raw_table)
    written, repaired = (HistoryTable(spark, f"{base}/{side}/{spec.name}", scd.history_schema(spec)) for side in ("written", "repaired"))
    resume_as_written(batches, spec, written)
    problems = migrate(written, batches, repaired, spec)
    publish_names(spark, dataset, {spec.name: repaired}, f"{base}/names")
    return problems.select(spec.key, "problem", *spec.tracked, "is_quarantined")


def repair_days(current: DataFrame, calendar: DataFrame, spec: TableSpec, folder: str) -> DataFrame:
    """Write current facts with their days put right to ``clean``, and those without a key or known day to ``quarantined``.

    Returns the rows whose day was missing, wrong or unknown, with the old and the new day.
    """
    publish(revisions.judge_days(current, calendar), f"{folder}/judged")
    judged = published(current.sparkSession, f"{folder}/judged")
    mended = judged.withColumns({c: F.when(F.col("defective") & F.col("true_day").isNotNull(), F.col("true_day")[c]).otherwise(F.col(c))
                                 for c in ("date_id", "date")})
    clean = F.col(spec.key).isNotNull() & F.col("true_day").isNotNull()
    for side, chosen in (("clean", clean), ("quarantined", ~clean)):
        publish(mended.where(chosen).select(*(silver_column(spec, c) for c in spec.columns)), f"{folder}/{side}")
    return judged.where("defective").select(
        F.lit(spec.name).alias("fact"), F.col(spec.key).alias("record_id"), "zone_id", F.col("date_id").alias("old_date_id"),
        F.col("date").alias("old_date"), "true_day.date_id", "true_day.date")


def repair_fact_days(spark: SparkSession, root: str) -> DataFrame:
    """Current incidents and patrols with a missing, wrong or unknown day, and the day that the calendar gives them."""
    folder, calendar = run_folder(spark, "fact_days"), raw(spark, root, "calendar_days")
    incidents, patrols = (
        repair_days(latest_versions(batches, spec).unionByName(null_key_rows(batches, spec)), calendar, spec, f"{folder}/{spec.name}")
        for spec in FACTS.values() for batches in [raw(spark, root, spec.raw_table)])
    return incidents.unionByName(patrols)


RESTATED_MONTH_FIGURES_SQL = f"""
WITH months AS (SELECT DISTINCT date_trunc('month', CAST(date AS DATE)) AS m FROM incident_batches WHERE date IS NOT NULL),
known AS (
  SELECT m, incident_id, date_id, date, outcome FROM months JOIN incident_batches
    ON incident_id IS NOT NULL AND landed_at <= CAST(m + INTERVAL 1 MONTH + INTERVAL 7 DAY AS TIMESTAMPTZ)
  QUALIFY row_number() OVER (PARTITION BY m, incident_id ORDER BY {INCIDENT_LATEST_ORDER_SQL}) = 1),
reported AS (SELECT m, incident_id, outcome FROM known WHERE date_id IS NOT NULL AND date_trunc('month', CAST(date AS DATE)) = m),
latest AS (
  SELECT * FROM incident_batches WHERE incident_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY {INCIDENT_LATEST_ORDER_SQL}) = 1),
today AS (SELECT date_trunc('month', CAST(date AS DATE)) AS m, incident_id, outcome FROM latest WHERE date_id IS NOT NULL AND date IS NOT NULL)
SELECT strftime(coalesce(r.m, t.m), '%Y-%m') AS month, count(r.m) AS reported, count(t.m) AS current,
       count(*) FILTER (r.m IS NULL) AS added, count(*) FILTER (t.m IS NULL) AS removed,
       count(*) FILTER (r.outcome = 'Arrested') AS arrested_reported, count(*) FILTER (t.outcome = 'Arrested') AS arrested_current
FROM reported r FULL JOIN today t ON r.m = t.m AND r.incident_id = t.incident_id
GROUP BY 1"""

BACKFILL_FAILED_LOADS_SQL = f"""
WITH loaded AS (
  SELECT * FROM incident_batches
  WHERE batch_id IN (SELECT batch_id FROM load_audit WHERE tablename = 'fact_incidents' AND status = 'SUCCESS')),
before AS ({SCD2_COMPLETE_INCIDENTS_SQL.replace('incident_batches', 'loaded')}),
after AS ({SCD2_COMPLETE_INCIDENTS_SQL})
SELECT 'removed' AS side, * FROM (SELECT * FROM before EXCEPT ALL SELECT * FROM after)
UNION ALL
SELECT 'added', * FROM (SELECT * FROM after EXCEPT ALL SELECT * FROM before)"""


def _fact_days_sql(fact: str, table: str, key: str, columns: str, order: str) -> str:
    return f"""
SELECT '{fact}' AS fact, {key} AS record_id, zone_id, date_id, date FROM (
  SELECT {columns} FROM {table} WHERE {key} IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1
  UNION ALL SELECT DISTINCT {columns} FROM {table} WHERE {key} IS NULL)"""


REPAIR_FACT_DAYS_SQL = f"""
WITH facts AS ({_fact_days_sql('fact_incidents', 'incident_batches', 'incident_id', INCIDENT_COLUMNS_SQL, INCIDENT_LATEST_ORDER_SQL)}
UNION ALL {_fact_days_sql('fact_patrol', 'patrol_batches', 'patrol_id', PATROL_COLUMNS_SQL, PATROL_LATEST_ORDER_SQL)}),
placed AS (
  SELECT *, coalesce(CAST(date AS DATE), (SELECT min(CAST(c.date AS DATE)) FROM calendar_days c WHERE c.date_id = facts.date_id)) AS day FROM facts),
days AS (SELECT CAST(date AS DATE) AS day, min(date_id) AS date_id, arg_min(date, date_id) AS date FROM calendar_days GROUP BY 1)
SELECT fact, record_id, zone_id, p.date_id AS old_date_id, p.date AS old_date, d.date_id, d.date
FROM placed p LEFT JOIN days d ON p.day = d.day
WHERE p.date IS NULL OR p.date_id IS NULL OR d.day IS NULL
   OR NOT EXISTS (SELECT 1 FROM calendar_days c WHERE c.date_id = p.date_id AND CAST(c.date AS DATE) = p.day)"""
