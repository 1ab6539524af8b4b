"""The daily refresh: land, bronze, silver, gold and dashboard tables in one Spark application.

Steps, in order, for one run time:

1. land every active load-list table as a new JSON-lines batch and audit it;
2. read each landed batch as bronze with a fixed schema;
3. reload the landed dimensions and merge the landed fact batches into their
   type 2 history (complete rule), each written as a new run;
4. rebuild the gold marts and dashboard tables from the clean current rows
   of silver and publish them, replacing the previous version.

Facts are taken in full on every run: their sources have no column that rises
with each change, so an increment would miss late rows and edits to old rows.
The audit first marks each table as started and records its success only after
the silver write, so a run that stops in between is repeated by ``restart``.

A table whose landing failed keeps its previous silver rows; the run raises at
the end if any table failed, after everything else is done.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kraal.operators import activity, marts, scd
from kraal.operators.loads import classify_entries, restart_points
from kraal.operators.silver import load_dimension, split_current
from kraal.plans.common import raw
from kraal.operators.current import latest_versions, null_key_rows
from kraal.plans.ingest import AUDIT_SCHEMA, RUN_TS, IngestError, ingest
from kraal.session import run_folder
from kraal.sources import landing
from kraal.sources.tables import HistoryTable, RunTable, publish, read_existing
from kraal.specs import ALL_TABLES, DIMENSIONS, FACTS, TableSpec


def silver_table(spark: SparkSession, warehouse: str, spec: TableSpec) -> RunTable:
    if spec.name in FACTS:
        return HistoryTable(spark, f"{warehouse}/silver/{spec.name}", scd.history_schema(spec))
    return RunTable(spark, f"{warehouse}/silver/{spec.name}")


def reporting_rows(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Clean current rows of a silver fact, with ``date`` back as a timestamp for reporting."""
    rows = history.where(F.col("is_current") & ~F.col("is_quarantined")).select(*spec.columns)
    return rows.withColumn("date", F.timestamp_millis("date"))


def dimension_rows(silver: DataFrame, spec: TableSpec) -> DataFrame:
    rows = silver.select(*spec.columns)
    return rows.withColumn("date", F.timestamp_millis("date")) if "date" in spec.millis_columns else rows


def refresh(spark: SparkSession, load_list: DataFrame, audit: DataFrame, sources: dict[str, DataFrame],
            warehouse: str, run_ts: dt.datetime, batch_id: int) -> DataFrame:
    """Run one daily refresh into ``warehouse``; returns one row per published table with its row count."""
    own_audit = _own_audit(spark, warehouse)
    if own_audit is not None:
        audit = audit.unionByName(own_audit.select(*audit.columns))
    entries = classify_entries(load_list).where(F.col("decision").isin("full", "increment"))
    _log(spark, warehouse, [dict(batch_id=batch_id, tablename=e["tablename"], loadtype=e["load_mode"], status="STARTED",
                                 load_timestamp=run_ts) for e in entries.collect()])
    report = ingest(spark, load_list, audit, sources, f"{warehouse}/landing", run_ts, batch_id,
                    audit_path=f"{warehouse}/audit", raise_on_failure=False, increments=False, log=False).collect()
    failed = [r["tablename"] for r in report if r["status"] == "FAILED"]
    summary = []
    for r in report:
        if r["status"] != "SUCCESS" or r["tablename"] not in ALL_TABLES:
            continue
        spec = ALL_TABLES[r["tablename"]]
        bronze = landing.bronze(spark, r["landing_path"], spec)
        table = silver_table(spark, warehouse, spec)
        if spec.name in DIMENSIONS:
            typed = bronze.withColumn("date", F.timestamp_millis("date")) if spec.millis_columns else bronze
            path = table.write(load_dimension(typed, spec), batch_id)
        else:
            incoming = bronze.withColumn("date", F.timestamp_millis("date"))
            touched = table.slices(incoming)
            delta = scd.merge_current(table.read_current(touched), incoming, run_ts, spec, reinsert=True, null_safe=True)
            path = table.write(delta, batch_id, touched)
            clean, quarantined = split_current(table.read_current(), spec)
            for side, rows in (("clean", clean), ("quarantined", quarantined)):
                side_path = publish(rows, f"{warehouse}/silver/{spec.name}_{side}")
                summary.append(("silver", f"{spec.name}_{side}", side_path))
        summary.append(("silver", spec.name, path))
    _log(spark, warehouse, [r.asDict() for r in report])

    def current(name: str) -> DataFrame | None:
        spec = ALL_TABLES[name]
        table = silver_table(spark, warehouse, spec)
        if table.latest() is None:
            return None
        if name in FACTS:
            return reporting_rows(table.read_current(), spec)
        return dimension_rows(table.read(), spec)

    inc, pat = current("fact_incidents"), current("fact_patrol")
    zones, days, rangers = current("dim_zone"), current("dim_date"), current("dim_ranger")
    outputs = {}
    if inc is not None:
        outputs.update(common_incident_type=marts.common_incident_type(inc),
                       percentage_incidents=marts.percentage_incidents(inc),
                       incident_type_share=marts.incident_type_share(inc),
                       outcome_rate=marts.outcome_rate(inc),
                       incident_type_by_animal=marts.incident_type_by_animal(inc),
                       incident_outcome_by_zone=activity.outcomes_by_zone(inc))
        if days is not None:
            outputs.update(common_month_incidents=marts.common_month_incidents(days, inc),
                           incident_month_matrix=marts.incident_month_matrix(days, inc))
        if zones is not None:
            outputs.update(zone_risk_factors=marts.zone_risk_factors(zones, inc),
                           zone_incident_trend=marts.zone_incident_trend(zones, inc))
            if days is not None:
                outputs.update(habitat_season_incidents=marts.habitat_season_incidents(zones, days, inc))
    if pat is not None and zones is not None:
        outputs.update(high_risk_conservation_zones=marts.high_risk_conservation_zones(zones, pat),
                       zone_risk_ranking=marts.zone_risk_ranking(zones, pat))
        if rangers is not None:
            outputs.update(senior_ranger_need=marts.senior_ranger_need(zones, rangers, pat))
    for name, df in outputs.items():
        summary.append(("gold", name, publish(df, f"{warehouse}/gold/{name}")))
    rows = [(layer, name, path, spark.read.parquet(path).count()) for layer, name, path in summary]
    result = spark.createDataFrame(rows, "layer string, table string, path string, rows bigint")
    if failed:
        raise IngestError(f"refresh finished, but these tables failed to land: {', '.join(failed)}")
    return result


def restart(spark: SparkSession, load_list: DataFrame, audit: DataFrame, sources: dict[str, DataFrame],
            warehouse: str, run_ts: dt.datetime, batch_id: int) -> DataFrame:
    """Rerun only the tables whose latest attempt did not reach silver.

    They are landed again in full, so rows of a batch that landed but was never
    merged arrive too; the complete merge leaves rows it already has unchanged.
    """
    own = _own_audit(spark, warehouse)
    history = audit if own is None else audit.unionByName(own.select(*audit.columns))
    pending = restart_points(history).select("tablename")
    return refresh(spark, load_list.join(pending, "tablename", "left_semi"), audit, sources, warehouse,
                   run_ts, batch_id)


def _own_audit(spark: SparkSession, warehouse: str) -> DataFrame | None:
    return read_existing(spark, f"{warehouse}/audit", AUDIT_SCHEMA)


def _log(spark: SparkSession, warehouse: str, rows: list[dict]) -> None:
    entries = spark.createDataFrame([tuple(row.get(f.name) for f in AUDIT_SCHEMA.fields) for row in rows], AUDIT_SCHEMA)
    entries.coalesce(1).write.mode("append").parquet(f"{warehouse}/audit")


def source_snapshot(batches: DataFrame, spec: TableSpec) -> DataFrame:
    """What the source system holds now, derived from its landed batches: latest row per key, raw types."""
    return latest_versions(batches, spec).unionByName(null_key_rows(batches, spec))


def raw_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Source tables for extraction: dimension snapshots as they are, facts as their current source state."""
    sources = {name: raw(spark, root, spec.raw_table) for name, spec in DIMENSIONS.items()}
    for name, spec in FACTS.items():
        sources[name] = source_snapshot(raw(spark, root, spec.raw_table), spec)
    return sources


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """One daily refresh of a fresh warehouse from the raw tables under ``root``."""
    audit = raw(spark, root, "load_audit")
    next_batch = (audit.agg(F.max("batch_id")).collect()[0][0] or 0) + 1
    sources = raw_sources(spark, root)
    return refresh(spark, raw(spark, root, "load_list"), audit, sources, run_folder(spark, "warehouse"),
                   RUN_TS, next_batch).select("layer", "table", "rows")
