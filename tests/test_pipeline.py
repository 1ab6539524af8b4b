"""The daily refresh end to end, and a second run on the same warehouse."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kraal.plans import gold, pipeline
from kraal.plans.common import raw
from kraal.specs import ALL_TABLES


def test_daily_refresh_publishes_silver_and_gold(spark, small):
    out = {(r["layer"], r["table"]): r["rows"] for r in pipeline.daily_refresh(spark, small).collect()}
    assert out[("silver", "dim_date")] == raw(spark, small, "calendar_days").count()
    assert ("gold", "common_incident_type") in out and ("gold", "high_risk_conservation_zones") in out
    assert out[("gold", "common_incident_type")] == gold.common_incident_type(spark, small).count()
    assert out[("gold", "common_month_incidents")] == gold.common_month_incidents(spark, small).count()


def test_second_run_merges_into_existing_history(spark, small):
    warehouse = os.path.join(spark.conf.get("spark.checkpoint.dir"), "warehouse-two-runs")
    audit = raw(spark, small, "load_audit")
    sources = pipeline.raw_sources(spark, small)
    load_list = raw(spark, small, "load_list")
    pipeline.refresh(spark, load_list, audit, sources, warehouse, dt.datetime(2024, 1, 1), 100)
    hist = pipeline.silver_table(spark, warehouse, ALL_TABLES["fact_patrol"])
    first = hist.read().count()
    pipeline.refresh(spark, load_list, audit, sources, warehouse, dt.datetime(2024, 1, 2), 101)
    # The same source rows landed again: the complete merge leaves the history unchanged.
    assert hist.read().count() == first
    assert hist.read().where(~F.col("is_current")).count() == 0


def test_restart_reruns_only_unfinished_tables(spark, small):
    warehouse = os.path.join(spark.conf.get("spark.checkpoint.dir"), "warehouse-restart")
    audit = raw(spark, small, "load_audit").limit(0)
    sources = pipeline.raw_sources(spark, small)
    load_list = raw(spark, small, "load_list")
    sources_without_zones = {k: v for k, v in sources.items() if k != "dim_zone"}
    try:
        pipeline.refresh(spark, load_list, audit, sources_without_zones, warehouse, dt.datetime(2024, 1, 1), 200)
    except Exception:
        pass
    out = pipeline.restart(spark, load_list, audit, sources, warehouse, dt.datetime(2024, 1, 2), 201)
    silver_tables = {r["table"] for r in out.where("layer = 'silver'").collect()}
    assert "dim_zone" in silver_tables and "fact_patrol" not in silver_tables


def _refresh(spark, warehouse, sources, root, day, batch):
    return pipeline.refresh(spark, raw(spark, root, "load_list"), raw(spark, root, "load_audit"), sources, warehouse,
                            dt.datetime(2024, 1, day), batch)


def _mart(spark, out, name):
    path = next(r["path"] for r in out.collect() if r["table"] == name)
    return sorted(tuple(r) for r in spark.read.parquet(path).collect())


def test_late_rows_and_old_edits_reach_silver_and_marts(spark, small):
    warehouse = os.path.join(spark.conf.get("spark.checkpoint.dir"), "warehouse-late")
    sources = pipeline.raw_sources(spark, small)
    facts = sources["fact_incidents"]
    edited, late = [r["incident_id"] for r in facts.where("incident_id is not null and date_id is not null").orderBy("date").limit(2).collect()]
    before = facts.where(F.col("incident_id").isNull() | (F.col("incident_id") != late)).withColumn(
        "outcome", F.when(F.col("incident_id") == edited, F.lit("Old")).otherwise(F.col("outcome")))
    _refresh(spark, warehouse, sources | {"fact_incidents": before}, small, 1, 100)
    out = _refresh(spark, warehouse, sources, small, 2, 101)
    current = pipeline.silver_table(spark, warehouse, ALL_TABLES["fact_incidents"]).read_current()
    assert current.where(F.col("incident_id").isin(edited, late) & (F.coalesce("outcome", F.lit("")) != "Old")).count() == 2
    assert _mart(spark, out, "common_incident_type") == sorted(tuple(r) for r in gold.common_incident_type(spark, small).collect())


def test_a_crash_before_silver_is_repaired_by_restart(spark, small, monkeypatch):
    warehouse = os.path.join(spark.conf.get("spark.checkpoint.dir"), "warehouse-crash")
    sources, load_list = pipeline.raw_sources(spark, small), raw(spark, small, "load_list")
    audit = raw(spark, small, "load_audit").limit(0)

    def crash(*args, **kwargs):
        raise RuntimeError("lost")

    with monkeypatch.context() as patched:
        patched.setattr(pipeline.scd, "merge_current", crash)
        with pytest.raises(RuntimeError):
            pipeline.refresh(spark, load_list, audit, sources, warehouse, dt.datetime(2024, 1, 1), 100)
    pipeline.restart(spark, load_list, audit, sources, warehouse, dt.datetime(2024, 1, 2), 101)
    current = pipeline.silver_table(spark, warehouse, ALL_TABLES["fact_patrol"]).read_current()
    assert current.count() == sources["fact_patrol"].distinct().count()
