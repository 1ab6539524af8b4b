"""Load-list decisions, watermarks, audit summaries, extracts and landing."""

import datetime as dt
import decimal
import glob
import json
import os
import re
import time
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from kraal.plans import ingest
from kraal.specs import FACT_INCIDENTS, FACT_PATROL
from tests.oracle import assert_same

CASES = {
    "active_load_entries": (ingest.active_load_entries, ingest.ACTIVE_LOAD_ENTRIES_SQL),
    "latest_watermark": (ingest.latest_watermark, ingest.LATEST_WATERMARK_SQL),
    "load_audit_summary": (ingest.load_audit_summary, ingest.LOAD_AUDIT_SUMMARY_SQL),
    "restart_after_stop": (ingest.restart_after_stop, ingest.RESTART_AFTER_STOP_SQL),
    "load_failure_causes": (ingest.load_failure_causes, ingest.LOAD_FAILURE_CAUSES_SQL),
    "incremental_extract": (ingest.incremental_extract, ingest.INCREMENTAL_EXTRACT_SQL),
    "full_extract": (ingest.full_extract, ingest.FULL_EXTRACT_SQL),
    "landing_rotation": (ingest.landing_rotation, ingest.LANDING_ROTATION_SQL),
    "archive_landing": (ingest.archive_landing, ingest.ARCHIVE_LANDING_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["small", "medium", "odd"])
def test_load_job_matches_reference_sql(spark, request, name, scale):
    root = request.getfixturevalue(scale)
    job, sql = CASES[name]
    assert_same(job(spark, root), root, sql)


def test_incremental_filter_reaches_the_scan(spark, small):
    plan = ingest.incremental_extract(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), GreaterThan(date," in plan


def test_config_driven_ingest(spark, medium):
    out = {r["tablename"]: r for r in ingest.config_driven_ingest(spark, medium).collect()}
    assert out["dim_vehicle"]["status"] == "SKIPPED"          # is_active 'true'
    assert out["dim_gate"]["status"] == "SKIPPED"             # is_active ' 1'
    assert out["fact_snares"]["status"] == "REJECTED"         # 'incremental'
    assert out["dim_ranger"]["status"] == "SUCCESS" and out["dim_ranger"]["loadtype"] == "full"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    w = con.execute(f"""SELECT max(high_watermark) FROM '{medium}/load_audit.parquet'
                        WHERE tablename='fact_patrol' AND status='SUCCESS'
                          AND load_timestamp < TIMESTAMPTZ '2024-01-01 00:00:00+00'""").fetchall()[0][0]
    n, hw = con.execute(f"SELECT count(*), max(date) FROM '{medium}/patrol_batches.parquet' WHERE date > ?",
                        [w]).fetchall()[0]
    assert out["fact_patrol"]["record_count"] == n
    assert out["fact_patrol"]["high_watermark"].replace(tzinfo=dt.timezone.utc) == hw
    assert out["dim_date"]["high_watermark"] is None
    assert out["dim_date"]["record_count"] == con.execute(
        f"SELECT count(*) FROM '{medium}/calendar_days.parquet'").fetchall()[0][0]


def test_failed_table_does_not_stop_others(spark, small):
    from kraal.plans.common import raw
    load_list = spark.createDataFrame(
        [("db", "dim_zone", "full", None, "1", None), ("db", "fact_missing", "increment", "date", "1", None)],
        "database string, tablename string, loadtype string, watermark string, is_active string, "
        "target_path string")
    audit = raw(spark, small, "load_audit")
    base = os.path.join(spark.conf.get("spark.checkpoint.dir"), "ingest-failure")
    sources = {"dim_zone": raw(spark, small, "park_zones")}
    with pytest.raises(ingest.IngestError):
        ingest.ingest(spark, load_list, audit, sources, f"{base}/landing", dt.datetime(2024, 1, 1), 7,
                      audit_path=f"{base}/audit")
    log = {r["tablename"]: r["status"] for r in spark.read.parquet(f"{base}/audit").collect()}
    assert log == {"dim_zone": "SUCCESS", "fact_missing": "FAILED"}
    # A second run lands a new batch and archives the first one.
    report = ingest.ingest(spark, load_list.where("tablename = 'dim_zone'"), audit, sources,
                           f"{base}/landing", dt.datetime(2024, 1, 2), 8, audit_path=f"{base}/audit")
    assert report.collect()[0]["status"] == "SUCCESS"
    archived = spark.read.text(f"{base}/landing/archive")
    assert archived.where(F.col("batch_id") == 7).count() == raw(spark, small, "park_zones").count()


def test_a_slow_table_holds_up_no_other(spark, small):
    from kraal.plans.common import raw
    base = os.path.join(spark.conf.get("spark.checkpoint.dir"), "side-by-side")
    tables = {"dim_zone": "park_zones", "dim_ranger": "park_rangers", "dim_date": "calendar_days"}
    sources = {name: raw(spark, small, table) for name, table in tables.items()}
    landed = []

    class Slow(dict):
        """Sources of which the first listed one opens only after all others have landed."""
        def __getitem__(self, name):
            if name == "dim_zone":
                deadline = time.monotonic() + 300
                while len(landed) < 2 and time.monotonic() < deadline:
                    landed[:] = glob.glob(f"{base}/landing/*/*/*/_SUCCESS")
                    time.sleep(0.1)
            return super().__getitem__(name)

    load_list = spark.createDataFrame([("db", name, "full", None, "1", None) for name in tables],
                                      "database string, tablename string, loadtype string, watermark string, is_active string, target_path string")
    report = ingest.ingest(spark, load_list, raw(spark, small, "load_audit"), Slow(sources), f"{base}/landing", dt.datetime(2024, 1, 1), 7)
    assert {r["tablename"]: r["record_count"] for r in report.collect()} == {name: df.count() for name, df in sources.items()}
    assert len(landed) == 2


def _as_text(row):
    return tuple(str(x) for x in row)


def _incident_rows(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con.execute(f"""SELECT incident_id, date_id, epoch_ms(date), zone_id, incident_type, animals_involved,
                                  outcome, animals, batch_id, strftime(landed_at, '%d%m%Y')
                           FROM '{root}/incident_batches.parquet'""").fetchall()


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_land_jsonl_round_trip(spark, request, scale):
    root = request.getfixturevalue(scale)
    got = []
    for r in ingest.land_jsonl(spark, root).collect():
        obj = json.loads(r["line"])
        assert list(obj) == list(FACT_INCIDENTS.columns)
        got.append((*[obj[c] for c in FACT_INCIDENTS.columns], r["batch_id"], r["file_name"]))
    want = [(*row[:9], f"fact_incidents_{row[9]}.json") for row in _incident_rows(root)]
    assert sorted(got, key=_as_text) == sorted(want, key=_as_text)


def test_land_all_batches_writes_folder_per_batch(spark, small):
    encoded = ingest.land_jsonl(spark, small)
    base = os.path.join(spark.conf.get("spark.checkpoint.dir"), "landed-batches")
    folder = ingest.land_all_batches(encoded, base, FACT_INCIDENTS)
    back = spark.read.text(folder)
    assert back.count() == encoded.count()
    assert back.select("file_name", "batch_id").distinct().count() == encoded.select(
        "file_name", "batch_id").distinct().count()


# ------------------------------------------------------------ brute-force readers of landed lines

def _whole(value, allow_text=True):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, str):
        if not allow_text:
            return None
        try:
            value = decimal.Decimal(value.strip())
        except decimal.InvalidOperation:
            return None
    d = decimal.Decimal(str(value)) if isinstance(value, float) else decimal.Decimal(value)
    if not d.is_finite() or d != d.to_integral_value():
        return None
    return int(d)


def _load(line):
    try:
        obj = json.loads(line, parse_float=decimal.Decimal)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _lines(root, table):
    con = duckdb.connect()
    return con.execute(f"""SELECT file_path, line_number, line FROM '{root}/landing_lines.parquet'
                           WHERE contains(file_path, '/{table}/')""").fetchall()


def _brute_bronze(root):
    out = []
    for path, num, line in _lines(root, "fact_patrol"):
        obj = _load(line)
        if obj is None:
            continue
        row = [path, num]
        for c in FACT_PATROL.columns:
            v = obj.get(c)
            if c == "risk_score":
                row.append(None if v is None or isinstance(v, (str, bool)) else float(v))
            else:
                row.append(_whole(v))
        out.append(tuple(row))
    return out


def _rounded(rows):
    return sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in rows)


@pytest.mark.parametrize("scale", ["small", "medium"])
def test_bronze_landing_read_matches_brute_force(spark, request, scale):
    root = request.getfixturevalue(scale)
    got = [tuple(r) for r in ingest.bronze_landing_read(spark, root).collect()]
    assert _rounded(got) == _rounded(_brute_bronze(root))


def test_any_supplied_table_lands_by_the_watermark_of_the_load_list(spark):
    import datetime as dt
    from kraal.session import run_folder
    source = spark.createDataFrame([(1, dt.datetime(2024, 1, 1)), (2, dt.datetime(2024, 1, 3))], "report_id long, saved timestamp")
    load_list = spark.createDataFrame([("db", "reports", "increment", "saved", "1", None)],
                                      "database string, tablename string, loadtype string, watermark string, is_active string, target_path string")
    audit = spark.createDataFrame([("reports", "SUCCESS", dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2))],
                                  "tablename string, status string, high_watermark timestamp, load_timestamp timestamp")
    base = run_folder(spark, "any-table")
    row = ingest.ingest(spark, load_list, audit, {"reports": source}, base, dt.datetime(2024, 1, 5), 1).first()
    assert (row.status, row.record_count, row.high_watermark) == ("SUCCESS", 1, dt.datetime(2024, 1, 3))
    assert spark.read.json(row.landing_path).first().report_id == 2


def _rebuilt(rows):
    """The rebuilt incidents by plain Python, from typed rows (file path, values)."""
    best, unkeyed = {}, set()
    order = lambda values: [(v is not None, v.encode() if isinstance(v, str) else v or 0) for v in values]
    for path, values in rows:
        if not (stamp := re.search(r"_(\d{2})(\d{2})(\d{4})\.json$", path)):
            continue
        if values[0] is None:
            unkeyed.add(values)
        else:
            best[values[0]] = max(best.get(values[0], ((), [], None)), (stamp.groups()[::-1], order(values), values))
    return [(*v, v[0] is None or v[1] is None) for v in [*(b[2] for b in best.values()), *unkeyed]]
