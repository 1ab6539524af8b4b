"""Landing jobs: decide what to load from the load list, extract, land as JSON lines, audit.

The load list and the audit log are control tables (one row per source table
or load attempt), so their decisions are taken on the driver; the extracts,
landing writes and archive copies are distributed Spark jobs.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kraal.functions.typing import flag_rows
from kraal.operators import loads
from kraal.operators.current import latest_versions, null_key_rows
from kraal.plans.common import raw
from kraal.session import run_folder
from kraal.sources import landing
from kraal.sources.rotation import LandingRotation
from kraal.sources.tables import RunTable, read_existing, replace_rows
from kraal.specs import ALL_TABLES, FACT_INCIDENTS, FACT_PATROL, TableSpec

# Time of the scheduled run the extract jobs are evaluated for.
RUN_TS = dt.datetime(2024, 1, 1)
# Tables that are landed at the same time.
TABLES_AT_ONCE = 4

AUDIT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("tablename", T.StringType()),
    T.StructField("loadtype", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("record_count", T.LongType()),
    T.StructField("high_watermark", T.TimestampType()),
    T.StructField("load_timestamp", T.TimestampType()),
    T.StructField("message", T.StringType()),
    T.StructField("landing_path", T.StringType()),
])


class IngestError(RuntimeError):
    """Some load-list entries failed; the others were landed and audited."""


def _sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: raw(spark, root, spec.raw_table) for name, spec in ALL_TABLES.items()}


def ingest(spark: SparkSession, load_list: DataFrame, audit: DataFrame, sources: dict[str, DataFrame],
           landing_root: str, run_ts: dt.datetime, batch_id: int, audit_path: str | None = None,
           raise_on_failure: bool = True, increments: bool = True, log: bool = True,
           at_once: int = TABLES_AT_ONCE) -> DataFrame:
    """Land every active, valid load-list entry and return one audit row per entry.

    Full loads take every row; increments take rows strictly after the table's
    safe watermark (largest high watermark of a successful load before
    ``run_ts``). Each landed table is written as a new batch folder first; the
    previous landing is archived only after that write. One table's failure is
    recorded and does not stop the others; after all entries an
    ``IngestError`` is raised if any failed (unless ``raise_on_failure`` is off).

    Up to ``at_once`` tables are landed side by side, so a slow one holds up no other; the audit rows keep
    the order of the load list. Set ``spark.scheduler.mode`` to ``FAIR`` to share the cores evenly among them.

    Increments follow the watermark column that the load list names. Without
    ``increments`` those tables are taken in full too, which also lands late rows
    and edits. Any table in ``sources`` can be landed. Without ``log`` the caller
    appends the returned rows to the audit, once what follows the landing is done.
    """
    entries = loads.classify_entries(load_list).join(
        load_list.select("tablename", "loadtype"), "tablename").collect()
    safe = {r["tablename"]: r["safe_watermark"] for r in loads.safe_watermarks(audit, run_ts).collect()}
    previous = _previous_landings(spark, audit_path)
    archiving = Lock()  # all tables share the archive's folder, which takes one writer at a time

    def land_entry(e) -> dict:
        name, mode = e["tablename"], e["load_mode"]
        row = dict(batch_id=batch_id, tablename=name, loadtype=mode, status=None, record_count=None,
                   high_watermark=None, load_timestamp=run_ts, message=None, landing_path=None)
        if e["decision"] == "inactive":
            row.update(status="SKIPPED", message="inactive entry")
        elif e["decision"] == "rejected":
            row.update(status="REJECTED", message=f"unknown load type {e['loadtype']!r}")
        elif name not in sources:
            row.update(status="FAILED", message=f"no source for table {name}")
        else:
            try:
                spec = ALL_TABLES.get(name) or source_spec(name, sources[name])
                column = (e["watermark_column"] or spec.watermark) if e["decision"] == "increment" else None
                since = (safe.get(name) or loads.NEVER_LOADED) if column and increments else None
                row.update(_land_one(spark, spec, sources[name], column, since, landing_root, run_ts, batch_id))
                if previous.get(name):
                    with archiving:
                        landing.archive_batches(spark, [previous[name]], f"{landing_root}/archive")
            except Exception as exc:  # one table's failure must not stop the others
                row.update(status="FAILED", message=str(exc).strip() or type(exc).__name__, record_count=None,
                           high_watermark=None)
        return row

    with ThreadPoolExecutor(at_once) as pool:
        # Wrapped once for each entry, since every wrapper holds one set of the session's local properties.
        jobs = [pool.submit(inheritable_thread_target(spark)(land_entry), entry) for entry in entries]
        results = [job.result() for job in jobs]
    report = spark.createDataFrame([tuple(r[f.name] for f in AUDIT_SCHEMA.fields) for r in results], AUDIT_SCHEMA)
    if audit_path and log:
        report.coalesce(1).write.mode("append").parquet(audit_path)
    failed = [r["tablename"] for r in results if r["status"] == "FAILED"]
    if failed and raise_on_failure:
        raise IngestError(f"failed to land: {', '.join(failed)}")
    return report


def source_spec(name: str, source: DataFrame) -> TableSpec:
    """Spec for landing a table as its source has it; timestamps land as epoch milliseconds."""
    return TableSpec(name=name, key=source.columns[0], columns=tuple(source.columns),
                     millis_columns=tuple(column for column, kind in source.dtypes if kind == "timestamp"))


def _land_one(spark, spec: TableSpec, source: DataFrame, watermark: str | None, since: dt.datetime | None,
              landing_root: str, run_ts: dt.datetime, batch_id: int) -> dict:
    """Land a table's rows after ``since`` on its ``watermark`` column; all rows if ``since`` is None."""
    rows = loads.extract_since(source.select(*spec.columns), watermark, since)
    obs = Observation(f"landed_{spec.name}_{batch_id}")
    measured = rows.observe(obs, F.count(F.lit(1)).alias("n"),
                            (F.max(watermark) if watermark else F.lit(None)).cast("timestamp").alias("hw"))
    folder = landing.land(measured, landing_root, spec, run_ts.date(), batch_id)
    got = obs.get
    return dict(status="SUCCESS", record_count=int(got["n"]),
                high_watermark=got["hw"],
                message=f"landed {got['n']} rows", landing_path=folder)


def _previous_landings(spark: SparkSession, audit_path: str | None) -> dict[str, str]:
    if not audit_path:
        return {}
    log = read_existing(spark, audit_path, AUDIT_SCHEMA)
    if log is None:
        return {}
    last = (log.where((F.col("status") == "SUCCESS") & F.col("landing_path").isNotNull())
            .groupBy("tablename").agg(F.max(F.struct("load_timestamp", "batch_id", "landing_path")).alias("l"))
            .select("tablename", "l.landing_path").collect())
    return {r["tablename"]: r["landing_path"] for r in last}


# ---------------------------------------------------------------- registered jobs

def config_driven_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land every active table of the load list as of the scheduled run time; one audit row per entry."""
    audit = raw(spark, root, "load_audit")
    next_batch = (audit.agg(F.max("batch_id")).collect()[0][0] or 0) + 1
    base = run_folder(spark, "ingest")
    report = ingest(spark, raw(spark, root, "load_list"), audit, _sources(spark, root), f"{base}/landing",
                    RUN_TS, next_batch, audit_path=f"{base}/audit")
    return report.select("tablename", "loadtype", "status", "record_count", "high_watermark", "load_timestamp")


def active_load_entries(spark: SparkSession, root: str) -> DataFrame:
    return loads.classify_entries(raw(spark, root, "load_list"))


def latest_watermark(spark: SparkSession, root: str) -> DataFrame:
    return loads.watermark_pairs(raw(spark, root, "load_list"), raw(spark, root, "load_audit"))


def load_audit_summary(spark: SparkSession, root: str) -> DataFrame:
    return loads.audit_summary(raw(spark, root, "load_audit"))


def restart_after_stop(spark: SparkSession, root: str) -> DataFrame:
    return loads.restart_points(raw(spark, root, "load_audit"))


def load_failure_causes(spark: SparkSession, root: str) -> DataFrame:
    return loads.failure_causes(raw(spark, root, "load_audit"))


RANGER_SOURCE_SCHEMA = "ranger_id bigint, ranger_name string, years_of_experience int"


def full_extract(spark: SparkSession, root: str) -> DataFrame:
    """Full extract of the ranger dimension, landed as JSON lines and read back unchanged."""
    spec = ALL_TABLES["dim_ranger"]
    base = run_folder(spark, "full_extract")
    audit = raw(spark, root, "load_audit")
    next_batch = (audit.agg(F.max("batch_id")).collect()[0][0] or 0) + 1
    result = _land_one(spark, spec, raw(spark, root, spec.raw_table), None, None,
                       f"{base}/landing", RUN_TS, next_batch)
    entry = dict(batch_id=next_batch, tablename=spec.name, loadtype="full", load_timestamp=RUN_TS, **result)
    spark.createDataFrame([tuple(entry.get(f.name) for f in AUDIT_SCHEMA.fields)], AUDIT_SCHEMA) \
        .write.mode("append").parquet(f"{base}/audit")
    return spark.read.schema(RANGER_SOURCE_SCHEMA).json(result["landing_path"])


def incremental_extract(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Patrol source rows strictly after the table's safe watermark; the filter reaches the scan."""
    audit = raw(spark, root, "load_audit").where(F.col("tablename") == FACT_PATROL.name)
    row = loads.safe_watermarks(audit, run_ts).collect()
    since = (row[0]["safe_watermark"] if row else None) or loads.NEVER_LOADED
    return loads.extract_since(raw(spark, root, FACT_PATROL.raw_table), "date", since) \
        .select(*FACT_PATROL.columns)


def land_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """Each incident batch row as a landing JSON line with its file name."""
    return landing.encode_lines(raw(spark, root, FACT_INCIDENTS.raw_table), FACT_INCIDENTS)


def land_all_batches(encoded: DataFrame, landing_root: str, spec: TableSpec) -> str:
    """Write encoded lines as one folder of part files per table, file name and batch id."""
    folder = f"{landing_root.rstrip('/')}/{spec.name}"
    encoded.select("file_name", "batch_id", "line").write.mode("append") \
        .partitionBy("file_name", "batch_id").text(folder)
    return folder


def landing_rotation(spark: SparkSession, root: str) -> DataFrame:
    """Land every fact batch, archive all but each table's newest, and report where each one lies."""
    states = []
    for spec in (FACT_INCIDENTS, FACT_PATROL):
        rotation = LandingRotation(spark, spec)
        rotation.land(raw(spark, root, spec.raw_table))
        states.append(rotation.state())
    return states[0].unionByName(states[1]).select("tablename", "batch_id", "area", "archive_day", "lines")


def rebuild_from_archive(spark: SparkSession, root: str) -> DataFrame:
    """Current incidents rebuilt from the landed and archived lines alone, after a loss of the warehouse.

    Each incident comes from its latest file, by the date in the file's name. Lines that cannot be read
    are kept beside the rebuilt table, with their file and line number.
    """
    spec, base = FACT_INCIDENTS, run_folder(spark, "rebuild")
    lines = _lines_of(spark, root, spec).where(landing.file_day("file_path").isNotNull())
    landing.unreadable_lines(lines).write.parquet(f"{base}/unreadable")
    rows = landing.parse_landed_lines(lines, spec).withColumns({"landed_at": landing.file_day("file_path"), "batch_id": F.lit(0)})
    silver = RunTable(spark, f"{base}/{spec.name}")
    replace_rows(flag_rows(latest_versions(rows, spec).unionByName(null_key_rows(rows, spec)), spec), silver)
    return silver.read()


def archive_landing(spark: SparkSession, root: str) -> DataFrame:
    return landing.archive_plan(raw(spark, root, "landing_files"))


def _lines_of(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    return raw(spark, root, "landing_lines").where(F.col("file_path").contains(f"/{spec.name}/"))


def bronze_landing_read(spark: SparkSession, root: str) -> DataFrame:
    """Landed patrol JSON lines as typed bronze rows."""
    return landing.parse_landed_lines(_lines_of(spark, root, FACT_PATROL), FACT_PATROL)


def schema_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every reason each landed incident line breaks the source schema; invalid lines are quarantined.

    The validation is computed once and written; the quarantine (invalid lines
    with their text and reasons) and the returned report both read that copy.
    """
    lines = _lines_of(spark, root, FACT_INCIDENTS)
    folder = run_folder(spark, "validation")
    landing.validate_lines(lines, FACT_INCIDENTS).write.parquet(f"{folder}/report")
    report = spark.read.parquet(f"{folder}/report")
    quarantine_invalid_lines(lines, report, f"{folder}/quarantine")
    return report


def quarantine_invalid_lines(lines: DataFrame, validated: DataFrame, path: str) -> None:
    """Write lines that break the schema, with their reasons, to a quarantine location."""
    (lines.join(validated.where(~F.col("valid")), ["file_path", "line_number"])
     .select("file_path", "line_number", "line", "reasons")
     .write.mode("append").parquet(path))


ACTIVE_LOAD_ENTRIES_SQL = """
SELECT tablename, coalesce(is_active = '1', false) AS active, lower(loadtype) AS load_mode,
       CASE WHEN NOT coalesce(is_active = '1', false) THEN 'inactive'
            WHEN lower(loadtype) IN ('full', 'increment') THEN lower(loadtype) ELSE 'rejected' END AS decision,
       CASE WHEN coalesce(is_active = '1', false) AND lower(loadtype) = 'increment' AND watermark <> ''
            THEN watermark END AS watermark_column
FROM load_list"""

LATEST_WATERMARK_SQL = """
SELECT t.tablename,
  coalesce((SELECT max(load_timestamp) FROM load_audit a WHERE a.tablename = t.tablename),
           TIMESTAMPTZ '1900-01-01 00:00:00+00') AS as_written_watermark,
  coalesce((SELECT max(high_watermark) FROM load_audit a WHERE a.tablename = t.tablename AND status = 'SUCCESS'),
           TIMESTAMPTZ '1900-01-01 00:00:00+00') AS safe_watermark
FROM (SELECT DISTINCT tablename FROM load_list) t"""

LOAD_AUDIT_SUMMARY_SQL = """
SELECT tablename, count(*) AS attempts, count(*) FILTER (status = 'SUCCESS') AS successes,
       count(*) FILTER (status = 'FAILED') AS failures, count(*) FILTER (status = 'STARTED') AS stopped,
       count(*) FILTER (status IS NULL OR status NOT IN ('SUCCESS', 'FAILED', 'STARTED')) AS unknown,
       CAST(coalesce(sum(record_count) FILTER (status = 'SUCCESS'), 0) AS BIGINT) AS rows_landed,
       max(load_timestamp) FILTER (status = 'SUCCESS') AS last_success,
       max(high_watermark) FILTER (status = 'SUCCESS') AS last_high_watermark
FROM (SELECT DISTINCT * FROM load_audit) GROUP BY tablename"""

RESTART_AFTER_STOP_SQL = """
WITH d AS (SELECT DISTINCT * FROM load_audit),
r AS (SELECT *, row_number() OVER (PARTITION BY tablename
                                   ORDER BY load_timestamp DESC, batch_id DESC, status DESC NULLS LAST) AS rn
      FROM d),
s AS (SELECT tablename, coalesce(max(high_watermark) FILTER (status = 'SUCCESS'),
                                 TIMESTAMPTZ '1900-01-01 00:00:00+00') AS resume_from FROM d GROUP BY tablename)
SELECT r.tablename, r.status AS last_status, r.load_timestamp AS last_attempt, r.batch_id AS last_batch_id,
       s.resume_from
FROM r JOIN s USING (tablename) WHERE rn = 1 AND r.status IS DISTINCT FROM 'SUCCESS'"""

LOAD_FAILURE_CAUSES_SQL = """
SELECT tablename,
       CASE WHEN message IS NULL OR trim(split_part(message, chr(10), 1), ' ' || chr(9) || chr(13) || chr(11) || chr(12)) = ''
            THEN '(none)'
            ELSE trim(split_part(message, chr(10), 1), ' ' || chr(9) || chr(13) || chr(11) || chr(12)) END AS cause,
       count(*) AS failures, min(load_timestamp) AS first_seen, max(load_timestamp) AS last_seen
FROM (SELECT DISTINCT * FROM load_audit) WHERE status = 'FAILED' GROUP BY ALL"""

INCREMENTAL_EXTRACT_SQL = """
SELECT patrol_id, date_id, date, zone_id, ranger_id, hours_patrolled, sightings_count, risk_score
FROM patrol_batches
WHERE date > coalesce((SELECT max(high_watermark) FROM load_audit
                       WHERE tablename = 'fact_patrol' AND status = 'SUCCESS'
                         AND load_timestamp < TIMESTAMPTZ '2024-01-01 00:00:00+00'),
                      TIMESTAMPTZ '1900-01-01 00:00:00+00')"""

FULL_EXTRACT_SQL = "SELECT * FROM park_rangers"

ARCHIVE_LANDING_SQL = """
WITH f AS (SELECT file_path, string_split(file_path, '/') AS seg FROM landing_files
           WHERE len(string_split(file_path, '/')) = 4 AND split_part(file_path, '/', 1) = 'landing'
             AND split_part(file_path, '/', 3) <> 'archive'),
s AS (SELECT *, seg[4] AS name,
             split_part(reverse(split_part(reverse(seg[4]), '_', 1)), '.', 1) AS stamp FROM f),
v AS (SELECT *, coalesce(name LIKE '%.json' AND contains(name, '_') AND regexp_matches(stamp, '^[0-9]{8}$')
                         AND strftime(try_strptime(stamp, '%d%m%Y'), '%d%m%Y') = stamp, false) AS valid FROM s)
SELECT file_path, valid,
       CASE WHEN valid THEN substr(stamp, 5, 4) END AS year, CASE WHEN valid THEN substr(stamp, 3, 2) END AS month,
       CASE WHEN valid THEN substr(stamp, 1, 2) END AS day,
       CASE WHEN valid THEN 'landing/' || seg[2] || '/archive/' || seg[3] || '/' || substr(stamp, 5, 4) || '/'
                            || substr(stamp, 3, 2) || '/' || substr(stamp, 1, 2) || '/' || name END AS archive_path
FROM v"""

LANDING_ROTATION_SQL = """
WITH landed AS (SELECT 'fact_incidents' AS tablename, batch_id, landed_at FROM incident_batches
                UNION ALL SELECT 'fact_patrol', batch_id, landed_at FROM patrol_batches),
batches AS (SELECT tablename, batch_id, landed_at, count(*) AS lines,
                   row_number() OVER (PARTITION BY tablename ORDER BY landed_at DESC, batch_id DESC) = 1 AS newest
            FROM landed GROUP BY tablename, batch_id, landed_at)
SELECT tablename, batch_id, CASE WHEN newest THEN 'landing' ELSE 'archive' END AS area,
       CASE WHEN NOT newest THEN strftime(landed_at, '%Y/%m/%d') END AS archive_day, lines FROM batches"""
