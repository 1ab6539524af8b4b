"""Quality and lineage reports over landed batches, dimensions and the landing area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kraal.operators import batches as ops
from kraal.operators import quality
from kraal.plans.common import current_incidents, current_patrols, raw, with_both, with_cci
from kraal.specs import FACT_INCIDENTS, FACT_PATROL

FACT_SOURCES = ((FACT_INCIDENTS, "incident_batches"), (FACT_PATROL, "patrol_batches"))


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    parts = [ops.quarantine_counts(raw(spark, root, t), spec) for spec, t in FACT_SOURCES]
    return parts[0].unionByName(parts[1])


def batch_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    parts = [ops.duplicate_counts(raw(spark, root, t), spec) for spec, t in FACT_SOURCES]
    return parts[0].unionByName(parts[1])


def merge_conflicts_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows to correct at the source before the type 2 merges accept their batch."""
    parts = [ops.merge_conflicts(raw(spark, root, t), spec) for spec, t in FACT_SOURCES]
    return parts[0].unionByName(parts[1], allowMissingColumns=True)


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    parts = [ops.lateness_profile(raw(spark, root, t), spec) for spec, t in FACT_SOURCES]
    return parts[0].unionByName(parts[1])


def watermark_missed_rows(spark: SparkSession, root: str) -> DataFrame:
    return ops.watermark_gaps(raw(spark, root, "patrol_batches"), FACT_PATROL)


def change_detect_report(spark: SparkSession, root: str) -> DataFrame:
    return ops.change_classes(raw(spark, root, "incident_batches"), FACT_INCIDENTS)


def outcome_transitions(spark: SparkSession, root: str) -> DataFrame:
    return ops.value_transitions(raw(spark, root, "incident_batches"), FACT_INCIDENTS, "outcome")


def referential_orphans(spark: SparkSession, root: str) -> DataFrame:
    inc, pat = current_incidents(spark, root), current_patrols(spark, root)
    zones, days, rangers = (raw(spark, root, "park_zones"), raw(spark, root, "calendar_days"),
                            raw(spark, root, "park_rangers"))
    checks = [
        quality.orphan_counts(inc, "fact_incidents", "zone_id", zones, "zone_id"),
        quality.orphan_counts(inc, "fact_incidents", "date_id", days, "date_id"),
        quality.orphan_counts(pat, "fact_patrol", "zone_id", zones, "zone_id"),
        quality.orphan_counts(pat, "fact_patrol", "date_id", days, "date_id"),
        quality.orphan_counts(pat, "fact_patrol", "ranger_id", rangers, "ranger_id"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def dimension_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return (quality.key_conflicts(raw(spark, root, "park_zones"), "zone_id", "dim_zone")
            .unionByName(quality.key_conflicts(raw(spark, root, "park_rangers"), "ranger_id", "dim_ranger"))
            .unionByName(quality.key_conflicts(raw(spark, root, "calendar_days"), "date_id", "dim_date")))


def zone_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.name_conflicts(raw(spark, root, "park_zones"))


def incident_type_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.spelling_variants(raw(spark, root, "incident_batches"), "incident_type")


def near_duplicate_incidents(spark: SparkSession, root: str) -> DataFrame:
    return quality.near_duplicates(current_incidents(spark, root))


def data_freshness(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for spec, t in FACT_SOURCES:
        parts.append(raw(spark, root, t).agg(
            F.countDistinct("batch_id").cast("bigint").alias("batches"),
            F.max("landed_at").alias("last_landed_at"), F.max("date").alias("max_date"))
            .select(F.lit(spec.name).alias("tablename"), "*"))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("lag_days", F.datediff(F.to_date("last_landed_at"), F.to_date("max_date")).cast("int"))


def batch_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    audit = (raw(spark, root, "load_audit").where(F.col("tablename").isin("fact_incidents", "fact_patrol"))
             .distinct()
             .groupBy("tablename", "batch_id")
             .agg(F.max(F.struct("load_timestamp", "status", "record_count")).alias("_a"))
             .select("tablename", "batch_id", F.col("_a.status").alias("audit_status"),
                     F.col("_a.record_count").alias("audit_count")))
    landed = None
    for spec, t in FACT_SOURCES:
        part = (raw(spark, root, t).groupBy("batch_id").agg(F.count(F.lit(1)).alias("landed_rows"))
                .select(F.lit(spec.name).alias("tablename"), "batch_id", "landed_rows"))
        landed = part if landed is None else landed.unionByName(part)
    joined = audit.join(landed, ["tablename", "batch_id"], "full_outer")
    rows = F.coalesce("landed_rows", F.lit(0)).cast("bigint")
    return joined.select("tablename", "batch_id", "audit_status", "audit_count", rows.alias("landed_rows"),
                         F.coalesce(F.col("audit_count") == rows, F.lit(False)).alias("match"))


def overwritten_landing_files(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for spec, t in FACT_SOURCES:
        b = raw(spark, root, t)
        per_batch = (b.groupBy("batch_id", "landed_at").agg(F.count(F.lit(1)).alias("rows_lost"))
                     .withColumn("file_name", F.concat(F.lit(f"{spec.name}_"),
                                                       F.date_format("landed_at", "ddMMyyyy"), F.lit(".json"))))
        # One row per batch: the window over file names sees a small input.
        last = F.max(F.struct("landed_at", "batch_id")).over(Window.partitionBy("file_name"))
        parts.append(per_batch.withColumn("_last", last)
                     .where(F.col("_last.batch_id") != F.col("batch_id"))
                     .select(F.lit(spec.name).alias("tablename"), "batch_id", "file_name",
                             F.col("_last.batch_id").alias("replaced_by"), F.col("rows_lost").cast("bigint")))
    return parts[0].unionByName(parts[1])


def landing_inventory(spark: SparkSession, root: str) -> DataFrame:
    files = raw(spark, root, "landing_files")
    seg = F.split("file_path", "/")
    archived = seg.getItem(2) == "archive"
    return (files.select(seg.getItem(1).alias("site"),
                         F.when(archived, seg.getItem(3)).otherwise(seg.getItem(2)).alias("tablename"),
                         F.when(archived, F.lit("archive")).otherwise(F.lit("landing")).alias("area"),
                         "size_bytes", "modified_at")
            .groupBy("site", "tablename", "area")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("bigint").alias("bytes"),
                 F.max("modified_at").alias("newest_modified")))


QUARANTINE_REPORT_SQL = """
SELECT 'fact_incidents' AS fact, batch_id, count(*) AS rows, count(*) FILTER (incident_id IS NULL) AS key_null,
       count(*) FILTER (date_id IS NULL) AS date_id_null,
       count(*) FILTER (incident_id IS NULL OR date_id IS NULL) AS quarantined
FROM incident_batches GROUP BY batch_id
UNION ALL
SELECT 'fact_patrol', batch_id, count(*), count(*) FILTER (patrol_id IS NULL), count(*) FILTER (date_id IS NULL),
       count(*) FILTER (patrol_id IS NULL AND date_id IS NULL)
FROM patrol_batches GROUP BY batch_id"""

_DUPLICATES_SQL = """
SELECT '{fact}' AS fact, r.batch_id, r.n AS rows, d.n AS distinct_rows, r.n - d.n AS repeated_copies,
       coalesce(c.n, 0) AS conflicting_keys
FROM (SELECT batch_id, count(*) AS n FROM {t} GROUP BY batch_id) r
JOIN (SELECT batch_id, count(*) AS n FROM (SELECT DISTINCT * FROM {t}) GROUP BY batch_id) d USING (batch_id)
LEFT JOIN (SELECT batch_id, count(*) AS n FROM (
             SELECT batch_id, {k} FROM (SELECT DISTINCT * FROM {t}) WHERE {k} IS NOT NULL
             GROUP BY batch_id, {k} HAVING count(*) > 1) GROUP BY batch_id) c USING (batch_id)"""

BATCH_DUPLICATE_REPORT_SQL = (_DUPLICATES_SQL.format(fact="fact_incidents", t="incident_batches", k="incident_id")
                              + "\nUNION ALL\n"
                              + _DUPLICATES_SQL.format(fact="fact_patrol", t="patrol_batches", k="patrol_id"))

_LATENESS_SQL = """
SELECT '{fact}' AS fact,
       CASE WHEN d <= 1 THEN '0-1' WHEN d <= 7 THEN '2-7' WHEN d <= 30 THEN '8-30' WHEN d <= 365 THEN '31-365'
            ELSE '>365' END AS band,
       count(*) AS rows,
       count(*) FILTER ({k} IS NOT NULL AND landed_at = fl AND batch_id = fb) AS first_landings,
       CAST(max(d) AS INTEGER) AS max_days
FROM (SELECT *, CAST(landed_at AS DATE) - CAST(date AS DATE) AS d,
             first_value(landed_at) OVER w AS fl, first_value(batch_id) OVER w AS fb
      FROM (SELECT DISTINCT * FROM {t})
      WINDOW w AS (PARTITION BY {k} ORDER BY landed_at, batch_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
WHERE date IS NOT NULL GROUP BY band"""

LATE_ARRIVAL_PROFILE_SQL = (_LATENESS_SQL.format(fact="fact_incidents", t="incident_batches", k="incident_id")
                            + "\nUNION ALL\n"
                            + _LATENESS_SQL.format(fact="fact_patrol", t="patrol_batches", k="patrol_id"))

WATERMARK_MISSED_ROWS_SQL = """
WITH o AS (SELECT batch_id, landed_at, row_number() OVER (ORDER BY landed_at, batch_id) AS ord
           FROM (SELECT DISTINCT batch_id, landed_at FROM patrol_batches)),
m AS (SELECT o.ord, max(p.date) AS bmax FROM patrol_batches p JOIN o USING (batch_id, landed_at) GROUP BY o.ord),
pm AS (SELECT ord, max(bmax) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
       FROM m),
r AS (SELECT p.*, o.ord, pm.prior_max, p.date IS NOT NULL AND p.date <= pm.prior_max AS missed
      FROM patrol_batches p JOIN o USING (batch_id, landed_at) JOIN pm ON pm.ord = o.ord)
SELECT batch_id, count(*) AS rows, count(*) FILTER (date IS NULL) AS null_dates,
       count(*) FILTER (missed) AS missed,
       count(*) FILTER (missed AND patrol_id IS NOT NULL AND EXISTS (
         SELECT 1 FROM r e WHERE e.patrol_id = r.patrol_id AND e.ord < r.ord AND (
           e.date_id IS DISTINCT FROM r.date_id OR e.date IS DISTINCT FROM r.date
           OR e.zone_id IS DISTINCT FROM r.zone_id OR e.ranger_id IS DISTINCT FROM r.ranger_id
           OR e.hours_patrolled IS DISTINCT FROM r.hours_patrolled
           OR e.sightings_count IS DISTINCT FROM r.sightings_count
           OR e.risk_score IS DISTINCT FROM r.risk_score))) AS missed_changes
FROM r GROUP BY batch_id"""

CHANGE_DETECT_REPORT_SQL = """
WITH o AS (SELECT batch_id, landed_at, row_number() OVER (ORDER BY landed_at, batch_id) AS ord
           FROM (SELECT DISTINCT batch_id, landed_at FROM incident_batches)),
r AS (SELECT DISTINCT i.incident_id, i.date_id, i.date, i.zone_id, i.incident_type, i.animals_involved,
             i.outcome, i.animals, i.batch_id, o.ord
      FROM incident_batches i JOIN o USING (batch_id, landed_at)),
p AS (SELECT r.*, (SELECT max(e.ord) FROM r e WHERE e.incident_id = r.incident_id AND e.ord < r.ord) AS pord
      FROM r),
c AS (SELECT p.*, e.incident_id IS NOT NULL AS has_prev,
        (e.date_id IS NOT DISTINCT FROM p.date_id AND e.date IS NOT DISTINCT FROM p.date
         AND e.zone_id IS NOT DISTINCT FROM p.zone_id AND e.incident_type IS NOT DISTINCT FROM p.incident_type
         AND e.animals_involved IS NOT DISTINCT FROM p.animals_involved
         AND e.outcome IS NOT DISTINCT FROM p.outcome AND e.animals IS NOT DISTINCT FROM p.animals) AS same,
        coalesce(e.date_id <> p.date_id OR e.date <> p.date OR e.zone_id <> p.zone_id
                 OR e.incident_type <> p.incident_type OR e.animals_involved <> p.animals_involved
                 OR e.outcome <> p.outcome OR e.animals <> p.animals, false) AS strict
      FROM p LEFT JOIN r e ON e.incident_id = p.incident_id AND e.ord = p.pord)
SELECT batch_id, count(*) AS rows, count(*) FILTER (incident_id IS NULL) AS null_keys,
       count(*) FILTER (incident_id IS NOT NULL AND NOT has_prev) AS new_keys,
       count(*) FILTER (has_prev AND same) AS unchanged,
       count(*) FILTER (has_prev AND strict) AS changed_strict,
       count(*) FILTER (has_prev AND NOT same AND NOT strict) AS changed_null_only
FROM c GROUP BY batch_id"""

OUTCOME_TRANSITIONS_SQL = """
WITH r AS (SELECT DISTINCT * EXCLUDE (landed_at), landed_at FROM incident_batches WHERE incident_id IS NOT NULL),
s AS (SELECT outcome, lag(outcome) OVER w AS prev, row_number() OVER w AS rn FROM r
      WINDOW w AS (PARTITION BY incident_id ORDER BY landed_at, batch_id))
SELECT prev AS from_outcome, outcome AS to_outcome, count(*) AS transitions FROM s
WHERE rn > 1 AND prev IS DISTINCT FROM outcome GROUP BY ALL"""

_ORPHAN_SQL = """
SELECT '{fact}' AS fact, '{col}' AS fact_column,
       count(*) FILTER (f.{col} IS NOT NULL AND d.v IS NULL) AS orphan_rows,
       count(DISTINCT f.{col}) FILTER (f.{col} IS NOT NULL AND d.v IS NULL) AS orphan_values,
       count(*) FILTER (f.{col} IS NULL) AS null_values
FROM {cte} f LEFT JOIN (SELECT DISTINCT CAST({dcol} AS BIGINT) AS v FROM {dim} WHERE {dcol} IS NOT NULL) d
  ON CAST(f.{col} AS BIGINT) = d.v"""

REFERENTIAL_ORPHANS_SQL = with_both("\nUNION ALL\n".join([
    _ORPHAN_SQL.format(fact="fact_incidents", col="zone_id", cte="cci", dim="park_zones", dcol="zone_id"),
    _ORPHAN_SQL.format(fact="fact_incidents", col="date_id", cte="cci", dim="calendar_days", dcol="date_id"),
    _ORPHAN_SQL.format(fact="fact_patrol", col="zone_id", cte="ccp", dim="park_zones", dcol="zone_id"),
    _ORPHAN_SQL.format(fact="fact_patrol", col="date_id", cte="ccp", dim="calendar_days", dcol="date_id"),
    _ORPHAN_SQL.format(fact="fact_patrol", col="ranger_id", cte="ccp", dim="park_rangers", dcol="ranger_id"),
]))

_KEYS_SQL = """
SELECT '{name}' AS dimension, CAST({k} AS BIGINT) AS key_value, count(*) AS copies,
       count(DISTINCT ({cols})) AS distinct_rows,
       CASE WHEN {k} IS NULL THEN 'null_key' WHEN count(DISTINCT ({cols})) = 1 THEN 'repeated'
            ELSE 'conflicting' END AS kind
FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) >= 2"""

DIMENSION_KEY_CONFLICTS_SQL = "\nUNION ALL\n".join([
    _KEYS_SQL.format(name="dim_zone", k="zone_id", t="park_zones",
                     cols="zone_id, zone_name, habitat_type, distance_from_gate, historical_poaching_count"),
    _KEYS_SQL.format(name="dim_ranger", k="ranger_id", t="park_rangers",
                     cols="ranger_id, ranger_name, years_of_experience"),
    _KEYS_SQL.format(name="dim_date", k="date_id", t="calendar_days",
                     cols="date_id, date, month, season, is_weekend"),
])

ZONE_NAME_CONFLICTS_SQL = """
SELECT zone_name, list_sort(list(DISTINCT zone_id)) AS zone_ids, list_sort(list(DISTINCT habitat_type)) AS habitats
FROM park_zones WHERE zone_id IS NOT NULL GROUP BY zone_name HAVING count(DISTINCT zone_id) >= 2"""

INCIDENT_TYPE_VARIANTS_SQL = """
SELECT lower(regexp_replace(incident_type, '^\\s+|\\s+$', '', 'g')) AS canonical,
       list_sort(list(DISTINCT incident_type)) AS variants, count(*) AS rows
FROM incident_batches WHERE incident_type IS NOT NULL GROUP BY canonical
HAVING count(DISTINCT incident_type) >= 2"""

NEAR_DUPLICATE_INCIDENTS_SQL = with_cci("""
SELECT zone_id, date, incident_type, list_sort(list(DISTINCT incident_id)) AS incident_ids,
       count(DISTINCT incident_id) AS n
FROM cci WHERE date IS NOT NULL GROUP BY ALL HAVING count(DISTINCT incident_id) >= 2""")

DATA_FRESHNESS_SQL = """
SELECT 'fact_incidents' AS tablename, count(DISTINCT batch_id) AS batches, max(landed_at) AS last_landed_at,
       max(date) AS max_date, CAST(CAST(max(landed_at) AS DATE) - CAST(max(date) AS DATE) AS INTEGER) AS lag_days
FROM incident_batches
UNION ALL
SELECT 'fact_patrol', count(DISTINCT batch_id), max(landed_at), max(date),
       CAST(CAST(max(landed_at) AS DATE) - CAST(max(date) AS DATE) AS INTEGER)
FROM patrol_batches"""

BATCH_RECONCILIATION_SQL = """
WITH a AS (SELECT tablename, batch_id, arg_max(status, (load_timestamp, status, record_count)) AS audit_status,
                  arg_max(record_count, (load_timestamp, status, record_count)) AS audit_count
           FROM (SELECT DISTINCT * FROM load_audit WHERE tablename IN ('fact_incidents', 'fact_patrol'))
           GROUP BY ALL),
l AS (SELECT 'fact_incidents' AS tablename, batch_id, count(*) AS n FROM incident_batches GROUP BY batch_id
      UNION ALL SELECT 'fact_patrol', batch_id, count(*) FROM patrol_batches GROUP BY batch_id)
SELECT coalesce(a.tablename, l.tablename) AS tablename, coalesce(a.batch_id, l.batch_id) AS batch_id,
       a.audit_status, a.audit_count, coalesce(l.n, 0) AS landed_rows,
       coalesce(a.audit_count = coalesce(l.n, 0), false) AS match
FROM a FULL OUTER JOIN l ON a.tablename = l.tablename AND a.batch_id = l.batch_id"""

_OVERWRITTEN_SQL = """
SELECT '{fact}' AS tablename, batch_id, file_name, last_batch AS replaced_by, rows_lost
FROM (SELECT *, arg_max(batch_id, (landed_at, batch_id)) OVER (PARTITION BY file_name) AS last_batch
      FROM (SELECT batch_id, landed_at, count(*) AS rows_lost,
                   '{fact}_' || strftime(landed_at, '%d%m%Y') || '.json' AS file_name
            FROM {t} GROUP BY batch_id, landed_at))
WHERE last_batch <> batch_id"""

OVERWRITTEN_LANDING_FILES_SQL = (_OVERWRITTEN_SQL.format(fact="fact_incidents", t="incident_batches")
                                 + "\nUNION ALL\n" + _OVERWRITTEN_SQL.format(fact="fact_patrol", t="patrol_batches"))

LANDING_INVENTORY_SQL = """
SELECT split_part(file_path, '/', 2) AS site,
       CASE WHEN split_part(file_path, '/', 3) = 'archive' THEN split_part(file_path, '/', 4)
            ELSE split_part(file_path, '/', 3) END AS tablename,
       CASE WHEN split_part(file_path, '/', 3) = 'archive' THEN 'archive' ELSE 'landing' END AS area,
       count(*) AS files, sum(size_bytes) AS bytes, max(modified_at) AS newest_modified
FROM landing_files GROUP BY ALL"""

MERGE_CONFLICTS_REPORT_SQL = """
WITH i AS (SELECT DISTINCT batch_id, incident_id, date_id, date, zone_id, incident_type, animals_involved, outcome, animals
           FROM incident_batches WHERE incident_id IS NOT NULL),
p AS (SELECT DISTINCT batch_id, patrol_id, date_id, date, zone_id, ranger_id, hours_patrolled, sightings_count, risk_score
      FROM patrol_batches WHERE patrol_id IS NOT NULL)
SELECT 'fact_incidents' AS fact, batch_id, incident_id AS record_id, date_id, date, zone_id, incident_type, animals_involved,
       outcome, animals, NULL AS ranger_id, NULL AS hours_patrolled, NULL AS sightings_count, NULL AS risk_score
FROM i QUALIFY count(*) OVER (PARTITION BY batch_id, incident_id) > 1
UNION ALL
SELECT 'fact_patrol', batch_id, patrol_id, date_id, date, zone_id, NULL, NULL, NULL, NULL, ranger_id, hours_patrolled,
       sightings_count, risk_score
FROM p QUALIFY count(*) OVER (PARTITION BY batch_id, patrol_id) > 1"""
