"""Dashboard tables: zone risk, incident mix, outcomes and seasonal patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kraal.operators import marts
from kraal.plans.common import current_incidents, current_patrols, raw, with_cci, with_ccp


def zone_risk_ranking(spark: SparkSession, root: str) -> DataFrame:
    return marts.zone_risk_ranking(raw(spark, root, "park_zones"), current_patrols(spark, root))


def incident_type_share(spark: SparkSession, root: str) -> DataFrame:
    return marts.incident_type_share(current_incidents(spark, root))


def outcome_rate(spark: SparkSession, root: str) -> DataFrame:
    return marts.outcome_rate(current_incidents(spark, root))


def incident_month_matrix(spark: SparkSession, root: str) -> DataFrame:
    return marts.incident_month_matrix(raw(spark, root, "calendar_days"), current_incidents(spark, root))


def incident_type_by_animal(spark: SparkSession, root: str) -> DataFrame:
    return marts.incident_type_by_animal(current_incidents(spark, root))


def habitat_season_incidents(spark: SparkSession, root: str) -> DataFrame:
    return marts.habitat_season_incidents(raw(spark, root, "park_zones"), raw(spark, root, "calendar_days"),
                                          current_incidents(spark, root))


def zone_risk_factors(spark: SparkSession, root: str) -> DataFrame:
    return marts.zone_risk_factors(raw(spark, root, "park_zones"), current_incidents(spark, root))


def senior_ranger_need(spark: SparkSession, root: str) -> DataFrame:
    return marts.senior_ranger_need(raw(spark, root, "park_zones"), raw(spark, root, "park_rangers"),
                                    current_patrols(spark, root))


def zone_incident_trend(spark: SparkSession, root: str) -> DataFrame:
    return marts.zone_incident_trend(raw(spark, root, "park_zones"), current_incidents(spark, root))


ZONE_RISK_RANKING_SQL = with_ccp("""
, z AS (
  SELECT zone_id, count(*) AS patrols, CAST(sum(hours_patrolled) AS BIGINT) AS hours,
         CAST(sum(sightings_count) AS BIGINT) AS sightings,
         CAST(avg(risk_score) AS DOUBLE) AS mean_risk, CAST(max(risk_score) AS DOUBLE) AS max_risk
  FROM ccp WHERE zone_id IN (SELECT zone_id FROM park_zones WHERE zone_id IS NOT NULL)
  GROUP BY zone_id)
SELECT *, CAST(dense_rank() OVER (ORDER BY mean_risk DESC NULLS LAST) AS INTEGER) AS risk_rank FROM z""")

INCIDENT_TYPE_SHARE_SQL = with_cci("""
SELECT incident_type, count(*) AS incidents,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM cci GROUP BY incident_type""")

OUTCOME_RATE_SQL = with_cci("""
, t AS (SELECT incident_type, outcome, count(*) AS incidents FROM cci
        WHERE incident_type IN ('Poaching Attempt', 'Trespassing') GROUP BY ALL),
  s AS (SELECT *, sum(incidents) OVER (PARTITION BY incident_type) AS type_total FROM t)
SELECT incident_type, outcome, incidents, CAST(type_total AS BIGINT) AS type_total,
       100.0 * incidents / type_total AS pct
FROM s WHERE outcome IN ('Arrested', 'Investigating')""")

INCIDENT_MONTH_MATRIX_SQL = with_cci("""
, d AS (SELECT DISTINCT * FROM calendar_days),
  cells AS (SELECT DISTINCT CAST(month AS BIGINT) AS month, is_weekend FROM d),
  j AS (SELECT CAST(d.month AS BIGINT) AS month, d.is_weekend, i.incident_type
        FROM cci i JOIN d ON i.date_id = d.date_id)
SELECT c.month, c.is_weekend,
       CAST(count(j.incident_type) FILTER (WHERE j.incident_type = 'Trespassing') AS BIGINT) AS trespassing,
       CAST(count(j.incident_type) FILTER (WHERE j.incident_type = 'Poaching Attempt') AS BIGINT)
         AS poaching_attempt
FROM cells c LEFT JOIN j ON c.month = j.month AND c.is_weekend = j.is_weekend
GROUP BY c.month, c.is_weekend ORDER BY c.month, c.is_weekend""")

INCIDENT_TYPE_BY_ANIMAL_SQL = with_cci("""
SELECT incident_type, count(*) AS total_incidents FROM cci WHERE animals IN ('Rhino', 'Elephant')
GROUP BY incident_type ORDER BY total_incidents DESC, incident_type LIMIT 20""")

HABITAT_SEASON_INCIDENTS_SQL = with_cci("""
, t AS (SELECT z.habitat_type, d.season, count(*) AS incidents
        FROM cci i JOIN (SELECT DISTINCT * FROM park_zones) z ON i.zone_id = z.zone_id
                   JOIN (SELECT DISTINCT * FROM calendar_days) d ON i.date_id = d.date_id
        GROUP BY ALL)
SELECT habitat_type, season, incidents,
       100.0 * incidents / sum(incidents) OVER (PARTITION BY habitat_type) AS share_pct FROM t""")

ZONE_RISK_FACTORS_SQL = with_cci("""
, rows AS (SELECT DISTINCT * FROM park_zones
           WHERE zone_id IS NOT NULL AND distance_from_gate IS NOT NULL AND historical_poaching_count IS NOT NULL),
  single AS (SELECT zone_id, CAST(any_value(distance_from_gate) AS DOUBLE) AS distance,
                    CAST(any_value(historical_poaching_count) AS DOUBLE) AS history
             FROM rows GROUP BY zone_id HAVING count(*) = 1),
  c AS (SELECT zone_id, count(*) AS n FROM cci GROUP BY zone_id),
  z AS (SELECT s.*, CAST(coalesce(c.n, 0) AS DOUBLE) AS incidents FROM single s LEFT JOIN c USING (zone_id))
SELECT count(*) AS zones,
  CASE WHEN count(*) < 2 OR var_samp(incidents) = 0 OR var_samp(distance) = 0 THEN NULL
       ELSE covar_samp(incidents, distance) / (stddev_samp(incidents) * stddev_samp(distance)) END AS corr_distance,
  CASE WHEN count(*) < 2 OR var_samp(incidents) = 0 OR var_samp(history) = 0 THEN NULL
       ELSE covar_samp(incidents, history) / (stddev_samp(incidents) * stddev_samp(history)) END AS corr_history
FROM z""")

SENIOR_RANGER_NEED_SQL = with_ccp("""
, k AS (SELECT * FROM ccp WHERE zone_id IN (SELECT zone_id FROM park_zones WHERE zone_id IS NOT NULL)),
  s AS (SELECT DISTINCT ranger_id FROM park_rangers WHERE years_of_experience >= 7),
  overall AS (SELECT avg(risk_score) AS m FROM k),
  z AS (SELECT zone_id, CAST(avg(risk_score) AS DOUBLE) AS mean_risk,
               CAST(coalesce(sum(hours_patrolled), 0) AS BIGINT) AS hours,
               CAST(coalesce(sum(hours_patrolled) FILTER (WHERE ranger_id IN (SELECT ranger_id FROM s)), 0)
                    AS BIGINT) AS senior_hours
        FROM k GROUP BY zone_id)
SELECT zone_id, mean_risk, hours, senior_hours,
       CASE WHEN hours = 0 THEN NULL ELSE senior_hours / hours END AS senior_share
FROM z WHERE mean_risk > (SELECT m FROM overall)""")

ZONE_INCIDENT_TREND_SQL = with_cci("""
, g AS (SELECT zone_id, y AS year FROM (SELECT DISTINCT zone_id FROM park_zones WHERE zone_id IS NOT NULL),
        range(2019, 2026) t(y)),
  c AS (SELECT zone_id, year(date) AS year, count(*) AS n FROM cci WHERE date IS NOT NULL GROUP BY ALL),
  f AS (SELECT g.zone_id, CAST(g.year AS INTEGER) AS year, CAST(coalesce(c.n, 0) AS BIGINT) AS incidents
        FROM g LEFT JOIN c ON g.zone_id = c.zone_id AND g.year = c.year)
SELECT *, incidents - lag(incidents) OVER (PARTITION BY zone_id ORDER BY year) AS change FROM f""")
