"""Patrol and incident analytics over clean current facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kraal.operators import activity, staffing
from kraal.plans.common import current_incidents, current_patrols, raw, with_both, with_cci, with_ccp


def ranger_workload_monthly(spark: SparkSession, root: str) -> DataFrame:
    return activity.ranger_workload_monthly(current_patrols(spark, root))


def zone_month_coverage(spark: SparkSession, root: str) -> DataFrame:
    return activity.zone_month_coverage(current_incidents(spark, root), current_patrols(spark, root))


def unpatrolled_incident_zones(spark: SparkSession, root: str) -> DataFrame:
    return activity.patrol_cover(current_incidents(spark, root), current_patrols(spark, root))


def last_patrol_before_incident(spark: SparkSession, root: str) -> DataFrame:
    return activity.last_patrol_before(current_incidents(spark, root), current_patrols(spark, root))


def rolling_zone_risk_30d(spark: SparkSession, root: str) -> DataFrame:
    return activity.rolling_zone_risk(current_patrols(spark, root))


def zone_risk_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return activity.nearest_rank_percentiles(current_patrols(spark, root))


def monthly_incident_rollup(spark: SparkSession, root: str) -> DataFrame:
    return activity.habitat_year_rollup(raw(spark, root, "park_zones"), current_incidents(spark, root))


def ranger_patrol_streaks(spark: SparkSession, root: str) -> DataFrame:
    return activity.longest_streaks(current_patrols(spark, root))


def patrol_gap_zones(spark: SparkSession, root: str) -> DataFrame:
    return activity.longest_gaps(current_patrols(spark, root))


def incident_response_by_seniority(spark: SparkSession, root: str) -> DataFrame:
    return activity.response_by_seniority(current_incidents(spark, root), current_patrols(spark, root),
                                          raw(spark, root, "park_rangers"))


def patrol_effort_by_experience(spark: SparkSession, root: str) -> DataFrame:
    return activity.effort_by_experience(current_patrols(spark, root), raw(spark, root, "park_rangers"))


def incident_outcome_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return activity.outcomes_by_zone(current_incidents(spark, root))


def top_rangers_per_zone(spark: SparkSession, root: str) -> DataFrame:
    return activity.top_rangers_per_zone(current_patrols(spark, root))


def top_zones_per_habitat(spark: SparkSession, root: str) -> DataFrame:
    return activity.top_zones_per_habitat(raw(spark, root, "park_zones"), current_incidents(spark, root))


def sighting_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return activity.sighting_anomalies(current_patrols(spark, root))


def animal_incident_summary(spark: SparkSession, root: str) -> DataFrame:
    return activity.animal_year_summary(current_incidents(spark, root))


def ranger_primary_zone(spark: SparkSession, root: str) -> DataFrame:
    return activity.primary_zone(current_patrols(spark, root))


def risk_by_habitat_season(spark: SparkSession, root: str) -> DataFrame:
    return activity.risk_by_habitat_season(raw(spark, root, "park_zones"), raw(spark, root, "calendar_days"),
                                           current_patrols(spark, root))


RANGER_WORKLOAD_MONTHLY_SQL = with_ccp("""
SELECT ranger_id, strftime(date, '%Y-%m') AS month, count(*) AS patrols,
       CAST(sum(hours_patrolled) AS BIGINT) AS hours, CAST(sum(sightings_count) AS BIGINT) AS sightings,
       count(DISTINCT zone_id) AS zones,
       CASE WHEN sum(hours_patrolled) = 0 THEN NULL
            ELSE sum(sightings_count) / sum(hours_patrolled) END AS sightings_per_hour
FROM ccp WHERE date IS NOT NULL GROUP BY ALL""")

ZONE_MONTH_COVERAGE_SQL = with_both("""
, i AS (SELECT zone_id, strftime(date, '%Y-%m') AS month, count(*) AS n FROM cci WHERE date IS NOT NULL GROUP BY ALL),
  p AS (SELECT zone_id, strftime(date, '%Y-%m') AS month, sum(hours_patrolled) AS h, count(DISTINCT date) AS d
        FROM ccp WHERE date IS NOT NULL GROUP BY ALL)
SELECT coalesce(i.zone_id, p.zone_id) AS zone_id, coalesce(i.month, p.month) AS month,
       coalesce(i.n, 0) AS incidents, CAST(coalesce(p.h, 0) AS BIGINT) AS patrol_hours,
       coalesce(p.d, 0) AS patrol_days,
       CASE WHEN coalesce(p.h, 0) = 0 THEN NULL ELSE 100.0 * coalesce(i.n, 0) / p.h END AS incidents_per_100h
FROM i FULL OUTER JOIN p ON i.zone_id = p.zone_id AND i.month = p.month""")

UNPATROLLED_INCIDENT_ZONES_SQL = with_both("""
, pz AS (SELECT zone_id, date, count(*) AS n FROM ccp WHERE date IS NOT NULL GROUP BY ALL)
SELECT i.incident_id, i.zone_id, i.date,
       coalesce((SELECT sum(n) FROM pz WHERE pz.zone_id = i.zone_id
                 AND pz.date BETWEEN i.date - INTERVAL 7 DAYS AND i.date), 0) AS patrols_prior_7d,
       coalesce((SELECT sum(n) FROM pz WHERE pz.zone_id = i.zone_id
                 AND pz.date BETWEEN i.date - INTERVAL 7 DAYS AND i.date), 0) > 0 AS covered
FROM cci i WHERE i.date IS NOT NULL""")

LAST_PATROL_BEFORE_INCIDENT_SQL = with_both("""
, pz AS (SELECT zone_id, date, count(*) AS n FROM ccp WHERE date IS NOT NULL GROUP BY ALL),
  l AS (SELECT i.incident_id, i.zone_id, i.date,
               (SELECT max(date) FROM pz WHERE pz.zone_id = i.zone_id AND pz.date <= i.date) AS last_patrol_date
        FROM cci i WHERE i.date IS NOT NULL)
SELECT l.incident_id, l.zone_id, l.last_patrol_date,
       CAST(CAST(l.date AS DATE) - CAST(l.last_patrol_date AS DATE) AS INTEGER) AS days_since,
       coalesce(pz.n, 0) AS patrols_that_day
FROM l LEFT JOIN pz ON pz.zone_id = l.zone_id AND pz.date = l.last_patrol_date""")

ROLLING_ZONE_RISK_30D_SQL = with_ccp("""
, d AS (SELECT zone_id, CAST(date AS DATE) AS day, count(*) AS n, sum(CAST(risk_score AS DOUBLE)) AS s,
               count(risk_score) AS c FROM ccp WHERE date IS NOT NULL GROUP BY ALL)
SELECT a.zone_id, a.day, CAST(sum(b.n) AS BIGINT) AS patrols_30d,
       CASE WHEN sum(b.c) = 0 THEN NULL ELSE sum(b.s) / sum(b.c) END AS mean_risk_30d
FROM d a JOIN d b ON a.zone_id = b.zone_id AND b.day BETWEEN a.day - 29 AND a.day
GROUP BY a.zone_id, a.day""")

ZONE_RISK_PERCENTILES_SQL = with_ccp("""
, r AS (SELECT zone_id, risk_score, row_number() OVER (PARTITION BY zone_id ORDER BY risk_score) AS k,
               count(*) OVER (PARTITION BY zone_id) AS n
        FROM ccp WHERE risk_score IS NOT NULL)
SELECT zone_id, any_value(n) AS n,
       min(risk_score) FILTER (k >= ceil(0.5 * n)) AS p50,
       min(risk_score) FILTER (k >= ceil(0.9 * n)) AS p90,
       min(risk_score) FILTER (k >= ceil(0.99 * n)) AS p99
FROM r GROUP BY zone_id""")

MONTHLY_INCIDENT_ROLLUP_SQL = with_cci("""
, j AS (SELECT z.habitat_type, CAST(year(i.date) AS INTEGER) AS year
        FROM cci i JOIN (SELECT DISTINCT * FROM park_zones) z ON i.zone_id = z.zone_id WHERE i.date IS NOT NULL)
SELECT 'habitat_year' AS level, habitat_type, year, count(*) AS incidents FROM j GROUP BY habitat_type, year
UNION ALL SELECT 'habitat', habitat_type, NULL, count(*) FROM j GROUP BY habitat_type
UNION ALL SELECT 'year', NULL, year, count(*) FROM j GROUP BY year
UNION ALL SELECT 'all', NULL, NULL, count(*) FROM j""")

RANGER_PATROL_STREAKS_SQL = with_ccp("""
, d AS (SELECT DISTINCT ranger_id, CAST(date AS DATE) AS day FROM ccp WHERE date IS NOT NULL),
  g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY ranger_id ORDER BY day) AS INTEGER) AS island FROM d),
  s AS (SELECT ranger_id, island, count(*) AS len, min(day) AS start FROM g GROUP BY ALL),
  b AS (SELECT *, row_number() OVER (PARTITION BY ranger_id ORDER BY len DESC, start) AS rn,
               sum(len) OVER (PARTITION BY ranger_id) AS active_days FROM s)
SELECT ranger_id, CAST(active_days AS BIGINT) AS active_days, CAST(len AS INTEGER) AS streak_days,
       start AS streak_start FROM b WHERE rn = 1""")

PATROL_GAP_ZONES_SQL = with_ccp("""
, d AS (SELECT DISTINCT zone_id, CAST(date AS DATE) AS day FROM ccp WHERE date IS NOT NULL),
  g AS (SELECT *, lead(day) OVER (PARTITION BY zone_id ORDER BY day) - day AS gap,
               count(*) OVER (PARTITION BY zone_id) AS patrol_days FROM d),
  b AS (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY gap DESC NULLS LAST, day) AS rn FROM g)
SELECT zone_id, patrol_days, CAST(gap AS INTEGER) AS longest_gap_days,
       CASE WHEN gap IS NULL THEN NULL ELSE day END AS gap_start FROM b WHERE rn = 1""")

INCIDENT_RESPONSE_BY_SENIORITY_SQL = with_both("""
, s AS (SELECT DISTINCT ranger_id FROM park_rangers WHERE years_of_experience >= 7),
  p AS (SELECT zone_id, CAST(date AS DATE) AS day, bool_or(ranger_id IN (SELECT ranger_id FROM s)) AS senior
        FROM ccp WHERE date IS NOT NULL GROUP BY ALL),
  j AS (SELECT i.outcome, CASE WHEN p.senior THEN 'senior' WHEN p.senior IS NOT NULL THEN 'patrol' ELSE 'none' END
               AS presence
        FROM cci i LEFT JOIN p ON p.zone_id = i.zone_id AND p.day = CAST(i.date AS DATE) WHERE i.date IS NOT NULL)
SELECT presence, count(*) AS incidents, count(*) FILTER (outcome = 'Arrested') AS arrested,
       100.0 * count(*) FILTER (outcome = 'Arrested') / count(*) AS arrest_pct FROM j GROUP BY presence""")

PATROL_EFFORT_BY_EXPERIENCE_SQL = with_ccp("""
, y AS (SELECT ranger_id, max(years_of_experience) AS years FROM park_rangers GROUP BY ranger_id),
  j AS (SELECT c.*, CASE WHEN y.years IS NULL THEN 'unknown' WHEN y.years <= 2 THEN '0-2' WHEN y.years <= 6 THEN '3-6'
                         WHEN y.years <= 14 THEN '7-14' ELSE '15+' END AS band
        FROM ccp c LEFT JOIN y ON c.ranger_id = y.ranger_id)
SELECT band, count(*) AS patrols, CAST(coalesce(sum(hours_patrolled), 0) AS BIGINT) AS hours,
       CASE WHEN coalesce(sum(hours_patrolled), 0) = 0 THEN NULL
            ELSE sum(sightings_count) FILTER (hours_patrolled IS NOT NULL) / sum(hours_patrolled) END
         AS sightings_per_hour,
       avg(CAST(risk_score AS DOUBLE)) AS mean_risk
FROM j GROUP BY band""")

INCIDENT_OUTCOME_BY_ZONE_SQL = with_cci("""
SELECT zone_id, count(*) AS incidents, count(*) FILTER (outcome = 'Arrested') AS arrested,
       count(*) FILTER (outcome = 'Investigating') AS investigating, count(*) FILTER (outcome = 'Escaped') AS escaped,
       count(*) FILTER (outcome = 'Neutralized') AS neutralized,
       count(*) FILTER (outcome IS NULL OR outcome NOT IN ('Arrested', 'Investigating', 'Escaped', 'Neutralized'))
         AS other_outcome,
       100.0 * count(*) FILTER (outcome = 'Arrested') / count(*) AS arrest_pct
FROM cci GROUP BY zone_id""")

TOP_RANGERS_PER_ZONE_SQL = with_ccp("""
, h AS (SELECT zone_id, ranger_id, CAST(sum(coalesce(hours_patrolled, 0)) AS BIGINT) AS hours FROM ccp GROUP BY ALL),
  r AS (SELECT *, CAST(row_number() OVER (PARTITION BY zone_id ORDER BY hours DESC, ranger_id) AS INTEGER) AS rank
        FROM h)
SELECT * FROM r WHERE rank <= 5""")

TOP_ZONES_PER_HABITAT_SQL = with_cci("""
, c AS (SELECT z.habitat_type, i.zone_id, count(*) AS incidents
        FROM cci i JOIN (SELECT DISTINCT * FROM park_zones) z ON i.zone_id = z.zone_id GROUP BY ALL),
  r AS (SELECT *, CAST(row_number() OVER (PARTITION BY habitat_type ORDER BY incidents DESC, zone_id) AS INTEGER)
               AS rank FROM c)
SELECT * FROM r WHERE rank <= 3""")

SIGHTING_ANOMALIES_SQL = with_ccp("""
, d AS (SELECT zone_id, CAST(date AS DATE) AS day, CAST(sum(sightings_count) AS BIGINT) AS sightings
        FROM ccp WHERE date IS NOT NULL GROUP BY ALL),
  s AS (SELECT *, avg(sightings) OVER (PARTITION BY zone_id) AS m,
               stddev_samp(sightings) OVER (PARTITION BY zone_id) AS sd FROM d)
SELECT zone_id, day, sightings, (sightings - m) / sd AS z FROM s WHERE sd > 0 AND (sightings - m) / sd >= 3""")

ANIMAL_INCIDENT_SUMMARY_SQL = with_cci("""
SELECT animals, CAST(year(date) AS INTEGER) AS year, count(*) AS incidents,
       CAST(sum(animals_involved) AS BIGINT) AS animals_involved, count(*) FILTER (outcome = 'Arrested') AS arrested
FROM cci WHERE date IS NOT NULL GROUP BY ALL""")

RANGER_PRIMARY_ZONE_SQL = with_ccp("""
, h AS (SELECT ranger_id, zone_id, CAST(sum(coalesce(hours_patrolled, 0)) AS BIGINT) AS hours FROM ccp GROUP BY ALL),
  r AS (SELECT *, row_number() OVER (PARTITION BY ranger_id ORDER BY hours DESC, zone_id) AS rn,
               sum(hours) OVER (PARTITION BY ranger_id) AS total FROM h)
SELECT ranger_id, zone_id, hours, CASE WHEN total = 0 THEN NULL ELSE hours / total END AS share FROM r WHERE rn = 1""")

RISK_BY_HABITAT_SEASON_SQL = with_ccp("""
SELECT z.habitat_type, d.season, count(*) AS patrols, avg(CAST(p.risk_score AS DOUBLE)) AS mean_risk
FROM ccp p JOIN (SELECT DISTINCT * FROM park_zones) z ON p.zone_id = z.zone_id
           JOIN (SELECT DISTINCT * FROM calendar_days) d ON p.date_id = d.date_id
GROUP BY ALL""")

# Patrol hours that a ranger may have in seven days.
MAX_WEEK_HOURS = 45


def ranger_rest_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rangers who patrolled too many hours in some seven days, for planning their rest."""
    return activity.rest_violations(raw(spark, root, "park_rangers"), current_patrols(spark, root), MAX_WEEK_HOURS)


def zone_response_gap(spark: SparkSession, root: str) -> DataFrame:
    """How long each zone waits for a patrol after an incident."""
    return activity.response_gaps(current_incidents(spark, root), current_patrols(spark, root))


def ranger_deployment_plan(spark: SparkSession, root: str) -> DataFrame:
    """The zone each ranger should work in, by zone risk and experience."""
    return staffing.deploy_by_risk(raw(spark, root, "park_rangers"), raw(spark, root, "park_zones"), current_patrols(spark, root))


RANGER_REST_VIOLATIONS_SQL = with_ccp("""
, d AS (SELECT ranger_id, CAST(date AS DATE) AS day, coalesce(sum(hours_patrolled), 0) AS hours
        FROM ccp WHERE date IS NOT NULL AND ranger_id IN (SELECT ranger_id FROM park_rangers) GROUP BY ALL),
w AS (SELECT ranger_id, day, sum(hours) OVER (PARTITION BY ranger_id ORDER BY day
                                              RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS hours FROM d)
SELECT ranger_id, CAST(max(hours) AS BIGINT) AS peak_hours, arg_min(day, (-hours, day)) AS peak_end, count(*) AS days_over
FROM w WHERE hours > 45 GROUP BY ranger_id""")

ZONE_RESPONSE_GAP_SQL = with_both("""
, gaps AS (
  SELECT zone_id, incident_id,
         (SELECT min(CAST(p.date AS DATE)) FROM ccp p
          WHERE p.zone_id = i.zone_id AND CAST(p.date AS DATE) > CAST(i.date AS DATE)) - CAST(i.date AS DATE) AS gap
  FROM cci i WHERE date IS NOT NULL)
SELECT zone_id, count(*) AS incidents, count(*) FILTER (gap IS NULL) AS unanswered, avg(gap) AS mean_gap_days,
       max(gap) AS max_gap_days, first(incident_id ORDER BY gap DESC, incident_id) FILTER (gap IS NOT NULL) AS slowest_incident_id
FROM gaps GROUP BY zone_id""")

RANGER_DEPLOYMENT_PLAN_SQL = with_ccp("""
, people AS (SELECT ranger_id, max(years_of_experience) AS years_of_experience,
                    row_number() OVER (ORDER BY max(years_of_experience) DESC NULLS LAST, ranger_id) AS place
             FROM park_rangers WHERE ranger_id IS NOT NULL GROUP BY ranger_id),
risks AS (SELECT zone_id, CAST(2 * sum(risk_score) * 100 + count(risk_score) AS BIGINT) // (2 * count(risk_score)) AS cents
          FROM ccp WHERE zone_id IN (SELECT zone_id FROM park_zones) AND risk_score IS NOT NULL GROUP BY zone_id),
shares AS (SELECT *, (SELECT count(*) FROM people) * cents AS share, (SELECT sum(cents) FROM risks) AS total FROM risks),
cut AS (SELECT *, share // total AS whole, row_number() OVER (ORDER BY share % total DESC, zone_id) AS turn FROM shares),
filled AS (SELECT *, whole + CASE WHEN turn <= (SELECT count(*) FROM people) - (SELECT sum(whole) FROM cut)
                             THEN 1 ELSE 0 END AS places FROM cut),
ends AS (SELECT *, sum(places) OVER (ORDER BY cents DESC, zone_id) AS last FROM filled)
SELECT ranger_id, years_of_experience, zone_id, CAST(cents / 100 AS DECIMAL(10, 2)) AS zone_risk
FROM people JOIN ends ON place <= last AND place > last - places""")
