"""The four gold marts behind the park dashboard, read from clean current facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kraal.operators import marts
from kraal.plans.common import current_incidents, current_patrols, raw, with_cci, with_ccp


def high_risk_conservation_zones(spark: SparkSession, root: str) -> DataFrame:
    """Zones by name with a habitat and their highest patrol risk score, highest first."""
    return marts.high_risk_conservation_zones(raw(spark, root, "park_zones"), current_patrols(spark, root))


def common_incident_type(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most frequent incident types with their counts."""
    return marts.common_incident_type(current_incidents(spark, root))


def common_month_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Each trespassing or poaching-attempt incident with its month and weekend flag."""
    return marts.common_month_incidents(raw(spark, root, "calendar_days"), current_incidents(spark, root))


def percentage_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Counts per (type, outcome) for the focus types and outcomes, in a column named percentage."""
    return marts.percentage_incidents(current_incidents(spark, root))


HIGH_RISK_CONSERVATION_ZONES_SQL = with_ccp("""
SELECT z.zone_name AS conservation_zone, min(z.habitat_type) AS type_of_habitat,
       CAST(max(p.risk_score) AS DOUBLE) AS percentage_risk
FROM ccp p JOIN park_zones z ON p.zone_id = z.zone_id
GROUP BY z.zone_name
ORDER BY percentage_risk DESC NULLS LAST, conservation_zone""")

COMMON_INCIDENT_TYPE_SQL = with_cci("""
SELECT count(*) AS total_incidents, incident_type FROM cci
GROUP BY incident_type ORDER BY total_incidents DESC, incident_type LIMIT 20""")

COMMON_MONTH_INCIDENTS_SQL = with_cci("""
SELECT i.incident_type, CAST(d.month AS BIGINT) AS month, d.is_weekend
FROM cci i JOIN calendar_days d ON i.date_id = d.date_id
WHERE i.incident_type IN ('Trespassing', 'Poaching Attempt')
ORDER BY month, incident_type, is_weekend""")

PERCENTAGE_INCIDENTS_SQL = with_cci("""
SELECT incident_type, outcome, CAST(count(*) AS DOUBLE) AS percentage FROM cci
WHERE incident_type IN ('Poaching Attempt', 'Trespassing') AND outcome IN ('Arrested', 'Investigating')
GROUP BY incident_type, outcome""")
