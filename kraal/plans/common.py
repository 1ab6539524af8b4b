"""Shared inputs of the report jobs: raw tables and the clean current facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kraal.operators.current import clean_current_incidents, clean_current_patrols
from kraal.sources.raw import read_table


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def current_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Clean current incidents: the latest version of each keyed incident that has a day."""
    return clean_current_incidents(raw(spark, root, "incident_batches"))


def current_patrols(spark: SparkSession, root: str) -> DataFrame:
    """Clean current patrols: latest version per key plus distinct unkeyed rows with a day."""
    return clean_current_patrols(raw(spark, root, "patrol_batches"))


# Reference SQL (DuckDB) for the clean current facts, used as common table expressions.
INCIDENT_COLUMNS_SQL = "incident_id, date_id, date, zone_id, incident_type, animals_involved, outcome, animals"
PATROL_COLUMNS_SQL = ("patrol_id, date_id, date, zone_id, ranger_id, hours_patrolled, sightings_count, "
                      "risk_score")

# Latest version per key; ties inside one batch go to the greater row, compared column by column.
INCIDENT_LATEST_ORDER_SQL = ("landed_at DESC, batch_id DESC, date_id DESC NULLS LAST, date DESC NULLS LAST, "
                             "zone_id DESC NULLS LAST, incident_type DESC NULLS LAST, "
                             "animals_involved DESC NULLS LAST, outcome DESC NULLS LAST, animals DESC NULLS LAST")
PATROL_LATEST_ORDER_SQL = ("landed_at DESC, batch_id DESC, date_id DESC NULLS LAST, date DESC NULLS LAST, "
                           "zone_id DESC NULLS LAST, ranger_id DESC NULLS LAST, hours_patrolled DESC NULLS LAST, "
                           "sightings_count DESC NULLS LAST, risk_score DESC NULLS LAST")

CLEAN_CURRENT_INCIDENTS_SQL = f"""
cci AS (
  SELECT {INCIDENT_COLUMNS_SQL}
  FROM (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY {INCIDENT_LATEST_ORDER_SQL}) AS r
        FROM incident_batches WHERE incident_id IS NOT NULL)
  WHERE r = 1 AND date_id IS NOT NULL)"""

CLEAN_CURRENT_PATROLS_SQL = f"""
ccp AS (
  SELECT {PATROL_COLUMNS_SQL}
  FROM (SELECT *, row_number() OVER (PARTITION BY patrol_id ORDER BY {PATROL_LATEST_ORDER_SQL}) AS r
        FROM patrol_batches WHERE patrol_id IS NOT NULL)
  WHERE r = 1
  UNION ALL
  SELECT DISTINCT {PATROL_COLUMNS_SQL}
  FROM patrol_batches WHERE patrol_id IS NULL AND date_id IS NOT NULL)"""


def with_cci(body: str) -> str:
    return f"WITH {CLEAN_CURRENT_INCIDENTS_SQL}\n{body}"


def with_ccp(body: str) -> str:
    return f"WITH {CLEAN_CURRENT_PATROLS_SQL}\n{body}"


def with_both(body: str) -> str:
    return f"WITH {CLEAN_CURRENT_INCIDENTS_SQL},\n{CLEAN_CURRENT_PATROLS_SQL}\n{body}"
