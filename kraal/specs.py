"""Table specifications of the park star schema.

Each spec names a table's source columns, its key, the columns a type 2
merge tracks and the rule that quarantines a row. Loading, flagging and
merging read the spec, so the same code serves every table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Order of landed batches: landing time first, batch id breaks ties.
BATCH_ORDER = ("landed_at", "batch_id")


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    columns: tuple[str, ...]
    # Columns read as whole numbers; in silver they widen to bigint.
    integer_columns: tuple[str, ...] = ()
    # Columns read as decimals; in silver they widen to double.
    decimal_columns: tuple[str, ...] = ()
    # Timestamp columns stored in silver as epoch milliseconds.
    millis_columns: tuple[str, ...] = ()
    # Columns whose NULLs quarantine a row, and how they combine: "any" or "all".
    quarantine_columns: tuple[str, ...] = ()
    quarantine_how: str = "any"
    # Watermark column for incremental extracts (None: always full).
    watermark: str | None = None
    # Columns a type 2 merge compares (is_quarantined is appended).
    tracked: tuple[str, ...] = field(default=())
    # Raw table holding the source rows in the test warehouse layout.
    raw_table: str = ""


DIM_DATE = TableSpec(
    name="dim_date", key="date_id",
    columns=("date_id", "date", "month", "season", "is_weekend"),
    integer_columns=("date_id", "month"), millis_columns=("date",),
    quarantine_columns=("date_id",), raw_table="calendar_days")

DIM_RANGER = TableSpec(
    name="dim_ranger", key="ranger_id",
    columns=("ranger_id", "ranger_name", "years_of_experience"),
    integer_columns=("ranger_id", "years_of_experience"),
    quarantine_columns=("ranger_id",), raw_table="park_rangers")

DIM_ZONE = TableSpec(
    name="dim_zone", key="zone_id",
    columns=("zone_id", "zone_name", "habitat_type", "distance_from_gate", "historical_poaching_count"),
    integer_columns=("zone_id", "distance_from_gate", "historical_poaching_count"),
    quarantine_columns=("zone_id",), raw_table="park_zones")

FACT_INCIDENTS = TableSpec(
    name="fact_incidents", key="incident_id",
    columns=("incident_id", "date_id", "date", "zone_id", "incident_type",
             "animals_involved", "outcome", "animals"),
    integer_columns=("incident_id", "date_id", "zone_id", "animals_involved"),
    millis_columns=("date",),
    quarantine_columns=("incident_id", "date_id"), quarantine_how="any",
    watermark="date",
    tracked=("date_id", "date", "zone_id", "incident_type", "animals_involved", "outcome", "animals"),
    raw_table="incident_batches")

FACT_PATROL = TableSpec(
    name="fact_patrol", key="patrol_id",
    columns=("patrol_id", "date_id", "date", "zone_id", "ranger_id",
             "hours_patrolled", "sightings_count", "risk_score"),
    integer_columns=("patrol_id", "date_id", "zone_id", "ranger_id", "hours_patrolled", "sightings_count"),
    decimal_columns=("risk_score",), millis_columns=("date",),
    quarantine_columns=("patrol_id", "date_id"), quarantine_how="all",
    watermark="date",
    tracked=("date_id", "date", "zone_id", "ranger_id", "hours_patrolled", "sightings_count", "risk_score"),
    raw_table="patrol_batches")

DIMENSIONS = {s.name: s for s in (DIM_DATE, DIM_RANGER, DIM_ZONE)}
FACTS = {s.name: s for s in (FACT_INCIDENTS, FACT_PATROL)}
ALL_TABLES = {**DIMENSIONS, **FACTS}

# Silver bookkeeping columns appended to facts.
HISTORY_COLUMNS = ("is_quarantined", "is_current", "InsertedDate", "ModifiedDate")
