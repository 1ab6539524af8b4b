"""Edge rules on small hand-made rows (all values below are made up for the tests)."""

import datetime as dt

import pytest

from kraal.functions.typing import quarantine_flag
from kraal.operators import loads, marts
from kraal.specs import FACT_INCIDENTS, FACT_PATROL

INCIDENT_SCHEMA = ("incident_id long, date_id int, date timestamp, zone_id long, incident_type string, "
                   "animals_involved int, outcome string, animals string")


def test_quarantine_rules(spark):
    df = spark.createDataFrame([(1, 1), (None, 1), (1, None), (None, None)], "k long, date_id int")
    inc = df.withColumnRenamed("k", "incident_id").select(quarantine_flag(FACT_INCIDENTS)).collect()
    pat = df.withColumnRenamed("k", "patrol_id").select(quarantine_flag(FACT_PATROL)).collect()
    assert [r[0] for r in inc] == [False, True, True, True]
    assert [r[0] for r in pat] == [False, False, False, True]


def test_extract_leaves_out_rows_at_the_watermark_and_null_dates(spark):
    w = dt.datetime(1999, 1, 1)
    df = spark.createDataFrame([(1, w), (2, w + dt.timedelta(seconds=1)), (3, None), (4, w - dt.timedelta(days=1))],
                               "id long, date timestamp")
    assert [r["id"] for r in loads.extract_since(df, "date", w).collect()] == [2]
    assert loads.extract_since(df, "date", None).count() == 4


def test_top_types_keeps_twenty_and_breaks_ties_by_name(spark):
    rows = []
    for i in range(21):
        rows += [(f"type{i:02d}",)] * (2 if i < 19 else 1)
    df = spark.createDataFrame(rows, "incident_type string")
    got = [r["incident_type"] for r in marts.common_incident_type(df).collect()]
    assert len(got) == 20 and got[-1] == "type19"


def _incidents(spark, rows):
    return spark.createDataFrame([(k, 1, dt.datetime(2024, 1, 1), 3, "Trespassing", 0, o, "None")
                                  for k, o in rows], INCIDENT_SCHEMA)


def test_zone_mart_any_pick_returns_joined_values(spark):
    zones = spark.createDataFrame([(1, "Ridge", "Forest"), (2, "Ridge", "Wetland"), (3, "Pan", "Savannah")],
                                  "zone_id long, zone_name string, habitat_type string")
    patrols = spark.createDataFrame([(1, 10.5), (2, 30.25), (3, 7.0), (9, 99.0)], "zone_id long, risk_score double")
    got = {r[0]: (r[1], r[2]) for r in marts.high_risk_conservation_zones(zones, patrols, pick="any").collect()}
    assert set(got) == {"Ridge", "Pan"}
    assert got["Ridge"][0] in {"Forest", "Wetland"} and got["Ridge"][1] in {10.5, 30.25}
    best = [tuple(r) for r in marts.high_risk_conservation_zones(zones, patrols).collect()]
    assert best == [("Ridge", "Forest", 30.25), ("Pan", "Savannah", 7.0)]
