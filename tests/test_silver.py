"""Silver dimensions and type 2 fact history."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from kraal.plans import silver
from tests.oracle import assert_same, spark_rows, sort_key

SQL_CASES = {
    "silver_dim_date": (silver.silver_dim_date, silver.SILVER_DIM_DATE_SQL),
    "silver_dim_ranger": (silver.silver_dim_ranger, silver.SILVER_DIM_RANGER_SQL),
    "silver_dim_zone": (silver.silver_dim_zone, silver.SILVER_DIM_ZONE_SQL),
    "point_in_time_snapshot": (silver.point_in_time_snapshot, silver.POINT_IN_TIME_SNAPSHOT_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_silver_matches_reference_sql(spark, request, name, scale):
    root = request.getfixturevalue(scale)
    job, sql = SQL_CASES[name]
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("name,sql", [
    ("scd2_complete_incidents", silver.SCD2_COMPLETE_INCIDENTS_SQL),
    ("clean_current_rows", silver.CLEAN_CURRENT_ROWS_SQL),
])
def test_complete_history_matches_sql(spark, small, medium, name, sql):
    for root in (small, medium):
        assert_same(getattr(silver, name)(spark, root), root, sql)


def test_snapshot_equals_history_read_as_of(spark, small, medium):
    for root in (small, medium):
        assert _rows(silver.point_in_time_snapshot(spark, root)) == _rows(silver.history_as_of(spark, root))


def test_conflicting_rows_in_a_batch_raise(spark, odd):
    with pytest.raises(Exception, match="holds different rows"):
        silver.scd2_complete_incidents(spark, odd).collect()
    with pytest.raises(Exception):
        silver.silver_fact_patrol(spark, odd).collect()


def test_full_load_equals_incremental(spark, small, medium):
    for root in (small, medium):
        assert silver.full_vs_incremental_equivalence(spark, root).count() == 0


def _rows(df):
    return sorted(spark_rows(df), key=sort_key)


def _batches_df(spark, rows):
    """Hand-made landed incident batches: (key, outcome, batch_id, landed day)."""
    data = []
    for key, outcome, batch, day in rows:
        data.append((key, 1, dt.datetime(2024, 1, 1), 3, "Trespassing", 0, outcome, "None", batch,
                     dt.datetime(2024, 2, day)))
    schema = ("incident_id long, date_id int, date timestamp, zone_id long, incident_type string, "
              "animals_involved int, outcome string, animals string, batch_id long, landed_at timestamp")
    return spark.createDataFrame(data, schema)


# Three runs: batch A, then batch B twice. Keys 1-5 and a NULL key, one tracked value each.
THREE_RUNS = [
    (1, "x", 1, 1), (2, "x", 1, 1), (3, "x", 1, 1), (4, "x", 1, 1), (None, "x", 1, 1),
    (1, "x", 2, 2), (2, "y", 2, 2), (3, None, 2, 2), (5, "y", 2, 2), (None, "x", 2, 2),
    (1, "x", 3, 3), (2, "y", 3, 3), (3, None, 3, 3), (5, "y", 3, 3), (None, "x", 3, 3),
]


def test_growth_adds_up_to_the_final_history(spark, small):
    report = silver.history_growth_report(spark, small)
    for fact, history in (("fact_incidents", silver.scd2_complete_incidents), ("fact_patrol", silver.scd2_complete_patrol)):
        own = report.where(F.col("fact") == fact)
        assert own.agg(F.sum("inserted")).first()[0] == history(spark, small).count()
        last = own.orderBy(F.desc("landed_at"), F.desc("batch_id")).first()
        assert last["current_rows"] == history(spark, small).where("is_current").count()
