"""Stored histories by slice, tables by name, counts kept up by batch, and copies kept up by checksums."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from kraal.plans import sync
from kraal.plans.common import raw
from kraal.plans.live_counts import INCREMENTAL_MART_REFRESH_SQL, IncidentCounts, incremental_mart_refresh
from kraal.session import run_folder
from kraal.sources.tables import PARTS_SCHEMA, HistoryTable, log_entries
from tests.oracle import assert_same

SCHEMA = ("incident_id long, date_id int, date timestamp, zone_id long, incident_type string, animals_involved int, outcome string, "
          "animals string, batch_id long, landed_at timestamp")


def incident(number, batch, outcome="x", zone=3, day=5):
    return (number, day, dt.datetime(2024, 1, 1), zone, "t", 1, outcome, "None", batch, dt.datetime(2024, 6, batch))


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_stopped_run_is_not_read(spark):
    table = HistoryTable(spark, run_folder(spark, "stopped"), spark.createDataFrame([], "k long, v string").schema)
    table.write(spark.createDataFrame([(1, "a")], "k long, v string"), 1)
    table._log = lambda *args: 1 / 0
    with pytest.raises(ZeroDivisionError):
        table.write(spark.createDataFrame([(1, "b")], "k long, v string"), 2)
    assert [tuple(r) for r in HistoryTable(spark, table.base, table.schema).read().collect()] == [(1, "a")]


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_counts_equal_a_recount_after_each_batch(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same(incremental_mart_refresh(spark, root), root, INCREMENTAL_MART_REFRESH_SQL)


def test_a_stopped_refresh_counts_nothing_twice(spark):
    batches = spark.createDataFrame([incident(1, 1), incident(2, 1), incident(1, 2, "y"), incident(2, 2, day=None), incident(3, 3)], SCHEMA)
    counts = IncidentCounts(spark, run_folder(spark, "stopped-counts"))
    counts.refresh(batches.where("batch_id = 1"))
    write = counts.versions.write
    counts.versions.write = lambda *args: 1 / 0
    with pytest.raises(ZeroDivisionError):
        counts.refresh(batches.where("batch_id <= 2"))
    counts.versions.write = write
    assert counts.refresh(batches) == 2 and counts.refresh(batches) == 0
    assert sorted(tuple(r) for r in counts.read().collect()) == [(3, "t", "x", 1), (3, "t", "y", 1)]
    assert sorted(tuple(r)[0:1] + tuple(r)[3:] for r in counts.changes().collect()) == [(1, "x", 0, 2), (2, "x", 2, 0), (2, "y", 0, 1), (3, "x", 0, 1)]
    # An old version that lands late does not replace a newer one.
    late = spark.createDataFrame([incident(1, 4, "z")[:9] + (dt.datetime(2024, 5, 1),)], SCHEMA)
    counts.refresh(late)
    assert counts.read().where("outcome = 'z'").isEmpty()


def test_late_edits_arrive_from_few_ranges(spark):
    schema = "k long, a string, b string"
    old = [(n, f"v{n}", None) for n in range(0, 20_000, 2)]
    new = [row for row in old if row[0] != 400] + [(401, "new", None)]
    new[50], new[9000] = (100, None, "v100"), (new[9000][0], "", None)
    copy = HistoryTable(spark, run_folder(spark, "copy"), spark.createDataFrame([], schema).schema, slice_bits=10)
    copy.write(spark.createDataFrame(old, schema), 1)
    source = spark.createDataFrame(new, schema)
    found = {row["k"]: (row["change"], row["a"], row["b"]) for row in sync.sync(source, copy, 2).collect()}
    assert found == {400: ("deleted", "v400", None), 401: ("new", "new", None), 100: ("edited", None, "v100"), new[9000][0]: ("edited", "", None)}
    assert rows(copy.read()) == rows(source)
    assert sync.sync(source, copy, 3).isEmpty()
    changed = source.withColumn("a", F.when(F.col("k") == 5000, "late").otherwise(F.col("a")))
    ranges = sync.differing_ranges(changed, source, "k", 4)
    assert sync.within(changed, "k", ranges, 4).count() == 8


def test_log_entries_need_no_python_workers(spark, capsys):
    entries = [("a", True, None, 0, False), ("b", False, 3, 7, True)]
    rows = log_entries(spark, entries, PARTS_SCHEMA)
    assert rows.schema == PARTS_SCHEMA and [tuple(row) for row in rows.collect()] == entries
    rows.explain()
    assert "LocalTableScan" in capsys.readouterr().out
