"""Control files, typed tables, calendar rules and small column helpers."""

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from kraal.functions.time import default_if_null, zero_date_to_null
from kraal.operators.calendar import calendar
from kraal.plans import silver
from kraal.sources.files import read_load_list
from kraal.sources.raw import read_table
from kraal.sources.tables import RunTable, ensure_table, publish, published, stage, unstage
from tests.oracle import assert_same


def _scratch(spark, name):
    return os.path.join(spark.conf.get("spark.checkpoint.dir"), name)


def test_load_list_csv_round_trip(spark, small):
    load_list = read_table(spark, small, "load_list")
    path = _scratch(spark, "load-list-csv")
    (load_list.coalesce(1).write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    back = read_load_list(spark, path)
    assert all(isinstance(f.dataType, T.StringType) for f in back.schema.fields)
    # CSV cannot tell an empty string from NULL: both read back as NULL.
    want = load_list.select([F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in load_list.columns])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_calendar_matches_raw_days(spark, small):
    assert_same(silver.calendar_dimension(spark, small), small, silver.CALENDAR_DIMENSION_SQL)


def test_calendar_rules(spark):
    rows = calendar(spark, dt.date(2024, 2, 28), dt.date(2024, 3, 3)).collect()
    assert [r["date_id"] for r in rows] == [1, 2, 3, 4, 5]
    assert [r["season"] for r in rows] == ["Summer", "Summer", "Autumn", "Autumn", "Autumn"]
    assert [r["is_weekend"] for r in rows] == [False, False, False, True, True]


def test_zero_date_and_default(spark):
    df = spark.createDataFrame([("0000-00-00",), ("2024-02-07 00:00:00",), (None,)], "d string")
    got = [r[0] for r in df.select(zero_date_to_null("d")).collect()]
    assert got == [None, dt.datetime(2024, 2, 7), None]
    got = [r[0] for r in df.select(default_if_null("d", "1900-01-01 00:00:00")).collect()]
    assert got[2] == "1900-01-01 00:00:00"


def test_typed_table_stage_publish_and_runs(spark):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    loc = _scratch(spark, "typed-table")
    ensure_table(spark, "typed_probe", schema, loc)
    ensure_table(spark, "typed_probe", schema, loc)
    assert spark.table("typed_probe").count() == 0
    df = spark.createDataFrame([(1, "a")], schema)
    stage(df, "staged_probe")
    assert spark.sql("SELECT count(*) FROM staged_probe").collect()[0][0] == 1
    unstage(spark, "staged_probe")
    assert not spark.catalog.tableExists("staged_probe")
    mart = _scratch(spark, "mart-probe")
    publish(df, mart)
    publish(spark.createDataFrame([(2, "b")], schema), mart, refresh=False)
    assert published(spark, mart).collect()[0]["k"] == 1
    publish(spark.createDataFrame([(2, "b")], schema), mart, refresh=True)
    assert published(spark, mart).collect()[0]["k"] == 2
    runs = RunTable(spark, _scratch(spark, "runs-probe"), schema)
    assert runs.read().count() == 0
    runs.write(df, batch_id=1)
    try:
        runs.write(spark.createDataFrame([(1, "x")], "k long, v string").selectExpr("k", "v", "1/0 AS boom"), 2)
    except Exception:
        pass
    assert [tuple(r) for r in runs.read().collect()] == [(1, "a")]
    assert runs.last_batch() == 1
