"""Following a source table by its update time."""

import datetime as dt

import pytest

from kraal.plans import changes
from kraal.session import run_folder

SCHEMA = "id long, note string, found_at timestamp, gone boolean, saved_at timestamp"
LOADS = "database string, tablename string, loadtype string, watermark string, is_active string, target_path string"


def _day(number):
    return dt.datetime(2024, 1, number)


def _load(spark, base, rows, day):
    entry = spark.createDataFrame([("park", "finds", "increment", "saved_at", "1", "finds")], LOADS)
    source = spark.createDataFrame(rows, SCHEMA)
    return changes.load_changes(spark, entry, "finds", source, "id", base, _day(day), day)


def test_late_rows_edits_and_deletions_arrive(spark):
    base = run_folder(spark, "changes")
    odd = ' "quoted"\n\ttext \\ é '
    first = [(1, odd, _day(1), False, _day(1)), (2, "", None, False, _day(1)), (3, None, _day(1), False, _day(2))]
    assert sorted(map(tuple, _load(spark, base, first, 3).collect())) == first
    second = [(1, odd, _day(1), False, _day(1)), (2, "edited", None, False, _day(4)), (3, None, _day(1), True, _day(4)),
              (4, "found long ago", dt.datetime(2020, 5, 5), False, _day(4))]
    assert sorted(map(tuple, _load(spark, base, second, 5).collect())) == second
    assert sorted(map(tuple, _load(spark, base, second, 6).collect())) == second
    assert spark.sql("select count(*) from landed_finds where note = 'edited'").first()[0] == 1
    assert spark.sql("select count(*) from landed_finds").first()[0] == 6


def test_a_run_that_fails_before_its_result_is_made_up_for(spark, monkeypatch):
    base = run_folder(spark, "changes")
    rows = [(1, "kept", None, False, _day(1))]
    with monkeypatch.context() as broken:
        broken.setattr(changes.RunTable, "write", lambda *_: (_ for _ in ()).throw(OSError("disk full")))
        with pytest.raises(OSError):
            _load(spark, base, rows, 2)
    assert list(map(tuple, _load(spark, base, rows, 3).collect())) == rows
