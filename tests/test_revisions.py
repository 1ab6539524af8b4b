"""Restated figures, backfills, repairs and the forecast's backtest."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kraal.operators import estimates, revisions
from kraal.operators.current import clean_current_incidents
from kraal.plans import revisions as jobs
from kraal.plans.estimates import forecast_backtest
from kraal.sources.raw import read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["small", "medium", "odd"])
def test_restated_figures_and_repaired_days(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same(jobs.restated_month_figures(spark, root), root, jobs.RESTATED_MONTH_FIGURES_SQL)
    assert_same(jobs.repair_fact_days(spark, root), root, jobs.REPAIR_FACT_DAYS_SQL)


def test_backfill(spark, medium):
    assert_same(jobs.backfill_failed_loads(spark, medium), medium, jobs.BACKFILL_FAILED_LOADS_SQL)


def test_forecast_beats_last_year_and_uses_earlier_years_only(spark, medium):
    rows = forecast_backtest(spark, medium).collect()
    missed, naive = (sum((getattr(row, side) - row.actual) ** 2 for row in rows) for side in ("forecast", "naive"))
    assert missed <= 0.8 * naive
    earlier = clean_current_incidents(read_table(spark, medium, "incident_batches")).where("date < '2025-01-01'")
    again = estimates.backtest(estimates.monthly_counts(earlier), read_table(spark, medium, "park_zones"), F.lit(dt.date(2025, 1, 1)))
    assert {(r.zone_id, r.month): round(r.forecast, 9) for r in again.collect()} == {(r.zone_id, r.month): round(r.forecast, 9) for r in rows}
