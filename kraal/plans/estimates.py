"""Approximate summaries, sampling, the risk-score model and incident forecasts over current facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kraal.operators import estimates
from kraal.plans.common import current_incidents, current_patrols, raw
from kraal.specs import FACT_PATROL
from kraal.functions.typing import silver_column


def approx_zone_risk_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_quantiles(current_patrols(spark, root))


def approx_distinct_rangers_per_zone(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_distinct_rangers(current_patrols(spark, root))


def stratified_patrol_sample(spark: SparkSession, root: str) -> DataFrame:
    """One percent of clean current patrols per zone, typed as silver."""
    rows = current_patrols(spark, root).select(*[silver_column(FACT_PATROL, c) for c in FACT_PATROL.columns])
    return estimates.stratified_sample(rows, "zone_id", 0.01)


def risk_score_regression(spark: SparkSession, root: str) -> DataFrame:
    training = estimates.risk_training_rows(current_patrols(spark, root), raw(spark, root, "park_zones"))
    return estimates.least_squares(training)


def incident_forecast(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """Forecast incidents per zone for the ``horizon`` months after the last month with incidents."""
    counts = estimates.monthly_counts(current_incidents(spark, root))
    last = counts.agg(F.max("month")).collect()[0][0]
    start = F.add_months(F.lit(last), 1) if last is not None else F.trunc(F.current_date(), "month")
    return estimates.seasonal_forecast(counts, raw(spark, root, "park_zones"), start, horizon)


def forecast_backtest(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Monthly incidents per zone of one year, forecast from earlier years only, beside what happened and a naive guess.

    The naive guess is the count of the same month a year before.
    """
    counts = estimates.monthly_counts(current_incidents(spark, root))
    start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    return estimates.backtest(counts, raw(spark, root, "park_zones"), start)
