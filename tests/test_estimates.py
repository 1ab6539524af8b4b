"""Approximate summaries, sampling, regression and forecasts against exact brute-force results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kraal.operators import estimates
from kraal.plans import estimates as jobs
from kraal.plans.common import CLEAN_CURRENT_PATROLS_SQL, current_incidents, raw
from tests.oracle import duck


def _zone_values(root):
    _, rows = duck(root, f"WITH {CLEAN_CURRENT_PATROLS_SQL} SELECT zone_id, CAST(risk_score AS DOUBLE) "
                         "FROM ccp WHERE risk_score IS NOT NULL")
    by_zone = {}
    for z, v in rows:
        by_zone.setdefault(z, []).append(v)
    return {z: sorted(v) for z, v in by_zone.items()}


@pytest.mark.parametrize("scale", ["small", "medium", "odd"])
def test_approx_quantiles_within_rank_error(spark, request, scale):
    root = request.getfixturevalue(scale)
    values = _zone_values(root)
    got = {r["zone_id"]: r for r in jobs.approx_zone_risk_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for z, vals in values.items():
        n = len(vals)
        assert got[z]["n"] == n
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if abs(v - got[z][name]) < 1e-9]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (z, name)


@pytest.mark.parametrize("scale", ["small", "medium"])
def test_approx_distinct_within_five_percent(spark, request, scale):
    root = request.getfixturevalue(scale)
    _, rows = duck(root, f"WITH {CLEAN_CURRENT_PATROLS_SQL} SELECT zone_id, CAST(year(date) AS INTEGER), count(*), "
                         "count(DISTINCT ranger_id) FROM ccp WHERE date IS NOT NULL GROUP BY ALL")
    exact = {(z, y): (n, d) for z, y, n, d in rows}
    got = {(r["zone_id"], r["year"]): r for r in jobs.approx_distinct_rangers_per_zone(spark, root).collect()}
    assert set(got) == set(exact)
    for k, (n, d) in exact.items():
        assert got[k]["patrols"] == n
        assert abs(got[k]["rangers"] - d) <= 0.05 * d + 1e-9


@pytest.mark.parametrize("scale", ["small", "medium", "odd"])
def test_stratified_sample_counts_are_exact(spark, request, scale):
    root = request.getfixturevalue(scale)
    sample = jobs.stratified_patrol_sample(spark, root)
    rows = sample.collect()
    assert len(rows) == len(set(tuple(r) for r in rows))
    _, sizes = duck(root, f"WITH {CLEAN_CURRENT_PATROLS_SQL} SELECT zone_id, count(*) FROM ccp GROUP BY ALL")
    want = {z: math.ceil(0.01 * n) for z, n in sizes}
    got = {}
    for r in rows:
        got[r["zone_id"]] = got.get(r["zone_id"], 0) + 1
    assert got == {z: k for z, k in want.items() if k}
    _, ccp = duck(root, f"""WITH {CLEAN_CURRENT_PATROLS_SQL}
        SELECT patrol_id, date_id, epoch_ms(date), zone_id, ranger_id, hours_patrolled, sightings_count,
               CAST(risk_score AS DOUBLE) FROM ccp""")
    assert {tuple(r) for r in rows} <= {tuple(r) for r in ccp}


def test_stratified_sample_on_hot_stratum(spark):
    rows = spark.range(0, 200_000).select(F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50)
                                          .alias("g"), F.col("id"))
    out = estimates.stratified_sample(rows, "g", 0.01, slice_rows=500)
    counts = {r["g"]: r["count"] for r in out.groupBy("g").count().collect()}
    sizes = {r["g"]: r["count"] for r in rows.groupBy("g").count().collect()}
    assert counts == {g: math.ceil(0.01 * n) for g, n in sizes.items()}


@pytest.mark.parametrize("scale", ["small", "medium"])
def test_regression_matches_least_squares(spark, request, scale):
    root = request.getfixturevalue(scale)
    _, rows = duck(root, f"""WITH {CLEAN_CURRENT_PATROLS_SQL},
        single AS (SELECT zone_id, any_value(historical_poaching_count) AS h, any_value(distance_from_gate) AS d
                   FROM (SELECT DISTINCT * FROM park_zones WHERE zone_id IS NOT NULL)
                   GROUP BY zone_id HAVING count(*) = 1)
        SELECT CAST(risk_score AS DOUBLE), sightings_count, hours_patrolled, h, d
        FROM ccp JOIN single USING (zone_id)
        WHERE risk_score IS NOT NULL AND sightings_count IS NOT NULL AND hours_patrolled IS NOT NULL
          AND h IS NOT NULL AND d IS NOT NULL""")
    a = np.array(rows, dtype=float)
    y, x = a[:, 0], np.column_stack([np.ones(len(a)), a[:, 1:]])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    r2 = 1 - ((y - x @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    got = {r["term"]: r for r in jobs.risk_score_regression(spark, root).collect()}
    terms = ["intercept", "sightings_count", "hours_patrolled", "historical_poaching_count", "distance_from_gate"]
    for t, b in zip(terms, beta):
        assert got[t]["coefficient"] == pytest.approx(b, rel=1e-6, abs=1e-6)
        assert got[t]["n"] == len(a)
        assert got[t]["r2"] == pytest.approx(r2, rel=1e-6, abs=1e-9)


def test_forecast_beats_flat_baseline_on_held_out_months(spark, medium):
    counts = estimates.monthly_counts(current_incidents(spark, medium))
    start = F.to_date(F.lit("2025-07-01"))
    fc = {(r["zone_id"], r["month"]): r["forecast_incidents"]
          for r in estimates.seasonal_forecast(counts, raw(spark, medium, "park_zones"), start, 3).collect()}
    actual = {(r["zone_id"], r["m"]): r["incidents"] for r in
              counts.select("zone_id", F.date_format("month", "yyyy-MM").alias("m"), "incidents").collect()}
    history = counts.where(F.col("month") < start).groupBy("zone_id").agg(
        (F.sum("incidents") / F.countDistinct("month")).alias("flat")).collect()
    flat = {r["zone_id"]: r["flat"] for r in history}
    keys = [k for k in fc if k[0] in flat]
    err_fc = sum(abs(fc[k] - actual.get(k, 0)) for k in keys)
    err_flat = sum(abs(flat[k[0]] - actual.get(k, 0)) for k in keys)
    assert len(keys) > 0 and err_fc < err_flat


def test_incident_forecast_job_shape(spark, small):
    out = jobs.incident_forecast(spark, small)
    assert out.columns == ["zone_id", "month", "level", "seasonal_index", "forecast_incidents"]
    assert out.where(F.col("forecast_incidents") < 0).count() == 0
