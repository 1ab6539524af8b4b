"""Physical plan checks: broadcasts of checked dimensions, partial aggregation, no Python in reports."""

import pytest

from kraal.plans import analytics, dashboard, gold, quality, silver
from kraal.plans.common import current_patrols

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [gold.high_risk_conservation_zones, gold.common_month_incidents,
                                 dashboard.habitat_season_incidents, analytics.risk_by_habitat_season])
def test_dimensions_are_broadcast(spark, small, job):
    assert "BroadcastHashJoin" in plan_of(job(spark, small))


@pytest.mark.parametrize("job", [gold.common_incident_type, gold.high_risk_conservation_zones,
                                 dashboard.zone_risk_ranking, silver.scd2_complete_incidents,
                                 quality.change_detect_report, analytics.last_patrol_before_incident,
                                 analytics.zone_risk_percentiles])
def test_reports_stay_on_the_jvm(spark, small, job):
    plan = plan_of(job(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_latest_versions_pre_aggregate_before_the_shuffle(spark, small):
    plan = plan_of(current_patrols(spark, small))
    partial, exchange = plan.find("partial_max"), plan.rfind("Exchange hashpartitioning(patrol_id")
    assert partial > exchange > 0   # printed top-down: the partial aggregate sits below the exchange


def test_percentiles_never_sort_raw_rows_per_zone(spark, small):
    plan = plan_of(analytics.zone_risk_percentiles(spark, small))
    assert "partial_count" in plan and "percentile" not in plan.lower().replace("zone_risk_percentiles", "")
