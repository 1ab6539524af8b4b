"""Patrol and incident analytics against their reference SQL."""

import pytest

from kraal.plans import analytics as a
from tests.oracle import assert_same

NAMES = ["ranger_workload_monthly", "zone_month_coverage", "unpatrolled_incident_zones",
         "last_patrol_before_incident", "rolling_zone_risk_30d", "zone_risk_percentiles",
         "monthly_incident_rollup", "ranger_patrol_streaks", "patrol_gap_zones",
         "incident_response_by_seniority", "patrol_effort_by_experience", "incident_outcome_by_zone",
         "top_rangers_per_zone", "top_zones_per_habitat", "sighting_anomalies", "animal_incident_summary",
         "ranger_primary_zone", "risk_by_habitat_season", "ranger_rest_violations",
         "zone_response_gap", "ranger_deployment_plan"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["small", "medium", "odd"])
def test_analytics_matches_reference_sql(spark, request, name, scale):
    root = request.getfixturevalue(scale)
    assert_same(getattr(a, name)(spark, root), root, getattr(a, name.upper() + "_SQL"))
