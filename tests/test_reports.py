"""Each report job against its reference SQL, on the small scale and on the odd rows."""

import pytest

from kraal.plans import dashboard, gold
from tests.oracle import assert_same

# (job, reference SQL, number of leading columns whose order is part of the result)
CASES = {
    "high_risk_conservation_zones": (gold.high_risk_conservation_zones, gold.HIGH_RISK_CONSERVATION_ZONES_SQL, 0),
    "common_incident_type": (gold.common_incident_type, gold.COMMON_INCIDENT_TYPE_SQL, 2),
    "common_month_incidents": (gold.common_month_incidents, gold.COMMON_MONTH_INCIDENTS_SQL, 2),
    "percentage_incidents": (gold.percentage_incidents, gold.PERCENTAGE_INCIDENTS_SQL, 0),
    "zone_risk_ranking": (dashboard.zone_risk_ranking, dashboard.ZONE_RISK_RANKING_SQL, 0),
    "incident_type_share": (dashboard.incident_type_share, dashboard.INCIDENT_TYPE_SHARE_SQL, 0),
    "outcome_rate": (dashboard.outcome_rate, dashboard.OUTCOME_RATE_SQL, 0),
    "incident_month_matrix": (dashboard.incident_month_matrix, dashboard.INCIDENT_MONTH_MATRIX_SQL, 2),
    "incident_type_by_animal": (dashboard.incident_type_by_animal, dashboard.INCIDENT_TYPE_BY_ANIMAL_SQL, 2),
    "habitat_season_incidents": (dashboard.habitat_season_incidents, dashboard.HABITAT_SEASON_INCIDENTS_SQL, 0),
    "zone_risk_factors": (dashboard.zone_risk_factors, dashboard.ZONE_RISK_FACTORS_SQL, 0),
    "senior_ranger_need": (dashboard.senior_ranger_need, dashboard.SENIOR_RANGER_NEED_SQL, 0),
    "zone_incident_trend": (dashboard.zone_incident_trend, dashboard.ZONE_INCIDENT_TREND_SQL, 0),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_report_matches_reference_sql(spark, request, name, scale):
    root = request.getfixturevalue(scale)
    job, sql, ordered = CASES[name]
    assert_same(job(spark, root), root, sql, ordered)
