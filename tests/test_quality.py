"""Quality and lineage reports against their reference SQL."""

import pytest

from kraal.plans import quality as q
from tests.oracle import assert_same

CASES = {
    "quarantine_report": (q.quarantine_report, q.QUARANTINE_REPORT_SQL),
    "batch_duplicate_report": (q.batch_duplicate_report, q.BATCH_DUPLICATE_REPORT_SQL),
    "merge_conflicts_report": (q.merge_conflicts_report, q.MERGE_CONFLICTS_REPORT_SQL),
    "late_arrival_profile": (q.late_arrival_profile, q.LATE_ARRIVAL_PROFILE_SQL),
    "watermark_missed_rows": (q.watermark_missed_rows, q.WATERMARK_MISSED_ROWS_SQL),
    "change_detect_report": (q.change_detect_report, q.CHANGE_DETECT_REPORT_SQL),
    "outcome_transitions": (q.outcome_transitions, q.OUTCOME_TRANSITIONS_SQL),
    "referential_orphans": (q.referential_orphans, q.REFERENTIAL_ORPHANS_SQL),
    "dimension_key_conflicts": (q.dimension_key_conflicts, q.DIMENSION_KEY_CONFLICTS_SQL),
    "zone_name_conflicts": (q.zone_name_conflicts, q.ZONE_NAME_CONFLICTS_SQL),
    "incident_type_variants": (q.incident_type_variants, q.INCIDENT_TYPE_VARIANTS_SQL),
    "near_duplicate_incidents": (q.near_duplicate_incidents, q.NEAR_DUPLICATE_INCIDENTS_SQL),
    "data_freshness": (q.data_freshness, q.DATA_FRESHNESS_SQL),
    "batch_reconciliation": (q.batch_reconciliation, q.BATCH_RECONCILIATION_SQL),
    "overwritten_landing_files": (q.overwritten_landing_files, q.OVERWRITTEN_LANDING_FILES_SQL),
    "landing_inventory": (q.landing_inventory, q.LANDING_INVENTORY_SQL),
}

# Reports whose definition needs one row per key and batch; the odd rows break that on purpose.
NEEDS_SINGLE_VERSION = {"change_detect_report", "outcome_transitions"}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["small", "medium", "odd"])
def test_quality_report_matches_reference_sql(spark, request, name, scale):
    if scale == "odd" and name in NEEDS_SINGLE_VERSION:
        pytest.skip("several versions of one key in one batch leave the previous version undefined")
    root = request.getfixturevalue(scale)
    job, sql = CASES[name]
    assert_same(job(spark, root), root, sql)
