"""Every batch job against its reference SQL, run by DuckDB over the same tables.

The jobs run twice: with the default bucket size (one arrival bucket at this
scale) and with tiny buckets, so that every skew-safe scan and the bucketed
as-of join carry state across many buckets.
"""

from __future__ import annotations


import os

import pytest

from stridewise.config import JobConfig
from stridewise.plans import jobs
from stridewise.plans import reference_sql as ref
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duckdb_rows

CASES = {
    "scan_steps": ref.SCAN_STEPS_SQL,
    "scan_entities": ref.SCAN_ENTITIES_SQL,
    "scan_policies": ref.SCAN_POLICIES_SQL,
    "scan_rules": ref.SCAN_RULES_SQL,
    "validate_step_records": ref.VALIDATE_STEP_RECORDS_SQL,
    "assign_event_time": ref.ASSIGN_EVENT_TIME_SQL,
    "filter_persons": ref.FILTER_PERSONS_SQL,
    "latest_persons": ref.LATEST_PERSONS_SQL,
    "latest_by_key": ref.LATEST_BY_KEY_SQL,
    "explode_policy_members": ref.EXPLODE_POLICY_MEMBERS_SQL,
    "latest_policy_per_person": ref.LATEST_POLICY_PER_PERSON_SQL,
    "join_customers": ref.JOIN_CUSTOMERS_SQL,
    "customer_history": ref.CUSTOMER_HISTORY_SQL,
    "customer_snapshot_as_of": ref.CUSTOMER_SNAPSHOT_AS_OF_SQL,
    "ignored_entity_updates": ref.IGNORED_ENTITY_UPDATES_SQL,
    "stale_policy_memberships": ref.STALE_POLICY_MEMBERSHIPS_SQL,
    "duplicate_step_payloads": ref.DUPLICATE_STEP_PAYLOADS_SQL,
    "rule_versions": ref.RULE_VERSIONS_SQL,
    "check_band_rules": ref.CHECK_BAND_RULES_SQL,
}

BUCKETED_CASES = {
    "enrich_steps_asof": ref.ENRICH_STEPS_ASOF_SQL,
    "project_customer_steps": ref.PROJECT_CUSTOMER_STEPS_SQL,
    "unmatched_steps": ref.UNMATCHED_STEPS_SQL,
    "drop_late_steps": ref.DROP_LATE_STEPS_SQL,
    "late_steps_report": ref.LATE_STEPS_REPORT_SQL,
    "stream_time_by_part": ref.STREAM_TIME_BY_PART_SQL,
    "daily_step_totals": ref.DAILY_STEP_TOTALS_SQL,
    "running_daily_totals": ref.RUNNING_DAILY_TOTALS_SQL,
    "pinned_customer_drift": ref.PINNED_CUSTOMER_DRIFT_SQL,
    "score_by_band": ref.SCORE_BY_BAND_SQL,
    "score_with_rule_history": ref.SCORE_WITH_RULE_HISTORY_SQL,
    "band_membership": ref.BAND_MEMBERSHIP_SQL,
    "project_awards": ref.PROJECT_AWARDS_SQL,
    "drop_zero_points": ref.DROP_ZERO_POINTS_SQL,
    "activity_points": ref.ACTIVITY_POINTS_SQL,
    "activity_points_rule_replay": ref.ACTIVITY_POINTS_RULE_REPLAY_SQL,
    "activity_points_capped": ref.ACTIVITY_POINTS_CAPPED_SQL,
    "activity_points_on_change": ref.ACTIVITY_POINTS_ON_CHANGE_SQL,
    "cap_daily_points": ref.CAP_DAILY_POINTS_SQL,
    "audit_awards": ref.AUDIT_AWARDS_SQL,
    "awards_outside_policy_dates": ref.AWARDS_OUTSIDE_POLICY_DATES_SQL,
    "daily_points": ref.DAILY_POINTS_SQL,
    "daily_active_persons": ref.DAILY_ACTIVE_PERSONS_SQL,
    "policy_daily_points": ref.POLICY_DAILY_POINTS_SQL,
    "person_monthly_points": ref.PERSON_MONTHLY_POINTS_SQL,
    "points_tier_distribution": ref.POINTS_TIER_DISTRIBUTION_SQL,
    "top_daily_steppers": ref.TOP_DAILY_STEPPERS_SQL,
    "award_overcount": ref.AWARD_OVERCOUNT_SQL,
    "cap_state_key": ref.CAP_STATE_KEY_SQL,
    "noon_epoch_millis": ref.NOON_EPOCH_MILLIS_UTC_SQL,
    "scalar_expressions": ref.SCALAR_EXPRESSIONS_SQL,
    "points_ledger": ref.POINTS_LEDGER_SQL,
    "recount_daily_points": ref.RECOUNT_DAILY_POINTS_SQL,
    "rule_change_impact": ref.RULE_CHANGE_IMPACT_SQL,
    "grace_period_impact": ref.GRACE_PERIOD_IMPACT_SQL,
}



@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf_small, name):
    got = getattr(jobs, name)(spark, sf_small).collect()
    assert_same_rows(got, duckdb_rows(sf_small, CASES[name]))


@pytest.mark.parametrize("rows_per_bucket", [2_000_000, 150])
@pytest.mark.parametrize("name", sorted(BUCKETED_CASES))
def test_pipeline_job_matches_reference_sql(spark, sf_small, name, rows_per_bucket):
    cfg = JobConfig(rows_per_bucket=rows_per_bucket)
    got = getattr(jobs, name)(spark, sf_small, config=cfg).collect()
    assert_same_rows(got, duckdb_rows(sf_small, BUCKETED_CASES[name]))


ODD_CASES = [
    "activity_points",
    "cap_daily_points",
    "daily_points",
    "audit_awards",
    "unmatched_steps",
    "drop_late_steps",
    "customer_history",
    "stale_policy_memberships",
    "duplicate_step_payloads",
    "top_daily_steppers",
    "points_ledger",
    "recount_daily_points",
    "rule_change_impact",
    "grace_period_impact",
]


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder")
    sql = CASES.get(name) or BUCKETED_CASES[name]
    fn = getattr(jobs, name)
    got = (fn(spark, odd, config=JobConfig(rows_per_bucket=500)) if name in BUCKETED_CASES else fn(spark, odd)).collect()
    assert_same_rows(got, duckdb_rows(odd, sql))
