import pytest

from storelens.plans import ledger, subscription
from tests.oracle import assert_matches

CASES = [
    (ledger.nodes_job, ledger.LEDGER_NODES_SQL),
    (ledger.nodes_by_region_job, ledger.LEDGER_NODES_BY_REGION_SQL),
    (ledger.totals_by_type_job, ledger.LEDGER_TOTALS_BY_TYPE_SQL),
    (ledger.average_deposits_job, ledger.LEDGER_AVERAGE_DEPOSITS_SQL),
    (ledger.active_by_month_job, ledger.LEDGER_ACTIVE_BY_MONTH_SQL),
    (ledger.closing_balance_job, ledger.LEDGER_CLOSING_BALANCE_SQL),
    (ledger.closing_balance_filled_job, ledger.LEDGER_CLOSING_BALANCE_FILLED_SQL),
    (subscription.history_job, subscription.SUBSCRIPTION_HISTORY_SQL),
    (subscription.churn_rate_job, subscription.SUBSCRIPTION_CHURN_RATE_SQL),
    (subscription.trials_by_month_job, subscription.SUBSCRIPTION_TRIALS_BY_MONTH_SQL),
    (subscription.starts_since_job, subscription.SUBSCRIPTION_STARTS_SINCE_SQL),
    (subscription.churn_after_trial_job, subscription.SUBSCRIPTION_CHURN_AFTER_TRIAL_SQL),
    (subscription.plan_after_trial_job, subscription.SUBSCRIPTION_PLAN_AFTER_TRIAL_SQL),
    (subscription.plan_snapshot_job, subscription.SUBSCRIPTION_PLAN_SNAPSHOT_SQL),
    (subscription.annual_upgrades_job, subscription.SUBSCRIPTION_ANNUAL_UPGRADES_SQL),
    (subscription.days_to_annual_job, subscription.SUBSCRIPTION_DAYS_TO_ANNUAL_SQL),
    (subscription.days_to_annual_buckets_job, subscription.SUBSCRIPTION_DAYS_TO_ANNUAL_BUCKETS_SQL),
    (subscription.downgrades_job, subscription.SUBSCRIPTION_DOWNGRADES_SQL),
    (subscription.cohort_retention_job, subscription.SUBSCRIPTION_COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    rows = assert_matches(job(spark, data_dir), data_dir, sql)
    assert rows, "an empty result proves nothing"
