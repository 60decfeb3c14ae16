import pytest

from storelens.plans import basket, click, delivery, interest, ledger, subscription
from tests.oracle import assert_matches

CASES = [
    (ledger.reallocation_days_job, ledger.LEDGER_REALLOCATION_DAYS_SQL),
    (interest.top_composition_job, interest.INTEREST_TOP_COMPOSITION_SQL),
    (interest.low_coverage_rows_job, interest.INTEREST_LOW_COVERAGE_ROWS_SQL),
    (basket.monthly_report_job, basket.BASKET_MONTHLY_REPORT_SQL),
    (click.campaign_attribution_job, click.CLICK_CAMPAIGN_ATTRIBUTION_SQL),
    (click.page_flow_job, click.CLICK_PAGE_FLOW_SQL),
    (delivery.ingredient_usage_job, delivery.DELIVERY_INGREDIENT_USAGE_SQL),
    (delivery.runner_satisfaction_job, delivery.DELIVERY_RUNNER_SATISFACTION_SQL),
    (ledger.node_balances_job, ledger.LEDGER_NODE_BALANCES_SQL),
    (subscription.payments_job, subscription.SUBSCRIPTION_PAYMENTS_SQL),
    (delivery.order_facts_job, delivery.DELIVERY_ORDER_FACTS_SQL),
    (interest.trends_job, interest.INTEREST_TRENDS_SQL),
    (ledger.overdrafts_job, ledger.LEDGER_OVERDRAFTS_SQL),
    (subscription.revenue_changes_job, subscription.SUBSCRIPTION_REVENUE_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    rows = assert_matches(job(spark, data_dir), data_dir, sql)
    assert rows
