import pytest
from pyspark.sql import functions as F

from storelens.plans import click
from tests.oracle import assert_matches, duck

CASES = [
    (click.visits_by_month_job, click.CLICK_VISITS_BY_MONTH_SQL),
    (click.events_by_type_job, click.CLICK_EVENTS_BY_TYPE_SQL),
    (click.purchase_rate_job, click.CLICK_PURCHASE_RATE_SQL),
    (click.checkout_dropoff_job, click.CLICK_CHECKOUT_DROPOFF_SQL),
    (click.top_pages_job, click.CLICK_TOP_PAGES_SQL),
    (click.category_activity_job, click.CLICK_CATEGORY_ACTIVITY_SQL),
    (click.visit_flags_job, click.CLICK_VISIT_FLAGS_SQL),
    (click.visit_sessions_job, click.CLICK_VISIT_SESSIONS_SQL),
    (click.product_funnel_job, click.CLICK_PRODUCT_FUNNEL_SQL),
    (click.product_funnel_at_least_once_job, click.CLICK_PRODUCT_FUNNEL_AT_LEAST_ONCE_SQL),
    (click.category_funnel_job, click.CLICK_CATEGORY_FUNNEL_SQL),
    (click.product_leaders_job, click.CLICK_PRODUCT_LEADERS_SQL),
    (click.funnel_rates_job, click.CLICK_FUNNEL_RATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    rows = assert_matches(job(spark, data_dir), data_dir, sql)
    assert rows, "an empty result proves nothing"


def test_visits_approx_within_bound(spark, odd_dir, small_dir):
    for data_dir in (small_dir, odd_dir):
        approx = {r.month: r.visits for r in click.visits_approx_job(spark, data_dir).collect()}
        _, _, exact = duck(data_dir, click.CLICK_VISITS_BY_MONTH_SQL)
        assert set(approx) == {m for m, _ in exact}
        for month, n in exact:
            assert abs(approx[month] - n) <= 0.05 * n


def test_funnel_laws(spark, odd_dir):
    f = click.product_funnel_job(spark, odd_dir)
    assert f.filter(F.col("abandoned") + F.col("purchases") > F.coalesce("cart_adds", F.lit(0))).count() == 0
