import pytest

from storelens.plans import basket
from tests.oracle import assert_matches

CASES = [
    (basket.overview_job, basket.BASKET_OVERVIEW_SQL),
    (basket.discount_amount_job, basket.BASKET_DISCOUNT_AMOUNT_SQL),
    (basket.transaction_averages_job, basket.BASKET_TRANSACTION_AVERAGES_SQL),
    (basket.member_split_job, basket.BASKET_MEMBER_SPLIT_SQL),
    (basket.top_products_job, basket.BASKET_TOP_PRODUCTS_SQL),
    (basket.segment_totals_job, basket.BASKET_SEGMENT_TOTALS_SQL),
    (basket.category_totals_job, basket.BASKET_CATEGORY_TOTALS_SQL),
    (basket.segment_best_seller_job, basket.BASKET_SEGMENT_BEST_SELLER_SQL),
    (basket.category_best_seller_job, basket.BASKET_CATEGORY_BEST_SELLER_SQL),
    (basket.product_share_job, basket.BASKET_PRODUCT_SHARE_SQL),
    (basket.segment_share_job, basket.BASKET_SEGMENT_SHARE_SQL),
    (basket.category_share_job, basket.BASKET_CATEGORY_SHARE_SQL),
    (basket.penetration_job, basket.BASKET_PENETRATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    rows = assert_matches(job(spark, data_dir), data_dir, sql)
    assert rows, "an empty result proves nothing"
