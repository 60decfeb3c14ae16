import pytest

from storelens.plans import delivery
from tests.oracle import assert_matches

CASES = [
    (delivery.clean_orders_job, delivery.DELIVERY_CLEAN_ORDERS_SQL),
    (delivery.clean_runs_job, delivery.DELIVERY_CLEAN_RUNS_SQL),
    (delivery.topping_bridges_job, delivery.DELIVERY_TOPPING_BRIDGES_SQL),
    (delivery.volume_job, delivery.DELIVERY_VOLUME_SQL),
    (delivery.hourly_volume_job, delivery.DELIVERY_HOURLY_VOLUME_SQL),
    (delivery.weekday_volume_job, delivery.DELIVERY_WEEKDAY_VOLUME_SQL),
    (delivery.customer_item_matrix_job, delivery.DELIVERY_CUSTOMER_ITEM_MATRIX_SQL),
    (delivery.completed_by_runner_job, delivery.DELIVERY_COMPLETED_BY_RUNNER_SQL),
    (delivery.success_rate_job, delivery.DELIVERY_SUCCESS_RATE_SQL),
    (delivery.delivered_by_item_job, delivery.DELIVERY_DELIVERED_BY_ITEM_SQL),
    (delivery.largest_order_job, delivery.DELIVERY_LARGEST_ORDER_SQL),
    (delivery.changes_by_customer_job, delivery.DELIVERY_CHANGES_BY_CUSTOMER_SQL),
    (delivery.pickup_minutes_job, delivery.DELIVERY_PICKUP_MINUTES_SQL),
    (delivery.prep_time_by_size_job, delivery.DELIVERY_PREP_TIME_BY_SIZE_SQL),
    (delivery.customer_distance_job, delivery.DELIVERY_CUSTOMER_DISTANCE_SQL),
    (delivery.duration_range_job, delivery.DELIVERY_DURATION_RANGE_SQL),
    (delivery.speed_job, delivery.DELIVERY_SPEED_SQL),
    (delivery.ingredient_list_job, delivery.DELIVERY_INGREDIENT_LIST_SQL),
    (delivery.top_toppings_job, delivery.DELIVERY_TOP_TOPPINGS_SQL),
    (delivery.orphan_orders_job, delivery.DELIVERY_ORPHAN_ORDERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    rows = assert_matches(job(spark, data_dir), data_dir, sql)
    if job is not delivery.orphan_orders_job:
        assert rows, "an empty result proves nothing"
