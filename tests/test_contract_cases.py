"""Hand-worked cases where rounding, repeated records or missing values decide the result."""

from datetime import datetime as dt
from decimal import Decimal

from storelens.operators.quality import profile
from storelens.plans import delivery
from storelens.sources.tables import TableStore

RUNS = "order_id BIGINT, runner_id INT, pickup_time STRING, distance STRING, duration STRING, cancellation STRING"
LINES = "order_id BIGINT, customer_id BIGINT, pizza_id INT, order_time TIMESTAMP_NTZ"


def test_speed_and_distance_round_once(spark):
    runs = delivery.runs(spark.createDataFrame([(1, 5, "2024-01-01 10:00:00", "12.345 km", "7 mins", None)], RUNS))
    row = delivery.speed(runs).first()
    assert (row.km, row.kmh) == (Decimal("12.35"), Decimal("105.81"))
    more = delivery.runs(spark.createDataFrame([(1, 5, None, "1.004", None, None), (2, 5, None, "1.004", None, None), (3, 5, None, "1.010", None, None)], RUNS))
    lines = spark.createDataFrame([(k, 9, 0, dt(2024, 1, 1)) for k in (1, 2, 3)], LINES)
    assert delivery.customer_distance(lines, more).first().km == Decimal("1.01")


def test_order_with_two_pickups_is_one_order(spark):
    pickups = [(1, 5, "2024-01-01 10:10:00", None, None, None), (1, 6, "2024-01-01 10:20:00", None, None, None), (2, 5, "2024-01-01 10:30:00", None, None, None)]
    lines = spark.createDataFrame([(1, 9, 0, dt(2024, 1, 1, 10)), (2, 9, 0, dt(2024, 1, 1, 10))], LINES)
    found = delivery.prep_time_by_size(lines, delivery.runs(spark.createDataFrame(pickups, RUNS))).collect()
    assert [tuple(r) for r in found] == [(1, Decimal("22.50"))]


def test_rows_a_microsecond_apart_are_not_duplicates(spark):
    rows = spark.createDataFrame([(dt(2024, 1, 1, 0, 0, 0, 1),), (dt(2024, 1, 1, 0, 0, 0, 2),), (dt(2024, 1, 1, 0, 0, 0, 2),)], "t TIMESTAMP_NTZ")
    assert profile(rows, "t").first().duplicate_rows == 1


def test_earlier_versions_of_a_table_stay_readable(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first, second = store.write(spark.range(3), "t"), store.write(spark.range(5), "t")
    assert (first.count(), second.count(), store.read("t").count()) == (3, 5, 5)
