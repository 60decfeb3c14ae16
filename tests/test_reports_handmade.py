"""Reports on small made-up rows whose answers are worked out by hand."""

import datetime as dt
from decimal import Decimal

from storelens.plans import basket, click, delivery, ledger, subscription

D = dt.date
T = dt.datetime


def test_delivery_lists_units_and_cancellations(spark):
    lines = spark.createDataFrame(
        [(1, 7, 0, "3,7", " null ", T(2024, 1, 1, 23, 50)), (1, 7, 0, "3,7", " null ", T(2024, 1, 1, 23, 50)),
         (2, 8, 1, "", "4, 4", T(2024, 1, 2, 12, 0)), (3, 8, 1, None, None, T(2024, 1, 3, 12, 0))],
        "order_id BIGINT, customer_id BIGINT, pizza_id INT, exclusions STRING, extras STRING, order_time TIMESTAMP_NTZ",
    )
    raw = spark.createDataFrame(
        [(1, 5, "2024-01-02 00:10:00", "12.4 km", "25mins", "null"),
         (2, 5, "null", "", "", "Cancelled by customer"),
         (3, 6, "2024-01-03 12:30:59", "7.5KM", "0", ""),
         (3, 6, "2024-01-03 12:30:59", "7.5KM", "0", "")],
        "order_id BIGINT, runner_id INT, pickup_time STRING, distance STRING, duration STRING, cancellation STRING",
    )
    runs = delivery.runs(raw)
    bridges = sorted(tuple(r) for r in delivery.topping_bridges(lines).collect())
    assert bridges == [
        ("exclusion", 1, 0, 3), ("exclusion", 1, 0, 3), ("exclusion", 1, 0, 7), ("exclusion", 1, 0, 7),
        ("extra", 2, 1, 4), ("extra", 2, 1, 4),
    ]
    changes = sorted(tuple(r) for r in delivery.changes_by_customer(lines, runs).collect())
    assert changes == [(7, 0, 2, 0), (8, 1, 0, 0)]
    # Pickup after midnight: 20 whole minutes; the 30 min 59 s wait truncates to 30.
    minutes = dict(delivery.pickup_minutes(lines, runs).collect())
    assert minutes == {5: Decimal("20.00"), 6: Decimal("30.00")}
    speed = sorted(tuple(r) for r in delivery.speed(runs).collect())
    assert speed == [(5, 1, Decimal("0.42"), Decimal("12.40"), Decimal("29.76")), (6, 3, Decimal("0.00"), Decimal("7.50"), None)]
    assert dict(delivery.completed_by_runner(runs).collect()) == {5: 1, 6: 1}
    assert delivery.duration_range(delivery.typed_runs(raw)).collect()[0][0] == 25


def test_subscription_downgrade_and_snapshot(spark):
    subs = spark.createDataFrame(
        [(1, 0, D(2022, 1, 1)), (1, 2, D(2022, 1, 8)), (1, 1, D(2022, 6, 1)), (1, 1, D(2022, 6, 1)),
         (2, 0, D(2022, 12, 1)), (2, 3, D(2023, 1, 5)), (2, 4, D(2023, 2, 1)),
         (3, 0, D(2023, 3, 1)), (3, 4, D(2023, 3, 8)), (4, 2, None)],
        "customer_id BIGINT, plan_id INT, start_date DATE",
    )
    assert subscription.downgrades(subs, 2022).collect()[0][0] == 1
    snap = sorted(tuple(r) for r in subscription.plan_snapshot(spark, subs, D(2022, 12, 31)).collect())
    assert snap == [(0, "trial", 1, Decimal("25.00")), (1, "basic monthly", 1, Decimal("25.00"))]
    churn = subscription.churn_after_trial(subs).collect()[0]
    assert (churn["customers"], churn["rate"]) == (1, Decimal("25"))
    days = subscription.days_to_annual(subs).collect()[0]
    assert (days["customers"], days["days"]) == (1, Decimal("35"))


def test_ledger_idle_month_and_negative_balance(spark):
    txns = spark.createDataFrame(
        [(1, D(2023, 1, 3), "deposit", 100), (1, D(2023, 1, 3), "deposit", 100), (1, D(2023, 3, 9), "purchase", 250),
         (1, D(2023, 3, 9), "withdrawal", None), (2, D(2023, 4, 1), "deposit", 5)],
        "customer_id BIGINT, txn_date DATE, txn_type STRING, txn_amount INT",
    )
    bal = sorted(tuple(r) for r in ledger.closing_balance(txns).collect())
    assert bal == [(1, D(2023, 1, 1), 200, 200), (1, D(2023, 3, 1), -250, -50), (2, D(2023, 4, 1), 5, 5)]
    filled = sorted(tuple(r) for r in ledger.closing_balance_filled(txns).collect())
    assert filled == [
        (1, D(2023, 1, 1), 200, 200), (1, D(2023, 2, 1), 0, 200), (1, D(2023, 3, 1), -250, -50),
        (1, D(2023, 4, 1), 0, -50), (2, D(2023, 4, 1), 5, 5),
    ]
    active = [tuple(r) for r in ledger.active_by_month(txns).collect()]
    assert active == []


def test_click_checkout_without_purchase_and_repeats(spark):
    # Made-up visits: a views checkout and leaves; b adds a product twice and buys; c buys twice.
    pages = spark.createDataFrame(
        [(1, "Home", None, None), (3, "Salmon", "Fish", 1), (43, "Checkout", None, None), (44, "Confirmation", None, None)],
        "page_id INT, page_name STRING, product_category STRING, product_id INT",
    )
    ev = spark.createDataFrame(
        [("a", "k1", 43, 1, 1, T(2024, 1, 1)), ("b", "k2", 3, 2, 1, T(2024, 1, 1)), ("b", "k2", 3, 2, 2, T(2024, 1, 1)),
         ("b", "k2", 44, 3, 3, T(2024, 1, 1)), ("c", "k3", 3, 2, 1, T(2024, 1, 2)), ("c", "k3", 44, 3, 2, T(2024, 1, 2)),
         ("c", "k3", 44, 3, 3, T(2024, 1, 2)), ("d", "k4", 0, 1, 1, T(2024, 1, 2))],
        "visit_id STRING, cookie_id STRING, page_id INT, event_type INT, sequence_number INT, event_time TIMESTAMP_NTZ",
    )
    drop = click.checkout_dropoff(ev, pages).collect()[0]
    assert tuple(drop) == (1, Decimal("33.33"), Decimal("100.00"))
    exact = click.product_funnel(ev, pages).collect()
    assert [tuple(r) for r in exact] == [("Salmon", "Fish", None, 3, 0, 0)]
    loose = click.product_funnel(ev, pages, exact_once=False).collect()
    assert [tuple(r) for r in loose] == [("Salmon", "Fish", None, 3, 0, 2)]
    rate = click.purchase_rate(ev).collect()[0]
    assert tuple(rate) == (4, 2, Decimal("50.00"))


def test_basket_ties_null_member_and_half_cent(spark):
    lines = spark.createDataFrame(
        [("p1", 1, 5, 10, None, "t1", T(2024, 1, 1)), ("p2", 1, 5, 10, None, "t1", T(2024, 1, 1)),
         ("p1", 1, 5, 10, None, "t1", T(2024, 1, 1)), ("p3", 1, 1, 50, False, "t2", T(2024, 1, 1)),
         ("zz1", 2, 3, 0, True, "t3", T(2024, 1, 1))],
        "prod_id STRING, qty INT, price INT, discount INT, member BOOLEAN, txn_id STRING, start_txn_time TIMESTAMP_NTZ",
    ).distinct()
    products = spark.createDataFrame(
        [("p1", 5, "One", 1, 10, 100, "Cat", "Seg", "Sty"), ("p2", 5, "Two", 1, 10, 100, "Cat", "Seg", "Sty"),
         ("p3", 1, "Three", 1, 11, 101, "Cat", "Other", "Sty")],
        "product_id STRING, price INT, product_name STRING, category_id INT, segment_id INT, style_id INT, "
        "category_name STRING, segment_name STRING, style_name STRING",
    )
    best = sorted(tuple(r) for r in basket.segment_best_seller(lines, products).collect())
    assert best == [(10, "Seg", "p1", "One", 1), (11, "Other", "p3", "Three", 1)]
    split = {r["member"]: tuple(r)[1:] for r in basket.member_split(lines).collect()}
    assert split == {"yes": (Decimal("75.00"), Decimal("8.00")), "no": (Decimal("25.00"), Decimal("1.00"))}
    # 1 * 1 * 50 / 100 = 0.50 and two lines of 0.50: total 1.50; the average over 3 transactions is 0.50.
    assert basket.discount_amount(lines).collect()[0][0] == Decimal("1.50")
    avg = basket.transaction_averages(lines).collect()[0]
    assert (avg["products"], avg["discount"]) == (Decimal("1"), Decimal("0.50"))


def test_reallocation_days_percentiles(spark):
    from storelens.plans import ledger as ledger_plans

    alloc = spark.createDataFrame(
        [(1, 0, 1, D(2023, 1, 1), D(2023, 1, 11)), (2, 0, 2, D(2023, 1, 1), D(2023, 1, 21)),
         (3, 0, 1, D(2023, 1, 1), D(2023, 1, 31)), (4, 0, 3, D(2023, 1, 1), D(9999, 12, 31)),
         (5, 1, 1, D(2023, 1, 1), D(2023, 1, 2))],
        "customer_id BIGINT, region_id INT, node_id INT, start_date DATE, end_date DATE",
    )
    names = spark.createDataFrame([(0, "NORTH")], "region_id INT, region_name STRING")
    rows = {r["region_id"]: tuple(r) for r in ledger_plans.reallocation_days(alloc, names).collect()}
    # Region 0: closed stays of 10, 20 and 30 days; the open allocation is left out.
    assert rows[0] == (0, "NORTH", 3, Decimal("20.00"), Decimal("20.00"), Decimal("26.00"), Decimal("29.00"))
    assert rows[1] == (1, None, 1, Decimal("1.00"), Decimal("1.00"), Decimal("1.00"), Decimal("1.00"))


def test_low_coverage_rows(spark):
    from storelens.plans import interest as interest_plans

    # Interest 1 in three months, 2 in two, 3 and 4 in one; one undated row of 4.
    rows = [(m, 2023, None, i, 1.0, 1.0, 1, 1.0) for i, months in ((1, 3), (2, 2), (3, 1), (4, 1)) for m in range(1, months + 1)]
    rows.append((None, None, None, 4, 1.0, 1.0, 1, 1.0))
    raw = spark.createDataFrame(
        rows, "_month INT, _year INT, month_year STRING, interest_id BIGINT, composition DOUBLE, index_value DOUBLE, "
        "ranking INT, percentile_ranking DOUBLE",
    )
    cleaned = interest_plans.clean(raw)
    # Cumulative from the top: 3 months 25%, 2 months 50%, 1 month 100%; the first past 90 is 1 month.
    assert [tuple(r) for r in interest_plans.low_coverage_rows(cleaned).collect()] == [(1, 0, 0)]
    # Past 40 percent first at 2 months: interests 3 and 4 lie below, with 1 + 2 rows.
    assert [tuple(r) for r in interest_plans.low_coverage_rows(cleaned, threshold=40.0).collect()] == [(2, 2, 3)]
    assert interest_plans.low_coverage_rows(cleaned, threshold=100.0).collect() == []
