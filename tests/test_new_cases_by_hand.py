"""Payments, campaigns, ingredients, ratings and node balances on made-up rows whose answers are worked out by hand."""

import datetime as dt
from decimal import Decimal

from storelens.plans import click, delivery, interest, ledger, subscription

D, T = dt.date, dt.datetime


def test_payments_keep_the_day_of_the_month_and_the_credit(spark):
    subs = spark.createDataFrame(
        [(1, 0, D(2022, 12, 24)), (1, 1, D(2022, 12, 31)), (1, 2, D(2023, 3, 15)), (1, 4, D(2023, 5, 15)),  # upgrade, then gone
         (2, 3, D(2022, 2, 28)), (2, 3, D(2022, 2, 28)), (3, 1, D(2023, 6, 1)), (3, 2, D(2023, 6, 1)), (3, 3, D(2023, 12, 1))],
        "customer_id BIGINT, plan_id INT, start_date DATE")
    found = subscription.payments(subs, subscription.store_price_list(spark), 2023).orderBy("customer_id", "payment_date").collect()
    rows = [(r.customer_id, r.payment_date, r.payment_number, r.plan_id, str(r.amount)) for r in found]
    assert rows[:6] == [
        (1, D(2023, 1, 31), 1, 1, "9.90"), (1, D(2023, 2, 28), 2, 1, "9.90"), (1, D(2023, 3, 15), 3, 2, "10.00"), (1, D(2023, 4, 15), 4, 2, "19.90"),
        (2, D(2023, 2, 28), 1, 3, "199.00"), (3, D(2023, 6, 1), 1, 2, "19.90")]
    assert len(rows) == 12 and rows[-1] == (3, D(2023, 12, 1), 7, 3, "179.10")


def test_campaigns_overlap_and_have_open_ends(spark):
    pages = spark.createDataFrame([(1, "Home", None, None), (3, "Crab", "Fish", 1), (4, "Eel", "Fish", 2)],
                                  "page_id INT, page_name STRING, product_category STRING, product_id INT")
    running = spark.createDataFrame(
        [(1, "crab", 1, 1, D(2024, 1, 1), D(2024, 1, 2)), (2, "all", None, None, D(2024, 1, 2), None), (3, "later", None, None, D(2025, 1, 1), None)],
        "campaign_id BIGINT, campaign_name STRING, first_product_id BIGINT, last_product_id BIGINT, start_date DATE, end_date DATE")
    seen = [("a", 3, 1, 2), ("a", 3, 2, 2), ("a", 1, 3, 3), ("b", 4, 2, 2), ("b", 1, 3, 2), ("c", 3, 1, 5)]  # visit, page, event type, day
    events = spark.createDataFrame([(v, "x", p, e, 1, T(2024, 1, d, 12)) for v, p, e, d in seen],
                                   "visit_id STRING, cookie_id STRING, page_id INT, event_type INT, sequence_number INT, event_time TIMESTAMP_NTZ")
    report = click.campaign_attribution(click.campaign_visits(events, pages, running), running).orderBy("campaign_id").collect()
    assert [tuple(r)[2:] for r in report] == [
        (2, 1, 1, 0, 0, 1, Decimal("50.00")), (3, 2, 2, 0, 0, 2, Decimal("66.67")), (0, 0, 0, 0, 0, 0, None)]


def test_removals_count_once_and_additions_each_time(spark):
    lines = spark.createDataFrame([(1, 7, 0, "3, 3,9", "4,4 x", T(2024, 1, 1)), (2, 7, 0, None, "3", T(2024, 1, 1))],
                                  "order_id BIGINT, customer_id BIGINT, pizza_id INT, exclusions STRING, extras STRING, order_time TIMESTAMP_NTZ")
    raw = spark.createDataFrame([(1, 5, None, None, None, " NULL "), (2, 5, None, None, None, "Cancelled")],
                                "order_id BIGINT, runner_id INT, pickup_time STRING, distance STRING, duration STRING, cancellation STRING")
    recipe = spark.createDataFrame([(3, "Ham", 0), (5, "Egg", 0)], "topping_id INT, topping_name STRING, pizza_id INT")
    found = delivery.ingredient_usage(lines, delivery.runs(raw), recipe, recipe).orderBy("topping_id").collect()
    assert [tuple(r)[1:] for r in found] == [(3, "Ham", 1, 1, 0, 0), (4, None, 0, 0, 2, 2), (5, "Egg", 1, 0, 0, 1)]


def test_latest_valid_rating_counts_and_ties_go_to_the_lowest(spark):
    raw = spark.createDataFrame([(1, 5, None), (1, 5, None), (2, 5, ""), (3, 6, "null"), (4, 7, "Cancelled"), (5, 6, None)], "order_id BIGINT, runner_id INT, cancellation STRING")
    ratings = spark.createDataFrame(
        [(1, 5, T(2024, 1, 1)), (1, 2, T(2024, 1, 2)), (1, 4, T(2024, 1, 2)), (1, None, T(2024, 1, 3)), (2, 5, T(2024, 1, 1)), (3, 4, T(2024, 1, 1)), (3, 9, T(2024, 1, 2)), (4, 5, T(2024, 1, 1))],
        "order_id BIGINT, rating INT, rated_at TIMESTAMP_NTZ")
    found = delivery.runner_satisfaction(raw, ratings).orderBy("runner_id").collect()
    assert [tuple(r) for r in found] == [(5, 2, 2, Decimal("3.50"), 2), (6, 2, 1, Decimal("4.00"), 1), (7, 0, 0, None, None)]


def test_balances_are_carried_to_the_node_of_each_month_end(spark):
    alloc = spark.createDataFrame(
        [(1, 0, 1, D(2023, 1, 1), D(2023, 1, 30)), (1, 0, 2, D(2023, 1, 31), D(9999, 12, 31)), (2, 0, 2, D(2023, 1, 5), D(2023, 2, 28)), (2, 0, 2, D(2023, 2, 28), D(2023, 2, 28))],
        "customer_id BIGINT, region_id INT, node_id INT, start_date DATE, end_date DATE")
    txns = spark.createDataFrame([(1, D(2023, 1, 3), "deposit", 100), (1, D(2023, 3, 1), "purchase", 30), (2, D(2023, 2, 28), "deposit", 7)],
                                 "customer_id BIGINT, txn_date DATE, txn_type STRING, txn_amount INT")
    found = ledger.node_balances(alloc, txns).orderBy("month_end", "node_id").collect()
    assert [tuple(r) for r in found] == [(D(2023, 1, 31), 0, 2, 2, 100), (D(2023, 2, 28), 0, 2, 2, 107), (D(2023, 3, 31), 0, 2, 1, 70)]


def test_overdrafts_join_across_idle_days_and_stay_open(spark):
    moves = [(1, 1, "deposit", 5), (1, 3, "purchase", 9), (1, 6, "withdrawal", 1), (1, 8, "deposit", 5), (1, 9, "purchase", 1), (1, 9, "deposit", 1),
             (2, 4, "purchase", 7), (2, 4, "deposit", None), (3, 10, "deposit", 1)]
    txns = spark.createDataFrame([(c, D(2023, 1, d), kind, n) for c, d, kind, n in moves],
                                 "customer_id BIGINT, txn_date DATE, txn_type STRING, txn_amount INT")
    found = ledger.overdrafts(txns).orderBy("customer_id").collect()
    assert [tuple(r) for r in found] == [(1, D(2023, 1, 3), D(2023, 1, 7), 5, -5), (2, D(2023, 1, 4), None, 7, -7)]


def test_order_facts_keep_orders_that_only_one_table_knows(spark):
    lines = spark.createDataFrame([(1, 8, 0, None, None, T(2024, 1, 1, 23, 50)), (1, 7, 0, None, None, T(2024, 1, 1, 23, 59))],
                                  "order_id BIGINT, customer_id BIGINT, pizza_id INT, exclusions STRING, extras STRING, order_time TIMESTAMP_NTZ")
    raw = spark.createDataFrame([(1, 5, "2024-01-02 00:05:30", "7.5KM", "20 mins", "")] * 2 + [(2, 6, "null", None, "soon", "Cancelled by customer")],
                                "order_id BIGINT, runner_id INT, pickup_time STRING, distance STRING, duration STRING, cancellation STRING")
    ratings = spark.createDataFrame([(3, 0, T(2024, 1, 3)), (1, 4, T(2024, 1, 3)), (1, 2, T(2024, 1, 3)), (1, 9, T(2024, 1, 4))],
                                    "order_id BIGINT, rating INT, rated_at TIMESTAMP_NTZ")
    found = delivery.order_facts(lines, raw, ratings).orderBy("order_id").collect()
    assert [tuple(r) for r in found] == [
        (1, 7, T(2024, 1, 1, 23, 50), 2, 5, True, T(2024, 1, 2, 0, 5, 30), 15, Decimal("7.50"), 20, 2),
        (2, None, None, 0, 6, False, None, None, None, None, None), (3, None, None, 0, None, None, None, None, None, None, None)]


def test_revenue_moves_by_what_customers_pay_at_month_ends(spark):
    subs = spark.createDataFrame(
        [(1, 0, D(2022, 1, 1)), (1, 1, D(2022, 1, 8)), (1, 2, D(2022, 2, 28)), (1, 1, D(2022, 2, 28)), (1, 4, D(2022, 4, 2)), (1, 3, D(2022, 5, 1)),
         (2, 1, D(2022, 5, 3)), (2, 4, D(2022, 5, 9)), (3, 0, None)], "customer_id BIGINT, plan_id INT, start_date DATE")
    found = subscription.revenue_changes(subs, subscription.store_price_list(spark)).orderBy("month").collect()
    assert [[r.month.month, r.subscribers] + [float(x) for x in r[2:]] for r in found] == [
        [1, 1, 0, 9.9, 0, 0, 0, 0, 9.9], [2, 1, 9.9, 0, 0, 10, 0, 0, 19.9], [3, 1, 19.9, 0, 0, 0, 0, 0, 19.9],
        [4, 0, 19.9, 0, 0, 0, 0, -19.9, 0], [5, 1, 0, 0, 16.58, 0, 0, 0, 16.58]]


def test_trends_skip_missing_months(spark):
    raw = spark.createDataFrame(
        [(m, 2023, None, i, c, 1.0, 1, 1.0) for m, i, c in [(1, 1, 2.0), (2, 1, 3.005), (2, 1, 1.0), (4, 1, 4.0), (1, 2, 5.0), (2, 2, 9.0)]]
        + [(13, 2023, None, 1, 1.0, 1.0, 1, 1.0)],
        "_month INT, _year INT, month_year STRING, interest_id BIGINT, composition DOUBLE, index_value DOUBLE, ranking INT, percentile_ranking DOUBLE")
    names = spark.createDataFrame([(1, "b"), (1, "a"), (None, "c")], "id BIGINT, interest_name STRING")
    found = interest.trends(raw, names).orderBy("interest_id", "month").collect()
    assert [(r.interest_id, r.month.month, r.interest_name, *(None if x is None else float(x) for x in r[3:])) for r in found] == [
        (1, 1, "a", 2, None, None, 2, None), (1, 2, "a", 3.01, 2, 1.01, 2.51, 2), (1, 4, "a", 4, None, None, 3.51, None),
        (2, 1, None, 5, None, None, 5, None), (2, 2, None, 9, 5, 4, 7, 1)]


def test_churn_risk_ranks_customers_and_ignores_later_rows(spark, large_dir):
    subs, day = subscription.subscriptions(spark, large_dir), D(2023, 3, 31)
    found = subscription.churn_risk(subs, day).toPandas()
    assert found.customer_id.is_unique and found.risk.between(0, 1).all()
    ranks, gone = found.risk.rank(), found.churned.sum()
    assert gone >= 20
    area = (ranks[found.churned].sum() - gone * (gone + 1) / 2) / (gone * (len(found) - gone))
    assert area >= 0.7
    assert 0.5 <= found.risk.mean() / found.churned.mean() <= 2
    known = subscription.churn_risk(subs.filter(subs.start_date <= day), day).toPandas().set_index("customer_id")
    assert (known.risk[found.customer_id].to_numpy() - found.risk.to_numpy()).max() == 0 and not known.churned.any()
