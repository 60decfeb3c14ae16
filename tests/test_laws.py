"""Invariants the reports promise, checked on the odd tables (NULLs, repeats, repeated keys)."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from storelens.plans import click, delivery, interest, ledger, subscription


def test_clean_orders_keeps_rows_and_is_idempotent(spark, odd_dir):
    raw = delivery.order_lines(spark, odd_dir)
    once = delivery.clean_lines(raw)
    twice = delivery.clean_lines(once)
    assert once.count() == raw.count()
    assert once.filter(F.col("exclusions").isNull() | F.col("extras").isNull()).count() == 0
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    keys = ["order_id", "customer_id", "pizza_id", "order_time"]
    assert raw.select(keys).exceptAll(once.select(keys)).count() == 0


def test_bridge_rows_equal_numeric_pieces(spark, odd_dir):
    lines = delivery.order_lines(spark, odd_dir)
    bridges = delivery.topping_bridges(lines)
    for kind, col in (("exclusion", "exclusions"), ("extra", "extras")):
        pieces = lines.select(F.explode(F.split(F.coalesce(col, F.lit("")), r"[,\s]+")).alias("p"))
        numeric = pieces.filter(F.col("p").rlike("^[0-9]+$")).count()
        assert bridges.filter(F.col("kind") == kind).count() == numeric


def test_last_balance_is_the_signed_total(spark, odd_dir):
    txns = ledger.transactions(spark, odd_dir)
    amount = F.coalesce(F.col("txn_amount").cast("bigint"), F.lit(0))
    signed = txns.groupBy("customer_id").agg(
        F.sum(F.when(F.col("txn_type") == "deposit", amount).otherwise(-amount)).alias("total")
    )
    last = ledger.closing_balance(txns).withColumn(
        "_r", F.row_number().over(Window.partitionBy("customer_id").orderBy(F.col("month").desc()))
    ).filter("_r = 1")
    joined = last.join(signed, "customer_id")
    assert joined.count() == signed.count()
    assert joined.filter(F.col("closing_balance") != F.col("total")).count() == 0


def test_filled_balance_agrees_on_active_months(spark, odd_dir):
    txns = ledger.transactions(spark, odd_dir)
    active = ledger.closing_balance(txns)
    filled = ledger.closing_balance_filled(txns)
    assert active.exceptAll(filled.join(active.select("customer_id", "month"), ["customer_id", "month"])).count() == 0


def test_history_steps_have_no_gaps(spark, odd_dir):
    h = subscription.history(subscription.subscriptions(spark, odd_dir))
    per = h.groupBy("customer_id").agg(F.count("*").alias("n"), F.max("step").alias("m"), F.min("step").alias("a"))
    assert per.filter((F.col("n") != F.col("m")) | (F.col("a") != 1)).count() == 0


def test_interest_clean_removes_only_null_ids(spark, odd_dir):
    raw = interest.metrics(spark, odd_dir)
    cleaned = interest.clean(raw)
    assert cleaned.count() == raw.filter(F.col("interest_id").isNotNull()).count()
    assert cleaned.filter(F.col("interest_id").isNull()).count() == 0


def test_at_least_once_funnel_counts_adding_visits(spark, odd_dir):
    ev, pages = click.events(spark, odd_dir), click.pages(spark, odd_dir)
    loose = click.product_funnel(ev, pages, exact_once=False)
    adding = (
        click.on_known_pages(ev, pages)
        .filter((F.col("event_type") == 2) & F.col("product_id").isNotNull())
        .select("visit_id", F.col("page_name").alias("product"))
        .distinct()
        .groupBy("product")
        .agg(F.count("*").alias("n"))
    )
    joined = loose.join(adding, "product", "left")
    bad = joined.filter(F.col("abandoned") + F.col("purchases") != F.coalesce(F.col("n"), F.lit(0)))
    assert bad.count() == 0
