"""Association rules against a plain search of all sets, and the balance forecast against what it may know."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from storelens.plans import basket, ledger


def rounded(x: Fraction, places: int) -> Decimal:
    return (Decimal(x.numerator) / Decimal(x.denominator)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def plain_rules(baskets, percent):
    """All rules, by counting sets of growing size whose smaller sets are all frequent."""
    n, counts, size = len(baskets), {}, 1
    while True:
        found = defaultdict(int)
        for items in baskets:
            usable = sorted(x for x in items if size == 1 or (x,) in counts)
            for some in combinations(usable, size):
                if size == 1 or all(s in counts for s in combinations(some, size - 1)):
                    found[some] += 1
        frequent = {s: k for s, k in found.items() if 100 * k >= percent * n}
        if not frequent:
            break
        counts, size = counts | frequent, size + 1
    rows = set()
    for items, k in counts.items():
        for x in items if len(items) > 1 else ():
            others = tuple(y for y in items if y != x)
            rows.add((",".join(others), x, k, rounded(Fraction(100 * k, n), 2), rounded(Fraction(100 * k, counts[others]), 2),
                      rounded(Fraction(k * n, counts[others] * counts[(x,)]), 4)))
    return rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_rules_equal_a_plain_search(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = duckdb.sql(f"SELECT list(DISTINCT prod_id) FROM '{data_dir}/basket_lines.parquet' GROUP BY txn_id").fetchall()
    got = [tuple(r) for r in basket.association_rules(spark, spark.read.parquet(f"{data_dir}/basket_lines.parquet"), 5).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_rules([r[0] for r in rows], 5)


def test_sets_at_the_bound_are_frequent(spark):
    # 7 of 700 baskets hold both products, exactly one in a hundred.
    rows = [(f"t{k}", p) for k in range(700) for p in (["a", "b"] if k < 7 else ["c"])]
    rules = basket.association_rules(spark, spark.createDataFrame(rows, "txn_id string, prod_id string"), 1).collect()
    assert sorted((r.antecedent, r.consequent, r.baskets, str(r.lift)) for r in rules) == [("a", "b", 7, "100.0000"), ("b", "a", 7, "100.0000")]


def test_forecast_check_knows_only_earlier_months(spark, small_dir):
    alloc, txns = ledger.nodes_table(spark, small_dir), ledger.transactions(spark, small_dir)
    rows = ledger.balance_forecast(alloc, txns).collect()
    changed = txns.withColumn("txn_amount", F.when(F.col("txn_date") >= F.lit(dt.date(2023, 10, 1)), 5).otherwise(F.col("txn_amount")))
    again = ledger.balance_forecast(alloc, changed).collect()
    checks = {(r.region_id, r.month): r.forecast for r in rows if r.kind == "check"}
    assert checks == {(r.region_id, r.month): r.forecast for r in again if r.kind == "check"}
    assert all(r.forecast is not None and (r.actual is None) == (r.kind == "forecast") for r in rows)
    assert len(rows) == 6 * len({r.region_id for r in rows}) == len({(r.region_id, r.month) for r in rows})


def test_forecast_beats_repeating_the_last_balance(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.1")
    rows = ledger.balance_forecast_job(spark, folder).filter("kind = 'check'").collect()
    known = ledger.closing_balance_filled(ledger.transactions(spark, folder)).filter("month = '2023-09-01'").join(
        ledger.nodes_table(spark, folder).groupBy("customer_id").agg(F.max_by("region_id", "start_date").alias("region_id")), "customer_id")
    last = dict(known.groupBy("region_id").agg(F.sum("closing_balance")).collect())
    assert sum(abs(r.forecast - r.actual) for r in rows) < sum(abs(last[r.region_id] - r.actual) for r in rows)
