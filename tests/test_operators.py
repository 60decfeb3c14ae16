"""Operators on small hand-made rows, including NULLs, repeats and hot keys."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from storelens.operators.funnel import item_funnel, session_page_counts
from storelens.operators.lifecycle import histogram, state_at, tag_milestone, time_between, transitions
from storelens.operators.periods import before_after, filled_balance, missing_periods, running_balance
from storelens.operators.quality import orphan_keys, profile
from storelens.operators.ranking import best_per_group, first_by, ties_at_max, top_k
from storelens.operators.shares import cumulative_share, penetration, share_of_total
from storelens.sources.tables import delete_where, retype, update_where

D = dt.date


def test_first_by_puts_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, None, 5), (1, D(2024, 1, 2), 9), (1, D(2024, 1, 2), 3), (2, None, 1)], "k INT, d DATE, p INT"
    )
    got = sorted(tuple(r) for r in first_by(df, ["k"], ["d", "p"], []).collect())
    assert got == [(1, D(2024, 1, 2), 3), (2, None, 1)]


def test_ties_at_max_keeps_all_ties(spark):
    df = spark.createDataFrame([(1, "a", 2), (1, "b", 2), (1, "c", 1), (2, "a", 5)], "k INT, name STRING, n INT")
    got = sorted(tuple(r) for r in ties_at_max(df, ["k"], "n").collect())
    assert got == [(1, "a", 2), (1, "b", 2), (2, "a", 5)]


def test_top_k_and_best_per_group_break_ties(spark):
    df = spark.createDataFrame([("x", 3, 10), ("y", 1, 10), ("z", 2, 7), ("w", 4, 1)], "g STRING, id INT, v INT")
    top = top_k(df, [F.col("v").desc(), F.col("id").asc()], 2).collect()
    assert [(r["id"], r["rank"]) for r in top] == [(1, 1), (3, 2)]
    grouped = spark.createDataFrame([("a", 2, 5), ("a", 1, 5), ("b", 9, 1)], "g STRING, id INT, v INT")
    best = sorted(tuple(r) for r in best_per_group(grouped, ["g"], [F.col("v").desc(), F.col("id")]).collect())
    assert best == [("a", 1, 5), ("b", 9, 1)]


def test_milestone_tags_join_day_as_reached(spark):
    events = spark.createDataFrame(
        [(1, D(2024, 1, 9)), (1, D(2024, 1, 10)), (2, D(2024, 1, 1))], "c INT, at DATE"
    )
    milestones = spark.createDataFrame([(1, D(2024, 1, 10))], "c INT, since DATE")
    got = sorted(tuple(r) for r in tag_milestone(events, milestones, "c", "at", "since").collect())
    assert got == [
        (1, D(2024, 1, 9), D(2024, 1, 10), "Not Member"),
        (1, D(2024, 1, 10), D(2024, 1, 10), "Member"),
        (2, D(2024, 1, 1), None, "Not Member"),
    ]


def test_transitions_and_state_at(spark):
    df = spark.createDataFrame(
        [(1, 0, D(2022, 1, 1)), (1, 2, D(2022, 1, 8)), (1, 1, D(2022, 1, 8)), (1, 4, D(2023, 1, 1))],
        "c INT, plan INT, d DATE",
    )
    steps = transitions(df, "c", "plan", ["d", "plan"], next_cols=[("plan", "next")])
    assert [(r["step"], r["plan"], r["next"]) for r in steps.orderBy("step").collect()] == [
        (1, 0, 1), (2, 1, 2), (3, 2, 4), (4, 4, None),
    ]
    snap = state_at(df, "c", "d", "plan", F.lit(D(2022, 12, 31))).collect()
    assert [(r["c"], r["plan"]) for r in snap] == [(1, 2)]


def test_time_between_and_histogram_with_negative_gap(spark):
    df = spark.createDataFrame(
        [(1, 0, D(2022, 1, 1)), (1, 3, D(2022, 1, 30)), (2, 0, D(2022, 1, 1)), (2, 3, D(2022, 1, 31)),
         (3, 0, D(2022, 2, 1)), (3, 3, D(2022, 1, 1)), (4, 0, D(2022, 1, 1))],
        "c INT, s INT, d DATE",
    )
    gaps = time_between(df, "c", "s", "d", 0, 3)
    assert sorted(tuple(r) for r in gaps.collect()) == [(1, 29), (2, 30), (3, -31)]
    buckets = sorted(tuple(r) for r in histogram(gaps, "days", 30).collect())
    assert buckets == [(-60, "-60 - -31 days", 1), (0, "0 - 29 days", 1), (30, "30 - 59 days", 1)]


def test_running_and_filled_balance(spark):
    txns = spark.createDataFrame(
        [(1, D(2023, 1, 5), True, 10), (1, D(2023, 1, 9), False, 30), (1, D(2023, 3, 1), True, 5),
         (2, D(2023, 4, 1), True, 7)],
        "c INT, d DATE, credit BOOLEAN, amt INT",
    )
    month = F.trunc("d", "month")
    bal = running_balance(txns, "c", month, F.col("amt").cast("bigint"), F.col("credit"))
    assert sorted(tuple(r) for r in bal.collect()) == [
        (1, D(2023, 1, 1), -20, -20), (1, D(2023, 3, 1), 5, -15), (2, D(2023, 4, 1), 7, 7),
    ]
    filled = sorted(tuple(r) for r in filled_balance(bal.select("c", "month", "net"), "c").collect())
    assert filled == [
        (1, D(2023, 1, 1), -20, -20), (1, D(2023, 2, 1), 0, -20), (1, D(2023, 3, 1), 5, -15),
        (1, D(2023, 4, 1), 0, -15), (2, D(2023, 4, 1), 7, 7),
    ]


def test_missing_periods_and_before_after(spark):
    weeks = spark.createDataFrame([(1, 10), (3, 5), (None, 1), (4, 20)], "w INT, sales BIGINT")
    assert sorted(r[0] for r in missing_periods(weeks, "w", 1, 5).collect()) == [2, 5]
    ba = before_after(weeks, "w", 4, [1, 3], "sales").orderBy("weeks").collect()
    assert [tuple(r) for r in ba] == [(1, 5, 20, 15), (3, 15, 20, 5)]
    empty = before_after(weeks, "w", 40, [2], "sales").collect()
    assert [tuple(r) for r in empty] == [(2, 0, 0, 0)]


def test_shares_sum_to_100_and_survive_repartition(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "y", 1), ("a", "z", 1), ("b", "x", 4)], "p STRING, c STRING, v BIGINT")
    within = share_of_total(df, "v", within=["p"]).repartition(3)
    by_parent = {r["p"]: r["s"] for r in within.groupBy("p").agg(F.sum("share").alias("s")).collect()}
    assert by_parent == {"a": Decimal("99.99"), "b": Decimal("100.00")}
    grand = share_of_total(df, "v")
    assert sorted(r["share"] for r in grand.collect()) == [Decimal("14.29")] * 3 + [Decimal("57.14")]


def test_penetration_counts_every_basket(spark):
    facts = spark.createDataFrame([("p", "t1"), ("p", "t1"), ("q", "t2"), ("zz", "t3")], "item STRING, basket STRING")
    got = dict(penetration(facts, "item", "basket").collect())
    assert got == {"p": Decimal("33.33"), "q": Decimal("33.33"), "zz": Decimal("33.33")}


def test_cumulative_share_from_the_top(spark):
    counts = spark.createDataFrame([(3, 1), (2, 2), (1, 1)], "m INT, n BIGINT")
    got = sorted(tuple(r) for r in cumulative_share(counts, "m", "n").collect())
    assert got == [(1, 1, Decimal("100.00")), (2, 2, Decimal("75.00")), (3, 1, Decimal("25.00"))]


def test_item_funnel_exact_once_and_at_least_once(spark):
    # Made-up visits: v1 adds page 10 once and buys once; v2 adds page 10 twice and never buys;
    # v3 adds page 11 once and buys twice; v4 views only.
    ev = spark.createDataFrame(
        [("v1", 10, 2), ("v1", 99, 3), ("v2", 10, 2), ("v2", 10, 2), ("v3", 11, 2), ("v3", 99, 3),
         ("v3", 99, 3), ("v4", 10, 1)],
        "visit STRING, page INT, t INT",
    )
    steps = {"views": F.col("t") == 1, "adds": F.col("t") == 2, "converts": F.col("t") == 3}
    counts = session_page_counts(ev, "visit", "page", steps)
    exact = {r["page"]: tuple(r)[1:] for r in item_funnel(counts, "visit", "page").collect()}
    assert exact[10] == (1, 3, 0, 1)
    assert exact[11] == (None, 1, 0, 0)
    loose = {r["page"]: tuple(r)[1:] for r in item_funnel(counts, "visit", "page", exact_once=False).collect()}
    assert loose[10] == (1, 3, 1, 1)
    assert loose[11] == (None, 1, 0, 1)


def test_orphans_and_profile(spark):
    left = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k INT")
    right = spark.createDataFrame([(2,), (3,)], "k INT")
    assert [r[0] for r in orphan_keys(left, right, "k").collect()] == [1]
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "A")], "i INT, s STRING")
    prof = {r["column_name"]: tuple(r)[2:] for r in profile(rows, "t").collect()}
    assert prof == {"i": (4, 0, 3, 1), "s": (4, 1, 2, 1)}


def test_table_edits(spark):
    df = spark.createDataFrame([(1, "x"), (2, None), (3, "7")], "k INT, v STRING")
    assert [r["v"] for r in update_where(df, "v", F.lit("y"), F.col("v") == "x").orderBy("k").collect()] == ["y", None, "7"]
    assert [r["k"] for r in delete_where(df, F.col("v") == "x").orderBy("k").collect()] == [2, 3]
    assert [r["v"] for r in retype(df, "v", "int").orderBy("k").collect()] == [None, None, 7]


def test_nearest_to_milestone_both_directions(spark):
    from storelens.operators.lifecycle import nearest_to_milestone

    tagged = spark.createDataFrame(
        [(1, D(2024, 1, 8), D(2024, 1, 10), "a"), (1, D(2024, 1, 9), D(2024, 1, 10), "b"),
         (1, D(2024, 1, 9), D(2024, 1, 10), "b"), (1, D(2024, 1, 10), D(2024, 1, 10), "c"),
         (1, D(2024, 1, 12), D(2024, 1, 10), "d"), (2, D(2024, 1, 1), None, "e")],
        "k INT, at DATE, since DATE, item STRING",
    )
    after = sorted(r["item"] for r in nearest_to_milestone(tagged, "k", "at", "since", "after").collect())
    before = sorted(r["item"] for r in nearest_to_milestone(tagged, "k", "at", "since", "before").collect())
    assert after == ["c"]
    assert before == ["b", "b"]


def test_two_level_agg_and_explode_list(spark):
    from storelens.functions.text import explode_list
    from storelens.operators.shares import two_level_agg

    df = spark.createDataFrame([(1, 5), (1, 7), (2, 1), (3, 2), (3, 2)], "c INT, v INT")
    out = two_level_agg(
        df, ["c"], [F.count("*").alias("n")], [], [F.count("*").alias("entities")], where=F.col("n") >= 2
    )
    assert out.collect()[0]["entities"] == 2
    lists = spark.createDataFrame([(1, "3,7"), (1, "3,7"), (2, None), (3, "4, 4")], "o INT, l STRING")
    rows = sorted(tuple(r) for r in explode_list(lists, "l", ["o"], "id").collect())
    assert rows == [(1, 3), (1, 3), (1, 7), (1, 7), (3, 4), (3, 4)]


def test_with_calendar(spark):
    from storelens.functions.dates import with_calendar

    df = spark.createDataFrame([("12/6/23", 1), ("bad", 2)], "wd STRING, v INT")
    rows = {r["v"]: tuple(r) for r in with_calendar(df, "wd").collect()}
    assert rows[1] == (1, D(2023, 6, 12), 24, 6, 2023)
    assert rows[2] == (2, None, None, None, None)


def test_state_at_packed_and_struct_paths_agree(spark):
    rows = [(1, 7, D(1969, 12, 30)), (1, -3, D(1969, 12, 31)), (1, 2147483647, D(1969, 12, 31)),
            (2, -2147483648, D(2024, 2, 29)), (2, 5, D(2024, 3, 1)), (3, 1, None)]
    df = spark.createDataFrame(rows, "c INT, s INT, d DATE")
    packed = sorted(tuple(r) for r in state_at(df, "c", "d", "s", F.lit(D(2024, 2, 29))).collect())
    as_long = df.withColumn("s", F.col("s").cast("bigint"))
    generic = sorted(tuple(r) for r in state_at(as_long, "c", "d", "s", F.lit(D(2024, 2, 29))).collect())
    assert packed == generic == [(1, D(1969, 12, 31), 2147483647), (2, D(2024, 2, 29), -2147483648)]


def test_first_by_packed_path_matches_struct_path(spark):
    rows = [(1, None, 5), (1, D(2024, 1, 2), 9), (1, D(2024, 1, 2), -3), (2, None, None), (2, None, 4),
            (3, D(1, 1, 1), 9223372036854775807), (3, D(1, 1, 1), -9223372036854775808), (4, D(9999, 12, 31), None)]
    df = spark.createDataFrame(rows, "k INT, d DATE, p BIGINT")
    packed = sorted(first_by(df, ["k"], ["d", "p"], []).collect(), key=lambda r: r["k"])
    generic = sorted(first_by(df.withColumn("p", F.col("p").cast("string")), ["k"], ["d", "p"], []).collect(), key=lambda r: r["k"])
    assert [tuple(r) for r in packed] == [
        (1, D(2024, 1, 2), -3), (2, None, 4), (3, D(1, 1, 1), -9223372036854775808), (4, D(9999, 12, 31), None),
    ]
    assert [(r["k"], r["d"]) for r in generic] == [(r[0], r[1]) for r in packed]
    plan = first_by(df, ["k"], ["d", "p"], [])._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan


def test_table_store_round_trip(spark, tmp_path):
    from storelens.sources.tables import TableStore

    store = TableStore(spark, str(tmp_path / "tables"))
    df = spark.createDataFrame(
        [(2023, "a", None), (2024, "b", 1.5), (2023, "a", None), (None, "c", 2.0)], "year INT, k STRING, v DOUBLE"
    )
    stored = store.write(df, "t", partition_by=["year"])
    assert stored.columns == df.columns
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    again = store.write(df.filter("k = 'b'"), "t")
    assert [tuple(r) for r in again.collect()] == [(2024, "b", 1.5)]


def test_declared_table_is_typed_and_empty(spark):
    from storelens.sources.tables import TableStore

    table = TableStore(spark).declare("declared_for_test", "customer_id STRING, order_date DATE, product_id INT")
    assert table.count() == 0
    assert [f.dataType.simpleString() for f in table.schema.fields] == ["string", "date", "int"]


def test_nearest_to_milestone_reads_events_once(spark):
    from storelens.operators.lifecycle import nearest_to_milestone

    df = spark.createDataFrame([("a", 1, 1), ("a", 1, 1), ("a", 2, 1)], "k STRING, at INT, since INT")
    nearest = nearest_to_milestone(df, "k", "at", "since", "after")
    assert [tuple(r) for r in nearest.collect()] == [("a", 1, 1)] * 2
    plan = nearest._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "WindowGroupLimit" in plan
