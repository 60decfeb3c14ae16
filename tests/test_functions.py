"""Column helpers on small hand-made rows with hand-computed answers."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from storelens.functions import (
    is_missing,
    month_start,
    parse_dmy,
    percent,
    ratio,
    recode,
    split_ids,
    strip_units,
    sunday_week,
)


def _one(spark, expr, rows, ddl):
    return [r[0] for r in spark.createDataFrame(rows, ddl).select(expr.alias("x")).collect()]


def test_ratio_rounds_half_up_away_from_zero(spark):
    rows = [(1, 8), (-1, 8), (5, 2), (-5, 2), (2345, 1000), (1, 3), (2, 3), (7, 0), (None, 3), (1, -8)]
    got = _one(spark, ratio(F.col("n"), F.col("d"), 2), rows, "n BIGINT, d BIGINT")
    assert got == [
        Decimal("0.13"), Decimal("-0.13"), Decimal("2.50"), Decimal("-2.50"), Decimal("2.35"),
        Decimal("0.33"), Decimal("0.67"), None, None, Decimal("-0.13"),
    ]


def test_percent_and_scale_zero(spark):
    got = _one(spark, percent(F.col("n"), F.col("d"), 0, 5), [(1, 2), (1, 3), (2, 3)], "n BIGINT, d BIGINT")
    assert got == [Decimal("50"), Decimal("33"), Decimal("67")]


def test_parse_dmy_accepts_both_year_widths(spark):
    rows = [("7/6/21",), ("7/6/2021",), ("31/12/69",), ("1/1/70",), ("31/2/21",), ("junk",), (None,), (" 9/5/22 ",)]
    got = _one(spark, parse_dmy("t"), rows, "t STRING")
    assert got == [
        dt.date(2021, 6, 7), dt.date(2021, 6, 7), dt.date(2069, 12, 31), dt.date(1970, 1, 1),
        None, None, None, dt.date(2022, 5, 9),
    ]


def test_sunday_week_numbers(spark):
    rows = [(dt.date(2021, 1, 1),), (dt.date(2021, 1, 3),), (dt.date(2023, 6, 12),), (dt.date(2020, 6, 15),)]
    assert _one(spark, sunday_week("d"), rows, "d DATE") == [0, 1, 24, 24]


def test_month_start_guards_bad_months(spark):
    rows = [(2022, 7), (2022, 13), (None, 1), (2023, 0)]
    assert _one(spark, month_start("y", "m"), rows, "y INT, m INT") == [dt.date(2022, 7, 1), None, None, None]


def test_missing_markers(spark):
    rows = [(None,), ("",), ("   ",), ("null",), (" NULL ",), ("Null",), ("0",), ("nullable",)]
    assert _one(spark, is_missing("t"), rows, "t STRING") == [True, True, True, True, True, True, False, False]


def test_strip_units(spark):
    rows = [("12.4km",), ("12.4 km",), ("7.5KM",), ("12",), ("null",), ("",), ("abc",), (None,)]
    got = _one(spark, strip_units("t", "decimal(10,2)"), rows, "t STRING")
    assert got == [Decimal("12.40"), Decimal("12.40"), Decimal("7.50"), Decimal("12.00"), None, None, None, None]
    rows = [("25 minutes",), ("25mins",), ("25",), ("25minute",), ("0",)]
    assert _one(spark, strip_units("t", "int"), rows, "t STRING") == [25, 25, 25, 25, 0]


def test_split_ids_never_glues_ids(spark):
    rows = [("3,7",), ("3, 7",), (" 2 , 2 ",), ("null",), ("",), (None,), ("4, x, 5",), ("1,,2",)]
    got = _one(spark, split_ids("t"), rows, "t STRING")
    assert got == [[3, 7], [3, 7], [2, 2], [], [], [], [4, 5], [1, 2]]


def test_recode_first_match_wins_case_ignored(spark):
    rules = [("%1%", "Young"), ("%2%", "Middle"), ("%3%", "Old"), ("%4%", "Old")]
    rows = [("C1",), ("f2",), ("C4",), ("null",), (None,), ("12",)]
    assert _one(spark, recode("s", rules, "unknown"), rows, "s STRING") == [
        "Young", "Middle", "Old", "unknown", "unknown", "Young",
    ]


def test_money_formats(spark):
    from storelens.functions import money

    rows = [(Decimal("1200"),), (Decimal("2.345"),), (Decimal("1234567.891"),), (None,)]
    assert _one(spark, money("x"), rows, "x DECIMAL(20,3)") == ["$1,200.00", "$2.35", "$1,234,567.89", None]
    assert _one(spark, money("x", "plain"), [(12,), (0,)], "x BIGINT") == ["$ 12", "$ 0"]


def test_register_view_names_a_result(spark):
    from storelens.sources.tables import register_view

    df = spark.createDataFrame([(1,), (2,)], "k INT")
    register_view(df, "storelens_test_view")
    assert spark.sql("SELECT sum(k) FROM storelens_test_view").collect()[0][0] == 3
