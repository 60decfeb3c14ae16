"""Period arithmetic: running balances, filled month grids, missing periods, before/after windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def running_balance(
    df: DataFrame, key: str, period: Column, amount: Column, is_credit: Column, period_name: str = "month"
) -> DataFrame:
    """Per key and period: signed net (credits add, everything else subtracts) and its running total.

    The net is an aggregation (combined map-side, so a key with very many rows is reduced before the
    shuffle); the running total is a ``ROWS`` window over at most one row per period of a key.
    """
    signed = F.when(is_credit, amount).otherwise(-amount)
    return running_total(df.groupBy(key, period.alias(period_name)).agg(F.sum(signed).alias("net")), key, period_name)


def running_total(net: DataFrame, key: str, period_name: str = "month") -> DataFrame:
    """``net``, with one row per key and period, and its running total as ``closing_balance``."""
    w = Window.partitionBy(key).orderBy(period_name).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return net.withColumn("closing_balance", F.sum("net").over(w))


def filled_balance(net: DataFrame, key: str, period_name: str = "month") -> DataFrame:
    """Carry a monthly net forward over idle months, from each key's first month to the last month.

    ``net`` has one row per key and active month. Every key gets every month from its first one
    through the latest month in the table, idle months with net 0, and the running total. Each active month
    is repeated until the next one, so nothing is joined; other columns keep their value meanwhile.
    ``net`` is read twice, once for the latest month: pass a stored table where it is costly.
    """
    last = net.agg(F.max(period_name)).scalar()
    by_month = Window.partitionBy(key).orderBy(period_name)
    value = F.coalesce("net", F.lit(0).cast(net.schema["net"].dataType))
    until = F.coalesce(F.add_months(F.lead(period_name).over(by_month), -1), last)
    balances = net.filter(F.col(period_name).isNotNull()).withColumn("net", value).withColumn("_until", until).withColumn(
        "closing_balance", F.sum("net").over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    months = F.explode(F.sequence(period_name, "_until", F.expr("INTERVAL 1 MONTH")))
    grid = balances.withColumn("_month", months)
    active = F.col("_month") == F.col(period_name)
    grid = grid.withColumn("net", F.when(active, F.col("net")).otherwise(F.lit(0).cast(net.schema["net"].dataType)))
    return grid.withColumn(period_name, F.col("_month")).select(*net.columns, "closing_balance")


def missing_periods(df: DataFrame, col: str, lo: int, hi: int, out: str | None = None) -> DataFrame:
    """Values of ``lo..hi`` that never occur in ``col``: a range anti-joined to the distinct values."""
    out = out or col
    spark = df.sparkSession
    every = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias(out))
    seen = df.select(F.col(col).cast("int").alias(out)).where(F.col(out).isNotNull()).distinct()
    return every.join(seen, out, "left_anti")


def before_after(
    df: DataFrame, period: str, pivot: int, widths: Sequence[int], measure: str, by: Sequence[str] = ()
) -> DataFrame:
    """Totals on ``[pivot - w, pivot)`` and ``[pivot, pivot + w)`` for each width ``w``.

    One aggregation with two conditional sums per width; empty windows give 0. ``change`` is
    ``after - before``; the caller derives percentages from it.
    """
    p, m = F.col(period), F.col(measure)
    aggs = []
    for w in widths:
        aggs.append(F.coalesce(F.sum(F.when(p.between(pivot - w, pivot - 1), m)), F.lit(0)).alias(f"_b{w}"))
        aggs.append(F.coalesce(F.sum(F.when(p.between(pivot, pivot + w - 1), m)), F.lit(0)).alias(f"_a{w}"))
    wide = df.groupBy(*by).agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(w).alias("weeks"), F.col(f"_b{w}").alias("before"), F.col(f"_a{w}").alias("after")
                )
                for w in widths
            ]
        )
    )
    return wide.select(*by, rows.alias("_r")).select(
        *by, "_r.weeks", "_r.before", "_r.after", (F.col("_r.after") - F.col("_r.before")).alias("change")
    )
