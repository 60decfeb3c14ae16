"""Shares of a total, basket penetration, period coverage and cumulative curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storelens.functions.numbers import percent


def share_of_total(
    df: DataFrame,
    measure: str,
    within: Sequence[str] = (),
    out: str = "share",
    scale: int = 2,
    precision: int = 5,
) -> DataFrame:
    """Add ``out`` = 100 * ``measure`` / the ``measure`` total of its ``within`` group.

    ``df`` is already aggregated (one row per child). Parent totals are a second aggregation joined
    back on ``within`` (or a scalar subquery for the grand total), which avoids a window that would
    put a whole parent into one task.
    """
    within = list(within)
    if not within:
        # The subquery goes into one column first, so the ratio's several references share it.
        with_total = df.withColumn("_total", df.agg(F.sum(measure)).scalar())
        return with_total.withColumn(out, percent(F.col(measure), F.col("_total"), scale, precision)).drop("_total")
    totals = df.groupBy(*within).agg(F.sum(measure).alias("_total"))
    joined = df.join(totals, within)
    return joined.withColumn(out, percent(F.col(measure), F.col("_total"), scale, precision)).drop("_total")


def penetration(
    facts: DataFrame,
    item: str,
    basket: str,
    universe: DataFrame | None = None,
    out: str = "penetration",
) -> DataFrame:
    """Per item, 100 * baskets holding it / all baskets, rounded half up to 2 places.

    ``universe`` holds the basket column of every basket that counts in the denominator (defaults
    to ``facts``). Both counts are exact distinct counts.
    """
    universe = facts if universe is None else universe
    total = universe.agg(F.count_distinct(basket)).scalar()
    per_item = facts.groupBy(item).agg(F.count_distinct(basket).alias("_holding"))
    return per_item.withColumn("_total", total).select(item, percent(F.col("_holding"), F.col("_total")).alias(out))


def period_coverage(df: DataFrame, key: str, period: str, out: str = "periods") -> DataFrame:
    """Distinct periods per key."""
    return df.groupBy(key).agg(F.count_distinct(period).alias(out))


def two_level_agg(
    df: DataFrame,
    inner_by: Sequence[str],
    inner: Sequence[Column],
    outer_by: Sequence[str],
    outer: Sequence[Column],
    where: Column | None = None,
) -> DataFrame:
    """Summarise per-entity summaries: aggregate by ``inner_by``, optionally filter, aggregate again.

    Both levels are ordinary aggregations with map-side combining; only the first touches raw rows.
    """
    summaries = df.groupBy(*inner_by).agg(*inner)
    if where is not None:
        summaries = summaries.filter(where)
    return summaries.groupBy(*outer_by).agg(*outer)


def cumulative_share(
    counts: DataFrame, order: str, weight: str, out: str = "cumulative", descending: bool = True
) -> DataFrame:
    """Pareto curve: 100 * (weight of rows at or beyond this ``order`` value) / total weight.

    ``counts`` has one row per ``order`` value (a small histogram), so the global window that
    accumulates it stays small.
    """
    o = F.col(order).desc() if descending else F.col(order).asc()
    w = Window.orderBy(o).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = counts.agg(F.sum(weight)).scalar()
    return (
        counts.withColumn("_total", total)
        .withColumn("_running", F.sum(weight).over(w))
        .withColumn(out, percent(F.col("_running"), F.col("_total")))
        .drop("_running", "_total")
    )


def pivot_counts(df: DataFrame, by: Sequence[str], col: str, values: Sequence, measure: Column, name) -> DataFrame:
    """One aggregated column per listed value of ``col`` (zero-filled sums of ``measure``).

    Listing the values up front spares Spark the extra job that discovers them.
    """
    aggs = [F.sum(F.when(F.col(col) == v, measure).otherwise(0)).alias(name(v)) for v in values]
    return df.groupBy(*by).agg(*aggs)
