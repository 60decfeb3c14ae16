"""Best rows per group and top-k lists."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """First ``k`` rows by ``order`` (which must be a total order for a stable answer).

    ``orderBy`` next to ``limit`` plans as a single top-k (``TakeOrderedAndProject``): every
    partition keeps its best ``k`` rows and only those reach the final merge, so no full sort.
    The optional ``rank_col`` numbers the rows 1..k.
    """
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    # k rows at most: the window over them is trivially small.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def best_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int = 1, position: str | None = None) -> DataFrame:
    """The best ``n`` rows of each group by ``order`` (ties split by the order's later keys).

    Meant for aggregated frames (a bounded number of rows per group); Spark plans the rank
    filter as a ``WindowGroupLimit`` that drops losing rows before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = df.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= n)
    if position:
        return ranked.withColumnRenamed("_pos", position)
    return ranked.drop("_pos")


def ties_at_max(df: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    """Rows whose ``measure`` equals the largest ``measure`` of their group, all ties kept.

    Written as an aggregate of the group maximum and an equi-join back, so a group with very many
    rows is reduced map-side instead of sorted in one task.
    """
    best = df.groupBy(*by).agg(F.max(measure).alias("_best"))
    return (
        df.join(best, [*by])
        .filter(F.col(measure) == F.col("_best"))
        .drop("_best")
    )


def ties_at_min(df: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    """Rows whose ``measure`` equals the smallest ``measure`` of their group, all ties kept."""
    best = df.groupBy(*by).agg(F.min(measure).alias("_best"))
    return (
        df.join(best, [*by])
        .filter(F.col(measure) == F.col("_best"))
        .drop("_best")
    )


def first_by(df: DataFrame, by: Sequence[str], order: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per group: the row with the smallest ``order`` tuple, with its ``keep`` columns.

    NULLs in an ``order`` column sort last. ``min`` over a struct is an ordinary aggregate with a
    map-side partial step, so it is safe on hot groups, unlike a window over the raw rows. A
    ``(date, integer)`` order with nothing else kept is packed into one exactly ordered
    ``decimal(38,0)`` so that Spark runs a hash aggregation instead of sorting.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    if not keep and len(order) == 2 and types.get(order[0]) == "date" and types.get(order[1]) in ("int", "bigint"):
        return _first_by_packed(df, by, order[0], order[1], types[order[1]])
    fields = []
    for i, c in enumerate(order):
        fields += [F.col(c).isNull().alias(f"_null{i}"), F.col(c)]
    packed = F.min(F.struct(*fields, *[F.col(c) for c in keep])).alias("_first")
    return df.groupBy(*by).agg(packed).select(*by, *[F.col(f"_first.{c}").alias(c) for c in (*order, *keep)])


# Packing of a (date, integer) pair into one decimal(38,0) that orders exactly like the pair, NULLs last:
# days since 0001-01-01 (plus one) in the high part, the integer offset to unsigned in the low 65 bits.
_DAY_OFFSET = 719_163
_NULL_DAY = 4_194_303
_LOW = 2**65
_NULL_LOW = 2**64
_SIGN = 2**63


def _wide(value: int):
    return F.lit(Decimal(value)).cast("decimal(38,0)")


def _first_by_packed(df: DataFrame, by: Sequence[str], day: str, number: str, number_type: str) -> DataFrame:
    wide = "decimal(38,0)"
    dk = F.when(F.col(day).isNull(), F.lit(_NULL_DAY)).otherwise(F.unix_date(F.col(day)) + _DAY_OFFSET)
    nk = F.when(F.col(number).isNull(), _wide(_NULL_LOW)).otherwise(
        F.col(number).cast(wide) + _wide(_SIGN)
    )
    packed = dk.cast(wide) * _wide(_LOW) + nk
    first = df.groupBy(*by).agg(F.min(packed).alias("_k"))
    low = F.pmod(F.col("_k"), _wide(_LOW))
    high = ((F.col("_k") - low) / _wide(_LOW)).cast("int")
    return first.select(
        *by,
        F.when(high != _NULL_DAY, F.date_from_unix_date(high - _DAY_OFFSET)).alias(day),
        F.when(low != _wide(_NULL_LOW), (low - _wide(_SIGN)).cast(number_type)).alias(number),
    )
