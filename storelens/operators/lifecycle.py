"""Entity histories: milestones, ordered state changes, states in force and gaps between states."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def tag_milestone(
    events: DataFrame, milestones: DataFrame, key: str, at: str, since: str, status: str = "membership",
    reached: str = "Member", not_reached: str = "Not Member",
) -> DataFrame:
    """Left-join each event to its entity's milestone date and label it reached or not.

    An event on or after the milestone is ``reached``; events of entities without a milestone, and
    earlier events, are ``not_reached``. Every event is kept.
    """
    tagged = events.join(milestones.select(key, since), key, "left")
    return tagged.withColumn(
        status, F.when(F.col(at) >= F.col(since), F.lit(reached)).otherwise(F.lit(not_reached))
    )


def nearest_to_milestone(tagged: DataFrame, key: str, at: str, since: str, direction: str) -> DataFrame:
    """Events on the entity's nearest day to its milestone, all ties kept.

    ``direction='after'`` keeps events on the first day on or after the milestone (inclusive);
    ``'before'`` keeps events on the last day strictly before it. Entities without a milestone, or
    with no event on that side, have no rows. Spark keeps only the nearest day's events of each task before
    it shuffles them, so events are read once and an entity with very many of them stays small.
    """
    if direction == "after":
        side, order = F.col(at) >= F.col(since), F.col(at).asc()
    elif direction == "before":
        side, order = F.col(at) < F.col(since), F.col(at).desc()
    else:
        raise ValueError(f"direction must be 'after' or 'before', not {direction!r}")
    ranked = tagged.filter(side).withColumn("_day", F.rank().over(Window.partitionBy(key).orderBy(order)))
    return ranked.filter("_day = 1").drop("_day")


def transitions(
    df: DataFrame, key: str, state: str, order: Sequence[str], step: str = "step",
    next_cols: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Number each entity's rows 1..n by ``order`` and add the following row's columns.

    ``next_cols`` pairs a column with the name of its next-row copy (NULL on the last step). The
    caller removes exact repeats first, so an entity holds at most one row per distinct state
    change and the per-entity window is bounded.
    """
    w = Window.partitionBy(key).orderBy(*order)
    out = df.withColumn(step, F.row_number().over(w).cast("int"))
    for col, name in next_cols:
        out = out.withColumn(name, F.lead(col, 1).over(w))
    return out


def state_at(df: DataFrame, key: str, start: str, state: str, when: Column) -> DataFrame:
    """The row in force on ``when`` per entity: the latest row starting on or before it.

    Ties on the start are settled by the larger ``state``. It is an aggregation with a map-side
    step, so an entity with a long history is reduced before the shuffle. For a date ``start`` and
    an integer ``state`` the pair is packed into one exactly ordered long (days in the high 32 bits,
    the state offset to unsigned in the low 32 bits), so Spark runs a hash aggregation; other types
    take the maximum of a ``(start, state)`` struct. Entities whose first row starts later have no row.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    eligible = df.filter(F.col(start) <= when)
    if types.get(start) == "date" and types.get(state) == "int":
        days = F.unix_date(F.col(start)).cast("bigint")
        packed = F.shiftleft(days, 32) + (F.col(state).cast("bigint") + 2**31)
        latest = eligible.groupBy(key).agg(F.max(packed).alias("_p"))
        return latest.select(
            key,
            F.date_from_unix_date(F.shiftright("_p", 32).cast("int")).alias(start),
            (F.col("_p").bitwiseAND(F.lit(0xFFFFFFFF)) - 2**31).cast("int").alias(state),
        )
    latest = eligible.groupBy(key).agg(F.max(F.struct(start, state)).alias("_s"))
    return latest.select(key, F.col(f"_s.{start}").alias(start), F.col(f"_s.{state}").alias(state))


def time_between(df: DataFrame, key: str, state: str, at: str, a, b, out: str = "days") -> DataFrame:
    """Days from an entity's earliest ``a`` row to its earliest ``b`` row, for entities having both."""
    s = F.col(state)
    firsts = df.filter(s.isin(a, b) & F.col(at).isNotNull()).groupBy(key).agg(
        F.min(F.when(s == a, F.col(at))).alias("_a"), F.min(F.when(s == b, F.col(at))).alias("_b")
    )
    both = firsts.filter(F.col("_a").isNotNull() & F.col("_b").isNotNull())
    return both.select(key, F.datediff("_b", "_a").alias(out))


def histogram(df: DataFrame, col: str, width: int, unit: str = "days") -> DataFrame:
    """Fixed-width buckets of ``col`` with their start and label ``'a - b unit'``; empty buckets omitted."""
    v = F.col(col).cast("bigint")
    bucket = ((v - F.pmod(v, F.lit(width))) / width).cast("bigint")
    counts = df.groupBy(bucket.alias("_b")).agg(F.count("*").alias("customers"))
    start = (F.col("_b") * width).cast("int")
    label = F.concat(start.cast("string"), F.lit(" - "), (start + width - 1).cast("string"), F.lit(f" {unit}"))
    return counts.select(start.alias("bucket_start"), label.alias("label"), "customers")
