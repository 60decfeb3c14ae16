"""Session-level step counts and item funnels over an event log.

Both operators start from one aggregation keyed by ``(session, page)``, which Spark combines
map-side, so the raw event rows are shuffled once in compact form. A session has at most as many
rows as there are pages after that step, so the per-session window that follows is bounded even
when one visitor (a crawler, say) produces a large share of all events.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def session_page_counts(events: DataFrame, session: str, page: str, steps: Mapping[str, Column]) -> DataFrame:
    """Per ``(session, page)``: one count per named step predicate, NULL when the step never occurs."""
    return events.groupBy(session, page).agg(
        *[F.sum(F.when(pred, F.lit(1))).alias(name) for name, pred in steps.items()]
    )


def session_flags(events: DataFrame, session: str, steps: Mapping[str, Column]) -> DataFrame:
    """Per session, the number of events matching each step predicate (0 when none), order ignored."""
    return events.groupBy(session).agg(*[F.count_if(pred).alias(name) for name, pred in steps.items()])


def item_funnel(
    counts: DataFrame,
    session: str,
    item: str,
    views: str = "views",
    adds: str = "adds",
    converts: str = "converts",
    exact_once: bool = True,
) -> DataFrame:
    """Per item: views, adds, and adds that ended abandoned or converted within their session.

    ``counts`` comes from :func:`session_page_counts` over *all* pages (conversions may happen on
    any page) and carries NULL-or-count columns ``views``, ``adds`` and ``converts``. A session's
    conversion count is the sum over its pages. With ``exact_once`` an add is judged only when the
    session added the item exactly once, and counts as converted only when the session converted
    exactly once (repeats count as neither); otherwise any add is judged, converted when the session
    converted at all. Views and adds are NULL when the item has none.
    """
    per_session = Window.partitionBy(session)
    judged = counts.withColumn("_b", F.coalesce(F.sum(converts).over(per_session), F.lit(0)))
    a, b = F.coalesce(F.col(adds), F.lit(0)), F.col("_b")
    if exact_once:
        abandoned, converted = (a == 1) & (b == 0), (a == 1) & (b == 1)
    else:
        abandoned, converted = (a >= 1) & (b == 0), (a >= 1) & (b >= 1)
    return judged.groupBy(item).agg(
        F.sum(views).alias("views"),
        F.sum(adds).alias("cart_adds"),
        F.count_if(abandoned).alias("abandoned"),
        F.count_if(converted).alias("purchases"),
    )
