"""Exact arithmetic for report figures.

Report figures are rounded half up (``2.345`` becomes ``2.35``) to a fixed number of places.
Doing that with doubles, or with Spark's decimal division (which already rounds to six places),
can move the last digit. These helpers compute the quotient of two whole numbers exactly in
``decimal(38, 0)`` integer arithmetic and round once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(x: Column, y: Column) -> Column:
    """Floor of ``x / y`` for non-negative whole ``x`` and positive whole ``y``, exactly.

    ``x - x % y`` is a multiple of ``y``, so the decimal quotient has no fraction to round.
    """
    return ((x - x % y) / y).cast(_WIDE)


def ratio(n: Column | str, d: Column | str, scale: int = 2, precision: int = 38) -> Column:
    """``n / d`` rounded half up (away from zero) to ``scale`` places, as ``decimal(precision, scale)``.

    ``n`` and ``d`` must be whole numbers (integer or ``decimal(p, 0)`` columns). The result is
    NULL when either is NULL or ``d`` is 0.
    """
    n, d = _col(n).cast(_WIDE), _col(d).cast(_WIDE)
    unit = F.lit(10**scale).cast(_WIDE)
    two = F.lit(2).cast(_WIDE)
    q = _floor_div(two * F.abs(n) * unit + F.abs(d), two * F.abs(d))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    scaled = signed * F.lit(Decimal(1).scaleb(-scale)) if scale > 0 else signed
    return F.when(d != 0, scaled.cast(f"decimal({precision},{scale})"))


def percent(n: Column | str, d: Column | str, scale: int = 2, precision: int = 5) -> Column:
    """``100 * n / d`` rounded half up; NULL when ``d`` is 0 or NULL."""
    return ratio(_col(n).cast(_WIDE) * 100, d, scale, precision)


def round_half_up(x: Column | str, scale: int, precision: int = 38) -> Column:
    """Round an exact decimal column half up to ``scale`` places."""
    return F.round(_col(x), scale).cast(f"decimal({precision},{scale})")


def money(x: Column | str, style: str = "grouped") -> Column:
    """Format an amount for a report.

    ``grouped`` gives ``$1,200.00`` (thousands grouped, two places, rounded half up first);
    ``plain`` gives ``$ 12`` (a dollar sign, a blank and the number as is).
    """
    x = _col(x)
    if style == "grouped":
        return F.concat(F.lit("$"), F.format_number(F.round(x.cast("decimal(38,2)"), 2), 2))
    if style == "plain":
        return F.concat(F.lit("$ "), x.cast("string"))
    raise ValueError(f"unknown money style {style!r}")
