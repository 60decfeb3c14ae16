"""Text cleaning: missing-value markers, unit suffixes, packed id lists and recoding."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A value is missing when it is NULL, empty, only blanks, or the word null in any letter case.
MISSING_PATTERN = r"(?i)^\s*(null)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the text is NULL, empty, blank or the word ``null`` (any case); never NULL."""
    c = _col(c)
    return c.isNull() | c.rlike(MISSING_PATTERN)


def normalize_missing(df: DataFrame, cols: Iterable[str], to: str | None = None, trim: bool = True) -> DataFrame:
    """Collapse every missing marker in ``cols`` to one form: ``to`` (for example ``''``) or NULL.

    Present values are kept, with surrounding blanks removed when ``trim`` is set.
    """
    filler = F.lit(to).cast("string") if to is not None else F.lit(None).cast("string")
    return df.withColumns(
        {c: F.when(is_missing(c), filler).otherwise(F.trim(F.col(c)) if trim else F.col(c)) for c in cols}
    )


def strip_units(c: Column | str, dtype: str = "decimal(10,2)") -> Column:
    """The number left after removing letters and blanks (``'12.4 km'`` -> 12.4, ``'25mins'`` -> 25).

    Missing markers and text that is not a number of ``dtype`` give NULL.
    """
    c = _col(c)
    digits = F.regexp_replace(c, r"[A-Za-z\s]", "")
    return F.when(~is_missing(c), digits.try_cast(dtype))


def split_ids(c: Column | str, dtype: str = "int") -> Column:
    """Split a packed list such as ``'3, 7'`` or ``'3,7'`` on commas and blanks into an array of ids.

    Empty pieces and pieces that are not whole numbers are dropped, so ``'3,7'`` is ``[3, 7]``
    (never 37). Missing markers give an empty array. Repeated ids are kept.
    """
    pieces = F.split(F.coalesce(_col(c), F.lit("")), r"[,\s]+")
    numeric = F.filter(pieces, lambda p: p.rlike(r"^[0-9]+$"))
    typed = F.transform(numeric, lambda p: p.try_cast(dtype))
    return F.filter(typed, lambda v: v.isNotNull())


def explode_list(df: DataFrame, col: str, keep: Sequence[str], out: str, dtype: str = "int") -> DataFrame:
    """A bridge table: one row per id in the packed list ``col``, with the ``keep`` columns.

    Rows with a missing or empty list give no rows; repeated ids and repeated input rows each give
    their own row. The split and explode run inside the scan's stage, with no shuffle.
    """
    return df.select(*keep, F.explode(split_ids(col, dtype)).alias(out))


def recode(c: Column | str, rules: Sequence[tuple[str, str]], default: str | None = None) -> Column:
    """Label of the first ``(like_pattern, label)`` rule that matches, case ignored; else ``default``."""
    c = _col(c)
    out = None
    for pattern, label in rules:
        out = F.when(c.ilike(pattern), label) if out is None else out.when(c.ilike(pattern), label)
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))
