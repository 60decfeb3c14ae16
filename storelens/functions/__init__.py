"""Column helpers shared by every report."""

from storelens.functions.dates import month_start, parse_dmy, sunday_week, to_month, with_calendar
from storelens.functions.numbers import money, percent, ratio, round_half_up
from storelens.functions.text import explode_list, is_missing, normalize_missing, recode, split_ids, strip_units

__all__ = [
    "explode_list",
    "with_calendar",
    "is_missing",
    "money",
    "month_start",
    "normalize_missing",
    "parse_dmy",
    "percent",
    "ratio",
    "recode",
    "round_half_up",
    "split_ids",
    "strip_units",
    "sunday_week",
    "to_month",
]
