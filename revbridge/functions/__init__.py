"""Column expressions shared by the operators."""

from revbridge.functions.columns import (
    month_of,
    months_between_whole,
    surrogate_key,
    trim_blank_to_null,
    trim_spaces,
    window_months,
    zero_if_null,
)
from revbridge.functions.rows import latest_per_key, union_all, with_months

__all__ = [
    "latest_per_key",
    "union_all",
    "month_of",
    "months_between_whole",
    "surrogate_key",
    "trim_blank_to_null",
    "trim_spaces",
    "window_months",
    "with_months",
    "zero_if_null",
]
