"""Column expressions shared by the operators."""

from pricewise.functions.columns import (
    clean_number,
    inv_norm_cdf,
    is_present,
    month_label,
    null_safe_join_condition,
    parse_period,
)

__all__ = [
    "clean_number",
    "inv_norm_cdf",
    "is_present",
    "month_label",
    "null_safe_join_condition",
    "parse_period",
]
