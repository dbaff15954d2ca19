"""Column expressions shared by every job: text cleaning, numeral checks, exact metrics."""

from churnlens.functions.metrics import (
    churned_flag,
    count_if,
    exact_mean,
    exact_pct,
    exact_ratio,
    is_churned,
    money_sum,
    to_report_decimal,
)
from churnlens.functions.text import clean_text, fold_yes_no, is_plain_numeral, is_blank
from churnlens.functions.time import utc_date, utc_month

__all__ = [
    "churned_flag",
    "clean_text",
    "count_if",
    "exact_mean",
    "exact_pct",
    "exact_ratio",
    "fold_yes_no",
    "is_blank",
    "is_churned",
    "is_plain_numeral",
    "money_sum",
    "to_report_decimal",
    "utc_date",
    "utc_month",
]
