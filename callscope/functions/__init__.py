"""Column expressions shared by the operators."""

from callscope.functions.numeric import (
    exact_mean,
    exact_sum,
    numpy_round,
    pct_change,
    pearson,
    weighted_mean,
)
from callscope.functions.calendar import month_label, month_start, week_start
from callscope.functions.buckets import cost_bucket, latency_tier, token_efficiency

__all__ = [
    "exact_mean",
    "exact_sum",
    "numpy_round",
    "pct_change",
    "pearson",
    "weighted_mean",
    "month_label",
    "month_start",
    "week_start",
    "cost_bucket",
    "latency_tier",
    "token_efficiency",
]
