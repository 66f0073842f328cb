"""Per-call categorical features: cost bucket, latency tier, token efficiency."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callscope.functions.numeric import numpy_round

# Upper bounds (inclusive) and labels of the cost buckets, in USD per call.
COST_BUCKETS = ((0.001, "micro"), (0.01, "low"), (0.1, "medium"))
COST_BUCKET_OVER = "high"

# Upper bounds (inclusive) and labels of the latency tiers, in milliseconds.
LATENCY_TIERS = ((300.0, "fast"), (1000.0, "normal"), (3000.0, "slow"))
LATENCY_TIER_OVER = "timeout"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _bucket(value: Column, bounds, over_label: str) -> Column:
    """Right-closed buckets; a null value stays null."""
    expr = None
    for upper, label in bounds:
        cond = value <= F.lit(upper)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(value.isNotNull(), over_label)


def cost_bucket(cost: Column | str = "cost_usd") -> Column:
    return _bucket(_col(cost), COST_BUCKETS, COST_BUCKET_OVER)


def latency_tier(latency: Column | str = "latency_ms") -> Column:
    return _bucket(_col(latency), LATENCY_TIERS, LATENCY_TIER_OVER)


def token_efficiency(
    output_tokens: Column | str = "output_tokens",
    total_tokens: Column | str = "total_tokens",
    digits: int | None = 4,
) -> Column:
    """Output share of the tokens; null when the call used no tokens."""
    ratio = F.try_divide(
        _col(output_tokens).cast("double"), _col(total_tokens).cast("double")
    )
    return ratio if digits is None else numpy_round(ratio, digits)
