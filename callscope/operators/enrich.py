"""Per-call enrichment and pricing.

Both operators are narrow: one projection per call, no shuffle. Pricing
looks the model up in the rate card, a lookup table of a handful of rows that
is broadcast once its size has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.buckets import cost_bucket, latency_tier, token_efficiency
from callscope.functions.calendar import call_date
from callscope.functions.joins import bounded_broadcast
from callscope.functions.numeric import numpy_round
from callscope.sources.schemas import INFERENCE_LOGS

CALL_COLUMNS = [f.name for f in INFERENCE_LOGS.fields]


def enrich_logs(calls: DataFrame) -> DataFrame:
    """Add calendar fields, cost bucket, latency tier and token efficiency.

    ``week`` is the ISO-8601 week number without its year, so 2024-12-30 is
    week 1. Buckets are right-closed and a missing input gives a missing label.
    """
    ts = F.col("timestamp")
    return calls.select(
        *CALL_COLUMNS,
        call_date(ts).alias("date"),
        F.hour(ts).alias("hour"),
        F.weekofyear(ts).alias("week"),
        F.month(ts).alias("month"),
        cost_bucket("cost_usd").alias("cost_bucket"),
        latency_tier("latency_ms").alias("latency_tier"),
        token_efficiency("output_tokens", "total_tokens").alias("token_efficiency"),
    )


def rate_card_cost(cost_per_1k, total_tokens, digits: int = 6):
    """Rate-card price of a call, rounded half to even to ``digits`` decimals."""
    return numpy_round(cost_per_1k * total_tokens / F.lit(1000.0), digits)


def price_calls(calls: DataFrame, rates: DataFrame) -> DataFrame:
    """Recompute token total, rate-card cost and success flag of every call.

    Failed calls are billed too. A model that is null or not on the rate card
    (exact, case-sensitive match) keeps its row with a null cost.
    """
    card = bounded_broadcast(rates.select("model", "cost_per_1k_usd"))
    total = F.col("input_tokens") + F.col("output_tokens")
    return calls.join(card, "model", "left").select(
        "log_id",
        "model",
        "input_tokens",
        "output_tokens",
        total.alias("total_tokens"),
        rate_card_cost(F.col("cost_per_1k_usd"), total).alias("cost_usd"),
        F.col("error_type").isNull().cast("int").alias("is_success"),
    )


ENRICH_LOGS_SQL = """
SELECT log_id, "timestamp", customer_id, model, use_case, input_tokens, output_tokens,
       total_tokens, latency_ms, cost_usd, error_type, csat_score, is_success, received_at,
       CAST("timestamp" AS DATE) AS date,
       CAST(hour("timestamp") AS INTEGER) AS hour,
       CAST(weekofyear("timestamp") AS INTEGER) AS week,
       CAST(month("timestamp") AS INTEGER) AS month,
       CASE WHEN cost_usd <= 0.001 THEN 'micro' WHEN cost_usd <= 0.01 THEN 'low'
            WHEN cost_usd <= 0.1 THEN 'medium' WHEN cost_usd IS NOT NULL THEN 'high' END
         AS cost_bucket,
       CASE WHEN latency_ms <= 300 THEN 'fast' WHEN latency_ms <= 1000 THEN 'normal'
            WHEN latency_ms <= 3000 THEN 'slow' WHEN latency_ms IS NOT NULL THEN 'timeout' END
         AS latency_tier,
       CASE WHEN total_tokens <> 0
            THEN round_even(output_tokens::DOUBLE / total_tokens::DOUBLE * 1e4, 0) / 1e4 END
         AS token_efficiency
FROM inference_logs
"""

PRICE_CALLS_SQL = """
SELECT l.log_id, l.model, l.input_tokens, l.output_tokens,
       l.input_tokens + l.output_tokens AS total_tokens,
       round_even(r.cost_per_1k_usd * (l.input_tokens + l.output_tokens) / 1000.0 * 1e6, 0) / 1e6
         AS cost_usd,
       CAST(CASE WHEN l.error_type IS NULL THEN 1 ELSE 0 END AS INTEGER) AS is_success
FROM inference_logs l LEFT JOIN model_rates r ON l.model = r.model
"""
