"""Builders for small hand-made tables (all values are invented for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from callscope.sources import schemas

CALL_DEFAULTS = dict(
    log_id=None,
    timestamp=dt.datetime(2024, 3, 1, 12, 0, 0),
    customer_id=1,
    model="m1",
    use_case="chat",
    input_tokens=10,
    output_tokens=5,
    total_tokens=15,
    latency_ms=500.0,
    cost_usd=0.001,
    error_type=None,
    csat_score=4,
    is_success=1,
    received_at=None,
)

PROFILE_DEFAULTS = dict(
    customer_id=1,
    company="Acme",
    industry="saas",
    plan="starter",
    signup_date=dt.date(2023, 1, 1),
    region="EU",
    monthly_budget_usd=100.0,
    is_churned=0,
)


def calls(spark: SparkSession, *rows: dict) -> DataFrame:
    out = []
    for i, r in enumerate(rows):
        row = dict(CALL_DEFAULTS, **r)
        row["log_id"] = row["log_id"] or f"LOG-{i:010d}"
        if row["received_at"] is None and row["timestamp"] is not None:
            row["received_at"] = row["timestamp"] + dt.timedelta(seconds=5)
        if row["received_at"] is None:
            row["received_at"] = dt.datetime(2024, 6, 1)
        out.append(tuple(row[f.name] for f in schemas.INFERENCE_LOGS.fields))
    return spark.createDataFrame(out, schemas.INFERENCE_LOGS)


def profiles(spark: SparkSession, *rows: dict) -> DataFrame:
    out = [tuple(dict(PROFILE_DEFAULTS, **r)[f.name] for f in schemas.CUSTOMER_PROFILES.fields) for r in rows]
    return spark.createDataFrame(out, schemas.CUSTOMER_PROFILES)


def daily(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Curated daily rows: (date, model, total_calls, avg_latency_ms, avg_csat, error_rate_pct)."""
    full = [
        (d, m, n, n, 0, lat, lat, 0.0, csat, err)
        for d, m, n, lat, csat, err in rows
    ]
    return spark.createDataFrame(full, schemas.FACT_DAILY_MODEL_METRICS)
