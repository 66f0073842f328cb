"""Declared column types of every input and curated table.

Reads never infer a schema: each scan selects and casts to these types, so a
drifting upstream type fails loudly instead of changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(spec: str) -> T.StructType:
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}

# One row per API call as delivered.
CALL_COLUMNS = (
    "log_id string, timestamp timestamp_ntz, customer_id bigint, model string, "
    "use_case string, input_tokens bigint, output_tokens bigint, total_tokens bigint, "
    "latency_ms double, cost_usd double, error_type string, csat_score bigint, "
    "is_success int"
)
INFERENCE_LOGS = _schema(CALL_COLUMNS + ", received_at timestamp_ntz")
# The call columns as they appear in landed CSV files (no arrival time).
CALL_CSV = _schema(CALL_COLUMNS)

CUSTOMER_PROFILES = _schema(
    "customer_id bigint, company string, industry string, plan string, "
    "signup_date date, region string, monthly_budget_usd double, is_churned int"
)

MODEL_EXPERIMENTS = _schema(
    "experiment_id string, model string, variant string, start_date date, "
    "duration_days bigint, metric string, baseline_value double, "
    "treatment_value double, p_value double, significant int"
)

MODEL_RATES = _schema(
    "model string, cost_per_1k_usd double, base_latency_ms bigint, "
    "traffic_share double, latency_class string"
)

# Dated exports of all profiles, and the attempts of requests that are retried.
PROFILE_EXPORTS = T.StructType(CUSTOMER_PROFILES.fields + _schema("export_date date").fields)
CALL_ATTEMPTS = _schema(
    "request_id bigint, attempt_no bigint, customer_id bigint, use_case string, model string, "
    "started_at timestamp_ntz, latency_ms double, cost_usd double, error_type string, is_success int"
)

CSV_DROPS = _schema("file_name string, line_no bigint, line string")

FACT_DAILY_MODEL_METRICS = _schema(
    "date date, model string, total_calls bigint, success_calls bigint, "
    "total_tokens bigint, avg_latency_ms double, p95_latency_ms double, "
    "total_cost_usd double, avg_csat double, error_rate_pct double"
)

DIM_CUSTOMER_USAGE = T.StructType(
    CUSTOMER_PROFILES.fields
    + _schema(
        "total_calls bigint, total_tokens bigint, total_spend_usd double, "
        "avg_csat double, error_rate double, favourite_model string, top_use_case string"
    ).fields
)

FACT_USECASE_PERFORMANCE = _schema(
    "use_case string, model string, calls bigint, avg_input_tokens double, "
    "avg_output_tokens double, avg_latency_ms double, avg_cost_usd double, "
    "avg_csat double, success_rate double"
)

INVOICES = _schema(
    "invoice_month date, customer_id bigint, model string, calls bigint, late_calls bigint, "
    "unpriced_calls bigint, amount_usd double"
)

INPUT_TABLES = {
    "inference_logs": INFERENCE_LOGS,
    "customer_profiles": CUSTOMER_PROFILES,
    "model_experiments": MODEL_EXPERIMENTS,
    "model_rates": MODEL_RATES,
    "csv_drops": CSV_DROPS,
    "profile_exports": PROFILE_EXPORTS,
    "call_attempts": CALL_ATTEMPTS,
}

CURATED_TABLES = {
    "fact_daily_model_metrics": FACT_DAILY_MODEL_METRICS,
    "dim_customer_usage": DIM_CUSTOMER_USAGE,
    "fact_usecase_performance": FACT_USECASE_PERFORMANCE,
    "dim_model_experiments": MODEL_EXPERIMENTS,
}
