"""The monthly billing run: an invoice per account and model, written once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.calendar import call_date, month_start
from callscope.functions.numeric import COST_SCALE, exact_sum
from callscope.sources.files import read_parquet_or_empty
from callscope.sources.schemas import INVOICES


def invoices(calls: DataFrame) -> DataFrame:
    """What each account owes per month of receipt and model.

    A call is billed in the month in which it was received, so a late one goes
    on the next open invoice. Redelivered copies of a call count once; calls
    without an account cannot be billed.
    """
    received, made = (month_start(call_date(c)) for c in ("received_at", "timestamp"))
    once = calls.where("customer_id is not null").select("log_id", "customer_id", "model", "cost_usd", received.alias("invoice_month"), (made < received).alias("late")).dropDuplicates(["log_id"])
    return once.groupBy("invoice_month", "customer_id", "model").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if("late").alias("late_calls"), F.count_if(F.col("cost_usd").isNull()).alias("unpriced_calls"), exact_sum("cost_usd", COST_SCALE).alias("amount_usd")
    )


def read_invoices(spark: SparkSession, table: str) -> DataFrame:
    return read_parquet_or_empty(spark, table, INVOICES).select(INVOICES.names)


def issue_invoices(spark: SparkSession, calls: DataFrame, table: str, through: dt.date | None = None) -> DataFrame:
    """Add the invoices of all months up to ``through`` that ``table`` does not have, and return the table.

    Issued months stay as they are, whatever calls come in later, and a second
    run adds nothing. Only calls received in open months are read where the
    call log is partitioned by time of receipt.
    """
    month = month_start(call_date("received_at"))
    issued = [r[0] for r in read_invoices(spark, table).select("invoice_month").distinct().collect()]
    still_open = calls.where(~month.isin(issued)) if issued else calls
    if through is not None:
        still_open = still_open.where(month <= F.lit(through))
    invoices(still_open).repartition("invoice_month").write.mode("append").partitionBy("invoice_month").parquet(table)
    return read_invoices(spark, table)


MONTHLY_INVOICES_SQL = """
WITH c AS (SELECT DISTINCT * FROM inference_logs WHERE customer_id IS NOT NULL)
SELECT date_trunc('month', received_at)::DATE AS invoice_month, customer_id, model, count(*)::BIGINT AS calls,
       count(*) FILTER (WHERE date_trunc('month', "timestamp") < date_trunc('month', received_at))::BIGINT AS late_calls,
       count(*) FILTER (WHERE cost_usd IS NULL)::BIGINT AS unpriced_calls, coalesce(sum(cost_usd), 0) AS amount_usd
FROM c GROUP BY 1, 2, 3
"""
