"""Accounts over time: health scores, how long they stay, and the plan behind each call."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.calendar import call_date, month_start
from callscope.functions.numeric import COST_SCALE, exact_sum, pct_change
from callscope.operators.marts import distinct_profiles

# Share of each measure in the health score.
HEALTH_WEIGHTS = {"usage": 0.25, "csat": 0.3, "errors": 0.25, "budget": 0.2}
SEEN_COLUMNS = ["export_date", "plan", "industry", "region", "monthly_budget_usd"]


def health_score() -> Column:
    """0 (worst) to 100 from the four measures of a month.

    Each measure is mapped to 0-1 by a function that always rises as the
    measure improves, so the score never falls when one does. A missing
    measure counts as 0.5, neither good nor bad.
    """
    usage, budget = F.col("usage_change_pct") + 100, F.col("budget_used_pct")
    parts = {"usage": usage / (usage + 100), "csat": (F.col("avg_csat") - 1) / 4, "errors": 1 - F.col("error_rate_pct") / 100, "budget": 100 / (100 + budget)}
    return sum((F.coalesce(part, F.lit(0.5)) * (100 * HEALTH_WEIGHTS[name]) for name, part in parts.items()), F.lit(0.0))


def customer_health_scores(calls: DataFrame, profiles: DataFrame) -> DataFrame:
    """Health of each profiled account in every month since its first call.

    Months run to the latest one in the call log, silent ones included: an
    account that stopped calling keeps getting rows, which is when its score
    matters most. Calls are reduced to account-months before anything else.
    """
    timed = calls.where(F.col("timestamp").isNotNull())
    last = timed.agg(F.max(month_start(call_date("timestamp")))).scalar()
    months = timed.where(F.col("customer_id").isNotNull()).groupBy("customer_id", month_start(call_date("timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("is_success") == 0).alias("failed"),
        F.avg("csat_score").alias("avg_csat"),
        exact_sum("cost_usd", COST_SCALE).alias("spend"),
    )
    accounts = distinct_profiles(profiles).select("customer_id", "monthly_budget_usd")
    by_account = months.groupBy("customer_id").agg(F.min("month").alias("first"), F.collect_list(F.struct("month", "calls", "failed", "avg_csat", "spend")).alias("active"))
    grid = by_account.join(accounts, "customer_id").select(
        "customer_id", "monthly_budget_usd", "active", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    found = grid.withColumn("m", F.get(F.filter("active", lambda m: m["month"] == F.col("month")), F.lit(0)))
    before = F.get(F.filter("active", lambda m: m["month"] == F.add_months("month", -1)), F.lit(0))
    n, budget = F.coalesce("m.calls", F.lit(0)), F.when(F.col("monthly_budget_usd") > 0, F.col("monthly_budget_usd"))
    measured = found.select(
        "customer_id", "month", n.alias("calls"),
        pct_change(n.cast("double"), before["calls"].cast("double")).alias("usage_change_pct"),
        F.col("m.avg_csat").alias("avg_csat"),
        (F.col("m.failed") / F.col("m.calls") * 100.0).alias("error_rate_pct"),
        (F.coalesce("m.spend", F.lit(0.0)) / budget * 100.0).alias("budget_used_pct"),
    )
    return measured.withColumn("health_score", health_score())


def distinct_exports(exports: DataFrame) -> DataFrame:
    """One row per account and export: repeated rows are identical copies."""
    return exports.dropDuplicates(["customer_id", "export_date"])


def churn_survival(exports: DataFrame) -> DataFrame:
    """Kaplan-Meier curve per plan: the share of accounts still active by age in days.

    An account is watched from its first export until the first one that calls
    it churned, or else its last one; it is at risk only while it is watched.
    Everything after the first aggregation has at most one row per plan and day
    of age.
    """
    export = F.struct("export_date", "plan", "signup_date", "is_churned")
    accounts = distinct_exports(exports).groupBy("customer_id").agg(
        F.min(export).alias("first"), F.max("export_date").alias("last"), F.min(F.when(F.col("is_churned") == 1, F.col("export_date"))).alias("churned")
    ).where("first.is_churned = 0")
    age = lambda day: F.date_diff(day, F.col("first.signup_date"))
    watched = accounts.select(F.col("first.plan").alias("plan"), F.explode(F.array(
        F.struct(age(F.col("first.export_date")).alias("age_days"), F.lit(1).alias("entered"), F.lit(0).alias("left"), F.lit(0).alias("churned")),
        F.struct(age(F.coalesce("churned", "last")).alias("age_days"), F.lit(0).alias("entered"), F.lit(1).alias("left"), F.col("churned").isNotNull().cast("int").alias("churned")),
    )).alias("e")).select("plan", "e.*")
    ages = watched.groupBy("plan", "age_days").agg(F.sum("entered").alias("entered"), F.sum("left").alias("left"), F.sum("churned").alias("churned"))
    by_age = Window.partitionBy("plan").orderBy("age_days")
    younger = by_age.rowsBetween(Window.unboundedPreceding, -1)
    at_risk = ages.withColumn("at_risk", F.sum("entered").over(younger) - F.sum("left").over(younger)).where("churned > 0")
    survival = F.product(1 - F.col("churned") / F.col("at_risk")).over(by_age.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("plan", "age_days", "at_risk", "churned", survival.alias("survival"))


def plan_at_call(calls: DataFrame, exports: DataFrame) -> DataFrame:
    """Every distinct call with its account's plan, industry, region and budget of that day.

    A call takes the latest export on or before its date that has the account.
    That export is looked up once for each account and date with calls, in a
    window of at most one row per day and export of the account; the calls then
    join on account and date, which also spreads the busiest account.
    """
    once = calls.select("log_id", "customer_id", "timestamp", "model", "cost_usd").dropDuplicates(["log_id"]).withColumn("call_date", call_date("timestamp")).drop("timestamp")
    days = calls.where("customer_id is not null and timestamp is not null").select("customer_id", call_date("timestamp").alias("call_date")).distinct()
    seen = F.struct(*SEEN_COLUMNS).alias("seen")
    exported = distinct_exports(exports).select("customer_id", F.col("export_date").alias("call_date"), seen, F.lit(0).alias("is_call"))
    asked = days.select("*", F.lit(None).cast(exported.schema["seen"].dataType).alias("seen"), F.lit(1).alias("is_call"))
    so_far = Window.partitionBy("customer_id").orderBy("call_date", "is_call").rowsBetween(Window.unboundedPreceding, 0)
    known = exported.union(asked).withColumn("seen", F.last("seen", ignorenulls=True).over(so_far)).where("is_call = 1").drop("is_call")
    return once.join(known, ["customer_id", "call_date"], "left").select("log_id", "customer_id", "call_date", "model", "cost_usd", *[F.col(f"seen.{c}").alias(c) for c in SEEN_COLUMNS])


CUSTOMER_HEALTH_SCORES_SQL = """
WITH c AS (
  SELECT customer_id, date_trunc('month', "timestamp")::DATE AS month, count(*)::BIGINT AS calls,
         count(*) FILTER (WHERE is_success = 0) AS failed, avg(csat_score) AS avg_csat, coalesce(sum(cost_usd), 0) AS spend
  FROM inference_logs WHERE "timestamp" IS NOT NULL GROUP BY 1, 2),
p AS (SELECT DISTINCT customer_id, monthly_budget_usd FROM customer_profiles),
g AS (
  SELECT customer_id, monthly_budget_usd, unnest(generate_series(first, (SELECT max(month) FROM c), INTERVAL 1 MONTH))::DATE AS month
  FROM p JOIN (SELECT customer_id, min(month) AS first FROM c GROUP BY 1) USING (customer_id)),
m AS (
  SELECT g.customer_id, g.month, coalesce(c.calls, 0)::BIGINT AS calls,
         (coalesce(c.calls, 0) - b.calls) / b.calls::DOUBLE * 100 AS usage_change_pct, c.avg_csat, c.failed / c.calls::DOUBLE * 100 AS error_rate_pct,
         CASE WHEN monthly_budget_usd > 0 THEN coalesce(c.spend, 0) / monthly_budget_usd * 100 END AS budget_used_pct
  FROM g LEFT JOIN c ON c.customer_id = g.customer_id AND c.month = g.month
         LEFT JOIN c b ON b.customer_id = g.customer_id AND b.month = g.month - INTERVAL 1 MONTH)
SELECT *, 25e0 * coalesce((usage_change_pct + 100) / (usage_change_pct + 200), 5e-1) + 30e0 * coalesce((avg_csat - 1) / 4, 5e-1)
          + 25e0 * coalesce(1 - error_rate_pct / 100, 5e-1) + 20e0 * coalesce(100 / (100 + budget_used_pct), 5e-1) AS health_score
FROM m
"""

CHURN_SURVIVAL_SQL = """
WITH e AS (SELECT DISTINCT * FROM profile_exports),
a AS (
  SELECT customer_id, arg_min(plan, export_date) AS plan, arg_min(signup_date, export_date) AS signup, arg_min(is_churned, export_date) AS gone,
         min(export_date) AS entered, min(export_date) FILTER (WHERE is_churned = 1) AS churned, max(export_date) AS last
  FROM e GROUP BY 1),
w AS (SELECT plan, entered - signup AS entry, coalesce(churned, last) - signup AS age, churned IS NOT NULL AS churned FROM a WHERE gone = 0),
r AS (
  SELECT k.plan, k.age, k.churned, (SELECT count(*) FROM w WHERE w.plan = k.plan AND w.entry < k.age AND w.age >= k.age) AS at_risk
  FROM (SELECT plan, age, count(*) AS churned FROM w WHERE churned GROUP BY 1, 2) k)
SELECT plan, age::INTEGER AS age_days, at_risk::BIGINT AS at_risk, churned::BIGINT AS churned,
       product(1 - churned::DOUBLE / at_risk) OVER (PARTITION BY plan ORDER BY age) AS survival
FROM r
"""

PLAN_AT_CALL_SQL = """
WITH c AS (SELECT DISTINCT log_id, customer_id, "timestamp"::DATE AS call_date, model, cost_usd FROM inference_logs),
e AS (SELECT DISTINCT customer_id, export_date, plan, industry, region, monthly_budget_usd FROM profile_exports)
SELECT log_id, c.customer_id, call_date, model, cost_usd, export_date, plan, industry, region, monthly_budget_usd
FROM c ASOF LEFT JOIN e ON c.customer_id = e.customer_id AND c.call_date >= e.export_date
"""
