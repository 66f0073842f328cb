"""How calls follow one another: sessions, calls in flight, retries, and what changes of plan or month bring.

A busy account or model is split by day or hour before any ordering, so that
no task has to sort all of its calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.calendar import call_date, month_start
from callscope.functions.numeric import COST_SCALE, unit_sum
from callscope.functions.partitions import deal_out
from callscope.operators.marts import customer_daily_usage

COST_UNIT = float(10**COST_SCALE)
PROFILE_VALUES = ["company", "industry", "plan", "signup_date", "region", "monthly_budget_usd", "is_churned"]


def customer_sessions(calls: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each account's runs of calls that start at most ``gap_minutes`` after the one before.

    Copies of a call count once. Sessions are first found within each day and
    then joined over midnight, which needs only one row per session and day.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTE")
    once = (
        calls.where(F.col("customer_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("log_id", "customer_id", "timestamp", "model", "csat_score", "cost_usd", "is_success")
        .distinct()
        .withColumn("day", call_date("timestamp"))
    )
    in_day = Window.partitionBy("customer_id", "day").orderBy("timestamp")
    parts = (
        once.withColumn("new", (F.col("timestamp") > F.lag("timestamp").over(in_day) + gap).cast("int"))
        .withColumn("part", F.coalesce(F.sum("new").over(in_day), F.lit(0)))
        .groupBy("customer_id", "day", "part")
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            F.count(F.lit(1)).alias("calls"),
            F.count_if(F.col("is_success") == 0).alias("failed_calls"),
            F.collect_set("model").alias("models"),
            F.sum("csat_score").alias("csat_sum"),
            F.count("csat_score").alias("csat_n"),
            unit_sum("cost_usd", COST_SCALE).alias("units"),
        )
    )
    by_customer = Window.partitionBy("customer_id").orderBy("session_start")
    return (
        parts.withColumn("new", (F.col("session_start") > F.lag("session_end").over(by_customer) + gap).cast("int"))
        .withColumn("session", F.coalesce(F.sum("new").over(by_customer), F.lit(0)))
        .groupBy("customer_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("calls").alias("calls"),
            F.sum("failed_calls").alias("failed_calls"),
            F.size(F.array_distinct(F.flatten(F.collect_list("models")))).cast("long").alias("models"),
            F.try_divide(F.sum("csat_sum").cast("double"), F.sum("csat_n").cast("double")).alias("avg_csat"),
            (F.coalesce(F.sum("units"), F.lit(0)) / F.lit(COST_UNIT)).alias("spend_usd"),
        )
        .drop("session")
    )


def peak_concurrency(calls: DataFrame) -> DataFrame:
    """Per model and date, the most calls in flight at one moment, and the first such moment.

    A call is in flight from its timestamp until its latency has passed. It is
    counted in every hour that it touches, from the hour's start if it began
    earlier, so each hour is worked out by itself. Copies of a call touch the
    same hours, so they are dropped there, and calls are moved only once.
    """
    hour = lambda c: call_date(c).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(c))
    spans = (
        calls.where(F.col("model").isNotNull() & F.col("timestamp").isNotNull() & (F.col("latency_ms") > 0))
        .select("log_id", "model", F.col("timestamp").alias("start"), "latency_ms")
        .withColumn("end", F.expr("start + make_dt_interval(0, 0, 0, CAST(latency_ms / 1000 AS DECIMAL(18, 6)))"))
        .where("end > start")
        .withColumn("last", F.expr("end - INTERVAL '0.000001' SECOND"))
    )
    placed = spans.select("log_id", "model", "start", "end", F.explode(F.sequence(hour("start"), hour("last"), F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    once = deal_out(placed, calls.count(), "model", "hour").distinct()
    steps = once.select(
        "model", "hour",
        F.explode(F.array(
            F.struct(F.greatest("start", "hour").alias("at"), F.lit(1).alias("step")),
            F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")),
        )).alias("s"),
    ).select("model", "hour", "s.*")
    # Steps at the same moment count together.
    running = Window.partitionBy("model", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # An end that falls into a later hour only lowers the count there, so it never makes a peak here.
    flying = steps.withColumn("n", F.sum("step").over(running)).where("n > 0")
    best = F.min(F.struct((-F.col("n")).alias("less"), F.col("at")))
    return flying.groupBy("model", call_date("hour").alias("date")).agg(best.alias("best")).select(
        "model", "date", (-F.col("best.less")).alias("peak_calls"), F.col("best.at").alias("peak_at")
    )


def fallback_recovery(attempts: DataFrame) -> DataFrame:
    """Per model first tried: failed requests, those that retries recovered, and the cost of retries."""
    once = attempts.select("request_id", "attempt_no", "model", "is_success", "cost_usd").distinct()
    attempt = F.struct("attempt_no", "model", "is_success", (F.col("cost_usd") * COST_UNIT).cast("decimal(27,6)").alias("units"))
    requests = once.groupBy("request_id").agg(
        F.min(attempt).alias("first"), F.max(attempt).alias("last"), F.count(F.lit(1)).alias("n"),
        unit_sum("cost_usd", COST_SCALE).alias("units"),
    )
    failed, lost = F.col("first.is_success") == 0, F.col("last.is_success") == 0
    counts = requests.groupBy(F.col("first.model").alias("model")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(failed).alias("failed_first"),
        F.count_if(failed & (F.col("n") > 1)).alias("retried"),
        F.count_if(failed & ~lost).alias("recovered"),
        F.count_if(failed & ~lost & (F.col("first.model") != F.col("last.model"))).alias("recovered_elsewhere"),
        F.count_if(lost).alias("lost"),
        F.sum(F.coalesce("units", F.lit(0)) - F.coalesce("first.units", F.lit(0))).alias("retry_units"),
    )
    return counts.select(
        "model", "requests", "failed_first", "retried", "recovered", "recovered_elsewhere",
        (F.col("failed_first") / F.col("requests") * 100).alias("error_rate_first_pct"),
        (F.col("lost") / F.col("requests") * 100).alias("error_rate_final_pct"),
        (F.try_divide("recovered", "failed_first") * 100).alias("recovered_pct"),
        (F.col("retry_units") / F.lit(COST_UNIT)).alias("retry_cost_usd"),
    )


def csat_change_drivers(calls: DataFrame) -> DataFrame:
    """What moved satisfaction from one month to the next, per model and use case.

    ``mix_effect`` is the part from shifted traffic, ``score_effect`` that from
    changed scores; over a month's rows they add up to the whole change.
    """
    rated = calls.where(" and ".join(f"{c} is not null" for c in ("timestamp", "model", "use_case", "csat_score")))
    monthly = rated.groupBy(month_start(call_date("timestamp")).alias("of"), "model", "use_case").agg(
        F.count(F.lit(1)).alias("n"), F.sum("csat_score").alias("s")
    )
    # Every month's counts serve twice: as its own and as those before the next month.
    roles = monthly.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("later"))
    own = F.col("later") == 0
    pairs = roles.groupBy(F.add_months("of", F.col("later")).alias("month"), "model", "use_case").agg(
        *[F.coalesce(F.sum(F.when(role, F.col(c))), F.lit(0)).alias(c + name) for role, name in ((own, ""), (~own, "_before")) for c in ("n", "s")]
    )
    month = Window.partitionBy("month")
    for c in ("n", "n_before", "s_before"):
        pairs = pairs.withColumn(f"all_{c}", F.sum(c).over(month))
    shares = pairs.where("all_n > 0 and all_n_before > 0").select(
        "month", "model", "use_case",
        (F.col("n") / F.col("all_n")).alias("share"),
        (F.col("n_before") / F.col("all_n_before")).alias("share_before"),
        F.try_divide("s", "n").alias("csat"),
        F.try_divide("s_before", "n_before").alias("csat_before"),
        (F.col("all_s_before") / F.col("all_n_before")).alias("mean_before"),
    )
    now, before = F.coalesce("csat", "csat_before"), F.coalesce("csat_before", "csat")
    return shares.select(
        "month", "model", "use_case", "share", "share_before", "csat", "csat_before",
        ((F.col("share") - F.col("share_before")) * ((now + before) / 2 - F.col("mean_before"))).alias("mix_effect"),
        ((now - before) * (F.col("share") + F.col("share_before")) / 2).alias("score_effect"),
    )


def customer_history(exports: DataFrame) -> DataFrame:
    """Every version of each account's profile, from the first export that shows it to the next version."""
    values = F.struct(*PROFILE_VALUES)
    in_order = Window.partitionBy("customer_id").orderBy("export_date")
    once = exports.select("customer_id", "export_date", *PROFILE_VALUES).distinct()
    first = once.withColumn("before", F.lag(values).over(in_order)).where(F.col("before").isNull() | ~F.col("before").eqNullSafe(values))
    return first.select(
        "customer_id", F.col("export_date").alias("valid_from"), F.lead("export_date").over(in_order).alias("valid_to"), *PROFILE_VALUES
    )


def extend_history(history: DataFrame, later: DataFrame) -> DataFrame:
    """Take exports later than all before into a history; only each account's latest version can change."""
    latest = history.where("valid_to is null").withColumnRenamed("valid_from", "export_date").drop("valid_to")
    return history.where("valid_to is not null").unionByName(customer_history(latest.unionByName(later.select(latest.columns))))


def plan_change_effects(exports: DataFrame, calls: DataFrame, days: int = 30) -> DataFrame:
    """Calls, spend and satisfaction of an account in the ``days`` before and after each change of plan.

    Calls are reduced to one row per account and date before they meet the changes.
    """
    in_order = Window.partitionBy("customer_id").orderBy("export_date")
    plans = exports.select("customer_id", "export_date", "plan").distinct().withColumn("old_plan", F.lag("plan").over(in_order))
    changes = plans.where("old_plan != plan").select("customer_id", F.col("export_date").alias("change_date"), "old_plan", F.col("plan").alias("new_plan"))
    daily = customer_daily_usage(calls).withColumnRenamed("customer_id", "caller")
    apart = F.date_diff("date", "change_date")
    near = changes.join(daily, (F.col("customer_id") == F.col("caller")) & apart.between(-days, days - 1), "left")
    windows = ((apart < 0, "before"), (apart >= 0, "after"))
    total = lambda c, when: F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0))
    dates = calls.select(call_date("timestamp").alias("date"))
    first, last = dates.agg(F.min("date")).scalar(), dates.agg(F.max("date")).scalar()
    return near.groupBy("customer_id", "change_date", "old_plan", "new_plan").agg(
        *[total("calls", when).alias(f"calls_{name}") for when, name in windows],
        *[total("spend_usd", when).cast("double").alias(f"spend_usd_{name}") for when, name in windows],
        *[F.try_divide(total("csat_sum", when), total("rated_calls", when)).alias(f"csat_{name}") for when, name in windows],
    ).withColumn("complete", (F.date_sub("change_date", days) >= first) & (F.date_add("change_date", days - 1) <= last))


CUSTOMER_SESSIONS_SQL = """
WITH c AS (SELECT DISTINCT log_id, customer_id, "timestamp" AS t, model, csat_score, cost_usd, is_success
  FROM inference_logs WHERE customer_id IS NOT NULL AND "timestamp" IS NOT NULL),
n AS (SELECT *, CASE WHEN t > lag(t) OVER (PARTITION BY customer_id ORDER BY t) + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new FROM c),
s AS (SELECT *, sum(new) OVER (PARTITION BY customer_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS session FROM n)
SELECT customer_id, min(t) AS session_start, max(t) AS session_end, count(*) AS calls,
       count(*) FILTER (WHERE is_success = 0) AS failed_calls, count(DISTINCT model) AS models,
       avg(csat_score) AS avg_csat, coalesce(sum(cost_usd), 0) AS spend_usd
FROM s GROUP BY customer_id, session
"""

PEAK_CONCURRENCY_SQL = """
WITH c AS (SELECT DISTINCT log_id, model, "timestamp" AS a, "timestamp" + to_microseconds(round(latency_ms * 1000)::BIGINT) AS b
  FROM inference_logs WHERE model IS NOT NULL AND "timestamp" IS NOT NULL AND latency_ms > 0),
d AS (SELECT model, a, b, unnest(generate_series(a::DATE::TIMESTAMP, (b - INTERVAL 1 MICROSECOND)::DATE::TIMESTAMP, INTERVAL 1 DAY)) AS day FROM c),
e AS (SELECT model, day, greatest(a, day) AS t, 1 AS step FROM d UNION ALL SELECT model, day, b, -1 FROM d),
m AS (SELECT model, day, t, sum(step) AS step FROM e GROUP BY ALL),
r AS (SELECT model, day, t, sum(step) OVER (PARTITION BY model, day ORDER BY t) AS n FROM m)
SELECT model, day::DATE AS date, max(n)::BIGINT AS peak_calls, arg_min(t, (-n, t)) AS peak_at FROM r GROUP BY model, day
"""

FALLBACK_RECOVERY_SQL = """
WITH a AS (SELECT DISTINCT request_id, attempt_no, model, is_success, cost_usd FROM call_attempts),
r AS (SELECT request_id, arg_min(model, attempt_no) AS model, arg_max(model, attempt_no) AS last_model,
        arg_min(is_success, attempt_no) AS ok, arg_max(is_success, attempt_no) AS last_ok, count(*) AS n, min(attempt_no) AS first_no
      FROM a GROUP BY request_id),
k AS (SELECT r.model, sum(a.cost_usd) AS cost FROM a JOIN r USING (request_id) WHERE a.attempt_no > r.first_no GROUP BY r.model)
SELECT model, count(*) AS requests, count(*) FILTER (WHERE ok = 0) AS failed_first,
       count(*) FILTER (WHERE ok = 0 AND n > 1) AS retried, count(*) FILTER (WHERE ok = 0 AND last_ok = 1) AS recovered,
       count(*) FILTER (WHERE ok = 0 AND last_ok = 1 AND last_model <> model) AS recovered_elsewhere,
       count(*) FILTER (WHERE ok = 0) / count(*) * 100 AS error_rate_first_pct,
       count(*) FILTER (WHERE last_ok = 0) / count(*) * 100 AS error_rate_final_pct,
       count(*) FILTER (WHERE ok = 0 AND last_ok = 1) / nullif(count(*) FILTER (WHERE ok = 0), 0) * 100 AS recovered_pct,
       coalesce(any_value(k.cost), 0) AS retry_cost_usd
FROM r LEFT JOIN k USING (model) GROUP BY model
"""

CSAT_CHANGE_DRIVERS_SQL = """
WITH c AS (SELECT date_trunc('month', "timestamp")::DATE AS month, model, use_case, csat_score AS s FROM inference_logs
  WHERE "timestamp" IS NOT NULL AND model IS NOT NULL AND use_case IS NOT NULL AND csat_score IS NOT NULL),
t AS (SELECT month, count(*) AS n, avg(s) AS m FROM c GROUP BY month),
g AS (SELECT month, model, use_case, count(*) / any_value(t.n) AS share, avg(s) AS csat FROM c JOIN t USING (month) GROUP BY ALL),
b AS (SELECT (month + INTERVAL 1 MONTH)::DATE AS month, model, use_case, share, csat FROM g),
p AS (SELECT month, model, use_case, coalesce(g.share, 0) AS share, coalesce(b.share, 0) AS share_before, g.csat, b.csat AS csat_before
  FROM g FULL JOIN b USING (month, model, use_case))
SELECT p.month, model, use_case, share, share_before, csat, csat_before,
  (share - share_before) * ((coalesce(csat, csat_before) + coalesce(csat_before, csat)) / 2 - e.m) AS mix_effect,
  (coalesce(csat, csat_before) - coalesce(csat_before, csat)) * (share + share_before) / 2 AS score_effect
FROM p JOIN t ON t.month = p.month JOIN t e ON (e.month + INTERVAL 1 MONTH)::DATE = p.month
"""

CUSTOMER_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT * FROM profile_exports),
v AS (SELECT *, row(company, industry, plan, signup_date, region, monthly_budget_usd, is_churned)::VARCHAR AS v FROM e),
c AS (SELECT *, lag(v) OVER (PARTITION BY customer_id ORDER BY export_date) AS before FROM v)
SELECT customer_id, export_date AS valid_from, lead(export_date) OVER (PARTITION BY customer_id ORDER BY export_date) AS valid_to,
       company, industry, plan, signup_date, region, monthly_budget_usd, is_churned
FROM c WHERE before IS DISTINCT FROM v
"""

PLAN_CHANGE_EFFECTS_SQL = """
WITH e AS (SELECT DISTINCT customer_id, export_date, plan FROM profile_exports),
p AS (SELECT *, lag(plan) OVER (PARTITION BY customer_id ORDER BY export_date) AS old_plan FROM e),
c AS (SELECT customer_id, export_date AS change_date, old_plan, plan AS new_plan FROM p WHERE old_plan <> plan),
l AS (SELECT customer_id, "timestamp"::DATE AS d, cost_usd, csat_score FROM inference_logs WHERE "timestamp" IS NOT NULL),
r AS (SELECT min(d) AS first, max(d) AS last FROM l)
SELECT c.*, count(d) FILTER (WHERE d < change_date) AS calls_before, count(d) FILTER (WHERE d >= change_date) AS calls_after,
       coalesce(sum(cost_usd) FILTER (WHERE d < change_date), 0) AS spend_usd_before,
       coalesce(sum(cost_usd) FILTER (WHERE d >= change_date), 0) AS spend_usd_after,
       avg(csat_score) FILTER (WHERE d < change_date) AS csat_before, avg(csat_score) FILTER (WHERE d >= change_date) AS csat_after,
       change_date - 30 >= (SELECT first FROM r) AND change_date + 29 <= (SELECT last FROM r) AS complete
FROM c LEFT JOIN l ON l.customer_id = c.customer_id AND d BETWEEN change_date - 30 AND change_date + 29
GROUP BY ALL
"""
