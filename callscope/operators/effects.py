"""What a change really did: experiments in live traffic, fast models, and fallback orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.calendar import call_date
from callscope.functions.joins import bounded_broadcast
from callscope.functions.partitions import deal_out

# The measure of a call behind each experiment metric.
METRICS = {"latency": "latency_ms", "csat": "csat_score", "cost": "cost_usd", "error_rate": "CASE WHEN is_success = 0 THEN 100 ELSE 0 END"}


# A sum of squares below this share of its terms is what rounding left of zero.
ROUNDING = 1e-12


def _by_metric(df: DataFrame, *columns: str) -> DataFrame:
    """One row per metric, with the columns that belong to it."""
    own = F.array(*[F.struct(F.lit(metric).alias("metric"), *[F.col(f"{metric}_{c}").alias(c) for c in columns]) for metric in METRICS])
    shared = [c for c in df.columns if c not in {f"{metric}_{c}" for metric in METRICS for c in columns}]
    return df.select(*shared, F.explode(own).alias("own")).select(*shared, "own.*")


def _day_pairs(values: DataFrame, rows: int, horizon: int) -> DataFrame:
    """Per model, metric and two days at most ``horizon`` apart, products of what accounts did on both, summed over accounts.

    Each account has a number of values (n) and their total (t) a day: tt, tn,
    nt and nn are the sums of the later day's n or t times the earlier day's.
    """
    totals = [c for m in METRICS for c in (F.count(m).alias(f"{m}_n"), F.coalesce(F.sum(m), F.lit(0.0)).alias(f"{m}_t"))]
    days = deal_out(values, rows, "model", "customer_id", rows_per_task=2_000_000).groupBy("model", "customer_id", "day").agg(*totals)
    before = Window.partitionBy("model", "customer_id").orderBy("day").rangeBetween(-horizon, 0)
    own = [f"{m}_{c}" for m in METRICS for c in "nt"]
    pairs = days.select("model", "day", *own, F.collect_list(F.struct("day", *own)).over(before).alias("before")).select("model", "day", *own, F.explode("before").alias("e"))
    products = [F.sum(F.col(f"{m}_{a}") * F.col(f"e.{m}_{b}")).cast("double").alias(f"{m}_{a}{b}") for m in METRICS for a in "nt" for b in "nt"]
    return _by_metric(pairs.groupBy("model", "day", F.col("e.day").alias("earlier")).agg(*products), "tt", "tn", "nt", "nn")


def experiment_confidence(experiments: DataFrame, calls: DataFrame) -> DataFrame:
    """Change of each experiment's metric against the days before, with a 95% confidence interval.

    Calls of one account resemble each other, so the standard error treats
    accounts as independent, not calls. It is a sum of squares over accounts.
    An account's part is itself a sum over days, so its square is a sum over
    pairs of days. These are summed over all accounts once, for all experiments,
    so that no experiment has to go through the accounts.
    """
    values = calls.where("model is not null and timestamp is not null").select(
        "model", "customer_id", F.unix_date(call_date("timestamp")).alias("day"), *[F.expr(value).cast("double").alias(metric) for metric, value in METRICS.items()]
    )
    daily = _by_metric(values.groupBy("model", "day").agg(*[c for m in METRICS for c in (F.count(m).alias(f"{m}_n"), F.sum(m).alias(f"{m}_total"))]), "n", "total")
    start, length = F.unix_date("start_date"), F.col("duration_days").cast("int")
    periods = experiments.where("duration_days > 0").select("experiment_id", "model", "metric", start.alias("start"), (start - length).alias("first"), F.explode(F.sequence(start - length, start + length - 1)).alias("day"))
    part = lambda column, during: F.sum(F.when((F.col("day") >= F.col("start")) == during, F.col(column)))
    sums = periods.join(daily, ["model", "metric", "day"]).groupBy("experiment_id").agg(
        part("n", False).alias("calls_before"), part("n", True).alias("calls_during"), part("total", False).alias("sum_before"), part("total", True).alias("sum_during")
    )
    means = experiments.select("experiment_id", "model", "metric", "significant").join(sums, "experiment_id", "left").select(
        "experiment_id", "model", "metric", "significant", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("calls_before", "calls_during")],
        F.try_divide("sum_before", "calls_before").alias("mean_before"), F.try_divide("sum_during", "calls_during").alias("mean_during"),
    )

    # On a day of the experiment, an account adds (t - n * mean) / calls to its part; on a day before, it takes that away.
    horizon = 2 * (experiments.agg(F.max("duration_days")).first()[0] or 0)
    share = lambda day: F.when(F.col(day) >= F.col("start"), 1 / F.col("calls_during")).otherwise(-1 / F.col("calls_before"))
    mean = lambda day: F.when(F.col(day) >= F.col("start"), F.col("mean_during")).otherwise(F.col("mean_before"))
    both = share("day") * share("earlier") * F.when(F.col("day") == F.col("earlier"), 1).otherwise(2)
    terms = [both * F.col("tt"), -both * mean("earlier") * F.col("tn"), -both * mean("day") * F.col("nt"), both * mean("day") * mean("earlier") * F.col("nn")]
    compared = means.where("calls_before > 0 and calls_during > 0").select("experiment_id", "calls_before", "calls_during", "mean_before", "mean_during")
    squares = periods.join(compared, "experiment_id").join(_day_pairs(values, calls.count(), horizon), ["model", "metric", "day"]).where("earlier >= first").groupBy("experiment_id").agg(
        F.sum(sum(terms[1:], terms[0])).alias("square"), F.sum(sum(map(F.abs, terms[1:]), F.abs(terms[0]))).alias("size")
    )
    spread = squares.select("experiment_id", F.sqrt(F.when(F.col("square") > ROUNDING * F.col("size"), F.col("square")).otherwise(0.0)).alias("error"))
    change, error = F.col("mean_during") - F.col("mean_before"), F.col("error")
    return means.join(spread, "experiment_id", "left").select(
        "experiment_id", "model", "metric", "calls_before", "calls_during", "mean_before", "mean_during", change.alias("change"), error.alias("std_error"),
        (change - 1.96 * error).alias("ci_low"), (change + 1.96 * error).alias("ci_high"), "significant",
    )


def routing_effect(calls: DataFrame, rates: DataFrame) -> DataFrame:
    """Satisfaction on fast against slower models, compared within the same account.

    Accounts differ in how they rate, and in how much they use fast models.
    Comparing each account with itself takes that out; accounts count by how
    much they tell (the harmonic weight of their two numbers of calls).
    """
    once = calls.where("customer_id is not null and use_case is not null and csat_score is not null").select("log_id", "customer_id", "use_case", "model", "csat_score").dropDuplicates(["log_id"])
    classed = once.join(bounded_broadcast(rates.select("model", (F.coalesce("latency_class", F.lit("")) == "fast").alias("fast"))), "model")
    by_kind = lambda total, fast: F.coalesce(total(F.when(F.col("fast") == fast, F.col("csat_score"))), F.lit(0))
    accounts = classed.groupBy("use_case", "customer_id").agg(
        by_kind(F.count, True).alias("f"), by_kind(F.count, False).alias("s"), by_kind(F.sum, True).alias("f_sum"), by_kind(F.sum, False).alias("s_sum")
    )
    both = (F.col("f") > 0) & (F.col("s") > 0)
    weight = F.when(both, F.col("f") * F.col("s") / (F.col("f") + F.col("s")))
    own = F.try_divide("f_sum", "f") - F.try_divide("s_sum", "s")
    return accounts.groupBy("use_case").agg(
        F.count_if(both).alias("accounts"), F.sum(F.when(both, F.col("f"))).alias("fast_calls"), F.sum(F.when(both, F.col("s"))).alias("slow_calls"),
        (F.sum(weight * own) / F.sum(weight)).alias("csat_effect"), (F.try_divide(F.sum("f_sum"), F.sum("f")) - F.try_divide(F.sum("s_sum"), F.sum("s"))).alias("unmatched_difference"),
    ).where("accounts > 0")


def retry_paths(attempts: DataFrame) -> DataFrame:
    """For each kind of first failure, the models tried in turn, and how that went.

    A request has a few attempts at most, so its path is put together in one row.
    """
    attempt = F.struct("attempt_no", "model", "is_success", "error_type", "started_at", "latency_ms", "cost_usd")
    requests = attempts.dropDuplicates(["request_id", "attempt_no"]).groupBy("request_id").agg(F.sort_array(F.collect_list(attempt)).alias("tries"), F.coalesce(F.sum("cost_usd"), F.lit(0.0)).alias("cost"))
    first, last = F.get("tries", F.lit(0)), F.element_at("tries", -1)
    wait = F.timestamp_diff("MICROSECOND", first["started_at"], last["started_at"]) / 1000 + last["latency_ms"]
    failed = requests.where(first["is_success"] == 0).select(
        first["error_type"].alias("first_error"), F.array_join(F.col("tries.model"), " > ").alias("path"), (last["is_success"] == 1).alias("recovered"), wait.alias("wait"), "cost"
    )
    recovered = F.count_if("recovered")
    return failed.groupBy("first_error", "path").agg(
        F.count(F.lit(1)).alias("requests"), recovered.alias("recovered"), (recovered / F.count(F.lit(1)) * 100.0).alias("recovered_pct"), F.avg("wait").alias("avg_wait_ms"), F.avg("cost").alias("avg_cost_usd")
    )


EXPERIMENT_CONFIDENCE_SQL = """
WITH v AS (
  SELECT e.experiment_id, c.customer_id, c."timestamp"::DATE >= e.start_date AS during,
         CASE metric WHEN 'latency' THEN latency_ms WHEN 'csat' THEN csat_score WHEN 'cost' THEN cost_usd
                     WHEN 'error_rate' THEN CASE WHEN is_success = 0 THEN 100 ELSE 0 END END::DOUBLE AS value
  FROM model_experiments e JOIN inference_logs c ON c.model = e.model
   AND c."timestamp"::DATE >= e.start_date - duration_days::INTEGER AND c."timestamp"::DATE < e.start_date + duration_days::INTEGER),
m AS (
  SELECT experiment_id, count(value) FILTER (WHERE NOT during) AS nb, count(value) FILTER (WHERE during) AS nd,
         avg(value) FILTER (WHERE NOT during) AS mb, avg(value) FILTER (WHERE during) AS md FROM v GROUP BY 1),
u AS (
  SELECT experiment_id, customer_id, coalesce(sum(value - md) FILTER (WHERE during), 0) / any_value(nd) - coalesce(sum(value - mb) FILTER (WHERE NOT during), 0) / any_value(nb) AS u
  FROM v JOIN m USING (experiment_id) WHERE value IS NOT NULL AND nb > 0 AND nd > 0 GROUP BY 1, 2),
s AS (SELECT experiment_id, sqrt(sum(u * u)) AS std_error FROM u GROUP BY 1)
SELECT experiment_id, model, metric, coalesce(nb, 0)::BIGINT AS calls_before, coalesce(nd, 0)::BIGINT AS calls_during, mb AS mean_before, md AS mean_during,
       md - mb AS change, std_error, md - mb - 196e-2 * std_error AS ci_low, md - mb + 196e-2 * std_error AS ci_high, significant
FROM model_experiments LEFT JOIN m USING (experiment_id) LEFT JOIN s USING (experiment_id)
"""

ROUTING_EFFECT_SQL = """
WITH c AS (
  SELECT DISTINCT log_id, customer_id, use_case, csat_score, latency_class = 'fast' AS fast
  FROM inference_logs JOIN model_rates USING (model) WHERE customer_id IS NOT NULL AND use_case IS NOT NULL AND csat_score IS NOT NULL),
a AS (
  SELECT use_case, customer_id, count(*) FILTER (WHERE fast) AS f, count(*) FILTER (WHERE NOT fast) AS s,
         avg(csat_score) FILTER (WHERE fast) - avg(csat_score) FILTER (WHERE NOT fast) AS d FROM c GROUP BY 1, 2),
w AS (SELECT *, f * s / (f + s)::DOUBLE AS w FROM a WHERE f > 0 AND s > 0),
t AS (SELECT use_case, avg(csat_score) FILTER (WHERE fast) - avg(csat_score) FILTER (WHERE NOT fast) AS plain FROM c GROUP BY 1)
SELECT use_case, count(*)::BIGINT AS accounts, sum(f)::BIGINT AS fast_calls, sum(s)::BIGINT AS slow_calls, sum(w * d) / sum(w) AS csat_effect, any_value(plain) AS unmatched_difference
FROM w JOIN t USING (use_case) GROUP BY 1
"""

RETRY_PATHS_SQL = """
WITH a AS (SELECT DISTINCT * FROM call_attempts),
r AS (
  SELECT request_id, arg_min(is_success, attempt_no) AS first_ok, list(error_type ORDER BY attempt_no)[1] AS first_error, string_agg(model, ' > ' ORDER BY attempt_no) AS path,
         arg_max(is_success, attempt_no) AS last_ok, coalesce(sum(cost_usd), 0) AS cost,
         (epoch_us(max_by(started_at, attempt_no)) - epoch_us(min_by(started_at, attempt_no))) / 1e3 + list(latency_ms ORDER BY attempt_no DESC)[1] AS wait
  FROM a GROUP BY 1)
SELECT first_error, path, count(*)::BIGINT AS requests, sum(last_ok)::BIGINT AS recovered, sum(last_ok) / count(*)::DOUBLE * 100 AS recovered_pct, avg(wait) AS avg_wait_ms, avg(cost) AS avg_cost_usd
FROM r WHERE first_ok = 0 GROUP BY 1, 2
"""
