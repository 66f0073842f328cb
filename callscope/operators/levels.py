"""Latency percentiles from stored sketches, and lasting shifts in a model's daily measures."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.calendar import call_date, month_start, week_start

# Size of a latency sketch: ranks are off by less than 0.2% of the calls, also after merging.
SKETCH_K = 2000
QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
SHIFTING = ["p95_latency_ms", "avg_csat", "error_rate_pct"]
# Shortest stretch, and what each stretch must save, in variances of noise times ln(n).
LEAST_DAYS, PENALTY = 7, 3.0


def latency_summaries(calls: DataFrame) -> DataFrame:
    """One row per date and model: its number of calls and a sketch of their latencies.

    A sketch has a bounded size, however many calls it stands for.
    """
    timed = calls.where("timestamp is not null and model is not null and latency_ms is not null")
    return timed.groupBy(call_date("timestamp").alias("date"), "model").agg(F.count("*").alias("calls"), F.kll_sketch_agg_double("latency_ms", F.lit(SKETCH_K)).alias("sketch"))


def merge_summaries(summaries: DataFrame, *keys) -> DataFrame:
    """Summaries with equal keys become one, as if their calls had been summarised together."""
    return summaries.groupBy(*keys).agg(F.sum("calls").alias("calls"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_K)).alias("sketch"))


def add_calls(summaries: DataFrame, later: DataFrame) -> DataFrame:
    """The stored summaries with calls that arrived later."""
    return merge_summaries(summaries.unionByName(latency_summaries(later)), "date", "model")


def latency_rollup(summaries: DataFrame) -> DataFrame:
    """Latency percentiles per day, week and month, from the summaries alone."""
    starts = {"day": F.col("date"), "week": week_start("date"), "month": month_start("date")}
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), start.alias("period_start")) for p, start in starts.items()]))
    merged = merge_summaries(summaries.select("*", periods.alias("p")), F.col("p.period").alias("period"), F.col("p.period_start").alias("period_start"), "model")
    return merged.select("period", "period_start", "model", "calls", *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def steady_stretches(values: np.ndarray) -> list[int]:
    """Where each stretch of a series begins, when cut so that squared deviations plus penalties are smallest.

    A tie goes to fewer stretches, then to the earlier cuts.
    """
    n = len(values)
    if n < 2 * LEAST_DAYS:
        return [0]
    x = values - values[0]
    penalty = PENALTY * float((np.diff(x) ** 2).sum()) / (2 * (n - 1)) * np.log(n)
    total, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    slack = 1e-9 * (squares[-1] + penalty)
    # For each end: the cost, the number of stretches and where they begin.
    best: list[tuple[float, int, list[int]] | None] = [(0.0, 0, [])] + [None] * n
    for end in range(LEAST_DAYS, n + 1):
        begins = np.array([b for b in range(end - LEAST_DAYS + 1) if best[b] is not None])
        cost = np.array([best[b][0] for b in begins]) + squares[end] - squares[begins] - (total[end] - total[begins]) ** 2 / (end - begins) + penalty
        near = np.flatnonzero(cost <= cost.min() + slack)
        best[end] = min(((float(cost[i]), best[begins[i]][1] + 1, [*best[begins[i]][2], int(begins[i])]) for i in near), key=lambda c: c[1:])
    return best[n][2]


def model_change_points(daily: DataFrame) -> DataFrame:
    """Stretches with a steady level in each model's daily p95 latency, CSAT and error rate.

    ``daily`` holds the daily model metrics. A series has one value a day, so
    it is cut in one task; the models and measures are spread over all tasks.
    """
    series = daily.select("model", "date", F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in SHIFTING])).alias("s"))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        values = rows["value"].to_numpy()
        begins = steady_stretches(values)
        ends = [*begins[1:], len(values)]
        levels = [float(values[a:b].mean()) for a, b in zip(begins, ends)]
        dates = rows["date"].to_numpy()
        return pd.DataFrame({
            "model": rows["model"].iloc[0], "metric": rows["metric"].iloc[0], "start_date": dates[begins], "end_date": dates[[e - 1 for e in ends]],
            "days": np.subtract(ends, begins), "level": levels, "previous_level": pd.array([None, *levels[:-1]], "Float64"),
        })

    kept = series.select("model", "date", "s.metric", "s.value").where("value is not null")
    return kept.groupBy("model", "metric").applyInPandas(cut, "model string, metric string, start_date date, end_date date, days long, level double, previous_level double")
