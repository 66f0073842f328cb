"""Round trips through the CSV and Parquet sources and sinks."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from callscope.sources import files, schemas
from callscope.sources.tables import Sources, read_table
from tests import helpers as h
from tests.conftest import assert_same_rows, data_dir


def test_call_table_round_trips_through_csv_and_parquet(spark):
    calls = Sources(spark, data_dir("odd")).calls
    folder = tempfile.mkdtemp(prefix="callscope-files-")
    n_csv = files.write_csv(calls, f"{folder}/calls_csv")
    back = files.read_calls_csv(spark, f"{folder}/calls_csv")
    assert n_csv == calls.count() == back.count()
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in calls.collect()])
    n_pq = files.write_parquet(calls, f"{folder}/calls_parquet", partition_by=["model"])
    again = files.read_parquet(spark, f"{folder}/calls_parquet", schemas.INFERENCE_LOGS)
    assert n_pq == calls.count()
    assert_same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in calls.collect()])


def test_profile_text_survives_csv(spark):
    # Invented profiles with commas, quotes, padding, non-ASCII text and the NA region.
    prof = h.profiles(
        spark,
        {"customer_id": 1, "company": "Lee, Ito and Cruz", "region": "NA"},
        {"customer_id": 2, "company": 'Say "hi" Ltd', "region": None, "monthly_budget_usd": None},
        {"customer_id": 3, "company": "  Þórsvík Capital ", "industry": None, "signup_date": dt.date(2021, 1, 1)},
    )
    folder = tempfile.mkdtemp(prefix="callscope-files-")
    files.write_csv(prof, f"{folder}/profiles", single_file=True)
    assert len(glob.glob(os.path.join(folder, "profiles", "part-*.csv"))) == 1
    back = {r.customer_id: r for r in files.read_profiles_csv(spark, f"{folder}/profiles").collect()}
    assert back[1].company == "Lee, Ito and Cruz" and back[1].region == "NA"
    assert back[2].company == 'Say "hi" Ltd' and back[2].region is None and back[2].monthly_budget_usd is None
    assert back[3].company == "  Þórsvík Capital " and back[3].industry is None


def test_rewrite_replaces_the_table(spark):
    folder = tempfile.mkdtemp(prefix="callscope-files-")
    first = h.calls(spark, {}, {}, {})
    second = h.calls(spark, {"model": "m2"})
    assert files.write_parquet(first, f"{folder}/t") == 3
    assert files.write_parquet(second, f"{folder}/t") == 1
    assert [r.model for r in files.read_parquet(spark, f"{folder}/t").collect()] == ["m2"]


def test_experiment_csv_round_trip(spark):
    exps = Sources(spark, data_dir("odd")).experiments
    folder = tempfile.mkdtemp(prefix="callscope-files-")
    files.write_csv(exps, f"{folder}/exp")
    back = files.read_experiments_csv(spark, f"{folder}/exp")
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in exps.collect()])


def test_nan_reads_as_null(spark):
    folder = tempfile.mkdtemp(prefix="callscope-files-")
    raw = h.calls(spark, {"latency_ms": float("nan")}, {"latency_ms": 12.5})
    raw.write.parquet(f"{folder}/inference_logs.parquet")
    got = sorted((r.latency_ms is None, r.latency_ms) for r in read_table(spark, folder, "inference_logs").collect())
    assert got == [(False, 12.5), (True, None)]


def test_large_csv_output_is_split_into_files(spark, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_FILE", 10)
    # Invented texts with line breaks.
    rows = [(i, f"first {i}\nsecond") for i in range(95)]
    df = spark.createDataFrame(rows, "id long, note string").coalesce(1)
    folder = tempfile.mkdtemp(prefix="callscope-files-")
    assert files.write_csv(df, f"{folder}/many") == 95 and len(glob.glob(f"{folder}/many/*.csv")) == 10
    assert sorted(tuple(r) for r in files.read_csv(spark, f"{folder}/many", df.schema).collect()) == rows
    assert files.write_csv(df, f"{folder}/one", single_file=True) == 95 and len(glob.glob(f"{folder}/one/*.csv")) == 1
