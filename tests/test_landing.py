"""Landed CSV parsing against a brute-force parser built on Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import re
import tempfile

import duckdb
import pytest

from callscope.plans import jobs
from callscope.sources import landing, schemas
from callscope.sources.files import read_parquet_or_empty
from tests.conftest import assert_same_rows, data_dir

CALL_HEADER = landing.header_of(schemas.CALL_CSV)
PROFILE_HEADER = landing.header_of(schemas.CUSTOMER_PROFILES)
INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _int(v, bits=64):
    if v == "":
        return None, True
    if not INT.fullmatch(v):
        return None, False
    n = int(v)
    return (n, True) if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else (None, False)


def _dec(v):
    if v == "":
        return None, True
    return (float(v), True) if DEC.fullmatch(v) else (None, False)


def _or_null(v):
    return v if v != "" else None


def _fields(text):
    """Fields of a CSV line, or None when the quoting is malformed."""
    out, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(text[j])
                j += 1
            out.append("".join(buf))
            i = j + 1
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            if '"' in text[i:j]:
                return None
            out.append(text[i:j])
            i = j
        if i >= n:
            return out
        if text[i] != ",":
            return None
        i += 1
        if i == n:
            out.append("")
            return out


def brute_calls(lines):
    valid = []
    for f, no, line in lines:
        if not f.startswith("landing/inference_logs/"):
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text == "" or text == CALL_HEADER:
            continue
        fs = _fields(text)
        if fs is None or len(fs) != 13:
            continue
        assert next(csv.reader([text])) == fs
        log_id, ts = fs[0] or None, fs[1]
        if log_id is None or not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", ts):
            continue
        try:
            ts = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        ints = [_int(fs[i]) for i in (2, 5, 6, 7, 11)]
        flag = _int(fs[12], 32)
        decs = [_dec(fs[i]) for i in (8, 9)]
        if not all(ok for _, ok in ints + decs + [flag]):
            continue
        if decs[0][0] is not None and decs[0][0] < 0:
            continue
        valid.append((
            f, no, log_id, ts, ints[0][0], _or_null(fs[3]), _or_null(fs[4]),
            ints[1][0], ints[2][0], ints[3][0], decs[0][0], decs[1][0], _or_null(fs[10]),
            ints[4][0], flag[0],
        ))
    return valid


def brute_profiles(lines):
    valid = []
    for f, no, line in lines:
        if not f.startswith("landing/customer_profiles/"):
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text == "" or text == PROFILE_HEADER:
            continue
        fs = _fields(text)
        if fs is None or len(fs) != 8:
            continue
        cid, ok = _int(fs[0])
        if cid is None or not ok or not re.fullmatch(r"\d{4}-\d\d-\d\d", fs[4]):
            continue
        try:
            signup = dt.date.fromisoformat(fs[4])
        except ValueError:
            continue
        budget, ok = _dec(fs[6])
        if not ok or fs[7] not in ("0", "1"):
            continue
        valid.append((
            f, no, cid, _or_null(fs[1]), _or_null(fs[2]), _or_null(fs[3]), signup, _or_null(fs[5]),
            budget, int(fs[7]),
        ))
    return valid


def _drops(folder):
    con = duckdb.connect()
    return con.execute(
        f"SELECT file_name, line_no, line FROM read_parquet('{data_dir(folder)}/csv_drops.parquet')"
    ).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_call_lines_match_brute_force(spark, folder):
    got = jobs.ingest_call_csv(spark, data_dir(folder))
    assert got.columns[:3] == ["file_name", "line_no", "log_id"]
    assert_same_rows([tuple(r) for r in got.collect()], brute_calls(_drops(folder)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_lines_match_brute_force(spark, folder):
    got = jobs.ingest_profile_csv(spark, data_dir(folder))
    assert_same_rows([tuple(r) for r in got.collect()], brute_profiles(_drops(folder)))


# Hand-made landed lines (invented for the test) covering quoting and dirt.
ODD_LINES = [
    ("landing/customer_profiles/export_t.csv", 1, PROFILE_HEADER + "\r"),
    ("landing/customer_profiles/export_t.csv", 2, '7,"Lee, Ito and Cruz",saas,growth,2023-01-02,NA,10.50,0'),
    ("landing/customer_profiles/export_t.csv", 3, '8,"Say ""hi"" Ltd",saas,growth,2023-01-02,EU,,1\r'),
    ("landing/customer_profiles/export_t.csv", 4, ""),
    ("landing/customer_profiles/export_t.csv", 5, PROFILE_HEADER),
    ("landing/customer_profiles/export_t.csv", 6, '9,"unclosed,saas,growth,2023-01-02,EU,1.0,0'),
    ("landing/customer_profiles/export_t.csv", 7, "10, Padded Co ,saas,growth,2023-02-30,EU,1.0,0"),
    ("landing/customer_profiles/export_t.csv", 8, "11,Ok,saas,growth,2023-02-03,EU,abc,0"),
    ("landing/customer_profiles/export_t.csv", 9, "12,Ok,saas,growth,2023-02-03,EU,1.0,2"),
    ("landing/customer_profiles/export_t.csv", 10, "13, Spaced ,,free_tier,2023-02-03,,,1"),
    ("landing/inference_logs/20240101_t.csv", 1, CALL_HEADER),
    ("landing/inference_logs/20240101_t.csv", 2, "L1,2024-01-01 00:00:01,,MODEL X,qa,1,2,3,10.5,0.000003,,5,1"),
    ("landing/inference_logs/20240101_t.csv", 3, "L2,01/01/2024 00:01,5,m,qa,1,2,3,10.5,0.1,,5,1"),
    ("landing/inference_logs/20240101_t.csv", 4, "L3,2024-01-01 00:00:01,5,m,qa,1,2,3,-1.0,0.1,,5,1"),
    ("landing/inference_logs/20240101_t.csv", 5, "L4,2024-01-01 00:00:01,5,m,qa, 1,2,3,1.0,0.1,,5,1"),
    ("landing/inference_logs/20240101_t.csv", 6, "L5,2024-01-01 00:00:01,5,m,qa,1,2"),
    ("landing/inference_logs/20240101_t.csv", 7, ",2024-01-01 00:00:01,5,m,qa,1,2,3,1.0,0.1,,5,1"),
    ("landing/inference_logs/20240101_t.csv", 8, "L6,2024-01-01 00:00:01,5,m,qa,1,2,3,1e2,.5,timeout,,0\r"),
]


def test_odd_lines(spark):
    drops = spark.createDataFrame(ODD_LINES, "file_name string, line_no long, line string")
    calls = landing.parse_call_lines(drops)
    profiles = landing.parse_profile_lines(drops)
    assert_same_rows(
        [tuple(r) for r in landing.valid_rows(calls).collect()], brute_calls(ODD_LINES)
    )
    assert_same_rows(
        [tuple(r) for r in landing.valid_rows(profiles).collect()], brute_profiles(ODD_LINES)
    )
    reasons = {(r.file_name, r.line_no): r.reason for r in landing.quarantined(profiles).collect()}
    assert reasons == {
        ("landing/customer_profiles/export_t.csv", 6): "malformed_quoting",
        ("landing/customer_profiles/export_t.csv", 7): "bad_signup_date",
        ("landing/customer_profiles/export_t.csv", 8): "bad_budget",
        ("landing/customer_profiles/export_t.csv", 9): "bad_is_churned",
    }
    kept = {r.customer_id: r for r in landing.valid_rows(profiles).collect()}
    assert kept[7].company == "Lee, Ito and Cruz" and kept[7].region == "NA"
    assert kept[8].company == 'Say "hi" Ltd' and kept[8].monthly_budget_usd is None
    assert kept[13].company == " Spaced " and kept[13].industry is None
    call_reasons = {r.line_no: r.reason for r in landing.quarantined(calls).collect()}
    assert call_reasons == {
        3: "bad_timestamp",
        4: "negative_latency",
        5: "bad_integer_input_tokens",
        6: "wrong_field_count",
        7: "missing_log_id",
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(jobs.ingest_call_csv, landing.INGEST_CALL_CSV_SQL), (jobs.ingest_profile_csv, landing.INGEST_PROFILE_CSV_SQL)],
    ids=["calls", "profiles"],
)
def test_ingestion_matches_duckdb(spark, duck_by_dir, folder, job, sql):
    root = data_dir(folder)
    got = job(spark, root)
    expected = duck_by_dir(root).execute(sql)
    assert got.columns == [d[0] for d in expected.description]
    assert_same_rows([tuple(r) for r in got.collect()], expected.fetchall())


def test_no_valid_lines_gives_an_empty_table(spark):
    # Invented drop holding only a header and a broken line.
    drops = spark.createDataFrame(
        [("landing/inference_logs/x.csv", 1, CALL_HEADER), ("landing/inference_logs/x.csv", 2, "broken")],
        "file_name string, line_no long, line string",
    )
    folder = tempfile.mkdtemp(prefix="callscope-landing-")
    landing.write_parsed(landing.parse_call_lines(drops), folder)
    empty = read_parquet_or_empty(spark, f"{folder}/status=valid", schemas.CALL_CSV)
    assert empty.count() == 0
    assert spark.read.parquet(f"{folder}/status=quarantine").first().reason == "wrong_field_count"
