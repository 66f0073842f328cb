"""Parse landed CSV files, held one row per text line, into typed rows.

Landed files are read as lines (``file_name``, ``line_no``, ``line``) so that
each bad line can be quarantined with its position and text instead of failing
the read or being silently dropped. Parsing stays in the JVM: a regular
expression splits a line into CSV fields (double-quoted fields may hold commas
and doubled quotes), and each field is checked and cast with ``try_cast``.
A line is valid only if joining its fields back gives the line, so unbalanced
or stray quotes are caught.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.sources import schemas

CALL_PREFIX = "landing/inference_logs/"
PROFILE_PREFIX = "landing/customer_profiles/"

# One CSV field after its separating comma: a double-quoted field (doubled
# quotes inside) or a run of characters other than comma and quote. Lines are
# matched with a comma prepended, so every field, the first included,
# consumes its separator and no match is empty.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,"]*)'
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def header_of(schema: T.StructType) -> str:
    return ",".join(f.name for f in schema.fields)


def split_lines(drops: DataFrame, prefix: str, header: str) -> DataFrame:
    """Lines of the files under ``prefix`` with their raw fields.

    A final carriage return is removed; blank lines and header lines are
    skipped. ``fields`` holds the unquoted values, ``well_formed`` whether the
    fields rebuild the line exactly.
    """
    text = F.regexp_replace("line", r"\r\z", "")
    lines = drops.where(F.col("file_name").startswith(prefix)).select(
        "file_name", "line_no", "line", text.alias("text")
    )
    lines = lines.where((F.col("text") != "") & (F.col("text") != header))
    raw = F.regexp_extract_all(F.concat(F.lit(","), F.col("text")), F.lit(FIELD_PATTERN), 1)
    unquoted = F.transform(
        "raw",
        lambda f: F.when(
            f.startswith('"'), F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"')
        ).otherwise(f),
    )
    return (
        lines.withColumn("raw", raw)
        .withColumn("fields", unquoted)
        .withColumn("well_formed", F.array_join("raw", ",") == F.col("text"))
    )


def _field(i: int) -> Column:
    """The i-th field (0-based) as text, or null when it is empty."""
    v = F.get(F.col("fields"), i)
    return F.when(v != "", v)


def _integer(v: Column, type_name: str = "bigint") -> Column:
    return F.when(v.rlike(INTEGER_PATTERN), v.try_cast(type_name))


def _decimal(v: Column) -> Column:
    return F.when(v.rlike(DECIMAL_PATTERN), v.try_cast("double"))


def _checked(typed: dict[str, Column], raw: dict[str, Column], rules: list[tuple[str, Column]]):
    """Reason of the first failing rule, or null."""
    reason = F.when(~F.col("well_formed"), "malformed_quoting")
    reason = reason.when(F.size("fields") != len(typed), "wrong_field_count")
    for name, broken in rules:
        reason = reason.when(F.coalesce(broken, F.lit(False)), name)
    return reason


def parse_call_lines(drops: DataFrame) -> DataFrame:
    """Typed call rows for every landed call-log line, with ``reason`` null when
    the line is valid and ``line`` kept for the quarantine.

    Valid: exactly 13 fields in header order; non-empty ``log_id`` and
    ``timestamp``; the timestamp in ``yyyy-MM-dd HH:mm:ss``; token counts,
    CSAT and success flag integers; latency and cost decimals; latency not
    negative. Empty fields are null; text is kept exactly as written.
    """
    schema = schemas.CALL_CSV
    lines = split_lines(drops, CALL_PREFIX, header_of(schema))
    raw = {f.name: _field(i) for i, f in enumerate(schema.fields)}
    typed = {
        "log_id": raw["log_id"],
        "timestamp": F.when(
            raw["timestamp"].rlike(TIMESTAMP_PATTERN), raw["timestamp"].try_cast("timestamp_ntz")
        ),
        "customer_id": _integer(raw["customer_id"]),
        "model": raw["model"],
        "use_case": raw["use_case"],
        "input_tokens": _integer(raw["input_tokens"]),
        "output_tokens": _integer(raw["output_tokens"]),
        "total_tokens": _integer(raw["total_tokens"]),
        "latency_ms": _decimal(raw["latency_ms"]),
        "cost_usd": _decimal(raw["cost_usd"]),
        "error_type": raw["error_type"],
        "csat_score": _integer(raw["csat_score"]),
        "is_success": _integer(raw["is_success"], "int"),
    }

    def unparsed(name: str) -> Column:
        return raw[name].isNotNull() & typed[name].isNull()

    rules = [
        ("missing_log_id", raw["log_id"].isNull()),
        ("missing_timestamp", raw["timestamp"].isNull()),
        ("bad_timestamp", unparsed("timestamp")),
    ]
    for name in ["customer_id", "input_tokens", "output_tokens", "total_tokens", "csat_score", "is_success"]:
        rules.append((f"bad_integer_{name}", unparsed(name)))
    for name in ["latency_ms", "cost_usd"]:
        rules.append((f"bad_decimal_{name}", unparsed(name)))
    rules.append(("negative_latency", typed["latency_ms"] < 0))
    return lines.select(
        "file_name",
        "line_no",
        *[typed[f.name].cast(f.dataType).alias(f.name) for f in schema.fields],
        "line",
        _checked(typed, raw, rules).alias("reason"),
    )


def parse_profile_lines(drops: DataFrame) -> DataFrame:
    """Typed profile rows for every landed profile-export line, with ``reason``.

    Valid: exactly 8 fields in header order; ``customer_id`` an integer;
    ``signup_date`` in ``yyyy-MM-dd``; ``monthly_budget_usd`` empty or a
    decimal; ``is_churned`` 0 or 1. ``NA`` in ``region`` is text, not null.
    """
    schema = schemas.CUSTOMER_PROFILES
    lines = split_lines(drops, PROFILE_PREFIX, header_of(schema))
    raw = {f.name: _field(i) for i, f in enumerate(schema.fields)}
    typed = {
        "customer_id": _integer(raw["customer_id"]),
        "company": raw["company"],
        "industry": raw["industry"],
        "plan": raw["plan"],
        "signup_date": F.when(
            raw["signup_date"].rlike(DATE_PATTERN), raw["signup_date"].try_cast("date")
        ),
        "region": raw["region"],
        "monthly_budget_usd": _decimal(raw["monthly_budget_usd"]),
        "is_churned": F.when(raw["is_churned"].isin("0", "1"), raw["is_churned"].cast("int")),
    }
    rules = [
        ("bad_customer_id", typed["customer_id"].isNull()),
        ("bad_signup_date", typed["signup_date"].isNull()),
        ("bad_budget", raw["monthly_budget_usd"].isNotNull() & typed["monthly_budget_usd"].isNull()),
        ("bad_is_churned", typed["is_churned"].isNull()),
    ]
    return lines.select(
        "file_name",
        "line_no",
        *[typed[f.name].cast(f.dataType).alias(f.name) for f in schema.fields],
        "line",
        _checked(typed, raw, rules).alias("reason"),
    )


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).drop("line", "reason")


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def write_parsed(parsed: DataFrame, out_dir: str) -> dict[str, str]:
    """Write valid rows and quarantined lines in one pass over the landed lines.

    Valid rows land in ``status=valid`` (typed columns, ``line`` and
    ``reason`` null-free of meaning) and bad lines in ``status=quarantine``
    with their file, line number, text and reason.
    """
    status = F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    parsed.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(out_dir)
    return {"valid": f"{out_dir}/status=valid", "quarantine": f"{out_dir}/status=quarantine"}


def _sql_fields(prefix: str, header: str) -> str:
    """DuckDB steps splitting landed lines into fields, as ``split_lines`` does."""
    return f"""
l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM csv_drops
  WHERE starts_with(file_name, '{prefix}')),
k AS (SELECT * FROM l WHERE text <> '' AND text <> '{header}'),
r AS (SELECT *, regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS raw FROM k),
f AS (
  SELECT file_name, line_no, array_to_string(raw, ',') = text AS well_formed, len(raw) AS n,
         list_transform(raw, lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END)
           AS fields
  FROM r)"""


def _sql_int(i: int, type_name: str = "BIGINT") -> str:
    v = f"nullif(fields[{i}], '')"
    return f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS {type_name}) END"


def _sql_dec(i: int) -> str:
    v = f"nullif(fields[{i}], '')"
    return (
        f"CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({v} AS DOUBLE) END"
    )


def _sql_ok(i: int, typed: str) -> str:
    return f"(nullif(fields[{i}], '') IS NULL OR ({typed}) IS NOT NULL)"


INGEST_CALL_CSV_SQL = f"""
WITH {_sql_fields(CALL_PREFIX, header_of(schemas.CALL_CSV))}
SELECT file_name, line_no, nullif(fields[1], '') AS log_id,
       CASE WHEN regexp_full_match(fields[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN TRY_CAST(fields[2] AS TIMESTAMP) END AS "timestamp",
       {_sql_int(3)} AS customer_id, nullif(fields[4], '') AS model, nullif(fields[5], '') AS use_case,
       {_sql_int(6)} AS input_tokens, {_sql_int(7)} AS output_tokens, {_sql_int(8)} AS total_tokens,
       {_sql_dec(9)} AS latency_ms, {_sql_dec(10)} AS cost_usd, nullif(fields[11], '') AS error_type,
       {_sql_int(12)} AS csat_score, {_sql_int(13, "INTEGER")} AS is_success
FROM f
WHERE well_formed AND n = 13 AND nullif(fields[1], '') IS NOT NULL
  AND regexp_full_match(fields[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
  AND TRY_CAST(fields[2] AS TIMESTAMP) IS NOT NULL
  AND {_sql_ok(3, _sql_int(3))} AND {_sql_ok(6, _sql_int(6))} AND {_sql_ok(7, _sql_int(7))}
  AND {_sql_ok(8, _sql_int(8))} AND {_sql_ok(12, _sql_int(12))} AND {_sql_ok(13, _sql_int(13, "INTEGER"))}
  AND {_sql_ok(9, _sql_dec(9))} AND {_sql_ok(10, _sql_dec(10))}
  AND coalesce({_sql_dec(9)} >= 0, true)
"""

INGEST_PROFILE_CSV_SQL = f"""
WITH {_sql_fields(PROFILE_PREFIX, header_of(schemas.CUSTOMER_PROFILES))}
SELECT file_name, line_no, {_sql_int(1)} AS customer_id, nullif(fields[2], '') AS company,
       nullif(fields[3], '') AS industry, nullif(fields[4], '') AS plan,
       TRY_CAST(fields[5] AS DATE) AS signup_date, nullif(fields[6], '') AS region,
       {_sql_dec(7)} AS monthly_budget_usd, CAST(fields[8] AS INTEGER) AS is_churned
FROM f
WHERE well_formed AND n = 8 AND ({_sql_int(1)}) IS NOT NULL
  AND regexp_full_match(fields[5], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(fields[5] AS DATE) IS NOT NULL
  AND {_sql_ok(7, _sql_dec(7))} AND fields[8] IN ('0', '1')
"""
