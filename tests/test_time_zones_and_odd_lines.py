"""Results that must not depend on the session's time zone, and unusual CSV lines and groups."""

from __future__ import annotations

import datetime as dt

import pytest

from callscope.operators import traffic
from callscope.sources import landing
from tests.helpers import calls


@pytest.fixture(params=["UTC", "America/Los_Angeles"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_error_types_without_failures(spark):
    rows = traffic.error_type_breakdown(calls(spark, dict(error_type="timeout", is_success=1))).collect()
    assert [(r.failures, r.pct_of_failures) for r in rows] == [(1, None)]


@pytest.mark.parametrize("end,valid", [("", True), ("\r", True), ("\r\r", False)])
def test_long_quoted_field_and_line_ends(spark, end, valid):
    """Profile lines made up for the test; the company's name has 100,000 characters."""
    name = 'x""' * 50_000
    line = f'7,"{name}",saas,starter,2023-01-01,EU,10.5,0{end}'
    drops = spark.createDataFrame([(landing.PROFILE_PREFIX + "a.csv", 2, line)], "file_name string, line_no long, line string")
    row = landing.parse_profile_lines(drops).first()
    assert (row.reason is None) == valid
    if valid:
        assert row.company == name.replace('""', '"')
