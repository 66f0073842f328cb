"""Replay safety of the streaming building blocks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callscope.streaming import  store
from tests import helpers as h

T = dt.datetime


def test_store_skips_calls_already_landed(spark):
    batch = h.calls(spark, {"log_id": "A"}, {"log_id": "A"}, {"log_id": "B"})
    landed = store.new_calls(batch, None)
    assert sorted(r.log_id for r in landed.collect()) == ["A", "B"]
    replay = store.new_calls(batch, landed)
    assert replay.count() == 0
    later = h.calls(spark, {"log_id": "B"}, {"log_id": "C"})
    assert [r.log_id for r in store.new_calls(later, landed).collect()] == ["C"]
    assert landed.where(F.col("call_date").isNull()).count() == 0
