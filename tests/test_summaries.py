"""Distinct buyers from sketches, and a star loaded from the last good responses."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from conftest import data_dir
from oracle import duck
from starmart import jobs
from starmart.plans import star_sql


def test_buyers_of_any_range_are_close_to_exact(spark):
    folder = data_dir("sf0.01")
    found = {(r.from_month, r.to_month): r.buyers for r in jobs.buyers_in_any_period(spark, folder).collect()}
    exact = {(a, b): n for a, b, n in duck(folder).execute(star_sql.BUYERS_IN_ANY_PERIOD).fetchall()}
    assert exact and found.keys() == exact.keys()
    for period, buyers in exact.items():
        assert found[period] == pytest.approx(buyers, rel=0.05), period
