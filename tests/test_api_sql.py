"""The API and roster decoders equal their plain-SQL statements on DuckDB."""

from __future__ import annotations

import pytest

from conftest import data_dir
from oracle import diff, duck, rows_of_duck, rows_of_spark
from starmart import jobs
from starmart.sources import api_sql

CHECKED = {
    "api_response_failures": api_sql.API_RESPONSE_FAILURES,
    "api_record_rejects": api_sql.API_RECORD_REJECTS,
    "scan_api_users": api_sql.SCAN_API_USERS,
    "scan_api_products": api_sql.SCAN_API_PRODUCTS,
    "scan_api_carts": api_sql.SCAN_API_CARTS,
    "roster_with_fallback": api_sql.ROSTER_WITH_FALLBACK,
    "roster_messages": api_sql.ROSTER_MESSAGES,
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_decoder_matches_sql(spark, folder, name):
    path = data_dir(folder)
    got = rows_of_spark(getattr(jobs, name)(spark, path))
    want = rows_of_duck(duck(path), CHECKED[name])
    assert got == want, diff(got, want)
