"""Tables that streams keep current per landing equal their SQL over all landings, also after a stop."""

from __future__ import annotations

import duckdb
import pytest

from conftest import data_dir
from oracle import diff, rows_of_duck, rows_of_spark
from starmart import jobs
from starmart.plans import star_sql
from starmart.plans.warehouse import Warehouse, load_all
from starmart.schemas import RAW_CARTS, RAW_PRODUCTS, RAW_USERS
from starmart.sources.feeds import read_feeds


def duck_of_folders(folder: str) -> duckdb.DuckDBPyConnection:
    """The raw feeds as views, each a folder of Parquet files that Spark wrote."""
    con = duckdb.connect()
    for table in ("raw_users", "raw_products", "raw_carts"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder.removeprefix('file:')}/{table}.parquet/*.parquet')")
    return con


@pytest.fixture(scope="module")
def three_landings(spark):
    """The feeds of three landings on either side of the stop between the streams' two waves."""
    folder = jobs.scratch_folder(spark, "three-landings")
    for table in ("raw_users", "raw_products", "raw_carts"):
        rows = spark.read.parquet(f"{data_dir('odd')}/{table}.parquet")
        rows.where("batch_seq between 5 and 7").write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize(
    "name, sql",
    [("stream_category_revenue", star_sql.CATEGORY_REVENUE_BY_LANDING), ("stream_carts_awaiting_buyers", star_sql.WAITING_CARTS)],
)
def test_stream_equals_sql(spark, three_landings, name, sql):
    got, want = rows_of_spark(getattr(jobs, name)(spark, three_landings)), rows_of_duck(duck_of_folders(three_landings), sql)
    assert want and got == want, diff(got, want)


@pytest.fixture(scope="module")
def loaded(spark):
    folder = data_dir("odd")
    return folder, load_all(Warehouse(spark, f"{jobs.scratch_folder(spark, 'derived')}"), read_feeds(spark, folder))
