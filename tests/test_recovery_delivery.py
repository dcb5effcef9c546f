"""Waiting carts loaded later, and a reporting copy kept up to date, on three made-up landings."""

from __future__ import annotations

from decimal import Decimal

import pytest

from conftest import data_dir
from oracle import diff, duck, rows_of_duck, rows_of_spark
from starmart import jobs, schemas
from starmart.operators.outages import outages
from starmart.plans import star_sql
from starmart.plans.delivery import ReportingCopy
from starmart.plans.recovery import recover_carts
from starmart.plans.warehouse import STAR, Warehouse
from starmart.sources import api_sql
from starmart.sources.feeds import Feeds


@pytest.fixture(scope="module")
def feeds(spark):
    def user(ord_, batch, id_, name):
        return (id_, None, name, None, ("x", None, None, None, None), None, batch, ord_)

    def product(ord_, batch, id_, title, price):
        return (id_, title, Decimal(price), None, "c", None, None, batch, ord_)

    users = [user(1, 1, 1, "ann"), user(2, 2, 2, "bob"), user(3, 2, 1, "ann b"), user(4, 3, 3, "cat"), user(5, 3, 1, "ann")]
    products = [product(k, k, 7, t, p) for k, t, p in ((1, "cup", "1.5"), (2, "mug", "2"), (3, "cup", "1.5"))]
    carts = [
        (10, 1, "2024-01-01", [(7, 1)], 1, 1),
        (11, 2, "2024-01-02", [(7, 2), (7, 2)], 1, 2),  # its buyer comes in landing 2
        (12, 3, "2024-01-03", [(7, 3)], 1, 3),  # in landing 3
        (13, 9, "2024-01-04", [(7, 1)], 1, 4),  # never
        (14, 2, "2024-01-32", [(7, 1)], 1, 5),  # a bad date too
        (15, None, "2024-01-05", [(7, 1)], 1, 6),
        (16, 2, "2024-02-01", [(7, 1)], 2, 7),
        (17, 3, "2024-01-01", [(7, -1)], 2, 8),  # in landing 3, priced from landing 2
        (18, 1, "2024-03-01", [], 3, 9),
    ]
    return Feeds(
        spark.createDataFrame(users, schemas.RAW_USERS),
        spark.createDataFrame(products, schemas.RAW_PRODUCTS),
        spark.createDataFrame(carts, schemas.RAW_CARTS),
    )


def test_waiting_carts_load_once_their_buyer_has_come(spark, feeds, scratch_dir):
    warehouse = Warehouse(spark, scratch_dir)
    warehouse.create()
    copy = ReportingCopy(spark, f"{scratch_dir}/copy")
    delivered = []
    for batch in (1, 2, 3):
        warehouse.load(feeds, batch)
        before = rows_of_spark(warehouse.facts())
        assert recover_carts(warehouse, feeds)
        assert set(before) <= set(rows_of_spark(warehouse.facts()))
        state = {t: rows_of_spark(warehouse.facts() if t == "fact_sales" else warehouse.dimension(t)) for t in STAR}
        assert not recover_carts(warehouse, feeds)
        delivered.append(sorted(map(tuple, copy.deliver(warehouse).collect())))
        assert {t: rows_of_spark(copy.table(t)) for t in STAR} == state
        assert copy.deliver(warehouse).isEmpty()

    found = {(r.ord, r.line_pos): (r.recovered_in, r.date_key, r.total_price) for r in warehouse.recovered().collect()}
    assert found == {
        (2, 0): (2, 20240102, Decimal("3.00")), (2, 1): (2, 20240102, Decimal("3.00")),
        (3, 0): (3, 20240103, Decimal("4.50")), (8, 0): (3, 20240101, Decimal("-2.00")),
    }
    facts = warehouse.facts().collect()
    assert sorted(r.sales_key for r in facts) == list(range(1, 7))
    assert {r.date_key for r in facts} | {20240301} == {r.date_key for r in warehouse.dimension("dim_date").collect()}
    assert {r.ord for r in warehouse.set_aside("raw_carts").collect()} == {4, 5, 6}
    # Landing 3 brings a user and gives user 1 and product 7 other labels.
    assert [d for d in delivered[2] if d[0] in ("dim_users", "dim_products")] == [
        ("dim_products", 1, "update"), ("dim_users", 1, "update"), ("dim_users", 3, "insert"),
    ]


def test_changes_made_and_undone_are_not_delivered(spark, feeds, scratch_dir):
    warehouse = Warehouse(spark, scratch_dir)
    warehouse.create()
    for batch in (1, 2, 3):
        warehouse.load(feeds, batch)
    copy = ReportingCopy(spark, f"{scratch_dir}/copy")
    copy.deliver(warehouse, 1)
    changes = {tuple(r) for r in copy.deliver(warehouse).where("table_name like 'dim_%s'").collect()}
    assert changes == {("dim_users", 2, "insert"), ("dim_users", 3, "insert")}


@pytest.mark.parametrize("name, sql", [("recover_set_aside_carts", star_sql.RECOVERED_CARTS), ("deliver_star_changes", star_sql.STAR_CHANGES)])
def test_job_matches_sql(spark, name, sql):
    folder = data_dir("odd")
    got, want = rows_of_spark(getattr(jobs, name)(spark, folder)), rows_of_duck(duck(folder), sql)
    assert want and got == want, diff(got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outages_match_sql(spark, folder):
    folder = data_dir(folder)
    got, want = rows_of_spark(jobs.api_outages(spark, folder)), rows_of_duck(duck(folder), api_sql.API_OUTAGES)
    assert want and got == want, diff(got, want)


def test_outages_run_across_parts(spark):
    folder = data_dir("sf0.01")
    failed = jobs.api_response_failures(spark, folder).select("seq").distinct().collect()
    failed = {r.seq for r in failed} | set(range(100, 400))  # one long outage of every endpoint
    requests = spark.read.parquet(f"{folder}/api_responses.parquet").select("seq", "endpoint", "fetched_at")
    rows = sorted(map(tuple, requests.collect()), key=lambda r: (r[1], r[2], r[0]))
    expected, run = [], None
    for seq, endpoint, at in rows:
        if run and run[0] != endpoint:
            run = None
        if seq not in failed:
            if run:
                run[4] = at
            run = None
        elif run:
            run[3] += 1
        else:
            run = [endpoint, seq, at, 1, None]
            expected.append(run)
    marked = spark.createDataFrame([(*r, r[0] in failed) for r in rows], "seq long, endpoint string, fetched_at timestamp_ntz, failed boolean")
    for size in (7, 50, 1 << 20):
        found = outages(marked, size)
        assert sorted(map(str, (list(r) for r in found.collect()))) == sorted(map(str, expected))
    assert outages(marked.where("false")).count() == 0
