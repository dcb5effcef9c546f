"""The stored star: landing-by-landing writes, reruns, strict loads, streams and deliveries."""

from __future__ import annotations

import pytest

from conftest import data_dir
from oracle import diff, duck, rows_of_duck, rows_of_spark
from starmart import jobs
from starmart.plans import star_sql
from starmart.plans.star import Star
from starmart.plans.warehouse import DIMENSIONS, Warehouse, load_all, open_warehouse, refresh
from starmart.sources.feeds import Feeds, read_feeds


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def facts_sql(folder):
    return rows_of_duck(duck(folder), star_sql.LOAD_LANDINGS)


def test_load_landings_equals_the_rules(spark, folder, facts_sql):
    got = rows_of_spark(jobs.load_landings(spark, folder))
    assert got == facts_sql, diff(got, facts_sql)


def test_one_landing_appends_exactly_its_facts_once(spark, folder):
    got = rows_of_spark(jobs.run_one_landing(spark, folder))
    want = rows_of_duck(duck(folder), f"SELECT * FROM ({star_sql.LOAD_LANDINGS}) WHERE batch_id = 3")
    assert got == want, diff(got, want)


def test_replay_reload_and_refresh(spark, folder):
    rows = {r.action: r for r in jobs.replay_landing(spark, folder).collect()}
    base = duck(folder).execute(
        f"SELECT count(*), sum(total_price), count(*) FILTER (WHERE batch_id = 3), "
        f"sum(total_price) FILTER (WHERE batch_id = 3) FROM ({star_sql.LOAD_LANDINGS})"
    ).fetchone()
    assert (rows["replay"].fact_rows, rows["replay"].revenue) == (base[0], base[1])
    assert (rows["refresh"].fact_rows, rows["refresh"].revenue) == (base[0], base[1])
    assert (rows["reload"].fact_rows, rows["reload"].revenue) == (base[0] + base[2], base[1] + base[3])


def test_reload_adds_the_same_facts_and_leaves_dimensions_alone(spark, scratch_dir):
    feeds = read_feeds(spark, data_dir("odd"))
    warehouse = load_all(Warehouse(spark, scratch_dir), feeds)
    state = lambda: [rows_of_spark(warehouse.dimension(name)) for name in DIMENSIONS]
    before = state()
    warehouse.reload(feeds, 3, 13)
    facts = lambda k: rows_of_spark(warehouse.facts().where(f"batch_id = {k}").drop("sales_key", "batch_id"))
    assert facts(13) == facts(3) != []
    assert warehouse.facts().select("sales_key").distinct().count() == warehouse.facts().count()
    assert state() == before


def test_refresh_ignores_what_a_failed_one_left(spark, folder, scratch_dir, facts_sql):
    feeds = read_feeds(spark, folder)
    Warehouse(spark, scratch_dir).create()
    half = Warehouse(spark, scratch_dir, 1)  # a refresh from other carts that stopped after landing 2
    half.create()
    other = Feeds(feeds.users, feeds.products, feeds.carts.where("ord % 2 = 0"))
    half.load(other, 1)
    half.load(other, 2)
    refresh(Warehouse(spark, scratch_dir), feeds)
    got = rows_of_spark(open_warehouse(spark, scratch_dir).facts())
    assert got == facts_sql, diff(got, facts_sql)


def test_a_buyer_with_many_carts_is_split(spark):
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        feeds = read_feeds(spark, data_dir("sf0.01"))
        carts = Star(Feeds(feeds.users, feeds.products, feeds.carts.repartition(8))).carts
        carts.collect()
        plan = carts._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert "skew=true" in plan, plan
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_strict_load_rejects_bad_landings_whole(spark, folder):
    rows = {r.batch_seq: r for r in jobs.load_landings_strict(spark, folder).collect()}
    assert not rows[5].accepted and not rows[10].accepted
    assert all(rows[k].accepted for k in (1, 2, 3, 4))
    assert all(r.fact_rows == 0 and r.revenue is None for r in rows.values() if not r.accepted)


def test_cart_stream_equals_the_batch_load(spark, folder, facts_sql):
    got = rows_of_spark(jobs.incremental_cart_stream(spark, folder))
    assert got == facts_sql, diff(got, facts_sql)


def test_csv_and_jdbc_deliveries_read_back_unchanged(spark, folder):
    for report in (jobs.export_star_csv(spark, folder), jobs.export_star_jdbc(spark, folder)):
        rows = report.collect()
        assert sorted(r.table_name for r in rows) == ["dim_date", "dim_products", "dim_users", "fact_sales"]
        assert all(r.same for r in rows), rows


def test_set_aside_user_stream_keeps_every_bad_row_with_its_rules(spark):
    odd = data_dir("odd")
    got = rows_of_spark(jobs.stream_set_aside_users(spark, odd))
    want = rows_of_duck(duck(odd), star_sql.SET_ASIDE_USERS)
    assert got and got == want, diff(got, want)


def test_set_aside_product_stream_keeps_every_bad_row_with_its_rules(spark):
    odd = data_dir("odd")
    got = rows_of_spark(jobs.stream_set_aside_products(spark, odd))
    want = rows_of_duck(duck(odd), star_sql.SET_ASIDE_PRODUCTS)
    assert got and got == want, diff(got, want)
