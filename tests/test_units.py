"""Small hand-built inputs for the building blocks: keys, money, dates, CSV, fetch, roster fallback, reports."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from starmart.functions import date_key, full_date, line_total, to_money
from starmart.operators.keys import number_elements, number_in_order
from starmart.operators.reports import late_sales, line_value_by_category, products_bought_together
from starmart.plans.star import Star
from starmart.sources import  roster
from starmart.sources.feeds import Feeds
from starmart import jobs, schemas


def test_keys_equal_a_global_row_number_whatever_the_partitioning(spark):
    rows = [(b, o, p) for b in (1, 2, 3) for o in range(0, 3000, 7) for p in range(b)]
    df = spark.createDataFrame(rows, "b int, o long, p int").repartition(5)
    keyed = number_in_order(df, "b", "o", ["p"], out="k", start=100, rows_per_bucket=64)
    want = df.withColumn("k", 100 + F.row_number().over(Window.orderBy("b", "o", "p")))
    assert sorted(keyed.collect()) == sorted(want.select("b", "o", "p", F.col("k").cast("long")).collect())


def test_money_multiplies_exactly_then_rounds_half_up_once(spark):
    df = spark.createDataFrame(
        [(decimal.Decimal("0.125"), 4), (decimal.Decimal("0.145"), 3), (decimal.Decimal("-0.125"), 1),
         (decimal.Decimal("99999999.995"), 1)],
        "price decimal(18,6), quantity int",
    )
    got = [r[0] for r in df.select(to_money(line_total(F.col("price"), F.col("quantity")))).collect()]
    assert got == [decimal.Decimal("0.50"), decimal.Decimal("0.44"), decimal.Decimal("-0.13"), None]


def test_cart_day_is_the_text_prefix_whatever_the_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    texts = ["2024-02-29T23:30:00-05:00", "2024-03-05", "2024-02-30", "2024-5-3", "10/11/2024", "2024-13-01", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.d, r.k) for r in df.select(full_date(F.col("t")).alias("d")).select("d", date_key(F.col("d")).alias("k")).collect()]
    spark.conf.unset("spark.sql.session.timeZone")
    assert got == [(dt.date(2024, 2, 29), 20240229), (dt.date(2024, 3, 5), 20240305)] + [(None, None)] * 5


def test_roster_fallback_replaces_the_whole_envelope(spark):
    # Made-up roster fetches.
    fetches = [
        (1, 200, '{"message": "success", "number": 9, "people": [{"craft": "A", "name": "x"}, {"craft": "B"}]}'),
        (2, 200, '{"message": "success", "number": 0, "people": []}'),
        (3, 503, "<html>"),
        (4, 200, '{"message": "success", "number": null, "people": []}'),
        (5, 200, '{"message": "success", "number": 1'),
    ]
    responses = spark.createDataFrame(
        [(s, dt.datetime(2024, 1, 1), st, b) for s, st, b in fetches], "seq long, fetched_at timestamp_ntz, status int, body string"
    )
    crew = spark.createDataFrame([("p", "C"), ("q", "C"), ("r", "D")], "name string, craft string")
    env = {r.seq: (r.used_fallback, r.number, r.people_count) for r in roster.with_fallback(responses, crew).collect()}
    assert env == {1: (False, 9, 2), 2: (False, 0, 0), 3: (True, 3, 3), 4: (True, 3, 3), 5: (True, 3, 3)}
    messages = roster.messages(roster.people(responses, crew)).where("seq = 1").orderBy("name").collect()
    assert [m.message for m in messages] == [
        "null is currently in space flying on the B! Hello! :)",
        "x is currently in space flying on the A! Hello! :)",
    ]


def test_line_value_spread_equals_a_brute_force_per_category(spark):
    values = {
        "toys": ["10.00", "10.00", "-2.50", "0.00", "99999999.99"],
        "Toys": ["3.33"],
        None: ["1.10", "2.20"],
        " toys": ["7.77", "7.77", "7.77"],
    }
    rows = [(c, decimal.Decimal(v)) for c, vs in values.items() for v in vs]
    sales = spark.createDataFrame(rows, "category string, total_price decimal(10,2)").repartition(3)
    got = {r.category: r for r in line_value_by_category(sales).collect()}
    assert set(got) == set(values)
    for category, vs in values.items():
        xs = [decimal.Decimal(v) for v in vs]
        r = got[category]
        assert (r.line_count, r.revenue, r.min_line_value, r.max_line_value) == (len(xs), sum(xs), min(xs), max(xs))
        assert abs(r.mean_line_value - float(sum(xs)) / len(xs)) <= 1e-9 * max(1.0, abs(r.mean_line_value))
        if len(xs) == 1:
            assert r.stddev_line_value is None
        else:
            want = statistics.stdev(float(x) for x in xs)
            assert abs(r.stddev_line_value - want) <= 1e-9 * max(1.0, want)


def test_text_after_a_roster_envelope_fires_the_fallback(spark):
    # Made-up rosters.
    envelope = json.dumps({"message": "success", "number": 1, "people": [{"craft": "Kite", "name": "Ann"}]})
    rows = [(i, dt.datetime(2024, 1, 1), 200, body) for i, body in enumerate([envelope, envelope + " x", envelope + envelope])]
    found = roster.envelopes(spark.createDataFrame(rows, "seq long, fetched_at timestamp_ntz, status int, body string"))
    assert {r.seq: r.used_fallback for r in found.collect()} == {0: False, 1: True, 2: True}


def test_empty_feeds_give_an_empty_star(spark, scratch_dir):
    for name, schema in (("raw_users", schemas.RAW_USERS), ("raw_products", schemas.RAW_PRODUCTS), ("raw_carts", schemas.RAW_CARTS)):
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (jobs.build_dim_users, jobs.build_dim_products, jobs.load_landings, jobs.recover_set_aside_carts):
        assert job(spark, scratch_dir).count() == 0


def test_long_carts_pair_their_products(spark):
    carts = spark.createDataFrame([([(p, 1) for p in range(1500)],), ([(3, 1), (1, 1), (3, 2)],), ([],)], "products array<struct<productId: bigint, quantity: int>>")
    pairs = products_bought_together(carts)
    assert pairs.count() == 1500 * 1499 // 2
    assert [(r.product_a, r.product_b, r.lift) for r in pairs.where("carts > 1").collect()] == [(1, 3, 1.0)]


def test_a_thirteenth_landing_covers_the_next_january(spark):
    sales = [(13, dt.date(2024, 12, 31), decimal.Decimal("2.00")), (13, dt.date(2025, 1, 1), decimal.Decimal("3.00")), (1, dt.date(2023, 12, 31), decimal.Decimal("5.00"))]
    found = late_sales(spark.createDataFrame(sales, "batch_id int, full_date date, total_price decimal(10,2)")).collect()
    assert {r.batch_id: (r.late_lines, r.late_revenue) for r in found} == {13: (1, decimal.Decimal("2.00")), 1: (1, decimal.Decimal("5.00"))}


@pytest.mark.parametrize("report", [jobs.category_share_by_month, jobs.customer_monthly_revenue, jobs.late_sales, jobs.average_order_value])
def test_reports_read_and_price_the_carts_once(spark, report):
    plan = report(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation [" in line and "userId#" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize("report", [jobs.monthly_performance, jobs.late_sales, jobs.top_products_by_revenue, jobs.average_order_value])
def test_reports_that_show_no_buyer_do_not_join_the_buyers(spark, report):
    plan = report(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Relation [" in line and "address#" in line]


def test_each_fault_sets_its_whole_cart_aside(spark):
    price = lambda p: None if p is None else decimal.Decimal(p)
    # Made-up landings of a small shop; product 3 costs so much that two of it don't fit.
    users = [(1, "a", "ann", ("x",), 1, 1), (2, "b", "bo", ("y",), 2, 2)]
    products = [(1, "cup", price("1.255"), "c", 1, 1), (2, "pot", None, "c", 1, 2), (3, "car", price("99999999"), "d", 1, 3), (1, "cup", price("2"), "c", 2, 4)]
    carts = {
        1: (1, 1, [(1, 2), (3, 1)]), 2: (1, 1, [(1, 1), (2, 1)]), 3: (1, 1, [(1, 1), (3, 2)]), 4: (1, 1, [(3, -2)]), 5: (1, 2, [(1, 1)]),
        6: (2, 2, [(1, 1)]), 7: (1, None, []), 8: (1, None, [(1, 1)]), 9: (1, 1, [(9, 1)]), 10: (1, 1, [(None, 1)]), 11: (1, 1, [(1, None)]),
        12: (2, 1, [(3, 1), (1, 1)]), 13: (1, 9, [(2, 1)]), 14: (1, 1, None),
    }
    rows = [(i, user, "2024-01-02", lines, landing, i) for i, (landing, user, lines) in carts.items()]
    star = Star(Feeds(
        spark.createDataFrame(users, "id long, email string, username string, address struct<city: string>, batch_seq int, ord long"),
        spark.createDataFrame(products, "id long, title string, price decimal(18,6), category string, batch_seq int, ord long"),
        spark.createDataFrame(rows, "id long, userId long, date string, products array<struct<productId: long, quantity: int>>, batch_seq int, ord long"),
    ))
    broken = {(r.ord, r.rule) for r in star.violations.where("table_name = 'raw_carts'").collect()}
    assert broken == {
        (2, "unpriced_product"), (3, "total_overflow"), (4, "total_overflow"), (5, "unknown_user"), (8, "unknown_user"), (9, "unknown_product"),
        (10, "null_line_field"), (10, "unknown_product"), (11, "null_line_field"), (12, "unknown_product"), (13, "unknown_user"), (13, "unpriced_product"),
        (14, "null_products"),
    }
    assert {r.ord for r in star.kept_carts.collect()} == {1, 6, 7}
    sold = {(r.sales_key, r.username, r.title, str(r.total_price)) for r in star.sales.collect()}
    assert sold == {(1, "ann", "cup", "2.51"), (2, "ann", "car", "99999999.00"), (3, "bo", "cup", "2.00")}


def test_list_elements_get_the_keys_of_their_own_rows(spark):
    rows = [(b, o, list(range(o % 5))) for b in (1, 2) for o in range(0, 900, 7)]
    rows += [r for r in rows if r[1] % 3 == 0]  # copies
    df = spark.createDataFrame(rows, "b int, o long, parts array<int>").repartition(5)
    keys = number_elements(df, "b", "o", "parts", rows_per_bucket=16)
    keyed = keys.select("b", "o", F.posexplode("parts").alias("i", "part"), "first_key", "key_step")
    got = keyed.select("b", "o", "part", (F.col("first_key") + F.col("i") * F.col("key_step")).alias("k"))
    want = number_in_order(df.select("b", "o", F.explode("parts").alias("part")), "b", "o", ["part"], out="k")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select("b", "o", "part", "k").collect()))


def test_carts_meet_their_buyers_before_they_are_cut_into_lines(spark):
    plan = jobs.star_of(spark, data_dir("sf0.001")).facts._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = lambda text: min(len(line) - len(line.lstrip(" :+-")) for line in plan if text in line)
    assert depth("Generate posexplode(products") < depth("Window [")
    assert depth("Generate posexplode(products") < depth("(user_id")
