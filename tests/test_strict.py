"""The all-or-nothing load on small made-up landings, checked against the rule written out by hand."""

from __future__ import annotations

import decimal

from starmart import schemas
from starmart.plans.warehouse import Warehouse
from starmart.sources.feeds import Feeds


def _feeds(spark):
    # Made-up landings: 1 clean; 2 registers user 20 but also holds a user row with a null id;
    # 3 sells to user 20 (known only through the rejected landing 2); 4 is clean.
    city = {"city": "Aston", "street": None, "number": None, "zipcode": None, "geolocation": None}
    users = [
        (10, "a@x", "ann", None, city, None, 1, 0),
        (20, "b@x", "bob", None, city, None, 2, 1),
        (None, "c@x", "cy", None, city, None, 2, 2),
        (30, "d@x", "dee", None, city, None, 4, 3),
    ]
    products = [
        (1, "lamp", decimal.Decimal("2.500000"), None, "home", None, None, k, 10 + k) for k in (1, 2, 3, 4)
    ]
    carts = [
        (100, 10, "2024-01-05T10:00:00Z", [(1, 2)], 1, 0),
        (101, 10, "2024-02-05", [(1, 1)], 2, 1),
        (102, 20, "2024-03-05", [(1, 3)], 3, 2),
        (103, 30, "2024-04-05", [(1, 4), (1, 4)], 4, 3),
        (104, 10, "2024-04-06", [], 4, 4),
    ]
    return Feeds(
        spark.createDataFrame(users, schemas.RAW_USERS),
        spark.createDataFrame(products, schemas.RAW_PRODUCTS),
        spark.createDataFrame(carts, schemas.RAW_CARTS),
    )


def test_rejected_landing_changes_nothing_and_blocks_its_users(spark, scratch_dir):
    feeds = _feeds(spark)
    warehouse = Warehouse(spark, scratch_dir)
    warehouse.create()
    rejected = {k: warehouse.load_strict(feeds, k) for k in (1, 2, 3, 4)}
    assert [k for k, r in rejected.items() if r is not None] == [2, 3]
    assert {(r.table_name, r.rule) for r in rejected[2].collect()} == {("raw_users", "null_id")}
    assert {(r.table_name, r.rule) for r in rejected[3].collect()} == {("raw_carts", "unknown_user")}
    assert warehouse.completed() == [0, 1, 4]
    facts = sorted((r.batch_id, r.sales_key, r.quantity, r.total_price) for r in warehouse.facts().collect())
    assert facts == [(1, 1, 2, decimal.Decimal("5.00")), (4, 2, 4, decimal.Decimal("10.00")), (4, 3, 4, decimal.Decimal("10.00"))]
    users = sorted((r.user_key, r.user_id) for r in warehouse.dimension("dim_users").collect())
    assert users == [(1, 10), (2, 30)]
    dates = sorted(r.date_key for r in warehouse.dimension("dim_date").collect())
    assert dates == [20240105, 20240405, 20240406]
