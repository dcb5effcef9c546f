"""Carts that were set aside only because their buyer was unknown, loaded once the buyer has come.

A buyer may reach the users feed later than the first carts. Such carts wait in the
quarantine; this job turns the lines of those whose buyer is known by now into
facts, priced from the catalogue of the landing they came with. Facts and
dates recovered after landing N are stored under batch id -N, beside the
landing's own, and become visible with the completion row that is written last. So the
landings' facts stay as they are, and the next landing numbers its facts after
the recovered ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import date_key, full_date
from starmart.operators import checks
from starmart.operators.dimensions import price_list
from starmart.operators.keys import number_in_order
from starmart.plans.star import date_rows
from starmart.plans.warehouse import RECOVERED, Warehouse
from starmart.sources.feeds import Feeds
from starmart.storage import discard, stored


def _arrivals(warehouse: Warehouse) -> DataFrame:
    """(user_id, user_key, recovered_in): every known user and the landing that first brought them.

    Keys are given in the order of landings, so the landings' largest keys tell where a user came in.
    """
    log = sorted((r.max_user_key, r.batch_id) for r in warehouse.landings().where("batch_id > 0").collect())
    tops, ids = F.array(*[F.lit(top) for top, _ in log]), F.array(*[F.lit(batch) for _, batch in log])
    came = F.get(ids, F.size(F.filter(tops, lambda top: top < F.col("user_key"))))
    return warehouse.dimension("dim_users").select("user_id", "user_key", came.alias("recovered_in"))


def recover_carts(warehouse: Warehouse, feeds: Feeds) -> bool:
    """Load the waiting carts whose buyer has come; False if that was done since the latest landing."""
    done = warehouse.completed()
    latest = done[-1]
    if -latest in done:
        return False
    prior = warehouse.prior(latest)
    waiting = warehouse.set_aside(checks.CARTS).where(F.col("rules") == F.array(F.lit("unknown_user")))
    # One unknown buyer may have many carts; the rebalance lets Spark split them.
    carts = checks.cart_frame(waiting).join(_arrivals(warehouse).hint("rebalance"), "user_id")
    prices = price_list(checks.kept(checks.product_rules(feeds.products))).select("batch_seq", "product_id", "sale_price")
    lines = stored(checks.priced_lines(carts, prices.hint("rebalance")), "recovered-lines")
    numbered = number_in_order(lines, "batch_seq", "ord", ["pos"], out="sales_key", start=prior.max_sales_key)
    products = prior.dim_products.select("product_id", "product_key").hint("rebalance")
    day = full_date(F.col("date_text"))
    rows = numbered.join(products, "product_id").select(
        "ord", F.col("pos").alias("line_pos"), "cart_id", "batch_seq", "recovered_in", "user_id", "product_id",
        date_key(day).alias("date_key"), "quantity", "total_price", "sales_key", "user_key", "product_key",
    )
    rows.write.mode("overwrite").parquet(warehouse.path(RECOVERED, -latest))
    days = date_rows(lines.select(day.alias("full_date")).distinct()).join(prior.dim_date, "date_key", "left_anti")
    days.write.mode("overwrite").parquet(warehouse.path("dim_date", -latest))
    facts = warehouse.spark.read.parquet(warehouse.path(RECOVERED, -latest))
    fields = ["sales_key", "user_key", "product_key", "date_key", "quantity", "total_price"]
    warehouse.append_facts(facts.select(*fields), -latest, prior)
    discard(lines)
    return True
