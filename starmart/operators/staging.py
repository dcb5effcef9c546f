"""One landing staged for the load: users, catalogue, priced sales lines and dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import date_key, to_money
from starmart.operators.dimensions import latest_by_key
from starmart.plans.star import Star


def stage_users(star: Star, batch_seq: int) -> DataFrame:
    """One row per user id of the landing's kept rows: its last attributes, first ord and copies."""
    rows = star.kept_users.where(F.col("batch_seq") == batch_seq)
    return latest_by_key(rows, "user_id", ("email", "username", "city")).select(
        "user_id", "email", "username", "city", "first_ord", "copies"
    )


def stage_products(star: Star, batch_seq: int) -> DataFrame:
    """One row per product of the landing: last attributes, price in cents, and the sale price."""
    rows = star.kept_products.where(F.col("batch_seq") == batch_seq)
    latest = latest_by_key(rows, "product_id", ("title", "category", "price"))
    prices = star.prices.where(F.col("batch_seq") == batch_seq).select("product_id", "sale_price")
    return latest.join(prices, "product_id").select(
        "product_id",
        "title",
        "category",
        to_money(F.col("price")).alias("dim_price"),
        "sale_price",
        "first_ord",
    )


def stage_fact_sales(star: Star, batch_seq: int) -> DataFrame:
    """The landing's kept lines on natural keys, priced and rounded once."""
    return star.kept_lines.where(F.col("batch_seq") == batch_seq).select(
        "ord",
        F.col("pos").cast("int").alias("pos"),
        "user_id",
        "product_id",
        date_key(F.col("full_date")).alias("date_key"),
        "quantity",
        "total_price",
    )


def stage_dates(star: Star, batch_seq: int) -> DataFrame:
    """The landing's distinct kept-cart days, flagged when no earlier landing had them."""
    days = star.kept_carts.select("batch_seq", "full_date")
    here = days.where(F.col("batch_seq") == batch_seq).select("full_date").distinct()
    earlier = days.where(F.col("batch_seq") < batch_seq).select("full_date").distinct().withColumn("_seen", F.lit(True))
    d = F.col("full_date")
    return here.join(earlier, "full_date", "left").select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.col("_seen").isNull().alias("is_new"),
    )
