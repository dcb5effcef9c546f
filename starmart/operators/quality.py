"""Data-quality reports over the raw feeds and the checked landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators import checks


def violation_summary(violations: DataFrame) -> DataFrame:
    """Distinct raw rows per (landing, table, rule)."""
    return violations.groupBy("batch_seq", "table_name", "rule").agg(
        F.count_distinct("ord").alias("rows")
    )


def set_aside_carts(checked_carts: DataFrame, violations: DataFrame) -> DataFrame:
    """Each set-aside cart with its sorted distinct rules and its number of lines."""
    per_cart = (
        violations.where(F.col("table_name") == checks.CARTS)
        .groupBy("ord")
        .agg(F.array_sort(F.collect_set("rule")).alias("rules"))
    )
    return checked_carts.join(per_cart, "ord").select(
        "ord", "cart_id", "batch_seq", "user_id", "rules", F.size("products").cast("int").alias("line_count")
    )


def cart_lines(carts: DataFrame) -> DataFrame:
    """One row per line of every cart with a line list, before any check."""
    return carts.select(
        "ord",
        F.posexplode("products").alias("line_pos", "_l"),
        F.col("id").alias("cart_id"),
        "batch_seq",
        F.col("userId").alias("user_id"),
        F.col("date").alias("date_text"),
    ).select(
        "ord",
        F.col("line_pos").cast("int").alias("line_pos"),
        "cart_id",
        "batch_seq",
        "user_id",
        "date_text",
        F.col("_l.productId").alias("product_id"),
        F.col("_l.quantity").alias("quantity"),
    )


def redelivered_carts(carts: DataFrame) -> DataFrame:
    """Cart ids found in more than one row, and whether all copies are identical."""
    content = F.struct("userId", "date", "products")
    return (
        carts.groupBy(F.col("id").alias("cart_id"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("batch_seq").alias("first_batch"),
            F.max("batch_seq").alias("last_batch"),
            F.min(content).alias("_lo"),
            F.max(content).alias("_hi"),
        )
        .where(F.col("copies") > 1)
        .select("cart_id", "copies", "first_batch", "last_batch", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )


def repeated_cart_lines(carts: DataFrame) -> DataFrame:
    """Line values occurring two or more times in one cart, counted inside each row (no shuffle)."""
    complete = F.filter("products", lambda l: l["productId"].isNotNull() & l["quantity"].isNotNull())
    counted = F.transform(
        F.array_distinct(complete),
        lambda v: F.struct(v.alias("v"), F.size(F.filter("products", lambda l: l == v)).alias("times")),
    )
    repeated = F.filter(counted, lambda x: x["times"] >= 2)
    return carts.select("ord", F.col("id").alias("cart_id"), "batch_seq", F.explode(repeated).alias("_r")).select(
        "ord",
        "cart_id",
        "batch_seq",
        F.col("_r.v.productId").alias("product_id"),
        F.col("_r.v.quantity").alias("quantity"),
        F.col("_r.times").cast("long").alias("times"),
    )


def category_variants(kept_products: DataFrame) -> DataFrame:
    """Category labels that differ only in case or surrounding spaces."""
    per_variant = (
        kept_products.where(F.col("category").isNotNull())
        .groupBy(F.col("category").alias("variant"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized", F.lower(F.trim("variant")))
    )
    many = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return per_variant.withColumn("_n", many).where(F.col("_n") >= 2).select("normalized", "variant", "rows")


def product_price_changes(prices: DataFrame) -> DataFrame:
    """Per product and landing: the price where it differs from the product's previous listed landing."""
    w = Window.partitionBy("product_id").orderBy("batch_seq")
    return (
        prices.select(
            "product_id",
            "batch_seq",
            F.lag("sale_price").over(w).alias("old_price"),
            F.col("sale_price").alias("new_price"),
            F.row_number().over(w).alias("_n"),
        )
        .where((F.col("_n") > 1) & ~F.col("old_price").eqNullSafe(F.col("new_price")))
        .drop("_n")
    )


def feed_profile(df: DataFrame, table_name: str, lines: bool) -> DataFrame:
    """Rows, null ids and (for carts) the longest line list per landing of a raw feed."""
    max_lines = F.max(F.size("products")).cast("int") if lines else F.lit(None).cast("int")
    return df.groupBy("batch_seq").agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("null_ids"),
        max_lines.alias("max_lines"),
    ).select("table_name", "batch_seq", "row_count", "null_ids", "max_lines")
