"""User and product dimensions: last attributes per natural key, sale prices and change counts.

Within and across landings the last kept row by ``(batch_seq, ord)`` sets the
attributes, nulls included, while the id's first kept row fixes the order in
which its surrogate key is given (``starmart.operators.keys``). Both follow
from one aggregation per id, so the final dimension, or the dimension as of any
landing, is one pass over the kept rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


USER_ATTRS = ("email", "username", "city")
PRODUCT_ATTRS = ("title", "category", "price")


def latest_by_key(kept_rows: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """One row per ``key``: attributes of its last row by (batch_seq, ord), and its first row's position."""
    order = F.struct("batch_seq", "ord")
    last = F.max_by(F.struct(*attrs), order)
    first = F.min(order)
    return (
        kept_rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(last.alias("_last"), first.alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select(
            key,
            *[F.col(f"_last.{a}").alias(a) for a in attrs],
            F.col("_first.batch_seq").alias("first_batch"),
            F.col("_first.ord").alias("first_ord"),
            "copies",
        )
    )


def price_list(kept_products: DataFrame) -> DataFrame:
    """Per landing and product: the unrounded price of its first kept row, and its number of kept rows."""
    return (
        kept_products.where(F.col("product_id").isNotNull())
        .groupBy("batch_seq", "product_id")
        .agg(
            F.min_by("price", "ord").alias("sale_price"),
            F.count(F.lit(1)).alias("copies"),
            F.min("ord").alias("first_ord"),
        )
    )


def changes_per_landing(
    kept_rows: DataFrame, key: str, attrs: Sequence[str], new_name: str, changed_name: str
) -> DataFrame:
    """Per landing: kept rows, ids first kept in it, and earlier ids whose attributes it changes.

    The dimension before landing k holds, for each id, its last row of the latest
    earlier landing with kept rows, so comparing each landing's last row with the
    previous one per id (a window over at most one row per landing) gives the change.
    """
    per_landing = (
        kept_rows.where(F.col(key).isNotNull())
        .groupBy(key, "batch_seq")
        .agg(F.max_by(F.struct(*attrs), "ord").alias("_after"))
    )
    prev = F.lag("_after").over(Window.partitionBy(key).orderBy("batch_seq"))
    flagged = per_landing.withColumn("_before", prev).select(
        "batch_seq",
        F.col("_before").isNull().alias("_new"),
        (F.col("_before").isNotNull() & ~F.col("_after").eqNullSafe(F.col("_before"))).alias("_changed"),
    )
    counts = flagged.groupBy("batch_seq").agg(
        F.sum(F.col("_new").cast("long")).alias(new_name),
        F.sum(F.col("_changed").cast("long")).alias(changed_name),
    )
    rows = kept_rows.groupBy("batch_seq").agg(F.count(F.lit(1)).alias("kept_rows"))
    return rows.join(counts, "batch_seq", "left").select(
        "batch_seq",
        "kept_rows",
        F.coalesce(new_name, F.lit(0).cast("long")).alias(new_name),
        F.coalesce(changed_name, F.lit(0).cast("long")).alias(changed_name),
    )


def snapshot_history(
    kept_rows: DataFrame, keys: DataFrame, key: str, attrs: Sequence[str], last_landing: int
) -> DataFrame:
    """The dimension as it stood after every landing, one job: rows tagged ``snapshot``.

    Each id's last row of each landing holds from that landing until the id's
    next landing with rows (a window over at most one row per landing and id),
    so it is repeated once per landing it stays current; ``keys`` gives each
    id's surrogate key, which never changes.
    """
    per_landing = (
        kept_rows.where(F.col(key).isNotNull())
        .groupBy(key, "batch_seq")
        .agg(F.max_by(F.struct(*attrs), "ord").alias("_row"))
    )
    nxt = F.lead("batch_seq").over(Window.partitionBy(key).orderBy("batch_seq"))
    until = F.coalesce(nxt - 1, F.lit(last_landing))
    return (
        per_landing.withColumn("_until", until)
        .withColumn("snapshot", F.explode(F.sequence(F.col("batch_seq"), F.col("_until"))))
        .join(keys, key)
        .select("snapshot", *keys.columns, *[F.col(f"_row.{a}").alias(a) for a in attrs])
    )
