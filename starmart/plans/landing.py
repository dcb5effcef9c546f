"""One landing loaded onto the star left by the earlier landings.

This is the unit of work of every writer: the batch writer, the single-landing
run, the strict loader and the streaming loaders. Given the previous
dimensions and the largest keys already given, it checks the landing, merges
its users and products into the dimensions (type-1 upserts that keep existing
keys), inserts unseen dates and numbers the new facts after the existing ones.
All outputs are lazy DataFrames; the caller decides what to write and when.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions import date_key, full_date, to_money
from starmart.operators import checks
from starmart.operators.dimensions import PRODUCT_ATTRS, USER_ATTRS, latest_by_key, price_list
from starmart.operators.keys import number_in_order
from starmart.plans.star import date_rows
from starmart.sources.feeds import Feeds
from starmart.storage import discard, side_by_side, stored


@dataclass(frozen=True)
class Prior:
    """The star before a landing: dimensions and the largest keys given so far."""

    dim_users: DataFrame
    dim_products: DataFrame
    dim_date: DataFrame
    max_user_key: int
    max_product_key: int
    max_sales_key: int


def upsert(
    target: DataFrame, staged: DataFrame, key: str, attrs: tuple[str, ...], key_col: str, max_key: int, batch: int
) -> DataFrame:
    """Type-1 upsert: staged rows overwrite the attributes of their key, nulls included; new keys follow ``max_key``.

    ``staged`` has one row per ``key`` with ``attrs`` and ``first_ord``. Existing
    rows keep their surrogate key; new ones are numbered in ``first_ord`` order.
    """
    incoming = staged.select(key, *[F.col(a).alias(f"_new_{a}") for a in attrs], F.lit(True).alias("_hit"))
    merged = target.join(incoming, key, "left").select(
        key_col,
        key,
        *[F.when(F.col("_hit"), F.col(f"_new_{a}")).otherwise(F.col(a)).alias(a) for a in attrs],
    )
    fresh = staged.join(target.select(key), key, "left_anti").withColumn("_batch", F.lit(batch))
    numbered = number_in_order(fresh, "_batch", "first_ord", out=key_col, start=max_key)
    return merged.unionByName(numbered.select(key_col, key, *attrs))


@dataclass(frozen=True)
class LandingLoad:
    """Landing ``batch`` of ``feeds`` checked and merged onto ``prior``.

    With ``store`` the staged users and products and the checked carts and lines are written once to the
    session's checkpoint folder, so the quarantine, the dimensions and the facts
    all read them instead of recomputing the joins, and a lost executor
    recomputes nothing that came before. ``discard`` removes them after the load.
    """

    feeds: Feeds
    prior: Prior
    batch: int
    store: bool = False
    tables: list[DataFrame] = field(default_factory=list)

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        if not self.store:
            return df
        self.tables.append(stored(df, name))
        return self.tables[-1]

    def check(self) -> DataFrame:
        """The landing's lines, once all of it is staged and checked."""
        side_by_side(self.feeds.users.sparkSession, lambda: self.staged_users, lambda: self.staged_products)
        return self.lines

    def discard(self) -> None:
        """Remove what ``store`` wrote."""
        discard(*self.tables)
        self.tables.clear()

    @cached_property
    def checked_users(self) -> DataFrame:
        return checks.user_rules(self.feeds.users)

    @cached_property
    def checked_products(self) -> DataFrame:
        return checks.product_rules(self.feeds.products)

    @cached_property
    def staged_users(self) -> DataFrame:
        return self._keep(latest_by_key(checks.kept(self.checked_users), "user_id", USER_ATTRS), "staged-users")

    @cached_property
    def staged_products(self) -> DataFrame:
        latest = latest_by_key(checks.kept(self.checked_products), "product_id", PRODUCT_ATTRS)
        return self._keep(latest.withColumn("price", to_money(F.col("price"))), "staged-products")

    @cached_property
    def dim_users(self) -> DataFrame:
        return upsert(
            self.prior.dim_users, self.staged_users, "user_id", USER_ATTRS, "user_key",
            self.prior.max_user_key, self.batch,
        )

    @cached_property
    def dim_products(self) -> DataFrame:
        return upsert(
            self.prior.dim_products, self.staged_products, "product_id", PRODUCT_ATTRS, "product_key",
            self.prior.max_product_key, self.batch,
        )

    @cached_property
    def carts(self) -> DataFrame:
        """The landing's carts with their cart rules; buyers are users kept now or earlier."""
        known = (
            self.prior.dim_users.select("user_id")
            .unionByName(self.staged_users.select("user_id"))
            .distinct()
            .withColumn("first_batch", F.lit(self.batch))
        )
        frame = checks.cart_frame(self.feeds.carts).withColumn("batch_seq", F.lit(self.batch))
        return self._keep(checks.with_buyer_rule(frame, known), "checked-carts")

    @cached_property
    def lines(self) -> DataFrame:
        """Every line of the landing's carts, priced from its own catalogue, with line rules."""
        prices = price_list(checks.kept(self.checked_products)).select(
            F.lit(self.batch).alias("batch_seq"), "product_id", "sale_price"
        )
        return self._keep(checks.priced_lines(self.carts, prices), "checked-lines")

    @cached_property
    def violations(self) -> DataFrame:
        return (
            checks.explode_rules(self.checked_users, checks.USERS)
            .unionByName(checks.explode_rules(self.checked_products, checks.PRODUCTS))
            .unionByName(checks.cart_violations(self.carts, self.lines))
        )

    @cached_property
    def kept_carts(self) -> DataFrame:
        return (
            self.carts.where(F.size("_crules") == 0)
            .join(checks.bad_line_carts(self.lines), "ord", "left_anti")
            .withColumn("full_date", full_date(F.col("date_text")))
        )

    @cached_property
    def dim_date(self) -> DataFrame:
        days = date_rows(self.kept_carts.select("full_date").distinct())
        return self.prior.dim_date.unionByName(days.join(self.prior.dim_date.select("date_key"), "date_key", "left_anti"))

    def facts(self, dim_users: DataFrame | None = None, dim_products: DataFrame | None = None) -> DataFrame:
        """Lines of kept carts with surrogate keys from the merged dimensions, numbered after the prior facts."""
        users = (self.dim_users if dim_users is None else dim_users).select("user_id", "user_key")
        products = (self.dim_products if dim_products is None else dim_products).select("product_id", "product_key")
        kept = self.lines.where(F.size("_crules") == 0).join(checks.bad_line_carts(self.lines), "ord", "left_anti")
        numbered = number_in_order(
            kept, "batch_seq", "ord", ["pos"], out="sales_key", start=self.prior.max_sales_key,
            bounds=self.feeds.carts.select(F.lit(self.batch).alias("batch_seq"), "ord"),
        )
        # One buyer or product may have a large share of all sales; the rebalance lets Spark split them.
        keyed = numbered.join(users.hint("rebalance"), "user_id").join(products.hint("rebalance"), "product_id")
        return keyed.select(
            "sales_key",
            F.col("batch_seq").cast("int").alias("batch_id"),
            "user_key",
            "product_key",
            date_key(full_date(F.col("date_text"))).alias("date_key"),
            "quantity",
            F.col("total_price").cast(schemas.MONEY).alias("total_price"),
        )
