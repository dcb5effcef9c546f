"""The whole star, computed from the raw landings in one Spark plan.

Landings load in order, but every rule of the load can be stated over all
landings at once: a buyer is known to a cart when the buyer's first kept row is
in the cart's landing or an earlier one; prices come from the cart's own
landing; dimension keys follow the first kept row. So the star after all
landings (or after landing k) is a set of joins and aggregations that Catalyst
plans as a whole, with no loop over landings. The landing-by-landing writer in
``starmart.plans.warehouse`` produces the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import date_key, line_total, to_money
from starmart.operators import checks
from starmart.operators.dimensions import (
    PRODUCT_ATTRS,
    USER_ATTRS,
    latest_by_key,
    price_list,
)
from starmart.operators.keys import number_elements, number_in_order
from starmart.sources.feeds import Feeds
from starmart.storage import side_by_side, stored

FACT_COLUMNS = ("sales_key", "batch_id", "user_key", "product_key", "date_key", "quantity", "total_price")
SALES_COLUMNS = (
    "sales_key",
    "batch_id",
    "user_id",
    "username",
    "city",
    "product_id",
    "title",
    "category",
    "full_date",
    "year",
    "month",
    "quantity",
    "total_price",
)


@dataclass(frozen=True)
class Star:
    """Lazily built tables of the star over a set of landings."""

    feeds: Feeds

    @cached_property
    def checked_users(self) -> DataFrame:
        return checks.user_rules(self.feeds.users)

    @cached_property
    def checked_products(self) -> DataFrame:
        return checks.product_rules(self.feeds.products)

    @cached_property
    def kept_users(self) -> DataFrame:
        return checks.kept(self.checked_users)

    @cached_property
    def kept_products(self) -> DataFrame:
        return checks.kept(self.checked_products)

    @cached_property
    def user_labels(self) -> DataFrame:
        """Per user id: its last kept attributes and first kept landing, without a surrogate key."""
        return latest_by_key(self.kept_users, "user_id", USER_ATTRS)

    @cached_property
    def product_labels(self) -> DataFrame:
        """Per product id: its last kept attributes (price in cents), without a surrogate key."""
        latest = latest_by_key(self.kept_products, "product_id", PRODUCT_ATTRS)
        return latest.withColumn("price", to_money(F.col("price")))

    @cached_property
    def users(self) -> DataFrame:
        """The user dimension with ``first_batch`` and ``first_ord``."""
        keyed = number_in_order(self.user_labels, "first_batch", "first_ord", out="user_key")
        return keyed.select("user_key", "user_id", *USER_ATTRS, "first_batch", "first_ord")

    @cached_property
    def products(self) -> DataFrame:
        """The product dimension with ``first_batch`` and ``first_ord``."""
        keyed = number_in_order(self.product_labels, "first_batch", "first_ord", out="product_key")
        return keyed.select("product_key", "product_id", *PRODUCT_ATTRS, "first_batch", "first_ord")

    @cached_property
    def dim_users(self) -> DataFrame:
        return self.users.select("user_key", "user_id", "email", "username", "city")

    @cached_property
    def dim_products(self) -> DataFrame:
        return self.products.select("product_key", "product_id", "title", "category", "price")

    @cached_property
    def prices(self) -> DataFrame:
        """Per landing and product: sale_price (first kept row), copies, first_ord."""
        return price_list(self.kept_products)

    @cached_property
    def unknown_buyers(self) -> DataFrame:
        """Users with carts from before their first kept row, written once."""
        buyers = self.user_labels.select("user_id", "first_batch")
        return stored(checks.unknown_buyers(checks.cart_frame(self.feeds.carts), buyers), "unknown-buyers")

    @cached_property
    def faulty_products(self) -> DataFrame:
        """Products that some carts hold but can't buy, written once."""
        prices = self.prices.select("batch_seq", "product_id", "sale_price")
        return stored(checks.faulty_products(self.feeds.carts, prices), "faulty-products")

    @cached_property
    def carts(self) -> DataFrame:
        """Carts with every cart-level rule in ``_crules``."""
        # Faults are few next to the carts. With their size known, Spark finds them without shuffling the carts.
        side_by_side(self.feeds.carts.sparkSession, lambda: self.unknown_buyers, lambda: self.faulty_products)
        return checks.with_unknown_buyers(checks.cart_frame(self.feeds.carts), self.unknown_buyers)

    @cached_property
    def lines(self) -> DataFrame:
        """Every cart line with its line rules, not yet priced."""
        return checks.checked_lines(self.carts, self.faulty_products)

    @cached_property
    def violations(self) -> DataFrame:
        """Every (table_name, ord, batch_seq, rule) broken, across all landings."""
        return (
            checks.explode_rules(self.checked_users, checks.USERS)
            .unionByName(checks.explode_rules(self.checked_products, checks.PRODUCTS))
            .unionByName(checks.cart_violations(self.carts, self.lines))
        )

    @cached_property
    def bad_line_carts(self) -> DataFrame:
        """The ``ord`` of carts that are set aside for their lines alone, written once."""
        return stored(checks.bad_line_carts(self.lines.where(F.size("_crules") == 0)), "bad-line-carts")

    @cached_property
    def kept_carts(self) -> DataFrame:
        """Carts the load keeps, empty ones included, with ``full_date``."""
        return self.carts.where(F.size("_crules") == 0).drop("_crules").join(self.bad_line_carts, "ord", "left_anti")

    @cached_property
    def kept_lines(self) -> DataFrame:
        """Lines of kept carts with their price and final labels, not numbered."""
        # Labels come last, so that only reports that show them pay for them.
        priced = self._with_titles(checks.cart_lines(self.kept_carts))
        return priced.join(self.user_labels.select("user_id", "username", "city").hint("rebalance"), "user_id", "left")

    def _numbered_lines(self, buyers: DataFrame | None = None) -> DataFrame:
        """Lines of kept carts with ``sales_key``, numbered by (landing, cart position, line position), not yet priced.

        They get the columns of ``buyers``, found by ``user_id``. Carts are numbered and meet their buyers
        before they are cut into lines, which are several times as many.
        """
        carts = self.kept_carts.where(F.size("products") > 0)
        carts = number_elements(carts, "batch_seq", "ord", "products", bounds=self.feeds.carts.select("batch_seq", "ord"))
        if buyers is not None:
            # One buyer may have a large share of all carts; the rebalance lets Spark split them.
            carts = carts.join(buyers.hint("rebalance"), "user_id")
        key = F.col("first_key") + F.col("pos") * F.col("key_step")
        return checks.cart_lines(carts).withColumn("sales_key", key).drop("first_key", "key_step")

    def _priced(self, lines: DataFrame, products: DataFrame, *keys: str) -> DataFrame:
        """Lines of kept carts with ``total_price`` and the other columns of ``products``, found by ``keys``."""
        catalogue = self.prices.select("batch_seq", "product_id", "sale_price").join(products, [*keys], "left")
        # One product may have a large share of all sales; the rebalance lets Spark split them.
        priced = lines.join(catalogue.hint("rebalance"), ["batch_seq", "product_id"])
        return priced.withColumn("total_price", to_money(line_total(F.col("sale_price"), F.col("quantity"))))

    def _with_titles(self, lines: DataFrame) -> DataFrame:
        return self._priced(lines, self.product_labels.select("product_id", "title", "category"), "product_id")

    @cached_property
    def keyed_lines(self) -> DataFrame:
        """Numbered kept lines with their price and the user and product surrogate keys."""
        lines = self._numbered_lines(self.users.select("user_id", "user_key"))
        return self._priced(lines, self.products.select("product_id", "product_key"), "product_id")

    @cached_property
    def facts(self) -> DataFrame:
        """The sales fact table."""
        return self.keyed_lines.select(
            "sales_key",
            F.col("batch_seq").alias("batch_id"),
            "user_key",
            "product_key",
            date_key(F.col("full_date")).alias("date_key"),
            "quantity",
            "total_price",
        )

    @cached_property
    def sales(self) -> DataFrame:
        """Each fact with its final user, product and date labels (``star_join``)."""
        lines = self._numbered_lines(self.user_labels.select("user_id", "username", "city"))
        return self._with_titles(lines).select("sales_key", *_sales_columns())

    @cached_property
    def sales_as_sold(self) -> DataFrame:
        """Each fact with the labels in force once its own landing had loaded."""
        last = lambda *attrs: F.max_by(F.struct(*attrs), "ord").alias("last")
        versions = self.kept_users.groupBy("user_id", F.col("batch_seq").alias("since")).agg(last("username", "city"))
        following = F.lead("since").over(Window.partitionBy("user_id").orderBy("since"))
        users = versions.select(F.col("user_id").alias("buyer"), "last.*", "since", following.alias("until"))
        # A sold product is always in its landing's own catalogue.
        catalogue = self.kept_products.groupBy("batch_seq", "product_id").agg(last("title", "category"))
        catalogue = catalogue.select("batch_seq", "product_id", "last.*")
        sold = self._priced(self._numbered_lines(), catalogue, "batch_seq", "product_id").withColumnRenamed("batch_seq", "batch_id")
        in_force = (F.col("batch_id") >= F.col("since")) & (F.col("until").isNull() | (F.col("batch_id") < F.col("until")))
        # One buyer may own a large share of all sales; the rebalance lets Spark split them.
        return (
            sold.join(users.hint("rebalance"), (F.col("user_id") == F.col("buyer")) & in_force)
            .select(
                "sales_key", "batch_id", "user_id", "username", "city", "product_id", "title", "category",
                "full_date", "quantity", "total_price",
            )
        )

    @cached_property
    def report_sales(self) -> DataFrame:
        """The sales view without ``sales_key``: aggregate reports need no numbering."""
        return self.kept_lines.select(*_sales_columns())

    @cached_property
    def dim_date(self) -> DataFrame:
        """One row per distinct day of a kept cart."""
        return date_rows(self.kept_carts.select("full_date").distinct())


def _sales_columns() -> list:
    return [
        F.col("batch_seq").alias("batch_id"),
        "user_id",
        "username",
        "city",
        "product_id",
        "title",
        "category",
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        "quantity",
        "total_price",
    ]


def date_rows(days: DataFrame) -> DataFrame:
    """Date dimension rows from a column ``full_date`` of distinct days."""
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
    )


def build_star(feeds: Feeds) -> Star:
    """The star over all landings in ``feeds`` (use ``feeds.up_to(k)`` for the state after landing k)."""
    return Star(feeds)
