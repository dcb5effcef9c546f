"""The warehouse's rules for raw rows, checked landing by landing.

A row that breaks a rule is set aside with the rule's name; a cart that breaks
any rule is set aside whole. Each rule is a column expression, so checks run
inside whole-stage code generation, and a row's rules are one array column.

Users: ``null_id``, ``null_address``, ``too_long`` (email over 255, username or
city over 100 characters).
Products: ``null_id``, ``too_long`` (title over 255), ``price_overflow`` (the
price rounded half up to cents needs more than eight integer digits).
Carts: ``bad_date``, ``null_products``, ``null_line_field``,
``unknown_product`` (no kept row of that id in the same landing's catalogue),
``unpriced_product`` (that product's first kept row has no price),
``unknown_user`` (a non-empty cart whose buyer has no kept row in this or an
earlier landing) and ``total_overflow`` (price times quantity does not fit
money).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions import fits_money, full_date, is_iso_date, line_total, to_money

USERS = "raw_users"
PRODUCTS = "raw_products"
CARTS = "raw_carts"

USER_RULES = ("null_id", "null_address", "too_long")
PRODUCT_RULES = ("null_id", "too_long", "price_overflow")
CART_RULES = (
    "bad_date",
    "null_products",
    "null_line_field",
    "unknown_product",
    "unpriced_product",
    "unknown_user",
    "total_overflow",
)


def rule_array(*pairs: tuple[str, Column]) -> Column:
    """An array of the names whose condition is true (a null condition counts as false)."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]))


def _longer(c: Column, limit: int) -> Column:
    return F.coalesce(F.char_length(c) > limit, F.lit(False))


def user_rules(users: DataFrame) -> DataFrame:
    """Raw users with the natural key and attributes flattened and ``_rules`` added."""
    city = F.col("address.city")
    return users.select(
        F.col("id").alias("user_id"),
        "email",
        "username",
        city.alias("city"),
        "batch_seq",
        "ord",
        rule_array(
            ("null_id", F.col("id").isNull()),
            ("null_address", F.col("address").isNull()),
            (
                "too_long",
                _longer(F.col("email"), schemas.EMAIL_MAX)
                | _longer(F.col("username"), schemas.USERNAME_MAX)
                | _longer(city, schemas.CITY_MAX),
            ),
        ).alias("_rules"),
    )


def product_rules(products: DataFrame) -> DataFrame:
    """Raw catalogue rows with the natural key flattened and ``_rules`` added."""
    return products.select(
        F.col("id").alias("product_id"),
        "title",
        "category",
        "price",
        "batch_seq",
        "ord",
        rule_array(
            ("null_id", F.col("id").isNull()),
            ("too_long", _longer(F.col("title"), schemas.TITLE_MAX)),
            ("price_overflow", ~fits_money(F.col("price"))),
        ).alias("_rules"),
    )


def kept(checked: DataFrame) -> DataFrame:
    """Rows that break no rule."""
    return checked.where(F.size("_rules") == 0)


def explode_rules(checked: DataFrame, table_name: str) -> DataFrame:
    """One violation row per (row, rule): table_name, ord, batch_seq, rule."""
    return checked.where(F.size("_rules") > 0).select(
        F.lit(table_name).alias("table_name"),
        "ord",
        "batch_seq",
        F.explode("_rules").alias("rule"),
    )


def cart_frame(carts: DataFrame) -> DataFrame:
    """Carts with flat names, the parsed day and their cart-local rules in ``_crules``."""
    return carts.select(
        "ord",
        F.col("id").alias("cart_id"),
        "batch_seq",
        F.col("userId").alias("user_id"),
        F.col("date").alias("date_text"),
        full_date(F.col("date")).alias("full_date"),
        "products",
        rule_array(
            ("bad_date", ~is_iso_date(F.col("date"))),
            ("null_products", F.col("products").isNull()),
        ).alias("_crules"),
    )


def with_buyer_rule(carts: DataFrame, buyers: DataFrame) -> DataFrame:
    """Add ``unknown_user`` to ``_crules`` from an index of buyers.

    ``buyers`` has ``user_id`` and ``first_batch`` (the landing of the user's first
    kept row) plus any user attributes to carry along. A cart's buyer is known when
    that landing is not after the cart's. Empty or missing line lists never break it.
    """
    # One buyer may own a large share of all carts. Spark splits such a partition only where both
    # sides come straight from the join's own shuffle, hence the rebalance after the buyers' aggregate.
    joined = carts.join(buyers.hint("rebalance"), "user_id", "left")
    return _with_unknown_user(joined, F.coalesce(F.col("first_batch") <= F.col("batch_seq"), F.lit(False)))


def _with_unknown_user(carts: DataFrame, known: Column) -> DataFrame:
    has_lines = F.coalesce(F.size("products") >= 1, F.lit(False))
    return carts.withColumn(
        "_crules",
        F.when(has_lines & ~known, F.array_append("_crules", F.lit("unknown_user"))).otherwise(
            F.col("_crules")
        ),
    )


def unknown_buyers(carts: DataFrame, buyers: DataFrame) -> DataFrame:
    """The users with a non-empty cart from before their first kept row: user_id and that row's ``first_batch``, if any."""
    seen = carts.where(F.size("products") >= 1).groupBy("user_id").agg(F.min("batch_seq").alias("_seen"))
    known = F.coalesce(F.col("first_batch") <= F.col("_seen"), F.lit(False))
    return seen.join(buyers, "user_id", "left").where(~known).select("user_id", "first_batch")


def with_unknown_buyers(carts: DataFrame, unknown: DataFrame) -> DataFrame:
    """Add ``unknown_user`` to ``_crules`` as ``with_buyer_rule`` does, from the ``unknown_buyers`` of the carts alone."""
    joined = carts.join(unknown.withColumn("_unknown", F.lit(True)), "user_id", "left")
    in_time = F.coalesce(F.col("first_batch") <= F.col("batch_seq"), F.lit(False))
    known = F.col("user_id").isNotNull() & (F.col("_unknown").isNull() | in_time)
    return _with_unknown_user(joined, known).drop("_unknown", "first_batch")


def cart_lines(carts: DataFrame) -> DataFrame:
    """One row per cart line: the cart's other columns with ``pos``, ``product_id`` and ``quantity``."""
    return carts.select("*", F.posexplode("products").alias("pos", "_line")).select(
        *[c for c in carts.columns if c != "products"],
        "pos",
        F.col("_line.productId").alias("product_id"),
        F.col("_line.quantity").alias("quantity"),
    )


def _with_line_rules(lines: DataFrame, listed: Column, unlisted: Column) -> DataFrame:
    amount = line_total(F.col("sale_price"), F.col("quantity"))
    return lines.withColumn("total_price", to_money(amount)).withColumn(
        "_lrules",
        rule_array(
            ("null_line_field", F.col("product_id").isNull() | F.col("quantity").isNull()),
            ("unknown_product", unlisted),
            ("unpriced_product", listed & F.col("sale_price").isNull()),
            ("total_overflow", amount.isNotNull() & F.col("total_price").isNull()),
        ),
    )


def _priced(lines: DataFrame, prices: DataFrame) -> DataFrame:
    joined = lines.join(prices.withColumn("_listed", F.lit(True)), ["batch_seq", "product_id"], "left")
    return _with_line_rules(joined, F.col("_listed").isNotNull(), F.col("_listed").isNull())


def priced_lines(carts: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per cart line, priced from the same landing's catalogue, with its line rules.

    ``prices`` has ``batch_seq``, ``product_id``, ``sale_price`` (the first kept
    row's price) and any product attributes. Adds ``pos``, ``product_id``,
    ``quantity``, ``total_price`` and ``_lrules``.
    """
    return _priced(cart_lines(carts), prices).drop("_listed")


def faulty_products(carts: DataFrame, prices: DataFrame) -> DataFrame:
    """The products that a landing's carts hold but can't all buy: batch_seq, product_id, ``sale_price`` and ``_listed``.

    A total grows with its quantity, so a product's least and greatest quantity tell whether any total overflows.
    """
    held = cart_lines(carts.select("batch_seq", "products")).groupBy("batch_seq", "product_id")
    ends = held.agg(F.array(F.min("quantity"), F.max("quantity")).alias("_ends"))
    checked = _priced(ends.select("batch_seq", "product_id", F.explode("_ends").alias("quantity")), prices)
    faulty = checked.where(F.size("_lrules") > 0).select("batch_seq", "product_id", "sale_price", "_listed")
    return faulty.withColumn("_listed", F.col("_listed").isNotNull()).distinct()


def checked_lines(carts: DataFrame, faulty: DataFrame) -> DataFrame:
    """One row per cart line with the line rules of ``priced_lines``, from the ``faulty_products`` of the carts alone."""
    joined = cart_lines(carts).join(faulty, ["batch_seq", "product_id"], "left")
    listed = F.coalesce("_listed", F.lit(False))
    unlisted = F.coalesce(~F.col("_listed"), F.col("product_id").isNull())
    return _with_line_rules(joined, listed, unlisted).drop("_listed", "sale_price", "total_price")


def cart_violations(checked_carts: DataFrame, lines: DataFrame) -> DataFrame:
    """Violation rows of carts: their own rules plus, once per cart, those of any line."""
    own = explode_rules(checked_carts.withColumnRenamed("_crules", "_rules"), CARTS)
    from_lines = (
        lines.where(F.size("_lrules") > 0)
        .select(F.lit(CARTS).alias("table_name"), "ord", "batch_seq", F.explode("_lrules").alias("rule"))
        .distinct()
    )
    return own.unionByName(from_lines)


def bad_line_carts(lines: DataFrame) -> DataFrame:
    """The ``ord`` of every cart with at least one line breaking a rule."""
    return lines.where(F.size("_lrules") > 0).select("ord").distinct()
