"""Revenue reports over the sales view (each fact with its final labels).

Every report sums the stored ``total_price``, never price times quantity, in
exact decimals. Grouping keys keep labels exactly as stored: case, spaces and
nulls form their own groups. Ratios are doubles. Top-k lists rank with
``row_number()`` filtered to ``rank <= k``, which Spark turns into a per-task
group limit before the shuffle, so no group is ever sorted whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.schemas import SUM_MONEY
from starmart.storage import stored

SALES_SLICE_COLUMNS = ("sales_key", "user_id", "product_id", "full_date", "quantity", "total_price")


def revenue() -> Column:
    return F.sum("total_price").cast(SUM_MONEY).alias("revenue")


def units() -> Column:
    return F.sum("quantity").cast("long").alias("units")


def line_count() -> Column:
    return F.count(F.lit(1)).alias("line_count")


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def total_revenue(sales: DataFrame) -> DataFrame:
    """One row: revenue, units, line_count (revenue and units null without sales)."""
    return sales.agg(revenue(), units(), line_count())


def revenue_trend(sales: DataFrame) -> DataFrame:
    """Revenue and units for each day with sales."""
    return sales.groupBy("full_date").agg(revenue(), units())


def monthly_performance(sales: DataFrame) -> DataFrame:
    """Revenue, units and lines per calendar month."""
    return sales.groupBy("year", "month").agg(revenue(), units(), line_count())


def revenue_by_category(sales: DataFrame) -> DataFrame:
    """Revenue and units per product category, as stored."""
    return sales.groupBy("category").agg(revenue(), units())


def revenue_by_city(sales: DataFrame) -> DataFrame:
    """Revenue and units per buyer city, as stored."""
    return sales.groupBy("city").agg(revenue(), units())


def customer_purchase_distribution(sales: DataFrame) -> DataFrame:
    """Per buying customer: lines, units, revenue and share of all revenue."""
    per_user = stored(sales.groupBy("user_id", "username").agg(line_count(), units(), revenue()), "customers")
    # A one-row total: a bounded broadcast.
    joined = per_user.crossJoin(F.broadcast(per_user.agg(F.sum("revenue").alias("_total"))))
    return joined.withColumn("revenue_share", _ratio(F.col("revenue"), F.col("_total"))).drop("_total")


def revenue_seasonality(sales: DataFrame) -> DataFrame:
    """Per month of the year: years with sales in it, their revenue and its average per year."""
    monthly = monthly_performance(sales)
    return (
        monthly.groupBy("month")
        .agg(F.count(F.lit(1)).alias("year_count"), F.sum("revenue").cast(SUM_MONEY).alias("revenue"))
        .withColumn("avg_revenue", F.col("revenue").cast("double") / F.col("year_count"))
    )


def revenue_growth(sales: DataFrame) -> DataFrame:
    """Per month: revenue, the previous calendar month's revenue (null if none) and the growth."""
    monthly = monthly_performance(sales).withColumn("_m", F.col("year") * 12 + F.col("month"))
    # One row per month with sales: a small table, ordered in one task.
    prev = F.sum("revenue").over(Window.orderBy("_m").rangeBetween(-1, -1))
    return (
        monthly.withColumn("prev_revenue", prev.cast(SUM_MONEY))
        .withColumn("growth", _ratio(F.col("revenue"), F.col("prev_revenue")) - 1)
        .select("year", "month", "revenue", "prev_revenue", "growth")
    )


def _top(df: DataFrame, k: int, order: list[Column], by: list[str] | None = None) -> DataFrame:
    spec = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(spec)).where(F.col("rank") <= k)


def product_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy("product_id", "title").agg(units(), revenue())


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most units sold (ties by product id)."""
    ranked = _top(product_totals(sales), k, [F.desc("units"), F.asc("product_id")])
    return ranked.select("rank", "product_id", "title", "units", "revenue")


def top_products_by_revenue(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most revenue (ties by product id)."""
    ranked = _top(product_totals(sales), k, [F.desc("revenue"), F.asc("product_id")])
    return ranked.select("rank", "product_id", "title", "units", "revenue")


def customer_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy("user_id", "username", "city").agg(revenue())


def top_customers(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the most revenue (ties by user id)."""
    ranked = _top(customer_totals(sales), k, [F.desc("revenue"), F.asc("user_id")])
    return ranked.select("rank", "user_id", "username", "city", "revenue")


def slice_sales(
    sales: DataFrame,
    category: str = "kitchen",
    start: dt.date = dt.date(2024, 4, 1),
    end: dt.date = dt.date(2024, 6, 30),
) -> DataFrame:
    """Sales of one exact category between two days, both included."""
    return sales.where(
        (F.col("category") == F.lit(category)) & F.col("full_date").between(F.lit(start), F.lit(end))
    ).select(*SALES_SLICE_COLUMNS)


def revenue_by_category_month(sales: DataFrame) -> DataFrame:
    """Revenue and units per (year, month, category)."""
    return sales.groupBy("year", "month", "category").agg(revenue(), units())


def revenue_by_city_category(sales: DataFrame) -> DataFrame:
    """Revenue and units per (city, category)."""
    return sales.groupBy("city", "category").agg(revenue(), units())


def top_products_per_category(sales: DataFrame, k: int = 3) -> DataFrame:
    """The k best-earning products within each category."""
    per_product = sales.groupBy("category", "product_id", "title").agg(revenue())
    ranked = _top(per_product, k, [F.desc("revenue"), F.asc("product_id")], by=["category"])
    return ranked.select("category", "rank", "product_id", "title", "revenue")


def top_customers_per_city(sales: DataFrame, k: int = 3) -> DataFrame:
    """The k most valuable customers within each city."""
    ranked = _top(customer_totals(sales), k, [F.desc("revenue"), F.asc("user_id")], by=["city"])
    return ranked.select("city", "rank", "user_id", "username", "revenue")


def revenue_by_landing(facts: DataFrame) -> DataFrame:
    """Facts, units and revenue added by each landing."""
    return facts.groupBy("batch_id").agg(F.count(F.lit(1)).alias("fact_rows"), units(), revenue())


def buyers_per_month(sales: DataFrame) -> DataFrame:
    """Distinct buying customers per calendar month."""
    return sales.groupBy("year", "month").agg(F.count_distinct("user_id").alias("buyers"))


def approx_buyers_per_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct buyers per month from a HyperLogLog++ sketch (relative standard error ``rsd``)."""
    return sales.groupBy("year", "month").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("buyers")
    )


def approx_line_value_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of line value per category, from a quantile sketch."""
    q = F.percentile_approx("total_price", [0.5, 0.9], accuracy)
    return (
        sales.groupBy("category")
        .agg(q.alias("_q"))
        .select(
            "category",
            F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
        )
    )


def cumulative_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per day and its running total."""
    daily = revenue_trend(sales)
    # One row per day with sales: a small table, ordered in one task.
    running = F.sum("revenue").over(Window.orderBy("full_date").rowsBetween(Window.unboundedPreceding, 0))
    return daily.select("full_date", "revenue", running.cast(SUM_MONEY).alias("cumulative_revenue"))


def customer_monthly_revenue(sales: DataFrame) -> DataFrame:
    """Lines and revenue per (customer, year, month)."""
    return sales.groupBy("user_id", "year", "month").agg(line_count(), revenue())


def category_share_by_month(sales: DataFrame) -> DataFrame:
    """Each category's revenue and share of its month's revenue."""
    by_cat = revenue_by_category_month(sales).drop("units")
    # One row per month and category; the month's total comes from them, not from all sales again.
    month = F.sum("revenue").over(Window.partitionBy("year", "month"))
    return by_cat.withColumn("share", _ratio(F.col("revenue"), month))


def quantity_anomalies(facts: DataFrame) -> DataFrame:
    """Per landing: lines with zero and with negative quantity, and the negative lines' revenue."""
    neg = F.col("quantity") < 0
    return facts.groupBy("batch_id").agg(
        F.count(F.when(F.col("quantity") == 0, 1)).alias("zero_lines"),
        F.count(F.when(neg, 1)).alias("negative_lines"),
        F.coalesce(F.sum(F.when(neg, F.col("total_price"))), F.lit(0))
        .cast(SUM_MONEY)
        .alias("negative_revenue"),
    )


def late_sales(sales: DataFrame, year: int = 2024) -> DataFrame:
    """Per landing k (covering the k-th month from January of ``year``): facts dated before that month, and the oldest day."""
    late = F.col("full_date") < F.add_months(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.col("batch_id") - 1)
    return sales.groupBy("batch_id").agg(
        F.count(F.when(late, 1)).alias("late_lines"),
        F.coalesce(F.sum(F.when(late, F.col("total_price"))), F.lit(0)).cast(SUM_MONEY).alias("late_revenue"),
        F.min("full_date").alias("oldest_date"),
    )


def revenue_by_weekday(sales: DataFrame) -> DataFrame:
    """Revenue, units and lines per ISO day of the week (1 = Monday), the dashboard's weekly pattern."""
    weekday = ((F.dayofweek("full_date") + 5) % 7 + 1).alias("weekday")
    return sales.groupBy(weekday).agg(revenue(), units(), line_count())


def line_value_by_category(sales: DataFrame) -> DataFrame:
    """Per category: sales lines, revenue, and the mean, least, greatest and spread of a line's value.

    The mean is the exact decimal revenue over the line count, divided once as
    doubles; the spread is the sample standard deviation (null for one line).
    """
    per_category = sales.groupBy("category").agg(
        line_count(),
        revenue(),
        F.min("total_price").alias("min_line_value"),
        F.max("total_price").alias("max_line_value"),
        F.stddev_samp("total_price").alias("stddev_line_value"),
    )
    mean = _ratio(F.col("revenue"), F.col("line_count")).alias("mean_line_value")
    return per_category.select(
        "category", "line_count", "revenue", mean, "min_line_value", "max_line_value", "stddev_line_value"
    )


def average_order_value(kept_lines: DataFrame) -> DataFrame:
    """Per month: orders with at least one line, their revenue and its average per order."""
    orders = F.count_if(F.col("pos") == 0)  # every order has one first line
    monthly = kept_lines.groupBy(F.year("full_date").alias("year"), F.month("full_date").alias("month"))
    return monthly.agg(orders.alias("orders"), revenue()).withColumn(
        "avg_order_value", F.col("revenue").cast("double") / F.col("orders")
    ).select("year", "month", "orders", "revenue", "avg_order_value")


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Buyers by the month of their first purchase, and the share of them that buys again each later month."""
    month = (F.col("year") * 12 + F.col("month") - 1).alias("at")
    active = sales.select("user_id", month).distinct()
    since = active.withColumn("cohort", F.min("at").over(Window.partitionBy("user_id")))
    buyers = since.groupBy("cohort", (F.col("at") - F.col("cohort")).alias("months_since")).agg(F.count("*").alias("buyers"))
    # One row per pair of months; all of a cohort's users buy in its first month.
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort"))
    return buyers.select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        "buyers",
        (F.col("buyers") / everyone).alias("retention"),
    )


def products_bought_together(kept_carts: DataFrame) -> DataFrame:
    """Pairs of products that carts hold together, with their lift: how much more often than by chance."""
    held = kept_carts.where(F.size("products") > 0).select(F.array_sort(F.array_distinct("products.productId")).alias("ids"))
    single = held.select(F.explode("ids").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    # Each product in turn, then those after it, so that no row holds all pairs of a long cart.
    firsts = held.select("ids", F.posexplode("ids").alias("i", "product_a"))
    pairs = firsts.select("product_a", F.explode(F.slice("ids", F.col("i") + 2, F.size("ids"))).alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("carts"))
    a = single.select(F.col("product").alias("product_a"), F.col("n").alias("n_a"))
    b = single.select(F.col("product").alias("product_b"), F.col("n").alias("n_b"))
    counted = pairs.join(a, "product_a").join(b, "product_b").crossJoin(held.agg(F.count("*").alias("n")))
    lift = F.col("carts").cast("double") * F.col("n") / (F.col("n_a").cast("double") * F.col("n_b"))
    return counted.select("product_a", "product_b", "carts", lift.alias("lift"))
