"""Named jobs of the warehouse, each a function of (spark, folder) returning a DataFrame.

``folder`` holds the raw feeds (``raw_users``, ``raw_products``, ``raw_carts``)
and the stored responses as Parquet tables. Jobs that only read return lazy
DataFrames; jobs that load or export write under the session's checkpoint
folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import checks, quality, reports, staging
from starmart.operators.dimensions import PRODUCT_ATTRS, USER_ATTRS, changes_per_landing, snapshot_history
from starmart.functions import date_key, to_money
from starmart.plans.delivery import ReportingCopy
from starmart.plans.recovery import recover_carts
from starmart.plans.star import Star, build_star
from starmart.plans.warehouse import Warehouse, landing_ids, load_all, refresh, sales_view
from starmart.storage import scratch_folder, stored
from starmart import schemas
from starmart.sources import api, exports, roster
from starmart.sources.feeds import Feeds, read_feeds, table_path
from starmart.streaming.loader import (
    FEED_SCHEMAS,
    BuyerSketches,
    CategoryRevenue,
    DailyRevenue,
    DerivedTable,
    StreamLoader,
    WaitingCarts,
    land_in_order,
)

# Landing used by the single-landing staging jobs, and the snapshot landing of the as-of jobs.
STAGED_LANDING = 5
AS_OF_LANDING = 6


def star_of(spark: SparkSession, folder: str) -> Star:
    """The star over every landing in ``folder``."""
    return build_star(read_feeds(spark, folder))


# Checks and set-aside rows.
def landing_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule each raw row breaks, written as a quarantine table per landing and read back.

    Beside the violations, the offending raw rows of each feed are kept with
    their sorted rules, partitioned by landing, for review and repair.
    """
    feeds = read_feeds(spark, folder)
    out = scratch_folder(spark, "quarantine")
    build_star(feeds).violations.write.partitionBy("batch_seq").parquet(f"{out}/violations")
    stored = spark.read.schema(schemas.VIOLATIONS).parquet(f"{out}/violations")
    for name, raw in (("raw_users", feeds.users), ("raw_products", feeds.products), ("raw_carts", feeds.carts)):
        rules = (
            stored.where(F.col("table_name") == name)
            .groupBy("ord")
            .agg(F.array_sort(F.collect_set("rule")).alias("rules"))
        )
        raw.join(rules, "ord").write.partitionBy("batch_seq").parquet(f"{out}/set_aside_{name}")
    return stored.select("table_name", "ord", "batch_seq", "rule")


def violation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each rule per landing and table."""
    return quality.violation_summary(star_of(spark, folder).violations)


def set_aside_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Carts the load sets aside, with all their rules."""
    star = star_of(spark, folder)
    return quality.set_aside_carts(star.carts, star.violations)


# Dimensions and facts.
def dimension_snapshots(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Write a full snapshot of a dimension per landing and return them, partitioned by ``snapshot``."""
    feeds = read_feeds(spark, folder)
    star = build_star(feeds)
    if table == "dim_users":
        kept, keys, key, attrs = star.kept_users, star.dim_users.select("user_key", "user_id"), "user_id", USER_ATTRS
    else:
        kept = star.kept_products.withColumn("price", to_money(F.col("price")))
        keys, key, attrs = star.dim_products.select("product_key", "product_id"), "product_id", PRODUCT_ATTRS
    out = f"{scratch_folder(spark, table)}/{table}"
    history = snapshot_history(kept, keys, key, attrs, max(landing_ids(feeds), default=0))
    history.write.partitionBy("snapshot").parquet(out)
    return spark.read.schema(schemas.StructType([*schemas.STAR_TABLES[table], schemas.StructField("snapshot", schemas.IntegerType())])).parquet(out)


def _as_of(spark: SparkSession, folder: str, table: str, k: int | None) -> DataFrame:
    snapshots = dimension_snapshots(spark, folder, table)
    if k is None:
        k = snapshots.agg(F.max("snapshot")).first()[0]
    return snapshots.where(F.col("snapshot") == k).select(*schemas.STAR_TABLES[table].fieldNames())


def build_dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """The user dimension after all landings, read from its snapshot of the last landing."""
    return _as_of(spark, folder, "dim_users", None)


def build_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension after all landings, read from its snapshot of the last landing."""
    return _as_of(spark, folder, "dim_products", None)


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The date dimension: days of kept carts."""
    return star_of(spark, folder).dim_date


def dim_users_as_of_landing(spark: SparkSession, folder: str, k: int = AS_OF_LANDING) -> DataFrame:
    """The user dimension as it stood after landing k, read from the kept snapshots."""
    return _as_of(spark, folder, "dim_users", k)


def dim_products_as_of_landing(spark: SparkSession, folder: str, k: int = AS_OF_LANDING) -> DataFrame:
    """The product dimension as it stood after landing k, read from the kept snapshots."""
    return _as_of(spark, folder, "dim_products", k)


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact with its final user, product and date labels."""
    return star_of(spark, folder).sales


def user_changes_per_landing(spark: SparkSession, folder: str) -> DataFrame:
    """New and changed users per landing."""
    kept = star_of(spark, folder).kept_users
    return changes_per_landing(kept, "user_id", ("email", "username", "city"), "new_users", "changed_users")


def product_changes_per_landing(spark: SparkSession, folder: str) -> DataFrame:
    """New and changed products per landing (price compared in cents)."""
    kept = star_of(spark, folder).kept_products.withColumn("price", to_money(F.col("price")))
    return changes_per_landing(
        kept, "product_id", ("title", "category", "price"), "new_products", "changed_products"
    )


# Staging of one landing.
def stage_users(spark: SparkSession, folder: str, k: int = STAGED_LANDING) -> DataFrame:
    """Landing k's users, one row per id."""
    return staging.stage_users(star_of(spark, folder), k)


def stage_products(spark: SparkSession, folder: str, k: int = STAGED_LANDING) -> DataFrame:
    """Landing k's catalogue, one row per product with its sale price."""
    return staging.stage_products(star_of(spark, folder), k)


def stage_fact_sales(spark: SparkSession, folder: str, k: int = STAGED_LANDING) -> DataFrame:
    """Landing k's priced lines on natural keys, from its own carts and catalogue and the users known by then."""
    feeds = read_feeds(spark, folder)
    one = feeds.landing(k)
    return staging.stage_fact_sales(build_star(Feeds(feeds.up_to(k).users, one.products, one.carts)), k)


def stage_dates(spark: SparkSession, folder: str, k: int = STAGED_LANDING) -> DataFrame:
    """Landing k's distinct cart days."""
    return staging.stage_dates(star_of(spark, folder), k)


def landing_price_list(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing and product, the price its sales use."""
    prices = star_of(spark, folder).prices
    return prices.select("batch_seq", "product_id", F.col("sale_price").alias("price"), "copies")


def product_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's price changes between landings."""
    return quality.product_price_changes(star_of(spark, folder).prices)


# Raw-feed quality.
def cart_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw cart line with its cart's buyer and date text."""
    return quality.cart_lines(read_feeds(spark, folder).carts)


def redelivered_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Cart ids delivered more than once."""
    return quality.redelivered_carts(read_feeds(spark, folder).carts)


def repeated_cart_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines repeated inside one cart."""
    return quality.repeated_cart_lines(read_feeds(spark, folder).carts)


def category_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Category labels differing only in case or surrounding spaces."""
    return quality.category_variants(star_of(spark, folder).kept_products)


def unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products without a final price."""
    dim = star_of(spark, folder).dim_products
    return dim.where(F.col("price").isNull()).select("product_id", "title", "category")


# Revenue reports.
def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return star_of(spark, folder).report_sales


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.total_revenue(_sales(spark, folder))


def revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_trend(_sales(spark, folder))


def monthly_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_performance(_sales(spark, folder))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_category(_sales(spark, folder))


def revenue_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_city(_sales(spark, folder))


def customer_purchase_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_purchase_distribution(_sales(spark, folder))


def revenue_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_seasonality(_sales(spark, folder))


def revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_growth(_sales(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products(_sales(spark, folder))


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_by_revenue(_sales(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers(_sales(spark, folder))


def slice_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.slice_sales(star_of(spark, folder).sales)


def revenue_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_category_month(_sales(spark, folder))


def revenue_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_weekday(_sales(spark, folder))


def average_line_value_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.line_value_by_category(_sales(spark, folder))


def revenue_by_city_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_city_category(_sales(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_per_category(_sales(spark, folder))


def top_customers_per_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers_per_city(_sales(spark, folder))


def revenue_by_landing(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_landing(_sales(spark, folder))


def buyers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.buyers_per_month(_sales(spark, folder))


def approx_buyers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_buyers_per_month(_sales(spark, folder))


def approx_line_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_line_value_quantiles(_sales(spark, folder))


def cumulative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cumulative_revenue(_sales(spark, folder))


def customer_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_monthly_revenue(_sales(spark, folder))


def category_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_share_by_month(_sales(spark, folder))


def quantity_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quantity_anomalies(_sales(spark, folder))


def late_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_sales(_sales(spark, folder))


def average_order_value(spark: SparkSession, folder: str) -> DataFrame:
    return reports.average_order_value(star_of(spark, folder).kept_lines)


def buyers_in_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """How many different customers bought in any range of months, estimated from stored summaries of each landing."""
    warehouse, _ = _loaded(spark, folder, "buyers_in_any_period")
    sketches = BuyerSketches(warehouse, f"{warehouse.root}/buyer_sketches")
    sketches(warehouse.completed()[-1])
    return sketches.ranges()


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cohort_retention(_sales(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return reports.products_bought_together(star_of(spark, folder).kept_carts)


def sales_as_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact with its buyer's city and its product's category as they stood when it was loaded."""
    return star_of(spark, folder).sales_as_sold


def reconcile_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the revenue reports and the fact count agree with the star."""
    star = star_of(spark, folder)
    sales = stored(star.report_sales.drop("product_id", "title"), "sales")  # every report reads them
    total = sales.agg(F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(38,2)").alias("expected"))
    parts = {
        "by_category": reports.revenue_by_category(sales),
        "by_city": reports.revenue_by_city(sales),
        "by_month": reports.monthly_performance(sales),
        "by_day": reports.revenue_trend(sales),
        "by_customer": reports.customer_purchase_distribution(sales),
        "by_landing": reports.revenue_by_landing(sales),
    }
    rows = [
        df.agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("actual")).select(
            F.lit(name).alias("check_name"), "actual"
        )
        for name, df in parts.items()
    ]
    revenue_checks = rows[0]
    for r in rows[1:]:
        revenue_checks = revenue_checks.unionByName(r)
    revenue_checks = revenue_checks.crossJoin(total)
    expected_lines = star.kept_carts.agg(
        F.coalesce(F.sum(F.size("products")), F.lit(0)).cast("decimal(38,2)").alias("expected")
    )
    facts = star.facts.agg(F.count(F.lit(1)).cast("decimal(38,2)").alias("actual"))
    fact_check = expected_lines.crossJoin(facts).select(F.lit("fact_rows").alias("check_name"), "actual", "expected")
    return revenue_checks.unionByName(fact_check).select(
        "check_name", "expected", "actual", F.col("expected").eqNullSafe(F.col("actual")).alias("ok")
    )


# Loads that write the star under the session's checkpoint folder.
RUN_LANDING = 3
RELOAD_AS = 13


def _loaded(spark: SparkSession, folder: str, name: str) -> tuple[Warehouse, Feeds]:
    feeds = read_feeds(spark, folder)
    return load_all(Warehouse(spark, scratch_folder(spark, name)), feeds), feeds


def load_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landing in order into a new warehouse; the fact table read back."""
    warehouse, _ = _loaded(spark, folder, "load_landings")
    return warehouse.facts()


def run_one_landing(spark: SparkSession, folder: str, k: int = RUN_LANDING) -> DataFrame:
    """Load landings before k, then landing k alone; the facts that run appended.

    The same landing is then run again, which finds it complete and appends nothing.
    """
    feeds = read_feeds(spark, folder)
    warehouse = Warehouse(spark, scratch_folder(spark, "run_one_landing"))
    warehouse.create()
    for batch in landing_ids(feeds):
        if batch < k:
            warehouse.load(feeds, batch)
    warehouse.load(feeds, k)
    if warehouse.load(feeds, k):
        raise RuntimeError(f"landing {k} loaded twice")
    return warehouse.facts().where(F.col("batch_id") == k)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the star from all landings over a warehouse that already holds data."""
    feeds = read_feeds(spark, folder)
    target = Warehouse(spark, scratch_folder(spark, "full_refresh"))
    target.create()
    target.load(feeds, 1)
    return refresh(target, feeds).facts()


def recover_set_aside_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landings, then the carts that only lacked a buyer whom a later landing brought; the lines recovered."""
    warehouse, feeds = _loaded(spark, folder, "recover_set_aside_carts")
    recover_carts(warehouse, feeds)
    if recover_carts(warehouse, feeds):
        raise RuntimeError("carts were recovered twice")
    return warehouse.recovered()


def deliver_star_changes(spark: SparkSession, folder: str, k: int = AS_OF_LANDING) -> DataFrame:
    """Bring a reporting copy that has the star after landing k up to the last landing; the rows delivered."""
    warehouse, _ = _loaded(spark, folder, "deliver_star_changes")
    copy = ReportingCopy(spark, f"{warehouse.root}/reporting_copy")
    copy.deliver(warehouse, k)
    changes = copy.deliver(warehouse)
    if not copy.deliver(warehouse).isEmpty():
        raise RuntimeError("a second delivery brought rows")
    return changes


def replay_landing(spark: SparkSession, folder: str, k: int = RUN_LANDING) -> DataFrame:
    """Fact count and revenue after a replay of landing k, a reload of it under a new id, and a refresh."""
    warehouse, feeds = _loaded(spark, folder, "replay_landing")

    def measure(action: str) -> DataFrame:
        return warehouse.facts().agg(
            F.lit(action).alias("action"),
            F.count(F.lit(1)).alias("fact_rows"),
            F.sum("total_price").cast("decimal(38,2)").alias("revenue"),
        )

    warehouse.load(feeds, k)
    replay_row = measure("replay").collect()
    warehouse.reload(feeds, k, RELOAD_AS)
    reload_row = measure("reload").collect()
    warehouse = refresh(warehouse, feeds)
    refresh_row = measure("refresh").collect()
    rows = [tuple(r) for r in replay_row + reload_row + refresh_row]
    return spark.createDataFrame(rows, "action string, fact_rows bigint, revenue decimal(38,2)")


def load_landings_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Load landings all-or-nothing: a landing with any violation is rejected and writes nothing."""
    feeds = read_feeds(spark, folder)
    warehouse = Warehouse(spark, scratch_folder(spark, "load_landings_strict"))
    warehouse.create()
    rejected = []
    for batch in landing_ids(feeds):
        rules = warehouse.load_strict(feeds, batch)
        if rules is not None:
            rules.write.mode("overwrite").parquet(warehouse.path("rejections", batch))
            rejected.append(batch)
    ids = spark.createDataFrame([(b,) for b in landing_ids(feeds)], "batch_seq int")
    log = warehouse.landings().where(F.col("batch_id") > 0)
    return ids.join(log, ids.batch_seq == log.batch_id, "left").select(
        "batch_seq",
        F.col("batch_id").isNotNull().alias("accepted"),
        F.coalesce("fact_rows", F.lit(0).cast("long")).alias("fact_rows"),
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
    )


# Stored API responses and the crew roster.
def api_outages(spark: SparkSession, folder: str) -> DataFrame:
    """When each API endpoint was down: every unbroken run of failed requests, its length and the recovery."""
    return api.response_outages(_responses(spark, folder))


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.API_RESPONSES).parquet(table_path(folder, "api_responses"))


def api_response_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Stored responses that yield no records, with the reason."""
    return api.response_failures(_responses(spark, folder))


def api_record_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Records of usable bodies with a field of the wrong JSON type."""
    return api.record_rejects(_responses(spark, folder))


def api_out_of_range_values(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers in well-typed API records that do not fit the declared columns."""
    return api.out_of_range_values(_responses(spark, folder))


def scan_api_users(spark: SparkSession, folder: str) -> DataFrame:
    return api.scan_users(_responses(spark, folder)).drop("has_address")


def scan_api_products(spark: SparkSession, folder: str) -> DataFrame:
    return api.scan_products(_responses(spark, folder))


def scan_api_carts(spark: SparkSession, folder: str) -> DataFrame:
    return api.scan_carts(_responses(spark, folder))


def load_api_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The star built from the decoded responses as one landing: table sizes, revenue, set-aside carts.

    Failed responses are skipped (they yield no records) and rejected records never enter the landing.
    """
    star = build_star(api.as_feeds(_responses(spark, folder)))
    facts = star.facts.agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("total_price").cast("decimal(38,2)").alias("revenue")
    )
    rejected = star.violations.where(F.col("table_name") == checks.CARTS).agg(
        F.count_distinct("ord").alias("rejected_carts")
    )
    return (
        _count(star.dim_users, "users")
        .crossJoin(_count(star.dim_products, "products"))
        .crossJoin(_count(star.dim_date, "dates"))
        .crossJoin(facts)
        .crossJoin(rejected)
    )


def load_last_good_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star from each API address's last good response, as one landing; its sales by their place in the responses.

    An outage thus falls back to data fetched earlier. Bad rows are set aside with their rules.
    """
    responses = _responses(spark, folder)
    requests = api.request_numbers(responses)
    feeds = api.as_feeds(api.last_good(responses), requests=requests)
    load_all(Warehouse(spark, scratch_folder(spark, "load_last_good_responses")), feeds)
    request, pos = api.source_place(F.col("ord"))
    lines = build_star(feeds).kept_lines.select(
        request.alias("request"), pos.alias("pos"), F.col("pos").alias("line_pos"), "user_id", "product_id",
        date_key(F.col("full_date")).alias("date_key"), "quantity", "total_price",
    )
    return lines.join(requests, "request").select("seq", *lines.columns[1:])


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def fetch_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch every request of the stored-response table again over HTTP and land the bodies once.

    Each distinct address is fetched with a 30 second timeout in
    parallel tasks, however often it was requested; the responses are written once and read back, so later
    actions never fetch again. Without network every row records its transport error.
    """
    requests = _responses(spark, folder).select("seq", "endpoint", "url")
    addresses = requests.groupBy("url").agg(F.min("seq").alias("seq"), F.min("endpoint").alias("endpoint"))
    landed = stored(api.fetch(addresses, partitions=spark.sparkContext.defaultParallelism), "fetch_payloads")
    return requests.join(landed.drop("seq", "endpoint").hint("rebalance"), "url").select(*schemas.API_RESPONSES.fieldNames())


def _roster(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    responses = spark.read.schema(schemas.ROSTER_RESPONSES).parquet(table_path(folder, "roster_responses"))
    crew = spark.read.schema(schemas.CREW).parquet(table_path(folder, "fallback_crew"))
    return responses, crew


def roster_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Each roster fetch decoded, or replaced whole by the fallback roster."""
    return roster.with_fallback(*_roster(spark, folder))


def roster_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One greeting per person on each day's roster, fallback people included."""
    return roster.messages(roster.people(*_roster(spark, folder)))


def land_raw_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Land the three feeds as typed Parquet, one folder per landing, and profile what was landed."""
    feeds = read_feeds(spark, folder)
    landed = scratch_folder(spark, "land_raw_feeds")
    profiles = []
    for name, df, has_lines in (
        ("raw_users", feeds.users, False),
        ("raw_products", feeds.products, False),
        ("raw_carts", feeds.carts, True),
    ):
        df.write.partitionBy("batch_seq").parquet(f"{landed}/{name}")
        stored = spark.read.schema(df.schema).parquet(f"{landed}/{name}")
        profiles.append(quality.feed_profile(stored, name, has_lines))
    return profiles[0].unionByName(profiles[1]).unionByName(profiles[2])


# Streaming loads: landings arrive in a landing zone in two waves, and the stream stops and restarts between them.
STREAM_FIRST_WAVE = 6
STREAM_FILES_PER_TRIGGER = 2


def _stream(
    spark: SparkSession,
    folder: str,
    name: str,
    streamed: tuple[str, ...],
    others_empty: bool = False,
    derived: type[DerivedTable] | None = None,
) -> tuple[Warehouse, str]:
    feeds = read_feeds(spark, folder)
    base = scratch_folder(spark, name)
    zone, work = f"{base}/zone", f"{base}/work"
    warehouse = Warehouse(spark, f"{base}/warehouse")
    ids = landing_ids(feeds)
    for wave in ([k for k in ids if k <= STREAM_FIRST_WAVE], [k for k in ids if k > STREAM_FIRST_WAVE]):
        land_in_order(feeds, zone, wave)
        hook = derived(warehouse, f"{base}/derived") if derived else None
        StreamLoader(
            spark, zone, work, warehouse, streamed, others_empty, STREAM_FILES_PER_TRIGGER, hook
        ).run()
    return warehouse, base


def incremental_cart_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Carts streamed landing by landing into the star; the fact table after all landings."""
    warehouse, _ = _stream(spark, folder, "incremental_cart_stream", ("raw_carts",))
    return warehouse.facts()


def stream_user_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """The users change feed streamed into the user dimension; the dimension after all landings."""
    warehouse, _ = _stream(spark, folder, "stream_user_upserts", ("raw_users",), others_empty=True)
    return warehouse.dimension("dim_users")


def stream_product_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Each landing's catalogue streamed into the product dimension; the dimension after all landings."""
    warehouse, _ = _stream(spark, folder, "stream_product_upserts", ("raw_products",), others_empty=True)
    return warehouse.dimension("dim_products")


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue kept current as carts stream in; its latest snapshot."""
    warehouse, base = _stream(spark, folder, "stream_daily_revenue", ("raw_carts",), derived=DailyRevenue)
    return DailyRevenue(warehouse, f"{base}/derived").snapshot(warehouse.completed()[-1])


def stream_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The feeds streamed; revenue per category after every landing, a product's past sales under its current category."""
    warehouse, base = _stream(spark, folder, "stream_category_revenue", tuple(FEED_SCHEMAS), derived=CategoryRevenue)
    return CategoryRevenue(warehouse, f"{base}/derived").table()


def stream_carts_awaiting_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """The feeds streamed; every cart that waited for its buyer, and the landing that released it."""
    warehouse, base = _stream(spark, folder, "stream_carts_awaiting_buyers", tuple(FEED_SCHEMAS), derived=WaitingCarts)
    return WaitingCarts(warehouse, f"{base}/derived").table()


def stream_landing_violations(spark: SparkSession, folder: str) -> DataFrame:
    """The three feeds streamed; every landing's quarantine, written once per landing."""
    warehouse, _ = _stream(spark, folder, "stream_landing_violations", ("raw_users", "raw_products", "raw_carts"))
    return warehouse.violations()


def stream_set_aside_users(spark: SparkSession, folder: str) -> DataFrame:
    """The users feed streamed; the user rows each landing set aside, with their rules, for repair."""
    warehouse, _ = _stream(spark, folder, "stream_set_aside_users", ("raw_users",), others_empty=True)
    return warehouse.set_aside("raw_users")


def stream_set_aside_products(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogues streamed; the product rows each landing set aside, with their rules, for repair."""
    warehouse, _ = _stream(spark, folder, "stream_set_aside_products", ("raw_products",), others_empty=True)
    rows = warehouse.set_aside("raw_products").withColumnRenamed("id", "product_id")
    return rows.select("ord", "batch_seq", "product_id", "title", "category", "price", "rules")


# Deliveries to reporting tools.
JDBC_URL = "jdbc:derby:memory:{name};create=true"
JDBC_PROPERTIES = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _stored_star(warehouse: Warehouse) -> dict:
    return exports.star_tables(
        warehouse.dimension("dim_users"),
        warehouse.dimension("dim_products"),
        warehouse.dimension("dim_date"),
        warehouse.facts(),
    )


def export_star_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landings, write the four tables as CSV and check each reads back unchanged."""
    warehouse, _ = _loaded(spark, folder, "export_star_csv")
    return exports.export_csv(_stored_star(warehouse), f"{warehouse.root}/csv")


def export_star_jdbc(spark: SparkSession, folder: str, url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Load the landings, replace the database tables with the star and check each reads back unchanged.

    Without a ``url`` the database is an in-memory one inside this Spark
    application's own process, reached by nothing else.
    """
    warehouse, _ = _loaded(spark, folder, "export_star_jdbc")
    target = url or JDBC_URL.format(name=warehouse.root.rsplit("-", 1)[-1])
    return exports.export_jdbc(_stored_star(warehouse), target, properties or JDBC_PROPERTIES)


DASHBOARD_REPORTS = {
    "total_revenue": reports.total_revenue,
    "revenue_trend": reports.revenue_trend,
    "monthly_performance": reports.monthly_performance,
    "revenue_by_category": reports.revenue_by_category,
    "revenue_by_city": reports.revenue_by_city,
    "customer_purchase_distribution": reports.customer_purchase_distribution,
    "revenue_seasonality": reports.revenue_seasonality,
    "revenue_growth": reports.revenue_growth,
    "top_products": reports.top_products,
    "top_customers": reports.top_customers,
    "revenue_by_category_month": reports.revenue_by_category_month,
}


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load, export the star as CSV, store the sales view, and rebuild every report table from it.

    One row per item written: item, rows. Reports read the stored sales view,
    so each is one aggregation over one Parquet table.
    """
    warehouse, _ = _loaded(spark, folder, "dashboard_refresh")
    out = f"{warehouse.root}/dashboard"
    items = [(f"csv_{r.table_name}", r.row_count) for r in
             exports.export_csv(_stored_star(warehouse), f"{out}/csv").collect()]
    sales_path = f"{out}/sales"
    sales_view(warehouse).write.mode("overwrite").parquet(sales_path)
    sales = spark.read.parquet(sales_path)
    items.append(("sales", sales.count()))
    for name, report in DASHBOARD_REPORTS.items():
        report(sales).write.mode("overwrite").parquet(f"{out}/{name}")
        items.append((name, spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(items, "item string, rows bigint")
