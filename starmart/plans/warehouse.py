"""The star stored as Parquet, loaded landing by landing.

Layout under a warehouse folder:

- ``dim_users``, ``dim_products``, ``dim_date``: a full snapshot per landing in
  ``<table>/batch_id=N``; batch 0 is the empty schema written on creation.
- ``fact_sales/batch_id=N``: the facts landing N appended.
- ``violations/batch_id=N`` and ``set_aside_<feed>/batch_id=N``: the landing's
  quarantine, every broken rule and the offending raw rows beside their rules.
- ``recovered_sales/batch_id=-N``: the lines of set-aside carts that were loaded after
  landing N, whose facts and new dates have that batch id too (``starmart.plans.recovery``).
- ``landings/batch_id=N``: one row written last, when landing N is complete.

A landing is visible only once its row in ``landings`` exists: readers take
the facts of complete landings and the dimensions of the latest one. Each
landing reads the previous snapshot and writes only its own partitions, so a
retry after a lost executor or a stopped run overwrites its own partial output
and never a path that it reads. Replaying a complete landing does nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans.backfill import backfill
from starmart.plans.landing import LandingLoad, Prior
from starmart.sources.feeds import Feeds
from starmart.storage import side_by_side

DIMENSIONS = ("dim_users", "dim_products", "dim_date")
STAR = (*DIMENSIONS, "fact_sales")
LANDINGS = "landings"
RECOVERED = "recovered_sales"
FEEDS = {"raw_users": "users", "raw_products": "products", "raw_carts": "carts"}
RAW_SCHEMAS = {"raw_users": schemas.RAW_USERS, "raw_products": schemas.RAW_PRODUCTS, "raw_carts": schemas.RAW_CARTS}
LANDING_LOG = schemas.StructType(
    [
        schemas.StructField("fact_rows", schemas.LongType()),
        schemas.StructField("revenue", schemas.SUM_MONEY),
        schemas.StructField("max_user_key", schemas.LongType()),
        schemas.StructField("max_product_key", schemas.LongType()),
        schemas.StructField("max_sales_key", schemas.LongType()),
    ]
)
RECOVERED_SALES = schemas.StructType(
    [
        schemas.StructField("ord", schemas.LongType()),
        schemas.StructField("line_pos", schemas.IntegerType()),
        schemas.StructField("cart_id", schemas.LongType()),
        schemas.StructField("batch_seq", schemas.IntegerType()),
        schemas.StructField("recovered_in", schemas.IntegerType()),
        schemas.StructField("user_id", schemas.LongType()),
        schemas.StructField("product_id", schemas.LongType()),
        schemas.StructField("date_key", schemas.IntegerType()),
        schemas.StructField("quantity", schemas.IntegerType()),
        schemas.StructField("total_price", schemas.MONEY),
    ]
)
LANDING_ROW = schemas.StructType([*LANDING_LOG.fields, schemas.StructField("batch_id", schemas.IntegerType())])


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


@dataclass(frozen=True)
class Warehouse:
    """The star at ``root``, read and written with ``spark``."""

    spark: SparkSession
    root: str
    generation: int = 0

    def path(self, table: str, batch: int | None = None) -> str:
        base = f"{self.root.rstrip('/')}/generation={self.generation}/{table}"
        return base if batch is None else f"{base}/batch_id={batch}"

    def create(self) -> None:
        """Write the empty tables as batch 0 if absent, keeping any existing data."""
        for name in STAR:
            if not _exists(self.spark, self.path(name, 0)):
                empty = self.spark.createDataFrame([], schemas.STAR_TABLES[name])
                empty.drop("batch_id").write.mode("ignore").parquet(self.path(name, 0))
        if not _exists(self.spark, self.path(RECOVERED, 0)):
            self.spark.createDataFrame([], RECOVERED_SALES).write.mode("ignore").parquet(self.path(RECOVERED, 0))
        if not _exists(self.spark, self.path(LANDINGS, 0)):
            log = self.spark.createDataFrame([(0, None, 0, 0, 0)], LANDING_LOG)
            log.write.mode("ignore").parquet(self.path(LANDINGS, 0))

    def landings(self) -> DataFrame:
        """One row per complete landing: batch_id, fact_rows, revenue."""
        return self.spark.read.schema(LANDING_ROW).parquet(self.path(LANDINGS))

    def completed(self) -> list[int]:
        """Ids of complete landings, ascending (a handful of small numbers)."""
        return sorted(r.batch_id for r in self.landings().select("batch_id").collect())

    def schema(self, table: str) -> schemas.StructType:
        """The stored columns of a table, its landing included."""
        if table == LANDINGS:
            return LANDING_ROW
        fields = [f for f in schemas.STAR_TABLES[table].fields if f.name != "batch_id"]
        return schemas.StructType([*fields, schemas.StructField("batch_id", schemas.IntegerType())])

    def snapshot(self, table: str, batch: int) -> DataFrame:
        """A dimension as of landing ``batch``, empty if nothing had been loaded into it."""
        batches = [batch]
        if table == "dim_date" and -batch in self.completed():
            batches.append(-batch)  # dates of carts recovered since
        rows = self.spark.read.schema(self.schema(table)).parquet(self.path(table)).where(F.col("batch_id").isin(batches))
        return rows.select(*schemas.STAR_TABLES[table].fieldNames())

    def dimension(self, table: str) -> DataFrame:
        """A dimension as of the latest complete landing."""
        return self.snapshot(table, self.completed()[-1])

    def _complete(self, rows: DataFrame) -> DataFrame:
        """Rows of complete landings only; an unfinished landing's files are ignored."""
        # The complete-landing list has one row per landing: a bounded broadcast.
        return rows.join(F.broadcast(self.landings().select("batch_id")), "batch_id", "left_semi")

    def facts(self) -> DataFrame:
        """Facts of complete landings."""
        facts = self.spark.read.schema(schemas.FACT_SALES).parquet(self.path("fact_sales"))
        return self._complete(facts).select(*schemas.FACT_SALES.fieldNames())

    def recovered(self) -> DataFrame:
        """The lines of carts that were set aside and later loaded."""
        rows = self.spark.read.schema(schemas.StructType([*RECOVERED_SALES, LANDING_ROW["batch_id"]])).parquet(self.path(RECOVERED))
        return self._complete(rows).select(*RECOVERED_SALES.fieldNames())

    def set_aside(self, feed: str) -> DataFrame:
        """The raw rows of ``feed`` that complete landings set aside and that still wait, each with its sorted ``rules``."""
        raw = RAW_SCHEMAS[feed]
        schema = schemas.StructType(
            [*raw.fields, schemas.StructField("rules", schemas.ArrayType(schemas.StringType()))]
        ).add("batch_id", schemas.IntegerType())
        rows = self._complete(self.spark.read.schema(schema).parquet(self.path(f"set_aside_{feed}")))
        if feed == "raw_carts":
            rows = rows.join(self.recovered().select("ord"), "ord", "left_anti")
        return rows.select(*raw.fieldNames(), "rules")

    def violations(self) -> DataFrame:
        """Every rule broken by a row of a complete landing."""
        rows = self.spark.read.schema(schemas.VIOLATIONS).parquet(self.path("violations"))
        done = self.landings().select(F.col("batch_id").alias("batch_seq"))
        return rows.join(done, "batch_seq", "left_semi").select("table_name", "ord", "batch_seq", "rule")

    def prior(self, batch: int) -> Prior:
        """The star after landing ``batch`` with its largest keys, read from the landing's log row."""
        top = self.landings().where(F.abs("batch_id") == batch)
        top = top.agg(*[F.max(c).alias(c) for c in ("max_user_key", "max_product_key", "max_sales_key")]).first()
        return Prior(
            self.snapshot("dim_users", batch),
            self.snapshot("dim_products", batch),
            self.snapshot("dim_date", batch),
            top.max_user_key,
            top.max_product_key,
            top.max_sales_key,
        )

    def write_landing(self, load: LandingLoad, raw: Feeds) -> None:
        """Write a checked landing: quarantine, dimension snapshots, facts, then its completion row."""
        load.check()
        side_by_side(
            self.spark,
            partial(self._write_quarantine, load, raw),
            *[partial(self._write, getattr(load, name), name, load.batch) for name in DIMENSIONS],
        )
        facts = load.facts(self.snapshot("dim_users", load.batch), self.snapshot("dim_products", load.batch))
        self.append_facts(facts, load.batch, load.prior)
        load.discard()

    def _write(self, df: DataFrame, table: str, batch: int) -> None:
        df.write.mode("overwrite").parquet(self.path(table, batch))

    def _write_quarantine(self, load: LandingLoad, raw: Feeds) -> None:
        """The landing's violations, and the offending rows of each feed beside their rules."""
        self._write(load.violations, "violations", load.batch)
        violations = self.spark.read.schema(schemas.VIOLATIONS).parquet(self.path("violations", load.batch))
        rules = violations.groupBy("table_name", "ord").agg(F.array_sort(F.collect_set("rule")).alias("rules"))
        side_by_side(
            self.spark,
            *[
                partial(self._write, getattr(raw, attr).join(rules.where(F.col("table_name") == feed).drop("table_name"), "ord"),
                        f"set_aside_{feed}", load.batch)
                for feed, attr in FEEDS.items()
            ]
        )

    def append_facts(self, facts: DataFrame, batch: int, prior: Prior) -> None:
        """Append a landing's facts, then its completion row (counts and largest keys)."""
        written = self.path("fact_sales", batch)
        # Sorted by date within each file so Parquet statistics let date filters skip row groups.
        facts.drop("batch_id").sortWithinPartitions("date_key").write.mode("overwrite").parquet(written)
        stored = self.spark.read.schema(schemas.FACT_SALES).parquet(written)
        keys = (
            self.snapshot("dim_users", batch).agg(F.max("user_key").alias("u"))
            .crossJoin(self.snapshot("dim_products", batch).agg(F.max("product_key").alias("p")))
        )
        log = stored.agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.sum("total_price").cast(schemas.SUM_MONEY).alias("revenue"),
            F.max("sales_key").alias("s"),
        ).crossJoin(keys).select(
            "fact_rows",
            "revenue",
            F.coalesce("u", F.lit(prior.max_user_key)).cast("long").alias("max_user_key"),
            F.coalesce("p", F.lit(prior.max_product_key)).cast("long").alias("max_product_key"),
            F.coalesce("s", F.lit(prior.max_sales_key)).cast("long").alias("max_sales_key"),
        )
        log.write.mode("overwrite").parquet(self.path(LANDINGS, batch))

    def load(self, raw: Feeds, batch: int) -> bool:
        """Load one landing onto the latest complete one; False when it was already complete."""
        done = self.completed()
        if batch in done:
            return False
        prior = self.prior(done[-1])
        feeds = raw.landing(batch)
        load = LandingLoad(feeds, prior, batch, store=True)
        self.write_landing(load, feeds)
        return True

    def reload(self, raw: Feeds, landing: int, batch: int) -> bool:
        """Append the facts of an earlier ``landing`` once more as ``batch``; False when ``batch`` was already complete.

        The landing is checked against what was known when it first came, and the dimensions stay as they are.
        """
        done = self.completed()
        if batch in done:
            return False
        latest = self.prior(done[-1])
        then = replace(self.prior(max(b for b in done if b < landing)), max_sales_key=latest.max_sales_key)
        load = LandingLoad(raw.landing(landing), then, batch, store=True)
        for name in DIMENSIONS:
            getattr(latest, name).write.mode("overwrite").parquet(self.path(name, batch))
        self.append_facts(load.facts(latest.dim_users, latest.dim_products), batch, latest)
        return True

    def load_strict(self, raw: Feeds, batch: int) -> DataFrame | None:
        """Load a landing only if it breaks no rule; otherwise write nothing and return its rule counts.

        Buyers are known only from accepted landings, since the prior star holds no others.
        """
        done = self.completed()
        if batch in done:
            return None
        feeds = raw.landing(batch)
        load = LandingLoad(feeds, self.prior(done[-1]), batch, store=True)
        if load.violations.isEmpty():
            self.write_landing(load, feeds)
            return None
        return load.violations.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("rows"))


def landing_ids(feeds: Feeds) -> list[int]:
    """The landings present in the feeds, ascending (one small number per landing)."""
    ids = (
        feeds.users.select("batch_seq")
        .unionByName(feeds.products.select("batch_seq"))
        .unionByName(feeds.carts.select("batch_seq"))
        .distinct()
        .collect()
    )
    return sorted(r.batch_seq for r in ids)


def load_all(warehouse: Warehouse, feeds: Feeds) -> Warehouse:
    """Create the tables if absent, then load every landing not yet complete.

    An empty warehouse gets all landings at once. One that has some gets the others in order, and
    after a stop resumes at the first incomplete landing.
    """
    warehouse.create()
    landings = landing_ids(feeds)
    if landings and warehouse.completed() == [0]:
        backfill(warehouse, feeds, landings)
    for batch in landings:
        warehouse.load(feeds, batch)
    return warehouse


GENERATIONS = "generations"


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse at ``root`` in its latest committed generation (0 before any full refresh)."""
    path = f"{root.rstrip('/')}/{GENERATIONS}"
    if not _exists(spark, path):
        return Warehouse(spark, root)
    latest = spark.read.parquet(path).agg(F.max("generation")).first()[0]
    return Warehouse(spark, root, latest or 0)


def refresh(target: Warehouse, feeds: Feeds) -> Warehouse:
    """Rebuild the whole star from ``feeds`` into a new generation, then switch readers to it.

    The old generation stays in place, and readers keep using it, until the new
    star is complete and its fact count matches the landings' logs; the switch
    is one small row written last. Nothing is copied and no path being read is
    overwritten, so a failed refresh leaves the old tables as they were. What it
    had built is not used again: every refresh starts a generation of its own.
    """
    spark = target.spark
    fresh = Warehouse(spark, target.root, open_warehouse(spark, target.root).generation + 1)
    while _exists(spark, fresh.path(LANDINGS, 0)):
        fresh = replace(fresh, generation=fresh.generation + 1)
    load_all(fresh, feeds)
    logged = fresh.landings().agg(F.coalesce(F.sum("fact_rows"), F.lit(0))).first()[0]
    stored = fresh.facts().count()
    if logged != stored or fresh.completed()[1:] != landing_ids(feeds):
        raise RuntimeError(f"refresh incomplete: {stored} facts stored, {logged} logged")
    marker = spark.createDataFrame([(fresh.generation,)], "generation int")
    marker.write.mode("overwrite").parquet(f"{target.root.rstrip('/')}/{GENERATIONS}/g={fresh.generation}")
    return fresh


def sales_view(warehouse: Warehouse) -> DataFrame:
    """Each stored fact with its user, product and date as of the latest complete landing."""
    latest = warehouse.completed()[-1]
    users = warehouse.snapshot("dim_users", latest).select("user_key", "user_id", "username", "city")
    products = warehouse.snapshot("dim_products", latest).select("product_key", "product_id", "title", "category")
    days = warehouse.snapshot("dim_date", latest).select("date_key", "full_date", "year", "month")
    return (
        warehouse.facts()
        .join(users, "user_key")
        .join(products, "product_key")
        .join(days, "date_key")
        .select(
            "sales_key", "batch_id", "user_id", "username", "city", "product_id", "title", "category",
            "full_date", "year", "month", "quantity", "total_price",
        )
    )
