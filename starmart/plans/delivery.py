"""A reporting copy of the star, brought up to date with only what is new or changed.

Layout under the copy's folder, where version N is the N-th delivery:

- ``delivered/<table>/version=N``: the full rows that the delivery brought, each with its ``change``
- ``<dimension>/version=N``: the copy's dimension after the delivery
- ``log/version=N``: written last, the landings whose facts the copy has by then

Facts never change, so a delivery brings those of the batches that the copy lacks, and the copy's
fact table is all that was delivered to it. Dimension rows are compared with the
copy's by key. Readers see complete deliveries only, dimensions before facts; a
stopped one is written anew, and one that finds nothing to bring writes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans.warehouse import DIMENSIONS, STAR, Warehouse
from starmart.storage import side_by_side

INSERT, UPDATE = "insert", "update"
CHANGES = "table_name string, row_key bigint, change string"


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows of ``after`` whose key ``before`` lacks or has with another value, nulls equal to nulls, with their ``change``."""
    old = before.select(F.col(key).alias("_key"), F.struct(*before.columns).alias("_old"))
    change = F.when(F.col("_key").isNull(), INSERT).when(~F.col("_old").eqNullSafe(F.struct(*before.columns)), UPDATE)
    found = after.join(old, after[key] == old["_key"], "left").withColumn("change", change)
    return found.where("change is not null").select(*after.columns, "change")


@dataclass(frozen=True)
class ReportingCopy:
    """The copy in ``root``."""

    spark: SparkSession
    root: str

    def _path(self, table: str, version: int) -> str:
        return f"{self.root.rstrip('/')}/{table}/version={version}"

    def _log(self) -> tuple[int, list[int]]:
        """The latest complete delivery and the batches the copy has (one small number per landing)."""
        try:
            rows = self.spark.read.schema("batches array<int>, version int").parquet(f"{self.root.rstrip('/')}/log").collect()
        except AnalysisException:
            rows = []
        return max(((r.version, r.batches) for r in rows), default=(0, []))

    def table(self, name: str) -> DataFrame:
        """One of the four tables as the latest complete delivery left it."""
        version, _ = self._log()
        schema = schemas.STAR_TABLES[name]
        if not version:
            return self.spark.createDataFrame([], schema)
        if name in DIMENSIONS:
            return self.spark.read.schema(schema).parquet(self._path(name, version))
        return self.spark.read.schema(schema).parquet(*[self._path(f"delivered/{name}", v) for v in range(1, version + 1)])

    def deliver(self, warehouse: Warehouse, landing: int | None = None) -> DataFrame:
        """Bring the copy to the star after ``landing``, by default the latest.

        Returns a row for each table row delivered: table_name, row_key and change.
        """
        done = warehouse.completed()
        landing = landing or done[-1]
        version, had = self._log()
        new = [b for b in done if b and abs(b) <= landing and b not in had]
        if not new:
            return self.spark.createDataFrame([], CHANGES)
        version += 1
        side_by_side(self.spark, *[partial(self._bring, warehouse, name, landing, version) for name in DIMENSIONS])
        facts = warehouse.facts().where(F.col("batch_id").isin(new)).withColumn("change", F.lit(INSERT))
        facts.write.mode("overwrite").parquet(self._path("delivered/fact_sales", version))
        log = self.spark.createDataFrame([(sorted([*had, *new]),)], "batches array<int>")
        log.write.mode("overwrite").parquet(self._path("log", version))
        return self.changes(version)

    def _bring(self, warehouse: Warehouse, name: str, landing: int, version: int) -> None:
        """Write what is new or changed in a dimension, then the copy's dimension with it."""
        before, path = self.table(name), self._path(f"delivered/{name}", version)
        key = before.columns[0]
        changed_rows(before, warehouse.snapshot(name, landing), key).write.mode("overwrite").parquet(path)
        brought = self.spark.read.schema(schemas.STAR_TABLES[name]).parquet(path)
        before.join(brought, key, "left_anti").unionByName(brought).write.mode("overwrite").parquet(self._path(name, version))

    def changes(self, version: int) -> DataFrame:
        """The keys that a delivery brought."""
        parts = []
        for name in STAR:
            key = schemas.STAR_TABLES[name].fieldNames()[0]
            rows = self.spark.read.parquet(self._path(f"delivered/{name}", version))
            parts.append(rows.select(F.lit(name).alias("table_name"), F.col(key).cast("long").alias("row_key"), "change"))
        return reduce(DataFrame.unionByName, parts)
