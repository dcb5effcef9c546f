"""The three raw feeds (users, products, carts) read with their declared schemas.

Each feed is a Parquet dataset of landings: ``batch_seq`` names the landing and
``ord`` the row's unique source position. The schema is declared, never
inferred, and only the columns a job uses are read (nested fields included).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas


@dataclass(frozen=True)
class Feeds:
    """The raw users, products and carts of one or more landings."""

    users: DataFrame
    products: DataFrame
    carts: DataFrame

    def landing(self, batch_seq: int) -> "Feeds":
        """Only the rows of one landing."""
        pick = F.col("batch_seq") == F.lit(batch_seq)
        return Feeds(self.users.where(pick), self.products.where(pick), self.carts.where(pick))

    def up_to(self, batch_seq: int) -> "Feeds":
        """The rows of landings 1 to ``batch_seq``."""
        pick = F.col("batch_seq") <= F.lit(batch_seq)
        return Feeds(self.users.where(pick), self.products.where(pick), self.carts.where(pick))


def _path(folder: str, name: str) -> str:
    for candidate in (f"{folder}/{name}.parquet", f"{folder}/{name}"):
        if "://" in candidate or os.path.exists(candidate):
            return candidate
    return f"{folder}/{name}.parquet"


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """Raw users: id, email, username, address (city among its fields), batch_seq, ord."""
    return spark.read.schema(schemas.RAW_USERS).parquet(path)


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """Raw catalogue rows: id, title, price decimal(18,6), category, batch_seq, ord."""
    return spark.read.schema(schemas.RAW_PRODUCTS).parquet(path)


def read_carts(spark: SparkSession, path: str) -> DataFrame:
    """Raw carts: id, userId, date text, products (lines in order), batch_seq, ord."""
    return spark.read.schema(schemas.RAW_CARTS).parquet(path)


def read_feeds(spark: SparkSession, folder: str) -> Feeds:
    """The three feeds stored as ``raw_users``, ``raw_products`` and ``raw_carts`` in one folder."""
    return Feeds(
        read_users(spark, _path(folder, "raw_users")),
        read_products(spark, _path(folder, "raw_products")),
        read_carts(spark, _path(folder, "raw_carts")),
    )


def table_path(folder: str, name: str) -> str:
    """Where a table named ``name`` lives in a folder of Parquet tables."""
    return _path(folder, name)
