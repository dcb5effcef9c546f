"""What the jobs share: reading a table of the folder and splitting documents by id."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the id falls in the fold, by the CRC-32 of its decimal digits; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def bound(value: Column, formula: Callable[[Column], Column]) -> Column:
    """``formula(value)`` with ``value`` computed once, however often the formula names it."""
    return F.transform(F.array(value), formula)[0]
