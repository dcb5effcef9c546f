"""Dense surrogate keys in a total order, without moving all rows to one task.

A global ``row_number()`` sorts every row in a single partition. Instead rows are
cut into buckets that follow the order: within each landing (``major``) the
source position (``minor``) is split into equal-width ranges sized from the
landing's row count. Bucket totals form a small table (about one row per
``rows_per_bucket`` input rows), whose running sum gives each bucket's offset.
Each bucket is then numbered on its own. The result equals a global
``row_number()`` over ``(major, minor, *tie)`` and does not depend on how the
input is partitioned, so recomputation after a lost executor gives the same keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1 << 20


def number_in_order(
    df: DataFrame,
    major: str,
    minor: str,
    tie: Sequence[str] = (),
    out: str = "key",
    start: int | Column = 0,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: ``start`` plus the running position of each row in ``(major, minor, *tie)`` order.

    ``major`` should have few values (landings).
    ``bounds`` may give a cheaper superset of the rows' ``(major, minor)`` values
    (say the raw table the rows were derived from) to size the buckets from.
    """
    within = Window.partitionBy(major, "_bucket").orderBy(minor, *tie)
    pos = F.row_number().over(within).cast("long")
    start_col = start if isinstance(start, Column) else F.lit(start).cast("long")
    return (
        _in_buckets(df, major, minor, F.lit(1), rows_per_bucket, bounds)
        .withColumn(out, (start_col + F.col("_off") + pos).cast("long"))
        .drop("_bucket", "_off")
    )


def number_elements(
    df: DataFrame,
    major: str,
    minor: str,
    elements: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Add ``first_key`` and ``key_step``: element ``i`` of the row's array ``elements`` has the key ``first_key + i * key_step``.

    These are the keys that ``number_in_order`` gives the elements by ``(major, minor, i)``
    when each is a row of its own, but only whole rows move. Rows equal in ``minor``
    must be copies; their equal elements follow each other.
    """
    size = F.size(elements).cast("long")
    copies = Window.partitionBy(major, "_bucket", minor)
    # A running sum without a frame counts all copies of its row.
    so_far = F.sum(size).over(Window.partitionBy(major, "_bucket").orderBy(minor))
    return (
        _in_buckets(df, major, minor, size, rows_per_bucket, bounds)
        .withColumn("_so_far", F.col("_off") + so_far)
        .withColumn("first_key", F.col("_so_far") - F.sum(size).over(copies) + F.row_number().over(copies.orderBy(minor)))
        .withColumn("key_step", F.count(F.lit(1)).over(copies))
        .drop("_bucket", "_off", "_so_far")
    )


def _in_buckets(df: DataFrame, major: str, minor: str, keys: Column, rows_per_bucket: int, bounds: DataFrame | None) -> DataFrame:
    """``df`` with each row's ``_bucket`` and ``_off``, the sum of ``keys`` over all buckets before it."""
    stats = (df if bounds is None else bounds).groupBy(major).agg(
        F.min(minor).alias("_lo"),
        F.max(minor).alias("_hi"),
        F.count(F.lit(1)).alias("_n"),
    )
    stats = stats.withColumn(
        "_width",
        F.greatest(
            F.lit(1).cast("long"),
            F.ceil((F.col("_hi") - F.col("_lo") + 1) / F.ceil(F.col("_n") / F.lit(rows_per_bucket))),
        ).cast("long"),
    ).select(major, "_lo", "_width")
    bucket = F.floor((F.col(minor) - F.col("_lo")) / F.col("_width")).cast("long")
    # One row per landing: a bounded side, joined without a shuffle of the data.
    tagged = df.join(F.broadcast(stats), major).withColumn("_bucket", bucket).drop("_lo", "_width")
    totals = tagged.groupBy(major, "_bucket").agg(F.sum(keys).alias("_bw"))
    # About rows / rows_per_bucket rows: a small table, numbered in one task.
    offsets = totals.withColumn(
        "_off",
        F.coalesce(
            F.sum("_bw").over(
                Window.orderBy(major, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0).cast("long"),
        ),
    ).drop("_bw")
    return tagged.join(offsets, [major, "_bucket"])
