"""Unbroken runs of failed requests per endpoint, found without sorting an endpoint in one task.

Each endpoint's requests are cut by time into parts of about a million. A failure belongs to the
outage that began after the last success before it and ends at the next success after it. Within a part
a window finds both; what a part can't see follows from one summary row per part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

ROWS_PER_PART = 1 << 20


def _micros(at: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), at)


def _passed(window: WindowSpec) -> WindowSpec:
    """All rows before the current one, in the window's order."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def outages(requests: DataFrame, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """(endpoint, first_seq, started_at, failures, recovered_at) from ``requests`` (seq, endpoint, fetched_at, failed).

    Requests count in the order of ``fetched_at``, then ``seq``. An outage without a later success has no ``recovered_at``.
    """
    at = _micros(F.col("fetched_at"))
    span = requests.groupBy("endpoint").agg(F.min(at).alias("lo"), F.max(at).alias("hi"), F.count("*").alias("n"))
    width = F.greatest(F.lit(1), F.ceil((F.col("hi") - F.col("lo") + 1) / F.ceil(F.col("n") / rows_per_part)))
    # One row per endpoint.
    parted = requests.join(F.broadcast(span.select("endpoint", "lo", width.alias("width"))), "endpoint")
    parted = parted.withColumn("part", F.floor((at - F.col("lo")) / F.col("width"))).drop("lo", "width")
    place = F.struct("fetched_at", "seq")
    success = F.when(~F.col("failed"), place)

    parts = parted.groupBy("endpoint", "part").agg(F.min(success).alias("first"), F.max(success).alias("last"))
    endpoint, part = Window.partitionBy("endpoint"), Window.partitionBy("endpoint", "part")
    parts = parts.select(
        "endpoint", "part",
        F.max("last").over(_passed(endpoint.orderBy("part"))).alias("earlier"),
        F.min("first").over(_passed(endpoint.orderBy(F.desc("part")))).alias("later"),
    )
    seen = parted.select(
        "endpoint", "part", "failed", place.alias("place"),
        F.max(success).over(_passed(part.orderBy("fetched_at", "seq"))).alias("before"),
        F.min(success).over(_passed(part.orderBy(F.desc("fetched_at"), F.desc("seq")))).alias("after"),
    )
    failures = seen.where("failed").join(parts, ["endpoint", "part"]).select(
        "endpoint", "place", F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later")["fetched_at"].alias("recovered_at")
    )
    found = failures.groupBy("endpoint", "before", "recovered_at").agg(F.min("place").alias("first"), F.count("*").alias("failures"))
    return found.select(
        "endpoint", F.col("first.seq").alias("first_seq"), F.col("first.fetched_at").alias("started_at"), "failures", "recovered_at"
    )
