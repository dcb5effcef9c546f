"""The sketch-based reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from starmart import jobs


def test_approx_buyers_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = {(r.year, r.month): r.buyers for r in jobs.buyers_per_month(spark, folder).collect()}
    approx = {(r.year, r.month): r.buyers for r in jobs.approx_buyers_per_month(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_have_ranks_near_the_targets(spark):
    folder = data_dir("sf0.01")
    sales = jobs.star_join(spark, folder)
    got = {r.category: r for r in jobs.approx_line_value_quantiles(spark, folder).collect()}
    ranked = sales.select(
        "category",
        "total_price",
        F.rank().over(Window.partitionBy("category").orderBy("total_price")).alias("lo"),
        F.count(F.lit(1)).over(Window.partitionBy("category").orderBy("total_price")).alias("hi"),
        F.count(F.lit(1)).over(Window.partitionBy("category")).alias("n"),
    )
    spans = {}
    for r in ranked.collect():
        spans.setdefault((r.category, r.total_price), (r.lo, r.hi, r.n))
    for category, row in got.items():
        for value, q in ((row.p50, 0.5), (row.p90, 0.9)):
            lo, hi, n = spans[(category, value)]
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
