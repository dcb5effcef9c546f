"""Shards drawn down a weighted hash tree of regions, racks and shards.

At each level every child draws ``-ln(u) / weight``, ``u`` being a hash of the
row's key and the child's name, and the smallest draw wins: a child wins with a
probability in proportion to its weight, whatever the other children are. So a
change of weights moves rows only into or out of the subtrees whose weights
changed: a new region takes rows only into itself, and a shard added inside a
rack moves nothing outside the path above it beyond what its weight draws in.

Only the key and the tree decide, so repeated rows and rows with the same key
(null is a key of its own) share a shard. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.tables import bound, read_table
from starmart.storage import stored

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int) -> list[Shard]:
    """Shards numbered from 0 that fill racks of four, two racks a region, so that a full tree grows by a new region."""
    region = SHARDS_PER_RACK * RACKS_PER_REGION
    return [Shard(i // region, i // SHARDS_PER_RACK, i) for i in range(shards)]


def _winner(key: Column, level: str, children: Column) -> Column:
    """The child (an array's struct of id and weight) with the smallest draw for the key."""

    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), child["id"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.ln(uniform) / child["weight"]).alias("draw"), child["id"].alias("id"))

    return F.array_min(F.transform(children, draw))["id"]


def _children(weights: dict[int, float]) -> Column:
    parts = [F.struct(F.lit(k).alias("id"), F.lit(float(w)).alias("weight")) for k, w in sorted(weights.items())]
    return F.array(*parts)


def draw_shard(key: Column, tree: Sequence[Shard]) -> Column:
    """The shard of a key: its region by the regions' weights, then its rack, then its shard."""
    regions: dict[int, float] = {}
    racks: dict[int, dict[int, float]] = {}
    shards: dict[int, dict[int, float]] = {}
    for leaf in tree:
        regions[leaf.region] = regions.get(leaf.region, 0.0) + leaf.weight
        of_region = racks.setdefault(leaf.region, {})
        of_region[leaf.rack] = of_region.get(leaf.rack, 0.0) + leaf.weight
        shards.setdefault(leaf.rack, {})[leaf.shard] = leaf.weight

    def below(parent: Column, levels: dict[int, dict[int, float]]) -> Column:
        pairs = [x for k, v in sorted(levels.items()) for x in (F.lit(k), _children(v))]
        return F.element_at(F.create_map(*pairs), parent)

    region = _winner(key, "region", _children(regions))
    rack = bound(region, lambda r: _winner(key, "rack", below(r, racks)))
    return bound(rack, lambda r: _winner(key, "shard", below(r, shards)))


def number_slots(rows: DataFrame, group: str, order: Sequence[str], parts: int = 1024) -> DataFrame:
    """``rows`` with ``slot``, numbered from 0 without gaps within each ``group``.

    A group is numbered in ``parts`` by a hash of the ``order`` columns: counts
    of the parts, summed in turn, say where each begins, so no task sorts a whole group.
    """
    rows = rows.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, "part").agg(F.count("*").alias("n"))
    starts = starts.select(group, "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order))
    return (
        rows.withColumn("within", within)
        .join(starts, [group, "part"])
        .withColumn("slot", F.col("start") + F.col("within") - 1)
        .drop("part", "start", "within")
    )


def shard_rows(docs: DataFrame, tree: Sequence[Shard], grown: Sequence[Shard]) -> DataFrame:
    """Each document's size, shard and slot, and its shard in the ``grown`` tree.

    ``size`` is the text's UTF-8 bytes plus 16; a null text has none, and the checksum of no bytes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        draw_shard(F.col("doc_id"), tree).alias("shard"),
        draw_shard(F.col("doc_id"), grown).alias("grown_shard"),
    )
    numbered = number_slots(stored(placed, "shards"), "shard", ["doc_id", "text_crc32", "size"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over 40 equal shards, and where each would be with one shard more."""
    return shard_rows(read_table(spark, folder, "documents"), even_tree(40), even_tree(41))
