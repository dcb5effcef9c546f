"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target in words. The whole part of target over size is given to
every document as copies. The rest is drawn: one more copy of some documents, longer
ones likelier, as a text of a few words teaches little. A document's
inclusion probability ``p`` grows with a power of its length, at a rate that makes the
expected words meet the target; where it would exceed one, the copy is certain.
Documents are ranked by random odds over inclusion odds,
``(u / (1 - u)) / (p / (1 - p))``, and the first ones are taken until the
source's words are met. Where a long document comes next, shorter ones of the rest
close the gap: twice the longest that fits, then the one nearest to what is missing.

Random numbers are hashes of the document, so a rerun gives the same mix. Null
and empty texts have no words and are never drawn; a null source is a source like any
other; repeated rows are drawn each for itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.tables import WORD, read_table
from starmart.storage import stored

MOST_COPIES = 3
SPREAD = 32


def source_targets(sizes: DataFrame, share: float = 1.0) -> DataFrame:
    """Per source: its ``source_size`` and its ``target`` words.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on and
    divide ``share`` of all words; what a source can't hold (three times its own
    size) goes to the others by weight. That is one water level for all:
    target = min(3 * size, weight * level), the level being the largest that any
    source sees once those with less room per weight are full.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    totals = totals.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
    room = MOST_COPIES * F.col("source_size")
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    fuller = F.coalesce(F.sum(room).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights = F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = totals.withColumn("seen", (share * F.sum("source_size").over(everything) - fuller) / weights)
    level = F.max("seen").over(everything)
    return levels.select("source", "source_size", F.least(room.cast("double"), F.col("weight") * level).alias("target"))


def inclusion_odds(sizes: DataFrame, targets: DataFrame, lean: float) -> DataFrame:
    """Per group and size: the probability ``inclusion`` of one more copy, which sums to the ``open`` words of the group.

    It is min(1, rate * size ** lean). If the documents above some size are
    certain, the others need a rate of the words still open over their sum of size * size ** lean;
    the right rate is the largest that any such size asks for.
    """
    alike = sizes.where("size > 0").groupBy("group", "size").agg(F.count("*").alias("texts")).join(targets, "group")
    longest = Window.partitionBy("group").orderBy(F.desc("size"))
    words = F.col("texts") * F.col("size")
    pull = F.pow("size", F.lit(float(lean)))
    certain = F.coalesce(F.sum(words).over(longest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum(words * pull).over(longest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rates = alike.withColumn("asked", (F.col("open") - certain) / others)
    rate = F.greatest(F.max("asked").over(Window.partitionBy("group")), F.lit(0.0))
    return rates.select("group", "size", F.least(rate * pull, F.lit(1.0)).alias("inclusion"))


def pareto_rank(uniform: Column, inclusion: Column) -> Column:
    """The document's place in Pareto order, from 0 to 1: odds ``q`` of random over inclusion, as ``q / (1 + q)``."""
    random, included = uniform * (1 - inclusion), inclusion * (1 - uniform)
    return random / (random + included)


def _one_more(ranked: DataFrame, nearest: bool) -> DataFrame:
    """``ranked`` with one more document drawn in each group: the longest that fits, or the ``nearest`` to the missing words.

    Rows meet what their group lacks by group and part, so that a large source is spread over tasks.
    """
    drawn = F.coalesce(F.sum(F.when(F.col("drawn"), F.col("size"))), F.lit(0)).alias("words")
    parts = ranked.groupBy("group", "part").agg(F.max("open").alias("open"), drawn)
    lacking = parts.groupBy("group").agg((F.max("open") - F.sum("words")).alias("missing"))
    missing = parts.select("group", "part").join(lacking, "group")
    off = F.abs(F.col("size") - F.col("missing"))
    chosen = (
        ranked.where("not drawn and size > 0")
        .join(missing, ["group", "part"])
        .where(off < F.col("missing") if nearest else F.col("size") <= F.col("missing"))
        .groupBy("group", "part")
        .agg(F.min(F.struct(off.alias("off"), "part", "within")).alias("last"))
        .groupBy("group")
        .agg(F.min("last").alias("last"))
        .select("group", "last.part", "last.within", F.lit(True).alias("closes"))
    )
    more = ranked.join(chosen, ["group", "part", "within"], "left")
    return more.withColumn("drawn", F.col("drawn") | F.coalesce("closes", F.lit(False))).drop("closes")


def mix_sources(docs: DataFrame, share: float = 1.0, seed: int = 1, lean: float = 0.5, parts: int = 4096) -> DataFrame:
    """Per document of ``docs`` (doc_id, source, text): its words, its source's size and target, and its ``copies``.

    ``lean`` is the power of a text's length that its odds grow with; 0 draws all alike.
    A source is cut in ``parts`` along its Pareto order; their summed sizes tell
    which part the target falls in, so that no task ranks a whole source.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 11) + 0.5) / float(1 << 53)
    group = F.struct("source").alias("group")  # a struct is never null, so a null source joins as well
    sizes = docs.select("doc_id", "source", words.alias("size"))
    sizes = stored(sizes.select("*", group, uniform.alias("uniform")), "mix")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = (
        source_targets(sizes, share)
        .withColumn("whole", F.floor(ratio + 1e-9))
        .withColumn("open", F.greatest(ratio - F.col("whole"), F.lit(0.0)) * F.col("source_size"))
        .select(group, "source_size", "target", "whole", "open")
    )
    # Texts meet the few rows of their source by one of many copies of these, since one source may hold most texts.
    spread = F.floor(F.col("uniform") * SPREAD).cast("int")
    copied = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("spread")
    odds = inclusion_odds(sizes, targets, lean)
    odds = sizes.select("group", "size").distinct().join(targets, "group").join(odds, ["group", "size"], "left")
    ranked = sizes.withColumn("spread", spread).join(odds.select("*", copied), ["group", "size", "spread"]).drop("spread")
    ranked = ranked.withColumn("inclusion", F.coalesce("inclusion", F.lit(0.0)))
    ranked = ranked.withColumn("rank", pareto_rank(F.col("uniform"), F.col("inclusion")))
    ranked = ranked.withColumn("part", F.floor(F.col("rank") * parts).cast("int"))

    before = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    in_part = Window.partitionBy("group", "part").orderBy("rank", "uniform", "doc_id", "size")
    upto = F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = stored(ranked.withColumn("within", F.row_number().over(in_part)).withColumn("upto", upto), "mix-ranks")
    starts = ranked.groupBy("group", "part").agg(F.sum("size").alias("words"))
    starts = starts.select("group", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    drawn = (F.col("inclusion") > 0) & (F.col("start") + F.col("upto") <= F.col("open"))
    ranked = stored(ranked.join(starts, ["group", "part"]).withColumn("drawn", drawn), "mix-ranks")

    for nearest in (False, False, True):
        ranked = stored(_one_more(ranked, nearest), "mix-ranks")
    copies = (F.col("whole") + F.col("drawn").cast("int")).cast("int").alias("copies")
    return ranked.select("doc_id", "source", "size", "source_size", "target", copies)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words each document gives to a mix as large as the corpus, its repeats counted."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "copies")
