"""From raw documents to the shards of a training corpus, stage by stage.

Each stage is a function of the session, the documents that the stage before
kept, and the folder of the other tables. All but the last return documents with
the columns they came with.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm import benchmark_leaks, compression_quality, hash_tree_shards, pareto_mix, shingle_links
from starmart.llm.tables import read_table
from starmart.storage import stored

#: Near copies share this percentage of their sequences of so many words.
NEAR_COPY_WORDS, NEAR_COPY_PERCENT = 5, 80


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = compression_quality.trained_on_labels(spark, sf_dir)
    return docs.where(compression_quality.quality_score(F.col("text"), model) >= compression_quality.KEEP_SCORE)


def with_key(docs: DataFrame, *columns: str) -> DataFrame:
    """Each row of ``docs`` as ``row``, with a ``row_key`` of these columns, which is never null and tells texts with the same id apart."""
    return docs.select(F.struct("*").alias("row"), F.xxhash64(*columns).alias("row_key"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the least id, and all documents without words."""
    keyed = with_key(docs, "doc_id", "text")
    texts = keyed.select(F.col("row_key").alias("doc_id"), "row.text")
    groups = shingle_links.group_texts(texts, NEAR_COPY_WORDS, NEAR_COPY_PERCENT).where("n_shingles > 0")
    groups = groups.groupBy(F.col("doc_id").alias("row_key"), "component_id").agg(F.count("*").alias("rows"))
    groups = stored(groups, "groups")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    first = groups.join(keyed.select("row_key", "row.doc_id"), "row_key").groupBy("component_id").agg(least["row_key"].alias("row_key"))
    copies = stored(groups.join(first, "row_key", "left_anti").select("row_key"), "copies")
    kept = keyed.join(copies, "row_key", "left_anti")
    repeated = stored(groups.where("rows > 1").select("row_key"), "repeated")
    if repeated.isEmpty():
        return kept.select("row.*")
    once = kept.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
    return kept.join(repeated, "row_key", "left_anti").select("row.*").union(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = with_key(docs, "doc_id", "text")
    texts = keyed.select(F.col("row_key").alias("doc_id"), "row.text")
    leaks = benchmark_leaks.find_leaks(texts, read_table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("row_key")).distinct()
    return keyed.join(stored(leaks, "leaks"), "row_key", "left_anti").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the mix, each as often as its source's target asks for."""
    keyed = with_key(docs, "doc_id", "text", "source")
    mixed = pareto_mix.mix_sources(keyed.select(F.col("row_key").alias("doc_id"), "row.source", "row.text"))
    # Of equal rows, each has the least number of copies, and the first ``more`` have one more.
    least = F.min("copies")
    copies = mixed.groupBy(F.col("doc_id").alias("row_key")).agg(
        least.alias("mix_least"), (F.sum("copies") - F.count("*") * least).alias("mix_more"), F.sum("copies").alias("mix_all")
    )
    copies = stored(copies.where("mix_all > 0"), "mix-copies")
    place = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    rows = keyed.withColumn("mix_place", place).join(copies, "row_key")
    times = F.col("mix_least") + (F.col("mix_place") <= F.col("mix_more")).cast("int")
    return rows.select("row", F.explode(F.array_repeat(F.lit(1), times))).select("row.*")


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    tree = hash_tree_shards.even_tree(40)
    return hash_tree_shards.shard_rows(docs, tree, hash_tree_shards.even_tree(41))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written and read again before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
