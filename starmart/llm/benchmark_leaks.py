"""Training texts that hold test items, also edited or paraphrased ones.

Three-word sequences with a word that few test items use are the seeds. A text's
passages around seeds are joined to the items that own them, and each pair is
aligned word by word (Smith-Waterman: 2 for an equal word, -1 for a changed,
missing or added one). The score is the share of the item's best possible
alignment; from 0.4 on the text counts as holding the item.

Case and punctuation don't count. Null and empty texts hold nothing, items under
three words are too short to tell, and null ids are reported as null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table
from starmart.llm.word_hashes import PUNCTUATION, long_lists, window_hashes, word_hashes
from starmart.storage import stored

SEED_WORDS = 3
LEAK_SCORE = 0.4
#: Seeds this near belong to one passage, which goes on for the length of their items and ``MARGIN`` words on either side.
GAP, MARGIN = 80, 40
#: Size of the filter that tells most other sequences from seeds: 2 MB however many items there are.
FILTER_BITS = 24


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, ends = word_hashes(batch["text"], PUNCTUATION)
        lists = [words[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        seeds = [window_hashes(x, SEED_WORDS) for x in lists]
        yield pa.RecordBatch.from_arrays([batch["item_id"], long_lists(lists), long_lists(seeds)], ["item_id", "words", "seeds"])


def rare_seeds(items: DataFrame, common: float = 0.01) -> DataFrame:
    """(seed, item, reach): sequences with a word in at most ``common`` of the items (or two), or all if an item has none.

    Two to the power of ``reach`` is the number of words from a seed within which a copy of the item lies.
    """
    words = items.select("item", F.explode(F.array_distinct("words")).alias("word"))
    spread = words.groupBy("word").agg(F.count("*").alias("in_items"))
    limit = items.agg(F.greatest(F.lit(2.0), common * F.count("*")).alias("limit"))
    rare = words.join(spread, "word").join(F.broadcast(limit), F.col("in_items") <= F.col("limit"))
    rare = rare.groupBy("item").agg(F.collect_set("word").alias("rare"))  # of one item
    own = F.filter(
        "seeds", lambda s, i: F.arrays_overlap(F.slice("words", i + 1, F.lit(SEED_WORDS)), F.col("rare"))
    )
    chosen = F.when(F.size(own) > 0, own).otherwise(F.col("seeds"))
    reach = F.ceil(F.log2(F.size("words") + MARGIN)).cast("int")
    return items.join(rare, "item", "left").select(F.explode(F.array_distinct(chosen)).alias("seed"), "item", reach.alias("reach"))


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """One bit for each value of the seeds' last ``FILTER_BITS`` bits, as bytes of 0 and 1."""
    slot = F.col("seed").bitwiseAND((1 << FILTER_BITS) - 1)
    maps = seeds.select(F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("bit"))
    bits = np.zeros((1 << FILTER_BITS) + 65536, np.uint8)
    for row in maps.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("map")).collect():
        part = np.unpackbits(np.frombuffer(bytes(row.map), np.uint8), bitorder="little")
        at = (row.bucket - 1) * len(part) + 1  # buckets count from 1, and the first holds 1 to 32768
        bits[max(at, 0) : at + len(part)] |= part[max(-at, 0) :]
    return bits


def passages_with_seeds(docs: DataFrame, filters: dict[int, np.ndarray]) -> DataFrame:
    """(doc_id, start, words, seeds): the parts of the texts around possible seeds, given the filter of each reach."""
    shared = docs.sparkSession.sparkContext.broadcast([(reach, np.packbits(filters[reach])) for reach in sorted(filters)])
    mask = np.uint64((1 << FILTER_BITS) - 1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros((1 << FILTER_BITS) + 65536, np.uint8)
        for reach, bits in shared.value:
            known[np.unpackbits(bits).view(bool)] = reach
        for batch in batches:
            words, ends = word_hashes(batch["text"], PUNCTUATION)
            seeds = window_hashes(words, SEED_WORDS)
            hits = np.flatnonzero(known[(seeds & mask).astype(np.int64)])
            owner = np.searchsorted(ends, hits, side="right") - 1
            whole = hits + SEED_WORDS <= ends[owner + 1]  # not over the end of a text
            hits, owner = hits[whole], owner[whole]
            new = np.ones(len(hits), bool)
            new[1:] = (np.diff(hits) > GAP) | (np.diff(owner) > 0)
            firsts = np.flatnonzero(new)
            far = np.int64(1) << known[(seeds[hits] & mask).astype(np.int64)].astype(np.int64)
            low = np.minimum.reduceat(hits - far, firsts) if len(hits) else hits
            high = np.maximum.reduceat(hits + SEED_WORDS + far, firsts) if len(hits) else hits
            groups = list(zip(firsts, np.append(firsts[1:], len(hits)), strict=True)) if len(hits) else []
            spans = [
                (max(s, ends[owner[a]]), min(e, ends[owner[a] + 1]))
                for s, e, a in zip(low, high, firsts, strict=True)
            ]
            rows = pa.array(owner[firsts], pa.int64())
            start = pa.array([int(s - ends[owner[a]]) for (s, _), (a, _) in zip(spans, groups, strict=True)], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(rows).cast(pa.int64()),
                    start,
                    long_lists([words[s:e] for s, e in spans]),
                    long_lists([np.unique(seeds[hits[a:b]]) for a, b in groups]),
                ],
                ["doc_id", "start", "words", "seeds"],
            )

    schema = "doc_id long, start long, words array<long>, seeds array<long>"
    return docs.select("doc_id", "text").mapInArrow(find, schema)


def align(text: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of two word sequences, and where in ``text`` it ends."""
    best, at = 0, 0
    row = np.zeros(len(text) + 1, np.int64)
    place = np.arange(len(text) + 1)
    for word in item:
        step = np.maximum(row - 1, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(text == word, 2, -1))
        row = np.maximum.accumulate(step + place) - place  # words of the text left out, one point each
        top = int(row.argmax())
        if row[top] > best:
            best, at = int(row[top]), top
    return best, at


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, items = batch["words"], batch["item_words"]
        found = [align(t.values.to_numpy(), i.values.to_numpy()) for t, i in zip(texts, items, strict=True)]
        score = [s / (2 * len(i)) for (s, _), i in zip(found, items, strict=True)]
        end = pa.compute.add(batch["start"], pa.array([e for _, e in found], pa.int64()))
        columns = [batch["doc_id"], batch["item_id"], pa.array(score, pa.float64()), end]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "score", "end_word"])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score, end_word): every test item that a text holds, where its best copy ends."""
    schema = "item_id long, words array<long>, seeds array<long>"
    benchmark = benchmark.select(F.col("item_id").cast("long"), "text")
    items = benchmark.mapInArrow(_item_words, schema).where(F.size("seeds") > 0)
    items = stored(items.withColumn("item", F.xxhash64("item_id", "words")).dropDuplicates(["item"]), "items")
    seeds = stored(rare_seeds(items), "seeds")
    reaches = [r.reach for r in seeds.select("reach").distinct().collect()]
    passages = passages_with_seeds(docs, {reach: seed_filter(seeds.where(F.col("reach") == reach)) for reach in reaches})
    passages = stored(passages.withColumn("passage", F.xxhash64("doc_id", "start", "words")), "passages")

    pairs = passages.select("passage", F.explode("seeds").alias("seed")).join(seeds, "seed").select("passage", "item").distinct()
    aligned = (
        passages.select("passage", "doc_id", "start", "words")
        .join(pairs, "passage")
        .join(items.select("item", "item_id", F.col("words").alias("item_words")), "item")
        .mapInArrow(_score, "doc_id long, item_id long, score double, end_word long")
    )
    best = F.max(F.struct("score", "end_word")).alias("best")
    return aligned.where(F.col("score") >= LEAK_SCORE).groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in the documents."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
