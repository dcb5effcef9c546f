"""Texts that share most of their shingles, joined exactly and grouped by reachable links.

A text's set holds its distinct word sequences of one length, three words unless
the caller says otherwise, in the order of their hashes. Sets link when they share
the given percentage of their union, 90 by default. A set with more shingles of its
own than linked sets can differ in links with none and is left out first; most texts
are. That order is cut into more blocks than two linked sets can have
differences, so linked sets have a block in common that is equal throughout. The
index lists sets by position and content of their blocks: whoever differs there
is skipped, also texts that only share a passage.

Two more ideas keep the join from comparing all pairs of a large group of copies:

- *Answers from a similar set.* In each index list every set is compared with one
  leader, the set with the most company. What two sets have in common follows
  from how they differ from their leader: sets that link, but not both with the
  leader, share a good part of those differences. So the next index holds only a
  set's differences, those first that hardly any other set has.
- *Block skipping.* A list's sets fall in blocks of equal distance from the leader
  and equal position. Both bound the overlap, so most pairs of blocks are skipped
  whole, as are blocks whose sets are already known to be in one component.

This repeats until no list has a pair left that could link two components; after
``LEVELS`` rounds the pairs left over are compared one by one. Equal sets are one
set throughout. No link is lost: every pair that could link is either compared
or already in one component.

Texts shorter than a shingle have their whole sequence as the only shingle. Null
texts and texts without words have an empty set and link with nothing. Repeated
rows link with each other. A row with a null id joins equal texts only, and a null
id never names a component of other rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.tables import read_table
from starmart.llm.text_batches import cut_by_bytes
from starmart.llm.word_hashes import long_lists, mixed, window_hashes, word_hashes
from starmart.storage import discard, stored

SHINGLE_WORDS = 3
#: Sets link when 100 * intersection >= percent * union.
PERCENT = 90
LEVELS = 3


def _bounds(largest: int) -> np.ndarray:
    """Upper sizes of the classes in which sets are compared, each 1.4 times the one before."""
    bounds = [10]
    while bounds[-1] < largest:
        bounds.append(bounds[-1] * 7 // 5)
    return np.array(bounds)


def _blocks(members: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """Names of the set's blocks, in the class of its size and those of larger sets that it can link with.

    Sets of a class differ in at most ``most`` members, so of ``most + spare`` blocks ``spare`` are equal.
    Empty blocks bring unlike sets together. They are named only if the set has ``spare`` or more, as then
    all equal ones may be empty; ``spare`` is about twice the number that even the class's smallest sets have.
    """
    n = len(members)
    u = members.view(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(u), dtype=np.uint64)])
    names = []
    for bound in bounds[np.searchsorted(bounds, n) : np.searchsorted(bounds, n * 100 // percent) + 1]:
        most = int(2 * bound * (100 - percent) // (100 + percent))
        if most:  # otherwise only equal sets link
            spare = 3 + int(2 * most * np.exp(-percent * bound / 140 / most))
            edges = np.linspace(-(2.0**63), 2.0**63, most + spare + 1)[1:-1]
            cuts = np.concatenate([[0], np.searchsorted(members, edges.astype(np.int64)), [n]])
            content = sums[cuts[1:]] - sums[cuts[:-1]]
            place = mixed(np.arange(most + spare, dtype=np.uint64) + np.uint64(int(bound) << 24))
            filled = np.diff(cuts) > 0
            keep = filled if (~filled).sum() < spare else slice(None)
            names.append(mixed(content + place)[keep])
    return np.concatenate(names) if names else np.zeros(0, np.uint64)


def _sets(batches: Iterator[pa.RecordBatch], whole: bool, width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Id, size and name of each text's set, with its members and the names of its blocks.

    Unless ``whole``, there are no blocks, and only the members in the first part of the
    range of hashes: half as many again as the share in which linked sets can differ.
    """
    end = min(2.0**63, 1.5 * (100 - percent) / 100 * 2.0**64 - 2.0**63)
    for batch in cut_by_bytes(batches):
        words, ends = word_hashes(batch["text"])
        windows = window_hashes(words, width).view(np.int64)
        sets = []
        for a, b in zip(ends[:-1], ends[1:], strict=True):
            short = 0 < b - a < width
            sets.append(window_hashes(words[a:b], b - a).view(np.int64) if short else np.unique(windows[a : max(a, b - width + 1)]))
        names = []
        for members in sets:  # two sums of differently mixed members name the set
            u = members.view(np.uint64)
            sums = [mixed(u).sum(dtype=np.uint64), mixed(u ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64)]
            names.append(np.array(sums, np.uint64).tobytes())
        bounds = _bounds(2 * max((len(x) for x in sets), default=0))
        blocks = [_blocks(x, bounds, percent) if whole else np.zeros(0, np.uint64) for x in sets]
        members = [(x if whole else x[x < end]).view(np.uint64) for x in sets]
        columns = [batch["doc_id"].cast(pa.int64()), pa.array([len(x) for x in sets], pa.int64()), pa.array(names, pa.binary())]
        yield pa.RecordBatch.from_arrays([*columns, long_lists(members), long_lists(blocks)], ["doc_id", "n", "name", "members", "blocks"])


def _text_sets(docs: DataFrame, whole: bool, width: int, percent: int) -> DataFrame:
    schema = "doc_id long, n long, name binary, members array<long>, blocks array<long>"
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _sets(batches, whole, width, percent), schema)


def _too_different(sets: DataFrame, percent: int) -> DataFrame:
    """(number) of the ``sets`` (number, n, members) that link with no other: too many of their members are in no other set."""
    members = sets.select("number", "n", F.explode("members").alias("member"))
    alone = members.groupBy("member").agg(F.count("*").alias("sets"), F.min("number").alias("number"), F.min("n").alias("n")).where("sets = 1")
    return alone.groupBy("number", "n").agg(F.count("*").alias("own")).where(100 * F.col("own") > (100 - percent) * F.col("n")).select("number")


def _with_leaders(lists: DataFrame) -> DataFrame:
    """(name, leader): every set of ``lists`` (of, member, name) with the leader of each of its lists."""
    key = ["of", "member"]
    sizes = lists.groupBy(key).agg(F.count("*").alias("company")).where("company > 1")
    company = lists.join(sizes, key).groupBy("name").agg(F.sum("company").alias("company"))
    leaders = lists.join(company, "name").groupBy(key).agg(F.max(F.struct("company", "name"))["name"].alias("leader"))
    leaders = leaders.join(sizes, key, "left_semi")
    return lists.join(leaders, key).where("name != leader").select("name", "leader").distinct()


def _surroundings(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(leader, around): the members of a few of the sets that are compared with a leader of three or more."""
    some = [F.min_by("name", F.xxhash64("name", F.lit(i))) for i in range(4)]
    few = pairs.groupBy("leader").agg(F.array_distinct(F.array(*some)).alias("few"), F.count("*").alias("sets")).where("sets > 2")
    members = few.select("leader", F.explode("few").alias("name")).join(sets, "name")
    return members.groupBy("leader").agg(F.array_distinct(F.flatten(F.collect_list("members"))).alias("around"))


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Whether each (name, leader) links, their ``distance``, and the first members in which they differ.

    Members that few other sets differ in come first; the order matters for speed alone.
    """
    pairs = stored(pairs, "pairs")
    # Only leaders meet the pairs, and all three uses of ``sets`` read the same columns by name, so that they share one shuffle.
    leaders = sets.join(pairs.select(F.col("leader").alias("name")).distinct(), "name", "left_semi")
    theirs = leaders.select(F.col("name").alias("leader"), F.col("members").alias("theirs"))
    theirs = theirs.join(_surroundings(pairs, sets), "leader", "left")
    # Most sets may have the same leader. Spark splits them only where either side comes straight from a shuffle.
    parts = pairs.join(sets, "name").join(theirs.hint("rebalance"), "leader").select(
        "name", "leader", F.size("members").alias("n"), F.size("theirs").alias("m"),
        F.array_except("members", "theirs").alias("own"),
        F.array_except("theirs", "members").alias("lacking"),
        F.coalesce("around", F.array().cast("array<long>")).alias("around"),
    )
    common = F.col("n") - F.size("own")
    linked = 100 * common >= percent * (F.col("n") + F.col("m") - common)
    # A set that links with this one differs from it in no more members than ``others``.
    others = F.floor(F.col("n") * (100 - percent) / percent).cast("int")
    in_order = F.concat(
        F.array_except("own", "around"),
        F.array_intersect("lacking", "around"),
        F.array_intersect("own", "around"),
        F.array_except("lacking", "around"),
    )
    return parts.select(
        "name", "leader", "n", linked.alias("linked"),
        (F.size("own") + F.size("lacking")).alias("distance"),
        F.slice(in_order, F.lit(1), others + 1).alias("first"),
    )


def components(links: DataFrame) -> DataFrame:
    """(name, component) of every set in ``links`` (a, b): the least name it reaches."""
    sides = links.select("a", "b").union(links.select("b", "a")).distinct()
    sides = stored(sides, "links")
    found = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("component")).withColumnRenamed("a", "name")
    found = stored(found, "components")
    while True:
        near = sides.join(found, sides["b"] == found["name"]).groupBy("a").agg(F.min("component").alias("near"))
        step = found.join(near, found["name"] == near["a"]).select("name", F.least("component", "near").alias("next"), "component")
        over = found.select(F.col("name").alias("next"), F.col("component").alias("far"))
        step = stored(step.join(over, "next").select("name", F.least("next", "far").alias("next"), "component"), "components")
        changed = step.where("next != component").limit(1).count()
        found = step.select("name", F.col("next").alias("component"))
        if not changed:
            return found


def _open_lists(compared: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """The lists below each leader with the sets that may still link two components.

    Two sets at distances d and e from their leader link if they share at least
    ``(d + e - c * (n + m)) / 2`` of their differences, n and m being their sizes and c
    the most that linked sets differ in per member. If the first one shared is at
    position p of a set's differences, they share ``d - p`` at most. Hence ``need``
    of either set may not exceed ``reach`` of the other; both are whole numbers.
    """
    key = ["of", "member"]
    rows = compared.select(F.col("leader").alias("of"), F.posexplode("first").alias("position", "member"), "name", "n", "distance")
    need = (100 + percent) * F.col("distance") - (100 - percent) * F.col("n")
    reach = 2 * (100 + percent) * (F.col("distance") - F.col("position")) - F.col("need")
    rows = rows.withColumn("need", need).withColumn("reach", reach).drop("position", "n", "distance")
    rows = rows.join(found, "name", "left").withColumn("component", F.coalesce("component", "name"))
    span = [F.min("component").alias("low"), F.max("component").alias("high")]
    mixed_lists = rows.groupBy(key).agg(*span).where("low != high").select(key)
    rows = stored(rows.join(mixed_lists, key, "left_semi"), "lists")

    blocks = rows.groupBy(*key, "need", "reach").agg(*span)
    a, b = blocks.alias("a"), blocks.alias("b")
    fits = F.expr("a.of = b.of and a.member = b.member and a.need <= b.reach and b.need <= a.reach")
    apart = F.expr("a.low != b.low or a.high != b.high or a.low != a.high")
    open_blocks = a.join(b, fits & apart, "left_semi")
    return stored(rows.join(open_blocks, [*key, "need", "reach"], "left_semi"), "open")


def _pairs_left(lists: DataFrame) -> DataFrame:
    """Every pair of sets that may link two components."""
    a, b = lists.alias("a"), lists.alias("b")
    fits = F.expr("a.of = b.of and a.member = b.member and a.need <= b.reach and b.need <= a.reach and a.component < b.component")
    return a.join(b, fits).select("a.name", F.col("b.name").alias("leader")).distinct()


def link_sets(lists: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(name, component) of the sets that link with another, among those that ``lists`` (of, member, name) bring together.

    ``sets`` has the name and members of every set in the lists.
    """
    links = None
    for level in range(LEVELS + 1):
        pairs = _with_leaders(lists) if level < LEVELS else _pairs_left(lists)
        compared = stored(_compare(pairs, sets, percent), "compared")
        new = compared.where("linked").select(F.col("name").alias("a"), F.col("leader").alias("b"))
        links = new if links is None else links.union(new)
        found = components(links)
        if level == LEVELS:
            break
        lists = _open_lists(compared, found, percent)
        if lists.isEmpty():
            break
    return found


def group_texts(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text), by shingles of ``width`` words.

    ``percent`` is from 50 to 100.
    """
    texts = stored(_text_sets(docs, False, width, percent).drop("blocks"), "sets")
    rows = stored(texts.select("doc_id", "n", "name"), "rows")
    # Equal sets are one from here on, with a short number of its own, since the index repeats it for every block.
    ids = texts.where("n > 0").groupBy("name").agg(F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("members").alias("members"))
    ids = stored(ids.withColumn("number", F.monotonically_increasing_id()), "ids")
    discard(texts)
    named = stored(ids.select("name", "id", "number"), "named")
    near = stored(named.join(_too_different(ids, percent), "number", "left_anti"), "near")
    discard(ids)
    # Those left are few: only now are their texts read for all members, and judged by them.
    whole = _text_sets(docs.join(near, docs["doc_id"] == near["id"], "left_semi"), True, width, percent)
    whole = stored(whole.join(near.select("name", "number"), "name").drop("doc_id", "name").dropDuplicates(["number"]), "whole")
    sets = stored(whole.join(_too_different(whole, percent), "number", "left_anti").withColumnRenamed("number", "name"), "members")
    discard(whole)
    company = F.count("*").over(Window.partitionBy("member"))
    lists = sets.select(F.explode("blocks").alias("member"), "name").withColumn("company", company)
    lists = stored(lists.where("company > 1").select(F.lit(0).cast("long").alias("of"), "member", "name"), "lists")
    sets = sets.select("name", "members")
    found = link_sets(lists, sets, percent)

    named = named.join(found.withColumnRenamed("name", "number"), "number", "left")
    least = named.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    named = named.join(least, "component", "left").select("name", F.coalesce("least", "id").alias("component_id"))
    return rows.join(stored(named, "named"), "name", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return group_texts(read_table(spark, folder, "documents"))
