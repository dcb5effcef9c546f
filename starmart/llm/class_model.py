"""A class-based bigram language model (Brown clustering by exchange), trained and scored over the corpus.

The probability of a word is that of its class after the class before it, times
that of the word within its class. All words are clustered by exchange: each moves
to the class that makes the text likeliest, until the text gets no likelier. Words
that make up at least one in ``FIRST`` of all words, and so at most that many,
begin, one after the other. Those that make up one in ``FREQUENT`` follow in sweeps
that move all of them at once. The texts are read once for this: a table of
neighbouring words serves every sweep. A rarer word then joins the
class that its neighbours make likeliest. A class
keeps the share of its words seen once for words never seen, which count as one
event, as in the unigram base.

Only frequent words are held whole, whose number is bounded: texts are dealt into blocks, and each block
is scored with the entries of its own words, found by a join. Null and empty
texts hold the end token only; without training texts the score is the base's.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import in_fold, read_table
from starmart.llm.text_batches import cut_by_bytes
from starmart.llm.word_hashes import word_hashes
from starmart.storage import discard, stored

CLASSES = 32
FIRST = 2048
FREQUENT = 1 << 20
BLOCK_WORDS = 2_000_000
END = CLASSES  # the class of the end token, which also stands before each text
SIDE = CLASSES + 1  # classes that a neighbour can have
PASS_BYTES = 32 << 20
PLACE_BITS = 22  # enough for both sides of every frequent word
#: Sweeps end when one makes the text likelier by less than this share.
LEAST_RISE = 1e-4


class Model(NamedTuple):
    tokens: int  # words and ends in the training texts
    texts: int
    distinct: int
    after: np.ndarray  # log10 probability of a class after a class
    within: np.ndarray  # log10 of one over the words of a class, less what is kept for unseen ones
    unseen: np.ndarray  # log10 probability of a word never seen after a class


def _summed(keys: np.ndarray, names: list[str]) -> pa.RecordBatch:
    keys, counts = np.unique(keys, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut_by_bytes(batches, most=PASS_BYTES):
            yield _summed(word_hashes(batch["text"])[0], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _padded(words: np.ndarray, ends: np.ndarray, end: int) -> np.ndarray:
    """The texts' numbers in a row with ``end`` before the first text and after each."""
    return np.concatenate([[end], np.insert(words, ends[1:], end)])


def _numbers(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Place of each word in the sorted ``known``, or their count if it isn't there."""
    at = np.searchsorted(known, hashes.view(np.int64))
    return np.where(np.append(known, 0)[at] == hashes.view(np.int64), at, len(known)) if len(known) else at


def known_pairs(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """(first, second, n): how often each known word, by its number, follows another; ``len(known)`` is the end of a text."""
    end, side = len(known), len(known) + 2

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut_by_bytes(batches, most=PASS_BYTES):
            words, ends = word_hashes(batch["text"])
            row = _numbers(words, known)
            row = _padded(np.where(row == end, end + 1, row), ends, end)
            both = (row[:-1] <= end) & (row[1:] <= end)
            yield _summed((row[:-1] * side + row[1:])[both], ["pair", "n"])

    found = docs.select("text").mapInArrow(pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return found.select(F.expr(f"cast(pair div {side} as int)").alias("first"), (F.col("pair") % side).cast("int").alias("second"), "n")


def label_pairs(pairs: DataFrame, labels: np.ndarray, side: int) -> np.ndarray:
    """How often each of ``side`` labels follows another, for words labelled by their number; -1 is no label."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(side * side)
        for batch in batches:
            a, b = labels[batch["first"].to_numpy()], labels[batch["second"].to_numpy()]
            both = (a >= 0) & (b >= 0)
            total += np.bincount((a * side + b)[both], batch["n"].to_numpy()[both], side * side)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["pair", "n"])

    found = pairs.mapInArrow(count, "pair long, n double").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(side * side)
    counts[found["pair"].to_numpy(np.int64)] = found["n"]
    return counts.reshape(side, side)


def _entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(counts: np.ndarray, classes: int = CLASSES, sweeps: int = 12) -> np.ndarray:
    """Class of each word by exchange clustering of the pair counts, whose last row and column are a class of their own."""
    n = len(counts) - 1
    member = np.append(np.arange(n) % classes, classes)
    hot = np.eye(classes + 1)[member]
    follow, lead = counts @ hot, counts.T @ hot  # per word: classes after it, classes before it
    between = hot.T @ follow
    for _ in range(sweeps):
        moved = 0
        for w in range(n):
            old, after, before, own = member[w], follow[w].copy(), lead[w].copy(), counts[w, w]
            after[old] -= own
            before[old] -= own
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= own
            rows, columns = between[:classes], between[:, :classes].T
            gain = (_entropy(rows + after) - _entropy(rows)).sum(1) + (_entropy(columns + before) - _entropy(columns)).sum(1)
            i = np.arange(classes)
            same = between[i, i]
            gain += _entropy(same + after[:classes] + before[:classes] + own) + _entropy(same)
            gain -= _entropy(same + after[:classes]) + _entropy(same + before[:classes])
            gain -= _entropy(rows.sum(1) + after.sum() + own) - _entropy(rows.sum(1))
            gain -= _entropy(columns.sum(1) + before.sum() + own) - _entropy(columns.sum(1))
            new = int(gain.argmax())
            between[new] += after
            between[:, new] += before
            between[new, new] += own
            if new != old:
                moved += 1
                member[w] = new
                for table, part in ((follow, counts[:, w]), (lead, counts[w])):
                    table[:, old] -= part
                    table[:, new] += part
        if moved < n / 200:
            break
    return member[:n]


def _log(x: np.ndarray) -> np.ndarray:
    return np.log10(np.maximum(x, 1e-300))


def likeliest(around: np.ndarray, old: np.ndarray, between: np.ndarray) -> np.ndarray:
    """The class of each word that makes the text likeliest while all others stay.

    ``around`` has a row per word: how often a neighbour of each class stands before
    it, then after it. ``old`` is the class that it leaves, -1 if it has none. Where no neighbour
    has a class, nothing speaks for one, and the word keeps ``old``.
    """
    leaves = np.flatnonzero(old >= 0)
    word, place = np.nonzero(around)
    times = around[word, place][:, None]
    others = np.hstack([between[:, :CLASSES].T, between[:CLASSES]])[:, place].T
    from_class = np.flatnonzero(old[word] >= 0)
    others[from_class, old[word[from_class]]] -= times[from_class, 0]
    gain = np.zeros((len(around), CLASSES))
    if len(word):
        firsts = np.flatnonzero(np.diff(word, prepend=-1))
        gain[word[firsts]] = np.add.reduceat(_entropy(others + times) - _entropy(others), firsts)
    for side, size in ((around[:, :SIDE], between[:, :CLASSES].sum(0)), (around[:, SIDE:], between[:CLASSES].sum(1))):
        n = side.sum(1)
        others = np.tile(size, (len(around), 1))
        others[leaves, old[leaves]] -= n[leaves]
        gain -= _entropy(others + n[:, None]) - _entropy(others)
    new = gain.argmax(1)
    each = np.arange(len(around))
    stay = (old >= 0) & (gain[each, old] >= gain[each, new] - 1e-9) | ~around.any(1)
    return np.where(stay, old, new)


def _listed(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every entry in the rows' lists: the row, the place and the times."""
    of = np.repeat(np.arange(len(part)), pc.list_value_length(part["around"]).to_numpy())
    entries = part["around"].flatten().to_numpy()
    return of, entries & ((1 << PLACE_BITS) - 1), entries >> PLACE_BITS


def _lists(found: DataFrame) -> DataFrame:
    """(word, around) of the rows (word, place, n): each place and its n as one number. A place may come several times."""
    entry = F.shiftleft(F.col("n"), PLACE_BITS) + F.col("place")
    return found.groupBy("word").agg(F.collect_list(entry).alias("around"))


def known_neighbours(pairs: DataFrame) -> DataFrame:
    """(word, around) of every known word, by place: twice its neighbour's number, one more if that stands after it."""
    end = pairs.agg(F.max("first")).first()[0]  # every text begins after an end
    before = F.struct(F.col("second").alias("word"), (2 * F.col("first")).alias("place"), "n")
    after = F.struct(F.col("first").alias("word"), (2 * F.col("second") + 1).alias("place"), "n")
    sides = pairs.where("first != second").select(F.explode(F.array(before, after)).alias("at")).select("at.*")
    return _lists(sides.where(F.col("word") != end))


def exchanged(around: DataFrame, member: np.ndarray, between: np.ndarray) -> np.ndarray:
    """The classes of all known words after each has moved to its likeliest."""
    classes = np.append(member, END)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                of, place, times = _listed(part)
                beside = classes[place // 2]
                keys = (of * 2 * SIDE + place % 2 * SIDE + beside)[beside >= 0]
                counts = np.bincount(keys, times[beside >= 0], len(part) * 2 * SIDE).reshape(-1, 2 * SIDE)
                new = likeliest(counts, member[part["word"].to_numpy()], between)
                yield pa.RecordBatch.from_arrays([part["word"], pa.array(new)], ["word", "class"])

    moved = around.mapInArrow(move, "word int, class long").toPandas()
    member = member.copy()
    member[moved["word"].to_numpy(np.int64)] = moved["class"]
    return member


def cluster_known(pairs: DataFrame, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of each known word, and how often each class follows another; ``first`` tells which words begin."""
    places = np.full(len(first) + 1, -1)
    places[np.flatnonzero(first)] = np.arange(first.sum())
    places[-1] = first.sum()
    member = np.full(len(first), -1)
    member[first] = exchange(label_pairs(pairs, places, first.sum() + 1))
    between = label_pairs(pairs, np.append(member, END), SIDE)
    if not len(first):
        return member, between
    around = stored(known_neighbours(pairs), "neighbours")
    member = exchanged(around, member, between)
    member = np.where(member < 0, np.arange(len(member)) % CLASSES, member)
    between = label_pairs(pairs, np.append(member, END), SIDE)
    while True:
        moved = exchanged(around, member, between)
        now = label_pairs(pairs, np.append(moved, END), SIDE)
        rise = likelihood(now) - likelihood(between)
        enough = rise <= LEAST_RISE * abs(likelihood(between))
        if rise > 0:
            member, between = moved, now
        if enough:
            discard(around)
            return member, between


def rare_neighbours(docs: DataFrame, known: np.ndarray, member: np.ndarray) -> DataFrame:
    """(word, around) of every word that isn't known, by place: the classes before and after it, as ``before * (SIDE + 1) + after``.

    ``SIDE`` stands for a neighbour that isn't known either.
    """
    classes = np.append(member, SIDE)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut_by_bytes(batches, most=PASS_BYTES):
            words, ends = word_hashes(batch["text"])
            row = _padded(classes[_numbers(words, known)], ends, END)
            here = np.flatnonzero(row == SIDE)
            rare = _padded(words.view(np.int64), ends, 0)[here]
            found = pa.table({"word": rare, "place": row[here - 1] * (SIDE + 1) + row[here + 1]})
            yield from found.group_by(["word", "place"]).aggregate([([], "count_all")]).to_batches()

    return _lists(docs.select("text").mapInArrow(find, "word long, place long, n long"))


def place_rare(around: DataFrame, between: np.ndarray) -> DataFrame:
    """``around`` with the likeliest ``class`` of each word, or any where no neighbour is known."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                of, place, times = _listed(part)
                counts = np.zeros((len(part), 2, SIDE + 1))
                for side, beside in enumerate(np.divmod(place, SIDE + 1)):
                    np.add.at(counts, (of, side, beside), times)
                new = likeliest(counts[:, :, :SIDE].reshape(-1, 2 * SIDE), np.full(len(part), -1), between)
                new = np.where(new < 0, part["word"].to_numpy() % CLASSES, new)
                yield part.append_column("class", pa.array(new))

    return around.mapInArrow(place, "word long, around array<long>, class long")


def rare_class_pairs(docs: DataFrame, known: np.ndarray, rare: DataFrame) -> np.ndarray:
    """How often each class follows another where at least one of the two words isn't known."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut_by_bytes(batches, most=PASS_BYTES):
            words, ends = word_hashes(batch["text"])
            row = _padded(_numbers(words, known) == len(known), ends, False)
            both = np.flatnonzero(row[:-1] & row[1:])
            words = _padded(words.view(np.int64), ends, 0)
            found = pa.table({"first": words[both], "second": words[both + 1]})
            yield from found.group_by(["first", "second"]).aggregate([([], "count_all")]).to_batches()

    between = np.zeros((SIDE + 1, SIDE + 1))
    each = rare.select("class", F.explode("around").alias("at"))
    each = each.groupBy("class", F.col("at").bitwiseAND((1 << PLACE_BITS) - 1).alias("place"))
    for c, place, n in each.agg(F.sum(F.shiftright("at", PLACE_BITS))).collect():
        between[place // (SIDE + 1), c] += n
        between[c, place % (SIDE + 1)] += n
    classes = rare.select("word", "class")
    pairs = docs.select("text").mapInArrow(find, "first long, second long, n long")
    for side in ("first", "second"):
        named = classes.select(F.col("word").alias(side), F.col("class").alias(f"{side}_class"))
        pairs = pairs.join(named, side)
    for a, b, n in pairs.groupBy("first_class", "second_class").agg(F.sum("n")).collect():
        between[a, b] += n
    return between[:SIDE, :SIDE]


def likelihood(between: np.ndarray) -> float:
    """The part of the text's log likelihood that depends on the classes."""
    return _entropy(between).sum() - _entropy(between.sum(0)).sum() - _entropy(between.sum(1)).sum()


def _by_block(docs: DataFrame, entries: DataFrame, blocks: int, use: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``use`` on every block of texts, with the entries of the words in it."""
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))

    def vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = defaultdict(lambda: np.zeros(0, np.uint64))  # a task has whole blocks, and few of them
        for batch in batches:
            words, ends = word_hashes(batch["text"])
            of = np.repeat(batch["block"].to_numpy(), np.diff(ends))
            for block in np.unique(of):
                own[block] = np.union1d(own[block], words[of == block])
        for block, words in own.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(words), block)), pa.array(words.view(np.int64))], ["block", "word"])

    used = dealt.repartition(blocks, "block").mapInArrow(vocabulary, "block long, word long").join(entries, "word")
    return dealt.groupBy("block").cogroup(used.groupBy("block")).applyInArrow(use, schema)


def _looked_up(texts: pa.Table, used: pa.Table, texts_seen: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts and classes (-1: never seen) of the texts' words, ends between them, and where the texts' words end."""
    used = used.sort_by("word")
    words, ends = word_hashes(texts["text"].combine_chunks())
    at = _numbers(words, used["word"].to_numpy())
    n = _padded(np.append(used["n"].to_numpy(), 0)[at], ends, texts_seen)
    return n, _padded(np.append(used["class"].to_numpy(), -1)[at], ends, END), ends


def train(docs: DataFrame) -> tuple[Model, DataFrame]:
    """The model, and (word, n, class) of every word in ``docs`` (doc_id, text)."""
    counts = stored(count_words(docs), "words")
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    texts = docs.count()
    frequent = counts.where(F.col("n") * FREQUENT >= words).toPandas().sort_values("word")
    known = frequent["word"].to_numpy(np.int64)
    pairs = stored(known_pairs(docs, known), "pairs")
    member, between = cluster_known(pairs, frequent["n"].to_numpy(np.int64) * FIRST >= words)
    discard(pairs)
    rare = stored(place_rare(rare_neighbours(docs, known, member), between), "rare")
    between = between + rare_class_pairs(docs, known, rare)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _numbers(batch["word"].to_numpy().view(np.uint64), known)
            yield batch.append_column("class", pa.array(np.append(member, -1)[at]))

    named = counts.mapInArrow(name, "word long, n long, class long").where("class >= 0")
    entries = stored(named.unionByName(counts.join(rare.select("word", "class"), "word")), "entries")
    discard(counts, rare)

    between = between + 0.5
    size, once = np.zeros(CLASSES + 1), np.zeros(CLASSES + 1)
    size[END] = texts
    for row in entries.groupBy("class").agg(F.sum("n").alias("n"), F.count_if(F.col("n") == 1).alias("once")).collect():
        size[row["class"]], once[row["class"]] = row.n, row.once
    after = between / between.sum(1, keepdims=True)
    new = (once + 0.5) / (size + 1)  # the end token is always known
    new[END] = 0
    model = Model(words + texts, texts, distinct + (texts > 0), _log(after), _log((1 - new) / np.maximum(size, 1)), _log(after @ new))
    return model, entries


def _blocks(words: int) -> int:
    return max(1, round(words / BLOCK_WORDS))


def score_texts(docs: DataFrame, model: Model, entries: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every row of ``docs`` (doc_id, text)."""

    def score(texts: pa.Table, used: pa.Table) -> pa.Table:
        n, c, ends = _looked_up(texts, used, model.texts)
        last = c[np.maximum.accumulate(np.where(c >= 0, np.arange(len(c)), 0))]  # the class before, unseen words passed over
        seen = n[1:] > 0
        kind = np.where(c[1:] >= 0, c[1:], 0)
        base = np.log10((n[1:] + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))
        emitted = model.after[last[:-1], kind] + model.within[kind] + _log(n[1:])
        value = np.where(seen, emitted, model.unseen[last[:-1]]) if model.tokens else base
        firsts = ends[:-1] + np.arange(len(ends) - 1)
        total = lambda x: np.add.reduceat(x, firsts)
        columns = [texts["doc_id"].cast(pa.int64()), np.diff(ends) + 1, total(seen.astype(np.int64))]
        columns += [np.full(len(firsts), model.tokens), total(base), total(value)]
        return pa.table(columns, ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return _by_block(docs, entries, _blocks(model.tokens), score, schema)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, by a model that the held-out fifth taught nothing."""
    docs = read_table(spark, folder, "documents")
    model, entries = train(docs.where(~in_fold(F.col("doc_id"), 5, 1)))
    scored = score_texts(docs, model, entries)
    rest = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select("doc_id", in_fold(F.col("doc_id"), 5, 1).alias("held_out"), *rest)
