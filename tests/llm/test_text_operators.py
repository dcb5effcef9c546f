"""The text operators against brute force, exact results and held-out accuracy, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from llm.conftest import made_up_words
from pyspark.sql import functions as F

from starmart.llm import (
    adaptive_quality_rules,
    benchmark_leaks,
    class_model,
    compression_quality,
    hash_tree_shards,
    kernel_language,
    license_lookup,
    page_text,
    pareto_mix,
    shingle_links,
)

TEXTS = "doc_id long, text string"


def edited(words: list[str], edits: int, seed: int) -> list[str]:
    draw, words = random.Random(seed), list(words)
    for i in draw.sample(range(len(words)), edits):
        words[i] = f"new{draw.randrange(10**6)}"
    return words


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, width, percent):
    family = made_up_words(1, 300, 10**6)
    texts = [" ".join(edited(family, i % 14, i)) for i in range(120)]  # some link, most are just too far apart
    texts += [" ".join(family), " ".join(family).upper(), "a b", "a b", "a b c", None, "", " "]
    texts += [" ".join(made_up_words(i, 100, 10**6) + family[:60]) for i in range(20)]  # only share a passage
    texts += [" ".join(made_up_words(99, 40, 10**6)[: 40 - i]) for i in range(8)]
    sets = [shingles(t, width) for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    found = shingle_links.group_texts(spark.createDataFrame(list(enumerate(texts)), TEXTS), width, percent).orderBy("doc_id").collect()
    assert [r.n_shingles for r in found] == [len(s) for s in sets]
    assert [r.component_id for r in found] == component


def test_leaks_are_found_also_when_edited(spark):
    items = [(i, " ".join(made_up_words(i, 40, 5000))) for i in range(50)]
    fill = lambda seed: " ".join(made_up_words(seed, 200, 5000))
    docs = [(i, f"{fill(900 + i)} {items[i][1]}. {fill(800 + i)}") for i in range(5)]
    docs += [(i, f"{fill(900 + i)} {' '.join(edited(items[i][1].split(), 8, i))}") for i in range(5, 10)]
    docs += [(i, fill(700 + i)) for i in range(10, 40)]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(docs, TEXTS), spark.createDataFrame(items, "item_id long, text string"))
    rows = {(r.doc_id, r.item_id): r.score for r in found.collect()}
    assert set(rows) == {(i, i) for i in range(10)}
    assert all(rows[i, i] == 1 for i in range(5))


def test_long_items_with_a_shared_template_are_found(spark):
    template = made_up_words(1, 400, 5000)
    items = [(i, " ".join([*template[:200], f"own{i}", f"rare{i}", *template[200:]])) for i in range(5)]
    fill = " ".join(made_up_words(2, 300, 10**6))
    docs = spark.createDataFrame([(1, f"{fill} {items[3][1]} {fill}")], TEXTS)
    found = benchmark_leaks.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert [(r.doc_id, r.item_id, r.score) for r in found.collect()] == [(1, 3, 1.0)]


def test_alignment_equals_the_full_table():
    draw = random.Random(3)
    for _ in range(50):
        text, item = ([draw.randrange(5) for _ in range(draw.randrange(1, 15))] for _ in range(2))
        table = [[0] * (len(text) + 1) for _ in range(len(item) + 1)]
        for i, a in enumerate(item, 1):
            for j, b in enumerate(text, 1):
                match = table[i - 1][j - 1] + (2 if a == b else -1)
                table[i][j] = max(0, match, table[i - 1][j] - 1, table[i][j - 1] - 1)
        assert benchmark_leaks.align(np.array(text), np.array(item))[0] == max(map(max, table))


def test_known_licences_by_text_and_line(spark):
    known = spark.createDataFrame(license_lookup.KNOWN, "license string, text string")
    shouted = "Copyright (c) 2020 Somebody\n\n" + license_lookup.MIT.replace("software", "SOFTWARE").replace(",", " ,")
    docs = [(1, shouted), (2, "Some text.\nreleased under the MIT Licence\nMore."), (3, "He wrote that it is released under the MIT License.")]
    found = license_lookup.find_licenses(spark.createDataFrame(docs, TEXTS), known)
    assert sorted((r.doc_id, r.license, r.whole_text) for r in found.collect()) == [(1, "MIT", True), (2, "MIT", False)]


def test_licences_match_however_their_lines_break(spark):
    known = spark.createDataFrame([("MIT", license_lookup.MIT)], "license string, text string")
    line = " ".join(license_lookup.MIT.split())
    docs = [(0, line), *((i, "Copyright 2020 Somebody\n\n" + textwrap.fill(line, i)) for i in range(60, 121))]
    found = license_lookup.find_licenses(spark.createDataFrame(docs, TEXTS), known)
    assert sorted(r.doc_id for r in found.where("whole_text").collect()) == [i for i, _ in docs]


def test_whole_licence_texts_are_known(spark):
    whole = {path.stem.split("+")[0]: path.read_text() for path in license_lookup.TEXTS.glob("*.txt")}
    docs = [(i, f"Copyright (c) 2021 Somebody\n\n{text}") for i, text in enumerate(whole.values())]
    docs.append((99, whole["Apache-2.0"].split("APPENDIX")[0]))
    known = spark.createDataFrame(license_lookup.known_licenses(), "license string, text string")
    found = license_lookup.find_licenses(spark.createDataFrame(docs, TEXTS), known).where("whole_text").collect()
    assert sorted((r.doc_id, r.license) for r in found) == [*enumerate(whole), (99, "Apache-2.0")]
    assert {"Apache-2.0", "BSD-3-Clause", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "Unlicense", "CC0-1.0"} <= set(whole)


def test_growth_moves_rows_only_where_weights_change(spark):
    tree = hash_tree_shards.even_tree(40)
    heavier = [leaf._replace(weight=3.0) if leaf.shard == 5 else leaf for leaf in tree]
    places = [hash_tree_shards.draw_shard(F.col("id"), t).alias(n) for t, n in ((tree, "old"), (hash_tree_shards.even_tree(41), "grown"), (heavier, "heavier"))]
    rows = spark.range(20_000).select(*places).collect()
    assert {r.grown for r in rows if r.grown != r.old} == {40}
    assert all(r.old // 8 == 0 or r.heavier in (r.old, *range(8)) for r in rows)  # what moves, moves into the changed region
    assert all(400 < n < 600 for n in Counter(r.old for r in rows).values())


def test_slots_have_no_gaps(spark):
    docs = spark.createDataFrame([(i % 700, f"text {i % 3}") for i in range(1500)], TEXTS)
    rows = hash_tree_shards.shard_rows(docs, hash_tree_shards.even_tree(7), hash_tree_shards.even_tree(8)).collect()
    for shard in range(7):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_neighbours_of_known_words_move_once(spark):
    # Words 0, 1 and 2, and 3 for the end of a text.
    pairs = spark.createDataFrame([(3, 0, 5), (0, 1, 4), (1, 0, 2), (0, 0, 7), (1, 3, 1 << 33), (3, 2, 1), (2, 3, 1)], "first int, second int, n long")
    found = class_model.known_neighbours(pairs)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    batch = found.toArrow().combine_chunks().to_batches()[0]
    of, places, times = class_model._listed(batch)
    got = sorted(zip(batch["word"].to_numpy()[of].tolist(), places.tolist(), times.tolist(), strict=True))
    assert got == [(0, 2, 2), (0, 3, 4), (0, 6, 5), (1, 0, 4), (1, 1, 2), (1, 7, 1 << 33), (2, 6, 1), (2, 7, 1)]


def test_class_model_beats_single_words_and_keeps_their_base(spark):
    draw = random.Random(5)
    kinds = [[f"{k}{i}" for i in range(60)] for k in "abc"]  # a word of one kind is followed by one of the next kind
    texts = [(i, " ".join(draw.choice(kinds[j % 3]) for j in range(90))) for i in range(120)]
    train, test = texts[:100], [*texts[100:], (500, "a1 never B2"), (501, None)]
    scored = class_model.score_texts(spark.createDataFrame(test, TEXTS), *class_model.train(spark.createDataFrame(train, TEXTS)))
    counts = Counter(w for _, t in train for w in t.split())
    total, kinds_seen = sum(counts.values()) + len(train), len(counts) + 1
    rows = {r.doc_id: r for r in scored.collect()}
    for i, text in test:
        words = (text or "").lower().split()
        base = sum(math.log10((n + 0.5) / (total + 0.5 * (kinds_seen + 1))) for n in [*(counts[w] for w in words), len(train)])
        assert rows[i].base_score == pytest.approx(base)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(words) + 1, 1 + sum(w in counts for w in words))
    assert all(rows[i].score > rows[i].base_score + 20 for i in range(100, 120))


def test_rare_words_are_clustered_by_rare_neighbours(spark):
    draw = random.Random(6)
    kinds = [[f"{k}{i}" for i in range(1500)] for k in "abc"]  # each word is too rare to be clustered with the frequent ones
    texts = [(i, " ".join(draw.choice(kinds[j % 3]) for j in range(i % 3, 90 + i % 3))) for i in range(600)]
    docs = spark.createDataFrame(texts, TEXTS)
    model, entries = class_model.train(docs)
    held_out = [(i, " ".join(draw.choice(kinds[j % 3]) for j in range(90))) for i in range(20)]
    rows = class_model.score_texts(spark.createDataFrame(held_out, TEXTS), model, entries).collect()
    assert sum(r.score - r.base_score for r in rows) > 20 * 90 * 0.3  # of log10(3) = 0.48 a word at best


def test_words_between_unclustered_ones_have_no_vote():
    around = np.zeros((2, 2 * class_model.SIDE))
    around[1, class_model.END] = 1  # the second word stands after an end
    found = class_model.likeliest(around, np.array([-1, -1]), np.ones((class_model.SIDE, class_model.SIDE)))
    assert found[0] == -1 and found[1] >= 0


def test_class_pairs_equal_a_plain_count_however_few_words_are_frequent(spark, monkeypatch):
    texts = [" ".join(made_up_words(i, 50)) for i in range(40)] + ["", None, "w1 w1 w1"]
    docs = spark.createDataFrame(list(enumerate(texts)), TEXTS)
    monkeypatch.setattr(class_model, "FREQUENT", 150)
    model, entries = class_model.train(docs)
    rows = entries.collect()
    counts = Counter(w for t in texts for w in (t or "").split())
    assert sorted(r.n for r in rows) == sorted(counts.values())
    words = sorted(counts)
    hashes = class_model.word_hashes(pa.array(words))[0].view(np.int64).tolist()
    of = {r.word: r["class"] for r in rows}
    of = {w: of[h] for w, h in zip(words, hashes, strict=True)}
    between = np.full((class_model.SIDE, class_model.SIDE), 0.5)
    for text in texts:
        row = [class_model.END, *(of[w] for w in (text or "").split()), class_model.END]
        for a, b in zip(row, row[1:]):
            between[a, b] += 1
    assert np.allclose(model.after, np.log10(between / between.sum(1, keepdims=True)))


def test_quality_is_learnt_from_labelled_texts(spark):
    good = [(i, " ".join(made_up_words(i, 120))) for i in range(0, 300, 2)]
    bad = [(i, " ".join(f"{w}${w[::-1]}#" for w in made_up_words(i, 60, 90))) for i in range(1, 300, 2)]
    docs = spark.createDataFrame(good + bad, TEXTS)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, quality int")
    model = compression_quality.fit_quality(docs, labels)
    held_out = docs.where("doc_id >= 200").select("doc_id", compression_quality.quality_score(F.col("text"), model).alias("score"))
    assert all((r.score >= 0.7) == (r.doc_id % 2 == 0) for r in held_out.collect())


def test_language_is_told_by_its_letters(spark):
    draw = random.Random(8)
    speak = lambda letters: " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(30))
    docs = spark.createDataFrame([(i, speak("abcdefg" if i % 2 else "efghijk"), f"l{i % 2}") for i in range(200)], TEXTS + ", lang string")
    model = kernel_language.fit_languages(docs.where("doc_id < 100"))
    found = docs.where("doc_id >= 100").select("lang", kernel_language.language_of(F.col("text"), model).alias("f")).collect()
    assert all(r.lang == r.f.lang_pred and 0.5 < r.f.score <= 1 for r in found)
    assert spark.range(1).select(kernel_language.language_of(F.lit("12 !"), model).alias("f")).first().f.lang_pred == "und"


def test_sources_come_near_their_targets(spark):
    draw = random.Random(2)
    rows = [(i, source, "w " * draw.choice([5, 50, 400])) for i, source in enumerate(["a"] * 300 + ["b"] * 200 + ["c"] * 20 + [None] * 100)]
    rows.append((9999, "a", "w " * 9000))  # one document as long as many others
    mixed = pareto_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    size, target, taken = Counter(), {}, Counter()
    for r in mixed:
        size[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert target["c"] == 3 * size["c"] and max(r.copies for r in mixed) == 3
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in target)


def test_documents_are_drawn_at_their_own_odds(spark):
    lengths = [10] * 150 + [40] * 100 + [160] * 50 + [4000, 0]
    rows = [(i, "a", "w " * n) for i, n in enumerate(lengths)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    share = 0.5
    open_words, certain = share * sum(lengths), 4000  # the long one is certain, the others share what it leaves
    rate = (open_words - certain) / sum(n**1.5 for n in lengths if n < 4000)
    taken, seeds = Counter(), 8
    for seed in range(seeds):
        mixed = pareto_mix.mix_sources(docs, share, seed).collect()
        assert abs(sum(r.size * r.copies for r in mixed) - open_words) <= 10
        for r in mixed:
            taken[r.size] += r.copies
    assert taken[4000] == seeds and taken[0] == 0
    for n in (10, 40, 160):
        p, draws = rate * n**0.5, seeds * lengths.count(n)
        assert abs(taken[n] / draws - p) < 4 * math.sqrt(p * (1 - p) / draws) + 0.01


def test_counts_and_adaptive_limits(spark):
    texts = [" ".join(made_up_words(i, 100, 10**5)) for i in range(300)]
    texts += ["a b c d a b c e\n\n x# \n x# \na b c", "q r " * 40, " ".join(f"{w}#" for w in made_up_words(5, 100, 10**5))]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], TEXTS + ", lang string, source string")
    rows = adaptive_quality_rules.apply_rules(docs).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        expected = (len(words), len("".join(words)), text.count("#"), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
    assert [r.base_failed for r in rows[-3:]] == [True, True, False]
    assert all(r.kept for r in rows[:300]) and not any(r.kept for r in rows[-3:])


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>one<p>two<script>x</script>", "one\n\ntwo"),
        ("<ul><li>a<li>b<ol><li>c</ol></ul>", "- a\n- b\n\n  1. c"),
        ("<table><tr><th>name<th>n<tr><td>ab<td>10</table>", "name  n\nab    10"),
        ("a <div style='display:none'>b<p>c</div>d &amp; e<br>f", "a d & e\nf"),
        ("<p title='a hidden gem'>a</p><p data-x='display:none'>b</p><p hidden>c</p><p STYLE=display:none>d</p>", "a\n\nb"),
        ("<html><head><title>t <b>u</b></title><meta name=x><p>a</p>b", "a\n\nb"),
        ("<head><title>t</title>a", "a"),
        ("<head><title>t</title></head><body><div>x</div><div>y</div>", "x\ny"),
    ],
)
def test_pages_keep_their_layout(page, text):
    assert page_text.visible_text(page) == text
