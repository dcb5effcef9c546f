"""Quality rules whose limits come from the corpus, per language and source.

Each text is measured: symbols per word, word length, repeated lines and words
inside repeated three-word windows. Mergeable quantile sketches of the measures
per language and source give the fences beyond which a text is an outlier of its
own kind; sketches of small groups are merged into their language's, and those
of small languages into one for all, so that every limit rests on enough texts.
A text is kept if it fails no basic rule and lies within its group's fences.

A null text has no words and fails the basic rules; null languages and sources
are groups of their own; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import WHITE_SPACE, bound, read_table
from starmart.storage import stored

LEAST_WORDS = 50
LEAST_TEXTS = 200
SKETCH_SIZE = 400

#: Measures by name: how it is computed, and the slack beyond the fence, which counts where a group hardly varies.
MEASURES = {
    "symbols_per_word": ("try_divide(n_symbols, n_words)", 0.05),
    "word_length": ("try_divide(word_chars, n_words)", 1.0),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", 0.30),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", 0.35),
}


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds at least twice."""
    none = F.lit(0).cast("long")

    def repeats(windows: Column) -> Column:
        """Places of the windows that occur again, in order."""
        # Equal windows stand side by side once sorted. Where few contents repeat, the others are left out of the sort.
        again = lambda w: F.array_distinct(F.filter(w, lambda x, i: F.get(w, i - 1) == x))
        placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        few = lambda r: F.filter(placed, lambda x: F.array_contains(r, x["h"]))
        beside = lambda p, x, i: F.get(p, i - 1)["h"].eqNullSafe(x["h"]) | F.get(p, i + 1)["h"].eqNullSafe(x["h"])
        many = bound(F.sort_array(placed), lambda p: F.filter(p, lambda x, i: beside(p, x, i)))
        found = bound(bound(F.sort_array(windows), again), lambda r: F.when(F.size(r) <= 32, few(r)).otherwise(many))
        return F.sort_array(F.transform(found, lambda x: x["i"]))

    def covered(places: Column) -> Column:
        """Words under the windows: each adds the words up to the next one, three at most."""
        steps = F.transform(places, lambda x, i: F.least(F.coalesce(F.get(places, i + 1) - x, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, none, lambda total, step: total + step)

    starts = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    some = lambda w: F.size(F.array_distinct(w)) < F.size(w)
    return bound(windows, lambda w: F.when(some(w), bound(repeats(w), covered)).otherwise(none))


def measure_texts(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` with the counts that the rules are about."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        *keep,
        text.alias("text"),
        F.filter(F.split(text, WHITE_SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != "").alias("lines"),
    )
    return split.select(
        *keep,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
    )


def _fences(sketch: Column, slack: float) -> Column:
    """Lowest and highest accepted value: the quartiles moved out by three times their distance, and the slack."""
    quartiles = F.kll_sketch_get_quantile_double(sketch, F.array(F.lit(0.25), F.lit(0.75)))
    wide = 3 * (quartiles[1] - quartiles[0]) + slack
    return F.struct((quartiles[0] - wide).alias("low"), (quartiles[1] + wide).alias("high"))


def group_limits(measured: DataFrame) -> DataFrame:
    """Fences of every measure per (lang, source), from texts that pass the basic rules."""
    passing = measured.where("not base_failed")
    sketches = [F.kll_sketch_agg_double(F.expr(value), F.lit(SKETCH_SIZE)).alias(name) for name, (value, _) in MEASURES.items()]
    own = stored(passing.groupBy("lang", "source").agg(F.count("*").alias("texts"), *sketches), "sketches")
    merged = [F.kll_merge_agg_double(name).alias(name) for name in MEASURES]
    lang = own.groupBy("lang").agg(F.sum("texts").alias("texts"), *merged)
    everything = own.groupBy().agg(F.sum("texts").alias("texts"), *merged)

    groups = measured.select("lang", "source").distinct()
    own, lang, everything = (x.select([F.col(c).alias(f"{p}_{c}") for c in x.columns]) for x, p in ((own, "own"), (lang, "lang"), (everything, "all")))
    joined = (
        groups.join(own, groups["lang"].eqNullSafe(own["own_lang"]) & groups["source"].eqNullSafe(own["own_source"]), "left")
        .join(lang, groups["lang"].eqNullSafe(lang["lang_lang"]), "left")
        .join(F.broadcast(everything), F.lit(True), "left")
    )

    def widest(name: str) -> Column:
        enough = [F.when(F.col(f"{p}_texts") >= LEAST_TEXTS, F.col(f"{p}_{name}")) for p in ("own", "lang")]
        return F.coalesce(*enough, F.col(f"all_{name}"))

    return joined.select("lang", "source", *[_fences(widest(k), slack).alias(k) for k, (_, slack) in MEASURES.items()])


def apply_rules(docs: DataFrame) -> DataFrame:
    """Each document's counts, whether it fails a basic rule, and whether it is kept."""
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = stored(measure_texts(docs, "doc_id", "lang", "source").withColumn("base_failed", failed), "measures")
    limits = group_limits(measured).withColumnsRenamed({"lang": "group_lang", "source": "group_source"})
    same = measured["lang"].eqNullSafe(limits["group_lang"]) & measured["source"].eqNullSafe(limits["group_source"])
    within = [F.expr(value).between(F.col(name)["low"], F.col(name)["high"]) for name, (value, _) in MEASURES.items()]
    kept = ~F.col("base_failed")
    for rule in within:
        kept = kept & F.coalesce(rule, F.lit(True))
    return measured.join(limits, same, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept")
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts they were judged by."""
    return apply_rules(read_table(spark, folder, "documents"))
