"""Language of a text by a string kernel.

Two texts are alike by the byte sequences of one to four letters that both hold,
each counted once, over the root of the product of their numbers (a
blended-spectrum presence kernel). Landmark texts span the kernel's space
(Nyström), and one ridge regression per language tells it from the rest. A text's
scores are one matrix product: its presence vector with the landmarks' vectors,
weighted beforehand by the regressions.

Letters A to Z count in lower case, digits and punctuation as spaces. A text that
is null or has no letter is ``und`` with score 0, as is every text if no
language was learnt.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.tables import in_fold, read_table
from starmart.llm.word_hashes import PUNCTUATION

#: Sequences are told apart by this many hash values.
WIDTH = 1 << 14
LONGEST = 4
RIDGE = 0.1
BATCH = 256

LETTERS = np.arange(256, dtype=np.uint32)
LETTERS[65:91] += 32
LETTERS[list(PUNCTUATION)] = 32
LETTERS[48:58] = 32


class LanguageModel(NamedTuple):
    names: list[str]
    weights: np.ndarray  # WIDTH x languages


def presence(text: str | None) -> np.ndarray:
    """Which sequences the text holds, as 0 and 1."""
    letters = LETTERS[np.frombuffer((text or "").encode(), np.uint8)]
    found = np.zeros(WIDTH, np.uint8)
    run = np.zeros(len(letters), np.uint32)
    for length in range(1, LONGEST + 1):
        if len(letters) < length:
            break
        run = run[: len(letters) - length + 1] * np.uint32(0x01000193) + letters[length - 1 :] + np.uint32(length)
        found[(run * np.uint32(0x9E3779B1)) >> np.uint32(18)] = 1
    return found


def fit_languages(docs: DataFrame, texts_per_language: int = 400, landmarks: int = 256) -> LanguageModel:
    """Learn from ``docs`` (text, lang): at most ``texts_per_language`` of each, those whose hashes are lowest."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = docs.where("lang is not null and text is not null").select("doc_id", "lang")
    chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts_per_language)
    packed = F.udf(lambda text: np.packbits(presence(text)).tobytes(), "binary")
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("place", "lang")
    rows = sample.select("lang", packed("text").alias("held")).collect()
    if not rows:
        return LanguageModel([], np.zeros((WIDTH, 0), np.float32))
    held = np.array([np.unpackbits(np.frombuffer(bytes(r.held), np.uint8)) for r in rows], np.float32)
    held /= np.sqrt(np.maximum(held.sum(1, keepdims=True), 1))
    names = sorted({r.lang for r in rows})
    target = np.array([[1.0 if r.lang == name else -1.0 for name in names] for r in rows])

    marks = held[:landmarks]  # the order by place mixes the languages
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    good = values > 1e-6 * values[-1]
    root = vectors[:, good] / np.sqrt(values[good])
    mapped = (held @ marks.T) @ root
    solved = np.linalg.solve(mapped.T @ mapped + RIDGE * np.eye(mapped.shape[1]), mapped.T @ target)
    return LanguageModel(names, (marks.T @ (root @ solved)).astype(np.float32))


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of the likeliest language ``lang_pred`` and its ``score`` from 0 to 1."""
    nothing = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.names:
        return nothing
    names = np.array(model.names)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        best, score = [], []
        for i in range(0, len(texts), BATCH):
            held = np.array([presence(t) for t in texts[i : i + BATCH]], np.float32)
            sides = held @ model.weights / np.sqrt(np.maximum(held.sum(1, keepdims=True), 1))
            best.append(names[sides.argmax(1)])
            score.append(np.clip((sides.max(1) + 1) / 2, 0, 1))
        return pd.DataFrame({"lang_pred": np.concatenate(best or [names[:0]]), "score": np.concatenate(score or [[]])})

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(nothing)


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; the held-out quarter taught nothing."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
