"""Text quality by compression against a dictionary of good and one of bad text.

A text compresses better with a zstandard dictionary made of text like it. Each
text is compressed once with either dictionary; the difference of the two sizes
over the larger, with the compressed share of the text itself (runs of repeated
words compress to almost nothing with any dictionary), goes through a logistic
curve fitted on labelled texts that neither dictionary has seen.

Null and empty texts compress to nothing and get the score of a neutral text.
Without labels of both kinds every score is the share of good labels, or 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import bound, in_fold, read_table

#: Texts are compressed in blocks of this size, so that a long text leans on the dictionary throughout.
BLOCK_BYTES = 4096
LEVEL = 3
KEEP_SCORE = 0.7
SIZES = "good long, bad long, raw long"


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the weights of the logistic curve; without dictionaries, ``prior`` is every score."""

    good: bytes = b""
    bad: bytes = b""
    weights: tuple[float, ...] = ()
    prior: float = 0.5


def _dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to select from: all of them are the dictionary
        return b"".join(samples)[-size:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    plain = {"write_checksum": False, "write_content_size": False, "write_dict_id": False}
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, **plain)


def compressed_sizes(text: Column, good: bytes, bad: bytes) -> Column:
    """Struct of the text's compressed size with either dictionary and its UTF-8 size."""

    @F.pandas_udf(SIZES)
    def sizes(texts: pd.Series) -> pd.DataFrame:
        compressors = [_compressor(good), _compressor(bad)]
        rows = []
        for text in texts:
            raw = (text or "").encode()
            blocks = [raw[i : i + BLOCK_BYTES] for i in range(0, len(raw), BLOCK_BYTES)]
            rows.append([sum(len(c.compress(b)) for b in blocks) for c in compressors] + [len(raw)])
        return pd.DataFrame(rows, columns=["good", "bad", "raw"], dtype="int64")

    return sizes(text)


def _features(sizes: Column) -> list[Column]:
    """A constant, the normalised size difference, the compressed share, and their squares and product."""
    good, bad, raw = (sizes[k].cast("double") for k in ("good", "bad", "raw"))
    difference = F.when(raw > 0, (bad - good) / F.greatest(bad, good)).otherwise(0.0)
    share = F.when(raw > 0, F.ln(F.least(good, bad) / raw)).otherwise(-1.0)
    return [F.lit(1.0), difference, share, difference * difference, share * share, difference * share]


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ ((y - p) * weight) - ridge * w
        curve = (x * (p * (1 - p) * weight)[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(curve, slope)
    return w


def fit_quality(
    docs: DataFrame, labels: DataFrame, texts_per_label: int = 4000, dictionary_bytes: int = 65536
) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    At most ``texts_per_label`` texts of each label are read, those whose ids
    hash lowest: a fixed random sample whose size does not grow with the tables.
    Half of them fill the dictionaries, the other half fit the curve.
    """
    labels = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("y"))
    counts = {r.y: r["count"] for r in labels.groupBy("y").count().collect()}
    if len(counts) < 2:
        return QualityModel(prior=float(next(iter(counts), 0.5)))
    order = F.xxhash64("doc_id")
    chosen = [labels.where(F.col("y") == y).orderBy(order, "doc_id").limit(texts_per_label) for y in (0, 1)]
    ids = F.broadcast(chosen[0].union(chosen[1]))
    sample = docs.select("doc_id", "text").join(ids, "doc_id").withColumn("fits", order % 2 == 0)

    at = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: (i * F.greatest(F.length("text") - 400, F.lit(0)) / 7).cast("int"))
    pieces = F.array_distinct(F.transform(at, lambda i: F.substring(F.col("text"), i + 1, F.lit(400))))
    filling = sample.where("not fits and length(text) > 0").select("doc_id", "y", pieces.alias("pieces")).orderBy("doc_id")
    found: dict[int, list[bytes]] = {0: [], 1: []}
    for row in filling.collect():
        found[row.y] += [piece.encode() for piece in row.pieces]
    if not found[0] or not found[1]:
        return QualityModel(prior=counts[1] / sum(counts.values()))
    good, bad = (_dictionary(found[y], dictionary_bytes) for y in (1, 0))

    measured = sample.where("fits").select("y", compressed_sizes(F.col("text"), good, bad).alias("sizes"))
    rows = np.array(measured.select("y", *_features(F.col("sizes"))).collect(), dtype=float).reshape(-1, 7)
    y = rows[:, 0]
    if len(set(y)) < 2:
        return QualityModel(prior=counts[1] / sum(counts.values()))
    weight = np.where(y == 1, counts[1] / (y == 1).sum(), counts[0] / (y == 0).sum()) * len(y) / sum(counts.values())
    return QualityModel(good, bad, tuple(_logistic(rows[:, 1:], y, weight)))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that the text is good."""
    if not model.weights:
        return F.lit(model.prior)

    def score(sizes: Column) -> Column:
        terms = (F.lit(float(w)) * f for w, f in zip(model.weights, _features(sizes), strict=True))
        return 1 / (1 + F.exp(-sum(terms, F.lit(0.0))))

    return bound(compressed_sizes(text, model.good, model.bad), score)


def trained_on_labels(spark: SparkSession, folder: str) -> QualityModel:
    """The model learnt from the labelled documents outside the held-out fold."""
    labels = read_table(spark, folder, "labels").where(~in_fold(F.col("doc_id"), 4, 2))
    return fit_quality(read_table(spark, folder, "documents"), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; ``predicted`` is 1 from a score of 0.7, and held-out documents taught nothing."""
    model = trained_on_labels(spark, folder)
    scored = read_table(spark, folder, "documents").select(
        "doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"), quality_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
