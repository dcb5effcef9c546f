"""Vectors clustered around centroids that a progressive search over Walsh-Hadamard coefficients finds.

Vectors become whole numbers, so that every distance and every centroid is exact
and no result depends on how rows are dealt to tasks. The Walsh-Hadamard
transform, all sums and differences, keeps squared distances (64 times over).
Its coefficients are compared from the coarsest to the finest, a band at a time:
the differences summed so far never exceed the whole distance, so a centroid whose
sum is above the distance to the best one is out, and only the rest go on to the next
band. Only strictly worse centroids go, and those left are compared in all 64
coefficients; of equally near ones the first wins.

The transformed vectors are written once and read in every round. A round adds up
each cluster in the tasks and brings one sum per cluster and coefficient to the driver.

Vectors that are null, have other than 64 components, or have a component that is
null, not finite, or 65,536 or more in size (where distances leave 64 bits) are
left out. Repeated rows count each time. With fewer vectors than clusters, each
starts one. Vectors with a null id start a cluster only if the others are too few.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table
from starmart.storage import stored

CLUSTERS, ROUNDS, SEED = 40, 5, 2
WIDTH = 64
#: Components are counted in steps of 1/256.
SCALE = 256
LARGEST = 65_536
#: Where one band of coefficients ends and the next begins.
BANDS = (0, 4, 8, 16, 32, WIDTH)
PAIRS = 1 << 18


def _walsh() -> np.ndarray:
    """The transform's rows, from the fewest changes of sign to the most."""
    rows = np.ones((1, 1), np.int64)
    while len(rows) < WIDTH:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((np.diff(rows) != 0).sum(axis=1))]


WALSH = _walsh()


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, WIDTH).astype(np.int64)


def _transformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = (_matrix(batch["vector"]) @ WALSH.T).astype(np.int32)
        ends = pa.array(np.arange(0, found.size + 1, WIDTH, dtype=np.int32))
        yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.ListArray.from_arrays(ends, found.ravel())], ["vec_id", "coefficients"])


def coefficients(vectors: DataFrame) -> DataFrame:
    """(vec_id, coefficients) of the usable ``vectors`` (vec_id, embedding)."""
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST, F.lit(False)))
    kept = vectors.where((F.size("embedding") == WIDTH) & usable)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    kept = kept.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
    return kept.mapInArrow(_transformed, "vec_id long, coefficients array<int>")


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point and its squared distance, both given by their coefficients."""
    row, centre = np.divmod(np.arange(len(points) * len(centroids)), len(centroids))
    sums = np.zeros(len(row), np.int64)
    best = np.full(len(points), np.iinfo(np.int64).max)
    for start, end in zip(BANDS[:-1], BANDS[1:], strict=True):
        gaps = points[row, start:end] - centroids[centre, start:end]
        sums += np.einsum("ij,ij->i", gaps, gaps)
        # Pairs lie in order of point and centroid, so the first with a point's least sum leads.
        least = np.minimum.reduceat(sums, np.searchsorted(row, np.arange(len(points))))
        ahead = np.flatnonzero(sums == least[row])
        leader = centre[ahead[np.unique(row[ahead], return_index=True)[1]]]
        if end < WIDTH:
            gaps = points - centroids[leader]
            best = np.minimum(best, np.einsum("ij,ij->i", gaps, gaps))
            left = sums <= best[row]
            row, centre, sums = row[left], centre[left], sums[left]
    return leader, least // WIDTH


def _searched(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """Ids, coefficients, clusters and distances, as many points at a time as memory should hold."""
    rows = max(1, PAIRS // len(centroids))
    for batch in batches:
        for at in range(0, len(batch), rows):
            part = batch.slice(at, rows)
            points = _matrix(part["coefficients"])
            yield part["vec_id"], points, *nearest(points, centroids)


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per cluster the sum of each coefficient, and at place ``WIDTH`` the number of vectors."""
    total = np.zeros((len(centroids), WIDTH + 1), np.int64)
    for _, points, cluster, _ in _searched(batches, centroids):
        np.add.at(total, cluster, np.column_stack([points, np.ones(len(points), np.int64)]))
    cluster, place = np.indices(total.shape)
    yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (cluster, place, total)], ["cluster", "place", "total"])


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for ids, _, cluster, distance in _searched(batches, centroids):
        yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])


def _moved(table: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid moved to the mean of its vectors, rounded down; one without vectors stays."""
    sums = table.mapInArrow(partial(_sums, centroids=centroids @ WALSH.T), "cluster long, place long, total long")
    sums = sums.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    total = np.zeros((len(centroids), WIDTH + 1), object)
    for row in sums.collect():
        total[row.cluster, row.place] = int(row.total)
    held = total[:, WIDTH] > 0
    vectors = total[:, :WIDTH] @ WALSH.astype(object) // WIDTH  # the transform undone, exactly
    moved = centroids.copy()
    moved[held] = vectors[held] // total[held, WIDTH:]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of the usable ``vectors`` (vec_id, embedding), and the centroids.

    The first centroids are the vectors whose ids come first by SHA-256 with the ``seed``.
    Distances are squared, and like the centroids count in steps of 1/256.
    """
    table = stored(coefficients(vectors), "coefficients")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = table.orderBy(drawn.asc_nulls_last(), "coefficients").limit(clusters).collect()
    if not first:
        return table.selectExpr("vec_id", "0 as cluster", "0L as distance"), np.zeros((0, WIDTH), np.int64)
    centroids = np.array([row.coefficients for row in first], np.int64) @ WALSH // WIDTH
    for _ in range(rounds):
        centroids = _moved(table, centroids)
    search = partial(_assigned, centroids=centroids @ WALSH.T)
    return table.mapInArrow(search, "vec_id long, cluster int, distance long"), centroids


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector's cluster and distance, with the inertia and a digest of the centroid to compare runs by."""
    assigned, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    assigned = stored(assigned, "clusters")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    rows = [(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in enumerate(digests)]
    named = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
