"""K-means over whole-number vectors, with exact assignments at a fraction of the comparisons.

Vectors are stored once in the order of a Hilbert curve, so that neighbours in
the file are neighbours in space. Every few hundred of them form a block with a
box of smallest and largest components. For a whole box, bounds tell which
centroids are farther away than another one wherever a vector may lie in it; the
block's vectors are compared with the rest only.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.store import saved

CLUSTERS = 40
ROUNDS = 5
SEED = 2
SCALE = 256
WIDTH = 64
BLOCK_ROWS = 128
SAMPLE = 4096
CURVE_AXES = 8
CURVE_BITS = 7

#: Below this size, all sums of squares and products are exact in double precision.
_EXACT = 2.0**22
_LONG = 2**63 - 1


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of cell numbers below ``2**bits``, by Skilling's transform."""
    x = cells.T.astype(np.int64)
    for k in range(bits - 1, 0, -1):
        low = (1 << k) - 1
        for axis in x:
            high = axis >> k & 1 == 1
            swap = np.where(high, 0, (x[0] ^ axis) & low)
            axis ^= swap
            x[0] ^= np.where(high, low, swap)
    for before, axis in zip(x, x[1:]):
        axis ^= before
    flip = np.zeros(x.shape[1], np.int64)
    for k in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> k & 1, (1 << k) - 1, 0)
    index = np.zeros(x.shape[1], np.int64)
    for k in range(bits - 1, -1, -1):
        for axis in x ^ flip:
            index = index << 1 | axis >> k & 1
    return index


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def in_curve_order(vectors: DataFrame, width: int) -> DataFrame:
    """``vectors`` (vec_id, vector) stored along a Hilbert curve through the directions in which a sample of them varies most.

    The order only decides how much work later steps save. Equal vectors are spread by
    their id, so a crowded place does not end up in one task.
    """
    sample = np.array([r["vector"] for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()], np.float64).reshape(-1, width)
    centre = sample.mean(0) if len(sample) else np.zeros(width)
    _, axes = np.linalg.eigh((sample - centre).T @ (sample - centre))
    axes = axes[:, ::-1][:, :CURVE_AXES]
    spread = ((sample - centre) @ axes).std(0) + 1e-9 if len(sample) else np.ones(axes.shape[1])

    def place(batches):
        for rows in batches:
            along = (_matrix(rows.column("vector"), width) - centre) @ axes / spread
            cells = np.clip((along + 3) / 6 * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1).astype(np.int64)
            yield rows.append_column("place", pa.array(hilbert_index(cells, CURVE_BITS)))

    placed = vectors.mapInArrow(place, "vec_id long, vector array<long>, place long").withColumn("tie", F.xxhash64("vec_id"))
    ordered = placed.repartitionByRange("place", "tie").sortWithinPartitions("place", "tie")
    return saved(ordered.select("vec_id", "vector"), "curve-order")


def candidate_centroids(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to some point of the box from ``low`` to ``high``.

    How much farther a point is from one centroid than from another is linear in
    its components, so its least value over the box is at a corner that each
    component picks for itself. One that is farther than the centroid nearest to
    the middle of the box, even there, is out.
    """
    nearest = ((centroids - (low + high) / 2) ** 2).sum(1).argmin()
    toward = 2 * (centroids - centroids[nearest])
    most = np.maximum(toward * low, toward * high).sum(1)
    return np.flatnonzero(most + (centroids[nearest] ** 2).sum() - (centroids**2).sum(1) >= 0)


def nearest_centroids(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each row's nearest centroid (ties to the smaller number), the squared distance, and how many pairs were compared."""
    if max(np.abs(x).max(), np.abs(centroids).max()) >= _EXACT:  # whole numbers without limit, slowly
        rows = [((row - centroids.astype(object)) ** 2).sum(1) for row in x.astype(object)]
        best = np.array([int(np.argmin(d)) for d in rows])
        return best, np.array([min(d[b], _LONG) for d, b in zip(rows, best)], np.int64), len(x) * len(centroids)
    x, centroids = x.astype(np.float64), centroids.astype(np.float64)
    best, distance, compared = np.empty(len(x), np.int64), np.empty(len(x)), 0
    for start in range(0, len(x), BLOCK_ROWS):
        block = x[start : start + BLOCK_ROWS]
        near = candidate_centroids(block.min(0), block.max(0), centroids)
        scores = (centroids[near] ** 2).sum(1) - 2 * block @ centroids[near].T
        at = scores.argmin(1)
        best[start : start + len(block)] = near[at]
        distance[start : start + len(block)] = scores[np.arange(len(block)), at] + (block**2).sum(1)
        compared += scores.size
    return best, distance.astype(np.int64), compared


def _moved(stored: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids moved to the mean of the vectors nearest to them, rounded down; one without vectors stays.

    Every task adds up its own vectors, so a cluster with most of the data costs
    a task no more than one number for each centroid and component.
    """
    k, width = centroids.shape

    def add(batches):
        totals, counts = np.zeros((k, width), object), np.zeros(k, np.int64)
        for rows in batches:
            if rows.num_rows:
                x = _matrix(rows.column("vector"), width)
                best = nearest_centroids(x, centroids)[0]
                members = np.arange(k)[:, None] == best
                exact = np.abs(x).max() < _EXACT
                totals += (members.astype(np.float64) @ x).astype(np.int64) if exact else members.astype(object) @ x.astype(object)
                counts += members.sum(1)
        full = np.repeat(counts > 0, width)
        yield pa.record_batch(
            {
                "cluster": pa.array(np.repeat(np.arange(k, dtype=np.int32), width)[full]),
                "component": pa.array(np.tile(np.arange(width, dtype=np.int32), k)[full]),
                "total": pa.array([Decimal(int(t)) for t in totals.ravel()[full]], pa.decimal128(38, 0)),
                "n": pa.array(np.repeat(counts, width)[full]),
            }
        )

    parts = stored.mapInArrow(add, "cluster int, component int, total decimal(38,0), n long")
    moved = centroids.copy()
    for r in parts.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        moved[r["cluster"], r["component"]] = int(r["total"]) // r["n"]
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED, scale: int = SCALE, width: int = WIDTH
) -> DataFrame:
    """Each vector's cluster after ``rounds`` rounds of k-means over components ``floor(scale * x)``.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Comes
    back as vec_id, cluster, distance (squared, to the cluster's centroid),
    cluster_inertia and inertia (distances added up over the cluster and over
    all) and centroid. The first centroids are the vectors with the smallest SHA-256 of
    ``seed:vec_id``; fewer vectors than ``clusters`` make fewer. Distances tie to
    the smaller cluster. Vectors that are null, have another length than
    ``width`` or hold a null or non-finite component take no part, nor do rows
    without vec_id. Repeated rows each count. Components stop at 2**62, distances and their sums at the largest long.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    limit = float(2**62)
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.lit(-limit), F.least(F.lit(limit), x.cast("double") * scale))))
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") == width) & finite)
    stored = in_curve_order(usable.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector")), width)
    first = stored.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "vector").limit(clusters)
    centroids = np.array([r["vector"] for r in first.collect()], np.int64).reshape(-1, width)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(stored, centroids)

    def assign(batches):
        for rows in batches:
            if rows.num_rows:
                best, distance, _ = nearest_centroids(_matrix(rows.column("vector"), width), centroids)
                yield pa.record_batch({"vec_id": rows.column("vec_id"), "cluster": pa.array(best.astype(np.int32)), "distance": pa.array(distance)})

    assigned = saved(stored.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    figures = vectors.sparkSession.createDataFrame(
        [(c, min(total, _LONG), min(sum(inertia.values()), _LONG), centroids[c].tolist()) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return assigned.join(F.broadcast(figures), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 40 clusters, with a digest of each one's centroid."""
    found = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
