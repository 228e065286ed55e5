"""Exact top-k search by a Voronoi join.

Pivots divide the vectors into cells, and queries into groups of near ones. A
cell's summary (its pivot, radius and size) bounds the scores that its members can
reach with a query, from above and from below. The lower bounds, and a small sample of
the data, give a score that a query's answer cannot fall below. Only cells that can
beat it for some query of a group are sent to that group, and solved there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLE = 4096
FEWEST_PIVOTS = 64
ROWS_PER_PIVOT = 16
SCALE = 1024
QUERIES_PER_GROUP = 1024
ROWS_PER_SLICE = 20_000
ROWS_AT_ONCE = 1024

_EXACT = 2.0**53
_LONG = 2**63 - 1


def _matrix(vectors, width: int) -> np.ndarray:
    """Whole-number vectors as rows of doubles, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = np.floor(np.asarray(v, np.float64) * SCALE)
    return out


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; sums beyond 64 bits stop at the largest long."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    if np.abs(a).max() * np.abs(b).max() * a.shape[1] < _EXACT:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, -_LONG, _LONG).astype(np.int64)


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Each row's pivot; any choice is right, as radii are measured afterwards."""
    cell, lengths = np.zeros(len(x), np.int64), (centres**2).sum(1)
    for low in range(0, len(x), ROWS_AT_ONCE):
        cell[low : low + ROWS_AT_ONCE] = (lengths - 2 * x[low : low + ROWS_AT_ONCE] @ centres.T).argmin(1)
    return cell


def _in_tour(centres: np.ndarray) -> np.ndarray:
    """The pivots, reordered so that near ones tend to follow each other."""
    coarse = centres[:: max(1, int(len(centres) ** 0.5))]
    return centres[np.argsort(_nearest(centres, coarse), kind="stable")]


def _reached(lowest: np.ndarray, sizes: np.ndarray, count: int) -> np.ndarray:
    """For each row, the score that ``count`` vectors are sure to reach, from the lowest score in each cell."""
    order = np.argsort(-lowest, axis=1)
    enough = np.cumsum(sizes[order], axis=1) >= count
    at = np.take_along_axis(order, enough.argmax(1)[:, None], 1)
    return np.where(enough[:, -1], np.take_along_axis(lowest, at, 1)[:, 0], -np.inf)


def top_k(data: DataFrame, queries: DataFrame, k: int = 10, pivots: int | None = None) -> DataFrame:
    """The ``k`` rows of ``data`` with the highest integer inner product, for each of ``queries``.

    Both have ``vec_id`` and ``embedding``; other columns are ignored. Components
    become ``floor(1024 * x)``. Comes back as query_id, rank (from 1), vec_id and
    score; ties go to the smaller vec_id, and a query's own vec_id is left out.
    Vectors that are null or hold a null or non-finite component take no part,
    nor do rows without vec_id; shorter vectors count as filled up with zeros.
    Repeated rows count once. Fewer candidates than ``k`` are all returned.

    ``pivots`` grows with the data by default, one for 16 rows and from 64 to 4,096. It
    changes how much is compared, never the result.
    """

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).distinct()

    spark, data, queries = data.sparkSession, usable(data), usable(queries)
    per_id = data.groupBy("vec_id").agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width"))
    total, same_id, width = per_id.agg(F.sum("n"), F.max("n"), F.max("width")).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(width, queries.agg(F.max(F.size("embedding"))).first()[0] or 0)
    sample = data.orderBy(F.xxhash64("embedding"), "vec_id").limit(SAMPLE).collect()
    known, known_ids = _matrix([r["embedding"] for r in sample], width), np.array([r["vec_id"] for r in sample], np.int64)
    centres = _in_tour(np.unique(known[: pivots or max(FEWEST_PIVOTS, total // ROWS_PER_PIVOT)], axis=0))

    def assign(batches):
        for rows in batches:
            x = _matrix(rows["embedding"], width)
            cell = _nearest(x, centres)
            yield pd.DataFrame({"vec_id": rows["vec_id"], "embedding": rows["embedding"], "cell": cell, "far": np.linalg.norm(x - centres[cell], axis=1)})

    cells = data.mapInPandas(assign, "vec_id long, embedding array<double>, cell int, far double")
    summary = cells.groupBy("cell").agg(F.max("far").alias("radius"), F.count("*").alias("n")).orderBy("cell").collect()
    filled, sizes = np.array([r["cell"] for r in summary]), np.array([r["n"] for r in summary])
    radius = np.array([r["radius"] for r in summary]) * (1 + 1e-9) + 1e-6
    asking = np.zeros(len(centres), np.int64)
    for r in queries.mapInPandas(assign, cells.schema).groupBy("cell").count().collect():
        asking[r["cell"]] = r["count"]
    before = np.cumsum(asking) - asking

    def gather(batches):
        """Each query with its group.

        Queries line up by pivot, in hashed order within one, and every
        QUERIES_PER_GROUP places make a group. So near ones stay together, and a
        pivot with many is split.
        """
        for rows in batches:
            near = _nearest(_matrix(rows["embedding"], width), centres)
            group = (before[near] + rows["hash"].to_numpy() % np.maximum(asking[near], 1)) // QUERIES_PER_GROUP
            yield pd.DataFrame({"query_id": rows["vec_id"], "query": rows["embedding"], "group": group})

    def visits(batches):
        """The cells that may hold one of the k best of some query in a group."""
        for rows in batches:
            for low in range(0, len(rows), ROWS_AT_ONCE):
                part = rows.iloc[low : low + ROWS_AT_ONCE]
                q = _matrix(part["query"], width)
                scores = _scores(q, known).astype(np.float64)
                scores[part["query_id"].to_numpy()[:, None] == known_ids[None]] = -np.inf
                floor = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(q), -np.inf)
                middle, spread = q @ centres[filled].T, np.linalg.norm(q, axis=1)[:, None] * radius
                slack = 1 + 1e-12 * (np.abs(middle) + spread)
                floor = np.maximum(floor, np.minimum(_reached(middle - spread - slack, sizes, k + same_id), _LONG))
                row, at = np.nonzero(np.maximum(middle + spread + slack, -_LONG) >= floor[:, None])
                yield pd.DataFrame({"group": part["group"].to_numpy()[row], "cell": filled[at]}).drop_duplicates()

    asked = queries.withColumn("hash", F.xxhash64("vec_id")).mapInPandas(gather, "query_id long, query array<double>, group int")
    # Cells line up too, and every ROWS_PER_SLICE places make a slice: small cells share one, a large cell has several.
    starts = np.cumsum(sizes) - sizes
    places = F.broadcast(spark.createDataFrame([*zip(filled.tolist(), starts.tolist(), sizes.tolist())], "cell int, start long, n long"))

    def slice_of(place):
        return F.floor(place / ROWS_PER_SLICE).cast("int")

    last = F.col("start") + F.col("n") - 1
    wanted = asked.mapInPandas(visits, "group int, cell int").distinct().join(places, "cell")
    wanted = wanted.select("group", "cell", F.explode(F.sequence(slice_of(F.col("start")), slice_of(last))).alias("slice"))
    placed = cells.join(places, "cell").withColumn("slice", slice_of(F.col("start") + F.pmod(F.xxhash64("vec_id"), "n")))
    sent = placed.join(wanted, ["cell", "slice"]).select("group", "slice", "vec_id", "embedding")
    asked = asked.join(wanted.select("group", "slice").distinct(), "group")

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, owners = right["vec_id"].to_numpy(), left["query_id"].to_numpy()
        scores = _scores(_matrix(left["query"].to_numpy(), width), _matrix(right["embedding"].to_numpy(), width))
        found = []
        for owner, row in zip(owners, scores):
            best = np.flatnonzero(ids != owner)
            found.append(_best(best, row, ids, min(k, len(best))))
        size = [len(x) for x in found]
        at = np.concatenate(found).astype(np.int64) if found else np.empty(0, np.int64)
        of = np.repeat(np.arange(len(found)), size)
        return pa.table({"query_id": owners[of], "vec_id": ids[at], "score": scores[of, at]})

    near = asked.groupBy("group", "slice").cogroup(sent.groupBy("group", "slice")).applyInArrow(solve, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _best(at: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The k best: all that reach the k-th score, then ordered, ties to the smaller id."""
    if not k:
        return at[:0]
    own = scores[at]
    at = at[own >= np.partition(own, len(own) - k)[len(own) - k]]
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best matches, among all vectors, of those whose id is divisible by 100."""
    data = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_k(data, data.where("vec_id % 100 = 0"))
