"""Exact search for the vectors with the highest inner products.

Every vector is keyed by its nearest pivot and its distance from it. Sorted by
that key, the vectors are cut into annuli, blocks of neighbours that know their
nearest and farthest distance. By the triangle inequality no vector of an annulus
is nearer to the query than their distances from the pivot differ; with the
annulus's longest vector that bounds the inner product.

A query first meets its most promising annulus. The worst of the hits found there
rules out all annuli whose bound doesn't reach it, and the query is sent to the
others only. Of equal vectors in a block only those with the smallest ids can be
hits, so the rest are left out.

Defined results: components are turned into floor(256 * x), held to 62 bits, and
scores are exact as far as a long holds them.
Vectors that are NULL, empty or hold NULL or non-finite components take no
part, nor do those without an id. Shorter vectors count as padded with zeros.
Equal scores go to the smaller id. Rows that repeat an id are one hit each, and
as a query the id is answered once, for its smallest vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.config import cut_lineage

PIVOTS = 64
ANNULUS = 2048
QUERIES = 4096
# Annuli are judged in so many rings at most. Beyond that, neighbours share a ring.
RINGS = 1 << 17
NO_SCORE = 1 - 2**63  # can be negated


def usable(vector: str) -> Column:
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, number)


def quantised(vectors: list, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.float64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return np.clip(np.floor(out * 256), -(2.0**62), 2.0**62)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of the rows, in the narrowest float that holds every partial sum."""
    most = np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max()
    if most < 2**53:
        kind = np.float32 if most < 2**23 else np.float64
        return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    a, b = a.astype(np.int64), b.astype(np.int64)
    if most < 2**62:
        return a @ b.T
    # Python's own numbers have no limit. The lowest longs stand for no score.
    return np.clip(a.astype(object) @ b.astype(object).T, 2 - 2**63, 2**63 - 1).astype(np.int64)


def _annuli(kind: str, k: int):
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            # One id more than hits, since a query's own doesn't count.
            frame = frame[frame.groupby("vector")["id"].rank("dense") <= k + 1]
            for pivot, part in frame.groupby("pivot"):
                for at in range(0, len(part), ANNULUS):
                    own = part.iloc[at : at + ANNULUS].sort_values("id")
                    matrix = np.frombuffer(b"".join(own["vector"]), kind).reshape(len(own), -1)
                    near, far = own["distance"].min(), own["distance"].max()
                    longest = np.linalg.norm(matrix.astype(float), axis=1).max()
                    yield pd.DataFrame(
                        {
                            "pivot": [pivot],
                            "near": [near],
                            "far": [far],
                            "longest": [longest],
                            "ids": [own["id"].to_numpy("<i8").tobytes()],
                            "matrix": [matrix.tobytes()],
                        }
                    )

    return cut


def _bounds(asked: np.ndarray, pivots: np.ndarray, rings: pd.DataFrame) -> np.ndarray:
    """For every query and ring, a score that no vector of the ring exceeds."""
    squares = (asked**2).sum(axis=1)
    away = np.sqrt(np.maximum(squares[:, None] + (pivots**2).sum(axis=1) - 2 * asked @ pivots.T, 0))[:, rings["pivot"]]
    gap = np.maximum(np.maximum(away - rings["far"].to_numpy(), rings["near"].to_numpy() - away), 0)
    # From |q - x| >= gap: 2 q.x <= |q|^2 + |x|^2 - gap^2. The rest is for rounding.
    bound = (squares[:, None] + rings["longest"].to_numpy() ** 2 - gap**2) / 2
    return bound + 1 + 1e-9 * (squares[:, None] + gap**2)


def _visits(pivots: np.ndarray, kind: str, rings: pd.DataFrame, first: bool):
    """Sends queries to their most promising ring, or to all others that can reach ``least``."""
    rows = max(1, (1 << 21) // len(rings))
    number = rings["ring"].to_numpy()

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), rows):
                part = frame.iloc[at : at + rows]
                asked = np.frombuffer(b"".join(part["vector"]), kind).reshape(len(part), -1).astype(float)
                bound = _bounds(asked, pivots, rings)
                if first:
                    query, ring = np.arange(len(part)), bound.argmax(axis=1)
                else:
                    open_ = (bound >= part["least"].to_numpy()[:, None]) & (number != part["ring"].to_numpy()[:, None])
                    query, ring = np.nonzero(open_)
                yield part[["id", "vector"]].iloc[query].assign(ring=number[ring])

    return visit


def _search(pivots: np.ndarray, k: int, kind: str):
    def search(queries: pd.DataFrame, annuli: pd.DataFrame) -> pd.DataFrame:
        width = pivots.shape[1]
        asked = np.frombuffer(b"".join(queries["vector"]), kind).reshape(-1, width).astype(float)
        own = queries["id"].to_numpy(np.int64)
        scores, hits = np.full((len(own), k), NO_SCORE), np.full((len(own), k), np.iinfo(np.int64).max)
        bound = _bounds(asked, pivots, annuli)
        for at in np.argsort(-bound.max(axis=0), kind="stable"):
            open_ = np.flatnonzero(bound[:, at] >= scores[:, -1])
            if not len(open_):
                continue
            ids = np.frombuffer(annuli["ids"].iloc[at], "<i8")
            matrix = np.frombuffer(annuli["matrix"].iloc[at], kind).reshape(len(ids), width)
            found = _products(asked[open_], matrix.astype(float))
            found[own[open_][:, None] == ids] = NO_SCORE
            # Ids rise along a row, so a score and its place rank without ties.
            if len(ids) > k:
                place = np.argpartition(-found, k - 1, axis=1)[:, :k]
                worst = np.take_along_axis(found, place, axis=1).min(axis=1)
                tied = (found >= worst[:, None]).sum(axis=1) > k
                if tied.any():
                    place[tied] = np.argsort(-found[tied], axis=1, kind="stable")[:, :k]
            else:
                place = np.broadcast_to(np.arange(len(ids)), found.shape)
            all_scores = np.hstack([scores[open_], np.take_along_axis(found, place, axis=1)])
            all_hits = np.hstack([hits[open_], ids[place]])
            best = np.lexsort((all_hits, -all_scores), axis=1)[:, :k]
            scores[open_] = np.take_along_axis(all_scores, best, axis=1)
            hits[open_] = np.take_along_axis(all_hits, best, axis=1)
        there = scores > NO_SCORE
        return pd.DataFrame(
            {"query_id": np.repeat(own, there.sum(axis=1)), "vec_id": hits[there], "score": scores[there]}
        )

    return search


def _meet(visits: DataFrame, annuli: DataFrame, search) -> DataFrame:
    """The best hits of each query in each ring that it visits, with at most about ``QUERIES`` queries in a group."""
    groups = visits.groupBy("ring").agg(F.ceil(F.count(F.lit(1)) / QUERIES).alias("groups"))
    # A row for each ring, whose number is bounded.
    groups = F.broadcast(cut_lineage(groups))
    asked = visits.join(groups, "ring").withColumn("part", F.pmod(F.xxhash64("id"), "groups")).drop("groups")
    met = annuli.join(groups, "ring").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)))
    sides = asked.groupBy("ring", "part").cogroup(met.drop("groups").groupBy("ring", "part"))
    return sides.applyInPandas(search, "query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank from 1, vec_id, score): for each row where ``is_query`` holds, the ``k`` best other ids."""
    session = vectors.sparkSession
    own = vectors.where(usable(vector) & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("asks")
    )
    size = F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double"))))
    width, largest = own.agg(F.max(F.size("vector")), F.max(size)).first()
    if width is None:
        return session.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    kind = "<i4" if largest * 256 < 2**31 - 1 else "<i8"
    # Any rows will do as pivots; these depend on the ids alone.
    sample = own.orderBy(F.xxhash64("id"), "vector").limit(PIVOTS).collect()
    pivots = np.unique(quantised([r["vector"] for r in sample], width), axis=0)

    def key(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            matrix = quantised(frame["vector"], width)
            squares = (matrix**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * matrix @ pivots.T
            near = squares.argmin(axis=1)
            frame["pivot"], frame["distance"] = near, np.sqrt(np.maximum(squares.min(axis=1), 0))
            frame["vector"] = [row.tobytes() for row in matrix.astype(kind)]
            yield frame[["id", "vector", "pivot", "distance"]]

    keyed = "id long, vector binary, pivot int, distance double"
    order = ["pivot", "distance", "id"]
    annuli = own.select("id", "vector").mapInPandas(key, keyed).repartitionByRange(*order).sortWithinPartitions(*order)
    annuli = annuli.mapInPandas(_annuli(kind, k), "pivot int, near double, far double, longest double, ids binary, matrix binary")
    annuli = cut_lineage(annuli.withColumn("place", F.monotonically_increasing_id()))
    together = -(-annuli.count() // RINGS)
    annuli = annuli.withColumn("ring", F.expr(f"place div {together}") * PIVOTS + F.col("pivot")).drop("place")
    extent = [F.min("near").alias("near"), F.max("far").alias("far"), F.max("longest").alias("longest")]
    rings = annuli.groupBy("ring", "pivot").agg(*extent).toPandas()

    queries = own.where("asks").groupBy("id").agg(F.min("vector").alias("vector")).mapInPandas(key, keyed)
    visit = "id long, vector binary, ring long"
    search = _search(pivots, k, kind)
    nearest = cut_lineage(queries.mapInPandas(_visits(pivots, kind, rings, True), visit))
    found = cut_lineage(_meet(nearest, annuli, search))
    full = found.groupBy(F.col("query_id").alias("id")).agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n")).where(F.col("n") == k)
    waiting = nearest.join(full, "id", "left").select("id", "vector", "ring", F.coalesce("least", F.lit(NO_SCORE)).alias("least"))
    others = waiting.mapInPandas(_visits(pivots, kind, rings, False), visit)
    met = found.union(_meet(others, annuli, search))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
