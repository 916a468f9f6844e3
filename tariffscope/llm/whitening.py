"""Whitening of vectors along the leading components of their covariance.

The covariance, a matrix as wide as the vectors, is summed on the executors. Its
leading components come from the FEAST method. The range of eigenvalues is cut
into intervals that hold a few each. For each interval the resolvent, a solve of
the covariance with a complex shift, is integrated along a circle through the
interval's ends; that projects random vectors onto the components inside. A
Rayleigh-Ritz step separates them. The inertia of the shifted covariance tells
how many eigenvalues an interval holds, and so whether all were found.

Vectors hold whole numbers (fixed-point values), so that sums and means are
exact however far the values lie from zero.

Defined results: NULL or empty vectors, and those with a NULL, take no part.
Shorter vectors count as padded with zeros. Components without variance are left
out, as nothing can be scaled to one there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
# Eigenvalues that an interval should hold, and quadrature nodes on half its circle.
INTERVAL_VALUES = 8
NODES = 8
MAX_ROUNDS = 50
_ROUNDING = float(np.finfo(float).eps)


class Whitening(NamedTuple):
    """Mean and components; the mean of a dimension is ``floor + rest / n``."""

    n: int
    floor: np.ndarray
    rest: np.ndarray
    trace: float
    values: np.ndarray
    components: np.ndarray


def _matrix(vectors: list, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _usable(vectors: DataFrame, vector: str) -> DataFrame:
    return vectors.where((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull()))


def _exact_mean(vectors: DataFrame, vector: str, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count and, by dimension, the floor of the mean and what the sum holds beyond it."""

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = _matrix(frame[vector], width)
            # The numbers' halves are summed apart, so that no sum overflows.
            halves = {"high": (own >> 32).sum(axis=0), "low": (own & 0xFFFFFFFF).sum(axis=0)}
            yield pd.DataFrame({"place": np.arange(width), "n": len(own), **halves})

    parts = vectors.select(vector).mapInPandas(add, "place int, n long, high long, low long")
    sums = parts.groupBy("place").agg(*[F.sum(c).alias(c) for c in ("n", "high", "low")]).orderBy("place").collect()
    n = sums[0]["n"]
    split = [divmod((row["high"] << 32) + row["low"], n) for row in sums]
    return n, np.array([s[0] for s in split], np.int64), np.array([s[1] for s in split], np.int64)


def _products(rows: DataFrame, column: str, width: int, centred) -> np.ndarray:
    """The sum of every row's product with itself, after ``centred`` has been applied."""

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for frame in frames:
            own = centred(frame[column])
            total += own.T @ own
        a, b = np.triu_indices(width)
        yield pd.DataFrame({"a": a, "b": b, "product": total[a, b]})

    sums = rows.select(column).mapInPandas(add, "a int, b int, product double").groupBy("a", "b").agg(F.sum("product"))
    a, b, product = sums.toPandas().to_numpy().T
    whole = np.zeros((width, width))
    whole[a.astype(int), b.astype(int)] = whole[b.astype(int), a.astype(int)] = product
    return whole


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    own = matrix.copy()
    for at in range(len(own) - 2):
        mirror = own[at + 1 :, at].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if length := np.linalg.norm(mirror):
            mirror /= length
            own[at + 1 :] -= 2 * np.outer(mirror, mirror @ own[at + 1 :])
            own[:, at + 1 :] -= 2 * np.outer(own[:, at + 1 :] @ mirror, mirror)
    return np.diag(own).copy(), np.diag(own, 1) ** 2


def values_above(diagonal: np.ndarray, squares: np.ndarray, shift: float) -> int:
    """How many eigenvalues are above ``shift``: the positive pivots of the shifted tridiagonal matrix."""
    tiny = np.finfo(float).tiny
    pivot, above = 1.0, 0
    for own, square in zip(diagonal.tolist(), [0.0, *squares.tolist()]):
        pivot = own - shift - square / pivot or -tiny
        above += pivot > 0
    return above


def intervals(matrix: np.ndarray, most: int, least: float) -> list[tuple[float, float, int]]:
    """(low, high, number of eigenvalues) from the top down, until ``most`` are covered or ``least`` is reached.

    Ends lie in gaps. Eigenvalues of one interval differ by a factor of 8 at
    most, or they would crowd at the circle's end.
    """
    shape = tridiagonal(matrix)
    limit = float(np.abs(matrix).sum(axis=1).max()) * 1.01

    def around(place: int) -> tuple[float, float]:
        """Close bounds of the eigenvalue at ``place``, counted from 1 at the top."""
        low, high = least, limit
        while high - low > 1e-9 * high:
            middle = (low + high) / 2
            low, high = (middle, high) if values_above(*shape, middle) >= place else (low, middle)
        return low, high

    total, covered, found = values_above(*shape, least), 0, []
    wanted = min(most, total)
    while covered < wanted:
        top = around(covered + 1)[1]
        low = max(around(min(covered + INTERVAL_VALUES, wanted))[0], top / 8)
        while (held := values_above(*shape, low)) < total and low - around(held + 1)[1] < 1e-6 * low:
            low = around(held + 1)[0]
        below = around(held + 1)[1] if held < total else least
        found.append((max((low + below) / 2, low / 2), min(limit, found[-1][0] if found else limit, 1.5 * top), held - covered))
        covered = held
    return found


def components_within(matrix: np.ndarray, low: float, high: float, held: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``held`` eigenvalues between ``low`` and ``high``, largest first, and their unit vectors as columns."""
    width = len(matrix)
    basis = np.random.default_rng(0).normal(size=(width, min(width, 2 * held + 4)))
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (nodes + 1))
    middle, radius = (low + high) / 2, (high - low) / 2
    shifted = (middle + radius * turns)[:, None, None] * np.eye(width) - matrix
    for _ in range(MAX_ROUNDS):
        solved = np.linalg.solve(shifted, np.broadcast_to(basis.astype(complex), (NODES, *basis.shape)))
        projected = np.tensordot(weights * radius * turns / 2, solved, 1).real
        basis, _ = np.linalg.qr(projected)
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mix
        misses = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        # What is left of the spare columns mixes components from outside, and such a mix can have a value inside.
        exact = misses <= 8 * width * _ROUNDING * np.linalg.norm(matrix)
        inside = np.flatnonzero((values > low) & (values < high) & exact)[::-1]
        if len(inside) == held:
            return values[inside], basis[:, inside]
    raise ArithmeticError(f"{len(inside)} of {held} components found between {low} and {high}")


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, vector: str = "vector") -> Whitening | None:
    """Mean and leading components of all usable vectors; None without any."""
    own = _usable(vectors, vector)
    width = own.agg(F.max(F.size(vector))).first()[0]
    if width is None:
        return None
    n, floor, rest = _exact_mean(own, vector, width)
    covariance = _products(own, vector, width, lambda v: _matrix(v, width) - floor - rest / n) / n
    trace = float(np.trace(covariance))
    cuts = intervals(covariance, components, 1e-12 * trace) if trace else []
    found = []
    if cuts:
        # A matrix as wide as the vectors, whatever their number.
        shared = own.sparkSession.sparkContext.broadcast(covariance)

        def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for cut in frame.itertuples(index=False):
                    values, columns = components_within(shared.value, *cut)
                    yield pd.DataFrame({"value": values, "component": list(columns.T)})

        ranges = own.sparkSession.createDataFrame(cuts, "low double, high double, held int").repartition(len(cuts))
        found = ranges.mapInPandas(solve, "value double, component array<double>").collect()
    found = sorted(found, key=lambda row: -row["value"])[:components]
    return Whitening(
        n, floor, rest, trace, np.array([r["value"] for r in found]), np.array([r["component"] for r in found]).reshape(-1, width).T
    )


def whiten(vectors: DataFrame, model: Whitening, vector: str = "vector") -> DataFrame:
    """The usable ``vectors`` with ``whitened``, a number for each component, and ``deviation``.

    ``deviation`` is the exact sum over the dimensions of (n * x - sum)^2, or NULL
    where that is too large for a long.
    """
    width = len(model.floor)
    scales = model.components / np.sqrt(model.values)

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(rows: pd.Series) -> pd.DataFrame:
        from_floor = _matrix(rows, width) - model.floor
        centred = from_floor - model.rest / model.n
        # Long arithmetic wraps around, which leaves every sum that fits exact.
        exact = ((model.n * from_floor - model.rest) ** 2).sum(axis=1)
        fits = (centred**2).sum(axis=1) * float(model.n) ** 2 < 2.0**63 * (1 - 1e-9)
        return pd.DataFrame({"deviation": pd.Series(exact, dtype="Int64").where(fits), "whitened": list(centred @ scales)})

    own = _usable(vectors, vector).withColumn("__white", project(F.col(vector)))
    others = [F.col(c) for c in vectors.columns if c not in ("deviation", "whitened")]
    return own.select(*others, "__white.deviation", "__white.whitened")


def identity_error(whitened: DataFrame, n: int, components: int) -> float:
    """The largest absolute entry of the whitened vectors' covariance minus the identity."""
    covariance = _products(whitened, "whitened", components, lambda v: np.stack(v)) / n
    return float(np.abs(covariance - np.eye(components)).max(initial=0))
