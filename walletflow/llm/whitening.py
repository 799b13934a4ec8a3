"""Whitening of embeddings by spectrum slicing.

The covariance of all vectors is summed over the cluster; it has one row and column per vector
entry, so it is small whatever the number of vectors. Its leading eigenvectors are found one by
one: an LDLᵀ factorisation of the covariance minus a shift has as many positive pivots as there
are eigenvalues above the shift, so counting pivots encloses each eigenvalue by its number.
Rayleigh quotient iteration then converges from inside the enclosure, and two more counts just
around the result certify that it is the eigenvalue of that number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletflow.llm.corpus import materialize, read_table

EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Centre:
    """How many vectors there are, and the exact sum of each of their entries."""

    n: int
    sums: list[int]

    def deviations(self, column: pd.Series) -> np.ndarray:
        """``n * x - sum`` of each entry: whole numbers, exact whatever their size."""
        x = np.array(column.tolist(), dtype=np.int64).reshape(-1, len(self.sums))
        largest = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums))
        kind = np.int64 if largest < 2 ** 62 else object
        return self.n * x.astype(kind) - np.array(self.sums, dtype=kind)

    def centred(self, column: pd.Series) -> np.ndarray:
        return self.deviations(column).astype(np.float64) / self.n


def quantised(vector: str, scale: int) -> str:
    """SQL for ``floor(scale * x)`` of each entry, or NULL for a vector that takes no part."""
    return f"""CASE WHEN size({vector}) > 0 AND forall({vector}, x ->
                    x IS NOT NULL AND NOT isnan(x) AND abs({scale} * double(x)) < {2 ** 62}D)
               THEN transform({vector}, x -> floor({scale} * double(x))) END"""


def _find_centre(rows: DataFrame) -> Centre | None:
    """Counts and sums by place in the vector; None without vectors."""
    places = sorted(rows.select(F.posexplode("v")).groupBy("pos").agg(
        F.count(F.lit(1)), F.sum(F.col("col").cast("decimal(20,0)"))).collect())
    if len({count for _, count, _ in places}) > 1:
        raise ValueError("vectors differ in length")
    return Centre(places[0][1], [int(total) for _, _, total in places]) if places else None


def _covariance(rows: DataFrame, width: int, n: int, centred: Callable[[pd.Series], np.ndarray]) -> np.ndarray:
    """The covariance of ``centred`` vectors of ``width`` entries.

    Each task adds up its batches and sends one matrix, line by line; lines of one number meet in a group.
    """
    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for frame in frames:
            part = centred(frame["v"])
            total += part.T @ part
        yield pd.DataFrame({"line": range(width), "v": list(total)})

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": frame["line"][:1].tolist(), "v": [np.sum(frame["v"].tolist(), axis=0)]})

    lines = rows.select("v").mapInPandas(partial, "line int, v array<double>").groupBy("line").applyInPandas(
        add, "line int, v array<double>").collect()
    return np.array([line.v for line in sorted(lines)]).reshape(width, width) / n


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size > 0:
            a[k + 1:] -= np.outer(v, (2 / size) * (v @ a[k + 1:]))
            a[:, k + 1:] -= np.outer((2 / size) * (a[:, k + 1:] @ v), v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of LDLᵀ of the shifted matrix."""
    smallest = EPS * (np.abs(diagonal).max(initial=0) + np.abs(beside).max(initial=0)) + np.finfo(float).tiny
    above, pivot = 0, 1.0
    for value, link in zip(diagonal.tolist(), [0.0, *beside.tolist()]):
        pivot = value - shift - link * link / pivot
        if abs(pivot) < smallest:
            pivot = -smallest
        above += pivot > 0
    return above


def _enclose(count: Callable[[float], int], number: int, low: float, high: float,
             narrowest: float) -> tuple[float, float]:
    """An interval that holds eigenvalue ``number`` and no other, or one of the narrowest width."""
    while high - low > narrowest and not (count(low) == number and count(high) == number - 1):
        middle = (low + high) / 2
        low, high = (middle, high) if count(middle) >= number else (low, middle)
    return low, high


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, with unit eigenvectors as rows.

    At most ``most``, and only those above rounding error. Equal eigenvalues get orthogonal vectors.
    """
    size, norm = len(matrix), np.abs(matrix).sum(axis=1).max(initial=0)
    rounding = 8 * size * EPS * norm
    diagonal, beside = tridiagonal(matrix)

    def count(shift: float) -> int:
        return count_above(diagonal, beside, shift)

    def iterate(value: float, found: np.ndarray) -> tuple[float, np.ndarray]:
        """Rayleigh quotient iteration, kept orthogonal to the vectors found before."""
        vector = np.random.default_rng(len(found)).normal(size=size)
        for _ in range(12):
            try:
                vector = np.linalg.solve(matrix - value * np.eye(size), vector)
            except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
                vector = np.linalg.solve(matrix - (value + rounding) * np.eye(size), vector)
            for _ in range(2):
                vector = vector / np.linalg.norm(vector)
                vector -= found.T @ (found @ vector)
            vector /= np.linalg.norm(vector)
            value = vector @ matrix @ vector
            if np.linalg.norm(matrix @ vector - value * vector) <= rounding:
                break
        return value, vector

    values, vectors = np.zeros(0), np.zeros((0, size))
    for number in range(1, min(most, count(rounding)) + 1):
        low, high = _enclose(count, number, 0.0, norm + rounding, rounding)
        value, vector = iterate((low + high) / 2, vectors)
        while high - low > rounding and not count(value - 2 * rounding) >= number > count(value + 2 * rounding):
            # The iteration ran off to another eigenvalue: start again from half the enclosure.
            middle = (low + high) / 2
            low, high = (middle, high) if count(middle) >= number else (low, middle)
            value, vector = iterate((low + high) / 2, vectors)
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024,
           vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Every vector projected on the leading components of all, each scaled to variance one.

    Entries count as ``floor(scale * x)``, which makes sums and distances exact. Returns per vector
    ``vec_id``; ``n``, the number of vectors; ``deviation``, the sum of ``(n * x - sum of x)²`` over its entries
    (NULL where a long cannot hold it); ``whitened``, one number per component; ``explained``, each
    component's share of the variance; and ``identity_error``, how far the covariance of ``whitened`` is
    from the identity at most. The last two are the same on every row.

    Vectors that are NULL, empty or hold entries that are NULL, not finite or, once scaled, too large for a
    long are left out. Repeated rows count and come back as often as they occur, also without an id. There are fewer components
    where the vectors vary in fewer directions, none if all are equal. Vectors of different length
    raise ValueError. Other columns are ignored.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.expr(quantised(embedding, scale)).alias("v")).where("v IS NOT NULL")
    centre = _find_centre(rows)
    if centre is None:
        return rows.selectExpr("vec_id", "0L AS n", "0L AS deviation", "array(0D) AS whitened", "array(0D) AS explained",
                               "0D AS identity_error")
    covariance = _covariance(rows, len(centre.sums), centre.n, centre.centred)
    values, axes = leading_eigenpairs(covariance, components)
    to_white = (axes / np.sqrt(values)[:, None]).T

    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            apart = centre.deviations(frame["v"])
            if apart.dtype == object or len(centre.sums) * int(np.abs(apart).max(initial=0)) ** 2 >= 2 ** 63:
                squares = [d if d < 2 ** 63 else None for d in (apart.astype(object) ** 2).sum(axis=1)]
            else:
                squares = (apart ** 2).sum(axis=1)
            yield pd.DataFrame({"vec_id": frame["vec_id"], "deviation": pd.array(squares, dtype="Int64"),
                                "v": list(apart.astype(np.float64) / centre.n @ to_white)})

    white = materialize(rows.mapInPandas(project, f"vec_id {rows.schema['vec_id'].dataType.simpleString()},"
                                                  " deviation long, v array<double>"), "whitened")
    error = 0.0
    if len(values):
        spread = _covariance(white, len(values), centre.n, lambda v: np.array(v.tolist(), dtype=np.float64))
        error = float(np.abs(spread - np.eye(len(values))).max())
    explained = F.lit([float(share) for share in values / np.trace(covariance)]).cast("array<double>")
    return white.select("vec_id", F.lit(centre.n).cast("long").alias("n"), "deviation", F.col("v").alias("whitened"),
                        explained.alias("explained"), F.lit(error).alias("identity_error"))


def run_whitening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``embeddings`` whitened: one row per vector and component."""
    found = whiten(read_table(spark, sf_dir, "embeddings"))
    return found.select("vec_id", "n", "deviation", "explained", "identity_error",
                        F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.col("explained")[F.col("place")].alias("explained"), "identity_error")
