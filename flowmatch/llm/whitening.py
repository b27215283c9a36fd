"""Whiten vectors: project them on their main directions and give each of these unit variance.

The directions are the right singular vectors of the matrix of centred rows. Golub-Kahan-Lanczos
bidiagonalisation finds them without ever forming a covariance matrix. It builds orthonormal vectors v on
the driver and u over the rows, by turns ``X v`` and ``X' u``, in which X is small: an upper bidiagonal
matrix, whose singular value decomposition is that of X.

A vector u has one entry for each row, so it is never stored. It always is X times some vector w of a few
components, and tasks form their part of it anew from w. Hence one pass over the rows does both products,
and products between u vectors, which full reorthogonalisation needs, follow from X' u.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmatch.llm.batches import stored
from flowmatch.llm.vectors import matrix_of, usable
from flowmatch.workers import ship_package

#: Rows that are multiplied at once.
BLOCK = 2048
#: What is left of a vector beyond rounding errors, as a share of the largest singular value.
NOTHING = 1e-13
RESULT = ("vec_id bigint, n bigint, deviation decimal(38,0), whitened array<double>, explained array<double>, "
          "identity_error double")


@dataclass
class Directions:
    """Main directions (columns of ``axes``) of ``n`` rows with component sums ``sums``, and the standard
    deviation and share of the total variance along each, in falling order."""
    n: int
    sums: np.ndarray
    axes: np.ndarray
    spread: np.ndarray
    explained: np.ndarray

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return centred(rows, self.n, self.sums) @ self.axes / self.spread


def centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Whole-number rows less their mean; the difference is taken before anything is rounded."""
    return (n * rows - sums) / n


def _total(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``part`` over all blocks of rows, added up within tasks first."""
    def add(batches, value):
        total = None
        for batch in batches:
            for row in batch.column(0):
                total = value(row) if total is None else total + value(row)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], names=["total"])

    width = blocks.schema["rows"].metadata["width"]
    sums = blocks.select("rows").mapInArrow(
        lambda batches: add(batches, lambda row: part(np.frombuffer(row.as_buffer(), np.int64).reshape(-1, width))),
        f"total array<{kind}>")
    total = sums.repartition(1).mapInArrow(lambda batches: add(batches, lambda row: row.values.to_numpy()), f"total array<{kind}>")
    return np.array(total.collect()[0][0])


def bidiagonalise(product: Callable[[np.ndarray], tuple[float, np.ndarray]], width: int,
                  wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``wanted`` singular values of a matrix X, and its right singular vectors as columns.

    ``product(t)`` returns the squared length of ``X t``, and ``X' X t``. Values that are nothing but rounding
    errors are left out. When a run of vectors has closed in itself, or its largest values have settled, it
    goes on from a new direction, so that equal singular values are all found; it ends when that changes
    none of the largest values, or the vectors span the whole space.
    """
    random = np.random.default_rng(11)
    v, w, xu = np.zeros((width, 0)), np.zeros((width, 0)), np.zeros((width, 0))
    small, settled = np.zeros((0, 0)), None
    rest, beta = None, 0.0

    def apart(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - v @ (v.T @ vector)
        return vector

    while v.shape[1] < width:
        step = v.shape[1]
        if rest is None:
            rest, beta = apart(random.normal(size=width)), 0.0
        new = rest / np.linalg.norm(rest)
        before = w[:, -1] if step else np.zeros(width)
        t = new - beta * before  # X t is what X v has beyond the last u
        size, back = product(t)
        for _ in range(2):
            shared = w.T @ back  # products of X t with all u so far
            t, back, size = t - w @ shared, back - xu @ shared, size - float(shared @ shared)
        alpha = np.sqrt(max(size, 0.0))
        small = np.pad(small, (0, 1))
        small[-1, -1] = alpha
        if step:
            small[-2, -1] = beta
        largest = np.linalg.norm(small, 2)
        v = np.concatenate([v, new[:, None]], 1)
        found = alpha > NOTHING * largest
        w = np.concatenate([w, (t / alpha if found else 0 * t)[:, None]], 1)
        xu = np.concatenate([xu, (back / alpha if found else 0 * t)[:, None]], 1)
        rest = apart(xu[:, -1] - alpha * new)
        beta = float(np.linalg.norm(rest))
        if beta <= NOTHING * largest:
            rest = None
        if step + 1 >= wanted:
            left, values, _ = np.linalg.svd(small)
            if rest is None or (beta * np.abs(left[-1, :wanted])).max() <= NOTHING * largest:
                if settled is not None and np.allclose(settled, values[:wanted], rtol=1e-12, atol=0):
                    break
                settled, rest = values[:wanted], None
    _, values, right = np.linalg.svd(small)
    keep = values[:wanted] > max(width, 8) * NOTHING * values.max(initial=0)
    return values[:wanted][keep], (v @ right.T)[:, :wanted][:, keep]


def fit_directions(blocks: DataFrame, n: int, components: int) -> Directions:
    """Main directions of all ``n`` rows; ``blocks`` holds them as in ``whiten_vectors``."""
    width = blocks.schema["rows"].metadata["width"]
    sums = _total(blocks, lambda rows: rows.sum(0), "bigint")
    variance = float(_total(blocks, lambda rows: np.array([(centred(rows, n, sums) ** 2).sum()]))[0]) / n

    def product(t: np.ndarray) -> tuple[float, np.ndarray]:
        def both(rows):
            x = centred(rows, n, sums)
            u = x @ t
            return np.concatenate([[u @ u], u @ x])
        found = _total(blocks, both) / n
        return float(found[0]), found[1:]

    spread, axes = bidiagonalise(product, width, min(components, width)) if variance else (np.zeros(0), np.zeros((width, 0)))
    return Directions(n, sums, axes, spread, spread ** 2 / variance if variance else spread)


def whiten_vectors(vectors: DataFrame, components: int = 32, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """Each vector on the main directions of all vectors, with mean 0 and variance 1 along each.

    Reads vec_id and embedding and turns each component c into the whole number floor(scale * c) + shift, as
    which sums are exact in any order. Returns one row for each row: vec_id, n (vectors fitted on), deviation
    (n squared times the squared distance from the mean, exact), whitened and explained (up to
    ``components`` values each: coordinates, and shares of the total variance in falling order) and
    identity_error (the largest entry of the whitened rows' covariance less the identity matrix).

    Null and empty vectors and those with null or non-finite components are dropped. Vectors of different
    lengths are fitted apart. Directions without variance are left out, so a single vector, or copies of
    one, have no coordinates and the error 0. Repeated rows count each; null ids stay; other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.floor(c * scale).cast("bigint") + shift)
    rows = (vectors.filter(usable(F.col("embedding")))
            .select(F.col("vec_id").cast("bigint"), F.size("embedding").alias("size"), whole.alias("row")))

    def pack(batches):
        for batch in batches:
            for part in (batch.slice(i, BLOCK) for i in range(0, batch.num_rows, BLOCK)):
                sizes = part.column("size").to_numpy()
                for size in np.unique(sizes):
                    own = part.filter(pa.array(sizes == size))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(size)], pa.int32()), pa.array([own.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                         pa.array([matrix_of(own.column("row"), np.int64).tobytes()], pa.binary())], names=["size", "ids", "rows"])

    packed = stored(rows.mapInArrow(pack, "size int, ids array<bigint>, rows binary"), "blocks")
    results = []
    for size, n in packed.groupBy("size").agg(F.sum(F.size("ids"))).collect():
        blocks = packed.filter(F.col("size") == size).select("ids", F.col("rows").alias("rows", metadata={"width": size}))
        results.append(_whitened(blocks, fit_directions(blocks, n, components)))
    return reduce(DataFrame.union, results) if results else spark.createDataFrame([], RESULT)


def _whitened(blocks: DataFrame, fit: Directions) -> DataFrame:
    k, width = len(fit.spread), len(fit.sums)
    error = 0.0
    if k:
        def squares(rows):
            y = fit.whiten(rows)
            return (y.T @ y).ravel()
        error = float(np.abs(_total(blocks, squares).reshape(k, k) / fit.n - np.eye(k)).max())

    def project(batches):
        for batch in batches:
            for ids, raw in zip(batch.column("ids"), batch.column("rows")):
                rows = np.frombuffer(raw.as_buffer(), np.int64).reshape(-1, width)
                away = fit.n * rows - fit.sums
                if float(np.abs(away).max()) ** 2 * width >= 2 ** 63:
                    away = away.astype(object)  # Python's integers have no bound
                columns = [ids.values, pa.array([fit.n] * len(rows)),
                           pa.array([Decimal(int(x)) for x in (away ** 2).sum(1)], pa.decimal128(38, 0)),
                           pa.array(list(fit.whiten(rows)), pa.list_(pa.float64())),
                           pa.array([fit.explained] * len(rows), pa.list_(pa.float64())), pa.array([error] * len(rows))]
                yield pa.RecordBatch.from_arrays(columns, names=[part.split()[0] for part in RESULT.split(", ")])

    return blocks.select("ids", "rows").mapInArrow(project, RESULT)
