"""Whitening components of vectors by shifted Cholesky QR.

The centred rows ``A`` are orthogonalised in passes over the table. A pass adds up the Gram matrix
``Q'Q`` of the rows as far as they are orthogonal, shifts its diagonal a little, so that it has a
Cholesky factor even where dimensions depend on each other, and hands that factor to the next pass,
which solves for better rows. After three passes ``A = Q R`` with ``R`` the product of all factors,
and the singular values of this small ``R`` are those of ``A``: its covariance matrix, whose
condition is the square of theirs, is never decomposed. Only ``d x d`` sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSES = 3
#: Entries are multiplied by SCALE, rounded down and moved by OFFSET before anything is computed.
SCALE, OFFSET = 1024, 100_000
#: Directions whose deviation is below this share of the greatest one hold rounding errors only.
NO_SPREAD = 1e-11
OUTPUT = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


class Center(NamedTuple):
    """Means of whole numbers as ``floor + rest / n``, so that rows are centred without loss."""

    n: int
    floor: np.ndarray
    rest: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.floor) - self.rest / self.n


def _whole_numbers(batch: pa.RecordBatch) -> np.ndarray:
    flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * SCALE).astype(np.int64).reshape(len(batch), -1) + OFFSET


def _added(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over all blocks of rows: each task adds up its own, Spark adds those."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                one = part(_whole_numbers(batch))
                total = one if total is None else total + one
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = rows.mapInArrow(run, f"cell bigint, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return cells["value"].to_numpy()[np.argsort(cells["cell"].to_numpy())]


def _gram(center: Center, change: Callable[[np.ndarray], np.ndarray]) -> Callable[[np.ndarray], np.ndarray]:
    def part(x: np.ndarray) -> np.ndarray:
        q = change(center.apply(x))
        return q.T @ q

    return part


def _orthogonal(factors: list[np.ndarray]) -> Callable[[np.ndarray], np.ndarray]:
    def change(rows: np.ndarray) -> np.ndarray:
        for r in factors:
            rows = np.linalg.solve(r.T, rows.T).T
        return rows

    return change


def _shifted_cholesky(gram: np.ndarray) -> np.ndarray:
    d = len(gram)
    shift = 11 * d * (d + 1) * np.finfo(float).eps * np.linalg.norm(gram, 2)
    return np.linalg.cholesky(gram + shift * np.eye(d)).T


def _deviation(x: np.ndarray, center: Center) -> list[int | None]:
    """Exact sums of ``(n x - S)**2``; null where one does not fit into 64 bits."""
    n, away = center.n, x - center.floor
    most = int(np.abs(away).max(initial=0))
    if x.shape[1] * most * max(most, n) >= 1 << 62:
        away = away.astype(object)
    squares, mixed = (away * away).sum(1).astype(object), (away * center.rest).sum(1).astype(object)
    rest = sum(int(r) ** 2 for r in center.rest)
    return [v if v < 1 << 63 else None for v in n * n * squares - 2 * n * mixed + rest]


def whiten(vectors: DataFrame, n_components: int = 8) -> DataFrame:
    """Project ``vectors`` (``vec_id``, ``embedding``) on their main components, with variance 1.

    Returns a row per vector and component: ``component`` (from 1, by falling variance), ``n`` (how
    many vectors took part), ``deviation`` (exact sum of ``(n x - S)**2`` over all dimensions, with
    ``S`` the sums of ``x``; null beyond 64 bits), ``whitened``, ``explained`` (the component's share
    of the variance) and ``identity_error`` (how far the covariance of ``whitened`` is from the
    identity, at most).

    Left out are vectors that are null, empty, or hold an entry that is null, not finite or beyond
    2**40, and those of another length than most. Repeated rows count each; other columns are
    ignored. Directions without spread give no component, so no rows, one row or equal ones give none.
    """
    spark = vectors.sparkSession
    entry_ok = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float(1 << 40), F.lit(False)))
    usable = vectors.select("vec_id", "embedding").where(entry_ok & (F.size("embedding") > 0))
    length = F.size("embedding").alias("d")
    common = usable.groupBy(length).count().orderBy(F.desc("count"), "d").first()
    if common is None:
        return spark.createDataFrame([], OUTPUT)
    d = common.d
    rows = usable.where(F.size("embedding") == d)

    sums = _added(rows, lambda x: np.append(x.sum(0), len(x)), "bigint")
    n = int(sums[-1])
    center = Center(n, sums[:-1] // n, sums[:-1] % n)
    factors: list[np.ndarray] = []
    for _ in range(PASSES):
        gram = _added(rows, _gram(center, _orthogonal(list(factors))), "double").reshape(d, d)
        if not gram.any():
            return spark.createDataFrame([], OUTPUT)
        factors.append(_shifted_cholesky(gram))
    r = np.linalg.multi_dot(factors[::-1])
    _, spread, directions = np.linalg.svd(r)
    k = min(n_components, int((spread > NO_SPREAD * spread[0]).sum()))
    project = directions[:k].T / (spread[:k] / np.sqrt(n))
    explained = np.square(spread[:k]) / np.square(spread).sum()
    covariance = _added(rows, _gram(center, lambda x: x @ project), "double").reshape(k, k) / n
    error = float(np.abs(covariance - np.eye(k)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _whole_numbers(batch)
            m = len(x)
            if not m:
                continue
            each = np.repeat(np.arange(m), k)
            columns = [
                batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                pa.array(np.full(m * k, n)), pa.array(_deviation(x, center), pa.int64()).take(pa.array(each)),
                pa.array((center.apply(x) @ project).ravel()), pa.array(np.tile(explained, m)), pa.array(np.full(m * k, error))]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in OUTPUT.split(", ")])

    return rows.mapInArrow(run, OUTPUT)
