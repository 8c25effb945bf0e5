"""Whitening of embedding vectors by an incremental eigendecomposition.

Whitening turns vectors so that their components are uncorrelated and scales
each to variance 1.  That needs the eigenvectors of the covariance, which is
never squared up from raw data here: every task keeps eigenvalues and
eigenvectors of the rows it has seen and adds centred rows by rank-one updates,
each solved through its secular equation.  Tasks' spectra are combined by the
same updates, in a tree.  A last pass over all rows projects them on the basis
found, and the small eigenproblem that remains (Rayleigh-Ritz) removes the
rounding that the updates gathered.

Rows count if their vector has the commonest length and holds finite numbers
only; others are left out.  Repeated rows count each time.  Directions without
variance cannot be scaled and are no components, so equal vectors, or a single
one, have none.  Other columns are kept as they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import materialize

#: Spectra that one task combines at each level of the tree.
FAN_IN = 16
#: Numbers in the rows that are turned together before their updates; bounds a task's memory.
BLOCK = 1 << 20
#: Variance, relative to the largest, below which a direction has none.
LEAST_VARIANCE = 1e-10
_EPS = np.finfo(float).eps
_SPECTRUM = "eigenvalues array<double>, eigenvectors array<double>"


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten a vector: ``(vector - total / n) @ directions``."""

    n: int
    total: list            # sums per dimension, exact for integers
    variances: np.ndarray  # of the components, falling
    directions: np.ndarray  # one column per component: its unit eigenvector over its standard deviation
    variance: float        # of all dimensions together

    @property
    def centre(self) -> np.ndarray:
        return np.array([t / self.n for t in self.total])


def _secular_roots(poles: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(squares / (poles - root))`` and the differences ``poles[j] - roots[i]``.

    ``poles`` rise strictly.  Each root is measured from its nearest pole, so the
    differences keep their relative precision.
    """
    k = len(poles)
    width = np.append(np.diff(poles), squares.sum())
    from_pole = poles[None, :] - poles[:, None]
    left = 1 + (squares / (from_pole - width[:, None] / 2)).sum(1) >= 0
    left[-1] = True
    origin = np.where(left, np.arange(k), np.minimum(np.arange(k) + 1, k - 1))
    from_pole = from_pole[origin]
    low, high = np.where(left, 0.0, -width / 2), np.where(left, width / 2, 0.0)
    high[-1] = width[-1]
    for _ in range(60):
        middle = (low + high) / 2
        with np.errstate(divide="ignore"):
            below = 1 + (1 / (from_pole - middle[:, None])) @ squares < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    shift = np.where(left, high, low)
    return poles[origin] + shift, from_pole - shift[:, None]


def add_direction(values: np.ndarray, basis: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors of ``basis @ diag(values) @ basis.T + outer(row, row)``.

    Eigenpairs that the row does not touch are kept, and of equal eigenvalues all
    but one are turned out of its way, before the secular equation is solved.
    """
    part = basis.T @ row
    size = part @ part
    if not size:
        return values, basis
    tiny = 8 * _EPS * max(values[-1], size)
    values, basis = values.copy(), basis.copy()
    cuts = np.flatnonzero(np.diff(values) > tiny) + 1
    for a, b in zip([0, *cuts], [*cuts, len(values)]):
        length = np.sqrt(part[a:b] @ part[a:b])
        if b - a > 1 and length:
            mirror = part[a:b].copy()
            mirror[-1] += np.copysign(length, mirror[-1])
            basis[:, a:b] -= np.outer(basis[:, a:b] @ mirror, mirror) * (2 / (mirror @ mirror))
            part[a:b] = np.append(np.zeros(b - a - 1), -np.copysign(length, part[b - 1]))
    live = np.flatnonzero(np.abs(part) * np.sqrt(size) > tiny)
    if len(live):
        poles = values[live]
        roots, gaps = _secular_roots(poles, part[live]**2)
        # the row for which these roots are exact; it keeps the eigenvectors orthogonal
        apart = np.abs(poles[None, :] - poles[:, None]) + np.eye(len(live))
        exact = np.exp((np.log(np.abs(gaps)).sum(0) - np.log(apart).sum(0)) / 2)
        turn = (np.copysign(exact, part[live]) / gaps).T
        basis[:, live] = basis[:, live] @ (turn / np.sqrt((turn**2).sum(0)))
        values[live] = roots
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


def add_rows(values: np.ndarray, basis: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add every row.  More rows than dimensions are first turned into as many rows of equal effect."""
    if len(rows) > rows.shape[1]:
        rows = np.linalg.qr(rows, mode="r")
    for row in rows:
        values, basis = add_direction(values, basis, row)
    return values, basis


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _centred(batches: Iterable[pa.RecordBatch], column: str, centre: np.ndarray) -> Iterator[np.ndarray]:
    rows = -(-BLOCK // len(centre))
    for batch in batches:
        for a in range(0, batch.num_rows, rows):
            yield _matrix(batch.column(column)[a:a + rows]) - centre


def _spectrum(blocks: Iterable[np.ndarray], size: int) -> Iterator[pa.RecordBatch]:
    values, basis, any_rows = np.zeros(size), np.eye(size), False
    for rows in blocks:
        values, basis = add_rows(values, basis, rows)
        any_rows = True
    if any_rows:
        yield pa.RecordBatch.from_pydict({"eigenvalues": [values], "eigenvectors": [basis.ravel()]})


def _combined_spectrum(vectors: DataFrame, column: str, centre: np.ndarray) -> np.ndarray:
    """Eigenvectors of the scatter of all rows, as the columns of a matrix."""
    size = len(centre)

    def of_rows(batches):
        yield from _spectrum(_centred(batches, column, centre), size)

    def of_spectra(batches):
        yield from _spectrum((np.sqrt(np.maximum(np.array(values), 0))[:, None] * np.reshape(basis, (size, size)).T
                              for batch in batches for values, basis in zip(*(c.to_pylist() for c in batch.columns))), size)

    spectra = materialize(vectors.select(column).mapInArrow(of_rows, _SPECTRUM))
    left = spectra.count()
    while left > 1:
        left = -(-left // FAN_IN)
        spectra = materialize(spectra.coalesce(left).mapInArrow(of_spectra, _SPECTRUM))
    return np.reshape(spectra.first()["eigenvectors"], (size, size))


def _covariance(vectors: DataFrame, column: str, centre: np.ndarray, n: int, directions: np.ndarray) -> np.ndarray:
    """Covariance of all rows projected on ``directions``, summed up per matrix entry."""
    size = directions.shape[1]
    upper = np.triu_indices(size)

    def products(batches):
        total = np.zeros((size, size))
        for rows in _centred(batches, column, centre):
            seen = rows @ directions
            total += seen.T @ seen
        yield pa.RecordBatch.from_pydict({"entry": np.arange(len(upper[0])), "product": total[upper]})

    sums = vectors.select(column).mapInArrow(products, "entry long, product double").groupBy("entry").agg(F.sum("product"))
    out = np.zeros((size, size))
    for entry, product in sums.collect():
        out[upper[0][entry], upper[1][entry]] = out[upper[1][entry], upper[0][entry]] = product / n
    return out


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector holds finite numbers only and has the commonest length (the longest of several)."""
    finite = vectors.where(F.size(column) > 0).where(
        F.forall(column, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf"))))
    length = finite.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return finite.where(F.size(column) == (length["length"] if length else 0))


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 32) -> Whitening | None:
    """Fit on every row of :func:`usable_vectors`; None if there is no row."""
    first = vectors.select(F.size(column)).first()
    if first is None:
        return None
    n, *total = vectors.agg(F.count("*"), *(F.sum(F.get(column, F.lit(i))) for i in range(first[0]))).first()
    centre = np.array([t / n for t in total])
    basis = np.linalg.qr(_combined_spectrum(vectors, column, centre))[0]
    variances, turn = np.linalg.eigh(_covariance(vectors, column, centre, n, basis))
    falling = [i for i in np.argsort(-variances) if variances[i] > LEAST_VARIANCE * variances.max()][:components]
    return Whitening(n, total, variances[falling], (basis @ turn)[:, falling] / np.sqrt(variances[falling]), variances.sum())


def identity_error(vectors: DataFrame, model: Whitening, column: str = "embedding") -> float:
    """Largest difference between the whitened rows' covariance and the identity, measured over all rows."""
    found = _covariance(vectors, column, model.centre, model.n, model.directions)
    return float(np.abs(found - np.eye(len(found))).max(initial=0))


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """The rows with ``whitened``, an array of their components by falling variance."""
    vectors = vectors.drop("whitened")

    def project(batches):
        for batch in batches:
            seen = (_matrix(batch.column(column)) - model.centre) @ model.directions
            ends = np.arange(len(seen) + 1, dtype=np.int32) * seen.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, seen.ravel())],
                                             [*batch.schema.names, "whitened"])

    schema = T.StructType([*vectors.schema, T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    return vectors.mapInArrow(project, schema)
