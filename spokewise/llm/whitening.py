"""Whitening of embeddings: uncorrelated components of variance one, strongest first.

Every task keeps the eigendecomposition of the vectors it has read and renews
it with each further vector, which changes the scatter matrix by one outer
product. The new eigenvalues are the roots of a secular equation; directions
that the vector doesn't touch, and all but one of equal eigenvalues, are left
out of it (deflation). Decompositions of different tasks are joined the same
way, one eigenvector at a time. A last pass over all vectors measures their
covariance in the axes found (Rayleigh-Ritz), which removes what rounding has
left, and another measures how white the result is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.session import work_dir

SCALE = 64                     # a component c counts as the integer floor(SCALE * c)
LARGEST = 1 << 32              # components from here on are out of range
FAN_IN = 32                    # partial results that are joined in one place
HALVINGS = 45                  # steps towards a root of the secular equation
NEGLIGIBLE = 1e-14             # relative size from which a change counts
FLAT = 1e-12                   # variance, relative to the largest, below which a component cannot be whitened


class Spectrum(NamedTuple):
    """What is known of some vectors: their number and sums, and their centred scatter matrix as eigenpairs."""

    n: int
    sums: np.ndarray           # per dimension, exact
    values: np.ndarray
    axes: np.ndarray           # one eigenvector per column


class Whitening(NamedTuple):
    """A fitted transform; ``axes`` has one column per component and no rows if there were no vectors."""

    n: int
    sums: np.ndarray
    axes: np.ndarray           # unit eigenvectors of the covariance
    variances: np.ndarray
    explained: np.ndarray      # shares of the total variance
    identity_error: float      # largest entry of the whitened vectors' covariance minus the identity


def add_outer_product(values: np.ndarray, axes: np.ndarray, weight: float,
                      direction: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs of a symmetric matrix, given by its own, plus ``weight`` times ``direction`` times itself."""
    length = np.linalg.norm(direction)
    if not weight * length * length > 0:
        return values, axes
    weight = weight * length * length
    order = np.argsort(values)
    values, axes = values[order], axes[:, order].copy()
    parts = axes.T @ (direction / length)
    tiny = NEGLIGIBLE * (values[-1] + weight)
    # Turn the axes of equal values so that only the last of them has a part in the direction.
    for i in np.flatnonzero(np.diff(values) <= tiny):
        size = np.hypot(parts[i], parts[i + 1])
        if size:
            c, s = parts[i + 1] / size, parts[i] / size
            axes[:, [i, i + 1]] = axes[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            parts[i], parts[i + 1] = 0, size
    touched = np.flatnonzero(weight * np.abs(parts) > tiny)
    if not len(touched):
        return values, axes
    roots, turned = _secular_roots(values[touched], weight, parts[touched])
    values[touched] = roots
    axes[:, touched] = axes[:, touched] @ turned
    return values, axes


def _secular_roots(poles: np.ndarray, weight: float, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs of diag(poles) + weight * parts * parts', for rising poles and no part zero.

    Each root lies between its pole and the next. It is sought as a distance
    from the nearer of the two, so that small distances keep their precision.
    """
    squares = weight * parts * parts
    gaps = np.append(np.diff(poles), squares.sum())
    apart = poles[None] - poles[:, None]                       # [root, pole], from the root's own pole
    middle = 1 + (1 / (apart - gaps[:, None] / 2)) @ squares
    from_next = middle < 0
    from_next[-1] = False
    apart[from_next] -= gaps[from_next, None]
    low = np.where(from_next, -gaps / 2, 0)
    high = np.where(from_next, 0, np.where(np.arange(len(gaps)) == len(gaps) - 1, gaps, gaps / 2))
    for _ in range(HALVINGS):
        step = (low + high) / 2
        above = 1 + (1 / (apart - step[:, None])) @ squares > 0
        low, high = np.where(above, low, step), np.where(above, step, high)
    away = apart - ((low + high) / 2)[:, None]                 # pole minus root
    # The parts for which these roots are exact give eigenvectors at right angles.
    between = poles[None] - poles[:, None]
    np.fill_diagonal(between, 1)
    exact = np.sign(parts) * np.exp((np.log(np.abs(away)).sum(0) - np.log(np.abs(between)).sum(0)) / 2)
    turned = (exact[None] / away).T
    return poles + (away.diagonal() * -1), turned / np.linalg.norm(turned, axis=0)


def spectrum_of(vectors: np.ndarray, before: Spectrum | None = None) -> Spectrum:
    """Add integer vectors, one per row, to a spectrum."""
    dims = vectors.shape[1]
    n, sums, values, axes = before or Spectrum(0, np.zeros(dims, dtype=np.int64), np.zeros(dims), np.eye(dims))
    for vector in vectors:
        if n:
            values, axes = add_outer_product(values, axes, n / (n + 1), vector - sums / n)
        n, sums = n + 1, sums + vector
    return Spectrum(n, sums, values, axes)


def joined(a: Spectrum, b: Spectrum) -> Spectrum:
    """The spectrum of the vectors of both."""
    values, axes = add_outer_product(a.values, a.axes, a.n * b.n / (a.n + b.n), a.sums / a.n - b.sums / b.n)
    for value, axis in zip(b.values, b.axes.T):
        values, axes = add_outer_product(values, axes, value, axis)
    return Spectrum(a.n + b.n, a.sums + b.sums, values, axes)


def _joined_rows(rows: DataFrame, join: Callable[[list[dict]], dict]) -> dict | None:
    """Join partial results in tasks, ``FAN_IN`` at a time, until so few are left that the last join is small."""
    def join_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [row for batch in batches for row in batch.to_pylist()]
        if held:
            yield pa.RecordBatch.from_pylist([join(held)], schema=batch_schema)

    batch_schema = rows.limit(0).toArrow().schema
    rows = rows.checkpoint()
    while (count := rows.count()) > FAN_IN:
        rows = rows.repartition(-(-count // FAN_IN)).mapInArrow(join_all, rows.schema).checkpoint()
    held = rows.toArrow().to_pylist()
    return join(held) if held else None


def _integers(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    vectors = batch.column("vector")
    out = np.zeros((len(vectors), dims), dtype=np.int64)
    out[np.arange(dims) < vectors.value_lengths().to_numpy(zero_copy_only=False)[:, None]] = vectors.flatten()
    return out


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    inside = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return vectors.select(F.col(id_col).alias("id"), F.when(inside, F.transform(
        vector_col, lambda x: F.floor(x.cast("double") * SCALE))).alias("vector")).filter("vector is not null")


def _covariance(rows: DataFrame, n: int, sums: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Covariance of all vectors along ``axes``."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((axes.shape[1], axes.shape[1]))
        for batch in batches:
            along = (_integers(batch, len(sums)) - sums / n) @ axes
            total += along.T @ along
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["total"])

    found = _joined_rows(rows.mapInArrow(measure, "total array<double>"),
                         lambda parts: {"total": np.sum([p["total"] for p in parts], axis=0)})
    return np.reshape(found["total"], (axes.shape[1], -1)) / n


def fit_whitening(vectors: DataFrame, components: int = 32, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> Whitening:
    """Find the ``components`` strongest axes of all vectors.

    Rows take no part if their vector is null or has a component that is null,
    not finite, or ``LARGEST`` or more in size. A vector with fewer components
    than others counts as if zeros followed. Repeated rows count repeatedly.
    Components along which the vectors don't vary are left out, so a table
    that is empty or holds a single vector has none.
    """
    work_dir(vectors.sparkSession)
    rows = _usable(vectors, id_col, vector_col)
    dims = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    names = ["n", "sums", "values", "axes"]

    def packed(s: Spectrum) -> dict:
        return {"n": s.n, "sums": s.sums.tolist(), "values": s.values.tolist(), "axes": s.axes.ravel().tolist()}

    def unpacked(row: dict) -> Spectrum:
        return Spectrum(row["n"], np.array(row["sums"], dtype=np.int64), np.array(row["values"]),
                        np.reshape(row["axes"], (dims, dims)))

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = None
        for batch in batches:
            spectrum = spectrum_of(_integers(batch, dims), spectrum)
        if spectrum and spectrum.n:
            yield pa.RecordBatch.from_arrays([pa.array([packed(spectrum)[name]]) for name in names], names)

    found = dims and _joined_rows(
        rows.mapInArrow(decompose, "n long, sums array<long>, values array<double>, axes array<double>"),
        lambda parts: packed(reduce(joined, map(unpacked, parts))))
    if not found:
        none = np.zeros(0)
        return Whitening(0, none.astype(np.int64), np.zeros((0, 0)), none, none, 0.0)
    n, sums, _, axes = unpacked(found)
    axes = np.linalg.qr(axes)[0]
    variances, turned = np.linalg.eigh(_covariance(rows, n, sums, axes))
    strongest = np.argsort(-variances)[:components]
    strongest = strongest[variances[strongest] > FLAT * max(variances.max(), 0)]
    kept, axes = variances[strongest], axes @ turned[:, strongest]
    error = 0.0
    if len(kept):
        error = float(np.abs(_covariance(rows, n, sums, axes / np.sqrt(kept)) - np.eye(len(kept))).max())
    return Whitening(n, sums, axes, kept, kept / variances.sum(), error)


def whiten(vectors: DataFrame, fit: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Transform vectors; returns (id_col, whitened, deviation), one row per vector that can take part.

    ``whitened`` has one value per component of ``fit``. ``deviation`` is the
    sum over all dimensions of (n * x - sum of all x) squared, in integers, a
    measure of how unusual a vector is; null if it doesn't fit in 64 bits.
    Rows that ``fit_whitening`` leaves out are missing, repeated rows stay
    repeated, and a null id stays null.
    """
    rows = _usable(vectors, id_col, vector_col)
    weights = fit.axes / np.sqrt(fit.variances)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _integers(batch, len(fit.sums))
            away = fit.n * x - fit.sums
            fits = (away.astype(np.float64) ** 2).sum(1) < 2.0 ** 63
            white = (x - fit.sums / max(fit.n, 1)) @ weights
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(list(white), type=pa.list_(pa.float64())),
                 pa.array((away * away).sum(1), mask=~fits)], ["id", "whitened", "deviation"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(transform, f"id {kind}, whitened array<double>, deviation long").withColumnRenamed("id", id_col)
