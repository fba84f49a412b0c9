"""Whitening of embeddings with their principal components, found by filtered subspace iteration.

The covariance matrix is never formed. A pass over the distributed vectors gives
the product of the covariance with a small block of columns: every task centres
its vectors and adds up its part. A Chebyshev polynomial of that product, built by its
recurrence, damps the unwanted part of the spectrum; then a QR decomposition and the
Rayleigh-Ritz step give the components. This repeats until the residuals certify
them to rounding error.

Vectors that are null or hold null, non-finite or far too large components (see `vectors.is_usable`) take
no part, nor do those of another length than the commonest one. The components are fitted to
each distinct vector once, so repeated rows don't count twice; every usable row is whitened.
Where a component has no variance (fewer distinct vectors than components), `whitened` is null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwledger.llm.vectors import codes, is_usable
from kwledger.session import ship_package, work_dir

ROUNDING = 1e-13  # residual, relative to the largest eigenvalue, that certifies a component
MAX_CYCLES = 200
Product = Callable[[np.ndarray], np.ndarray]


def _packed(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """Each vector's codes as 4-byte integers, so that equal vectors have equal bytes."""
    for batch in batches:
        if batch.num_rows:
            rows = codes(batch.column(0), scale).astype("<i4")
            data = pa.FixedSizeBinaryArray.from_buffers(pa.binary(rows.shape[1] * 4), len(rows), [None, pa.py_buffer(rows.tobytes())])
            yield pa.RecordBatch.from_arrays([data.cast(pa.binary())], ["codes"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4").reshape(batch.num_rows, -1)


def _column_sums(fit: DataFrame, width: int, columns: int, rows_of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of `rows_of`, a width x columns matrix, over all blocks of vectors."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(rows_of, _unpacked(batches)), np.zeros((width, columns), np.int64 if kind == "long" else np.float64))
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), *map(pa.array, total.T.copy())], ["i", *names])

    names = [f"c{j}" for j in range(columns)]
    parts = fit.mapInArrow(partial, ", ".join(["i int", *(f"{n} {kind}" for n in names)]))
    found = parts.groupBy("i").agg(*[F.sum(n) for n in names]).collect()
    return np.array([row[1:] for row in sorted(found)])


def _lowest_eigenvalue(product: Product, width: int, steps: int = 10) -> float:
    """A lower bound of the spectrum, from a few Lanczos steps."""
    basis = [np.random.default_rng(1).normal(size=width)]
    basis[0] /= np.linalg.norm(basis[0])
    images = []
    while True:
        images.append(product(basis[-1][:, None])[:, 0])
        q = np.array(basis).T
        rest = images[-1] - q @ (q.T @ images[-1])
        rest -= q @ (q.T @ rest)
        length = np.linalg.norm(rest)
        if len(basis) == min(steps, width) or length <= 1e-12 * np.linalg.norm(images[0]):
            inner = q.T @ np.array(images).T
            return max(0.0, np.linalg.eigvalsh((inner + inner.T) / 2)[0] - length)
        basis.append(rest / length)


def _filtered(product: Product, block: np.ndarray, image: np.ndarray, low: float, high: float, values: np.ndarray, wanted: int) -> np.ndarray:
    """The block after a Chebyshev polynomial that stays small on [low, high]; `image` is its product."""
    centre, half = (high + low) / 2, (high - low) / 2
    if half <= ROUNDING * values[0]:
        return image - centre * block
    gain = np.arccosh(np.maximum((values - centre) / half, 1 + 1e-12))
    # The first component may outgrow the last wanted one by no more than the block can hold apart.
    degree = int(np.clip(16 / max(gain[0] - gain[wanted - 1], 1e-9), 2, 12))
    scale = half / (values[0] - centre)
    sigma, before = scale, block
    now = (image - centre * block) * (sigma / half)
    for _ in range(degree - 1):
        following = 1 / (2 / scale - sigma)
        before, now = now, (product(now) - centre * now) * (2 * following / half) - sigma * following * before
        sigma = following
    return now


def principal_components(product: Product, width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues and their unit eigenvectors (columns) of the matrix behind `product`."""
    size = min(width, 2 * wanted)
    block = np.random.default_rng(0).normal(size=(width, size))
    low = _lowest_eigenvalue(product, width) if size < width else 0.0
    last = np.inf
    for _ in range(MAX_CYCLES):
        block = np.linalg.qr(block)[0]
        image = product(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        error = np.linalg.norm(image - block * values, axis=0)[:wanted].max()
        limit = ROUNDING * max(values[0], 0)
        # Rounding can keep residuals just above the limit; then they no longer fall.
        if error <= limit or size == width or (error <= 1000 * limit and error > last / 2):
            return np.maximum(values[:wanted], 0), block[:, :wanted]
        last = error
        block = _filtered(product, block, image, min(low, values[-1]), values[-1], values, wanted)
    raise RuntimeError("the principal components did not converge")


def _whitened(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, axes: np.ndarray, scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            rows = codes(batch.column(1), scale)
            reach = (int(np.abs(rows).max()) * n + int(np.abs(sums).max())) ** 2 * rows.shape[1]
            apart = n * (rows if reach < 1 << 63 else rows.astype(object)) - sums
            deviation = [d if d < 1 << 63 else None for d in (apart * apart).sum(1).tolist()]
            flat = ((rows - sums / n) @ axes).ravel()
            values = pa.ListArray.from_arrays(pa.array(range(0, len(flat) + 1, axes.shape[1]), pa.int32()), pa.array(flat, from_pandas=True))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(deviation, pa.int64()), values], ["vec_id", "deviation", "values"])


RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64) -> DataFrame:
    """Each usable vector on the first principal components, scaled to variance one.

    `vectors` has vec_id and embedding; components become floor(scale * x). A constant added
    to them would change nothing below. Columns: vec_id, component (from 1), n (distinct vectors),
    deviation (squared distance from the mean times n squared, exact; null if beyond a long), whitened,
    explained (the component's share of the variance) and identity_error (largest absolute
    difference of the whitened vectors' covariance from the identity).
    """
    spark = vectors.sparkSession
    ship_package(spark)
    work_dir(spark)
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        (F.size("embedding") > 0) & is_usable(F.col("embedding"), scale)
    )
    length = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if length is None:
        return spark.createDataFrame([], RESULT)
    width = length["width"]
    usable = usable.where(F.size("embedding") == width)
    fit = usable.select("embedding").mapInArrow(lambda batches: _packed(batches, scale), "codes binary").distinct().checkpoint()
    n = fit.count()
    sums = _column_sums(fit, width, 1, lambda rows: rows.sum(0, dtype=np.int64)[:, None], "long")[:, 0]
    mean = sums / n

    def product(block: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return centred.T @ (centred @ block)

        return _column_sums(fit, width, block.shape[1], part, "double") / n

    wanted = min(components, width)
    values, axes = principal_components(product, width, wanted)
    varied = values > 1e-12 * values[0]
    axes = np.where(varied, axes / np.sqrt(np.where(varied, values, 1)), np.nan)
    variance = _column_sums(fit, width, 1, lambda rows: ((rows - mean) ** 2).sum(0)[:, None], "double").sum() / n
    seen = axes[:, varied]
    covariance = seen.T @ product(seen) if varied.any() else np.zeros((0, 0))
    error = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
    explained = F.array(*[F.lit(float(v / variance) if variance else 0.0) for v in values])
    rows = usable.mapInArrow(
        lambda batches: _whitened(batches, n, sums, axes, scale), "vec_id long, deviation long, values array<double>"
    )
    return rows.select("vec_id", "deviation", F.posexplode("values").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
