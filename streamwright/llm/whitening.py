"""Whitened embeddings: coordinates of unit variance that don't vary together.

The directions are the eigenvectors of the vectors' covariance.  Every
partition keeps the eigenvalues and eigenvectors of what it has read and
updates them by centred products of one vector with itself: the new
eigenvalues are the roots of a secular equation, and directions that the
vector doesn't touch stay as they are.  The spectra of the partitions are
joined by the same updates.  One pass over all vectors then measures the
covariance in the directions found and turns them to full precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamwright.llm.groups import store
from streamwright.session import new_work_dir

STEPS = 256  # entries are rounded down to steps of one part in so many
LARGEST = float(1 << 40)
BLOCK_ROWS = 128  # vectors per dimension that are reduced to one update per dimension
JOINED = 16  # spectra that one task joins
SPECTRUM = "part long, n long, sums array<long>, strengths array<double>, directions array<double>"


def add_product(values: np.ndarray, directions: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors of a matrix after adding the product of ``vector`` with itself."""
    z = directions.T @ vector
    weight = float(z @ z)
    scale = float(np.abs(values).max(initial=0.0)) + weight
    if not weight:
        return values, directions
    values, directions, tiny = values.copy(), directions.copy(), 8 * np.finfo(float).eps
    # Deflation: of equal eigenvalues only one keeps a share in the vector, and those without a share stay.
    moving = np.flatnonzero(np.abs(z) > tiny * np.sqrt(weight))
    for i, j in zip(moving[:-1], moving[1:]):
        if values[j] - values[i] <= tiny * scale:
            length = np.hypot(z[i], z[j])
            c, s = z[j] / length, z[i] / length
            directions[:, [i, j]] = np.stack([c * directions[:, i] - s * directions[:, j], s * directions[:, i] + c * directions[:, j]], axis=1)
            z[i], z[j] = 0.0, length
    at = np.flatnonzero(np.abs(z) > tiny * np.sqrt(weight))
    d, share = values[at], z[at] ** 2

    # One root lies between each two eigenvalues and one beyond the last; each is kept as its distance from the nearest one.
    gap = np.diff(np.r_[d, d[-1] + share.sum()])
    with np.errstate(divide="ignore"):
        left = (share / (d - (d + gap / 2)[:, None])).sum(axis=1) >= -1
    left[-1] = True
    pole = np.where(left, np.arange(len(d)), np.minimum(np.arange(len(d)) + 1, len(d) - 1))
    away = d - d[pole][:, None]
    low, high = np.where(left, 0.0, -gap / 2), np.where(left, gap / 2, 0.0)
    high[-1] = gap[-1]
    for _ in range(60):
        middle = (low + high) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            above = (share / (away - middle[:, None])).sum(axis=1) >= -1
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    root = (low + high) / 2
    apart = root[:, None] - away  # each root less each old eigenvalue
    apart[apart == 0] = np.finfo(float).tiny

    # Shares for which these roots are exact keep the eigenvectors at right angles.
    others = d[:, None] - d
    np.fill_diagonal(others, 1.0)
    exact = np.sqrt(np.exp(np.log(np.abs(apart)).sum(axis=0) - np.log(np.abs(others)).sum(axis=0))) * np.sign(z[at])
    turn = exact / apart
    turn /= np.linalg.norm(turn, axis=1, keepdims=True)
    directions[:, at] = directions[:, at] @ turn.T
    values[at] = d[pole] + root
    order = np.argsort(values, kind="stable")
    return values[order], directions[:, order]


class Spectrum:
    """Number, sums and spread of vectors of whole numbers."""

    def __init__(self, width: int):
        self.n, self.sums = 0, np.zeros(width, np.int64)
        self.values, self.directions = np.zeros(width), np.eye(width)

    def join(self, n: int, sums: np.ndarray, products: np.ndarray) -> None:
        """Take in ``n`` vectors whose centred products add up to those of the rows of ``products``."""
        if self.n:
            apart = sums / n - self.sums / self.n
            products = np.vstack([products, apart * np.sqrt(n * self.n / (n + self.n))])
        for row in products:
            self.values, self.directions = add_product(self.values, self.directions, row)
        self.n, self.sums = self.n + n, self.sums + sums

    def read(self, block: np.ndarray) -> None:
        """Take in the rows of ``block``; many rows are first reduced to as many as they have entries."""
        sums = block.sum(axis=0)
        centred = block - sums / len(block)
        self.join(len(block), sums, np.linalg.qr(centred, mode="r") if len(block) > block.shape[1] else centred)

    def row(self, part: int) -> pa.RecordBatch:
        columns = [part], [self.n], [self.sums], [self.values], [self.directions.ravel()]
        return pa.RecordBatch.from_arrays([pa.array([x.tolist() if isinstance(x, np.ndarray) else x for x in c]) for c in columns],
                                          [c.split()[0] for c in SPECTRUM.split(", ")])


def entries(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def spectrum(vectors: DataFrame, width: int, folder: str) -> Spectrum:
    """Spectrum of all rows of ``vectors`` (``x``: whole numbers)."""

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held, size = Spectrum(width), [], 0
        for part in parts:
            held.append(entries(part.column(0), width))
            size += len(held[-1])
            if size >= BLOCK_ROWS * width:
                own.read(np.concatenate(held))
                held, size = [], 0
        if size:
            own.read(np.concatenate(held))
        if own.n:
            yield own.row(TaskContext.get().partitionId())

    def join(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: dict[int, Spectrum] = {}
        for part in parts:
            for r in part.to_pylist():
                directions = np.array(r["directions"]).reshape(width, width)
                products = directions.T * np.sqrt(np.maximum(r["strengths"], 0))[:, None]
                own.setdefault(r["part"] // JOINED, Spectrum(width)).join(r["n"], np.array(r["sums"], np.int64), products)
        for part, joined in own.items():
            yield joined.row(part)

    found, step = store(vectors.select("x").mapInArrow(read, SPECTRUM), f"{folder}/spectra-0"), 0
    while found.count() > 1:
        step += 1
        found = store(found.repartition(F.floor(F.col("part") / JOINED)).sortWithinPartitions("part").mapInArrow(join, SPECTRUM), f"{folder}/spectra-{step}")
    whole = Spectrum(width)
    for r in found.collect():  # one row
        whole.n, whole.sums = r.n, np.array(r.sums, np.int64)
        whole.values, whole.directions = np.array(r.strengths), np.array(r.directions).reshape(width, width)
    return whole


def covariance(vectors: DataFrame, mean: np.ndarray, n: int, directions: np.ndarray) -> np.ndarray:
    """Covariance of ``vectors`` along the columns of ``directions``, centred before multiplying."""
    width, size = directions.shape

    def multiply(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for part in parts:
            along = (entries(part.column(0), width) - mean) @ directions
            total += along.T @ along
        yield rows(dict(enumerate(total)))

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for part in parts:
            for at, line in zip(*(c.to_pylist() for c in part.columns)):
                total[at] = total.get(at, 0.0) + np.array(line)
        yield rows(total)

    def rows(lines: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(lines), pa.int64()), pa.array([x.tolist() for x in lines.values()], pa.list_(pa.float64()))],
                                          ["at", "line"])

    schema = "at long, line array<double>"
    lines = vectors.select("x").mapInArrow(multiply, schema).repartition("at").mapInArrow(add, schema).collect()  # one matrix
    return np.array([r["line"] for r in sorted(lines)]).reshape(size, size) / n


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitened coordinates of all vectors along the ``components`` directions of most variance.

    Entries are rounded down to 1/256; the covariance is that of the different
    vectors this leaves, each counted once.  Returns a row per vector and
    component: ``vec_id``, ``component`` (from 1, by falling variance), ``n``
    (different vectors), ``deviation`` (exact sum over all entries of the
    squares of ``n`` times the entry less the entry's sum), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error`` (largest deviation of the coordinates' covariance from
    the identity).

    Left out are vectors that are null or empty, hold a null, a non-finite
    number or one of 2**40 or more, or have another length than most vectors;
    so are components without variance, and all of them if the vectors are
    equal.  Ids may be null or repeat; other columns are not read.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "whitening")
    value = F.col(vector_col).cast("array<double>")
    sound = F.coalesce((F.size(value) > 0) & F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST)), F.lit(False))
    rows = vectors.where(sound).select(F.col(id_col).alias("vec_id"), F.transform(value, lambda c: F.floor(c * STEPS)).alias("x"))
    kind = rows.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    usual = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if usual is None:
        return spark.createDataFrame([], schema)
    width = usual.width
    rows = rows.where(F.size("x") == width)
    fitted = store(rows.select("x").distinct(), f"{folder}/different")

    whole = spectrum(fitted, width, folder)
    n, sums, mean = whole.n, whole.sums, whole.sums / whole.n
    values, turn = np.linalg.eigh(covariance(fitted, mean, n, whole.directions))
    values, directions = values[::-1], (whole.directions @ turn)[:, ::-1]
    count = int((values[:components] > 64 * width * np.finfo(float).eps * max(values[0], 0.0)).sum())
    if not count:
        return spark.createDataFrame([], schema)
    onto = directions[:, :count] / np.sqrt(values[:count])
    error = float(np.abs(covariance(fitted, mean, n, onto) - np.eye(count)).max())
    explained = values[:count] / values.sum()

    def project(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            x = entries(part.column(1), width)
            most = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max())
            whole_numbers = np.int64 if width * most * most < 1 << 63 else object  # Python's own are exact at any size
            deviation = ((n * x.astype(whole_numbers) - sums.astype(whole_numbers)) ** 2).sum(axis=1)
            row, size = pa.array(np.repeat(np.arange(len(x)), count)), len(x)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(row), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)), pa.array(np.full(size * count, n, np.int64)),
                 pa.array(map(Decimal, deviation.tolist()), pa.decimal128(38, 0)).take(row), pa.array(((x - mean) @ onto).ravel()),
                 pa.array(np.tile(explained, size)), pa.array(np.full(size * count, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
