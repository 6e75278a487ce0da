"""Whitening of embeddings: their leading principal components, each scaled to variance 1.

The eigenvectors of the covariance come from a block Jacobi-Davidson iteration.
The covariance itself is never formed: Spark only multiplies it with a few
vectors at a time, each product being one pass over the centred rows. The driver
holds vectors as long as an embedding, and nothing that grows with the rows.

Entries are taken as whole numbers (64ths above an offset), so sums are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendweave.llm.textblocks import list_column
from spendweave.plans.storage import materialize

STEPS_PER_UNIT, OFFSET = 64, 1_000_000
# Whole numbers beyond this have no exact place in the sums; entries are cut to it.
LARGEST = 2 ** 40
# Passes over the data for one correction, and rounds of corrections before giving up.
INNER_STEPS, ROUNDS = 8, 60


class NotConvergedError(ArithmeticError):
    """The eigenvectors did not reach double precision."""


@dataclass(frozen=True)
class Whitening:
    """What a fit finds: the row count, per-dimension sums, and eigenpairs by falling eigenvalue.

    identity_error is the largest entry of the whitened rows' covariance less the identity.
    """

    n: int
    sums: tuple[int, ...]
    values: np.ndarray
    vectors: np.ndarray
    trace: float = 0.0
    identity_error: float = 0.0

    @property
    def base(self) -> np.ndarray:
        """The whole part of the mean; rows less it are small, so centring them loses no digits."""
        return np.array([s // max(1, self.n) for s in self.sums], np.int64)

    @property
    def rest(self) -> np.ndarray:
        """n times the mean's remaining part."""
        return np.array([s % max(1, self.n) for s in self.sums], np.int64)


def whole_vectors(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(vec_id, x array<long>): rows whose vector has only finite entries, in whole steps.

    A null vector, or one with null or non-finite entries, leaves its row out, as does
    a length other than the commonest (of equally common ones the largest).
    """
    c, big = F.col("v"), F.lit(float(LARGEST))
    rows = (embeddings.select(F.col(id_column).alias("vec_id"), F.col(vector_column).cast("array<double>").alias("v"))
            .where(c.isNotNull() & F.forall(c, lambda e: F.coalesce(F.abs(e) < float("inf"), F.lit(False)))))
    common = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    step = lambda e: F.floor(F.greatest(-big, F.least(big, e * STEPS_PER_UNIT))) + OFFSET
    return rows.where(F.size("v") == (common["size"] if common else 0)).select("vec_id", F.transform("v", step).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)


def _total(partials: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """The sum of the partial results (place, value) of all tasks."""
    rows = partials.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toArrow()
    return rows.column("value").to_numpy().reshape(shape)


def _added(of_batch: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One task's sum of what of_batch gives for each batch of rows x."""
    def run(batches):
        total = None
        for batch in batches:
            if len(batch):
                part = of_batch(_matrix(batch.column("x")))
                total = part if total is None else total + part
        if total is not None:
            flat = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "value"])
    return run


def fit(rows: DataFrame, most: int = 16, seed: int = 7) -> Whitening:
    """Principal components of the distinct vectors x among `rows`, `most` at most.

    Components without variance are left out, as they can't be scaled to 1.
    """
    distinct = materialize(rows.select("x").distinct(), "distinct-vectors")
    n, first = distinct.count(), distinct.first()
    d = len(first["x"]) if first else 0
    if not d:
        return Whitening(n, (), np.zeros(0), np.zeros((0, 0)))

    def total(of_batch: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], kind: str = "double") -> np.ndarray:
        return _total(distinct.mapInArrow(_added(of_batch), f"place long, value {kind}"), shape)

    sums = total(lambda x: x.sum(0), (d,), "long")
    start = Whitening(n, tuple(int(s) for s in sums), np.zeros(0), np.zeros((d, 0)))
    base, mean = start.base, start.rest / n

    def product(q: np.ndarray) -> np.ndarray:
        """The covariance times the columns of q: one pass over the centred rows."""
        def of_batch(x: np.ndarray) -> np.ndarray:
            centred = x - base - mean
            return centred.T @ (centred @ q)
        return total(of_batch, q.shape) / n

    trace = float(total(lambda x: np.square(x - base - mean).sum(0), (d,)).sum()) / n
    if not trace:
        return start
    values, vectors = leading_eigenpairs(product, d, min(most, d), trace, seed)
    real = values > 1e-13 * trace
    values, vectors = values[real], vectors[:, real]
    scaled, k = vectors / np.sqrt(values), len(values)

    def moments(x: np.ndarray) -> np.ndarray:
        found = (x - base - mean) @ scaled
        return np.vstack([found.T @ found, found.sum(0)])

    both = total(moments, (k + 1, k)) / n
    error = np.abs(both[:k] - np.outer(both[k], both[k]) - np.eye(k)).max()
    return Whitening(n, start.sums, values, vectors, trace, float(error))


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], d: int, most: int, scale: float,
                       seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The `most` largest eigenvalues and their vectors of a symmetric matrix known by its products.

    Block Jacobi-Davidson: Ritz pairs from the subspace searched so far; pairs
    whose residual has reached double precision are locked; the others get a
    correction each from a few MINRES steps, which widens the subspace. All
    corrections advance together, so a step costs one product for all of them.
    """
    limit = 64 * np.finfo(float).eps * scale
    basis, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((d, min(d, most + 4))))
    images = product(basis)
    widest = min(d, 6 * most + 4)
    for _ in range(ROUNDS):
        small = basis.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors, moved = basis @ turn, images @ turn
        wanted, theta = vectors[:, :most], values[:most]
        residual = moved[:, :most] - wanted * theta
        open_ = np.linalg.norm(residual, axis=0) > limit
        if not open_.any():
            return theta, wanted
        if basis.shape[1] + open_.sum() > widest:  # start again from the best part of the subspace
            keep = min(widest - int(open_.sum()), most + 4) if widest < d else basis.shape[1]
            basis, images = vectors[:, :keep], moved[:, :keep]
        step = minres(product, wanted, theta[open_], -residual[:, open_])
        for _ in range(2):  # twice, as one pass leaves rounding errors
            step = step - basis @ (basis.T @ step)
        left, size, _ = np.linalg.svd(step, full_matrices=False)
        new = left[:, size > 1e-10 * max(size.max(), np.finfo(float).tiny)][:, :d - basis.shape[1]]
        new, _ = np.linalg.qr(new - basis @ (basis.T @ new))
        if not new.shape[1]:
            # The subspace is all there is: rounding in the stored products is what remains.
            basis, _ = np.linalg.qr(vectors)
            images = product(basis)
            continue
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])
    raise NotConvergedError(f"{int(open_.sum())} of {most} eigenvectors did not reach double precision")


def minres(product: Callable[[np.ndarray], np.ndarray], apart: np.ndarray, shifts: np.ndarray, right: np.ndarray,
           steps: int = INNER_STEPS, tolerance: float = 1e-4) -> np.ndarray:
    """MINRES for (A - shift) t = right, one column a shift, orthogonal to the columns of `apart`.

    Columns are solved side by side. The result is a correction and needs a few digits only.
    """
    project = lambda t: t - apart @ (apart.T @ t)
    tiny = np.finfo(float).tiny
    v = project(right)
    beta = start = np.linalg.norm(v, axis=0)
    v, before = v / np.maximum(beta, tiny), np.zeros_like(v)
    t, w, w_before = np.zeros_like(v), np.zeros_like(v), np.zeros_like(v)
    c, c_before, s, s_before = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    rest = beta.copy()
    for _ in range(steps):
        image = project(product(v) - v * shifts)
        alpha = (v * image).sum(0)
        image = image - alpha * v - beta * before
        norm = np.linalg.norm(image, axis=0)
        r0, r2, r3 = c * alpha - c_before * s * beta, s * alpha + c_before * c * beta, s_before * beta
        r1 = np.maximum(np.hypot(r0, norm), tiny)
        c_before, s_before, c, s = c, s, r0 / r1, norm / r1
        w, w_before = (v - r3 * w_before - r2 * w) / r1, w
        t = t + c * rest * w
        rest = -s * rest
        if (np.abs(rest) <= tolerance * start).all():
            break
        before, v, beta = v, image / np.maximum(norm, tiny), norm
    return t


def whiten(rows: DataFrame, fitted: Whitening) -> DataFrame:
    """Per row and component: vec_id, component (from 1), n, deviation, whitened, explained, identity_error.

    `rows` are those of whole_vectors(). deviation is the exact sum of (n * x - sums)^2, as
    decimal(38,0); whitened is the centred row along the component, in standard deviations; explained
    is the component's share of the variance.
    """
    base, rest, n = fitted.base, fitted.rest, fitted.n
    scaled = fitted.vectors / np.sqrt(fitted.values)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column("x")) - base
                found = (x - rest / n) @ scaled
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(np.square(x).sum(1)), pa.array(x @ rest),
                     list_column(found.ravel(), [found.shape[1]] * len(x), pa.float64())],
                    ["vec_id", "squares", "along", "whitened"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"vec_id {kind}, squares long, along long, whitened array<double>")
    # (n x - S)^2 summed, with x and S both less the whole part of the mean.
    number = lambda v: F.lit(v).cast("decimal(38,0)")
    deviation = (number(n * n) * F.col("squares").cast("decimal(38,0)") - number(2 * n) * F.col("along").cast("decimal(38,0)")
                 + number(sum(r * r for r in rest.tolist())))
    shares = F.array(*[F.lit(float(v / fitted.trace)) for v in fitted.values])
    return (found.select("vec_id", deviation.cast("decimal(38,0)").alias("deviation"), F.posexplode("whitened"))
            .select("vec_id", (F.col("pos") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    F.col("col").alias("whitened"), F.get(shares, F.col("pos")).alias("explained")))
