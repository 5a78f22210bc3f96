"""Whitening of embeddings along their leading principal components.

The components are the leading eigenvectors of the covariance of all vectors.
They come from a Chebyshev-filtered subspace iteration: a block of directions is
multiplied by the covariance again and again, each time in one pass over the
stored vectors, which are centred before anything is multiplied. Neither the
covariance matrix nor the vectors ever meet in one place; a pass sends back as many
numbers as the block has. The polynomial damps the part of the spectrum
that is not wanted. Then a QR step and a Rayleigh-Ritz step turn the block into
estimates, until every wanted one is certified by its residual.

Vectors are whole numbers here: an entry c counts as floor(1024 c) + 100000, so that
sums and deviations are exact. Entries beyond 2**40 in size count as 2**40.

Rows without a vector, with another number of entries than most vectors have, or with
null or non-finite entries take no part and get no result. Repeated rows count and
are answered each time, and a null vec_id is passed on. There are no components where
the vectors do not differ, so fewer vectors than components, or none, give fewer rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routegrid.session import stored

COMPONENTS = 8
SCALE, SHIFT, LARGEST = 1024, 100_000, 2.0**40
#: Vectors that are stored, and multiplied, together.
BLOCK = 4096
#: Passes between two Rayleigh-Ritz steps, at most.
DEGREE = 10
#: A component is certified when its residual is this small beside the largest variance.
TOLERANCE = 1e-13
_LONG = 2**63 - 1


@dataclass
class Vectors:
    """All vectors in stored blocks, with their number and exact sums."""

    blocks: DataFrame
    n: int
    sums: list[int]

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


@dataclass
class Components:
    """Unit directions in columns, with the variance along each, largest first."""

    directions: np.ndarray
    variances: np.ndarray


def whole_numbers(batch: pa.RecordBatch, size: int) -> tuple[pa.RecordBatch, np.ndarray]:
    """The rows of a batch that take part, and their vectors as rows of a matrix."""
    has_size = pc.fill_null(pc.equal(pc.list_value_length(batch.column("embedding")), size), False)
    rows = batch.filter(has_size)
    values = pc.list_flatten(rows.column("embedding")).to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    finite = np.isfinite(values).all(axis=1)
    values = np.clip(np.floor(SCALE * values[finite]), -LARGEST, LARGEST)
    return rows.filter(pa.array(finite)), values.astype(np.int64) + SHIFT


def _usual_size(embeddings: DataFrame) -> int:
    sizes = embeddings.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("size")).count()
    first = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return first["size"] if first else 0


def _store(embeddings: DataFrame, size: int) -> Vectors:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                _, x = whole_numbers(batch.slice(at, BLOCK), size)
                yield pa.RecordBatch.from_pydict({"n": [len(x)], "sums": [x.sum(axis=0).tolist()], "x": [x.tobytes()]})

    blocks = stored(embeddings.select("embedding").mapInArrow(pack, "n long, sums array<long>, x binary"), "vectors")
    sums = (
        blocks.select("n", F.posexplode("sums"))
        .groupBy("pos")
        .agg(F.sum("n").alias("n"), F.sum(F.col("col").cast("decimal(20,0)")).alias("sum"))
        .orderBy("pos")
        .collect()  # one row for each dimension
    )
    return Vectors(blocks.select("x"), sums[0]["n"] if sums else 0, [int(r["sum"]) for r in sums])


def summed(vectors: Vectors, of_block: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``of_block`` over all blocks of centred vectors, in one pass."""
    mean = vectors.mean

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for block in batch.column("x"):
                x = np.frombuffer(block.as_buffer(), dtype=np.int64).reshape(-1, len(mean))
                total += of_block(x - mean)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "value"])

    parts = vectors.blocks.mapInArrow(add, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    total = np.zeros(int(np.prod(shape)))
    for at, value in parts.collect():  # as many rows as the result has numbers
        total[at] = value
    return total.reshape(shape)


def _times_covariance(vectors: Vectors, block: np.ndarray) -> np.ndarray:
    return summed(vectors, lambda x: x.T @ (x @ block), block.shape) / vectors.n


def _least_variance(vectors: Vectors, start: np.ndarray, steps: int = 8) -> float:
    """A lower bound of the spectrum from a few Lanczos steps, never below 0."""
    basis, diagonal, beside = [start / np.linalg.norm(start)], [], []
    for _ in range(min(steps, len(start))):
        ahead = _times_covariance(vectors, basis[-1][:, None])[:, 0]
        diagonal.append(basis[-1] @ ahead)
        for _ in range(2):
            ahead = ahead - np.array(basis).T @ (np.array(basis) @ ahead)
        beside.append(np.linalg.norm(ahead))
        if beside[-1] <= 1e-10 * abs(diagonal[0]):
            break
        basis.append(ahead / beside[-1])
    ritz = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(beside[: len(diagonal) - 1], 1) + np.diag(beside[: len(diagonal) - 1], -1))
    return max(0.0, ritz[0] - beside[-1])


def leading_components(vectors: Vectors, count: int = COMPONENTS) -> Components:
    """The ``count`` leading eigenvectors of the covariance, certified."""
    size = len(vectors.sums)
    count = min(count, size)
    random = np.random.default_rng(7)
    width = min(size, 3 * count)
    low = _least_variance(vectors, random.standard_normal(size)) if width < size else 0.0
    block, before = random.standard_normal((size, width)), np.inf
    while True:
        block = np.linalg.qr(block)[0]
        ahead = _times_covariance(vectors, block)
        inner = block.T @ ahead
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, ahead = block @ turn, ahead @ turn
        residual = np.linalg.norm(ahead - block * values, axis=0)[:count].max() / max(values[0], np.finfo(float).tiny)
        # A block as wide as the vectors has nothing left to find.
        if residual <= TOLERANCE or block.shape[1] == size:
            return Components(block[:, :count], values[:count])
        if residual > before / 10:  # too many variances are too close: a wider block parts them
            more = random.standard_normal((size, min(size - block.shape[1], block.shape[1])))
            block, before = np.column_stack([block, more]), np.inf
            continue
        before = residual
        block = _filtered(vectors, block, ahead, values, low)


def _filtered(vectors: Vectors, block: np.ndarray, ahead: np.ndarray, values: np.ndarray, low: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``block``, at most 1 in size
    between ``low`` and the least variance in the block, and steep above.
    ``ahead`` is the covariance times ``block``."""
    middle, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, 1e-12 * values[0])
    growth = np.arccosh(max(1.0 + 1e-9, (values[0] - middle) / half))
    degree = int(np.clip(np.log(1e12) / growth, 2, DEGREE))
    last, now = block, (ahead - middle * block) / half
    for _ in range(degree - 1):
        last, now = now, 2 * (_times_covariance(vectors, now) - middle * now) / half - last
    return now / np.linalg.norm(now, axis=0)


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """Exact sums of (n x - sums) squared; null where one exceeds a long."""
    rough = ((n * x.astype(np.float64) - np.array(sums, dtype=np.float64)) ** 2).sum(axis=1)
    if n * max(map(abs, (x.min(initial=0), x.max(initial=0)))) < 2**62 and rough.max(initial=0) < 2**62:
        return pa.array(((n * x - np.array(sums, dtype=np.int64)) ** 2).sum(axis=1))
    exact = [sum((n * c - s) ** 2 for c, s in zip(row, sums, strict=True)) for row in x.tolist()]
    return pa.array([v if v <= _LONG else None for v in exact], pa.int64())


def whiten(embeddings: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """For each vector and component: vec_id, component (from 1), n (vectors fitted),
    deviation (exact squared distance of n times the vector from the sum of all),
    whitened, explained (the component's share of all variance) and identity_error
    (how far the covariance of the whitened values is from the identity, at most).
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    nothing = embeddings.sparkSession.createDataFrame([], schema)
    size = _usual_size(embeddings)
    if not size:
        return nothing
    vectors = _store(embeddings, size)
    if not vectors.n:
        return nothing
    variance = float(summed(vectors, lambda x: np.array([(x * x).sum()]), (1,))[0]) / vectors.n
    if not variance:
        return nothing
    found = leading_components(vectors, count)
    kept = int((found.variances > 1e-12 * found.variances[0]).sum())
    n, sums, mean = vectors.n, vectors.sums, vectors.mean
    to_white = found.directions[:, :kept] / np.sqrt(found.variances[:kept])
    explained = found.variances[:kept] / variance

    def moments(x: np.ndarray) -> np.ndarray:
        white = x @ to_white
        return np.vstack([white.T @ white, white.sum(axis=0)])

    total = summed(vectors, moments, (kept + 1, kept)) / n
    error = float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(kept)).max())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            taken, x = whole_numbers(batch, size)
            each = np.repeat(np.arange(len(x)), kept)
            yield pa.RecordBatch.from_arrays(
                [
                    taken.column("vec_id").take(pa.array(each)).cast(pa.int64()),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n)),
                    _deviations(x, n, sums).take(pa.array(each)),
                    pa.array(((x - mean) @ to_white).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(each), error)),
                ],
                names=[c.split()[0] for c in schema.split(", ")],
            )

    return embeddings.select("vec_id", "embedding").mapInArrow(rows, schema)
