"""Nearest vectors by cosine, found with multiprobe p-stable hashing.

Vectors are scaled to length 1. Each table projects them on random Gaussian
directions and cuts every projection into steps, which gives a bucket. A query
visits buckets in the order of their distance from its own projections, the
likeliest first, in every table. All vectors of a visited bucket are compared
exactly, and the nearest of all tables are merged.

How many buckets a query visits is fitted on a bounded sample, so that the
wanted share of true neighbours is found there. Where neighbours stand out this
takes few buckets; among vectors that are all about equally far it takes most.

Large buckets are compared in chunks. Of equal vectors only as many copies as a
result can hold are compared, those with the smallest ids. Vectors that are
null, zero or hold null or non-finite numbers take no part, nor do rows of a
dimension other than the most common one.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routegrid.session import ensure_checkpoint_dir

TABLES, HASHES, STEPS = 2, 4, 4
SAMPLE, SAMPLE_QUERIES = 5_000, 250
FOUND = 0.95
CHUNK = 4_096


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


@dataclass(frozen=True)
class Index:
    """Directions (tables, hashes, dimensions), offsets and step width of the
    hash functions, and the number of buckets to visit in each table."""

    directions: np.ndarray
    offsets: np.ndarray
    width: float
    visits: int = 1

    def places(self, unit: np.ndarray) -> np.ndarray:
        """Projections in steps: (tables, vectors, hashes)."""
        return (np.einsum("thd,nd->tnh", self.directions, unit) + self.offsets[:, None]) / self.width

    def buckets(self, unit: np.ndarray) -> np.ndarray:
        steps = np.clip(np.floor(self.places(unit)).astype(np.int64), 0, STEPS - 1)
        return steps @ (STEPS ** np.arange(HASHES))

    def visited(self, unit: np.ndarray) -> np.ndarray:
        """All buckets of every table in the order of a visit: (tables, vectors, buckets)."""
        cells = np.array(list(itertools.product(range(STEPS), repeat=HASHES)))
        low = np.where(cells == 0, -np.inf, cells)
        high = np.where(cells == STEPS - 1, np.inf, cells + 1)
        place = self.places(unit)[:, :, None]
        gaps = np.maximum(0, np.maximum(low - place, place - high))
        order = np.argsort((gaps**2).sum(axis=-1), axis=-1, kind="stable")
        return (cells @ (STEPS ** np.arange(HASHES)))[order]


def fit_index(vectors: np.ndarray, nearest: int, seed: int = 11) -> Index:
    """Random hash functions, and the visits that find enough neighbours in a sample."""
    unit = _unit(vectors)
    random = np.random.default_rng(seed)
    directions = random.normal(size=(TABLES, HASHES, vectors.shape[1]))
    spread = float(np.einsum("thd,nd->tnh", directions, unit).std()) or 1.0
    width = 1.35 * spread  # about as many vectors in each step
    index = Index(directions, random.uniform(0.35, 0.65, (TABLES, HASHES)) * STEPS * width, width)
    queries = unit[:SAMPLE_QUERIES]
    near = queries @ unit.T
    near[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
    true = np.argsort(-near, axis=1)[:, : max(1, min(nearest, len(unit) - 1))]
    order = np.argsort(index.visited(queries), axis=-1)  # the turn of every bucket
    turn = np.take_along_axis(order, index.buckets(unit)[:, true], axis=-1).min(axis=0)
    visits = int(np.quantile(turn, FOUND, method="higher")) + 1
    return Index(index.directions, index.offsets, index.width, visits)


def _usable(vectors: DataFrame) -> DataFrame:
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, is_query: Column, nearest: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (cosine) of each query's nearest.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on vec_id."""
    ensure_checkpoint_dir(vectors.sparkSession)
    query = vectors.select("vec_id", is_query.alias("is_query")).where("is_query").select("vec_id")
    usable = _usable(vectors.select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector")))
    sizes = usable.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    result = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], result)
    usable = usable.where(F.size("vector") == sizes["d"])
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    index = fit_index(_matrix(sample), nearest)

    copies = Window.partitionBy("vector").orderBy("id")
    stored = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= nearest + 1).drop("copy")
    asked = usable.join(query, usable["id"] == query["vec_id"], "left_semi")

    def placed(visits: int):
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    rows = batch.slice(at, 500)
                    unit = _unit(_matrix(rows.column("vector")))
                    buckets = index.visited(unit)[:, :, :visits] if visits else index.buckets(unit)[:, :, None]
                    tables, n, each = buckets.shape
                    row = pa.array(np.tile(np.repeat(np.arange(n), each), tables))
                    yield pa.RecordBatch.from_arrays(
                        [
                            rows.column("id").take(row),
                            rows.column("vector").take(row),
                            pa.array((buckets + np.arange(tables)[:, None, None] * STEPS**HASHES).ravel()),
                        ],
                        names=["id", "vector", "bucket"],
                    )

        return place

    schema = "id long, vector array<double>, bucket long"
    held = stored.mapInArrow(placed(0), schema)
    counts = held.groupBy("bucket").agg(F.ceil(F.count("*") / F.lit(CHUNK)).cast("int").alias("chunks"))
    counts = F.broadcast(counts.checkpoint())  # one row for each of a fixed number of buckets
    held = held.join(counts, "bucket").withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")).drop("chunks")
    probes = asked.mapInArrow(placed(index.visits), schema).join(counts, "bucket")
    probes = probes.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).drop("chunks")

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        ids, there = held["id"].to_numpy(), _unit(_matrix(held["vector"].combine_chunks()))
        asked_ids, here = asked["id"].to_numpy(), _unit(_matrix(asked["vector"].combine_chunks()))
        found = []
        for at in range(0, len(here), 512):
            score = here[at : at + 512] @ there.T
            score[asked_ids[at : at + 512, None] == ids] = -np.inf
            many = min(nearest + 3, len(ids))
            best = np.argpartition(-score, many - 1, axis=1)[:, :many]
            row = np.repeat(np.arange(len(score)), many)
            best = best.ravel()
            keep = np.isfinite(score[row, best])
            row, best = row[keep] + at, best[keep]
            # The same sum for every pair, so that equal vectors score equally.
            found.append((asked_ids[row], ids[best], np.einsum("ij,ij->i", here[row], there[best])))
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*found)))))

    keys = ["bucket", "chunk"]
    pairs = probes.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    merged = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = merged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_of_every_fiftieth(vectors: DataFrame) -> DataFrame:
    """The five nearest vectors of each one whose vec_id is divisible by 50."""
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0)
