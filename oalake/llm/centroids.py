"""Exact k-means over integer vectors through a vector approximation file.

Every vector is stored twice: in full in a file of its task, and as cells of four bits
a dimension in a table.  For each centroid, lookup tables over the cells give the least
and the greatest distance that a vector can have.  Only where these intervals overlap,
or a vector changes its cluster, is the full vector read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oalake.llm.files import create, new_folder, opened
from oalake.llm.tables import stored

DIMENSIONS = 64
SCALE = 1024
# Components stay below this, so that every squared distance fits 63 bits.
MOST = 1 << 27

# Cell borders are quantiles of this many vectors, those with the smallest hashes.
SAMPLE = 4096
CELLS = 16
# Wanted vectors that lie at most this far apart in a file are read in one go.
GAP = 64
NONE = 255

STATE = "vec_id long, file string, place long, cells binary, cluster int, sums array<long>"
VECTOR_BYTES = 4 * DIMENSIONS


def usable(column: str) -> Column:
    """Whether a vector has the right length and only finite components of a size that can be computed with."""
    return (F.size(column) == DIMENSIONS) & F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE < MOST, F.lit(False)))


def packed(borders: np.ndarray, folder: str):
    """Write full vectors to a file and return each one's place there and its cells."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        address, out = create(folder, ".vectors")
        place = 0
        with out:
            for batch in batches:
                vectors = batch.column(1).flatten().to_numpy().astype("<i4").reshape(-1, DIMENSIONS)
                out.write(vectors.tobytes())
                cells = np.stack([np.searchsorted(borders[:, d], vectors[:, d], "right") for d in range(DIMENSIONS)], axis=1).astype(np.uint8)
                n = len(vectors)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([address] * n, pa.string()), pa.array(np.arange(place, place + n)),
                     as_binary(cells[:, ::2] * CELLS + cells[:, 1::2]), pa.array(np.full(n, NONE, np.int32)), pa.nulls(n, pa.list_(pa.int64()))],
                    ["vec_id", "file", "place", "cells", "cluster", "sums"])
                place += n
    return pack


def as_binary(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def distance_tables(borders: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance per pair of dimensions, pair of cells and centroid."""
    edge = np.full((1, DIMENSIONS), MOST, np.int64)
    low, high = np.concatenate([-edge, borders])[..., None], np.concatenate([borders - 1, edge])[..., None]
    near = np.maximum(0, np.maximum(low - centroids.T, centroids.T - high)) ** 2
    far = np.maximum(np.abs(centroids.T - low), np.abs(high - centroids.T)) ** 2
    return tuple((t[:, None, ::2] + t[None, :, 1::2]).reshape(CELLS * CELLS, DIMENSIONS // 2, -1) for t in (near, far))


def read_vectors(files: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The full vectors at ascending places of files, as 64-bit integers."""
    found = np.empty((len(places), DIMENSIONS), np.int64)
    for address in np.unique(files):
        rows = np.flatnonzero(files == address)
        with opened(address) as source:
            for run in np.split(rows, np.flatnonzero(np.diff(places[rows]) > GAP) + 1):
                first = places[run[0]]
                source.seek(int(first) * VECTOR_BYTES)
                data = source.read(int(places[run[-1]] + 1 - first) * VECTOR_BYTES)
                found[run] = np.frombuffer(data, "<i4").reshape(-1, DIMENSIONS)[places[run] - first]
    return found


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def column_of(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def assigned(borders: np.ndarray, centroids: np.ndarray):
    """Give every vector its nearest centroid.

    The last row of a task holds, per cluster, how its sum and its number of vectors changed.
    """
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, far = distance_tables(borders, centroids)
        change = np.zeros((len(centroids), DIMENSIONS + 1), np.int64)
        for batch in batches:
            batch = batch.filter(pa.array(batch.column("cells").is_valid()))
            if not batch.num_rows:
                continue
            pairs = np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            least, most = (sum(table[pairs[:, d], d] for d in range(DIMENSIONS // 2)) for table in (near, far))
            cluster = most.argmin(axis=1)
            rows = np.arange(len(cluster))
            bound = most[rows, cluster]
            least[rows, cluster] = np.iinfo(np.int64).max
            unsure = least.min(axis=1) <= bound
            before = column_of(batch, "cluster")
            wanted = np.flatnonzero(unsure | (before != cluster))
            vectors = read_vectors(column_of(batch, "file")[wanted], column_of(batch, "place")[wanted])
            cluster[wanted] = distances(vectors, centroids).argmin(axis=1)
            full = np.concatenate([vectors, np.ones((len(vectors), 1), np.int64)], axis=1)
            for k in range(len(centroids)):
                change[k] += full[(cluster[wanted] == k) & (before[wanted] != k)].sum(axis=0)
                change[k] -= full[(cluster[wanted] != k) & (before[wanted] == k)].sum(axis=0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(cluster.astype(np.int32)), batch.column("sums")], names=batch.schema.names)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, t) for t in (pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.int32())]
            + [pa.array([change.ravel().tolist()], pa.list_(pa.int64()))], ["vec_id", "file", "place", "cells", "cluster", "sums"])
    return assign


def measured(centroids: np.ndarray):
    """Every vector's id, cluster and exact distance to its centroid."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = column_of(batch, "cluster")
            vectors = read_vectors(column_of(batch, "file"), column_of(batch, "place"))
            distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("cluster"), pa.array(distance)], ["vec_id", "cluster", "distance"])
    return measure


def clustered(embeddings: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, column: str = "embedding") -> DataFrame:
    """Assign every vector to one of a few centroids by exact k-means on integers.

    Reads ``vec_id`` and ``column``, whose components become ``floor(1024 * x)``.  The
    first centroids are the vectors with the smallest hashes of seed and id.  In each
    round every vector goes to its nearest centroid (of equally near ones, the first),
    and each centroid becomes the floor of its vectors' mean; one without vectors stays.
    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``,
    ``inertia`` (distances summed over the cluster and over all) and ``centroid_sha256``
    (of the centroid's components, joined by commas).

    Vectors of another length, or with a component that is NULL, not finite or beyond
    131,071 in size, have no row.  Vectors without an id are clustered but never start
    a centroid, unless too few have one.  Repeated rows count each.  Fewer vectors than
    clusters give fewer clusters, and none give an empty result.
    """
    spark = embeddings.sparkSession
    kept = embeddings.where(usable(column)).select(
        "vec_id", F.transform(column, lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("vector"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sample = np.array([r.vector for r in kept.orderBy(digest.asc_nulls_last(), "vector").limit(SAMPLE).collect()], np.int64).reshape(-1, DIMENSIONS)
    if not len(sample):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    borders = np.floor(np.quantile(sample, np.linspace(0, 1, CELLS - 1), axis=0)).astype(np.int64)
    borders[-1] += 1
    centroids = sample[:clusters].copy()
    state = stored(kept.mapInArrow(packed(borders, new_folder(spark, "vectors")), STATE), "vector-cells", "zstd")
    totals = [[0] * (DIMENSIONS + 1) for _ in centroids]
    for turn in range(rounds + 1):
        state = stored(state.mapInArrow(assigned(borders, centroids), STATE), "vector-clusters", "zstd")
        changes = state.where("sums IS NOT NULL").select(F.posexplode("sums")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)"))).collect()
        for place, change in changes:
            totals[place // (DIMENSIONS + 1)][place % (DIMENSIONS + 1)] += int(change)
        moved = np.array([[s // t[-1] for s in t[:-1]] if t[-1] else c.tolist() for t, c in zip(totals, centroids)], np.int64)
        if turn == rounds or (moved == centroids).all():
            break
        centroids = moved
    found = stored(state.where("cells IS NOT NULL").mapInArrow(measured(centroids), "vec_id long, cluster int, distance long"), "vector-distances")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    names = [(r.cluster, r.cluster_inertia, sum(s.cluster_inertia for s in sums),
              hashlib.sha256(",".join(map(str, centroids[r.cluster].tolist())).encode()).hexdigest()) for r in sums]
    # One row for each cluster.
    return found.join(F.broadcast(spark.createDataFrame(names, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
