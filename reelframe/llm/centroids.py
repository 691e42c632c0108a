"""Cluster vectors around centroids, exactly and on whole numbers.

Vectors are laid out along a Hilbert curve and stored in blocks with the least
and greatest value of each component.  From that box alone, most blocks of
well-grouped data can rule out most centroids; the rest are compared with
every vector of the block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.llm.saved import saved, shuffle_partitions

SCALE = 64        # steps of a component between two whole numbers
BLOCK = 256       # vectors of a block
LARGEST = 1 << 26  # so that squared distances of some hundred components fit 64 bits
_EXACT = 1 << 22   # below it, products of floating-point matrices are exact too


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row on the Hilbert curve, as bytes that sort alike.

    cells holds coordinates below 2 ** bits.  The curve's turns are undone
    from the coarsest bit down; what is left is the place in Gray code.
    """
    x = cells.T.astype(np.uint8).copy()
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(len(x)):
            high = (x[i] & q) > 0
            swapped = np.where(high, 0, (x[0] ^ x[i]) & (q - 1)).astype(np.uint8)
            x[0] ^= np.where(high, q - 1, swapped).astype(np.uint8)
            x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.uint8)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        flip ^= np.where(x[-1] & q, q - 1, 0).astype(np.uint8)
    x ^= flip
    planes = np.stack([(x >> b) & 1 for b in range(bits - 1, -1, -1)])
    return np.packbits(planes.reshape(bits * len(x), -1).T, axis=1)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a point of the box."""
    under, over = low - centroids, centroids - high
    nearest = (np.maximum(np.maximum(under, over), 0) ** 2).sum(1)
    farthest = (np.maximum(np.abs(under), np.abs(over)) ** 2).sum(1)
    return np.flatnonzero(nearest <= farthest.min())


def assigned(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid and squared distance of each vector of a block; of
    equally near ones the smaller number."""
    able = candidates(low, high, centroids)
    own = centroids[able]
    exact = max(map(int, (abs(low).max(), abs(high).max(), abs(own).max()))) < _EXACT
    kind = np.float64 if exact else np.int64
    a, b = vectors.astype(kind), own.astype(kind)
    distances = (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)
    best = distances.argmin(1)
    return able[best], distances[np.arange(len(best)), best].astype(np.int64)


def whole_vectors(df: DataFrame, key: str, vector: str, size: int) -> DataFrame:
    """key and _v: the vectors of `size` finite components, as whole numbers."""
    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    # Too large a component is cut to one that blocks() refuses.
    own = df.filter(F.size(vector) == size).select(F.col(key), F.col(vector).cast("array<double>").alias("_v"))
    most = float(2 * LARGEST)
    return own.filter(F.forall("_v", lambda x: F.coalesce(usable(x), F.lit(False)))).select(
        key, F.transform("_v", lambda x: F.floor(F.greatest(F.least(x * SCALE, F.lit(most)), F.lit(-most)))).alias("_v"))


def _matrix(lists: pa.Array, size: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def blocks(vectors: DataFrame, key: str, size: int) -> DataFrame:
    """Rows of keys, values (BLOCK vectors end to end), low and high."""
    # Cells are quarters of each component's spread, so every bit tells something.
    spread = (vectors.select(F.posexplode("_v").alias("i", "x")).groupBy("i")
              .agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("wide")).orderBy("i").collect())
    middle, wide = (np.array([float(r[c]) for r in spread]) for c in ("mean", "wide"))

    @F.arrow_udf("binary")
    def place(values: pa.Array) -> pa.Array:
        own = _matrix(values, size)
        if abs(own).max(initial=0) >= LARGEST:
            raise ValueError(f"components must be below {LARGEST // SCALE}")
        cells = sum((own > middle + step * wide).astype(np.uint8) for step in (-0.67, 0, 0.67))
        return pa.array([k.tobytes() for k in hilbert_keys(cells, 2)], pa.binary())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                own = batch.slice(at, BLOCK)
                values = _matrix(own["_v"], size)
                lists = own[key], *(pa.array(v, pa.int64()) for v in (values.ravel(), values.min(0), values.max(0)))
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(v)], v) for v in lists],
                                                 names=["keys", "values", "low", "high"])

    # Rows of the same place are dealt by their keys, so that copies don't meet in one task.
    kind = vectors.schema[key].dataType.simpleString()
    placed = saved(vectors.withColumn("_place", place("_v")).withColumn("_n", F.xxhash64(key)), "placed")
    return (placed.repartitionByRange(shuffle_partitions(vectors.sparkSession), "_place", "_n")
            .sortWithinPartitions("_place", "_n")
            .mapInArrow(cut, f"keys array<{kind}>, values array<long>, low array<long>, high array<long>"))


def moved(table: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of their vectors, rounded down."""
    size = centroids.shape[1]

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, n = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for values, low, high in zip(*(batch[c] for c in ("values", "low", "high"))):
                own = values.values.to_numpy().reshape(-1, size)
                numbers, _ = assigned(own, low.values.to_numpy(), high.values.to_numpy(), centroids)
                np.add.at(sums, numbers, own)
                n += np.bincount(numbers, minlength=len(n))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(n), dtype=np.int32)), pa.array(n), pa.array(list(sums), pa.list_(pa.int64()))], names=["cluster", "n", "sums"])

    # One row per centroid and component reaches the driver.
    found = (table.mapInArrow(totals, "cluster int, n long, sums array<long>").filter("n > 0")
             .select("cluster", "n", F.posexplode("sums").alias("i", "x"))
             .groupBy("cluster", "i").agg(F.sum("n").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("x")).collect())
    out = centroids.copy()
    for row in found:
        out[row.cluster, row.i] = int(row.x) // row.n
    return out


def cluster(df: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, seed: int = 1,
            key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The nearest of k centroids for each vector, after some rounds.

    Vectors have `size` components, each taken as floor(SCALE * x); others,
    and those with a null or non-finite component, are left out.  The first
    centroids are the k vectors whose keys have the least SHA-256 with the
    seed (fewer, if there are fewer vectors; vectors of one key count by their
    components).  A round gives each vector to the nearest centroid, of
    equally near ones the first, and moves the centroids to their vectors'
    mean, rounded down; one without vectors stays.  Columns: key, cluster,
    distance (squared), cluster_inertia and inertia (distance summed over the
    cluster and over all), centroid_sha256.  Repeated rows are rows.
    """
    vectors = whole_vectors(df, key, vector, size)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    centroids = np.array([r["_v"] for r in vectors.orderBy(order, "_v").limit(k).collect()], np.int64).reshape(-1, size)
    kind = df.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, cluster int, distance long"
    if not len(centroids):
        return df.sparkSession.createDataFrame([], schema + ", cluster_inertia long, inertia long, centroid_sha256 string")
    table = saved(blocks(vectors, key, size), "blocks")
    for _ in range(rounds):
        centroids = moved(table, centroids)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, values, low, high in zip(*(batch[c] for c in ("keys", "values", "low", "high"))):
                numbers, distances = assigned(values.values.to_numpy().reshape(-1, size), low.values.to_numpy(), high.values.to_numpy(), centroids)
                yield pa.RecordBatch.from_arrays([keys.values, pa.array(numbers, pa.int32()), pa.array(distances, pa.int64())],
                                                 names=[key, "cluster", "distance"])

    found = saved(table.mapInArrow(answer, schema), "assigned")
    inertia = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [(i, own, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[i].tolist())).encode()).hexdigest())
               for i, own in inertia.items()]
    facts = df.sparkSession.createDataFrame(digests, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
