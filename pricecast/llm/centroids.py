"""Centroid clustering of whole-number vectors that looks only at vectors whose cluster may change.

Vectors are packed into blocks that stay where they are. For each block and
cluster there is a heap of the members' *gaps*: how much nearer a member is to
its own centroid than to any other. When centroids move, a gap shrinks by at
most the own centroid's move and the largest other one. These amounts add up to
the cluster's *drift*, and a gap is stored together with the drift at that time.
So one number per cluster tells which gaps at the top of a heap have expired.
Only those vectors are popped, compared with all centroids and pushed again.

Distances and sums are whole numbers, so results do not depend on how vectors
are dealt to tasks. Gaps are rounded down, and a tie always counts as expired.

Each round adds up what its moved vectors change in the clusters' sums. Between
rounds only the heaps are written, not the vectors. Only the centroids reach the
driver.

Defined results: a vector that is null, holds a null or has another number of
components than the starting centroids takes no part. Equal vectors count as
often as they occur, and ids may be null or repeated. Of equally near centroids
the first one wins, and a centroid without vectors stays where it is.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.session import materialize

BLOCK_ROWS = 4096
#: Larger components could make a squared distance exceed 64 bits.
LARGEST = 1 << 27
_STATE = "block bigint, sizes array<int>, members binary, gaps binary, sums array<bigint>"


def _packed(points: DataFrame) -> DataFrame:
    """Blocks of vectors: ``block, ids, data``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(low, BLOCK_ROWS)
                values = part.column(1).flatten().to_numpy()
                if len(values) and np.abs(values).max() > LARGEST:
                    raise ValueError(f"a component lies beyond {LARGEST}")
                ids = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column(0))
                yield pa.RecordBatch.from_arrays([ids, pa.array([values.astype(np.int32).tobytes()], pa.binary())], ["ids", "data"])

    kind = points.schema["id"].dataType.simpleString()
    return points.mapInArrow(pack, f"ids array<{kind}>, data binary").withColumn("block", F.monotonically_increasing_id())


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, exact, one column per centroid."""
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


class BlockHeaps:
    """The heaps of one block: for each cluster ``(gap + drift at that time, row)``, least first."""

    def __init__(self, vectors: np.ndarray, heaps: list[list[tuple[float, int]]] | None, clusters: int):
        self.vectors = vectors
        self.heaps = heaps or [[] for _ in range(clusters)]
        self.new = heaps is None

    def advance(self, centroids: np.ndarray, drift: np.ndarray) -> np.ndarray:
        """Rescan the vectors whose gap has expired; returns the change of each cluster's sums and size."""
        rows, old = [], []
        for cluster, heap in enumerate(self.heaps):
            while heap and heap[0][0] <= drift[cluster]:
                rows.append(heapq.heappop(heap)[1])
                old.append(cluster)
        if self.new:
            rows = np.arange(len(self.vectors))
        change = np.zeros((len(centroids), self.vectors.shape[1] + 1), np.int64)
        if not len(rows):
            return change
        moved = self.vectors[rows]
        distances = _distances(moved, centroids)
        nearest = distances.argmin(axis=1)
        roots = np.sqrt(np.sort(distances, axis=1).astype(float))
        gap = roots[:, 1] - roots[:, 0] - 1e-9 * (1 + roots[:, 1]) if len(centroids) > 1 else np.full(len(rows), np.inf)
        for row, cluster, left in zip(rows, nearest.tolist(), (gap + drift[nearest]).tolist()):
            heapq.heappush(self.heaps[cluster], (left, int(row)))
        counted = np.column_stack([moved, np.ones(len(moved), np.int64)])
        np.add.at(change, nearest, counted)
        if not self.new:
            np.subtract.at(change, np.array(old), counted)
        self.new = False
        return change

    def clusters(self) -> np.ndarray:
        found = np.zeros(len(self.vectors), np.int32)
        for cluster, heap in enumerate(self.heaps):
            found[[row for _, row in heap]] = cluster
        return found


def _opened(block: pa.Table, state: pa.Table, clusters: int, width: int) -> BlockHeaps:
    vectors = np.frombuffer(block["data"][0].as_py(), np.int32).reshape(-1, width).astype(np.int64)
    if not len(state):
        return BlockHeaps(vectors, None, clusters)
    members = np.frombuffer(state["members"][0].as_py(), np.int32).tolist()
    gaps = np.frombuffer(state["gaps"][0].as_py(), np.float64).tolist()
    ends = np.cumsum(state["sizes"][0].as_py()).tolist()
    return BlockHeaps(vectors, [list(zip(gaps[a:b], members[a:b])) for a, b in zip([0, *ends], ends)], clusters)


def _advance(blocks: DataFrame, state: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    def run(block: pa.Table, before: pa.Table) -> pa.Table:
        opened = _opened(block, before, *centroids.shape)
        sums = opened.advance(centroids, drift)
        entries = [entry for heap in opened.heaps for entry in heap]
        return pa.table({
            "block": block["block"], "sizes": pa.array([[len(heap) for heap in opened.heaps]], pa.list_(pa.int32())),
            "members": pa.array([np.array([row for _, row in entries], np.int32).tobytes()], pa.binary()),
            "gaps": pa.array([np.array([gap for gap, _ in entries], np.float64).tobytes()], pa.binary()),
            "sums": pa.array([sums.ravel().tolist()], pa.list_(pa.int64()))})

    return materialize(blocks.groupBy("block").cogroup(state.groupBy("block")).applyInArrow(run, _STATE))


def _assigned(blocks: DataFrame, state: DataFrame, centroids: np.ndarray) -> DataFrame:
    def run(block: pa.Table, last: pa.Table) -> pa.Table:
        opened = _opened(block, last, *centroids.shape)
        clusters = opened.clusters()
        distance = ((opened.vectors - centroids[clusters]) ** 2).sum(axis=1)
        return pa.table({"id": block["ids"].combine_chunks().flatten(), "cluster": pa.array(clusters), "distance": pa.array(distance)})

    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    return materialize(blocks.groupBy("block").cogroup(state.groupBy("block")).applyInArrow(run, f"id {kind}, cluster int, distance bigint"))


def cluster_vectors(vectors: DataFrame, starts: Sequence[Sequence[int]], rounds: int = 10, vec_id="vec_id", values="values") -> tuple[DataFrame, list[list[int]]]:
    """``id, cluster, distance`` of every vector, and the final centroids.

    ``values`` holds whole numbers, as do the ``starts``. Each round assigns all
    vectors to their nearest centroid and moves the centroids to the floor of
    their vectors' mean. ``distance`` is squared.
    """
    spark = vectors.sparkSession
    points = vectors.select(F.col(vec_id).alias("id"), F.col(values).cast("array<bigint>").alias("values"))
    if not len(starts):
        return points.limit(0).select("id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), []
    centroids = np.array(starts, np.int64)
    clusters, width = centroids.shape
    points = points.where((F.size("values") == width) & F.forall("values", F.isnotnull))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The blocks stay dealt and sorted in this way, so that a round only moves heaps.
    blocks = materialize(_packed(points)).repartition(parts, "block").sortWithinPartitions("block").persist(StorageLevel.DISK_ONLY)
    state = spark.createDataFrame([], _STATE)
    drift, sums = np.zeros(clusters), np.zeros((clusters, width + 1), object)
    for _ in range(rounds):
        state = _advance(blocks, state, centroids, drift)
        for place, change in state.select(F.posexplode("sums").alias("place", "change")).groupBy("place").agg(F.sum("change")).collect():
            sums[divmod(place, width + 1)] += change
        moved = np.array([[int(x) // int(s[-1]) for x in s[:-1]] if s[-1] else c for s, c in zip(sums, centroids.tolist())], np.int64)
        moves = np.sqrt(((moved - centroids) ** 2).sum(axis=1).astype(float)) * (1 + 1e-9)
        if not moves.any():
            break  # further rounds would change nothing
        others = np.array([np.delete(moves, c).max(initial=0) for c in range(clusters)])
        centroids, drift = moved, drift + moves + others
    found = _assigned(blocks, _advance(blocks, state, centroids, drift), centroids)
    blocks.unpersist()
    return found, centroids.tolist()
