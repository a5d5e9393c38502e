"""Exact top-k search by inner product over a pivot-distance index.

Vectors get one extra coordinate that makes all of them equally long.  The
largest inner product with a query then belongs to the nearest vector, so the
triangle inequality applies.  The index keys each vector by its nearest pivot
and its distance from that pivot, sorted into annuli and stored in blocks.  A
search visits only blocks that can hold a better vector than those known, and
inside a block expands from the query's own annulus outwards until no annulus
can improve the result.

Vectors that are null, or hold a null or non-finite component, take no part,
nor do rows without an id.  Repeated rows count once.  Shorter vectors are
padded with zeros.  Equal scores rank by the smaller id.  Scores are exact
while they stay below 2**53.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakline.llm.tables import first_by_hash, stored

#: Rows read to choose pivots and to get a first bound for every query.
SAMPLE_ROWS = 1024
PIVOTS = 64
BLOCK_ROWS = 16384
RING_ROWS = 256
#: Queries compared with a block at once; bounds the memory of ties.
QUERY_ROWS = 128

RESULT = "query_id long, vec_id long, score long"
_BLOCK = "pivot int, low double, high double, ids binary, distances binary, vectors binary"


def usable(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))


def scaled(vector: Column, scale: int) -> Column:
    """Each component as floor(scale * component)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix, padded with zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width))
    out[np.repeat(np.arange(len(lists)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


class _Space:
    """Distances in the space in which all indexed vectors have the same length."""

    def __init__(self, sample_ids: np.ndarray, sample: np.ndarray, longest: float):
        self.square = longest
        self.width = sample.shape[1]
        self.sample_ids, self.sample = sample_ids, sample
        chosen, gap = [0], np.full(len(sample), np.inf)
        while len(chosen) < min(PIVOTS, len(sample)):  # each pivot lies far from those before it
            gap = np.minimum(gap, ((sample - sample[chosen[-1]]) ** 2).sum(1))
            if gap.max() <= 0:
                break
            chosen.append(int(gap.argmax()))
        self.pivots = sample[chosen]
        self.pivot_extra = self.extra(self.pivots)

    def extra(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.square - (vectors ** 2).sum(1), 0))

    def from_pivots(self, vectors: np.ndarray, extra: np.ndarray | float) -> np.ndarray:
        """Distance of every vector from every pivot; queries have no extra coordinate."""
        own = (vectors ** 2).sum(1) + np.square(extra)
        inner = vectors @ self.pivots.T + np.outer(np.broadcast_to(extra, len(vectors)), self.pivot_extra)
        return np.sqrt(np.maximum(own[:, None] + self.square - 2 * inner, 0))

    def reach(self, squares: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """How near a vector must be to score at least so much, with room for rounding."""
        return np.sqrt(np.maximum(squares + self.square - 2 * scores, 0)) * (1 + 1e-9) + 1e-6 * (1 + math.sqrt(self.square))


def _keyed(space: _Space):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1), space.width)
            gaps = space.from_pivots(vectors, space.extra(vectors))
            pivot = gaps.argmin(1)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(pivot.astype(np.int32)), pa.array(gaps[np.arange(len(pivot)), pivot]),
                pa.array([v.tobytes() for v in vectors], pa.binary())], ["id", "pivot", "distance", "vector"])
    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs rows sorted by pivot and distance into one row per block."""
    def packed(pivot, parts):
        ids, distances = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        row = {"pivot": pivot, "low": distances[0], "high": distances[-1], "ids": ids.tobytes(),
               "distances": distances.tobytes(), "vectors": b"".join(v for p in parts for v in p[2])}
        return pa.RecordBatch.from_pylist([row], schema=pa.schema([
            ("pivot", pa.int32()), ("low", pa.float64()), ("high", pa.float64()),
            ("ids", pa.binary()), ("distances", pa.binary()), ("vectors", pa.binary())]))

    held, size, current = [], 0, None
    for batch in batches:
        pivots = batch.column(1).to_numpy()
        at = 0
        while at < len(pivots):
            if held and (pivots[at] != current or size >= BLOCK_ROWS):
                yield packed(current, held)
                held, size = [], 0
            current = int(pivots[at])
            end = min(int(np.searchsorted(pivots, current, side="right")), at + BLOCK_ROWS - size)
            part = batch.slice(at, end - at)
            held.append((part.column(0).to_numpy(), part.column(2).to_numpy(), part.column(3).to_pylist()))
            size, at = size + end - at, end
    if held:
        yield packed(current, held)


def _probes(space: _Space, k: int):
    """For every query and pivot: the distance between them, and how far a result may lie."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            vectors = _matrix(batch.column(1), space.width)
            scores = vectors @ space.sample.T
            scores[ids[:, None] == space.sample_ids[None, :]] = -np.inf
            known = np.full(len(ids), -np.inf)
            if scores.shape[1] >= k:
                known = np.partition(scores, -k, axis=1)[:, -k]
            reach = space.reach((vectors ** 2).sum(1), known)
            gaps = space.from_pivots(vectors, 0.0)
            n = gaps.shape[1]
            payload = pa.array([v.tobytes() for v in vectors], pa.binary())
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(ids, n)), pa.array(np.tile(np.arange(n, dtype=np.int32), len(ids))),
                pa.array(gaps.ravel()), pa.array(np.repeat(reach, n)), pa.array(np.repeat(known, n)),
                payload.take(pa.array(np.repeat(np.arange(len(ids)), n)))],
                ["query_id", "pivot", "gap", "reach", "known", "vector"])
    return run


def _expanded(space: _Space, k: int, block: tuple, ids: np.ndarray, vectors: np.ndarray,
              gaps: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``k`` best vectors of one block for each query, annulus by annulus."""
    block_ids, distances, matrix = block
    squares = (vectors ** 2).sum(1)
    reach = space.reach(squares, known)
    rings = -(-len(block_ids) // RING_ROWS)
    home = np.minimum(np.searchsorted(distances, gaps) // RING_ROWS, rings - 1)
    found: list[tuple] = []
    for step in range(rings):
        for side in {step, -step}:
            ring_of = home + side
            for ring in np.unique(ring_of[(ring_of >= 0) & (ring_of < rings)]):
                low, high = ring * RING_ROWS, min((ring + 1) * RING_ROWS, len(block_ids))
                active = np.flatnonzero((ring_of == ring) & (distances[low] - gaps <= reach) & (gaps - distances[high - 1] <= reach))
                if not len(active):
                    continue
                scores = vectors[active] @ matrix[low:high].T
                if high - low > k:  # one more than k, as the query itself may be among them
                    known[active] = np.maximum(known[active], np.partition(scores, -k - 1, axis=1)[:, -k - 1])
                    reach[active] = space.reach(squares[active], known[active])
                q, v = np.nonzero(scores >= known[active][:, None])
                found.append((active[q], block_ids[low + v], scores[q, v]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    q, v, s = (np.concatenate(x) for x in zip(*found, strict=True))
    keep = (s >= known[q]) & (ids[q] != v)
    q, v, s = q[keep], v[keep], s[keep]
    order = np.lexsort((v, -s, q))
    q, v, s = q[order], v[order], s[order]
    best = np.arange(len(q)) - np.searchsorted(q, q) < k
    return ids[q[best]], v[best], s[best].astype(np.int64)


def _search(space: _Space, k: int):
    """Streams the queries of a block past it; the block comes first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, current = None, None
        for batch in batches:
            keys, is_block = batch.column(0).to_numpy(), batch.column(1).to_numpy() == 0
            cuts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | is_block[1:] | is_block[:-1]])
            for at, end in zip(cuts, np.r_[cuts[1:], len(keys)], strict=True):
                part = batch.slice(at, end - at)
                if is_block[at]:
                    current = keys[at]
                    block = (np.frombuffer(part.column(6)[0].as_py(), np.int64), np.frombuffer(part.column(7)[0].as_py()),
                             np.frombuffer(part.column(5)[0].as_py()).reshape(-1, space.width))
                    continue
                if keys[at] != current:
                    raise ValueError("a query arrived before its block")
                for low in range(0, len(part), QUERY_ROWS):
                    rows = part.slice(low, QUERY_ROWS)
                    vectors = np.frombuffer(b"".join(rows.column(5).to_pylist())).reshape(len(rows), -1)
                    q, v, s = _expanded(space, k, block, rows.column(2).to_numpy(), vectors,
                                        rows.column(3).to_numpy(), rows.column(4).to_numpy().copy())
                    yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(v), pa.array(s)], ["query_id", "vec_id", "score"])
    return run


def top_k(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256,
          id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that ``queries`` selects.

    Components are scaled to integers first.  A row is never its own result.
    """
    spark = vectors.sparkSession
    clean = (vectors.where(F.col(id_column).isNotNull() & usable(F.col(vector_column)))
             .select(F.col(id_column).cast("long").alias("id"), scaled(F.col(vector_column), scale).alias("vector"),
                     queries.alias("is_query"))
             .dropDuplicates(["id", "vector"]))
    clean = stored(clean, "vectors")
    total, width, longest = clean.agg(
        F.count("*"), F.max(F.size("vector")),
        F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    if not total or not width:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rows = first_by_hash(clean.select("id", "vector"), SAMPLE_ROWS, "id").collect()
    sample = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        sample[i, :len(row.vector)] = row.vector
    space = _Space(np.array([r.id for r in rows], dtype=np.int64), sample, longest)

    keyed = clean.select("id", "vector").mapInArrow(_keyed(space), "id long, pivot int, distance double, vector binary")
    order = ["pivot", "distance", "id"]
    blocks = stored(keyed.repartitionByRange(max(1, -(-total // BLOCK_ROWS)), *order).sortWithinPartitions(*order)
                    .mapInArrow(_blocks, _BLOCK).withColumn("block", F.monotonically_increasing_id()), "pivot-index")
    probes = (clean.where("is_query").select("id", "vector")
              .mapInArrow(_probes(space, k), "query_id long, pivot int, gap double, reach double, known double, vector binary")
              .join(blocks.select("block", "pivot", "low", "high"), "pivot")
              .where("gap - reach <= high and gap + reach >= low"))
    empty = F.lit(None).cast("binary")
    both = blocks.select(
        "block", F.lit(0).alias("kind"), F.lit(0).cast("long").alias("query_id"), F.lit(0.0).alias("gap"),
        F.lit(0.0).alias("known"), F.col("vectors").alias("vector"), "ids", "distances",
    ).unionByName(probes.select(
        "block", F.lit(1).alias("kind"), "query_id", "gap", "known", "vector", empty.alias("ids"), empty.alias("distances")))
    hits = both.repartition("block").sortWithinPartitions("block", "kind").mapInArrow(_search(space, k), RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
