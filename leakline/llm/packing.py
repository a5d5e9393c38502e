"""Packs tokenised documents into as few fixed-length training sequences as possible.

The method is minimum bin slack.  Each sequence starts with the longest piece
left, and a subset-sum over the lengths still available, kept as bitsets,
finds the fullest way to complete it.  Only how often each length occurs
matters for that, so the plan is made from a histogram with one entry per
length.  A way to fill a sequence is used as often as the counts allow, and
Spark deals the pieces out to it by their rank among those of equal length.

Every document gets an end id.  Only documents longer than a sequence are
cut; their first piece takes the remainder.  Null texts read as empty and
hold just the end id.  Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leakline.llm.pieces import encoded, tokenizer_ids
from leakline.llm.tables import stored

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECE + ", sequence_id long, offset long"
#: Pieces of one length that are ranked in one task, about.
RANKED_ROWS = 1 << 20


def _narrow(ids: np.ndarray) -> bytes:
    """Two bytes an id where that is enough, to halve what is stored and shuffled."""
    return ids.astype("<u2" if ids.max() < 1 << 16 else "<u4").tobytes()


def _wide(ids: bytes, length: int) -> bytes:
    return ids if len(ids) == 4 * length else np.frombuffer(ids, dtype="<u2").astype("<u4").tobytes()


def _cut(vocabulary: str, capacity: int, end_id: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = tokenizer_ids(vocabulary)
        for batch in batches:
            rows: list[tuple] = []
            payload: list[bytes] = []
            for doc_id, found in zip(batch.column(0).to_pylist(), encoded(batch.column(1), ids), strict=True):
                tokens = np.append(found, np.uint32(end_id)).astype("<u4")
                low, piece = 0, 0
                while low < len(tokens):
                    high = low + ((len(tokens) - low) % capacity or capacity)
                    part = tokens[low:high].tobytes()
                    rows.append((doc_id, piece, low, high - low, zlib.crc32(part)))
                    if keep_ids:
                        payload.append(_narrow(tokens[low:high]))
                    low, piece = high, piece + 1
            columns = [pa.array([r[i] for r in rows], pa.int32() if i == 1 else pa.int64()) for i in range(5)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns.append(pa.array(payload, pa.binary()))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)
    return run


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The available lengths, with how often to use each, whose sum comes nearest to ``room``."""
    within, sums, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted(counts, reverse=True):
        left, take = min(counts[length], room // length), 1
        while left > 0:  # 1, 2, 4, ... copies reach every number of them
            take = min(take, left)
            steps.append((length, take, sums))
            sums |= (sums << (length * take)) & within
            left, take = left - take, take * 2
        if sums >> room & 1:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """How the pieces of each length fill sequences.

    Each row (length, first rank, uses a sequence, first sequence, offset)
    holds for the ranks up to the next row of that length.
    """
    counts = {k: v for k, v in histogram.items() if v}
    used, rows, sequence = dict.fromkeys(counts, 0), [], 0
    while counts:
        longest = max(counts)
        rest = dict(counts)
        rest[longest] -= 1
        fill = fullest({k: v for k, v in rest.items() if v}, capacity - longest)
        fill[longest] = fill.get(longest, 0) + 1
        times, offset = min(counts[k] // n for k, n in fill.items()), 0
        for length, n in sorted(fill.items(), reverse=True):
            rows.append((length, used[length], n, sequence, offset))
            used[length] += n * times
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
            offset += length * n
        sequence += times
    return sorted(rows)


def _placed(rows: list[tuple[int, int, int, int, int]]):
    length, first, uses, sequence, offset = (np.array(x, dtype=np.int64) for x in zip(*rows, strict=True))
    lengths = np.unique(length)
    begin = np.searchsorted(length, lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = np.empty(len(size), dtype=np.int64)
            for value in np.unique(size):
                own, at = size == value, np.searchsorted(lengths, value)
                end = begin[at + 1] if at + 1 < len(begin) else len(length)
                row[own] = begin[at] + np.searchsorted(first[begin[at]:end], rank[own], side="right") - 1
            turn = rank - first[row]
            kept = [batch.column(n) for n in batch.schema.names if n != "rank"]
            if "ids" in batch.schema.names:
                kept[-1] = pa.array(map(_wide, kept[-1].to_pylist(), size.tolist()), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequence[row] + turn // uses[row]), pa.array(offset[row] + turn % uses[row] * size)],
                [*(n for n in batch.schema.names if n != "rank"), "sequence_id", "offset"])
    return run


def pack(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    ``vocabulary`` is the text of a tokenizers file.  With ``keep_ids`` each
    piece also carries its ids as little-endian unsigned 32-bit integers.
    """
    more = ", ids binary" if keep_ids else ""
    pieces = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                    .mapInArrow(_cut(vocabulary, capacity, end_id, keep_ids), PIECE + more), "pieces")
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    if not histogram:
        return docs.sparkSession.createDataFrame([], PLACED + more)
    shares = max(64, sum(histogram.values()) // RANKED_ROWS)
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    sizes = shared.groupBy("length", "share").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    base = sizes.select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    own = Window.partitionBy("length", "share").orderBy("doc_id", "piece")
    ranked = (shared.withColumn("turn", F.row_number().over(own)).join(base, ["length", "share"])
              .select(*pieces.columns, (F.col("base") + F.col("turn") - 1).alias("rank")))
    return ranked.mapInArrow(_placed(plan(histogram, capacity)), PIECE + more + ", sequence_id long, offset long")
