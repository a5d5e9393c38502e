"""A compact store of token ids, in document order.

The store is a folder of self-contained blocks.  A block holds consecutive
documents: their ids and sizes, the block's distinct tokens ranked by
frequency, and the token ranks in one to four bytes each.  Control bytes, kept
apart from the data, give the sizes of four ranks each, so numpy decodes a
block with table lookups and without a loop over tokens.

Blocks are written in ascending order of doc_id.  Every document ends with an
end id; null and empty texts hold only that.  Repeated rows are all kept.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakline.llm.pieces import encoded, tokenizer_ids

BLOCK_TOKENS = 1 << 20
BLOCK = "first_doc_id long, n_tokens long, doc_ids binary, sizes binary, tokens binary, control binary, data binary"

#: For each control byte, which of the four bytes of its four numbers are stored.
_SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3
_STORED = np.arange(4) <= _SIZES[:, :, None]


def compress(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    padded = np.zeros(-(-len(values) // 4) * 4, dtype="<u4")
    padded[:len(values)] = values
    size = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = (size.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(1, dtype=np.uint8)
    return control.tobytes(), padded.view(np.uint8).reshape(-1, 4, 4)[_STORED[control]].tobytes()


def decompress(control: bytes, data: bytes, count: int) -> np.ndarray:
    stored = _STORED[np.frombuffer(control, dtype=np.uint8)]
    out = np.zeros(stored.shape, dtype=np.uint8)
    out[stored] = np.frombuffer(data, dtype=np.uint8)
    return out.reshape(-1).view("<u4")[:count]


def _block(doc_ids: list[int], documents: list[np.ndarray]) -> dict:
    ids = np.concatenate(documents)
    counts = np.bincount(ids)
    tokens = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(len(counts), dtype=np.uint32)
    rank[tokens] = np.arange(len(tokens))
    control, data = compress(rank[ids])
    sizes = np.array([len(d) for d in documents], dtype="<i8")
    return {"first_doc_id": doc_ids[0], "n_tokens": len(ids), "doc_ids": np.array(doc_ids, dtype="<i8").tobytes(),
            "sizes": sizes.tobytes(), "tokens": tokens.astype("<u4").tobytes(), "control": control, "data": data}


_SCHEMA = pa.schema([("first_doc_id", pa.int64()), ("n_tokens", pa.int64()),
                     *((n, pa.binary()) for n in ("doc_ids", "sizes", "tokens", "control", "data"))])


def _encoded_blocks(vocabulary: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = tokenizer_ids(vocabulary)
        doc_ids, documents, size = [], [], 0
        for batch in batches:
            for doc_id, found in zip(batch.column(0).to_pylist(), encoded(batch.column(1), ids), strict=True):
                doc_ids.append(doc_id)
                documents.append(np.append(found, np.uint32(end_id)))
                size += len(documents[-1])
                if size >= BLOCK_TOKENS:
                    yield pa.RecordBatch.from_pylist([_block(doc_ids, documents)], schema=_SCHEMA)
                    doc_ids, documents, size = [], [], 0
        if documents:
            yield pa.RecordBatch.from_pylist([_block(doc_ids, documents)], schema=_SCHEMA)
    return run


def write(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0) -> None:
    """Encodes every text and writes the blocks to a new folder."""
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (texts.repartitionByRange(width, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_encoded_blocks(vocabulary, end_id), BLOCK)
     .select(F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("block"), "*")
     .write.parquet(path))


def _decoded(with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.frombuffer(row["sizes"], dtype="<i8")
                tokens = np.frombuffer(row["tokens"], dtype="<u4")
                ids = tokens[decompress(row["control"], row["data"], row["n_tokens"])]
                ends = np.cumsum(sizes)
                parts = [ids[a:b].tobytes() for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
                columns = [pa.array(np.full(len(sizes), row["part"], np.int32)), pa.array(np.full(len(sizes), row["block"])),
                           pa.array(np.frombuffer(row["doc_ids"], dtype="<i8")), pa.array(ends - sizes), pa.array(sizes),
                           pa.array([zlib.crc32(p) for p in parts], pa.int64())]
                names = ["part", "block", "doc_id", "inner", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array(parts, pa.binary()))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)
    return run


def read(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens, ids_crc32 and, if asked for, its ids.

    ``start`` counts the ids of all documents before it in the store.
    """
    blocks = spark.read.parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    ahead = (Window.unboundedPreceding, -1)
    part_base = parts.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(*ahead)), F.lit(0)).alias("before"))
    own = Window.partitionBy("part").orderBy("block").rowsBetween(*ahead)
    base = (blocks.select("part", "block", F.coalesce(F.sum("n_tokens").over(own), F.lit(0)).alias("inside"))
            .join(part_base, "part").select("block", (F.col("inside") + F.col("before")).alias("base")))
    more = ", ids binary" if with_ids else ""
    rows = blocks.drop("first_doc_id").mapInArrow(
        _decoded(with_ids), "part int, block long, doc_id long, inner long, n_tokens long, ids_crc32 long" + more)
    return rows.join(base, "block").select(
        "doc_id", (F.col("base") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32", *(["ids"] if with_ids else []))
