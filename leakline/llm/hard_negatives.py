"""Hard negatives for contrastive training, found by a vertical scan of vectors.

An anchor's positives are the rows of its own label with the highest inner
products.  Its hard negatives for a positive are the best rows of other labels
whose score lies in a window below the positive's score.

Vectors are spread over blocks that keep each dimension together.  A search reads
a block's dimensions in the order of the anchor's largest components.  After
every few dimensions it bounds what the rest can add, from the range of each
dimension in the block, and drops the rows that can no longer be among the
results.  The rows left at the end have exact scores.  Every group of anchors
meets every block in a task of its own.

Rows with a null id, label or vector, or with a null or non-finite component, take
no part.  Of rows with the same id, the one with the smallest label and vector
counts.  Shorter vectors are padded with zeros.  Equal scores rank by the smaller
id.  Scores are exact while they stay below 2**53.  An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakline.llm.tables import stored
from leakline.llm.vector_search import scaled, usable

#: Vectors in a block, and anchors that search a block in one task.
BLOCK_ROWS = 16384
ANCHORS = 2048
#: Dimensions read between two looks at the bounds.
STEP = 8

_NUMBERS = ["anchor_id", "positive_id", "positive_score", "other_id", "score"]


class Block:
    """Labelled vectors stored by dimension, with the range of each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, columns: np.ndarray):
        self.ids, self.labels, self.columns = ids, labels, columns
        self.low, self.high = columns.min(1), columns.max(1)

    def search(self, anchor: np.ndarray, rows: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[tuple]:
        """The ``k`` best of ``rows`` in each window of scores, as (ids, scores)."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = anchor * self.low, anchor * self.high
        least, most = np.minimum(*ends)[order], np.maximum(*ends)[order]
        scores = np.zeros(len(rows))
        for at in range(0, len(order), STEP):
            part = order[at:at + STEP]
            scores = scores + anchor[part] @ self.columns[part[:, None], rows]
            down, up = least[at + STEP:].sum(), most[at + STEP:].sum()
            keep = np.zeros(len(rows), dtype=bool)
            for low, high in windows:
                # k rows that surely lie in the window set the score that others must reach.
                sure = scores[(scores + down >= low) & (scores + up <= high)]
                floor = max(low, np.partition(sure, -k)[-k] + down) if len(sure) >= k else low
                keep |= (scores + up >= floor) & (scores + down <= high)
            rows, scores = rows[keep], scores[keep]
            if not len(rows):
                break
        best = []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            inside = inside[np.lexsort((self.ids[rows[inside]], -scores[inside]))[:k]]
            best.append((self.ids[rows[inside]], scores[inside].astype(np.int64)))
        return best


def _blocks(width: int):
    """One row for each block from vectors sorted by block."""
    def packed(block: int, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts)
        columns = np.zeros((width, len(rows)))
        for i, vector in enumerate(rows["vector"].to_pylist()):
            columns[:len(vector), i] = vector
        return pa.RecordBatch.from_arrays(
            [pa.array([block], pa.int64()), *(pa.array([x.tobytes()], pa.binary())
                                              for x in (rows["id"].to_numpy(), rows["label"].to_numpy(), columns))],
            ["block", "ids", "labels", "columns"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None
        for batch in batches:
            blocks = batch.column(0).to_numpy()
            cuts = np.flatnonzero(np.r_[len(blocks) > 0, blocks[1:] != blocks[:-1]])
            for at, end in zip(cuts, [*cuts[1:], len(blocks)], strict=True):
                if held and blocks[at] != current:
                    yield packed(current, held)
                    held = []
                current = int(blocks[at])
                held.append(batch.slice(at, end - at))
        if held:
            yield packed(current, held)
    return run


def _scan(k: int, shares: tuple[int, int] | None):
    """Lets anchors search their block, which comes first.

    Without ``shares`` they look for their own label, else for other labels in
    windows of these percentages of each positive's score.
    """
    def searched(block: Block, row: dict) -> Iterator[tuple]:
        anchor = np.zeros(len(block.columns))
        anchor[:len(row["vector"])] = row["vector"]
        if shares is None:
            positives, windows = [{"id": None, "score": None}], [(-np.inf, np.inf)]
            rows = np.flatnonzero((block.labels == row["label"]) & (block.ids != row["id"]))
        else:
            positives = row["positives"]
            windows = [(-(-shares[0] * p["score"] // 100), shares[1] * p["score"] // 100) for p in positives]
            rows = np.flatnonzero(block.labels != row["label"])
        for positive, (ids, scores) in zip(positives, block.search(anchor, rows, windows, k), strict=True):
            yield from ((row["id"], positive["id"], positive["score"], *x) for x in zip(ids.tolist(), scores.tolist(), strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, current = None, None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["columns"] is not None:
                    ids, labels = (np.frombuffer(row[x], dtype=np.int64) for x in ("ids", "labels"))
                    block, current = Block(ids, labels, np.frombuffer(row["columns"]).reshape(-1, len(ids))), row["cell"]
                elif row["cell"] != current:
                    raise ValueError("an anchor arrived before its block")
                else:
                    found += searched(block, row)
            columns = zip(*found, strict=True) if found else [[]] * len(_NUMBERS)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], _NUMBERS)
    return run


def _numbers(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>"))


def _searched(blocks: DataFrame, anchors: DataFrame, n_blocks: int, groups: int, scan) -> DataFrame:
    """What every anchor finds in every block."""
    dealt = blocks.withColumn("group", _numbers(groups)).select(
        (F.col("block") * groups + F.col("group")).alias("cell"), "ids", "labels", "columns")
    asked = (anchors.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups))).withColumn("block", _numbers(n_blocks))
             .withColumn("cell", F.col("block") * groups + F.col("group")).drop("group", "block"))
    both = dealt.unionByName(asked, allowMissingColumns=True)
    if "positives" not in both.columns:
        both = both.withColumn("positives", F.lit(None))
    # Blocks have no id, and nulls sort first.
    return (both.repartition("cell").sortWithinPartitions("cell", "id")
            .mapInArrow(scan, ", ".join(f"{x} long" for x in _NUMBERS)))


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, shares: tuple[int, int] = (30, 90),
         scale: int = 256, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The best ``negatives`` rows of other labels for each positive of every row that ``anchors`` selects.

    ``vectors`` has the columns vec_id, label and embedding.  A negative's score
    lies between the two ``shares`` of the positive's score, in percent.  Result:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    spark = vectors.sparkSession
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding")))
            .select(F.col("vec_id").cast("long").alias("id"), anchors.alias("is_anchor"),
                    F.struct(F.col("label").cast("long").alias("label"), scaled(F.col("embedding"), scale).alias("vector")).alias("row"))
            .groupBy("id").agg(F.max("is_anchor").alias("is_anchor"), F.min("row").alias("row")).select("id", "is_anchor", "row.*"))
    rows = stored(rows, "labelled-vectors")
    total, asked, width = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    if not asked or not width:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    n_blocks, groups = -(-total // block_rows), -(-asked // ANCHORS)
    blocks = stored(rows.select(F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("block"), "id", "label", "vector")
                    .repartition("block").sortWithinPartitions("block")
                    .mapInArrow(_blocks(width), "block long, ids binary, labels binary, columns binary"), "vector-blocks")

    asking = rows.where("is_anchor").select("id", "label", "vector")
    found = _searched(blocks, asking, n_blocks, groups, _scan(positives, None))
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    chosen = (found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives)
              .groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("other_id").alias("id"), "score")).alias("positives")))
    asking = stored(asking.join(chosen, "id"), "anchors")

    found = _searched(blocks, asking, n_blocks, groups, _scan(negatives, shares))
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "other_id")
    return (found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
