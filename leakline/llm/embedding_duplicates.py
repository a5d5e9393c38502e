"""Near duplicates among labelled vectors, found by Euclidean p-stable hashing.

Vectors of one label are linked if their cosine reaches a threshold.  A group is
what links connect.

1. Equal vectors become one class, and classes are scaled to length 1.  There the
   threshold is a distance.
2. Each hash table cuts random projections into steps.  Near vectors tend to fall
   into the same steps of all projections of a table: a bucket.
3. The first few tables link what is alike in each bucket.  These links connect
   most of every large group.
4. All tables then compare only vectors of a bucket that are not connected yet.
   Buckets inside one group, however large, cost nothing more.
5. Every group's vectors are compared with each other exactly to count links.  So a
   link inside a group is never missed.

Large buckets and groups are cut into shares, and each pair of shares is compared
in a task of its own.  Pairs are counted there and never written.

Vectors that are null, zero, or hold a null or non-finite component link with
nothing, nor do those without a label.  Shorter vectors are padded with zeros.
Exact repeats of a row count once.  Rows without an id are left out.  An empty
table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakline.llm import arrays
from leakline.llm.components import components, spanning
from leakline.llm.tables import stored
from leakline.llm.vector_search import usable

#: Two vectors right at the threshold share a bucket of one table in 19 of 100 cases, and of some table in 998 of 1,000.
TABLES = 32
PROJECTIONS = 20
#: Width of a step, as a multiple of the distance at the threshold.
STEP = 10
FIRST_TABLES = 4
#: Vectors of one side that are compared in a task.
SHARE_ROWS = 4096
#: Rows of a comparison held at once.
ROWS = 512


def _unit(width: int):
    """Vectors scaled to length 1, as bytes, with a fingerprint of label and vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, prints = [], []
            for label, vector in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if vector is None:
                    units.append(None)
                    prints.append(None)
                    continue
                unit = np.zeros(width)
                unit[:len(vector)] = vector
                unit /= np.abs(unit).max()  # so that squares neither vanish nor overflow
                unit = unit / np.sqrt(unit @ unit) + 0.0  # no negative zeros
                units.append(unit.tobytes())
                prints.append(xxhash.xxh3_128_digest(label.to_bytes(8, "little", signed=True) + units[-1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(prints, pa.binary()), pa.array(units, pa.binary())],
                ["vec_id", "label", "print", "vector"])
    return run


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist())).reshape(len(column), -1)


def _buckets(width: int, distance: float, tables: int):
    """The bucket of every vector in each of the first ``tables`` tables."""
    draw = np.random.default_rng(20_260_101)
    directions = draw.normal(size=(TABLES, width, PROJECTIONS))[:tables].transpose(1, 0, 2).reshape(width, -1)
    shift = draw.uniform(size=(TABLES, PROJECTIONS))[:tables].ravel()
    factors = arrays.mix(np.arange(1, tables * PROJECTIONS + 1, dtype=np.uint64)).reshape(tables, PROJECTIONS) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                steps = np.floor(_matrix(part.column(2)) @ directions / (STEP * distance) + shift).astype(np.int64)
                keys = (steps.view(np.uint64).reshape(-1, tables, PROJECTIONS) * factors).sum(2)
                keys = arrays.mix(keys + arrays.mix(part.column(1).to_numpy().view(np.uint64))[:, None])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(part.column(0).to_numpy(), tables)), pa.array(keys.view(np.int64).ravel())], ["node", "bucket"])
    return run


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole runs of rows with the same first column from sorted batches."""
    held = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        cuts = np.flatnonzero(np.r_[len(keys) > 0, keys[1:] != keys[:-1]])
        for at, end in zip(cuts, [*cuts[1:], len(keys)], strict=True):
            if held and held[0].column(0)[0].as_py() != keys[at]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(at, end - at))
    if held:
        yield pa.Table.from_batches(held)


def _chained(least: float):
    """Links that connect what is alike within each cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            vectors, nodes, labels = _matrix(cell["vector"]), cell["node"].to_numpy(), cell["label"].to_numpy()
            links = np.array(list(spanning(len(nodes), lambda i, rest, v=vectors, k=labels: (v[rest] @ v[i] >= least) & (k[rest] == k[i]))),
                             dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[links[:, 0]]), pa.array(nodes[links[:, 1]])], ["a", "b"])
    return run


def _compared(least: float, count: bool):
    """Compares the asking rows of each cell with all others in it.

    Gives the number of vectors linked with each, or one link to each part.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            asks = cell["asks"].to_numpy()
            vectors, nodes, labels, values = _matrix(cell["vector"]), *(cell[x].to_numpy() for x in ("node", "label", "value"))
            left, right = np.flatnonzero(asks), np.flatnonzero(~asks)
            for at in range(0, len(left), ROWS):
                rows = left[at:at + ROWS]
                near = (vectors[rows] @ vectors[right].T >= least) & (labels[rows][:, None] == labels[right])
                near &= nodes[rows][:, None] != nodes[right]
                if count:
                    result = nodes[rows], near @ values[right]
                else:
                    one, other = np.nonzero(near & (values[rows][:, None] != values[right]))
                    _, first = np.unique(np.stack([one, values[right[other]]]), axis=1, return_index=True)
                    result = nodes[rows[one[first]]], nodes[right[other[first]]]
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in result], ["a", "b"])
    return run


def _share(divisor: Column) -> Column:
    return F.pmod(F.xxhash64("node", F.lit("share")), divisor)


def _pairs_of_shares(rows: DataFrame, share_rows: int) -> DataFrame:
    """Deals rows to cells so that every asking row of a group meets every row of it.

    ``rows`` has the columns key (the group), node, value, asks, and n and asking:
    how many rows and asking rows the group has.
    """
    every, asking = (F.ceil(F.col(x) / share_rows).cast("long") for x in ("n", "asking"))
    ask = rows.where("asks").withColumn("i", _share(asking)).withColumn("j", F.explode(F.sequence(F.lit(1).cast("long"), every)))
    rest = (rows.withColumn("asks", F.lit(False)).withColumn("j", _share(every) + 1)
            .withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), asking - 1))))
    return ask.unionByName(rest).select(F.xxhash64("key", "i", "j").alias("cell"), "node", "value", "asks")


def near_duplicates(vectors: DataFrame, least: float = 0.98, share_rows: int = SHARE_ROWS) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    ``vectors`` has the columns vec_id, label (a whole number) and embedding.
    ``n_links`` is the number of other vectors of the label with a cosine of
    ``least`` or more, ``component_id`` the smallest id of the group.  ``share_rows``
    changes only how the work is dealt out.
    """
    filled = F.col("label").isNotNull() & usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    rows = (vectors.where("vec_id is not null")
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    F.when(filled, F.transform("embedding", lambda x: x.cast("double"))).alias("vector")).distinct())
    rows = stored(rows, "vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    rows = stored(rows.mapInArrow(_unit(max(width, 1)), "vec_id long, label long, print binary, vector binary"), "unit-vectors")
    classes = stored(rows.where("print is not null").groupBy("print").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.first("label").alias("label"), F.first("vector").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id()), "vector-classes")

    def hashed(tables: int) -> DataFrame:
        return classes.select("node", "label", "vector").mapInArrow(
            _buckets(width, math.sqrt(2 - 2 * least), tables), "node long, bucket long")

    def compared(cells: DataFrame, work) -> DataFrame:
        return (cells.join(classes.select("node", "label", "vector"), "node").select("cell", *cells.drop("cell").columns, "label", "vector")
                .repartition("cell").sortWithinPartitions("cell").mapInArrow(work, "a long, b long"))

    first = hashed(FIRST_TABLES)
    crowded = first.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    cells = first.join(crowded, "bucket").select(
        F.xxhash64("bucket", F.pmod(F.xxhash64("node", "bucket"), F.ceil(F.col("n") / share_rows).cast("long"))).alias("cell"), "node")
    chained = stored(compared(cells, _chained(least)), "first-links")

    placed = (hashed(TABLES).join(components(chained).select("node", "root"), "node", "left")
              .select("node", "bucket", F.coalesce("root", "node").alias("value")))
    mixed = placed.groupBy("bucket").agg(F.min("value").alias("low"), F.max("value").alias("high")).where("low <> high").select("bucket")
    placed = stored(placed.join(mixed, "bucket"), "open-buckets")
    # Only vectors outside a bucket's largest group ask, so that group is never compared with itself.
    sizes = (placed.groupBy("bucket", "value").agg(F.count("*").alias("n")).groupBy("bucket")
             .agg(F.sum("n").alias("n"), F.max(F.struct("n", "value")).alias("largest")))
    asked = placed.join(sizes, "bucket").select(
        F.col("bucket").alias("key"), "node", "value", (F.col("value") != F.col("largest.value")).alias("asks"), "n",
        (F.col("n") - F.col("largest.n")).alias("asking"))
    joined = stored(compared(_pairs_of_shares(asked, share_rows), _compared(least, count=False)), "links")

    groups = components(chained.unionByName(joined))
    groups = stored(groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())
                    .join(classes.select("node", "copies", "first_id"), "node"), "groups")
    sizes = groups.groupBy("root").agg(F.count("*").alias("n"), F.min("first_id").alias("component_id"))
    members = groups.join(sizes, "root")
    every = members.select(F.col("root").alias("key"), "node", F.col("copies").alias("value"), F.lit(True).alias("asks"), "n",
                           F.col("n").alias("asking"))
    links = compared(_pairs_of_shares(every, share_rows), _compared(least, count=True)).groupBy(F.col("a").alias("node")).agg(F.sum("b").alias("links"))
    named = (classes.select("print", "node", "copies", "first_id").join(members.select("node", "component_id"), "node", "left")
             .join(links, "node", "left")
             .select("print", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component_id", "first_id").alias("component_id")))
    return (rows.select("vec_id", "print").join(named, "print", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
