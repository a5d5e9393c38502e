"""Groups of near-duplicate documents by an LSH forest and exact confirmation.

A document's set holds its distinct shingles of five consecutive words.  Two
documents are linked if their sets' Jaccard similarity reaches a threshold,
and a group is what links connect.

1. One pass over the texts gives every document its set size, a fingerprint of
   the whole set and a MinHash signature.  Equal sets become one class, so
   copies cost nothing later.
2. Each tree of the forest reads the signature from another place on.  Classes
   with a common prefix there form a region.  Signatures that agree well enough
   chain the classes of a region into loose groups.  A region too large for
   comparing them joins one loose group as a whole.
3. The full sets of each loose group meet in one task and are compared
   exactly.
4. Groups too large for that first meet in blocks of every tree's order, which
   links most of what is alike.  A join on each set's rarest shingles then finds
   every link between classes that are not connected yet: sets that are similar
   enough must share one of these.

Documents without words have an empty set and are linked with nothing; those
with fewer than five words have one shingle.  Null texts read as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakline.llm import arrays
from leakline.llm.components import components, spanning
from leakline.llm.tables import stored

SHINGLE_WORDS = 5
TREES = 16
PREFIX = 4
HASHES = TREES * PREFIX
#: Most classes compared with each other in one task, and most of their shingles.
BLOCK_ROWS = 4096
BLOCK_SHINGLES = 4_000_000
#: How far a signature's estimate may lie below the threshold.
SLACK = 0.25
#: Counters that estimate how common a shingle is.
COUNTERS = 1 << 20
#: Loose groups up to so many classes are broadcast to the texts, larger ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

_FACTORS = arrays.mix(np.arange(1, HASHES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_PLACE = arrays.mix(np.arange(100, 100 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each document's sorted distinct shingle hashes."""
    for _, data, offsets in arrays.byte_slices(column):
        starts, ends, first = arrays.word_spans(arrays.SPACED_WORD[data], offsets)
        words = arrays.span_hashes(arrays.LOWER_BYTE_VALUES[data], starts, ends)
        rolled = np.zeros(len(words), dtype=np.uint64)
        for k in range(min(SHINGLE_WORDS, len(words))):
            rolled[:len(words) - k] += words[k:] * _PLACE[k]
        for low, high in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if high - low >= SHINGLE_WORDS:
                yield np.unique(rolled[low:high - SHINGLE_WORDS + 1])
            elif high > low:
                short = words[low:high] * _PLACE[:high - low]
                yield arrays.mix(short.sum(keepdims=True, dtype=np.uint64) + np.uint64(high - low))
            else:
                yield words[:0]


def signature(shingles: np.ndarray) -> bytes:
    """One byte for each of ``HASHES`` smallest hash values of a set."""
    low = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    small = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    for at in range(0, len(small), 4096):
        np.minimum(low, (small[at:at + 4096, None] * _FACTORS).min(0), out=low)
    return arrays.mix(low.astype(np.uint64)).astype(np.uint8).tobytes()


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        arrays.release_memory()
        sizes, prints, signs = [], [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            prints.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            signs.append(signature(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(signs, pa.binary())],
            ["doc_id", "n_shingles", "fingerprint", "signature"])


def _edges(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def _runs(batches: Iterator[pa.RecordBatch], key: Callable[[pa.RecordBatch], np.ndarray],
          full: Callable[[pa.RecordBatch], int]) -> Iterator[pa.RecordBatch]:
    """Whole runs of rows with the same key from sorted batches.

    Runs of one row are left out.  ``full`` tells how many leading rows of a
    long run to give out before it has ended, or 0 for not yet.
    """
    held = None
    for batch in batches:
        table = batch if held is None else pa.concat_batches([held, batch])
        keys = key(table)
        cuts = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1]
        for at, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            if end - at > 1:
                yield from _pieces(table.slice(at, end - at), full)
        held = table.slice(int(cuts[-1]))
        while size := full(held):
            yield held.slice(0, size)
            held = held.slice(size)
    if held is not None and len(held) > 1:
        yield from _pieces(held, full)


def _pieces(run: pa.RecordBatch, full: Callable[[pa.RecordBatch], int]) -> Iterator[pa.RecordBatch]:
    while size := full(run):
        yield run.slice(0, size)
        run = run.slice(size)
    if len(run) > 1:
        yield run


def _bytes_of(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, width)


def _prefixes(table: pa.RecordBatch) -> np.ndarray:
    """The tree's number and the first bytes of its order, as one number a row."""
    head = _bytes_of(table.column(0), HASHES + 1)[:, :PREFIX + 1].astype(np.int64)
    return head @ (256 ** np.arange(PREFIX + 1))


def _candidates(least: float):
    """Chains rows of one region whose signatures agree in a share of ``least``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        for region in _runs(batches, _prefixes, lambda run: 0):
            rows, ids = _bytes_of(region.column(0), HASHES + 1)[:, 1:], region.column(1).to_pylist()
            found += [(ids[i], ids[j]) for i, j in spanning(
                len(ids), lambda i, rest, rows=rows: (rows[rest] == rows[i]).sum(1) >= least * HASHES)]
            if len(found) > 50_000:
                yield _edges(found)
                found = []
        yield _edges(found)
    return run


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        arrays.release_memory()
        sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(2))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sets], ["root", "doc_id", "shingles"])


def _confirmed(percent: int, block_rows: int, block_shingles: int):
    """Links whose full sets reach the similarity, within blocks of one group."""
    def full(run: pa.RecordBatch) -> int:
        size = np.cumsum(pc.binary_length(run.column(2)).to_numpy()) // 8
        end = min(int(np.searchsorted(size, block_shingles)) + 1, block_rows)
        return end if end < len(run) else 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        arrays.release_memory()
        for block in _runs(batches, lambda t: t.column(0).to_numpy(), full):
            ids = block.column(1).to_pylist()
            sets = block.column(2).to_pylist()
            sizes = np.array([len(s) // 8 for s in sets])
            starts = np.cumsum(sizes) - sizes
            _, number = np.unique(np.frombuffer(b"".join(sets), dtype=np.uint64), return_inverse=True)
            marked = np.zeros(int(number.max()) + 1, dtype=np.int64)

            def alike(i: int, rest: np.ndarray) -> np.ndarray:
                own = number[starts[i]:starts[i] + sizes[i]]
                marked[own] = 1
                common = np.add.reduceat(marked[number], starts)[rest]
                marked[own] = 0
                return 100 * common >= percent * (sizes[i] + sizes[rest] - common)

            found += [(ids[i], ids[j]) for i, j in spanning(len(ids), alike)]
            if len(found) > 50_000:
                yield _edges(found)
                found = []
        yield _edges(found)
    return run


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles fall to each counter."""
    total = np.zeros(COUNTERS, dtype=np.int64)
    for batch in batches:
        for shingles in batch.column(0).to_pylist():
            np.add.at(total, _counter(np.frombuffer(shingles, dtype=np.uint64)), 1)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(COUNTERS)).astype(np.int64)


def _rarest(percent: int, common: np.ndarray):
    """The rarest shingles of each set, with their places in the order of rarity.

    They are so many that the others are too few for the similarity.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                shingles = np.frombuffer(data, dtype=np.uint64)
                size = len(shingles)
                least = -(-percent * size // 100)
                first = shingles[np.lexsort((shingles, common[_counter(shingles)]))[:size - least + 1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(first.view(np.int64)), *(pa.array(np.full(len(first), x)) for x in (doc_id, size)), pa.array(np.arange(len(first)))],
                    ["shingle", "doc_id", "size", "place"])
    return run


def _similar(percent: int):
    """The pairs whose full sets reach the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for a, b, *sets in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                one, other = (np.frombuffer(x, dtype=np.uint64) for x in sets)
                common = len(np.intersect1d(one, other, assume_unique=True))
                if 100 * common >= percent * (len(one) + len(other) - common):
                    found.append((a, b))
            yield _edges(found)
    return run


def _links_between(sets: DataFrame, known: DataFrame, percent: int, block_rows: int) -> DataFrame:
    """All links of ``sets`` between documents that the ``known`` links do not connect."""
    counted = (sets.select("shingles").mapInArrow(_common, "counter long, n long")
               .groupBy("counter").agg(F.sum("n").alias("n")).toArrow())
    common = np.zeros(COUNTERS, dtype=np.int64)
    common[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    rare = (sets.select("doc_id", "shingles")
            .mapInArrow(_rarest(percent, common), "shingle long, doc_id long, size long, place long")
            .join(components(known).select(F.col("node").alias("doc_id"), F.col("root").alias("part")), "doc_id", "left")
            .withColumn("part", F.coalesce("part", "doc_id")))
    rare = stored(rare, "rare-shingles")
    # One side of every pair is outside the shingle's largest part.  So a large part is never paired with itself.
    keys = (rare.groupBy("shingle", "part").agg(F.count("*").alias("n"))
            .groupBy("shingle").agg(F.max_by("part", F.struct("n", "part")).alias("largest"), F.count("*").alias("parts"),
                                    F.ceil(F.sum("n") / block_rows).cast("int").alias("shares"))
            .where("parts > 1").drop("parts"))
    shared = rare.join(keys, "shingle")
    outside = shared.where("part <> largest").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    every = shared.withColumn("share", F.pmod(F.xxhash64("doc_id"), "shares").cast("int"))
    # From a common shingle on, the sets have at most the rest of the shorter one in common.
    enough = F.expr(f"least(a.size - a.place, b.size - b.place) * {100 + percent} >= {percent} * (a.size + b.size)")
    pairs = stored(
        outside.alias("a").join(every.alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.share") == F.col("b.share"))
                                & (F.col("a.part") != F.col("b.part")) & enough)
        .select(F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b")).distinct(), "pairs")
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("one")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("other")), "b")
            .select("a", "b", "one", "other").mapInArrow(_similar(percent), "a long, b long"))


def _orders(classes: DataFrame) -> DataFrame:
    """Each class once for every tree, with the tree's number and its order of the signature."""
    turned = [F.concat(F.lit(bytes([t])), F.expr(f"substring(signature, {t * PREFIX + 1}, {HASHES})"),
                       F.expr(f"substring(signature, 1, {t * PREFIX})")) for t in range(TREES)]
    return classes.withColumn("place", F.explode(F.array(*turned)))


def near_duplicates(docs: DataFrame, percent: int = 80, block_rows: int = BLOCK_ROWS,
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id of the group; that document is the
    one kept.  ``percent`` is the least similarity of linked documents.  The
    limits of a block change only how the work is dealt out.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    described = stored(texts.mapInArrow(
        _described, "doc_id long, n_shingles long, fingerprint binary, signature binary"), "signatures")
    filled = described.where("fingerprint is not null")
    classes = stored(filled.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n_shingles"), F.max("signature").alias("signature")), "classes")

    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = _orders(classes.select("first_id", "signature")).select(
        "place", "first_id", F.expr(f"substring(place, 1, {PREFIX + 1})").alias("region"))
    crowded = stored(ordered.groupBy("region").agg(F.count("*").alias("n"), F.min("first_id").alias("low"))
                     .where(F.col("n") > block_rows).select("region", "low"), "crowded-regions")
    chained = (ordered.join(crowded, "region", "left_anti").repartition(width, "region").sortWithinPartitions("region")
               .select("place", "first_id").mapInArrow(_candidates(percent / 100 - SLACK), "a long, b long"))
    loose = components(chained.unionByName(
        ordered.join(crowded, "region").select(F.col("first_id").alias("a"), F.col("low").alias("b"))))
    members = loose.unionByName(loose.select(F.col("root").alias("node"), "root").distinct())
    members = stored(members.join(classes.withColumnRenamed("first_id", "node"), "node"), "members")
    sizes = members.groupBy("root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
    large = sizes.where((F.col("n") > block_rows) | (F.col("total") > block_shingles)).select("root")

    def sets_of(rows: DataFrame) -> DataFrame:
        if members.count() <= BROADCAST_ROWS:
            rows = F.broadcast(rows)
        return texts.join(rows, texts.doc_id == rows.node).select("root", "doc_id", "text").mapInArrow(
            _with_sets, "root long, doc_id long, shingles binary")

    confirm = _confirmed(percent, block_rows, block_shingles)
    links = (sets_of(members.join(large, "root", "left_anti").select("node", "root"))
             .repartition("root").sortWithinPartitions("root").mapInArrow(confirm, "a long, b long"))
    if not large.isEmpty():
        crowd = members.join(large, "root")
        sets = stored(sets_of(crowd.select("node", "root")), "large-groups")
        placed = (_orders(crowd.select("node", "signature")).join(sets, F.col("node") == sets.doc_id)
                  .select("root", "doc_id", "shingles", "place"))
        near = stored(
            placed.repartitionByRange(width, "root", "place", "doc_id").sortWithinPartitions("root", "place", "doc_id")
            .select("root", "doc_id", "shingles").mapInArrow(confirm, "a long, b long"), "block-links")
        links = links.unionByName(near).unionByName(_links_between(sets, near, percent, block_rows))
    groups = components(links)

    named = (classes.select("fingerprint", "first_id").join(groups, F.col("first_id") == F.col("node"), "left")
             .select("fingerprint", F.coalesce("root", "first_id").alias("component_id")))
    alone = described.where("fingerprint is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (filled.join(named, "fingerprint").select("doc_id", "n_shingles", "component_id").unionByName(alone)
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
