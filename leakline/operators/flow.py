"""Reaching definitions and taint propagation.

Within a file, a read sees the latest earlier write of its name.  That is
a strict as-of join, computed with one window per (file, name): reads and
writes are sorted by statement, reads before writes of the same
statement, and each read takes the last write seen so far.  No pairs of
reads and writes are ever formed.

Every edge points forward, so each file is a DAG whose statements are
already in topological order.  Propagation therefore needs no iteration
over the corpus: one shuffle hash-partitions seeds and edges by file and
sorts them by statement, and each task walks its files once, in linear
time, carrying every (policy, tag) forward along live edges.  A file is
the unit of work, so no task holds more than one file's state at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reaching_links(reads: DataFrame, defs: DataFrame, key: str = "file_id") -> DataFrame:
    """For each read ``(key, seq, ref, var)``, the latest write of ``var``
    in an earlier statement: ``key, dst_seq, ref, src_seq``, and ``dead_in``
    if the reads have it.  Reads with no earlier write give no row."""
    masks = [name for name in reads.columns if name == "dead_in"]
    events = reads.select(key, "var", "seq", "ref", F.lit(0).alias("is_def"),
                          F.lit(None).cast("int").alias("def_seq"), *masks).unionByName(
        defs.select(key, "var", "seq", F.lit(None).cast("int").alias("ref"),
                    F.lit(1).alias("is_def"), F.col("seq").alias("def_seq")), allowMissingColumns=True)
    upto = (Window.partitionBy(key, "var").orderBy("seq", "is_def")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    linked = events.withColumn("src_seq", F.last("def_seq", ignorenulls=True).over(upto))
    return linked.filter((F.col("is_def") == 0) & F.col("src_seq").isNotNull()).select(
        key, F.col("seq").alias("dst_seq"), "ref", "src_seq", *masks)


def masked_links(links: DataFrame, masked: DataFrame, key: str = "file_id") -> DataFrame:
    """One edge for each linked read: ``key, src_seq, dst_seq`` with
    ``dead_in``, the policies under which the read is inside a source call
    and carries nothing.

    Links that come with ``dead_in`` need no join.  Otherwise masked reads
    are rare, so that side of the join is small."""
    if "dead_in" in links.columns:
        return links.select(key, "src_seq", "dst_seq", "dead_in")
    per_read = masked.withColumnRenamed("seq", "dst_seq").groupBy(key, "dst_seq", "ref").agg(
        F.collect_set("policy_id").alias("masked_in"))
    return links.join(per_read, [key, "dst_seq", "ref"], "left").select(
        key, "src_seq", "dst_seq", F.coalesce("masked_in", F.array().cast("array<string>")).alias("dead_in"))


def policy_edges(links: DataFrame, masked: DataFrame, key: str = "file_id") -> DataFrame:
    """Distinct edges ``key, src_seq, dst_seq`` with ``dead_in``: the
    policies under which every read behind the edge is inside a source
    call, so the edge carries nothing there.

    One aggregation per edge intersects the sets of its reads, which are few
    (the reads of one name in one statement)."""
    per_edge = masked_links(links, masked, key).groupBy(key, "src_seq", "dst_seq").agg(F.collect_list("dead_in").alias("sets"))
    dead = F.aggregate(F.col("sets"), F.col("sets")[0], lambda acc, x: F.array_intersect(acc, x))
    return per_edge.select(key, "src_seq", "dst_seq", dead.alias("dead_in"))


def edges_for(edges: DataFrame, policy_id: str, key: str = "file_id") -> DataFrame:
    """The edges live under one policy: ``key, src_seq, dst_seq``."""
    return edges.filter(~F.array_contains("dead_in", policy_id)).select(key, "src_seq", "dst_seq")


#: Stands for the missing origin of a row that holds a seed.
_SEED = -1


def _walk_files(batches, key, with_origins):
    """Fold each file's seeds and edges in seq order (rows arrive grouped by
    file and sorted by seq).  Emits one row per (policy, statement, tag)
    with the fewest hops, or with the seeded statements it came from.

    Almost every row is an edge that is live in all policies, so only its two
    statements become Python values.  (policy, tag) pairs are numbered."""
    numbers, out = {}, _Tainted()
    policy_of: list[str] = []
    unit, state, node, cand, done = None, {}, _SEED, {}, set()
    for batch in batches:
        keys, src, dead_in = (batch.column(name) for name in (key, "src", "dead_in"))
        out.key_type = keys.type
        seqs, srcs = batch.column("seq").to_numpy().tolist(), src.fill_null(_SEED).to_numpy().tolist()
        seeds = zip(*(batch.column(name).filter(src.is_null()).to_pylist() for name in ("policy_id", "tag")))
        masked = pc.greater(pc.list_value_length(dead_in), 0).fill_null(False)
        dead_at = dict(zip(np.flatnonzero(masked).tolist(), dead_in.filter(masked).to_pylist()))
        cuts = [*np.flatnonzero(_first_of_run(keys)).tolist(), len(keys)]
        for low, high in zip(cuts, cuts[1:]):
            own = keys[low].as_py()
            if own != unit:
                if own in done:
                    raise RuntimeError(f"rows of unit {own} arrived in two runs; the propagation would be partial")
                if cand:
                    state[node] = cand
                out.add(unit, state)
                done.add(unit)
                unit, state, node, cand = own, {}, _SEED, {}
            for row, seq, origin in zip(range(low, high), seqs[low:high], srcs[low:high]):
                if seq != node:
                    if seq < node:
                        raise RuntimeError(f"rows of unit {unit} arrived out of statement order; "
                                           "the propagation would be partial")
                    if cand:
                        state[node] = cand
                        cand = {}
                    node = seq
                if origin == _SEED:
                    seed = next(seeds)
                    pair = numbers.setdefault(seed, len(numbers))
                    if pair == len(policy_of):
                        policy_of.append(seed[0])
                    if with_origins:
                        cand.setdefault(pair, set()).add(seq)
                    else:
                        cand[pair] = 0
                    continue
                before = state.get(origin)
                if not before:
                    continue
                dead = dead_at.get(row, ())
                for pair, value in before.items():
                    if dead and policy_of[pair] in dead:
                        continue
                    if with_origins:
                        cand.setdefault(pair, set()).update(value)
                    elif cand.get(pair, value + 2) > value + 1:
                        cand[pair] = value + 1
        if len(out.values) > 50_000:
            yield out.batch(numbers, with_origins)
            out = _Tainted(out.key_type)
    if cand:
        state[node] = cand
    out.add(unit, state)
    if out.values:
        yield out.batch(numbers, with_origins)


def _first_of_run(keys: pa.Array) -> np.ndarray:
    """Whether each key differs from the one before it."""
    first = np.ones(len(keys), dtype=bool)
    if len(keys) > 1:
        first[1:] = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
    return first


class _Tainted:
    """Tags of finished files, held in columns: a key once per file and a
    statement once for all its tags."""

    def __init__(self, key_type: pa.DataType | None = None):
        self.key_type = key_type
        self.units, self.unit_sizes, self.seqs, self.seq_sizes, self.pairs, self.values = [], [], [], [], [], []

    def add(self, unit, state: dict) -> None:
        before = len(self.values)
        for seq, entries in state.items():
            self.seqs.append(seq)
            self.seq_sizes.append(len(entries))
            self.pairs.extend(entries)
            self.values.extend(entries.values())
        if len(self.values) > before:
            self.units.append(unit)
            self.unit_sizes.append(len(self.values) - before)

    def batch(self, numbers: dict, with_origins: bool) -> pa.RecordBatch:
        pairs = pa.array(self.pairs, pa.int32())
        policies, tags = (pa.array([pair[i] for pair in numbers], pa.string()).take(pairs) for i in (0, 1))
        units = pa.array(self.units, self.key_type).take(pa.array(np.repeat(np.arange(len(self.units)), self.unit_sizes)))
        values = (pa.array([sorted(v) for v in self.values], pa.list_(pa.int32())) if with_origins
                  else pa.array(self.values, pa.int32()))
        return pa.RecordBatch.from_arrays(
            [policies, units, pa.array(np.repeat(np.array(self.seqs, dtype=np.int32), self.seq_sizes)), tags, values],
            names=["policy_id", "key", "seq", "tag", "value"])


def _fold(seeds: DataFrame, edges: DataFrame, key: str, with_origins: bool) -> DataFrame:
    from functools import partial

    from pyspark.sql import types as T

    from leakline.session import ship_package, shuffle_partitions

    spark = seeds.sparkSession
    ship_package(spark)
    rows = seeds.select(key, "seq", "policy_id", "tag", F.lit(None).cast("int").alias("src"),
                        F.lit(None).cast("array<string>").alias("dead_in")).unionByName(
        edges.select(key, F.col("dst_seq").alias("seq"), F.lit(None).cast("string").alias("policy_id"),
                     F.lit(None).cast("string").alias("tag"), F.col("src_seq").alias("src"), "dead_in"))
    ordered = rows.repartition(shuffle_partitions(spark), key).sortWithinPartitions(key, "seq")
    value = T.ArrayType(T.IntegerType()) if with_origins else T.IntegerType()
    schema = T.StructType([T.StructField("policy_id", T.StringType()),
                           T.StructField("key", seeds.schema[key].dataType),
                           T.StructField("seq", T.IntegerType()), T.StructField("tag", T.StringType()),
                           T.StructField("value", value)])
    out = ordered.mapInArrow(partial(_walk_files, key=key, with_origins=with_origins), schema)
    return out.withColumnRenamed("key", key)


def propagate(seeds: DataFrame, edges: DataFrame, key: str = "file_id") -> DataFrame:
    """Every tag each statement carries, per policy, with its hop count:
    ``policy_id, key, seq, tag, hops``.

    A statement carries a tag if it seeds it or a live edge leads to it
    from a statement carrying it; ``hops`` is the fewest edges from a seed
    of that tag (0 where seeded).  Edges may repeat: one that is live in any
    of its rows carries the tag.  Because every edge points to a later
    statement, one pass over each file's rows in seq order reaches the
    fixpoint: the result never depends on a round count and chains of any
    length are complete.
    """
    return _fold(seeds, edges, key, False).withColumnRenamed("value", "hops")


def provenance(seeds: DataFrame, edges: DataFrame, key: str = "file_id") -> DataFrame:
    """For every tainted statement and tag, the seeded statements it came
    from: ``policy_id, key, seq, tag, origins`` (sorted seqs)."""
    return _fold(seeds, edges, key, True).withColumnRenamed("value", "origins")
