"""Calls that a leak cannot avoid.

A call that cleans its arguments stops every value that passes through it.  So it
removes a tag from a finding if all ways of that tag from its sources to the sink
lead through calls of that name.  Along one way the names add up; where several
ways meet, only the names common to all of them remain.  As every edge of a file
points to a later statement, one walk over its statements in order finds these sets
for all names at once, without trying any name on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakline.operators import matching
from leakline.session import ship_package, shuffle_partitions


def unavoidable_calls(findings: DataFrame, refs: DataFrame, links: DataFrame, masked: DataFrame, rules: DataFrame,
                      key: str = "file_id", small: bool | None = None) -> DataFrame:
    """For each finding, the names that every way of all its tags, or of only some of them, passes through.

    All inputs belong to one policy.  Columns: ``key, seq, removing, reducing``.
    Only files with findings are looked at.
    """
    spark = findings.sparkSession
    ship_package(spark)
    no_names = F.array().cast("array<string>")
    masked = masked.select(key, "seq", "ref")
    own = refs.join(findings.select(key).distinct(), key, "left_semi").select(key, "seq", "ref", "name", "carrying", "inside")
    live = own.where("carrying").join(masked, [key, "seq", "ref"], "left_anti")
    sources = matching.checked_broadcast(matching.source_rules(rules).select("name", "tags"), small)
    seeds = live.join(sources, "name").select(
        key, "seq", F.lit(False).alias("is_sink"), F.explode("tags").alias("tag"), F.lit(None).cast("int").alias("src"), "inside")
    steps = links.withColumnRenamed("dst_seq", "seq").join(masked, [key, "seq", "ref"], "left_anti")
    steps = (steps.join(findings.select(key).distinct(), key, "left_semi").join(live.select(key, "seq", "ref", "inside"), [key, "seq", "ref"], "left")
             .select(key, "seq", F.lit(False).alias("is_sink"), F.lit(None).cast("string").alias("tag"), F.col("src_seq").alias("src"),
                     F.coalesce("inside", no_names).alias("inside")))
    sinks = findings.select(key, "seq", F.lit(True).alias("is_sink"), F.lit(None).cast("string").alias("tag"),
                            F.lit(None).cast("int").alias("src"), no_names.alias("inside"))
    ordered = (seeds.unionByName(steps).unionByName(sinks).repartition(shuffle_partitions(spark), key)
               .sortWithinPartitions(key, "seq", "is_sink"))
    unit = refs.schema[key].dataType.simpleString()
    return ordered.mapInArrow(_walk, f"{key} {unit}, seq int, removing array<string>, reducing array<string>")


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follows each file's tags from statement to statement; a set of names is a number with one bit for each."""
    unit, numbers, names, reached = None, {}, [], {}
    for batch in batches:
        found = []
        for key, seq, is_sink, tag, src, inside in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != unit:
                unit, numbers, names, reached = key, {}, [], {}
            if is_sink:
                ways = list(reached.get(seq, {}).values())
                every, some = ways[0], 0
                for way in ways:
                    every, some = every & way, some | way
                found.append((key, seq, _named(every, names), _named(some & ~every, names)))
                continue
            passed = 0
            for name in inside:
                if name not in numbers:
                    numbers[name] = len(names)
                    names.append(name)
                passed |= 1 << numbers[name]
            here = reached.setdefault(seq, {})
            for each, before in ({tag: 0} if src is None else reached.get(src, {})).items():
                way = before | passed
                here[each] = here[each] & way if each in here else way
        columns = zip(*found, strict=True) if found else [[]] * 4
        kinds = [batch.schema.types[0], pa.int32(), pa.list_(pa.string()), pa.list_(pa.string())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                         [batch.schema.names[0], "seq", "removing", "reducing"])


def _named(bits: int, names: list[str]) -> list[str]:
    found = []
    while bits:
        lowest = bits & -bits
        found.append(names[lowest.bit_length() - 1])
        bits ^= lowest
    return found


def sanitizer_candidates(calls: DataFrame, key: str = "file_id") -> DataFrame:
    """How much each name would achieve as a sanitizer: ``name, n_removed, n_reduced, n_files``."""
    def one(column: str, removed: int) -> DataFrame:
        return calls.select(key, F.explode(column).alias("name"), F.lit(removed).alias("removed"))

    per_file = (one("removing", 1).unionByName(one("reducing", 0)).groupBy("name", key)
                .agg(F.sum("removed").alias("removed"), F.count("*").alias("n")))
    return per_file.groupBy("name").agg(F.sum("removed").alias("n_removed"), F.sum(F.col("n") - F.col("removed")).alias("n_reduced"),
                                        F.count("*").alias("n_files"))
