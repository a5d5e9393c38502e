"""Source trees as a files table.

Spark's file sources skip names that start with ``_`` or ``.``, so they
would silently lose ``__init__.py`` and dot-named files, and they drop
empty files.  A tree is therefore read in two distributed steps:

1. ``tree_manifest`` lists the tree.  Executors walk it in rounds and emit
   one row per regular file.
2. ``read_manifest`` reads each listed file on an executor, decodes it as
   UTF-8 (undecodable bytes make the file unreadable: null content) and
   gives it a deterministic id from a hash of its path.  Id collisions
   fail the job rather than merge two files.

Both steps work on any file system that executors see at the same path
(local disks in local mode, shared mounts on a cluster).
"""

from __future__ import annotations

import os
from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakline.functions.text import text_mode
from leakline.session import fresh_folder, ship_package

# Entries one task lists before it hands on the folders that are left.
WALKED_ENTRIES = 10_000


class DuplicateFileId(ValueError):
    """Two different paths hashed to the same file id."""


def _walk(batches, root):
    """Files below each given folder, breadth first.  After ``WALKED_ENTRIES``
    entries the folders not yet entered are given back for others to walk."""
    for batch in batches:
        for start in batch.column("path").to_pylist():
            files, folders, seen = [], deque([start]), 0
            while folders and seen < WALKED_ENTRIES:
                folder = folders.popleft()
                with os.scandir(os.path.join(root, folder)) as entries:
                    for entry in entries:
                        seen += 1
                        path = f"{folder}/{entry.name}" if folder else entry.name
                        if entry.is_dir(follow_symlinks=False):
                            folders.append(path)
                        elif entry.is_file():
                            files.append(path)
            yield pa.RecordBatch.from_arrays(
                [pa.array([*files, *folders], pa.string()), pa.array([False] * len(files) + [True] * len(folders), pa.bool_())],
                names=["path", "is_folder"])


def tree_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One row per regular file under ``root``: its path relative to it.

    The tree is walked in rounds.  Folders that a task leaves over are dealt
    to all tasks of the next round, so one huge folder is spread as well."""
    ship_package(spark)
    rounds = []
    folders = spark.createDataFrame([("",)], "path string")
    while not folders.isEmpty():
        rounds.append(fresh_folder(spark, "tree-manifest"))
        folders.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
            lambda it: _walk(it, root), "path string, is_folder boolean").write.parquet(rounds[-1])
        folders = spark.read.parquet(rounds[-1]).where("is_folder").select("path")
    return spark.read.parquet(*rounds).where("not is_folder").select("path")


def _read(batches, root):
    for batch in batches:
        texts = []
        for path in batch.column("path").to_pylist():
            try:
                with open(os.path.join(root, path), "rb") as handle:
                    texts.append(handle.read().decode("utf-8"))
            except (OSError, UnicodeDecodeError):
                texts.append(None)
        yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(texts, pa.string())],
                                         names=["path", "content"])


def read_manifest(spark: SparkSession, root: str, manifest: DataFrame, repo_id: int | None = None) -> DataFrame:
    """The files of a manifest as ``file_id, repo_id, path, content``.

    ``content`` keeps a byte-order mark and has text-mode newlines; it is
    null when the file cannot be read or is not UTF-8.
    """
    ship_package(spark)
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("content", T.StringType())])
    paths = manifest.select("path").distinct()
    read = paths.mapInArrow(lambda it: _read(it, root), schema)
    files = read.select(
        F.xxhash64("path").alias("file_id"), F.lit(repo_id).cast("bigint").alias("repo_id"), "path",
        text_mode(F.col("content")).alias("content"))
    clashes = paths.groupBy(F.xxhash64("path").alias("file_id")).count().filter("count > 1").limit(1).collect()
    if clashes:
        raise DuplicateFileId(f"file id {clashes[0].file_id} is shared by several paths")
    return files


def scan_tree(spark: SparkSession, root: str, repo_id: int | None = None) -> DataFrame:
    """A whole source tree as a files table (see ``read_manifest``)."""
    return read_manifest(spark, root, tree_manifest(spark, root), repo_id)
