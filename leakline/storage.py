"""Small filesystem helpers over the cluster's Hadoop file system, so
that markers and sizes work the same on local disks and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def fingerprint(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Total bytes, file count and modification time of a stored table:
    enough to tell whether it changed since it was last read."""
    fs, hpath = _fs(spark, path)
    summary = fs.getContentSummary(hpath)
    return (int(summary.getLength()), int(summary.getFileCount()),
            int(fs.getFileStatus(hpath).getModificationTime()))


def size_of(spark: SparkSession, path: str) -> int:
    """Total bytes stored under a path."""
    fs, hpath = _fs(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def commit(spark: SparkSession, marker: str, target: str) -> None:
    """Publish ``target`` (a finished output folder) under ``marker``.

    Outputs are written to a new folder per attempt and only become
    visible through their marker, so an interrupted attempt never needs to
    be deleted and a finished one is never rewritten."""
    fs, hpath = _fs(spark, marker)
    stream = fs.create(hpath, True)
    stream.writeUTF(target)
    stream.close()


def committed(spark: SparkSession, marker: str) -> str | None:
    """The output folder published under ``marker``, if any."""
    fs, hpath = _fs(spark, marker)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return stream.readUTF()
    finally:
        stream.close()


def committed_all(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Output folders published by markers named ``prefix*`` in ``folder``."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(hpath))
    return [committed(spark, f"{folder.rstrip('/')}/{n}") for n in names if n.startswith(prefix)]


def attempt_folder(base: str) -> str:
    """A new, unique folder name for one attempt at writing ``base``."""
    import uuid

    return f"{base}-{uuid.uuid4().hex[:12]}"
