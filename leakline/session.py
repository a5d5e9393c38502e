"""Session-level helpers: shipping the package to workers and locating the
shared folder where jobs write tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))


def ship_package(spark: SparkSession) -> None:
    """Make ``leakline`` importable on every executor of this session.

    The extraction stage runs package code inside Python workers, so the
    package is zipped once per SparkContext and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_leakline_shipped", False):
        return
    folder = tempfile.mkdtemp(prefix="leakline-pkg-")
    archive = os.path.join(folder, "leakline.zip")
    root = os.path.dirname(_PACKAGE_DIR)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, dirnames, filenames in os.walk(_PACKAGE_DIR):
            dirnames[:] = [d for d in dirnames if d != "__pycache__"]
            for name in filenames:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    sc._leakline_shipped = True


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints of this session.

    It is the cluster's ``spark.checkpoint.dir`` (or the context's
    checkpoint folder).  Only a local-mode session without one gets a fresh
    folder of its own, which is then registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="leakline-work-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run's output."""
    import uuid

    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
