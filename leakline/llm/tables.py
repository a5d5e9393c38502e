"""Inputs and stored intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakline.session import fresh_folder, ship_package


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to the cluster's shared folder and reads it back.

    That cuts its lineage: a lost executor costs only the tasks that it ran.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remainder(key: str, divisor: int) -> "F.Column":
    """crc32 of an id written as text, modulo ``divisor``: splits rows into stable folds."""
    return F.crc32(F.col(key).cast("string")) % divisor


def first_by_hash(rows: DataFrame, bound: int, *order: str) -> DataFrame:
    """At most ``bound`` rows: the first in the order of a hash of the column named first.

    Each task sends its own first rows to the driver.  So that these stay few
    however many tasks there are, only hashes up to one and a half times the
    share needed are sorted.
    """
    place = F.xxhash64(order[0])
    share = (1.5 * bound + 100) / max(rows.count(), 1)
    if share < 1:
        rows = rows.where(place <= int(share * 2**64) - 2**63)
    return rows.orderBy(place, *order).limit(bound)


def training_rows(labels: DataFrame, label: str, keep: "F.Column", bound: int) -> DataFrame:
    """At most ``bound`` labelled ids, taken in the order of a hash of the id.

    The result is small enough to broadcast whatever the size of the labels.
    """
    rows = labels.where(keep & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    return first_by_hash(rows, bound, "doc_id", "label")
