"""Readers for the code-audit tables.

Every table is read with its declared schema.  Before the read, the
schema stored in the files is compared with the declared one, so that a
renamed, retyped or missing column fails the job instead of silently
turning into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakline import schemas
from leakline.functions.paths import language_of
from leakline.functions.text import text_mode


class SchemaMismatch(ValueError):
    """The stored table does not have the declared columns and types."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = [
        f"{f.name}: declared {f.dataType.simpleString()}, stored "
        f"{stored[f.name].simpleString() if f.name in stored else 'absent'}"
        for f in schema.fields
        if stored.get(f.name) != f.dataType
    ]
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return spark.read.schema(schema).parquet(path)


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, table_path(folder, name), schemas.TABLES[name])


def snapshot_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ``source_files`` rows: re-delivered copies collapse.

    Copies share ``file_id`` and every other column, so one row per
    ``file_id`` is kept.  The aggregation is the one shuffle that also
    spreads the files evenly for the extraction stage.
    """
    return read_named(spark, folder, "source_files").dropDuplicates(["file_id"])


def scan_sources(spark: SparkSession, folder: str) -> DataFrame:
    """One clean row per snapshot file, text normalised as a text-mode read.

    ``\\r\\n`` and lone ``\\r`` become ``\\n``; a byte-order mark is kept.
    """
    files = snapshot_rows(spark, folder)
    return files.select("file_id", "repo_id", "path", text_mode(F.col("content")).alias("content"))


def change_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ``file_changes`` rows, one per ``change_id``, op lower-cased."""
    changes = read_named(spark, folder, "file_changes").dropDuplicates(["change_id"])
    return changes.withColumn("op", F.lower("op"))


def policies(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "scan_policies")


def repos(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "repos")


def routed(files: DataFrame) -> DataFrame:
    """Adds ``lang`` from the path and normalises the text."""
    return files.withColumn("lang", language_of(F.col("path"))).withColumn(
        "content", text_mode(F.col("content")))
