"""Extraction stage: files in, statement facts and quarantined files out.

Executors parse each supported, readable file once.  The result is one row
per file that holds either all of its statements or why there are none, so a
file never contributes partial facts and a bad file never fails the job.
The facts are policy-free: one extraction serves every policy.
"""

from __future__ import annotations

import gc
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakline import schemas
from leakline.session import ship_package, shuffle_partitions

# Files per Arrow batch handed back to Spark; keeps worker memory flat when
# a partition holds many large files.
_SLICE = 256


def _parse_one(lang: str, content: str):
    from leakline.parsing.imp_facts import imp_statements
    from leakline.parsing.python_facts import ParseFailure, python_statements

    try:
        rows = python_statements(content) if lang == "py" else imp_statements(content)
        return None, None, None, rows
    except ParseFailure as failure:
        return "parse", failure.line, str(failure), None


def _parse_all(kinds: list, langs: list, texts: list) -> list[tuple]:
    """Parse results of a slice of files.  Syntax trees hold no reference
    cycles, so the collector would only walk them again and again."""
    collecting = gc.isenabled()
    gc.disable()
    try:
        return [(kind, None, None, None) if kind else _parse_one(lang, text)
                for kind, lang, text in zip(kinds, langs, texts, strict=True)]
    finally:
        if collecting:
            gc.enable()


def _extract(batches, out_schema):
    for batch in batches:
        for start in range(0, batch.num_rows, _SLICE):
            part = batch.slice(start, _SLICE)
            early, langs, texts = (part.column(name).to_pylist() for name in ("error_kind", "lang", "content"))
            results = _parse_all(early, langs, texts)
            arrays = part.columns[:3] + [pa.array([r[i] for r in results], type=field.type)
                                         for i, field in enumerate(list(out_schema)[3:])]
            yield pa.RecordBatch.from_arrays(arrays, schema=out_schema)


def parse_files(files: DataFrame, key: str = "file_id") -> DataFrame:
    """One row per file: ``key, path, lang, error_kind, error_line,
    error_message, stmts``.  ``error_kind`` is the first failing check:
    ``unreadable`` (no content), ``unsupported`` (no language) or ``parse``;
    it is null when the file parses.

    ``files`` needs ``key``, ``lang`` (null when unsupported) and
    normalised ``content`` (null when unreadable).

    Texts are small but slow to parse, so they are dealt out by number of
    files: partitions sized by bytes would be too few to keep all cores busy.
    """
    spark = files.sparkSession
    ship_package(spark)
    early = F.when(F.col("content").isNull(), "unreadable").when(F.col("lang").isNull(), "unsupported")
    inputs = files.select(key, "path", "lang", early.alias("error_kind"),
                          F.when(F.col("lang").isNotNull(), F.col("content")).alias("content"))
    spark_fields = [inputs.schema[key], T.StructField("path", T.StringType()),
                    T.StructField("lang", T.StringType())] + schemas.PARSE_RESULT
    out_schema = pa.schema(schemas.arrow_fields(spark_fields))
    tasks = max(shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism)
    dealt = inputs.repartition(tasks, F.xxhash64(key))
    return dealt.mapInArrow(partial(_extract, out_schema=out_schema), T.StructType(spark_fields))


def analysed_files(parsed: DataFrame, key: str = "file_id") -> DataFrame:
    """Files that parsed: ``key, path, lang``."""
    return parsed.filter(F.col("error_kind").isNull()).select(key, "path", "lang")


def statement_facts(parsed: DataFrame, key: str = "file_id", fields: tuple[str, ...] = ()) -> DataFrame:
    """One row per emitted statement of every file that parsed.

    With ``fields``, only these parts of the statements: others are then not
    even read from a stored table.  References take up most of it."""
    stmts = F.inline(F.arrays_zip(*[F.col(f"stmts.{name}") for name in fields])).alias(*fields) if fields else F.inline("stmts")
    return parsed.filter(F.col("error_kind").isNull()).select(key, "lang", stmts)


def quarantine_errors(parsed: DataFrame, key: str = "file_id") -> DataFrame:
    """Files that cannot be analysed, with the first failing check, and the
    failing line and message where the parser knows them."""
    return parsed.filter(F.col("error_kind").isNotNull()).select(
        key, "path", "error_kind", F.col("error_line").alias("line"), F.col("error_message").alias("message"))
