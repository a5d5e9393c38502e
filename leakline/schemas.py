"""Declared schemas of the input tables and of the statement-fact table."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import types as T

SOURCE_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("repo_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("content_sha", T.StringType()),
    T.StructField("commit_id", T.StringType()),
    T.StructField("committed_ts", T.TimestampNTZType()),
    T.StructField("loaded_ts", T.TimestampNTZType()),
])

FILE_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("repo_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("commit_id", T.StringType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("arrival_ts", T.TimestampNTZType()),
])

REPOS = T.StructType([
    T.StructField("repo_id", T.LongType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("owner_team", T.StringType()),
    T.StructField("visibility", T.StringType()),
    T.StructField("created_ts", T.TimestampNTZType()),
])

SCAN_POLICIES = T.StructType([
    T.StructField("policy_id", T.StringType()),
    T.StructField("policy_json", T.StringType()),
    T.StructField("published_ts", T.TimestampNTZType()),
])

TABLES = {
    "source_files": SOURCE_FILES,
    "file_changes": FILE_CHANGES,
    "repos": REPOS,
    "scan_policies": SCAN_POLICIES,
}

# A call's function expression: receiver name (plain-name receivers only)
# and member name.  Both null for callees that are neither a name nor an
# attribute.
CALLEE = T.StructType([
    T.StructField("receiver", T.StringType()),
    T.StructField("member", T.StringType()),
])

TARGET = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("via", T.ArrayType(T.StringType())),
])

REF = T.StructType([
    T.StructField("var", T.StringType()),
    T.StructField("callee", CALLEE),
    T.StructField("via", T.ArrayType(T.StringType())),
    T.StructField("inside", T.ArrayType(CALLEE)),
])

STATEMENT = T.StructType([
    T.StructField("seq", T.IntegerType()),
    T.StructField("line", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("blocks", T.ArrayType(T.StringType())),
    T.StructField("callee", CALLEE),
    T.StructField("targets", T.ArrayType(TARGET)),
    T.StructField("refs", T.ArrayType(REF)),
])

# What the extractor adds to each file row.  ``error_kind`` is null for a file that parsed.
PARSE_RESULT = [
    T.StructField("error_kind", T.StringType()),
    T.StructField("error_line", T.IntegerType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("stmts", T.ArrayType(STATEMENT)),
]


def _arrow(dtype: T.DataType) -> pa.DataType:
    if isinstance(dtype, T.StructType):
        return pa.struct([pa.field(f.name, _arrow(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return pa.list_(_arrow(dtype.elementType))
    if isinstance(dtype, T.StringType):
        return pa.string()
    if isinstance(dtype, T.IntegerType):
        return pa.int32()
    if isinstance(dtype, T.LongType):
        return pa.int64()
    raise TypeError(f"no Arrow mapping for {dtype}")


def arrow_fields(fields) -> list[pa.Field]:
    return [pa.field(f.name, _arrow(f.dataType)) for f in fields]
