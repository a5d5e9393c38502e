"""Policy-free operators over statement facts.

The analysis visits a file's statements once, in source order, with one
environment for the whole file.  These operators decide, with Spark
expressions only, which statements it visits, which names a statement
writes and which references can carry a value into the statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakline.functions.callees import resolved_name, resolved_names

# Blocks the analysis enters.  Everything else (async with, async for,
# match cases, try with except*) is skipped with all it contains.
ENTERED_BLOCKS = [
    "If.body", "If.orelse",
    "For.body", "For.orelse",
    "While.body", "While.orelse",
    "With.body",
    "Try.body", "Try.handlers", "ExceptHandler.body", "Try.orelse", "Try.finalbody",
    "FunctionDef.body", "AsyncFunctionDef.body", "ClassDef.body",
]

# Tree edges along which a value's personal data survives: call arguments
# (positional, keyword and ** values, not the receiver), both sides of +,
# f-string values (not format specs), dict values, container elements,
# both arms of a conditional and the base of an attribute.
CARRYING_EDGES = [
    "Call.args", "Call.keywords", "keyword.value",
    "Add.left", "Add.right",
    "JoinedStr.values", "FormattedValue.value",
    "Dict.values",
    "List.elts", "Tuple.elts", "Set.elts",
    "IfExp.body", "IfExp.orelse",
    "Attribute.value",
]

# Target edges through which an assignment still stores to a name:
# nested tuple and list unpacking.
UNPACKING_EDGES = ["Tuple.elts", "List.elts"]


def visible_statements(stmts: DataFrame) -> DataFrame:
    """Statements no skipped block encloses."""
    return stmts.filter(F.forall("blocks", lambda b: b.isin(*ENTERED_BLOCKS)))


def references(stmts: DataFrame, key: str = "file_id") -> DataFrame:
    """Every variable read and call in each statement's value or arguments.

    Columns: ``key, seq, ref, var, name, carrying, inside`` where ``ref``
    numbers references within a statement, ``name`` is the resolved call
    name (null for variables), ``carrying`` tells whether every edge above
    the reference keeps taint and ``inside`` lists the resolved names of
    the calls that enclose it.
    """
    return stmts.select(key, "seq", F.posexplode("refs").alias("ref", "r")).select(
        key, "seq", "ref",
        F.col("r.var").alias("var"),
        F.when(F.col("r.callee").isNotNull(), resolved_name(F.col("r.callee"))).alias("name"),
        F.forall("r.via", lambda v: v.isin(*CARRYING_EDGES)).alias("carrying"),
        resolved_names(F.col("r.inside")).alias("inside"),
    )


def call_sites(stmts: DataFrame, key: str = "file_id") -> DataFrame:
    """Resolved name of every call in every statement: the statement's own
    call plus the calls inside its value or arguments.
    ``key, seq, name, n`` with ``n`` call sites of that name."""
    own = stmts.filter(F.col("kind") == "call").select(
        key, "seq", resolved_name(F.col("callee")).alias("name"))
    inner = stmts.select(key, "seq", F.explode("refs").alias("r")).filter(
        F.col("r.callee").isNotNull()).select(key, "seq", resolved_name(F.col("r.callee")).alias("name"))
    return own.unionByName(inner).groupBy(key, "seq", "name").agg(F.count(F.lit(1)).alias("n"))


def variable_definitions(visible: DataFrame, key: str = "file_id") -> DataFrame:
    """Names each visible assignment writes: ``key, seq, var``.

    Plain names, every target of a chained assignment and names nested in
    tuple or list targets; starred, attribute and subscript targets write
    nothing.
    """
    writes = visible.filter(F.col("kind").isin("assign", "augassign")).select(
        key, "seq", F.explode("targets").alias("t"))
    return writes.filter(F.forall("t.via", lambda v: v.isin(*UNPACKING_EDGES))).select(
        key, "seq", F.col("t.name").alias("var")).distinct()


def carrying_reads(visible: DataFrame, refs: DataFrame, key: str = "file_id") -> DataFrame:
    """Variable reads whose value can reach the statement, before any
    policy masking: ``key, seq, ref, var, inside``, and ``dead_in`` if the
    references have it.

    An augmented assignment to a plain name also reads that name (its old
    value is merged in); that read has ``ref = -1`` and is never inside a
    call.
    """
    masks = [name for name in refs.columns if name == "dead_in"]
    none = F.array().cast("array<string>")
    reads = refs.filter(F.col("var").isNotNull() & F.col("carrying")).select(
        key, "seq", "ref", "var", "inside", *masks)
    self_reads = visible.filter(F.col("kind") == "augassign").select(
        key, "seq", F.explode("targets").alias("t")).filter(F.size("t.via") == 0).select(
        key, "seq", F.lit(-1).alias("ref"), F.col("t.name").alias("var"),
        none.alias("inside"), *[none.alias(name) for name in masks])
    return reads.unionByName(self_reads)
