"""Joins between statement facts and policy rules.

Rule tables are tiny next to the facts (one policy document yields tens of
rules), so they are broadcast once their size has been checked; beyond the
limit the same joins run as ordinary shuffled joins.  Pattern sinks are a
substring (theta) match, evaluated against the distinct call names of the
corpus rather than against every call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakline.functions.callees import fallback_advice, resolved_name

# Largest rule table that is broadcast to every task.
BROADCAST_RULES_LIMIT = 100_000
# Most source rules that are written into an expression.
NAMED_SOURCES_LIMIT = 1_000


def rules_are_small(rules: DataFrame, limit: int = BROADCAST_RULES_LIMIT) -> bool:
    """Whether a rule table is small enough to broadcast (counted once)."""
    return rules.count() <= limit


def materialise_rules(rules: DataFrame, limit: int = BROADCAST_RULES_LIMIT) -> tuple[DataFrame, bool]:
    """The rule table, evaluated once, and whether it may be broadcast.

    Rules come from policy documents, so a table of at most ``limit`` rows
    is brought to the driver once and re-created as a local relation: every
    later join then sees its exact size instead of re-parsing the policies.
    A larger table is persisted and joined with ordinary shuffles.
    """
    head = rules.limit(limit + 1).collect()
    if len(head) <= limit:
        return rules.sparkSession.createDataFrame(head, rules.schema), True
    return rules.persist(), False


def checked_broadcast(df: DataFrame, small: bool | None) -> DataFrame:
    """``df`` with a broadcast hint when its rule table was found small."""
    if small is None:
        small = rules_are_small(df)
    return F.broadcast(df) if small else df


def source_rules(rules: DataFrame) -> DataFrame:
    return rules.filter(F.col("kind") == "source").select("policy_id", "name", "tags")


def with_masks(refs: DataFrame, rules: DataFrame, small: bool | None = None) -> DataFrame:
    """References with ``dead_in``: the policies under which they sit inside
    the arguments of a source call.

    The names of the sources are compared in place, so no table has to be
    joined to the references later.  With too many sources for that, the
    references stay as they are and ``masked_references`` joins them."""
    if small is False:
        return refs
    sources = source_rules(rules).select("policy_id", "name").limit(NAMED_SOURCES_LIMIT + 1).collect()
    if len(sources) > NAMED_SOURCES_LIMIT:
        return refs
    names: dict[str, set] = {}
    for rule in sources:
        names.setdefault(rule.policy_id, set()).add(rule.name)
    none = F.array().cast("array<string>")
    dead = F.array_compact(F.array(*[
        F.when(F.arrays_overlap("inside", F.array(*map(F.lit, sorted(own)))), F.lit(policy_id))
        for policy_id, own in sorted(names.items())])) if names else none
    return refs.withColumn("dead_in", F.when(F.size("inside") > 0, dead).otherwise(none))


def masked_references(refs: DataFrame, rules: DataFrame, key: str = "file_id",
                      small: bool | None = None) -> DataFrame:
    """References that sit inside the arguments of a source call, per
    policy: ``policy_id, key, seq, ref``.  A source call's value is its
    tags alone, so nothing beneath it counts."""
    if "dead_in" in refs.columns:
        return refs.select(F.explode("dead_in").alias("policy_id"), key, "seq", "ref")
    sources = checked_broadcast(source_rules(rules).select("policy_id", "name"), small)
    nested = refs.filter(F.size("inside") > 0).select(
        key, "seq", "ref", F.explode(F.array_distinct("inside")).alias("name"))
    return nested.join(sources, "name").select("policy_id", key, "seq", "ref").distinct()


def tag_sources(refs: DataFrame, rules: DataFrame, masked: DataFrame,
                key: str = "file_id", small: bool | None = None) -> DataFrame:
    """Tags that source calls introduce into each statement:
    ``policy_id, key, seq, tag``.

    A source call counts when every edge above it carries taint and it is
    not inside another source call; a sanitizer (no tags) introduces
    nothing.
    """
    sources = checked_broadcast(source_rules(rules), small)
    calls = refs.filter(F.col("name").isNotNull() & F.col("carrying")).drop("var", "carrying", "inside")
    if "dead_in" in refs.columns:
        hits = calls.join(sources, "name").where(~F.array_contains("dead_in", F.col("policy_id")))
    else:
        hits = calls.join(sources, "name").join(masked, ["policy_id", key, "seq", "ref"], "left_anti")
    return hits.select("policy_id", key, "seq", F.explode("tags").alias("tag")).distinct()


def sink_names(names: DataFrame, rules: DataFrame, small: bool | None = None) -> DataFrame:
    """Which distinct call names each policy treats as sinks:
    ``policy_id, name, match_kind, advice``.

    ``exact`` when the name is a policy sink (its advice attached), else
    ``pattern`` when the lower-cased name contains a pattern.  Patterns are
    used as written, so an upper-case pattern never matches and an empty
    one matches every name.
    """
    exact_rules = checked_broadcast(
        rules.filter(F.col("kind") == "sink").select("policy_id", "name", "advice"), small)
    pattern_rules = checked_broadcast(
        rules.filter(F.col("kind") == "pattern").select("policy_id", F.col("name").alias("pattern")),
        small)
    exact = names.join(exact_rules, "name").select(
        "policy_id", "name", F.lit("exact").alias("match_kind"), "advice")
    by_pattern = names.join(pattern_rules, F.lower(names["name"]).contains(pattern_rules["pattern"]))
    by_pattern = by_pattern.select("policy_id", "name").distinct().join(
        exact.select("policy_id", "name"), ["policy_id", "name"], "left_anti").select(
        "policy_id", "name", F.lit("pattern").alias("match_kind"),
        F.lit(None).cast("string").alias("advice"))
    return exact.unionByName(by_pattern)


def classify_sinks(visible: DataFrame, rules: DataFrame, key: str = "file_id",
                   small: bool | None = None) -> DataFrame:
    """Visible whole-statement calls that a policy treats as sinks:
    ``policy_id, key, seq, line, lang, sink, match_kind, recommendation``.

    Only a call that is a statement of its own can be a sink; assigned,
    returned or nested calls never are.  The recommendation is the policy
    advice for an exact sink, else the keyword fallback for the file's
    language.
    """
    calls = visible.filter(F.col("kind") == "call").select(
        key, "seq", "line", "lang", resolved_name(F.col("callee")).alias("sink"))
    names = calls.select(F.col("sink").alias("name")).distinct()
    matched = sink_names(names, rules, small).withColumnRenamed("name", "sink")
    out = calls.join(matched, "sink")
    return out.select(
        "policy_id", key, "seq", "line", "lang", "sink", "match_kind",
        F.coalesce(F.col("advice"), fallback_advice(F.col("sink"), F.col("lang"))).alias("recommendation"))
