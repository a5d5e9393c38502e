"""Scan policies: validation and rule rows.

A policy is a JSON object with three optional keys: ``sources`` maps a
function name to a tag or a list of tags (an empty list declares a
sanitizer), ``sinks`` maps a function name to advice text, and
``sink_patterns`` lists substrings that make any call whose lower-cased
name contains them a sink.  Sources and sinks are upserted over the
built-in rules by name; ``sink_patterns``, when present, replaces the
built-in patterns, even when empty.  Unknown keys are ignored.

The rule table has one row per (policy_id, kind, name) with kind
``source``, ``sink`` or ``pattern``.  It is computed with Spark's JSON
variant functions.  The rules of the policies an analysis asks for are
bounded by their documents, so they are brought to the driver once,
checked, and turned into a local table that joins can broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakline.functions.callees import ANALYTICS_ADVICE, EXTERNAL_ADVICE, LOG_ADVICE

# Built-in sources: function name and the tag it yields.
DEFAULT_SOURCES = [
    ("get_email", "email"),
    ("get_name", "name"),
    ("get_ssn", "ssn"),
    ("get_phone", "phone"),
    ("get_address", "address"),
    ("get_dob", "date_of_birth"),
    ("get_user_id", "user_id"),
]

# Built-in sinks and their advice.
DEFAULT_SINKS = [
    ("log", LOG_ADVICE),
    ("send_analytics", ANALYTICS_ADVICE),
    ("send_to_api", EXTERNAL_ADVICE),
    ("print_log", LOG_ADVICE),
    ("write_log", LOG_ADVICE),
    ("post_to_server", EXTERNAL_ADVICE),
]

# Built-in sink-name substrings.
DEFAULT_PATTERNS = ["log", "analytics", "api", "server", "report", "track", "monitor"]

_STRING_LISTS = ("ARRAY<STRING>", "ARRAY<VOID>")


class PolicyRejected(ValueError):
    """A requested policy is missing, malformed or has the wrong shape."""


def _rule(kind: str, name: str, tags, advice) -> Column:
    tags_col = (F.array(*[F.lit(t) for t in tags]) if tags is not None
                else F.lit(None).cast("array<string>"))
    return F.struct(F.lit(kind).alias("kind"), F.lit(name).alias("name"),
                    tags_col.alias("tags"), F.lit(advice).cast("string").alias("advice"))


def _parsed(policies: DataFrame) -> DataFrame:
    text = F.col("policy_json")
    # Read as the first item of a list, so that text after the document makes it malformed.
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]'))), "$", "array<variant>")
    doc = F.when(F.size(pair) == 2, pair[0])
    return policies.select(
        "policy_id",
        text.alias("text"),
        doc.alias("doc"),
    ).select(
        "policy_id", "text", "doc",
        F.try_variant_get("doc", "$.sources", "map<string,variant>").alias("sources"),
        F.try_variant_get("doc", "$.sinks", "map<string,variant>").alias("sinks"),
        F.try_variant_get("doc", "$.sink_patterns", "array<variant>").alias("patterns"),
        F.expr("variant_get(doc, '$.sources')").alias("sources_raw"),
        F.expr("variant_get(doc, '$.sinks')").alias("sinks_raw"),
        F.expr("variant_get(doc, '$.sink_patterns')").alias("patterns_raw"),
    )


def _string_list(value: Column) -> Column:
    """Whether a value is a list of strings only; a null item makes it false."""
    items = F.coalesce(F.try_variant_get(value, "$", "array<string>"), F.array().cast("array<string>"))
    return F.schema_of_variant(value).isin(*_STRING_LISTS) & F.forall(items, lambda item: item.isNotNull())


def _shape_ok() -> Column:
    kind = F.schema_of_variant
    obj = F.startswith(kind(F.col("doc")), F.lit("OBJECT<"))
    sources_ok = F.col("sources_raw").isNull() | (
        F.startswith(kind(F.col("sources_raw")), F.lit("OBJECT<")) & F.forall(
            F.map_values("sources"),
            lambda v: (kind(v) == "STRING") | _string_list(v)))
    sinks_ok = F.col("sinks_raw").isNull() | (
        F.startswith(kind(F.col("sinks_raw")), F.lit("OBJECT<")) & F.forall(
            F.map_values("sinks"), lambda v: kind(v) == "STRING"))
    patterns_ok = F.col("patterns_raw").isNull() | _string_list(F.col("patterns_raw"))
    return obj & sources_ok & sinks_ok & patterns_ok


def _with_verdict(policies: DataFrame) -> DataFrame:
    parsed = _parsed(policies)
    reason = (F.when(F.col("text").isNull() | F.col("text").rlike(r"^\s*$"), F.lit("missing"))
              .when(F.col("doc").isNull(), F.lit("malformed"))
              .when(~_shape_ok(), F.lit("shape")))
    return parsed.withColumn("reason", reason)


def policy_rejects(policies: DataFrame) -> DataFrame:
    """Stored policies that cannot be used: ``policy_id, reason``.

    ``missing`` for null or blank text, ``malformed`` for text that is not
    JSON or repeats a key within one object, ``shape`` for JSON that is not
    an object or whose keys hold the wrong types.  The first failing check
    is reported.
    """
    return _with_verdict(policies).filter(F.col("reason").isNotNull()).select("policy_id", "reason")


def _source_tags(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", F.array(F.variant_get(value, "$", "string"))) \
        .otherwise(F.variant_get(value, "$", "array<string>"))


def _no_tags(value: Column) -> Column:
    return F.lit(None).cast("array<string>")


def _no_advice(value: Column) -> Column:
    return F.lit(None).cast("string")


def _sink_advice(value: Column) -> Column:
    return F.variant_get(value, "$", "string")


def _kept_defaults(defaults: Column, given: Column) -> Column:
    """Built-in rules whose name the policy does not override."""
    return F.filter(defaults, lambda r: ~F.coalesce(F.map_contains_key(given, r["name"]), F.lit(False)))


def _given(entries: Column, kind: str, tags, advice) -> Column:
    return F.coalesce(F.transform(entries, lambda e: F.struct(
        F.lit(kind).alias("kind"), e["key"].alias("name"), tags(e["value"]).alias("tags"),
        advice(e["value"]).alias("advice"))), F.array().cast(_RULES_TYPE))


_RULES_TYPE = "array<struct<kind:string,name:string,tags:array<string>,advice:string>>"


def policy_rules(policies: DataFrame) -> DataFrame:
    """Rule rows of every accepted policy:
    ``policy_id, kind, name, tags, advice``.

    Tags are sorted and distinct (sources only); advice is set for sinks
    only.  Names keep their case.  One projection per policy row builds
    its whole rule list, so no joins are needed.
    """
    ok = _with_verdict(policies).filter(F.col("reason").isNull())
    default_sources = F.array(*[_rule("source", n, [t], None) for n, t in DEFAULT_SOURCES])
    default_sinks = F.array(*[_rule("sink", n, None, a) for n, a in DEFAULT_SINKS])
    default_patterns = F.array(*[_rule("pattern", p, None, None) for p in DEFAULT_PATTERNS])
    given_patterns = F.coalesce(F.transform(F.col("patterns"), lambda v: F.struct(
        F.lit("pattern").alias("kind"), F.variant_get(v, "$", "string").alias("name"),
        F.lit(None).cast("array<string>").alias("tags"), F.lit(None).cast("string").alias("advice"))),
        F.array().cast(_RULES_TYPE))
    rules = F.concat(
        _kept_defaults(default_sources, F.col("sources")),
        _given(F.map_entries("sources"), "source", _source_tags, _no_advice),
        _kept_defaults(default_sinks, F.col("sinks")),
        _given(F.map_entries("sinks"), "sink", _no_tags, _sink_advice),
        F.array_distinct(F.when(F.col("patterns_raw").isNull(), default_patterns).otherwise(given_patterns)),
    )
    return ok.select("policy_id", F.explode(rules).alias("r")).select(
        "policy_id", "r.kind", "r.name", F.array_sort(F.array_distinct("r.tags")).alias("tags"), "r.advice")


# Most rules a set of requested policies may bring to the driver.
MAX_POLICY_RULES = 100_000

# Columns of a rule table.
RULES_SCHEMA = "policy_id string, kind string, name string, tags array<string>, advice string"


def pick_rules(spark, rows: list, policy_ids) -> DataFrame:
    """Rules of the named policies from collected rule rows, as a small
    local table; fails if one of them is not accepted."""
    ids = [policy_ids] if isinstance(policy_ids, str) else list(policy_ids)
    picked = [r for r in rows if r.policy_id in ids]
    missing = [p for p in ids if p not in {r.policy_id for r in picked}]
    if missing:
        raise PolicyRejected(f"policies not accepted or absent: {missing}")
    return spark.createDataFrame(picked, RULES_SCHEMA)


def requested_rules(rules: DataFrame, policy_ids) -> tuple[DataFrame, bool]:
    """Rules of the named policies and whether they form a checked-small
    local table.  Every policy is validated before any file is analysed,
    and the rules are evaluated once here instead of in every later join.
    Beyond ``MAX_POLICY_RULES`` rows the rules stay distributed."""
    ids = [policy_ids] if isinstance(policy_ids, str) else list(policy_ids)
    chosen = rules.filter(F.col("policy_id").isin(*ids))
    rows = chosen.limit(MAX_POLICY_RULES + 1).collect()
    if len(rows) > MAX_POLICY_RULES:
        accepted = {r.policy_id for r in chosen.select("policy_id").distinct().collect()}
        if missing := [p for p in ids if p not in accepted]:
            raise PolicyRejected(f"policies not accepted or absent: {missing}")
        return chosen, False
    return pick_rules(rules.sparkSession, rows, ids), True


def rules_for(rules: DataFrame, policy_ids) -> DataFrame:
    """Rules of the named policies (see ``requested_rules``)."""
    return requested_rules(rules, policy_ids)[0]


def policy_rule_diff(rules: DataFrame, before: str, after: str) -> DataFrame:
    """Rules that differ between two accepted policies.

    One row per (kind, name) that is only on one side (``added`` or
    ``removed``) or whose tags or advice differ (``changed``).
    """
    old = rules.filter(F.col("policy_id") == before).select(
        "kind", "name", F.col("tags").alias("old_tags"), F.col("advice").alias("old_advice"),
        F.lit(True).alias("in_old"))
    new = rules.filter(F.col("policy_id") == after).select(
        "kind", "name", F.col("tags").alias("new_tags"), F.col("advice").alias("new_advice"),
        F.lit(True).alias("in_new"))
    both = old.join(new, ["kind", "name"], "full_outer")
    change = (F.when(F.col("in_old").isNull(), F.lit("added"))
              .when(F.col("in_new").isNull(), F.lit("removed"))
              .when(~F.col("old_tags").eqNullSafe(F.col("new_tags"))
                    | ~F.col("old_advice").eqNullSafe(F.col("new_advice")), F.lit("changed")))
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "kind", "name", "change", "old_tags", "new_tags", "old_advice", "new_advice")
