"""Jobs over the snapshot of source files.

Each job takes a Spark session and the folder that holds the audit tables
(``source_files``, ``file_changes``, ``repos``, ``scan_policies``) and
returns a DataFrame.  Policies are named by ``policy_id``; the default
policy is the stored ``default`` row (the built-in rules).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakline.functions.callees import resolved_name
from leakline.operators import findings as findings_ops
from leakline.operators import extract, flow, matching, policy, sanitizers, statements
from leakline.plans.analysis import FINDINGS_ONCE, ON_THE_WAY, CorpusAudit
from leakline.session import fresh_folder
from leakline.sources import tables

DEFAULT_POLICY = "default"


def stored_rules(spark: SparkSession, folder: str) -> DataFrame:
    return policy.policy_rules(tables.policies(spark, folder))


# Accepted rule rows per (application, policy table, table fingerprint).
_RULE_ROWS: dict = {}


def accepted_rule_rows(spark: SparkSession, folder: str) -> list | None:
    """Rule rows of every accepted stored policy, validated once per
    session and version of the policy table (its size, file count and
    modification time); None when they exceed the local limit."""
    from leakline import storage

    path = tables.table_path(folder, "scan_policies")
    key = (spark.sparkContext.applicationId, path, storage.fingerprint(spark, path))
    if key not in _RULE_ROWS:
        rows = stored_rules(spark, folder).limit(policy.MAX_POLICY_RULES + 1).collect()
        _RULE_ROWS[key] = rows if len(rows) <= policy.MAX_POLICY_RULES else None
    return _RULE_ROWS[key]


def chosen_rules(spark: SparkSession, folder: str, policy_ids=None) -> tuple[DataFrame, bool]:
    """Rules of the named stored policies (every accepted one when None)
    and whether they are a checked-small local table."""
    rows = accepted_rule_rows(spark, folder)
    if rows is None:
        rules = stored_rules(spark, folder)
        if policy_ids is None:
            return rules, False
        return policy.requested_rules(rules, policy_ids)
    if policy_ids is None:
        return spark.createDataFrame(rows, policy.RULES_SCHEMA), True
    return policy.pick_rules(spark, rows, policy_ids), True


def snapshot_audit(spark: SparkSession, folder: str, policy_ids=(DEFAULT_POLICY,), read_once: tuple[str, ...] = ()) -> CorpusAudit:
    """The snapshot (copies collapsed) analysed under the named policies."""
    rules, small = chosen_rules(spark, folder, list(policy_ids))
    files = tables.snapshot_rows(spark, folder).select("file_id", "repo_id", "path", "content")
    return CorpusAudit(files, rules, small_rules=small, read_once=read_once)


def all_policies_audit(spark: SparkSession, folder: str, read_once: tuple[str, ...] = ()) -> CorpusAudit:
    files = tables.snapshot_rows(spark, folder).select("file_id", "repo_id", "path", "content")
    rules, small = chosen_rules(spark, folder)
    return CorpusAudit(files, rules, small_rules=small, read_once=read_once)


FINDING_COLUMNS = ["file_id", "seq", "line", "sink", "pii_types", "recommendation"]

# Cross-check SQL (DuckDB dialect, tables registered as views).

# Re-delivered snapshot rows per file id.
DEDUPE_SNAPSHOT_SQL = """
SELECT file_id, count(*) AS copies FROM source_files GROUP BY file_id HAVING count(*) > 1
"""

# Language of each distinct snapshot file from the last extension of its final path component.
ROUTE_LANGUAGE_SQL = """
WITH f AS (SELECT DISTINCT file_id, path FROM source_files),
e AS (SELECT file_id, path,
             lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^.+\\.([^.]*)$', 1)) AS ext
      FROM f)
SELECT file_id, path, CASE WHEN ext IN ('py', 'imp') THEN ext END AS lang FROM e
"""

# Distinct snapshot files with universal newlines.
SCAN_SOURCES_SQL = """
SELECT DISTINCT file_id, repo_id, path, regexp_replace(content, '\r\n?', '\n', 'g') AS content
FROM source_files
"""


# -- files and facts --------------------------------------------------------

def scan_sources(spark: SparkSession, folder: str) -> DataFrame:
    """One row per snapshot file with text-mode newlines."""
    return tables.scan_sources(spark, folder)


def route_language(spark: SparkSession, folder: str) -> DataFrame:
    """``file_id, path, lang`` with lang ``py``, ``imp`` or null."""
    files = tables.routed(tables.snapshot_rows(spark, folder))
    return files.select("file_id", "path", "lang")


def dedupe_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """File ids delivered more than once, with the number of copies."""
    rows = tables.read_named(spark, folder, "source_files")
    return rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def quarantine_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot files that cannot be analysed: ``file_id, path,
    error_kind, line``, written as a quarantine table (with the parser's
    message) and read back."""
    audit = snapshot_audit(spark, folder)
    out = fresh_folder(spark, "quarantine")
    audit.errors.write.parquet(out)
    return spark.read.parquet(out).select("file_id", "path", "error_kind", "line")


def extract_statement_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Every emitted statement: ``file_id, seq, line, kind, callee``."""
    audit = snapshot_audit(spark, folder)
    return audit.stmts.select(
        "file_id", "seq", "line", "kind",
        F.when(F.col("kind") == "call", resolved_name(F.col("callee"))).alias("callee"))


def _statements_in(spark: SparkSession, folder: str, lang: str) -> DataFrame:
    """Statements of one language; files in others are not parsed."""
    files = tables.routed(tables.snapshot_rows(spark, folder)).filter(F.col("lang") == lang)
    return extract.statement_facts(extract.parse_files(files))


def extract_python_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Full facts of Python files: blocks, targets and references with
    their tree-edge labels and enclosing calls."""
    return _statements_in(spark, folder, "py").select(
        "file_id", "seq", "line", "kind", "blocks",
        F.when(F.col("kind") == "call", resolved_name(F.col("callee"))).alias("callee"),
        "targets", "refs")


def extract_imp_facts(spark: SparkSession, folder: str) -> DataFrame:
    """IMP statements: ``file_id, seq, line, kind, target, callee, reads,
    calls`` with sorted distinct variable and call names."""
    return _statements_in(spark, folder, "imp").select(
        "file_id", "seq", "line", "kind",
        F.when(F.col("kind") == "assign", F.col("targets")[0]["name"]).alias("target"),
        F.when(F.col("kind") == "call", F.col("callee")["member"]).alias("callee"),
        F.array_sort(F.array_distinct(F.transform(
            F.filter("refs", lambda r: r["var"].isNotNull()), lambda r: r["var"]))).alias("reads"),
        F.array_sort(F.array_distinct(F.transform(
            F.filter("refs", lambda r: r["callee"].isNotNull()), lambda r: r["callee"]["member"]))).alias("calls"),
    )


def visible_statements(spark: SparkSession, folder: str) -> DataFrame:
    audit = snapshot_audit(spark, folder, read_once=("visible",))
    return audit.visible.select("file_id", "seq", "line", "kind")


def variable_definitions(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_audit(spark, folder, read_once=("visible",)).defs


def resolve_callees(spark: SparkSession, folder: str) -> DataFrame:
    """Every call site's policy name: ``file_id, seq, name, n``."""
    audit = snapshot_audit(spark, folder)
    return statements.call_sites(audit.stmts)


def flow_references(spark: SparkSession, folder: str) -> DataFrame:
    """Variables whose value can reach each visible statement under the
    default policy: ``file_id, seq, var``."""
    audit = snapshot_audit(spark, folder)
    masked = audit.masked.filter(F.col("policy_id") == DEFAULT_POLICY).drop("policy_id")
    return audit.reads.join(masked, ["file_id", "seq", "ref"], "left_anti").select(
        "file_id", "seq", "var").distinct()


def reaching_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Read-to-write links under the default policy:
    ``file_id, src_seq, dst_seq``."""
    audit = snapshot_audit(spark, folder)
    return flow.edges_for(audit.edges, DEFAULT_POLICY)


# -- policy matching ----------------------------------------------------------

def tag_sources(spark: SparkSession, folder: str, policy_id: str = DEFAULT_POLICY) -> DataFrame:
    audit = snapshot_audit(spark, folder, [policy_id])
    return audit.seeds.select("file_id", "seq", "tag")


def classify_sinks(spark: SparkSession, folder: str, policy_id: str = DEFAULT_POLICY) -> DataFrame:
    audit = snapshot_audit(spark, folder, [policy_id])
    return audit.sinks.select("file_id", "seq", "line", "sink", "match_kind")


def recommend_remediation(spark: SparkSession, folder: str,
                          policy_id: str = DEFAULT_POLICY) -> DataFrame:
    audit = snapshot_audit(spark, folder, [policy_id])
    return audit.sinks.select("file_id", "seq", "lang", "sink", "recommendation")


# -- propagation and findings -------------------------------------------------

def propagate_taint(spark: SparkSession, folder: str, policy_id: str = DEFAULT_POLICY) -> DataFrame:
    audit = snapshot_audit(spark, folder, [policy_id])
    return audit.taint.select("file_id", "seq", "tag")


def detect_leaks(spark: SparkSession, folder: str, policy_id: str = DEFAULT_POLICY) -> DataFrame:
    """Every leak finding of the snapshot under one policy."""
    audit = snapshot_audit(spark, folder, [policy_id], FINDINGS_ONCE)
    return audit.findings_of(policy_id).select(*FINDING_COLUMNS)


def multi_tag_findings(spark: SparkSession, folder: str, policy_id: str = DEFAULT_POLICY) -> DataFrame:
    """Findings exposing two or more kinds of personal data."""
    found = detect_leaks(spark, folder, policy_id)
    return found.filter(F.size("pii_types") >= 2).select(
        "file_id", "seq", "line", "sink", "pii_types", F.size("pii_types").alias("n_tags"))


def findings_by_advice(spark: SparkSession, folder: str, policy_id: str = DEFAULT_POLICY) -> DataFrame:
    audit = snapshot_audit(spark, folder, [policy_id], FINDINGS_ONCE)
    return audit.findings_of(policy_id).groupBy("lang", "recommendation").agg(
        F.count(F.lit(1)).alias("n_findings"), F.countDistinct("file_id").alias("n_files"))


def taint_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest assignment hops from a source to each tainted statement, and
    the greatest such distance in its file."""
    audit = snapshot_audit(spark, folder)
    taint = audit.taint.filter(F.col("policy_id") == DEFAULT_POLICY)
    per_file = taint.groupBy("file_id").agg(F.max("hops").alias("file_max_hops"))
    return taint.join(per_file, "file_id").select("file_id", "seq", "tag", "hops", "file_max_hops")


def _provenance(audit: CorpusAudit) -> DataFrame:
    """Per default-policy finding and tag, the seeded statements it came
    from, with their lines."""
    origins = flow.provenance(audit.seeds, audit.flows).filter(
        F.col("policy_id") == DEFAULT_POLICY)
    found = audit.findings_of(DEFAULT_POLICY).select("file_id", "seq", F.explode("pii_types").alias("tag"))
    rows = found.join(origins.drop("policy_id"), ["file_id", "seq", "tag"])
    lines = audit.facts("seq", "line").select("file_id", F.col("seq").alias("source_seq"), F.col("line").alias("source_line"))
    flat = rows.select("file_id", "seq", "tag", F.explode("origins").alias("source_seq")).join(
        lines, ["file_id", "source_seq"])
    return flat.groupBy("file_id", "seq", "tag").agg(
        F.array_sort(F.collect_list(F.struct("source_seq", "source_line"))).alias("src")).select(
        "file_id", "seq", "tag",
        F.col("src.source_seq").alias("source_seqs"), F.col("src.source_line").alias("source_lines"))


def finding_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """For each finding and tag, the source statements its data came from."""
    return _provenance(snapshot_audit(spark, folder))


def unused_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Source calls whose data reaches no sink in the file."""
    audit = snapshot_audit(spark, folder)
    used = _provenance(audit).select("file_id", "tag", F.explode("source_seqs").alias("seq")).distinct()
    seeds = audit.seeds.filter(F.col("policy_id") == DEFAULT_POLICY).select("file_id", "seq", "tag")
    lines = audit.facts("seq", "line").select("file_id", "seq", "line")
    return seeds.join(used, ["file_id", "seq", "tag"], "left_anti").join(lines, ["file_id", "seq"]).select(
        "file_id", "seq", "tag", "line")


def file_verdicts(spark: SparkSession, folder: str, policy_id: str = DEFAULT_POLICY) -> DataFrame:
    """clean, leak or error for every snapshot file under one policy."""
    audit = snapshot_audit(spark, folder, [policy_id], FINDINGS_ONCE)
    return audit.verdicts_of(policy_id, columns=()).select("file_id", "status", "n_findings", "exit_code")


def render_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One text report per analysed file under the default policy, written
    to one folder per repository and read back."""
    audit = snapshot_audit(spark, folder)
    reports = findings_ops.render_reports(audit.analysed, audit.findings_of(DEFAULT_POLICY))
    out = fresh_folder(spark, "reports")
    findings_ops.write_reports(reports.join(audit.files.select("file_id", "repo_id"), "file_id"), out)
    return spark.read.parquet(out).select("file_id", "path", "report")


def top_leaky_files(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k files with most findings (then most distinct tags, then
    lowest id)."""
    audit = snapshot_audit(spark, folder)
    found = audit.findings_of(DEFAULT_POLICY)
    n_tags = found.select("file_id", F.explode("pii_types").alias("tag")).groupBy("file_id").agg(
        F.countDistinct("tag").alias("n_tags"))
    per_file = found.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_findings")).join(n_tags, "file_id")
    order = [F.desc("n_findings"), F.desc("n_tags"), F.asc("file_id")]
    top = per_file.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.join(audit.analysed.select("file_id", "path"), "file_id").select(
        "rank", "file_id", "path", "n_findings", "n_tags")


def sink_usage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sink name: calls, calls that receive personal data, and share."""
    audit = snapshot_audit(spark, folder)
    sinks = audit.sinks.filter(F.col("policy_id") == DEFAULT_POLICY)
    hit = audit.findings_of(DEFAULT_POLICY).select("file_id", "seq", F.lit(1).alias("hit"))
    return sinks.join(hit, ["file_id", "seq"], "left").groupBy("sink").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count("hit").alias("n_findings")).withColumn(
        "leak_share", F.col("n_findings") / F.col("n_calls"))


def statement_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Emitted statements by language and kind, and how many are visited."""
    audit = snapshot_audit(spark, folder)
    visible = statements.visible_statements(audit.stmts)
    flagged = audit.stmts.select("file_id", "seq", "lang", "kind").join(
        visible.select("file_id", "seq", F.lit(1).alias("seen")), ["file_id", "seq"], "left")
    return flagged.groupBy("lang", "kind").agg(
        F.count(F.lit(1)).alias("n_statements"), F.count("seen").alias("n_visible"),
        F.countDistinct("file_id").alias("n_files"))


# Syntax-tree nodes whose blocks count as each kind of code structure.
BLOCK_KINDS = {
    "function": ["FunctionDef", "AsyncFunctionDef"],
    "class": ["ClassDef"],
    "loop": ["For", "While"],
    "try": ["Try", "ExceptHandler"],
}


def findings_by_block(spark: SparkSession, folder: str, policy_id: str = DEFAULT_POLICY) -> DataFrame:
    """Visited statements and findings per kind of enclosing block.  A
    statement counts once under each kind around it, or under ``none``."""
    audit = snapshot_audit(spark, folder, [policy_id], FINDINGS_ONCE)
    nodes = F.transform("blocks", lambda b: F.substring_index(b, ".", 1))
    kinds = F.array_compact(F.array(*[
        F.when(F.arrays_overlap(nodes, F.array(*map(F.lit, names))), F.lit(kind)) for kind, names in BLOCK_KINDS.items()]))
    hit = audit.findings_of(policy_id).select("file_id", "seq", F.lit(1).alias("hit"))
    placed = audit.visible.select(
        "file_id", "seq", F.when(F.size(kinds) > 0, kinds).otherwise(F.array(F.lit("none"))).alias("kinds"))
    return placed.join(hit, ["file_id", "seq"], "left").select(F.explode("kinds").alias("block"), "hit").groupBy("block").agg(
        F.count(F.lit(1)).alias("n_statements"), F.count("hit").alias("n_findings"))


def sink_candidates(spark: SparkSession, folder: str, policy_id: str = DEFAULT_POLICY) -> DataFrame:
    """Functions that receive personal data in calls of their own but that
    the policy does not know as sinks."""
    audit = snapshot_audit(spark, folder, [policy_id])
    calls = audit.visible.where(F.col("kind") == "call").select("file_id", "seq", resolved_name(F.col("callee")).alias("name"))
    reached = audit.taint.select("file_id", "seq", "tag").join(
        calls.join(audit.sinks.select("file_id", "seq"), ["file_id", "seq"], "left_anti"), ["file_id", "seq"])
    per_file = reached.groupBy("name", "file_id").agg(
        F.count_distinct("seq").alias("n"), F.collect_set("tag").alias("tags"))
    per_repo = per_file.join(audit.files.select("file_id", "repo_id"), "file_id").groupBy("name", "repo_id").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_files"), F.array_distinct(F.flatten(F.collect_set("tags"))).alias("tags"))
    return per_repo.groupBy("name").agg(
        F.sum("n").alias("n_calls"), F.sum("n_files").alias("n_files"), F.count("repo_id").alias("n_repos"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("tags")))).alias("tags"))


def analysis_coverage_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each analysable file the analysis visits."""
    audit = snapshot_audit(spark, folder)
    entered = F.forall("blocks", lambda b: b.isin(*statements.ENTERED_BLOCKS))
    counts = audit.facts("seq", "blocks").groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_statements"),
        F.sum(F.when(entered, 1).otherwise(0)).cast("bigint").alias("n_visible"))
    out = audit.analysed.select("file_id", "lang").join(counts, "file_id", "left").select(
        "file_id", "lang",
        F.coalesce("n_statements", F.lit(0)).cast("bigint").alias("n_statements"),
        F.coalesce("n_visible", F.lit(0)).cast("bigint").alias("n_visible"))
    return out.select(
        "*", (F.col("n_statements") - F.col("n_visible")).alias("n_skipped"),
        F.when(F.col("n_statements") > 0,
               F.col("n_visible") / F.col("n_statements")).alias("coverage"))


def source_call_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Calls of each default source function per repository, nested or
    not, whether or not their value leaks."""
    audit = snapshot_audit(spark, folder)
    names = matching.source_rules(audit.rules).filter(
        F.col("policy_id") == DEFAULT_POLICY).select(F.col("name").alias("source_name"))
    calls = audit.all_refs.filter(F.col("name").isNotNull()).select(
        "file_id", F.col("name").alias("source_name")).join(F.broadcast(names), "source_name")
    per = calls.join(audit.files.select("file_id", "repo_id"), "file_id").groupBy(
        "repo_id", "source_name").agg(F.count(F.lit(1)).alias("n_calls"),
                                      F.countDistinct("file_id").alias("n_files"))
    repo_names = tables.repos(spark, folder).select("repo_id", F.trim("repo_name").alias("repo_name"))
    return per.join(repo_names, "repo_id", "left").select(
        "repo_id", "repo_name", "source_name", "n_calls", "n_files")


# -- several policies at once ------------------------------------------------

def policy_rules(spark: SparkSession, folder: str) -> DataFrame:
    return stored_rules(spark, folder)


def policy_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return policy.policy_rejects(tables.policies(spark, folder))


def policy_rule_diff(spark: SparkSession, folder: str, before: str = DEFAULT_POLICY,
                     after: str = "strict-egress") -> DataFrame:
    rules, _ = chosen_rules(spark, folder, [before, after])
    return policy.policy_rule_diff(rules, before, after)


def audit_all_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Findings per accepted policy and file, from one parse of each file
    and one propagation for all policies."""
    audit = all_policies_audit(spark, folder, ON_THE_WAY)
    counts = audit.findings.groupBy("policy_id", "file_id").agg(F.count(F.lit(1)).alias("n_findings"))
    tags = audit.findings.select("policy_id", "file_id", F.explode("pii_types").alias("tag")).distinct()
    tag_sets = tags.groupBy("policy_id", "file_id").agg(F.array_sort(F.collect_list("tag")).alias("tags"))
    return counts.join(tag_sets, ["policy_id", "file_id"]).select("policy_id", "file_id", "n_findings", "tags")


def policy_coverage(spark: SparkSession, folder: str) -> DataFrame:
    audit = all_policies_audit(spark, folder)
    return audit.findings.select("policy_id", "file_id", F.explode("pii_types").alias("tag")).groupBy(
        "policy_id", "tag").agg(F.count(F.lit(1)).alias("n_findings"),
                                F.countDistinct("file_id").alias("n_files"))


def flow_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the analysis under each accepted policy."""
    audit = all_policies_audit(spark, folder)
    ids = audit.rules.select("policy_id").distinct()
    n_files = audit.analysed.count()
    n_statements = audit.facts("seq").count()
    edges = audit.edges.select(F.explode(F.col("dead_in")).alias("policy_id"))
    n_edges_total = audit.edges.count()
    dead = edges.groupBy("policy_id").agg(F.count(F.lit(1)).alias("n_dead"))
    found = audit.findings.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("n_findings"),
        F.sum(F.when(F.size("pii_types") >= 2, 1).otherwise(0)).cast("bigint").alias("n_multi_tag"),
        F.countDistinct("file_id").alias("n_leaky_files"))
    hops = audit.taint.groupBy("policy_id").agg(F.max("hops").alias("max_hops"))
    return ids.join(dead, "policy_id", "left").join(found, "policy_id", "left").join(
        hops, "policy_id", "left").select(
        "policy_id",
        F.lit(n_files).cast("bigint").alias("n_files"),
        F.lit(n_statements).cast("bigint").alias("n_statements"),
        (F.lit(n_edges_total) - F.coalesce("n_dead", F.lit(0))).cast("bigint").alias("n_edges"),
        F.coalesce("n_findings", F.lit(0)).cast("bigint").alias("n_findings"),
        F.coalesce("n_multi_tag", F.lit(0)).cast("bigint").alias("n_multi_tag"),
        F.coalesce("n_leaky_files", F.lit(0)).cast("bigint").alias("n_leaky_files"),
        F.coalesce("max_hops", F.lit(0)).cast("int").alias("max_hops"))


def _impact(spark, folder, before, after):
    audit = snapshot_audit(spark, folder, [before, after], ON_THE_WAY)
    return audit, findings_ops.policy_impact(audit.findings_of(before), audit.findings_of(after))


def policy_impact(spark: SparkSession, folder: str, before: str = DEFAULT_POLICY,
                  after: str = "strict-egress") -> DataFrame:
    """Findings that switching policies adds or removes."""
    return _impact(spark, folder, before, after)[1]


def policy_impact_by_repo(spark: SparkSession, folder: str, before: str = DEFAULT_POLICY,
                          after: str = "strict-egress") -> DataFrame:
    audit, impact = _impact(spark, folder, before, after)
    return impact.join(audit.files.select("file_id", "repo_id"), "file_id").groupBy("repo_id").agg(
        F.sum(F.when(F.col("change") == "added", 1).otherwise(0)).cast("bigint").alias("added"),
        F.sum(F.when(F.col("change") == "removed", 1).otherwise(0)).cast("bigint").alias("removed"))


def sanitizer_effect(spark: SparkSession, folder: str, after: str = "sanitizers") -> DataFrame:
    """Default-policy findings whose tags shrink once sanitizers are
    declared; ``new_pii_types`` is empty when the finding disappears."""
    audit = snapshot_audit(spark, folder, [DEFAULT_POLICY, after], ON_THE_WAY)
    old = audit.findings_of(DEFAULT_POLICY).select("file_id", "seq", "sink", "pii_types")
    new = audit.findings_of(after).select("file_id", "seq", F.col("pii_types").alias("new_pii_types"))
    both = old.join(new, ["file_id", "seq"], "left").withColumn(
        "new_pii_types", F.coalesce("new_pii_types", F.array().cast("array<string>")))
    shrunk = (F.size(F.array_except("new_pii_types", "pii_types")) == 0) & (
        F.size("new_pii_types") < F.size("pii_types"))
    return both.filter(shrunk).select("file_id", "seq", "sink", "pii_types", "new_pii_types")


def sanitizer_candidates(spark: SparkSession, folder: str, policy_id: str = DEFAULT_POLICY) -> DataFrame:
    """Which functions, if each alone were made to clean its input, would
    remove findings or reduce their tags: where one fix pays most."""
    audit = snapshot_audit(spark, folder, [policy_id])
    return sanitizers.sanitizer_candidates(sanitizers.unavoidable_calls(
        audit.findings, audit.refs, audit.links, audit.masked, audit.rules, small=audit.small_rules))
