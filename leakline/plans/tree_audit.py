"""The audit of a source tree, such as a checkout, under a JSON policy file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakline.operators import findings as findings_ops
from leakline.operators import policy
from leakline.plans.analysis import CorpusAudit
from leakline.sources.tree import scan_tree

POLICY = "policy file"


def policy_file_rules(spark: SparkSession, path: str | None = None) -> tuple[DataFrame, bool]:
    """Rules of a JSON policy file, or the built-in rules without one, and
    whether they are a checked-small table.  A missing file and a policy that
    is not accepted raise an error."""
    if path is None:
        text = spark.createDataFrame([("{}",)], "value string")
    else:
        text = spark.read.text(path, wholetext=True)
    policies = text.select(F.lit(POLICY).alias("policy_id"), F.col("value").alias("policy_json"))
    return policy.requested_rules(policy.policy_rules(policies), [POLICY])


def audit_tree(spark: SparkSession, root: str, out: str, policy_path: str | None = None) -> dict[str, str]:
    """Audit every file below ``root`` and write the tables ``files``,
    ``findings``, ``errors``, ``reports`` and ``verdicts`` under ``out``.

    The policy is checked before any file is read.  Executors must see
    ``root`` at the same path.  Returns the folder of each table."""
    rules, small = policy_file_rules(spark, policy_path)
    paths = {name: f"{out}/{name}" for name in ("files", "findings", "errors", "reports", "verdicts")}
    scan_tree(spark, root).write.parquet(paths["files"])
    audit = CorpusAudit(spark.read.parquet(paths["files"]), rules, small_rules=small)
    found = audit.findings_of(POLICY)
    found.select("file_id", *findings_ops.FINDING_COLUMNS).write.parquet(paths["findings"])
    audit.errors.write.parquet(paths["errors"])
    findings_ops.render_reports(audit.analysed, found).write.parquet(paths["reports"])
    findings_ops.file_verdicts(
        audit.files.select("file_id", "path"), spark.read.parquet(paths["findings"]),
        spark.read.parquet(paths["errors"])).write.parquet(paths["verdicts"])
    return paths
