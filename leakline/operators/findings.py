"""Findings and what is derived from them: verdicts, reports and the
effect of a policy change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NO_LEAKS = "No PII leaks detected."

FINDING_COLUMNS = ["seq", "line", "sink", "pii_types", "recommendation"]


def detect_leaks(sinks: DataFrame, taint: DataFrame, key: str = "file_id") -> DataFrame:
    """One finding per sink call that receives at least one tag:
    ``policy_id, key, seq, line, lang, sink, pii_types, recommendation``.

    ``pii_types`` is the sorted, distinct union of the tags reaching the
    call's arguments.  Two sink calls on one line are two findings.
    """
    reached = taint.select("policy_id", key, "seq", "tag")
    return sinks.join(reached, ["policy_id", key, "seq"]).groupBy(
        "policy_id", key, "seq", "line", "lang", "sink", "recommendation").agg(
        F.array_sort(F.collect_set("tag")).alias("pii_types")).select(
        "policy_id", key, "seq", "line", "lang", "sink", "pii_types", "recommendation")


def file_verdicts(files: DataFrame, findings: DataFrame, errors: DataFrame,
                  key: str = "file_id") -> DataFrame:
    """``clean``, ``leak`` or ``error`` for every file, with the number of
    findings and the exit code (0 clean, 1 otherwise).

    ``findings`` is for one policy; ``files`` has one row per file.
    """
    counts = findings.groupBy(key).agg(F.count(F.lit(1)).alias("n_found"))
    bad = errors.select(key, F.lit(True).alias("in_error"))
    out = files.join(counts, key, "left").join(bad, key, "left")
    status = (F.when(F.col("in_error"), F.lit("error"))
              .when(F.coalesce(F.col("n_found"), F.lit(0)) > 0, F.lit("leak"))
              .otherwise(F.lit("clean")))
    n_findings = F.when(F.col("in_error"), F.lit(0)).otherwise(F.coalesce(F.col("n_found"), F.lit(0)))
    return out.select(
        "*", status.alias("status"), n_findings.cast("bigint").alias("n_findings")).select(
        *[c for c in files.columns], "status", "n_findings",
        F.when(F.col("status") == "clean", F.lit(0)).otherwise(F.lit(1)).cast("int").alias("exit_code"))


def _finding_text(line, sink, tags, advice):
    return F.format_string(
        "PII LEAK at line %d\n  Sink: %s\n  PII types exposed: {%s}\n  Recommendation: %s",
        line, sink, F.array_join(tags, ", "), advice)


def render_reports(analysed: DataFrame, findings: DataFrame, key: str = "file_id") -> DataFrame:
    """One plain-text report per analysed file: ``key, path, report``.

    Findings appear in statement order as four-line blocks separated by a
    blank line; a file without findings reads ``No PII leaks detected.``
    """
    blocks = findings.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(
        "seq", _finding_text(F.col("line"), F.col("sink"), F.col("pii_types"),
                             F.col("recommendation")).alias("text")))).alias("blocks"))
    text = F.array_join(F.transform("blocks", lambda b: b["text"]), "\n\n")
    return analysed.select(key, "path").join(blocks, key, "left").select(
        key, "path", F.coalesce(F.rtrim(text), F.lit(NO_LEAKS)).alias("report"))


def write_reports(reports: DataFrame, out: str) -> None:
    """Write reports (with ``repo_id``) to one folder per repository.

    The rows of a repository are brought together first, so that it gets a
    few files and not one from every task.  Rebalancing deals a repository
    holding a large share of all files over several tasks."""
    together = reports.hint("rebalance", "repo_id")
    together.sortWithinPartitions("repo_id").write.partitionBy("repo_id").parquet(out)


def policy_impact(before: DataFrame, after: DataFrame, key: str = "file_id") -> DataFrame:
    """Findings that switching policies adds or removes, as multisets of
    whole finding rows: ``key, seq, line, sink, pii_types, recommendation,
    change``.  A finding whose tags or advice change is one ``removed``
    and one ``added`` row."""
    cols = [key, *FINDING_COLUMNS]
    old = before.select(*cols)
    new = after.select(*cols)
    added = new.exceptAll(old).withColumn("change", F.lit("added"))
    removed = old.exceptAll(new).withColumn("change", F.lit("removed"))
    return added.unionByName(removed)


def first_per(df: DataFrame, partition: list[str], order: list) -> DataFrame:
    """The first row of each partition under ``order``."""
    rank = F.row_number().over(Window.partitionBy(*partition).orderBy(*order))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")
