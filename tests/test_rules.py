"""Rule-level checks: each made-up program's findings, errors, verdicts
and reports under the built-in policy, all computed in one Spark job."""

import pytest

from leakline.operators import findings as findings_ops
from leakline.operators import policy
from leakline.plans.analysis import CorpusAudit
from programs import ALL_CASES, case_files, policy_table


@pytest.fixture(scope="module")
def audited(spark):
    files, ids = case_files(spark, ALL_CASES)
    rules = policy.rules_for(policy.policy_rules(policy_table(spark, {"default": "{}"})), ["default"])
    audit = CorpusAudit(files, rules)
    found = {}
    for r in audit.findings_of("default").collect():
        found.setdefault(r.file_id, []).append((r.seq, r.line, r.sink, list(r.pii_types), r.recommendation))
    errors = {r.file_id: r.error_kind for r in audit.errors.collect()}
    verdicts = {r.file_id: (r.status, r.n_findings, r.exit_code) for r in audit.verdicts_of("default").collect()}
    reports = {r.file_id: r.report for r in
               findings_ops.render_reports(audit.analysed, audit.findings_of("default")).collect()}
    return ids, found, errors, verdicts, reports


@pytest.mark.parametrize("name", sorted(ALL_CASES))
def test_case_findings(audited, name):
    ids, found, errors, verdicts, _ = audited
    fid = ids[name]
    expected = ALL_CASES[name][2]
    if expected is None:
        assert fid in errors
        assert verdicts[fid] == ("error", 0, 1)
        return
    assert fid not in errors
    got = [f[1:] for f in sorted(found.get(fid, []))]
    assert got == [tuple(e) for e in expected]
    assert verdicts[fid] == (("leak", len(expected), 1) if expected else ("clean", 0, 0))


def test_error_kinds(audited):
    ids, _, errors, _, _ = audited
    assert errors[ids["syntax_error"]] == "parse"
    assert errors[ids["byte_order_mark"]] == "parse"
    assert errors[ids["imp_number"]] == "parse"
    assert errors[ids["unsupported_pyi"]] == "unsupported"
    assert errors[ids["dot_only"]] == "unsupported"


def test_same_line_findings_keep_distinct_seq(audited):
    ids, found, _, _, _ = audited
    seqs = [f[0] for f in found[ids["same_line_twice"]]]
    assert len(set(seqs)) == 2


def test_report_text(audited):
    ids, _, _, _, reports = audited
    assert reports[ids["no_leak_print"]] == "No PII leaks detected."
    assert reports[ids["empty_file"]] == "No PII leaks detected."
    assert ids["syntax_error"] not in reports
    assert reports[ids["chained"]] == (
        "PII LEAK at line 2\n  Sink: log\n  PII types exposed: {name}\n"
        "  Recommendation: Redact PII before logging\n\n"
        "PII LEAK at line 3\n  Sink: log\n  PII types exposed: {name}\n"
        "  Recommendation: Redact PII before logging")
    assert "PII types exposed: {email, phone}" in reports[ids["augassign_unions"]]


def test_results_ignore_partitioning(spark, audited):
    """The same corpus split into many partitions, with every file
    duplicated under a second id, gives the same findings per file."""
    ids, found, _, _, _ = audited
    files, _ = case_files(spark, ALL_CASES)
    from pyspark.sql import functions as F

    doubled = files.unionByName(files.withColumn("file_id", F.col("file_id") + 1000)).repartition(13)
    rules = policy.rules_for(policy.policy_rules(policy_table(spark, {"default": "{}"})), ["default"])
    got = {}
    for r in CorpusAudit(doubled, rules).findings_of("default").collect():
        got.setdefault(r.file_id, []).append((r.seq, r.line, r.sink, list(r.pii_types), r.recommendation))
    for fid, rows in found.items():
        assert sorted(got[fid]) == sorted(rows)
        assert sorted(got[fid + 1000]) == sorted(rows)
    assert len(got) == 2 * len(found)
