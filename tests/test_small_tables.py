"""Jobs over one small set of tables made up for the tests, against values written by hand."""

import datetime as dt

import pytest

from leakline import schemas
from leakline.plans import snapshot, tree_audit
from leakline.plans.analysis import FINDINGS_ONCE

LOG = "Redact PII before logging"
T0 = dt.datetime(2025, 6, 1)
FILES = [
    (1, 1, "a.py", "e = get_email()\nlog(e)\n"),
    (1, 1, "a.py", "e = get_email()\nlog(e)\n"),
    (2, 1, "b.py", "class A:\n    for x in y:\n        log(get_name(), get_ssn())\n"),
    (3, 2, "c.imp", "x := get_phone()\nsave(x)\n"),
    (4, 2, "d.py", None),
    (5, 3, "e.txt", "text"),
]
CHANGES = [
    (11, 1, "a.py", "modify", "log(get_email())\n", 2),
    (12, 2, "b.py", "modify", "", 3),
    (13, 2, "b.py", "modify", "log(get_name(), get_ssn())\n", 4),
    (14, 3, "c.imp", "DELETE", None, 5),
]
ADDED = [(15, 6, "f.py", "add", "send_to_api(get_dob())\n", 6)] * 2
POLICIES = [("default", "{}", T0), ("quiet", '{"sources": {"get_email": []}}', T0)]


def write_changes(spark, folder, rows):
    full = [(c, f, 1, path, op, text, f"commit{c}", dt.datetime(2026, 1, day), dt.datetime(2026, 1, day, 1))
            for c, f, path, op, text, day in rows]
    spark.createDataFrame(full, schemas.FILE_CHANGES).write.mode("append").parquet(f"{folder}/file_changes.parquet")


@pytest.fixture
def folder(spark, tmp_path):
    files = [(i, repo, path, text, None, f"start{i}", T0, T0) for i, repo, path, text in FILES]
    spark.createDataFrame(files, schemas.SOURCE_FILES).write.parquet(f"{tmp_path}/source_files.parquet")
    spark.createDataFrame(POLICIES, schemas.SCAN_POLICIES).write.parquet(f"{tmp_path}/scan_policies.parquet")
    write_changes(spark, tmp_path, CHANGES)
    return str(tmp_path)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def test_snapshot_jobs(spark, folder):
    assert rows(snapshot.dedupe_snapshot(spark, folder)) == [(1, 2)]
    assert rows(snapshot.findings_by_block(spark, folder)) == [("class", 1, 1), ("loop", 1, 1), ("none", 4, 1)]
    assert rows(snapshot.sink_candidates(spark, folder)) == [("save", 1, 1, 1, ["phone"])]
    assert rows(snapshot.multi_tag_findings(spark, folder), "file_id", "line", "pii_types", "n_tags") == [(2, 3, ["name", "ssn"], 2)]
    assert rows(snapshot.findings_by_advice(spark, folder)) == [("py", LOG, 2, 2)]
    assert rows(snapshot.top_leaky_files(spark, folder)) == [(1, 2, "b.py", 1, 2), (2, 1, "a.py", 1, 1)]


def test_policy_jobs(spark, folder):
    assert rows(snapshot.audit_all_policies(spark, folder)) == [
        ("default", 1, 1, ["email"]), ("default", 2, 1, ["name", "ssn"]), ("quiet", 2, 1, ["name", "ssn"])]
    assert rows(snapshot.policy_coverage(spark, folder)) == [
        ("default", "email", 1, 1), ("default", "name", 1, 1), ("default", "ssn", 1, 1), ("quiet", "name", 1, 1), ("quiet", "ssn", 1, 1)]
    assert rows(snapshot.policy_impact(spark, folder, after="quiet"), "file_id", "sink", "pii_types", "change") == [
        (1, "log", ["email"], "removed")]
    assert rows(snapshot.policy_impact_by_repo(spark, folder, after="quiet")) == [(1, 0, 1)]
    assert rows(snapshot.sanitizer_effect(spark, folder, after="quiet"), "file_id", "pii_types", "new_pii_types") == [(1, ["email"], [])]


def test_tree_audit_under_a_policy_file(spark, tmp_path):
    root = tmp_path / "tree"
    for path, text in {"mono/a/x.py": b"log(get_email())\n", "mono/_b/__init__.py": b"", "c.imp": b"tell(get_ssn())", "d.py": b"\xff"}.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text)
    policy = tmp_path / "policy.json"
    policy.write_text('{"sinks": {"tell": "Do not tell"},\n "sink_patterns": []}')
    out = tree_audit.audit_tree(spark, str(root), f"{tmp_path}/out", str(policy))
    assert rows(spark.read.parquet(out["verdicts"]), "path", "status", "n_findings", "exit_code") == [
        ("c.imp", "leak", 1, 1), ("d.py", "error", 0, 1), ("mono/_b/__init__.py", "clean", 0, 0), ("mono/a/x.py", "leak", 1, 1)]
    policy.write_text("[]")
    with pytest.raises(ValueError):
        tree_audit.audit_tree(spark, str(root), f"{tmp_path}/other", str(policy))


def test_jobs_read_and_keep_only_what_they_use(spark, folder):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        for job in (snapshot.visible_statements, snapshot.variable_definitions):
            plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
            assert "ReadSchema" in plan and "InMemoryTableScan" not in plan and "inside" not in plan
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    audit = snapshot.snapshot_audit(spark, folder, read_once=FINDINGS_ONCE)
    assert rows(audit.findings, "file_id", "line") == [(1, 2), (2, 3)]
    assert not audit.findings.is_cached and not audit.links.is_cached and audit.refs.is_cached
