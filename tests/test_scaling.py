"""How work and output files are spread, on rows made up for the tests."""

import pyarrow as pa
import pytest

from leakline.operators import extract, findings, flow, policy
from leakline.plans.analysis import CorpusAudit


def test_reports_of_a_repository_share_a_file(spark, tmp_path):
    reports = spark.range(0, 400, numPartitions=8).selectExpr(
        "id AS file_id", "concat('f', id) AS path", "'No PII leaks detected.' AS report", "id % 5 AS repo_id")
    findings.write_reports(reports, f"{tmp_path}/reports")
    written = {folder.name: len(list(folder.glob("*.parquet"))) for folder in (tmp_path / "reports").glob("repo_id=*")}
    assert written == {f"repo_id={r}": 1 for r in range(5)}
    assert spark.read.parquet(f"{tmp_path}/reports").select("file_id").distinct().count() == 400


def test_small_texts_are_parsed_by_many_tasks(spark):
    files = spark.range(0, 400).selectExpr(
        "id AS file_id", "'a.py' AS path", "'py' AS lang", "'x = get_email()' AS content").dropDuplicates(["file_id"])
    parsed = extract.parse_files(files)
    assert parsed.rdd.getNumPartitions() >= 2 * spark.sparkContext.defaultParallelism
    assert parsed.where("size(stmts) = 1").count() == 400


def test_tags_spread_along_single_reads(spark):
    """Two reads stand behind the edge from 1 to 2 of each file; policy p masks
    one of them, q both.  Nothing is grouped by edge before the tags spread."""
    links = spark.createDataFrame([(f, 2, r, 1) for f in (1, 2) for r in (0, 1)] + [(1, 3, 0, 2)],
                                  "file_id long, dst_seq int, ref int, src_seq int")
    masked = spark.createDataFrame([(p, f, 2, r) for f in (1, 2) for p, r in (("p", 0), ("q", 0), ("q", 1))],
                                   "policy_id string, file_id long, seq int, ref int")
    seeds = spark.createDataFrame([(p, f, 1, t) for f in (1, 2) for p in "pq" for t in ("email", "ssn")],
                                  "policy_id string, file_id long, seq int, tag string")
    single = flow.masked_links(links, masked)
    assert single.count() == 5
    tags = ("email", "ssn")
    want = sorted([(p, f, 1, t, 0) for p in "pq" for f in (1, 2) for t in tags] + [("p", f, 2, t, 1) for f in (1, 2) for t in tags]
                  + [("p", 1, 3, t, 2) for t in tags])
    for edges in (single, flow.policy_edges(links, masked)):
        assert sorted(map(tuple, flow.propagate(seeds, edges).collect())) == want
        assert {tuple(r.origins) for r in flow.provenance(seeds, edges).collect()} == {(1,)}


def test_masked_reads_are_marked_in_place(spark):
    """With few source rules, links meet no other table before tags spread.
    With many, masked reads are joined to them.  Both give the same tags."""
    text = ("a = get_email()\nb = get_name(a)\nc = a + clean(b)\nd = get_ssn\nlog(c)\nlog(get_name(a), b)\nlog(clean(a))\nlog(len)\n")
    files = spark.createDataFrame([(1, "a.py", text), (2, "b.imp", "a := get_email()\nlog(clean(a))\n")], "file_id long, path string, content string")
    rules = spark.createDataFrame(
        [(p, "source", name, tags, None) for p, name, tags in (
            ("p", "get_email", ["email"]), ("p", "get_name", ["name"]), ("q", "get_email", ["email"]), ("q", "clean", []))]
        + [(p, "sink", "log", None, "redact") for p in "pq"], policy.RULES_SCHEMA)
    few, many = (CorpusAudit(files, rules, small_rules=small) for small in (True, False))
    plans = ["Join LeftOuter" in audit.flows._jdf.queryExecution().optimizedPlan().toString() for audit in (few, many)]
    assert plans == [False, True]
    want = [("p", 1, 5, ["email", "name"]), ("p", 1, 6, ["name"]), ("p", 1, 7, ["email"]), ("p", 2, 2, ["email"]),
            ("q", 1, 5, ["email"]), ("q", 1, 6, ["email"])]
    for audit in (few, many):
        assert sorted((r.policy_id, r.file_id, r.seq, r.pii_types) for r in audit.findings.collect()) == want
        assert sorted(map(tuple, audit.masked.collect())) == sorted(map(tuple, few.masked.collect()))
        audit.release()


def test_files_are_walked_alike_in_batches_of_any_size():
    """Rows of a file without sources give nothing; rows out of order fail."""
    rows = pa.table({"id": pa.array(["a", "a", "b", "b"]), "seq": pa.array([2, 3, 1, 2], pa.int32()),
                     "policy_id": pa.array([None, None, "p", None], pa.string()), "tag": pa.array([None, None, "ssn", None], pa.string()),
                     "src": pa.array([1, 2, None, 1], pa.int32()), "dead_in": pa.array([[], [], None, []], pa.list_(pa.string()))})
    for size in (1, 4):
        found = [row for batch in flow._walk_files(rows.to_batches(size), "id", False) for row in batch.to_pylist()]
        assert [(r["key"], r["seq"], r["value"]) for r in found] == [("b", 1, 0), ("b", 2, 1)]
    swapped = rows.take([1, 0]).to_batches()
    with pytest.raises(RuntimeError, match="out of statement order"):
        list(flow._walk_files(swapped, "id", False))
    with pytest.raises(RuntimeError, match="two runs"):
        list(flow._walk_files(rows.take([0, 2, 1]).to_batches(), "id", False))
