"""Sanitizer candidates against an audit that tries every name as a sanitizer on its own."""

import collections

from leakline.operators import policy, sanitizers, statements
from leakline.plans import snapshot
from leakline.plans.analysis import CorpusAudit
from leakline.sources import tables
from programs import ALL_CASES, case_files, policy_table

# Programs made up for the test: ways that part and meet, nested calls, and calls without a name.
PROGRAMS = [
    "e = get_email()\na = clean(e)\nb = clean(wrap(e))\nlog(a, b)\nlog(a, e)\n",
    "n = get_name()\nif x:\n    n = mask(n)\nlog(n)\nlog(mask(n), get_ssn())\n",
    "e = get_email()\ne += pad(get_name())\ne += pad(e)\nlog(pad(e))\nlog(f()(e))\n",
    "log(get_email(clean(get_name())))\nclean(get_email())\nlog(wrap(clean(get_email()), wrap(get_email())))\n",
    "log(get_email)\n",
]


def tried(spark, files, chosen=None):
    """Removed and reduced findings and their files, from one policy for every name, or for every chosen one."""
    base = policy.rules_for(policy.policy_rules(policy_table(spark, {"default": "{}"})), ["default"])
    facts = CorpusAudit(files, base)
    sources = {r.name for r in base.where("kind = 'source'").collect()}
    names = chosen or sorted({r.name for r in statements.call_sites(facts.stmts).collect()} - sources)
    rows = base.collect()
    several = [r.asDict() | {"policy_id": f"try {i}"} for i in range(len(names)) for r in rows]
    several += [{"policy_id": f"try {i}", "kind": "source", "name": n, "tags": [], "advice": None} for i, n in enumerate(names)]
    every = spark.createDataFrame([tuple(r[c] for c in base.columns) for r in several] + [tuple(r) for r in rows], base.schema)
    found = collections.defaultdict(dict)
    for r in CorpusAudit(files, every, parsed=facts.parsed).findings.select("policy_id", "file_id", "seq", "pii_types").collect():
        found[r.policy_id][r.file_id, r.seq] = r.pii_types
    out = set()
    for i, name in enumerate(names):
        after = found[f"try {i}"]
        gone = [k for k in found["default"] if k not in after]
        less = [k for k, tags in found["default"].items() if k in after and after[k] != tags]
        if gone or less:
            out.add((name, len(gone), len(less), len({k[0] for k in gone + less})))
    return out


def test_equals_trying_each_name_alone(spark):
    cases, _ = case_files(spark, ALL_CASES)
    own = spark.createDataFrame([(10_000 + i, f"p{i}.py", text) for i, text in enumerate(PROGRAMS)], "file_id long, path string, content string")
    files = cases.select("file_id", "path", "content").unionByName(own)
    rules = policy.rules_for(policy.policy_rules(policy_table(spark, {"default": "{}"})), ["default"])
    audit = CorpusAudit(files, rules)
    calls = sanitizers.unavoidable_calls(audit.findings, audit.refs, audit.links, audit.masked, audit.rules)
    got = {tuple(r) for r in sanitizers.sanitizer_candidates(calls).collect()}
    assert got == tried(spark, files)
    assert {("mask", 1, 1, 1), ("pad", 1, 2, 1)} & got


def test_snapshot_query_equals_trying_each_name_alone(spark, sf0001):
    files = tables.snapshot_rows(spark, sf0001).select("file_id", "path", "content")
    got = snapshot.sanitizer_candidates(spark, sf0001)
    assert got.columns == ["name", "n_removed", "n_reduced", "n_files"]
    rows = sorted(map(tuple, got.collect()), key=lambda r: -r[1] - r[2])
    assert all(r[1] + r[2] > 0 for r in rows)
    most = [r[0] for r in rows[:8]]
    assert set(rows[:8]) == tried(spark, files, most)
