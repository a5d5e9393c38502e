"""Policy documents: validation, rule rows, rule differences and their
effect on findings."""

import pytest

from leakline.operators import policy
from leakline.plans.analysis import CorpusAudit
from programs import ALL_CASES, ANON, EXT, LOG, case_files, policy_table

# Made-up policy documents for the tests.
DOCS = {
    "default": "{}",
    "custom": '{"sources": {"get_token": "secret", "get_email": ["contact", "email", "email"]},'
              ' "sinks": {"log": "Custom advice", "emit": "Emit advice"}, "owner": "x"}',
    "sanitizer": '{"sources": {"get_email": []}}',
    "no_patterns": '{"sink_patterns": []}',
    "empty_pattern": '{"sink_patterns": [""]}',
    "upper_pattern": '{"sink_patterns": ["Kafka", "kafka"]}',
    "blank": "   ",
    "white_space": "\n\t ",
    "null_text": None,
    "trailing": "{} trailing",
    "two_documents": "{}{}",
    "null_tag": '{"sources": {"get_x": ["x", null]}}',
    "null_pattern": '{"sink_patterns": [null]}',
    "broken": '{"sources": ',
    "array": "[1, 2]",
    "dup_key": '{"sinks": {"a": "x"}, "sinks": {"b": "y"}}',
    "bad_sources": '{"sources": {"get_x": 3}}',
    "bad_patterns": '{"sink_patterns": "log"}',
    "bad_sinks": '{"sinks": {"log": ["a"]}}',
}


@pytest.fixture(scope="module")
def rules(spark):
    table = policy_table(spark, DOCS)
    return {(r.policy_id, r.kind, r.name): (r.tags, r.advice)
            for r in policy.policy_rules(table).collect()}, table


def test_rejects(spark, rules):
    _, table = rules
    got = {r.policy_id: r.reason for r in policy.policy_rejects(table).collect()}
    assert got == {"white_space": "missing", "trailing": "malformed", "two_documents": "malformed",
                   "null_tag": "shape", "null_pattern": "shape", "blank": "missing", "null_text": "missing", "broken": "malformed", "dup_key": "malformed",
                   "array": "shape", "bad_sources": "shape", "bad_patterns": "shape", "bad_sinks": "shape"}


def test_default_rules(rules):
    got, _ = rules
    default = {k[1:]: v for k, v in got.items() if k[0] == "default"}
    assert default[("source", "get_dob")] == (["date_of_birth"], None)
    assert default[("sink", "send_analytics")] == (None, ANON)
    assert default[("sink", "post_to_server")] == (None, EXT)
    assert default[("sink", "write_log")] == (None, LOG)
    assert sorted(n for k, n in default if k == "pattern") == sorted(
        ["log", "analytics", "api", "server", "report", "track", "monitor"])
    assert len(default) == 7 + 6 + 7


def test_upserts_and_replacements(rules):
    got, _ = rules
    assert got[("custom", "source", "get_email")] == (["contact", "email"], None)
    assert got[("custom", "source", "get_token")] == (["secret"], None)
    assert got[("custom", "source", "get_ssn")] == (["ssn"], None)
    assert got[("custom", "sink", "log")] == (None, "Custom advice")
    assert got[("custom", "sink", "emit")] == (None, "Emit advice")
    assert got[("sanitizer", "source", "get_email")] == ([], None)
    assert not [k for k in got if k[0] == "no_patterns" and k[1] == "pattern"]
    assert [k[2] for k in got if k[0] == "empty_pattern" and k[1] == "pattern"] == [""]
    assert sorted(k[2] for k in got if k[0] == "custom" and k[1] == "pattern") == sorted(
        ["log", "analytics", "api", "server", "report", "track", "monitor"])


def test_unknown_policy_fails(spark, rules):
    _, table = rules
    with pytest.raises(policy.PolicyRejected):
        policy.rules_for(policy.policy_rules(table), ["broken"])


def test_rule_diff(spark, rules):
    _, table = rules
    chosen = policy.rules_for(policy.policy_rules(table), ["default", "custom"])
    got = {(r.kind, r.name): (r.change, r.old_tags, r.new_tags, r.old_advice, r.new_advice)
           for r in policy.policy_rule_diff(chosen, "default", "custom").collect()}
    assert got == {
        ("source", "get_email"): ("changed", ["email"], ["contact", "email"], None, None),
        ("source", "get_token"): ("added", None, ["secret"], None, None),
        ("sink", "log"): ("changed", None, None, LOG, "Custom advice"),
        ("sink", "emit"): ("added", None, None, None, "Emit advice"),
    }


@pytest.fixture(scope="module")
def findings(spark, rules):
    _, table = rules
    files, ids = case_files(spark, ALL_CASES)
    accepted = ["default", "custom", "sanitizer", "no_patterns", "empty_pattern", "upper_pattern"]
    audit = CorpusAudit(files, policy.rules_for(policy.policy_rules(table), accepted))
    out = {}
    for r in audit.findings.collect():
        out.setdefault((r.policy_id, r.file_id), []).append((r.line, r.sink, list(r.pii_types), r.recommendation))
    return ids, out


def test_sanitizer_removes_tag(findings):
    ids, out = findings
    assert (("sanitizer", ids["direct"])) not in out
    assert out[("sanitizer", ids["augassign_unions"])] == [(3, "log", ["phone"], LOG)]
    # A sanitizer call is clean and still hides its arguments.
    assert ("sanitizer", ids["source_masks_args"]) not in out


def test_custom_tags_and_advice(findings):
    ids, out = findings
    assert out[("custom", ids["direct"])] == [(2, "log", ["contact", "email"], "Custom advice")]
    assert out[("custom", ids["login_is_sink"])] == [(2, "login", ["contact", "email"], LOG)]


def test_pattern_replacement(findings):
    ids, out = findings
    # Without patterns only exact sinks remain.
    assert ("no_patterns", ids["login_is_sink"]) not in out
    assert ("no_patterns", ids["fstring"]) not in out
    assert out[("no_patterns", ids["direct"])] == [(2, "log", ["email"], LOG)]
    # An empty pattern makes every whole-statement call a sink.
    assert out[("empty_pattern", ids["no_leak_print"])] == [(2, "print", ["email"], LOG)]
    assert out[("empty_pattern", ids["nested_receiver_name"])] == [(2, "info", ["email"], LOG)]
    # Patterns are not lower-cased, so an upper-case one never matches.
    assert ("upper_pattern", ids["login_is_sink"]) not in out


def test_adding_a_pattern_never_removes_findings(findings):
    _, out = findings
    base = {k[1]: v for k, v in out.items() if k[0] == "no_patterns"}
    wider = {k[1]: v for k, v in out.items() if k[0] == "default"}
    for fid, rows in base.items():
        assert set(map(str, rows)) <= set(map(str, wider[fid]))
