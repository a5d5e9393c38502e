"""Facts of small IMP programs, made up for the tests, against rows written by hand."""

import pytest

from leakline.operators import extract
from leakline.session import ship_package
from leakline.sources.tables import routed

PROGRAMS = {
    "": [],
    "x := a + f(b, 'q')\n\nlog(x) # tail": [(1, "assign", ["x"], ["a", "b"], ["f"]), (3, "call", [], ["x"], [])],
    "s := \"two\nlines\"\nlog(s, g())": [(1, "assign", ["s"], [], []), (2, "call", [], ["s"], ["g"])],
    "if := class\nlog()": [(1, "assign", ["if"], ["class"], []), (2, "call", [], [], [])],
    **dict.fromkeys(["x := 1", "x = y", "a.b()", "log(a,)", "x := (a)", "x", "x := 'a' 'b'", "x := r'a'", "log(a\n)", "log(a) log(b)", "x := 'a", "f(a)(b)",
                     "x := é", "x := a +"]),
}


@pytest.fixture(scope="module")
def facts(spark):
    ship_package(spark)
    rows = [(i, f"p{i}.imp", text) for i, text in enumerate(PROGRAMS)]
    parsed = extract.parse_files(routed(spark.createDataFrame(rows, "file_id long, path string, content string")), "file_id")
    failed = {r.file_id for r in parsed.where("error_message is not null").collect()}
    found = {}
    for r in sorted(extract.statement_facts(parsed, "file_id").collect(), key=lambda r: (r.file_id, r.seq)):
        found.setdefault(r.file_id, []).append(
            (r.line, r.kind, [t.name for t in r.targets or []], [x["var"] for x in r.refs if x["var"]], [x.callee.member for x in r.refs if x.callee]))
    return failed, found


@pytest.mark.parametrize("number", range(len(PROGRAMS)))
def test_statements(facts, number):
    failed, found = facts
    expected = list(PROGRAMS.values())[number]
    assert (number in failed) == (expected is None)
    assert found.get(number, []) == (expected or [])
