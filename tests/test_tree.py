"""Reading a source tree: every file is kept, including names Spark's
file sources skip, and the files analyse like table rows."""

import os

from leakline.operators import policy
from leakline.plans.analysis import CorpusAudit
from leakline.sources.tree import scan_tree
from programs import policy_table


def _write(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as handle:
        handle.write(data)


def test_scan_tree(spark, tmp_path):
    root = str(tmp_path / "repo")
    # Made-up files for the test.
    _write(root, "pkg/__init__.py", b"")
    _write(root, "pkg/_private.py", b"e = get_email()\r\nlog(e)\r\n")
    _write(root, "pkg/.hidden.py", b"log(get_ssn())\n")
    _write(root, "deep/" + "/".join(f"d{i}" for i in range(25)) + "/x.imp", b"log(get_name())\n")
    _write(root, "bad.py", b"\xff\xfe not utf-8")
    _write(root, "notes.md", b"# notes\n")
    _write(root, "top.py", "\ufeffx = 1\n".encode("utf-8"))

    files = scan_tree(spark, root, repo_id=7)
    rows = {r.path: r for r in files.collect()}
    assert set(rows) == {"pkg/__init__.py", "pkg/_private.py", "pkg/.hidden.py", "bad.py", "notes.md", "top.py",
                         "deep/" + "/".join(f"d{i}" for i in range(25)) + "/x.imp"}
    assert rows["pkg/__init__.py"].content == ""
    assert rows["pkg/_private.py"].content == "e = get_email()\nlog(e)\n"
    assert rows["bad.py"].content is None
    assert rows["top.py"].content.startswith("\ufeff")
    assert len({r.file_id for r in rows.values()}) == len(rows)
    assert {r.repo_id for r in rows.values()} == {7}

    rules = policy.rules_for(policy.policy_rules(policy_table(spark, {"default": "{}"})), ["default"])
    audit = CorpusAudit(files, rules)
    verdicts = {r.path: r.status for r in audit.verdicts_of("default").collect()}
    assert verdicts == {"pkg/__init__.py": "clean", "pkg/_private.py": "leak", "pkg/.hidden.py": "leak",
                        "bad.py": "error", "notes.md": "error", "top.py": "error",
                        "deep/" + "/".join(f"d{i}" for i in range(25)) + "/x.imp": "leak"}
