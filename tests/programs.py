"""Small made-up programs for the rule tests, and a helper that analyses a
set of them in one Spark job.

Each case is ``name -> (path, text, expected)`` where ``expected`` is the
list of findings ``(line, sink, tags, advice)`` in statement order, or
``None`` when the file must be in error.
"""

from __future__ import annotations

LOG = "Redact PII before logging"
ANON = "Anonymize before sending to analytics"
EXT = "Remove PII before sending to external sink"

PYTHON_CASES = {
    "direct": ("a.py", "email = get_email()\nlog(email)\n", [(2, "log", ["email"], LOG)]),
    "concat": ("b.py", "a = get_email()\nb = 'x' + a\nsend_to_api(b)\n", [(3, "send_to_api", ["email"], EXT)]),
    "fstring": ("c.py", "n = get_name()\nlogging.info(f'hi {n:>10}')\n",
                [(2, "logging.info", ["name"], LOG)]),
    "dict_values": ("d.py", "d = {'k': get_ssn()}\nsend_analytics(d)\n", [(2, "send_analytics", ["ssn"], ANON)]),
    "dict_keys_clean": ("e.py", "d = {get_ssn(): 1}\nsend_analytics(d)\n", []),
    "augassign_unions": ("f.py", "m = get_email()\nm += get_phone()\nlog(m)\n",
                         [(3, "log", ["email", "phone"], LOG)]),
    "reassign_clears": ("g.py", "e = get_email()\ne = 'safe'\nlog(e)\n", []),
    "branches_in_order": ("h.py", "if c:\n    x = get_email()\nelse:\n    x = 'a'\nlog(x)\n", []),
    "function_body": ("i.py", "def f():\n    log(get_email())\n", [(2, "log", ["email"], LOG)]),
    "async_with_skipped": ("j.py", "async def f():\n    async with a:\n        log(get_email())\n", []),
    "match_skipped": ("k.py", "match v:\n    case 1:\n        log(get_email())\n", []),
    "source_masks_args": ("l.py", "x = get_email(get_ssn())\nlog(x)\n", [(2, "log", ["email"], LOG)]),
    "receiver_ignored": ("m.py", "s = get_email()\nlog(s.lower())\n", []),
    "attribute_base": ("n.py", "s = get_email()\nlog(s.domain)\n", [(2, "log", ["email"], LOG)]),
    "subscript_clean": ("o.py", "s = get_email()\nlog(s[0])\n", []),
    "percent_clean": ("p.py", "s = get_email()\nlog('%s' % s)\n", []),
    "nested_receiver_name": ("q.py", "s = get_email()\nself.logger.info(s)\n", []),
    "login_is_sink": ("r.py", "s = get_email()\nlogin(s)\nprint(s)\nrequests.post(s)\n",
                      [(2, "login", ["email"], LOG)]),
    "unpacking": ("s.py", "a, (b, c) = get_email(), 1\nlog(c)\n", [(2, "log", ["email"], LOG)]),
    "starred_target": ("t.py", "a, *b = get_email(), 1\nlog(b)\n", []),
    "chained": ("u.py", "a = b = get_name()\nlog(a)\nlog(b)\n",
                [(2, "log", ["name"], LOG), (3, "log", ["name"], LOG)]),
    "same_line_twice": ("v.py", "e = get_email(); log(e); log(e)\n",
                        [(1, "log", ["email"], LOG), (1, "log", ["email"], LOG)]),
    "call_line": ("w.py", "e = get_email()\nx = (\n    1)\n(\n    log(e)\n)\n", [(5, "log", ["email"], LOG)]),
    "annotated": ("x.py", "x: str = get_email()\ny: str\nlog(x)\n", [(3, "log", ["email"], LOG)]),
    "ifexp": ("y.py", "a = get_name()\nlog(a if get_ssn() else 'b')\n", [(2, "log", ["name"], LOG)]),
    "keywords": ("z.py", "e = get_email()\nd = {'p': get_phone()}\nsend_to_api(data=e, **d)\n",
                 [(3, "send_to_api", ["email", "phone"], EXT)]),
    "containers": ("aa.py", "e = get_email()\nlog([e], (1, get_dob()), {get_address()})\n",
                   [(2, "log", ["address", "date_of_birth", "email"], LOG)]),
    "other_call_unions": ("ab.py", "e = get_email()\nlog(str(e, get_user_id()))\n",
                          [(2, "log", ["email", "user_id"], LOG)]),
    "self_source": ("ac.py", "a = self.user.get_email()\nb = user.get_email()\nlog(a)\nlog(b)\n",
                    [(3, "log", ["email"], LOG)]),
    "report_error_py": ("ad.py", "report_error(get_ssn())\n", [(1, "report_error", ["ssn"], LOG)]),
    "track_event": ("ae.py", "track_event(get_email())\nmonitor_x(get_name())\n",
                    [(1, "track_event", ["email"], ANON), (2, "monitor_x", ["name"], ANON)]),
    "loops_try": ("af.py",
                  "for i in r:\n    a = get_email()\nelse:\n    b = a\nwhile w:\n    pass\n"
                  "try:\n    c = b\nexcept E:\n    d = c\nelse:\n    e = d\nfinally:\n    log(e)\n",
                  [(14, "log", ["email"], LOG)]),
    "async_for_skipped": ("ag.py", "async def f():\n    async for x in y:\n        e = get_email()\n    log(e)\n", []),
    "try_star_skipped": ("ah.py", "try:\n    e = get_email()\nexcept* E:\n    pass\nlog(e)\n", []),
    "assigned_call_not_sink": ("ai.py", "x = log(get_email())\nreturn_value = send_to_api(get_ssn())\n", []),
    "no_leak_print": ("aj.py", "e = get_email()\nprint(e)\n", []),
    "empty_file": ("__init__.py", "", []),
    "crlf": ("ak.py", "e = get_email()\r\nlog(e)\r\n", [(2, "log", ["email"], LOG)]),
    "lone_cr": ("al.py", "e = get_email()\rlog(e)\r", [(2, "log", ["email"], LOG)]),
    "syntax_error": ("am.py", "def f(:\n    pass\n", None),
    "byte_order_mark": ("an.py", "\ufeffe = get_email()\nlog(e)\n", None),
    "upper_ext": ("AO.PY", "log(get_email())\n", [(1, "log", ["email"], LOG)]),
    "unsupported_pyi": ("ap.pyi", "log(get_email())\n", None),
    "dot_only": ("dir/.py", "log(get_email())\n", None),
    "walrus_clean": ("aq.py", "log((x := get_email()))\n", []),
    "lambda_clean": ("ar.py", "log(lambda: get_email())\n", []),
    "boolop_clean": ("as.py", "log(get_email() or 'x')\n", []),
    "class_body": ("at.py", "class A:\n    e = get_email()\n    log(e)\n", [(3, "log", ["email"], LOG)]),
    "non_ascii": ("au.py", "# café ünïcode\ns = 'naïve'\nlog(get_name(), s)\n", [(3, "log", ["name"], LOG)]),
    "with_block": ("av.py", "with open(p) as f:\n    e = get_email()\nwrite_log(e)\n",
                   [(3, "write_log", ["email"], LOG)]),
    "no_args": ("aw.py", "log()\nsend_to_api()\n", []),
    "long_chain": ("ax.py", "v0 = get_email()\n" + "".join(f"v{i + 1} = v{i}\n" for i in range(150))
                   + "log(v150)\n", [(152, "log", ["email"], LOG)]),
}

IMP_CASES = {
    "imp_direct": ("a.imp", "e := get_email()\nlog(e)\n", [(2, "log", ["email"], LOG)]),
    "imp_concat": ("b.imp", "a := get_name() + \"x\"\nsend_to_api(a)\n", [(2, "send_to_api", ["name"], EXT)]),
    "imp_string_lines": ("c.imp", "x := \"a\nb\"\nlog(get_email())\n", [(2, "log", ["email"], LOG)]),
    "imp_comments": ("d.imp", "# head\n\ne := get_ssn()  # tail\n\nlog(e, 'q')\n", [(5, "log", ["ssn"], LOG)]),
    "imp_number": ("e.imp", "x := 1\n", None),
    "imp_bare_equals": ("f.imp", "x = y\n", None),
    "imp_dot": ("g.imp", "a.b()\n", None),
    "imp_trailing_comma": ("h.imp", "log(a,)\n", None),
    "imp_grouping": ("i.imp", "x := (a)\n", None),
    "imp_report_error": ("j.imp", "report_error(get_ssn())\n", [(1, "report_error", ["ssn"], EXT)]),
    "imp_reassign": ("k.imp", "e := get_email()\ne := \"safe\"\nlog(e)\n", []),
    "imp_nested_calls": ("l.imp", "x := wrap(get_email(get_ssn()), get_phone())\nsend_analytics(x)\n",
                         [(2, "send_analytics", ["email", "phone"], ANON)]),
    "imp_mixed_case_ext": ("m.Imp", "log(get_dob())", [(1, "log", ["date_of_birth"], LOG)]),
    "imp_no_trailing_newline": ("n.imp", "e := get_email()\nlog(e)", [(2, "log", ["email"], LOG)]),
}

ALL_CASES = {**PYTHON_CASES, **IMP_CASES}


def case_files(spark, cases):
    """One file row per case; ``file_id`` follows the sorted case names."""
    names = sorted(cases)
    rows = [(i + 1, 1, cases[n][0], cases[n][1]) for i, n in enumerate(names)]
    ids = {n: i + 1 for i, n in enumerate(names)}
    return spark.createDataFrame(rows, "file_id bigint, repo_id bigint, path string, content string"), ids


def policy_table(spark, docs: dict):
    """A scan-policy table from ``policy_id -> JSON text``."""
    import datetime as dt

    rows = [(k, v, dt.datetime(2026, 1, 1)) for k, v in docs.items()]
    return spark.createDataFrame(rows, "policy_id string, policy_json string, published_ts timestamp_ntz")
