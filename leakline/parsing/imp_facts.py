"""Syntax facts of one IMP file.

IMP is a line-oriented language of two statement forms::

    name := expr          # assignment
    name(arg, arg, ...)   # call

An expression is one or more terms joined by ``+``; a term is a quoted
string (either quote, no escapes, may span lines), a variable name or a
call.  Spaces, tabs and ``#`` comments are ignored; any other character
(digits, ``.``, ``=``, ``@``...) is an error, as are trailing commas,
grouping parentheses and line breaks inside a statement.

Line numbers count newline tokens only, so a newline inside a string does
not advance them.  The facts have the same shape as the Python ones, with
IMP's ``+`` labelled ``Add.left``/``Add.right`` and call arguments
``Call.args``.
"""

from __future__ import annotations

import re

from leakline.parsing.python_facts import ParseFailure, _calls

# Token kinds, tried in this order after any blanks and comment; ``bad``
# catches any other character.
_TOKENS = re.compile(
    r"[ \t]*(?:#[^\n]*)?(?:"
    r"(?P<name>[A-Za-z_][A-Za-z0-9_]*)"
    r"|(?P<newline>\n)"
    r"|(?P<lpar>\()"
    r"|(?P<rpar>\))"
    r"|(?P<string>\"[^\"]*\"|'[^']*')"
    r"|(?P<plus>\+)"
    r"|(?P<comma>,)"
    r"|(?P<assign>:=)"
    r"|(?P<eof>\Z)"
    r"|(?P<bad>.))",
    re.DOTALL,
)


def _scan(source: str) -> list[tuple[str, str, int]]:
    tokens = []
    append = tokens.append
    line = 1
    for match in _TOKENS.finditer(source):
        kind = match.lastgroup
        append((kind, match[kind], line))
        if kind == "newline":
            line += 1
        elif kind == "bad":
            raise ParseFailure(f"unexpected character {match[kind]!r}", line)
    return tokens


_NO_CALLS = frozenset()
_ENDS = ("newline", "eof")

# Edge labels as bits, and the sorted labels of every combination.
_ARGUMENT, _LEFT, _RIGHT = 4, 1, 2
_LABELS = [[name for bit, name in ((_LEFT, "Add.left"), (_RIGHT, "Add.right"), (_ARGUMENT, "Call.args")) if bits & bit]
           for bits in range(8)]


def _fail(expected: str, token: tuple[str, str, int]):
    raise ParseFailure(f"expected {expected}, found {token[0]} {token[1]!r}", token[2])


def _label_sides(refs: list[dict], terms: list[int]) -> None:
    """Labels every ref of a sum by the side of ``+`` on which its term stands.

    ``terms`` holds where the refs of each term begin.  ``a + b + c`` reads
    as ``(a + b) + c``, so a middle term is on the right of one and the left
    of another.
    """
    for number, (low, high) in enumerate(zip(terms, [*terms[1:], len(refs)])):
        sides = (_LEFT if number < len(terms) - 1 else 0) | (_RIGHT if number else 0)
        if sides:
            for ref in refs[low:high]:
                ref["via"] |= sides


def _reads(tokens: list[tuple[str, str, int]], at: int, arguments: bool) -> tuple[list[dict], int]:
    """The refs of a statement whose value, or whose argument list, begins at
    ``at``, and where the next statement begins.

    One pass over the tokens with a stack of the calls that are still open,
    so nesting may be as deep as the file likes.
    """
    refs: list[dict] = []
    terms, inside = [0], _NO_CALLS
    open_calls = [(terms, inside)] if arguments else []
    term_due, may_close = True, arguments
    while True:
        token = tokens[at]
        kind, text, _ = token
        at += 1
        if kind == "rpar" and open_calls and (may_close or not term_due):
            _label_sides(refs, terms)
            terms, inside = open_calls.pop()
            term_due = may_close = False
            if arguments and not open_calls:
                if tokens[at][0] not in _ENDS:
                    _fail("the end of the line", tokens[at])
                return refs, at
        elif term_due and kind == "string":
            term_due = may_close = False
        elif term_due and kind == "name":
            called = tokens[at][0] == "lpar"
            refs.append({"name": text, "called": called, "inside": inside,
                         "via": _ARGUMENT if open_calls else 0})
            if called:
                at += 1
                open_calls.append((terms, inside))
                terms, inside = [len(refs)], inside | {(None, text)}
            term_due = may_close = called
        elif term_due:
            _fail("a string, name or call", token)
        elif kind == "plus":
            terms.append(len(refs))
            term_due = True
        elif kind == "comma" and open_calls:
            _label_sides(refs, terms)
            terms, term_due = [len(refs)], True
        elif kind in _ENDS and not open_calls:
            _label_sides(refs, terms)
            return refs, at - 1
        else:
            _fail("')' or ','" if open_calls else "the end of the line", token)


def _call(name: str) -> dict:
    return {"receiver": None, "member": name}


def imp_statements(source: str) -> list[dict]:
    """Emitted statements of an IMP file, numbered from 1.

    Raises ``ParseFailure`` on any lexical or grammatical error.
    """
    tokens, rows, at = _scan(source), [], 0
    while tokens[at][0] != "eof":
        kind, name, line = tokens[at]
        if kind == "newline":
            at += 1
            continue
        form = tokens[at + 1][0]
        if kind != "name" or form not in ("assign", "lpar"):
            _fail("a statement", tokens[at])
        refs, at = _reads(tokens, at + 2, arguments=form == "lpar")
        rows.append({
            "seq": len(rows) + 1, "line": line, "kind": "assign" if form == "assign" else "call", "blocks": [],
            "callee": _call(name) if form == "lpar" else None,
            "targets": [{"name": name, "via": []}] if form == "assign" else [],
            "refs": [{"var": None if r["called"] else r["name"], "callee": _call(r["name"]) if r["called"] else None,
                      "via": _LABELS[r["via"]], "inside": _calls(r["inside"])} for r in refs]})
    return rows
