"""Syntax facts of one Python file.

This is the per-file helper that executors run inside the extraction stage.
It knows nothing about policies or taint: it only records, for every
assignment, augmented assignment and whole-statement call, which names the
statement writes, which variables and calls its right side (or its
arguments) contains, and along which syntax-tree edges each of them sits.
Every decision about what those facts mean is taken later by Spark
expressions and joins.

Tree edges are labelled ``NodeClass.field`` (``Call.args``,
``Subscript.value``); a binary operation is labelled by its operator
(``Add.left``, ``Mod.right``).  Walks are iterative so that very deep
expressions cannot exhaust the interpreter stack.
"""

from __future__ import annotations

import ast
import warnings

# List fields that hold nested statement blocks.
_BLOCK_FIELDS = ("body", "handlers", "orelse", "finalbody", "cases")
# Fields that never hold an expression worth visiting: contexts, operators and plain values.
_SKIP_FIELDS = ("ctx", "op", "ops", "id", "attr", "arg", "conversion", "is_async", "kind", "type_comment")


class ParseFailure(Exception):
    """The file is not valid Python for the running interpreter."""

    def __init__(self, message: str, line: int | None):
        super().__init__(message)
        self.line = line


def callee_parts(func: ast.AST) -> dict:
    """Receiver and member of a call's function expression.

    ``f()`` gives member ``f``; ``o.m()`` with a plain-name receiver gives
    receiver ``o`` and member ``m``; any other attribute call gives only the
    member; any other callee gives neither.
    """
    if isinstance(func, ast.Name):
        return {"receiver": None, "member": func.id}
    if isinstance(func, ast.Attribute):
        base = func.value
        return {"receiver": base.id if isinstance(base, ast.Name) else None, "member": func.attr}
    return {"receiver": None, "member": None}


class _Path:
    """A set of edge labels, and where the edges of a node below it lead."""

    def __init__(self, labels: frozenset):
        self.labels = labels
        self.sorted = sorted(labels)
        self._steps: dict = {}

    def steps(self, node: ast.AST) -> list:
        """``(field, path below it)`` of a node's fields, last field first."""
        owner = type(node.op) if type(node) is ast.BinOp else type(node)
        out = self._steps.get(owner)
        if out is None:
            out = self._steps[owner] = [
                (field, _path(self.labels | {f"{owner.__name__}.{field}"}))
                for field in reversed(node._fields) if field not in _SKIP_FIELDS]
        return out


_PATHS: dict = {}


def _path(labels: frozenset = frozenset()) -> _Path:
    """The path with these labels; the same few sets recur, so memoised."""
    out = _PATHS.get(labels)
    if out is None:
        out = _PATHS[labels] = _Path(labels)
    return out


_CALLS: dict = {}


def _calls(inside: frozenset) -> list[dict]:
    out = _CALLS.get(inside)
    if out is None:
        out = [{"receiver": r, "member": m}
               for r, m in sorted(inside, key=lambda p: (p[0] or "", p[1] or ""))]
        if len(_CALLS) < 100_000:
            _CALLS[inside] = out
    return out


def expression_refs(roots) -> list[dict]:
    """Variables read and calls made under the given expression roots.

    ``roots`` is a sequence of ``(node, via)`` pairs, ``via`` being the
    labels already on the path.  Each reference carries the distinct labels
    on its path and the distinct calls that enclose it.
    """
    refs: list[dict] = []
    stack = [(node, _path(frozenset(via)), frozenset(), []) for node, via in reversed(list(roots))]
    while stack:
        node, path, inside, calls = stack.pop()
        kind = type(node)
        if kind is ast.Constant:
            continue
        if kind is ast.Name:
            if type(node.ctx) is ast.Load:
                refs.append({"var": node.id, "callee": None, "via": path.sorted, "inside": calls})
            continue
        if kind is ast.Call:
            parts = callee_parts(node.func)
            refs.append({"var": None, "callee": parts, "via": path.sorted, "inside": calls})
            inside = inside | {(parts["receiver"], parts["member"])}
            calls = _calls(inside)
        for field, below in path.steps(node):
            value = getattr(node, field, None)
            if isinstance(value, ast.AST):
                stack.append((value, below, inside, calls))
            elif type(value) is list:
                stack.extend([(item, below, inside, calls) for item in reversed(value) if isinstance(item, ast.AST)])
    return refs


def target_names(target: ast.AST) -> list[dict]:
    """Names stored by an assignment target, with the labels above them."""
    out: list[dict] = []
    stack = [(target, _path())]
    while stack:
        node, path = stack.pop()
        if type(node) is ast.Name:
            if type(node.ctx) is ast.Store:
                out.append({"name": node.id, "via": path.sorted})
            continue
        for field, below in path.steps(node):
            value = getattr(node, field, None)
            if isinstance(value, ast.AST):
                stack.append((value, below))
            elif type(value) is list:
                stack.extend([(item, below) for item in reversed(value) if isinstance(item, ast.AST)])
    return out


def _statement(node: ast.stmt, blocks: tuple) -> dict | None:
    if isinstance(node, ast.Assign):
        targets = [t for tgt in node.targets for t in target_names(tgt)]
        return _row("assign", node.lineno, blocks, None, targets, expression_refs([(node.value, ())]))
    if isinstance(node, ast.AnnAssign) and node.value is not None:
        return _row("assign", node.lineno, blocks, None, target_names(node.target),
                    expression_refs([(node.value, ())]))
    if isinstance(node, ast.AugAssign):
        return _row("augassign", node.lineno, blocks, None, target_names(node.target),
                    expression_refs([(node.value, ())]))
    if isinstance(node, ast.Expr) and isinstance(node.value, ast.Call):
        call = node.value
        roots = [(call.func, ("Call.func",))]
        roots += [(arg, ("Call.args",)) for arg in call.args]
        roots += [(kw.value, ("Call.keywords", "keyword.value")) for kw in call.keywords]
        return _row("call", call.lineno, blocks, callee_parts(call.func), [], expression_refs(roots))
    return None


def _row(kind, line, blocks, callee, targets, refs) -> dict:
    return {"line": line, "kind": kind, "blocks": list(blocks), "callee": callee,
            "targets": targets, "refs": refs}


_BLOCKS: dict = {}


def _blocks(kind: type) -> list:
    """``(field, label)`` of the fields in which nodes of a kind hold blocks, last first."""
    out = _BLOCKS.get(kind)
    if out is None:
        out = _BLOCKS[kind] = [(f, f"{kind.__name__}.{f}") for f in reversed(kind._fields) if f in _BLOCK_FIELDS]
    return out


def python_statements(source: str) -> list[dict]:
    """Emitted statements of a Python file in source order, numbered from 1.

    Raises ``ParseFailure`` when the interpreter's parser rejects the text.
    """
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            tree = ast.parse(source)
    except SyntaxError as exc:
        raise ParseFailure(f"{type(exc).__name__}: {exc.msg}", exc.lineno) from None
    except (ValueError, RecursionError, MemoryError, OverflowError) as exc:
        raise ParseFailure(f"{type(exc).__name__}: {exc}", None) from None

    if len(_PATHS) > 10_000:
        _PATHS.clear()
    rows: list[dict] = []
    stack = [(iter(tree.body), ())]
    while stack:
        items, blocks = stack[-1]
        node = next(items, None)
        if node is None:
            stack.pop()
            continue
        if isinstance(node, ast.stmt):
            row = _statement(node, blocks)
            if row is not None:
                row["seq"] = len(rows) + 1
                rows.append(row)
        for field, label in _blocks(type(node)):
            stack.append((iter(getattr(node, field)), (*blocks, label)))
    return rows
