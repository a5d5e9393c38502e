"""Fact-level and inventory jobs over the stored corpus equal a second,
independent statement-by-statement evaluation."""

import collections

import pytest
from leakline.plans import snapshot


def _row(r, name):
    values = tuple(tuple(v) if isinstance(v, list) else round(v, 9) if isinstance(v, float) else v for v in r)
    return values[:3] if name == "quarantine_errors" else values


def test_facts_by_language_make_up_all_facts(spark, sf0001):
    shared = ["file_id", "seq", "line", "kind", "callee"]
    python, imp = snapshot.extract_python_facts(spark, sf0001), snapshot.extract_imp_facts(spark, sf0001)
    both = collections.Counter(map(tuple, python.select(shared).unionByName(imp.select(shared)).collect()))
    assert both == collections.Counter(map(tuple, snapshot.extract_statement_facts(spark, sf0001).select(shared).collect()))
    paths = spark.read.parquet(f"{sf0001}/source_files.parquet").select("file_id", "path").distinct()
    assert {p.rsplit(".", 1)[1].lower() for (p,) in python.join(paths, "file_id").select("path").distinct().collect()} == {"py"}
