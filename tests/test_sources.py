"""Table reading: declared schemas are enforced, paths route to a
language by their last extension, and text is normalised as a text-mode
read would do."""

import pytest
from pyspark.sql import functions as F

from leakline import schemas
from leakline.functions.paths import language_of
from leakline.functions.text import text_mode
from leakline.sources import tables


def test_schema_mismatch_fails(spark, tmp_path):
    path = str(tmp_path / "repos.parquet")
    # A made-up repos table whose repo_id is a string.
    spark.createDataFrame([("1", "a", None, "public")],
                          "repo_id string, repo_name string, owner_team string, visibility string").write.parquet(path)
    with pytest.raises(tables.SchemaMismatch) as failure:
        tables.read_table(spark, path, schemas.REPOS)
    assert "repo_id" in str(failure.value) and "created_ts" in str(failure.value)


def test_declared_schema_reads(spark, sf0001):
    files = tables.read_named(spark, sf0001, "source_files")
    assert files.schema == schemas.SOURCE_FILES


@pytest.mark.parametrize("path, lang", [
    ("a/b/x.py", "py"), ("X.PY", "py"), ("deep/y.Imp", "imp"), ("x.py.bak", None), ("x.pyi", None),
    ("notes.txt", None), ("Makefile", None), (".py", None), ("dir.py/file", None), ("a/.py", None),
    ("a/..py", "py"), ("v1.2/z.imp", "imp"),
])
def test_route_language(spark, path, lang):
    got = spark.createDataFrame([(path,)], "path string").select(language_of(F.col("path"))).first()[0]
    assert got == lang


def test_text_mode(spark):
    rows = [("a\r\nb\rc\n",), ("\ufeffx\r\n",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(text_mode(F.col("t"))).collect()]
    assert got == ["a\nb\nc\n", "\ufeffx\n", "", None]
