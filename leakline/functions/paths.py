"""Language routing from a file path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUPPORTED = ("py", "imp")


def extension_of(path: Column) -> Column:
    """Lower-cased text after the last dot of the final path component.

    Empty when the only dot is the first character (``.py``) or there is
    no dot at all.
    """
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.lower(F.regexp_extract(name, r"^.+\.([^.]*)$", 1))


def language_of(path: Column) -> Column:
    """``py``, ``imp`` or null (unsupported) for a path, ignoring case."""
    ext = extension_of(path)
    return F.when(ext.isin(*SUPPORTED), ext)
