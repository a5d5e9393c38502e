"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_mode(content: Column) -> Column:
    """Universal newlines: ``\\r\\n`` and lone ``\\r`` become ``\\n``.

    Nulls stay null and a leading byte-order mark is kept, as a text-mode
    read would do.
    """
    return F.regexp_replace(content, "\r\n?", "\n")
