"""Rule-based quality filter as a short-circuit cascade of native expressions.

The rules read counts over a document's whole text.  A bounded sample shows
which documents each rule rejects and how much work its counts take.  The rules
then run in the order of rejections per work, the first that fails deciding.
``keep`` makes the counts of a rule only for documents that passed the rules
before it; ``judge`` returns all counts.  The order changes only the speed: a
document is kept if no rule rejects it.

Null and empty texts have no words and are rejected.  A text without
repetition, symbols or very odd words passes whatever its language.
Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Rows on which the order of the rules is chosen.
SAMPLE_ROWS = 500


def words(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def with_repeated_words(docs: DataFrame) -> DataFrame:
    """Adds how many of ``_words`` stand in a window of three words that occurs twice or more.

    Only texts in which a window repeats go on: there, each window becomes one
    number, its hash above and its place below, and sorting brings equal
    windows together.
    """
    size = F.size("_words")
    windows = F.transform(F.sequence(F.lit(0), size - 3), lambda i: F.xxhash64(
        F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)))
    docs = docs.withColumn("_windows", F.when(size > 3, windows)).withColumn(
        "_mask", F.expr("shiftleft(1L, cast(ceil(log2(size(_words) + 1)) as int)) - 1"))
    keys = F.sort_array(F.transform("_windows", lambda h, i: h.bitwiseAND(F.bitwise_not("_mask")).bitwiseOR(i.cast("long"))))
    docs = docs.withColumn("_keys", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), keys))

    def alike(key: Column, other: Column) -> Column:  # null beyond the ends
        return key.bitwiseXOR(other) <= F.col("_mask")

    def near(key: Column, i: Column) -> Column:
        before, after = F.get("_keys", i - 1), F.get("_keys", i + 1)
        return (alike(key, before) & (key.bitwiseXOR(before) >= 0)) | (alike(key, after) & (key.bitwiseXOR(after) >= 0))

    places = F.transform(F.filter("_keys", near), lambda key: key.bitwiseAND(F.col("_mask")))
    docs = docs.withColumn("_places", F.when(F.col("_keys").isNotNull(), places))
    covered = F.array_distinct(F.concat(
        "_places", F.transform("_places", lambda i: i + 1), F.transform("_places", lambda i: i + 2)))
    return (docs.withColumn("n_repeat_words", F.when(F.col("_places").isNotNull(), F.size(covered)).otherwise(0).cast("long"))
            .drop("_windows", "_mask", "_keys", "_places"))


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _with_count(name: str, pattern: str) -> Callable[[DataFrame], DataFrame]:
    return lambda docs: docs.withColumn(name, F.regexp_count(_text(), F.lit(pattern)).cast("long"))


def with_words(docs: DataFrame) -> DataFrame:
    return (docs.withColumn("_words", words(_text())).withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.char_length(F.array_join("_words", "")).cast("long")))


def with_lines(docs: DataFrame) -> DataFrame:
    return (docs.withColumn("_lines", F.filter(F.split(_text(), "\n"), lambda line: line.rlike(WORD)))
            .withColumn("n_lines", F.size("_lines").cast("long"))
            .withColumn("n_dup_lines", F.col("n_lines") - F.size(F.array_distinct("_lines"))).drop("_lines"))


#: What the rules read: how to add it, and its work for each character and each word.
MEASURES: dict[str, tuple[Callable[[DataFrame], DataFrame], int, int]] = {
    "words": (with_words, 2, 2),
    "symbols": (_with_count("n_symbols", r"[#*$%&|<>]"), 1, 0),
    "lines": (with_lines, 2, 0),
    "capitals": (_with_count("n_capitals", r"\p{Lu}"), 1, 0),
    "repeats": (with_repeated_words, 0, 20),
}

#: What rejects a document.  Each rule names a reason and reads the counts.
RULES: dict[str, Callable[[], Column]] = {
    "short": lambda: F.col("n_words") < 50,
    "repeated words": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "repeated lines": lambda: 100 * F.col("n_dup_lines") > 50 * F.col("n_lines"),
    "symbols": lambda: 100 * F.col("n_symbols") > 20 * F.col("n_words"),
    "capitals": lambda: 100 * F.col("n_capitals") > 50 * F.col("word_chars"),
    "word length": lambda: (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words")),
}
#: The measures that each rule needs.
READS = {
    "short": ["words"],
    "repeated words": ["words", "repeats"],
    "repeated lines": ["lines"],
    "symbols": ["words", "symbols"],
    "capitals": ["words", "capitals"],
    "word length": ["words"],
}


def described(docs: DataFrame) -> DataFrame:
    """Adds the counts that the rules read; a null text has none of anything."""
    return reduce(lambda rows, measure: measure[0](rows), MEASURES.values(), docs).drop("_words")


def cascade(docs: DataFrame) -> list[str]:
    """The rules in the order of rejections per work on the documents' first rows.

    Each place goes to the rule that rejects most of what the rules before it
    left, for the work of the measures that they did not need.
    """
    flags = [rule().alias(name) for name, rule in RULES.items()]
    left = described(docs.select("text")).select(
        F.char_length(_text()).alias("chars"), "n_words", *flags).limit(SAMPLE_ROWS).collect()
    order: list[str] = []
    made: set[str] = set()

    def worth(name: str, left: Sequence, made: set[str]) -> float:
        new = [MEASURES[m] for m in READS[name] if m not in made]
        work = sum(1 + sum(chars * r.chars + each * r.n_words for _, chars, each in new) for r in left)
        return sum(r[name] for r in left) / max(work, 1)

    while len(order) < len(RULES):
        best = max((name for name in RULES if name not in order), key=lambda name: worth(name, left, made))
        order.append(best)
        made.update(READS[best])
        left = [r for r in left if not r[best]]
    return order


def judge(docs: DataFrame) -> DataFrame:
    """Adds the counts, ``rejected_by`` (the first rule of the cascade that fails, else null) and ``kept``.

    Columns of these names that the documents already have are replaced.
    """
    chain = reduce(lambda rest, name: F.when(RULES[name](), F.lit(name)).otherwise(rest),
                   reversed(cascade(docs)), F.lit(None).cast("string"))
    return described(docs).withColumn("rejected_by", chain).withColumn("kept", F.col("rejected_by").isNull())


def keep(docs: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with their own columns."""
    rows = docs.select("text", F.struct("*").alias("_document"))
    made: set[str] = set()
    for name in cascade(docs):
        new = [m for m in READS[name] if m not in made]
        rows = reduce(lambda rows, m: MEASURES[m][0](rows), new, rows)
        if new:  # The row number keeps this filter above the new counts, and later counts above this filter.
            rows = rows.withColumn("_row", F.monotonically_increasing_id())
        rows = rows.where(~RULES[name]() & (F.col("_row") >= 0))
        made.update(new)
    return rows.select("_document.*")
