"""Hard negatives, embedding duplicates and phrases against direct computations on rows made up for the tests."""

import collections
import random
import re
import types

import numpy as np
import pytest
from pyspark.sql import functions as F

from leakline.llm import embedding_duplicates, hard_negatives, phrase_mining
from leakline.session import ship_package

VECTORS = "vec_id long, label int, embedding array<float>, score double, cell string"
BAD = [None, [None] * 6, [float("nan")] * 6, [0.1, float("inf"), 0.0, 0.0, 0.0, 0.0]]


@pytest.fixture(scope="module")
def session(spark):
    ship_package(spark)
    return spark


def vectors(session, rows):
    """Rows with columns whose names the operators use too."""
    return session.createDataFrame([(*row, 0.5, "x") for row in rows], VECTORS)


def floats(vector):
    return [float(x) for x in np.asarray(vector, dtype=np.float32)]


def test_hard_negatives_equal_brute_force(session):
    rng = np.random.default_rng(3)
    base = rng.normal(size=6)
    rows = [(i, i % 3, floats(base + rng.normal(size=6))) for i in range(160)]
    rows += [(i, i % 3, rows[1][2]) for i in range(160, 180)]  # ties
    rows += [(-4, 1, floats(-base)), (200, 7, floats(base))]  # negative scores; a label of one row
    odd = [(300 + i, 1, v) for i, v in enumerate(BAD)] + [(310, None, floats(base)), (None, 1, floats(base)), rows[5], rows[0]]
    ids, labels = (np.array([r[k] for r in rows]) for k in (0, 1))
    whole = np.floor(256 * np.array([r[2] for r in rows])).astype(int)
    want = []
    for i in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[i]
        order = [x for x in np.lexsort((ids, -scores)) if x != i]
        for p in [x for x in order if labels[x] == labels[i]][:5]:
            near = [x for x in order if labels[x] != labels[i] and 30 * scores[p] <= 100 * scores[x] <= 90 * scores[p]]
            want += [(ids[i], ids[p], n, ids[x], scores[p], scores[x]) for n, x in enumerate(near[:10], 1)]
    assert len(want) > 100
    table = vectors(session, rows + odd)
    for block_rows in (16384, 30):
        got = hard_negatives.mine(table, F.col("vec_id") % 20 == 0, block_rows=block_rows).collect()
        assert sorted(map(tuple, got)) == sorted(want)
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0


def test_embedding_duplicates_equal_brute_force(session):
    rng = np.random.default_rng(4)
    rows = []
    for label, size in ((0, 60), (1, 2), (1, 3), (2, 25)):
        base = rng.normal(size=6)
        rows += [(len(rows) + i, label, floats(base + rng.normal(size=6) * 0.12)) for i in range(size)]
    rows += [(i, i % 3, floats(rng.normal(size=6))) for i in range(len(rows), len(rows) + 40)]
    chain = [(500 + i, 4, floats([np.cos(i * 0.15), np.sin(i * 0.15), 0, 0, 0, 0])) for i in range(9)]
    copies = [(-7, 0, rows[3][2]), (600, 1, rows[3][2]), (601, 0, floats(2 * np.array(rows[3][2]))), rows[9]]
    rows += chain
    alone = [(700 + i, 1, v) for i, v in enumerate([*BAD, [0.0] * 6, []])] + [(710, None, rows[3][2])]
    linked = sorted({(i, k, tuple(v)) for i, k, v in rows + copies})
    units = np.array([v for *_, v in linked])
    units /= np.linalg.norm(units, axis=1)[:, None]
    labels, ids = np.array([r[1] for r in linked]), np.array([r[0] for r in linked])
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    root = ids.copy()
    for _ in ids:
        root = np.where(near, root, ids.max()).min(1)
    want = [(i, n - 1, r, i == r) for i, n, r in zip(ids, near.sum(1), root, strict=True)] + [(r[0], 0, r[0], True) for r in alone]
    table = vectors(session, [*rows, *copies, *alone, (None, 1, rows[0][2])])
    for share_rows in (4096, 7):
        got = embedding_duplicates.near_duplicates(table, share_rows=share_rows).collect()
        assert sorted(map(tuple, got)) == sorted(want)
    assert embedding_duplicates.near_duplicates(table.limit(0)).count() == 0


def mined(rows, support, top):
    """The phrase statistics written out directly."""
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(k)), strict=False))
    out = []
    for lang, found in counts.items():
        frequent = {p: n for p, n in found.items() if len(p) > 1 and n >= support}
        held = {q for p, n in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * n >= 50 * frequent[q]}
        ranked = []
        for p, n in frequent.items():
            score, k = min((1_000_000 * n * n // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            if p not in held:
                ranked.append((-score, -n, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -n, a, b, totals[lang], -s) for i, (s, n, p, a, b) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def test_phrases_equal_brute_force(session):
    rng = random.Random(5)
    words = ["new", "York", "city", "of", "the", "straße", "é", "x", "X", "#1", "\u2028", "a\u00a0b"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\r\n"]) for _ in range(60)), rng.choice(["en", "de", None, "und"]))
            for _ in range(240)]
    rows += [(None, "en"), ("", None), (" ;\n", "fr"), ("b " * 5_000, "fr"), *[("one two three", "la")] * 30]
    docs = session.createDataFrame([(t, k, 1, 0) for t, k in rows], "text string, lang string, n int, words int")
    want = mined(rows, 10, 40)
    assert len(want) > 100
    for sample in (0.0, 0.3, 1.0):  # whatever the sample proposes, the result is the same
        assert sorted(map(tuple, phrase_mining.mine(docs, top=40, sample=sample).collect())) == want
    assert phrase_mining.mine(docs.limit(0)).count() == 0


def test_long_texts_are_counted_in_cuts(session, monkeypatch):
    rows = [("to be or not to be. that is " * 500, "en"), ("to be", "en")]
    monkeypatch.setattr(phrase_mining, "SLICE_BYTES", 1000)
    docs = session.createDataFrame(rows, "text string, lang string")
    batch = docs.select(F.col("text").cast("binary"), "lang").toArrow().to_batches()
    counted = collections.Counter()
    for words in phrase_mining._runs(iter(batch)):
        for part in words.spelled(words.phrases(2)[0], 2):
            for row in part.to_pylist():
                counted[row["phrase"]] += row["n"]
    assert (counted["to be"], counted["be or"], counted["is to"]) == (1001, 500, 499) and "be that" not in counted


def test_only_frequent_phrases_are_counted_by_their_words(session):
    docs = session.createDataFrame([("to be or not to be", "en"), ("rare words here", "en")], "text string, lang string")
    batches = docs.select(F.col("text").cast("binary"), "lang").toArrow().to_batches()
    tables = {length: np.zeros(phrase_mining.BITS // 8, dtype=np.uint8) for length in (1, 2, 3)}
    [words] = phrase_mining._runs(iter(batches))
    place = int(words.phrases(2)[1][0]) & (phrase_mining.BITS - 1)  # of "to be"
    tables[2][place >> 3] = 1 << (place & 7)
    counted = [row for part in phrase_mining._spelled(types.SimpleNamespace(value=tables))(iter(batches)) for row in part.to_pylist()]
    assert sorted((row["phrase"], row["n"]) for row in counted) == [("", 9), ("to be", 2)]
