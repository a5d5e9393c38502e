"""Language identification with interpolated Kneser-Ney character models.

All labelled documents of the training fold are counted: Spark sums how often
every run of four characters occurs in each language.  The runs that make up at
least a millionth of their language, so at most a million of them, make one
model per language, kept as sorted arrays of hashes with their counts.  A text belongs to the language whose
model needs the least cross-entropy per character over the whole text.

Letters count in lower case; everything between letters reads as one blank.
A null text, or one without letters, has no language: ``und`` and score 0.
The score is the share of the best language in the models' posterior, at a
temperature fitted on all texts learned from.  ``rejected`` marks ``und`` and
texts that fit their best model far worse than nearly all texts learned from fit theirs.
Without labelled rows every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakline.llm import arrays
from leakline.llm.tables import stored

ORDER = 4
#: Least share that a run of characters has of all runs of its language; so there are at most 1 / LEAST_SHARE.
LEAST_SHARE = 1e-6
#: Temperatures to choose from.
TEMPERATURES = np.geomspace(1, 1000, 31)
#: Nats a character that a text may need beyond all but a thousandth of its language's texts.
TOLERANCE = 1.0
#: Steps in a nat when texts are counted by their cross-entropy.
STEPS = 1000
ALPHABET = 5_000
#: Bytes of text looked at together; each takes some 50 bytes of memory.
SLICE_BYTES = 1 << 19
UNKNOWN = "und"

_STEP = np.uint64(0xD1342543DE82EF95)


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point its lower-case letter or a blank, and a random value for hashing."""
    lower = np.full(0x110000, 32, dtype=np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            low = char.lower()
            lower[point] = ord(low) if len(low) == 1 else point
    return lower, arrays.mix(np.arange(1, 0x110001, dtype=np.uint64))


def _symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters and single blanks of all texts, each text's offset, and its number of letters.

    Every text starts with three blanks, so that its first letter has a full context.
    """
    _, points, offsets = arrays.codepoints([" " * (ORDER - 1) + t for t in texts])
    found = _letters()[0][points]
    blank = found == 32
    keep = np.ones(len(found), dtype=bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    heads = (offsets[:-1, None] + np.arange(ORDER - 1)).ravel()
    keep[heads] = True
    upto = np.r_[0, np.cumsum(keep)]
    letters = np.r_[0, np.cumsum(~blank)]
    return found[keep], upto[offsets], np.diff(letters[offsets])


def _keys(symbols: np.ndarray) -> list[np.ndarray]:
    """Hashes of the 1 to ORDER symbols that end at each place."""
    value = _letters()[1][symbols]
    keys = [value]
    for _ in range(ORDER - 1):
        longer = value.copy()
        longer[1:] += keys[-1][:-1] * _STEP
        keys.append(longer)
    return keys


def _places(offsets: np.ndarray) -> np.ndarray:
    """True where a symbol of a text is scored: all but the blanks put before it."""
    scored = np.ones(offsets[-1], dtype=bool)
    scored[(offsets[:-1, None] + np.arange(ORDER - 1)).ravel()] = False
    return scored


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums the runs of each language over a whole partition, or a large part of it."""
    held: list[pd.DataFrame] = []

    def summed() -> pd.DataFrame:
        return pd.concat(held).groupby(["lang", "high", "low"], as_index=False, sort=False)["n"].sum()

    for batch in batches:
        arrays.release_memory()
        langs = np.array(batch.column(1).to_pylist(), dtype=object)
        for row, texts in arrays.text_slices(batch.column(0), SLICE_BYTES):
            own = langs[row:row + len(texts)]
            for lang in set(own):
                symbols, offsets, _ = _symbols([texts[i] for i in np.flatnonzero(own == lang)])
                places = np.flatnonzero(_places(offsets))
                codes, distinct = pd.factorize(_keys(symbols)[-1][places])
                at = np.empty(len(distinct), dtype=np.int64)
                at[codes] = places
                s = symbols.astype(np.int64)
                held.append(pd.DataFrame({"lang": lang, "high": s[at - 3] << 21 | s[at - 2], "low": s[at - 1] << 21 | s[at],
                                          "n": np.bincount(codes, minlength=len(distinct))}))
            if sum(map(len, held)) > 1_000_000:
                held = [summed()]
                if len(held[0]) > 500_000:
                    yield pa.RecordBatch.from_pandas(held.pop(), preserve_index=False)
    if held:
        yield pa.RecordBatch.from_pandas(summed(), preserve_index=False)
    held.clear()
    arrays.release_memory()


class _Counts:
    """Sorted hashes with a number for each."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]

    def of(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], 0.0)


class _Model:
    """An interpolated Kneser-Ney model of one language, from its runs of ORDER symbols."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray):
        self.levels = []
        for order in range(ORDER, 0, -1):
            keys = _run_keys(runs, order)
            contexts = _run_keys(runs[:, :-1], order - 1) if order > 1 else np.zeros(len(runs), dtype=np.uint64)
            ones, twos = (counts == 1).sum(), (counts == 2).sum()
            discount = min(0.95, max(0.1, ones / max(ones + 2 * twos, 1)))
            named, group = np.unique(contexts, return_inverse=True)
            self.levels.append((_Counts(keys, counts.astype(float)), _Counts(named, np.bincount(group, counts)),
                                _Counts(named, np.bincount(group).astype(float)), discount))
            if order > 1:  # shorter runs count by how many symbols come before them
                _, first, number = np.unique(_run_keys(runs, order - 1), return_index=True, return_inverse=True)
                runs, counts = runs[first], np.bincount(number)

    def chance(self, keys: list[np.ndarray], contexts: list[np.ndarray]) -> np.ndarray:
        chance = np.full(len(keys[0]), 1 / ALPHABET)
        for order in range(1, ORDER + 1):
            counts, totals, kinds, discount = self.levels[ORDER - order]
            total = totals.of(contexts[order - 1])
            seen = np.maximum(counts.of(keys[order - 1]) - discount, 0) + discount * kinds.of(contexts[order - 1]) * chance
            chance = np.where(total > 0, seen / np.maximum(total, 1), chance)
        return chance


def _run_keys(runs: np.ndarray, order: int) -> np.ndarray:
    key = np.zeros(len(runs), dtype=np.uint64)
    for column in range(runs.shape[1] - order, runs.shape[1]):
        key = key * _STEP + _letters()[1][runs[:, column]]
    return key


class Languages:
    """The models of all languages, with a table of the surprise of every known run."""

    def __init__(self, counts: pd.DataFrame):
        self.names = sorted(counts["lang"].unique())
        high, low = (counts[name].to_numpy(dtype=np.int64) for name in ("high", "low"))
        runs = np.stack([high >> 21, high & 0x1FFFFF, low >> 21, low & 0x1FFFFF], axis=1)
        self.models = [_Model(runs[own], counts["n"].to_numpy(dtype=np.int64)[own])
                       for own in ((counts["lang"] == name).to_numpy(dtype=bool) for name in self.names)]
        known, first = np.unique(_run_keys(runs, ORDER), return_index=True)
        runs = runs[first]
        self.known, self.surprise = known, self._surprise(
            [_run_keys(runs, k) for k in range(1, ORDER + 1)],
            [np.zeros(len(runs), np.uint64), *(_run_keys(runs[:, :-1], k) for k in range(1, ORDER))])
        self.temperature, self.limits = 1.0, np.full(len(self.names), np.inf)

    def _surprise(self, keys: list[np.ndarray], contexts: list[np.ndarray]) -> np.ndarray:
        return np.stack([-np.log(m.chance(keys, contexts)) for m in self.models], axis=1).astype(np.float32)

    def entropy(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cross-entropy per symbol of every text under every model; its symbols; its letters."""
        symbols, offsets, letters = _symbols(texts)
        keys = _keys(symbols)
        places = np.flatnonzero(_places(offsets))
        codes, distinct = pd.factorize(keys[-1][places])
        surprise = np.zeros((len(distinct), len(self.names)), dtype=np.float32)
        at = np.minimum(np.searchsorted(self.known, distinct), len(self.known) - 1)
        hit = self.known[at] == distinct
        surprise[hit] = self.surprise[at[hit]]
        if not hit.all():
            sample = np.empty(len(distinct), dtype=np.int64)
            sample[codes] = places
            rest = sample[~hit]
            surprise[~hit] = self._surprise([k[rest] for k in keys], [np.zeros(len(rest), np.uint64), *(k[rest - 1] for k in keys[:-1])])
        size = np.diff(offsets) - (ORDER - 1)
        borders = np.r_[0, np.cumsum(size)]
        out = np.zeros((len(texts), len(self.names)))
        for i in range(len(self.names)):
            sums = np.r_[0, np.cumsum(surprise[:, i][codes], dtype=np.float64)]
            out[:, i] = np.diff(sums[borders]) / np.maximum(size, 1)
        return out, size, letters

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        entropy, size, letters = self.entropy(texts)
        best = entropy.argmin(1)
        least = entropy[np.arange(len(best)), best]
        score = 1 / np.exp((least[:, None] - entropy) * size[:, None] / self.temperature).sum(1)
        none = letters == 0
        names = [UNKNOWN if skip else self.names[i] for i, skip in zip(best.tolist(), none.tolist(), strict=True)]
        return names, np.where(none, 0.0, score), none | (least > self.limits[best])

    def losses(self, own: np.ndarray, size: np.ndarray, entropy: np.ndarray) -> np.ndarray:
        """What the posterior costs each text at every temperature, in thousandths of a nat.

        For labelled texts: the number of their language, their length, and their
        cross-entropy under every model.
        """
        gap = (entropy[np.arange(len(own)), own][:, None] - entropy) * size[:, None]
        found = []
        for temperature in TEMPERATURES:
            scaled = gap / temperature
            top = scaled.max(1)
            found.append(np.rint(1000 * (top + np.log(np.exp(scaled - top[:, None]).sum(1)))).astype(np.int64))
        return np.stack(found, axis=1)

    def calibrate(self, fits: pd.DataFrame) -> None:
        """Takes the temperature of the least loss, and each language's limit.

        ``fits`` has the texts' number ``n`` and summed ``losses`` for each language and
        ``step`` of their cross-entropy under its model.
        """
        if fits.empty:
            return
        self.temperature = float(TEMPERATURES[np.argmin(sum(np.array([int(x) for x in row], dtype=object) for row in fits["losses"]))])
        for lang, own in fits.sort_values("step").groupby("lang"):
            upto = own["n"].cumsum().to_numpy()
            reached = np.searchsorted(upto, 0.999 * upto[-1])
            self.limits[self.names.index(lang)] = (own["step"].iloc[reached] + 1) / STEPS + TOLERANCE


def _measured(languages: Languages):
    """How well the models fit the texts of a slice, summed for each language and step of cross-entropy."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays.release_memory()
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            for row, texts in arrays.text_slices(batch.column(0), SLICE_BYTES):
                entropy, size, letters = languages.entropy(texts)
                numbers = {name: i for i, name in enumerate(languages.names)}
                own = np.array([numbers.get(lang, -1) for lang in langs[row:row + len(texts)]], dtype=np.int64)
                kept = np.flatnonzero((letters > 0) & (own >= 0))
                own, entropy = own[kept], entropy[kept]
                steps = np.floor(entropy[np.arange(len(own)), own] * STEPS).astype(np.int64)
                places, group = np.unique(np.stack([own, steps], axis=1), axis=0, return_inverse=True)
                losses = np.zeros((len(places), len(TEMPERATURES)), dtype=np.int64)
                np.add.at(losses, group.ravel(), languages.losses(own, size[kept], entropy))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([languages.names[i] for i in places[:, 0]], pa.string()), pa.array(places[:, 1]),
                     pa.array(np.bincount(group.ravel(), minlength=len(places)).astype(np.int64)), pa.array(list(losses), pa.list_(pa.int64()))],
                    ["lang", "step", "n", "losses"])
    return run


def _fits(rows: DataFrame, languages: Languages) -> pd.DataFrame:
    """How all texts fit the models: a row for each language and step, however many texts there are."""
    parts = rows.select("text", "lang").mapInArrow(_measured(languages), "lang string, step long, n long, losses array<long>")
    sums = [F.sum(F.col("losses")[i].cast("decimal(38,0)")) for i in range(len(TEMPERATURES))]
    return parts.groupBy("lang", "step").agg(F.sum("n").alias("n"), F.array(*sums).alias("losses")).toPandas()


def learn(docs: DataFrame, usable: Column) -> Languages | None:
    """Models from the non-null ``lang`` of the usable rows, or None if there are none."""
    rows = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    runs = stored(rows.select("text", "lang").mapInArrow(_counted, "lang string, high long, low long, n long")
                  .groupBy("lang", "high", "low").agg(F.sum("n").alias("n")), "character-runs")
    totals = runs.groupBy("lang").agg(F.sum("n").alias("total"))
    counts = (runs.join(totals, "lang").where(F.col("n") >= LEAST_SHARE * F.col("total"))
              .select(runs.columns).toArrow().to_pandas())
    if counts.empty:
        return None
    found = Languages(counts)
    found.calibrate(_fits(rows, found))
    return found


def _predicted(languages: Languages | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays.release_memory()
            names: list[str] = []
            scores, rejected = [np.zeros(0)], [np.zeros(0, dtype=bool)]
            for _, texts in arrays.text_slices(batch.column(0), SLICE_BYTES):
                own = languages.predict(texts) if languages else (
                    [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), dtype=bool))
                names += own[0]
                scores.append(own[1])
                rejected.append(own[2])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(names, pa.string()), pa.array(np.concatenate(scores)), pa.array(np.concatenate(rejected))],
                [*batch.schema.names[1:], "lang_pred", "score", "rejected"])
        arrays.release_memory()
    return run


def identify(docs: DataFrame, usable: Column, keep: list[str] | None = None) -> DataFrame:
    """The language of every document: the ``keep`` columns, lang_pred, score and rejected.

    ``usable`` selects the rows whose ``lang`` may be learned from.
    """
    kept = docs.select(F.col("text").cast("string").alias("_text"), *(keep or ["doc_id"]))
    schema = T.StructType([*kept.schema.fields[1:], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())])
    return kept.mapInArrow(_predicted(learn(docs, usable)), schema)
