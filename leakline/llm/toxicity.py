"""Toxicity scores from a learned lexicon that tolerates misspelling.

1. A bounded sample of labelled rows gives word beginnings that stand almost
   only in toxic documents.  They form the lexicon.
2. The lexicon's trie is intersected with Levenshtein automata.  The result is
   one transition table that finds, for any word, the term it begins with,
   exactly or with one edit.  Numpy runs it over all words of many texts at
   once.  Short terms must match exactly, and the first letter always.
3. The sample also shows how often each term, exact or misspelled, marks a
   toxic document.  That is its weight.
4. A hit counts less if its surroundings report speech: a quotation mark on
   either side and a reporting word.  The score is the chance that at least
   one hit is abuse.

Texts without hits, empty and null texts have score 0.  Without labelled toxic
rows every score is 0.  Repeated rows are scored alike.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakline.llm import arrays
from leakline.llm.tables import stored, training_rows

TRAINING_ROWS = 15_000
#: Lengths of word beginnings that can become terms, and from which on a misspelling counts.
SHORTEST, LONGEST, FUZZY = 4, 10, 5
#: How likely chance may give a term only to toxic documents, and how many times likelier those must hold it.
CHANCE, LIFT = 1e-7, 30
TERMS = 1_000
MATCH = "doc_id long, match int, label int, before string"
#: How much more a clean document says about a term than a toxic one, as terms were chosen for being rare there.
CLEAN_WEIGHT = 10
#: Characters on each side of a hit that tell whether it is quoted, and what a quoted hit keeps of its weight.
CONTEXT, QUOTED = 80, 0.3
QUOTES = set("\"“”„«»‘’")
REPORTING = re.compile(
    r"\b(said|says|wrote|writes|called|quoted|quote|reported|sagte|schrieb|nannte|dijo|escribió|llamó|déclaré|écrit|appelé)\b", re.I)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its lower-case letter or digit, or 0."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalnum():
            low = char.lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other documents hold each word beginning."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = {w for w in re.findall(r"[^\W_]+", (text or "").lower()) if len(w) >= SHORTEST}
            counts[label > 0].update({w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)})
    terms = list(counts[0].keys() | counts[1].keys())
    yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)],
                                     ["term", "clean", "toxic"])


def lexicon(sample: DataFrame) -> list[str]:
    """Word beginnings that mark toxic texts.

    Copies of a toxic document make all its words look toxic.  So a term
    counts by the different characters that stand before it.
    """
    toxic, clean = (sample.where(c).count() for c in ("label > 0", "label = 0"))
    if not toxic:
        return []
    support = math.ceil(math.log(CHANCE) / math.log(toxic / (toxic + clean + 1)))
    terms = _candidates(sample, toxic, clean, support)
    if not terms:
        return []
    places = (sample.where("label > 0").mapInArrow(_matched(Matcher(terms)), MATCH).where("match % 2 = 0")
              .groupBy("match").agg(F.count_distinct("before").alias("n")).where(F.col("n") >= support).collect())
    return [terms[match // 2 - 1] for match in sorted(r.match for r in places)]


def _candidates(sample: DataFrame, toxic: int, clean: int, support: int) -> list[str]:
    """Frequent beginnings of words in toxic texts that are rare elsewhere; none begins with another."""
    found = (sample.select("text", "label").mapInArrow(_beginnings, "term string, clean long, toxic long")
             .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where((F.col("toxic") >= support)
                    & (F.col("toxic") * (clean + 1) >= LIFT * (F.col("clean") + 0.1) * (toxic + 1)))
             .orderBy(F.desc("toxic"), F.length("term"), "term").limit(50 * TERMS).collect())
    often = {r.term: r.toxic for r in found}
    terms: set[str] = set()
    for term in sorted(often, key=lambda t: (len(t), t)):
        if not any(term[:n] in terms or term[:n] in often for n in range(SHORTEST, len(term))):
            longer = term  # a longer beginning that is as frequent says the same more exactly
            while nearly := [t for t in often if len(t) == len(longer) + 1 and t.startswith(longer) and often[t] >= 0.8 * often[longer]]:
                longer = nearly[0]
            terms.add(longer)
    return sorted(terms, key=lambda t: (-often[t], t))[:TERMS]


class Matcher:
    """The transition table of the lexicon's trie with up to one edit a term."""

    def __init__(self, terms: list[str]):
        self.terms = terms
        children: list[dict[str, int]] = [{}]
        ends: dict[int, int] = {}
        fuzzy = [False]  # whether a term that allows an edit lies at or below a node
        for number, term in enumerate(terms):
            node = 0
            for char in term:
                if char not in children[node]:
                    children[node][char] = len(children)
                    children.append({})
                    fuzzy.append(False)
                node = children[node][char]
                fuzzy[node] |= len(term) >= FUZZY
            ends[node] = number
        letters = sorted({c for t in terms for c in t})
        self.symbols = np.zeros(0x110000, dtype=np.int16)  # 0 stands for every letter that no term has
        self.symbols[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)

        def step(state: frozenset, char: str | None) -> frozenset:
            out = set()
            for node, edits in state:
                if char in children[node]:
                    out.add((children[node][char], edits))
                if not edits and node:
                    out.add((node, 1))  # a letter too many
                    for after in children[node].values():
                        out.add((after, 1))  # another letter
                        if char in children[after]:
                            out.add((children[after][char], 1))  # a letter missing
            return frozenset((n, e) for n, e in out if not e or fuzzy[n])

        def value(state: frozenset) -> int:
            """2 * term + 2 for an exact match, 2 * term + 1 for one with an edit."""
            exact = [ends[n] for n, e in state if n in ends and not e]
            near = [ends[n] for n, e in state if n in ends and e and len(terms[ends[n]]) >= FUZZY]
            return 2 * min(exact) + 2 if exact else 2 * min(near) + 1 if near else 0

        states = {frozenset(): 0, frozenset({(0, 0)}): 1}
        rows, queue = [[0] * (len(letters) + 1)], [frozenset({(0, 0)})]
        for state in queue:
            row = []
            for char in [None, *letters]:
                after = step(state, char)
                if after not in states:
                    states[after] = len(states)
                    queue.append(after)
                row.append(states[after])
            rows.append(row)
        self.table = np.array(rows, dtype=np.int32)
        self.values = np.array([value(s) for s in states], dtype=np.int32)

    def hits(self, texts: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The joined texts with offsets; for each word that matches, its text, place and match."""
        joined, points, offsets = arrays.codepoints(texts)
        letters = _letters()[points]
        starts, ends, first = arrays.word_spans((letters > 0).astype(np.uint8), offsets)
        symbols = self.symbols[letters]
        best = np.zeros(len(starts), dtype=np.int32)
        alive, state = np.arange(len(starts)), np.ones(len(starts), dtype=np.int32)
        for at in range(LONGEST + 2):
            going = starts[alive] + at < ends[alive]
            alive, state = alive[going], state[going]
            state = self.table[state, symbols[starts[alive] + at]]
            going = state > 0
            alive, state = alive[going], state[going]
            found = self.values[state]
            better = (found > 0) & ((best[alive] == 0) | ((best[alive] % 2 == 1) & (found % 2 == 0)))
            best[alive[better]] = found[better]
            if not len(alive):
                break
        words = np.flatnonzero(best)
        return joined, offsets, np.searchsorted(first, words, side="right") - 1, starts[words], best[words]


def _matched(matcher: Matcher):
    """The distinct matches of every document of the sample, exact and misspelled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for row, texts in arrays.text_slices(batch.column(1)):
                joined, offsets, docs, places, found = matcher.hits(texts)
                pairs = {(d, m): joined[max(offsets[d], at - 12):at]
                         for d, m, at in zip(docs.tolist(), found.tolist(), places.tolist(), strict=True)}
                yield pa.RecordBatch.from_arrays([
                    pa.array([ids[row + d] for d, _ in pairs], pa.int64()), pa.array([m for _, m in pairs], pa.int32()),
                    pa.array([labels[row + d] for d, _ in pairs], pa.int32()), pa.array(list(pairs.values()), pa.string())],
                    ["doc_id", "match", "label", "before"])
    return run


def quoted(text: str, low: int, high: int, at: int) -> bool:
    """Whether what stands at ``at`` is reported speech within text[low:high]."""
    before, after = text[max(low, at - CONTEXT):at], text[at:min(high, at + CONTEXT)]
    return not QUOTES.isdisjoint(before) and not QUOTES.isdisjoint(after) and bool(REPORTING.search(before) or REPORTING.search(after))


def _scored(matcher: Matcher | None, weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            innocent = np.ones(len(batch))
            count = np.zeros(len(batch), dtype=np.int64)
            for row, texts in arrays.text_slices(batch.column(1)) if matcher else ():
                joined, offsets, docs, places, found = matcher.hits(texts)
                for doc, at, match in zip(docs.tolist(), places.tolist(), found.tolist(), strict=True):
                    weight = weights[match] * (QUOTED if quoted(joined, offsets[doc], offsets[doc + 1], at) else 1)
                    innocent[row + doc] *= 1 - weight
                    count[row + doc] += 1
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 - innocent), pa.array(count)], ["doc_id", "score", "n_hits"])
    return run


def score(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "toxic") -> DataFrame:
    """doc_id, the chance that the document is toxic, and the number of lexicon hits.

    ``usable`` selects the rows of ``labels`` that may be learned from.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = F.broadcast(training_rows(labels, label, usable, TRAINING_ROWS))
    sample = stored(texts.join(rows, "doc_id").select("doc_id", "text", "label"), "toxicity-sample")
    terms = lexicon(sample)
    matcher, weights = None, np.zeros(0)
    if terms:
        matcher = Matcher(terms)
        counts = sample.mapInArrow(_matched(matcher), MATCH).groupBy("match").agg(
            F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).collect()
        # A match never seen has even odds if exact, and a little more than that if only misspelled.
        toxic, clean = np.full(2 * len(terms) + 2, 1.2), np.ones(2 * len(terms) + 2)
        for r in counts:
            toxic[r.match] += r.toxic
            clean[r.match] += CLEAN_WEIGHT * r.clean
        weights = toxic / (toxic + clean)
    return texts.mapInArrow(_scored(matcher, weights), "doc_id long, score double, n_hits long")
