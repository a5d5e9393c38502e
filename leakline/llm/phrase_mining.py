"""Phrases whose words stand together far more often than apart, mined with a sample.

A phrase is 2 or 3 words in a row inside one piece of a text.  Texts are
lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line ends, and into words at
spaces and tabs.  Languages are counted apart; a null language is ``und``.

The most frequent phrases are found as Toivonen proposed:

1. A sample of the texts proposes the words and word pairs that look frequent.
2. A pass over all texts counts the proposals exactly, and with them their
   negative border: every phrase whose shorter parts are all proposed.
3. A border phrase that proves frequent shows that the sample missed something.
   Further passes then count what it makes possible, until nothing is missing.
4. A last pass counts the phrases found by their words.

A phrase is at most as frequent as its parts, so no frequent phrase is missed
whatever the sample was.  The sample only decides how much is counted in vain.
Passes before the last count short hashes, which are small to shuffle, and sets of
phrases reach the tasks as bit tables of a fixed size.  Phrases that share a hash or
a bit cost the last pass some counting and change no result.

Null and empty texts hold no words.  Repeated rows count as often as they occur.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leakline.llm import arrays
from leakline.llm.tables import stored

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
LONGEST = 3
#: Share of the texts in the sample.
SAMPLE = 0.05
#: Bits of each table of phrases (4 MB), and bytes that one task builds of it.
BITS = 1 << 25
SEGMENT = 1 << 16
#: Text counted at once: more text means fewer partial counts to shuffle.
SLICE_BYTES = 1 << 19
#: Counts in one batch of results.
BATCH_ROWS = 1 << 15
#: Counts that a task adds up before it gives them out.
HELD_ROWS = 1 << 19

#: Bits of a phrase's hash.  Its number of words follows in the lowest bits.
HASH_BITS = 40
LENGTH_BITS = 2
HASHED = "phrase long, n long"
SPELLED = "lang string, words int, phrase string, n long"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KIND = np.full(256, 2, dtype=np.uint8)  # 0 ends a piece, 1 ends a word, 2 belongs to a word
_KIND[np.frombuffer(b" \t", dtype=np.uint8)] = 1
_KIND[np.frombuffer(PIECE_ENDS, dtype=np.uint8)] = 0
_NEXT = np.uint64(0x9E3779B97F4A7C15)


#: For each length of phrases, one bit for each place that their hashes fall to.
Tables = dict[int, np.ndarray]


class _Words:
    """The words of a run of texts, numbered, with how many more follow each in its piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: pa.Array):
        kinds = _KIND[data]
        inside = kinds == 2
        starts, ends, first = arrays.word_spans(inside, offsets)
        size = np.zeros(len(starts) + 1, dtype=np.int64)
        np.cumsum(ends - starts, out=size[1:])
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(size), pa.py_buffer(_LOWER[data[inside]])])
        coded = words.dictionary_encode()
        self.texts = coded.dictionary.cast(pa.large_string())
        self.size = max(len(self.texts), 1)
        self.langs = langs.dictionary_encode()
        lang = np.repeat(self.langs.indices.to_numpy(), np.diff(first))
        code = coded.indices.to_numpy()
        #: One number for each word of each language.
        self.key = lang * np.int64(self.size) + code
        piece = np.cumsum(kinds == 0, dtype=np.int32)[starts] + np.repeat(np.arange(len(langs), dtype=np.int64), np.diff(first)) * (len(data) + 1)
        #: Whether the next word stands in the same piece.
        self.goes_on = piece[1:] == piece[:-1]
        names = np.array([xxhash.xxh3_64_intdigest(x) for x in self.langs.dictionary.to_pylist()], dtype=np.uint64)
        size = np.frombuffer(coded.dictionary.buffers()[1], dtype=np.int64)[:len(self.texts) + 1]
        values = arrays.BYTE_VALUES[np.frombuffer(coded.dictionary.buffers()[2] or b"", dtype=np.uint8)[:size[-1]]]
        self.hash = arrays.span_hashes(values, size[:-1], size[1:])[code] ^ names[lang]

    def phrases(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the phrases of so many words start, and their hashes."""
        good = np.ones(max(len(self.key) - words + 1, 0), dtype=bool)
        for k in range(words - 1):
            good &= self.goes_on[k:k + len(good)]
        at = np.flatnonzero(good)
        mixed = self.hash[at]
        for k in range(1, words):
            mixed = arrays.mix(mixed * _NEXT + self.hash[at + k])
        return at, mixed

    def spelled(self, at: np.ndarray, words: int) -> Iterator[pa.RecordBatch]:
        """How often each distinct phrase among those at ``at`` occurs, with its words."""
        code = self.key[at]
        for k in range(1, words):
            _, code = np.unique(code, return_inverse=True)
            code = code * self.size + self.key[at + k] % self.size
        _, first, n = np.unique(code, return_index=True, return_counts=True)
        for low in range(0, len(first), BATCH_ROWS):
            own = at[first[low:low + BATCH_ROWS]]
            parts = [self.texts.take(pa.array(self.key[own + k] % self.size)) for k in range(words)]
            phrase = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if words > 1 else parts[0]
            yield self._counted(self.key[own] // self.size, words, phrase.cast(pa.string()), n[low:low + BATCH_ROWS])

    def totals(self) -> pa.RecordBatch:
        """How many words each language has, as phrases of length 0."""
        lang, n = np.unique(self.key // self.size, return_counts=True)
        return self._counted(lang, 0, pa.array([""] * len(lang), pa.string()), n)

    def _counted(self, lang: np.ndarray, words: int, phrase: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [self.langs.dictionary.take(pa.array(lang)).cast(pa.string()), pa.array(np.full(len(n), words, dtype=np.int32)), phrase, pa.array(n)],
            ["lang", "words", "phrase", "n"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[_Words]:
    """Texts gathered to a good size; a long text is cut where a piece ends."""
    ends = np.zeros(256, dtype=bool)
    ends[np.frombuffer(PIECE_ENDS, dtype=np.uint8)] = True
    held, size = [], 0
    for batch in batches:
        arrays.release_memory()
        langs = batch.column(1)
        for row, data, offsets in arrays.byte_slices(batch.column(0), SLICE_BYTES):
            own = langs.slice(row, len(offsets) - 1)
            while len(offsets) == 2 and len(data) > SLICE_BYTES and (cut := np.flatnonzero(ends[data[SLICE_BYTES:]])[:1] + SLICE_BYTES):
                yield _Words(data[:int(cut[0])], np.array([0, int(cut[0])]), own)
                data = data[int(cut[0]):]
                offsets = np.array([0, len(data)])
            held.append((data, offsets, own))
            size += len(data)
            if size >= SLICE_BYTES:
                yield _joined(held)
                held, size = [], 0
    if held:
        yield _joined(held)


def _joined(parts: list[tuple[np.ndarray, np.ndarray, pa.Array]]) -> _Words:
    shift = np.cumsum([0, *(len(p[0]) for p in parts)])
    offsets = np.concatenate([[0], *(p[1][1:] + s for p, s in zip(parts, shift, strict=False))])
    return _Words(np.concatenate([p[0] for p in parts]), offsets, pa.concat_arrays([p[2] for p in parts]))


def _marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(BITS - 1)
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _allowed(words: _Words, length: int, tables: Tables) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the phrases of a length, and whether all their shorter parts are proposed."""
    at, hashes = words.phrases(length)
    if length == 1:
        return hashes, np.ones(len(at), dtype=bool)
    shorter, own = words.phrases(length - 1)
    good = np.zeros(len(words.key) + 1, dtype=bool)
    good[shorter] = _marked(tables[length - 1], own)
    return hashes, good[at] & good[at + 1]


def _hashed(hashes: np.ndarray, length: int) -> Iterator[pa.RecordBatch]:
    short = (hashes & np.uint64((1 << HASH_BITS) - 1)).astype(np.int64) << LENGTH_BITS | length
    short, n = np.unique(short, return_counts=True)
    for low in range(0, len(n), BATCH_ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(x[low:low + BATCH_ROWS]) for x in (short, n)], ["phrase", "n"])


def _counts(proposed, before=None):
    """Counts every phrase whose shorter parts are ``proposed``, but none that ``before`` admitted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _runs(batches):
            for length in range(2 if before else 1, LONGEST + 1):
                hashes, good = _allowed(words, length, proposed.value)
                if before:
                    good &= ~_allowed(words, length, before.value)[1]
                yield from _hashed(hashes[good], length)
    return run


def _everything(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts all words and word pairs."""
    for words in _runs(batches):
        for length in range(1, LONGEST):
            yield from _hashed(words.phrases(length)[1], length)


def _spelled(frequent):
    """Counts the ``frequent`` phrases by their words, and all words of each
    language.  Counts add up over the texts of a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for words in _runs(batches):
            parts = [words.totals()]
            for length in range(1, LONGEST + 1):
                at, hashes = words.phrases(length)
                parts += words.spelled(at[_marked(frequent.value[length], hashes)], length)
            held, size = held + parts, size + sum(map(len, parts))
            if size > HELD_ROWS:
                held = _added(held)
                size = sum(map(len, held))
                if size > HELD_ROWS // 2:
                    yield from held
                    held, size = [], 0
        yield from _added(held)
    return run


def _added(parts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    if not parts:
        return []
    total = pa.Table.from_batches(parts).group_by(["lang", "words", "phrase"], use_threads=False).aggregate([("n", "sum")])
    return total.rename_columns(["lang", "words", "phrase", "n"]).combine_chunks().to_batches(BATCH_ROWS)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bit tables' segments from sorted rows (words, segment, bit)."""
    bits, current = np.zeros(SEGMENT * 8, dtype=bool), None

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([current[0]], pa.int32()), pa.array([current[1]], pa.int64()),
             pa.array([np.packbits(bits, bitorder="little").tobytes()])], ["words", "segment", "bits"])

    for batch in batches:
        words, segments, places = (c.to_numpy() for c in batch.columns)
        cuts = np.flatnonzero(np.r_[len(words) > 0, (words[1:] != words[:-1]) | (segments[1:] != segments[:-1])])
        for at, end in zip(cuts, [*cuts[1:], len(words)], strict=True):
            if current != (words[at], segments[at]):
                if current:
                    yield packed()
                bits[:], current = False, (words[at], segments[at])
            bits[places[at:end]] = True
    if current:
        yield packed()


def _frequent(counts: DataFrame, least: int) -> Tables:
    """The phrases whose counts add up to ``least`` or more, as bit tables."""
    width = SEGMENT * 8
    place = F.shiftright("phrase", LENGTH_BITS).bitwiseAND(F.lit(BITS - 1))
    rows = (counts.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
            .select(F.col("phrase").bitwiseAND(F.lit((1 << LENGTH_BITS) - 1)).cast("int").alias("words"),
                    F.floor(place / width).alias("segment"), (place % width).alias("bit")).distinct()
            .repartition("words", "segment").sortWithinPartitions("words", "segment")
            .mapInArrow(_segments, "words int, segment long, bits binary").collect())
    tables = {length: np.zeros(BITS // 8, dtype=np.uint8) for length in range(1, LONGEST + 1)}
    for row in rows:
        tables[row.words][row.segment * SEGMENT:(row.segment + 1) * SEGMENT] = np.frombuffer(row.bits, dtype=np.uint8)
    return tables


def frequent_phrases(docs: DataFrame, support: int, sample: float = SAMPLE) -> DataFrame:
    """Every word and phrase that occurs ``support`` times or more: lang, words, phrase, n.

    One row for each language, with ``words`` 0, has the number of all its words.
    """
    share = docs.sparkSession.sparkContext.broadcast
    texts = docs.select(F.col("text").cast("binary").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    expected = support * sample
    least = max(2, int(expected - 2 * expected ** 0.5))  # lowered, so that few frequent phrases are missed
    drawn = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(sample * (1 << 20)))
    proposed = _frequent(drawn.mapInArrow(_everything, HASHED), least)
    before, shared = None, share(proposed)
    found = {length: np.zeros_like(bits) for length, bits in proposed.items()}
    while True:
        counted = _frequent(texts.mapInArrow(_counts(shared, before), HASHED), support)
        found = {length: found[length] | counted[length] for length in found}
        if not any((counted[length] & ~proposed[length]).any() for length in range(1, LONGEST)):
            break
        # Earlier proposals stay, so that no phrase is counted twice.
        proposed = {length: proposed[length] | counted[length] for length in proposed}
        before, shared = shared, share(proposed)
    return stored(texts.mapInArrow(_spelled(share(found)), SPELLED)
                  .groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
                  .where((F.col("n") >= support) | (F.col("words") == 0)), "frequent-phrases")


def mine(docs: DataFrame, support: int = 10, top: int = 2000, sample: float = SAMPLE) -> DataFrame:
    """The ``top`` phrases of each language by score: lang, rank, phrase, a, l, r, n and score.

    The score of a cut into a first part and the rest is the square of the
    phrase's count ``a`` over the product of the parts' counts ``l`` and ``r``, in
    millionths.  A phrase has the score of its worst cut.  It is left out if a
    longer frequent phrase holds it in half of its occurrences or more.  Equal
    scores rank by count, then by phrase.
    """
    counts = frequent_phrases(docs, support, sample)
    parts = counts.where(F.col("words").between(1, LONGEST - 1)).select("lang", "phrase", "n")
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    word = F.split("phrase", " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice(word, 1, F.col("k")), " ").alias("head"),
        F.array_join(F.slice(word, F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("tail"))
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
              .join(parts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
              .withColumn("score", F.expr("1000000 * cast(a as decimal(19,0)) * cast(a as decimal(19,0))"
                                          " div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    held = (phrases.where(F.col("words") == LONGEST)
            .select("lang", F.col("a").alias("longer"),
                    F.explode(F.array(*(F.array_join(F.slice(word, k, LONGEST - 1), " ") for k in (1, 2)))).alias("phrase"))
            .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(held, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(counts.where("words = 0").select("lang", "n"), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
