"""Splits texts into the pieces of byte-level BPE vocabularies, and encodes each distinct piece once.

The split equals this pattern, which the vocabularies were made with:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex

from leakline.llm import arrays

OTHER, LETTER, NUMBER, SPACE = range(4)
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Distinct pieces remembered by one Python worker.
REMEMBERED = 1_000_000


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """For every code point its class, and a random value for hashing."""
    kinds = np.zeros(0x110000, dtype=np.uint8)
    points = "".join(map(chr, chain(range(0xD800), [0] * 0x800, range(0xE000, 0x110000))))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for found in regex.finditer(pattern, points):
            kinds[found.start():found.end()] = kind
    kinds[WHITE_SPACE] = SPACE
    return kinds, arrays.mix(np.arange(1, 0x110001, dtype=np.uint64))


def piece_starts(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of some documents start in their joined code points."""
    n = len(points)
    if not n:
        return np.zeros(0, dtype=np.int64)
    kinds = _tables()[0][points]
    head = np.zeros(n + 1, dtype=bool)  # a document begins here
    head[offsets] = True
    start = head[:n].copy()
    start[1:] |= kinds[1:] != kinds[:-1]
    space = kinds == SPACE
    # The last white space before other text is a piece of its own, or a blank that joins that text.
    before_text = space[:-1] & ~space[1:] & ~head[1:n]
    last = np.flatnonzero(before_text)
    start[last] = True
    joins = last[points[last] == 32] + 1
    start[joins] = False
    # Contractions: an apostrophe that starts a piece, with the letters that follow it.
    quotes = np.flatnonzero((points == 39) & start)
    quotes = quotes[quotes + 1 < n]
    quotes = quotes[~head[quotes + 1]]
    second = points[quotes + 1]
    short = quotes[np.isin(second, [ord(c) for c in "stmd"])]
    rest = quotes[quotes + 2 < n]
    rest = rest[~head[rest + 2]]
    pair = points[rest + 1].astype(np.int64) << 32 | points[rest + 2]
    long = rest[np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]
    for found, size in ((short, 2), (long, 3)):
        start[found + 1] = False
        after = found + size
        start[after[after < n]] = True
    return np.flatnonzero(start)


class PieceIds:
    """Token ids of texts, from an encoder of distinct pieces whose results are remembered."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.keys, self.entry = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # sorted hashes and their entries
        self.first, self.size = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.ids, self.used = np.zeros(1 << 18, np.uint32), 0

    def _learn(self, pieces: list[str]) -> None:
        ids, sizes = self.encode(pieces)
        low, high = len(self.keys), len(self.keys) + len(pieces)
        while high > len(self.first):
            self.first, self.size = (np.concatenate([x, np.zeros_like(x)]) for x in (self.first, self.size))
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(ids)] = ids
        self.size[low:high] = sizes
        self.first[low:high] = self.used + np.cumsum(sizes) - sizes
        self.used += len(ids)

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's offset in them."""
        joined, points, offsets = arrays.codepoints(texts)
        starts = piece_starts(points, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        ends = np.r_[starts[1:], len(points)]
        codes, distinct = pd.factorize(arrays.span_hashes(_tables()[1][points], starts, ends))
        sample = np.empty(len(distinct), dtype=np.int64)
        sample[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
        if len(self.keys) + len(distinct) > REMEMBERED:
            self._forget()
        order = np.argsort(distinct)
        ordered = distinct[order]
        place = np.searchsorted(self.keys, ordered)
        found = np.zeros(len(order), dtype=bool)
        inside = place < len(self.keys)
        found[inside] = self.keys[place[inside]] == ordered[inside]
        entry = np.empty(len(order), dtype=np.int64)
        entry[order[found]] = self.entry[place[found]]
        new = order[~found]
        if len(new):
            at = sample[new]
            fresh = np.arange(len(self.keys), len(self.keys) + len(new))
            self._learn([joined[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
            entry[new] = fresh
            self.keys = np.insert(self.keys, place[~found], distinct[new])
            self.entry = np.insert(self.entry, place[~found], fresh)
        entry = entry[codes]
        sizes = self.size[entry]
        upto = np.zeros(len(sizes) + 1, dtype=np.int64)
        np.cumsum(sizes, out=upto[1:])
        ids = self.ids[np.repeat(self.first[entry] - upto[:-1], sizes) + np.arange(upto[-1])]
        return ids, upto[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def tokenizer_ids(vocabulary: str) -> PieceIds:
    """Ids as the tokenizers library gives them for the text of its file; special tokens are ordinary text."""
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True

    blank = np.zeros(tokenizer.get_vocab_size(), dtype=bool)  # tokens that begin with a blank
    blank[[i for token, i in tokenizer.get_vocab().items() if token[0] == "\u0120"]] = True

    def each(pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Pieces that begin with a blank split in a longer text as they do alone, so several share a call.
        # A token that begins with a blank then begins a piece.
        spaced = [i for i, p in enumerate(pieces) if len(p) > 1 and p[0] == " " and not p.isspace()]
        out: list = [None] * len(pieces)
        groups = tokenizer.encode_batch_fast(
            ["".join(pieces[i] for i in spaced[k:k + 20]) for k in range(0, len(spaced), 20)], add_special_tokens=False)
        ids = list(chain.from_iterable(g.ids for g in groups))
        cuts = [*np.flatnonzero(blank[np.array(ids, dtype=np.int64)]).tolist(), len(ids)]
        if len(cuts) == len(spaced) + 1:
            for i, a, b in zip(spaced, cuts[:-1], cuts[1:], strict=True):
                out[i] = ids[a:b]
        missing = [i for i, x in enumerate(out) if x is None]
        for i, x in zip(missing, each([pieces[i] for i in missing]), strict=True):
            out[i] = x
        sizes = np.fromiter(map(len, out), dtype=np.int64, count=len(out))
        return np.fromiter(chain.from_iterable(out), dtype=np.uint32, count=int(sizes.sum())), sizes

    return PieceIds(encode)


def encoded(column: pa.Array, ids: PieceIds) -> Iterator[np.ndarray]:
    """The token ids of every text of a column; nulls read as empty."""
    for _, texts in arrays.text_slices(column):
        found, offsets = ids.of(texts)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            yield found[a:b]
