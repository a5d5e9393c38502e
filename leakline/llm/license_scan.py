"""Finds licence notices in texts with a positional index of rare words.

1. One pass counts in how many documents each word of the notices occurs.
2. The index maps each notice's words to their places.  For every notice, those
   of its words that are rarest in the corpus are looked up in a text, and each
   place found says where the notice would begin.  Beginnings on which several
   words agree are candidates.  So many words are looked up that a text with
   enough of the notice holds several of them.
3. A candidate counts if the text there holds the notice's key phrase and
   enough of its words in their relative places.

Short phrases that name a licence are found directly, in every place.  The
score is the largest share of a notice found, or ``PHRASE_SCORE`` where only a
phrase is.  Null and empty texts have no words and score 0.  Repeated rows
are scanned alike.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakline.llm import arrays

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Standard notices: label, key phrase, text.
NOTICES = [
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction"),
    ("apache", "licensed under the apache license", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license",
     "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "under the terms of the gnu general public license",
     "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
     "the free software foundation"),
    ("lgpl", "gnu lesser general public license",
     "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted provided that "
     "the following conditions are met"),
    ("mpl", "mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("isc", "permission to use copy modify and or distribute this software",
     "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("unlicense", "released into the public domain", "this is free and unencumbered software released into the public domain"),
    ("mit", "under the mit license", "released under the mit license"),
    ("gpl", "licensed under the gnu general public license",
     "this work is licensed under the gnu general public license version 3"),
    ("cc-by", "licensed under cc by", "licensed under cc by 4 0"),
    ("cc-by-nc", "licensed under cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by", "creative commons attribution", "this work is licensed under a creative commons attribution 4 0 international license"),
]
#: Words that must agree on where a notice begins, by how many places they may differ, and the share of it to be found.
AGREEING, SHIFT, SHARE = 3, 2, 0.7
PHRASE_SCORE = 0.5

_WORD = np.zeros(256, dtype=bool)
_WORD[128:] = True
for _range in (range(48, 58), range(65, 91), range(97, 123)):
    _WORD[list(_range)] = True

_TOKENS = {w: i for i, w in enumerate(sorted({w for p in PHRASES for w in p.split()} | {w for _, k, t in NOTICES for w in f"{k} {t}".split()}))}


def _hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), dtype=np.uint8)
    starts, ends, _ = arrays.word_spans(_WORD[data], np.array([0, len(data)]))
    return arrays.span_hashes(arrays.LOWER_BYTE_VALUES[data], starts, ends)


_HASHES = _hashes(list(_TOKENS))
_ORDER = np.argsort(_HASHES)
_KNOWN = _HASHES[_ORDER]
#: Most words share no low bits with a notice word and need no search.
_MAYBE = np.zeros(1 << 16, dtype=bool)
_MAYBE[(_HASHES & np.uint64(0xFFFF)).astype(np.int64)] = True


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of documents: the first row, each word's number among the notice words or -1, and each document's first word."""
    for row, data, offsets in arrays.byte_slices(column):
        starts, ends, first = arrays.word_spans(_WORD[data], offsets)
        words = arrays.span_hashes(arrays.LOWER_BYTE_VALUES[data], starts, ends)
        maybe = np.flatnonzero(_MAYBE[(words & np.uint64(0xFFFF)).astype(np.int64)])
        at = np.minimum(np.searchsorted(_KNOWN, words[maybe]), len(_KNOWN) - 1)
        found = np.full(len(words), -1, dtype=np.int32)
        found[maybe] = np.where(_KNOWN[at] == words[maybe], _ORDER[at], -1)
        yield row, found, first


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents hold each notice word; the last number counts all documents."""
    total = np.zeros(len(_TOKENS) + 1, dtype=np.int64)
    for batch in batches:
        total[-1] += len(batch)
        for _, tokens, first in _tokens(batch.column(0)):
            places = np.flatnonzero(tokens >= 0)
            docs = np.searchsorted(first, places, side="right") - 1
            pairs = np.unique(docs * len(_TOKENS) + tokens[places])
            total[:-1] += np.bincount(pairs % len(_TOKENS), minlength=len(_TOKENS))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["token", "n"])


def rarity(texts: DataFrame) -> np.ndarray:
    """The inverse document frequency of every notice word."""
    rows = texts.mapInArrow(_document_counts, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(len(_TOKENS) + 1)
    for row in rows:
        counts[row.token] = row.n
    return np.log((counts[-1] + 1) / (counts[:-1] + 1))


class Scanner:
    def __init__(self, idf: np.ndarray):
        self.notices = [(label, [_TOKENS[w] for w in key.split()], np.array([_TOKENS[w] for w in text.split()]))
                        for label, key, text in NOTICES]
        postings = []
        for number, (_, _, words) in enumerate(self.notices):
            # A text may lack the rarest words of the notice, but then it holds AGREEING of the next ones.
            missing = int((1 - SHARE) * len(words) + 1e-9)
            rarest = sorted(set(words.tolist()), key=lambda t: (-idf[t], t))[:missing + AGREEING]
            postings += [(word, number, place) for place, word in enumerate(words.tolist()) if word in rarest]
        word, self.number, self.place = np.array(sorted(postings)).T
        self.uses = np.bincount(word, minlength=len(_TOKENS))
        self.first = np.cumsum(self.uses) - self.uses
        self.phrases = [([_TOKENS[w] for w in phrase.split()], label) for phrase, label in PHRASES.items()]

    def notices_in(self, tokens: np.ndarray) -> dict[str, float]:
        """The labels of the notices in one document, with the share of each that was found."""
        at = np.flatnonzero(tokens >= 0)
        uses = self.uses[tokens[at]]
        posting = np.repeat(self.first[tokens[at]] - np.cumsum(uses) + uses, uses) + np.arange(uses.sum())
        at = np.repeat(at, uses)
        # One number for each notice and beginning; those of different notices are never neighbours.
        span = len(tokens) + 1000
        begins = self.number[posting] * span + (at - self.place[posting]) // (SHIFT + 1) + 500
        pairs = np.unique(begins * len(_TOKENS) + tokens[at])
        begins, words_at = pairs // len(_TOKENS), pairs % len(_TOKENS)
        starts, low_row = np.unique(begins, return_index=True)
        end_row = np.searchsorted(begins, starts + 1, side="right")
        found: dict[str, float] = {}
        for row in np.flatnonzero(end_row - low_row >= AGREEING).tolist():
            number, low = divmod(int(starts[row]), span)
            low -= 500
            label, key, words = self.notices[number]
            if len(np.unique(words_at[low_row[row]:end_row[row]])) >= AGREEING:
                at = max(0, low * (SHIFT + 1) - SHIFT)
                window = tokens[at:at + len(words) + 4 * SHIFT + 2]
                share = sum((Counter(words.tolist()) & Counter(window.tolist())).values()) / len(words)
                if share >= SHARE and len(_places(window, key)):
                    found[label] = max(found.get(label, 0), share)
        return found

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            n_words, n_base = np.zeros(n, np.int64), np.zeros(n, np.int64)
            low, high = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
            base: list[set[str]] = [set() for _ in range(n)]
            more: dict[int, dict[str, float]] = {}
            for row, tokens, first in _tokens(batch.column(1)):
                size = len(first) - 1
                n_words[row:row + size] = np.diff(first)
                for phrase, label in self.phrases:
                    places = _places(tokens, phrase)
                    docs = np.searchsorted(first, places, side="right") - 1
                    inside = places + len(phrase) <= first[docs + 1]
                    places, docs = places[inside], docs[inside]
                    np.add.at(n_base, row + docs, 1)
                    np.minimum.at(low, row + docs, places - first[docs])
                    np.maximum.at(high, row + docs, places - first[docs])
                    for doc in set(docs.tolist()):
                        base[row + doc].add(label)
                known = np.add.reduceat(np.r_[tokens >= 0, False].astype(np.int64), np.minimum(first[:-1], len(tokens)))
                for doc in np.flatnonzero((known >= AGREEING) & (np.diff(first) > 0)).tolist():
                    if found := self.notices_in(tokens[first[doc]:first[doc + 1]]):
                        more[row + doc] = found
            score = [max([*more.get(i, {}).values(), PHRASE_SCORE if base[i] else 0.0]) for i in range(n)]
            none = high < 0
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(n_words), pa.array(n_base), pa.array(low, mask=none), pa.array(high, mask=none),
                pa.array([",".join(sorted(b)) for b in base]),
                pa.array([",".join(sorted(b | more.get(i, {}).keys())) for i, b in enumerate(base)]), pa.array(score, pa.float64())],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])


def _places(tokens: np.ndarray, phrase: list[int]) -> np.ndarray:
    """Where the words of a phrase stand one after another."""
    if len(tokens) < len(phrase):
        return np.zeros(0, dtype=np.int64)
    size = len(tokens) - len(phrase) + 1
    hit = tokens[:size] == phrase[0]
    for k, word in enumerate(phrase[1:], 1):
        hit &= tokens[k:size + k] == word
    return np.flatnonzero(hit)


def scan(docs: DataFrame) -> DataFrame:
    """Each document's licence phrases and notices, with where the phrases stand."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(
        Scanner(rarity(texts.select("text"))).run,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
