"""Byte-level BPE encoding and decoding as queries.

Each task splits its texts into pieces and encodes every distinct piece once.
The encoder is a recursive DuckDB query over token positions: each step joins
neighbouring tokens with the merge table and contracts, in every piece, the
leftmost pair of the lowest rank, until no pair is left to merge.  In long
pieces, further pairs are contracted in the same step where the result is the
same.  Long pieces are first cut wherever no token of the vocabulary fits across,
as no merge can cross such a place.  Decoding joins ids with the vocabulary and puts their bytes together by
an ordered aggregation.

Spark spreads the texts; DuckDB only sees the pieces of one task at a time.
Null and empty texts have no ids.  Repeated rows are encoded alike.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakline.llm import arrays
from leakline.llm.pieces import PieceIds

#: Bytes of distinct pieces that one query encodes, and ids that one query decodes.
ENCODED_BYTES = 2_000_000
DECODED_IDS = 500_000
#: Bytes of a long piece that are searched for tokens together.
CUT_BYTES = 1 << 20

#: Pieces up to so many bytes take the plain query, which contracts one pair a step.
SHORT_BYTES = 64

#: ``low`` holds the rank, the place and the next place of a piece's best pair in one number.
SHORT_SQL = """
WITH RECURSIVE step(word, pos, id, done) AS (
    SELECT word, pos, id, false FROM bytes_of_pieces
    UNION ALL
    SELECT word, pos, CASE WHEN pos = (low >> 8) & 255 THEN (low >> 16)::INTEGER ELSE id END, low IS NULL
    FROM (
        SELECT word, pos, pairs.id, min((merges.id::BIGINT << 16) | (pos << 8) | next) OVER (PARTITION BY word) AS low
        FROM (
            SELECT word, pos, id, lead(id) OVER line AS after, lead(pos) OVER line AS next
            FROM step WHERE NOT done WINDOW line AS (PARTITION BY word ORDER BY pos)
        ) pairs LEFT JOIN merges ON merges.left_id = pairs.id AND merges.right_id = pairs.after
    )
    WHERE low IS NULL OR pos <> low & 255
)
SELECT word, id FROM step WHERE done ORDER BY word, pos
"""

#: The same for long pieces, where every step contracts all pairs that nothing can disturb before their turn.
#: Such a pair is ``safe``: given the bytes ``before`` and ``after`` it, no merge with its tokens or with what it becomes ranks lower.
#: Equal pairs in a row, as in "aaaa", are taken from the left, two tokens at a time.
LONG_SQL = """
WITH RECURSIVE step(word, pos, id, head, before, done) AS (
    SELECT word, pos, id, head, before, false FROM bytes_of_pieces
    UNION ALL
    SELECT word, pos, CASE WHEN joined THEN rank ELSE id END, head, before, low IS NULL
    FROM (
        SELECT *, coalesce(lag(joined) OVER line, false) AS taken
        FROM (
            SELECT *, coalesce(safe OR rank = low AND (calm OR pos = first) AND (place - coalesce(gap, 0)) % 2 = 1, false) AS joined
            FROM (
                SELECT *, min(CASE WHEN rank = low THEN pos END) OVER piece AS first,
                       max(CASE WHEN rank IS DISTINCT FROM low THEN place END) OVER line AS gap
                FROM (
                    SELECT pairs.*, merges.id AS rank, merges.calm, min(merges.id) OVER (PARTITION BY word) AS low,
                           merges.id < coalesce(l.least, 1 << 30) AND merges.id < coalesce(lm.least, 1 << 30)
                           AND merges.id <= coalesce(r.least, 1 << 30) AND merges.id < coalesce(rm.least, 1 << 30) AS safe
                    FROM (
                        SELECT word, pos, id, head, before, lead(id) OVER line AS next, lead(head, 2) OVER line AS after,
                               row_number() OVER line AS place
                        FROM step WHERE NOT done WINDOW line AS (PARTITION BY word ORDER BY pos)
                    ) pairs
                    LEFT JOIN merges ON merges.left_id = pairs.id AND merges.right_id = pairs.next
                    LEFT JOIN least_after l ON l.byte = before AND l.id = pairs.id
                    LEFT JOIN least_after lm ON lm.byte = before AND lm.id = merges.id
                    LEFT JOIN least_before r ON r.byte = after AND r.id = pairs.next
                    LEFT JOIN least_before rm ON rm.byte = after AND rm.id = merges.id
                )
                WINDOW piece AS (PARTITION BY word), line AS (PARTITION BY word ORDER BY pos)
            )
        )
        WINDOW line AS (PARTITION BY word ORDER BY pos)
    )
    WHERE NOT taken
)
SELECT word, id FROM step WHERE done ORDER BY word, pos
"""

#: The lowest rank of a merge of a token with one that ends (``least_after``) or begins (``least_before``) with a byte.
LEAST_SQL = """
CREATE TABLE least_after AS SELECT last AS byte, right_id AS id, min(merges.id) AS least
FROM merges JOIN vocabulary ON left_id = vocabulary.id GROUP BY ALL;
CREATE TABLE least_before AS SELECT first AS byte, left_id AS id, min(merges.id) AS least
FROM merges JOIN vocabulary ON right_id = vocabulary.id GROUP BY ALL;
"""

DECODE_SQL = """
SELECT text, string_agg(hex, '' ORDER BY pos) AS hex
FROM ids JOIN vocabulary USING (id) GROUP BY text ORDER BY text
"""


class Vocabulary:
    """The merge table of a file of ranked tokens, in a database inside this process."""

    def __init__(self, ranks: str):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        self.tokens = tokens
        self.bytes = np.array([tokens[bytes([b])] for b in range(256)], dtype=np.int32)
        merges = [(tokens[t[:k]], tokens[t[k:]], rank) for t, rank in tokens.items()
                  for k in range(1, len(t)) if t[:k] in tokens and t[k:] in tokens]
        left, right, made = (np.array(x, dtype=np.int32) for x in zip(*merges, strict=True))
        # A token is calm if no merge with it ranks below its own, so it can't disturb other pairs of its rank.
        least = np.full(max(tokens.values()) + 1, np.iinfo(np.int32).max, dtype=np.int32)
        np.minimum.at(least, left, made)
        np.minimum.at(least, right, made)
        longer = [t for t in tokens if len(t) > 1]
        length, hashes = np.fromiter(map(len, longer), np.int64, len(longer)), self._hashes(longer)
        self.known = [(size, np.sort(hashes[length == size])) for size in np.unique(length).tolist()]
        self.database = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        self._table("merges", left_id=left, right_id=right, id=made, calm=least[made] > made)
        self._table("vocabulary", id=np.fromiter(tokens.values(), np.int32), hex=[t.hex() for t in tokens],
                    first=np.array([t[0] for t in tokens], dtype=np.int16), last=np.array([t[-1] for t in tokens], dtype=np.int16))
        self.database.execute(LEAST_SQL)

    def _table(self, name: str, **columns) -> None:
        rows = pa.table(columns)
        self.database.register("rows", rows)
        self.database.execute(f"CREATE TABLE {name} AS SELECT * FROM rows")
        self.database.unregister("rows")

    def _query(self, name: str, sql: str, **columns) -> pa.Table:
        self.database.register(name, pa.table(columns))
        try:
            return self.database.sql(sql).to_arrow_table()
        finally:
            self.database.unregister(name)

    @staticmethod
    def _hashes(words: list[bytes]) -> np.ndarray:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        values = arrays.BYTE_VALUES[np.frombuffer(b"".join(words), dtype=np.uint8)]
        return arrays.span_hashes(values, np.r_[0, ends[:-1]], ends)

    def _cuts(self, piece: bytes) -> np.ndarray:
        """Where a piece falls apart: its start, and every place that no token of the vocabulary fits across."""
        values = arrays.BYTE_VALUES[np.frombuffer(piece, dtype=np.uint8)]
        change = np.zeros(len(piece) + 1, dtype=np.int32)  # how many more tokens lie across a place than across the one before
        for low in range(0, len(piece), CUT_BYTES):
            part = values[low:low + CUT_BYTES + self.known[-1][0]]
            for size, hashes in self.known:
                starts = np.arange(min(CUT_BYTES, len(part) - size + 1))
                found = arrays.span_hashes(part, starts, starts + size)
                at = low + np.flatnonzero(hashes[np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)] == found)
                change[at + 1] += 1
                change[at + size] -= 1
        return np.flatnonzero(np.cumsum(change)[:-1] == 0)

    @staticmethod
    def _batches(raw: list[bytes]) -> Iterator[np.ndarray]:
        """Short and long pieces apart, about ``ENCODED_BYTES`` at a time."""
        length = np.fromiter(map(len, raw), np.int64, len(raw))
        for own in (length <= SHORT_BYTES, length > SHORT_BYTES):
            cuts = np.flatnonzero(np.diff(np.cumsum(length[own]) // ENCODED_BYTES)) + 1
            yield from (part for part in np.split(np.flatnonzero(own), cuts) if len(part))

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and their number for each piece."""
        raw = [p.encode("utf-8") for p in pieces]
        found: list = [self.tokens.get(p) for p in raw]
        parts, piece_of = [], []  # what has to be merged, in order, and the piece it belongs to
        for i, whole in enumerate(found):
            if whole is None:
                cuts = self._cuts(raw[i]).tolist() if len(raw[i]) > SHORT_BYTES else [0]
                parts += [raw[i][a:b] for a, b in zip(cuts, [*cuts[1:], len(raw[i])], strict=True)]
                piece_of += [i] * len(cuts)
        ids, word = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for batch in self._batches(parts):
            own = [parts[i] for i in batch.tolist()]
            length = np.fromiter(map(len, own), np.int64, len(own))
            start = np.cumsum(length) - length
            data = np.frombuffer(b"".join(own), dtype=np.uint8)
            before = np.r_[0, data[:-1]].astype(np.int16)
            before[start] = -1
            result = self._query(
                "bytes_of_pieces", SHORT_SQL if length.max() <= SHORT_BYTES else LONG_SQL, word=np.repeat(batch, length).astype(np.int32),
                pos=(np.arange(length.sum()) - np.repeat(start, length)).astype(np.int32),
                id=self.bytes[data], head=data.astype(np.int16), before=before)
            word.append(result.column("word").to_numpy().astype(np.int64))
            ids.append(result.column("id").to_numpy().astype(np.uint32))
        words = np.concatenate(word)
        order = np.argsort(words, kind="stable")
        merged = np.array(piece_of, dtype=np.int64)[words[order]]
        owners = np.concatenate([np.array([i for i, w in enumerate(found) if w is not None], dtype=np.int64), merged])
        flat = np.concatenate([np.array([w for w in found if w is not None], dtype=np.uint32), np.concatenate(ids)[order]])
        return flat[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(pieces))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The bytes of every text, from all ids in a row and each text's offset."""
        out = [b""] * (len(offsets) - 1)
        text = np.repeat(np.arange(len(out)), np.diff(offsets))
        low = 0
        while low < len(out):
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + DECODED_IDS, side="right")) - 1)
            part = slice(int(offsets[low]), int(offsets[high]))
            rows = self._query("ids", DECODE_SQL, text=text[part], pos=np.arange(part.stop - part.start), id=ids[part].astype(np.int32))
            for i, digits in zip(rows.column("text").to_pylist(), rows.column("hex").to_pylist(), strict=True):
                out[i] = bytes.fromhex(digits)
            low = high
        return out


@lru_cache(maxsize=1)
def _codec(ranks: str) -> tuple[Vocabulary, PieceIds]:
    vocabulary = Vocabulary(ranks)
    return vocabulary, PieceIds(vocabulary.encode)


def _round_trip(ranks: str, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, pieces = _codec(ranks)
        names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids", "decoded"] * with_ids
        for batch in batches:
            for row, texts in arrays.text_slices(batch.column(1)):
                ids, offsets = pieces.of(texts)
                parts = [ids[a:b].astype("<u4").tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
                decoded = vocabulary.decode(ids, offsets)
                columns = [batch.column(0).slice(row, len(texts)), pa.array(np.diff(offsets)),
                           *(pa.array([hashlib.sha256(x).hexdigest() for x in side]) for side in (parts, decoded))]
                if with_ids:
                    columns += [pa.array(parts, pa.binary()), pa.array(decoded, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names)
    return run


def encode_and_decode(docs: DataFrame, ranks: str, with_ids: bool = False) -> DataFrame:
    """Each document's number of tokens, and digests of its ids and of the bytes decoded from them.

    ``ranks`` is the text of a file of base64 tokens with their ranks.  With
    ``with_ids`` the ids (little-endian unsigned 32-bit) and the bytes come too.
    """
    more = ", ids binary, decoded binary" if with_ids else ""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _round_trip(ranks, with_ids), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + more)
