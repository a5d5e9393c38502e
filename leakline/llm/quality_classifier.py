"""A learned quality score for documents.

1. Words get vectors by random indexing: every word has a fixed sparse random
   vector, and a word's own vector sums those of its neighbours over all
   documents.  Words share a fixed number of buckets, so the table stays small
   whatever the vocabulary.
2. A document is the mean and the spread of its words' vectors, with how alike
   neighbouring words are and the logarithm of their number.  A text that
   repeats itself has little spread and like neighbours.
3. A two-layer network learns the label from a bounded sample of labelled
   rows.  A temperature, fitted on a part of them that the network has not
   seen, makes its output a probability.

Runs of letters and digits are words, and so are runs of other signs.  Empty
and null texts have a zero vector and get the network's score for it.  Without
labelled rows every score is 0.5.  Repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakline.llm import arrays
from leakline.llm.tables import stored, training_rows

BUCKETS = 1 << 14
WIDTH = 32
#: Buckets that are summed together.
SHARE = 512
#: Labelled rows that the network learns from.
TRAINING_ROWS = 20_000
HIDDEN = 32
#: Numbers that describe a document.
POOLED = 2 * WIDTH + 2

_KINDS = np.full(256, 2, dtype=np.uint8)  # 0: white space, 1: letters and digits, 2: other signs
_KINDS[128:] = 1
for _range in (b"0123456789", bytes(range(65, 91)), bytes(range(97, 123))):
    _KINDS[list(_range)] = 1
_KINDS[list(b" \t\n\x0b\x0c\r")] = 0

_seeds = arrays.mix(np.arange(7, 7 + 2 * BUCKETS, dtype=np.uint64)).reshape(BUCKETS, 2)
#: Each bucket's random vector: two places, each with a sign.
_PLACE = (_seeds % np.uint64(WIDTH)).astype(np.int64)
_SIGN = ((_seeds >> np.uint64(40)) & np.uint64(1)).astype(np.float64) * 2 - 1


def _buckets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bucket of every word, and each document's first word."""
    for _, data, offsets in arrays.byte_slices(column):
        starts, ends, first = arrays.word_spans(_KINDS[data], offsets)
        yield (arrays.span_hashes(arrays.BYTE_VALUES[data], starts, ends) % np.uint64(BUCKETS)).astype(np.int64), first


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS * WIDTH)
    for batch in batches:
        for words, first in _buckets(batch.column(0)):
            together = np.ones(len(words), dtype=bool)  # with the word before, in the same document
            together[first[:-1][first[:-1] < len(words)]] = False
            later = np.flatnonzero(together)
            for word, near in ((words[later], words[later - 1]), (words[later - 1], words[later])):
                for k in range(2):
                    total += np.bincount(word * WIDTH + _PLACE[near, k], _SIGN[near, k], BUCKETS * WIDTH)
    parts = total.reshape(-1, SHARE * WIDTH)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts))), pa.array([p.tobytes() for p in parts], pa.binary())], ["share", "sums"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for share, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            totals[share] = totals.get(share, 0) + np.frombuffer(sums)
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["share", "sums"])


def word_vectors(texts: DataFrame) -> np.ndarray:
    """One vector of length 1 per bucket, from the neighbours of its words in all texts."""
    schema = "share long, sums binary"
    shares = texts.mapInArrow(_contexts, schema).repartition("share").mapInArrow(_summed, schema).collect()
    vectors = np.zeros((BUCKETS // SHARE, SHARE * WIDTH))
    for row in shares:
        vectors[row.share] = np.frombuffer(row.sums)
    vectors = vectors.reshape(BUCKETS, WIDTH)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pooled(vectors: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[bytes] = []
            for words, first in _buckets(batch.column(1)):
                count = np.diff(first)
                out = np.zeros((len(count), POOLED), dtype=np.float32)
                filled = np.flatnonzero(count)
                if len(filled):
                    found = vectors[words]
                    mean = np.add.reduceat(found, first[filled]) / count[filled, None]
                    square = np.add.reduceat(found * found, first[filled]) / count[filled, None]
                    alike = np.einsum("ij,ij->i", found, np.roll(found, 1, axis=0))
                    alike[first[filled]] = 0
                    alike = np.add.reduceat(alike, first[filled]) / np.maximum(count[filled] - 1, 1)
                    out[filled] = np.c_[mean, np.sqrt(np.maximum(square - mean * mean, 0)), alike, np.log1p(count[filled])]
                rows += [r.tobytes() for r in out]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["doc_id", "pooled"])
    return run


class Network:
    """Two layers, trained by Adam on the logistic loss."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, rounds: int = 60):
        random = np.random.default_rng(7)
        self.mean, self.spread = inputs.mean(0), inputs.std(0) + 1e-6
        order = random.permutation(len(labels))
        held, train = order[:len(order) // 5], order[len(order) // 5:]
        x = (inputs - self.mean) / self.spread
        self.weights = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                        random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        first, second, step = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights], 0
        for _ in range(rounds):
            for batch in np.array_split(random.permutation(train), max(1, len(train) // 128)):
                a, b, c, d = self.weights
                inner = np.tanh(x[batch] @ a + b)
                error = (1 / (1 + np.exp(-(inner @ c + d))) - labels[batch]) / len(batch)
                back = np.outer(error, c) * (1 - inner ** 2)
                slopes = [x[batch].T @ back + 1e-4 * a, back.sum(0), inner.T @ error + 1e-4 * c, error.sum(keepdims=True)]
                step += 1
                for w, g, m, v in zip(self.weights, slopes, first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        if len(held):
            raw = self._raw(inputs[held])
            self.temperature = min((float(t) for t in np.geomspace(0.25, 8, 41)), key=lambda t: np.logaddexp(
                0, np.where(labels[held] > 0, -raw, raw) / t).mean())

    def _raw(self, inputs: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((inputs - self.mean) / self.spread @ a + b) @ c + d

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(-self._raw(inputs) / self.temperature, -500, 500)))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float32).reshape(-1, POOLED)


def _scored(network: Network | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = network.probability(_matrix(batch.column(1))) if network else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score, pa.float64())], ["doc_id", "score"])
    return run


def score(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "quality") -> DataFrame:
    """doc_id and the probability that ``label`` is 1, for every document.

    ``usable`` selects the rows of ``labels`` that may be learned from.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    pooled = stored(texts.mapInArrow(_pooled(word_vectors(texts.select("text"))), "doc_id long, pooled binary"), "pooled")
    sample = F.broadcast(training_rows(labels, label, usable, TRAINING_ROWS))
    rows = pooled.join(sample, "doc_id").select("doc_id", "pooled", "label").toArrow().sort_by("doc_id").combine_chunks()
    network = None
    if len(rows):
        network = Network(_matrix(rows.column("pooled")).astype(np.float64), rows.column("label").to_numpy().astype(np.float64))
    return pooled.mapInArrow(_scored(network), "doc_id long, score double")
