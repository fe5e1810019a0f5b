"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its evidence comes from its own features and those of the lines before and after
it; transition weights make neighbouring lines agree.  The marginal probability of each line being good, from
the forward-backward algorithm, is averaged over a document with the lines' lengths as weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.llm.shingles import batches_of_texts, word_hashes
from marginlens.llm.stored import documents, stored

#: Labelled documents that a model is fitted on at most; those with the smallest hashes of doc_id are taken.
FITTED_DOCUMENTS = 4000
#: A document counts as good from this score on.
GOOD = 0.3

_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>~^={}[]\\_@", b"|", b".,;:", b"!?", b" \t\r\x0b\x0c\n")
_LOOKUP = np.zeros((len(_CLASSES) + 1, 256), bool)
for _k, _bytes in enumerate(_CLASSES):
    _LOOKUP[_k, list(_bytes)] = True
_LOOKUP[-1] = (np.arange(256) & 0xC0) != 0x80  # the first byte of each code point


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, their lengths, and the position of each text's first line (one entry more than texts).

    A null or empty text is one empty line.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    breaks = np.flatnonzero(data[offsets[0] :] == 10) + offsets[0] + 1
    starts = np.sort(np.concatenate([offsets[:-1], breaks]), kind="stable")
    first = np.searchsorted(breaks, offsets[:-1], side="right") + np.arange(len(texts))
    bounds = np.append(first, len(starts))
    edges = np.append(starts, offsets[-1])
    lines = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(edges.astype("i8")), pa.py_buffer(data))
    counts = [np.diff(np.append(0, np.cumsum(_LOOKUP[k][data], dtype="i8"))[edges]) for k in range(len(_LOOKUP))]
    length = counts.pop()
    words, at = word_hashes(lines)
    n_words = np.diff(at)
    owner = np.repeat(np.arange(len(n_words)), n_words)
    order = np.lexsort((words, owner))
    fresh = np.ones(len(words), bool)
    fresh[1:] = (np.diff(words[order].view("i8")) != 0) | (np.diff(owner[order]) != 0)
    distinct = np.bincount(owner[order][fresh], minlength=len(n_words))
    per = np.maximum(length, 1)
    own = np.stack([
        np.log1p(length), np.log1p(n_words), *[x / per for x in counts], length / np.maximum(n_words, 1) / 10,
        1 - distinct / np.maximum(n_words, 1), np.log1p(n_words - distinct),
    ], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[bounds[:-1]] = after[bounds[1:] - 1] = 0
    return np.concatenate([own, before, after], axis=1).astype("f4"), length, bounds


class Chain:
    """Weights of a two-state chain: evidence for good lines, and scores of moving between states."""

    def __init__(self, width: int) -> None:
        self.centre, self.spread = np.zeros(width), np.ones(width)
        self.weights, self.bias, self.moves = np.zeros(width), 0.0, np.zeros((2, 2))

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each line being good, and the expected number of moves between states of all lines."""
        evidence = ((features - self.centre) / self.spread) @ self.weights + self.bias
        return self._smoothed(evidence, bounds)

    def _smoothed(self, evidence: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = bounds[:-1][order], sizes[order]
        local = np.exp(np.stack([-np.abs(evidence) * (evidence > 0), -np.abs(evidence) * (evidence <= 0)], axis=1)) + 1e-300
        moves = np.exp(self.moves - self.moves.max())
        forward, backward = np.empty_like(local), np.ones_like(local)
        longest = int(sizes[0]) if len(sizes) else 0
        active = np.searchsorted(-sizes, -np.arange(longest), side="left")  # texts with more lines than k
        state = np.ones((len(sizes), 2))
        for k in range(longest):
            at = starts[: active[k]] + k
            state = (state[: active[k]] @ moves if k else state[: active[k]]) * local[at]
            state /= state.sum(axis=1, keepdims=True)
            forward[at] = state
        pairs = np.zeros((2, 2))
        for k in range(longest - 1, 0, -1):
            at = starts[: active[k]] + k
            ahead = local[at] * backward[at]
            joint = forward[at - 1][:, :, None] * moves * ahead[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            ahead = ahead @ moves.T
            backward[at - 1] = ahead / ahead.sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1), pairs

    def fit(self, features: np.ndarray, bounds: np.ndarray, good: np.ndarray, steps: int = 250) -> Chain:
        """Maximise the likelihood of labelled documents, whose lines all carry their document's label."""
        self.centre, self.spread = features.mean(axis=0), features.std(axis=0) + 1e-3
        scaled, sizes = (features - self.centre) / self.spread, np.diff(bounds)
        label = np.repeat(good, sizes).astype("f8")
        # each document weighs the same in total, whatever its number of lines, and so does each label
        share = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum()))
        weight = np.repeat(share / sizes, sizes)
        moved = np.diag([(sizes[~good] - 1).sum(), (sizes[good] - 1).sum()]) / max(1, (sizes - 1).sum())
        values, mean, square = np.zeros(scaled.shape[1] + 5), 0.0, 0.0
        for step in range(1, steps + 1):
            self.weights, self.bias, self.moves = values[:-5], values[-5], values[-4:].reshape(2, 2)
            marginal, pairs = self._smoothed(scaled @ self.weights + self.bias, bounds)
            rest = weight * (label - marginal)
            slope = np.concatenate([scaled.T @ rest, [rest.sum()], (moved - pairs / max(1, pairs.sum())).ravel()]) - 1e-3 * values
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            values = values + 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        self.weights, self.bias, self.moves = values[:-5], values[-5], values[-4:].reshape(2, 2)
        return self

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Length-weighted share of good lines of each text."""
        features, length, bounds = line_features(texts)
        good, _ = self.marginals(features, bounds)
        weight = length + 1.0
        return np.add.reduceat(good * weight, bounds[:-1]) / np.add.reduceat(weight, bounds[:-1])


def fitted(docs: DataFrame, labels: DataFrame, most: int = FITTED_DOCUMENTS) -> Chain:
    """Fit a chain on documents with a label (``doc_id``, ``quality`` 1 or 0), ``most`` of them at most.

    Null labels and documents without one are left out.  Without any label all scores are one half.
    """
    chosen = labels.filter("quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(stored(chosen, "labelled")), "doc_id").select("text", "quality")

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in batches_of_texts(batch.column("text")):
                features, _, bounds = line_features(part)
                data = [features[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(data, pa.binary()), batch.column("quality").slice(start, len(part)).cast(pa.int64())], names=["lines", "quality"])

    found = rows.mapInArrow(described, "lines binary, quality long").collect()
    width = line_features(pa.array([""]))[0].shape[1]
    chain = Chain(width)
    if not found:
        return chain
    found.sort(key=lambda row: bytes(row["lines"]))
    lines = [np.frombuffer(row["lines"], "f4").reshape(-1, width) for row in found]
    bounds = np.cumsum([0, *map(len, lines)])
    return chain.fit(np.concatenate(lines), bounds, np.array([row["quality"] == 1 for row in found]))


def with_line_quality(docs: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id`` and ``score`` of every row: 0 to 1, higher for better texts, also for null and empty ones."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in batches_of_texts(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(part)), pa.array(chain.scores(part), pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scored, "doc_id long, score double")


def documents_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents; a fifth of them, by a checksum of their ids, is held out from fitting."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").filter(~held_out)
    return with_line_quality(docs, fitted(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )
