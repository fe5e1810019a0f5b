"""Byte-level byte-pair encoding from a rank file, and back to the exact bytes.

A text is cut by a split pattern, and each piece is encoded on its own: starting from single bytes, the
neighbouring pair whose bytes have the lowest rank is merged, the leftmost one first, until no pair has a
rank.  A segment tree over the byte positions of a piece holds the rank of the pair that starts at each
position; its root is the next merge, and a merge updates only the leaves of the live neighbours and the
nodes above them.  The trees of many short pieces are updated side by side.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.llm.shingles import batches_of_texts
from marginlens.llm.stored import documents, slices
from marginlens.llm.tokens import tokenizer_path

#: The split pattern that belongs to the 50k vocabulary: contractions, letters, numbers, other characters, space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a task remembers at once.
REMEMBERED = 1_000_000
#: Pieces of up to this many bytes are merged side by side, in groups of GROUP; longer ones alone.
SHORT = 256
GROUP = 2_000
ID = np.dtype("<i4")

#: White space in front of a space: only there can a match of the pattern begin before a space and end behind it.
_SPACES = [f"{x} " for x in map(chr, range(0x3001)) if x.isspace()]


class BytePairs:
    """A vocabulary of byte strings; the rank of a string is also its id."""

    def __init__(self, path: str, pattern: str = PATTERN) -> None:
        with open(path, "rb") as lines:
            self._ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
        self._size = max(self._ranks.values()) + 1
        self._lengths = np.zeros(self._size, "i8")
        self._lengths[list(self._ranks.values())] = [len(token) for token in self._ranks]
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._letters = np.frombuffer(b"".join(sorted(self._ranks, key=self._ranks.__getitem__)), np.uint8)
        self._bytes = np.array([self._ranks[bytes([k])] for k in range(256)], "i8")
        halves = (
            (self._ranks.get(token[:k]), self._ranks.get(token[k:]), rank) for token, rank in self._ranks.items() for k in range(1, len(token))
        )
        pairs = np.array([(a * self._size + b, rank) for a, b, rank in halves if a is not None and b is not None], "i8").reshape(-1, 2)
        self._pairs, self._merged = pairs[np.argsort(pairs[:, 0])].T.copy()
        self._pattern = regex.compile(pattern)
        #: Whether letters behind a space are one piece, which spares most words the pattern.
        self._letters_only = pattern == PATTERN
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers; none for a null text."""
        cut = [None if not x or any(space in x for space in _SPACES) else x.split(" ") for x in texts]
        self._learn(set().union(*[x[1:] for x in cut if x]))
        whole = [self._pattern.findall(x) if words is None else self._pattern.findall(words[0]) for x, words in zip(texts, cut, strict=True) if x]
        ids, known = self._pieces({piece for pieces in whole for piece in pieces}), self._known
        firsts = (b"".join(map(ids.__getitem__, pieces)) for pieces in whole)
        return [next(firsts) + b"".join(map(known.__getitem__, words[1:] if words else ())) if x else b"" for x, words in zip(texts, cut, strict=True)]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that these ids stand for, and where those of each id end."""
        if len(ids) and not (0 <= ids.min() and ids.max() < self._size and self._lengths[ids].all()):
            raise ValueError("an id is not in the vocabulary")
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        shift = self._starts[ids] - (ends - lengths)
        return self._letters[np.repeat(shift, lengths) + np.arange(lengths.sum())], ends

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words that follow a space."""
        fresh = words.difference(self._known)
        if len(self._known) + len(fresh) > REMEMBERED:
            self._known.clear()
            fresh = words
        letters = self._letters_only
        cut = {x: [f" {x}"] if letters and x.isalpha() else self._pattern.findall(f" {x}") for x in fresh}
        ids = self._pieces({piece for pieces in cut.values() for piece in pieces})
        self._known.update((x, ids[p[0]] if len(p) == 1 else b"".join(map(ids.__getitem__, p))) for x, p in cut.items())

    def _pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of pieces: a piece that is a token has one id, all others are merged from their bytes."""
        out, left = {}, {}
        for piece in pieces:
            data = piece.encode()
            rank = self._ranks.get(data)
            if rank is not None:
                out[piece] = rank.to_bytes(4, "little")
            elif len(data) > SHORT:
                out[piece] = self._merge_alone(data)
            else:
                left.setdefault((len(data) - 1).bit_length(), []).append((piece, data))
        for depth, group in left.items():
            for start in range(0, len(group), GROUP):
                names, data = zip(*group[start : start + GROUP], strict=True)
                out.update(zip(names, self._merge_together(data, 1 << depth), strict=True))
        return out

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids; the size of the vocabulary where there is none, as for id -1."""
        keys = left * self._size + right
        at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
        return np.where((self._pairs[at] == keys) & (left >= 0) & (right >= 0), self._merged[at], self._size)

    def _merge_together(self, pieces: tuple[bytes, ...], width: int) -> list[bytes]:
        """Merge many pieces of up to ``width`` bytes (a power of two), one merge of each piece at a time.

        A row of ``tree`` is the tree of one piece: node 1 is the root, node k has the children 2k and 2k + 1,
        and the leaves hold rank * width + position, so that the least value is the leftmost pair of lowest
        rank.  Position ``width`` stands for the void before the first and behind the last id.
        """
        n, void = len(pieces), width
        sizes = np.fromiter(map(len, pieces), "i8", n)
        ids = np.full((n, width + 1), -1)
        ids[np.arange(width + 1) < sizes[:, None]] = self._bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        after[np.arange(n), sizes - 1] = void
        before = np.tile(np.append(void, np.arange(width)), (n, 1))
        places = np.arange(width)
        tree = np.empty((n, 2 * width), "i8")
        tree[:, width:] = self._rank(ids[:, :-1], ids[:, 1:]) * width + places
        for node in range(width - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        none = self._size * width
        rows = np.flatnonzero(tree[:, 1] < none)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            following, previous = after[rows, gone], before[rows, at]
            ids[rows, at], ids[rows, gone] = rank, -1
            after[rows, at], before[rows, following] = following, at
            tree[rows, width + gone] = none + gone
            leaf = np.where(previous == void, at, previous)
            tree[rows, width + leaf] = self._rank(ids[rows, previous], rank) * width + leaf
            tree[rows, width + at] = self._rank(rank, ids[rows, following]) * width + at
            nodes = np.stack([width + gone, width + leaf, width + at])
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
            rows = rows[tree[rows, 1] < none]
        live = ids >= 0
        ends = np.cumsum(live.sum(1)) * ID.itemsize
        data = ids[live].astype(ID).tobytes()
        return [data[i:j] for i, j in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _merge_alone(self, piece: bytes) -> bytes:
        """Merge one long piece; the same tree as above, in plain lists."""
        n = len(piece)
        width = 1 << (n - 1).bit_length()
        none = (self._size, n)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        tree = [none] * (2 * width)

        def place(at: int) -> None:
            """Set the leaf of the pair that starts at a position."""
            middle = after[at]
            rank = self._ranks.get(piece[at : after[middle]]) if middle < n else None
            tree[width + at] = none if rank is None else (rank, at)

        def climb(node: int) -> None:
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        for at in range(n):
            place(at)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != none:
            at = tree[1][1]
            gone = after[at]
            after[at] = after[gone]
            if after[at] < n:
                before[after[at]] = at
            tree[width + gone] = none
            climb(width + gone)
            for changed in (at, before[at]):
                if changed >= 0:
                    place(changed)
                    climb(width + changed)
        out, at = [], 0
        while at < n:
            out.append(self._ranks[piece[at : after[at]]])
            at = after[at]
        return np.array(out, ID).tobytes()


@lru_cache(maxsize=2)
def vocabulary(path: str, pattern: str = PATTERN) -> BytePairs:
    """The vocabulary of a Python worker, kept between its tasks."""
    return BytePairs(path, pattern)


def byte_pairs_encoded(docs: DataFrame, ranks: str, pattern: str = PATTERN) -> DataFrame:
    """Encode every whole ``text``: returns ``doc_id`` and ``ids`` (array of int), one row per input row.

    A null or empty text has no ids.  Rows that repeat a ``doc_id``, or have none, are encoded like any other;
    only ``doc_id`` and ``text`` are read, so other columns may have any name.  Names of special tokens inside
    a text are ordinary text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in batches_of_texts(batch.column(1)):
                ids = vocabulary(ranks, pattern).encode(texts.to_pylist())
                offsets = np.cumsum([0, *map(len, ids)]) // ID.itemsize
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), ID)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), lists], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def byte_pairs_decoded(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add ``decoded``, the bytes of the ``ids`` of each row; null ids give null, an unknown id is an error."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            lists = batch.column(1)
            data, ends = vocabulary(ranks).decode(lists.flatten().to_numpy())
            bounds = np.append(0, ends)[np.cumsum([0, *pc.list_value_length(lists).fill_null(0).to_pylist()])].tolist()
            texts = [data[i:j].tobytes() if known else None for i, j, known in zip(bounds[:-1], bounds[1:], lists.is_valid().to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")


def documents_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, decode their ids again and list digests of both."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    found = byte_pairs_decoded(byte_pairs_encoded(documents(spark, folder), ranks), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
