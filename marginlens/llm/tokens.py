"""Token ids of whole texts, fast enough for large corpora."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, count, pairwise, repeat

import numpy as np
import pyarrow as pa

#: Token ids are handed on as little-endian unsigned 32-bit integers.
ID = np.dtype("<u4")
#: Words whose ids a task remembers at once.
REMEMBERED = 1_000_000
_BYTES = np.arange(256)
_VISIBLE = (_BYTES > 32) & (_BYTES < 127)
_LETTER = _VISIBLE & np.array([chr(x).isalpha() for x in _BYTES])
_PUNCTUATION = _VISIBLE & ~np.array([chr(x).isalnum() for x in _BYTES])
#: First bytes of characters in UTF-8 that are no white space for certain.
_NO_SPACE = _VISIBLE | (_BYTES >= 0xC3) & ~np.isin(_BYTES, [0xE1, 0xE2, 0xE3])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _at_spaces(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Spaces that follow a visible character or are the last white space before one.

    White space is never cut elsewhere, as a token may hold several characters of it.
    """
    at = np.flatnonzero(data[1:-1] == 32) + 1
    return at[_VISIBLE[data[at - 1]] | _NO_SPACE[data[at + 1]] & ~starts[at + 1]]


def _at_punctuation(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Punctuation that follows a letter."""
    return np.flatnonzero(_PUNCTUATION[data[1:]] & _LETTER[data[:-1]]) + 1


def _nowhere(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.zeros(0, "i8")


def _cut(texts: pa.LargeStringArray, where: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of all texts in turn, and the number of pieces before each text and after the last.

    ``where`` finds the bytes at which further pieces begin, given all bytes and whether a text starts at each.
    """
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, "i8")[: len(texts) + 1]
    data = np.frombuffer(data or b"", "u1")[: bounds[-1]]
    starts = np.zeros(len(data) + 1, bool)
    starts[bounds] = True
    starts[where(data, starts)] = True
    at = np.flatnonzero(starts)
    pieces = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data))
    return pieces.dictionary_encode(), np.searchsorted(at, bounds)


def _in_turn(values: np.ndarray, begins: np.ndarray, entries: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of ``entries`` in turn, and where those of each group of entries begin.

    Entry k has the values from ``begins[k]`` up to ``begins[k + 1]``.
    """
    counts = np.diff(begins)[entries]
    after = np.append(0, counts.cumsum())
    return values[np.repeat(begins[entries] - after[:-1], counts) + np.arange(after[-1])], after[groups]


class Encoder:
    """Encodes texts with a tokenizer file, remembering what it has found for every word.

    A text is cut before spaces, and between letters and punctuation if no token holds both; that gives the
    same ids as encoding it whole for tokenizers in which no token runs from other characters into white space
    and words are encoded on their own, as in byte-level BPE.  Names of special tokens inside a text are
    ordinary text.  With ``spans``, the start and end of each token take the place of its id.
    """

    def __init__(self, path: str, spans: bool = False) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, processors

        self._plain = Tokenizer.from_file(path)
        self._plain.encode_special_tokens = True
        if spans:
            self._plain.post_processor = processors.ByteLevel(trim_offsets=False)
        #: A character with one token of its own; it ends each word while the spans of many words are found in one text.
        #: Words that hold it are encoded alone, and all of them are if there is no such character.
        alone = {x: self._plain.encode(f" {x}", add_special_tokens=False).ids for x in "|~^#"}
        self._mark, self._mark_id = next(((x, ids[0]) for x, ids in alone.items() if len(ids) == 1), ("", -1))
        vocabulary = self._plain.get_vocab(with_added_tokens=False)
        #: Whether an id stands for a token that begins with a space, or for one that ends a word.
        self._opens, self._closes = np.zeros((2, self._plain.get_vocab_size()), bool)
        self._opens[[i for x, i in vocabulary.items() if x.startswith("\u0120")]] = True
        self._closes[[i for x, i in vocabulary.items() if x.endswith("</w>")]] = True
        self._apart = not any(re.search(r"[A-Za-z][!-/:-@\[-`{-~]", x.removesuffix("</w>")) for x in vocabulary)
        #: The number of each known piece, or the spans of its tokens.
        self._known: dict[str, int | bytes] = {}
        #: The ids of all known pieces in turn; those of piece k begin at ``_begins[k]``.
        self._ids, self._begins = np.zeros(0, ID), np.zeros(1, "i8")

    def _learn(self, fresh: list[str]) -> None:
        """Learn the ids of distinct pieces of texts; words of letters after a space are encoded many at once."""
        words = [x for x in fresh if x[0] == " " and x[1:].isalpha()]
        others = [x for x in fresh if x[0] != " " or not x[1:].isalpha()]
        learned, found, counts = [], [self._ids], []
        for start in range(0, len(words), 1000):
            part = words[start : start + 1000]
            ids = np.array(self._plain.encode_batch_fast(["".join(part)], add_special_tokens=False)[0].ids, ID)
            begins, ends = np.flatnonzero(self._opens[ids]), np.flatnonzero(self._closes[ids]) + 1
            at = np.append(begins, len(ids)) if len(begins) else np.append(0, ends)
            if len(at) != len(part) + 1 or at[0] or at[-1] != len(ids):
                others += part
                continue
            learned += part
            found.append(ids)
            counts.append(np.diff(at))
        rest = [x.ids for x in self._plain.encode_batch_fast(others, add_special_tokens=False)]
        found.append(np.fromiter(chain.from_iterable(rest), ID))
        counts.append(np.fromiter(map(len, rest), "i8", len(rest)))
        self._known.update(zip(learned + others, count(len(self._known))))
        self._ids, self._begins = np.concatenate(found), np.append(self._begins, self._begins[-1] + np.concatenate(counts).cumsum())

    def _numbers(self, pieces: list[str]) -> np.ndarray:
        """The numbers of distinct pieces, after learning those that are not known."""
        numbers = np.fromiter(map(self._known.get, pieces, repeat(-1)), "i8", len(pieces))
        fresh = np.flatnonzero(numbers < 0)
        if len(self._known) + len(fresh) > REMEMBERED:
            # Only the known ones among these pieces are kept.
            kept = np.flatnonzero(numbers >= 0)
            self._ids, self._begins = _in_turn(self._ids, self._begins, numbers[kept], np.arange(len(kept) + 1))
            self._known = {pieces[k]: i for i, k in enumerate(kept.tolist())}
            numbers[kept] = np.arange(len(kept))
        if len(fresh):
            words = [pieces[k] for k in fresh.tolist()]
            self._learn(words)
            numbers[fresh] = np.fromiter(map(self._known.__getitem__, words), "i8", len(words))
        return numbers

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, without special tokens; none for a null text."""
        words, of_text = _cut(pa.array([x or "" for x in texts], pa.large_string()), _at_spaces)
        pieces, of_word = _cut(words.dictionary, _at_punctuation if self._apart else _nowhere)
        numbers = self._numbers(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        # The ids of distinct words are taken from those of their pieces, and the ids of texts from those of their words.
        ids, begins = _in_turn(self._ids, self._begins, numbers[pieces.indices.to_numpy()], of_word)
        ids, begins = _in_turn(ids, begins, words.indices.to_numpy(), of_text)
        data = ids.tobytes()
        return [data[i:j] for i, j in pairwise((begins * ID.itemsize).tolist())]

    def _encode_spans(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.offsets, ID).tobytes() for x in self._plain.encode_batch(texts, add_special_tokens=False)]

    def _learn_spans(self, words: set[str]) -> None:
        fresh = words.difference(self._known)
        if len(self._known) + len(fresh) > REMEMBERED:
            self._known.clear()
            fresh = words
        odd = [x for x in fresh if self._mark in x or x != x.strip() or not x]
        self._known.update(zip(odd, self._encode_spans([" " + x for x in odd]), strict=True))
        rest = list(fresh.difference(odd))
        for start in range(0, len(rest), 1000):
            part = rest[start : start + 1000]
            found = self._plain.encode("".join([f" {x} {self._mark}" for x in part]), add_special_tokens=False)
            values, ends = np.array(found.offsets, ID), np.flatnonzero(np.array(found.ids) == self._mark_id)
            begins = np.append(0, ends[:-1] + 1)
            values = values - np.repeat(np.append(0, values[ends[:-1], 1]), np.diff(np.append(begins, len(values)))).astype(ID)[:, None]
            width, data = values.strides[0], values.tobytes()
            self._known.update(zip(part, [data[i:j] for i, j in zip((begins * width).tolist(), (ends * width).tolist(), strict=True)], strict=True))

    def spans(self, texts: list[str | None]) -> list[np.ndarray]:
        """Start and end (in characters) of every token of each text, white space included."""
        cut = [None if not x or "  " in x else x.split(" ") for x in texts]
        self._learn_spans(set().union(*[x[1:] for x in cut if x]))
        firsts = iter(self._encode_spans([x if c is None else c[0] for x, c in zip(texts, cut, strict=True) if x]))
        out = []
        for text, words in zip(texts, cut, strict=True):
            parts = [next(firsts), *[self._known[x] for x in (words or [])[1:]]] if text else []
            starts = np.cumsum([0, *[len(x) + 1 for x in words or []]])[: len(parts)] - (np.arange(len(parts)) > 0)
            counts = np.fromiter(map(len, parts), "i8", len(parts)) // (2 * ID.itemsize)
            out.append(np.frombuffer(b"".join(parts), ID).reshape(-1, 2).astype("i8") + np.repeat(starts, counts)[:, None])
        return out


@lru_cache(maxsize=2)
def encoder(path: str, spans: bool = False) -> Encoder:
    """The encoder of a Python worker, kept between its tasks."""
    return Encoder(path, spans)
