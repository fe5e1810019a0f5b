"""Spelling variants of the words of a corpus, found with FM-index search schemes.

Two words that differ by one letter share the first half of either word, or its second half, exactly.  Each
word is therefore searched twice: one half is matched exactly, and the match is extended across the other
half with one error.  The index has two directions, one over the delimited words for the second halves and
one over their mirror images for the first halves; a partial match is an interval of suffix ranks, and one
more letter narrows it with two searches, however many words it stands for.

The vocabulary is divided by the first and by the last letters of its words, so that a word is searched only
where its variants can be, and an index covers a bounded number of words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm.stored import small_side, stored

#: Letters of a word: the basic alphabet and the letters of Western European languages.
_WORD = re.compile("[A-Za-zÀ-ÿ]+")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Distinct words that a task counts before it hands them on.
COUNTED = 500_000
#: Words of one index; larger groups are divided among several, and searched in each.
INDEXED = 20_000
#: Words searched together.
SEARCHED = 5_000


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each ``word`` in all texts, A-Z in lower case; a null text has no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update(_WORD.findall(text or ""))
                if len(found) > COUNTED:
                    yield counted()
                    found.clear()
        yield counted()

    words = docs.select("text").mapInArrow(count, "word string, n long")
    return words.groupBy(F.translate("word", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n"))


class WordIndex:
    """FM-index over the mirror images of words, each ended by a delimiter: matches grow to the right.

    ``lo`` and ``hi`` bound the suffix ranks of a match.  The sorted array ``_steps`` holds symbol * n + rank
    for the symbol in front of each suffix, so one binary search gives the rank that the next symbol leads to.
    """

    def __init__(self, words: list[str]) -> None:
        text = np.frombuffer("".join([f"{x}\0" for x in words]).encode("utf-32-le"), "<u4")
        text = np.roll(text[::-1], -1)
        self._letters, codes = np.unique(text, return_inverse=True)
        n = self._n = len(text)
        ends = np.flatnonzero(codes == 0)
        word = np.searchsorted(ends, np.arange(n))
        rest = ends[word] - np.arange(n)
        ranks, reach = codes.astype("i8"), 1
        while reach <= rest.max():
            behind = np.where(rest >= reach, ranks[np.minimum(np.arange(n) + reach, n - 1)] + 1, 0)
            _, ranks = np.unique(ranks * (n + 1) + behind, return_inverse=True)
            reach *= 2
        suffixes = np.argsort(ranks, kind="stable")
        self.front = codes[suffixes - 1]
        self._steps = np.sort(self.front * n + np.arange(n))
        self._words = len(words) - 1 - word[suffixes]
        self.symbols, self.start = len(self._letters), (0, len(words))

    def codes(self, texts: list[str]) -> np.ndarray:
        """Symbols of the joined texts; -1, which nothing matches, for letters that the index lacks."""
        letters = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        at = np.minimum(np.searchsorted(self._letters, letters), self.symbols - 1)
        return np.where(self._letters[at] == letters, at, -1)

    def step(self, symbol: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Matches with one more symbol."""
        return np.searchsorted(self._steps, symbol * self._n + lo), np.searchsorted(self._steps, symbol * self._n + hi)

    def ended(self, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which matches are whole words, and which words (each word is in the index once)."""
        first, last = self.step(np.zeros(len(lo), "i8"), lo, hi)
        whole = np.flatnonzero(last > first)
        return whole, self._words[self._steps[first[whole]]]

    def branches(self, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All symbols that can follow each match: numbers of matches and symbols, without the delimiter."""
        size = hi - lo
        wide, narrow = np.flatnonzero(size >= self.symbols), np.flatnonzero(size < self.symbols)
        size = size[narrow]
        ranks = np.arange(size.sum()) + np.repeat(lo[narrow] - np.cumsum(size) + size, size)
        some = np.unique(np.repeat(narrow, size) * self.symbols + self.front[ranks])
        every = (wide[:, None] * self.symbols + np.arange(self.symbols)).ravel()
        match, symbol = np.divmod(np.concatenate([some, every]), self.symbols)
        return match[symbol > 0], symbol[symbol > 0]


def one_error(index: WordIndex, texts: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (text, word of the index) that differ by one letter behind the first ``exact`` letters of the text."""
    sizes = np.fromiter(map(len, texts), "i8", len(texts))
    codes, starts = np.append(index.codes(texts), -1), np.cumsum(sizes) - sizes
    text = np.arange(len(texts))
    lo, hi = (np.full(len(texts), x) for x in index.start)
    held = []
    for at in range(int(sizes.max(initial=0)) + 1):
        now = exact[text] <= at
        who, low, high = text[now], lo[now], hi[now]
        held.append((who[at < sizes[who]], at + 1, low[at < sizes[who]], high[at < sizes[who]]))
        match, symbol = index.branches(low, high)
        more = index.step(symbol, low[match], high[match])
        who = who[match]
        held.append((who, at, *more))
        other = (at < sizes[who]) & (codes[np.minimum(starts[who] + at, len(codes) - 1)] != symbol)
        held.append((who[other], at + 1, more[0][other], more[1][other]))
        text, lo, hi = (x[at < sizes[text]] for x in (text, lo, hi))
        lo, hi = index.step(codes[starts[text] + at], lo, hi)
        text, lo, hi = (x[hi > lo] for x in (text, lo, hi))
    places = np.concatenate([np.full(len(x[0]), x[1]) for x in held])
    text, lo, hi = (np.concatenate([x[k] for x in held]) for k in (0, 2, 3))
    found = []
    while len(text):
        done = places == sizes[text]
        whole, word = index.ended(lo[done], hi[done])
        found.append(text[done][whole] * len(index.front) + word)
        text, places, lo, hi = (x[~done] for x in (text, places, lo, hi))
        lo, hi = index.step(codes[starts[text] + places], lo, hi)
        text, places, lo, hi = (x[hi > lo] for x in (text, places + 1, lo, hi))
    return np.divmod(np.unique(np.concatenate(found)) if found else np.zeros(0, "i8"), len(index.front))


def _search(rows: pa.Table) -> pa.Table:
    """Near words of one part: their number and the most frequent one for each word that has any."""
    backward = rows["backward"][0].as_py()
    words, indexed = rows["word"].to_pylist(), np.flatnonzero(rows["indexed"].to_numpy())
    counts = rows["n"].to_numpy()
    texts = [x[::-1] for x in words] if backward else words
    places = np.empty(len(words), "i8")
    places[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    found = []
    if len(indexed):
        index = WordIndex([texts[k] for k in indexed])
        order = sorted(range(len(texts)), key=texts.__getitem__)
        for start in range(0, len(order), SEARCHED):
            part = np.array(order[start : start + SEARCHED])
            halves = np.array([(len(words[k]) + backward) // 2 for k in part])
            text, word = one_error(index, [texts[k] for k in part], halves)
            found.append((part[text], indexed[word]))
    one, other = (np.concatenate([x[k] for x in found]) if found else np.zeros(0, "i8") for k in (0, 1))
    fresh = one != other
    if backward:  # a pair that shares the first half too was found from there
        fresh &= np.fromiter((not words[b].startswith(words[a][: len(words[a]) // 2]) for a, b in zip(one, other, strict=True)), bool, len(one))
    one, other = one[fresh], other[fresh]
    best = np.lexsort((places[other], -counts[other], one))
    one, other = one[best], other[best]
    who, first, near = np.unique(one, return_index=True, return_counts=True)
    top = other[first]
    return pa.table({"word": pa.array([words[k] for k in who], pa.string()), "n_near": near.astype("i8"), "top": pa.array([words[k] for k in top], pa.string()), "top_n": counts[top]})


def near_words(vocabulary: DataFrame, shortest: int = 6) -> DataFrame:
    """Words with one letter inserted, deleted or replaced: ``word``, ``n_near``, ``top`` and ``top_n``.

    ``vocabulary`` is a stored table of distinct words of at least ``shortest`` letters (4 or more) with their
    occurrences ``n``.  ``top`` is the most frequent near word, the smallest of equally frequent ones.
    Words without near words are left out.
    """
    end = shortest // 2
    sides = F.explode(F.array(F.lit(False), F.lit(True))).alias("backward")
    words = vocabulary.select("word", "n", sides).withColumn(
        "end", F.when(F.col("backward"), F.expr(f"right(word, {end})")).otherwise(F.expr(f"left(word, {end})"))
    )
    groups = words.groupBy("backward", "end").count()
    large = small_side(stored(groups.filter(F.col("count") > INDEXED).withColumn("shares", F.ceil(F.col("count") / INDEXED)).drop("count"), "large-word-groups"))
    shares = F.coalesce("shares", F.lit(1))
    rows = words.join(large, ["backward", "end"], "left").withColumn("own", F.pmod(F.xxhash64("word"), shares))
    rows = rows.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1)))
    parts = max(1, -(-vocabulary.count() // INDEXED))
    # The shares of a group go to different parts: in one part, its words would stand, and be counted, twice.
    part = F.pmod(F.pmod(F.xxhash64("end"), F.lit(parts)) + F.col("share"), F.lit(parts)) * 2 + F.col("backward").cast("int")
    rows = rows.select(part.alias("part"), "backward", "word", "n", (F.col("own") == F.col("share")).alias("indexed"))
    found = rows.repartition(2 * parts, "part").groupBy("part").applyInArrow(_search, "word string, n_near long, top string, top_n long")
    best = F.min(F.struct((-F.col("top_n")).alias("less"), "top")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.top", (-F.col("best.less")).alias("top_n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """The last ``root`` of each chain from word to form; every round doubles the steps that are taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(
            roots.select("word", "root").join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "spelling-roots",
        )
        if roots.filter("moved").isEmpty():
            return roots.drop("moved")


def spelling_groups(docs: DataFrame, shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """Group the words of all texts by spelling: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are runs of letters with at least ``shortest`` letters and ``least`` occurrences (``n``).  The form
    of a word is its most frequent near word if that is at least ``times`` as frequent, else null; ``root``
    follows the forms to the last one, and is the word itself where it has no form.  Only ``text`` is read;
    null and empty texts have no words, and repeated rows count as often as they stand in the table.
    """
    vocabulary = stored(word_counts(docs).filter((F.length("word") >= shortest) & (F.col("n") >= least)), "vocabulary")
    near = vocabulary.join(near_words(vocabulary, shortest), "word", "left")
    better = F.col("top_n") >= times * F.col("n")
    named = stored(
        near.select("word", F.when(better, F.col("top")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(better, F.col("top_n")).alias("form_n")),
        "spelling-forms",
    )
    roots = _last_forms(named.filter("form is not null"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
