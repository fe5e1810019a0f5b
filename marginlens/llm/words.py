"""Column expressions over the words of texts, evaluated by Spark itself."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``body`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column, gap: str) -> Column:
    """The non-empty pieces of a text between matches of ``gap``."""
    return F.array_remove(F.split(text, gap), "")


def window_hashes(words: Column, size: int) -> Column:
    """A 64-bit hash of every run of ``size`` words, in order; none for fewer words."""
    n = F.size(words)
    runs = F.transform(F.sequence(F.lit(1), n - (size - 1)), lambda k: F.xxhash64(F.slice(words, k, F.lit(size))))
    return F.when(n >= size, runs).otherwise(F.array().cast("array<bigint>"))
