"""Token counts of the sections of documents, from one encoding of each whole document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.llm.stored import documents, slices
from marginlens.llm.tokens import encoder, tokenizer_path

#: Documents encoded at once in a task.
DOCUMENTS = 200
COUNTS = "doc_id long, section int, name string, start long, end long, n_tokens long, n_crossing long"


def section_tokens(docs: DataFrame, tokenizer: str, sections: str | None = None) -> DataFrame:
    """Attribute the tokens of whole documents to their sections.

    ``sections`` names an array column of structs (``name``, ``start``, ``end``) with character offsets
    into ``text``, in order and without overlaps; by default the lines of a text are its sections, each
    with its line feed.  Returns one row per section: ``doc_id``, ``section`` (position from 0), ``name``
    (null for lines), ``start``, ``end``, ``n_tokens`` and ``n_crossing`` (those of its tokens that reach
    beyond it).  Tokens outside all sections are counted in a row with section -1, so the counts of a
    document always add up to its tokens.

    A token that crosses a boundary goes to the section that holds most of its characters; the earlier
    section wins a tie.  Tokens are at most a few characters long, but several may stand for one character
    and then all go where it lies.  A null or empty text has one empty section.
    """
    given = F.col(sections) if sections else F.lit(None).cast("array<struct<name:string,start:long,end:long>>")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", given.alias("sections"))
    return rows.mapInArrow(lambda b: _counted(b, tokenizer), COUNTS)


def document_line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every line of all documents."""
    return section_tokens(documents(spark, folder), tokenizer_path("byte_bpe_50k.json"))


def line_bounds(text: str) -> np.ndarray:
    """Start and end of every line, line feeds included; the last line may be empty only in an empty text."""
    sizes = [len(x) + 1 for x in text.split("\n")]
    sizes[-1] -= 1
    ends = np.cumsum(sizes[:-1] if len(sizes) > 1 and not sizes[-1] else sizes)
    return np.stack([np.append(0, ends[:-1]), ends], axis=1)


def attribute(spans: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each token span the index of the section that gets it, or -1."""
    starts, ends = spans.T
    if not len(bounds):
        return np.full(len(spans), -1)
    first = np.searchsorted(bounds[:, 1], starts, side="right")
    last = np.searchsorted(bounds[:, 0], np.maximum(ends, starts + 1), side="left") - 1
    found = np.where(first <= last, first, -1)
    for k in np.flatnonzero(last > first):
        own = bounds[first[k] : last[k] + 1]
        found[k] = first[k] + np.argmax(np.minimum(own[:, 1], ends[k]) - np.maximum(own[:, 0], starts[k]))
    return found


def _counted(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, DOCUMENTS):
        texts = batch.column("text").to_pylist()
        columns: list[list] = [[] for _ in range(7)]
        rows = zip(batch.column("doc_id").to_pylist(), texts, batch.column("sections").to_pylist(), encoder(tokenizer, True).spans(texts), strict=True)
        for doc, text, given, spans in rows:
            names = [x["name"] for x in given] if given is not None else None
            bounds = line_bounds(text or "") if given is None else np.array([(x["start"], x["end"]) for x in given], "i8").reshape(-1, 2)
            place = attribute(spans, bounds)
            counts = np.bincount(place + 1, minlength=len(bounds) + 1)
            inside = place >= 0
            own = bounds[place[inside]]
            beyond = (spans[inside, 0] < own[:, 0]) | (spans[inside, 1] > own[:, 1])
            crossing = np.bincount(place[inside][beyond] + 1, minlength=len(bounds) + 1)
            skip = int(not counts[0])
            numbers = list(range(-1, len(bounds)))[skip:]
            values = (
                [doc] * len(numbers), numbers, [names[k] if names and k >= 0 else None for k in numbers],
                [None, *bounds[:, 0].tolist()][skip:], [None, *bounds[:, 1].tolist()][skip:], counts[skip:].tolist(), crossing[skip:].tolist(),
            )
            for column, value in zip(columns, values, strict=True):
                column.extend(value)
        kinds = (pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)],
            names=["doc_id", "section", "name", "start", "end", "n_tokens", "n_crossing"],
        )
