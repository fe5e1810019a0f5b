"""Packing without truncation or mixing: documents cut into pieces of power-of-two length.

A document of n tokens becomes pieces of the longest sequence length, as many as fit, and one piece for
each binary digit of the rest.  Every piece is a sequence of its own, so no sequence crosses documents and
none needs padding; sequences of equal length lie in one folder, ready to be batched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.llm.stored import documents, slices, stored
from marginlens.llm.tokens import ID, encoder, tokenizer_path

#: Documents encoded at once in a task.
DOCUMENTS = 500
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def power_of_two_lengths(n: int, longest: int) -> list[int]:
    """Lengths of the pieces of a document of n tokens, longest first; ``longest`` is a power of two."""
    full, rest = divmod(n, longest)
    return [longest] * full + [1 << k for k in range(longest.bit_length() - 2, -1, -1) if rest >> k & 1]


def packed(docs: DataFrame, tokenizer: str, end_id: int = 2, longest: int = 4096) -> DataFrame:
    """Encode ``text`` with a tokenizer file, end each document with ``end_id`` and cut it into sequences.

    Returns one row per sequence: ``sequence_id``, ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``doc_tokens`` (ids of the whole document) and ``ids`` (little-endian unsigned 32-bit
    integers).  The table is stored in one folder per length.  A null or empty text is the end id alone.
    Rows that repeat a ``doc_id``, or have none, are packed like any other row; columns other than
    ``doc_id`` and ``text`` are not read.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda b: _pieces(b, tokenizer, end_id, longest), PIECES)
    return stored(rows.withColumn("sequence_id", F.monotonically_increasing_id()), "packed", partition_by="length")


def packing_index(pieces: DataFrame) -> DataFrame:
    """Where each piece lies, with a checksum of its ids in place of the ids."""
    return pieces.select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )


def documents_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens and list the pieces."""
    return packing_index(packed(documents(spark, folder), tokenizer_path("word_bpe_49k.json")))


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, longest: int) -> Iterator[pa.RecordBatch]:
    end = int(end_id).to_bytes(ID.itemsize, "little")
    for batch in slices(batches, DOCUMENTS):
        out = []
        for doc, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer).ids(batch.column(1).to_pylist()), strict=True):
            ids += end
            n, start = len(ids) // ID.itemsize, 0
            for length in power_of_two_lengths(n, longest):
                out.append((doc, start, length, n, ids[start * ID.itemsize : (start + length) * ID.itemsize]))
                start += length
        if out:
            doc, start, length, n, ids = zip(*out, strict=True)
            columns = [pa.array(x, pa.int64()) for x in (doc, start, length, n)] + [pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "doc_tokens", "ids"])
