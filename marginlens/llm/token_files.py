"""Token ids stored in entropy-coded blocks (static range asymmetric numeral system).

One frequency table, counted over the whole corpus, serves all blocks.  A block holds whole documents and is
coded on its own by interleaved lanes: id i belongs to lane i mod LANES, and all lanes share one stream of
32-bit words.  Checkpoints inside a block keep the lanes' states, so decoding can also start in its middle;
a checksum guards each block.  Blocks are rows of a Parquet table, which any task can read on its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.llm.stored import documents, slices, stored
from marginlens.llm.tokens import ID, encoder, tokenizer_path

#: Ids of a block before it is closed; a longer document makes a longer block.
BLOCK_IDS = 1 << 20
#: Ids coded at once.  More lanes take less time an id, but their states take more room in each block and checkpoint.
LANES = 4096
#: Steps (of one id for each lane) between two checkpoints.
CHECKPOINT_STEPS = 64
#: Binary digits of the total of all frequencies.
SCALE = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_STAGED = "part int, before long, doc_ids array<long>, lengths array<long>, width int, ids binary, counts array<struct<id:long,hits:long>>"
_CODED = (
    "start long, doc_ids array<long>, lengths array<long>, n_ids long, ids_crc32 long, "
    "states binary, words binary, checkpoints array<struct<id:long,word:long,states:binary>>"
)


class Table:
    """Frequencies of ids, scaled to add up to a power of two, with every counted id present."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray) -> None:
        self.scale = max(SCALE, int(len(ids)).bit_length() + 4)
        total = 1 << self.scale
        share = 1 + counts.astype("f8") * (total - len(ids)) // max(1, counts.sum())
        share = share.astype("u8")
        if len(ids):
            share[np.argmax(share)] += np.uint64(total) - share.sum()
        self.frequency = np.zeros(int(ids.max()) + 1 if len(ids) else 1, "u8")
        self.frequency[ids] = share
        self.before = np.cumsum(self.frequency) - self.frequency
        self.symbols = np.repeat(np.arange(len(self.frequency), dtype=ID), self.frequency.astype("i8"))


def encode(ids: np.ndarray, table: Table) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int, np.ndarray]]]:
    """The lanes' states to start decoding from, the words, and checkpoints (id, word, states)."""
    scale = np.uint64(table.scale)
    states = np.full(LANES, _LOW)
    steps = -(-len(ids) // LANES)
    words, marks = [], []
    frequency, before = table.frequency[ids], table.before[ids]
    limit, rest = frequency << (np.uint64(63) - scale), np.uint64(1 << table.scale) - frequency
    for step in range(steps - 1, -1, -1):
        own = slice(step * LANES, min((step + 1) * LANES, len(ids)))
        x = states[: own.stop - own.start]
        full = np.flatnonzero(x >= limit[own])
        high = x[full]
        words.append(high.astype(ID))
        x[full] = high >> _WORD
        # The quotient moves up by the scale and the remainder stays: x + quotient * (total - frequency).
        x += x // frequency[own] * rest[own] + before[own]
        if step and step % CHECKPOINT_STEPS == 0:
            marks.append((step * LANES, len(words), states.copy()))
    sizes = np.cumsum([0, *map(len, words)])
    return states, np.concatenate(words[::-1]) if words else np.zeros(0, ID), [(i, int(sizes[-1] - sizes[k]), s) for i, k, s in marks[::-1]]


def decode(states: np.ndarray, words: np.ndarray, n: int, table: Table) -> np.ndarray:
    """The next n ids from the lanes' states and the words that follow; starts of blocks and checkpoints alike."""
    scale, mask = np.uint64(table.scale), np.uint64((1 << table.scale) - 1)
    states, out, at = states.copy(), np.empty(n, ID), 0
    for start in range(0, n, LANES):
        x = states[: min(LANES, n - start)]
        slot = x & mask
        own = table.symbols[slot.view("i8")].astype("i8")
        out[start : start + len(x)] = own
        x = table.frequency[own] * (x >> scale) + slot - table.before[own]
        low = np.flatnonzero(x < _LOW)
        x[low] = x[low] << _WORD | words[at : at + len(low)]
        at += len(low)
        states[: len(x)] = x
    return out


def write_token_blocks(docs: DataFrame, tokenizer: str, end_id: int = 2) -> tuple[DataFrame, DataFrame]:
    """Encode ``text`` with a tokenizer file, end each document with ``end_id`` and store all ids as blocks.

    Returns the stored tables of blocks and of frequencies (``id``, ``hits``).  Documents are stored in
    ascending order of ``doc_id``: by ``start``, the number of ids before a block.  Rows without ``doc_id``
    come first, repeated ones are kept side by side, ordered by text.  A null text is the end id alone.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    staged = rows.withColumn("part", F.spark_partition_id()).mapInArrow(lambda b: _staged(b, tokenizer, end_id), _STAGED)
    staged = stored(staged, "token-ids", compression="snappy")
    counts = stored(staged.select(F.inline("counts")).groupBy("id").agg(F.sum("hits").alias("hits")), "id-counts")
    totals = staged.groupBy("part").agg(F.sum(F.octet_length("ids") / F.col("width")).cast("long").alias("size")).orderBy("part").collect()
    ends = np.cumsum([x["size"] for x in totals])
    starts = dict(zip([x["part"] for x in totals], [0, *ends.tolist()], strict=False))
    frequencies = _gathered(counts)
    return stored(staged.drop("counts").mapInArrow(lambda b: _coded(b, frequencies, starts), _CODED), "token-blocks", compression="none"), counts


def read_token_blocks(blocks: DataFrame, counts: DataFrame) -> DataFrame:
    """Decode stored blocks: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``, end id included."""
    frequencies = _gathered(counts)
    columns = blocks.select("start", "doc_ids", "lengths", "n_ids", "ids_crc32", "states", "words")
    return columns.mapInArrow(lambda b: _decoded(b, frequencies), "doc_id long, start long, ids binary")


def documents_encoded(spark: SparkSession, folder: str) -> DataFrame:
    """Store the token ids of all documents in coded blocks and list what the blocks hold."""
    blocks, counts = write_token_blocks(documents(spark, folder), tokenizer_path("byte_bpe_50k.json"))
    found = read_token_blocks(blocks, counts)
    return found.select("doc_id", "start", (F.octet_length("ids") / ID.itemsize).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def _gathered(counts: DataFrame) -> bytes:
    """The frequencies for all tasks: one row for each id of the vocabulary at most."""
    return np.array(counts.orderBy("id").collect(), "i8").reshape(-1, 2).tobytes()


@lru_cache(maxsize=2)
def _table(frequencies: bytes) -> Table:
    return Table(*np.frombuffer(frequencies, "i8").reshape(-1, 2).T)


def _staged(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Gather the ids of whole documents into rows of BLOCK_IDS or more; the last row also counts the ids of all.

    The ids of a row take ``width`` bytes each: two if that is enough for all of them.
    """
    end = int(end_id).to_bytes(ID.itemsize, "little")
    docs, held, size, before, part, total = [], [], 0, 0, None, np.zeros(0, "i8")

    def row(last: bool = False) -> pa.RecordBatch:
        nonlocal total
        ids = np.frombuffer(b"".join(held), ID)
        own = np.bincount(ids, minlength=len(total))
        own[: len(total)] += total
        total = own
        found = np.flatnonzero(total if last else [])
        counts = pa.StructArray.from_arrays([pa.array(found, pa.int64()), pa.array(total[found], pa.int64())], names=["id", "hits"])
        narrow = ids.astype("<u2") if len(total) <= 1 << 16 else ids
        columns = {
            "part": pa.array([part], pa.int32()), "before": pa.array([before], pa.int64()), "doc_ids": pa.array([docs], pa.list_(pa.int64())),
            "lengths": pa.array([[len(x) // ID.itemsize for x in held]], pa.list_(pa.int64())), "width": pa.array([narrow.itemsize], pa.int32()),
            "ids": pa.array([narrow.tobytes()], pa.binary()), "counts": pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), counts),
        }
        return pa.RecordBatch.from_pydict(columns)

    for batch in slices(batches, 500):
        part = batch.column("part")[0].as_py()
        for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder(tokenizer).ids(batch.column("text").to_pylist()), strict=True):
            if size >= BLOCK_IDS:
                yield row()
                docs, held, size, before = [], [], 0, before + size
            docs.append(doc)
            held.append(ids + end)
            size += len(ids) // ID.itemsize + 1
    if held:
        yield row(last=True)


def _coded(batches: Iterator[pa.RecordBatch], frequencies: bytes, starts: dict[int, int]) -> Iterator[pa.RecordBatch]:
    state = pa.struct([("id", pa.int64()), ("word", pa.int64()), ("states", pa.binary())])
    schema = pa.schema([
        ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("n_ids", pa.int64()),
        ("ids_crc32", pa.int64()), ("states", pa.binary()), ("words", pa.binary()), ("checkpoints", pa.list_(state)),
    ])
    for batch in slices(batches, 1):
        row = batch.select(["part", "before", "doc_ids", "lengths"]).to_pylist()[0]
        ids = np.frombuffer(batch.column("ids")[0].as_buffer(), f"<u{batch.column('width')[0]}").astype(ID)
        states, words, marks = encode(ids, _table(frequencies))
        yield pa.RecordBatch.from_pylist([{
            "start": starts[row["part"]] + row["before"], "doc_ids": row["doc_ids"], "lengths": row["lengths"], "n_ids": len(ids),
            "ids_crc32": zlib.crc32(ids), "states": states.tobytes(), "words": words.tobytes(),
            "checkpoints": [{"id": i, "word": w, "states": x.tobytes()} for i, w, x in marks],
        }], schema)


def _decoded(blocks: Iterator[pa.RecordBatch], frequencies: bytes) -> Iterator[pa.RecordBatch]:
    for batch in slices(blocks, 1):
        row = {name: batch.column(name)[0] for name in batch.schema.names}
        words, states = np.frombuffer(row["words"].as_buffer(), ID), np.frombuffer(row["states"].as_buffer(), "u8")
        ids = decode(states, words, row["n_ids"].as_py(), _table(frequencies))
        if zlib.crc32(ids) != row["ids_crc32"].as_py():
            raise ValueError(f"the block of ids from {row['start']} on is damaged: its checksum differs")
        ends = np.cumsum(row["lengths"].values.to_numpy())
        begins = np.append(0, ends[:-1])
        parts = [ids[i:j].tobytes() for i, j in zip(begins, ends, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [row["doc_ids"].values, pa.array(begins + row["start"].as_py(), pa.int64()), pa.array(parts, pa.binary())], names=["doc_id", "start", "ids"]
        )
