"""Vectors compressed to short codes: each part of a vector is replaced by the nearest entry of a codebook.

The codebooks are fitted to all vectors in rounds (k-means for each part position), in whole numbers, so that
the result does not depend on how the rows are dealt out.  Between rounds each part keeps its entry, a lower
bound of its distance to all other entries, and the round in which that bound was measured.  All earlier
codebooks are kept too, so the bound shrinks only by the way that an entry has really come since then, not by
the sum of its moves.  A part is compared with all entries again only if its own entry is not nearer than that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginlens.llm.stored import slices, small_side, stored

#: Largest component after scaling, by amount; it keeps all sums of squares within 64 bits.
LARGEST = 1 << 27
#: Share by which bounds are lowered against rounding.
_SAFE = 1 - 1e-6


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    """The binary values of a column, all of one length, as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _binary(rows: np.ndarray, kind: str) -> pa.Array:
    data, size = rows.astype(kind).tobytes(), rows[:1].size * np.dtype(kind).itemsize
    return pa.array([data[k * size : (k + 1) * size] for k in range(len(rows))], pa.binary())


def _scaled(batches: Iterator[pa.RecordBatch], scale: int, parts: int, width: int) -> Iterator[pa.RecordBatch]:
    """Whole-number vectors without an entry yet; a bound below zero asks for a comparison with all entries."""
    for batch in slices(batches, 10_000):
        n, values = len(batch), batch.column(2).flatten().to_numpy(zero_copy_only=False)
        if len(values) != n * parts * width or (np.diff(batch.column(2).offsets) != parts * width).any():
            raise ValueError(f"all vectors must have {parts * width} components")
        whole = np.floor(values.astype("f8") * scale)
        if len(whole) and np.abs(whole).max() > LARGEST:
            raise ValueError(f"components must lie between -{LARGEST // scale} and {LARGEST // scale}")
        fresh = np.zeros((n, parts))
        columns = [_binary(whole.reshape(n, -1), "<i4"), _binary(fresh, "u1"), _binary(fresh - 1, "<f8"), _binary(fresh, "u1")]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=["vec_id", "label", "whole", "entries", "bounds", "stamps"])


def others_moved(books: np.ndarray) -> np.ndarray:
    """How far any entry but this one has come since each round: (round, part, entry) from all codebooks."""
    moved = np.sqrt(((books - books[-1]) ** 2).sum(-1).astype("f8"))
    farthest = moved.argmax(-1)[..., None]
    rest = moved.copy()
    np.put_along_axis(rest, farthest, 0.0, -1)
    most = np.broadcast_to(moved.max(-1, keepdims=True), moved.shape).copy()
    np.put_along_axis(most, farthest, rest.max(-1, keepdims=True), -1)
    return most


def nearest(whole: np.ndarray, entries: np.ndarray, bounds: np.ndarray, stamps: np.ndarray, books: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, int]:
    """Update the nearest entries, bounds and stamps in place for the last of the codebooks.

    ``whole`` is (vector, part, position); returns the squared distances of all parts and how many parts were
    compared with all entries.  Of equally near entries the first is taken.
    """
    now, part = books[-1], np.arange(whole.shape[1])
    errors = ((whole - now[part, entries]) ** 2).sum(-1)
    left = bounds - moved[stamps, part, entries]
    rows, places = np.nonzero(np.sqrt(errors) >= left * _SAFE)
    for k in part:
        own = rows[places == k]
        distances = ((whole[own, k, None] - now[k]) ** 2).sum(-1)
        entries[own, k] = best = distances.argmin(-1)
        errors[own, k] = distances[np.arange(len(own)), best]
        others = distances.astype("f8")
        others[np.arange(len(own)), best] = np.inf
        bounds[own, k], stamps[own, k] = np.sqrt(others.min(-1)), len(books) - 1
    return errors, len(rows)


def _assigned(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The vectors with their entries of the last codebooks, and one row with the sums and sizes of all entries."""
    moved, (_, parts, size, width) = others_moved(books), books.shape
    totals = np.zeros((parts, size, width + 1), "i8")
    names = ["vec_id", "label", "whole", "entries", "bounds", "stamps", "error", "totals"]
    types = None
    for batch in slices(batches, 10_000):
        whole = _matrix(batch.column("whole"), "<i4").reshape(-1, parts, width).astype("i8")
        entries, bounds, stamps = (_matrix(batch.column(c), kind).copy() for c, kind in (("entries", "u1"), ("bounds", "<f8"), ("stamps", "u1")))
        errors, _ = nearest(whole, entries, bounds, stamps, books, moved)
        for k in range(parts):
            np.add.at(totals[k], entries[:, k], np.pad(whole[:, k], ((0, 0), (0, 1)), constant_values=1))
        columns = [_binary(entries, "u1"), _binary(bounds, "<f8"), _binary(stamps, "u1"), pa.array(errors.sum(-1))]
        types = [batch.column("vec_id").type, batch.column("label").type, *[pa.binary()] * 4, pa.int64(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names[:3]], *columns, pa.nulls(len(batch), types[-1])], names=names)
    if types:
        yield pa.RecordBatch.from_arrays([*[pa.nulls(1, x) for x in types[:-1]], pa.array([totals.ravel()], types[-1])], names=names)


def vector_codes(vectors: DataFrame, parts: int = 8, size: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks of ``size`` entries for each of ``parts`` equal parts of ``embedding`` and code all vectors.

    Components are multiplied by ``scale`` and rounded down.  The codebooks start from the vectors with the
    smallest ``vec_id``; each round assigns every part to its nearest entry (the first of equally near ones) and
    moves the entries to the mean of their parts, rounded down; entries without parts stay.

    Returns the stored rows ``vec_id``, ``label``, ``entries`` (a byte for each part) and ``error`` (squared
    distance), and the codebooks (part, entry, position).  Vectors that are null or hold null or non-finite
    components are left out; repeated rows count each time, and rows without ``vec_id`` come after all others.
    With fewer vectors than entries there are fewer entries, and none without vectors.  Other columns are not read.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", "embedding").filter(F.col("embedding").isNotNull() & sound)
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(size).collect()
    if not first:
        return rows.select("vec_id", "label", F.lit(b"").alias("entries"), F.lit(0).cast("long").alias("error")).limit(0), np.zeros((parts, 0, 0), "i8")
    sizes = {len(x.embedding) for x in first}
    if len(sizes) > 1:
        raise ValueError(f"all vectors must have {max(sizes)} components")
    width, odd = divmod(max(sizes), parts)
    if odd:
        raise ValueError(f"vectors of {max(sizes)} components cannot be cut into {parts} equal parts")
    start = np.floor(np.array([x.embedding for x in first], "f8") * scale).astype("i8").reshape(len(first), parts, width)
    books = start.transpose(1, 0, 2)[None]
    fields = [rows.schema["vec_id"], rows.schema["label"], *[T.StructField(c, T.BinaryType()) for c in ("whole", "entries", "bounds", "stamps")]]
    state = rows.mapInArrow(lambda b: _scaled(b, scale, parts, width), T.StructType(fields))
    coded = T.StructType([*fields, T.StructField("error", T.LongType()), T.StructField("totals", T.ArrayType(T.LongType()))])
    for done in range(rounds + 1):
        state = stored(state.mapInArrow(lambda b, books=books: _assigned(b, books), coded), "vector-codes")
        if done < rounds:
            sums = state.filter("totals is not null").select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
            sums = np.array([x[1] for x in sums], "i8").reshape(parts, len(first), width + 1)
            count = sums[..., -1:]
            books = np.concatenate([books, np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), books[-1])[None]])
        state = state.filter("totals is null")
    return state.select("vec_id", "label", "entries", "error"), books[-1]


def embeddings_coded(spark: SparkSession, folder: str) -> DataFrame:
    """Code all stored embeddings: codes in hexadecimal digits, errors of vectors and labels, digest of the codebooks."""
    codes, books = vector_codes(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
    errors = small_side(stored(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("entries")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
