"""Contiguous shards of nearly equal size, from global prefix sums of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginlens.llm.stored import documents, small_side, stored

_ADDED = ("shard", "slot", "shard_bytes", "shard_part", "bytes_before", "rows_before")


def byte_balanced(docs: DataFrame, shards: int) -> DataFrame:
    """Put documents, in order of ``doc_id``, into ``shards`` contiguous shards of nearly equal bytes.

    All columns are kept.  Added are ``shard`` (0 to shards - 1), ``slot`` (position in the shard, gapless
    from 0) and ``shard_bytes`` (UTF-8 bytes of ``text`` plus 1; a null text has none); input columns with
    these names, or the working names shard_part, bytes_before and rows_before, are replaced.  A document
    goes where its middle byte falls among equal cuts of the total, so a shard misses its target by at most
    the documents at its two ends.  Rows without ``doc_id`` come first; ties are ordered by text.

    The rows are sorted once and stored.  Each sorted partition sums its own bytes, and only one total per
    partition is gathered to turn these sums into global ones.
    """
    docs = docs.drop(*_ADDED)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    sized = docs.withColumn("shard_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1)
    placed = sized.repartitionByRange(partitions, *order).sortWithinPartitions(*order).withColumn("shard_part", F.spark_partition_id())
    schema = T.StructType([*placed.schema.fields, T.StructField("bytes_before", T.LongType()), T.StructField("rows_before", T.LongType())])
    summed = stored(placed.mapInArrow(_running, schema), "sharded")

    totals = summed.groupBy("shard_part").agg(F.sum("shard_bytes"), F.count("*")).orderBy("shard_part").collect()
    parts, sizes, rows = np.array(totals, "i8").reshape(-1, 3).T
    total = int(sizes.sum())
    before = docs.sparkSession.createDataFrame(
        [tuple(map(int, x)) for x in zip(parts, np.cumsum(sizes) - sizes, np.cumsum(rows) - rows, strict=True)],
        "shard_part int, part_bytes long, part_rows long",
    )
    middle = 2 * (F.col("bytes_before") + F.col("part_bytes")) + F.col("shard_bytes")
    cut = summed.join(F.broadcast(before), "shard_part").withColumns({
        "shard": _shard(middle, shards, total).cast("int"),
        "row": F.col("rows_before") + F.col("part_rows"),
    })
    firsts = small_side(stored(cut.groupBy("shard").agg(F.min("row").alias("first_row")), "shard-starts"))
    return cut.join(firsts, "shard").select(*docs.columns, "shard", (F.col("row") - F.col("first_row")).alias("slot"), "shard_bytes")


def _shard(middle: Column, shards: int, total: int) -> Column:
    """The shard of a document from twice its middle byte, by whole-number division: a quotient would be rounded."""
    return F.call_function("div", middle.cast("decimal(20,0)") * F.lit(shards).cast("decimal(10,0)"), F.lit(max(1, 2 * total)).cast("decimal(20,0)"))


def documents_sharded(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into eight shards of equal bytes and list their places."""
    return byte_balanced(documents(spark, folder).select("doc_id", "text"), 8).select(
        "doc_id", F.col("shard_bytes").alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append to each row of a partition the bytes and the rows before it."""
    size = rows = 0
    for batch in batches:
        own = batch.column("shard_bytes")
        sums = np.cumsum(np.append(size, own.to_numpy()))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(sums[:-1], pa.int64()), pa.array(np.arange(rows, rows + len(own)), pa.int64())],
            names=[*batch.schema.names, "bytes_before", "rows_before"],
        )
        size, rows = sums[-1], rows + len(own)
