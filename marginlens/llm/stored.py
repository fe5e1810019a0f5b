"""Intermediate tables kept in the shared folder, so that lineage is short and survives lost executors."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.plans.workspace import run_folder

#: Rows that a side of a join may have to be broadcast; narrow rows of this number take a few dozen MB.
BROADCAST_ROWS = 500_000


def stored(df: DataFrame, name: str, compression: str = "zstd", partition_by: str | None = None) -> DataFrame:
    """Write the rows to a new folder under the shared root and read them back."""
    path = run_folder(df.sparkSession, f"llm/{name}")
    writer = df.write.option("compression", compression)
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored narrow table for broadcast if its counted size allows; else leave the join to the planner."""
    return F.broadcast(df) if df.count() <= rows else df


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def slices(batches: Iterator, rows: int) -> Iterator:
    """Arrow record batches cut to at most ``rows`` rows, which bounds what a Python task holds."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
