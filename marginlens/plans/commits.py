"""Write-once outputs with commit markers, for jobs that resume or replay.

A step never rewrites or deletes earlier output.  Each attempt writes into a
fresh ``attempt-<id>`` folder; once the attempt is complete, a small marker
file naming it is published by atomic rename.  A stopped attempt leaves an
unnamed folder that readers ignore, and a later attempt simply writes a new
one.  Markers are created once: if a marker already exists, the first
committed attempt stays the valid one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def new_attempt(folder: str) -> str:
    """A fresh attempt folder under ``folder``."""
    return f"{folder.rstrip('/')}/attempt-{uuid.uuid4().hex}"


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Text of the marker at ``path``, or None when it has not been published."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").strip()
    finally:
        stream.close()


def publish_marker(spark: SparkSession, path: str, text: str) -> str:
    """Publish ``text`` at ``path`` by atomic rename unless a marker is already there.

    Returns the marker's text after the call (the earlier one if it existed).
    """
    fs, target = _fs(spark, path)
    if fs.exists(target):
        return read_marker(spark, path)
    jvm = spark.sparkContext._jvm
    staging = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    stream = fs.create(staging, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not fs.rename(staging, target):
        # Another attempt published first; the staging file is ours to remove.
        fs.delete(staging, False)
    return read_marker(spark, path)


def list_markers(spark: SparkSession, folder: str) -> dict[str, str]:
    """All published markers in ``folder``: file name to text (staging files excluded)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return {}
    out = {}
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.endswith(".tmp"):
            out[name] = read_marker(spark, status.getPath().toString())
    return out


def _published_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(name for name in names if name.isdigit())


def read_newest(spark: SparkSession, folder: str) -> str | None:
    """The text published last in ``folder``, or None."""
    names = _published_names(spark, folder)
    return read_marker(spark, f"{folder}/{names[-1]}") if names else None


def publish_newest(spark: SparkSession, folder: str, text: str) -> str:
    """Make ``text`` the newest published one of ``folder``; readers see the old or the new text, never a part."""
    while True:
        names = _published_names(spark, folder)
        number = int(names[-1]) + 1 if names else 0
        if publish_marker(spark, f"{folder}/{number:012d}", text) == text:
            return text


def new_attempt_id() -> str:
    return uuid.uuid4().hex


def batch_folder(root: str, batch_id: int, attempt_id: str) -> str:
    """Folder of one attempt of one batch, in partition form so that ``root`` reads as one table."""
    return f"{root.rstrip('/')}/batch={batch_id}/attempt={attempt_id}"


def read_committed(spark: SparkSession, root: str, schema: T.StructType, attempts: dict[int, str]) -> DataFrame:
    """Rows of the committed attempts under ``root``, with their ``batch`` number.

    ``attempts`` maps batch ids to committed attempt ids; stopped attempts are
    pruned by the partition filter without being read.
    """
    full = T.StructType(
        [*schema.fields, T.StructField("batch", T.IntegerType()), T.StructField("attempt", T.StringType())]
    )
    fs, p = _fs(spark, root)
    if not attempts or not fs.exists(p):
        return spark.createDataFrame([], full).drop("attempt")
    rows = spark.read.schema(full).parquet(root)
    return rows.filter(F.col("attempt").isin(list(attempts.values()))).drop("attempt")
