"""Where jobs write their results.

Jobs write into a folder under the cluster's shared checkpoint directory
(``spark.checkpoint.dir``), so that every executor sees the same files and a
lost executor cannot take written results with it.  Only a local-mode session
without that setting falls back to a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, set for local sessions if absent."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="marginlens-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``: ``<shared root>/marginlens/<job>/<run id>``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/marginlens/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for a resumable job: runs over the same stored inputs find its progress.

    Inputs count as the same while the names, sizes and modification times of
    their files are.
    """
    files = []
    for path in inputs:
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found = fs.listFiles(p, True) if fs.exists(p) else None
        files.append(path)
        while found is not None and found.hasNext():
            file = found.next()
            files.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    name = hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/marginlens/{job}/{name}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has the shared folder to write to."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root
