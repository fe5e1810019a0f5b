"""Apply newly fetched company-facts documents to the stored history as they arrive.

The history is kept as a base (the stored history, CIKs padded) plus two
logs written per micro-batch into a committed attempt folder:

* ``versions``: the documents applied, one per company and batch
  (cik, fetched_at, doc_id);
* ``rows``: the company-year rows rebuilt from each applied document.

A document is applied when it is valid (it loads and all its annual facts
parse), its company is a current constituent, and it is newer (fetched_at,
then doc_id) than the document already applied for that company.  The
current history takes, per company, the rows of its newest applied document
(possibly none), and the base rows of every other company, flagged as
departed when the company is no longer a constituent.  Re-delivered or older
documents therefore change nothing, and a replayed batch either finds its
commit marker or writes a new attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginlens.operators.facts import annual_fact_filter, parsed_annual_facts
from marginlens.operators.margins import history_from_facts
from marginlens.schemas import FACT_COLUMNS, HISTORY_COLUMNS, HISTORY_SCHEMA
from marginlens.sources.facts_json import explode_facts, wanted_fact_lists
from marginlens.plans.commits import (
    batch_folder,
    list_markers,
    new_attempt_id,
    publish_marker,
    read_committed,
)
from marginlens.streaming.keyed_log import run_to_end

DOC_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

VERSION_SCHEMA = T.StructType(
    [
        T.StructField("cik", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("doc_id", T.LongType()),
    ]
)


ROWS_SCHEMA = T.StructType([*HISTORY_SCHEMA.fields, T.StructField("doc_id", T.LongType())])


class HistoryUpsert:
    def __init__(self, spark: SparkSession, folder: str, base: DataFrame, constituents: DataFrame):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.base = base
        self.constituents = constituents

    @property
    def commits_path(self) -> str:
        return f"{self.folder}/commits"

    def _committed(self) -> dict[int, str]:
        return {int(name): attempt for name, attempt in list_markers(self.spark, self.commits_path).items()}

    @staticmethod
    def _newest(versions: DataFrame) -> DataFrame:
        return versions.groupBy("cik").agg(
            F.max_by(F.struct("fetched_at", "doc_id"), F.struct("fetched_at", "doc_id")).alias("v")
        ).select("cik", "v.fetched_at", "v.doc_id")

    def add_batch(self, docs: DataFrame, batch_id: int) -> None:
        """Apply the newest valid document per current constituent in this batch."""
        committed = self._committed()
        if batch_id in committed:
            return
        versions_root, rows_root = f"{self.folder}/versions", f"{self.folder}/rows"
        lists = wanted_fact_lists(docs).join(self.constituents.select("cik"), "cik", "left_semi")
        valid = lists.filter("is_valid")
        facts = explode_facts(valid).select(*FACT_COLUMNS)
        bad_docs = (
            parsed_annual_facts(annual_fact_filter(facts))
            .filter(~F.col("parse_ok"))
            .select("doc_id")
            .distinct()
        )
        usable = valid.join(bad_docs, "doc_id", "left_anti")
        newest_here = self._newest(usable.select("cik", "fetched_at", "doc_id"))
        earlier = {b: a for b, a in committed.items() if b < batch_id}
        applied = self._newest(read_committed(self.spark, versions_root, VERSION_SCHEMA, earlier)).select(
            "cik", F.struct("fetched_at", "doc_id").alias("applied")
        )
        chosen = (
            newest_here.join(applied, "cik", "left")
            .filter(F.col("applied").isNull() | (F.struct("fetched_at", "doc_id") > F.col("applied")))
            .drop("applied")
        )
        attempt = new_attempt_id()
        chosen.write.parquet(batch_folder(versions_root, batch_id, attempt))
        chosen = read_committed(self.spark, versions_root, VERSION_SCHEMA, {batch_id: attempt})
        chosen_lists = usable.join(chosen.select("doc_id"), "doc_id", "left_semi")
        chosen_facts = explode_facts(chosen_lists).select(*FACT_COLUMNS)
        rows = history_from_facts(self.constituents, chosen_facts).join(chosen.select("cik", "doc_id"), "cik")
        rows.write.parquet(batch_folder(rows_root, batch_id, attempt))
        publish_marker(self.spark, f"{self.commits_path}/{batch_id:012d}", attempt)

    def current(self) -> DataFrame:
        """The history after every committed batch."""
        committed = self._committed()
        newest = self._newest(read_committed(self.spark, f"{self.folder}/versions", VERSION_SCHEMA, committed))
        logged = read_committed(self.spark, f"{self.folder}/rows", ROWS_SCHEMA, committed)
        refreshed = logged.join(newest.select("cik", "doc_id"), ["cik", "doc_id"], "left_semi")
        current_ciks = self.constituents.select(F.col("cik"), F.lit(True).alias("_listed"))
        kept = (
            self.base.join(newest.select("cik"), "cik", "left_anti")
            .join(current_ciks, "cik", "left")
            .withColumn(
                "is_current_constituent",
                F.when(F.col("_listed").isNull(), F.lit(False)).otherwise(F.col("is_current_constituent")),
            )
        )
        return refreshed.select(*HISTORY_COLUMNS).unionByName(kept.select(*HISTORY_COLUMNS))


def stream_history_upsert(
    spark: SparkSession,
    source_dir: str,
    base: DataFrame,
    constituents: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Apply all document files in ``source_dir`` (oldest first); return the current history."""
    upsert = HistoryUpsert(spark, state_dir, base, constituents)
    stream = (
        spark.readStream.schema(DOC_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    run_to_end(stream, upsert.add_batch, checkpoint_dir)
    return upsert.current()
