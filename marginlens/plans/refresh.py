"""Refreshing the margin history: constituents, rebuild, merge and publish.

``refresh_margin_history`` runs the whole refresh as a few Spark jobs, each
writing a table that the next one reads (which also cuts the lineage):

1. constituent table from each index universe's latest page;
2. latest-document fact lists of the constituents (JSON parsed once);
3. rebuilt company-years, merged with the prior history, written ordered by
   ticker and fiscal year as a new snapshot folder;
4. coverage summary (header CSV) and per-company load status.

``refresh_published`` chains such refreshes: it starts from the newest
published history and publishes its own results under the same names.

``RestartableRefresh`` does the same work in committed steps inside a stable
folder.  Company rebuilds are split into hash buckets of the CIK; each bucket
commits on its own, so a stopped run resumes with the buckets still missing,
and the history is published through a small pointer file, created by
atomic rename only after the complete snapshot is written.  Nothing written
earlier is deleted or rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.operators.constituents import current_constituents, page_validation
from marginlens.operators.history import coverage_summary, history_scan, merge_history
from marginlens.operators.margins import (
    company_load_status,
    constituent_fact_lists,
    history_from_facts,
)
from marginlens.schemas import FACT_COLUMNS
from marginlens.sources.csv_tables import write_csv
from marginlens.sources.facts_json import explode_facts
from marginlens.plans.commits import new_attempt, publish_marker, publish_newest, read_marker, read_newest


@dataclass
class RefreshOutputs:
    """Folders written by one refresh."""

    constituents: str
    fact_lists: str
    history: str
    coverage: str
    load_status: str


def refresh_outputs(out_dir: str, csv: bool = False) -> RefreshOutputs:
    return RefreshOutputs(
        constituents=f"{out_dir}/constituents",
        fact_lists=f"{out_dir}/fact_lists",
        history=f"{out_dir}/history{'.csv' if csv else ''}",
        coverage=f"{out_dir}/coverage",
        load_status=f"{out_dir}/load_status",
    )


def _same_path(a: str, b: str) -> bool:
    return a.rstrip("/").removeprefix("file:") == b.rstrip("/").removeprefix("file:")


def ordered_history(history: DataFrame) -> DataFrame:
    """History rows by ticker, then fiscal year."""
    return history.orderBy(F.col("ticker").asc_nulls_last(), F.col("fiscal_year").asc_nulls_last(), "cik")


def write_ordered_history(history: DataFrame, path: str) -> None:
    """Write a history snapshot ordered by ticker, then fiscal year; a name ending in ``.csv`` gives header CSV."""
    if path.endswith(".csv"):
        write_csv(ordered_history(history), path)
    else:
        ordered_history(history).write.mode("errorifexists").parquet(path)


def write_constituents(pages: DataFrame, path: str) -> None:
    """Write the constituent table into the new folder ``path``.

    Every refresh writes a new table; the newest run's table supersedes the
    previous one without deleting it.
    """
    current_constituents(pages).write.parquet(path)


def rebuilt_history(
    spark: SparkSession, pages: DataFrame, docs: DataFrame, prior_path: str, out_dir: str
) -> DataFrame:
    """The refreshed history (rebuilt constituents merged with the prior), without publishing it.

    Writes the constituent table and the fact lists under ``out_dir`` (both are
    read several times) and returns the merged rows as a lazy plan.
    """
    out = refresh_outputs(out_dir)
    write_constituents(pages, out.constituents)
    constituents = spark.read.parquet(out.constituents)
    constituent_fact_lists(constituents, docs).write.parquet(out.fact_lists)
    facts = explode_facts(spark.read.parquet(out.fact_lists)).select(*FACT_COLUMNS)
    current = history_from_facts(constituents, facts)
    return merge_history(current, history_scan(spark, prior_path), constituents)


def refresh_margin_history(
    spark: SparkSession, pages: DataFrame, docs: DataFrame, prior_path: str | None, out_dir: str, csv: bool = False
) -> DataFrame:
    """Refresh constituents, rebuild current companies, merge with the prior history, publish.

    Returns the new history in order, read back from the snapshot written under
    the new folder ``out_dir`` (as header CSV if asked for).  The prior history
    (Parquet, or header CSV when its name ends in ``.csv``) is never overwritten;
    None stands for no prior history.
    """
    out = refresh_outputs(out_dir, csv)
    if prior_path and _same_path(out.history, prior_path):
        raise ValueError("the new history snapshot must not overwrite the history being read")
    write_constituents(pages, out.constituents)
    constituents = spark.read.parquet(out.constituents)
    constituent_fact_lists(constituents, docs).write.parquet(out.fact_lists)
    fact_lists = spark.read.parquet(out.fact_lists)
    facts = explode_facts(fact_lists).select(*FACT_COLUMNS)
    current = history_from_facts(constituents, facts)
    merged = merge_history(current, history_scan(spark, prior_path), constituents)
    write_ordered_history(merged, out.history)
    history = history_scan(spark, out.history)
    write_csv(coverage_summary(history), out.coverage)
    company_load_status(constituents, fact_lists, facts, current).write.parquet(out.load_status)
    return ordered_history(history)


def refresh_published(
    spark: SparkSession, pages: DataFrame, docs: DataFrame, folder: str, first_prior: str | None = None, csv: bool = False
) -> DataFrame:
    """Refresh the history published under ``folder`` and publish the result in its place.

    The first run starts from ``first_prior`` (or from nothing), every later one
    from the newest published history.  ``published_table`` finds ``history``,
    ``constituents`` and ``coverage``; each is replaced at once, and only by a
    complete table.  With ``csv`` the history is published as header CSV.
    """
    folder = folder.rstrip("/")
    out = new_attempt(f"{folder}/runs")
    prior = published_table(spark, folder, "history") or first_prior
    history = refresh_margin_history(spark, pages, docs, prior, out, csv)
    for name in ("constituents", "coverage", "history"):
        publish_newest(spark, f"{folder}/published/{name}", getattr(refresh_outputs(out, csv), name))
    return history


def replay_yearly_refreshes(spark: SparkSession, pages: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """Run one refresh per calendar year over what had been fetched by its end, and return the last history.

    Each run starts from the history that the one before published under ``folder``,
    which must be a new folder; the first has none.  Constituents come from the newest
    valid page of each index, so a later page without a usable table changes nothing.
    """
    first, last = pages.agg(F.year(F.min("fetched_at")), F.year(F.max("fetched_at"))).first()
    if first is None:
        return history_scan(spark, None)
    valid = page_validation(pages).filter("is_valid").select("page_id")
    path = f"{folder.rstrip('/')}/valid_pages"
    pages.join(valid, "page_id", "left_semi").write.parquet(path)
    valid = spark.read.parquet(path)
    for year in range(first, last + 1):
        seen = F.year("fetched_at") <= year
        refresh_published(spark, valid.filter(seen), docs.filter(seen), folder, csv=True)
    return ordered_history(history_scan(spark, published_table(spark, folder, "history")))


def published_table(spark: SparkSession, folder: str, name: str) -> str | None:
    """Where the newest published table of this name lies, or None before the first refresh."""
    return read_newest(spark, f"{folder.rstrip('/')}/published/{name}")


class RestartableRefresh:
    """A refresh that records its progress in ``folder`` and resumes after a stop.

    Each step writes a fresh attempt folder and is done once its commit
    marker names that attempt (see ``marginlens.plans.commits``); a stopped
    attempt is ignored and the step starts a new one.  Company rebuilds are
    committed per CIK hash bucket, so a resumed run only rebuilds the buckets
    still missing.  The published history is named by the ``CURRENT`` marker,
    created once after the snapshot it names is complete.
    """

    def __init__(self, spark: SparkSession, folder: str, n_buckets: int = 8):
        """``n_buckets`` holds for a new folder; a resumed refresh keeps the number it began with."""
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.n_buckets = n_buckets

    @property
    def pointer(self) -> str:
        return f"{self.folder}/CURRENT"

    def published_path(self) -> str | None:
        return read_marker(self.spark, self.pointer)

    def _marker(self, step: str) -> str:
        return f"{self.folder}/commits/{step}"

    def _step(self, step: str, produce) -> str:
        """Run ``produce(attempt_folder)`` unless ``step`` is committed; return the committed folder."""
        done = read_marker(self.spark, self._marker(step))
        if done:
            return done
        attempt = new_attempt(f"{self.folder}/{step}")
        produce(attempt)
        return publish_marker(self.spark, self._marker(step), attempt)

    def _bucket(self, cik):
        return F.pmod(F.xxhash64(cik), F.lit(self.n_buckets)).cast("int")

    def run(self, pages: DataFrame, docs: DataFrame, prior_path: str) -> DataFrame:
        """Do the steps that are still missing and return the published history, in order."""
        spark = self.spark
        published = self.published_path()
        if published:
            return ordered_history(spark.read.parquet(published))
        self.n_buckets = int(publish_marker(spark, self._marker("bucket-count"), str(self.n_buckets)))
        constituents_path = self._step("constituents", lambda out: write_constituents(pages, out))
        constituents = spark.read.parquet(constituents_path)
        lists_path = self._step(
            "fact_lists",
            lambda out: constituent_fact_lists(constituents, docs)
            .withColumn("bucket", self._bucket(F.col("cik")))
            .write.partitionBy("bucket")
            .parquet(out),
        )
        lists = spark.read.parquet(lists_path)
        parts = []
        for b in range(self.n_buckets):
            def rebuild(out, b=b):
                facts = explode_facts(lists.filter(F.col("bucket") == b).drop("bucket")).select(*FACT_COLUMNS)
                members = constituents.filter(self._bucket(F.col("cik")) == b)
                history_from_facts(members, facts).write.parquet(out)

            parts.append(self._step(f"bucket-{b:05d}", rebuild))
        current = spark.read.parquet(*parts)
        merged = merge_history(current, history_scan(spark, prior_path), constituents)

        def snapshot(out):
            if _same_path(out, prior_path):
                raise ValueError("the new snapshot must not overwrite the history being read")
            write_ordered_history(merged, out)

        published = publish_marker(spark, self.pointer, self._step("snapshot", snapshot))
        return ordered_history(spark.read.parquet(published))
