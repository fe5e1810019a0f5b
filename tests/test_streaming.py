"""Streaming jobs end where the batch computation over the whole table ends."""

from __future__ import annotations

from pyspark.sql import functions as F

from marginlens.operators import constituents as cons
from marginlens.operators import facts as fx
from marginlens.operators import history as hist
from marginlens.operators import margins as mg
from marginlens.operators import panel_sql
from marginlens.streaming.history_upsert import stream_history_upsert
from marginlens.streaming.insolvency_counts import stream_insolvency_counts
from marginlens.schemas import FACT_COLUMNS
from marginlens.sources.facts_json import explode_facts, wanted_fact_lists
from marginlens.sources.tables import read_table, table_path
from tests.oracle import assert_same_rows, duckdb_result


def deliveries(df, column, n):
    """Split a table into ``n`` arrival-ordered parts by quantiles of ``column``."""
    t = F.unix_micros(F.col(column).cast("timestamp")).cast("double")
    staged = df.withColumn("_t", t)
    cuts = [float("-inf"), *staged.approxQuantile("_t", [i / n for i in range(1, n)], 0.0), float("inf")]
    return [staged.filter((F.col("_t") > lo) & (F.col("_t") <= hi)).drop("_t") for lo, hi in zip(cuts, cuts[1:])]


def append_files(parts, folder):
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(folder)


def test_insolvency_stream_equals_batch_counts(spark, odd, scratch):
    parts = deliveries(read_table(spark, odd, "insolvency_cases"), "published_at", 3)
    append_files(parts, f"{scratch}/in")
    result = stream_insolvency_counts(
        spark, f"{scratch}/in", read_table(spark, odd, "label_crosswalk"), f"{scratch}/state", f"{scratch}/ck"
    )
    assert_same_rows(result, duckdb_result(odd, panel_sql.INSOLVENCY_COUNTS_SQL))


def test_history_upsert_equals_rebuild_from_valid_documents(spark, odd, scratch):
    docs = read_table(spark, odd, "facts_docs")
    constituents = cons.current_constituents(read_table(spark, odd, "index_pages"))
    base = hist.history_scan(spark, table_path(odd, "margin_history"))
    parts = deliveries(docs, "fetched_at", 3)
    append_files(parts + parts[:1], f"{scratch}/in")  # the first delivery arrives twice
    result = stream_history_upsert(spark, f"{scratch}/in", base, constituents, f"{scratch}/state", f"{scratch}/ck")

    # Expected: documents that load and whose annual facts all parse, newest per company.
    lists = wanted_fact_lists(docs).filter("is_valid")
    facts = explode_facts(lists).select(*FACT_COLUMNS)
    bad = fx.parsed_annual_facts(fx.annual_fact_filter(facts)).filter(~F.col("parse_ok")).select("doc_id")
    usable = docs.join(lists.select("doc_id"), "doc_id", "left_semi").join(bad, "doc_id", "left_anti")
    listed_usable = usable.withColumn("cik", F.regexp_extract("file_name", r"CIK(\d{10})", 1)).join(
        constituents.select("cik"), "cik", "left_semi"
    )
    rebuilt = mg.build_margin_history(constituents, listed_usable.drop("cik"))
    refreshed = listed_usable.select("cik").distinct()
    kept = base.join(refreshed, "cik", "left_anti").join(
        constituents.select("cik", F.lit(True).alias("_listed")), "cik", "left"
    ).withColumn(
        "is_current_constituent",
        F.when(F.col("_listed").isNull(), F.lit(False)).otherwise(F.col("is_current_constituent")),
    ).drop("_listed")
    expected = rebuilt.unionByName(kept.select(*rebuilt.columns))
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0
