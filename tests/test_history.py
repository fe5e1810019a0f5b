"""Stored history: scan, merge with departures, diff, coverage, CSV round trip and refresh.

History rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marginlens.operators import history as hist
from marginlens.plans import jobs, refresh
from marginlens.plans.refresh import RestartableRefresh, refresh_margin_history
from marginlens.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA
from marginlens.sources.csv_tables import read_csv, write_csv
from marginlens.sources.tables import read_table, table_path


def row(cik, year, margin=0.5, ticker="AAA", security="Acme", flag=True, **extra):
    values = {
        "ticker": ticker,
        "security": security,
        "cik": cik,
        "sector": "Energy",
        "sub_industry": "Oil",
        "fiscal_year": year,
        "gross_profit_margin": margin,
        "gross_profit": None if margin is None else margin * 100,
        "revenue": 100.0,
        "cost_of_revenue": None,
        "gross_profit_source": "GrossProfit",
        "revenue_source": "Revenues",
        "cost_source": None,
        "form": "10-K",
        "filed": dt.date(year + 1, 3, 1),
        "source": "SEC companyfacts",
        "is_current_constituent": flag,
    }
    values.update(extra)
    return tuple(values[c] for c in HISTORY_COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def constituents(spark, ciks):
    return spark.createDataFrame(
        [("T", "S", "Energy", "Oil", c) for c in ciks],
        "ticker string, security string, sector string, sub_industry string, cik string",
    )


def test_scan_pads_cik_and_missing_history_is_empty(spark, scratch):
    raw = frame(spark, [row("42", 2020), row("0000000043", 2020)])
    assert sorted(r.cik for r in hist.typed_history(raw).collect()) == ["0000000042", "0000000043"]
    empty = hist.history_scan(spark, f"{scratch}/no_such_history")
    assert empty.count() == 0 and empty.schema == HISTORY_SCHEMA


def test_merge_replaces_whole_companies_and_keeps_departed(spark):
    prior = frame(spark, [row("A", 2019), row("A", 2020), row("B", 2018), row("C", 2019)])
    current = frame(spark, [row("A", 2020, margin=0.6)])
    merged = hist.merge_history(current, prior, constituents(spark, ["A", "C"]))
    got = sorted((r.cik, r.fiscal_year, r.gross_profit_margin, r.is_current_constituent) for r in merged.collect())
    # A is rebuilt (2019 is gone), B departed, C listed but failed: its history is lost.
    assert got == [("A", 2020, 0.6, True), ("B", 2018, 0.5, False)]
    departed = hist.departed_history(prior, constituents(spark, ["A", "C"])).collect()
    assert [(r.cik, r.is_current_constituent) for r in departed] == [("B", False)]


def test_coverage_counts_null_margin_rows_and_null_groups(spark):
    rows = [row("A", 2018), row("A", 2020, margin=None), row("B", 2019, ticker=None)]
    got = [tuple(r) for r in hist.coverage_summary(frame(spark, rows)).collect()]
    assert got == [("AAA", "Acme", True, 2018, 2020, 2), (None, "Acme", True, 2019, 2019, 1)]


def test_diff_lists_added_removed_and_changed_columns(spark):
    old = frame(spark, [row("A", 2019), row("A", 2020), row("B", 2020, margin=None)])
    new = frame(spark, [row("A", 2020, margin=0.7), row("B", 2020, margin=None), row("C", 2021)])
    got = sorted(tuple(r) for r in hist.history_diff(old, new).collect())
    assert got == [
        ("A", 2019, "removed", 0.5, None, []),
        ("A", 2020, "changed", 0.5, 0.7, ["gross_profit_margin", "gross_profit"]),
        ("C", 2021, "added", None, 0.5, []),
    ]


def test_margin_change_summary_and_long_history(spark):
    rows = [row("A", 2018, 0.2, ticker="OLD"), row("A", 2019, None), row("A", 2021, 0.5, ticker="NEW"), row("B", 2020, 0.3)]
    got = sorted(tuple(r) for r in hist.margin_change_summary(frame(spark, rows)).collect())
    assert got[0][:6] == ("A", "NEW", 2018, 0.2, 2021, 0.5) and abs(got[0][6] - 0.3) < 1e-12 and got[0][7] == 2
    assert got[1] == ("B", "AAA", 2020, 0.3, 2020, 0.3, 0.0, 1)
    long = hist.long_history(frame(spark, rows), min_years=2).collect()
    assert sorted((r.cik, r.fiscal_year) for r in long) == [("A", 2018), ("A", 2019), ("A", 2021)]


def test_csv_round_trip_keeps_text_nulls_and_types(spark, scratch):
    # Made-up names with commas, quotes, accents, spaces and a line break.
    rows = [
        row("0000000001", 2020, ticker="A,B", security=' "Quoted", Inc. '),
        row("0000000002", 2021, margin=None, ticker=None, security="Maérvex & Co.\nLtd", sector=""),
        row("0000000003", 2021, ticker="\\N", security="\\\\N", sector="\\"),
    ]
    df = frame(spark, rows)
    write_csv(df, f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", HISTORY_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    header = spark.read.text(f"{scratch}/csv").first().value
    assert header == ",".join(HISTORY_COLUMNS)


def test_csv_round_trip_of_stored_history(spark, odd):
    back = jobs.csv_round_trip(spark, odd)
    stored = jobs.history_scan(spark, odd)
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0


def test_refresh_is_stable_when_run_on_its_own_output(spark, sf001, scratch):
    pages = read_table(spark, sf001, "index_pages")
    docs = read_table(spark, sf001, "facts_docs")
    first = refresh_margin_history(spark, pages, docs, table_path(sf001, "margin_history"), f"{scratch}/one")
    second = refresh_margin_history(spark, pages, docs, f"{scratch}/one/history", f"{scratch}/two")
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    keys = first.groupBy("cik", "fiscal_year").count().filter("count > 1").count()
    assert keys == 0
    ordered = [(r.ticker, r.fiscal_year) for r in spark.read.parquet(f"{scratch}/one/history").collect()]
    assert ordered == sorted(ordered, key=lambda k: (k[0] is None, k[0] or "", k[1]))
    coverage = spark.read.option("header", "true").csv(f"{scratch}/one/coverage")
    assert coverage.columns == ["ticker", "security", "is_current_constituent", "first_year", "last_year", "n_years"]


def test_restart_after_stop_publishes_the_uninterrupted_history(spark, sf001, scratch, monkeypatch):
    pages = read_table(spark, sf001, "index_pages")
    docs = read_table(spark, sf001, "facts_docs")
    prior = table_path(sf001, "margin_history")
    uninterrupted = refresh_margin_history(spark, pages, docs, prior, f"{scratch}/plain")
    rebuild, calls = refresh.history_from_facts, []

    def stopping(*args):
        calls.append(args)
        if len(calls) == 3:
            raise KeyboardInterrupt
        return rebuild(*args)

    monkeypatch.setattr(refresh, "history_from_facts", stopping)
    job = RestartableRefresh(spark, f"{scratch}/resumable", n_buckets=4)
    with pytest.raises(KeyboardInterrupt):
        job.run(pages, docs, prior)
    assert job.published_path() is None
    # A new job object, given another number of buckets, resumes with the buckets still missing.
    published = RestartableRefresh(spark, f"{scratch}/resumable", n_buckets=7).run(pages, docs, prior)
    assert len(calls) == 3 + 2
    assert published.exceptAll(uninterrupted).count() == 0
    assert uninterrupted.exceptAll(published).count() == 0


def test_registered_restart_finds_the_progress_of_a_stopped_call(spark, smoke, monkeypatch):
    rebuild, calls = refresh.history_from_facts, []

    def stopping(*args):
        calls.append(args)
        if len(calls) == 2:
            raise KeyboardInterrupt
        return rebuild(*args)

    monkeypatch.setattr(refresh, "history_from_facts", stopping)
    with pytest.raises(KeyboardInterrupt):
        jobs.history_restart_after_stop(spark, smoke)
    rows = jobs.history_restart_after_stop(spark, smoke)
    assert len(calls) == 2 + 7
    assert rows.exceptAll(jobs.refresh_margin_history(spark, smoke)).count() == 0


def test_published_refreshes_start_from_the_one_before(spark, smoke, scratch):
    pages, docs = read_table(spark, smoke, "index_pages"), read_table(spark, smoke, "facts_docs")
    write_csv(frame(spark, [row("77", 2001, ticker="GONE")]), f"{scratch}/prior.csv")
    first = refresh.refresh_published(spark, pages, docs, f"{scratch}/table", f"{scratch}/prior.csv")
    assert [(r.cik, r.is_current_constituent) for r in first.filter("ticker = 'GONE'").collect()] == [("0000000077", False)]
    again = refresh.refresh_published(spark, pages, docs, f"{scratch}/table", "no such history")
    assert sorted(map(str, again.collect())) == sorted(map(str, first.collect()))
    newest = refresh.published_table(spark, f"{scratch}/table", "history")
    assert spark.read.parquet(newest).count() == again.count()


def test_latest_row_per_company_year_wins(spark):
    first = frame(spark, [row("A", 2020, 0.1), row("A", 2021, 0.2)]).withColumn("batch", F.lit(1))
    second = frame(spark, [row("A", 2020, 0.3)]).withColumn("batch", F.lit(2))
    got = sorted(
        (r.fiscal_year, r.gross_profit_margin)
        for r in hist.latest_per_company_year(first.unionByName(second), "batch").collect()
    )
    assert got == [(2020, 0.3), (2021, 0.2)]


def test_history_csv_scan_pads_ids_and_tolerates_a_missing_file(spark, scratch):
    write_csv(frame(spark, [row("42", 2020)]), f"{scratch}/prior")
    got = hist.history_csv_scan(spark, f"{scratch}/prior").collect()
    assert [(r.cik, r.fiscal_year, r.filed) for r in got] == [("0000000042", 2020, dt.date(2021, 3, 1))]
    assert hist.history_csv_scan(spark, f"{scratch}/absent").count() == 0
