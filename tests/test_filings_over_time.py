"""Margins at points in time, energy exposure, changed figures and yearly refreshes against plain loops."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import statistics

import pytest

from marginlens.constants import ANNUAL_FORMS, PANEL_FUELS, TAG_PRIORITY
from marginlens.functions.text import cell_text
from marginlens.plans import jobs
from marginlens.plans import refresh as rf
from marginlens.plans.workspace import shared_root
from marginlens.sources.tables import read_table
from pyspark.sql import functions as F
from tests.conftest import data_root
from tests.test_brute_force import _date, _number, _text, brute_constituents, brute_history, page_companies

METRICS = ("revenue", "gross_profit", "cost")


def company_facts(docs):
    """Annual facts of each company's latest document, or None where one of them does not parse."""
    latest = {}
    for d in docs:
        if m := re.fullmatch(r"CIK([0-9]{10})\.json", d["file_name"]):
            latest[m[1]] = max(latest.get(m[1], (dt.datetime.min, -1, None)), (d["fetched_at"], d["doc_id"], d["body"]), key=lambda x: x[:2])
    out = {}
    for cik, (_, doc_id, body) in latest.items():
        try:
            gaap = (json.loads(body).get("facts") or {}).get("us-gaap") or {}
        except ValueError:
            continue
        facts, sound = [], True
        for metric, tag, rank in TAG_PRIORITY:
            for pos, f in enumerate(((gaap.get(tag) or {}).get("units") or {}).get("USD") or []):
                f = {k: _text(v) for k, v in f.items()}
                start, end = _date(f.get("start")), _date(f.get("end"))
                if f.get("form") not in ANNUAL_FORMS or not (f.get("fy") and f.get("val") and f.get("filed") and start and end):
                    continue
                if not 300 <= (end - start).days <= 380:
                    continue
                year = int(f["fy"]) if re.fullmatch(r"[+-]?[0-9]+", f["fy"]) else None
                value, filed = _number(f["val"]), _date(f["filed"])
                sound &= None not in (year, value, filed)
                order = (rank, -filed.toordinal() if filed else 0, -end.toordinal(), pos)
                facts.append({"metric": metric, "year": year, "value": value, "filed": filed, "start": start, "end": end, "tag": tag, "form": f["form"], "accn": f.get("accn"), "doc_id": doc_id, "order": order})
        out[cik] = facts if sound else None
    return out


def chosen(facts):
    best = {}
    for f in facts or []:
        key = f["year"], f["metric"]
        if key not in best or f["order"] < best[key]["order"]:
            best[key] = f
    return best


def margins(facts):
    """Year to margin, where there is one."""
    best, out = chosen(facts), {}
    for year in {y for y, _ in best}:
        revenue, gross, cost = (best[year, m]["value"] if (year, m) in best else None for m in METRICS)
        if gross is None and None not in (revenue, cost):
            gross = revenue - cost
        if gross is not None and revenue:
            out[year] = gross / revenue
    return out


def _plain_point_in_time(base, spark):
    facts = company_facts([r.asDict() for r in read_table(spark, base, "facts_docs").collect()])
    rows = []
    for p in read_table(spark, base, "index_pages").collect():
        for cik, company in (page_companies(p.html) or {} if p.http_status == 200 else {}).items():
            known = margins([f for f in facts.get(cik) or [] if f["filed"] <= p.fetched_at.date()])
            year = max(known, default=None)
            rows.append((p.page_id, p.url, p.fetched_at, cik, company[0], company[2], year, known.get(year)))
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_point_in_time_margins_and_survivors(spark, folder):
    base = os.path.join(data_root(), folder)
    expected = _plain_point_in_time(base, spark)
    assert sorted(map(tuple, jobs.point_in_time_margins(spark, base).collect()), key=lambda r: (r[0], r[3])) == sorted(expected, key=lambda r: (r[0], r[3]))

    last = {}
    for r in sorted(expected, key=lambda r: (r[2], r[0])):
        last[r[1]] = r[0]
    alive = {(r[1], r[3]) for r in expected if last[r[1]] == r[0]}
    got = {r.page_id: r for r in jobs.survivorship_gap(spark, base).collect()}
    assert set(got) == {r[0] for r in expected if r[7] is not None}
    for page, row in got.items():
        listed = [r for r in expected if r[0] == page and r[7] is not None]
        survivors = [r[7] for r in listed if (r[1], r[3]) in alive]
        assert (row.n_listed, row.n_survivors) == (len(listed), len(survivors))
        assert row.median_listed == pytest.approx(statistics.median(r[7] for r in listed), rel=1e-12)
        if survivors:
            assert row.gap == pytest.approx(statistics.median(survivors) - row.median_listed, abs=1e-12)
        else:
            assert row.median_survivors is None and row.gap is None
        assert row.gap == 0 or page not in last.values()


def _document(facts):
    """A made-up document: (tag, fiscal year, value, filing day) of each annual fact."""
    tags = {}
    for tag, year, value, filed in facts:
        fact = {"start": f"{year}-01-01", "end": f"{year}-12-31", "val": value, "fy": year, "form": "10-K", "filed": filed, "accn": f"a-{filed}"}
        tags.setdefault(tag, {"units": {"USD": []}})["units"]["USD"].append(fact)
    return json.dumps({"cik": 1, "entityName": "Made up", "facts": {"us-gaap": tags}})


def test_later_filings_change_no_earlier_snapshot(spark, scratch):
    page = "<table><tr><th>Symbol</th><th>Security</th><th>GICS Sector</th><th>GICS Sub-Industry</th><th>CIK</th></tr><tr><td>A</td><td>A</td><td>S</td><td>T</td><td>1</td></tr></table>"
    days = [dt.datetime(y, 6, 1) for y in (2019, 2020, 2021, 2022)]
    early = [("Revenues", 2018, 100, "2019-02-01"), ("GrossProfit", 2018, 40, "2019-02-01"), ("Revenues", 2019, 200, "2020-02-01"), ("GrossProfit", 2019, 50, "2020-02-01")]
    late = [("Revenues", 2019, 0, "2021-01-05"), ("Revenues", 2021, 10, "2022-06-01"), ("GrossProfit", 2021, 9, "2022-06-01")]
    spark.createDataFrame([(k, "u", day, 200, page) for k, day in enumerate(days)], "page_id long, url string, fetched_at timestamp_ntz, http_status int, html string").write.parquet(f"{scratch}/index_pages.parquet")
    for name, facts in (("early", early), ("late", early + late)):
        for table in ("index_pages",):
            spark.read.parquet(f"{scratch}/{table}.parquet").write.parquet(f"{scratch}/{name}/{table}.parquet")
        docs = [(1, "CIK0000000001.json", dt.datetime(2023, 1, 1), _document(facts))]
        spark.createDataFrame(docs, "doc_id long, file_name string, fetched_at timestamp_ntz, body string").write.parquet(f"{scratch}/{name}/facts_docs.parquet")
    before, after = ([(r.fiscal_year, r.gross_profit_margin) for r in jobs.point_in_time_margins(spark, f"{scratch}/{x}").orderBy("page_id").collect()] for x in ("early", "late"))
    assert before == [(2018, 0.4), (2019, 0.25), (2019, 0.25), (2019, 0.25)]
    # The restated revenue of zero takes the margin of 2019 away; a filing counts on its own day.
    assert after == [(2018, 0.4), (2019, 0.25), (2018, 0.4), (2021, 0.9)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_company_energy_exposure(spark, folder):
    base = os.path.join(data_root(), folder)
    companies = brute_constituents([r.asDict() for r in read_table(spark, base, "index_pages").collect()])
    quotes = {}
    for q in read_table(spark, base, "fuel_quotes").filter("price is not null").select("obs_id", "fuel", "observed_at", "price").distinct().collect():
        quotes.setdefault(q.fuel, []).append((q.observed_at.date(), q.price))
    expected = {}
    for cik, facts in company_facts([r.asDict() for r in read_table(spark, base, "facts_docs").collect()]).items():
        best, known = chosen(facts), margins(facts) if cik in companies else {}
        for fuel in PANEL_FUELS:
            prices = {}
            for year in known:
                period = best[year, "revenue"]
                own = [p for day, p in quotes.get(fuel, []) if period["start"] <= day <= period["end"]]
                prices[year] = sum(own) / len(own) if own else None
            pairs = [(known[y] - known[y - 1], prices[y] / prices[y - 1] - 1) for y in known if y - 1 in known and prices[y] is not None and prices[y - 1]]
            if pairs:
                ys, xs = zip(*pairs, strict=True)
                slope = statistics.linear_regression(xs, ys).slope * 0.1 if len(set(xs)) > 1 else None
                expected[cik, fuel] = (companies[cik][0], companies[cik][2], len(pairs), slope)
    got = {(r.cik, r.fuel): (r.ticker, r.sector, r.n_years, r.estimated_margin_change_for_plus10pct_price) for r in jobs.company_energy_exposure(spark, base).collect()}
    assert set(got) == set(expected)
    for key, row in got.items():
        assert row[:3] == expected[key][:3]
        assert row[3] == (None if expected[key][3] is None else pytest.approx(expected[key][3], rel=1e-8, abs=1e-12)), key


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changed_value_filings(spark, folder):
    base = os.path.join(data_root(), folder)
    listed = {r.cik for r in jobs.current_constituents(spark, base).collect()}
    old = {(r.cik, r.fiscal_year): r for r in jobs.history_scan(spark, base).collect()}
    expected = set()
    for cik, facts in company_facts([r.asDict() for r in read_table(spark, base, "facts_docs").collect()]).items():
        best = chosen(facts if cik in listed else [])
        for year in {y for y, _ in best if (cik, y) in old}:
            for name, metric in (("revenue", "revenue"), ("gross_profit", "gross_profit"), ("cost_of_revenue", "cost")):
                f = best.get((year, metric))
                value = f and f["value"]
                if name == "gross_profit" and f is None and {(year, "revenue"), (year, "cost")} <= set(best):
                    value = best[year, "revenue"]["value"] - best[year, "cost"]["value"]
                if value != old[cik, year][name]:
                    filing = (f["tag"], f["form"], f["filed"], f["doc_id"], f["accn"]) if f else (None,) * 5
                    expected.add((cik, year, name, old[cik, year][name], value, *filing))
    got = [tuple(r) for r in jobs.changed_value_filings(spark, base).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_yearly_refresh_replay(spark, folder):
    base = os.path.join(data_root(), folder)
    pages = [r.asDict() for r in read_table(spark, base, "index_pages").collect()]
    docs = [r.asDict() for r in read_table(spark, base, "facts_docs").collect()]
    history = {}
    for year in range(min(p["fetched_at"].year for p in pages), max(p["fetched_at"].year for p in pages) + 1):
        valid = [p for p in pages if p["fetched_at"].year <= year and p["http_status"] == 200 and page_companies(p["html"]) is not None]
        companies = brute_constituents(valid)
        history = {k: (*row[:-1], False) for k, row in history.items() if k[0] not in companies}
        history |= {(r[2], r[5]): r for r in brute_history([d for d in docs if d["fetched_at"].year <= year], companies)}
    got = {(r.cik, r.fiscal_year): tuple(r) for r in jobs.yearly_refresh_replay(spark, base).collect()}
    assert got == history


def test_published_tables_are_found_by_name_and_replaced_whole(spark, smoke, scratch, monkeypatch):
    pages, docs = read_table(spark, smoke, "index_pages"), read_table(spark, smoke, "facts_docs")
    rf.replay_yearly_refreshes(spark, pages, docs, scratch)
    before = rf.published_table(spark, scratch, "history")
    assert before.endswith(".csv") and rf.published_table(spark, scratch, "coverage")

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(rf, "coverage_summary", stop)  # after the new history is written, before it is published
    with pytest.raises(RuntimeError, match="stopped"):
        rf.refresh_published(spark, pages.filter("http_status = 200"), docs, scratch, csv=True)
    assert rf.published_table(spark, scratch, "history") == before

    jobs.current_constituents(spark, smoke)
    first = rf.published_table(spark, f"{shared_root(spark)}/marginlens", "constituents")
    jobs.current_constituents(spark, smoke)
    second = rf.published_table(spark, f"{shared_root(spark)}/marginlens", "constituents")
    assert first != second and spark.read.parquet(second).count() == spark.read.parquet(first).count()


def test_quoted_attribute_values_may_hold_angle_brackets(spark):
    cells = ['<b title="1>2">v</b>', "<i a='>' b = \"x > y\">w</i> z", '<a href=x?a=1&b=">c</a>', "a=b<br/>c", "<p title=" + "x" * 9000 + ">long</p>"]
    got = [r.v for r in spark.createDataFrame([(k, x) for k, x in enumerate(cells)], "k int, c string").orderBy("k").select(cell_text(F.col("c")).alias("v")).collect()]
    assert got == ["v", "w z", "c", "a=bc", "long"]
    page = '<table class="a>b"><tr id="r>1"><th data-k="1>2">H</th></tr><tr><td data-sort="1>2">v</td></tr></table>'
    pages = spark.createDataFrame([(1, page)], "page_id long, html string")
    from marginlens.sources.html_tables import html_table_scan

    assert [tuple(r) for r in html_table_scan(pages).collect()] == [(1, 1, 0, "H", "v")]
