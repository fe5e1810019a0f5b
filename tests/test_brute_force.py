"""Queries without reference SQL against plain-Python versions over the stored tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import numpy as np
import pytest

from marginlens.constants import ANNUAL_FORMS, TAG_PRIORITY
from marginlens.operators import constituents as cons
from marginlens.operators import market as mk
from marginlens.operators import margins as mg
from marginlens.plans import jobs
from marginlens.plans.reports import insolvency_panel_study
from marginlens.sources.tables import read_table
from tests.conftest import data_root
from tests.test_pages import _FirstTable

REQUIRED = ["CIK", "GICS Sector", "GICS Sub-Industry", "Security", "Symbol"]


def parse_first_table(html):
    parser = _FirstTable()
    parser.feed(html)
    parser.close()
    parser._close_cell()
    return ("<table" in html.lower()), parser.rows


def page_companies(html):
    _, rows = parse_first_table(html)
    headers = [h for h in rows[0]] if rows else []
    if any(h not in headers for h in REQUIRED):
        return None
    pos = {h: headers.index(h) for h in REQUIRED}
    out = {}
    for row in rows[1:]:
        def cell(h):
            return row[pos[h]] if pos[h] < len(row) else None

        digits = re.search(r"[0-9]+", cell("CIK") or "")
        if not digits:
            continue
        cik = digits.group(0).rjust(10, "0")
        symbol = cell("Symbol")
        ticker = symbol.replace(".", "-") if symbol is not None else None
        rec = (ticker, cell("Security"), cell("GICS Sector"), cell("GICS Sub-Industry"), cik)
        key = (ticker is None, ticker or "", rec[1] or "", rec[2] or "", rec[3] or "")
        if cik not in out or key < out[cik][0]:
            out[cik] = (key, rec)
    return {cik: rec for cik, (_, rec) in out.items()}


def brute_constituents(pages):
    latest = {}
    for p in pages:
        if p["http_status"] != 200:
            continue
        k = (p["fetched_at"], p["page_id"])
        if p["url"] not in latest or k > latest[p["url"]][0]:
            latest[p["url"]] = (k, p)
    best = {}
    for _, page in latest.values():
        for cik, rec in (page_companies(page["html"]) or {}).items():
            key = (rec[0] is None, rec[0] or "", rec[1] or "", rec[2] or "", rec[3] or "")
            if cik not in best or key < best[cik][0]:
                best[cik] = (key, rec)
    return {cik: rec for cik, (_, rec) in best.items()}


FOLDERS = ["sf0.001", "sf0.01", "sf0.1", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_current_constituents_match_brute_force(spark, folder):
    pages = read_table(spark, os.path.join(data_root(), folder), "index_pages")
    expected = brute_constituents([r.asDict() for r in pages.collect()])
    got = {r.cik: tuple(r[c] for c in ("ticker", "security", "sector", "sub_industry", "cik")) for r in cons.current_constituents(pages).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_validation_matches_brute_force(spark, folder):
    pages = read_table(spark, os.path.join(data_root(), folder), "index_pages")
    expected = {}
    for p in pages.collect():
        if p.http_status != 200:
            continue
        has_table, rows = parse_first_table(p.html)
        headers = rows[0] if rows else []
        missing = sorted(h for h in REQUIRED if h not in headers) if has_table else REQUIRED
        n_rows = max(len(rows) - 1, 0) if has_table else 0
        expected[p.page_id] = (has_table, missing, n_rows, has_table and not missing)
    got = {r.page_id: (r.has_table, list(r.missing_headers), r.n_rows, r.is_valid) for r in cons.page_validation(pages).collect()}
    assert got == expected


def _number(text):
    if text is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    return float(text)


def _date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def brute_history(docs, constituents):
    latest = {}
    for d in docs:
        m = re.fullmatch(r"CIK([0-9]{10})\.json", d["file_name"])
        if not m:
            continue
        k = (d["fetched_at"], d["doc_id"])
        if m.group(1) not in latest or k > latest[m.group(1)][0]:
            latest[m.group(1)] = (k, d)
    rows = []
    for cik, (_, d) in latest.items():
        if cik not in constituents:
            continue
        try:
            body = json.loads(d["body"])
        except ValueError:
            continue
        facts = []
        gaap = (body.get("facts") or {}).get("us-gaap") or {}
        for metric, tag, rank in TAG_PRIORITY:
            for pos, f in enumerate(((gaap.get(tag) or {}).get("units") or {}).get("USD") or []):
                s, e = _date(_text(f.get("start"))), _date(_text(f.get("end")))
                dur = (e - s).days if s and e else None
                fy, val, filed = _text(f.get("fy")), _text(f.get("val")), _text(f.get("filed"))
                if f.get("form") in ANNUAL_FORMS and fy and val and filed and dur is not None and 300 <= dur <= 380:
                    facts.append((metric, tag, rank, pos, fy, val, filed, e, f.get("form")))
        parsed = []
        bad = False
        for metric, tag, rank, pos, fy, val, filed, end, form in facts:
            year = int(fy) if re.fullmatch(r"[+-]?[0-9]+", fy) else None
            value, filed_d = _number(val), _date(filed)
            if year is None or value is None or filed_d is None:
                bad = True
            parsed.append((metric, year, (rank, -filed_d.toordinal() if filed_d else 0, -end.toordinal(), pos), value, tag, form, filed_d))
        if bad:
            continue
        best = {}
        for metric, year, order, value, tag, form, filed_d in parsed:
            if (metric, year) not in best or order < best[(metric, year)][0]:
                best[(metric, year)] = (order, value, tag, form, filed_d)
        for year in sorted({y for _, y in best}):
            rev, gp, cost = (best.get((m, year)) for m in ("revenue", "gross_profit", "cost"))
            gross = gp[1] if gp else (rev[1] - cost[1] if rev and cost else None)
            source = gp[2] if gp else ("derived:revenue_minus_cost" if rev and cost else None)
            margin = gross / rev[1] if gross is not None and rev and rev[1] != 0 else None
            first = gp or rev or cost
            t, sec, sector, sub, _ = constituents[cik]
            rows.append((t, sec, cik, sector, sub, year, margin, gross, rev[1] if rev else None,
                         cost[1] if cost else None, source, rev[2] if rev else None, cost[2] if cost else None,
                         first[3], first[4], "SEC companyfacts", True))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_margin_history_matches_brute_force(spark, folder):
    base = os.path.join(data_root(), folder)
    pages = read_table(spark, base, "index_pages")
    docs = read_table(spark, base, "facts_docs")
    constituents = brute_constituents([r.asDict() for r in pages.collect()])
    expected = brute_history([r.asDict() for r in docs.collect()], constituents)
    got = [tuple(r) for r in mg.build_margin_history(cons.current_constituents(pages), docs).collect()]

    def key(r):
        return (r[2], r[5])

    got, expected = sorted(got, key=key), sorted(expected, key=key)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-12), (g, e)
            else:
                assert a == b, (g, e)


def test_departed_history_is_history_minus_constituents(spark, odd):
    departed = jobs.departed_history(spark, odd)
    listed = {r.cik for r in jobs.current_constituents(spark, odd).collect()}
    history = jobs.history_scan(spark, odd).toPandas()
    expected = history[~history.cik.isin(listed)]
    assert departed.count() == len(expected)
    assert {r.is_current_constituent for r in departed.collect()} <= {False}


def test_approx_sector_median_rank_within_bound(spark, sf001):
    history = jobs.history_scan(spark, sf001)
    approx = {(r.sector, r.fiscal_year): r for r in mk.approx_sector_median_margin(history).collect()}
    frame = history.toPandas()
    frame = frame[frame.gross_profit_margin.notna() & frame.sector.notna() & frame.fiscal_year.between(2009, 2025)]
    for (sector, year), g in frame.groupby(["sector", "fiscal_year"]):
        values = np.sort(g.gross_profit_margin.to_numpy())
        n, r = len(values), approx[(sector, year)]
        lo = np.searchsorted(values, r.approx_median, side="left") + 1
        hi = np.searchsorted(values, r.approx_median, side="right")
        assert r.n_companies == n and hi >= lo
        assert lo <= n / 2 + 0.01 * n + 1 and hi >= n / 2 - 0.01 * n - 1


def test_panel_study_writes_panel_and_matches_fixed_effects(spark, sf001):
    study = {r.term: r for r in jobs.insolvency_panel_study(spark, sf001).collect()}
    direct = {r.term: r for r in jobs.two_way_fixed_effects(spark, sf001).collect()}
    assert study.keys() == direct.keys()
    for term in study:
        assert study[term].coefficient == pytest.approx(direct[term].coefficient, rel=1e-9)
        assert study[term].n_obs == direct[term].n_obs


def test_panel_study_writes_a_blocker_note_without_insolvencies(spark, sf001, scratch):
    cases = read_table(spark, sf001, "insolvency_cases").limit(0)
    result = insolvency_panel_study(
        spark,
        cases,
        read_table(spark, sf001, "sector_energy"),
        read_table(spark, sf001, "sector_output"),
        read_table(spark, sf001, "label_crosswalk"),
        read_table(spark, sf001, "price_panel"),
        scratch,
    )
    assert result.count() == 0
    note = " ".join(r.value for r in spark.read.text(f"{scratch}/BLOCKER").collect())
    assert "insolvency" in note


def test_energy_report_publishes_every_table(spark, sf001):
    manifest = jobs.energy_sensitivity_report(spark, sf001).collect()
    assert len(manifest) == 11
    by_name = {r.table_name: r.path for r in manifest}
    published = spark.read.option("header", "true").option("inferSchema", "true").csv(
        by_name["sector_multi_fuel_rank"]
    ).toPandas()
    direct = jobs.sector_fuel_rank(spark, sf001).toPandas()
    assert list(published.sector) == list(direct.sector)
    assert np.allclose(published.avg_rank, direct.avg_rank)


def brute_snapshots(pages):
    """Valid snapshots per url in fetch order, with their companies (cik -> ticker)."""
    by_url = {}
    for p in sorted(pages, key=lambda p: (p["url"], p["fetched_at"], p["page_id"])):
        if p["http_status"] != 200:
            continue
        companies = page_companies(p["html"])
        if companies is None or "<table" not in p["html"].lower():
            continue
        by_url.setdefault(p["url"], []).append((p["fetched_at"], {c: r[0] for c, r in companies.items()}))
    return by_url


@pytest.mark.parametrize("folder", FOLDERS)
def test_changes_spells_and_share_classes_match_brute_force(spark, folder):
    pages = read_table(spark, os.path.join(data_root(), folder), "index_pages")
    rows = [r.asDict() for r in pages.collect()]
    snaps = brute_snapshots(rows)

    changes = set()
    spells = set()
    for url, seq in snaps.items():
        for (_, before), (at, after) in zip(seq, seq[1:]):
            changes |= {(url, at, c, after[c], "joined") for c in after.keys() - before.keys()}
            changes |= {(url, at, c, before[c], "left") for c in before.keys() - after.keys()}
        for cik in {c for _, comp in seq for c in comp}:
            run = []
            for i, (at, comp) in enumerate(seq + [(None, {})]):
                if cik in comp:
                    run.append(i)
                elif run:
                    spells.add((url, cik, seq[run[0]][0], seq[run[-1]][0], len(run), run[-1] == len(seq) - 1))
                    run = []
    got_changes = {tuple(r) for r in cons.constituent_changes(pages).collect()}
    assert got_changes == changes
    got_spells = {tuple(r) for r in cons.membership_spells(pages).collect()}
    assert got_spells == spells

    tickers = {}
    for seq in snaps.values():
        latest_html = None
        at = seq[-1][0]
        for p in rows:
            if p["fetched_at"] == at and p["http_status"] == 200 and page_companies(p["html"]) is not None:
                latest_html = p["html"]
        _, table = parse_first_table(latest_html)
        headers = table[0]
        for row in table[1:]:
            cik_cell = row[headers.index("CIK")] if headers.index("CIK") < len(row) else ""
            digits = re.search(r"[0-9]+", cik_cell or "")
            symbol = row[headers.index("Symbol")] if headers.index("Symbol") < len(row) else None
            if digits and symbol is not None:
                tickers.setdefault(digits.group(0).rjust(10, "0"), set()).add(symbol.replace(".", "-"))
    expected = {c: (sorted(t), min(t)) for c, t in tickers.items() if len(t) >= 2}
    got = {r.cik: (list(r.tickers), r.kept_ticker) for r in cons.share_class_report(pages).collect()}
    assert got == expected
