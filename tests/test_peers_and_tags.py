"""Peers' margins, tag switches, mixed filings and price pairs against plain loops."""

from __future__ import annotations

import os
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginlens.functions.stats import values_above
from marginlens.operators import prices as pr
from marginlens.plans import jobs
from marginlens.sources.tables import read_table
from tests.conftest import data_root
from tests.test_filings_over_time import METRICS, chosen, company_facts

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _close(a, b):
    return a is b is None or (a is not None and b is not None and a == pytest.approx(b, rel=1e-9, abs=1e-12))


def _same(got, expected, exact):
    """Equal keys and, by position, equal or (after the first ``exact`` columns) nearly equal values."""
    got = {tuple(r)[:exact]: tuple(r)[exact:] for r in got}
    assert set(got) == set(expected)
    for key, values in expected.items():
        assert all(map(_close, got[key], values)), (key, got[key], values)


@pytest.mark.parametrize("folder", FOLDERS)
def test_tag_switches(spark, folder):
    base = os.path.join(data_root(), folder)
    expected = {}
    for cik, facts in company_facts([r.asDict() for r in read_table(spark, base, "facts_docs").collect()]).items():
        best = chosen(facts)
        for (year, metric), new in best.items():
            old = best.get((year - 1, metric))
            if old is None or old["tag"] == new["tag"]:
                continue
            shared, shift = None, None
            for y in (year, year - 1):
                by_tag = {t: [f for f in facts if (f["year"], f["metric"], f["tag"]) == (y, metric, t)] for t in (old["tag"], new["tag"])}
                if all(by_tag.values()):
                    a, b = (min(by_tag[t], key=lambda f: f["order"])["value"] for t in (new["tag"], old["tag"]))
                    shared, shift = y, a / b - 1 if b else None
                    break
            expected[cik, metric, year, old["tag"], new["tag"], shared] = (shift,)
    got = jobs.tag_switch_breaks(spark, base).collect()
    assert len(got) == len(expected)
    _same(got, expected, 6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_margins_of_mixed_filings(spark, folder):
    base = os.path.join(data_root(), folder)

    def margin(revenue, gross, cost):
        gross = gross["value"] if gross else revenue["value"] - cost["value"] if cost else None
        return None if gross is None or not revenue["value"] else gross / revenue["value"]

    expected = {}
    for cik, facts in company_facts([r.asDict() for r in read_table(spark, base, "facts_docs").collect()]).items():
        best = chosen(facts)
        for year in {y for y, _ in best}:
            revenue, gross, cost = (best.get((year, m)) for m in METRICS)
            whole = margin(revenue, gross, cost) if revenue else None
            other = gross or cost
            if whole is None or all(revenue[k] == other[k] for k in ("accn", "start", "end")):
                continue
            own = chosen([f for f in facts if f["year"] == year and all(f[k] == revenue[k] for k in ("accn", "start", "end"))])
            same = margin(revenue, own.get((year, "gross_profit")), own.get((year, "cost")))
            expected[cik, year] = whole, revenue["accn"], other["accn"], same, None if same is None else whole - same
    got = jobs.mixed_filing_margins(spark, base).collect()
    assert len(got) == len(expected)
    for row in got:
        margin_, accn, other, same, difference = expected[row.cik, row.fiscal_year]
        assert (row.revenue_accn, row.other_accn) == (accn, other)
        assert _close(row.gross_profit_margin, margin_) and _close(row.same_filing_margin, same) and _close(row.difference, difference)


@pytest.mark.parametrize("folder", FOLDERS)
def test_positions_among_peers(spark, folder):
    base = os.path.join(data_root(), folder)
    rows = [r for r in jobs.history_scan(spark, base).collect() if r.gross_profit_margin is not None and r.sub_industry is not None]
    peers = defaultdict(list)
    for r in rows:
        peers[r.sub_industry, r.fiscal_year].append(r.gross_profit_margin)
    gap = {(r.cik, r.fiscal_year): r.gross_profit_margin - statistics.median(peers[r.sub_industry, r.fiscal_year]) for r in rows}
    expected = {}
    for r in rows:
        own, before = peers[r.sub_industry, r.fiscal_year], gap.get((r.cik, r.fiscal_year - 1))
        g = gap[r.cik, r.fiscal_year]
        expected[r.cik, r.ticker, r.sub_industry, r.fiscal_year, r.gross_profit_margin, len(own)] = (
            statistics.median(own), g, 1 + sum(x > r.gross_profit_margin for x in own), None if before is None else g - before,
        )
    got = jobs.peer_margin_position(spark, base).collect()
    assert len(got) == len(rows)
    _same(got, expected, 6)


def test_values_above_in_a_large_group(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 == 0, F.lit(7.0)).otherwise((F.col("id") * 37 % 1009).cast("double")).alias("v"), F.lit("a").alias("k"))
    values = [r.v for r in rows.collect()]
    got = values_above(rows, ["k"], "v", slices=16, accuracy=100).collect()
    assert {r.v: r.n_above for r in got} == {v: sum(x > v for x in values) for v in set(values)} and len(got) == len(set(values))


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_pairs(spark, folder):
    base = os.path.join(data_root(), folder)
    quotes = {r.obs_id: r for r in read_table(spark, base, "fuel_quotes").collect() if r.price is not None}
    months = defaultdict(list)
    for r in quotes.values():
        months[r.fuel, r.observed_at.year * 12 + r.observed_at.month].append(r.price)
    price = {k: statistics.fmean(v) for k, v in months.items()}
    change = defaultdict(dict)
    for (fuel, month), value in price.items():
        if price.get((fuel, month - 1)):
            change[fuel][month] = value / price[fuel, month - 1] - 1
    expected = {}
    for a in change:
        for b in change:
            both = sorted(change[a].keys() & change[b].keys())
            if a < b and both:
                x, y = ([change[f][m] for m in both] for f in (a, b))
                expected[a, b, len(both)] = (float(np.corrcoef(x, y)[0, 1]) if len(both) > 1 and np.ptp(x) > 1e-12 and np.ptp(y) > 1e-12 else None,)
    _same(jobs.fuel_price_comovement(spark, base).collect(), expected, 3)


def test_price_pairs_do_not_depend_on_units(spark):
    """Made-up prices: a grows by the same share each month, b and c vary, d has a gap and a price of 0."""
    prices = {"a": [0.1 * 1.1**k for k in range(6)], "b": [1, 2, 3, 5, 4, 9], "c": [3, 1, 4, 1, 5, 9], "d": [1, None, 0, 2, None, 3]}
    rows = [(f"{f}{k}", f, f"2020-0{k + 1}-15", None if p is None else float(p)) for f, ps in prices.items() for k, p in enumerate(ps)]
    quotes = spark.createDataFrame(rows, "obs_id string, fuel string, at string, price double").withColumn("observed_at", F.to_timestamp("at"))
    got = {(r.fuel_a, r.fuel_b): (r.n_months, r.correlation) for r in pr.fuel_price_comovement(quotes).collect()}
    assert got["a", "b"] == got["a", "c"] == (5, None) and got["b", "c"][0] == 5 and not [k for k in got if "d" in k]
    scaled = {(r.fuel_a, r.fuel_b): r.correlation for r in pr.fuel_price_comovement(quotes.withColumn("price", F.col("price") * 0.3)).collect()}
    assert scaled["a", "b"] is None and scaled["b", "c"] == pytest.approx(got["b", "c"][1])
