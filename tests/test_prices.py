"""Price statistics against pandas brute force, plus panel reshaping round trips.

Quotes below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from marginlens.constants import PANEL_FUELS, PRICE_STATISTICS
from marginlens.functions.stats import exact_median
from marginlens.operators import prices as pr
from marginlens.sources.csv_tables import read_price_panel, write_csv
from marginlens.sources.tables import read_table

QUOTE_SCHEMA = "obs_id bigint, fuel string, observed_at timestamp_ntz, price double, unit string, source string, loaded_at timestamp_ntz"


def made_up_quotes(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    start = dt.datetime(2020, 12, 31, 20)
    for i in range(n):
        fuel = rng.choice(["Hot", "Hot", "Hot", "Cold", "Solo"])
        # Coarse times so several quotes share an hour or an instant.
        at = start + dt.timedelta(minutes=rng.choice([0, 30, 60, 90]) + 120 * rng.randrange(40))
        price = None if rng.random() < 0.05 else round(rng.uniform(-5, 100), 2)
        rows.append((i, fuel, at, price, "u", rng.choice(["s1", "s2"]), at + dt.timedelta(days=rng.randrange(400))))
    rows += rows[:50]  # repeated deliveries
    rows.append((10_000, "Solo", dt.datetime(2019, 5, 1), 3.0, "u", "s1", dt.datetime(2019, 5, 1)))
    rows.append((10_001, "Solo", dt.datetime(2019, 6, 1), 5.0, "u", "s1", dt.datetime(2019, 6, 1)))
    return rows


def brute_force_stats(rows):
    df = pd.DataFrame(rows, columns=["obs_id", "fuel", "observed_at", "price", "unit", "source", "loaded_at"])
    df = df.drop_duplicates("obs_id").dropna(subset=["price"])
    df["year"] = df.observed_at.dt.year
    out = {}
    for (fuel, year), g in df.groupby(["fuel", "year"]):
        g = g.sort_values(["observed_at", "obs_id"])
        d = g.price.diff().dropna()
        std = float(d.std(ddof=1)) if len(d) >= 2 else 0.0
        out[(fuel, year)] = (g.price.min(), g.price.max(), g.price.mean(), float(np.median(g.price)), std)
    return out


def test_annual_stats_match_brute_force(spark):
    rows = made_up_quotes()
    got = {(r.fuel, r.year): tuple(r)[2:] for r in pr.annual_price_stats(spark.createDataFrame(rows, QUOTE_SCHEMA)).collect()}
    expected = brute_force_stats(rows)
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert np.allclose(got[key], values, rtol=1e-9, atol=1e-12), key
    # Two quotes in a year give one difference, hence 0.0 volatility.
    assert got[("Solo", 2019)] == (3.0, 5.0, 4.0, 4.0, 0.0)


def test_exact_median_with_a_hot_group_of_ties(spark):
    rng = np.random.default_rng(3)
    hot = [("hot", float(v)) for v in np.concatenate([np.full(5000, 2.5), rng.normal(size=4001)])]
    small = [("small", 1.0), ("small", 4.0)] + [("one", 9.0)]
    df = spark.createDataFrame(hot + small, "k string, v double")
    got = {r.k: r.median for r in exact_median(df, ["k"], "v").collect()}
    assert got["small"] == 2.5 and got["one"] == 9.0
    assert got["hot"] == pytest.approx(float(np.median([v for _, v in hot])), rel=0, abs=0)


def test_approx_quantiles_rank_within_bound(spark, sf001):
    quotes = read_table(spark, sf001, "fuel_quotes")
    approx = {(r.fuel, r.year): r for r in pr.approx_price_quantiles(quotes).collect()}
    prices = pr.priced_quotes(quotes).toPandas()
    for (fuel, year), g in prices.groupby(["fuel", "year"]):
        values = np.sort(g.price.to_numpy())
        n = len(values)
        r = approx[(fuel, year)]
        assert r.n == n
        for q, p in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            lo = np.searchsorted(values, p, side="left") + 1
            hi = np.searchsorted(values, p, side="right")
            assert hi >= lo, "not an actual price"
            target, slack = q * n, 0.01 * n + 1
            assert lo <= target + slack and hi >= target - slack


def test_long_and_wide_panel_round_trip(spark, odd):
    panel = read_table(spark, odd, "price_panel")
    long = pr.prices_long(panel)
    wide = pr.prices_wide(long)
    assert wide.columns == panel.columns
    assert wide.exceptAll(panel.select(*wide.columns)).count() == 0
    assert panel.exceptAll(wide).count() == 0


def test_price_changes_skip_gaps_and_zero_bases(spark):
    long = spark.createDataFrame(
        [("F", 2018, 0.0), ("F", 2019, 10.0), ("F", 2021, 12.0), ("F", 2022, None), ("F", 2023, 6.0)],
        "fuel string, year int, mean_price double",
    )
    got = {r.year: (r.d_price, r.pct_price) for r in pr.price_yoy_change(long).collect()}
    assert got == {2018: (None, None), 2019: (10.0, None), 2021: (None, None), 2022: (None, None), 2023: (None, None)}


def test_late_and_duplicate_reports(spark):
    rows = [
        (1, "F", dt.datetime(2020, 1, 1, 12), 1.0, "u", "a", dt.datetime(2020, 1, 31, 11)),
        (2, "F", dt.datetime(2020, 1, 1, 12), None, "u", "a", dt.datetime(2020, 1, 31, 12)),
        (2, "F", dt.datetime(2020, 1, 1, 12), None, "u", "a", dt.datetime(2020, 1, 31, 12)),
        (3, "F", dt.datetime(2020, 2, 1), 2.0, "u", "b", dt.datetime(2020, 2, 1)),
    ]
    quotes = spark.createDataFrame(rows, QUOTE_SCHEMA)
    late = pr.late_quote_report(quotes).collect()
    assert [(r.n_quotes, r.n_late, r.max_delay_days) for r in late] == [(3, 1, 30)]
    dup = [tuple(r) for r in pr.duplicate_quote_report(quotes).collect()]
    assert dup == [("a", 3, 2, 1, 1)]
    clean, quarantine = pr.fuel_quote_ingest(quotes)
    assert sorted(r.obs_id for r in clean.collect()) == [1, 3]
    assert [(r.obs_id, r.reason) for r in quarantine.collect()] == [(2, "null_price")]


def test_price_panel_csv_round_trip(spark, odd, scratch):
    panel = read_table(spark, odd, "price_panel")
    write_csv(panel, f"{scratch}/panel")
    back = read_price_panel(spark, f"{scratch}/panel", PANEL_FUELS, PRICE_STATISTICS)
    assert back.exceptAll(panel).count() == 0 and panel.exceptAll(back).count() == 0
