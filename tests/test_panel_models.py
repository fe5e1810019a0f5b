"""Fixed effects with clustered errors against indicator regressions in NumPy, and forecasts without hindsight."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginlens.operators import forecast as fc
from marginlens.operators.fixed_effects import fit_fixed_effects
from marginlens.plans import jobs
from marginlens.plans.workspace import ensure_checkpoint_dir
from tests.conftest import data_root


def plain_fit(rows):
    """rows: (entity, time, y, x1, x2); coefficients, clustered errors and rank, with an indicator for each effect."""
    entities, times = (sorted({r[k] for r in rows}) for k in (0, 1))
    effects = np.array([[float(r[0] == e) for e in entities] + [float(r[1] == t) for t in times] for r in rows])
    y, x = np.array([r[2] for r in rows], float), np.array([r[3:] for r in rows], float)
    x = x - effects @ np.linalg.lstsq(effects, x, rcond=None)[0]
    y = y - effects @ np.linalg.lstsq(effects, y, rcond=None)[0]
    inverse = np.linalg.inv(x.T @ x)
    b = inverse @ x.T @ y
    u = y - x @ b
    scores = [x[own].T @ u[own] for own in ([r[0] == e for r in rows] for e in entities)]
    errors = np.sqrt(np.diag(inverse @ sum(np.outer(s, s) for s in scores) @ inverse))
    return b, errors, np.linalg.matrix_rank(effects) + x.shape[1]


def test_groups_of_unbalanced_panels_equal_indicator_regressions(spark):
    rng = np.random.default_rng(8)
    rows = []
    for g in range(3):
        for e in range(25):
            for t in rng.choice(12, rng.integers(1, 12), replace=False).tolist() + [3] * (e % 2):
                x = rng.normal(size=2) * [1, 1e4] + e
                rows.append((g, f"e{e}", t, float(2 * x[0] - x[1] / 1e4 + e * 5 + t * t + rng.normal()), *x.tolist()))
    # Two entities with years of their own: one more independent effect is missing.
    rows += [(0, f"apart{k}", 50 + t, float(k + t * t * k), float(t * k), float(t - k * t * t)) for k in range(2) for t in range(4)]
    data = spark.createDataFrame([*rows, (1, None, 2, 1.0, 1.0, 1.0), (1, "e1", 2, None, 1.0, 1.0)], "g int, e string, t int, y double, a double, b double")
    fits = fit_fixed_effects(data, "y", ("a", "b"), "e", "t", by="g")
    for g in range(3):
        own = [r[1:] for r in rows if r[0] == g]
        b, errors, parameters = plain_fit(own)
        assert list(fits[g].coefficients.values()) == pytest.approx(b, rel=1e-7)
        assert list(fits[g].std_errors.values()) == pytest.approx(errors, rel=1e-7)
        assert (fits[g].n_obs, fits[g].n_parameters) == (len(own), parameters)


def test_a_hundred_thousand_entities(spark):
    noise = [F.sin(F.col("id") * k) for k in (12.9898, 78.233)]
    panel = spark.range(300_000).select((F.col("id") % 100_000).alias("e"), F.expr("(id * 7) % 11").alias("t"), noise[0].alias("x"), noise[1].alias("z"))
    panel = panel.withColumn("y", 3 * F.col("x") - 2 * F.col("z") + F.col("e") * 0.01 + F.col("t") ** 2)
    fit = fit_fixed_effects(panel, "y", ("x", "z"), "e", "t")[0]
    assert fit.n_entities == 100_000 and list(fit.coefficients.values()) == pytest.approx([3, -2], rel=1e-9)


def test_absorbed_and_collinear_terms(spark):
    rows = [(e, t, float(e * t), float(t), float(e * t % 5)) for e in range(5) for t in range(5)]
    data = spark.createDataFrame(rows, "e int, t int, y double, a double, b double").withColumn("c", F.col("b") * 2)
    assert fit_fixed_effects(data, "y", ("a", "b"), "e", "t")[0].coefficients["a"] is None
    assert set(fit_fixed_effects(data, "y", ("b", "c"), "e", "t")[0].coefficients.values()) == {None}
    assert fit_fixed_effects(data.limit(0), "y", ("a", "b"), "e", "t") == {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_response_path_and_company_regression_on_stored_tables(spark, folder):
    base = os.path.join(data_root(), folder)
    panel = {(r.sector, r.year): r for r in jobs.sector_year_panel(spark, base).collect()}
    for row in jobs.insolvency_response_path(spark, base).collect():
        rows = [
            (s, y, panel[s, y + row.horizon].sector_insolvencies, r.lagged_energy_intensity, r.energy_price_shock * r.lagged_energy_intensity)
            for (s, y), r in panel.items() if r.lagged_energy_intensity is not None and (s, y + row.horizon) in panel
        ]
        b, errors, _ = plain_fit(rows)
        assert (row.n_obs, row.coefficient, row.std_error) == (len(rows), pytest.approx(b[1], rel=1e-6), pytest.approx(errors[1], rel=1e-6))

    baskets = {r.sector: r.basket for r in spark.read.parquet(f"{base}/sector_baskets.parquet").collect()}
    shock = {r.year: r.pct_price for r in jobs.price_yoy_change(spark, base).filter("fuel = 'NaturalGas' and pct_price is not null").collect()}
    rows = []
    for r in jobs.history_scan(spark, base).filter("gross_profit_margin is not null").collect():
        if r.sector in baskets and r.fiscal_year in shock and r.fiscal_year - 1 in shock:
            high = float(baskets[r.sector] == "High energy exposure")
            rows.append((r.cik, r.fiscal_year, r.gross_profit_margin, high * shock[r.fiscal_year], high * shock[r.fiscal_year - 1]))
    b, errors, _ = plain_fit(rows)
    got = {r.term: r for r in jobs.company_margin_regression(spark, base).collect()}
    for k, term in enumerate(("high_x_shock", "high_x_lagged_shock")):
        assert (got[term].coefficient, got[term].std_error) == (pytest.approx(b[k], rel=1e-6), pytest.approx(errors[k], rel=1e-6))
        assert (got[term].n_obs, got[term].n_companies) == (len(rows), len({r[0] for r in rows}))


def test_forecasts_beat_last_year_and_use_no_later_data(spark):
    base = os.path.join(data_root(), "sf0.1")
    ensure_checkpoint_dir(spark)
    history, prices = jobs.history_scan(spark, base), spark.read.parquet(f"{base}/price_panel.parquet")
    got = {(r.cik, r.fiscal_year): r for r in jobs.margin_forecast(spark, base).collect()}
    margins = {(r.cik, r.fiscal_year): r.gross_profit_margin for r in history.filter("gross_profit_margin is not null").collect()}
    newest = max(y for _, y in margins)
    assert set(got) == {(c, y + 1) for c, y in margins if 2020 <= y + 1 <= newest + 1}
    assert all((r.previous_margin, r.actual_margin) == (margins[c, y - 1], margins.get((c, y))) and r.predicted_margin is not None for (c, y), r in got.items())
    known = [r for r in got.values() if r.actual_margin is not None]
    assert len(known) >= 1000
    assert sum(abs(r.actual_margin - r.predicted_margin) for r in known) < 0.95 * sum(abs(r.actual_margin - r.previous_margin) for r in known)

    later = F.col("fiscal_year") >= 2022
    changed = history.withColumn("gross_profit_margin", F.when(later, F.lit(0.9)).otherwise(F.col("gross_profit_margin"))).withColumn("sector", F.when(later, F.lit("x")).otherwise(F.col("sector")))
    prices = prices.withColumn("NaturalGas_mean_price", F.when(F.col("year") >= 2022, F.lit(1e6)).otherwise(F.col("NaturalGas_mean_price")))
    again = {(r.cik, r.fiscal_year): r.predicted_margin for r in fc.margin_forecast(spark, changed, prices).filter("fiscal_year <= 2022").collect()}
    assert again == {k: pytest.approx(r.predicted_margin, rel=1e-12) for k, r in got.items() if k[1] <= 2022}
