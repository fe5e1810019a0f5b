"""Sensitivity estimators on worked examples, and fixed effects against dummy-variable OLS.

Series and panels below are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginlens.operators import panel as pn
from marginlens.operators import sensitivity as sn

PANEL_SCHEMA = "sector string, fuel string, year int, d_margin double, d_price double, pct_price double"


def panel_from_levels(spark, prices, margins, fuel="NaturalGas"):
    rows = []
    for i in range(1, len(prices)):
        rows.append(
            (
                "S",
                fuel,
                2000 + i,
                float(margins[i] - margins[i - 1]),
                float(prices[i] - prices[i - 1]),
                float(prices[i] / prices[i - 1] - 1),
            )
        )
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def test_shock_scenario_worked_example(spark):
    panel = panel_from_levels(spark, [100, 110, 99, 118.8], [0.50, 0.48, 0.50, 0.46])
    r = sn.price_shock_scenario(panel).first()
    assert r.n_years == 3
    assert r.margin_change_per_100pct_natgas_change == pytest.approx(-0.2)
    assert r.estimated_margin_change_for_plus10pct_natgas == pytest.approx(-0.02)
    m = sn.multi_fuel_sensitivity(panel).first()
    assert m.estimated_margin_change_for_plus10pct_price == pytest.approx(-0.02)
    expected_corr = np.corrcoef([-0.02, 0.02, -0.04], [10, -11, 19.8])[0, 1]
    assert m.corr_margin_change_vs_price_change == pytest.approx(expected_corr)


def test_constant_price_gives_null_not_error(spark):
    panel = panel_from_levels(spark, [100, 100, 100, 100], [0.5, 0.4, 0.6, 0.3])
    r = sn.sector_fuel_correlation(panel).first()
    assert r.n_years == 3 and r.corr_margin_change_vs_price_change is None
    level = sn.level_sensitivity(panel).first()
    assert level.slope_margin_change_per_unit_price_change is None


def test_rank_ties_share_the_mean_rank(spark):
    rows = [("A", "F", 3, 0.1, -2.0), ("B", "F", 3, 0.1, -2.0), ("C", "F", 3, 0.1, 1.0), ("A", "G", 3, 0.1, 5.0)]
    multi = spark.createDataFrame(
        rows,
        "sector string, fuel string, n_years long, corr_margin_change_vs_price_change double, "
        "estimated_margin_change_for_plus10pct_price double",
    )
    got = [(r.sector, r.avg_rank, r.avg_scenario_effect) for r in sn.sector_fuel_rank(multi).collect()]
    assert got == [("B", 1.5, -2.0), ("A", 1.25, 1.5), ("C", 3.0, 1.0)] or got == [
        ("A", 1.25, 1.5),
        ("B", 1.5, -2.0),
        ("C", 3.0, 1.0),
    ]
    matrix = sn.sensitivity_matrix(multi).orderBy("sector").collect()
    assert matrix[0].Coal is None and matrix[0].asDict()["NaturalGas"] is None


def dummy_ols(rows, terms):
    sectors = sorted({r[0] for r in rows})
    years = sorted({r[1] for r in rows})
    x = []
    for r in rows:
        x.append(
            [*[r[3 + i] for i in range(len(terms))]]
            + [1.0 if r[0] == s else 0.0 for s in sectors]
            + [1.0 if r[1] == y else 0.0 for y in years[1:]]
        )
    beta, *_ = np.linalg.lstsq(np.array(x), np.array([r[2] for r in rows]), rcond=None)
    return beta[: len(terms)]


def unbalanced_panel(seed=11, absorbed=False):
    rng = np.random.default_rng(seed)
    rows = []
    for s in range(6):
        for y in range(2005, 2020):
            if rng.random() < 0.25:
                continue
            lag = rng.uniform(0.5, 3)
            shock = 0.1 * (y - 2012) if absorbed else rng.normal(0, 0.2)
            x2 = shock if absorbed else shock * lag
            outcome = 3 * lag + 10 * x2 + s + 0.3 * (y - 2005) + rng.normal(0, 0.5)
            rows.append((f"s{s}", y, float(outcome), float(lag), float(x2)))
    return rows


def exposure_frame(spark, rows):
    return spark.createDataFrame(
        rows,
        "sector string, year int, sector_insolvencies double, lagged_energy_intensity double, "
        "shock_x_lagged_energy_intensity double",
    )


def test_fixed_effects_equal_dummy_variable_least_squares(spark):
    rows = unbalanced_panel()
    got = {r.term: r for r in pn.two_way_fixed_effects(spark, exposure_frame(spark, rows)).collect()}
    expected = dummy_ols(rows, pn.FE_TERMS)
    for term, value in zip(pn.FE_TERMS, expected):
        assert got[term].coefficient == pytest.approx(value, rel=1e-6)
        assert got[term].n_obs == len(rows) and got[term].n_sectors == 6 and got[term].n_years == 15


def test_fixed_effects_report_absorbed_term_as_null(spark):
    rows = unbalanced_panel(absorbed=True)
    got = {r.term: r.coefficient for r in pn.two_way_fixed_effects(spark, exposure_frame(spark, rows)).collect()}
    assert got["shock_x_lagged_energy_intensity"] is None
    alone = dummy_ols([(r[0], r[1], r[2], r[3]) for r in rows], ["lagged_energy_intensity"])
    assert got["lagged_energy_intensity"] == pytest.approx(alone[0], rel=1e-6)


def test_label_mapping_reasons(spark):
    cases = spark.createDataFrame(
        [(1, "c1", "L1", "p", "2020-01-01"), (1, "c1", "L1", "p", "2020-01-01"), (2, "c2", None, "p", "2020-02-01"),
         (3, "c3", "L9", "p", "2020-03-01"), (4, "c4", "L2", "p", "2021-01-01")],
        "case_id bigint, company_number string, industry_label string, procedure string, notice_date string",
    ).selectExpr("case_id", "company_number", "industry_label", "procedure", "cast(notice_date as date) notice_date")
    energy = spark.createDataFrame([("E1", 2020, 5.0)], "source_label string, year int, energy_use double")
    output = spark.createDataFrame([("O1", 2020, None, 3)], "source_label string, year int, output double, active_firms bigint")
    crosswalk = spark.createDataFrame(
        [("insolvency", "L1", "Mining"), ("insolvency", "L2", None), ("energy", "E1", "Mining"), ("output", "O1", "Mining")],
        "source string, source_label string, sector string",
    )
    report = sorted((tuple(r) for r in pn.label_mapping_report(cases, energy, output, crosswalk).collect()), key=str)
    assert report == sorted(
        [
            ("insolvency", None, "null_label", 1),
            ("insolvency", "L2", "null_sector", 1),
            ("insolvency", "L9", "no_crosswalk", 1),
        ],
        key=str,
    )
    xw = sorted((tuple(r) for r in pn.sector_crosswalk(cases, energy, output, crosswalk).collect()), key=str)
    assert xw == [
        ("energy", "energy_use", "Mining", 2020, 5.0),
        ("insolvency", "insolvencies", "Mining", 2020, 1.0),
        ("output", "active_firms", "Mining", 2020, 3.0),
        ("output", "output", "Mining", 2020, None),
    ]


def test_lagged_intensity_is_previous_calendar_year(spark):
    # Made-up sector-year measures: Mining has a year without insolvencies
    # (2019, still a lag source) and a gap (2021); Retail has zero output.
    rows = [
        ("energy", "energy_use", "Mining", 2019, 10.0),
        ("output", "output", "Mining", 2019, 5.0),
        ("insolvency", "insolvencies", "Mining", 2020, 3.0),
        ("energy", "energy_use", "Mining", 2020, 12.0),
        ("output", "output", "Mining", 2020, 4.0),
        ("output", "active_firms", "Mining", 2020, 10.0),
        ("insolvency", "insolvencies", "Mining", 2022, 1.0),
        ("energy", "energy_use", "Mining", 2022, 8.0),
        ("output", "output", "Mining", 2022, 2.0),
        ("insolvency", "insolvencies", "Retail", 2020, 2.0),
        ("energy", "energy_use", "Retail", 2020, 6.0),
        ("output", "output", "Retail", 2020, 0.0),
        ("insolvency", "insolvencies", "Retail", 2021, 4.0),
        ("energy", "energy_use", "Retail", 2021, 5.0),
        ("output", "output", "Retail", 2021, 5.0),
    ]
    crosswalked = spark.createDataFrame(rows, "source string, measure string, sector string, year int, value double")
    prices = spark.createDataFrame(
        [(y, m, m, m, m, 0.0) for y, m in [(2019, 1.0), (2020, 2.0), (2021, 3.0), (2022, 6.0)]],
        "year int, NaturalGas_min_price double, NaturalGas_max_price double, NaturalGas_mean_price double, "
        "NaturalGas_median_price double, NaturalGas_std_price_change double",
    )
    got = {
        (r.sector, r.year): (r.energy_price_shock, r.lagged_energy_intensity)
        for r in pn.sector_year_panel(crosswalked, prices).collect()
    }
    assert got == {
        ("Mining", 2020): (1.0, 2.0),
        ("Mining", 2022): (1.0, None),
        ("Retail", 2020): (1.0, None),
        ("Retail", 2021): (0.5, None),
    }


def test_correlation_p_values_match_closed_forms_and_numeric_integration(spark):
    """Three pairs follow an arc sine, four a straight line; others are integrated here."""
    cases = [(r, n) for n in (3, 4, 5, 10, 16, 41) for r in (-1.0, -0.93, -0.45, 0.0, 0.1, 0.44, 0.7, 0.999, 1.0)]
    df = spark.createDataFrame([*cases, (None, 9), (0.5, 2)], "r double, n long")
    got = {(x.r, x.n): x.p for x in df.select("r", "n", sn.correlation_p_value(F.col("r"), F.col("n")).alias("p")).collect()}
    assert got.pop((None, 9)) is None and got.pop((0.5, 2)) is None

    def tail(r, n):
        angles = np.linspace(np.arcsin(abs(r)), np.pi / 2, 200_001)
        return np.trapezoid(np.cos(angles) ** (n - 3), angles)

    for (r, n), p in got.items():
        assert p == pytest.approx(tail(r, n) / tail(0.0, n), rel=1e-6, abs=1e-15)
        if n == 4:
            assert p == pytest.approx(1 - abs(r), abs=1e-12)


def test_adjusted_p_values_follow_the_step_up_rule(spark):
    """With four pairs each, p is 1 - |r|: 0.01, 0.04, 0.04 and 0.5, and one untested row."""
    rows = [("a", "x", 4, 0.99), ("b", "x", 4, -0.96), ("c", "x", 4, 0.96), ("d", "x", 4, 0.5), ("e", "x", 2, None)]
    df = spark.createDataFrame(rows, f"sector string, fuel string, n_years long, {sn.CORR} double")
    got = {x.sector: x.adjusted_p_value for x in sn.sensitivity_significance(df).collect()}
    assert got.pop("e") is None
    assert got == pytest.approx({"a": 0.04, "b": 0.16 / 3, "c": 0.16 / 3, "d": 0.5})
