"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from marginlens.operators import facts_sql as X
from marginlens.operators import history_sql as H
from marginlens.operators import panel_sql as P
from marginlens.operators import prices_sql as R
from marginlens.operators import sensitivity_sql as S
from marginlens.plans import jobs
from tests.oracle import assert_same_rows, duckdb_result

CASES = {
    "history_scan": H.HISTORY_SCAN_SQL,
    "coverage_summary": H.COVERAGE_SUMMARY_SQL,
    "margin_change_summary": H.MARGIN_CHANGE_SUMMARY_SQL,
    "long_history": H.LONG_HISTORY_SQL,
    "market_median_margin": H.MARKET_MEDIAN_MARGIN_SQL,
    "sector_median_margin": H.SECTOR_MEDIAN_MARGIN_SQL,
    "margin_yoy_change": H.MARGIN_YOY_CHANGE_SQL,
    "margin_vs_prices": H.MARGIN_VS_PRICES_SQL,
    "indexed_series": H.INDEXED_SERIES_SQL,
    "pre_post_shock": H.PRE_POST_SHOCK_SQL,
    "composition_effect": H.COMPOSITION_EFFECT_SQL,
    "exposure_baskets": H.EXPOSURE_BASKETS_SQL,
    "history_quality_report": H.HISTORY_QUALITY_REPORT_SQL,
    "sector_margin_dispersion": H.SECTOR_MARGIN_DISPERSION_SQL,
    "annual_price_stats": R.ANNUAL_PRICE_STATS_SQL,
    "fuel_quote_ingest": R.FUEL_QUOTE_INGEST_SQL,
    "prices_wide": R.PRICES_WIDE_SQL,
    "prices_long": R.PRICES_LONG_SQL,
    "price_yoy_change": R.PRICE_YOY_CHANGE_SQL,
    "daily_fuel_price": R.DAILY_FUEL_PRICE_SQL,
    "late_quote_report": R.LATE_QUOTE_REPORT_SQL,
    "duplicate_quote_report": R.DUPLICATE_QUOTE_REPORT_SQL,
    "panel_quote_gap": R.PANEL_QUOTE_GAP_SQL,
    "sector_fuel_panel": S.SECTOR_FUEL_PANEL_SQL,
    "sector_fuel_correlation": S.SECTOR_FUEL_CORRELATION_SQL,
    "level_sensitivity": S.LEVEL_SENSITIVITY_SQL,
    "price_shock_scenario": S.PRICE_SHOCK_SCENARIO_SQL,
    "multi_fuel_sensitivity": S.MULTI_FUEL_SENSITIVITY_SQL,
    "fuel_impact_summary": S.FUEL_IMPACT_SUMMARY_SQL,
    "sector_fuel_rank": S.SECTOR_FUEL_RANK_SQL,
    "sensitivity_matrix": S.SENSITIVITY_MATRIX_SQL,
    "sector_fuel_sensitivity_by_period": S.SENSITIVITY_BY_PERIOD_SQL,
    "label_mapping_report": P.LABEL_MAPPING_REPORT_SQL,
    "sector_crosswalk": P.SECTOR_CROSSWALK_SQL,
    "source_coverage": P.SOURCE_COVERAGE_SQL,
    "sector_year_panel": P.SECTOR_YEAR_PANEL_SQL,
    "lagged_exposure": P.LAGGED_EXPOSURE_SQL,
    "procedure_mix": P.PROCEDURE_MIX_SQL,
    "facts_json_scan": X.FACTS_JSON_SCAN_SQL,
    "flatten_facts": X.FLATTEN_FACTS_SQL,
    "annual_fact_filter": X.ANNUAL_FACT_FILTER_SQL,
    "annual_fact_rejects": X.ANNUAL_FACT_REJECTS_SQL,
    "best_annual_fact": X.BEST_ANNUAL_FACT_SQL,
    "align_metrics": X.ALIGN_METRICS_SQL,
    "tag_usage_profile": X.TAG_USAGE_PROFILE_SQL,
    "amendment_audit": X.AMENDMENT_AUDIT_SQL,
    "restatement_audit": X.RESTATEMENT_AUDIT_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_sf001(spark, sf001, name):
    expected = duckdb_result(sf001, CASES[name])
    assert_same_rows(getattr(jobs, name)(spark, sf001), expected)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_odd_rows(spark, odd, name):
    expected = duckdb_result(odd, CASES[name])
    assert_same_rows(getattr(jobs, name)(spark, odd), expected)
