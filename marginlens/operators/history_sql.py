"""DuckDB reference SQL for the history and margin-series operators.

Each constant is a complete query over the stored tables, registered as
views under their own names; tests compare the Spark operators with them.
"""

from __future__ import annotations

from marginlens.constants import ANALYSIS_FIRST_YEAR as FIRST
from marginlens.constants import ANALYSIS_LAST_YEAR as LAST

TYPED_HISTORY_CTE = """
history AS (
  SELECT ticker, security,
         CASE WHEN length(cik) < 10 THEN lpad(cik, 10, '0') ELSE cik END AS cik,
         sector, sub_industry, CAST(fiscal_year AS INTEGER) AS fiscal_year,
         CAST(gross_profit_margin AS DOUBLE) AS gross_profit_margin,
         CAST(gross_profit AS DOUBLE) AS gross_profit, CAST(revenue AS DOUBLE) AS revenue,
         CAST(cost_of_revenue AS DOUBLE) AS cost_of_revenue,
         gross_profit_source, revenue_source, cost_source, form, CAST(filed AS DATE) AS filed,
         source, CAST(is_current_constituent AS BOOLEAN) AS is_current_constituent
  FROM margin_history)
"""

HISTORY_SCAN_SQL = f"WITH {TYPED_HISTORY_CTE} SELECT * FROM history"

COVERAGE_SUMMARY_SQL = """
SELECT ticker, security, is_current_constituent,
       CAST(min(fiscal_year) AS INTEGER) AS first_year, CAST(max(fiscal_year) AS INTEGER) AS last_year,
       count(*) AS n_years
FROM margin_history GROUP BY ticker, security, is_current_constituent
"""

MARGIN_CHANGE_SUMMARY_SQL = f"""
WITH {TYPED_HISTORY_CTE}
SELECT cik, arg_max(ticker, fiscal_year) AS ticker,
       min(fiscal_year) AS first_year, arg_min(gross_profit_margin, fiscal_year) AS first_margin,
       max(fiscal_year) AS last_year, arg_max(gross_profit_margin, fiscal_year) AS last_margin,
       arg_max(gross_profit_margin, fiscal_year) - arg_min(gross_profit_margin, fiscal_year) AS change,
       count(*) AS n_years
FROM history WHERE gross_profit_margin IS NOT NULL GROUP BY cik
"""

LONG_HISTORY_SQL = f"""
WITH {TYPED_HISTORY_CTE},
long_companies AS (
  SELECT cik FROM history WHERE gross_profit_margin IS NOT NULL GROUP BY cik HAVING count(*) >= 15)
SELECT * FROM history WHERE cik IN (SELECT cik FROM long_companies)
"""

MARKET_MEDIAN_CTE = f"""
market AS (
  SELECT fiscal_year, median(gross_profit_margin) AS median_gpm, count(*) AS n_companies
  FROM history
  WHERE gross_profit_margin IS NOT NULL AND fiscal_year BETWEEN {FIRST} AND {LAST}
  GROUP BY fiscal_year)
"""

SECTOR_MEDIAN_CTE = f"""
sector_medians AS (
  SELECT sector, fiscal_year, median(gross_profit_margin) AS median_margin, count(*) AS n_companies
  FROM history
  WHERE gross_profit_margin IS NOT NULL AND sector IS NOT NULL
    AND fiscal_year BETWEEN {FIRST} AND {LAST}
  GROUP BY sector, fiscal_year)
"""

MARGIN_CHANGE_CTE = """
margin_changes AS (
  SELECT a.sector, a.fiscal_year, a.median_margin, a.median_margin - b.median_margin AS d_margin
  FROM sector_medians a
  LEFT JOIN sector_medians b ON a.sector = b.sector AND b.fiscal_year = a.fiscal_year - 1)
"""

MARKET_MEDIAN_MARGIN_SQL = f"WITH {TYPED_HISTORY_CTE}, {MARKET_MEDIAN_CTE} SELECT * FROM market"

SECTOR_MEDIAN_MARGIN_SQL = f"WITH {TYPED_HISTORY_CTE}, {SECTOR_MEDIAN_CTE} SELECT * FROM sector_medians"

MARGIN_YOY_CHANGE_SQL = (
    f"WITH {TYPED_HISTORY_CTE}, {SECTOR_MEDIAN_CTE}, {MARGIN_CHANGE_CTE} SELECT * FROM margin_changes"
)

MARGIN_VS_PRICES_CTE = f"""
margin_prices AS (
  SELECT m.fiscal_year AS year, m.median_gpm,
         CAST(p.CrudeOil_mean_price AS DOUBLE) AS CrudeOil_mean_price,
         CAST(p.NaturalGas_mean_price AS DOUBLE) AS NaturalGas_mean_price
  FROM market m JOIN price_panel p ON p.year = m.fiscal_year
  WHERE p.year BETWEEN {FIRST} AND {LAST})
"""

MARGIN_VS_PRICES_SQL = (
    f"WITH {TYPED_HISTORY_CTE}, {MARKET_MEDIAN_CTE}, {MARGIN_VS_PRICES_CTE} SELECT * FROM margin_prices"
)

INDEXED_SERIES_SQL = f"""
WITH {TYPED_HISTORY_CTE}, {MARKET_MEDIAN_CTE}, {MARGIN_VS_PRICES_CTE},
base AS (
  SELECT * FROM margin_prices
  WHERE year = (SELECT min(year) FROM margin_prices
                WHERE median_gpm <> 0 AND CrudeOil_mean_price <> 0 AND NaturalGas_mean_price <> 0))
SELECT m.year,
       m.median_gpm / b.median_gpm * 100 AS margin_index,
       m.CrudeOil_mean_price / b.CrudeOil_mean_price * 100 AS crude_oil_index,
       m.NaturalGas_mean_price / b.NaturalGas_mean_price * 100 AS natural_gas_index
FROM margin_prices m, base b
"""

PRE_POST_SHOCK_SQL = f"""
WITH {TYPED_HISTORY_CTE}, {SECTOR_MEDIAN_CTE}
SELECT sector,
       avg(median_margin) FILTER (WHERE fiscal_year BETWEEN 2019 AND 2021) AS pre_2019_2021,
       avg(median_margin) FILTER (WHERE fiscal_year BETWEEN 2022 AND 2024) AS post_2022_2024,
       avg(median_margin) FILTER (WHERE fiscal_year BETWEEN 2022 AND 2024)
         - avg(median_margin) FILTER (WHERE fiscal_year BETWEEN 2019 AND 2021) AS change_post_minus_pre
FROM sector_medians WHERE fiscal_year BETWEEN 2019 AND 2024 GROUP BY sector
"""

EXPOSURE_BASKETS_SQL = f"""
WITH {TYPED_HISTORY_CTE},
pooled AS (
  SELECT h.fiscal_year, b.basket, h.gross_profit_margin
  FROM history h JOIN sector_baskets b ON b.sector = h.sector
  WHERE h.gross_profit_margin IS NOT NULL AND h.fiscal_year BETWEEN {FIRST} AND {LAST})
SELECT fiscal_year,
       median(gross_profit_margin) FILTER (WHERE basket = 'High energy exposure') AS "High energy exposure",
       median(gross_profit_margin) FILTER (WHERE basket = 'Lower energy exposure') AS "Lower energy exposure",
       median(gross_profit_margin) FILTER (WHERE basket = 'Lower energy exposure')
         - median(gross_profit_margin) FILTER (WHERE basket = 'High energy exposure') AS gap_low_minus_high
FROM pooled GROUP BY fiscal_year
"""

HISTORY_QUALITY_REPORT_SQL = f"""
WITH {TYPED_HISTORY_CTE}
SELECT cik, arg_max(ticker, fiscal_year) AS ticker, min(fiscal_year) AS first_year,
       max(fiscal_year) AS last_year, count(*) AS n_years, count(gross_profit_margin) AS n_with_margin,
       count(*) FILTER (WHERE gross_profit_source = 'derived:revenue_minus_cost') AS n_derived_gross_profit,
       count(*) FILTER (WHERE gross_profit_margin IS NULL) AS n_null_margin,
       count(*) FILTER (WHERE revenue = 0) AS n_zero_revenue
FROM history GROUP BY cik
"""

SECTOR_MARGIN_DISPERSION_SQL = f"""
WITH {TYPED_HISTORY_CTE}
SELECT sector, fiscal_year,
       quantile_cont(gross_profit_margin, 0.25) AS p25_margin,
       quantile_cont(gross_profit_margin, 0.5) AS median_margin,
       quantile_cont(gross_profit_margin, 0.75) AS p75_margin,
       quantile_cont(gross_profit_margin, 0.75) - quantile_cont(gross_profit_margin, 0.25) AS iqr_margin,
       count(*) AS n_companies
FROM history
WHERE gross_profit_margin IS NOT NULL AND sector IS NOT NULL AND fiscal_year BETWEEN {FIRST} AND {LAST}
GROUP BY sector, fiscal_year
"""

COMPOSITION_EFFECT_SQL = f"""
WITH {TYPED_HISTORY_CTE}, {SECTOR_MEDIAN_CTE}, {MARGIN_CHANGE_CTE},
reported AS (
  SELECT cik, sector, fiscal_year, gross_profit_margin AS margin FROM history
  WHERE gross_profit_margin IS NOT NULL AND sector IS NOT NULL AND fiscal_year BETWEEN {FIRST} AND {LAST}),
later AS (
  SELECT sector, fiscal_year, median(margin) AS margin, count(DISTINCT cik) AS n_matched FROM reported r
  WHERE EXISTS (FROM reported p WHERE p.sector = r.sector AND p.cik = r.cik AND p.fiscal_year = r.fiscal_year - 1)
  GROUP BY sector, fiscal_year),
earlier AS (
  SELECT sector, fiscal_year + 1 AS fiscal_year, median(margin) AS margin FROM reported r
  WHERE EXISTS (FROM reported p WHERE p.sector = r.sector AND p.cik = r.cik AND p.fiscal_year = r.fiscal_year + 1)
  GROUP BY sector, fiscal_year)
SELECT c.sector, c.fiscal_year, c.d_margin, coalesce(l.n_matched, 0) AS n_matched,
       l.margin - e.margin AS matched_change, c.d_margin - (l.margin - e.margin) AS composition_effect
FROM margin_changes c LEFT JOIN later l USING (sector, fiscal_year) LEFT JOIN earlier e USING (sector, fiscal_year)
WHERE c.d_margin IS NOT NULL
"""
