"""DuckDB reference SQL for the sensitivity operators (tables registered as views)."""

from __future__ import annotations

from marginlens.constants import ANALYSIS_FIRST_YEAR as FIRST
from marginlens.constants import ANALYSIS_LAST_YEAR as LAST
from marginlens.constants import PANEL_FUELS
from marginlens.operators.history_sql import MARGIN_CHANGE_CTE, SECTOR_MEDIAN_CTE, TYPED_HISTORY_CTE
from marginlens.operators.prices_sql import PRICE_CHANGE_CTE, PRICES_LONG_CTE

_FUEL_LIST = ", ".join(f"'{fuel}'" for fuel in PANEL_FUELS)

SECTOR_FUEL_PANEL_CTE = f"""
{TYPED_HISTORY_CTE}, {SECTOR_MEDIAN_CTE}, {MARGIN_CHANGE_CTE}, {PRICES_LONG_CTE}, {PRICE_CHANGE_CTE},
sector_fuel AS (
  SELECT m.sector, p.fuel, p.year, m.d_margin, p.d_price, p.pct_price
  FROM margin_changes m JOIN price_changes p ON p.year = m.fiscal_year
  WHERE p.fuel IN ({_FUEL_LIST}) AND p.year BETWEEN {FIRST} AND {LAST}
    AND m.d_margin IS NOT NULL AND p.d_price IS NOT NULL)
"""

_CORR = (
    "regr_sxy(d_margin, d_price) / nullif(sqrt(regr_sxx(d_margin, d_price) * regr_syy(d_margin, d_price)), 0)"
)
_LEVEL_SLOPE = "regr_sxy(d_margin, d_price) / nullif(regr_sxx(d_margin, d_price), 0)"
_PCT_SLOPE = "regr_sxy(d_margin, pct_price) / nullif(regr_sxx(d_margin, pct_price), 0)"

MULTI_FUEL_CTE = f"""
multi AS (
  SELECT sector, fuel, count(*) AS n_years,
         {_CORR} AS corr_margin_change_vs_price_change,
         0.1 * {_PCT_SLOPE} AS estimated_margin_change_for_plus10pct_price
  FROM sector_fuel GROUP BY sector, fuel)
"""

SECTOR_FUEL_PANEL_SQL = f"WITH {SECTOR_FUEL_PANEL_CTE} SELECT * FROM sector_fuel"

SECTOR_FUEL_CORRELATION_SQL = f"""
WITH {SECTOR_FUEL_PANEL_CTE}
SELECT sector, fuel, count(*) AS n_years, {_CORR} AS corr_margin_change_vs_price_change
FROM sector_fuel GROUP BY sector, fuel
"""

LEVEL_SENSITIVITY_SQL = f"""
WITH {SECTOR_FUEL_PANEL_CTE}
SELECT sector, fuel, count(*) AS n_years,
       {_LEVEL_SLOPE} AS slope_margin_change_per_unit_price_change,
       {_CORR} AS corr_margin_change_vs_price_change
FROM sector_fuel WHERE fuel IN ('CrudeOil', 'NaturalGas', 'Electricity') GROUP BY sector, fuel
"""

PRICE_SHOCK_SCENARIO_SQL = f"""
WITH {SECTOR_FUEL_PANEL_CTE}
SELECT sector, count(*) AS n_years,
       {_PCT_SLOPE} AS margin_change_per_100pct_natgas_change,
       {_PCT_SLOPE} * 0.1 AS estimated_margin_change_for_plus10pct_natgas
FROM sector_fuel WHERE fuel = 'NaturalGas' AND pct_price IS NOT NULL GROUP BY sector
"""

MULTI_FUEL_SENSITIVITY_SQL = f"WITH {SECTOR_FUEL_PANEL_CTE}, {MULTI_FUEL_CTE} SELECT * FROM multi"

FUEL_IMPACT_SUMMARY_SQL = f"""
WITH {SECTOR_FUEL_PANEL_CTE}, {MULTI_FUEL_CTE}
SELECT fuel, avg(corr_margin_change_vs_price_change) AS avg_corr,
       avg(estimated_margin_change_for_plus10pct_price) AS avg_plus10pct_effect
FROM multi GROUP BY fuel
"""

SECTOR_FUEL_RANK_SQL = f"""
WITH {SECTOR_FUEL_PANEL_CTE}, {MULTI_FUEL_CTE},
ranked AS (
  SELECT sector, estimated_margin_change_for_plus10pct_price AS effect,
         rank() OVER (PARTITION BY fuel ORDER BY estimated_margin_change_for_plus10pct_price)
           + (count(*) OVER (PARTITION BY fuel, estimated_margin_change_for_plus10pct_price) - 1) / 2.0 AS r
  FROM multi WHERE estimated_margin_change_for_plus10pct_price IS NOT NULL)
SELECT sector, avg(r) AS avg_rank, avg(effect) AS avg_scenario_effect FROM ranked GROUP BY sector
"""

_MATRIX_COLUMNS = ",\n  ".join(
    f"max(CASE WHEN fuel = '{fuel}' THEN estimated_margin_change_for_plus10pct_price END) AS {fuel}"
    for fuel in PANEL_FUELS
)

SENSITIVITY_MATRIX_SQL = f"""
WITH {SECTOR_FUEL_PANEL_CTE}, {MULTI_FUEL_CTE}
SELECT sector,
  {_MATRIX_COLUMNS}
FROM multi GROUP BY sector
"""

SENSITIVITY_BY_PERIOD_SQL = f"""
WITH {SECTOR_FUEL_PANEL_CTE},
periods(period, first_year, last_year) AS (VALUES ('pre', 2010, 2021), ('post', 2022, 2025))
SELECT p.period, s.sector, s.fuel, count(*) AS n_years,
       {_CORR} AS corr_margin_change_vs_price_change,
       0.1 * {_PCT_SLOPE} AS estimated_margin_change_for_plus10pct_price
FROM sector_fuel s JOIN periods p ON s.year BETWEEN p.first_year AND p.last_year
GROUP BY p.period, s.sector, s.fuel
"""
