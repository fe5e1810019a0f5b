"""DuckDB reference SQL for the insolvency-panel operators (tables registered as views)."""

from __future__ import annotations

from marginlens.operators.prices_sql import PRICE_CHANGE_CTE, PRICES_LONG_CTE

SOURCES_CTE = """
notices AS (SELECT DISTINCT ON (case_id) * FROM insolvency_cases ORDER BY case_id),
xw AS (
  SELECT DISTINCT ON (source, source_label) source, source_label, sector
  FROM label_crosswalk ORDER BY source, source_label),
mapped AS (
  SELECT n.case_id, n.company_number, n.procedure, x.sector,
         CAST(year(n.notice_date) AS INTEGER) AS year
  FROM notices n JOIN xw x ON x.source = 'insolvency' AND x.source_label = n.industry_label
  WHERE x.sector IS NOT NULL)
"""

CROSSWALKED_CTE = """
crosswalked AS (
  SELECT 'insolvency' AS source, 'insolvencies' AS measure, sector, year,
         CAST(count(DISTINCT case_id) AS DOUBLE) AS value
  FROM mapped GROUP BY sector, year
  UNION ALL
  SELECT 'energy', 'energy_use', x.sector, CAST(e.year AS INTEGER), sum(e.energy_use)
  FROM sector_energy e JOIN xw x ON x.source = 'energy' AND x.source_label = e.source_label
  WHERE x.sector IS NOT NULL GROUP BY x.sector, e.year
  UNION ALL
  SELECT 'output', 'output', x.sector, CAST(o.year AS INTEGER), sum(o.output)
  FROM sector_output o JOIN xw x ON x.source = 'output' AND x.source_label = o.source_label
  WHERE x.sector IS NOT NULL GROUP BY x.sector, o.year
  UNION ALL
  SELECT 'output', 'active_firms', x.sector, CAST(o.year AS INTEGER), CAST(sum(o.active_firms) AS DOUBLE)
  FROM sector_output o JOIN xw x ON x.source = 'output' AND x.source_label = o.source_label
  WHERE x.sector IS NOT NULL GROUP BY x.sector, o.year)
"""

PANEL_CTE = f"""
{PRICES_LONG_CTE}, {PRICE_CHANGE_CTE},
wide AS (
  SELECT sector, year,
         max(value) FILTER (WHERE measure = 'insolvencies') AS insolvencies,
         max(value) FILTER (WHERE measure = 'energy_use') AS energy_use,
         max(value) FILTER (WHERE measure = 'output') AS output,
         max(value) FILTER (WHERE measure = 'active_firms') AS active_firms
  FROM crosswalked GROUP BY sector, year),
panel AS (
  SELECT w.sector, w.year, CAST(w.insolvencies AS BIGINT) AS sector_insolvencies, w.energy_use,
         s.pct_price AS energy_price_shock, w.output, w.active_firms,
         CASE WHEN w.active_firms <> 0 THEN w.insolvencies / w.active_firms END AS insolvency_rate,
         CASE WHEN w.output <> 0 THEN w.energy_use / w.output END AS energy_intensity,
         CASE WHEN p.output <> 0 THEN p.energy_use / p.output END AS lagged_energy_intensity
  FROM wide w
  JOIN price_changes s ON s.fuel = 'NaturalGas' AND s.year = w.year
  LEFT JOIN wide p ON p.sector = w.sector AND p.year = w.year - 1
  WHERE w.insolvencies IS NOT NULL AND w.energy_use IS NOT NULL AND s.pct_price IS NOT NULL)
"""

LABEL_MAPPING_REPORT_SQL = f"""
WITH {SOURCES_CTE},
src AS (
  SELECT 'insolvency' AS source, industry_label AS source_label FROM notices
  UNION ALL SELECT 'energy', source_label FROM sector_energy
  UNION ALL SELECT 'output', source_label FROM sector_output),
checked AS (
  SELECT s.source, s.source_label,
         CASE WHEN s.source_label IS NULL THEN 'null_label'
              WHEN x.source IS NULL THEN 'no_crosswalk'
              WHEN x.sector IS NULL THEN 'null_sector' END AS reason
  FROM src s LEFT JOIN xw x ON x.source = s.source AND x.source_label = s.source_label)
SELECT source, source_label, reason, count(*) AS n_rows
FROM checked WHERE reason IS NOT NULL GROUP BY source, source_label, reason
"""

SECTOR_CROSSWALK_SQL = f"WITH {SOURCES_CTE}, {CROSSWALKED_CTE} SELECT * FROM crosswalked"

SOURCE_COVERAGE_SQL = f"""
WITH {SOURCES_CTE}, {CROSSWALKED_CTE},
per_source AS (
  SELECT source, count(DISTINCT sector) AS n_sectors, min(year) AS first_year, max(year) AS last_year
  FROM crosswalked WHERE value IS NOT NULL GROUP BY source),
overlap AS (SELECT max(first_year) AS f, min(last_year) AS l FROM per_source)
SELECT p.source, p.n_sectors, p.first_year, p.last_year,
       CASE WHEN o.f <= o.l THEN o.f END AS overlap_first,
       CASE WHEN o.f <= o.l THEN o.l END AS overlap_last
FROM per_source p, overlap o
"""

SECTOR_YEAR_PANEL_SQL = f"WITH {SOURCES_CTE}, {CROSSWALKED_CTE}, {PANEL_CTE} SELECT * FROM panel"

LAGGED_EXPOSURE_SQL = f"""
WITH {SOURCES_CTE}, {CROSSWALKED_CTE}, {PANEL_CTE}
SELECT sector, year, lagged_energy_intensity, energy_price_shock,
       energy_price_shock * lagged_energy_intensity AS shock_x_lagged_energy_intensity
FROM panel
"""

PROCEDURE_MIX_SQL = f"""
WITH {SOURCES_CTE},
counts AS (SELECT sector, year, procedure, count(*) AS n_cases FROM mapped GROUP BY sector, year, procedure)
SELECT sector, year, procedure, n_cases, n_cases / sum(n_cases) OVER (PARTITION BY sector, year) AS share
FROM counts
"""

INSOLVENCY_COUNTS_SQL = f"""
WITH {SOURCES_CTE}
SELECT sector, year, count(DISTINCT case_id) AS n_cases, count(DISTINCT company_number) AS n_companies
FROM mapped GROUP BY sector, year
"""
