"""DuckDB reference SQL for the price operators (tables registered as views)."""

from __future__ import annotations

from marginlens.constants import PANEL_FUELS, PRICE_STATISTICS

UNIQUE_QUOTES_CTE = """
unique_quotes AS (SELECT DISTINCT ON (obs_id) * FROM fuel_quotes ORDER BY obs_id),
priced AS (
  SELECT obs_id, fuel, observed_at, price, CAST(year(observed_at) AS INTEGER) AS year
  FROM unique_quotes WHERE price IS NOT NULL)
"""

ANNUAL_STATS_CTE = """
diffs AS (
  SELECT fuel, year,
         price - lag(price) OVER (PARTITION BY fuel, year ORDER BY observed_at, obs_id) AS d
  FROM priced),
volatility AS (SELECT fuel, year, count(d) AS n_diffs, stddev_samp(d) AS sd FROM diffs GROUP BY fuel, year),
annual_stats AS (
  SELECT p.fuel, p.year, min(p.price) AS min_price, max(p.price) AS max_price,
         avg(p.price) AS mean_price, median(p.price) AS median_price,
         CASE WHEN any_value(v.n_diffs) >= 2 THEN any_value(v.sd) ELSE 0.0 END AS std_price_change
  FROM priced p JOIN volatility v USING (fuel, year)
  GROUP BY p.fuel, p.year)
"""

ANNUAL_PRICE_STATS_SQL = f"WITH {UNIQUE_QUOTES_CTE}, {ANNUAL_STATS_CTE} SELECT * FROM annual_stats"

FUEL_QUOTE_INGEST_SQL = f"WITH {UNIQUE_QUOTES_CTE} SELECT * FROM unique_quotes WHERE price IS NOT NULL"

_WIDE_COLUMNS = ",\n  ".join(
    f"max(CASE WHEN fuel = '{fuel}' THEN {stat} END) AS {fuel}_{stat}"
    for fuel in PANEL_FUELS
    for stat in PRICE_STATISTICS
)
_FUEL_LIST = ", ".join(f"'{fuel}'" for fuel in PANEL_FUELS)

PRICES_WIDE_SQL = f"""
WITH {UNIQUE_QUOTES_CTE}, {ANNUAL_STATS_CTE}
SELECT year,
  {_WIDE_COLUMNS}
FROM annual_stats WHERE fuel IN ({_FUEL_LIST}) GROUP BY year
"""

PRICES_LONG_CTE = "prices_long AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT '{fuel}' AS fuel, CAST(year AS INTEGER) AS year, "
    + ", ".join(f"CAST({fuel}_{stat} AS DOUBLE) AS {stat}" for stat in PRICE_STATISTICS)
    + " FROM price_panel"
    for fuel in PANEL_FUELS
) + ")"

PRICE_CHANGE_CTE = """
price_changes AS (
  SELECT a.fuel, a.year, a.mean_price, a.mean_price - b.mean_price AS d_price,
         CASE WHEN b.mean_price <> 0 THEN a.mean_price / b.mean_price - 1 END AS pct_price
  FROM prices_long a LEFT JOIN prices_long b ON a.fuel = b.fuel AND b.year = a.year - 1)
"""

PRICES_LONG_SQL = f"WITH {PRICES_LONG_CTE} SELECT * FROM prices_long"

PRICE_YOY_CHANGE_SQL = f"WITH {PRICES_LONG_CTE}, {PRICE_CHANGE_CTE} SELECT * FROM price_changes"

DAILY_FUEL_PRICE_SQL = f"""
WITH {UNIQUE_QUOTES_CTE},
ranked AS (
  SELECT *, CAST(observed_at AS DATE) AS day,
         row_number() OVER (PARTITION BY fuel, CAST(observed_at AS DATE)
                            ORDER BY observed_at DESC, obs_id DESC) AS rn
  FROM priced)
SELECT fuel, day, count(*) AS n_quotes, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS mean_price, max(CASE WHEN rn = 1 THEN price END) AS close_price
FROM ranked GROUP BY fuel, day
"""

LATE_QUOTE_REPORT_SQL = f"""
WITH {UNIQUE_QUOTES_CTE},
delays AS (
  SELECT fuel, CAST(year(observed_at) AS INTEGER) AS year, loaded_at,
         CAST(floor(datediff('microsecond', observed_at, loaded_at) / 86400000000.0) AS INTEGER) AS delay
  FROM unique_quotes)
SELECT fuel, year, count(*) AS n_quotes, count(*) FILTER (WHERE delay >= 30) AS n_late,
       max(delay) AS max_delay_days, max(loaded_at) AS last_loaded_at
FROM delays GROUP BY fuel, year
"""

DUPLICATE_QUOTE_REPORT_SQL = """
WITH per_id AS (SELECT source, obs_id, count(*) AS n FROM fuel_quotes GROUP BY source, obs_id)
SELECT source, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       count(*) FILTER (WHERE n > 1) AS n_repeated_ids, CAST(sum(n) - count(*) AS BIGINT) AS n_extra_rows
FROM per_id GROUP BY source HAVING count(*) FILTER (WHERE n > 1) > 0
"""

PANEL_QUOTE_GAP_SQL = f"""
WITH {UNIQUE_QUOTES_CTE}, {PRICES_LONG_CTE},
quote_means AS (SELECT fuel, year, avg(price) AS quote_mean FROM priced GROUP BY fuel, year)
SELECT p.fuel, p.year, p.mean_price AS panel_mean, q.quote_mean,
       CASE WHEN p.mean_price <> 0 THEN q.quote_mean / p.mean_price - 1 END AS gap
FROM prices_long p JOIN quote_means q ON p.fuel = q.fuel AND p.year = q.year
WHERE p.mean_price IS NOT NULL
"""
