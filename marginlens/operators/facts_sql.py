"""DuckDB reference SQL for the company-facts operators (tables registered as views).

DuckDB's own JSON functions stand in for the Spark parser: a document is
valid when it is one JSON object, and fact fields are read as JSON text.
"""

from __future__ import annotations

from marginlens.constants import ANNUAL_FORMS, TAG_PRIORITY

_TAGS = ",\n    ".join(f"('{metric}', '{tag}', {rank})" for metric, tag, rank in TAG_PRIORITY)
_FORMS = ", ".join(f"'{form}'" for form in ANNUAL_FORMS)
_DATE = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_INTEGER = "'[+-]?[0-9]+'"


def _iso(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, {_DATE}) THEN try_cast({col} AS DATE) END"


DOCS_CTE = r"""
docs AS (
  SELECT doc_id, nullif(regexp_extract(file_name, '^CIK([0-9]{10})\.json$', 1), '') AS cik,
         fetched_at, body,
         CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END
           AS is_valid
  FROM facts_docs)
"""

FLATTEN_CTE = f"""
{DOCS_CTE},
latest AS (
  SELECT * FROM docs WHERE cik IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cik ORDER BY fetched_at DESC, doc_id DESC) = 1),
tags(metric, tag, tag_rank) AS (VALUES
    {_TAGS}),
lists AS (
  SELECT l.cik, l.doc_id, t.metric, t.tag, t.tag_rank,
         json_extract(l.body, '$.facts."us-gaap"."' || t.tag || '".units.USD') AS arr
  FROM latest l CROSS JOIN tags t WHERE l.is_valid),
positions AS (
  SELECT *, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS i
  FROM lists WHERE json_type(arr) = 'ARRAY'),
elements AS (SELECT *, json_extract(arr, CAST(i AS INTEGER)) AS e FROM positions),
facts AS (
  SELECT cik, doc_id, metric, tag, CAST(tag_rank AS INTEGER) AS tag_rank, CAST(i AS INTEGER) AS fact_pos,
         json_extract_string(e, '$.start') AS start, json_extract_string(e, '$.end') AS "end",
         json_extract_string(e, '$.val') AS val, json_extract_string(e, '$.fy') AS fy,
         json_extract_string(e, '$.form') AS form, json_extract_string(e, '$.filed') AS filed
  FROM elements),
flat AS (
  SELECT *, CAST(datediff('day', {_iso('start')}, {_iso('"end"')}) AS INTEGER) AS duration_days
  FROM facts),
annual AS (
  SELECT * FROM flat
  WHERE form IN ({_FORMS}) AND fy IS NOT NULL AND val IS NOT NULL AND filed IS NOT NULL
    AND duration_days BETWEEN 300 AND 380)
"""

BEST_CTE = f"""
parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(fy, {_INTEGER}) THEN try_cast(fy AS INTEGER) END AS fiscal_year,
         CASE WHEN regexp_full_match(val, {_NUMBER}) THEN try_cast(val AS DOUBLE) END AS value,
         {_iso('filed')} AS filed_date, {_iso('"end"')} AS end_date, {_iso('start')} AS start_date
  FROM annual),
bad AS (SELECT DISTINCT cik FROM parsed WHERE fiscal_year IS NULL OR value IS NULL OR filed_date IS NULL),
usable AS (SELECT * FROM parsed WHERE cik NOT IN (SELECT cik FROM bad)),
best AS (
  SELECT cik, metric, fiscal_year, value, tag, form, filed_date AS filed, end_date AS "end"
  FROM usable
  QUALIFY row_number() OVER (PARTITION BY cik, metric, fiscal_year
                             ORDER BY tag_rank, filed_date DESC, end_date DESC, fact_pos) = 1)
"""

FACTS_JSON_SCAN_SQL = f"""
WITH {DOCS_CTE}
SELECT doc_id, cik, fetched_at, is_valid,
       CASE WHEN is_valid THEN json_extract_string(body, '$.entityName') END AS entity_name,
       CASE WHEN is_valid AND json_type(body, '$.facts') = 'OBJECT'
            THEN CAST(len(json_keys(body, '$.facts')) AS INTEGER) END AS n_taxonomies
FROM docs
"""

FLATTEN_FACTS_SQL = f"WITH {FLATTEN_CTE} SELECT * FROM flat"

ANNUAL_FACT_FILTER_SQL = f"WITH {FLATTEN_CTE} SELECT * FROM annual"

ANNUAL_FACT_REJECTS_SQL = f"""
WITH {FLATTEN_CTE},
reasons AS (
  SELECT cik, metric,
         CASE WHEN form IS NULL OR form NOT IN ({_FORMS}) THEN 'form'
              WHEN fy IS NULL OR val IS NULL OR filed IS NULL THEN 'missing_field'
              WHEN duration_days IS NULL OR duration_days NOT BETWEEN 300 AND 380 THEN 'duration'
         END AS reason
  FROM flat)
SELECT metric, reason, count(*) AS n_facts, count(DISTINCT cik) AS n_companies
FROM reasons WHERE reason IS NOT NULL GROUP BY metric, reason
"""

BEST_ANNUAL_FACT_SQL = f"WITH {FLATTEN_CTE}, {BEST_CTE} SELECT * FROM best"

_ALIGN = ",\n         ".join(
    f"max(value) FILTER (WHERE metric = '{m}') AS {c}, max(tag) FILTER (WHERE metric = '{m}') AS {c}_tag, "
    f"max(form) FILTER (WHERE metric = '{m}') AS {c}_form, max(filed) FILTER (WHERE metric = '{m}') AS {c}_filed"
    for c, m in (("revenue", "revenue"), ("gross_profit", "gross_profit"), ("cost_of_revenue", "cost"))
)

ALIGN_METRICS_SQL = f"""
WITH {FLATTEN_CTE}, {BEST_CTE}
SELECT cik, fiscal_year,
         {_ALIGN}
FROM best GROUP BY cik, fiscal_year
"""

TAG_USAGE_PROFILE_SQL = f"""
WITH {FLATTEN_CTE}, {BEST_CTE},
used AS (
  SELECT *, CASE WHEN regexp_full_match(fy, {_INTEGER}) THEN try_cast(fy AS INTEGER) END AS year
  FROM annual),
usage AS (
  SELECT tag, year AS fiscal_year, metric, count(DISTINCT cik) AS n_companies, count(*) AS n_facts
  FROM used WHERE year IS NOT NULL GROUP BY tag, year, metric),
chosen AS (SELECT tag, fiscal_year, count(*) AS n_chosen FROM best GROUP BY tag, fiscal_year)
SELECT u.tag, u.fiscal_year, u.metric, u.n_companies, u.n_facts, coalesce(c.n_chosen, 0) AS n_chosen
FROM usage u LEFT JOIN chosen c ON c.tag = u.tag AND c.fiscal_year = u.fiscal_year
"""

AMENDMENT_AUDIT_SQL = f"""
WITH {FLATTEN_CTE}, {BEST_CTE},
originals AS (
  SELECT cik, metric, fiscal_year, value AS original_value
  FROM usable WHERE NOT suffix(form, '/A')
  QUALIFY row_number() OVER (PARTITION BY cik, metric, fiscal_year
                             ORDER BY tag_rank, filed_date DESC, end_date DESC, fact_pos) = 1)
SELECT b.cik, b.metric, b.fiscal_year, o.original_value, b.value AS amended_value,
       b.value - o.original_value AS change, b.filed AS amended_filed
FROM best b LEFT JOIN originals o USING (cik, metric, fiscal_year)
WHERE suffix(b.form, '/A')
"""

RESTATEMENT_AUDIT_SQL = f"""
WITH {FLATTEN_CTE}, {BEST_CTE}
SELECT cik, tag, start_date AS period_start, end_date AS period_end, count(*) AS n_reports,
       count(DISTINCT value) AS n_values,
       first(value ORDER BY filed_date, fact_pos) AS first_value,
       last(value ORDER BY filed_date, fact_pos) AS last_value
FROM usable GROUP BY cik, tag, start_date, end_date HAVING count(DISTINCT value) >= 2
"""
