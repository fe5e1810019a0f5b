"""Declared schemas of the tables the package reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

HISTORY_COLUMNS = (
    "ticker",
    "security",
    "cik",
    "sector",
    "sub_industry",
    "fiscal_year",
    "gross_profit_margin",
    "gross_profit",
    "revenue",
    "cost_of_revenue",
    "gross_profit_source",
    "revenue_source",
    "cost_source",
    "form",
    "filed",
    "source",
    "is_current_constituent",
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("security", T.StringType()),
        T.StructField("cik", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("sub_industry", T.StringType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("gross_profit_margin", T.DoubleType()),
        T.StructField("gross_profit", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("cost_of_revenue", T.DoubleType()),
        T.StructField("gross_profit_source", T.StringType()),
        T.StructField("revenue_source", T.StringType()),
        T.StructField("cost_source", T.StringType()),
        T.StructField("form", T.StringType()),
        T.StructField("filed", T.DateType()),
        T.StructField("source", T.StringType()),
        T.StructField("is_current_constituent", T.BooleanType()),
    ]
)

CONSTITUENT_COLUMNS = ("ticker", "security", "sector", "sub_industry", "cik")

FACT_FIELDS = ("start", "end", "val", "fy", "form", "filed")
# With the number of the filing that reports the fact.
FILING_FIELDS = (*FACT_FIELDS, "accn")

FACT_COLUMNS = (
    "cik",
    "doc_id",
    "metric",
    "tag",
    "tag_rank",
    "fact_pos",
    "start",
    "end",
    "val",
    "fy",
    "form",
    "filed",
    "duration_days",
)
