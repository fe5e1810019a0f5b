"""Margins as they were known on a day, and what leaving out departed companies hides.

A fact counts from the day it was filed.  For each company and fiscal year the margin that the facts
filed so far give is computed once per filing day, as a period of days on which it held; a snapshot then
only looks up the periods that cover its day, however many snapshots there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.operators.constituents import snapshots
from marginlens.operators.facts import HISTORY_METRICS, fact_order, fact_payload, parsed_annual_facts
from marginlens.operators.margins import margins_from_aligned


def margin_periods(annual: DataFrame) -> DataFrame:
    """The known margin of each company-year over time: cik, fiscal_year, gross_profit_margin, from_day, to_day.

    ``annual`` are annual facts (see ``annual_fact_filter``).  Days are counted from 1970-01-01; a margin holds
    from ``from_day`` until the day before ``to_day``, or until now where that is NULL.  Periods without a margin
    are left out, and so are companies with any annual fact that does not parse.  All windows run within one
    company, whose facts come from one document.
    """
    company = Window.partitionBy("cik")
    parsed = parsed_annual_facts(annual).withColumn("company_ok", F.bool_and("parse_ok").over(company)).filter("company_ok")
    year = Window.partitionBy("cik", "fiscal_year").orderBy("from_day")
    so_far = year.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    best = {
        column: F.min(F.when(F.col("metric") == metric, F.struct(fact_order().alias("rank"), fact_payload().alias("fact")))).over(so_far)["fact"]
        for column, metric in HISTORY_METRICS
    }
    known = parsed.withColumn("from_day", F.unix_date("filed_date")).select(
        "cik", "fiscal_year", "from_day", F.min("from_day").over(year.rangeBetween(1, Window.unboundedFollowing)).alias("to_day"),
        *[chosen.alias(column) for column, chosen in best.items()],
    )
    aligned = known.select(
        "cik", "fiscal_year", "from_day", "to_day",
        *[F.col(column)[source].alias(column + suffix) for column in best for source, suffix in (("value", ""), ("tag", "_tag"), ("form", "_form"), ("filed", "_filed"))],
    )
    margins = margins_from_aligned(aligned).select("cik", F.col("fiscal_year").cast("int").alias("fiscal_year"), "gross_profit_margin", "from_day", "to_day")
    return margins.filter("gross_profit_margin is not null").distinct()


def point_in_time_margins(listed: DataFrame, annual: DataFrame) -> DataFrame:
    """Each listed company's newest margin that was public on the day of the snapshot.

    ``listed`` has one row per snapshot and company (see ``snapshot_companies``), ``annual`` the annual facts of
    their latest documents.  The fiscal year is the greatest one with a margin on that day; both are NULL
    when there is none.
    """
    listed = listed.withColumn("day", F.unix_date(F.to_date("fetched_at")))
    held = (F.col("from_day") <= F.col("day")) & (F.col("to_day").isNull() | (F.col("day") < F.col("to_day")))
    newest = (
        listed.select("cik", "day").distinct().join(margin_periods(annual), "cik").filter(held)
        .groupBy("cik", "day").agg(F.max("fiscal_year").alias("fiscal_year"), F.max_by("gross_profit_margin", "fiscal_year").alias("gross_profit_margin"))
    )
    return listed.join(newest, ["cik", "day"], "left").select("page_id", "url", "fetched_at", "cik", "ticker", "sector", "fiscal_year", "gross_profit_margin")


def survivorship_gap(margins: DataFrame, tables: DataFrame) -> DataFrame:
    """Median margin of all companies of a snapshot, and of those that the newest snapshot still lists.

    ``margins`` come from ``point_in_time_margins`` and ``tables`` are the valid pages behind them.  A group holds
    one page's companies, so its exact median is a plain aggregate.
    """
    latest = snapshots(tables).filter("is_last").select("page_id")
    survivors = margins.join(latest, "page_id", "left_semi").select("url", "cik").withColumn("survives", F.lit(True))
    known = margins.filter("gross_profit_margin is not null").join(survivors, ["url", "cik"], "left")
    margin = F.col("gross_profit_margin")
    return (
        known.groupBy("page_id", "url", "fetched_at")
        .agg(
            F.count("*").alias("n_listed"),
            F.count("survives").alias("n_survivors"),
            F.median(margin).alias("median_listed"),
            F.median(F.when(F.col("survives"), margin)).alias("median_survivors"),
        )
        .withColumn("gap", F.col("median_survivors") - F.col("median_listed"))
    )
