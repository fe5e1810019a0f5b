"""The company-year gross-margin history rebuilt from company facts.

One lazy plan covers all companies: latest document per company, wanted
facts, annual filter, best fact per metric and year, alignment, derived gross
profit and margin, and the constituent attributes.  A company whose document
is missing, broken or carries an unparseable annual fact simply yields no rows;
the status table says why, so one bad company never stops the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.constants import DERIVED_GROSS_PROFIT, HISTORY_SOURCE
from marginlens.operators.facts import (
    align_metrics,
    annual_fact_filter,
    best_annual_fact,
    companies_with_bad_facts,
    latest_fact_lists,
    parsed_annual_facts,
)
from marginlens.functions.text import cik_from_file_name
from marginlens.schemas import FACT_COLUMNS, FACT_FIELDS, HISTORY_COLUMNS
from marginlens.sources.facts_json import explode_facts


def margins_from_aligned(aligned: DataFrame) -> DataFrame:
    """Derived gross profit, margin and filing provenance of aligned company-years."""
    reported = F.col("gross_profit").isNotNull()
    derivable = F.col("revenue").isNotNull() & F.col("cost_of_revenue").isNotNull()
    gross_profit = F.when(reported, F.col("gross_profit")).when(
        derivable, F.col("revenue") - F.col("cost_of_revenue")
    )
    gp_source = F.when(reported, F.col("gross_profit_tag")).when(
        derivable, F.lit(DERIVED_GROSS_PROFIT)
    )
    has_gp_fact = F.col("gross_profit_form").isNotNull()
    has_rev_fact = F.col("revenue_form").isNotNull()
    form = (
        F.when(has_gp_fact, F.col("gross_profit_form"))
        .when(has_rev_fact, F.col("revenue_form"))
        .otherwise(F.col("cost_of_revenue_form"))
    )
    filed = (
        F.when(has_gp_fact, F.col("gross_profit_filed"))
        .when(has_rev_fact, F.col("revenue_filed"))
        .otherwise(F.col("cost_of_revenue_filed"))
    )
    with_gp = aligned.withColumns({"gross_profit": gross_profit, "gross_profit_source": gp_source})
    return with_gp.withColumns(
        {
            "gross_profit_margin": F.try_divide(
                F.col("gross_profit"), F.when(F.col("revenue") != 0, F.col("revenue"))
            ),
            "revenue_source": F.col("revenue_tag"),
            "cost_source": F.col("cost_of_revenue_tag"),
            "form": form,
            "filed": filed,
        }
    )


def attach_company(margins: DataFrame, constituents: DataFrame) -> DataFrame:
    """Adds constituent attributes, the source label and a true current flag; 17 columns."""
    joined = margins.join(
        constituents.select("cik", "ticker", "security", "sector", "sub_industry"), "cik"
    )
    return joined.withColumns(
        {
            "source": F.lit(HISTORY_SOURCE),
            "is_current_constituent": F.lit(True),
            "fiscal_year": F.col("fiscal_year").cast("int"),
        }
    ).select(*HISTORY_COLUMNS)


def history_from_facts(constituents: DataFrame, facts: DataFrame) -> DataFrame:
    """History rows of the constituents from a long fact table (see ``flatten_facts``)."""
    annual = annual_fact_filter(facts)
    aligned = align_metrics(best_annual_fact(annual))
    return attach_company(margins_from_aligned(aligned), constituents)


def constituent_fact_lists(constituents: DataFrame, docs: DataFrame, fields=FACT_FIELDS) -> DataFrame:
    """Latest-document fact lists of current constituents; no other document is parsed."""
    keyed = docs.withColumn("cik", cik_from_file_name(F.col("file_name")))
    return latest_fact_lists(keyed.join(constituents.select("cik"), "cik", "left_semi"), fields=fields)


def build_margin_history(constituents: DataFrame, docs: DataFrame) -> DataFrame:
    """Company-year gross-margin history of all constituents from their latest documents."""
    facts = explode_facts(constituent_fact_lists(constituents, docs)).select(*FACT_COLUMNS)
    return history_from_facts(constituents, facts)


def company_load_status(
    constituents: DataFrame, fact_lists: DataFrame, facts: DataFrame, history: DataFrame
) -> DataFrame:
    """Per constituent: ``ok``, ``no_document``, ``error`` or ``no_facts``, and its row count.

    ``fact_lists`` are the latest-document lists (with ``is_valid``), ``facts``
    the long fact table built from them and ``history`` the rebuilt rows.
    """
    docs = fact_lists.select("cik", F.col("is_valid").alias("doc_valid"))
    bad = companies_with_bad_facts(parsed_annual_facts(annual_fact_filter(facts))).withColumn(
        "has_bad_fact", F.lit(True)
    )
    rows = history.groupBy("cik").agg(F.count(F.lit(1)).alias("n_history"))
    joined = (
        constituents.select("cik", "ticker")
        .join(docs, "cik", "left")
        .join(bad, "cik", "left")
        .join(rows, "cik", "left")
    )
    status = (
        F.when(F.col("doc_valid").isNull(), F.lit("no_document"))
        .when(~F.col("doc_valid") | F.coalesce(F.col("has_bad_fact"), F.lit(False)), F.lit("error"))
        .when(F.coalesce(F.col("n_history"), F.lit(0)) == 0, F.lit("no_facts"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "cik",
        "ticker",
        status.alias("status"),
        F.when(status == "ok", F.col("n_history")).otherwise(F.lit(0)).cast("long").alias("n_rows"),
    )
