"""Company facts: the long fact table, the annual filter and the choice of one value.

All operators work on every company at once.  Choosing one fact per key is an
aggregation (``min_by`` over an ordering struct) rather than a window, so the
map-side partial aggregation shrinks competing facts before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.constants import (
    ANNUAL_FORMS,
    MAX_ANNUAL_DAYS,
    MIN_ANNUAL_DAYS,
    TAG_PRIORITY,
)
from marginlens.functions.text import cik_from_file_name, parse_int, parse_iso_date, parse_number
from marginlens.schemas import FACT_COLUMNS, FACT_FIELDS
from marginlens.sources.facts_json import explode_facts, latest_document_keys, wanted_fact_lists

# Metric names in the margin history, and the fact-table metric each comes from.
HISTORY_METRICS = (("revenue", "revenue"), ("gross_profit", "gross_profit"), ("cost_of_revenue", "cost"))


def latest_fact_lists(docs: DataFrame, tags=TAG_PRIORITY, fields=FACT_FIELDS) -> DataFrame:
    """Wanted fact lists of each company's latest document; superseded documents are never parsed."""
    keyed = docs.withColumn("cik", cik_from_file_name(F.col("file_name")))
    return wanted_fact_lists(keyed.join(latest_document_keys(docs), ["cik", "doc_id"], "left_semi"), tags, fields)


def flatten_facts(docs: DataFrame, tags=TAG_PRIORITY) -> DataFrame:
    """One row per fact of the wanted tags in each company's latest valid document."""
    return explode_facts(latest_fact_lists(docs, tags)).select(*FACT_COLUMNS)


def _annual_form(forms=ANNUAL_FORMS):
    return F.coalesce(F.col("form").isin(*forms), F.lit(False))


def _has_fields():
    return F.col("fy").isNotNull() & F.col("val").isNotNull() & F.col("filed").isNotNull()


def _annual_duration(min_days: int, max_days: int):
    return F.coalesce(F.col("duration_days").between(min_days, max_days), F.lit(False))


def annual_fact_filter(
    facts: DataFrame,
    forms=ANNUAL_FORMS,
    min_days: int = MIN_ANNUAL_DAYS,
    max_days: int = MAX_ANNUAL_DAYS,
) -> DataFrame:
    """Facts from annual forms with fy, val and filed present and an annual duration."""
    return facts.filter(_annual_form(forms) & _has_fields() & _annual_duration(min_days, max_days))


def annual_fact_rejects(
    facts: DataFrame,
    forms=ANNUAL_FORMS,
    min_days: int = MIN_ANNUAL_DAYS,
    max_days: int = MAX_ANNUAL_DAYS,
) -> DataFrame:
    """Facts the annual filter drops, counted per metric and first failing reason."""
    reason = (
        F.when(~_annual_form(forms), F.lit("form"))
        .when(~_has_fields(), F.lit("missing_field"))
        .when(~_annual_duration(min_days, max_days), F.lit("duration"))
    )
    return (
        facts.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .groupBy("metric", "reason")
        .agg(F.count(F.lit(1)).alias("n_facts"), F.count_distinct("cik").alias("n_companies"))
    )


def parsed_annual_facts(annual: DataFrame) -> DataFrame:
    """Annual facts with typed fiscal_year, value, filed and end; ``parse_ok`` flags bad rows."""
    return (
        annual.withColumn("fiscal_year", parse_int(F.col("fy")))
        .withColumn("value", parse_number(F.col("val")))
        .withColumn("filed_date", parse_iso_date(F.col("filed")))
        .withColumn("end_date", parse_iso_date(F.col("end")))
        .withColumn("start_date", parse_iso_date(F.col("start")))
        .withColumn(
            "parse_ok",
            F.col("fiscal_year").isNotNull()
            & F.col("value").isNotNull()
            & F.col("filed_date").isNotNull(),
        )
    )


def companies_with_bad_facts(parsed: DataFrame) -> DataFrame:
    """CIKs having any annual fact whose fy, val or filed does not parse."""
    return parsed.filter(~F.col("parse_ok")).select("cik").distinct()


def _only_clean_companies(grouped: DataFrame) -> DataFrame:
    """Keep aggregated rows of companies all of whose groups parse (``_ok``).

    The window runs over one company's aggregated rows (metrics times years,
    or tags times periods), never over its raw facts, so its size does not
    grow with the number of competing facts.
    """
    company_ok = F.bool_and("_ok").over(Window.partitionBy("cik"))
    return grouped.withColumn("_company_ok", company_ok).filter("_company_ok").drop("_ok", "_company_ok")


def fact_order():
    """Best first: lowest tag_rank, latest filed, latest end, smallest fact_pos."""
    return F.struct(
        F.col("tag_rank"),
        F.negative(F.unix_date("filed_date")),
        F.negative(F.coalesce(F.unix_date("end_date"), F.lit(-(2**31) + 1))),
        F.col("fact_pos"),
    )


def fact_payload(more=()):
    """What a history keeps of a chosen fact."""
    return F.struct(
        F.col("value"),
        F.col("tag"),
        F.col("form"),
        F.col("filed_date").alias("filed"),
        F.col("end_date").alias("end"),
        *more,
    )


def choose_best(parsed: DataFrame, keys=("cik", "metric", "fiscal_year"), more=()) -> DataFrame:
    """One fact per key of clean companies, and the keys' parse flag.

    Returns keys, value, tag, form, filed, end, the further fact columns named
    by ``more`` and ``_ok`` (all facts of the key parse).  The choice is one
    aggregation that combines map-side.
    """
    return (
        parsed.groupBy(*keys)
        .agg(F.min_by(fact_payload(more), fact_order()).alias("best"), F.bool_and("parse_ok").alias("_ok"))
        .select(*keys, "best.*", "_ok")
    )


def best_annual_fact(annual: DataFrame, more=()) -> DataFrame:
    """Chosen value per company, metric and fiscal year: tag priority beats recency.

    A company with any annual fact whose fy, val or filed does not parse is
    left out entirely.  ``more`` names further columns of the chosen fact.
    """
    best = _only_clean_companies(choose_best(parsed_annual_facts(annual), more=more))
    return best.filter(F.col("fiscal_year").isNotNull()).select(
        "cik",
        "metric",
        F.col("fiscal_year").cast("int").alias("fiscal_year"),
        "value",
        "tag",
        "form",
        "filed",
        "end",
        *more,
    )


def align_metrics(best: DataFrame, more=()) -> DataFrame:
    """Revenue, gross profit and cost of each company-year side by side.

    One aggregation over the long table replaces three joins onto a year spine;
    years without any fact are not filled in.  Columns named by ``more`` are
    carried along as ``<metric>_<column>``.
    """
    aggs = []
    for column, metric in HISTORY_METRICS:
        chosen = F.max(
            F.when(F.col("metric") == metric, F.struct("value", "tag", "form", "filed", *more))
        ).alias(column)
        aggs.append(chosen)
    wide = best.groupBy("cik", "fiscal_year").agg(*aggs)
    out = ["cik", "fiscal_year"]
    for column, _ in HISTORY_METRICS:
        out += [
            F.col(f"{column}.value").alias(column),
            F.col(f"{column}.tag").alias(f"{column}_tag"),
            F.col(f"{column}.form").alias(f"{column}_form"),
            F.col(f"{column}.filed").alias(f"{column}_filed"),
            *[F.col(f"{column}.{name}").alias(f"{column}_{name}") for name in more],
        ]
    return wide.select(*out)


def tag_usage_profile(annual: DataFrame, best: DataFrame) -> DataFrame:
    """Per tag and fiscal year: companies and facts using it, and how often it was chosen."""
    used = annual.withColumn("fiscal_year", parse_int(F.col("fy"))).filter(
        F.col("fiscal_year").isNotNull()
    )
    usage = used.groupBy("tag", "fiscal_year", "metric").agg(
        F.count_distinct("cik").alias("n_companies"), F.count(F.lit(1)).alias("n_facts")
    )
    chosen = best.groupBy("tag", "fiscal_year").agg(F.count(F.lit(1)).alias("n_chosen"))
    return usage.join(chosen, ["tag", "fiscal_year"], "left").select(
        "tag",
        F.col("fiscal_year").cast("int").alias("fiscal_year"),
        "metric",
        "n_companies",
        "n_facts",
        F.coalesce("n_chosen", F.lit(0)).cast("long").alias("n_chosen"),
    )


def amendment_audit(annual: DataFrame) -> DataFrame:
    """Company-years whose chosen value comes from an amendment, with the original value.

    The original is what the same choice gives once amended filings are
    removed.  Both choices are aggregations over the same parsed facts; the
    company test uses all of them.
    """
    parsed = parsed_annual_facts(annual)
    amended_form = F.coalesce(F.col("form").endswith("/A"), F.lit(False))
    keys = ["cik", "metric", "fiscal_year"]
    grouped = parsed.groupBy(*keys).agg(
        F.min_by(fact_payload(), fact_order()).alias("best"),
        F.min_by(F.col("value"), F.when(~amended_form, fact_order())).alias("original_value"),
        F.bool_and("parse_ok").alias("_ok"),
    )
    clean = _only_clean_companies(grouped).filter(
        F.col("fiscal_year").isNotNull() & F.col("best.form").endswith("/A")
    )
    return clean.select(
        "cik",
        "metric",
        F.col("fiscal_year").cast("int").alias("fiscal_year"),
        "original_value",
        F.col("best.value").alias("amended_value"),
        (F.col("best.value") - F.col("original_value")).alias("change"),
        F.col("best.filed").alias("amended_filed"),
    )


def restatement_audit(annual: DataFrame) -> DataFrame:
    """Periods a company reported with different values in different annual facts."""
    parsed = parsed_annual_facts(annual)
    order = F.struct(F.col("filed_date"), F.col("fact_pos"))
    grouped = parsed.groupBy(
        "cik", "tag", F.col("start_date").alias("period_start"), F.col("end_date").alias("period_end")
    ).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_distinct("value").alias("n_values"),
        F.min_by("value", order).alias("first_value"),
        F.max_by("value", order).alias("last_value"),
        F.bool_and("parse_ok").alias("_ok"),
    )
    return _only_clean_companies(grouped).filter(F.col("n_values") >= 2)


def tag_switch_breaks(annual: DataFrame) -> DataFrame:
    """Years in which a company's figure comes from another tag than the year before, and what the switch alone changes.

    Both tags are compared within one year: the year of the switch if the company reports under both tags in it,
    else the year before.  ``level_shift`` is the new tag's value over the old tag's, less one; it is NULL if no
    such year exists or the old tag's value is 0.  As tags are preferred by rank alone, the best fact of every
    tag also gives the chosen one, so the facts are aggregated once.
    """
    per_tag = choose_best(parsed_annual_facts(annual), keys=("cik", "metric", "fiscal_year", "tag_rank"))
    years = (
        _only_clean_companies(per_tag)
        .filter(F.col("fiscal_year").isNotNull())
        .groupBy("cik", "metric", "fiscal_year")
        .agg(
            F.min_by("tag", "tag_rank").alias("tag"),
            # One entry for each wanted tag at most.
            F.map_from_entries(F.collect_list(F.struct("tag", "value"))).alias("values"),
        )
    )
    series = Window.partitionBy("cik", "metric").orderBy("fiscal_year")
    before = F.lag(F.struct("fiscal_year", "tag", "values")).over(series)
    switched = years.withColumn("before", before).filter(
        (F.col("before.fiscal_year") == F.col("fiscal_year") - 1) & (F.col("before.tag") != F.col("tag"))
    )
    old, new = F.col("before.tag"), F.col("tag")
    shared = F.when(F.map_contains_key("values", old), F.struct("fiscal_year", "values")).when(
        F.map_contains_key("before.values", new), F.struct("before.fiscal_year", "before.values")
    )
    divisor = F.col("shared.values")[old]
    return switched.withColumn("shared", shared).select(
        "cik",
        "metric",
        F.col("fiscal_year").cast("int").alias("fiscal_year"),
        old.alias("previous_tag"),
        "tag",
        F.col("shared.fiscal_year").cast("int").alias("overlap_year"),
        (F.try_divide(F.col("shared.values")[new], F.when(divisor != 0, divisor)) - 1).alias("level_shift"),
    )
