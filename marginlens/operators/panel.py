"""Sector-year insolvency panel: label mapping, measures, exposure and fixed effects.

Three sources label sectors differently.  A fixed crosswalk maps each
(source, label) to a coarse sector; labels that are NULL, absent from the
crosswalk or mapped to a NULL sector are reported and left out.  Joins
against the crosswalk carry no broadcast hint; adaptive execution broadcasts
it once its measured size is under the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginlens.constants import ENERGY_SOURCE, INSOLVENCY_SOURCE, OUTPUT_SOURCE
from marginlens.operators.fixed_effects import fit_fixed_effects, no_fit
from marginlens.operators.prices import price_yoy_change, prices_long


def _crosswalk(crosswalk: DataFrame) -> DataFrame:
    # No broadcast hint: the crosswalk grows with the labels of every source,
    # so adaptive execution broadcasts it only once its measured size is under
    # the threshold and shuffles on (source, source_label) otherwise.
    return crosswalk.select("source", "source_label", "sector").dropDuplicates(["source", "source_label"])


def insolvency_notices(cases: DataFrame) -> DataFrame:
    """One row per case_id with the year of its notice date (copies share a case_id)."""
    return cases.select(
        "case_id", "company_number", "industry_label", "procedure", "notice_date"
    ).distinct().select(
        F.lit(INSOLVENCY_SOURCE).alias("source"),
        F.col("industry_label").alias("source_label"),
        F.year("notice_date").cast("int").alias("year"),
        "case_id",
        "company_number",
        "procedure",
    )


def labelled_sources(cases: DataFrame, energy: DataFrame, output: DataFrame) -> DataFrame:
    """All source rows as (source, source_label) with their rows counted once each."""
    return (
        insolvency_notices(cases)
        .select("source", "source_label")
        .unionByName(energy.select(F.lit(ENERGY_SOURCE).alias("source"), "source_label"))
        .unionByName(output.select(F.lit(OUTPUT_SOURCE).alias("source"), "source_label"))
    )


def label_mapping_report(
    cases: DataFrame, energy: DataFrame, output: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Source labels that do not map cleanly, with the reason and the rows they carry."""
    counts = labelled_sources(cases, energy, output).groupBy("source", "source_label").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    xw = _crosswalk(crosswalk).withColumn("_matched", F.lit(True))
    joined = counts.join(xw, ["source", "source_label"], "left")
    reason = (
        F.when(F.col("source_label").isNull(), F.lit("null_label"))
        .when(F.col("_matched").isNull(), F.lit("no_crosswalk"))
        .when(F.col("sector").isNull(), F.lit("null_sector"))
    )
    return (
        joined.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("source", "source_label", "reason", "n_rows")
    )


def mapped_notices(cases: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Insolvency notices (one per case_id) with their coarse sector; unmapped ones dropped."""
    return (
        insolvency_notices(cases)
        .join(_crosswalk(crosswalk), ["source", "source_label"])
        .filter(F.col("sector").isNotNull())
    )


def sector_crosswalk(
    cases: DataFrame, energy: DataFrame, output: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Each source's measures summed onto the coarse sectors per year."""
    xw = _crosswalk(crosswalk)
    insolvencies = (
        mapped_notices(cases, crosswalk)
        .groupBy("source", "sector", "year")
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
        .withColumn("measure", F.lit("insolvencies"))
    )
    energy_rows = (
        energy.withColumn("source", F.lit(ENERGY_SOURCE))
        .join(xw, ["source", "source_label"])
        .filter(F.col("sector").isNotNull())
        .groupBy("source", "sector", "year")
        .agg(F.sum("energy_use").alias("value"))
        .withColumn("measure", F.lit("energy_use"))
    )
    output_mapped = (
        output.withColumn("source", F.lit(OUTPUT_SOURCE))
        .join(xw, ["source", "source_label"])
        .filter(F.col("sector").isNotNull())
        .groupBy("source", "sector", "year")
        .agg(
            F.sum("output").alias("output"),
            F.sum("active_firms").cast("double").alias("active_firms"),
        )
    )
    output_rows = output_mapped.select(
        "source",
        "sector",
        "year",
        F.inline(
            F.array(
                F.struct(F.lit("output").alias("measure"), F.col("output").alias("value")),
                F.struct(F.lit("active_firms").alias("measure"), F.col("active_firms").alias("value")),
            )
        ),
    )
    cols = ["source", "measure", "sector", F.col("year").cast("int").alias("year"), "value"]
    return (
        insolvencies.select(*cols)
        .unionByName(energy_rows.select(*cols))
        .unionByName(output_rows.select(*cols))
    )


def source_coverage(crosswalked: DataFrame) -> DataFrame:
    """Sector count and year range per source, and the window all sources share.

    The final window runs over one row per source.
    """
    per_source = (
        crosswalked.filter(F.col("value").isNotNull())
        .groupBy("source")
        .agg(
            F.count_distinct("sector").alias("n_sectors"),
            F.min("year").cast("int").alias("first_year"),
            F.max("year").cast("int").alias("last_year"),
        )
    )
    everything = Window.partitionBy()
    overlap_first = F.max("first_year").over(everything)
    overlap_last = F.min("last_year").over(everything)
    shared = overlap_first <= overlap_last
    return per_source.select(
        "source",
        "n_sectors",
        "first_year",
        "last_year",
        F.when(shared, overlap_first).alias("overlap_first"),
        F.when(shared, overlap_last).alias("overlap_last"),
    )


def _ratio(numerator, denominator):
    return F.try_divide(numerator, F.when(denominator != 0, denominator))


def energy_price_shock(price_panel: DataFrame, fuel: str = "NaturalGas") -> DataFrame:
    """Fractional change in the fuel's annual mean price: year, energy_price_shock."""
    changes = price_yoy_change(prices_long(price_panel, (fuel,)))
    return changes.select("year", F.col("pct_price").alias("energy_price_shock"))


def sector_year_panel(crosswalked: DataFrame, price_panel: DataFrame, fuel: str = "NaturalGas") -> DataFrame:
    """Insolvencies, energy use, output, firms and the price shock per sector and year."""
    measures = ["insolvencies", "energy_use", "output", "active_firms"]
    wide = (
        crosswalked.groupBy("sector", "year")
        .pivot("measure", measures)
        .agg(F.first("value"))
    )
    # The previous calendar year's intensity comes from a one-year range frame
    # over the aggregated sector-year rows (bounded by sectors times years), so
    # the source aggregation runs once instead of once per side of a self-join.
    previous_year = Window.partitionBy("sector").orderBy("year").rangeBetween(-1, -1)
    with_lag = wide.withColumn(
        "lagged_energy_intensity",
        F.max(_ratio(F.col("energy_use"), F.col("output"))).over(previous_year),
    )
    shock = energy_price_shock(price_panel, fuel)
    rows = (
        with_lag.filter(F.col("insolvencies").isNotNull() & F.col("energy_use").isNotNull())
        .join(shock, "year")
        .filter(F.col("energy_price_shock").isNotNull())
    )
    return rows.select(
        "sector",
        F.col("year").cast("int"),
        F.col("insolvencies").cast("long").alias("sector_insolvencies"),
        "energy_use",
        "energy_price_shock",
        "output",
        F.col("active_firms").cast("double").alias("active_firms"),
        _ratio(F.col("insolvencies"), F.col("active_firms")).alias("insolvency_rate"),
        _ratio(F.col("energy_use"), F.col("output")).alias("energy_intensity"),
        "lagged_energy_intensity",
    )


def lagged_exposure(panel: DataFrame, keep=()) -> DataFrame:
    """Lagged energy intensity and its interaction with the price shock.

    ``keep`` names further panel columns to carry along (for example the outcome).
    """
    return panel.select(
        "sector",
        "year",
        *keep,
        "lagged_energy_intensity",
        "energy_price_shock",
        (F.col("energy_price_shock") * F.col("lagged_energy_intensity")).alias(
            "shock_x_lagged_energy_intensity"
        ),
    )


def procedure_mix(notices: DataFrame) -> DataFrame:
    """Share of each procedure among a sector-year's mapped notices."""
    counts = notices.groupBy("sector", "year", "procedure").agg(F.count(F.lit(1)).alias("n_cases"))
    total = F.sum("n_cases").over(Window.partitionBy("sector", "year"))
    return counts.select(
        "sector", F.col("year").cast("int"), "procedure", "n_cases", (F.col("n_cases") / total).alias("share")
    )


FE_TERMS = ("lagged_energy_intensity", "shock_x_lagged_energy_intensity")
_COEF_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("n_obs", T.LongType()),
        T.StructField("n_sectors", T.LongType()),
        T.StructField("n_years", T.LongType()),
    ]
)


def two_way_fixed_effects(
    spark: SparkSession, exposure: DataFrame, outcome: str = "sector_insolvencies", terms=FE_TERMS, entity: str = "sector", time: str = "year"
) -> DataFrame:
    """OLS coefficients of the exposure terms with fixed effects for entity and time (see ``fit_fixed_effects``)."""
    fit = fit_fixed_effects(exposure, outcome, terms, entity, time).get(0) or no_fit(terms)
    return spark.createDataFrame([(t, fit.coefficients[t], fit.n_obs, fit.n_entities, fit.n_times) for t in terms], _COEF_SCHEMA)


RESPONSE_SCHEMA = "horizon int, coefficient double, std_error double, n_obs long"


def insolvency_response_path(
    spark: SparkSession, exposure: DataFrame, panel: DataFrame, horizons=range(-2, 4), terms=FE_TERMS, of: str = FE_TERMS[1]
) -> DataFrame:
    """Response of insolvencies in the years around a price shock, by how energy-intensive a sector is.

    For each horizon h the outcome is the sector's insolvencies h years later (earlier, for the placebo horizons
    below zero).  Returns the coefficient of the interaction with its standard error clustered by sector; both
    are NULL unless all terms are identified and there are more rows than parameters.
    """
    later = panel.select("sector", F.col("year").alias("at"), "sector_insolvencies")
    rows = exposure.select("sector", "year", *terms, F.explode(F.array(*map(F.lit, horizons))).alias("horizon"))
    rows = rows.withColumn("at", F.col("year") + F.col("horizon")).join(later, ["sector", "at"])
    fits, out = fit_fixed_effects(rows, "sector_insolvencies", terms, "sector", "year", by="horizon"), []
    for h in horizons:
        fit = fits.get(h) or no_fit(terms)
        known = None not in fit.coefficients.values() and fit.n_obs > fit.n_parameters
        out.append((h, fit.coefficients[of] if known else None, fit.std_errors[of] if known else None, fit.n_obs))
    return spark.createDataFrame(out, RESPONSE_SCHEMA)


MARGIN_TERMS = ("high_x_shock", "high_x_lagged_shock")
MARGIN_SCHEMA = "term string, coefficient double, std_error double, n_obs long, n_companies long, n_years long"


def company_margin_regression(
    spark: SparkSession, history: DataFrame, baskets: DataFrame, price_panel: DataFrame, fuel: str = "NaturalGas", high: str = "High energy exposure"
) -> DataFrame:
    """How much more margins fall in energy-exposed companies when a fuel's price rises, and a year later.

    Company margins are fitted on the price change of the year and of the year before, both counted for
    companies of the basket ``high`` only, with company and year effects; standard errors are clustered by
    company.  Without both terms identified all results are NULL.
    """
    shock = energy_price_shock(price_panel, fuel).filter("energy_price_shock is not null")
    exposed = F.when(F.col("basket") == high, 1.0).otherwise(0.0)
    rows = (
        history.filter("gross_profit_margin is not null").join(baskets.select("sector", "basket"), "sector")
        .join(shock.select(F.col("year").alias("fiscal_year"), F.col("energy_price_shock").alias("now")), "fiscal_year")
        .join(shock.select((F.col("year") + 1).alias("fiscal_year"), F.col("energy_price_shock").alias("before")), "fiscal_year")
        .select("cik", "fiscal_year", "gross_profit_margin", (exposed * F.col("now")).alias(MARGIN_TERMS[0]), (exposed * F.col("before")).alias(MARGIN_TERMS[1]))
    )
    fit = fit_fixed_effects(rows, "gross_profit_margin", MARGIN_TERMS, "cik", "fiscal_year").get(0) or no_fit(MARGIN_TERMS)
    if None in fit.coefficients.values():
        fit.coefficients = fit.std_errors = dict.fromkeys(MARGIN_TERMS)
    return spark.createDataFrame([(t, fit.coefficients[t], fit.std_errors[t], fit.n_obs, fit.n_entities, fit.n_times) for t in MARGIN_TERMS], MARGIN_SCHEMA)
