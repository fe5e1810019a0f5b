"""Market and sector margin series built from the company-year history.

Medians and quartiles are exact and split large groups over many tasks;
``approx_sector_median_margin`` is the variant that reads the history once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.constants import ANALYSIS_FIRST_YEAR, ANALYSIS_LAST_YEAR
from marginlens.functions.stats import exact_percentiles, values_above


def _reported(history: DataFrame, first_year: int, last_year: int) -> DataFrame:
    return history.filter(
        F.col("gross_profit_margin").isNotNull()
        & F.col("fiscal_year").between(first_year, last_year)
    )


def market_median_margin(
    history: DataFrame, first_year: int = ANALYSIS_FIRST_YEAR, last_year: int = ANALYSIS_LAST_YEAR
) -> DataFrame:
    """Median margin over all companies per fiscal year."""
    reported = _reported(history, first_year, last_year)
    return exact_percentiles(reported, ["fiscal_year"], "gross_profit_margin", {"median_gpm": 0.5}).select(
        F.col("fiscal_year").cast("int"), "median_gpm", F.col("n").alias("n_companies")
    )


def sector_median_margin(
    history: DataFrame,
    first_year: int = ANALYSIS_FIRST_YEAR,
    last_year: int = ANALYSIS_LAST_YEAR,
    min_companies: int = 1,
) -> DataFrame:
    """Median company margin per sector and fiscal year, with its company count."""
    reported = _reported(history, first_year, last_year).filter(F.col("sector").isNotNull())
    return (
        exact_percentiles(reported, ["sector", "fiscal_year"], "gross_profit_margin", {"median_margin": 0.5})
        .filter(F.col("n") >= min_companies)
        .select("sector", F.col("fiscal_year").cast("int"), "median_margin", F.col("n").alias("n_companies"))
    )


def approx_sector_median_margin(
    history: DataFrame,
    first_year: int = ANALYSIS_FIRST_YEAR,
    last_year: int = ANALYSIS_LAST_YEAR,
    min_companies: int = 1,
    accuracy: int = 10000,
) -> DataFrame:
    """Sector-year medians from a mergeable quantile sketch.

    The sketch keeps bounded memory per group and returns an actual margin
    whose rank is within ``n / accuracy`` of the middle; counts are exact.
    """
    return (
        _reported(history, first_year, last_year)
        .filter(F.col("sector").isNotNull())
        .groupBy("sector", "fiscal_year")
        .agg(
            F.percentile_approx("gross_profit_margin", 0.5, accuracy).alias("approx_median"),
            F.count(F.lit(1)).alias("n_companies"),
        )
        .filter(F.col("n_companies") >= min_companies)
        .select("sector", F.col("fiscal_year").cast("int"), "approx_median", "n_companies")
    )


def year_on_year(df: DataFrame, keys: list[str], year: str, value: str) -> DataFrame:
    """Adds ``_prev`` = value of the same keys in year - 1 (NULL across gaps).

    The window holds one row per year of a series, so each partition is as
    small as the year range.
    """
    w = Window.partitionBy(*keys).orderBy(year)
    prev_year = F.lag(year).over(w)
    prev_value = F.lag(value).over(w)
    return df.withColumn("_prev", F.when(prev_year == F.col(year) - 1, prev_value))


def margin_yoy_change(sector_margins: DataFrame) -> DataFrame:
    """Year-on-year change of each sector's median margin; gaps give no change."""
    return year_on_year(sector_margins, ["sector"], "fiscal_year", "median_margin").select(
        "sector",
        "fiscal_year",
        "median_margin",
        (F.col("median_margin") - F.col("_prev")).alias("d_margin"),
    )


def margin_vs_prices(
    market: DataFrame,
    price_panel: DataFrame,
    fuels=("CrudeOil", "NaturalGas"),
    first_year: int = ANALYSIS_FIRST_YEAR,
    last_year: int = ANALYSIS_LAST_YEAR,
) -> DataFrame:
    """Market median margin beside the panel's annual mean price of each fuel."""
    prices = price_panel.select(
        F.col("year").cast("int").alias("year"),
        *[F.col(f"{fuel}_mean_price").alias(f"{fuel}_mean_price") for fuel in fuels],
    ).filter(F.col("year").between(first_year, last_year))
    return (
        market.select(F.col("fiscal_year").alias("year"), "median_gpm")
        .join(prices, "year")
        .select("year", "median_gpm", *[f"{fuel}_mean_price" for fuel in fuels])
    )


def indexed_series(
    margins_prices: DataFrame,
    columns=(
        ("median_gpm", "margin_index"),
        ("CrudeOil_mean_price", "crude_oil_index"),
        ("NaturalGas_mean_price", "natural_gas_index"),
    ),
    base: float = 100.0,
) -> DataFrame:
    """Series rebased to ``base`` at the first year where all of them are non-null and non-zero.

    The input has one row per year, so the whole-table window is bounded by the
    year range.
    """
    usable = None
    for source, _ in columns:
        cond = F.col(source).isNotNull() & (F.col(source) != 0)
        usable = cond if usable is None else usable & cond
    everything = Window.partitionBy()
    base_year = F.min(F.when(usable, F.col("year"))).over(everything)
    with_base = margins_prices.withColumn("_base_year", base_year)
    out = with_base
    for source, _ in columns:
        out = out.withColumn(
            f"_base_{source}",
            F.max(F.when(F.col("year") == F.col("_base_year"), F.col(source))).over(everything),
        )
    return out.filter(F.col("_base_year").isNotNull()).select(
        "year",
        *[
            (F.try_divide(F.col(source), F.col(f"_base_{source}")) * base).alias(target)
            for source, target in columns
        ],
    )


def pre_post_shock(
    sector_margins: DataFrame, pre: tuple[int, int] = (2019, 2021), post: tuple[int, int] = (2022, 2024)
) -> DataFrame:
    """Mean of sector medians before and after the shock, and post minus pre."""
    pre_name = f"pre_{pre[0]}_{pre[1]}"
    post_name = f"post_{post[0]}_{post[1]}"
    year = F.col("fiscal_year")
    in_pre = year.between(*pre)
    in_post = year.between(*post)
    return (
        sector_margins.filter(in_pre | in_post)
        .groupBy("sector")
        .agg(
            F.avg(F.when(in_pre, F.col("median_margin"))).alias(pre_name),
            F.avg(F.when(in_post, F.col("median_margin"))).alias(post_name),
        )
        .withColumn("change_post_minus_pre", F.col(post_name) - F.col(pre_name))
        .orderBy(F.col("change_post_minus_pre").asc_nulls_last(), "sector")
    )


def exposure_baskets(
    history: DataFrame,
    baskets: DataFrame,
    high: str = "High energy exposure",
    lower: str = "Lower energy exposure",
    first_year: int = ANALYSIS_FIRST_YEAR,
    last_year: int = ANALYSIS_LAST_YEAR,
) -> DataFrame:
    """Median margin of the pooled companies of each exposure basket per year, and the gap.

    The basket table is the analyst's (sector, basket) choice, one row per sector.
    """
    pooled = _reported(history, first_year, last_year).join(baskets.select("sector", "basket"), "sector")
    medians = exact_percentiles(pooled, ["fiscal_year", "basket"], "gross_profit_margin", {"median_margin": 0.5})
    wide = medians.groupBy("fiscal_year").pivot("basket", [high, lower]).agg(F.first("median_margin"))
    return wide.select(
        F.col("fiscal_year").cast("int"),
        F.col(f"`{high}`").alias(high),
        F.col(f"`{lower}`").alias(lower),
        (F.col(f"`{lower}`") - F.col(f"`{high}`")).alias("gap_low_minus_high"),
    )


def sector_margin_dispersion(
    history: DataFrame,
    first_year: int = ANALYSIS_FIRST_YEAR,
    last_year: int = ANALYSIS_LAST_YEAR,
) -> DataFrame:
    """Exact quartiles of company margins per sector and year, and their spread.

    Shows how representative a sector median is: a wide interquartile range
    means the median hides very different companies.  Quartiles interpolate
    between neighbouring values, like the median.
    """
    reported = _reported(history, first_year, last_year).filter(F.col("sector").isNotNull())
    quartiles = {"p25_margin": 0.25, "median_margin": 0.5, "p75_margin": 0.75}
    return exact_percentiles(reported, ["sector", "fiscal_year"], "gross_profit_margin", quartiles).select(
        "sector",
        F.col("fiscal_year").cast("int"),
        *quartiles,
        (F.col("p75_margin") - F.col("p25_margin")).alias("iqr_margin"),
        F.col("n").alias("n_companies"),
    )


def composition_effect(
    history: DataFrame,
    first_year: int = ANALYSIS_FIRST_YEAR,
    last_year: int = ANALYSIS_LAST_YEAR,
) -> DataFrame:
    """Each sector's yearly margin change, split into change within the same companies and the rest.

    ``matched_change`` compares the medians of the ``n_matched`` companies that
    report in the sector in both years; ``composition_effect`` is what the change
    of reporting companies adds.  Both are NULL when no company reports in both.
    """
    reported = _reported(history, first_year, last_year).filter(F.col("sector").isNotNull())
    changes = margin_yoy_change(sector_median_margin(history, first_year, last_year)).filter(F.col("d_margin").isNotNull())
    company = Window.partitionBy("sector", "cik").orderBy("fiscal_year")

    def reports(offset: int):
        return F.count(F.lit(1)).over(company.rangeBetween(offset, offset)) > 0

    year = F.col("fiscal_year").cast("int")
    sides = F.array_compact(F.array(
        F.when(F.col("_before"), F.struct(year.alias("year"), F.lit("now").alias("side"))),
        F.when(F.col("_after"), F.struct((year + 1).alias("year"), F.lit("before").alias("side"))),
    ))
    matched = (
        reported.withColumns({"_before": reports(-1), "_after": reports(1)})
        .select("sector", "cik", "gross_profit_margin", F.explode(sides).alias("_s"))
        .select("sector", "cik", "gross_profit_margin", F.col("_s.year").alias("fiscal_year"), F.col("_s.side").alias("side"))
    )
    medians = exact_percentiles(matched, ["sector", "fiscal_year", "side"], "gross_profit_margin", {"median_margin": 0.5})
    wide = medians.groupBy("sector", "fiscal_year").pivot("side", ["now", "before"]).agg(F.first("median_margin"))
    companies = matched.filter("side = 'now'").select("sector", "fiscal_year", "cik").distinct()
    counted = companies.groupBy("sector", "fiscal_year").agg(F.count(F.lit(1)).alias("n_matched"))
    return (
        changes.join(wide, ["sector", "fiscal_year"], "left").join(counted, ["sector", "fiscal_year"], "left")
        .withColumn("matched_change", F.col("now") - F.col("before"))
        .select(
            "sector", "fiscal_year", "d_margin", F.coalesce("n_matched", F.lit(0)).alias("n_matched"), "matched_change",
            (F.col("d_margin") - F.col("matched_change")).alias("composition_effect"),
        )
    )


def peer_margin_position(history: DataFrame) -> DataFrame:
    """Each company's margin beside those of its sub-industry in the same fiscal year, and how its lead changes.

    Peers include the company itself.  Equal margins share a rank, the greatest has rank 1.  ``gap_change`` compares
    the distance to the peers' median with the company's own of the year before, also if it has changed sub-industry.
    """
    rows = history.select("cik", "ticker", "sub_industry", "fiscal_year", "gross_profit_margin").dropna(subset=["sub_industry", "gross_profit_margin"])
    peers, margin = ["sub_industry", "fiscal_year"], "gross_profit_margin"
    medians = exact_percentiles(rows, peers, margin, {"peer_median": 0.5})
    placed = rows.join(values_above(rows, peers, margin), [*peers, margin]).join(medians, peers)
    gaps = placed.withColumn("gap", F.col(margin) - F.col("peer_median"))
    return year_on_year(gaps, ["cik"], "fiscal_year", "gap").select(
        "cik",
        "ticker",
        "sub_industry",
        F.col("fiscal_year").cast("int").alias("fiscal_year"),
        margin,
        F.col("n").alias("n_peers"),
        "peer_median",
        "gap",
        (F.col("n_above") + 1).alias("margin_rank"),
        (F.col("gap") - F.col("_prev")).alias("gap_change"),
    )
