"""How sector margins move with energy prices.

Let ``m`` be a sector's median margin and ``p`` a fuel's annual mean price:

    d_margin  = m[t] - m[t-1]      d_price = p[t] - p[t-1]      pct_price = p[t] / p[t-1] - 1
    correlation = pearson(d_margin, d_price)
    level slope = OLS slope of d_margin on d_price (intercept fitted)
    effect      = OLS slope of d_margin on pct_price (intercept fitted) * shock

Correlation and effect use different regressors and may differ in sign.
Every estimator is an ordinary aggregate over (sector, fuel) built from the
``regr_*`` co-moment sums, which merge map-side and return NULL (not an
error) for a constant series or a single pair.  The results describe
association only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.constants import (
    ANALYSIS_FIRST_YEAR,
    ANALYSIS_LAST_YEAR,
    DEFAULT_SHOCK,
    LEVEL_SENSITIVITY_FUELS,
    PANEL_FUELS,
)

CORR = "corr_margin_change_vs_price_change"
EFFECT = "estimated_margin_change_for_plus10pct_price"


def pearson(y: str, x: str):
    """Pearson correlation; NULL when either series is constant or has one pair."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def ols_slope(y: str, x: str):
    """Least-squares slope of y on x with an intercept; NULL when x is constant."""
    sxx = F.regr_sxx(y, x)
    return F.try_divide(F.regr_sxy(y, x), F.when(sxx != 0, sxx))


def sector_fuel_panel(
    margin_changes: DataFrame,
    price_changes: DataFrame,
    fuels=PANEL_FUELS,
    first_year: int = ANALYSIS_FIRST_YEAR,
    last_year: int = ANALYSIS_LAST_YEAR,
) -> DataFrame:
    """Each sector's yearly margin change beside each fuel's yearly price change."""
    prices = price_changes.filter(
        F.col("fuel").isin(*fuels)
        & F.col("year").between(first_year, last_year)
        & F.col("d_price").isNotNull()
    ).select("fuel", "year", "d_price", "pct_price")
    margins = margin_changes.filter(F.col("d_margin").isNotNull()).select(
        "sector", F.col("fiscal_year").alias("year"), "d_margin"
    )
    return margins.join(prices, "year").select(
        "sector", "fuel", F.col("year").cast("int"), "d_margin", "d_price", "pct_price"
    )


def sector_fuel_correlation(panel: DataFrame) -> DataFrame:
    """Pair count and correlation of margin change with absolute price change."""
    return panel.groupBy("sector", "fuel").agg(
        F.count(F.lit(1)).alias("n_years"), pearson("d_margin", "d_price").alias(CORR)
    )


def _incomplete_beta(x: Column, other: Column, a: Column, b: Column, beta: Column, terms: int = 300) -> Column:
    """Regularised incomplete beta function at ``x`` (``other`` = 1 - x), by its series of positive terms."""

    def add(total: Column, k: Column) -> Column:
        term = total["term"] * x * (a + b + k) / (a + 1 + k)
        return F.struct(term.alias("term"), (total["total"] + term).alias("total"))

    one = F.lit(1.0)
    series = F.aggregate(F.sequence(F.lit(0), F.lit(terms)), F.struct(one.alias("term"), one.alias("total")), add, lambda t: t["total"])
    return F.pow(x, a) * F.pow(other, b) / (a * beta) * series


def correlation_p_value(r: Column, n: Column) -> Column:
    """Two-sided probability that ``n`` unrelated pairs correlate at least as strongly as ``r``.

    This is Student's t test with n - 2 degrees of freedom.  NULL below three pairs or without ``r``.
    """
    half, freedom = F.lit(0.5), (n - 2).cast("double")
    start = F.when(freedom % 2 == 1, 0.5).otherwise(1.0)
    beta = F.aggregate(  # of freedom / 2 and 1/2, by recurrence from 1/2 or 1
        F.sequence(F.lit(0), F.greatest(F.floor((freedom - 1) / 2), F.lit(0)).cast("int")),
        F.when(freedom % 2 == 1, F.pi()).otherwise(2.0),
        lambda value, k: F.when(k == 0, value).otherwise(value * (start + k - 1) / (start + k - 0.5)),
    )
    size = F.least(F.abs(r), F.lit(1.0))
    explained, rest = size * size, (1 - size) * (1 + size)
    near = 1 - _incomplete_beta(explained, rest, half, freedom / 2, beta)
    return F.when(r.isNotNull() & (n >= 3), F.when(explained < 0.2, near).otherwise(_incomplete_beta(rest, explained, freedom / 2, half, beta)))


def sensitivity_significance(correlations: DataFrame) -> DataFrame:
    """Which sector-fuel correlations are stronger than chance gives among so many.

    Adds each correlation's p-value and the one adjusted for testing all pairs at
    once (false discovery rate after Benjamini and Hochberg).  The window over the
    whole table holds one row per sector and fuel.
    """
    tested = correlations.withColumn("p_value", correlation_p_value(F.col(CORR), F.col("n_years")))
    by_p = Window.partitionBy().orderBy(F.col("p_value").asc_nulls_last())
    placed = tested.withColumns({"_m": F.count("p_value").over(Window.partitionBy()), "_i": F.row_number().over(by_p)})
    onward = by_p.rowsBetween(0, Window.unboundedFollowing)
    least = F.min(F.col("p_value") * F.col("_m") / F.col("_i")).over(onward)
    return placed.select(
        "sector", "fuel", "n_years", CORR, "p_value",
        F.when(F.col("p_value").isNotNull(), F.least(least, F.lit(1.0))).alias("adjusted_p_value"),
    )


def level_sensitivity(panel: DataFrame, fuels=LEVEL_SENSITIVITY_FUELS) -> DataFrame:
    """Margin change per unit of price change for selected fuels, with the correlation."""
    return (
        panel.filter(F.col("fuel").isin(*fuels))
        .groupBy("sector", "fuel")
        .agg(
            F.count(F.lit(1)).alias("n_years"),
            ols_slope("d_margin", "d_price").alias("slope_margin_change_per_unit_price_change"),
            pearson("d_margin", "d_price").alias(CORR),
        )
    )


def price_shock_scenario(
    panel: DataFrame, fuel: str = "NaturalGas", shock: float = DEFAULT_SHOCK, label: str = "natgas"
) -> DataFrame:
    """Each sector's estimated margin change for a fractional price rise of ``shock``.

    The slope is fitted on fractional price changes; the intercept is not added.
    """
    slope_name = f"margin_change_per_100pct_{label}_change"
    effect_name = f"estimated_margin_change_for_plus{round(shock * 100):d}pct_{label}"
    return (
        panel.filter((F.col("fuel") == fuel) & F.col("pct_price").isNotNull())
        .groupBy("sector")
        .agg(F.count(F.lit(1)).alias("n_years"), ols_slope("d_margin", "pct_price").alias(slope_name))
        .withColumn(effect_name, F.col(slope_name) * F.lit(shock))
        .orderBy(F.col(effect_name).asc_nulls_last(), "sector")
    )


def multi_fuel_sensitivity(panel: DataFrame, shock: float = DEFAULT_SHOCK) -> DataFrame:
    """Correlation (absolute change) and shock effect (fractional change) per sector and fuel."""
    return panel.groupBy("sector", "fuel").agg(
        F.count(F.lit(1)).alias("n_years"),
        pearson("d_margin", "d_price").alias(CORR),
        (ols_slope("d_margin", "pct_price") * F.lit(shock)).alias(EFFECT),
    )


def fuel_impact_summary(sensitivity: DataFrame) -> DataFrame:
    """Unweighted mean correlation and effect per fuel, most negative effect first."""
    return (
        sensitivity.groupBy("fuel")
        .agg(F.avg(CORR).alias("avg_corr"), F.avg(EFFECT).alias("avg_plus10pct_effect"))
        .orderBy(F.col("avg_plus10pct_effect").asc_nulls_last(), "fuel")
    )


def sector_fuel_rank(sensitivity: DataFrame) -> DataFrame:
    """Sectors ranked by effect within each fuel (ties share the mean rank), averaged over fuels.

    Each window holds one fuel's sectors.
    """
    rows = sensitivity.filter(F.col(EFFECT).isNotNull())
    by_effect = Window.partitionBy("fuel").orderBy(EFFECT)
    ties = Window.partitionBy("fuel", EFFECT)
    ranked = rows.withColumn(
        "_rank", F.rank().over(by_effect) + (F.count(F.lit(1)).over(ties) - 1) / 2.0
    )
    return (
        ranked.groupBy("sector")
        .agg(F.avg("_rank").alias("avg_rank"), F.avg(EFFECT).alias("avg_scenario_effect"))
        .orderBy("avg_rank", "avg_scenario_effect", "sector")
    )


def sensitivity_matrix(sensitivity: DataFrame, value: str = EFFECT, fuels=PANEL_FUELS) -> DataFrame:
    """Sector by fuel matrix of one sensitivity column, fuels in panel order."""
    wide = sensitivity.groupBy("sector").pivot("fuel", list(fuels)).agg(F.first(value))
    return wide.select("sector", *[F.col(f).cast("double").alias(f) for f in fuels])


def sensitivity_by_period(
    panel: DataFrame,
    periods=(("pre", 2010, 2021), ("post", 2022, 2025)),
    shock: float = DEFAULT_SHOCK,
) -> DataFrame:
    """Correlation and shock effect per sector and fuel, fitted separately in each period.

    Shows whether the margin response to prices changed after the shock.  A
    period is (name, first year, last year) of the change years; each row is
    tagged with the periods containing its year by a narrow expression, so no
    join is needed (periods may overlap).
    """
    names = F.array(
        *[F.when(F.col("year").between(first, last), F.lit(name)) for name, first, last in periods]
    )
    tagged = panel.withColumn("period", F.explode(F.filter(names, lambda n: n.isNotNull())))
    return tagged.groupBy("period", "sector", "fuel").agg(
        F.count(F.lit(1)).alias("n_years"),
        pearson("d_margin", "d_price").alias(CORR),
        (ols_slope("d_margin", "pct_price") * F.lit(shock)).alias(EFFECT),
    )
