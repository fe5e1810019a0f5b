"""Energy prices: raw quotes to annual statistics, and the wide annual panel.

Quotes are delivered more than once, so every quote statistic starts from one
row per ``obs_id`` (a hash ``distinct`` that combines copies map-side, so a
quote repeated many times collapses before the shuffle).  Annual statistics never
gather a fuel-year in one task: see ``marginlens.functions.stats``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.constants import PANEL_FUELS, PRICE_STATISTICS
from marginlens.functions.stats import (
    consecutive_difference_stddev,
    exact_median_within,
    median_bracket,
)
from marginlens.operators.market import year_on_year

QUOTE_COLUMNS = ("obs_id", "fuel", "observed_at", "price", "unit", "source", "loaded_at")
_MICROS_PER_DAY = 86_400_000_000
# Relative changes closer than this are equal but for rounding.
_ROUNDING = 1e-12


def unique_quotes(quotes: DataFrame) -> DataFrame:
    """One row per obs_id.

    Rows sharing an obs_id are copies, so distinct rows are distinct quotes.
    ``distinct`` is a hash aggregation that combines copies map-side, and
    every consumer of the same columns shares one identical subtree, which
    lets Spark reuse its exchange across the branches of a plan.
    """
    return quotes.distinct()


def priced_quotes(quotes: DataFrame) -> DataFrame:
    """Unique quotes with a price, with the calendar year of observation."""
    # Copies of a quote are identical, so the price filter can run before the
    # deduplication, where it reaches the Parquet scan.
    return unique_quotes(
        quotes.select("obs_id", "fuel", "observed_at", "price").filter(F.col("price").isNotNull())
    ).withColumn("year", F.year("observed_at"))


def fuel_quote_ingest(quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): priced quotes once each, and unpriced ones with their reason."""
    unique = unique_quotes(quotes.select(*QUOTE_COLUMNS))
    clean = unique.filter(F.col("price").isNotNull())
    quarantine = unique.filter(F.col("price").isNull()).withColumn("reason", F.lit("null_price"))
    return clean, quarantine


def annual_stats_from_priced(priced: DataFrame) -> DataFrame:
    """Annual statistics per fuel and year from unique priced quotes."""
    keys = ["fuel", "year"]
    # One aggregation gives the simple statistics and the median's bracket.
    basic = priced.groupBy(*keys).agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
        *median_bracket("price"),
    )
    # One row per fuel and year: broadcast, so that the quotes stay in place.
    median = exact_median_within(priced, F.broadcast(basic), keys, "price").withColumnRenamed("median", "median_price")
    volatility = consecutive_difference_stddev(
        priced,
        keys,
        ["observed_at", "obs_id"],
        F.date_trunc("day", F.col("observed_at")),
        "price",
    )
    std = F.when(F.col("n_diffs") >= 2, F.col("stddev")).otherwise(F.lit(0.0))
    return (
        basic.join(median, keys)
        .join(volatility, keys, "left")
        .select(
            "fuel",
            F.col("year").cast("int").alias("year"),
            "min_price",
            "max_price",
            "mean_price",
            "median_price",
            std.alias("std_price_change"),
        )
    )


def annual_price_stats(quotes: DataFrame) -> DataFrame:
    """Yearly min, max, mean, median and consecutive-change volatility per fuel."""
    return annual_stats_from_priced(priced_quotes(quotes))


def prices_wide(stats: DataFrame, fuels=PANEL_FUELS) -> DataFrame:
    """Annual statistics as the wide panel: year, then <Fuel>_<statistic> in fuel order."""
    wide = (
        stats.filter(F.col("fuel").isin(*fuels))
        .groupBy("year")
        .pivot("fuel", list(fuels))
        .agg(*[F.first(s).alias(s) for s in PRICE_STATISTICS])
    )
    return wide.select(
        F.col("year").cast("int"),
        *[F.col(f"{fuel}_{s}").alias(f"{fuel}_{s}") for fuel in fuels for s in PRICE_STATISTICS],
    )


def prices_long(panel: DataFrame, fuels=PANEL_FUELS) -> DataFrame:
    """One row per panel year and fuel; columns matched by exact ``<Fuel>_`` prefix."""
    entries = [
        F.struct(
            F.lit(fuel).alias("fuel"),
            *[F.col(f"{fuel}_{s}").cast("double").alias(s) for s in PRICE_STATISTICS],
        )
        for fuel in fuels
    ]
    return panel.select(F.col("year").cast("int").alias("year"), F.inline(F.array(*entries))).select(
        "fuel", "year", *PRICE_STATISTICS
    )


def price_yoy_change(long: DataFrame) -> DataFrame:
    """Absolute and fractional change in annual mean price against the previous year."""
    changed = year_on_year(long, ["fuel"], "year", "mean_price")
    prev = F.col("_prev")
    return changed.select(
        "fuel",
        "year",
        "mean_price",
        (F.col("mean_price") - prev).alias("d_price"),
        (F.try_divide(F.col("mean_price"), F.when(prev != 0, prev)) - 1).alias("pct_price"),
    )


def daily_fuel_price(quotes: DataFrame) -> DataFrame:
    """Daily quote count, range, mean and closing price per fuel."""
    priced = priced_quotes(quotes)
    return priced.groupBy("fuel", F.to_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
        F.max_by("price", F.struct("observed_at", "obs_id")).alias("close_price"),
    )


def late_quote_report(quotes: DataFrame, late_days: int = 30) -> DataFrame:
    """How late quotes arrive per fuel and year of observation."""
    unique = unique_quotes(quotes.select("obs_id", "fuel", "observed_at", "loaded_at"))
    delay_micros = F.timestamp_diff("MICROSECOND", F.col("observed_at"), F.col("loaded_at"))
    delay = F.floor(delay_micros / F.lit(_MICROS_PER_DAY)).cast("int")
    return (
        unique.withColumn("delay", delay)
        .groupBy("fuel", F.year("observed_at").cast("int").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n_quotes"),
            F.count(F.when(F.col("delay") >= late_days, 1)).alias("n_late"),
            F.max("delay").alias("max_delay_days"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def duplicate_quote_report(quotes: DataFrame) -> DataFrame:
    """Repeated deliveries per source: rows, distinct quotes, repeated ids, extra rows."""
    per_id = quotes.groupBy("source", "obs_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_id.groupBy("source")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.count(F.when(F.col("n") > 1, 1)).alias("n_repeated_ids"),
        )
        .filter(F.col("n_repeated_ids") > 0)
        .select(
            "source",
            F.col("n_rows").cast("long"),
            "n_distinct",
            "n_repeated_ids",
            (F.col("n_rows") - F.col("n_distinct")).cast("long").alias("n_extra_rows"),
        )
    )


def approx_price_quantiles(quotes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile prices per fuel and year from a quantile sketch."""
    priced = priced_quotes(quotes)
    q = F.percentile_approx("price", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)), accuracy)
    return (
        priced.groupBy("fuel", "year")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "fuel",
            F.col("year").cast("int"),
            "n",
            F.col("q")[0].alias("p10"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p90"),
        )
    )


def annual_quote_means(quotes: DataFrame) -> DataFrame:
    return priced_quotes(quotes).groupBy("fuel", "year").agg(F.avg("price").alias("quote_mean"))


def panel_quote_gap(long: DataFrame, quotes: DataFrame) -> DataFrame:
    """Published annual mean prices against means computed from raw quotes."""
    panel = long.filter(F.col("mean_price").isNotNull()).select(
        "fuel", "year", F.col("mean_price").alias("panel_mean")
    )
    return panel.join(annual_quote_means(quotes), ["fuel", "year"]).select(
        "fuel",
        F.col("year").cast("int"),
        "panel_mean",
        "quote_mean",
        (F.try_divide(F.col("quote_mean"), F.when(F.col("panel_mean") != 0, F.col("panel_mean"))) - 1).alias("gap"),
    )


def fuel_price_comovement(quotes: DataFrame) -> DataFrame:
    """Correlation of monthly relative price changes for every pair of fuels, over the months that have both.

    A month's price is the mean of its quotes.  There is no change where the month before has no price or a price
    of 0.  The correlation is NULL for fewer than two months or a constant series; a series counts as constant if
    its changes differ by no more than rounding, so that the unit of a price never matters.  The quotes are reduced
    to one row per fuel and month before fuels are paired by month.
    """
    monthly = (
        priced_quotes(quotes)
        .groupBy("fuel", (F.year("observed_at") * 12 + F.month("observed_at")).alias("month"))
        .agg(F.avg("price").alias("price"))
    )
    before = F.col("_prev")
    changes = year_on_year(monthly, ["fuel"], "month", "price").select(
        "fuel", "month", (F.try_divide(F.col("price"), F.when(before != 0, before)) - 1).alias("change")
    ).filter(F.col("change").isNotNull())
    a = changes.select("month", F.col("fuel").alias("fuel_a"), F.col("change").alias("a"))
    b = changes.select("month", F.col("fuel").alias("fuel_b"), F.col("change").alias("b"))

    def varies(name: str):
        return F.max(name) - F.min(name) > _ROUNDING * (1 + F.max(F.abs(name)))

    return (
        a.join(b, "month")
        .filter(F.col("fuel_a") < F.col("fuel_b"))
        .groupBy("fuel_a", "fuel_b")
        .agg(F.count(F.lit(1)).alias("n_months"), F.when(varies("a") & varies("b"), F.corr("a", "b")).alias("correlation"))
    )
