"""Forecasts of the next gross margin, fitted anew for each year on what was known before it.

The expected change from one year to the next is a weighted sum of how far the company stands from its own
mean so far and from its sector's median, and of the last change of the energy price.  The weights of a year
come from sums of products over all earlier years.  These sums are taken once per year and then added up, so
fitting for one more year costs nothing but a small system of equations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginlens.functions.stats import exact_median
from marginlens.operators.panel import energy_price_shock

SIGNALS = ("constant", "own_gap", "sector_gap", "energy")
#: Pull of the weights towards zero, that is towards last year's margin, per row.
PULL = 1e-3


def forecast_signals(history: DataFrame, price_panel: DataFrame, fuel: str = "NaturalGas") -> DataFrame:
    """What is known of each company with a margin before the next year: one row per cik and target ``fiscal_year``.

    Gaps are kept within one (a hundred percent of revenue), so that single companies with hardly any revenue do
    not set the weights.  A missing sector or price change gives no signal (0).  Only years before the target
    year are used, except for ``actual_margin``.
    """
    rows = history.filter("gross_profit_margin is not null").select("cik", "sector", "fiscal_year", F.col("gross_profit_margin").alias("previous_margin"))
    medians = exact_median(rows.filter("sector is not null"), ["sector", "fiscal_year"], "previous_margin")
    company = Window.partitionBy("cik").orderBy("fiscal_year")
    following = F.lead(F.struct("fiscal_year", "previous_margin")).over(company)

    def gap(value):
        return F.coalesce(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value - F.col("previous_margin"))), F.lit(0.0))

    known = rows.withColumns({"mean": F.avg("previous_margin").over(company.rowsBetween(Window.unboundedPreceding, 0)), "next": following})
    return (
        known.join(medians, ["sector", "fiscal_year"], "left")
        .join(energy_price_shock(price_panel, fuel).withColumnRenamed("year", "fiscal_year"), "fiscal_year", "left")
        .select(
            "cik", (F.col("fiscal_year") + 1).cast("int").alias("fiscal_year"), "previous_margin",
            F.when(F.col("next.fiscal_year") == F.col("fiscal_year") + 1, F.col("next.previous_margin")).alias("actual_margin"),
            F.lit(1.0).alias("constant"), gap(F.col("mean")).alias("own_gap"), gap(F.col("median")).alias("sector_gap"),
            F.coalesce("energy_price_shock", F.lit(0.0)).alias("energy"),
        )
    )


def yearly_weights(signals: DataFrame) -> dict[int, list[float]]:
    """Weights of the signals for each target year, fitted on the changes of all earlier years."""
    change = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("actual_margin") - F.col("previous_margin")))
    known = signals.withColumn("change", F.coalesce(change, F.lit(0.0)))
    seen = F.when(F.col("actual_margin").isNotNull(), 1.0).otherwise(0.0)
    sums = [F.sum(seen * F.col(a) * F.col(b)) for a in SIGNALS for b in (*SIGNALS, "change")]
    total, weights = np.zeros((len(SIGNALS), len(SIGNALS) + 1)), {}
    for year, *own in known.groupBy("fiscal_year").agg(*sums).orderBy("fiscal_year").collect():
        pull = np.eye(len(SIGNALS)) * (PULL * total[0, 0] or 1.0)
        weights[year] = np.linalg.solve(total[:, :-1] + pull, total[:, -1]).tolist()
        total += np.array(own).reshape(total.shape)
    return weights


def margin_forecast(spark: SparkSession, history: DataFrame, price_panel: DataFrame, first_year: int = 2020) -> DataFrame:
    """Forecasts from ``first_year`` to the year after the newest: previous, actual and predicted margin.

    One row per target year and company with a margin in the year before; ``actual_margin`` is NULL where there
    is none yet.  Without earlier years to learn from, the forecast is the previous margin.
    """
    signals = forecast_signals(history, price_panel).checkpoint()
    weights = spark.createDataFrame([(y, w) for y, w in yearly_weights(signals).items() if y >= first_year], "fiscal_year int, weights array<double>")
    expected = sum((F.col("weights")[k] * F.col(name) for k, name in enumerate(SIGNALS)), F.lit(0.0))
    return signals.join(F.broadcast(weights), "fiscal_year").select(
        "cik", "fiscal_year", "previous_margin", "actual_margin", (F.col("previous_margin") + expected).alias("predicted_margin")
    )
