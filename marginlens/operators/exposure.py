"""Energy exposure of single companies: margins against prices over each company's own reporting periods.

A mean price over any period is the difference of two running sums.  Quotes are therefore added up per fuel
and day once, and a reporting period looks up two days of the running sums, however long it is and however
many quotes fall into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.constants import DEFAULT_SHOCK, PANEL_FUELS
from marginlens.operators.prices import priced_quotes

#: Variation of price changes, as a sum of squares, up to which they count as constant; rounding stays far below.
CONSTANT = 1e-20


def running_prices(quotes: DataFrame, periods: DataFrame, fuels=PANEL_FUELS) -> DataFrame:
    """Sum ``total`` and number ``n`` of each fuel's quotes up to every day that the periods touch.

    One row per fuel and calendar day from the day before the first period to the end of the last.
    """
    daily = (
        priced_quotes(quotes.filter(F.col("fuel").isin(*fuels)))
        .groupBy("fuel", F.to_date("observed_at").alias("day"))
        .agg(F.sum("price").alias("total"), F.count("*").alias("n"))
    )
    span = periods.agg(F.date_sub(F.min("start"), 1).alias("first"), F.max("end").alias("last")).filter("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day")).select("day", F.explode(F.array(*map(F.lit, fuels))).alias("fuel"))
    so_far = Window.partitionBy("fuel").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(daily, ["fuel", "day"], "left").select(
        "fuel", "day", F.sum(F.coalesce("total", F.lit(0.0))).over(so_far).alias("total"), F.sum(F.coalesce("n", F.lit(0))).over(so_far).alias("n")
    )


def period_prices(quotes: DataFrame, periods: DataFrame, fuels=PANEL_FUELS) -> DataFrame:
    """Mean ``price`` of each fuel over each distinct period (``start`` and ``end``, both days included).

    The price is NULL where the fuel was not quoted in the period.
    """
    periods = periods.select("start", "end").filter("start is not null and end is not null").distinct()
    running = running_prices(quotes, periods, fuels)
    until = running.select("fuel", F.col("day").alias("end"), F.col("total").alias("total_end"), F.col("n").alias("n_end"))
    before = running.select("fuel", F.date_add("day", 1).alias("start"), "total", "n")
    n = F.col("n_end") - F.col("n")
    return (
        periods.join(until, "end").join(before, ["fuel", "start"])
        .select("start", "end", "fuel", F.try_divide(F.col("total_end") - F.col("total"), n).alias("price"))
    )


def company_energy_exposure(company_years: DataFrame, prices: DataFrame, shock: float = DEFAULT_SHOCK) -> DataFrame:
    """Estimated margin change of each company for a rise of each fuel's price by ``shock``.

    ``company_years`` hold cik, ticker, sector, fiscal_year, gross_profit_margin and the reporting period
    (start, end); ``prices`` come from ``period_prices``.  A change needs two consecutive fiscal years with
    margins and prices.  The estimate is NULL below two changes or where the price changes are constant.
    """
    rows = company_years.filter("gross_profit_margin is not null").join(prices, ["start", "end"]).filter("price is not null")
    earlier = F.lag(F.struct("fiscal_year", "gross_profit_margin", "price")).over(Window.partitionBy("cik", "fuel").orderBy("fiscal_year"))
    pairs = rows.withColumn("earlier", earlier).filter("earlier.fiscal_year = fiscal_year - 1 and earlier.price <> 0").select(
        "cik", "ticker", "sector", "fuel",
        (F.col("gross_profit_margin") - F.col("earlier.gross_profit_margin")).alias("d_margin"),
        (F.col("price") / F.col("earlier.price") - 1).alias("pct_price"),
    )
    spread = F.regr_sxx("d_margin", "pct_price")
    slope = F.when(spread > CONSTANT, F.regr_sxy("d_margin", "pct_price") / spread)
    return pairs.groupBy("cik", "ticker", "sector", "fuel").agg(
        F.count("*").alias("n_years"), (slope * shock).alias("estimated_margin_change_for_plus10pct_price")
    )
