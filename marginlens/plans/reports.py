"""Publishing jobs: the margin-versus-energy report and the insolvency panel study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marginlens.constants import ENERGY_SOURCE, INSOLVENCY_SOURCE
from marginlens.operators import market as mk
from marginlens.operators import panel as pn
from marginlens.operators import prices as pr
from marginlens.operators import sensitivity as sn
from marginlens.plans.workspace import ensure_checkpoint_dir
from marginlens.sources.csv_tables import write_csv

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
    ]
)


def energy_sensitivity_tables(
    history: DataFrame, price_panel: DataFrame, baskets: DataFrame
) -> dict[str, DataFrame]:
    """Every result table of the margin-versus-energy analysis, by file name."""
    # Shared intermediates feed several tables each; checkpointing them to the
    # shared folder computes each once and keeps the lineage short.
    sector_margins = mk.sector_median_margin(history).checkpoint(eager=True)
    market = mk.market_median_margin(history)
    margins_prices = mk.margin_vs_prices(market, price_panel).checkpoint(eager=True)
    changes = pr.price_yoy_change(pr.prices_long(price_panel))
    panel = sn.sector_fuel_panel(mk.margin_yoy_change(sector_margins), changes).checkpoint(eager=True)
    multi = sn.multi_fuel_sensitivity(panel).checkpoint(eager=True)
    return {
        "gross_margin_vs_energy_annual": margins_prices.orderBy("year"),
        "indexed_margin_and_prices": mk.indexed_series(margins_prices).orderBy("year"),
        "sector_margin_change_pre_post_shock": mk.pre_post_shock(sector_margins),
        "gross_margin_exposure_baskets": mk.exposure_baskets(history, baskets).orderBy("fiscal_year"),
        "commodity_sensitivity_correlations": sn.sector_fuel_correlation(panel).orderBy("sector", "fuel"),
        "sector_energy_sensitivity": sn.level_sensitivity(panel).orderBy("sector", "fuel"),
        "sector_natgas_plus10pct_scenario": sn.price_shock_scenario(panel),
        "sector_multi_fuel_sensitivity": multi.orderBy("sector", "fuel"),
        "fuel_impact_summary": sn.fuel_impact_summary(multi),
        "sector_multi_fuel_rank": sn.sector_fuel_rank(multi),
        "sector_fuel_effect_matrix": sn.sensitivity_matrix(multi).orderBy("sector"),
    }


def energy_sensitivity_report(
    spark: SparkSession, history: DataFrame, price_panel: DataFrame, baskets: DataFrame, out_dir: str
) -> DataFrame:
    """Write every result table as header CSV under ``out_dir``; return the manifest.

    The tables are small (sectors times fuels, or years), so each is written
    as one ordered file.
    """
    ensure_checkpoint_dir(spark)
    history = history.select("cik", "sector", "fiscal_year", "gross_profit_margin")
    tables = energy_sensitivity_tables(history, price_panel, baskets)
    written = []
    for name, table in tables.items():
        path = f"{out_dir}/{name}"
        write_csv(table.coalesce(1), path)
        written.append((name, path))
    return spark.createDataFrame(written, MANIFEST_SCHEMA)


def insolvency_panel_study(
    spark: SparkSession,
    cases: DataFrame,
    energy: DataFrame,
    output: DataFrame,
    crosswalk: DataFrame,
    price_panel: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Build and save the sector-year panel, its source coverage and the fixed-effects fit.

    When a required source (insolvencies or energy use) yields no rows after
    mapping, a blocker note naming it is written and no coefficients are
    returned.
    """
    crosswalked = pn.sector_crosswalk(cases, energy, output, crosswalk)
    crosswalked.write.parquet(f"{out_dir}/crosswalked")
    crosswalked = spark.read.parquet(f"{out_dir}/crosswalked")
    coverage = pn.source_coverage(crosswalked)
    coverage.write.parquet(f"{out_dir}/source_coverage")
    present = {
        r.source
        for r in spark.read.parquet(f"{out_dir}/source_coverage").select("source").collect()
    }
    required = (INSOLVENCY_SOURCE, ENERGY_SOURCE)
    missing = [s for s in required if s not in present]
    schema = T.StructType(
        [
            T.StructField("term", T.StringType()),
            T.StructField("coefficient", T.DoubleType()),
            T.StructField("n_obs", T.LongType()),
        ]
    )
    if missing:
        note = spark.createDataFrame(
            [(f"required source without mapped rows: {s}",) for s in missing], "note string"
        )
        note.coalesce(1).write.text(f"{out_dir}/BLOCKER")
        return spark.createDataFrame([], schema)
    panel = pn.sector_year_panel(crosswalked, price_panel)
    panel.write.parquet(f"{out_dir}/sector_year_panel")
    panel = spark.read.parquet(f"{out_dir}/sector_year_panel")
    exposure = pn.lagged_exposure(panel, keep=["sector_insolvencies"])
    coefficients = pn.two_way_fixed_effects(spark, exposure)
    coefficients.write.parquet(f"{out_dir}/coefficients")
    return spark.read.parquet(f"{out_dir}/coefficients").select("term", "coefficient", "n_obs")

