"""Jobs over one data folder: each reads the stored tables and returns a DataFrame.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds the
tables as ``<name>.parquet``.  Jobs that publish tables write them under a new
run folder of the shared checkpoint directory (see ``workspace``) and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.operators import constituents as cons
from marginlens.operators import exposure as ex
from marginlens.operators import facts as fx
from marginlens.operators import filings as fl
from marginlens.operators import forecast as fc
from marginlens.operators import history as hist
from marginlens.operators import margins as mg
from marginlens.operators import market as mk
from marginlens.operators import panel as pn
from marginlens.operators import point_in_time as pit
from marginlens.operators import prices as pr
from marginlens.operators import sensitivity as sn
from marginlens.plans import refresh as rf
from marginlens.plans import reports as rp
from marginlens.plans.commits import publish_newest
from marginlens.plans.workspace import ensure_checkpoint_dir, job_folder, run_folder, shared_root
from marginlens.schemas import FILING_FIELDS, HISTORY_SCHEMA
from marginlens.sources import html_tables
from marginlens.constants import PANEL_FUELS, PRICE_STATISTICS
from marginlens.sources.csv_tables import read_csv, read_price_panel, write_csv
from marginlens.sources.facts_json import explode_facts
from marginlens.sources.facts_json import facts_json_scan as scan_documents
from marginlens.sources.tables import read_table, table_path
from marginlens.streaming.history_upsert import stream_history_upsert
from marginlens.streaming.insolvency_counts import stream_insolvency_counts
from marginlens.streaming.quote_stats import stream_annual_price_stats


def _pages(spark, base_dir):
    return read_table(spark, base_dir, "index_pages")


def _docs(spark, base_dir):
    return read_table(spark, base_dir, "facts_docs")


def _history(spark, base_dir):
    return hist.history_scan(spark, table_path(base_dir, "margin_history"))


def _quotes(spark, base_dir):
    return read_table(spark, base_dir, "fuel_quotes")


def _panel(spark, base_dir):
    return read_table(spark, base_dir, "price_panel")


def _panel_sources(spark, base_dir):
    return (
        read_table(spark, base_dir, "insolvency_cases"),
        read_table(spark, base_dir, "sector_energy"),
        read_table(spark, base_dir, "sector_output"),
        read_table(spark, base_dir, "label_crosswalk"),
    )


# -- index pages ---------------------------------------------------------------


def html_table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of every page's first table, keyed by page, row, column and header text."""
    return html_tables.html_table_scan(_pages(spark, base_dir))


def page_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page fetched with status 200: whether its first table carries the constituent headers."""
    return cons.page_validation(_pages(spark, base_dir))


def fetch_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed page fetches per index universe and status, with first and last time."""
    return cons.fetch_failures(_pages(spark, base_dir))


def constituent_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies that joined or left each index universe between consecutive valid snapshots."""
    return cons.constituent_changes(_pages(spark, base_dir))


def membership_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each company's continuous runs of index membership across valid snapshots."""
    return cons.membership_spells(_pages(spark, base_dir))


def share_class_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies listed under several share-class tickers, and the ticker kept for them."""
    return cons.share_class_report(_pages(spark, base_dir))


def _written_constituents(spark, base_dir):
    path = f"{run_folder(spark, 'constituents')}/constituents"
    rf.write_constituents(_pages(spark, base_dir), path)
    return path


def _constituents(spark, base_dir):
    """The constituents, from a small written table, as a plan would parse the pages again in every branch."""
    return spark.read.parquet(_written_constituents(spark, base_dir))


def current_constituents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the constituent table, put it in the place of the previous one and return it.

    ``refresh.published_table`` finds the newest table by its name in the folder ``marginlens`` of the shared root.
    """
    path = _written_constituents(spark, base_dir)
    return spark.read.parquet(publish_newest(spark, f"{shared_root(spark)}/marginlens/published/constituents", path))


# -- company facts ---------------------------------------------------------------


def facts_json_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per facts document: its company, whether it parses, the entity name and taxonomy count."""
    return scan_documents(_docs(spark, base_dir))


def flatten_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the long fact table for reuse and return it."""
    path = f"{run_folder(spark, 'facts')}/facts"
    fx.flatten_facts(_docs(spark, base_dir)).write.parquet(path)
    return spark.read.parquet(path)


def _annual(spark, base_dir):
    return fx.annual_fact_filter(fx.flatten_facts(_docs(spark, base_dir)))


def annual_fact_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wanted-tag facts of annual forms with an annual period and the fields a figure needs."""
    return _annual(spark, base_dir)


def annual_fact_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts the annual filter drops, counted per metric and first failing reason."""
    return fx.annual_fact_rejects(fx.flatten_facts(_docs(spark, base_dir)))


def best_annual_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chosen value per company, metric and fiscal year (tag priority, then recency)."""
    return fx.best_annual_fact(_annual(spark, base_dir))


def align_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chosen revenue, gross profit and cost of each company-year side by side."""
    return fx.align_metrics(fx.best_annual_fact(_annual(spark, base_dir)))


def tag_usage_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which tags companies use per fiscal year, and how often each tag is chosen."""
    annual = _annual(spark, base_dir)
    return fx.tag_usage_profile(annual, fx.best_annual_fact(annual))


def amendment_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company-years whose chosen value comes from an amended filing, with the original value."""
    return fx.amendment_audit(_annual(spark, base_dir))


def restatement_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annual periods a company reported with different values in later reports."""
    return fx.restatement_audit(_annual(spark, base_dir))


def tag_switch_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where a company's figures switch to another accounting tag, and how far the switch alone moves them."""
    return fx.tag_switch_breaks(_annual(spark, base_dir))


def mixed_filing_margins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company-years whose margin combines figures of different filings or periods, and the margin within one filing."""
    ensure_checkpoint_dir(spark)
    lists = fx.latest_fact_lists(_docs(spark, base_dir), fields=FILING_FIELDS)
    return fl.mixed_filing_margins(fx.annual_fact_filter(explode_facts(lists)).checkpoint())


# -- margin history ----------------------------------------------------------------


def build_margin_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company-year gross-margin history of the current constituents, rebuilt from their documents."""
    return mg.build_margin_history(_constituents(spark, base_dir), _docs(spark, base_dir))


def _point_in_time(spark, base_dir):
    """Valid pages, and the margins that were public on their days."""
    tables = cons.valid_tables(_pages(spark, base_dir))
    listed = cons.snapshot_companies(tables)
    lists = mg.constituent_fact_lists(listed.select("cik").distinct(), _docs(spark, base_dir))
    return tables, pit.point_in_time_margins(listed, fx.annual_fact_filter(explode_facts(lists)))


def point_in_time_margins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listed company's newest margin that was public on the day of each index snapshot."""
    return _point_in_time(spark, base_dir)[1]


def survivorship_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far median margins are off when companies that have left the index are ignored."""
    tables, margins = _point_in_time(spark, base_dir)
    ensure_checkpoint_dir(spark)
    return pit.survivorship_gap(margins.checkpoint(), tables)


def company_energy_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each company's margin moves with each energy price over its own reporting periods."""
    constituents = _constituents(spark, base_dir)
    annual = fx.annual_fact_filter(explode_facts(mg.constituent_fact_lists(constituents, _docs(spark, base_dir))))
    aligned = fx.align_metrics(fx.best_annual_fact(annual, ("start_date",)), ("start_date", "end"))
    ensure_checkpoint_dir(spark)
    years = mg.margins_from_aligned(aligned).join(constituents, "cik").select(
        "cik", "ticker", "sector", "fiscal_year", "gross_profit_margin", F.col("revenue_start_date").alias("start"), F.col("revenue_end").alias("end")
    ).checkpoint()
    return ex.company_energy_exposure(years, ex.period_prices(_quotes(spark, base_dir), years))


def changed_value_filings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The filing behind every figure that a rebuild changes in the stored history."""
    lists = mg.constituent_fact_lists(_constituents(spark, base_dir), _docs(spark, base_dir), FILING_FIELDS)
    chosen = fx.best_annual_fact(fx.annual_fact_filter(explode_facts(lists)), ("doc_id", "accn"))
    return fl.changed_value_filings(_history(spark, base_dir), mg.margins_from_aligned(fx.align_metrics(chosen, ("doc_id", "accn"))))


def company_load_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per current constituent: whether its document loaded and how many rows it produced."""
    constituents = _constituents(spark, base_dir)
    # The fact lists feed the status, the facts and the rebuilt rows; they
    # are checkpointed so the documents are parsed once.
    ensure_checkpoint_dir(spark)
    lists = mg.constituent_fact_lists(constituents, _docs(spark, base_dir)).checkpoint(eager=True)
    facts = explode_facts(lists)
    current = mg.history_from_facts(constituents, facts)
    return mg.company_load_status(constituents, lists, facts, current)


def refresh_margin_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh constituents, rebuild them, merge with the stored history and publish the result."""
    return rf.refresh_margin_history(
        spark,
        _pages(spark, base_dir),
        _docs(spark, base_dir),
        table_path(base_dir, "margin_history"),
        run_folder(spark, "refresh"),
    )


def yearly_refresh_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the yearly refreshes from stored pages and documents, each starting from the one before."""
    return rf.replay_yearly_refreshes(spark, _pages(spark, base_dir), _docs(spark, base_dir), run_folder(spark, "yearly_replay"))


def margin_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast each company's next margin, and what earlier forecasts would have been."""
    ensure_checkpoint_dir(spark)
    return fc.margin_forecast(spark, _history(spark, base_dir), _panel(spark, base_dir))


def history_restart_after_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run a restartable refresh to completion; called again after a stop, it resumes over the same inputs."""
    inputs = [table_path(base_dir, name) for name in ("index_pages", "facts_docs", "margin_history")]
    job = rf.RestartableRefresh(spark, job_folder(spark, "restartable_refresh", *inputs))
    return job.run(_pages(spark, base_dir), _docs(spark, base_dir), inputs[-1])


def history_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored history with declared types and ten-digit company ids."""
    return _history(spark, base_dir)


def departed_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored history of companies no longer listed, flagged as departed."""
    constituents = _constituents(spark, base_dir)
    return hist.departed_history(_history(spark, base_dir), constituents)


def history_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored history against the refreshed one (the rows a refresh would publish)."""
    new = rf.rebuilt_history(
        spark,
        _pages(spark, base_dir),
        _docs(spark, base_dir),
        table_path(base_dir, "margin_history"),
        run_folder(spark, "history_diff"),
    )
    return hist.history_diff(_history(spark, base_dir), new)


def csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the history as header CSV and return the rows read back."""
    path = f"{run_folder(spark, 'history_csv')}/history"
    write_csv(_history(spark, base_dir), path)
    return read_csv(spark, path, HISTORY_SCHEMA)


def coverage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the coverage table of the stored history as header CSV and return it."""
    stored = read_table(spark, base_dir, "margin_history")
    path = f"{run_folder(spark, 'coverage')}/coverage"
    write_csv(hist.coverage_summary(stored), path)
    return hist.ordered_coverage(read_csv(spark, path, hist.COVERAGE_SCHEMA))


def margin_change_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each company's first and last reported margin and the change between them."""
    return hist.margin_change_summary(_history(spark, base_dir))


def long_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """History of companies with at least fifteen reported margins."""
    return hist.long_history(_history(spark, base_dir))


# -- margin series ----------------------------------------------------------------------


def market_median_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median margin across all companies per fiscal year."""
    return mk.market_median_margin(_history(spark, base_dir))


def sector_median_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median company margin per sector and fiscal year: the base of the sector analysis."""
    return mk.sector_median_margin(_history(spark, base_dir))


def approx_sector_median_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sector-year medians from a bounded-memory quantile sketch, for very large histories."""
    return mk.approx_sector_median_margin(_history(spark, base_dir))


def peer_margin_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each company's margin stands among its sub-industry peers, and whether it gains or loses ground."""
    return mk.peer_margin_position(_history(spark, base_dir))


def margin_yoy_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-on-year change of each sector's median margin."""
    return mk.margin_yoy_change(mk.sector_median_margin(_history(spark, base_dir)))


def margin_vs_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market median margin beside the annual mean crude oil and natural gas prices."""
    return mk.margin_vs_prices(mk.market_median_margin(_history(spark, base_dir)), _panel(spark, base_dir))


def indexed_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market margin and two fuel prices rebased to 100 at their first shared year, for charts."""
    return mk.indexed_series(margin_vs_prices(spark, base_dir))


def pre_post_shock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sector's mean median margin before and after the energy price shock, and the change."""
    return mk.pre_post_shock(mk.sector_median_margin(_history(spark, base_dir)))


def composition_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sector's yearly margin change within the same companies, and the effect of who reports."""
    return mk.composition_effect(_history(spark, base_dir))


# -- prices --------------------------------------------------------------------------------


def fuel_quote_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write clean quotes and the quarantine of unpriced quotes; return the clean ones."""
    folder = run_folder(spark, "quotes")
    clean, quarantine = pr.fuel_quote_ingest(_quotes(spark, base_dir))
    clean.write.parquet(f"{folder}/clean")
    quarantine.write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/clean")


def annual_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly min, max, mean, median and consecutive-change volatility per fuel from raw quotes."""
    return pr.annual_price_stats(_quotes(spark, base_dir))


def prices_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the wide annual panel from quotes as header CSV and return it."""
    wide = pr.prices_wide(pr.annual_price_stats(_quotes(spark, base_dir)))
    path = f"{run_folder(spark, 'price_panel')}/price_panel"
    write_csv(wide.orderBy("year"), path)
    return read_price_panel(spark, path, PANEL_FUELS, PRICE_STATISTICS)


def prices_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide annual price panel as one row per fuel and year."""
    return pr.prices_long(_panel(spark, base_dir))


def price_yoy_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Absolute and fractional year-on-year change of each panel fuel's annual mean price."""
    return pr.price_yoy_change(pr.prices_long(_panel(spark, base_dir)))


def daily_fuel_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily quote count, range, mean and closing price per fuel."""
    return pr.daily_fuel_price(_quotes(spark, base_dir))


def fuel_price_comovement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which energy prices move together from month to month."""
    return pr.fuel_price_comovement(_quotes(spark, base_dir))


def late_quote_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late quotes arrive, per fuel and observation year."""
    return pr.late_quote_report(_quotes(spark, base_dir))


def duplicate_quote_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated deliveries of the same quote, per source."""
    return pr.duplicate_quote_report(_quotes(spark, base_dir))


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based 10th, 50th and 90th percentile prices per fuel and year."""
    return pr.approx_price_quantiles(_quotes(spark, base_dir))


def panel_quote_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published panel means against means computed from raw quotes."""
    return pr.panel_quote_gap(pr.prices_long(_panel(spark, base_dir)), _quotes(spark, base_dir))


# -- sensitivity -----------------------------------------------------------------------------


def _sensitivity_panel(spark, base_dir):
    margins = mk.margin_yoy_change(mk.sector_median_margin(_history(spark, base_dir)))
    changes = pr.price_yoy_change(pr.prices_long(_panel(spark, base_dir)))
    return sn.sector_fuel_panel(margins, changes)


def sector_fuel_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sector's yearly margin change paired with each fuel's yearly price change."""
    return _sensitivity_panel(spark, base_dir)


def sector_fuel_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of sector margin changes with absolute fuel price changes."""
    return sn.sector_fuel_correlation(_sensitivity_panel(spark, base_dir))


def sensitivity_significance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which sector-fuel correlations are stronger than chance gives among so many."""
    return sn.sensitivity_significance(sector_fuel_correlation(spark, base_dir))


def level_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Margin change per unit of crude oil, natural gas and electricity price change."""
    return sn.level_sensitivity(_sensitivity_panel(spark, base_dir))


def price_shock_scenario(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sector's estimated margin change for a ten percent natural gas price rise."""
    return sn.price_shock_scenario(_sensitivity_panel(spark, base_dir))


def multi_fuel_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation and ten-percent effect for every sector and fuel."""
    return sn.multi_fuel_sensitivity(_sensitivity_panel(spark, base_dir))


def fuel_impact_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sector correlation and ten-percent effect per fuel."""
    return sn.fuel_impact_summary(multi_fuel_sensitivity(spark, base_dir))


def sector_fuel_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sectors ranked by how much a ten percent price rise hurts them, averaged over fuels."""
    return sn.sector_fuel_rank(multi_fuel_sensitivity(spark, base_dir))


def sensitivity_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-percent effects as a sector by fuel matrix, for heatmaps."""
    return sn.sensitivity_matrix(multi_fuel_sensitivity(spark, base_dir))


# -- insolvency panel ----------------------------------------------------------------------------


def label_mapping_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source labels that do not map cleanly to a coarse sector, with their row counts."""
    return pn.label_mapping_report(*_panel_sources(spark, base_dir))


def sector_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each source's measures summed onto the coarse sectors per year."""
    return pn.sector_crosswalk(*_panel_sources(spark, base_dir))


def source_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the source coverage table and return it."""
    coverage = pn.source_coverage(pn.sector_crosswalk(*_panel_sources(spark, base_dir)))
    path = f"{run_folder(spark, 'source_coverage')}/source_coverage"
    coverage.write.parquet(path)
    return spark.read.parquet(path)


def _sector_year_panel(spark, base_dir):
    return pn.sector_year_panel(pn.sector_crosswalk(*_panel_sources(spark, base_dir)), _panel(spark, base_dir))


def sector_year_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the sector-year panel as Parquet and return it."""
    path = f"{run_folder(spark, 'sector_year_panel')}/panel"
    _sector_year_panel(spark, base_dir).write.parquet(path)
    return spark.read.parquet(path)


def lagged_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lagged energy intensity of each sector-year and its interaction with the price shock."""
    return pn.lagged_exposure(_sector_year_panel(spark, base_dir))


def two_way_fixed_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the fixed-effects baseline, write the coefficient table and return it."""
    exposure = pn.lagged_exposure(_sector_year_panel(spark, base_dir), keep=["sector_insolvencies"])
    coefficients = pn.two_way_fixed_effects(spark, exposure)
    path = f"{run_folder(spark, 'fixed_effects')}/coefficients"
    coefficients.write.parquet(path)
    return spark.read.parquet(path)


def insolvency_response_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """In which years around an energy price shock the more energy-intensive sectors see more insolvencies."""
    ensure_checkpoint_dir(spark)
    panel = _sector_year_panel(spark, base_dir).checkpoint()
    return pn.insolvency_response_path(spark, pn.lagged_exposure(panel), panel)


def company_margin_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit how margins of energy-exposed companies respond to gas prices, write the coefficients and return them."""
    baskets = read_table(spark, base_dir, "sector_baskets")
    path = f"{run_folder(spark, 'margin_regression')}/coefficients"
    pn.company_margin_regression(spark, _history(spark, base_dir), baskets, _panel(spark, base_dir)).write.parquet(path)
    return spark.read.parquet(path)


def procedure_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each insolvency procedure within each sector and year."""
    cases = read_table(spark, base_dir, "insolvency_cases")
    crosswalk = read_table(spark, base_dir, "label_crosswalk")
    return pn.procedure_mix(pn.mapped_notices(cases, crosswalk))


# -- streams over stored tables -------------------------------------------------------------------
#
# Each job reads the files of its table as a stream and keeps its state and checkpoint in a folder
# that belongs to the table, so a call after a stop goes on where the stopped one was.

FILES_PER_BATCH = 100


def _files(base_dir, name):
    """A pattern for the stored table, which streams accept for a single file as well as for a folder."""
    return table_path(base_dir, f"{{{name}}}")


def quotes_stream_annual_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annual price statistics from the quote files as they arrive."""
    source = table_path(base_dir, "fuel_quotes")
    folder = job_folder(spark, "quote_stream", source)
    return stream_annual_price_stats(spark, _files(base_dir, "fuel_quotes"), f"{folder}/state", f"{folder}/checkpoint", FILES_PER_BATCH)


def insolvency_stream_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insolvency cases and companies per sector and year from the notice files as they arrive."""
    source = table_path(base_dir, "insolvency_cases")
    folder = job_folder(spark, "insolvency_stream", source, table_path(base_dir, "label_crosswalk"))
    crosswalk = read_table(spark, base_dir, "label_crosswalk")
    return stream_insolvency_counts(
        spark, _files(base_dir, "insolvency_cases"), crosswalk, f"{folder}/state", f"{folder}/checkpoint", FILES_PER_BATCH
    )


def incremental_history_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored history, brought up to date with company-facts documents as they arrive."""
    source = table_path(base_dir, "facts_docs")
    others = [table_path(base_dir, name) for name in ("index_pages", "margin_history")]
    folder = job_folder(spark, "history_upsert", source, *others)
    constituents = _constituents(spark, base_dir)
    return stream_history_upsert(
        spark, _files(base_dir, "facts_docs"), _history(spark, base_dir), constituents,
        f"{folder}/state", f"{folder}/checkpoint", FILES_PER_BATCH,
    )


# -- publishing jobs -----------------------------------------------------------------------------


def energy_sensitivity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish every margin-versus-energy table; returns the manifest of written tables."""
    return rp.energy_sensitivity_report(
        spark,
        _history(spark, base_dir),
        _panel(spark, base_dir),
        read_table(spark, base_dir, "sector_baskets"),
        run_folder(spark, "energy_sensitivity_report"),
    )


def insolvency_panel_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the panel, its coverage and the fixed-effects coefficients; return the coefficients."""
    cases, energy, output, crosswalk = _panel_sources(spark, base_dir)
    return rp.insolvency_panel_study(
        spark, cases, energy, output, crosswalk, _panel(spark, base_dir), run_folder(spark, "insolvency_panel")
    )


def exposure_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly median margin of the high and lower energy-exposure baskets, and their gap."""
    return mk.exposure_baskets(_history(spark, base_dir), read_table(spark, base_dir, "sector_baskets"))


def history_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company: years with margins, derived gross profit, missing margins and zero revenue."""
    return hist.history_quality_report(_history(spark, base_dir))


def sector_margin_dispersion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quartiles of company margins per sector and year, and their spread."""
    return mk.sector_margin_dispersion(_history(spark, base_dir))


def sector_fuel_sensitivity_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sector-fuel correlation and ten-percent effect fitted before and after the shock."""
    return sn.sensitivity_by_period(_sensitivity_panel(spark, base_dir))
