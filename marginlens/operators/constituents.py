"""Index constituents from fetched pages: validation, snapshots, changes and spells.

A *snapshot* is a page with status 200 whose first table carries the required
headers.  Its companies are the table rows normalized (ticker ``.`` -> ``-``,
ten-digit CIK) and reduced to one row per CIK, the smallest ticker winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.constants import CONSTITUENT_HEADERS, REQUIRED_HEADERS
from marginlens.functions.text import cik_from_text, normalize_ticker
from marginlens.plans.workspace import ensure_checkpoint_dir
from marginlens.sources.html_tables import first_table


def _required():
    return F.array(*[F.lit(h) for h in REQUIRED_HEADERS])


class ConstituentPageError(ValueError):
    """A page that must provide constituents has no table or lacks required headers."""


def _validated(pages: DataFrame) -> DataFrame:
    tables = first_table(pages.filter(F.col("http_status") == 200))
    headers = F.col("header_cells")
    missing = F.when(
        F.col("has_table"), F.array_sort(F.array_except(_required(), F.col("headers")))
    ).otherwise(_required())
    return (
        tables.withColumn("headers", headers)
        .withColumn("missing_headers", missing)
        .withColumn("n_rows", F.when(F.col("has_table"), F.size("data_rows")).otherwise(0))
        .withColumn("is_valid", F.col("has_table") & (F.size("missing_headers") == 0))
    )


def page_validation(pages: DataFrame) -> DataFrame:
    """One row per page fetched with status 200: does its first table carry the required headers?"""
    return _validated(pages).select(
        "page_id",
        "url",
        "fetched_at",
        "has_table",
        "missing_headers",
        F.col("n_rows").cast("int").alias("n_rows"),
        "is_valid",
    )


def fetch_failures(pages: DataFrame) -> DataFrame:
    """Failed fetches (status other than 200) per url and status, with first and last time."""
    return (
        pages.filter(F.col("http_status") != 200)
        .groupBy("url", "http_status")
        .agg(
            F.count(F.lit(1)).alias("n_fetches"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
        )
    )


def _page_rows(validated: DataFrame) -> DataFrame:
    """Normalized constituent rows of validated pages (one row per table row with a CIK)."""
    positions = {
        column: F.array_position("headers", header) for header, column in CONSTITUENT_HEADERS.items()
    }
    rows = validated.select(
        "page_id",
        "url",
        "fetched_at",
        *[pos.alias(f"_{column}_pos") for column, pos in positions.items()],
        F.explode("data_rows").alias("cells"),
    )
    picked = rows.select(
        "page_id",
        "url",
        "fetched_at",
        *[
            F.try_element_at("cells", F.col(f"_{column}_pos").cast("int")).alias(column)
            for column in positions
        ],
    )
    return picked.select(
        "page_id",
        "url",
        "fetched_at",
        normalize_ticker(F.col("ticker")).alias("ticker"),
        "security",
        "sector",
        "sub_industry",
        cik_from_text(F.col("cik")).alias("cik"),
    ).filter(F.col("cik").isNotNull())


def _smallest_ticker(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ticker wins whole (NULL tickers last)."""
    best = F.min(
        F.struct(
            F.col("ticker").isNull().alias("no_ticker"),
            "ticker",
            "security",
            "sector",
            "sub_industry",
        )
    ).alias("best")
    return rows.groupBy(*keys).agg(best).select(
        *keys, "best.ticker", "best.security", "best.sector", "best.sub_industry"
    )


def valid_tables(pages: DataFrame) -> DataFrame:
    """Tables of valid pages, parsed once and kept in the shared folder, as several steps read them."""
    ensure_checkpoint_dir(pages.sparkSession)
    tables = _validated(pages).filter("is_valid")
    return tables.select("page_id", "url", "fetched_at", "headers", "data_rows").checkpoint()


def snapshots(tables: DataFrame) -> DataFrame:
    """Valid pages numbered per url in fetch order: url, page_id, fetched_at, snap_idx, is_last."""
    valid = tables.select("url", "page_id", "fetched_at")
    order = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    latest = Window.partitionBy("url")
    return valid.withColumn("snap_idx", F.row_number().over(order)).withColumn(
        "is_last", F.col("snap_idx") == F.max("snap_idx").over(latest)
    )


def snapshot_companies(tables: DataFrame) -> DataFrame:
    """Companies of every valid snapshot, one row per (page_id, cik)."""
    return _smallest_ticker(_page_rows(tables), ["page_id", "url", "fetched_at", "cik"])


def latest_pages(pages: DataFrame) -> DataFrame:
    """Per url, its latest page fetched with status 200 (latest fetched_at, then page_id)."""
    ok = pages.filter(F.col("http_status") == 200)
    keys = ok.groupBy("url").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")
    )
    return ok.join(keys, ["url", "page_id"], "left_semi")


def check_constituent_pages(validated: DataFrame) -> None:
    """Raise when a page that must provide constituents has no table or lacks headers.

    The message counts all such pages and names the first of them;
    ``page_validation`` lists every one.
    """
    bad = validated.filter(~F.col("is_valid")).select("url", "missing_headers")
    count = bad.count()
    if count:
        named = bad.orderBy("url").limit(20).collect()
        detail = "; ".join(f"{row.url}: missing {', '.join(row.missing_headers)}" for row in named)
        more = f"; and {count - len(named)} more, see page_validation" if count > len(named) else ""
        raise ConstituentPageError(f"{count} constituent pages without the required table: {detail}{more}")


def current_constituents(pages: DataFrame, check: bool = True) -> DataFrame:
    """One normalized row per CIK from each url's latest status-200 page.

    Fails (``ConstituentPageError``) naming the url and the sorted missing
    headers when such a page has no table or lacks a required header.  Across
    urls, the row with the smallest ticker wins whole.
    """
    validated = _validated(latest_pages(pages))
    if check:
        check_constituent_pages(validated)
    rows = _page_rows(validated.filter("is_valid"))
    return _smallest_ticker(rows, ["cik"]).select(
        "ticker", "security", "sector", "sub_industry", "cik"
    )


def constituent_changes(pages: DataFrame) -> DataFrame:
    """Companies that joined or left each url between consecutive valid snapshots."""
    tables = valid_tables(pages)
    snaps = snapshots(tables)
    companies = snapshot_companies(tables).join(
        snaps.select("page_id", "snap_idx"), "page_id"
    )
    earlier = companies.select(
        "url",
        (F.col("snap_idx") + 1).alias("snap_idx"),
        "cik",
        F.col("ticker").alias("earlier_ticker"),
    )
    later = companies.select("url", "snap_idx", "cik", F.col("ticker").alias("later_ticker"))
    paired = earlier.join(later, ["url", "snap_idx", "cik"], "full_outer").filter(
        F.col("earlier_ticker").isNull() | F.col("later_ticker").isNull()
    )
    # A row is only a change when both snapshots exist: keep pairs whose later
    # snapshot exists and whose earlier one is not before the first.
    with_time = paired.join(
        snaps.select("url", "snap_idx", F.col("fetched_at").alias("changed_at")),
        ["url", "snap_idx"],
    ).filter(F.col("snap_idx") > 1)
    return with_time.select(
        "url",
        "changed_at",
        "cik",
        F.coalesce("later_ticker", "earlier_ticker").alias("ticker"),
        F.when(F.col("earlier_ticker").isNull(), F.lit("joined")).otherwise(F.lit("left")).alias(
            "change"
        ),
    )


def membership_spells(pages: DataFrame) -> DataFrame:
    """Maximal runs of consecutive valid snapshots of a url that all contain a company."""
    tables = valid_tables(pages)
    companies = snapshot_companies(tables).join(
        snapshots(tables).select("page_id", "snap_idx", "is_last"), "page_id"
    )
    run = Window.partitionBy("url", "cik").orderBy("snap_idx")
    islands = companies.withColumn("spell", F.col("snap_idx") - F.row_number().over(run))
    return islands.groupBy("url", "cik", "spell").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).cast("int").alias("n_snapshots"),
        F.max(F.col("is_last").cast("int")).cast("boolean").alias("is_open"),
    ).drop("spell")


def share_class_report(pages: DataFrame) -> DataFrame:
    """Companies listed under two or more tickers on the latest valid page of each url."""
    tables = valid_tables(pages)
    latest = snapshots(tables).filter("is_last").select("page_id")
    listed = _page_rows(tables.join(latest, "page_id", "left_semi"))
    rows = listed.select("cik", "ticker").filter(F.col("ticker").isNotNull())
    distinct = rows.distinct()
    counted = distinct.groupBy("cik").agg(F.count(F.lit(1)).alias("n"))
    multi = distinct.join(counted.filter(F.col("n") >= 2), "cik", "left_semi")
    return multi.groupBy("cik").agg(
        F.array_sort(F.collect_list("ticker")).alias("tickers"), F.min("ticker").alias("kept_ticker")
    )
