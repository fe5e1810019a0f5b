"""The stored margin history: typed scan, departures, merge, diff and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginlens.constants import DERIVED_GROSS_PROFIT
from marginlens.functions.text import pad_cik
from marginlens.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA
from marginlens.sources.csv_tables import read_csv
from marginlens.sources.tables import path_exists


def typed_history(raw: DataFrame) -> DataFrame:
    """The 17 history columns cast to their declared types, cik padded to ten digits."""
    columns = []
    for field in HISTORY_SCHEMA.fields:
        col = F.col(field.name).cast(field.dataType)
        if field.name == "cik":
            col = pad_cik(col)
        columns.append(col.alias(field.name))
    return raw.select(*columns)


def history_scan(spark: SparkSession, path: str | None) -> DataFrame:
    """The stored history with declared types; a missing history, or none, gives zero rows.

    A name ending in ``.csv`` is read as header CSV, any other as Parquet.
    """
    if path is None:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    if path.rstrip("/").endswith(".csv"):
        return history_csv_scan(spark, path)
    if not path_exists(spark, path):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return typed_history(spark.read.parquet(path))


def departed_history(history: DataFrame, constituents: DataFrame) -> DataFrame:
    """Rows of companies that are no longer constituents, flagged as departed."""
    return history.join(constituents.select("cik"), "cik", "left_anti").withColumn(
        "is_current_constituent", F.lit(False)
    ).select(*HISTORY_COLUMNS)


def merge_history(current: DataFrame, prior: DataFrame, constituents: DataFrame) -> DataFrame:
    """Rebuilt rows plus the frozen rows of departed companies.

    Whole companies are replaced: every prior row of a current constituent is
    dropped, even when its rebuild gave no rows.  Should a (cik, fiscal_year)
    still occur twice, the rebuilt row wins.
    """
    departed = departed_history(prior, constituents)
    stacked = departed.withColumn("_batch", F.lit(0)).unionByName(current.withColumn("_batch", F.lit(1)))
    return latest_per_company_year(stacked, "_batch")


COVERAGE_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("security", T.StringType()),
        T.StructField("is_current_constituent", T.BooleanType()),
        T.StructField("first_year", T.IntegerType()),
        T.StructField("last_year", T.IntegerType()),
        T.StructField("n_years", T.LongType()),
    ]
)


def ordered_coverage(coverage: DataFrame) -> DataFrame:
    """Coverage rows of current constituents first, then by ticker."""
    return coverage.orderBy(F.col("is_current_constituent").desc_nulls_last(), F.col("ticker").asc_nulls_last())


def coverage_summary(history: DataFrame) -> DataFrame:
    """Years covered per (ticker, security, current flag); NULL values form their own groups."""
    return ordered_coverage(
        history.groupBy("ticker", "security", "is_current_constituent").agg(
            F.min("fiscal_year").cast("int").alias("first_year"),
            F.max("fiscal_year").cast("int").alias("last_year"),
            F.count(F.lit(1)).alias("n_years"),
        )
    )


def history_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every added, removed or changed company-year between two histories.

    NULL equals NULL and doubles are compared exactly; ``changed_columns``
    lists the differing columns in history order.
    """
    value_columns = [c for c in HISTORY_COLUMNS if c not in ("cik", "fiscal_year")]
    o = old.select("cik", "fiscal_year", F.struct(*value_columns).alias("o"), F.lit(True).alias("in_old"))
    n = new.select("cik", "fiscal_year", F.struct(*value_columns).alias("n"), F.lit(True).alias("in_new"))
    joined = o.join(n, ["cik", "fiscal_year"], "full_outer")
    differs = [
        F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in value_columns
    ]
    changed = F.filter(F.array(*differs), lambda x: x.isNotNull())
    change = (
        F.when(F.col("in_old").isNull(), F.lit("added"))
        .when(F.col("in_new").isNull(), F.lit("removed"))
        .when(F.size(changed) > 0, F.lit("changed"))
    )
    both = F.col("in_old").isNotNull() & F.col("in_new").isNotNull()
    return joined.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "cik",
        F.col("fiscal_year").cast("int").alias("fiscal_year"),
        "change",
        F.col("o.gross_profit_margin").alias("old_margin"),
        F.col("n.gross_profit_margin").alias("new_margin"),
        F.when(both, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )


def margin_change_summary(history: DataFrame) -> DataFrame:
    """Each company's first and last reported margin, their years and the change."""
    reported = history.filter(F.col("gross_profit_margin").isNotNull())
    return (
        reported.groupBy("cik")
        .agg(
            F.max_by("ticker", "fiscal_year").alias("ticker"),
            F.min("fiscal_year").alias("first_year"),
            F.min_by("gross_profit_margin", "fiscal_year").alias("first_margin"),
            F.max("fiscal_year").alias("last_year"),
            F.max_by("gross_profit_margin", "fiscal_year").alias("last_margin"),
            F.count(F.lit(1)).alias("n_years"),
        )
        .select(
            "cik",
            "ticker",
            F.col("first_year").cast("int"),
            "first_margin",
            F.col("last_year").cast("int"),
            "last_margin",
            (F.col("last_margin") - F.col("first_margin")).alias("change"),
            "n_years",
        )
    )


def long_history(history: DataFrame, min_years: int = 15) -> DataFrame:
    """All rows of companies with at least ``min_years`` reported margins."""
    counts = (
        history.filter(F.col("gross_profit_margin").isNotNull())
        .groupBy("cik")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= min_years)
    )
    return history.join(counts, "cik", "left_semi").select(*HISTORY_COLUMNS)


def history_quality_report(history: DataFrame) -> DataFrame:
    """Per company: how much of its history is reported, derived, missing or degenerate.

    Counts the company-years, those with a margin, those whose gross profit
    was derived as revenue minus cost, those with a NULL margin and those with
    zero revenue, plus the year range; the ticker is the latest year's.
    """
    derived = F.col("gross_profit_source") == F.lit(DERIVED_GROSS_PROFIT)
    return history.groupBy("cik").agg(
        F.max_by("ticker", "fiscal_year").alias("ticker"),
        F.min("fiscal_year").cast("int").alias("first_year"),
        F.max("fiscal_year").cast("int").alias("last_year"),
        F.count(F.lit(1)).alias("n_years"),
        F.count("gross_profit_margin").alias("n_with_margin"),
        F.count(F.when(derived, 1)).alias("n_derived_gross_profit"),
        F.count(F.when(F.col("gross_profit_margin").isNull(), 1)).alias("n_null_margin"),
        F.count(F.when(F.col("revenue") == 0, 1)).alias("n_zero_revenue"),
    )


def latest_per_company_year(batches: DataFrame, order_column: str) -> DataFrame:
    """Stacked history batches reduced to one row per (cik, fiscal_year): the last by ``order_column``."""
    return (
        batches.groupBy("cik", "fiscal_year")
        .agg(F.max_by(F.struct(*HISTORY_COLUMNS), F.col(order_column)).alias("row"))
        .select(*[F.col(f"row.{c}").alias(c) for c in HISTORY_COLUMNS])
    )


def history_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """A history stored as header CSV, typed and with padded CIKs; a missing file gives zero rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return typed_history(read_csv(spark, path, HISTORY_SCHEMA))
