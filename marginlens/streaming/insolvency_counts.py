"""Sector-year insolvency counts kept current as notices are published.

A notice counts for the year of its notice date whenever it arrives, and a
repeated case counts once.  Notices are mapped to coarse sectors through the
crosswalk as they arrive; unmapped ones are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginlens.operators.panel import mapped_notices
from marginlens.streaming.keyed_log import KeyedRecomputeLog, run_to_end

CASE_SCHEMA = T.StructType(
    [
        T.StructField("case_id", T.LongType()),
        T.StructField("company_number", T.StringType()),
        T.StructField("industry_label", T.StringType()),
        T.StructField("procedure", T.StringType()),
        T.StructField("notice_date", T.DateType()),
        T.StructField("published_at", T.TimestampNTZType()),
    ]
)

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("sector", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("n_cases", T.LongType()),
        T.StructField("n_companies", T.LongType()),
    ]
)


def sector_year_counts(notices: DataFrame) -> DataFrame:
    """Distinct cases and distinct companies per sector and year."""
    return notices.groupBy("sector", "year").agg(
        F.count_distinct("case_id").alias("n_cases"),
        F.count_distinct("company_number").alias("n_companies"),
    ).select("sector", F.col("year").cast("int"), "n_cases", "n_companies")


def stream_insolvency_counts(
    spark: SparkSession,
    source_dir: str,
    crosswalk: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Process all notice files in ``source_dir`` (oldest first) and return current counts."""
    log = KeyedRecomputeLog(
        spark, state_dir, ["sector", "year"], sector_year_counts, partition_by=["year"]
    )
    stream = (
        spark.readStream.schema(CASE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )

    def notices(cases: DataFrame) -> DataFrame:
        return mapped_notices(cases, crosswalk).select("case_id", "company_number", "sector", "year")

    run_to_end(stream, lambda df, batch_id: log.append(notices(df), batch_id), checkpoint_dir)
    log.refresh(notices(stream).schema)
    return log.current(COUNTS_SCHEMA).select(*COUNTS_SCHEMA.fieldNames())
