"""Header CSV output and input that round-trips text exactly.

Quotes are escaped by doubling (RFC 4180), leading and trailing spaces are
kept and values may span lines.  A NULL is written as the conventional ``\\N``
marker and an empty string as a quoted empty field, so the two stay distinct.
A text that begins with a backslash gets a second one in the file, so the text
``\\N`` is not taken for NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"
# A value may span lines, so a file is read by one task; this bounds its size.
ROWS_PER_FILE = 1_000_000

_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def _texts(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to its text columns."""
    return df.select([change(F.col(f"`{f.name}`")).alias(f.name) if f.dataType == T.StringType() else F.col(f"`{f.name}`") for f in df.schema.fields])


def _escaped(text: Column) -> Column:
    return F.when(text.startswith("\\"), F.concat(F.lit("\\"), text)).otherwise(text)


def _unescaped(text: Column) -> Column:
    return F.when(text.startswith("\\\\"), text.substr(F.lit(2), F.length(text))).otherwise(text)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a folder of header CSV part files (by default only into a new folder)."""
    _texts(df, _escaped).write.mode(mode).options(**_WRITE, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV folder written by ``write_csv`` with declared types."""
    return _texts(spark.read.schema(schema).options(**_READ).csv(path), _unescaped)


def price_panel_schema(fuels, statistics) -> T.StructType:
    """``year`` and one DOUBLE column per fuel and statistic, ``<Fuel>_<statistic>``."""
    return T.StructType(
        [T.StructField("year", T.IntegerType())]
        + [T.StructField(f"{f}_{s}", T.DoubleType()) for f in fuels for s in statistics]
    )


def read_price_panel(spark: SparkSession, path: str, fuels, statistics) -> DataFrame:
    """Read a wide annual price panel written as header CSV, with declared types."""
    return read_csv(spark, path, price_panel_schema(fuels, statistics))
