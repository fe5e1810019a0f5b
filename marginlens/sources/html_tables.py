"""The first table of stored HTML pages, extracted with JVM expressions.

Comments are removed first.  The page is then cut at the start and end tags of tables and the pieces
are followed with a nesting depth until the first table closes: its own rows and cells are kept, and of
a table nested in a cell only the text remains, as part of that cell.  The first ``<tr>`` holds the
headers, every later ``<tr>`` is a data row.  Closing tags are optional, as in real pages: a row ends
where the next row starts, a cell where the next cell or the row ends.  Later tables are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.functions.text import TAG_REST, cell_text

_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
_TABLE_TAG = r"(?i)(?=<table\b|</table\s*>)"
_ROW = rf"(?is)<tr\b{TAG_REST}(.*?)(?=<tr\b|$)"
_CELL = rf"(?is)<t[hd]\b{TAG_REST}(.*?)(?=<t[hd]\b|</tr\s*>|$)"


def _first_table_html(html: Column) -> Column:
    """Markup of the first table, without that of tables inside it; empty when the page has none."""

    def follow(state: Column, piece: Column) -> Column:
        depth = state["depth"]  # -1 once the first table has closed
        now = (
            F.when(depth < 0, F.lit(-1))
            .when(piece.rlike(r"(?i)^<table\b"), depth + 1)
            .when(depth == 0, F.lit(0))
            .when(depth == 1, F.lit(-1))
            .otherwise(depth - 1)
        )
        text = F.when(now <= 0, F.lit("")).when(now == 1, piece).otherwise(F.regexp_replace(piece, f"<{TAG_REST}", ""))
        return F.struct(now.alias("depth"), F.concat(state["text"], text).alias("text"))

    pieces = F.split(F.regexp_replace(html, _COMMENT, ""), _TABLE_TAG)
    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    return F.aggregate(pieces, start, follow, lambda state: state["text"])


def first_table(pages: DataFrame) -> DataFrame:
    """Adds ``has_table``, ``header_cells`` and ``data_rows`` (cell texts per row).

    Cell text has markup removed, character references decoded and Unicode
    white space trimmed at both ends.  Pages without a table get ``has_table``
    false, no header cells and no rows.  The result leaves through a generator,
    so a later filter on it does not parse the page a second time.
    """

    def table(markup: Column) -> Column:
        rows = F.regexp_extract_all(markup, F.lit(_ROW), 1)
        cells = F.transform(rows, lambda r: F.transform(F.regexp_extract_all(r, F.lit(_CELL), 1), cell_text))
        return F.struct(
            F.coalesce(markup != "", F.lit(False)).alias("has_table"),
            F.coalesce(cells, F.array().cast("array<array<string>>")).alias("_cells"),
        )

    parsed = F.transform(F.array(_first_table_html(F.col("html"))), table)
    return (
        pages.select("*", F.inline_outer(parsed))
        .withColumn("header_cells", F.coalesce(F.try_element_at("_cells", F.lit(1)), F.array().cast("array<string>")))
        .withColumn("data_rows", F.slice("_cells", 2, F.greatest(F.size("_cells") - 1, F.lit(0))))
        .drop("_cells")
    )


def html_table_scan(pages: DataFrame) -> DataFrame:
    """One row per data cell of each page's first table, keyed by header.

    Columns: page_id, row_pos (1-based data row), col_pos (0-based cell),
    header (text of the header cell at that position, NULL past the last
    header) and value (cell text).
    """
    tables = first_table(pages.select("page_id", "html")).select(
        "page_id", "header_cells", "data_rows"
    )
    rows = tables.select(
        "page_id", "header_cells", F.posexplode("data_rows").alias("row_idx", "cells")
    )
    cells = rows.select(
        "page_id",
        "header_cells",
        (F.col("row_idx") + 1).cast("int").alias("row_pos"),
        F.posexplode("cells").alias("col_pos", "raw"),
    )
    return cells.select(
        "page_id",
        "row_pos",
        F.col("col_pos").cast("int").alias("col_pos"),
        F.try_element_at("header_cells", F.col("col_pos") + 1).alias("header"),
        F.col("raw").alias("value"),
    )
