"""Constituent pages: table extraction against a brute-force HTML parser, and edge cases."""

from __future__ import annotations

import datetime as dt
import os
from html.parser import HTMLParser

import pytest

from marginlens.operators import constituents as cons
from marginlens.sources.html_tables import html_table_scan
from marginlens.sources.tables import read_table
from tests.conftest import data_root


class _FirstTable(HTMLParser):
    """Cells of the first table, read with Python's own HTML parser."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows, self.row, self.cell = [], None, None
        self.depth, self.done = 0, False

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            self.row.append("".join(self.cell).strip())
        self.cell = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            self.depth += 1
        elif self.depth == 1 and tag == "tr":
            self._close_cell()
            self.row = []
            self.rows.append(self.row)
        elif self.depth == 1 and tag in ("td", "th"):
            self._close_cell()
            self.cell = []

    def handle_endtag(self, tag):
        if not self.depth or self.done:
            return
        if self.depth > 1:
            self.depth -= tag == "table"
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_cell()
            self.row = None
        elif tag == "table":
            self._close_cell()
            self.done = True

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)


def brute_force_cells(page_id, html):
    parser = _FirstTable()
    parser.feed(html)
    parser.close()
    parser._close_cell()
    if not parser.rows:
        return []
    headers, out = parser.rows[0], []
    for r, row in enumerate(parser.rows[1:], start=1):
        for c, value in enumerate(row):
            out.append((page_id, r, c, headers[c] if c < len(headers) else None, value))
    return out


# Made-up pages for the test: layouts, entities, footnotes and share classes.
ODD_PAGES = [
    (
        101,
        "https://example.test/u/a",
        dt.datetime(2024, 1, 1),
        200,
        "<html><body><p>No table here.</p></body></html>",
    ),
    (
        102,
        "https://example.test/u/b",
        dt.datetime(2024, 1, 1),
        200,
        "<TABLE><TR><TH>Symbol<TH>Security<TH>GICS Sector<TH>GICS Sub-Industry</TABLE>",
    ),
    (
        103,
        "https://example.test/u/c",
        dt.datetime(2024, 1, 2),
        200,
        "<table class='x'><thead><tr><th scope=col>Symbol</th><th>Security</th><th>GICS Sector</th>"
        "<th>GICS Sub-Industry</th><th>Extra</th><th>CIK</th></tr></thead><tbody>"
        "<tr><td><a href='/q'>AAA.B</a>\n</td><td>Acme &amp; Sons, Inc.</td><td>Energy</td><td>Oil</td><td>x</td><td>42</td></tr>"
        "<tr><td>AAA.A </td><td>Acme &amp; Sons, Inc.</td><td>Energy</td><td>Oil</td><td>y</td><td>0000000042<sup>[1]</sup></td>"
        "<tr><td>&nbsp;BBB\t</td><td>Caf&#233; &#x2014; Ltd</td><td>Staples</td><td>Food</td><td></td><td>CIK 7</td></tr>"
        "<tr><td>CCC</td><td>No id</td><td>Staples</td><td>Food</td><td></td><td>n/a</td></tr>"
        "</tbody></table><table><tr><th>Other</th></tr><tr><td>ignored</td></tr></table>",
    ),
]


NESTED_PAGES = [
    "<table><tr><th>A<th>B<tr><td>1 <table><tr><td>in</td></tr></table> 2</td><td>3</td></tr><tr><td>4</table><table><tr><td>5</table>",
    "<!-- <table><tr><td>old</td></tr></table> --><table><tr><th>A</th></tr><tr><td>new<!-- </table> --></td></tr></table>",
    "</table><table><tr><td>A<tr><td>1&#150;2 S&amp P &#00000233; &notit; &#99999999999;</table>",
    "<table><tr><td>A<tr><td><table><tr><td><table><tr><td>x</table>y</table>z</td><td>end",
]


def test_nested_and_commented_tables(spark):
    pages = spark.createDataFrame(list(enumerate(NESTED_PAGES)), "page_id bigint, html string")
    got = [tuple(r) for r in html_table_scan(pages).collect()]
    assert sorted(got, key=str) == sorted((x for k, page in enumerate(NESTED_PAGES) for x in brute_force_cells(k, page)), key=str)
    assert {r[4] for r in got} >= {"1 in 2", "3", "4", "new", "1\u20132 S& P é ¬it; \ufffd"}


def _odd_pages(spark):
    return spark.createDataFrame(
        ODD_PAGES, "page_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string"
    )


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_table_scan_matches_html_parser(spark, folder):
    pages = read_table(spark, os.path.join(data_root(), folder), "index_pages")
    expected = []
    for row in pages.select("page_id", "html").collect():
        expected += brute_force_cells(row.page_id, row.html)
    got = [tuple(r) for r in html_table_scan(pages).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_table_scan_made_up_layouts(spark):
    pages = _odd_pages(spark)
    expected = []
    for page in ODD_PAGES:
        expected += brute_force_cells(page[0], page[4])
    got = [tuple(r) for r in html_table_scan(pages).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    values = {r[4] for r in got}
    assert "Acme & Sons, Inc." in values and "BBB" in values and "Café — Ltd" in values


def test_page_validation(spark):
    rows = {r.page_id: r for r in cons.page_validation(_odd_pages(spark)).collect()}
    assert rows[101].has_table is False and rows[101].n_rows == 0
    assert rows[101].missing_headers == ["CIK", "GICS Sector", "GICS Sub-Industry", "Security", "Symbol"]
    assert rows[102].missing_headers == ["CIK"] and rows[102].is_valid is False
    assert rows[103].missing_headers == [] and rows[103].is_valid and rows[103].n_rows == 4


def test_current_constituents_normalizes_and_keeps_smallest_ticker(spark):
    pages = _odd_pages(spark).filter("page_id = 103")
    rows = sorted(tuple(r) for r in cons.current_constituents(pages).collect())
    assert rows == [
        ("AAA-A", "Acme & Sons, Inc.", "Energy", "Oil", "0000000042"),
        ("BBB", "Café — Ltd", "Staples", "Food", "0000000007"),
    ]


def test_current_constituents_fails_naming_url_and_headers(spark):
    pages = _odd_pages(spark).filter("page_id = 102")
    with pytest.raises(cons.ConstituentPageError, match="u/b: missing CIK"):
        cons.current_constituents(pages)


def test_changes_and_spells(spark):
    def page(pid, day, tickers):
        rows = "".join(
            f"<tr><td>{t}</td><td>n</td><td>s</td><td>i</td><td>{cik}</td></tr>" for t, cik in tickers
        )
        html = (
            "<table><tr><th>Symbol</th><th>Security</th><th>GICS Sector</th>"
            f"<th>GICS Sub-Industry</th><th>CIK</th></tr>{rows}</table>"
        )
        return (pid, "u", dt.datetime(2024, 1, day), 200, html)

    pages = spark.createDataFrame(
        [
            page(1, 1, [("A", 1), ("B", 2)]),
            page(2, 2, [("A", 1), ("C", 3)]),
            (3, "u", dt.datetime(2024, 1, 3), 503, "<p>busy</p>"),
            page(4, 4, [("A", 1), ("B", 2), ("C", 3)]),
        ],
        "page_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string",
    )
    changes = sorted((r.changed_at.day, r.cik, r.change) for r in cons.constituent_changes(pages).collect())
    assert changes == [
        (2, "0000000002", "left"),
        (2, "0000000003", "joined"),
        (4, "0000000002", "joined"),
    ]
    spells = sorted(
        (r.cik, r.first_seen.day, r.last_seen.day, r.n_snapshots, r.is_open)
        for r in cons.membership_spells(pages).collect()
    )
    assert spells == [
        ("0000000001", 1, 4, 3, True),
        ("0000000002", 1, 1, 1, False),
        ("0000000002", 4, 4, 1, True),
        ("0000000003", 2, 4, 2, True),
    ]
    failures = cons.fetch_failures(pages).collect()
    assert [(f.http_status, f.n_fetches) for f in failures] == [(503, 1)]
