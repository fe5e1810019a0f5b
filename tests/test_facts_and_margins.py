"""Facts documents to margin history: filters, best fact, derived margin and load status.

All documents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from marginlens.operators import facts as fx
from marginlens.operators import margins as mg
from marginlens.sources.tables import read_table
from marginlens.sources.facts_json import explode_facts, facts_json_scan

DOC_SCHEMA = "doc_id bigint, file_name string, fetched_at timestamp_ntz, body string"
CONSTITUENT_SCHEMA = "ticker string, security string, sector string, sub_industry string, cik string"


def fact(start, end, val, fy, form="10-K", filed="2021-03-01"):
    out = {"end": end, "val": val, "fy": fy, "form": form, "filed": filed}
    if start is not None:
        out["start"] = start
    return out


def body(tags, cik=1, name="Acme", extra_units=None):
    gaap = {t: {"label": t, "units": {"USD": facts}} for t, facts in tags.items()}
    if extra_units:
        for t, units in extra_units.items():
            gaap.setdefault(t, {"units": {}})["units"].update(units)
    return json.dumps({"cik": cik, "entityName": name, "facts": {"us-gaap": gaap, "dei": {}}})


def docs_frame(spark, rows):
    return spark.createDataFrame(rows, DOC_SCHEMA)


def doc(doc_id, cik, text, day=1):
    return (doc_id, f"CIK{cik:010d}.json", dt.datetime(2026, 1, day), text)


def test_document_scan_validity_and_names(spark):
    good = body({"Revenues": []}, name="Good Co")
    rows = [
        doc(1, 1, good),
        doc(2, 2, good[:-7]),
        doc(3, 3, good + " trailing"),
        doc(4, 4, json.dumps({"entityName": "No facts", "facts": 5})),
    ]
    got = {r.doc_id: r for r in facts_json_scan(docs_frame(spark, rows)).collect()}
    assert got[1].is_valid and got[1].entity_name == "Good Co" and got[1].n_taxonomies == 2
    assert got[1].cik == "0000000001"
    assert not got[2].is_valid and got[2].entity_name is None and got[2].n_taxonomies is None
    assert not got[3].is_valid
    assert got[4].is_valid and got[4].entity_name == "No facts" and got[4].n_taxonomies is None


def test_only_one_strict_object_is_valid_and_taxonomies_may_have_any_type(spark):
    good = '{"entityName": "A", "facts": {"dei": {}, "x": 5}}'
    bodies = [good, good + good, good + "," + good, good.replace('"', "'"), "[" + good + "]", good + "]", "", None]
    rows = facts_json_scan(docs_frame(spark, [doc(k, k, x) for k, x in enumerate(bodies)])).collect()
    assert {r.doc_id: (r.is_valid, r.n_taxonomies) for r in rows} == {0: (True, 2)} | {k: (False, None) for k in range(1, 8)}


def test_numbers_stay_as_written_and_documents_are_parsed_once(spark):
    text = body({"Revenues": [fact("2020-01-01", "2020-12-31", k, 2020) for k in (111, 222, 333)]})
    text = text.replace("111", "1.50").replace("222", "12345678901234567.89").replace("333", "1E+3")
    flat = fx.flatten_facts(docs_frame(spark, [doc(1, 1, text)]))
    assert [r.val for r in flat.orderBy("fact_pos").collect()] == ["1.50", "12345678901234567.89", "1E+3"]
    plan = fx.best_annual_fact(fx.annual_fact_filter(flat))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") <= 2  # one for validity, one for the facts


def test_flatten_keeps_wanted_usd_facts_of_the_latest_document(spark):
    old = body({"Revenues": [fact("2019-01-01", "2019-12-31", 1, 2019)]})
    new = body(
        {"Revenues": [fact("2020-01-01", "2020-12-31", 2, 2020), fact(None, "2020-12-31", 3, 2020)]},
        extra_units={"Revenues": {"EUR": [fact("2020-01-01", "2020-12-31", 9, 2020)]}},
    )
    rows = [doc(1, 1, old, day=1), doc(2, 1, new, day=2)]
    flat = fx.flatten_facts(docs_frame(spark, rows)).orderBy("fact_pos").collect()
    assert [(r.doc_id, r.tag, r.fact_pos, r.val, r.start, r.duration_days) for r in flat] == [
        (2, "Revenues", 0, "2", "2020-01-01", 365),
        (2, "Revenues", 1, "3", None, None),
    ]
    assert flat[0].metric == "revenue" and flat[0].tag_rank == 3 and flat[0].fy == "2020"


def test_annual_filter_forms_fields_and_durations(spark):
    facts = [
        fact("2020-01-01", "2020-10-26", 1, 2020),  # 299 days
        fact("2020-01-01", "2020-10-27", 2, 2020),  # 300 days
        fact("2020-01-01", "2021-01-15", 3, 2020),  # 380 days
        fact("2020-01-01", "2021-01-16", 4, 2020),  # 381 days
        fact("2020-01-01", "2020-12-31", 5, 2020, form="10-Q"),
        fact(None, "2020-12-31", 6, 2020),
        fact("2020-01-01", "2020-12-31", 7, None),
        fact("2020-01-01", "2020-12-31", 0, 2020, form="20-F/A"),
    ]
    flat = fx.flatten_facts(docs_frame(spark, [doc(1, 1, body({"Revenues": facts}))]))
    kept = sorted(r.val for r in fx.annual_fact_filter(flat).collect())
    assert kept == ["0", "2", "3"]
    rejects = {(r.reason, r.n_facts) for r in fx.annual_fact_rejects(flat).collect()}
    assert rejects == {("duration", 3), ("form", 1), ("missing_field", 1)}


def _best(spark, tags):
    flat = fx.flatten_facts(docs_frame(spark, [doc(1, 1, body(tags))]))
    return fx.best_annual_fact(fx.annual_fact_filter(flat))


def test_best_fact_amendment_tag_priority_and_latest_end(spark):
    amended = _best(
        spark,
        {
            "Revenues": [
                fact("2020-01-01", "2020-12-31", 100, 2020, filed="2021-03-01"),
                fact("2020-01-01", "2020-12-31", 110, 2020, form="10-K/A", filed="2021-06-01"),
            ]
        },
    ).collect()
    assert [(r.value, r.form) for r in amended] == [(110.0, "10-K/A")]
    priority = _best(
        spark,
        {
            "SalesRevenueNet": [fact("2020-01-01", "2020-12-31", 100, 2020, filed="2021-03-01")],
            "Revenues": [fact("2020-01-01", "2020-12-31", 120, 2020, filed="2021-09-01")],
        },
    ).collect()
    assert [(r.value, r.tag) for r in priority] == [(100.0, "SalesRevenueNet")]
    ends = _best(
        spark,
        {
            "Revenues": [
                fact("2018-01-01", "2018-12-31", 1, 2020),
                fact("2020-01-01", "2020-12-31", 3, 2020),
                fact("2019-01-01", "2019-12-31", 2, 2020),
            ]
        },
    ).collect()
    assert [(r.value, r.end) for r in ends] == [(3.0, dt.date(2020, 12, 31))]


def _constituents(spark, ciks):
    return spark.createDataFrame(
        [(f"T{c}", f"Company {c}", "Energy", "Oil", f"{c:010d}") for c in ciks], CONSTITUENT_SCHEMA
    )


def test_margin_history_derivation_and_status(spark):
    year = ("2020-01-01", "2020-12-31")
    docs = docs_frame(
        spark,
        [
            doc(1, 1, body({"Revenues": [fact(*year, 100, 2020)], "CostOfRevenue": [fact(*year, 60, 2020)]})),
            doc(
                2,
                2,
                body(
                    {
                        "Revenues": [fact(*year, 100, 2020)],
                        "CostOfRevenue": [fact(*year, 60, 2020)],
                        "GrossProfit": [fact(*year, 45, 2020, filed="2021-04-01")],
                    }
                ),
            ),
            doc(3, 3, body({"Revenues": [fact(*year, 0, 2020)], "GrossProfit": [fact(*year, 5, 2020)]})),
            doc(4, 4, body({"CostOfRevenue": [fact(*year, 7, 2020, form="20-F", filed="2021-05-05")]})),
            doc(5, 5, body({"Revenues": [fact(*year, "abc", 2020)]})),
            doc(6, 6, body({"Revenues": [fact(*year, 10, 2020)]})[:-5]),
            doc(8, 8, body({"Assets": [fact(*year, 10, 2020)]})),
        ],
    )
    constituents = _constituents(spark, [1, 2, 3, 4, 5, 6, 7, 8])
    history = {r.cik: r for r in mg.build_margin_history(constituents, docs).collect()}
    assert set(history) == {"0000000001", "0000000002", "0000000003", "0000000004"}
    a = history["0000000001"]
    assert (a.gross_profit, a.gross_profit_margin, a.gross_profit_source) == (
        40.0,
        0.4,
        "derived:revenue_minus_cost",
    )
    b = history["0000000002"]
    assert (b.gross_profit, b.gross_profit_margin, b.gross_profit_source, b.filed) == (
        45.0,
        0.45,
        "GrossProfit",
        dt.date(2021, 4, 1),
    )
    assert history["0000000003"].gross_profit_margin is None
    d = history["0000000004"]
    assert (d.form, d.filed, d.revenue, d.gross_profit) == ("20-F", dt.date(2021, 5, 5), None, None)
    assert a.source == "SEC companyfacts" and a.is_current_constituent is True and a.fiscal_year == 2020

    lists = mg.constituent_fact_lists(constituents, docs)
    facts = explode_facts(lists)
    rebuilt = mg.history_from_facts(constituents, facts)
    status = {r.cik: (r.status, r.n_rows) for r in mg.company_load_status(constituents, lists, facts, rebuilt).collect()}
    assert status == {
        "0000000001": ("ok", 1),
        "0000000002": ("ok", 1),
        "0000000003": ("ok", 1),
        "0000000004": ("ok", 1),
        "0000000005": ("error", 0),
        "0000000006": ("error", 0),
        "0000000007": ("no_document", 0),
        "0000000008": ("no_facts", 0),
    }


@pytest.mark.parametrize("partitions", [1, 7])
def test_results_ignore_partitioning(spark, sf001, partitions):
    docs = read_table(spark, sf001, "facts_docs")
    base = sorted(map(tuple, fx.best_annual_fact(fx.annual_fact_filter(fx.flatten_facts(docs))).collect()))
    shuffled = docs.repartition(partitions)
    again = sorted(map(tuple, fx.best_annual_fact(fx.annual_fact_filter(fx.flatten_facts(shuffled))).collect()))
    assert base == again
