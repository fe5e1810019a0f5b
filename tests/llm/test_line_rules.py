"""Line rules: measures against a plain count, frequent lines, and odd rows."""

import os
import re
from collections import Counter

import pytest

from marginlens.llm.line_rules import documents_judged, with_line_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    words = WORD.findall(text or "")
    seen = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    inside = {k + j for k in range(len(words) - 7) if seen[tuple(words[k : k + 8])] > 1 for j in range(8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_measures_of_stored_documents(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = documents_judged(spark, folder).collect()
    assert len(got) == len(texts)
    for row in got:
        n, *_, repeated = found = measured(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == found
        assert row.base_failed == (n < 20 or 100 * repeated > 30 * n)
        assert not (row.base_failed and row.kept)
    assert sum(r.kept for r in got) > 0.95 * sum(not r.base_failed for r in got)


def test_frequent_lines_go_and_depleted_documents_are_rejected(spark):
    own = lambda k, n: " ".join(f"w{k}x{j}" for j in range(n))
    rows = [(k, f"{own(k, 60)}\n Home | News \n{own(-k - 1, 60)}", "a") for k in range(15)]
    rows += [(50 + k, f"Home | News\n{own(k, 60)}", "b") for k in range(5)]
    rows += [(70, "\n".join(["home | news"] * 30), "a")]
    rows += [(80 + k, own(999, 100), "c") for k in range(40)]
    got = {r.doc_id: r for r in with_line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all("News" not in got[k].text and got[k].kept for k in range(15))
    assert all("News" in got[50 + k].text and got[50 + k].kept for k in range(5))
    assert not got[70].kept
    assert all(got[80 + k].kept and got[80 + k].text == own(999, 100) for k in range(40))


def test_the_limit_does_not_rise_with_the_host(spark):
    own = lambda k: " ".join(f"w{k}x{j}" for j in range(60))
    rows = [(k, f"Home | News\n{own(k)}" if k < 12 else own(k), "a") for k in range(4000)]
    got = {r.doc_id: r for r in with_line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[k].text == own(k) and got[k].kept for k in range(4000))


def test_long_notices_go_and_the_lines_of_near_copies_stay(spark):
    own = lambda k, n: " ".join(f"w{k}x{j}" for j in range(n))
    notice, body = own("notice", 60), [own(f"body{j}", 30) for j in range(8)]
    rows = [(k, f"{own(k, 70)}\n{notice}\n{own(-k - 1, 70)}", "a") for k in range(12)]
    rows += [(20 + k, f"{notice}\n{own(20 + k, 40)}", "b") for k in range(12)]
    for k in range(300):  # copies with one word changed in one of their lines
        changed = [x.replace(f"x{k % 29} ", f"y{k} ") if j == k % 8 else x for j, x in enumerate(body)]
        rows.append((100 + k, "\n".join(changed), "a"))
    got = {r.doc_id: r for r in with_line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(notice not in got[k].text and got[k].kept for k in [*range(12), *range(20, 32)])
    assert all(got[k].text == text for k, text, _ in rows if k >= 100)


@pytest.mark.parametrize(("words", "kept"), [(100, True), (60, True), (30, True), (8, False)])
def test_pages_that_are_mostly_menu(spark, words, kept):
    menu = "\n".join(" ".join(f"menu{j}x{i}" for i in range(10)) for j in range(20))
    own = [" ".join(f"w{k}x{j}" for j in range(words)) for k in range(60)]
    rows = [(k, f"{menu}\n{x}", "a") for k, x in enumerate(own)]
    got = {r.doc_id: r for r in with_line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all((got[k].text, got[k].kept) == (x, kept) for k, x in enumerate(own))


def test_copies_changed_in_many_different_lines_keep_their_text(spark):
    body = [" ".join(f"body{j}x{i}" for i in range(12 + j % 20)) for j in range(40)]
    rows = []
    for k in range(60):  # each copy has one word changed in one or two of forty lines, or lacks a line
        changed = [x.replace("x5 ", f"y{k} ") if j in (k % 40, k * 7 % 40) else x for j, x in enumerate(body)]
        rows.append((k, "\n".join(changed[1:] if k % 5 == 0 else changed), "a"))
    got = {r.doc_id: r for r in with_line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[k].text == text and got[k].kept for k, text, _ in rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None, 1), (1, "", "s", 2), (1, "", "s", 2)], "doc_id long, text string, source string, kept int")
    got = with_line_rules(docs)
    assert got.columns.count("kept") == 1
    assert [(r.n_words, r.kept) for r in got.collect()] == [(0, False)] * 3
    assert with_line_rules(docs.limit(0)).count() == 0
