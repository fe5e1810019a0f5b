"""Fixity audit: exactly the differing records are found, whatever the height of the trees."""

import hashlib

import pytest
from pyspark.sql import functions as F

from marginlens.llm import fixity


@pytest.fixture()
def pages(spark):
    rows = [(k, f"http://a/{k}", "x" * (k * 7 % 900)) for k in range(1200)] + [(5, "http://a/5", "again"), (None, None, None)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_record_bytes_and_offsets(pages):
    rows = sorted((r for r in fixity.page_records(pages).collect() if r.warc_file == "capture-00000001.warc"), key=lambda r: r.offset)
    assert [r.record_id for r in rows] == list(range(500, 1000))
    assert [r.offset for r in rows] == [sum(x.length for x in rows[:k]) for k in range(500)]
    body = "x" * (500 * 7 % 900)
    record = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: http://a/500\r\nContent-Type: text/html\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n"
    assert rows[0].digest == hashlib.sha256(record.encode()).hexdigest()


@pytest.mark.parametrize("size", [1 << 18, 1 << 10])
def test_exactly_the_differing_records_are_found(pages, monkeypatch, size):
    monkeypatch.setattr(fixity, "RANGE_BYTES", size)
    ours = fixity.page_records(pages)
    theirs = ours.filter("record_id is null or record_id not in (499, 700)").withColumn(
        "digest", F.when(F.col("record_id").isin(3, 1100), F.lit("0")).otherwise(F.col("digest"))
    )
    got = {(r.record_id, r.status) for r in fixity.differing_records(ours, theirs).collect()}
    assert got == {(499, "missing"), (700, "missing"), (3, "changed"), (1100, "changed")}
    assert {r.status for r in fixity.differing_records(theirs, ours).collect()} == {"extra", "changed"}


def test_records_behind_a_lost_or_longer_one_are_moved(pages):
    ours = fixity.page_records(pages)
    longer = F.when(F.col("page_id") == 700, F.concat("html", F.lit("more"))).otherwise(F.col("html"))
    theirs = fixity.page_records(pages.filter("page_id is null or page_id <> 200").withColumn("html", longer))
    got = {(r.record_id, r.status): r for r in fixity.differing_records(ours, theirs).collect()}
    assert {x for x in got if x[1] != "moved"} == {(200, "missing"), (700, "changed")}
    assert {k for k, status in got if status == "moved"} == {*range(201, 500), *range(701, 1000)}
    assert all(r.their_offset == r.offset + 4 for (k, _), r in got.items() if k > 700)


def test_equal_and_empty_replicas(pages):
    ours = fixity.page_records(pages)
    assert fixity.differing_records(ours, ours).count() == 0
    assert fixity.differing_records(ours.limit(0), ours.limit(0)).count() == 0
    assert fixity.differing_records(ours, ours.limit(0)).count() == 1202
