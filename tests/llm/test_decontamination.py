"""Benchmark passages: against a comparison of every window with every item, and on odd rows."""

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marginlens.llm.decontamination import benchmark_passages, documents_with_benchmark_passages, simhash, without_benchmark


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[k : k + 5]) for k in range(len(words) - 4)]


def similar_pairs(texts, items):
    """(document, item) with a window of the item's size whose weighted similarity is 0.8 or more."""
    found = set()
    sets = {i: Counter(shingles(t)) for i, t in items.items() if shingles(t)}
    for doc, text in texts.items():
        body = shingles(text)
        for item, own in sets.items():
            size = sum(own.values())
            if sum(x in own for x in body) < 0.8 * size:
                continue
            for k in range(max(1, len(body) - int(0.8 * size) + 1)):
                window = Counter(body[k : k + size])
                if 5 * sum((window & own).values()) >= 4 * sum((window | own).values()):
                    found.add((doc, item))
                    break
    return found


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stored_documents(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    items = {r.item_id: r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    got = {(r.doc_id, r.item_id) for r in documents_with_benchmark_passages(spark, folder).collect()}
    assert got == similar_pairs(texts, items)
    assert got


def test_changed_passages_and_odd_rows(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    items = {k: " ".join(word() for _ in range(rng.randint(20, 60))) for k in range(12)} | {90: "too short", 91: None, 92: "ab " * 30}
    texts = {}
    for k in range(60):
        passage = items[k % 12].split()
        for _ in range(k // 12):
            passage[rng.randrange(len(passage))] = word()
        texts[k] = " ".join([word() for _ in range(30)] + passage + [word() for _ in range(rng.randint(0, 30))])
    texts |= {100: None, 101: "", 102: "Ab, " * 200, 103: "too short", 104: items[3]}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()] + [(104, items[3], 1), (None, items[4], 2)], "doc_id long, text string, similarity int")
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = benchmark_passages(docs, bench).collect()
    assert len({(r.doc_id, r.item_id) for r in got}) == len(got)
    assert {(r.doc_id, r.item_id) for r in got} == similar_pairs(texts, items) | {(None, 4)}
    assert {r.doc_id for r in without_benchmark(docs, bench).collect()} == set(texts) - {r.doc_id for r in got}
    assert benchmark_passages(docs.limit(0), bench).count() == benchmark_passages(docs, bench.limit(0)).count() == 0


def test_each_row_is_judged_by_its_own_text(spark):
    passage = " ".join(f"word{k}" for k in range(30))
    rows = [(None, passage), (None, "clean"), (1, passage), (1, "clean as well"), (2, None)]
    left = without_benchmark(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert {(r.doc_id, r.text) for r in left.collect()} == {(None, "clean"), (1, "clean as well"), (2, None)}


@pytest.mark.parametrize("n", [1000, 70_001])
def test_fingerprints_count_every_shingle(spark, n):
    hashes = F.transform(F.sequence(F.lit(1), F.lit(n)), lambda k: F.xxhash64(k))
    row = spark.range(1).select(hashes.alias("hashes")).select("hashes", simhash(F.col("hashes")).alias("print")).first()
    bits = [sum(x >> k & 1 for x in row.hashes) for k in range(64)]
    assert row.print % 2**64 == sum(1 << k for k in range(64) if 2 * bits[k] > n)
