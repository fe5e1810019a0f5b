"""Packing, sharding and section counts: exact round trips over small rows, odd ones included."""

from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marginlens.llm.packing import packed, power_of_two_lengths
from marginlens.llm.sharding import _shard, byte_balanced
from marginlens.llm.token_counts import attribute, section_tokens
from marginlens.llm.tokens import tokenizer_path

TEXTS = [None, "", "one", "two words\nand a line\n", "é 日本語 🙂 " * 40, "the quick brown fox " * 700, "same", "same"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, 1) for k, text in enumerate(TEXTS)] + [(3, "a repeated id", 2), (None, "no id", 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, slot int")


def test_lengths_are_powers_of_two_and_add_up():
    for n in range(1, 300):
        lengths = power_of_two_lengths(n, 64)
        assert sum(lengths) == n and all(x & (x - 1) == 0 and x <= 64 for x in lengths)
        assert len([x for x in lengths if x < 64]) == bin(n % 64).count("1")


def test_pieces_give_back_every_document(docs):
    path = tokenizer_path("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    rows = packed(docs, path, longest=256).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(len(r.ids) == 4 * r.length and r.length in {1 << k for k in range(9)} for r in rows)
    expected = {k: [*whole.encode(text or "", add_special_tokens=False).ids, 2] for k, text in enumerate(TEXTS) if k != 3}
    order = sorted((r for r in rows if r.doc_id in expected), key=lambda r: (r.doc_id, r.start))
    got = {doc: np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist() for doc, own in groupby(order, lambda r: r.doc_id)}
    assert got == expected
    assert packed(docs.limit(0), path).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        packed(docs, path, longest=100)


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_are_contiguous_gapless_and_balanced(docs, shards):
    rows = byte_balanced(docs, shards).collect()
    assert len(rows) == len(TEXTS) + 2
    rows.sort(key=lambda r: (r.shard, r.slot))
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)
    sizes, largest = {}, max(r.shard_bytes for r in rows)
    for shard, own in groupby(rows, lambda r: r.shard):
        own = list(own)
        assert [r.slot for r in own] == list(range(len(own))) and 0 <= shard < shards
        sizes[shard] = sum(r.shard_bytes for r in own)
    total = sum(len((r.text or "").encode()) + 1 for r in rows)
    assert sum(sizes.values()) == total
    assert all(abs(size - total / shards) <= largest for size in sizes.values())
    assert byte_balanced(docs.limit(0), shards).count() == 0


def test_short_last_documents_of_large_tables_stay_in_the_last_shard(spark):
    for total in (5 * 10**8, 3 * 10**10, 10**15):
        middles = [0, 1, total // 4 - 1, total // 4, 2 * total - 11, 2 * total - 1]
        rows = spark.createDataFrame([(x,) for x in middles], "middle long").select("middle", _shard(F.col("middle"), 8, total).alias("shard"))
        assert {r.middle: r.shard for r in rows.collect()} == {x: x * 8 // (2 * total) for x in middles}


def test_line_counts_add_up_to_the_tokens_of_whole_texts(docs):
    path = tokenizer_path("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    rows = section_tokens(docs.filter("doc_id <> 3"), path).collect()
    for k, text in enumerate(TEXTS):
        if k != 3:
            own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.section)
            assert sum(r.n_tokens for r in own) == len(whole.encode(text or "", add_special_tokens=False).ids)
            assert "".join((text or "")[r.start : r.end] for r in own) == (text or "")


def test_crossing_tokens_go_where_most_of_their_characters_lie():
    spans = np.array([[0, 2], [2, 6], [6, 10], [10, 12], [12, 13]])
    bounds = np.array([[0, 3], [3, 8], [8, 11]])
    assert attribute(spans, bounds).tolist() == [0, 1, 1, 2, -1]
    assert attribute(spans, np.zeros((0, 2), int)).tolist() == [-1] * 5
