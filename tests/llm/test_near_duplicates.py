"""Near-duplicate groups against a comparison of all pairs."""

import os
import random
import re

import pytest

from marginlens.llm.near_duplicates import one_of_each, shingle_joined


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    size = min(size, len(words))
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()


def compared(rows, size, percent):
    """(doc_id, size of its set, smallest linked id, number of links) from all pairs."""
    sets = [(doc, shingles(text, size)) for doc, text in rows]
    root = list(range(len(sets)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    links = [0] * len(sets)
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                links[i] += 1
                links[j] += 1
                root[find(i)] = find(j)
    least = {}
    for k, (doc, _) in enumerate(sets):
        least[find(k)] = min(doc, least.get(find(k), doc))
    return sorted((doc, len(own), least[find(k)], links[k]) for k, (doc, own) in enumerate(sets))


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_changed_copies_and_odd_texts(spark, size, percent):
    rng = random.Random(size)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    rows = []
    for _ in range(25):
        base = [word() for _ in range(rng.choice([3, 8, 40, 120]))]
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    # one passage that stands in many otherwise different texts, and a large group of copies
    shared = " ".join(word() for _ in range(12))
    rows += [f"{shared} {' '.join(word() for _ in range(30))}" for _ in range(40)]
    rows += ["the same words in every one of these rows"] * 30 + [None, "", " \n", "one", "One", "a b", "a  b"]
    rng.shuffle(rows)
    rows = list(enumerate(rows, start=10))
    docs = spark.createDataFrame([(k, t, 0) for k, t in rows], "doc_id long, text string, key int")
    got = sorted((r.doc_id, r.n_shingles, r.component_id, r.n_links) for r in shingle_joined(docs, size, percent).collect())
    assert got == compared(rows, size, percent)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{k}" for k in range(50))
    rows = [(5, text), (3, text + " end"), (9, "something else"), (7, None), (8, None), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in one_of_each(docs).collect()) == [3, 7, 8, 9]
    # rows that share an id, repeated rows, and rows without an id
    rows = [(1, text), (1, "alone under this id"), (0, text), (2, "twice"), (2, "twice"), (None, "nameless"), (None, "nameless")]
    got = [tuple(r) for r in one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(got, key=str) == sorted([(0, text), (1, "alone under this id"), (2, "twice"), (None, "nameless")], key=str)
    assert one_of_each(docs.limit(0)).count() == 0


def test_stored_odd_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.filter("doc_id is not null").select("doc_id", "text").collect()]
    found = shingle_joined(docs.filter("doc_id is not null"), 4, 85).collect()
    assert sorted((r.doc_id, r.n_shingles) for r in found) == sorted((doc, len(shingles(text, 4))) for doc, text in rows)
