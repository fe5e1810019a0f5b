"""Vector codes against plain k-means in whole numbers."""

import hashlib
import math
import os

import numpy as np
import pytest

from marginlens.llm import vector_codes as vc


def plain_codes(rows, parts=8, size=16, rounds=6, scale=4096):
    """rows: (vec_id, label, vector); returns (vec_id, code, error, label_error, digest) of every sound row."""
    kept = [r for r in rows if r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])]
    whole = {r[0]: [math.floor(scale * x) for x in r[2]] for r in kept}
    width = len(kept[0][2]) // parts
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:size]] for p in range(parts)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = [[] for _ in books[p]]
            for v in cut.values():
                members[best(v[p], books[p])[1]].append(v[p])
            books[p] = [tuple(sum(x) // len(m) for x in zip(*m, strict=True)) if m else e for m, e in zip(members, books[p], strict=True)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    found = {i: [best(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    errors, out = {}, []
    for i, label, _ in kept:
        errors[label] = errors.get(label, 0) + sum(d for d, _ in found[i])
    for i, label, _ in kept:
        out.append((i, "".join(f"{k:02x}" for _, k in found[i]), sum(d for d, _ in found[i]), errors[label], digest))
    return sorted(out)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stored_embeddings(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "label", "embedding").collect()]
    assert sorted(map(tuple, vc.embeddings_coded(spark, folder).collect())) == plain_codes(rows)


def test_bounds_spare_comparisons_and_change_nothing():
    rng = np.random.default_rng(3)
    whole = rng.normal(0, 1000, (2000, 2, 4)).astype("i8") + rng.integers(0, 4, (2000, 1, 1)) * 9000
    books = [np.stack([whole[:8, p] for p in range(2)])]
    entries, bounds, stamps, compared = np.zeros((2000, 2), "u1"), np.full((2000, 2), -1.0), np.zeros((2000, 2), "u1"), []
    for _ in range(8):
        history = np.array(books)
        errors, n = vc.nearest(whole, entries, bounds, stamps, history, vc.others_moved(history))
        distances = ((whole[:, :, None] - books[-1]) ** 2).sum(-1)
        assert (entries == distances.argmin(-1)).all() and (errors == distances.min(-1)).all()
        compared.append(n)
        books.append(np.stack([np.stack([whole[entries[:, p] == k, p].mean(0).astype("i8") if (entries[:, p] == k).any() else books[-1][p, k] for k in range(8)]) for p in range(2)]))
    assert compared[0] == 4000 and compared[-1] < 2000


def test_odd_rows(spark):
    schema = "vec_id long, label string, embedding array<double>, entries int"
    rows = [(2, "a", [0.5] * 8, 1), (2, "a", [0.5] * 8, 1), (None, None, [0.25] * 8, 1), (3, None, None, 1), (4, "a", [None] * 8, 1), (5, "a", [math.inf] * 8, 1)]
    codes, books = vc.vector_codes(spark.createDataFrame(rows, schema))
    assert books.shape == (8, 3, 1) and sorted(str(r.vec_id) for r in codes.collect()) == ["2", "2", "None"]
    codes, books = vc.vector_codes(spark.createDataFrame(rows[3:], schema))
    assert codes.count() == 0 and books.size == 0
    with pytest.raises(Exception, match="must have 8 components"):
        vc.vector_codes(spark.createDataFrame([*rows[:1], (9, "a", [0.5] * 7, 1)], schema))
    with pytest.raises(ValueError, match="equal parts"):
        vc.vector_codes(spark.createDataFrame([(9, "a", [0.5] * 7, 1)], schema))
