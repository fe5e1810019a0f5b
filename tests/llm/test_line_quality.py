"""Line quality: marginals against enumeration, features of odd texts, and held-out accuracy."""

import itertools
import os

import numpy as np
import pyarrow as pa

from marginlens.llm.line_quality import Chain, documents_scored, fitted, line_features, with_line_quality


def test_marginals_equal_an_enumeration_of_all_labellings():
    rng = np.random.default_rng(0)
    chain = Chain(3)
    chain.weights, chain.bias, chain.moves = rng.normal(size=3), 0.3, rng.normal(size=(2, 2))
    sizes = [4, 1, 6, 2]
    bounds = np.cumsum([0, *sizes])
    features = rng.normal(size=(bounds[-1], 3))
    got, _ = chain.marginals(features, bounds)
    evidence = features @ chain.weights + chain.bias
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        total, good = 0.0, np.zeros(b - a)
        for states in itertools.product((0, 1), repeat=b - a):
            score = np.exp(sum(evidence[a + k] * s for k, s in enumerate(states)) + sum(chain.moves[x, y] for x, y in itertools.pairwise(states)))
            total += score
            good += score * np.array(states)
        assert np.allclose(got[a:b], good / total)


def test_lines_of_odd_texts():
    texts = pa.array(["a b\nb b", None, "", "\n", "é|é", "x\n"]).slice(1)
    features, length, bounds = line_features(texts)
    assert np.diff(bounds).tolist() == [1, 1, 2, 1, 2]
    assert length.tolist() == [0, 0, 1, 0, 3, 2, 0]
    assert np.isfinite(features).all()


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    got = documents_scored(spark, folder).collect()
    assert len(got) == spark.read.parquet(f"{folder}/documents.parquet").count()
    own = [(r.predicted, labels[r.doc_id], r.score) for r in got if r.held_out and r.doc_id in labels]
    right = {k: np.mean([p == q for p, q, _ in own if q == k]) for k in (0, 1)}
    print(right, len(own))
    assert right[0] > 0.85 and right[1] > 0.97


def test_without_labels_and_rows(spark):
    docs = spark.createDataFrame([(1, None), (None, "a"), (1, "")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in with_line_quality(docs, fitted(docs, none)).collect()] == [0.5] * 3
    assert with_line_quality(docs.limit(0), Chain(39)).count() == 0
