"""The toxicity model against a plain feature-by-feature version, and its accuracy on held-out, made-up documents."""

import math
import random

import numpy as np
import pyarrow as pa

from churnlab.llm import toxicity as T


def plain_ftrl(rows, labels):
    """FTRL-proximal updates with one dictionary entry for each feature."""
    z, n = {}, {}

    def weight(i):
        limit = 0 if i == "bias" else T.L1
        total = z.get(i, 0)
        return 0.0 if abs(total) <= limit else -(total - math.copysign(limit, total)) / ((T.BETA + math.sqrt(n.get(i, 0))) / T.ALPHA + T.L2)

    for _ in range(T.EPOCHS):
        for row, label in zip(rows, labels):
            w = {i: weight(i) for i in [*row, "bias"]}
            error = 1 / (1 + math.exp(-sum(w.values()))) - label
            for i in w:
                z[i] = z.get(i, 0) + error - (math.sqrt(n.get(i, 0) + error**2) - math.sqrt(n.get(i, 0))) / T.ALPHA * w[i]
                n[i] = n.get(i, 0) + error**2
    return {i: weight(i) for i in z if i != "bias" and weight(i)}, weight("bias")


def test_updates_equal_a_plain_version():
    rng = np.random.default_rng(1)
    rows = [np.unique(rng.integers(0, 40, 12)) for _ in range(300)]
    labels = [int(3 in r or (5 in r and 7 in r)) for r in rows]
    got, (want, bias) = T.ftrl(rows, labels), plain_ftrl([r.tolist() for r in rows], labels)
    assert dict(zip(got.features.tolist(), got.values)).keys() == want.keys()
    assert np.allclose([want[i] for i in got.features.tolist()], got.values) and math.isclose(bias, got.bias)
    assert len(want) < 40  # the limit leaves features without weight


def test_features_are_words_pairs_and_skipped_pairs():
    texts = pa.array(["One, two three", "one two\nthree", "two one", None, ""])
    (at, to, owner, features), = T.text_features(texts)
    sets = [set(features[owner == i].tolist()) for i in range(5)]
    assert (at, to) == (0, 5) and [len(s) for s in sets] == [6, 6, 3, 0, 0]
    assert sets[0] == sets[1] and len(sets[0] & sets[2]) == 2


def test_held_out_documents_and_odd_rows(spark, odd_docs, no_docs):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(1500):
        text, bad = rng.choices(words, k=rng.randint(5, 80)), i % 6 == 0
        rows.append((i, " ".join(text + ["vile"] * bad) if i % 12 else " ".join(["VILE!"] + text), int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learned = T.learn_toxicity(docs, docs.where("doc_id < 1000"))
    assert T.learn_toxicity(docs, docs.where("doc_id < 1000")).bias == learned.bias
    scored = {r["doc_id"]: r for r in T.score_toxicity(docs.where("doc_id >= 1000"), learned).collect()}
    assert sum(scored[i]["predicted"] == bad for i, _, bad in rows[1000:]) >= 490
    odd = T.score_toxicity(odd_docs, learned).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r["score"] < 0.5 for r in odd)
    assert T.score_toxicity(no_docs, learned).count() == 0
    nothing = T.learn_toxicity(no_docs, docs)
    assert T.score_toxicity(docs.limit(5), nothing).where("predicted = 1").count() == 0
