"""The quality classifier on made-up texts: clean sentences and menus full of symbols."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from paperdigest.llm.quality_classifier import FactorisationMachine, Vectors, fit_classifier, score_documents, text_vectors


def made_up(seed: int, good: bool) -> str:
    chance = random.Random(seed)
    words = ["".join(chance.choice("abdegiklmnoprstu") for _ in range(chance.randint(2, 9))) for _ in range(chance.randint(20, 200))]
    return " ".join(words).capitalize() + "." if good else " | ".join(w + chance.choice(["", "$$$", "###"]) for w in words)


def test_unseen_texts_are_told_apart(spark):
    rows = [(i, made_up(i, i % 4 > 0), i * 7, "x") for i in range(400)] + [(400, None, None, "x"), (401, "", 0, "x"), (402, "a" * 300_000, -1, "x"), (402, "a" * 300_000, -1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size long, label string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(None, 1), (5, None), (9999, 0)], "doc_id long, good int")
    machine = fit_classifier(docs, labels, "good", metadata=("size",))
    scores = score_documents(docs, machine, metadata=("size",)).collect()
    assert len(scores) == 404 and all(0 <= r["score"] <= 1 for r in scores)
    found = {r["doc_id"]: r["score"] for r in scores}
    right = [(found[i] >= 0.5) == (i % 4 > 0) for i in range(300, 400)]
    assert sum(right) >= 98


def test_without_usable_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    one_kind = spark.createDataFrame([(1, 1)], "doc_id long, good int")
    assert fit_classifier(docs, one_kind, "good") is None and fit_classifier(docs, one_kind.limit(0), "good") is None
    assert score_documents(docs, None).collect()[0]["score"] == 0.5
    machine = FactorisationMachine(0.0, np.zeros((2, 20_000)))
    assert score_documents(docs.limit(0), machine).count() == 0


def test_pairs_are_summed_one_by_one():
    values = text_vectors(pa.array(["one two two", None]), [pa.array([3, None])])
    weights = np.random.default_rng(1).normal(size=(4, int(values.place.max()) + 1))
    expected = np.zeros(2)
    for text in range(2):
        entries = np.flatnonzero(values.owner == text)
        for n, i in enumerate(entries):
            expected[text] += weights[0, values.place[i]] * values.value[i]
            for j in entries[:n]:
                expected[text] += weights[1:, values.place[i]] @ weights[1:, values.place[j]] * values.value[i] * values.value[j]
    assert np.allclose(FactorisationMachine(0.5, weights).score(values), 1 / (1 + np.exp(-0.5 - expected)))


def test_learning_needs_pairs_when_single_entries_say_nothing():
    """Both entries alike or neither: only their product tells."""
    rows = np.random.default_rng(2).integers(0, 2, (400, 2)) * 2.0 - 1
    owner, place = np.repeat(np.arange(400), 2), np.tile([0, 1], 400)
    x = Vectors(owner, place, rows.ravel(), 400)
    labels = (rows.prod(axis=1) > 0).astype(float)
    machine = FactorisationMachine.fit(x, labels, factors=2, steps=200)
    assert ((machine.score(x) > 0.5) == labels).all()
