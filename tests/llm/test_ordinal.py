import random

import numpy as np
import pytest

from periodscope.llm import ordinal, quality, toxicity


def test_recovers_ordered_thresholds():
    rng = np.random.default_rng(0)
    x = rng.random(4000) * 4
    grades = (rng.logistic(size=4000) + 2 * x > np.array([[2.0], [5.0]])).sum(0)
    rows = [(np.array([7]), np.array([v], np.float32)) for v in x]
    model = ordinal.fit(rows, grades, np.bincount(grades).astype(float), steps=600, decay=0, telling_by=0)
    assert model.weights[7] == pytest.approx(2, abs=0.2)
    assert model.thresholds == pytest.approx([2, 5], abs=0.4)


def made_up_rows(n):
    """Invented texts; an insult word marks toxic ones, repeated words and symbols poor ones."""
    rng = random.Random(9)
    for i in range(n):
        words = [f"w{rng.randrange(300)}" for _ in range(40)]
        poor, toxic = rng.random() < 0.2, rng.random() < 0.2
        if poor:
            words = [w + "%%%" for w in words]
        if toxic:
            for k in range(rng.randint(2, 9)):
                words[k * 3] = "insult" + rng.choice("abc")
        yield i, " ".join(words), int(not poor), int(toxic)


def test_held_out_accuracy(spark):
    rows = list(made_up_rows(1500))
    docs = spark.createDataFrame([(*r[:2], 0.5) for r in rows] + [(2000, None, None), (None, "", None)], "doc_id long, text string, tail double")
    labels = spark.createDataFrame([(r[0], *r[2:]) for r in rows[:800]] + [(1400, None, None)], "doc_id long, quality int, toxic int")
    tox = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    good = {r.doc_id: r for r in quality.grade_quality(docs, quality.graded_ratings(labels)).collect()}
    assert len(tox) == len(good) == 1502
    tested = rows[800:]
    assert np.mean([tox[i].toxic == bool(t) for i, _, _, t in tested]) > 0.98
    assert np.mean([good[i].kept == bool(q) for i, _, q, _ in tested]) > 0.98
    mild = [tox[i].severity for i, text, _, t in tested if t and text.count("insult") < 4]
    grave = [tox[i].severity for i, text, _, t in tested if t and text.count("insult") > 7]
    assert np.mean(mild) < np.mean(grave)
    assert (tox[2000].severity, tox[None].severity, good[2000].expected_grade) == (0, 0, 0)


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert tuple(toxicity.score_toxicity(docs, labels).first()) == (1, None, None, False)
    assert tuple(quality.grade_quality(docs, quality.graded_ratings(labels)).first()) == (1, None, None, True)
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0
