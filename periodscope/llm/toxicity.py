"""Severity of toxic language, by cumulative-link regression on sparse text features.

Labels say whether a text is toxic.  Toxic texts of the training sample are graded
further, 1 to 3, by how much of them is wording that occurs in toxic texts only; the
ordinal model then learns all grade boundaries with one set of weights.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodscope.llm.ordinal import BITS, OrdinalModel, features, fit, grade_texts, graded_sample

GRADES = 3


def severity_grades(rows: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray) -> np.ndarray:
    """0 for clean texts; thirds of the toxic ones by their share of toxic-only features."""
    in_clean, in_toxic = np.zeros((2, 1 << BITS), np.int64)
    for (codes, _), bad in zip(rows, toxic):
        np.add.at(in_toxic if bad else in_clean, codes, 1)
    marker = (in_clean == 0) & (in_toxic >= 3)
    share = np.array([marker[c].mean() if len(c) else 0.0 for c, _ in rows])
    grades = np.zeros(len(rows), np.int64)
    bad = np.flatnonzero(toxic)
    if len(bad):
        cuts = np.quantile(share[bad], [k / GRADES for k in range(1, GRADES)])
        grades[bad] = 1 + np.searchsorted(cuts, share[bad], side="left")
    return grades


def train_severity(docs: DataFrame, labels: DataFrame, per_grade: int = 3000) -> OrdinalModel | None:
    """Fit on at most ``per_grade`` toxic and as many clean labelled texts; None unless there are both."""
    texts, toxic, counts = graded_sample(docs, labels.select("doc_id", (F.col("toxic") > 0).cast("int").alias("grade")), per_grade)
    if len(counts) < 2 or len(np.unique(toxic)) < 2:
        return None
    rows = [features(t) for t in texts]
    grades = severity_grades(rows, toxic)
    split = np.bincount(grades, minlength=GRADES + 1).astype(float)
    split[1:] *= counts[1] / split[1:].sum()
    split[0] = counts[0]
    return fit(rows, grades, split, telling_by=4)


def score_toxicity(docs: DataFrame, labels: DataFrame, per_grade: int = 3000, min_probability: float = 0.2) -> DataFrame:
    """``doc_id``, ``severity`` (expected grade, 0 to 3), ``toxic_probability`` and ``toxic`` of every document.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1, nulls ignored).  A text is toxic from
    ``min_probability`` on.  Texts without any word or symbol, null ones included, have severity 0.
    Without labels of both kinds severity is null and nothing is toxic.
    """
    graded = grade_texts(docs.select("doc_id", "text"), train_severity(docs, labels, per_grade), GRADES)
    return graded.select(
        "doc_id",
        F.aggregate("tail", F.lit(0.0), lambda a, b: a + b).alias("severity"),
        F.col("tail")[0].alias("toxic_probability"),
        F.coalesce(F.col("tail")[0] >= min_probability, F.lit(False)).alias("toxic"),
    )
