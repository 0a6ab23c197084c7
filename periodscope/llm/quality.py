"""Quality grades by cumulative-link regression on hashed text.

Ratings are whole grades from 0 up.  The model gives the expected grade of a text and
the probability that it reaches the grade wanted for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodscope.llm.ordinal import features, fit, grade_texts, graded_sample

#: poor, sound but toxic, sound
GRADES = 2


def graded_ratings(labels: DataFrame) -> DataFrame:
    """Grade 0 for poor texts, 1 for sound but toxic ones, 2 for sound and clean ones."""
    clean = F.when(F.coalesce("toxic", F.lit(0)) > 0, 1).otherwise(2)
    grade = F.when(F.col("quality") <= 0, 0).when(F.col("quality") > 0, clean)
    return labels.select("doc_id", grade.alias("grade"))


def grade_quality(
    docs: DataFrame, ratings: DataFrame, top: int = GRADES, wanted: int = 1, min_probability: float = 0.5, per_grade: int = 3000
) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``wanted_probability`` and ``kept`` of every document.

    ``ratings`` has ``doc_id`` and ``grade`` from 0 to ``top``.  The model is fitted on at most
    ``per_grade`` texts of each grade.  ``wanted_probability`` is the chance of
    grade ``wanted`` or better, and a document is kept from ``min_probability`` on.  Texts without any word
    or symbol, null ones included, have grade 0.  With fewer than two rated grades the
    figures are null and all documents are kept.
    """
    texts, grades, counts = graded_sample(docs, ratings, per_grade)
    several = len(set(grades.tolist())) > 1
    model = fit([features(t) for t in texts], grades, counts) if several else None
    return grade_texts(docs.select("doc_id", "text"), model, top).select(
        "doc_id",
        F.aggregate("tail", F.lit(0.0), lambda a, b: a + b).alias("expected_grade"),
        F.col("tail")[wanted - 1].alias("wanted_probability"),
        F.coalesce(F.col("tail")[wanted - 1] >= min_probability, F.lit(True)).alias("kept"),
    )
