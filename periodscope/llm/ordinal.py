"""Cumulative-link regression on hashed text features.

A text's grade y is one of 0, 1, ..., K.  The model has one weight per feature and K
ordered thresholds: P(y > k) = logistic(w.x - threshold_k).  All thresholds share the
weights, so each grade boundary learns from the texts on either side of all others.
The expected grade is the sum of the K tail probabilities.

Features are hashed: the distinct words of a text, the beginnings of its words (which
inflected and compounded forms share), and the shares of words with an unusual
shape, such as trailing symbols or an exact repeat of the word before.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 18
BEGINNINGS = (4, 5)
LETTERS = re.compile(r"\w+")
ODD = re.compile(r"[^\w\s.,;:!?'\"()-]+|[!?.]{2,}")


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one text; none for a text without words."""
    text = text or ""
    written = LETTERS.findall(text)
    words = [w.lower() for w in written]
    if not words and not text.strip():
        return np.zeros(0, np.int64), np.zeros(0, np.float32)
    distinct = set(words)
    begun = {w[:n] + "~" for n in BEGINNINGS for w in distinct if len(w) >= n}
    names = [w.encode("utf-8", "surrogatepass") for w in distinct | begun]
    shapes = Counter(ODD.findall(text))
    shapes["repeat"] = sum(map(str.__eq__, words, words[1:]))
    shapes["capitals"] = sum(len(w) > 1 for w in written if w.isupper())
    size = max(len(words), 1)
    shaped = {
        f"shape {k}".encode("utf-8", "surrogatepass"): 4 * min(1.0, v / size) ** 0.5 for k, v in shapes.items() if v
    }
    codes = np.fromiter(map(crc32, [*names, *shaped]), np.int64, len(names) + len(shaped)) & ((1 << BITS) - 1)
    return codes, np.fromiter([*[1.0] * len(names), *shaped.values()], np.float32, len(codes))


@dataclass
class OrdinalModel:
    """Weights shared by all grades, and the thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: list[str | None]) -> np.ndarray:
        """P(grade > k) for each text and threshold; zero rows for texts without features."""
        out = np.zeros((len(texts), len(self.thresholds)))
        for i, text in enumerate(texts):
            codes, values = features(text)
            if len(codes):
                out[i] = 1 / (1 + np.exp((self.thresholds - self.weights[codes] @ values).clip(-500, 500)))
        return out


def fit(
    rows: list[tuple[np.ndarray, np.ndarray]],
    grades: np.ndarray,
    counts: np.ndarray,
    steps: int = 200,
    decay: float = 2e-4,
    seen: int = 20,
    telling_by: float = 0.0,
) -> OrdinalModel:
    """Maximum likelihood with weight decay, by Adam over all rows.

    Only telling features get a weight: those of at least ``seen`` texts (fewer for small samples) whose
    grades differ from the mean by ``telling_by`` standard errors.  Long texts would
    otherwise gather noise from thousands of common words.

    ``counts`` says how many labelled texts each grade stands for, so that a sample with equal
    shares of the grades still gives probabilities for the whole.
    """
    top = len(counts) - 1
    row = np.repeat(np.arange(len(rows)), [len(c) for c, _ in rows])
    code = np.concatenate([np.zeros(0, np.int64), *(c for c, _ in rows)])
    value = np.concatenate([np.zeros(0, np.float32), *(v for _, v in rows)])
    often = np.bincount(code, minlength=1 << BITS)
    # standard errors by which the mean grade of texts with a feature differs from the overall mean
    apart = np.bincount(code, (grades - grades.mean())[row], 1 << BITS) / np.sqrt(np.maximum(often, 1) * grades.var())
    telling = ((often >= min(seen, 2 + len(rows) // 100)) & (np.abs(apart) >= telling_by))[code]
    row, code, value = row[telling], code[telling], value[telling]
    used, place = np.unique(code, return_inverse=True)
    sampled = np.bincount(grades, minlength=top + 1)
    weight = (counts / np.maximum(sampled, 1))[grades]
    weight /= weight.sum()
    above = np.array([counts[k + 1 :].sum() / counts.sum() for k in range(top)]).clip(1e-4, 1 - 1e-4)
    start = np.log(1 / above - 1)
    # thresholds are a first one and positive gaps, so they stay in order
    free = np.r_[np.zeros(len(used)), start[:1], np.log(np.maximum(np.diff(start), 1e-3))]
    mean, square = np.zeros_like(free), np.zeros_like(free)
    for step in range(1, steps + 1):
        w, gaps = free[: len(used)], np.exp(free[len(used) + 1 :])
        thresholds = free[len(used)] + np.r_[0, np.cumsum(gaps)]
        score = np.bincount(row, w[place] * value, len(rows))
        tail = 1 / (1 + np.exp((thresholds[None] - score[:, None]).clip(-60, 60)))
        upper = np.c_[np.ones(len(rows)), tail, np.zeros(len(rows))]
        each = np.arange(len(rows))
        p = np.maximum(upper[each, grades] - upper[each, grades + 1], 1e-12)
        slope = tail * (1 - tail)
        sloped = np.c_[np.zeros(len(rows)), slope, np.zeros(len(rows))]
        by_score = -weight * (sloped[each, grades] - sloped[each, grades + 1]) / p
        by_threshold = np.zeros(top)
        np.add.at(by_threshold, np.maximum(grades - 1, 0), np.where(grades > 0, weight * sloped[each, grades] / p, 0))
        np.add.at(by_threshold, np.minimum(grades, top - 1), np.where(grades < top, -weight * sloped[each, grades + 1] / p, 0))
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.r_[np.bincount(place, by_score[row] * value, len(used)) + decay * w, later[0], later[1:] * gaps]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        free = free - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    weights = np.zeros(1 << BITS, np.float32)
    weights[used] = free[: len(used)]
    return OrdinalModel(weights, free[len(used)] + np.r_[0, np.cumsum(np.exp(free[len(used) + 1 :]))])


def graded_sample(docs: DataFrame, grades: DataFrame, per_grade: int) -> tuple[list, np.ndarray, np.ndarray]:
    """Texts and grades of at most ``per_grade`` documents of each grade, chosen by hash, and all grades' counts.

    ``grades`` has ``doc_id`` and ``grade``, a small whole number; the lowest of several counts.
    """
    graded = grades.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    known = {r.grade: r.n for r in graded.groupBy("grade").agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen = None
    for grade in sorted(known):
        part = graded.where(F.col("grade") == grade).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_grade)
        chosen = part if chosen is None else chosen.unionByName(part)
    if chosen is None:
        return [], np.zeros(0, np.int64), np.zeros(0)
    # at most per_grade ids for each of a few grades
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").toArrow()
    counts = np.array([known.get(g, 0) for g in range(max(known) + 1)], float)
    return rows["text"].to_pylist(), rows["grade"].to_numpy().astype(np.int64), counts


def grade_texts(docs: DataFrame, model: OrdinalModel | None, thresholds: int) -> DataFrame:
    """``docs`` with the further column ``tail``: P(grade > k) for each k; null without a model."""
    if model is None:
        return docs.withColumn("tail", F.lit(None).cast("array<double>"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def tail(texts: pa.Array) -> pa.Array:
        found = shared.value.tails(texts.to_pylist())
        wide = np.zeros((len(found), thresholds))
        wide[:, : found.shape[1]] = found
        return pa.array(wide.tolist(), pa.list_(pa.float64()))

    tail.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return docs.withColumn("tail", F.arrow_udf(tail, "array<double>")(F.col("text").cast("string")))
