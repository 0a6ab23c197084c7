"""Spelling variants: words that differ by one letter, grouped under the form that is used most.

Words within one edit of each other have nearly the same letters.  Seen as sets of numbered letters (the second "e" is
another element than the first), they differ in one element after an insertion and in two after a replacement.  PartEnum turns this into
equality: the elements are dealt to two partitions more than there may be differences, and every choice of two partitions is a
signature.  The differences leave at least two partitions alone, so near words share a signature.  An equi-join
on signatures gives the candidates, whose edit distance is computed inside the join.

The edit itself lies in one half of the word.  A signature therefore holds the other half as it is, and only
the letters of the half that may be edited are enumerated.  This keeps apart words that merely have many letters in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodscope.llm.bpe import bundled, split_words, tidy
from periodscope.session import shared_dir

#: Everything but Latin letters (and the two signs among them) separates words.
NO_LETTERS = "[^A-Za-zÀ-ÿ]+"


def count_words(docs: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """``word`` and ``n`` of all runs of Latin letters with so many letters and occurrences; A-Z count as a-z."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0)
            for first, last in bundled(texts):
                plain = pc.replace_substring_regex(pc.ascii_lower(texts[first:last]), NO_LETTERS, " ")
                counts = split_words(plain)[0].value_counts()
                words = counts.field("values").cast(pa.string())
                found = pa.record_batch([words, counts.field("counts")], ["word", "n"])
                yield found.filter(pc.greater_equal(pc.utf8_length(words), min_letters))

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counted = docs.select(text).mapInArrow(tidy(run), "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def enumerated(letters: str, differences: int) -> Iterator[str]:
    """PartEnum signatures of a multiset of letters: two of its partitions each, with their numbers."""
    parts: list[list[str]] = [[] for _ in range(differences + 2)]
    seen: dict[str, int] = {}
    for letter in letters:
        seen[letter] = number = seen.get(letter, 0) + 1
        # the multipliers spread neighbouring letters and repeats of one letter over the partitions
        parts[(ord(letter) * 5 + ord(letter) // 7 + number * 3) % len(parts)].append(f"{letter}{number}")
    whole = ["".join(sorted(p)) for p in parts]
    for i, j in combinations(range(len(parts)), 2):
        yield f"{i}{whole[i]}|{j}{whole[j]}"


def signatures(word: str, longer: bool) -> list[int]:
    """Signatures of a word as the longer or the shorter of two that are one edit apart; equal lengths may be either."""
    out = []
    for shorter, differences in ((len(word), 2), (len(word) - longer, 1)):
        half = shorter // 2
        after = len(word) - (shorter - half)
        for side, same, edited in (("<", word[:half], word[half:]), (">", word[after:], word[:after])):
            for letters in enumerated(edited, differences):
                out.append(xxhash.xxh3_64_intdigest(f"{differences}{shorter}{side}{same}|{letters}") - (1 << 63))
    return out


def _signed(words: DataFrame, longer: bool) -> DataFrame:
    """One row for each signature of every word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [signatures(w, longer) for w in batch.column(0).to_pylist()]
            rows = pa.array([i for i, s in enumerate(own) for _ in s], pa.int64())
            keys = pa.array([k for s in own for k in s], pa.int64())
            yield pa.record_batch([keys, *(c.take(rows) for c in batch.columns)], ["key", "word", "n"])

    return words.select("word", "n").mapInArrow(run, "key bigint, word string, n bigint")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words exactly one inserted, deleted or replaced letter apart: ``a``, ``n_a``, ``b``, ``n_b``, each pair once."""
    a = _signed(words, False).select("key", F.col("word").alias("a"), F.col("n").alias("n_a"))
    b = _signed(words, True).select("key", F.col("word").alias("b"), F.col("n").alias("n_b"))
    once = F.expr("char_length(a) < char_length(b) or char_length(a) = char_length(b) and a < b")
    # checked inside the join, so that candidates are never written out
    return a.join(b, (a.key == b.key) & once & (F.levenshtein("a", "b", 1) == 1)).select("a", "n_a", "b", "n_b").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` that its forms lead to, for a table of ``word`` and ``form`` without circles.

    Every round doubles the steps taken, and is checkpointed.
    """
    shared_dir(forms.sparkSession)
    current = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = current.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ).checkpoint()
        current = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return current


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, dominance: int = 2) -> DataFrame:
    """All words of the documents, each with the more usual form that it is probably a variant of.

    ``docs`` has ``text``; other columns are ignored and null texts have no words.  Words are runs of Latin letters with ``min_letters``
    letters and ``min_count`` occurrences or more, A-Z written as a-z.  Returns ``word``, ``form`` (of the words one edit away
    the one with most occurrences, the first in code-point order among equals, if it occurs ``dominance`` times as often as the word; else null), ``root``
    (where following the forms ends; the word itself without a form), ``n`` (occurrences), ``n_near`` (words one edit
    away) and ``form_n``.  Documents that come twice count twice.
    """
    if dominance < 2:
        raise ValueError("a form must be at least twice as frequent, or forms could lead in a circle")
    shared_dir(docs.sparkSession)
    words = count_words(docs, min_letters, min_count).checkpoint()
    pairs = near_words(words)
    both = pairs.select(F.col("a").alias("word"), F.struct((-F.col("n_b")).alias("n"), F.col("b").alias("form")).alias("near")).unionByName(
        pairs.select(F.col("b").alias("word"), F.struct((-F.col("n_a")).alias("n"), F.col("a").alias("form")).alias("near"))
    )
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("best"))
    usual = -F.col("best.n") >= F.col("n") * dominance
    found = words.join(best, "word", "left").select(
        "word",
        F.when(usual, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n"),
    ).checkpoint()
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
