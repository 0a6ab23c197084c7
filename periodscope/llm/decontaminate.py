"""Test items leaked into training documents: rare n-gram seeds, then local alignment.

The benchmark is a query set held against every document.  It is read in
blocks of bounded size; each block is broadcast and all documents are scanned for it:

1. The word trigrams of the items are counted over the whole corpus.
2. Of every two neighbouring trigrams of an item the rarer becomes a seed, so
   a copied run of four words always holds a seed, however often the
   passage itself was copied.
3. Where a document holds a seed, the item and the words around it are aligned
   by Smith-Waterman, which forgives changed, added and dropped words.

No document is moved between tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
MATCH, MISMATCH, GAP = 2, -1, -1
SEED_WORDS = 3
#: One seed among so many neighbouring trigrams.
STRETCH = 2
LEAKS = "array<struct<item_id: bigint, score: double, first_word: int>>"


def alignment_score(item: np.ndarray, words: np.ndarray) -> int:
    """Best Smith-Waterman score of two word-id arrays; id 0 matches nothing."""
    steps = np.arange(len(words) + 1) * -GAP
    above, best = np.zeros(len(words) + 1, np.int64), 0
    for word in item:
        row = np.maximum(above + GAP, 0)
        np.maximum(row[1:], above[:-1] + np.where(words == word, MATCH, MISMATCH), out=row[1:])
        # a run of gaps along the row costs the same from wherever it starts
        above = np.maximum.accumulate(row + steps) - steps
        best = max(best, int(above.max()))
    return best


class ItemBlock:
    """Items of one block with their word ids, trigrams and, once counted, seeds."""

    def __init__(self, items: list[tuple[int, str]]):
        self.vocabulary: dict[str, int] = {}
        self.item_ids = [i for i, _ in items]
        number = self.vocabulary
        self.items = [
            np.array([number.setdefault(w, len(number) + 1) for w in WORD.findall(t.lower())], np.int64)
            for _, t in items
        ]
        self.base = len(number) + 1
        codes = [self.codes(x)[0] for x in self.items]
        self.code = np.concatenate([np.zeros(0, np.int64), *codes])
        self.item = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        self.place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(c)) for c in codes)])
        self.known = np.unique(self.code)

    def ids(self, text: str) -> np.ndarray:
        words = WORD.findall(text.lower())
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))

    def codes(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Trigram codes whose words all occur in the block, and their positions."""
        if len(ids) < SEED_WORDS:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        a, b, c = ids[:-2], ids[1:-1], ids[2:]
        at = np.flatnonzero((a > 0) & (b > 0) & (c > 0))
        return (a[at] * self.base + b[at]) * self.base + c[at], at

    def found(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``known`` of a text's trigrams, and where they stand in the text."""
        codes, at = self.codes(ids)
        if not len(self.known) or not len(codes):
            return codes[:0], at[:0]
        place = np.minimum(np.searchsorted(self.known, codes), len(self.known) - 1)
        hit = self.known[place] == codes
        return place[hit], at[hit]

    def choose_seeds(self, counts: dict[int, int]) -> None:
        """Keep of each stretch of neighbouring trigrams the one rarest in the corpus."""
        often = np.array([counts.get(i, 0) for i in range(len(self.known))], np.int64)
        rank = often[np.searchsorted(self.known, self.code)] if len(self.code) else self.code
        chosen = np.zeros(len(self.code), bool)
        for k in range(len(self.items)):
            own = np.flatnonzero(self.item == k)
            for start in range(max(1, len(own) - STRETCH + 1)) if len(own) else ():
                stretch = own[start : start + STRETCH]
                chosen[stretch[np.argmin(rank[stretch])]] = True
        seeds = np.searchsorted(self.known, self.code[chosen]) if len(self.code) else self.code
        order = np.argsort(seeds, kind="stable")
        self.seed_item, self.seed_place = self.item[chosen][order], self.place[chosen][order]
        self.first = np.searchsorted(seeds[order], np.arange(len(self.known) + 1))

    def leaks(self, text: str, min_score: float, long_match: int) -> list[dict]:
        """Items that align with part of the text at ``min_score`` of a full match, or as well as ``long_match`` copied words."""
        ids = self.ids(text)
        starts: dict[int, list[int]] = {}
        for code, at in zip(*self.found(ids)):
            for s in range(self.first[code], self.first[code + 1]):
                starts.setdefault(int(self.seed_item[s]), []).append(int(at - self.seed_place[s]))
        out = []
        for k, begins in starts.items():
            item, best, done = self.items[k], (0, 0), None
            slack = len(item) // 4 + 2
            for begin in sorted(set(begins)):
                if done is not None and begin <= done:
                    continue
                done = begin + slack
                first = max(0, begin - slack)
                score = alignment_score(item, ids[first : begin + 2 * slack + len(item)])
                best = max(best, (score, -first))
            if best[0] >= MATCH * min(min_score * len(item), long_match):
                out.append({"item_id": self.item_ids[k], "score": best[0] / (MATCH * len(item)), "first_word": -best[1]})
        return sorted(out, key=lambda x: x["item_id"])


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[ItemBlock]:
    items, size = [], 0
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    for item_id, text in rows.toLocalIterator():
        items.append((item_id, text))
        size += len(text)
        if size >= block_chars:
            yield ItemBlock(items)
            items, size = [], 0
    if items:
        yield ItemBlock(items)


def corpus_counts(docs: DataFrame, shared) -> dict[int, int]:
    """How often every trigram of the broadcast block occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        total = np.zeros(len(block.known), np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    np.add.at(total, block.found(block.ids(text))[0], 1)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["code", "n"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, "code bigint, n bigint")
    return {r.code: r.n for r in rows.groupBy("code").agg(F.sum("n").alias("n")).collect()}


def _finder(shared, min_score: float, long_match: int):
    """Column function that finds the broadcast block's items in texts."""

    def find(texts):
        found = [shared.value.leaks(t, min_score, long_match) if t else [] for t in texts.to_pylist()]
        kind = pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("first_word", pa.int32())])
        return pa.array(found, pa.list_(kind))

    find.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(find, LEAKS)


def mark_leaks(
    docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5, long_match: int = 50, block_chars: int = 4_000_000
) -> DataFrame:
    """``docs`` with the further column ``leaks``: the benchmark items that each text contains.

    ``score`` is the alignment's score against that of the whole item copied word for
    word; an alignment worth ``long_match`` copied words is reported whatever share of the item it covers.  ``first_word`` is where in the document the aligned window begins.
    Null and empty texts leak nothing; items of fewer than three words are
    never found; items with a null id or text are ignored.  Of equal items each is reported.
    """
    spark = docs.sparkSession
    out = docs.withColumn("leaks", F.array().cast(LEAKS))
    for block in _blocks(benchmark, block_chars):
        first = spark.sparkContext.broadcast(block)
        block.choose_seeds(corpus_counts(docs, first))
        find = _finder(spark.sparkContext.broadcast(block), min_score, long_match)
        out = out.withColumn("leaks", F.concat("leaks", find(F.col("text").cast("string"))))
    return out


def leaked_items(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5) -> DataFrame:
    """One row per document and leaked item: ``doc_id``, ``item_id``, ``score``, ``first_word``."""
    return mark_leaks(docs.select("doc_id", "text"), benchmark, min_score).select("doc_id", F.inline("leaks"))
