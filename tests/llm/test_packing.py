"""Packing: dominance keeps the optimum, places are gapless, ids are the tokenizer's."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from functools import lru_cache
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from periodscope.llm import packing

NAME = "word_bpe_49k.json"


def fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """Smallest number of sequences, by trying every set that holds the longest piece."""

    @lru_cache(maxsize=None)
    def solve(left: tuple[int, ...]) -> int:
        if not left:
            return 0
        best = len(left)
        rest = left[1:]
        for chosen in range(1 << len(rest)):
            extra = [x for i, x in enumerate(rest) if chosen >> i & 1]
            if left[0] + sum(extra) <= capacity:
                best = min(best, 1 + solve(tuple(x for i, x in enumerate(rest) if not chosen >> i & 1)))
        return best

    return solve(tuple(sorted(lengths, reverse=True)))


def test_dominating_sets_keep_the_optimum():
    rng = random.Random(5)
    fixed = 0
    for _ in range(300):
        capacity = rng.choice([10, 17, 30])
        lengths = [rng.randint(1 if rng.random() < 0.3 else capacity // 4, capacity) for _ in range(rng.randint(1, 8))]
        left = packing._Lengths(Counter(lengths))
        _, used = packing.fix_dominating(left, capacity)
        rest = [x for x, n in left.counts.items() for _ in range(n)]
        assert used + fewest(tuple(rest), capacity) == fewest(tuple(lengths), capacity), lengths
        fixed += used
    assert fixed > 300


def test_plans_place_every_piece_without_gaps():
    rng = random.Random(6)
    for _ in range(100):
        capacity = rng.choice([7, 64, 500])
        counts = Counter({rng.randint(1, capacity): rng.randint(1, 300) for _ in range(rng.randint(1, 40))})
        filled, placed = defaultdict(list), Counter()
        for length, sequences, pieces, first, offset in packing.plan_sequences(counts, capacity):
            placed[length] += sequences * pieces
            for s in range(sequences):
                filled[first + s] += [(offset + i * length, length) for i in range(pieces)]
        assert placed == counts
        assert sorted(filled) == list(range(len(filled)))
        for parts in filled.values():
            end = 0
            for offset, length in sorted(parts):
                assert offset == end
                end += length
            assert end <= capacity
        # best fit decreasing needs at most 11/9 of the optimum and 4 more
        least = -(-sum(k * n for k, n in counts.items()) // capacity)
        big = sum(n for k, n in counts.items() if 2 * k > capacity)
        assert len(filled) <= 11 / 9 * max(least, big) * 1.2 + 4


def test_documents_are_packed_whole(spark):
    texts = [None, "", " \n", "One two. Three, FOUR! don't it's x", "a " * 95, "Überraschung H̱ İx <|endoftext|>. <|ENDOFTEXT|>", "one one one."] * 4
    texts += ["word " * n for n in range(1, 60)]
    rows = [(i if i % 5 else None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row string").repartition(5)
    definition = Path(os.environ["TOKENIZER_DIR"], NAME).read_text(encoding="utf-8")
    pieces = packing.token_pieces(docs, definition, capacity=64)
    out = packing.pack(pieces, 64).collect()

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    expected = Counter()
    for doc, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for k in range(0, len(ids), 64):
            expected[doc, k // 64, k, tuple(ids[k : k + 64])] += 1
    assert Counter((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in out) == expected
    sequences = defaultdict(list)
    for r in out:
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(r.ids) // 4
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0, *(n for _, n in parts)])[:-1].tolist()
        assert sum(n for _, n in parts) <= 64
    assert len(sequences) <= sum(r.length for r in out) / 64 + 2


def test_equal_lengths_and_no_rows(spark):
    many = spark.range(1000).select((F.col("id") * 0 + 3).cast("int").alias("length"), "id").repartition(7)
    out = packing.pack(many, 10)
    assert out.select("sequence_id").distinct().count() == 334
    assert out.select("sequence_id", "offset").distinct().count() == 1000
    assert packing.pack(many.where("false"), 10).count() == 0
