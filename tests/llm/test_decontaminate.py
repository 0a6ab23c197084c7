import random

import numpy as np

from periodscope.llm import decontaminate as dc


def plain_smith_waterman(a, b):
    h = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            step = dc.MATCH if a[i - 1] == b[j - 1] else dc.MISMATCH
            h[i][j] = max(0, h[i - 1][j - 1] + step, h[i - 1][j] + dc.GAP, h[i][j - 1] + dc.GAP)
    return max(map(max, h))


def test_alignment_equals_the_plain_recurrence():
    rng = np.random.default_rng(1)
    for _ in range(200):
        a, b = rng.integers(1, 6, rng.integers(1, 12)), rng.integers(0, 6, rng.integers(0, 20))
        assert dc.alignment_score(a, b) == plain_smith_waterman(a.tolist(), b.tolist())


def test_edited_copies_are_found_and_other_texts_are_not(spark):
    # Invented passages; copies have every sixth word changed, or words added and dropped.
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    prose = lambda n: rng.choices(words, weights=[1 / (i + 1) for i in range(400)], k=n)
    items = [prose(30) for _ in range(20)]
    rows, expected = [], set()
    for i in range(200):
        text = prose(200)
        if i % 2:
            k = rng.randrange(20)
            copy = [w if j % 6 or i % 3 else "changed" for j, w in enumerate(items[k])]
            if i % 5 == 0:
                copy[10:12], copy[20:20] = [], ["added", "words"]
            text[50:50] = copy
            expected.add((i, k))
        rows.append((i, " ".join(text).title(), "x"))
    docs = spark.createDataFrame(rows + [(900, None, "x"), (901, "", "x")], "doc_id long, text string, leaks string")
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)] + [(50, None), (None, "a b c"), (51, "w1 w2")], "item_id long, text string")
    got = dc.leaked_items(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected
    assert all(0.5 <= r.score <= 1 for r in got)
    in_blocks = dc.mark_leaks(docs, bench, block_chars=300).selectExpr("doc_id", "inline(leaks)").collect()
    assert sorted(map(str, in_blocks)) == sorted(map(str, got))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert dc.leaked_items(docs, none).count() == 0
    assert dc.leaked_items(docs.limit(0), none).count() == 0


def test_a_long_copy_of_less_than_half_an_item_is_found(spark):
    # Invented words.
    item = [f"x{i}" for i in range(500)]
    rows = [(1, " ".join(["own"] * 50 + item[150:350] + ["own"] * 50)), (2, " ".join(["own"] * 50 + item[150:190] + ["own"] * 50))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = dc.leaked_items(docs, bench).collect()
    assert [(r.doc_id, r.item_id, round(r.score, 2)) for r in found] == [(1, 7, 0.4)]
