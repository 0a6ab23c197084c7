import os
import random
from pathlib import Path

import pytest

from periodscope.llm import token_trees as tt


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return (Path(folder) / "byte_bpe_50k.tiktoken").read_text()


def test_random_edits_equal_a_full_count(ranks, monkeypatch):
    monkeypatch.setattr(tt.segments, "__defaults__", (7,))
    count, rng = tt.counter(ranks), random.Random(3)
    bits = ["a", "the", " ", "  ", "\n", "'s", "12", "é", "...", "word", "\t x", "　"]
    piece = lambda n: "".join(rng.choices(bits, k=n))
    for _ in range(150):
        text = piece(rng.randint(0, 60))
        tree = tt.CountTree.of(text, count)
        assert tree.tokens == count(text)
        for _ in range(6):
            a = rng.randint(0, len(text) + 2)
            b, new = a + rng.randint(0, 9), piece(rng.randint(0, 3))
            tree.replace(a, b, new)
            a, b = min(a, len(text)), min(b, len(text))
            text = text[:a] + new + text[b:]
            assert tree.text() == text and tree.tokens == count(text)
            if rng.random() < 0.3:  # as if stored and read again
                tree = tt.CountTree(*tree.leaves(), count)


def test_long_text_is_encoded_in_part_only(ranks):
    tree = tt.CountTree.of("some words " * 5000, tt.counter(ranks))
    tree.replace(20_000, 20_004, "other")
    assert tree.encoded_again < 1000
    tree.replace(100, 100, "new words " * 5000)
    before = tree.encoded_again
    tree.replace(30_000, 30_003, "old")
    assert tree.encoded_again - before < 1000


def test_odd_rows(spark, ranks):
    kind = "doc_id long, text string, edits array<struct<start: int, stop: int, replacement: string>>, n_tokens int"
    rows = [(1, None, None, 0), (2, "", [(0, 0, "new text")], 0), (3, "a b", [None, (0, None, "x"), (1, 99, "")], 0), (None, "a", [], 0)]
    docs = spark.createDataFrame(rows, kind)
    trees = {r.doc_id: (r.segments, r.tokens) for r in tt.count_trees(docs, ranks).collect()}
    assert trees == {1: ([], []), 2: ([], []), 3: (["a b"], [2]), None: (["a"], [1])}
    kind = kind.replace("text string", "segments array<string>, tokens array<int>")
    edited = spark.createDataFrame([(r[0], *trees[r[0]], *r[2:]) for r in rows] + [(4, None, None, None, 0)], kind)
    got = {r.doc_id: tuple(r)[1:] for r in tt.edit_trees(edited, ranks).collect()}
    assert got == {
        1: (0, 0, 0, 0, [], []), 2: (0, 2, 8, 8, ["new text"], [2]), 3: (2, 1, 1, 1, ["a"], [1]), None: (1, 1, 1, 0, ["a"], [1]),
        4: (0, 0, 0, 0, [], []),
    }
    assert tt.count_trees(docs.limit(0), ranks).count() == tt.edit_trees(edited.limit(0), ranks).count() == 0
