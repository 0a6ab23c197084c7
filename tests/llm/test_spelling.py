"""Spelling variants, compared with all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from periodscope.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts: list, least: int = 3) -> set[tuple]:
    found = Counter()
    for text in texts:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found.update(w for w in re.findall("[a-zÀ-ÿ]+", lower) if len(w) >= 5)
    n = {w: k for w, k in found.items() if k >= least}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(x, key=lambda v: (-n[v], v)) for w, x in near.items() if x}
    form = {w: f for w, f in form.items() if n[f] >= 2 * n[w]}
    rows = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return rows


def test_near_words_share_a_signature():
    rng = random.Random(8)
    for _ in range(5000):
        a = "".join(rng.choice("abcdeéü") for _ in range(rng.randint(4, 14)))
        i = rng.randrange(len(a) + 1)
        b = a[:i] + rng.choice("abz") + a[i + rng.randint(0, 1) :]
        if one_edit(a, b):
            short, long = sorted((a, b), key=len)
            assert set(spelling.signatures(short, False)) & set(spelling.signatures(long, True)), (a, b)


def test_matches_all_pairs(spark):
    rng = random.Random(9)
    base = ["".join(rng.choice("abcdefghÉé") for _ in range(rng.randint(5, 9))) for _ in range(60)]
    words = [w for w in base for _ in range(rng.randint(1, 30))]
    for w in base * 3:
        i = rng.randrange(len(w))
        changed = w[:i] + rng.choice(["", "x", w[i] + "y"]) + w[i + 1 :]
        words += [changed, changed.upper()] * rng.randint(1, 5)
    # a chain of forms, each twice as frequent as the one before
    words += ["aaaaaa"] * 4 + ["aaaaab"] * 8 + ["aaaabb"] * 16 + ["aaabbb"] * 32 + ["aabbbb"] * 64 + ["straße", "strase"] * 5
    rng.shuffle(words)
    texts = [" ".join(words[i::40]) for i in range(40)] + [None, "", "...", "a b c", "tiny-words,glued:together " * 3]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == expected(texts)


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("one two",)], "text string")
    assert spelling.spelling_variants(docs).count() == 0
    assert spelling.spelling_variants(docs.where("false")).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(docs, dominance=1)
