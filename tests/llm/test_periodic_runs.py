"""Periodic runs, compared with a search over all starts and periods."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from periodscope.llm import periodic_runs as P


def all_runs(words: list, min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    """Runs by definition: extend every pair of equal words q apart; keep the smallest period of each stretch."""
    n, found = len(words), {}
    for q in range(1, n // min_exponent + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            if j > i and length >= max(min_length, min_exponent * q):
                found.setdefault((i, length), q)
            i = j + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    dropped = {i for s, length, q in runs for i in range(s + q, s + length)}
    return [w for i, w in enumerate(words) if i not in dropped]


@pytest.mark.parametrize("limits", [(6, 4), (3, 2), (4, 3)])
def test_runs_of_random_words(limits):
    rng = random.Random(3)
    for _ in range(400):
        n, letters = rng.randint(1, 60), rng.randint(1, 4)
        words = [rng.randrange(letters) for _ in range(n)]
        if rng.random() < 0.5:
            q = rng.randint(1, 9)
            words = [words[i % min(q, n)] for i in range(n)]
            words[rng.randrange(n)] = rng.randrange(letters)
        cut = rng.randint(0, n)
        docs = np.array([0] * cut + [1] * (n - cut))
        got = sorted(map(tuple, P.find_runs(np.array(words, np.int32), docs, *limits).tolist()))
        want = all_runs(words[:cut], *limits) + [(s + cut, x, q) for s, x, q in all_runs(words[cut:], *limits)]
        assert got == sorted(want), words


def test_documents(spark):
    rng = random.Random(4)
    texts = [None, "", " \t", "no run here", "na " * 6, "\x0bha  ha\nha\tha ha\rha end", "a b " * 4 + "a c" + " x" * 9]
    texts += [" ".join(rng.choice("ab") for _ in range(rng.randint(1, 80))) for _ in range(60)]
    texts += ["w\u00a0x y " * 5000, "Ha ha " * 4]
    rows = [(i if i % 7 else None, t, "n") for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_words string")
    out = P.run_digests(P.periodic_runs(docs)).collect()
    want = []
    for doc, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words, 6, 4) if len(words) < 1000 else [(0, len(words), 2)]
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        want.append((
            doc, len(runs), *best, best[1] and 1000 * best[1] // best[2],
            hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest(),
            hashlib.sha256(" ".join(collapse(words, runs)).encode()).hexdigest(),
        ))
    assert sorted(map(repr, (tuple(r) for r in out))) == sorted(map(repr, want))
    assert P.run_digests(P.periodic_runs(docs.where("false"))).count() == 0
