import random

import numpy as np
import pytest

from periodscope.llm import simhash


def brute_components(fps, max_bits):
    parent = list(range(len(fps)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(fps)):
        for j in range(i):
            if bin(fps[i] ^ fps[j]).count("1") <= max_bits:
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return [find(i) for i in range(len(fps))]


def test_majority_of_known_hashes():
    # XXH64 with seed 42 of the one shingle "a b c"
    import xxhash

    assert simhash.fingerprint("A b\tC") == xxhash.xxh64_intdigest(b"a b c", 42)
    assert simhash.fingerprint("a b") == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("max_bits", [0, 1, 3])
def test_components_match_all_pairs(spark, monkeypatch, max_bits):
    rng = random.Random(5)
    seeds = [rng.getrandbits(64) for _ in range(20)]
    fps = []
    for _ in range(300):
        value = rng.choice(seeds)
        for _ in range(rng.randint(0, 5)):
            value ^= 1 << rng.randrange(64)
        fps.append(value)
    signed = np.array(fps, np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(signed)], "doc_id long, fp long").repartition(3)
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, shingle_words: rows)
    got = {r.doc_id: r for r in simhash.simhash_components(rows, max_bits=max_bits).collect()}
    expected = brute_components(fps, max_bits)
    assert [got[i].component_id for i in range(300)] == expected
    assert [got[i].fingerprint for i in range(300)] == [f"{v:016x}" for v in fps]


def test_odd_rows(spark):
    rows = [(3, None, "x"), (2, "", "x"), (5, "one two three four", "x"), (5, "one two three four", "x"), (None, "One two three four", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = sorted(((r.doc_id, r.component_id) for r in simhash.simhash_components(docs).collect()), key=str)
    assert got == [(2, 2), (3, 2), (5, 5), (5, 5), (None, 5)]
    assert simhash.simhash_components(docs.limit(0)).count() == 0
