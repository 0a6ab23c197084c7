import random
from collections import Counter

import pytest

from periodscope.llm import repeats, suffix_sort


def test_order_equals_sorted():
    rng = random.Random(1)
    for _ in range(300):
        start = b"x" * rng.randint(0, 40)
        strings = [start + bytes(rng.choices(b"ab", k=rng.randint(0, 60))) for _ in range(rng.randint(1, 30))]
        strings += rng.choices(strings, k=3)
        order = suffix_sort.deep_shallow_order(strings, len(start))
        assert sorted(order) == list(range(len(strings)))
        assert [strings[i] for i in order] == sorted(strings)


def brute(texts, length):
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and (not i or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)))
    return out


@pytest.mark.parametrize("max_group", [50_000, 1])
def test_equals_brute_force(spark, monkeypatch, max_group):
    # Invented texts: edited copies, shared passages in different surroundings, and periodic runs.
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choices("aeiöst", k=rng.randint(1, 8))) for _ in range(n))
    base, passage = prose(300), prose(40)
    texts = [None, "", "short", base, base, "ab " * 200, "x" * 300, prose(50) + "ab " * 60]
    for _ in range(25):
        words = base.split(" ")
        for _ in range(rng.randint(1, 12)):
            words[rng.randrange(len(words))] = prose(1)
        texts.append(" ".join(words))
        texts.append(prose(rng.randint(0, 60)) + passage[rng.randint(0, 9) :] + prose(rng.randint(0, 60)))
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(3, base, 1), (None, base[:200], 1), (None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    got = repeats.remove_repeats(docs, 130, max_group).collect()
    found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got]
    expected = [(r[0], *x) for r, x in zip(rows, brute([(r[1] or "").encode() for r in rows], 130))]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_long_texts_are_scanned_in_pieces(monkeypatch):
    text = bytes(random.Random(2).choices(b"abcdef", k=5000))
    whole = {tuple(int(v) for v in x) for x in zip(*repeats.anchors(text, 150))}
    monkeypatch.setattr(repeats, "PIECE", 700)
    starts = lambda rows: sorted(s for _, _, first, more, _ in rows for s in range(first, first + more + 1))
    pieces = [tuple(int(v) for v in x) for x in zip(*repeats.anchors(text, 150))]
    assert starts(pieces) == starts(whole) == list(range(4851))
    assert {x[0] for x in pieces} == {x[0] for x in whole}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.removal_digests(repeats.remove_repeats(docs)).collect() == []


def test_readable_texts_lose_cut_characters(spark):
    """Made-up texts whose shared passage ends within a character: only its first byte is shared."""
    same = "".join(chr(97 + i * i % 23) for i in range(300))
    rows = [(1, f"one {same}é end"), (2, f"two {same}ê end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = repeats.remove_repeats(docs, length=200, readable=True).collect()
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in got) == [(1, "one end"), (2, "two end")]
    assert {r.n_removed for r in got} == {302}


def test_texts_are_hashed_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    kind = "doc_id long, text_key int, text binary"
    texts = spark.createDataFrame([(i, i, bytes([65 + i // 2]) * 600) for i in range(6)], kind).mapInArrow(count, kind)
    packed = spark.createDataFrame([], "doc_id long, text_key int, packed binary")
    found = repeats.repeated_spans(texts, packed, 400, 50).collect()
    assert {r.doc_id for r in found} == set(range(6)) and read.value == 6


def test_passages_of_words_equal_brute_force(spark):
    # Invented texts: passages around the limit of 30 words, set with different white space.
    rng = random.Random(9)
    words = lambda n: ["".join(rng.choices("aeiöst", k=rng.randint(1, 5))) for _ in range(n)]
    texts, run = [[], words(1), words(40), ["ha"] * 50], words(60)
    for _ in range(20):
        a, n = rng.randrange(25), rng.choice([29, 30, 31, 35])
        texts.append(words(rng.randint(0, 50)) + run[a : a + n] + words(rng.randint(0, 50)))
    texts += [texts[2], words(20) + texts[2][:29] + words(20)]
    join = lambda text: "".join(w + rng.choice([" ", "\n", " \t"]) for w in text)
    rows = [(i, join(t)) for i, t in enumerate(texts)] + [(None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: bytes(r.kept).decode().split() for r in repeats.remove_repeats(docs, 2000, words=30).collect()}
    counts = Counter(tuple(t[i : i + 30]) for t in texts for i in range(len(t) - 29))
    expected = {None: []}
    for d, t in enumerate(texts):
        gone = {j for i in range(len(t) - 29) if counts[tuple(t[i : i + 30])] > 1 for j in range(i, i + 30)}
        expected[d] = [w for j, w in enumerate(t) if j not in gone]
    assert got == expected and max(counts.values()) > 2
