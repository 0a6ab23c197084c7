import random
import re
from math import comb

import pytest

from periodscope.llm import quality_rules as qr


def plain_measures(text):
    """The same figures by regular expressions and plain loops."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + d for i, w in enumerate(windows) if windows.count(w) > 1 for d in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    dup = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), dup, len(inside)


@pytest.mark.parametrize("text", [None, "", " \n\n", "a b c a b c a", "é|é %%\n x\x85y \n x\x85y \nx\x1cz", "a a a a", "one\ntwo\none\n one"])
def test_measures(text):
    assert qr.measure(text) == plain_measures(text)


def test_binomial_tail_is_exact():
    for n, k, p in [(10, 3, 0.2), (50, 0, 0.01), (40, 39, 0.5), (30, 30, 0.1), (200, 1, 0.01)]:
        exact = sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert qr.binomial_tail(k, n, p) == pytest.approx(exact, rel=1e-9)


def test_cutoffs_reject_poor_texts_and_spare_good_ones(spark):
    # Invented texts: poor ones carry many symbols.
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(4000):
        poor = i % 5 == 0
        words = [f"w{rng.randrange(10**6)}" + "%%%" * (poor and rng.random() < 0.8) for _ in range(60)]
        rows.append((i, " ".join(words), "aa" if i % 50 else None, 1))
        if i % 4 != 3:
            labels.append((i, int(not poor)))
    docs = spark.createDataFrame(rows + [(None, None, None, 1)], "doc_id long, text string, lang string, n_words int")
    marks = spark.createDataFrame(labels + [(0, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in qr.apply_rules(docs, marks).collect()}
    assert len(got) == 4001 and not got[None].kept and got[None].base_failed
    for i, _, lang, _ in rows:
        # the null stratum has too few labels for a certificate
        assert got[i].kept == (bool(i % 5) or lang is None)
    assert qr.apply_rules(docs.limit(0), marks).count() == 0
    assert qr.apply_rules(docs, marks.limit(0)).where("kept").count() == 4000


def test_a_few_hundred_good_labels_certify_cutoffs_of_several_rules(spark):
    # Invented texts: poor ones carry symbols or repeat lines; some good ones repeat a phrase.
    rng = random.Random(6)
    rows = []
    for i in range(1300):
        lang = "aa" if i < 600 else "bb" if i < 1200 else "cc"
        words = [f"w{rng.randrange(10**6)}" for _ in range(60)]
        if i % 10 == 0:
            words = [w + "%" for w in words]
        elif i % 10 == 5:
            words[9::10] = ["\nsame line\n"] * 6
        elif i % 10 == 1:
            words[3:6] = words[:3]
        rows.append((i, " ".join(words), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    marks = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(1300)], "doc_id long, quality int")
    got = {r.doc_id: r.kept for r in qr.apply_rules(docs, marks).collect()}
    # "cc" has too few labels for a certificate
    assert got == {i: i % 5 > 0 or i >= 1200 for i in range(1300)}
