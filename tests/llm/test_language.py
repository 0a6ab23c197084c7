import random
from collections import Counter
from zlib import crc32

import numpy as np

from periodscope.llm import language


def test_probabilities_sum_to_one_and_match_direct_counts():
    texts = ["abab abc", "abcabc bca", "cab"]
    codes, _ = language.ngram_codes(texts)
    keys, n = np.unique(codes.astype(np.int64), return_counts=True)
    model = language.KneserNey(["x"], np.zeros(len(keys), int), keys, n.astype(float))
    for context in {int(k) >> 8 for k in keys} | {0x010203}:
        every = np.array([(context << 8 | c) for c in range(256)])
        assert abs(np.exp(model.log_probability(every)).sum() - 1) < 1e-4
    # unigram level: continuation counts, worked out directly
    bigrams = {(int(k) >> 8 & 255, int(k) & 255) for k in keys}
    followers = Counter(b for _, b in bigrams)
    assert set(followers) == set(model.keys[0].tolist())


def test_long_and_short_texts_score_alike_in_any_batch(monkeypatch):
    texts = ["alpha beta", "x", "gamma delta " * 50, "été"]
    codes, _ = language.ngram_codes(texts)
    keys, n = np.unique(codes.astype(np.int64), return_counts=True)
    model = language.KneserNey(["x", "y"], np.arange(len(keys)) % 2, keys, n.astype(float))
    together = model.cross_entropies(texts)[0]
    monkeypatch.setattr(language, "CHUNK", 37)
    apart = np.concatenate([model.cross_entropies([t])[0] for t in texts])
    assert np.allclose(together, apart, atol=1e-5)


def made_up_documents(n, seed):
    """Invented texts of two languages with their own syllables."""
    rng = random.Random(seed)
    parts = {"aa": ["la", "mi", "so", "ra"], "bb": ["krk", "sto", "vlt", "ra"]}
    for i in range(n):
        lang = rng.choice(["aa", "bb"])
        words = ["".join(rng.choices(parts[lang], k=3)) for _ in range(rng.randint(3, 60))]
        yield (i, " ".join(words), lang if rng.random() > 0.1 else None, lang)


def test_held_out_accuracy_and_odd_texts(spark):
    rows = list(made_up_documents(900, 3))
    docs = spark.createDataFrame([r[:3] for r in rows] + [(1000, None, "aa"), (1001, "12 !", None), (None, "la mi", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.predicted_languages(docs).collect()}
    tested = [(got[i].lang_pred == true, got[i].accepted) for i, _, _, true in rows if got[i].held_out]
    assert 200 < len(tested) < 400
    assert np.mean([a for a, _ in tested]) > 0.99 and np.mean([b for _, b in tested]) > 0.97
    assert (got[1000].lang_pred, got[1000].score, got[1001].lang_pred) == ("und", 0.0, "und")
    assert not got[None].held_out and got[None].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_empty_table_and_no_labels(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.predicted_languages(docs).collect() == []
    one = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert language.predicted_languages(one).first().lang_pred == "und"


def test_few_labelled_documents_still_reject_an_unknown_language(spark):
    docs = spark.createDataFrame([r[:3] for r in made_up_documents(900, 3)], "doc_id long, text string, lang string")
    identifier = language.train_identifier(docs)
    # Invented texts: the first has syllables of neither language.
    langs, _, accepted = identifier.predict(["pefwug dofpef wugdof " * 20, "lamiso ramila " * 20, "krksto vltkrk " * 20])
    assert accepted.tolist() == [False, True, True] and langs[1:] == ["aa", "bb"]


def test_a_small_language_keeps_its_ngrams_beside_a_large_one(spark):
    rows = [("big", code, 1000 + code) for code in range(500)] + [("small", code, 1 + code % 3) for code in range(60)]
    counts = spark.createDataFrame(rows, "lang string, code long, n long")
    kept, rare = language.frequent_ngrams(counts, ["big", "small"], 4 * 100)
    left = Counter(r.lang for r in kept.collect())
    assert left == {"big": 100, "small": 60}
    assert rare.tolist() == [[0, 20], [0, 20]]


def test_every_measured_text_counts_in_the_calibration(spark):
    codes, _ = language.ngram_codes(["alpha beta"])
    keys = np.unique(codes.astype(np.int64))
    identifier = language.Identifier(language.KneserNey(["x", "y"], np.arange(len(keys)) % 2, keys, np.ones(len(keys))), 0.001)
    # more texts than fit one batch, the worst of them last
    own = np.r_[np.linspace(1, 2, 11_900), np.linspace(3, 4, 100)]
    rows = [(0, [float(e), 5.0], 100) for e in own]
    identifier.calibrate(spark.createDataFrame(rows, "true int, entropy array<double>, length long"))
    misfit = np.sort((own - np.median(own)) * 10)
    assert abs(identifier.usual[0] - np.median(own)) < 1e-3
    assert abs(identifier.most - misfit[int(np.ceil(12_001 * 0.999)) - 1]) < 0.02


def test_without_a_later_test_every_labelled_document_is_counted(spark):
    # made-up texts; by their ids the rare languages have only documents that are otherwise held out or calibrate
    folds = {i: crc32(str(i).encode()) for i in range(400)}
    langs = {i: "aa" if h % 3 == 1 else "bb" if h % 60 >= 57 else "cc" for i, h in folds.items()}
    texts = {"aa": "abab baba abba", "bb": "xyxy yxyx xyyx", "cc": "mnop ponm nomp"}
    docs = spark.createDataFrame([(i, texts[v], v) for i, v in langs.items()], "doc_id long, text string, lang string")
    assert language.train_identifier(docs).model.langs == ["cc"]
    identifier = language.train_identifier(docs, hold_out=False)
    assert identifier.model.langs == ["aa", "bb", "cc"]
    found, _, accepted = identifier.predict(list(texts.values()))
    assert found == list(texts) and accepted.all()
    alone = docs.where("lang = 'bb'")
    assert language.train_identifier(alone, hold_out=False).model.langs == ["bb"]
