"""Language identification with Kneser-Ney character models.

Every language gets an interpolated Kneser-Ney model over character 4-grams.
Spark counts the n-grams of all training documents; the probabilities
of all languages are stored beside one sorted array of n-gram keys.
A text's language is the one with the lowest cross-entropy per character.

Two figures are calibrated on training documents that the counts leave out: the
temperature that turns cross-entropies into a confidence, and the largest
misfit at which a text still counts as written in its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodscope.llm.workers import tidy
from periodscope.session import shared_dir

ORDER = 4
SPACE = 0
UNKNOWN = "und"
#: Characters counted or scored together.
CHUNK = 1 << 18


def _letters() -> np.ndarray:
    """Class of every code point: 0 for all that are no letters, else 1 to 251."""
    known = np.frombuffer(bytes(chr(i).isalpha() for i in range(0x110000)), bool)
    return np.where(known, np.arange(0x110000) % 251 + 1, SPACE).astype(np.uint8)


_CLASSES: list[np.ndarray] = []


def ngram_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """4-gram keys of all texts, one for each kept character, and where each text's keys start.

    Letters are lower-cased and runs of anything else become one space; every text
    follows a space.  A key holds four character classes of eight bits.
    """
    if not _CLASSES:
        _CLASSES.append(_letters())
    arrays = [np.frombuffer((" " + t.lower()).encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    chars = _CLASSES[0][np.concatenate(arrays)] if arrays else np.zeros(0, np.uint8)
    first = np.cumsum([0, *map(len, arrays)])[:-1]
    head = np.zeros(len(chars), bool)
    head[first] = True
    keep = (chars != SPACE) | head | (np.r_[np.uint8(1), chars[:-1]] != SPACE)
    starts = np.cumsum(keep)[first] - 1 if len(first) else first
    kept, new = chars[keep].astype(np.uint32), head[keep]
    codes, open_ = kept.copy(), ~new
    past = kept
    for k in range(1, ORDER):
        past = np.r_[np.uint32(SPACE), past[:-1]] * open_
        codes |= past << np.uint32(8 * k)
    return codes, starts


def stretches(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Start and end of neighbours with at most ``CHUNK`` characters together; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > CHUNK:
            yield start, i
            start, size = i, 0
        size += len(text)
    if texts:
        yield start, len(texts)


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``lang``, ``code``, ``n``: how often each 4-gram occurs in each language's documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: dict[str, list[str]] = {}
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                groups.setdefault(lang, []).append(text)
            for lang, texts in groups.items():
                parts = [np.unique(ngram_codes(texts[a:b])[0], return_counts=True) for a, b in stretches(texts)]
                codes, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
                n = np.zeros(len(codes), np.int64)
                np.add.at(n, place, np.concatenate([p[1] for p in parts]))
                columns = [pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int64)), pa.array(n)]
                yield pa.record_batch(columns, ["lang", "code", "n"])

    rows = docs.where("lang is not null and text is not null").select("lang", "text")
    return rows.mapInArrow(tidy(count), "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n"))


class KneserNey:
    """Interpolated Kneser-Ney models of several languages over one sorted key array per order.

    ``keys[k]`` holds the sorted (k+1)-gram keys and ``logp[k]`` a row of
    natural log probabilities, one per language, for each.  ``rest[k]`` has the
    log weight that each context of the next order leaves to the shorter one.  ``rare`` has the number of 4-grams found once and
    twice in each language, if the given ones are not all.
    """

    def __init__(self, langs: list[str], lang: np.ndarray, code: np.ndarray, n: np.ndarray, rare: np.ndarray | None = None):
        self.langs = langs
        tables = []
        for order in range(ORDER, 0, -1):
            keys, row = np.unique(code, return_inverse=True)
            counts = np.zeros((len(keys), len(langs)))
            np.add.at(counts, (row, lang), n)
            tables.append((keys, counts))
            # a shorter n-gram counts once for every character seen before it
            row, lang = np.nonzero(counts)
            code, n = keys[row] & ((1 << 8 * (order - 1)) - 1), np.ones(len(row))
        self.keys, self.logp, self.contexts, self.rest = [], [], [], []
        for keys, counts in reversed(tables):
            once, twice = (counts == 1).sum(0), (counts == 2).sum(0)
            if rare is not None and len(self.keys) == ORDER - 1:
                once, twice = rare
            discount = np.where(once > 0, once / np.maximum(once + 2 * twice, 1), 0.5).clip(0.1, 0.95)
            contexts, at = np.unique(keys >> 8, return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(langs)))
            np.add.at(total, at, counts)
            np.add.at(kinds, at, counts > 0)
            rest = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            if self.keys:
                shorter = np.exp(self.logp[-1][np.searchsorted(self.keys[-1], keys & self._mask(len(self.keys)))])
            else:
                shorter = np.full((len(keys), len(langs)), 1 / 256)
            p = np.maximum(counts - discount, 0) / np.maximum(total[at], 1) + rest[at] * shorter
            self.keys.append(keys)
            self.logp.append(np.log(p).astype(np.float32))
            self.contexts.append(contexts)
            self.rest.append(np.log(rest).astype(np.float32))

    @staticmethod
    def _mask(length: int) -> int:
        return (1 << 8 * length) - 1

    def log_probability(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """One row per key, one column per language."""
        if order == 0:
            return np.full((len(codes), len(self.langs)), -np.log(256), np.float32)
        keys = self.keys[order - 1]
        at = np.minimum(np.searchsorted(keys, codes), len(keys) - 1)
        out = self.logp[order - 1][at]
        missing = np.flatnonzero(keys[at] != codes)
        if len(missing):
            codes = codes[missing]
            shorter = self.log_probability(codes & self._mask(order - 1), order - 1)
            contexts, rest = self.contexts[order - 1], self.rest[order - 1]
            at = np.minimum(np.searchsorted(contexts, codes >> 8), len(contexts) - 1)
            out[missing] = shorter + rest[at] * (contexts[at] == codes >> 8)[:, None]
        return out

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of every text in every language, and each text's number of characters."""
        entropy, length = np.zeros((len(texts), len(self.langs))), np.zeros(len(texts), np.int64)
        for begin, end in stretches(texts):
            codes, starts = ngram_codes(texts[begin:end])
            codes = codes.astype(np.int64)
            sizes = np.diff(np.r_[starts, len(codes)])
            sums = np.zeros((end - begin, len(self.langs)))
            # a very long text is scored piece by piece
            for a in range(0, len(codes), CHUNK):
                part = self.log_probability(codes[a : a + CHUNK])
                inside = np.flatnonzero((starts < a + len(part)) & (starts + sizes > a))
                sums[inside] += np.add.reduceat(part, np.maximum(starts[inside] - a, 0), axis=0, dtype=np.float64)
            entropy[begin:end], length[begin:end] = -sums / sizes[:, None], sizes
        return entropy, length


def _fold(of: int) -> F.Column:
    """The document's remainder of crc32(doc_id as text)."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def held_out() -> F.Column:
    """True for the documents, a third, that no model learns from; false without a doc_id."""
    return F.coalesce(_fold(3) == 1, F.lit(False))


class Identifier:
    """A model with its calibration."""

    def __init__(self, model: KneserNey | None, misfit_rate: float):
        self.model, self.misfit_rate = model, misfit_rate
        self.temperature, self.usual, self.most = 1.0, None, np.inf

    def calibrate(self, measured: DataFrame) -> None:
        """Fit temperature and largest misfit on labelled texts that the model has not seen.

        ``measured`` has ``true`` (number of the text's language), ``entropy`` (one cross-entropy for each language) and
        ``length``.  Spark adds up over all rows; what is collected does not grow with them.
        """
        temperatures = np.geomspace(0.1, 100, 31)

        def losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(temperatures))
            for batch in batches:
                if batch.num_rows:
                    true, length = batch["true"].to_numpy(), batch["length"].to_numpy()
                    scaled = -batch["entropy"].flatten().to_numpy().reshape(len(true), -1) * np.sqrt(length)[:, None]
                    for k, t in enumerate(temperatures):
                        z = scaled * t
                        total[k] += (np.logaddexp.reduce(z, axis=1) - z[np.arange(len(true)), true]).sum()
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["k", "loss"])

        own = measured.select("true", "length", F.get("entropy", F.col("true")).alias("own"))
        # rounded, so that the number of different values is bounded
        usual = own.groupBy("true").agg(F.median(F.round("own", 4)).alias("usual"), F.count(F.lit(1)).alias("n")).toPandas()
        if not len(usual):
            return
        loss = measured.mapInArrow(tidy(losses), "k int, loss double").groupBy("k").agg(F.sum("loss").alias("loss")).toPandas()
        loss = loss.sort_values("k").loss.to_numpy() / usual.n.sum() + 1e-6 * temperatures
        self.temperature = temperatures[loss.argmin()]
        self.usual = np.full(len(self.model.langs), own.agg(F.median(F.round("own", 4))).first()[0])
        self.usual[usual.true] = usual.usual
        misfit = (F.col("own") - F.get(F.lit(self.usual.tolist()), F.col("true"))) * F.sqrt("length")
        found = own.groupBy(F.round(misfit, 2).alias("misfit")).agg(F.count(F.lit(1)).alias("n")).toPandas().sort_values("misfit")
        values, upto = found.misfit.to_numpy(), found.n.cumsum().to_numpy()
        rank = int(np.ceil((upto[-1] + 1) * (1 - self.misfit_rate)))
        if rank <= upto[-1]:
            self.most = values[np.searchsorted(upto, rank)]
        elif self.misfit_rate > 0:
            # the wanted quantile lies beyond these few texts, whose upper half is continued exponentially
            each = np.repeat(values, found.n)
            excess = max(1.0, (each[len(each) // 2 :] - np.median(each)).mean())
            self.most = each[-1] - excess * np.log(self.misfit_rate * (len(each) + 1))

    def replace_model(self, model: KneserNey) -> None:
        """Keep the calibration for a model of more documents; languages new to it get the median of the others."""
        if self.usual is not None:
            known = dict(zip(self.model.langs, self.usual))
            self.usual = np.array([known.get(lang, np.median(self.usual)) for lang in model.langs])
        self.model = model

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, confidence and acceptance of every text."""
        langs, score, accepted = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        usable = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        if self.model is None or not usable:
            return langs, score, accepted
        entropy, length = self.model.cross_entropies([texts[i] for i in usable])
        z = -entropy * self.temperature * np.sqrt(length)[:, None]
        best = entropy.argmin(axis=1)
        each = np.arange(len(usable))
        score[usable] = np.exp(z[each, best] - np.logaddexp.reduce(z, axis=1)).clip(0, 1)
        usual = self.usual[best] if self.usual is not None else 0
        accepted[usable] = (entropy[each, best] - usual) * np.sqrt(length) <= self.most
        for i, k in zip(usable, best):
            langs[i] = self.model.langs[k]
        return langs, score, accepted


def frequent_ngrams(counts: DataFrame, langs: list[str], cells: int) -> tuple[DataFrame, np.ndarray]:
    """The most frequent n-grams of each language, as many as fit its share of ``cells``, and how many it has once and twice.

    Every language has a share of its own, so a small one loses nothing to a large one.
    """
    sizes = counts.groupBy("lang", "n").agg(F.count(F.lit(1)).alias("codes")).toPandas()
    share = cells // len(langs) ** 2  # each n-gram takes a cell in every language
    rare, least = np.zeros((2, len(langs))), []
    for k, lang in enumerate(langs):
        own = sizes[sizes.lang == lang].set_index("n").codes.sort_index(ascending=False)
        rare[:, k] = own.get(1, 0), own.get(2, 0)
        fits = own.index[own.cumsum() <= share]
        least.append((lang, int(fits.min()) if len(fits) else int(own.index.max()) + 1))
    bounds = counts.sparkSession.createDataFrame(least, "lang string, least bigint")
    return counts.join(F.broadcast(bounds), "lang").where("n >= least").drop("least"), rare


def fit_model(counts: DataFrame, cells: int) -> KneserNey | None:
    """The model of the counted n-grams, or None without any."""
    langs = sorted(r.lang for r in counts.select("lang").distinct().collect())
    if not langs:
        return None
    frequent, rare = frequent_ngrams(counts, langs, cells)
    kept = frequent.toArrow()
    lang = np.searchsorted(np.array(langs), np.array(kept["lang"].to_pylist()))
    return KneserNey(langs, lang, kept["code"].to_numpy(), kept["n"].to_numpy().astype(float), rare)


def train_identifier(
    docs: DataFrame, cells: int = 1 << 24, misfit_rate: float = 0.001, hold_out: bool = True
) -> Identifier:
    """Learn from ``text`` and non-null ``lang`` of all documents that are not held out.

    A twentieth of them calibrates; all others are counted.  The model holds at most ``cells`` probabilities of 4-grams, shared out evenly among the languages: where a language
    has more, its rarest are left to the shorter orders.  Discounts follow from all n-grams.
    ``misfit_rate`` is the share of proper documents that may be rejected; with too few
    documents to observe it, it is estimated from the spread of their misfits.  Texts stay on the executors.

    Without ``hold_out`` no document is spared for a later test: all are used, and
    those that calibrated are counted too once that is done.
    """
    labelled = docs.where("lang is not null and text is not null")
    usable = (labelled.where(~held_out()) if hold_out else labelled).select(
        F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"), "doc_id"
    )
    apart = F.coalesce(_fold(60) >= 57, F.lit(False))
    shared_dir(docs.sparkSession)
    counts = count_ngrams(usable.where(~apart)).checkpoint()
    model = fit_model(counts, cells)
    if model is None:
        return Identifier(None if hold_out else fit_model(count_ngrams(usable), cells), misfit_rate)
    langs = model.langs
    identifier = Identifier(model, misfit_rate)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    place = {name: i for i, name in enumerate(langs)}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(t, place[lang]) for t, lang in zip(*(c.to_pylist() for c in batch.columns)) if lang in place and any(map(str.isalpha, t))]
            entropy, length = shared.value.cross_entropies([t for t, _ in rows])
            columns = [pa.array([k for _, k in rows], pa.int32()), pa.array(entropy.tolist(), pa.list_(pa.float64())), pa.array(length)]
            yield pa.record_batch(columns, ["true", "entropy", "length"])

    measured = usable.where(apart).select("text", "lang").mapInArrow(tidy(measure), "true int, entropy array<double>, length bigint")
    identifier.calibrate(measured.checkpoint())
    if not hold_out:
        more = counts.unionByName(count_ngrams(usable.where(apart)))
        identifier.replace_model(fit_model(more.groupBy("lang", "code").agg(F.sum("n").alias("n")).checkpoint(), cells))
    return identifier


def identify_languages(docs: DataFrame, identifier: Identifier) -> DataFrame:
    """``docs`` with the further column ``language`` (replacing one of that name).

    ``language`` has ``lang_pred``, ``score`` (0 to 1) and ``accepted``.  Null texts and texts without a
    letter are ``und`` with score 0 and are not accepted.  Only the text decides.
    """
    shared = docs.sparkSession.sparkContext.broadcast(identifier)
    schema = "struct<lang_pred: string, score: double, accepted: boolean>"

    @F.arrow_udf(schema)
    def language(texts: pa.Array) -> pa.Array:
        langs, score, accepted = shared.value.predict(texts.to_pylist())
        columns = [pa.array(langs, pa.string()), pa.array(score), pa.array(accepted)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "accepted"])

    return docs.withColumn("language", language(F.col("text").cast("string")))


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Train on two thirds of the documents and predict the language of all of them."""
    marked = identify_languages(docs.select("doc_id", "text"), train_identifier(docs))
    return marked.select("doc_id", held_out().alias("held_out"), "language.*")
