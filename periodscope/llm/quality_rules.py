"""Quality rules whose cutoffs come with a guarantee on good documents.

Measures of every text feed three rules: the share of symbols, of repeated lines and of
repeated phrases.  A document is rejected where a share exceeds the
cutoff of its stratum.  The cutoffs of a stratum are learned together: every share is ranked by how
much more often poor documents reach it than others do, and a document's rank is the highest of its shares.
From the highest rank down, a rank is certified while an exact binomial test on labelled documents shows
that rejecting all above it costs no more than the allowed share of good documents.  Tests in a
fixed order need no correction among themselves, and the order does not depend on the good documents
that are tested.  The error is split evenly (Bonferroni) over the strata with enough labels for a certificate.
Among the certified ranks the one that best separates poor from good documents is taken.
"""

from __future__ import annotations

from collections import Counter
from itertools import accumulate
from math import exp, lgamma, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodscope.session import shared_dir

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
#: Numerator and denominator of every rule.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "dup_lines": ("n_dup_lines", "n_lines"),
    "repeats": ("n_repeat_words", "n_words"),
}
#: Cutoffs are multiples of one part in STEPS.
STEPS = 200


def measure(text: str | None) -> tuple[int, ...]:
    """The six measures of one text; words are runs without ASCII white space."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    chars = len(text or "") - (len(raw) - len(raw.translate(None, SPACES)))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    repeated = 0
    if len(counts) < len(windows):
        inside = bytearray(len(words))
        for i, window in enumerate(windows):
            if counts[window] > 1:
                inside[i : i + 3] = b"\1\1\1"
        repeated = sum(inside)
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    return len(words), chars, symbols, len(lines), len(lines) - len(set(lines)), repeated


def _measure_batch(texts: pa.Array) -> pa.Array:
    columns = zip(*map(measure, texts.to_pylist())) if len(texts) else [[] for _ in MEASURES]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))


def measures(text: F.Column) -> F.Column:
    """Struct of the six measures of a text column."""
    kind = "struct<" + ", ".join(f"{m}: bigint" for m in MEASURES) + ">"
    return F.arrow_udf(_measure_batch, kind)(text.cast("string"))


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), summed from its largest term down."""
    if k >= n:
        return 1.0
    if k > n * p:
        return 1.0 - _sum_terms(range(k + 1, n + 1), n, p)
    return _sum_terms(range(k, -1, -1), n, p)


def _sum_terms(ks: range, n: int, p: float) -> float:
    total = 0.0
    for k in ks:
        term = exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(p) + (n - k) * log(1 - p))
        total += term
        if term < total * 1e-17:
            break
    return total


def certified_cutoff(good: list[int], poor: list[int], allowed: float, error: float) -> int | None:
    """Best cutoff of one stratum, as a rank, or None.

    ``good`` and ``poor`` count labelled documents per rank; a cutoff c rejects ranks above c.
    """
    good_above = [*accumulate(reversed(good))][::-1]
    poor_above = [*accumulate(reversed(poor))][::-1]
    n, bad = good_above[0], poor_above[0]
    best: tuple[float, int] | None = None
    for cutoff in range(len(good) - 2, -1, -1):
        rejected = good_above[cutoff + 1]
        if not n or not bad or binomial_tail(rejected, n, allowed) > error:
            break
        gain = poor_above[cutoff + 1] / bad - rejected / n
        if gain > 0 and (best is None or gain > best[0] + 1e-12):
            best = (gain, cutoff)
    return best[1] if best else None


def _step(rule: str) -> F.Column:
    """A share in whole steps, rounded up, so that a step above c means a share above c / STEPS."""
    top, base = (F.col(c) for c in RULES[rule])
    return F.when(base > 0, F.least(F.ceil(top * STEPS / base), F.lit(STEPS))).otherwise(0).cast("int")


def share_ranks(poor: dict[str, list[int]], others: dict[str, list[int]]) -> dict[str, list[int]]:
    """Rank of every step of every rule: the more poor documents reach it for each other one, the higher.

    Both arguments count documents per step.  Ranks never fall from one step to the next, and step 0 has rank 0.
    """
    lifts = {}
    for rule in RULES:
        reach = ([*accumulate(reversed(counts[rule]))][::-1] for counts in (poor, others))
        lifts[rule] = [*accumulate((p / (o + 1) for p, o in zip(*reach)), max)]
    place = {lift: i for i, lift in enumerate(sorted({x for row in lifts.values() for x in row}))}
    return {rule: [place[x] for x in row] for rule, row in lifts.items()}


def certifiable(good: dict[str, int], allowed: float, error: float) -> list[str]:
    """The strata with enough good labels to certify a cutoff that rejects none of them, sharing the error evenly."""
    order = sorted(good, key=lambda s: (-good[s], s))
    enough = 0
    while enough < len(order) and binomial_tail(0, good[order[enough]], allowed) <= error / (enough + 1):
        enough += 1
    return order[:enough]


def learn_cutoffs(measured: DataFrame, labels: DataFrame, max_false_rejection: float, error: float) -> dict:
    """Cutoff in steps by (stratum, rule), from per-stratum histograms of the documents."""
    judged = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    passed = measured.where("not base_failed")
    labelled = passed.join(judged, "doc_id").select("stratum", (F.col("quality") > 0).alias("good"), *(_step(r).alias(r) for r in RULES))

    def by_step(rows: DataFrame, *keys: str) -> list:
        steps = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.col(r).alias("step")) for r in RULES))).alias("x")
        return rows.select(*keys, steps).groupBy(*keys, "x.rule", "x.step").agg(F.count(F.lit(1)).alias("n")).collect()

    def table() -> dict[str, list[int]]:
        return {r: [0] * (STEPS + 1) for r in RULES}

    good, poor, unjudged = {}, {}, table()
    for r in by_step(passed.select(*(_step(r).alias(r) for r in RULES))):
        unjudged[r.rule][r.step] += r.n
    for r in by_step(labelled, "stratum", "good"):
        (good if r.good else poor).setdefault(r.stratum, table())[r.rule][r.step] += r.n
        if not r.good:
            unjudged[r.rule][r.step] -= r.n
    chosen = certifiable({s: sum(good[s]["symbols"]) for s in good if s in poor}, max_false_rejection, error)
    if not chosen:
        return {}
    ranks = {}
    for s in chosen:
        # the stratum's own good documents are left for the test
        others = {r: [n - own for n, own in zip(unjudged[r], good[s][r])] for r in RULES}
        ranks[s] = share_ranks(poor[s], others)
    spark = measured.sparkSession
    kind = "stratum string, " + ", ".join(f"{r}_ranks array<int>" for r in RULES)
    lookup = spark.createDataFrame([(s, *(ranks[s][r] for r in RULES)) for s in chosen], kind)
    rank = F.greatest(*(F.get(f"{r}_ranks", F.col(r)) for r in RULES)).alias("rank")
    counts = labelled.join(F.broadcast(lookup), "stratum").groupBy("stratum", "good", rank).agg(F.count(F.lit(1)).alias("n"))
    tables = {s: ([0] * (top + 1), [0] * (top + 1)) for s in chosen for top in [max(map(max, ranks[s].values()))]}
    for r in counts.collect():
        tables[r.stratum][not r.good][r.rank] += r.n
    found = {}
    for s, (own_good, own_poor) in tables.items():
        cutoff = certified_cutoff(own_good, own_poor, max_false_rejection, error / len(chosen))
        if cutoff is not None:
            found |= {(s, r): sum(x <= cutoff for x in ranks[s][r]) - 1 for r in RULES}
    return {k: c for k, c in found.items() if c < STEPS}


def apply_rules(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", max_false_rejection: float = 0.01, error: float = 0.05
) -> DataFrame:
    """Measures and verdict of every document.

    With probability ``1 - error`` no stratum loses more than
    ``max_false_rejection`` of its good documents to the learned cutoffs.  Strata with too
    few labelled documents to show this get no cutoffs.  ``stratum`` should have few values; null is one of them.
    ``base_failed`` is true for fewer than 50 words, or more than half of the words in
    repeated phrases; such documents are never kept.  Null texts count as empty.  Labels
    are 1 for good and 0 for poor; of repeated ones the lowest counts.
    """
    shared_dir(docs.sparkSession)
    measured = (
        docs.select(
            "doc_id",
            F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
            measures(F.col("text")).alias("m"),
        )
        .select("doc_id", "stratum", "m.*")
        .withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
        .checkpoint()
    )
    cutoffs = learn_cutoffs(measured, labels, max_false_rejection, error)
    rejected = F.lit(False)
    for (own, rule), cutoff in sorted(cutoffs.items()):
        rejected |= (F.col("stratum") == own) & (_step(rule) > cutoff)
    return measured.select(
        "doc_id", *MEASURES, "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"), "stratum"
    )
