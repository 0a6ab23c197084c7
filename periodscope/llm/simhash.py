"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A document's 64-bit fingerprint holds, per bit, the majority over the hashes
of its word shingles.  Documents whose fingerprints differ in at most
``max_bits`` bits are linked, and linked documents form components.

The self-join walks pairs of nodes of a binary trie over the fingerprints,
adds up the bits in which the two branches differ, and drops a pair once the
sum exceeds the budget.  To spread the walk over a cluster the 64 bits are cut
into ``max_bits + 2`` blocks: two fingerprints within the budget agree in at
least two blocks, so each pair of blocks gives one arrangement of the trie in
which these blocks come first, and all linked fingerprints share one of its
top-level subtrees.  Subtrees are independent and are dealt out by Spark.
Within a subtree only the links of a spanning forest leave the task, so a
large group of copies costs a row per fingerprint, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodscope.llm.components import connected_components
from periodscope.session import shared_dir

SEED = 42
#: Node pairs taken in one step of the walk; more wait on a stack.
FRONTIER = 1 << 18


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterable[bytes] = [b" ".join(words)]
        n = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        n = len(words) - shingle_words + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in shingles), np.uint64, n)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    ones = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed bigint) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fp"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, fp bigint")


def _blocks(count: int) -> list[tuple[int, int]]:
    """Start and width of ``count`` nearly equal blocks of the 64 bits."""
    edges = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _arranged(fps: np.ndarray, first: tuple[int, ...], blocks: list[tuple[int, int]]) -> np.ndarray:
    """Fingerprints with the chosen blocks moved to the top bits, the order of the rest kept."""
    out = np.zeros_like(fps)
    for k in (*first, *(i for i in range(len(blocks)) if i not in first)):
        start, width = blocks[k]
        out = (out << np.uint64(width)) | ((fps >> np.uint64(start)) & np.uint64((1 << width) - 1))
    return out


class _Forest:
    """Smallest-member labels of elements that are linked step by step."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.label[a], self.label[b]
            open_ = x != y
            a, b, x, y = a[open_], b[open_], x[open_], y[open_]
            if not len(a):
                return
            np.minimum.at(self.label, np.maximum(x, y), np.minimum(x, y))
            while True:
                up = self.label[self.label]
                if np.array_equal(up, self.label):
                    break
                self.label = up


def linked_in_subtrees(keys: np.ndarray, top_bits: np.ndarray, max_bits: int) -> np.ndarray:
    """Label of every key: the smallest position it is linked to within its top-level subtree.

    ``keys`` are sorted and distinct within each subtree; ``top_bits`` gives
    each key's subtree, whose keys lie together.
    """
    n = len(keys)
    forest = _Forest(n)
    if not n:
        return forest.label
    starts = np.flatnonzero(np.r_[True, top_bits[1:] != top_bits[:-1]])
    ends = np.r_[starts[1:], n]
    wide = ends - starts > 1
    lo, hi = starts[wide], ends[wide]
    zero = np.zeros(len(lo), np.int64)
    stack = [(63, lo, hi, lo, hi, zero)]
    while stack:
        bit, a0, a1, b0, b1, gap = stack.pop()
        if len(a0) > FRONTIER:
            half = len(a0) // 2
            stack.append((bit, *(x[half:] for x in (a0, a1, b0, b1, gap))))
            a0, a1, b0, b1, gap = (x[:half] for x in (a0, a1, b0, b1, gap))
            stack.append((bit, a0, a1, b0, b1, gap))
            continue
        leaf = (a1 - a0 == 1) & (b1 - b0 == 1)
        if leaf.any():
            a, b = a0[leaf], b0[leaf]
            near = np.bitwise_count(keys[a] ^ keys[b]) <= max_bits
            forest.link(a[near], b[near])
            a0, a1, b0, b1, gap = (x[~leaf] for x in (a0, a1, b0, b1, gap))
        if bit < 0 or not len(a0):
            continue
        am, bm = _split(keys, a0, a1, bit), _split(keys, b0, b1, bit)
        same = a0 == b0
        children = [
            (a0, am, b0, bm, gap),
            (am, a1, bm, b1, gap),
            (a0, am, bm, b1, gap + 1),
            tuple(x[~same] for x in (am, a1, b0, bm, gap + 1)),
        ]
        a0, a1, b0, b1, gap = (np.concatenate(x) for x in zip(*children))
        alone = (a0 == b0) & (a1 - a0 <= 1)
        keep = (a1 > a0) & (b1 > b0) & (gap <= max_bits) & ~alone
        stack.append((bit - 1, *(x[keep] for x in (a0, a1, b0, b1, gap))))
    return forest.label


def _split(keys: np.ndarray, lo: np.ndarray, hi: np.ndarray, bit: int) -> np.ndarray:
    """First position of each range whose key has ``bit`` set; the higher bits agree within a range."""
    lo, hi = lo.copy(), hi.copy()
    mask = np.uint64(1 << bit)
    while (open_ := lo < hi).any():
        mid = (lo + hi) // 2
        high = (keys[np.minimum(mid, len(keys) - 1)] & mask) != 0
        hi = np.where(open_ & high, mid, hi)
        lo = np.where(open_ & ~high, mid + 1, lo)
    return lo


def fingerprint_links(fps: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``fp`` within ``max_bits`` of each other."""
    blocks = _blocks(max_bits + 2)
    orders = list(combinations(range(len(blocks)), 2))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for k, first in enumerate(orders):
                key = _arranged(values, first, blocks)
                top = (key >> np.uint64(64 - sum(blocks[i][1] for i in first))).astype(np.int64)
                yield pa.record_batch([pa.array(top * len(orders) + k), batch.column(0)], ["subtree", "fp"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if not parts:
            return
        subtree, fp = (np.concatenate(x) for x in zip(*parts))
        for k, first in enumerate(orders):
            own = subtree % len(orders) == k
            key = _arranged(fp[own].view(np.uint64), first, blocks)
            order = np.argsort(key)
            key, fps_ = key[order], fp[own][order]
            label = linked_in_subtrees(key, subtree[own][order], max_bits)
            moved = np.flatnonzero(label != np.arange(len(label)))
            yield pa.record_batch([pa.array(fps_[moved]), pa.array(fps_[label[moved]])], ["a", "b"])

    dealt = fps.select("fp").mapInArrow(deal, "subtree bigint, fp bigint")
    return dealt.repartition("subtree").mapInArrow(join, "a bigint, b bigint")


def simhash_components(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document with its fingerprint and the smallest doc_id it is linked to.

    Linked means: through any chain of documents whose fingerprints differ in
    at most ``max_bits`` bits.  Null and empty texts, and texts without words,
    share fingerprint zero.  Repeated rows are returned as often as they come; rows
    without a doc_id take part but never name a component, whose id is null if no
    member has one.  Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    groups = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(groups, max_bits))
    placed = groups.join(roots, groups.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    least = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = placed.join(least, "root").select("fp", "component_id")
    return marked.join(component, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def surplus_rows(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The row keys to act on so that one row of each component of near-copies is left.

    ``docs`` has ``row_key`` beside ``doc_id`` and ``text``; rows that share a key have the same id and text.
    A component keeps the row with the smallest doc_id, then the smallest key; rows without an id come last.
    Returned are ``row_key`` and ``chosen``: false for keys whose rows all go, true for
    a key that is kept but comes more than once.  Keys that are kept and come once are not listed.
    """
    shared_dir(docs.sparkSession)

    @F.arrow_udf("bigint")
    def fp(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], np.uint64).view(np.int64))

    marked = docs.select("row_key", F.col("doc_id").cast("bigint").alias("doc_id"), fp(F.col("text").cast("string")).alias("fp"))
    rows = marked.groupBy("row_key", "doc_id", "fp").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    order = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_key")
    groups = rows.groupBy("fp").agg(F.min(order).alias("first"))
    roots = connected_components(fingerprint_links(groups, max_bits))
    placed = groups.join(roots, groups.fp == roots.node, "left").select("first", F.coalesce("root", "fp").alias("root"))
    chosen = placed.groupBy("root").agg(F.min("first").alias("first")).select("first.row_key", F.lit(True).alias("chosen"))
    return (
        rows.join(chosen, "row_key", "left")
        .where("chosen is null or n > 1")
        .select("row_key", F.coalesce("chosen", F.lit(False)).alias("chosen"))
    )
