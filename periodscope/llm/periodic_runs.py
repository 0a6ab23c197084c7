"""Periodic runs: stretches of a document that say the same few words over and over.

A run is a stretch of words with a smallest period, several periods long, that no neighbouring word
extends.  All runs of a document are found in linear space:

* Ukkonen's algorithm builds the suffix trees of the words and of their reversal.  An Euler tour of a tree
  makes the deepest common ancestor of two suffixes a range minimum, so the length of any common extension
  takes constant time.
* Every run repeats a Lyndon word, which is the longest one to start somewhere under the order of words or its
  reverse.  These roots are read off the order of the suffixes; each is extended in both
  directions, and the stretches that are long enough are the runs.

Only stretches that can hold a run get trees: a word of a run lies in three words that the run repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodscope.llm.bpe import bundled, split_words, tidy

#: Stretches share a tree up to this many words, which saves small trees; a longer stretch has one of its own.
TREE_WORDS = 1 << 15


def suffix_tree(symbols: list[int], alphabet: int) -> tuple[dict[int, int], list[int], list[int], list[int]]:
    """Ukkonen's suffix tree of symbols below ``alphabet``, of which the last occurs once.

    Returns the edges (node * alphabet + first symbol: child), where each node's edge label starts and stops, and the suffix
    that ends at each node (-1 for inner nodes).  The root is node 0.
    """
    n = len(symbols)
    edges: dict[int, int] = {}
    starts, stops, links, suffixes = [0], [0], [0], [-1]
    node = edge = length = 0
    suffix = 0  # the longest suffix that has no leaf yet
    for i, symbol in enumerate(symbols):
        unlinked = 0
        while suffix <= i:
            if not length:
                edge = i
            key = node * alphabet + symbols[edge]
            child = edges.get(key)
            if child is None:
                edges[key] = len(starts)
                if unlinked:
                    links[unlinked] = node
                    unlinked = 0
            else:
                start = starts[child]
                span = stops[child] - start
                if length >= span:
                    edge, length, node = edge + span, length - span, child
                    continue
                if symbols[start + length] == symbol:
                    length += 1
                    if unlinked:
                        links[unlinked] = node
                    break
                middle = len(starts)
                starts.append(start)
                stops.append(start + length)
                links.append(0)
                suffixes.append(-1)
                edges[key] = middle
                starts[child] = start + length
                edges[middle * alphabet + symbols[start + length]] = child
                edges[middle * alphabet + symbol] = middle + 1
                if unlinked:
                    links[unlinked] = middle
                unlinked = middle
            starts.append(i)
            stops.append(n)
            links.append(0)
            suffixes.append(suffix)
            suffix += 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                edge = suffix
    return edges, starts, stops, suffixes


class Extensions:
    """Lengths of common beginnings of suffixes, each in constant time."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        edges, starts, stops, suffixes = suffix_tree(symbols.tolist(), alphabet)
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        children = np.fromiter(edges.values(), np.int64, len(edges))
        order = np.argsort(keys)
        first = np.searchsorted(keys[order] // alphabet, np.arange(len(starts) + 1)).tolist()
        children = children[order].tolist()
        # of the Euler tour only the turns between neighbouring leaves matter: their depth is that of the common ancestor
        leaves, turns = [], []
        stack = [(0, 0, 0)]
        while stack:
            node, above, turn = stack.pop()
            if suffixes[node] >= 0:
                leaves.append(suffixes[node])
                turns.append(turn)
                continue
            depth = above + stops[node] - starts[node]
            own = children[first[node] : first[node + 1]]
            for child in own[:0:-1]:
                stack.append((child, depth, depth))
            stack.append((own[0], depth, turn))
        self.rank = np.empty(len(leaves), np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        self.least = [np.array(turns, np.int32)]
        while 2 << (len(self.least) - 1) <= len(turns):
            last, half = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common extension of the suffixes that start at ``a`` and at ``b``, which differ."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << int(k))])
        return out


def next_smaller(values: list[int]) -> np.ndarray:
    """Where the next smaller value stands, for every value; the length if there is none."""
    n = len(values)
    out = [n] * n
    for i in range(n - 2, -1, -1):
        value, j = values[i], i + 1
        while j < n and values[j] > value:
            j = out[j]
        out[i] = j
    return np.array(out, np.int64)


def runs_of(symbols: np.ndarray, min_length: int, min_exponent: int) -> np.ndarray:
    """Start, length and period of all runs in symbols from 0 on, sorted; no run is counted twice."""
    n = len(symbols)
    end = int(symbols.max(initial=0)) + 1
    ahead, back = (Extensions(np.r_[s, end], end + 1) for s in (symbols, symbols[::-1]))
    ranks = ahead.rank[:n]
    found = []
    for order in (ranks, -ranks):
        start = np.arange(n)
        again = next_smaller(order.tolist())
        start, again = start[again < n], again[again < n]
        period = again - start
        before = np.zeros(len(start), np.int64)
        inner = start > 0
        before[inner] = back(n - start[inner], n - again[inner])
        length = before + period + ahead(start, again)
        long = length >= np.maximum(min_length, min_exponent * period)
        found.append(np.stack([start - before, length, period], 1)[long])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_words(words: np.ndarray, docs: np.ndarray, times: int) -> np.ndarray:
    """Whether each word lies in three consecutive words that its document has ``times`` times or more.

    Three words are told apart by a 64-bit hash; a collision marks a word too many, never one too few.
    """
    if times < 2 or len(words) < 3:
        return np.ones(len(words), bool)
    key = docs[2:].astype(np.uint64)
    for k in range(3):
        key = (key ^ words[k : len(words) - 2 + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    ordered = np.sort(key)
    often = np.unique(ordered[times - 1 :][ordered[times - 1 :] == ordered[: len(ordered) - times + 1]])
    inside = docs[2:] == docs[:-2]
    marked = np.zeros(len(words), bool)
    if len(often):
        hit = np.flatnonzero(inside & (often[np.minimum(np.searchsorted(often, key), len(often) - 1)] == key))
        for k in range(3):
            marked[hit + k] = True
    return marked


def find_runs(words: np.ndarray, docs: np.ndarray, min_length: int, min_exponent: int) -> np.ndarray:
    """Start (place in ``words``), length and period of the runs of all documents; ``docs`` numbers each word's document."""
    marked = repeated_words(words, docs, min(min_exponent - 1, min_length - 2))
    # a stretch ends where the document does
    edges = np.flatnonzero(np.diff(np.r_[-1, np.where(marked, docs, -1), -1]))
    starts, stops = edges[:-1], edges[1:]
    wanted = marked[starts] & (stops - starts >= min_length) if len(edges) else np.zeros(0, bool)
    found = [np.zeros((0, 3), np.int64)]
    group: list[tuple[int, int]] = []
    size = 0

    def search() -> None:
        places = np.concatenate([np.r_[np.arange(a, b), -1] for a, b in group])
        symbols = np.unique(words[places], return_inverse=True)[1].astype(np.int64)
        ends = places < 0
        symbols[ends] = symbols.max() + 1 + np.arange(ends.sum())  # no run crosses a symbol that occurs once
        runs = runs_of(symbols, min_length, min_exponent)
        runs[:, 0] = places[runs[:, 0]]
        found.append(runs)

    for a, b in zip(starts[wanted].tolist(), stops[wanted].tolist()):
        if group and size + b - a > TREE_WORDS:
            search()
            group, size = [], 0
        group.append((a, b))
        size += b - a
    if group:
        search()
    return np.concatenate(found)


def periodic_runs(docs: DataFrame, min_length: int = 6, min_exponent: int = 4) -> DataFrame:
    """All periodic runs of every document, and its text with each run cut to its first period.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words stand between ASCII white space and are compared exactly.  A run has at least
    ``min_length`` words (3 or more) and ``min_exponent`` periods (2 or more).  Returns ``doc_id``, ``n_words``, ``runs`` (start as
    a word's number from 0, length and period, by start and period) and ``collapsed`` (the words that are left, joined by one
    space).  A word stays unless some run holds it after its first period.  Null and empty texts have no runs.
    Repeated rows and rows without an id are treated like any other.  Memory grows with the longest periodic
    stretch of a single document.
    """
    if min_length < 3 or min_exponent < 2:
        raise ValueError("a run has at least 3 words and 2 periods")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in bundled(batch.column(1)):
                words, lengths = split_words(batch.column(1)[first:last])
                ends = np.cumsum(np.r_[0, lengths])
                owner = np.repeat(np.arange(last - first), lengths)
                found = find_runs(words.dictionary_encode().indices.to_numpy(), owner, min_length, min_exponent)
                found = found[np.lexsort((found[:, 2], found[:, 0]))]
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, found[:, 0] + found[:, 2], 1)
                np.add.at(change, found[:, 0] + found[:, 1], -1)
                kept = np.cumsum(change[:-1]) == 0
                left = pa.ListArray.from_arrays(np.r_[0, np.cumsum(kept)][ends].astype(np.int32), words.filter(pa.array(kept)))
                doc = owner[found[:, 0]]
                parts = [pa.array(c) for c in (found[:, 0] - ends[doc], found[:, 1], found[:, 2])]
                runs = pa.ListArray.from_arrays(
                    np.searchsorted(doc, np.arange(last - first + 1)).astype(np.int32),
                    pa.StructArray.from_arrays(parts, ["start", "length", "period"]),
                )
                collapsed = pc.binary_join(left, b" ").cast(pa.string())
                columns = [batch.column(0)[first:last], pa.array(lengths, pa.int64()), runs, collapsed]
                yield pa.record_batch(columns, ["doc_id", "n_words", "runs", "collapsed"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("bigint"), text).mapInArrow(
        tidy(run),
        "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string",
    )


def run_digests(found: DataFrame) -> DataFrame:
    """The number of runs, the longest one, and digests of all runs and of the collapsed text."""
    best = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))))
    period = -F.col("best.period")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        period.alias("period"),
        F.expr("best.length * 1000 div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
