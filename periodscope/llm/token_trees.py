"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments at places that no token crosses: before white space that
follows a visible character.  The counts of tokens and characters of the segments are the leaves of a
segment tree, whose inner nodes hold the sums of their subtrees.  An edit replaces a
range of characters.  The tree finds the segments it touches, with one character of context on
either side; only these are encoded again, and the sums above them are updated.

``count_trees`` encodes texts once and gives their segments and counts, to be stored.  ``edit_trees`` applies edits to
stored trees and gives the trees after them, so that the next edits start from there.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits a text into the pieces that byte-pair merges never leave.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEGMENT_CHARS = 256
CUT = re.compile(r"(?<=\S)(?=\s)")


def counter(ranks: str, pattern: str = PATTERN) -> Callable[[str], int]:
    """Function that counts a text's tokens; ``ranks`` is the text of a rank file (base64 token and rank per line)."""
    merges = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
    encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def segments(text: str, size: int = SEGMENT_CHARS) -> list[str]:
    """Pieces of at least ``size`` characters, but for the last, cut where no token crosses."""
    out, start = [], 0
    while len(text) - start > size:
        cut = CUT.search(text, start + size)
        if not cut:
            break
        out.append(text[start : cut.start()])
        start = cut.start()
    return [*out, text[start:]] if start < len(text) else out


class CountTree:
    """Segment tree of one text: ``nodes`` has tokens and characters, the root at 1 and the leaves in the last half."""

    def __init__(self, parts: list[str], tokens: list[int], count: Callable[[str], int]):
        self.count = count
        self.encoded_again = 0
        self._build(parts, tokens)

    @classmethod
    def of(cls, text: str, count: Callable[[str], int]) -> CountTree:
        parts = segments(text)
        return cls(parts, [count(p) for p in parts], count)

    def _build(self, parts: list[str], tokens: list[int]) -> None:
        """Sums over segments whose tokens are known; nothing is encoded."""
        self.parts = parts
        self.width = 1 << max(0, len(parts) - 1).bit_length()
        self.nodes = np.zeros((2 * self.width, 2), np.int64)
        if parts:
            self.nodes[self.width : self.width + len(parts)] = np.c_[tokens, [len(p) for p in parts]]
        level = self.width
        while level > 1:
            self.nodes[level // 2 : level] = self.nodes[level : 2 * level : 2] + self.nodes[level + 1 : 2 * level : 2]
            level //= 2

    def leaves(self) -> tuple[list[str], list[int]]:
        """The segments that are not empty, and their tokens."""
        tokens = self.nodes[self.width : self.width + len(self.parts), 0].tolist()
        kept = [i for i, part in enumerate(self.parts) if part]
        return [self.parts[i] for i in kept], [tokens[i] for i in kept]

    @property
    def tokens(self) -> int:
        return int(self.nodes[1, 0])

    def _leaf(self, place: int) -> tuple[int, int]:
        """Segment that holds a character, and where the segment starts."""
        node, start = 1, 0
        while node < self.width:
            left = int(self.nodes[2 * node, 1])
            node = 2 * node + (place >= start + left)
            start += left if node % 2 else 0
        return node - self.width, start

    def _set(self, leaf: int, part: str, tokens: int) -> None:
        change = np.array([tokens, len(part)]) - self.nodes[self.width + leaf]
        self.parts[leaf] = part
        node = self.width + leaf
        while node:
            self.nodes[node] += change
            node //= 2

    def replace(self, start: int, stop: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` up to ``stop``, cut to the text's length."""
        length = int(self.nodes[1, 1])
        start = min(max(start, 0), length)
        stop = min(max(stop, start), length)
        if not length:
            parts = segments(new)
            self._build(parts, [self.count(p) for p in parts])
            self.encoded_again += len(new)
            return
        first, begin = self._leaf(max(start - 1, 0))
        last, _ = self._leaf(min(stop, length - 1))
        old = "".join(self.parts[first : last + 1])
        part = old[: start - begin] + new + old[stop - begin :]
        self.encoded_again += len(part)
        pieces = segments(part)
        if len(pieces) > 2:
            # a long insertion gets segments of its own, so that later edits in it stay small
            tokens = self.nodes[self.width : self.width + len(self.parts), 0].tolist()
            tokens[first : last + 1] = [self.count(p) for p in pieces]
            self._build([*self.parts[:first], *pieces, *self.parts[last + 1 :]], tokens)
            return
        for leaf in range(first, last + 1):
            if self.parts[leaf] or leaf == first:
                self._set(leaf, part if leaf == first else "", self.count(part) if leaf == first else 0)

    def text(self) -> str:
        return "".join(self.parts)


def _with_counter(docs: DataFrame, ranks: str, pattern: str) -> Callable[[], Callable[[str], int]]:
    """Gives a task the function that counts tokens, made once in each worker."""
    shared = docs.sparkSession.sparkContext.broadcast((ranks, pattern))
    opened: list[Callable[[str], int]] = []

    def get() -> Callable[[str], int]:
        if not opened:
            opened.append(counter(*shared.value))
        return opened[0]

    return get


TREE = "segments: array<string>, tokens: array<int>"


def count_trees(docs: DataFrame, ranks: str, pattern: str = PATTERN) -> DataFrame:
    """``doc_id``, ``segments`` and ``tokens`` (of each segment) of every document.

    The segments in order are the whole text.  Null and empty texts have none.
    """
    opened = _with_counter(docs, ranks, pattern)

    def run(texts):
        trees = [CountTree.of(text or "", opened()).leaves() for text in texts.to_pylist()]
        columns = [pa.array([t[0] for t in trees], pa.list_(pa.string())), pa.array([t[1] for t in trees], pa.list_(pa.int32()))]
        return pa.StructArray.from_arrays(columns, ["segments", "tokens"])

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    counted = F.arrow_udf(run, f"struct<{TREE}>")
    return docs.select("doc_id", counted(F.col("text").cast("string")).alias("t")).select("doc_id", "t.*")


def edit_trees(trees: DataFrame, ranks: str, pattern: str = PATTERN) -> DataFrame:
    """Token counts of every document before and after its edits, and its tree after them.

    ``trees`` has the columns of ``count_trees`` and ``edits``, an array of structs ``start``,
    ``stop`` (characters, the end excluded) and ``replacement``, applied one after the other, each to the text
    that the ones before it left.  Returns ``doc_id``, ``n_tokens``, ``n_tokens_edited``,
    ``n_chars_edited``, ``n_chars_encoded_again``, ``segments`` and ``tokens``.  Null edits, and edits
    with a null in them, change nothing.  Ranges beyond the text are cut to it.
    """
    opened = _with_counter(trees, ranks, pattern)
    names = ["n_tokens", "n_tokens_edited", "n_chars_edited", "n_chars_encoded_again"]
    kinds = [*[pa.int64()] * len(names), pa.list_(pa.string()), pa.list_(pa.int32())]

    def run(parts, tokens, edits):
        rows = []
        for own_parts, own_tokens, own in zip(parts.to_pylist(), tokens.to_pylist(), edits.to_pylist()):
            tree = CountTree(own_parts or [], own_tokens or [], opened())
            before = tree.tokens
            for edit in own or ():
                if edit and None not in edit.values():
                    tree.replace(edit["start"], edit["stop"], edit["replacement"])
            rows.append((before, tree.tokens, int(tree.nodes[1, 1]), tree.encoded_again, *tree.leaves()))
        columns = zip(*rows) if rows else [[] for _ in kinds]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*names, "segments", "tokens"])

    run.__annotations__ = {"parts": pa.Array, "tokens": pa.Array, "edits": pa.Array, "return": pa.Array}
    edited = F.arrow_udf(run, "struct<" + ", ".join(f"{n}: bigint" for n in names) + f", {TREE}>")
    return trees.select("doc_id", edited("segments", "tokens", "edits").alias("c")).select("doc_id", "c.*")
