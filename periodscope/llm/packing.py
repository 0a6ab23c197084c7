"""Packing token sequences: whole documents side by side in training sequences of one length.

``token_pieces`` encodes documents and cuts only those that are longer than a sequence.  ``pack`` puts
pieces of any origin into as few sequences as it can.  What it decides by is the number of
pieces of every length, a table of at most ``capacity`` rows however many pieces there are, so the plan is
made in one place and the pieces look their own places up in it:

* Dominance (Martello and Toth): a set of lengths that fills a sequence at least as well as
  every other set around its longest piece is fixed for good, as often as it can be formed.  Each fixed set
  shrinks the instance, which may let further sets dominate.
* Best fit: the remaining lengths, the longest first, go where the least room is left over.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodscope.llm.bpe import bundled, joined, load_tokenizer, split_words, tidy
from periodscope.session import shared_dir

#: Words that a worker remembers between batches; a larger memory only saves time.
REMEMBERED_WORDS = 1 << 19
PUNCTUATION = b".,;:!?"


class WordIds:
    """Ids of words as little-endian unsigned 32-bit integers; each worker encodes a word it remembers once."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = load_tokenizer(tokenizer_json)
        self.known: dict[bytes, bytes] = {}

    @staticmethod
    def parts(word: bytes) -> tuple[bytes, bytes]:
        """The word in lower case and the punctuation after it, where both are sure to be encoded apart."""
        core = word.rstrip(PUNCTUATION)
        if not core.isascii() or not core[-1:].isalnum() or b"<|" in core:
            return word, b""
        return core.lower(), word[len(core) :]

    def __call__(self, words: list[bytes]) -> list[bytes]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        split = [self.parts(w) for w in words]
        new = list({p for pair in split for p in pair if p not in self.known})
        found = self.tokenizer.encode_batch_fast([w.decode("utf-8") for w in new], add_special_tokens=False)
        self.known.update(zip(new, (np.array(e.ids, "<u4").tobytes() for e in found)))
        return [self.known[core] + self.known[end] for core, end in split]


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Token ids of every document, closed by ``end_id`` and cut into pieces of at most ``capacity``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers).  Null and empty
    texts give one piece, the end id alone.  Repeated rows and rows without an id are encoded like any other.
    ``tokenizer_json`` is the text of a tokenizer file whose words end at white space.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = WordIds(shared.value)
        for batch in batches:
            ids, texts = batch.columns
            for first, last in bundled(texts):
                words, lengths = split_words(texts[first:last])
                numbered = words.dictionary_encode()
                own = pa.array(ids_of(numbered.dictionary.to_pylist()), pa.binary())
                found = joined(own, numbered.indices.to_numpy(), np.cumsum(np.r_[0, lengths]))
                rows = [
                    (doc, at // capacity, at, min(capacity, len(x) // 4 - at), x[4 * at : 4 * (at + capacity)])
                    for doc, x in zip(ids[first:last].to_pylist(), (y + end for y in found))
                    for at in range(0, len(x) // 4, capacity)
                ]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    names = ["doc_id", "piece", "start", "length", "ids"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("bigint"), text).mapInArrow(
        tidy(run), "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


class _Lengths:
    """Pieces left of every length."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {length: n for length, n in counts.items() if n > 0}
        self.order = sorted(self.counts)

    def take(self, length: int, n: int) -> None:
        self.counts[length] -= n
        if not self.counts[length]:
            del self.counts[length]
            self.order.remove(length)

    def smallest(self, n: int, besides: int, above: int = 0) -> int | None:
        """Sum of the ``n`` shortest pieces longer than ``above``, one of length ``besides`` left out; None if there are fewer."""
        total = 0
        for length in self.order[bisect_right(self.order, above) :]:
            use = min(n, self.counts[length] - (length == besides))
            total, n = total + use * length, n - use
            if not n:
                return total
        return None

    def largest(self, room: int, besides: int) -> int | None:
        """Longest piece that fits, one of length ``besides`` left out."""
        for i in range(bisect_right(self.order, room) - 1, -1, -1):
            if self.counts[self.order[i]] > (self.order[i] == besides):
                return self.order[i]
        return None


def dominating_set(left: _Lengths, longest: int, capacity: int) -> tuple[int, ...] | None:
    """Lengths that go with a piece of length ``longest`` at least as well as all others, or None if none is sure to.

    A set dominates another if the pieces of the other can be stacked on its own pieces without being longer.
    """
    room = capacity - longest
    one = left.largest(room, longest)
    if one is None:
        return (longest,)
    two = left.smallest(2, longest)
    if one == room or two is None or two > room:
        return longest, one
    three = left.smallest(3, longest)
    if three is not None and three <= room:
        return None
    # at most two more fit: beside the longest, the longest second is best unless two others both exceed it
    trial = _Lengths(left.counts)
    trial.take(longest, 1)
    trial.take(one, 1)
    second = trial.largest(room - one, 0)
    if second is None:
        return None
    others = trial.smallest(2, 0, second)
    return (longest, one, second) if others is None or others > room else None


#: Length, sequences, pieces in each, first sequence, offset: so many pieces lie side by side in consecutive sequences.
Entry = tuple[int, int, int, int, int]


def fix_dominating(left: _Lengths, capacity: int) -> tuple[list[Entry], int]:
    """Take out all sets that surely belong to a best packing; returns their places and their number."""
    plan: list[Entry] = []
    used, before = 0, -1
    while used != before:
        before = used
        for longest in reversed(list(left.order)):
            while left.counts.get(longest) and (best := dominating_set(left, longest, capacity)):
                n = min(left.counts[length] // best.count(length) for length in best)
                for length, offset in zip(best, accumulate(best, initial=0)):
                    plan.append((length, n, 1, used, offset))
                    left.take(length, n)
                used += n
    return plan, used


def best_fit(left: _Lengths, capacity: int, used: int) -> list[Entry]:
    """Places by best fit, the longest pieces first, in new sequences from number ``used`` on."""
    plan: list[Entry] = []
    open_runs: dict[int, list[tuple[int, int]]] = {}  # room left: runs of sequences (first, number)
    rooms: list[int] = []

    def leave(room: int, first: int, n: int) -> None:
        if n and room:
            if room not in open_runs:
                insort(rooms, room)
            open_runs.setdefault(room, []).append((first, n))

    for length in reversed(left.order):
        n = left.counts[length]
        while n:
            tightest = bisect_left(rooms, length)
            if tightest < len(rooms):
                room = rooms[tightest]
                first, sequences = open_runs[room].pop()
                if not open_runs[room]:
                    del open_runs[room], rooms[tightest]
            else:
                room, first, sequences = capacity, used, -(-n // (capacity // length))
                used += sequences
            each = room // length
            full = min(sequences, n // each)
            rest = n - full * each if full < sequences else 0
            for start, many, pieces in ((first, full, each), (first + full, min(rest, 1), rest)):
                if many:
                    plan.append((length, many, pieces, start, capacity - room))
                    leave(room - pieces * length, start, many)
            touched = full + min(rest, 1)
            leave(room, first + touched, sequences - touched)
            n -= full * each + rest
    return plan


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Entry]:
    """Places for all pieces, given how many there are of every length; a length's entries take its pieces in order."""
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"every length must be from 1 to {capacity}")
    left = _Lengths(counts)
    plan, used = fix_dominating(left, capacity)
    return plan + best_fit(left, capacity, used)


def _lookup(plan: list[Entry], capacity: int):
    """Column function: sequence and offset of the piece with a given length and number among its equals."""
    table = np.array(sorted(plan, key=lambda e: e[0]), np.int64).reshape(-1, 5)
    before = np.cumsum(np.r_[0, table[:, 1] * table[:, 2]])
    lengths, entries = np.unique(table[:, 0], return_index=True)
    first = np.zeros(capacity + 1, np.int64)
    first[lengths] = before[entries]

    def place(length, number):
        length, number = length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False)
        at = first[length] + number
        entry = np.searchsorted(before, at, "right") - 1
        _, _, each, sequence, offset = table[entry].T
        nth = at - before[entry]
        columns = [pa.array(sequence + nth // each), pa.array(offset + nth % each * length)]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    place.__annotations__ = {"length": pa.Array, "number": pa.Array, "return": pa.Array}
    return F.arrow_udf(place, "struct<sequence_id: bigint, offset: bigint>")


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Every row of ``pieces`` with the sequence it goes to and its offset there.

    ``pieces`` has ``length``, from 1 to ``capacity``; other columns are carried along.  Adds ``sequence_id`` (from 0, without gaps)
    and ``offset``; the pieces of a sequence follow one another from 0 without gaps.  An empty table gives an empty one.
    """
    shared_dir(pieces.sparkSession)
    # stored, so that every row keeps its part and number whatever is lost later
    rows = pieces.select(
        F.struct("*").alias("row"),
        F.col("length").cast("bigint").alias("size"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("number"),
    ).checkpoint()
    counts = rows.groupBy("part", "size").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("size").agg(F.sum("n")).collect()  # at most one row for each length
    place = _lookup(plan_sequences(dict(map(tuple, totals)), capacity), capacity)
    # equal lengths are numbered within every part, and parts by how many came before
    before = F.sum("n").over(Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("part", "size", F.coalesce(before, F.lit(0)).alias("before"))
    nth = F.row_number().over(Window.partitionBy("part", "size").orderBy("number")) - 1
    ranked = rows.withColumn("nth", nth).join(starts, ["part", "size"])
    return ranked.select("row", place("size", F.col("before") + F.col("nth")).alias("place")).select("row.*", "place.*")
