"""Removal of byte strings that occur more than once in a corpus, by sparse suffix arrays.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere else.

* Every such string holds an anchor: its leftmost smallest hash of a quarter of its length.  Equal strings have
  their anchor at the same place, so repeated strings meet at equal anchors, of which there is about
  one in 150 bytes.  Anchors that occur once are dropped before any text is moved.
* Each anchor stands for a fragment: all strings that it anchors.  Equal fragments are counted by their
  hash; they are repeated as a whole.
* Fragments that share an anchor but differ are suffixes with a long common beginning.
  Deep-shallow sorting orders them by what follows the anchor and by what precedes it; the two
  orders give every fragment's longest matches (see ``matches``).
* An anchor with more than ``max_group`` different fragments is not gathered in a task.  The strings in its
  fragments are counted one by one instead, which takes more rows but no large group.

Passages can be measured in words too.  Then the same search runs over strings that hold a code of fixed size
for every word of a text.
"""

from __future__ import annotations

import re
import uuid
import zlib
from bisect import bisect, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from periodscope.llm.suffix_sort import common_prefix, deep_shallow_order
from periodscope.llm.workers import tidy
from periodscope.session import shared_dir

#: Shortest length of strings; anchors in shorter ones would be common by chance.
SHORTEST = 100
#: Bytes in the code of a word.
CODE = 4
PLACE_BITS = 20
#: Longer texts are scanned piece by piece.
PIECE = 1 << 19

_random = np.random.default_rng(20)
_BYTES = _random.integers(0, 1 << 63, (2, 256), np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_POWERS: list[np.ndarray] = []


def _sums(raw: np.ndarray, kind: int) -> np.ndarray:
    """Running sums from which the hash of any stretch follows."""
    if not _POWERS:
        grow = lambda x: np.cumprod(np.r_[np.uint64(1), np.full(PIECE + 2048, x)])
        _POWERS.extend((grow(_BASE), grow(_INVERSE)))
    return np.r_[np.uint64(0), np.cumsum(_BYTES[kind][raw] * _POWERS[0][: len(raw)])]


def _hashes(sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    x = (sums[stop] - sums[start]) * _POWERS[1][start]
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every stretch of ``width``."""
    full = -len(values) % width
    blocks = np.r_[values, np.full(full, np.iinfo(np.uint64).max)].reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    last = len(values) - width + 1
    return np.minimum(behind[:last], ahead[width - 1 : width - 1 + last])


def word_codes(text: bytes) -> bytes:
    """The codes of the text's words, in order."""
    return np.fromiter(map(zlib.crc32, text.split()), np.uint32).tobytes()


def anchors(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, fragment hash, first string's start, further strings, and bytes before the anchor, of every fragment."""
    parts, size = [], length // 4
    for begin in range(0, len(text) - length + 1, PIECE):
        raw = np.frombuffer(text, np.uint8)[begin : begin + PIECE + length - 1]
        sums = _sums(raw, 0)
        start = np.arange(len(raw) - size + 1)
        keys = _hashes(sums, start, start + size)
        order = (keys >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | start.astype(np.uint64)
        place = (_least(order, length - size + 1) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        more = np.diff(np.r_[first, len(place)]) - 1
        at = place[first]
        whole = _hashes(_sums(raw, 1), first, first + more + length) + (at - first).astype(np.uint64) * _BASE
        parts.append((keys[at].view(np.int64), whole.view(np.int64), first + begin, more, at - first))
    return tuple(map(np.concatenate, zip(*parts))) if parts else (np.zeros(0, np.int64),) * 5


def matches(fragments: list[tuple[bytes, int]], length: int) -> list[tuple[int, int, int]]:
    """Repeated stretches (number of the fragment, start, end) of fragments with the same anchor.

    ``fragments`` are distinct; each comes with its number of bytes before the anchor.  Fragments are joined in the
    order of what precedes the anchor, longest agreement first.  Within a joined set the one that
    agrees longest with a fragment after the anchor is its neighbour in the other order,
    so only neighbours are compared.
    """
    after = [f[back:] for f, back in fragments]
    before = [f[:back][::-1] for f, back in fragments]
    by_after, by_before = deep_shallow_order(after, length // 4), deep_shallow_order(before)
    rank = [0] * len(fragments)
    for r, i in enumerate(by_after):
        rank[i] = r
    steps = sorted(((common_prefix(before[a], before[b]), k) for k, (a, b) in enumerate(zip(by_before, by_before[1:]))), reverse=True)
    joined = {k: [rank[i]] for k, i in enumerate(by_before)}
    owner = list(range(len(fragments)))

    def find(k: int) -> int:
        while owner[k] != k:
            owner[k] = owner[owner[k]]
            k = owner[k]
        return k

    out = []
    for agree, k in steps:
        a, b = find(k), find(k + 1)
        if len(joined[a]) < len(joined[b]):
            a, b = b, a
        large = joined[a]
        for r in joined.pop(b):
            at = bisect(large, r)
            for other in large[max(at - 1, 0) : at + 1]:
                i, j = by_after[r], by_after[other]
                reach = common_prefix(after[i], after[j])
                if agree + reach >= length:
                    out += [(x, fragments[x][1] - agree, fragments[x][1] + reach) for x in (i, j)]
            insort(large, r)
        owner[b] = a
    return out


DOC = ["doc_id", "text_key"]
FOUND = "key bigint, whole bigint, doc_id bigint, text_key int, start int, more int, back int"
SPANS = "doc_id bigint, text_key int, start int, stop int"


def _rows(columns: list, names: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [x.split() for x in names.split(", ")]
    return pa.record_batch([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)], [n for n, _ in fields])


def _same_document(a: DataFrame, b: DataFrame, how: str) -> DataFrame:
    """Join on document and text; a missing doc_id equals a missing doc_id."""
    b = b.withColumnsRenamed({"doc_id": "doc_id_", "text_key": "text_key_"})
    return a.join(b, a.doc_id.eqNullSafe(b.doc_id_) & (a.text_key == b.text_key_), how).drop("doc_id_", "text_key_")


def _among(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows whose ``on`` is among ``keys``.

    The keys are counted from the rows and lie where the rows' shuffle would put them.  Dealing them anew makes both
    sides plain shuffles, of which Spark splits the part that a very frequent key fills.
    """
    return rows.join(keys.repartition(F.hash(*on)), on, "left_semi")


def repeated_spans(
    texts: DataFrame, packed: DataFrame, length: int, max_group: int, view: Callable[[bytes], bytes] = bytes
) -> DataFrame:
    """Stretches of bytes that repeated strings cover, possibly overlapping: ``doc_id``, ``text_key``, ``start``, ``stop``.

    Strings are taken from, and places counted in, what ``view`` makes of each text.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 200):
                found, docs, keys = [], [], []
                for doc, key, text in zip(*(c.to_pylist() for c in batch.slice(part, 200).columns)):
                    text = view(text)
                    if len(text) >= length:
                        found.append(anchors(text, length))
                        docs += [doc] * len(found[-1][0])
                        keys += [key] * len(found[-1][0])
                if found:
                    key, whole, start, more, back = map(np.concatenate, zip(*found))
                    yield _rows([key, whole, docs, keys, start, more, back], FOUND)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for doc, text_key, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
                text = view(expand(text))
                rows = [
                    (w["key"], text[w["start"] : w["start"] + w["more"] + length], w["back"], doc, text_key, w["start"])
                    for w in wanted
                ]
                yield _rows(list(zip(*rows)), CUT)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, group, out = None, [], []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != now:
                    out += spans(group)
                    now, group = row[0], []
                group.append(row)
            if out:
                yield _rows(list(zip(*out)), SPANS)
                out = []
        out = spans(group)
        if out:
            yield _rows(list(zip(*out)), SPANS)

    def spans(group: list[tuple]) -> list[tuple]:
        best: dict[int, list[tuple[int, int]]] = {}
        for i, start, stop in matches([(r[1], r[2]) for r in group], length) if len(group) > 1 else ():
            best.setdefault(i, []).append((start, stop))
        return [(*group[i][3:5], group[i][5] + a, group[i][5] + b) for i, x in best.items() for a, b in merged(x)]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, fragment, _, doc, text_key, start in zip(*(c.to_pylist() for c in batch.columns)):
                raw = np.frombuffer(fragment, np.uint8)
                first = np.arange(len(raw) - length + 1)
                codes = [_hashes(_sums(raw, k), first, first + length).view(np.int64) for k in (0, 1)]
                n = len(first)
                yield _rows([*codes, [doc] * n, [text_key] * n, first + start, first + start + length], f"a bigint, b bigint, {SPANS}")

    CUT = "key bigint, fragment binary, back int, doc_id bigint, text_key int, start int"
    # hashing every text is the dearest step, and its result is needed twice
    place = f"{shared_dir(texts.sparkSession)}/anchors/{uuid.uuid4().hex}"
    texts.mapInArrow(tidy(scan), FOUND).write.parquet(place)
    found = texts.sparkSession.read.parquet(place)
    often = found.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    repeated = _among(found, often, ["key"]).checkpoint()
    kinds = repeated.groupBy("key", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "text_key", "start", "more", "back")).alias("one")
    )
    several = kinds.where("n > 1").select("key", "whole")
    equal = _among(repeated, several, ["key", "whole"]).select(
        *DOC, "start", (F.col("start") + F.col("more") + length).alias("stop")
    )
    groups = kinds.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    wanted = (
        kinds.join(groups, "key")
        .groupBy("one.doc_id", "one.text_key")
        .agg(F.collect_list(F.struct("key", "size", "one.start", "one.more", "one.back")).alias("wanted"))
    )
    spans_ = equal
    for keep, work in (("x -> x.size <= {}", sort), ("x -> x.size > {}", each)):
        own = wanted.withColumn("wanted", F.expr(f"filter(wanted, {keep.format(max_group)})")).where("size(wanted) > 0")
        if work is each and not groups.where(F.col("size") > max_group).limit(1).count():
            continue
        pieces = _same_document(packed, own, "inner").select(*DOC, "packed", "wanted").mapInArrow(tidy(cut), CUT)
        if work is sort:
            more = pieces.repartition("key").sortWithinPartitions("key").mapInArrow(tidy(sort), SPANS)
        else:
            windows = pieces.mapInArrow(tidy(each), f"a bigint, b bigint, {SPANS}")
            twice = windows.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("a", "b")
            more = _among(windows, twice, ["a", "b"]).select(*DOC, "start", "stop")
        spans_ = spans_.unionByName(more)
    return spans_


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def removed_runs(text: bytes, spans: list[dict]) -> list[tuple[int, int]]:
    """The runs of bytes that repeated strings and repeated passages of words cover.

    A passage of words takes the white space behind it along.
    """
    runs = [(s["start"], s["stop"]) for s in spans if not s["coded"]]
    # codes of different words may begin or end alike; only whole codes count
    passages = merged([(-(-s["start"] // CODE), s["stop"] // CODE) for s in spans if s["coded"]])
    if passages:
        places = [word.start() for word in re.finditer(rb"\S+", text)] + [len(text)]
        runs += [(places[a], places[b]) for a, b in passages]
    return merged(runs)


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    max_group: int = 50_000,
    carry: bool = False,
    readable: bool = False,
    words: int | None = None,
) -> DataFrame:
    """Every document's text as UTF-8 bytes without repeated strings.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept`` (binary: what is left).
    All repeats are judged on the texts as given, and every copy goes, the first one included.  Strings never
    cross from one document to another.  Null texts are empty.  Rows that come twice repeat each other, so their
    texts go, from ``length`` bytes on.  Other columns are ignored; with ``carry`` the struct ``row`` holds
    all columns of the document.  With ``readable``, characters of which only a part is left are taken out of ``kept``
    too, which makes it valid UTF-8; the counts stay those of the repeats.

    With ``words``, passages of so many words that start anywhere else go too, however few bytes they have and
    whatever white space parts their words.
    """
    if length <= SHORTEST:
        raise ValueError(f"length must exceed {SHORTEST} bytes")
    if words is not None and words * CODE <= SHORTEST:
        raise ValueError(f"words must exceed {SHORTEST // CODE}")
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"] if carry else [F.lit(0).alias("none")]
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.hash(text).alias("text_key"),
        text.cast("binary").alias("text"),
        F.struct(*others).alias("row"),
    )
    texts = rows.drop("row")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            packed = pa.array([squeeze(t.as_py()) for t in batch.column(2)], pa.binary())
            yield pa.record_batch([*batch.columns[:2], packed, batch.column(3)], ["doc_id", "text_key", "packed", "row"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for part in range(0, batch.num_rows, 256):
                own, out = batch.slice(part, 256), []
                for doc, text, spans in zip(*(c.to_pylist() for c in own.columns[:3])):
                    text = expand(text)
                    runs = removed_runs(text, spans or [])
                    kept = b"".join(text[a:b] for a, b in zip([0, *(r[1] for r in runs)], [*(r[0] for r in runs), len(text)]))
                    removed = len(text) - len(kept)
                    if readable and runs:
                        kept = kept.decode("utf-8", "ignore").encode()
                    out.append((doc, len(text), removed, len(runs), kept))
                if out:
                    yield _rows(list(zip(*out)), KEPT).append_column("row", own.column(3))

    KEPT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    kind = rows.schema["row"].dataType
    packed = rows.mapInArrow(tidy(pack), StructType.fromDDL("doc_id bigint, text_key int, packed binary").add("row", kind))
    bare = packed.drop("row")
    found = repeated_spans(texts, bare, length, max_group).withColumn("coded", F.lit(False))
    if words is not None:
        passages = repeated_spans(texts, bare, words * CODE, max_group, word_codes)
        found = found.unionByName(passages.withColumn("coded", F.lit(True)))
    spans = found.groupBy(*DOC).agg(F.collect_list(F.struct("start", "stop", "coded")).alias("spans"))
    joined = _same_document(packed, spans, "left").select("doc_id", "packed", "spans", "row")
    removed = joined.mapInArrow(tidy(remove), StructType.fromDDL(KEPT).add("row", kind))
    return removed if carry else removed.drop("row")


def removal_digests(removed: DataFrame) -> DataFrame:
    """The counts, and the SHA-256 of the bytes that are left."""
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
