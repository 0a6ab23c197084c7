"""Byte-pair encoding through a table of distinct words, and decoding.

Texts are split at ASCII white space, which the tokenizer's words never cross.
Each distinct word is encoded once and its ids are put back at the word's
positions:

* The most frequent words of a sample of the documents, at most
  ``table_words`` of them, are encoded first and broadcast.  They cover most
  positions, and the table's size has a fixed bound.
* Every other word travels with its number to the task that owns the word, is
  encoded there once, and joins its documents again.

Documents travel in bundles of neighbours, as the compressed numbers of their words.
Decoding looks every id up in the vocabulary, whose size the tokenizer fixes.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodscope.llm.workers import tidy
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

#: Longer words are left to the join, so that the broadcast table is bounded in bytes.
TABLE_WORD_BYTES = 48
BUNDLE_BYTES = 1 << 23


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Runs between ASCII white space of all texts, as bytes, and their number in every text."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    before = np.r_[0, np.cumsum(real.to_numpy(zero_copy_only=False))]
    offsets = split.offsets.to_numpy()
    return words.filter(real).cast(pa.binary()), np.diff(before[offsets - offsets[0]])


def bundled(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and end of neighbours that fit ``BUNDLE_BYTES`` together; a longer text stands alone."""
    start = size = 0
    for i, n in enumerate(pc.binary_length(texts).to_pylist()):
        if i > start and size + n > BUNDLE_BYTES:
            yield start, i
            start, size = i, 0
        size += n
    if len(texts):
        yield start, len(texts)


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> Tokenizer:
    """Tokenizer from its JSON text, without truncation and padding; kept by each Python worker.

    It runs in one thread: Spark already runs a task on every core, and each thread would keep memory of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_words(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    """Ids of every word as little-endian unsigned 32-bit integers."""
    found = tokenizer.encode_batch_fast([w.decode("utf-8") for w in words], add_special_tokens=False)
    return [np.array(e.ids, "<u4").tobytes() for e in found]


def pieces_of(tokenizer: Tokenizer) -> pa.Array:
    """The vocabulary's pieces by id, each with the space that separates it from the next for want of a decoder."""
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    pieces = [""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        pieces[i] = piece + " "
    return pa.array(pieces, pa.string()).cast(pa.binary())


def frequent_words(docs: DataFrame, tokenizer_json: str, table_words: int, sample: float) -> pa.Table:
    """``word`` and ``ids`` of the most frequent words of a sample of the documents, at most ``table_words``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0)
            for start, stop in bundled(texts):
                words, _ = split_words(texts[start:stop])
                counts = words.filter(pc.less_equal(pc.binary_length(words), TABLE_WORD_BYTES)).value_counts()
                yield pa.record_batch([counts.field("values"), counts.field("counts")], ["word", "n"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_json)
        for batch in batches:
            ids = encode_words(tokenizer, batch.column(0).to_pylist())
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary())], ["word", "ids"])

    sampled = docs.select(F.coalesce(F.col("text").cast("string"), F.lit(""))).sample(sample, seed=7)
    top = sampled.mapInArrow(tidy(count), "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    top = top.orderBy(F.desc("n"), "word").limit(table_words).select("word")
    return top.repartition(docs.sparkSession.sparkContext.defaultParallelism).mapInArrow(
        tidy(encode), "word binary, ids binary"
    ).toArrow().combine_chunks()


def _column(table: pa.Table, name: str) -> pa.Array:
    kind = table.schema.field(name).type
    return table[name].chunk(0) if table.num_rows else pa.array([], kind)


def word_hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))


class WordTable:
    """The frequent words with their ids, found by sorted hashes, which cost each worker far less memory than a hash table."""

    def __init__(self, table: pa.Table):
        self.words, self.ids = _column(table, "word"), _column(table, "ids")
        hashes = word_hashes(self.words)
        self.order = np.argsort(hashes).astype(np.int32)
        self.hashes = hashes[self.order]

    def __len__(self) -> int:
        return len(self.words)

    def find(self, words: pa.Array) -> np.ndarray:
        """Number of each word in the table, or -1."""
        if not len(self) or not len(words):
            return np.full(len(words), -1)
        place = np.minimum(np.searchsorted(self.hashes, word_hashes(words)), len(self) - 1)
        found = self.order[place]
        same = pc.equal(self.words.take(pa.array(found)), words).to_numpy(zero_copy_only=False)
        return np.where(same, found, -1)


class _Bundle:
    """Neighbouring documents: number of every word, and the words that the table lacks, numbered after it."""

    def __init__(self, table: WordTable, docs: list[int | None], texts: pa.Array):
        self.docs = docs
        words, lengths = split_words(texts)
        self.lengths = lengths.tolist()
        key = hashlib.blake2b(repr((docs, self.lengths)).encode(), digest_size=8)
        for text in texts:
            key.update(text.as_buffer())
        self.key = int.from_bytes(key.digest(), "little", signed=True)
        words = words.dictionary_encode()
        # the words that the table lacks are numbered after its own
        numbers = table.find(words.dictionary)
        lacking = numbers < 0
        self.new = words.dictionary.filter(pa.array(lacking))
        numbers[lacking] = len(table) + np.arange(len(self.new))
        self.numbers = numbers[words.indices.to_numpy()].astype("<u4")

    @classmethod
    def cut(cls, table: WordTable, batch: pa.RecordBatch) -> Iterator["_Bundle"]:
        """Bundles of a batch (doc_id, text)."""
        docs, texts = batch.columns
        for start, stop in bundled(texts):
            yield cls(table, docs[start:stop].to_pylist(), texts[start:stop])


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Numbers compressed byte plane by byte plane: the upper bytes of frequent words are much alike."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), 3)


def unpack_numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


#: Words whose ids a task holds back to send them to each bundle together.
HELD_WORDS = 1 << 17


def pack_ids(numbers: np.ndarray, ids: pa.Array) -> bytes:
    """Numbered words' ids as one compressed block: number and ids of each word, then all ids."""
    sizes = pc.binary_length(ids).to_numpy().astype("<u4") // 4
    together = np.frombuffer(b"".join(ids.to_pylist()), "<u4")
    return pack_numbers(np.concatenate([[len(numbers)], numbers, sizes, together]).astype("<u4"))


def unpack_ids(blocks: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """Numbers in order and ids of the words in all blocks; a word that several blocks hold is returned once."""
    numbers, ids = [np.zeros(0, np.int64)], [pa.array([], pa.binary())]
    for block in map(unpack_numbers, blocks):
        n = int(block[0])
        ends = np.r_[0, np.cumsum(block[n + 1 : 2 * n + 1])].astype(np.int32) * 4
        numbers.append(block[1 : n + 1])
        ids.append(pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends), pa.py_buffer(block[2 * n + 1 :].tobytes())]))
    own, first = np.unique(np.concatenate(numbers), return_index=True)
    return own, pa.concat_arrays(ids).take(pa.array(first))


def joined(values: pa.Array, numbers: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Look up the numbered values; their bytes run together for every stretch between two ends."""
    taken = values.take(pa.array(numbers)).cast(pa.large_binary())
    if not len(taken):
        return [b""] * (len(ends) - 1)
    places = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset : taken.offset + len(taken) + 1][ends]
    data = taken.buffers()[2]
    return [data[a : b].to_pybytes() if b > a else b"" for a, b in zip(places.tolist(), places[1:].tolist())]


def encode_documents(
    docs: DataFrame, tokenizer_json: str, table_words: int = 1 << 20, sample: float = 0.05
) -> DataFrame:
    """Token ids of every document and the text they decode to.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer_json`` is the text of a tokenizer file whose words end at
    white space and which has no decoder, as for word-level byte-pair encoding
    with word-end marks.  Returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers,
    as binary), ``n_tokens`` and ``decoded``.  Null and empty texts have no ids
    and decode to the empty string.  Rows are returned as often as they come,
    with or without a doc_id.  The documents are read twice and must come in the same order, as they do from
    files; otherwise the job ends with an error.
    """
    words = frequent_words(docs, tokenizer_json, table_words, sample)
    shared = docs.sparkSession.sparkContext.broadcast((WordTable(words), pieces_of(load_tokenizer(tokenizer_json))))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in _Bundle.cut(shared.value[0], batch):
                columns = [[b.key], [b.docs], [b.lengths], [len(b.new)], [pack_numbers(b.numbers)]]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["bundle", "docs", "lengths", "n_new", "packed"])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in _Bundle.cut(shared.value[0], batch):
                n = len(b.new)
                yield pa.record_batch(
                    [pa.array([b.key] * n, pa.int64()), pa.array(range(n), pa.int32()), b.new],
                    ["bundle", "number", "word"],
                )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_json)
        last, last_ids = None, b""
        held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []

        def send() -> pa.RecordBatch:
            bundles, numbers = (np.concatenate(c) for c in list(zip(*held))[:2])
            ids = pa.concat_arrays([h[2] for h in held])
            held.clear()
            order = np.argsort(bundles, kind="stable")
            own, starts = np.unique(bundles[order], return_index=True)
            blocks = [pack_ids(numbers[part], ids.take(pa.array(part))) for part in np.split(order, starts[1:])]
            return pa.record_batch([pa.array(own), pa.array(blocks, pa.binary())], ["bundle", "block"])

        for batch in batches:
            column = batch.column(2).dictionary_encode()
            distinct = column.dictionary.to_pylist()
            if not distinct:
                continue
            again = distinct[0] == last
            ids = [last_ids] * again + encode_words(tokenizer, distinct[again:])
            last, last_ids = distinct[-1], ids[-1]
            bundles, numbers = (batch.column(i).to_numpy() for i in (0, 1))
            held.append((bundles, numbers, pa.array(ids, pa.binary()).take(column.indices)))
            if sum(len(h[0]) for h in held) >= HELD_WORDS:
                yield send()
        if held:
            yield send()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, pieces = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                docs, lengths, n_new, packed, own = (c[row].as_py() for c in batch.columns)
                # equal bundles ask repeatedly and get equal answers
                numbers, new_ids = unpack_ids(own or [])
                if len(numbers) != n_new:
                    raise ValueError("documents came in another order when read again; read them from files or a checkpoint")
                found = joined(pa.concat_arrays([table.ids, new_ids]), unpack_numbers(packed), np.cumsum([0, *lengths]))
                sizes = [len(x) // 4 for x in found]
                decoded = joined(pieces, np.frombuffer(b"".join(found), "<u4"), np.cumsum([0, *sizes]))
                count, text = pa.array(sizes, pa.int64()), pa.array([x[:-1].decode() for x in decoded], pa.string())
                arrays = [pa.array(docs, pa.int64()), pa.array(found, pa.binary()), count, text]
                yield pa.record_batch(arrays, ["doc_id", "ids", "n_tokens", "decoded"])

    kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(), pa.binary()]
    encoded = (
        rows.mapInArrow(tidy(rare), "bundle bigint, number int, word binary")
        .repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(tidy(encode), "bundle bigint, block binary")
        .groupBy("bundle")
        .agg(F.collect_list("block").alias("own"))
    )
    bundles = rows.mapInArrow(tidy(pack), "bundle bigint, docs array<bigint>, lengths array<int>, n_new int, packed binary")
    return bundles.join(encoded, "bundle", "left").select("docs", "lengths", "n_new", "packed", "own").mapInArrow(
        tidy(place), "doc_id bigint, ids binary, n_tokens bigint, decoded string"
    )


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """SHA-256 of every document's ids and decoded text, for comparing encodings without moving them."""
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
