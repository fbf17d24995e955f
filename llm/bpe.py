"""Byte-level BPE encoding and decoding of whole corpora.

Words repeat far more often than they are new, so merging runs once per
distinct word of the corpus and not once per occurrence:

1. blocks of documents are split into words, vectorised; a block keeps its
   distinct words once and its text as positions into them;
2. the blocks' distinct words meet by hash, and each is encoded once;
3. the ids join back to their blocks, where the positions reassemble every
   document; decoding looks the ids up in the table of token bytes.

Nulls and empty texts have no tokens. Every input row gives one output row,
repeated rows and null ids included; other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.corpus import read_table, slice_count, squeeze, unsqueeze
from llm.hashing import BASE, BASE_INVERSE, mix, pieces, powers, prefix_hashes, text_bytes

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Bytes of text that one block holds, unless a single document is longer.
BLOCK_BYTES = 6 << 20
OTHER, LETTER, NUMBER, SPACE = range(4)
#: What may follow an apostrophe as a token of its own.
SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")

BLOCKS = "block long, doc_ids array<long>, counts array<int>, refs binary, words binary"


@lru_cache
def character_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other.

    The tokenizer library itself sorts them, as Unicode versions differ: an
    encoder of single bytes returns only the characters that its pattern matches.
    """
    text = "".join(chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000)
    out = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        encoder = tiktoken.Encoding("characters", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        matched = bytes(encoder.encode_ordinary(text)).decode()
        out[np.frombuffer(matched.encode("utf-32-le"), np.uint32)] = kind
    return out


def word_starts(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Where the tokenizer's words start in code points of texts that begin at ``firsts``.

    A word is a run of letters, of numbers or of other characters, with one
    blank before it if there is one; the white space left over; or one of the
    contraction endings.
    """
    kinds = character_classes()[points]
    n = len(points)
    edge = np.zeros(n + 1, bool)
    edge[firsts] = edge[n] = True
    new = edge.copy()
    new[1:n] |= kinds[1:] != kinds[:-1]
    starts = new.copy()
    # the last white space before a word stands apart, or leads the word if it is a blank
    heads = np.flatnonzero(new[:n] & ~edge[:n] & (kinds != SPACE))
    heads = heads[kinds[heads - 1] == SPACE]
    starts[heads - 1] = True
    starts[heads[points[heads - 1] == 0x20]] = False
    # contraction endings: a lone apostrophe that starts a word, then certain letters
    marks = np.flatnonzero(starts[: n - 1] & (points[: n - 1] == 0x27) & new[1:n] & ~edge[1:n]) if n > 1 else np.zeros(0, int)
    for suffix in SUFFIXES:
        ends = marks + 1 + len(suffix)
        fits = ends <= n
        for i, c in enumerate(suffix):
            at = np.minimum(marks + 1 + i, n - 1)
            fits &= (points[at] == ord(c)) & ~edge[at]
        starts[marks[fits] + 1] = False
        starts[ends[fits]] = True
    return np.flatnonzero(starts[:n])


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of some texts start in their joined bytes, with the end, and the hash of each word."""
    raw, offsets = text_bytes(texts)
    leads = np.flatnonzero((raw & 0xC0) != 0x80)  # the first byte of each character
    points = np.frombuffer(raw.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    firsts = np.searchsorted(leads, offsets)
    starts = word_starts(points, np.unique(firsts[:-1][firsts[:-1] < len(points)]))
    at = np.append(leads[starts], len(raw))
    sums = prefix_hashes(raw.astype(np.uint64) + np.uint64(1), BASE)
    return at, (sums[at[1:]] - sums[at[:-1]]) * powers(BASE_INVERSE, len(raw) + 1)[at[:-1]]


def split_block(doc_ids: pa.Array, texts: pa.Array, place: tuple[int, int]) -> dict:
    """A block of documents; ``place``, its partition and number there, tells equal blocks apart."""
    raw, offsets = text_bytes(texts)
    found = [(offsets[start], *split_words(piece)) for start, piece in pieces(texts)]
    at = np.concatenate([start + own[:-1] for start, own, _ in found] + [[len(raw)]]).astype(np.int64)
    hashes = np.concatenate([own for *_, own in found])
    _, first, refs = np.unique(hashes, return_index=True, return_inverse=True)
    order = np.argsort(first)  # common words come early, which makes small numbers
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    data = raw.tobytes()
    words = [data[at[i] : at[i + 1]] for i in first[order]]
    counts = np.diff(np.searchsorted(at[:-1], offsets))
    name = hashlib.blake2b(data + repr((place, doc_ids.to_pylist())).encode(), digest_size=8).digest()
    # byte planes compress better than whole numbers
    planes = rank[refs].astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return {"block": int.from_bytes(name, "little", signed=True), "doc_ids": doc_ids.to_pylist(), "counts": counts.tolist(), "refs": squeeze(planes), "words": pack_words(words)}


def arrow_schema(**fields: pa.DataType) -> pa.Schema:
    return pa.schema(list(fields.items()))


BLOCK_SCHEMA = arrow_schema(block=pa.int64(), doc_ids=pa.list_(pa.int64()), counts=pa.list_(pa.int32()), refs=pa.binary(), words=pa.binary())


def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as blocks of distinct words and positions."""
    partition, numbers = TaskContext.get().partitionId(), count()

    def flush() -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        return pa.RecordBatch.from_pylist([split_block(table["doc_id"].combine_chunks(), table["text"].combine_chunks(), (partition, next(numbers)))], BLOCK_SCHEMA)

    held, size = [], 0
    for batch in batches:
        lengths = np.diff(text_bytes(batch["text"])[1])
        start = 0
        for i, length in enumerate(lengths.tolist()):
            if size and size + length > BLOCK_BYTES:
                held.append(batch.slice(start, i - start))
                yield flush()
                held, size, start = [], 0, i
            size += length
        held.append(batch.slice(start))
    if sum(map(len, held)):
        yield flush()


def pack_words(words: list[bytes]) -> bytes:
    """Words in one string, each ended by a byte that UTF-8 never uses."""
    return squeeze(b"".join(w + b"\xff" for w in words))


def unpack_words(data: bytes) -> list[bytes]:
    return unsqueeze(data).split(b"\xff")[:-1]


def word_slices(words: list[bytes], slices: int) -> np.ndarray:
    """The hash slice of each word: the same for a word wherever it occurs."""
    raw, offsets = np.frombuffer(b"".join(words), np.uint8), np.append(0, np.cumsum([len(w) for w in words], dtype=np.int64))
    sums = prefix_hashes(raw.astype(np.uint64) + np.uint64(1), BASE)
    hashes = (sums[offsets[1:]] - sums[offsets[:-1]]) * powers(BASE_INVERSE, len(raw) + 1)[offsets[:-1]]
    return (mix(hashes) % np.uint64(slices)).astype(np.int64)


def gather(lengths: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Indexes into a flat array that hold the picked runs one after another."""
    starts = np.cumsum(lengths) - lengths
    picked = lengths[picks]
    ends = np.cumsum(picked)
    return np.repeat(starts[picks] - (ends - picked), picked) + np.arange(ends[-1] if len(ends) else 0)


class Vocabulary:
    """Merge ranks, usable in every worker: ids of single words and bytes of ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def encoder(self) -> tiktoken.Encoding:
        """An encoder that takes its whole input for one word."""
        return tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})

    def token_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """The lengths of all tokens by id, and their bytes in one array."""
        table = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            table[rank] = token
        return np.array([len(t) for t in table]), np.frombuffer(b"".join(table), np.uint8)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, with_ids: bool = False) -> DataFrame:
    """Encode ``text`` and decode the ids again, per row of (doc_id, text).

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian 32-bit
    integers), decoded_sha256 (of the decoded bytes) and, on request, the ids.
    """
    spark = docs.sparkSession
    slices = slice_count(spark)
    shared = spark.sparkContext.broadcast(vocabulary)  # bounded by the vocabulary file

    blocks = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(split_documents, BLOCKS).repartition("block")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch["block"].to_pylist(), batch["words"].to_pylist()):
                words = unpack_words(data)
                part = word_slices(words, slices)
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(slices + 1)).tolist()
                order = order.tolist()
                dealt = [(i, pack_words([words[k] for k in order[a:b]])) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
                yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in dealt], pa.int32()), pa.array([block] * len(dealt), pa.int64()), pa.array([x for _, x in dealt], pa.binary())], ["slice", "block", "words"])

    def encode(table: pa.Table) -> pa.Table:
        asked = [unpack_words(x) for x in table["words"].to_pylist()]
        place: dict[bytes, int] = {}
        refs = [np.array([place.setdefault(w, len(place)) for w in words]) for words in asked]
        encode_word = shared.value.encoder().encode_ordinary
        ids = [encode_word(word.decode()) for word in place]
        lengths = np.array([len(x) for x in ids], np.int64)
        tokens = np.array([i for x in ids for i in x], "<u4")
        columns = ([squeeze(lengths[own].astype("<u4").tobytes()) for own in refs], [squeeze(tokens[gather(lengths, own)].tobytes()) for own in refs])
        return pa.table([table["block"], table["slice"], *(pa.array(x, pa.binary()) for x in columns)], ["block", "slice", "lengths", "ids"])

    encoded = (
        blocks.mapInArrow(deal, "slice int, block long, words binary")
        .groupBy("slice")
        .applyInArrow(encode, "block long, slice int, lengths binary, ids binary")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("slice", "lengths", "ids"))).alias("parts"))
    )

    result = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        widths, table = shared.value.token_bytes()
        for batch in batches:
            for row in batch.to_pylist():
                part = word_slices(unpack_words(row["words"]), slices)
                place = np.empty(len(part), np.int64)
                place[np.argsort(part, kind="stable")] = np.arange(len(part))
                lengths = np.frombuffer(b"".join(unsqueeze(x["lengths"]) for x in row["parts"]), "<u4").astype(np.int64)
                tokens = np.frombuffer(b"".join(unsqueeze(x["ids"]) for x in row["parts"]), "<u4")
                refs = place[np.frombuffer(unsqueeze(row["refs"]), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()]
                ids = tokens[gather(lengths, refs)]
                ends = np.append(0, np.cumsum(lengths[refs]))[np.append(0, np.cumsum(row["counts"], dtype=np.int64))]
                decoded = table[gather(widths, ids)]
                byte_ends = np.append(0, np.cumsum(widths[ids]))[ends]
                sha = lambda x, a, b: hashlib.sha256(x[a:b]).hexdigest()
                columns = [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(np.diff(ends), pa.int64()),
                    pa.array([sha(ids, a, b) for a, b in zip(ends[:-1], ends[1:])], pa.string()),
                    pa.array([sha(decoded, a, b) for a, b in zip(byte_ends[:-1], byte_ends[1:])], pa.string()),
                ]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    # a left join: a block without any word still has documents
    return blocks.join(encoded, "block", "left").select("doc_ids", "counts", "refs", "words", F.coalesce("parts", F.array()).alias("parts")).mapInArrow(assemble, result)


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and checksums of every document under the multilingual vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return encode_documents(read_table(spark, folder, "documents"), Vocabulary.load(path))
