"""Byte-level BPE: texts to token ids and back.

A text is cut into pieces (``SPLIT_PATTERN``). A piece that is a token as a
whole is found through a minimal perfect hash of the vocabulary; any other
piece is merged from its bytes, which form a linked list with a heap of the
possible merges, in n log n steps however long the piece is. Cutting and the
search of whole pieces work on arrays of all texts at once; Python code runs
only for each distinct piece that must be merged. Pieces are told apart by
64-bit hashes.

A null text gives no ids and decodes to no bytes. The ids of any text decode
to its exact UTF-8 bytes. Special tokens don't exist: their strings are
ordinary text.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payledger.llm.perfect_hash import PerfectHash
from payledger.llm.scratch import small_batches
from payledger.llm.words import chunks, hash_strings, portions, span_hasher

#: How the rank files' vocabularies cut text; ``cut_pieces`` does the same.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct merged pieces whose ids a worker remembers before it starts anew.
MAX_REMEMBERED = 150_000

_OTHER, _LETTER, _NUMBER, _SPACE, _END = range(5)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of each code point; the one past the last ends a text."""
    table = np.zeros(0x110001, dtype=np.int8)
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        found = np.frombuffer("".join(regex.findall(pattern, every)).encode("utf-32-le"), dtype=np.uint32)
        table[found] = kind
    table[0x110000] = _END
    return table


def cut_pieces(texts: list[str | None]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All texts as UTF-8, the starts and ends of their pieces, and the first piece of each text.

    A piece is a run of letters, of numbers or of other characters, with one
    space before it; 's, 't, 're, 've, 'm, 'll and 'd after anything but a
    space are pieces; white space left over is a piece of its own.
    """
    joined = "\n".join(t or "" for t in texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32).copy()
    stops = np.cumsum([len(t or "") + 1 for t in texts]) - 1
    codes[stops] = 0x110000
    width = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
    width[stops] = 1
    at = np.concatenate(([0], np.cumsum(width)))
    kinds = _classes()[codes]
    begin = np.ones(len(codes) + 1, dtype=bool)
    begin[1:-1] = kinds[1:] != kinds[:-1]
    begin[stops] = True

    after_space = np.flatnonzero(begin[1:-1] & (kinds[:-1] == _SPACE) & (kinds[1:] != _END)) + 1
    begin[after_space - 1] = True
    begin[after_space[codes[after_space - 1] == 32]] = False

    mark = np.flatnonzero((codes == 39) & begin[:-1])
    mark = mark[(mark + 1 < len(codes)) & (kinds[np.minimum(mark + 1, len(codes) - 1)] == _LETTER)]
    next_1, next_2 = codes[mark + 1], codes[np.minimum(mark + 2, len(codes) - 1)]
    one = np.isin(next_1, [ord(c) for c in "stmd"])
    two = np.isin(next_1.astype(np.int64) << 21 | next_2, [ord(a) << 21 | ord(b) for a, b in ("re", "ve", "ll")])
    for hits, length in ((mark[one], 2), (mark[two], 3)):
        begin[hits + 1] = False
        more = hits[kinds[hits + length] == _LETTER]
        begin[more + length] = True

    edges = np.flatnonzero(begin)
    starts, ends = edges[:-1], edges[1:]
    real = kinds[starts] != _END
    starts, ends = starts[real], ends[real]
    first = np.searchsorted(starts, np.concatenate(([0], stops + 1)))
    return joined.encode("utf-8"), at[starts], at[ends], first


class BytePairCodec:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file: a base64 token and its rank a line."""

    def __init__(self, rank_file: bytes) -> None:
        pairs = [line.split() for line in rank_file.splitlines() if line]
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        hashes = hash_strings(list(self._ranks))
        self._whole = PerfectHash(hashes)
        numbers = self._whole.numbers(hashes)
        self._hash_at, self._rank_at = np.empty_like(hashes), np.empty(len(hashes), dtype=np.int32)
        self._hash_at[numbers] = hashes
        self._rank_at[numbers] = list(self._ranks.values())
        self._merged: dict[int, list[int]] = {}

    def _merge(self, piece: bytes) -> list[int]:
        """Merge the pair of lowest rank, leftmost first, until none is a token."""
        get, n = self._ranks.get, len(piece)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        rank_at = [get(piece[i : i + 2], -1) for i in range(n - 1)]
        rank_at.append(-1)
        heap = [rank * n + i for i, rank in enumerate(rank_at) if rank >= 0]
        heapq.heapify(heap)
        while heap:
            rank, i = divmod(heapq.heappop(heap), n)
            if rank_at[i] != rank:
                continue
            gone = after[i]
            end = after[i] = after[gone]
            rank_at[gone] = rank_at[i] = -1
            if end < n:
                before[end] = i
                rank = rank_at[i] = get(piece[i : after[end]], -1)
                if rank >= 0:
                    heapq.heappush(heap, rank * n + i)
            if i:
                left = before[i]
                rank = rank_at[left] = get(piece[left:end], -1)
                if rank >= 0:
                    heapq.heappush(heap, rank * n + left)
        ids, i = [], 0
        while i < n:
            ids.append(self._ranks[piece[i : after[i]]])
            i = after[i]
        return ids

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and where each text's ids begin (one more for the end)."""
        data, starts, ends, first = cut_pieces(texts)
        hashes, places, inverse = np.unique(span_hasher(data)(starts, ends), return_index=True, return_inverse=True)
        number = self._whole.numbers(hashes)
        whole = (number >= 0) & (self._hash_at[number] == hashes)
        if len(self._merged) > MAX_REMEMBERED:
            self._merged.clear()
        rest, known = np.flatnonzero(~whole), self._merged
        lists = []
        for key, begin, end in zip(hashes[rest].tolist(), starts[places[rest]].tolist(), ends[places[rest]].tolist(), strict=True):
            ids = known.get(key)
            if ids is None:
                ids = known[key] = self._merge(data[begin:end])
            lists.append(ids)
        sizes = np.ones(len(hashes), dtype=np.int64)
        sizes[rest] = [len(x) for x in lists]
        begins = np.cumsum(sizes) - sizes
        pool = np.empty(int(sizes.sum()), dtype=np.int32)
        pool[begins[whole]] = self._rank_at[number[whole]]
        pool[np.repeat(~whole, sizes)] = list(chain.from_iterable(lists))
        counts = sizes[inverse]
        offsets = np.concatenate(([0], np.cumsum(counts)))
        ids = pool[np.repeat(begins[inverse] - offsets[:-1], counts) + np.arange(offsets[-1])]
        return ids, offsets[first]

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of the tokens, joined."""
        return b"".join(map(self._tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> BytePairCodec:
    return BytePairCodec(rank_file)


def read_ranks(path: str) -> bytes:
    """The content of a rank file (about 1 MB) on the driver's machine."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, rank_file: bytes, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of each text as an array."""
    small_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(rank_file)
    schema = T.StructType([f for f in documents.schema if f.name != ids_col] + [T.StructField(ids_col, T.ArrayType(T.IntegerType()))])
    place = documents.columns.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in portions(batches):
            texts = batch.column(place).to_pylist()
            kept = [i for i, name in enumerate(batch.schema.names) if name != ids_col]
            for begin, end in chunks(texts):
                ids, offsets = codec.encode(texts[begin:end])
                part = batch.slice(begin, end - begin)
                lists = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in kept] + [lists], names=[batch.schema.names[i] for i in kept] + [ids_col])

    return documents.mapInArrow(encode, schema)


def decode_ids(documents: DataFrame, rank_file: bytes, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that the ids stand for; null ids stand for none."""
    shared = documents.sparkSession.sparkContext.broadcast(rank_file)

    def decode(lists: pa.Array) -> pa.Array:
        codec = _codec(shared.value)
        ids = (x.values.to_numpy(zero_copy_only=False).tolist() if x.is_valid else [] for x in lists)
        return pa.array((codec.decode(x) for x in ids), pa.binary())

    return documents.withColumn(bytes_col, F.arrow_udf(decode, "binary")(F.col(ids_col)))
