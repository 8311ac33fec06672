"""Words of many texts at once, as NumPy arrays of spans and 64-bit hashes.

A word is a run of characters other than space and U+0009..U+000D. Texts are
joined into one UTF-8 buffer, so that splitting and hashing cost a few array
operations a chunk and no Python call a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; one longer text makes a chunk of its own.
CHUNK_BYTES = 1 << 19

_BYTE_KEYS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_KEYS = _BYTE_KEYS.copy()
_LOWER_KEYS[65:91] = _BYTE_KEYS[97:123]
_SEPARATOR = np.zeros(256, dtype=np.int8)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = 1
_BASES = {"word": 0x9E3779B97F4A7C15, "window": 0xC2B2AE3D27D4EB4F, "window2": 0xD6E8FEB86659FD93}


class Words(NamedTuple):
    """Words of some texts: text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def chunks(texts: list[str | None], limit: int = CHUNK_BYTES, rows: int | None = None) -> Iterator[tuple[int, int]]:
    """Ranges of positions whose texts hold about ``limit`` characters together, and number at most ``rows``."""
    begin, held = 0, 0
    for i, text in enumerate(texts):
        size = len(text or "") + 1
        if held and (held + size > limit or i - begin == rows):
            yield begin, i
            begin, held = i, 0
        held += size
    if begin < len(texts):
        yield begin, len(texts)


def portions(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The batches in smaller ones; in the end Arrow's idle memory goes back to the machine, as workers live on."""
    for batch in batches:
        for begin in range(0, batch.num_rows, rows):
            yield batch.slice(begin, rows)
    pa.default_memory_pool().release_unused()


def split_words(texts: list[str | None]) -> Words:
    """Split every text; null has no words."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = b"\n".join(encoded) + b"\n"
    separator = _SEPARATOR[np.frombuffer(data, dtype=np.uint8)]
    edges = np.flatnonzero(np.diff(separator, prepend=np.int8(1)))
    starts, ends = edges[::2], edges[1::2]
    begins = np.cumsum([0] + [len(e) + 1 for e in encoded])
    return Words(data, starts, ends, np.searchsorted(starts, begins))


_kept_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``count`` powers of an odd number and of its inverse modulo 2**64; the longest are kept."""
    if base not in _kept_powers or len(_kept_powers[base][0]) < count:
        both = []
        for factor in (base, pow(base, -1, 1 << 64)):
            steps = np.full(count, factor, dtype=np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps, out=steps))
        _kept_powers[base] = both[0], both[1]
    return _kept_powers[base]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _hasher(keys: np.ndarray, kind: str) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from starts and ends of spans of ``keys`` to their hashes: equal spans hash alike wherever they stand."""
    power, inverse = _powers(_BASES[kind], 1 << max(10, int(len(keys)).bit_length()))
    total = np.zeros(len(keys) + 1, dtype=np.uint64)
    np.cumsum(keys * power[: len(keys)], out=total[1:])
    return lambda starts, ends: mix((total[ends] - total[starts]) * inverse[starts])


def word_hashes(words: Words, lower: bool = False) -> np.ndarray:
    """A hash for each word; ``lower`` makes ASCII capitals equal to small letters."""
    table = _LOWER_KEYS if lower else _BYTE_KEYS
    return _hasher(table[np.frombuffer(words.data, dtype=np.uint8)], "word")(words.starts, words.ends)


def window_hashes(hashes: np.ndarray, starts: np.ndarray, length: int, kind: str = "window") -> np.ndarray:
    """Hash of the ``length`` words from each start on."""
    return _hasher(hashes, kind)(starts, starts + length)



def span_hasher(data: bytes) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from starts and ends of spans of bytes to their hashes."""
    return _hasher(_BYTE_KEYS[np.frombuffer(data, dtype=np.uint8)], "word")


def hash_strings(values: list[bytes]) -> np.ndarray:
    """A hash for each byte string as a whole, equal to that of an equal span."""
    edges = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int64)
    return span_hasher(b"".join(values))(edges[:-1], edges[1:])
