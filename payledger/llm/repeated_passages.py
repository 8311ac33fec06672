"""Repeated passages: every word under a window of words that also starts elsewhere.

Candidates are found level by level. At each level a window is represented by
the part of that level's length with the smallest hash; parts that occur once
in the corpus drop their windows, and only the windows left are looked at again
with parts of twice the length, until the parts are whole windows. Equal
windows choose equal parts, so no repeated window is lost, and a part stands
for many neighbouring windows, so that few rows move.

Parts travel packed: one row holds those that a chunk of texts has in one range
of hashes. A part that a chunk holds several times moves once, whatever the
number of its places, so that a passage in a third of all texts overloads no
task. From the second level on the range is that of the smallest shorter part
inside, so that neighbours travel together. There is a range for each
``RANGE_BYTES`` of text, and at least one for each of
``spark.sql.shuffle.partitions``, so that a task stays as small in a large corpus.

Defined cases: a null text has no words and gives an empty text; texts shorter
than a window stay; a row repeated in full repeats all of its windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.llm.words import Words, chunks, mix, split_words, window_hashes, word_hashes

#: Words of a window.
WINDOW = 35
#: Shortest part that is looked for.
FIRST_PART = 8
#: Bytes of text whose parts share a range of hashes, about.
RANGE_BYTES = 64 << 20
_PLACE, _SEVERAL, _SURE = 0, 1, 2
_PACKED = "bucket int, hashes binary, keys binary, starts binary, states binary"


def part_lengths(window: int) -> list[int]:
    """Lengths of the parts by level: each at most twice the one before, the last the window's."""
    lengths = [window]
    while (half := (lengths[0] + 1) // 2) >= FIRST_PART:
        lengths.insert(0, half)
    return lengths


def _slide(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values = choose(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return choose(values[: len(values) - rest], values[rest:]) if rest else values


def _parts(hashes: np.ndarray, length: int) -> np.ndarray:
    return window_hashes(hashes, np.arange(max(0, len(hashes) - length + 1)), length)


def _chosen(words: Words, window: int, length: int, before: int | None, marks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and hashes of the parts that represent windows not ruled out so far, and what their range depends on."""
    hashes = word_hashes(words)
    count = len(hashes) - window + 1
    if count < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    ends = np.repeat(words.first[1:], np.diff(words.first))[:count]
    alive = np.arange(count) + window <= ends
    if before is not None:
        shorter = _parts(hashes, before)
        marked = np.concatenate([first + starts for first, starts in zip(words.first[:-1], marks, strict=True)])
        alive &= np.isin(_slide(shorter, window - before + 1, np.minimum), shorter[marked])
    parts = _parts(hashes, length)
    width = window - length + 1
    smallest = np.where(alive, _slide(parts, width, np.minimum), np.uint64(0))
    margin = np.zeros(width - 1, np.uint64)
    represents = _slide(np.concatenate((margin, smallest, margin)), width, np.maximum)
    places = np.flatnonzero((represents == parts) & (represents > 0))
    routes = parts if before is None else _slide(shorter, length - before + 1, np.minimum)
    return places, parts[places], mix(routes[places])


def _unpack(blobs: list[bytes] | None) -> np.ndarray:
    return np.frombuffer(b"".join(blobs), dtype=np.int32).astype(np.int64) if blobs else np.zeros(0, np.int64)


def _pack(window: int, length: int, before: int | None, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column("key").to_numpy(), batch.column("text").to_pylist()
            marks = [_unpack(x) for x in batch.column("marks").to_pylist()] if before else []
            for begin, end in chunks(texts, 1 << 21):
                words = split_words(texts[begin:end])
                places, hashes, routes = _chosen(words, window, length, before, marks[begin:end])
                owner = np.searchsorted(words.first, places, side="right") - 1
                starts = (places - words.first[owner]).astype(np.int32)
                owners = keys[begin:end][owner]
                _, first, inverse, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
                several = counts[inverse] > 1
                states = np.where(several, _SURE, _PLACE).astype(np.uint8)
                once = first[counts > 1]
                rows = np.concatenate((np.arange(len(places)), once))
                states = np.concatenate((states, np.full(len(once), _SEVERAL, np.uint8)))
                spread = np.where(states == _SURE, owners[rows].view(np.uint64), routes[rows]) % np.uint64(buckets)
                order = np.argsort(spread, kind="stable")
                bucket, cuts = np.unique(spread[order], return_index=True)
                rows, states = rows[order], states[order]
                columns = [
                    pa.array([part.tobytes() for part in np.split(values, cuts[1:])] if len(cuts) else [], pa.binary())
                    for values in (hashes[rows], owners[rows], starts[rows], states)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.astype(np.int32)), *columns], names=["bucket", "hashes", "keys", "starts", "states"])

    return pack


def _match(rows: pd.DataFrame) -> pd.DataFrame:
    """Places of the parts that occur more than once, by text."""
    hashes, keys, starts, states = (
        np.frombuffer(b"".join(rows[name]), dtype=kind)
        for name, kind in (("hashes", np.uint64), ("keys", np.int64), ("starts", np.int32), ("states", np.uint8)))
    sought = states != _SURE
    _, inverse = np.unique(hashes[sought], return_inverse=True)
    times = np.bincount(inverse, 1 + (states[sought] == _SEVERAL))
    found = states == _SURE
    found[sought] = (times[inverse] > 1) & (states[sought] == _PLACE)
    keys, starts = keys[found], starts[found]
    order = np.argsort(keys, kind="stable")
    owners, cuts = np.unique(keys[order], return_index=True)
    return pd.DataFrame({"key": owners, "starts": [x.tobytes() for x in np.split(starts[order], cuts[1:])] if len(cuts) else []})


def _cover(texts: list[str | None], marks: list[np.ndarray], window: int) -> tuple[np.ndarray, np.ndarray, bytes, np.ndarray]:
    """Words and removed words of each text, and the kept words, joined by spaces, with their ends."""
    words = split_words(texts)
    change = np.zeros(len(words.starts) + 1, dtype=np.int64)
    for first, starts in zip(words.first[:-1], marks, strict=True):
        np.add.at(change, first + starts, 1)
        np.add.at(change, first + starts + window, -1)
    kept = np.cumsum(change)[:-1] == 0
    before = np.concatenate(([0], np.cumsum(kept)))[words.first]
    places = np.flatnonzero(kept)
    last = np.zeros(len(places), dtype=bool)
    last[before[1:][np.diff(before) > 0] - 1] = True
    data = np.frombuffer(words.data, dtype=np.uint8).copy()
    data[words.ends] = 32
    sizes = words.ends[places] - words.starts[places] + ~last
    edge = np.zeros(len(data) + 1, dtype=np.int8)
    edge[words.starts[places]] += 1
    np.add.at(edge, words.starts[places] + sizes, -1)
    joined = data[np.cumsum(edge, dtype=np.int8)[:-1] > 0]
    ends = np.concatenate(([0], np.cumsum(sizes)))[before]
    return np.diff(words.first), np.diff(words.first) - np.diff(before), joined.tobytes(), ends


def drop_repeated_passages(documents: DataFrame, window: int = WINDOW, text_col: str = "text") -> DataFrame:
    """The documents' other columns in ``row``, with n_words, n_removed and kept_text, the words left joined by one space."""
    columns = [F.col(f"`{c}`") for c in documents.columns if c != text_col]
    texts = documents.select(
        F.xxhash64(*documents.columns).alias("key"), F.struct(*columns).alias("row"), F.col(text_col).alias("text"))
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = documents.agg(F.sum(F.octet_length(text_col).cast("long"))).first()[0] or 0
    buckets = max(partitions, -(-size // RANGE_BYTES))
    marks, before = None, None
    for length in part_lengths(window):
        rows = texts if marks is None else texts.join(marks, "key")
        packed = rows.mapInArrow(_pack(window, length, before, buckets), _PACKED)
        if buckets > partitions:
            packed = packed.repartition(buckets, "bucket")
        found = packed.groupBy("bucket").applyInPandas(_match, "key long, starts binary")
        marks, before = found.groupBy("key").agg(F.collect_list("starts").alias("marks")), length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, found = batch.column("text").to_pylist(), [_unpack(x) for x in batch.column("marks").to_pylist()]
            for begin, end in chunks(values):
                n_words, n_removed, joined, ends = _cover(values[begin:end], found[begin:end], window)
                kept = pa.StringArray.from_buffers(end - begin, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(joined))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(begin, end - begin), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), kept],
                    names=["row", "n_words", "n_removed", "kept_text"])

    row = texts.schema["row"].dataType.simpleString()
    return texts.join(marks, "key", "left").mapInArrow(cut, f"row {row}, n_words long, n_removed long, kept_text string")
