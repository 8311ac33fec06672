"""Near-duplicate vectors through a pivot-permutation index.

Each vector is described by its nearest pivots (a bounded sample of the
vectors themselves), in order of distance. Vectors of one label meet in the
inverted lists of the pivots they share; pairs with enough shared pivots are
verified by their exact cosine. Long lists are split into blocks, and every
pair of blocks is a group of its own, so that no task holds a whole list. Tasks
return counts and one link a vector, never the pairs.

Equal vectors are one vector for the index and are counted back afterwards.

Defined cases: vectors that are null, zero, or hold null or non-finite
components, and those with a null label, link with nothing; vectors of
different lengths never link; rows repeated in full count as two vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.llm.components import connected_components
from payledger.llm.scratch import written

#: Vectors sampled as pivots, a multiple of 64.
PIVOTS = 256
#: Pivots have a lower cosine than this with each other.
PIVOTS_APART = 0.8
#: Nearest pivots that describe a vector.
NEAREST = 8
#: Pivots that two vectors must share to be compared.
SHARED = 2
#: Vectors of a list that are compared with each other at once.
BLOCK = 512

_NONE = np.iinfo(np.int64).max


def _unit(vectors: pd.Series) -> np.ndarray:
    table = np.array(vectors.tolist(), dtype=np.float64)
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def _masks(nearest: pd.Series) -> np.ndarray:
    """The described pivots as bits of ``PIVOTS / 64`` words."""
    rows = np.array(nearest.tolist(), dtype=np.int64)
    masks = np.zeros((len(rows), PIVOTS // 64), dtype=np.uint64)
    for column in rows.T:
        masks[np.arange(len(rows)), column // 64] |= np.uint64(1) << (column % 64).astype(np.uint64)
    return masks


def _meet_first(masks_a: np.ndarray, masks_b: np.ndarray, pivot: int) -> np.ndarray:
    """Pairs that share enough pivots and whose smallest shared pivot is this list's."""
    shared = np.zeros((len(masks_a), len(masks_b)), dtype=np.uint8)
    earlier = np.zeros(shared.shape, dtype=bool)
    for word in range(PIVOTS // 64):
        common = masks_a[:, word, None] & masks_b[None, :, word]
        shared += np.bitwise_count(common)
        if word < pivot // 64:
            earlier |= common != 0
        elif word == pivot // 64:
            earlier |= (common & np.uint64((1 << pivot % 64) - 1)) != 0
    return (shared >= SHARED) & ~earlier


def _smallest_joined(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row the smallest id that it reaches through the links."""
    labels = ids.copy()
    while True:
        lower = np.minimum(labels, np.where(linked, labels[None, :], _NONE).min(axis=1, initial=_NONE))
        if (lower == labels).all():
            return labels
        labels = lower


def _compare(threshold: float):
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Links within a block, or between two blocks, of one list."""
        pivot, one, other = int(key[2]), key[3], key[4]
        units, masks = _unit(rows["embedding"]), _masks(rows["nearest"])
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        linked = _meet_first(masks, masks, pivot) & (units @ units.T >= threshold)
        np.fill_diagonal(linked, False)
        if one != other:
            block = rows["block"].to_numpy()
            linked &= block[:, None] != block[None, :]
        found = linked.any(axis=1)
        linked, ids = linked[np.ix_(found, found)], ids[found]
        return pd.DataFrame({"id": ids, "n_links": linked @ copies[found], "joined": _smallest_joined(linked, ids)})

    return compare


def _choose_pivots(vectors: DataFrame) -> list[list[float]]:
    """A fixed sample of vectors, none close to another: a dense group gets one pivot, not many."""
    sample = vectors.orderBy(F.xxhash64("id", "embedding")).limit(2 * PIVOTS).select("embedding").toPandas()["embedding"]
    chosen: dict[int, list[np.ndarray]] = {}
    pivots: list[list[float]] = []
    for vector in sample:
        unit = _unit(pd.Series([vector]))[0]
        if len(pivots) < PIVOTS and all(unit @ other < PIVOTS_APART for other in chosen.get(len(unit), [])):
            chosen.setdefault(len(unit), []).append(unit)
            pivots.append(vector)
    return pivots


def _index(vectors: DataFrame) -> DataFrame:
    """Add the numbers of the nearest pivots, nearest first."""
    by_length: dict[int, list] = {}
    for i, pivot in enumerate(_choose_pivots(vectors)):
        by_length.setdefault(len(pivot), []).append((i, pivot))
    tables = {n: (np.array([i for i, _ in rows]), _unit(pd.Series([p for _, p in rows]))) for n, rows in by_length.items()}

    @F.pandas_udf("array<int>")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found: list = [None] * len(batch)
            lengths = batch.map(len).to_numpy()
            for length in np.unique(lengths):
                places = np.flatnonzero(lengths == length)
                numbers, pivots = tables.get(length, (np.arange(SHARED), None))
                if pivots is None or len(numbers) <= NEAREST:
                    # So few pivots describe nothing: all vectors of this length are compared.
                    order = np.broadcast_to(np.arange(SHARED), (len(places), SHARED))
                else:
                    order = numbers[np.argsort(-(_unit(batch.iloc[places]) @ pivots.T), axis=1, kind="stable")[:, :NEAREST]]
                for place, row in zip(places, order.tolist(), strict=True):
                    found[place] = row + row[-1:] * (NEAREST - len(row))
            yield pd.Series(found, dtype=object)

    return vectors.withColumn("nearest", nearest("embedding"))


def near_vectors(
    vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """For each vector: ``id_col``, n_links, component_id and kept (it is the component's smallest id).

    Two vectors link if their labels are equal and their cosine is at least ``threshold``.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("embedding"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = rows.where(F.col("label").isNotNull() & F.col("id").isNotNull() & F.col("embedding").isNotNull() & ~odd
                       & F.exists("embedding", lambda x: x != 0))
    distinct = written(
        _index(sound.groupBy("label", "embedding").agg(F.min("id").alias("id"), F.count("*").alias("copies"))), "vector-index")

    posted = distinct.select("*", F.size("embedding").alias("length"), F.explode(F.array_distinct("nearest")).alias("pivot"))
    lists = posted.groupBy("label", "length", "pivot").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("blocks"))
    spread = (
        posted.join(lists, ["label", "length", "pivot"])
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("one", F.least("block", "with")).withColumn("other", F.greatest("block", "with"))
    )
    found = written(
        spread.select("label", "length", "pivot", "one", "other", "id", "copies", "embedding", "nearest", "block")
        .groupBy("label", "length", "pivot", "one", "other")
        .applyInPandas(_compare(threshold), "id long, n_links long, joined long"),
        "vector-links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("joined").alias("b")))
    classes = written(
        distinct.select("label", "embedding", "id", "copies")
        .join(found.groupBy("id").agg(F.sum("n_links").alias("others")), "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select("label", "embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id")),
        "vector-classes")
    result = rows.join(classes, ["label", "embedding"], "left")
    component = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"))
