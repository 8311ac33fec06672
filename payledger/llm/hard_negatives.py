"""Hard negatives: for an anchor and each of its positives, close vectors with another label.

An anchor's positives are the vectors of its label with the highest inner
products. Its hard negatives for a positive are the best vectors of other
labels whose score lies in a window below the positive's: close enough to
teach something, not so close that the label may be wrong.

Both searches run over a multiway tree (``ball_tree``), which is fitted on a
bounded sample and holds every vector. A query visits the leaves that the tree
can't rule out: for positives, after a look into its own leaf has set a floor
for the score; for negatives, by their windows. Leaves are exact: all their
vectors are scored. A large leaf is cut into blocks and many anchors into
portions, each pair of them a group of its own, so that no task holds a whole
leaf or all anchors, and it returns no more than the best few.

Components are scaled and rounded down to whole numbers, so scores are exact
and equal ones are told apart by the smaller id.

Defined cases: vectors with a null id, a null label, null or non-finite
components, or one beyond ``LARGEST`` after scaling take no part; vectors of
different lengths never meet; rows that repeat an id count once, with the
smallest label and vector. An anchor without positives, or a positive without
negatives, gives no row. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payledger.llm.ball_tree import BallTree
from payledger.llm.scratch import written

#: Vectors that the trees are fitted on, about.
SAMPLE = 8192
#: Vectors of a leaf that the trees aim at; where the sample is too small for that, leaves have more.
LEAF = 2048
#: Vectors, and anchors, of one group; anchors scored at once.
BLOCK, PORTION, AT_ONCE = 8192, 8192, 256
LARGEST = 1 << 20

_FOUND = "anchor long, window int, id long, score long"


def _matrix(data: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(data), dtype=np.int32).reshape(len(data), -1).astype(np.float64)


def _whole_vectors(vectors: DataFrame, id_col: str, label_col: str, vector_col: str, scale: float) -> DataFrame:
    """Distinct ids with label, length and the scaled vector as 32-bit integers."""
    scaled = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.lit(float(scale)) * x)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), scaled.alias("vector"))
    sound = F.forall("vector", lambda x: F.coalesce((x >= -LARGEST) & (x < LARGEST), F.lit(False)))
    rows = rows.where("id is not null and label is not null and size(vector) > 0").where(sound)

    @F.pandas_udf("binary")
    def pack(batch: pd.Series) -> pd.Series:
        return batch.map(lambda vector: np.floor(vector).astype(np.int32).tobytes())

    one = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("one"))
    return one.select("id", "one.label", F.size("one.vector").alias("length"), pack("one.vector").alias("data"))


def _fit(vectors: DataFrame) -> dict[int, BallTree]:
    """A tree for each length that the sample holds."""
    rows = vectors.count()
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < int((1 << 40) * min(1.0, SAMPLE / max(1, rows)))
    drawn = pd.DataFrame(vectors.where(share).select("id", "length", "data").collect(), columns=["id", "length", "data"]).sort_values("id")
    leaf_size = max(8, LEAF * len(drawn) // max(1, rows))
    return {int(length): BallTree(_matrix(own["data"]), leaf_size) for length, own in drawn.groupby("length")}


def _placed(trees: Broadcast) -> Callable[[pd.Series, pd.Series], pd.Series]:
    @F.pandas_udf("long")
    def leaf(lengths: pd.Series, data: pd.Series) -> pd.Series:
        leaves = pd.Series(0, index=data.index, dtype="int64")
        for length, own in data.groupby(lengths):
            if length in trees.value:
                leaves[own.index] = trees.value[length].place(_matrix(own))
        return leaves

    return leaf


def _measured(vectors: DataFrame, trees: dict[int, BallTree]) -> dict[int, BallTree]:
    """The trees with the distance ranges of all vectors."""
    shared = vectors.sparkSession.sparkContext.broadcast(trees)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, own in batch.groupby("length"):
                if length in shared.value:
                    shared.value[length].place(_matrix(own["data"]), widen=True)
        # A reused worker may still hold earlier ranges of the same trees; they are of the same table.
        for length, tree in shared.value.items():
            yield pd.DataFrame([(length, *r) for r in tree.ranges()], columns=["length", "node", "point", "child", "nearest", "farthest"])

    ranges = vectors.select("length", "data").mapInPandas(
        measure, "length int, node int, point int, child int, nearest double, farthest double")
    found = ranges.groupBy("length", "node", "point", "child").agg(F.min("nearest"), F.max("farthest")).collect()
    for length, tree in trees.items():
        tree.set_ranges([tuple(r)[1:] for r in found if r[0] == length])
    return trees


def _best_of_groups(same_label: bool, best: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def compare(asking: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        """The best of ``asked`` in each window of the ``asking`` anchors."""
        parts = [pd.DataFrame({"anchor": [], "window": [], "id": [], "score": []}, dtype="int64")]
        if len(asking) and len(asked):
            asked = asked.sort_values("id")
            table, ids, labels = _matrix(asked["data"]), asked["id"].to_numpy(), asked["label"].to_numpy()
        for begin in range(0, len(asking) if len(asked) else 0, AT_ONCE):
            some = asking.iloc[begin : begin + AT_ONCE]
            anchors = some["id"].to_numpy()
            scores = _matrix(some["data"]) @ table.T
            fit = ((some["label"].to_numpy()[:, None] == labels) == same_label) & (anchors[:, None] != ids)
            lows, highs = some["low"].tolist(), some["high"].tolist()
            for window in range(max(map(len, lows))):
                low, high = (np.array([x[window] if window < len(x) else none for x in xs])[:, None] for xs, none in ((lows, np.inf), (highs, -np.inf)))
                left = np.where(fit & (scores >= low) & (scores <= high), scores, -np.inf)
                last = np.partition(left, -best, axis=1)[:, -best] if len(ids) > best else np.full(len(some), -np.inf)
                row, column = np.nonzero((left >= last[:, None]) & (left > -np.inf))
                order = np.lexsort((column, -left[row, column], row))
                row, column = row[order], column[order]
                first = np.arange(len(row)) - np.searchsorted(row, row) < best
                row, column = row[first], column[first]
                parts.append(pd.DataFrame({
                    "anchor": anchors[row], "window": window, "id": ids[column], "score": left[row, column].astype(np.int64)}))
        return pd.concat(parts)

    return compare


def _best(asking: DataFrame, blocks: DataFrame, sizes: DataFrame, portions: int, same_label: bool, best: int) -> DataFrame:
    """The best vectors for each window of the anchors, looked for in the leaf that each row of ``asking`` names."""
    keys = ["length", "leaf", "block", "portion"]
    portion = F.pmod(F.xxhash64("id"), F.lit(portions)).cast("int")
    asking = asking.join(sizes, ["length", "leaf"]).select(
        "id", "label", "data", "low", "high", "length", "leaf", portion.alias("portion"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    asked = blocks.select("id", "label", "data", "length", "leaf", "block", F.explode(F.sequence(F.lit(0), F.lit(portions - 1))).alias("portion"))
    found = asking.groupBy(keys).cogroup(asked.groupBy(keys)).applyInPandas(_best_of_groups(same_label, best), _FOUND)
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return written(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best), "best-vectors")


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", scale: float = 256,
) -> DataFrame:
    """For each anchor and positive: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    ``is_anchor`` is a condition on the column ``id``; ``window`` gives the
    lowest and the highest score of a negative in percent of the positive's.
    """
    whole = written(_whole_vectors(vectors, id_col, label_col, vector_col, scale), "whole-vectors")
    trees = _measured(whole, _fit(whole))
    shared = vectors.sparkSession.sparkContext.broadcast(trees)
    placed = written(whole.withColumn("leaf", _placed(shared)("length", "data")), "vector-leaves")
    sizes = written(placed.groupBy("length", "leaf").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("blocks")), "leaf-sizes")
    blocks = written(
        placed.join(sizes, ["length", "leaf"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).drop("blocks"), "leaf-blocks")
    anchors = placed.where(is_anchor)
    portions = max(1, -(-anchors.count() // PORTION))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A copy of each anchor for every leaf that may hold something in one of its windows."""
        for batch in batches:
            for length, own in batch.groupby("length"):
                queries, pairs = _matrix(own["data"]), [np.zeros((0, 2), dtype=np.int64)]
                for i in range(max(map(len, own["low"]))):
                    rows = np.flatnonzero([i < len(x) for x in own["low"]])
                    low, high = (np.array([x[i] for x in own[side].iloc[rows]]) for side in ("low", "high"))
                    found = trees_of(length).search(queries[rows], low, high) if length in shared.value else (np.arange(len(rows)), np.zeros(len(rows), dtype=np.int64))
                    pairs.append(np.column_stack([rows[found[0]], found[1]]))
                pairs = np.unique(np.concatenate(pairs), axis=0)
                yield own.iloc[pairs[:, 0]].assign(leaf=pairs[:, 1])

    def trees_of(length: int) -> BallTree:
        return shared.value[length]

    def look(asking: DataFrame, same_label: bool, best: int) -> DataFrame:
        return _best(asking, blocks, sizes, portions, same_label, best)

    def routed(asking: DataFrame) -> DataFrame:
        asking = asking.select("id", "label", "length", "data", "leaf", "low", "high")
        return asking.mapInPandas(route, asking.schema)

    least, most = F.lit(float("-inf")), F.lit(float("inf"))
    at_home = look(anchors.withColumns({"low": F.array(least), "high": F.array(most)}), True, positives)
    floors = at_home.where(F.col("rank") == positives).select(F.col("anchor").alias("id"), F.col("score").cast("double").alias("floor"))
    floored = anchors.join(floors, "id", "left").withColumns({"low": F.array(F.coalesce("floor", least)), "high": F.array(most)})
    close = look(routed(floored), True, positives)

    def share(percent: int) -> Column:
        return F.col("score") * percent

    lowest, highest = (
        F.expr("(low_part + pmod(-low_part, 100)) div 100"), F.expr("(high_part - pmod(high_part, 100)) div 100"))
    windows = close.withColumns({"low_part": share(window[0]), "high_part": share(window[1])}).groupBy("anchor").agg(
        F.sort_array(F.collect_list(F.struct("rank", F.col("id").alias("positive"), "score", lowest.alias("low"), highest.alias("high")))).alias("windows"))
    windows = written(windows.withColumnRenamed("anchor", "id"), "windows")
    asking = anchors.join(windows, "id").withColumns({
        side: F.col(f"windows.{side}").cast("array<double>") for side in ("low", "high")})
    found = look(routed(asking), False, negatives)
    return found.join(windows.withColumnRenamed("id", "anchor"), "anchor").withColumn("positive", F.col("windows")[F.col("window")]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive.positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"))
