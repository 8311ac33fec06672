"""Merkle manifest: one root digest for a table, and for each row the proof that it belongs.

Rows are leaves. Within a group (a source, say) they stand in order of their
ids; every three consecutive nodes become one until a subroot is left, and the
subroots, in order of their groups, become the root in the same way.

A leaf's place is found without sorting the rows. Each group's ids are kept as
a bitmap of 64-bit words, empty words left out, and a directory of bit counts
above them, a thousand entries wide at each level; the place of an id is the
count before its word plus the bits below its own. Places are the keys of slot
arrays: ``LEVELS`` levels of the tree are reduced in one row of ``SLOTS``
slots, so that a table of any size needs a handful of shuffles, and no task
holds more of a group than one such row.

Defined cases: groups in bytewise order, the null one first; ids may be
negative. A row with a null id has no place: its subroot, root and path are
null. Rows of a group that share an id share a slot, which holds the smallest
of their leaves: equal rows are all proved by it, a row that differs is not.
An empty table gives no rows. Other columns are carried along untouched in
``row``, whatever their names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payledger.llm.scratch import written

#: Consecutive nodes that become one.
RUN = 3
#: Levels of the tree that one row of slots reduces.
LEVELS = 4
SLOTS = RUN**LEVELS
#: Bits of an id that one level of the directory tells apart.
_DIRECTORY_BITS = 10


def digest_of(*fields: Column) -> Column:
    """SHA-256 (lowercase hex) of the fields, each as its UTF-8 byte count, a colon and its text; null as ``-``."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def _joined(digests: Column, first: Column, count: Column) -> Column:
    return F.array_join(F.slice(digests, first + 1, count), "")


def _places(leaves: DataFrame) -> DataFrame:
    """Add to rows of (tree, id) their ``place``, from 0, and the ``size`` of their tree in places."""
    word, bit = F.shiftright("id", 6), F.expr("shiftleft(1L, cast(id & 63 as int))")
    lower = F.expr("~shiftleft(-1L, cast(id & 63 as int))")
    words = written(
        leaves.groupBy("tree", word.alias("key")).agg(F.bit_or(bit).alias("bits")).withColumn("n", F.bit_count("bits").cast("long")),
        "id-bitmaps")
    widest = leaves.agg(F.max(F.greatest(F.col("id"), F.bitwise_not("id")))).first()[0] or 0
    directory = [words.select("tree", "key", "n")]
    for _ in range(max(0, widest.bit_length() - 6) // _DIRECTORY_BITS):
        up = F.shiftright("key", _DIRECTORY_BITS).alias("key")
        directory.append(written(directory[-1].groupBy("tree", up).agg(F.sum("n").alias("n")), "id-counts"))
    whole = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(whole.orderBy("key").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    known = directory.pop().select("tree", "key", before.alias("before"), F.sum("n").over(whole).alias("size"))
    for entries in reversed(directory):
        within = Window.partitionBy("tree", "up").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
        entries = entries.withColumn("up", F.shiftright("key", _DIRECTORY_BITS))
        known = entries.select("tree", "key", "up", F.coalesce(F.sum("n").over(within), F.lit(0)).alias("within")).join(
            known.withColumnRenamed("key", "up"), ["tree", "up"]).select("tree", "key", (F.col("before") + F.col("within")).alias("before"), "size")
    ranks = words.select("tree", "key", "bits").join(known, ["tree", "key"])
    return leaves.withColumn("key", word).join(ranks, ["tree", "key"]).select(
        *leaves.columns, (F.col("before") + F.bit_count(F.col("bits").bitwiseAND(lower))).alias("place"), "size")


def _reduced(nodes: DataFrame) -> DataFrame:
    """Rows of slots from nodes (tree, place, size, digest): each tree's nodes at ``LEVELS`` + 1 levels, by ``part`` of the tree."""
    rows = nodes.groupBy("tree", "size", F.expr(f"place div {SLOTS}").alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias("level0"))
    for level in range(1, LEVELS + 1):
        below = F.col(f"level{level - 1}")
        runs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / RUN).cast("int"))
        joined = F.transform(runs, lambda i: F.sha2(_joined(below, i * RUN, F.lit(RUN)), 256))
        rows = rows.withColumn(f"level{level}", F.when(F.col("size") > RUN ** (level - 1), joined).otherwise(below))
    return written(rows, "manifest-nodes")


def _trees(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All rows of slots, the leaves' first, and each tree's root as (tree, digest)."""
    parts = []
    while True:
        parts.append(_reduced(nodes))
        nodes = parts[-1].select(
            "tree", F.col("part").alias("place"), F.ceil(F.col("size") / SLOTS).alias("size"), F.col(f"level{LEVELS}")[0].alias("digest"))
        if nodes.where("size > 1").isEmpty():
            return parts, nodes.select("tree", "digest")


def _path(place: Column) -> Column:
    """Siblings of a slot, level by level: those ``before`` and those ``after`` the node on the way to the root."""
    steps = []
    for level in range(LEVELS):
        digests = F.col(f"level{level}")
        node = F.floor(F.pmod(place, F.lit(SLOTS)) / RUN**level).cast("int")
        start = node - node % RUN
        step = F.struct(_joined(digests, start, node - start).alias("before"), _joined(digests, node + 1, start + RUN - 1 - node).alias("after"))
        steps.append(F.when(F.col("size") > RUN**level, step))
    return F.filter(F.array(*steps), lambda step: step.isNotNull())


def _descend(parts: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves' rows of slots with the path ``above`` each and what else ``above`` has, from (tree, path, ...)."""
    rest = [c for c in above.columns if c not in ("tree", "path")]
    above = above.select("tree", F.lit(0).cast("long").alias("part"), F.col("path").alias("above"), *rest)
    for level in reversed(parts[1:]):
        slots = level.join(above, ["tree", "part"]).withColumn("slot", F.explode(F.sequence(F.lit(0), F.size("level0") - 1)))
        above = slots.select(
            "tree", (F.col("part") * SLOTS + F.col("slot")).alias("part"), F.concat(_path(F.col("slot")), "above").alias("above"), *rest)
    return parts[0].drop("size").join(above, ["tree", "part"])


def _in_order(trees: DataFrame) -> DataFrame:
    """Number (tree, digest) from 0 in order of ``tree``: sorted ranges are counted, so no task sees all trees."""
    ranged = written(
        trees.repartitionByRange("tree").withColumn("range", F.spark_partition_id()), "ordered-groups")
    sizes = ranged.groupBy("range").agg(F.count("*").alias("n"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("range").orderBy("tree")) - 1
    return ranged.withColumn("number", number).join(starts, "range").select("tree", "digest", (F.col("start") + F.col("number")).alias("place"))


def build_manifest(rows: DataFrame, leaf_col: str = "leaf", id_col: str = "doc_id", group_col: str = "source") -> DataFrame:
    """Place every row in the tree: ``row`` (the input), ``path`` (its siblings up to the root), ``subroot`` and ``root``."""
    group = F.col(group_col).cast("string")
    given = rows.select(
        F.struct("*").alias("row"), F.coalesce(F.concat(F.lit(":"), group), F.lit("")).alias("tree"),
        F.col(id_col).cast("long").alias("id"), F.col(leaf_col).alias("digest"))
    leaves = written(_places(given.where("id is not null")), "placed-leaves")
    parts, subroots = _trees(leaves.groupBy("tree", "place", "size").agg(F.min("digest").alias("digest")))

    ordered = written(_in_order(subroots), "subroots")
    top = ordered.select(F.lit("").alias("tree"), "place", F.lit(ordered.count()).cast("long").alias("size"), "digest")
    top_parts, root = _trees(top)
    above = _descend(top_parts, root.select("tree", F.expr("cast(array() as array<struct<before: string, after: string>>)").alias("path"),
                                            F.col("digest").alias("root")))
    of_group = ordered.withColumn("part", F.expr(f"place div {SLOTS}")).join(
        above.drop("tree").withColumn("size", F.lit(ordered.count())), "part")
    tops = of_group.select("tree", F.concat(_path(F.col("place")), "above").alias("path"), F.col("digest").alias("subroot"), "root")

    slots = written(_descend(parts, tops), "manifest-paths")
    placed = leaves.withColumn("part", F.expr(f"place div {SLOTS}")).join(slots, ["tree", "part"]).select(
        "row", F.concat(_path(F.col("place")), "above").alias("path"), "subroot", "root")
    return placed.unionByName(given.where("id is null").select("row"), allowMissingColumns=True)


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of a path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def check_received(
    rows: DataFrame, fields: Sequence[str], received: Sequence[str], id_col: str = "doc_id", group_col: str = "source",
) -> DataFrame:
    """Prove rows, as received from elsewhere, against the manifest of the originals.

    ``fields`` are the columns that make up a leaf and ``received`` the same
    fields as they arrived. For each row: ``id_col``, its leaf, subroot, root
    and proof_sha256 by the manifest, folded_root from the received fields, and
    whether that is the root. A row without a place is never verified.
    """
    leaf, arrived = digest_of(*map(F.col, fields)), digest_of(*map(F.col, received))
    slim = rows.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), leaf.alias("leaf"), arrived.alias("arrived"))
    placed = build_manifest(written(slim, "leaves"), "leaf", "id", "group")
    return placed.withColumn("folded_root", folded_root(F.col("row.arrived"), F.col("path"))).select(
        F.col("row.id").alias(id_col), "row.leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
