"""Mixing sources to target weights.

Targets come from capped water-filling: sources share the wanted total by
weight, a source whose share would exceed ``max_epochs`` times its size is
clamped there, and the excess goes to the others by weight, until none is
above. Each source then repeats its documents: every one for the whole part of
target / size, and a seeded sample of them once more for the rest.

That sample is drawn by the rank of a seeded hash within classes of documents
of similar size, largest first; each class makes up for what the ones before
it took too much or too little, so that a source ends within about one small
document of its target.

Defined cases: a null source is a source of its own; a null or blank text has
size 0, takes no part in the totals and is taken 0 times; a source without
weight is not taken; rows repeated in full are repeated alike.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.llm.scratch import written

#: Steps of the seeded hash by which a class of documents can be cut.
BINS = 1024


def count_words(text: Column) -> Column:
    """Runs of characters other than space and U+0009..U+000D; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to one row a source with ``source_size`` and ``weight``.

    The level (words a unit of weight) only rises from round to round, and a
    round reads two sums, whatever the number of sources.
    """
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        clamped = cap <= F.col("weight") * F.lit(level)
        full, weight = sources.agg(
            F.coalesce(F.sum(F.when(clamped, cap)), F.lit(0.0)), F.coalesce(F.sum(F.when(~clamped, F.col("weight"))), F.lit(0.0)),
        ).first()
        higher = (total - full) / weight if weight > 0 else level
        if higher <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)).cast("double"))
        level = higher


def _cuts(classes: pd.DataFrame) -> pd.DataFrame:
    """For one source: below which bin the documents of each size class get one more copy."""
    rest = float(classes["part"].iloc[0])
    owed, cuts = 0.0, []
    for size_class, rows in classes.sort_values(["size_class", "bin"], ascending=[False, True]).groupby("size_class", sort=False):
        wanted = owed + rest * rows["size"].sum()
        taken = rows["size"].cumsum()
        closest = int((taken - wanted).abs().values.argmin())
        some = abs(taken.iloc[closest] - wanted) < abs(wanted)
        cuts.append((size_class, int(rows["bin"].iloc[closest]) + 1 if some else 0))
        owed = wanted - (taken.iloc[closest] if some else 0.0)
    out = pd.DataFrame(cuts, columns=["size_class", "cut"])
    out.insert(0, "source", classes["source"].iloc[0])
    return out


def plan_mix(
    documents: DataFrame, weights: DataFrame, max_epochs: float = 3.0, seed: int = 17,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """The documents in ``row``, with size, source_size, target (words) and copies to take.

    ``weights`` has one row a source: ``source`` and a positive ``weight``.
    """
    sized = documents.select(
        F.struct("*").alias("row"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(BINS)).cast("int").alias("bin"),
    ).withColumn("size_class", F.when(F.col("size") > 0, F.floor(F.log2("size"))).otherwise(-1).cast("int"))
    classes = written(sized.groupBy("source", "size_class", "bin").agg(F.sum("size").alias("size")), "mix-classes")
    totals = classes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = weights.select(F.col("source").alias("named"), F.col("weight").cast("double"))
    sources = written(totals.join(named, F.col("source").eqNullSafe(F.col("named")), "left").select(
        "source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")), "mix-sources")
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = fill_targets(sources, max_epochs).withColumn("epochs", epochs).select(
        F.col("source").alias("of"), "source_size", "target", F.floor("epochs").alias("whole"),
        (F.col("epochs") - F.floor("epochs")).alias("part"))
    same = F.col("source").eqNullSafe(F.col("of"))
    cuts = (
        classes.join(targets.select("of", "part"), same).select("source", "size_class", "bin", "size", "part")
        .groupBy("source").applyInPandas(_cuts, "source string, size_class int, cut int")
        .select(F.col("source").alias("cut_source"), F.col("size_class").alias("cut_class"), "cut")
    )
    plan = written(cuts.join(targets, F.col("cut_source").eqNullSafe(F.col("of"))).drop("of"), "mix-plan")
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("size_class") == F.col("cut_class")))
        .withColumn("copies", F.when(F.col("size") > 0, F.col("whole") + (F.col("bin") < F.col("cut")).cast("long")).otherwise(F.lit(0)).cast("long"))
        .select("row", "size", "source_size", "target", "copies")
    )


def cycled_weights(documents: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0), source_col: str = "source") -> DataFrame:
    """Give the sources, by code point with null last, the weights of ``cycle`` in turn.

    Only the distinct names are ordered in one place.
    """
    from pyspark.sql import Window

    names = documents.select(F.col(source_col).alias("source")).distinct()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return names.select("source", F.get(F.array(*[F.lit(float(w)) for w in cycle]), rank % len(cycle)).alias("weight"))


def mix_sources(documents: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken; options as for ``plan_mix``."""
    plan = plan_mix(documents, weights, **options).where("copies > 0")
    return plan.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")
