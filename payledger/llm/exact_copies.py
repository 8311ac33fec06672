"""Exact copies: documents whose texts differ in white space alone.

Two passes over a table of digests. The first counts hits on the bits of a
Bloom filter; a bit hit twice may belong to a repeated digest. The second
tests each digest: where one of its bits was hit once, the document is unique
and passes straight through. Only the others are shuffled and grouped.

The filter has a bounded size (``MAX_FILTER_BITS``). For far more documents it
lets more unique digests through to the grouping, which changes the cost and
never the result.

Defined cases: a null text counts as an empty one, and empty texts are copies
of each other; a null id ranks after all others; rows repeated in full share
one verdict in ``copy_groups``, and ``drop_copies`` keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.llm.scratch import written

#: 16 MiB, sent to every executor.
MAX_FILTER_BITS = 1 << 27
#: Filter bits a document; with two bits hit by each, about 1% of the unique documents are shuffled needlessly.
BITS_PER_DOCUMENT = 16
_WORDS_PER_BLOCK = 4096


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text without white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)


def _slots(digest: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(seed)), F.lit(bits)) for seed in (1, 2)]


def _filter_bits(rows: int) -> int:
    return min(MAX_FILTER_BITS, max(1 << 12, 1 << (rows * BITS_PER_DOCUMENT).bit_length()))


def packed_bits(slots: DataFrame, bits: int) -> DataFrame:
    """One row with one array of 64-bit words, in which the bits numbered by ``slot`` are set."""
    hit = slots.select(F.expr("slot div 64").alias("word"), F.expr("shiftleft(1L, cast(slot % 64 as int))").alias("value"))
    empty = slots.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("value"))
    blocks = (
        empty.unionByName(hit).groupBy("word").agg(F.bit_or("value").alias("value"))
        .groupBy(F.expr(f"word div {_WORDS_PER_BLOCK}").alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("word", "value")))["value"].alias("values"))
    )
    return blocks.agg(F.flatten(F.sort_array(F.collect_list(F.struct("block", "values")))["values"]).alias("filter"))


def repeated_bits(digests: DataFrame, bits: int) -> DataFrame:
    """The filter's bits hit more than once, packed."""
    hits = digests.select(F.explode(F.array(*_slots(F.col("digest"), bits))).alias("slot"))
    return packed_bits(hits.groupBy("slot").count().where("count > 1"), bits)


def is_set(slot: Column, bit_filter: Column) -> Column:
    """Whether the packed bit of that number is set."""
    return F.bit_get(F.get(bit_filter, (slot / 64).cast("int")), (slot % 64).cast("int")) == 1


def _may_repeat(digest: Column, bit_filter: Column, bits: int) -> Column:
    """False only for digests that occur once."""
    first, second = (is_set(slot, bit_filter) for slot in _slots(digest, bits))
    return first & second


def _keepers(suspects: DataFrame) -> DataFrame:
    """For each digest the row that stays: most code points, then the smallest id."""
    order = F.struct((-F.col("n_points")).alias("n"), F.col("id").isNull().alias("no_id"), F.col("id"))
    groups = suspects.groupBy("digest").agg(F.min(order)["id"].alias("keep_id"), F.count("*").alias("group_size"))
    return written(groups, "copy-groups")


def copy_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row for each document: ``id_col``, keep_id, group_size, kept, text_sha256."""
    digests = written(
        documents.select(
            F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"),
            F.coalesce(F.length(text_col), F.lit(0)).alias("n_points"),
        ),
        "text-digests",
    )
    bits = _filter_bits(digests.count())
    tested = digests.withColumn("again", _may_repeat(F.col("digest"), repeated_bits(digests, bits).scalar(), bits))
    suspects = tested.where("again")
    once = tested.where("not again").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    grouped = suspects.join(_keepers(suspects), "digest").select("id", "keep_id", "group_size", "digest")
    return once.unionByName(grouped).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their exact copies; all columns stay as they are.

    Texts of documents that the filter proves unique are not shuffled.
    """
    rows = documents.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"),
        F.coalesce(F.length(text_col), F.lit(0)).alias("n_points"))
    digests = written(rows.select("id", "digest", "n_points"), "text-digests")
    bits = _filter_bits(digests.count())
    bit_filter = repeated_bits(digests, bits).scalar()
    again = _may_repeat(F.col("digest"), bit_filter, bits)
    keepers = _keepers(digests.where(again)).select(F.col("digest").alias("keep_digest"), "keep_id")
    stay = rows.where(again).join(
        keepers, (F.col("digest") == F.col("keep_digest")) & F.col("id").eqNullSafe(F.col("keep_id")), "left_semi",
    ).dropDuplicates(["digest"])
    return rows.where(~again).select("row").unionByName(stay.select("row")).select("row.*")
