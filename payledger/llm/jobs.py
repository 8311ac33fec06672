"""Jobs over a folder of corpus tables: documents, pages and embeddings.

Each takes (spark, folder) and returns one row for every row of its table.
Vocabulary files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm import (
    byte_pairs, exact_copies, language, lattice, near_copies, near_vectors, page_text, personal_data, repeated_lines,
    repeated_passages, source_mix, text_likelihood,
)
from payledger.plans.tables import table


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(divisor: int) -> Column:
    """One of ``divisor`` folds of the documents, by their ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % divisor


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the copy that stays, and the number of texts equal but for white space."""
    return exact_copies.copy_groups(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; one fold in four is never learned from."""
    documents = table(spark, data_dir, "documents").withColumn("held_out", _fold(4) == 2)
    model = language.fit_language_model(documents.where("not held_out"))
    return language.identify_languages(documents.select("doc_id", "text", "held_out"), model).select(
        "row.doc_id", "row.held_out", "lang_pred", "score")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each document when sources are mixed by weights of 5, 2 and 1 in turn, up to three epochs."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", "source")
    plan = source_mix.plan_mix(documents, source_mix.cycled_weights(documents))
    return plan.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text they decode to."""
    ranks = byte_pairs.read_ranks(_vocabulary("byte_bpe_50k.tiktoken"))
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = byte_pairs.encode_texts(documents, ranks).select("doc_id", "token_ids")
    joined = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return byte_pairs.decode_ids(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = page_text.extract_main_text(table(spark, data_dir, "pages").select("page_id", "url", "html"), out_col="main_text")
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near copies of each document, named by its smallest id."""
    return near_copies.near_copy_classes(table(spark, data_dir, "documents"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document; one fold in seven is never learned from."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", "lang", (_fold(7) == 2).alias("held_out"))
    pieces, weights = lattice.read_pieces(_vocabulary("piece_bpe_32k.model"))
    scored = text_likelihood.score_texts(documents.withColumn("learned", ~F.col("held_out")), "learned", pieces, weights)
    return scored.select("row.doc_id", "row.held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document loses to passages of 35 words found elsewhere, and the digest of those left."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    cut = repeated_passages.drop_repeated_passages(documents)
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_line_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that each document loses to runs of three lines found earlier, and the digest of the text left."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    cut = repeated_lines.drop_repeated_lines(documents)
    return cut.select("doc_id", "n_lines", "n_lines_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of each vector among those of its label with a cosine of at least 0.93."""
    return near_vectors.near_vectors(table(spark, data_dir, "embeddings"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: strict spans by kind and their digest, and all spans as kind:start:end."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    kinds = F.array(*map(F.lit, personal_data.KINDS))

    def listed(spans: Column) -> Column:
        named = F.transform(F.array_sort(spans), lambda x: F.concat_ws(":", kinds[x["kind"]], x["start"], x["end"]))
        return F.array_join(named, ",")

    counts = [
        F.size(F.filter("strict", lambda x: x["kind"] == i)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(listed(F.col("strict")), 256).alias("base_sha256"), listed(F.concat("strict", "added")).alias("spans"))
