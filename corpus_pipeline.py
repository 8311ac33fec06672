"""From raw documents to a tokenised training mix, stage by stage.

Each stage takes (spark, docs, tables folder) and returns the documents it
keeps with the columns it was given; the last one adds their token ids.
``run`` writes every stage's result and reads it back for the next one.

A document is rejected by the language stage if it has no language: a null
text or one without a letter. Mixing repeats documents, so an id may occur up
to three times from there on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm.byte_pairs import encode_texts, read_ranks
from payledger.llm.exact_copies import drop_copies
from payledger.llm.language import UNKNOWN, fit_language_model, identify_languages
from payledger.llm.near_copies import drop_near_copies
from payledger.llm.scratch import written
from payledger.llm.source_mix import cycled_weights, mix_sources
from payledger.plans.tables import table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with an identified language; a missing language label is filled in."""
    found = identify_languages(docs, fit_language_model(docs)).where(F.col("lang_pred") != UNKNOWN)
    return found.select(F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred")).alias("row")).select("row.*")


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of the documents whose texts differ in white space alone."""
    return drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return drop_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or sampled so that sources share the words by weight."""
    return mix_sources(docs, cycled_weights(docs))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return encode_texts(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", keep_one_exact_copy),
    ("near copies", keep_one_near_copy),
    ("source mix", mix_to_weights),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
