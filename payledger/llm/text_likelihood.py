"""Log probability of documents under a subword model learned from a corpus.

Training counts every word of the corpus once, by class of document (its
language). A known word keeps its discounted share of the class's words; the
mass set aside by discounting goes to words as strings, whose probability is
the sum over all segmentations into pieces (``lattice``), with piece weights
fitted to the class's distinct words. A document's probability is the mean
over the classes, weighted by their size.

Scoring adds up one vector of terms a word. The terms of the most frequent
words, a bounded number, are sent to all tasks; those of the others come from
a join on the word, which has no hot keys left.

Words are runs of characters other than space and U+0009..U+000D, with A-Z in
lower case; each text has one end token besides. Defined cases: a null or blank
text is its end token alone; without training texts every probability is that
of the vocabulary's own weights; rows repeated in full get the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.llm.lattice import SMOOTHING, PieceLattice
from payledger.llm.scratch import written
from payledger.llm.words import Words, chunks, split_words, word_hashes

#: Most frequent values of the class column that get a model; the others share one more.
MAX_CLASSES = 7
#: Words whose terms are sent to all tasks, at most.
FREQUENT = 50_000
#: Taken off the count of each distinct word, for words not seen.
DISCOUNT = 0.75
#: Rounds of expectation-maximisation.
ROUNDS = 2
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_FIXED = 2


def _bytes_of(words: Words, places: np.ndarray) -> list[bytes]:
    data = words.data.translate(_LOWER)
    return [data[a:b] for a, b in zip(words.starts[places].tolist(), words.ends[places].tolist(), strict=True)]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of some texts with their count by class; words of texts not learned from count 0."""
    for batch in batches:
        texts, classes, learned = batch.column(0).to_pylist(), batch.column(1).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
        for begin, end in chunks(texts, 1 << 21):
            words = split_words(texts[begin:end])
            sizes = np.diff(words.first)
            kinds = np.repeat(classes[begin:end], sizes)
            _, places, inverse = np.unique(
                word_hashes(words, lower=True) + kinds.astype(np.uint64), return_index=True, return_inverse=True)
            counts = np.bincount(inverse, np.repeat(learned[begin:end], sizes), len(places)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_bytes_of(words, places), pa.binary()), pa.array(kinds[places], pa.int32()), pa.array(counts)],
                names=["word", "class", "n"])


def _fit_pieces(words: DataFrame, pieces: list[bytes], weights: np.ndarray, classes: int) -> np.ndarray:
    """Piece weights of each class, a row each, from its distinct words."""
    fitted = np.tile(weights, (classes, 1))
    for _ in range(ROUNDS):
        shared = words.sparkSession.sparkContext.broadcast((pieces, fitted))

        def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            lattice = PieceLattice(*shared.value)
            sums = np.zeros(shared.value[1].shape)
            for batch in batches:
                rows, kinds = np.nonzero(batch[[f"n{k}" for k in range(classes)]].to_numpy() > 0)
                strings = [b" " + bytes(w) for w in batch["word"]]
                sums += lattice.expected_counts([strings[i] for i in rows.tolist()], kinds)
            kinds, numbers = np.nonzero(sums)
            yield pd.DataFrame({"class": kinds, "piece": numbers, "n": sums[kinds, numbers]})

        expected = words.mapInPandas(expect, "class int, piece int, n double").groupBy("class", "piece").agg(F.sum("n").alias("n")).toPandas()
        fitted = np.full((classes, len(pieces)), SMOOTHING)
        fitted[expected["class"].to_numpy(), expected["piece"].to_numpy()] += expected["n"].to_numpy()
        shared.unpersist()
    return fitted


def _most_frequent(terms: DataFrame, most: int) -> DataFrame:
    """Words above a count that at most ``most`` words reach; no task sends more rows than belong to the result.

    The count is found from a histogram whose steps grow by 2%, so that it has some thousand rows at any size.
    """
    step = F.floor(F.log(F.col("total") + 1) * 50)
    steps = sorted(terms.groupBy(step.alias("step")).count().collect(), reverse=True)
    reached = np.cumsum([n for _, n in steps])
    taken = int(np.searchsorted(reached, most, side="right"))
    return terms.where(step >= steps[taken - 1][0]) if taken else terms.limit(0)


def score_texts(
    documents: DataFrame, learn_from: str, pieces: list[bytes], weights: np.ndarray,
    id_col: str = "doc_id", text_col: str = "text", class_col: str = "lang",
) -> DataFrame:
    """The documents, without their texts, in ``row``, with n_tokens, n_known, train_tokens, base_score and score (log10).

    ``learn_from`` is a boolean column; ``base_score`` is that of single words
    with one added to each count. ``pieces`` and ``weights`` are those of
    ``lattice.read_pieces``.
    """
    learned = F.coalesce(F.col(learn_from), F.lit(False))
    top = documents.where(learned & F.col(class_col).isNotNull()).groupBy(class_col).count().orderBy(F.desc("count"), class_col)
    names = [r[0] for r in top.limit(MAX_CLASSES).collect()]
    kind = F.coalesce(F.array_position(F.array(*map(F.lit, names)), F.col(class_col)), F.lit(0)) if names else F.lit(0)
    rows = documents.select(F.col(text_col).alias("text"), kind.cast("int").alias("class"), learned.alias("learned"))
    classes = len(names) + 1

    counts = [F.coalesce(F.sum(F.when(F.col("class") == k, F.col("n"))), F.lit(0)).alias(f"n{k}") for k in range(classes)]
    words = written(rows.mapInArrow(_count_words, "word binary, class int, n long").groupBy("word").agg(*counts), "corpus-words")
    texts_by_class = {r[0]: r[1] for r in rows.where("learned").groupBy("class").count().collect()}
    ends = np.array([texts_by_class.get(k, 0) for k in range(classes)], dtype=np.float64)
    total = " + ".join(f"n{k}" for k in range(classes))
    sums = words.agg(F.count(F.when(F.expr(total) > 0, 1)), *[F.sum(f"n{k}") for k in range(classes)], *[F.count(F.when(F.col(f"n{k}") > 0, 1)) for k in range(classes)]).first()
    sizes = np.array([x or 0 for x in sums[1 : classes + 1]], dtype=np.float64) + ends
    distinct = np.array(sums[classes + 1 :], dtype=np.float64)
    train_tokens, vocabulary = int(sizes.sum()), sums[0] + (1 if ends.sum() else 0)
    base_total = np.log10(train_tokens + vocabulary + 1)
    fitted = _fit_pieces(words, pieces, weights, classes)
    models = documents.sparkSession.sparkContext.broadcast((pieces, fitted))
    aside = np.where(sizes > 0, DISCOUNT * distinct / np.maximum(sizes, 1), 1.0)

    def add_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = PieceLattice(*models.value)
        for batch in batches:
            known = batch[[f"n{k}" for k in range(classes)]].to_numpy(dtype=np.float64)
            spelled = lattice.log_probabilities([b" " + bytes(w) for w in batch["word"]]) + np.log(np.maximum(aside, 1e-12))
            with np.errstate(divide="ignore"):
                seen = np.log(np.maximum(known - DISCOUNT, 0) / np.maximum(sizes, 1))
            terms = (np.logaddexp(seen, spelled) / np.log(10)).astype(np.float32)
            yield pd.DataFrame({"word": batch["word"], "total": known.sum(axis=1).astype(np.int64), "terms": list(terms)})

    terms = written(words.mapInPandas(add_terms, "word binary, total long, terms array<float>"), "word-terms")
    frequent = _most_frequent(terms, FREQUENT).toPandas()
    with np.errstate(divide="ignore"):
        end_terms = np.concatenate((
            [np.log10(ends.sum() + 1) - base_total, float(ends.sum() > 0)], np.log10(np.maximum(ends, 0.5) / np.maximum(sizes, 1))))
        shares = np.log10((ends + 1) / (ends + 1).sum())
    scored = _sum_terms(documents, terms, frequent, base_total, end_terms, id_col, text_col)
    by_class = [F.lit(float(shares[k])) + F.col("terms")[_FIXED + k] for k in range(classes)]
    best = F.greatest(*by_class, F.lit(float("-inf")))
    return scored.select(
        "row", "n_tokens", F.round(F.col("terms")[1]).cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"), F.col("terms")[0].alias("base_score"),
        (best + F.log10(sum(F.pow(F.lit(10.0), x - best) for x in by_class))).alias("score"))


def _sum_terms(
    documents: DataFrame, terms: DataFrame, frequent: pd.DataFrame, base_total: float, end_terms: np.ndarray, id_col: str, text_col: str,
) -> DataFrame:
    """The documents in ``row`` with n_tokens and the sums over their words: base score, known words, score by class.

    The first two follow from a word's count, so only the others are stored and shuffled.
    """
    width = len(end_terms)
    known_words = [bytes(w) for w in frequent["word"]]
    total = frequent["total"].to_numpy(dtype=np.float64)
    by_class = np.array(frequent["terms"].tolist(), dtype=np.float64).reshape(-1, width - _FIXED)
    known_terms = np.column_stack((np.log10(total + 1) - base_total, total > 0, by_class))
    shared = documents.sparkSession.sparkContext.broadcast((known_words, known_terms))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over the frequent words of each text, and its other words with their counts."""
        names, table = shared.value
        hashes = word_hashes(split_words([w.decode("utf-8", "surrogatepass") for w in names]))
        order = np.argsort(hashes)
        hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        table = np.vstack([table[order], np.zeros(width)])
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1).to_pylist()
            for begin, end in chunks(texts):
                words = split_words(texts[begin:end])
                sizes = np.diff(words.first)
                owner = np.repeat(np.arange(end - begin), sizes)
                found, places, inverse = np.unique(word_hashes(words, lower=True), return_index=True, return_inverse=True)
                at = np.searchsorted(hashes, found)
                often = hashes[at] == found
                weights = np.where(often[:, None], table[at], 0.0)
                sums = np.stack([np.bincount(owner, weights[inverse, i], end - begin) for i in range(width)], axis=1) + end_terms
                rare = ~often[inverse]
                pairs, times = np.unique(owner[rare] * len(found) + inverse[rare], return_counts=True)
                offsets = np.searchsorted(pairs, np.arange(end - begin + 1) * len(found)).astype(np.int32)
                names_of = np.array([b""] * len(found), dtype=object)
                names_of[~often] = _bytes_of(words, places[~often])
                others = pa.StructArray.from_arrays(
                    [pa.array(names_of[pairs % max(1, len(found))], pa.binary()), pa.array(times, pa.int32())], names=["word", "times"])
                yield pa.RecordBatch.from_arrays([
                    keys.slice(begin, end - begin), pa.array(sizes + 1, pa.int64()),
                    pa.ListArray.from_arrays(np.arange(0, sums.size + 1, width, dtype=np.int32), sums.ravel()),
                    pa.ListArray.from_arrays(offsets, others)], names=["key", "n_tokens", "sums", "others"])

    key = F.xxhash64(id_col, text_col)
    parts = written(
        documents.select(key.alias("key"), F.col(text_col).alias("text"))
        .mapInArrow(split, "key long, n_tokens long, sums array<double>, others array<struct<word: binary, times: int>>"),
        "text-terms").dropDuplicates(["key"])
    of_word = [
        F.log10(F.col("total") + 1) - F.lit(float(base_total)), (F.col("total") > 0).cast("double"),
        *[F.col("terms")[k].cast("double") for k in range(width - _FIXED)]]
    rest = (
        parts.select("key", F.explode("others").alias("other")).select("key", "other.*").join(terms, "word")
        .groupBy("key").agg(F.array(*[F.sum(x * F.col("times")) for x in of_word]).alias("rest"))
    )
    full = F.when(F.col("rest").isNull(), F.col("sums")).otherwise(F.zip_with("sums", "rest", lambda a, b: a + b))
    sums = parts.select("key", "n_tokens", "sums").join(rest, "key", "left").select("key", "n_tokens", full.alias("terms"))
    columns = [c for c in documents.columns if c != text_col]
    return documents.select(F.struct(*columns).alias("row"), key.alias("key")).join(sums, "key").drop("key")
