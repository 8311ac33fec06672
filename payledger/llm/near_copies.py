"""Near copies: texts whose weighted Jaccard similarity reaches a threshold.

A text is a set of five-word shingles weighted by TF-IDF. Improved consistent
weighted sampling draws a fixed number of shingles from it so that two texts
agree in a sample as often as their weighted Jaccard similarity; texts that
agree in all samples of a band are candidates.

Candidates form groups, and links are verified within a group on the full
weights. First each text is compared with the group's hub, the text that most
others met in the bands; copies of one original link there. Only a text that
the hub doesn't explain is compared with all others of the group, block by
block, so that no task holds a group and no pair is left out. Tasks return one
link a text, never the pairs. Equal texts are one text until the end.

Document frequencies are counted in ``TERMS`` hashed counters over the whole
corpus, less what other shingles add to a counter on average, so that weights
hardly depend on the corpus's size. Inverse frequencies run from ``LEAST_IDF``
to 1: a passage known to many texts counts less, and yet copies in a large
group stay similar.

Defined cases: words are compared in lower case (A-Z); a text of one to four
words is a single shingle; null and blank texts are never near copies; rows
repeated in full are equal texts and stay or go together; a null id never
names a class that has another id. Documents may share an id: of a class one
document is kept, the first by id and then by a hash of id and text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.llm.components import connected_components
from payledger.llm.exact_copies import is_set, packed_bits
from payledger.llm.scratch import discard, small_batches, written
from payledger.llm.words import chunks, mix, portions, split_words, window_hashes, word_hashes

SHINGLE = 5
#: Samples drawn from a text, those of a band, and how often all samples are shared out among bands anew.
#: Texts of similarity 0.8 meet in one of the 36 bands 997 times in 1000; those that share a passage and no
#: more (0.05) once in 35 million times, so that candidates don't outgrow the corpus.
SAMPLES, IN_BAND, SHARINGS = 84, 7, 3
BANDS = SHARINGS * SAMPLES // IN_BAND
TERMS = 1 << 20
LEAST_IDF = 0.8
#: Texts compared with others at once, and those that they are compared with.
ASKING, ASKED = 128, 512
#: Bits of the filters that keep rows without a match out of a shuffle: a few for each match, up to 16 MiB. Fuller filters let more rows through.
BITS_PER_KEY, MAX_BITS = 32, 1 << 27
#: Characters of text whose shingles are held at once; one longer text makes a chunk of its own.
AT_ONCE = 1 << 18
_COUNTERS = 4096
_DRAWS = 1 << 16
_SHARES = np.stack([np.random.Generator(np.random.PCG64(5 + i)).permutation(SAMPLES) for i in range(SHARINGS)])


def _shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts in a row, their counts, and where each text's begin (one more for the end)."""
    words = split_words(texts)
    hashes, sizes = word_hashes(words, lower=True), np.diff(words.first)
    owner = np.repeat(np.arange(len(texts)), sizes)
    starts = np.arange(len(hashes))
    full = starts[starts + SHINGLE <= np.repeat(words.first[1:], sizes)]
    found, owners = [window_hashes(hashes, full, SHINGLE)], [owner[full]]
    for size in range(1, SHINGLE):
        short = np.flatnonzero(sizes == size)
        found.append(window_hashes(hashes, words.first[short], size))
        owners.append(short)
    values, owner = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    places = np.flatnonzero(new)
    counts = np.diff(np.append(places, len(values)))
    return values[places], counts, np.searchsorted(owner[places], np.arange(len(texts) + 1))


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(TERMS)).astype(np.int64)


def _inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """A weight for each hashed counter, from all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters, rows = np.zeros(TERMS, dtype=np.int64), 0
        for batch in portions(batches):
            values = batch.column(0).to_pylist()
            rows += len(values)
            for begin, end in chunks(values, AT_ONCE):
                np.add.at(counters, _slot(_shingles(values[begin:end])[0]), 1)
        parts = counters.astype(np.int32).reshape(-1, _COUNTERS)
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts]), pa.array([rows] * len(parts), pa.int64())],
                names=["part", "counters", "rows"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(x, dtype=np.int32) for x in rows["counters"]], axis=0, dtype=np.int64)
        return pd.DataFrame({"part": rows["part"].iloc[:1], "counters": [total.tobytes()], "rows": [rows["rows"].sum()]})

    kind = "part int, counters binary, rows long"
    parts = texts.select("text").mapInArrow(count, kind).groupBy("part").applyInPandas(add, kind).toPandas().sort_values("part")
    if parts.empty:
        return np.ones(TERMS, dtype=np.float32)
    frequency = np.frombuffer(b"".join(parts["counters"]), dtype=np.int64)
    frequency = np.where(frequency > 0, np.maximum(frequency - frequency.mean(), 1), 0)
    rows = int(parts["rows"].iloc[0])
    rarity = np.log((rows + 1) / np.minimum(frequency + 1, rows + 1)) / np.log(rows + 1)
    return (LEAST_IDF + (1 - LEAST_IDF) * rarity).astype(np.float32)


def _draw(shingles: np.ndarray, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of ``BANDS`` keys for each text that has shingles: consistent weighted samples, joined by band."""
    random = np.random.Generator(np.random.PCG64(11))
    rate, scale = random.gamma(2, 1, _DRAWS).astype(np.float32), np.log(random.gamma(2, 1, _DRAWS)).astype(np.float32)
    shift, seeds = random.random(_DRAWS, dtype=np.float32), random.integers(1, 1 << 62, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    logs, begins = np.log(weights.astype(np.float32)), first[:-1]
    sizes = np.diff(first)
    samples = np.zeros((SAMPLES, len(begins)), dtype=np.uint64)
    for i, seed in enumerate(seeds):
        at = ((shingles * seed) >> np.uint64(48)).astype(np.int64)
        r, b = rate[at], shift[at]
        step = np.floor(logs / r + b)
        value = scale[at] - r * (step - b + 1)
        best = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, begins), sizes))
        names = mix(shingles[best] + step[best].astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        owners = np.searchsorted(first, best, side="right") - 1
        samples[i] = np.minimum.reduceat(names, np.searchsorted(owners, np.arange(len(begins))))
    banded = samples[_SHARES.ravel()].reshape(BANDS, IN_BAND, -1)
    keys = np.arange(BANDS, dtype=np.uint64)[:, None] + np.zeros(len(begins), dtype=np.uint64)
    for place in range(IN_BAND):
        keys = mix(keys * np.uint64(31) + banded[:, place])
    return np.ascontiguousarray(keys.T)


def _similar(rows: pd.DataFrame, asking: np.ndarray, threshold: float) -> np.ndarray:
    """For each text the smallest label that it reaches through links of the asking texts."""
    terms = [np.frombuffer(x, dtype=np.uint32) for x in rows["terms"]]
    weights = [np.frombuffer(x, dtype=np.float32) for x in rows["weights"]]
    owner = np.repeat(np.arange(len(rows)), [len(x) for x in terms])
    weight = np.concatenate(weights).astype(np.float64)
    total = np.bincount(owner, weight, len(rows))
    vocabulary, number = np.unique(np.concatenate(terms), return_inverse=True)
    order = np.argsort(number, kind="stable")
    begins = np.searchsorted(number[order], np.arange(len(vocabulary) + 1))
    edges = np.concatenate(([0], np.cumsum([len(x) for x in terms])))
    labels = rows["label"].to_numpy().copy()
    for text in np.flatnonzero(asking):
        own = number[edges[text] : edges[text + 1]]
        counts = begins[own + 1] - begins[own]
        offsets = np.cumsum(counts) - counts
        met = order[np.repeat(begins[own] - offsets, counts) + np.arange(counts.sum())]
        shared = np.bincount(owner[met], np.minimum(weight[met], np.repeat(weight[edges[text] : edges[text + 1]], counts)), len(rows))
        linked = labels[shared >= threshold * (total[text] + total - shared) - 1e-9]
        labels[np.isin(labels, linked)] = linked.min()
    return labels


def _matched(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """An inner join by ``key`` that shuffles few rows without a match; ``keys`` is a written table."""
    bits = min(MAX_BITS, max(1 << 12, 1 << (keys.count() * BITS_PER_KEY).bit_length()))
    slot = F.pmod(F.col(key), F.lit(bits))
    return rows.where(is_set(slot, packed_bits(keys.select(slot.alias("slot")), bits).scalar())).join(keys, key)


def near_copy_classes(documents: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document: ``id_col``, class_id (the smallest id among its near copies and itself) and kept (it stands for the class)."""
    return _placed_classes(documents, threshold, id_col, text_col).select(F.col("id").alias(id_col), "class_id", "kept")


def _placed_classes(documents: DataFrame, threshold: float, id_col: str, text_col: str) -> DataFrame:
    """For each document: id, place (the hash of its id and text), class_id and kept."""
    small_batches(documents.sparkSession)
    place = F.xxhash64(id_col, text_col)
    has_words = F.coalesce(F.col(text_col), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    texts = documents.select(
        F.col(id_col).alias("id"), F.when(has_words, F.xxhash64(text_col)).otherwise(place).alias("node"), place.alias("place"), F.col(text_col).alias("text"))
    idf = documents.sparkSession.sparkContext.broadcast(_inverse_frequencies(texts))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            values = batch.column(2).to_pylist()
            for begin, end in chunks(values, AT_ONCE):
                shingles, counts, first = _shingles(values[begin:end])
                full = np.flatnonzero(np.diff(first))
                keys = _draw(shingles, counts * idf.value[_slot(shingles)], np.append(first[full], first[-1])) if len(full) else np.zeros((0, BANDS), np.uint64)
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel().view(np.int64))
                taken = pa.array(full + begin)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(taken), batch.column(1).take(taken), lists], names=["node", "place", "bands"])

    signed = written(texts.select("node", "place", "text").mapInArrow(sign, "node long, place long, bands array<long>"), "text-samples")
    distinct = written(signed.groupBy("node").agg(F.min("place").alias("place"), F.first("bands").alias("bands")), "distinct-texts")
    discard(signed)
    met = distinct.select("node", F.explode("bands").alias("band"))
    buckets = written(met.groupBy("band").agg(F.count("*").alias("n"), F.min("node").alias("lead")).where("n > 1"), "shared-bands")
    shared = written(_matched(met, buckets, "band").select("node", "lead", "n"), "candidates")
    groups = connected_components(shared.select(F.col("node").alias("a"), F.col("lead").alias("b"))).withColumnRenamed("component", "group")
    members = written(
        groups.join(shared.groupBy("node").agg(F.sum("n").alias("met")), "node")
        .join(distinct.select("node", "place"), "node").select("group", "met", "place"), "group-members")
    discard(distinct, buckets, shared)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            values = batch.column(3).to_pylist()
            for begin, end in chunks(values, AT_ONCE):
                shingles, counts, first = _shingles(values[begin:end])
                terms, weights = (shingles >> np.uint64(32)).astype(np.uint32), (counts * idf.value[_slot(shingles)]).astype(np.float32)
                cut = list(zip(first[:-1].tolist(), first[1:].tolist(), strict=True))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(begin, end - begin) for i in range(3)),
                     *(pa.array([x[a:b].tobytes() for a, b in cut], pa.binary()) for x in (terms, weights))],
                    names=["group", "met", "node", "terms", "weights"])

    weighed = written(
        _matched(texts.select("place", "node", "text"), members, "place").select("group", "met", "node", "text")
        .mapInArrow(weigh, "group long, met long, node long, terms binary, weights binary").dropDuplicates(["node"]), "group-texts")
    links = _verified_links(weighed, threshold)
    classes = written(connected_components(links), "text-classes")
    discard(members, weighed, links)
    placed = written(
        texts.select("id", "place", "node").join(classes, "node", "left")
        .select("id", "place", F.coalesce("component", "node").alias("component"), F.col("component").isNull().alias("alone")),
        "document-classes")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "place")).alias("first")
    named = written(placed.groupBy("component", "alone").agg(first), "class-names")
    return placed.join(named, ["component", "alone"]).select(
        "id", "place", F.col("first.id").alias("class_id"), (F.col("place") == F.col("first.place")).alias("kept"))


def _verified_links(weighed: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that join all texts connected by similarities of at least ``threshold``."""
    hubs = written(weighed.groupBy("group").agg(F.max(F.struct("met", "node"))["node"].alias("hub")), "group-hubs")
    originals = written(
        weighed.join(hubs, F.col("node") == F.col("hub")).select(
            hubs["group"].alias("of"), "hub", F.col("terms").alias("hub_terms"), F.col("weights").alias("hub_weights")), "hub-texts")

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = []
            for a, b, c, d in zip(batch["terms"], batch["weights"], batch["hub_terms"], batch["hub_weights"], strict=True):
                pair = pd.DataFrame({"terms": [a, c], "weights": [b, d], "label": [1, 0]})
                linked.append(_similar(pair, np.array([True, False]), threshold)[0] == 0)
            yield pd.DataFrame({"group": batch["group"], "node": batch["node"], "hub": batch["hub"], "linked": linked})

    explained = written(
        weighed.join(originals, F.col("group") == F.col("of")).select("group", "node", "hub", "terms", "weights", "hub_terms", "hub_weights")
        .mapInPandas(explain, "group long, node long, hub long, linked boolean"), "hub-links")
    open_groups = written(
        explained.groupBy("group").agg(F.count("*").alias("n"), F.count(F.when(~F.col("linked"), 1)).alias("open")).where("open > 0 and n > 2")
        .select(F.col("group").alias("of"), F.ceil(F.col("open") / F.lit(ASKING)).cast("int").alias("askings"),
                F.ceil(F.col("n") / F.lit(ASKED)).cast("int").alias("askeds")), "open-groups")
    open_texts = (
        explained.join(open_groups, F.col("group") == F.col("of"))
        .select("node", "askings", "askeds", "linked", F.when(F.col("linked"), F.col("hub")).otherwise(F.col("node")).alias("label"))
        .join(weighed, "node")
    )
    asked = open_texts.withColumn("asked", F.pmod(F.xxhash64("node"), F.col("askeds")).cast("int")).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("askings") - 1)).alias("asking"), F.lit(False).alias("asks"))
    asking = open_texts.where("not linked").withColumn("asking", F.pmod(F.xxhash64("node"), F.col("askings")).cast("int")).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("askeds") - 1)).alias("asked"), F.lit(True).alias("asks"))
    columns = ["group", "asking", "asked", "asks", "node", "label", "terms", "weights"]

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        joined = _similar(rows, rows["asks"].to_numpy(), threshold)
        return pd.DataFrame({"a": rows["node"], "b": joined})[joined != rows["label"].to_numpy()]

    rest = asked.select(columns).unionByName(asking.select(columns)).groupBy("group", "asking", "asked").applyInPandas(compare, "a long, b long")
    links = written(explained.where("linked").select(F.col("node").alias("a"), F.col("hub").alias("b")).unionByName(rest), "text-links")
    discard(hubs, originals, explained, open_groups)
    return links


def drop_near_copies(documents: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each class of near copies: that with the smallest id. All columns stay, whatever their names."""
    gone = _placed_classes(documents, threshold, id_col, text_col).where("not kept").select("place")
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64(id_col, text_col).alias("place"))
    return rows.join(gone, "place", "left_anti").select("row.*")
