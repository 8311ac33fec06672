"""Near copies, near vectors, components and source mixing. All rows are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from payledger.llm.components import connected_components
from payledger.llm.near_copies import LEAST_IDF, drop_near_copies, near_copy_classes
from payledger.llm.near_vectors import near_vectors
from payledger.llm.source_mix import cycled_weights, mix_sources, plan_mix


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (200, 200), (101, 100)] + [(500, 500 + i) for i in range(50)]
    out = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert out == {i: 1 for i in range(1, 41)} | {100: 100, 101: 100, 200: 200} | {500 + i: 500 for i in range(50)}


def test_near_copies(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    originals = [[word() for _ in range(200)] for _ in range(12)]
    rows, groups = [], {}
    for g, words in enumerate(originals):
        for copy in range(6):
            text = list(words)
            for place in rng.sample(range(200), copy % 3):
                text[place] = word()
            groups[len(rows)] = g
            rows.append((len(rows), " ".join(text)))
    alone = [(1000, None), (1001, ""), (1002, "one two"), (1003, " ".join(word() for _ in range(300))), (1004, "six"), (1005, None), (1006, ""), (1007, " \n"), (1008, " \n")]
    documents = spark.createDataFrame(rows + alone, "doc_id long, text string")
    out = {r.doc_id: r for r in near_copy_classes(documents).collect()}
    assert {i: out[i].class_id for i in groups} == {i: g * 6 for i, g in groups.items()}
    assert all(out[i].class_id == i and out[i].kept for i, _ in alone)
    assert drop_near_copies(documents).count() == len(originals) + len(alone)
    assert near_copy_classes(documents.where("false")).count() == 0


def test_near_copies_match_brute_force(spark):
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(7))
    passage, texts = [word() for _ in range(40)], []
    for family in range(120):
        original = [word() for _ in range(rng.randrange(80, 400))]
        for copy in range(3):
            text = list(original)
            for place in rng.sample(range(len(text)), rng.randrange(len(text) // 40 + 2)):
                text[place] = word()
            texts.append(text + passage * (family % 4 == 0))
    shingles = [Counter(zip(*(t[i:] for i in range(5)), strict=False)) for t in texts]
    documents = spark.createDataFrame([(i, " ".join(t), 1, 2, 3) for i, t in enumerate(texts)], "doc_id long, text string, gone int, row int, place int")
    out = {r.doc_id: r.class_id for r in near_copy_classes(documents).collect()}
    texts_with, rows = Counter(x for s in shingles for x in s), len(texts) + 1
    idf = {x: LEAST_IDF + (1 - LEAST_IDF) * math.log(rows / (n + 1)) / math.log(rows) for x, n in texts_with.items()}
    alike = lambda a, b, weight: sum(n * weight(x) for x, n in (a & b).items()) / sum(n * weight(x) for x, n in (a | b).items())
    plain, weighted = [], []
    for i in range(len(texts)):
        assert all(out[i] != out[j] for j in range(i) if i // 3 != j // 3)
        for j in range(i // 3 * 3, i):
            plain += [out[i] == out[j]] * (alike(shingles[i], shingles[j], lambda _: 1) >= 0.8)
            weighted += [out[i] == out[j]] * (alike(shingles[i], shingles[j], idf.get) >= 0.8)
    assert len(plain) > 80 and sum(plain) >= 0.9 * len(plain)
    assert len(weighted) > 80 and sum(weighted) >= 0.98 * len(weighted)
    left = drop_near_copies(documents)
    assert left.columns == documents.columns and left.count() == len(set(out.values()))


def test_dropping_near_copies_spares_other_texts_of_the_same_id(spark):
    text, other = " ".join(f"w{i}" for i in range(200)), " ".join(f"v{i}" for i in range(200))
    third = " ".join(f"u{i}" for i in range(200))
    rows = [(1, text), (2, text + " end"), (2, other), (None, text + " more"), (None, third), (None, third + " end"), (7, other[::-1]), (7, other[::-1] + " end")]
    left = [tuple(r) for r in drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert len(left) == 4 and {(1, text), (2, other)} < set(left)
    assert sorted(str(r[0]) for r in left) == ["1", "2", "7", "None"]


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 16))
    vectors = [(centres[i % 40] + rng.normal(size=16) * 0.05).tolist() for i in range(400)] + [[1.0] * 16] * 3
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, vectors[0], None), (905, [1.0, 2.0], 1)]
    out = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    units = np.array(vectors, dtype=np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.arange(len(vectors)) % 2
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    found = np.array([out[i].n_links for i in range(len(vectors))])
    assert (found <= linked.sum(axis=1)).all() and found.sum() >= 0.97 * linked.sum()
    assert all((out[i].n_links, out[i].component_id, out[i].kept) == (0, i, True) for i, _, _ in odd)


def test_mix_reaches_its_targets(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randrange(1, 400), source) for i, source in enumerate("aaaaaabbbcccd" * 60)] + [(9000, None, "a"), (9001, " ", None), (9002, "x y", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = plan_mix(documents, cycled_weights(documents)).collect()
    size, taken, target = {}, {}, {}
    for r in plan:
        source = r.row.source
        size[source], target[source] = r.source_size, r.target
        taken[source] = taken.get(source, 0) + r.size * r.copies
        assert r.copies <= 3
    total = sum(size.values())
    assert len(plan) == len(rows) and abs(sum(target.values()) - total) < 1
    assert all(t <= 3 * size[s] + 1e-6 for s, t in target.items())
    assert all(abs(taken[s] - t) <= max(4, 0.01 * t) for s, t in target.items())
    mixed = mix_sources(documents, cycled_weights(documents))
    assert mixed.columns == documents.columns and mixed.count() == sum(r.copies for r in plan)
    assert mix_sources(documents.where("false"), cycled_weights(documents.where("false"))).count() == 0
