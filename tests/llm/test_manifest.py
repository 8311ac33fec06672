"""The manifest against a tree built by hand. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from payledger.llm.manifest import RUN, check_received

SCHEMA = "doc_id long, source string, text string, received string, row string, place long, size long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*fields):
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(leaves):
    """Root and, for each leaf, the siblings before and after its node at each level."""
    paths, owners, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        runs = range(0, len(level), RUN)
        for start in runs:
            for i in range(start, min(start + RUN, len(level))):
                for leaf in owners[i]:
                    paths[leaf].append((level[start:i], level[i + 1 : start + RUN]))
        owners = [sum(owners[s : s + RUN], []) for s in runs]
        level = [digest(*level[s : s + RUN]) for s in runs]
    return level[0], paths


def expected(rows):
    groups = defaultdict(dict)
    for doc_id, source, text, *_ in rows:
        if doc_id is not None:
            leaf = leaf_of(doc_id, text)
            groups[source][doc_id] = min(leaf, groups[source].get(doc_id, leaf))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([groups[s][i] for i in sorted(groups[s])]) for s in order}
    root, tops = tree([trees[s][0] for s in order]) if order else (None, [])
    found = []
    for doc_id, source, text, received, *_ in rows:
        leaf = leaf_of(doc_id, text)
        if doc_id is None:
            found.append((None, leaf, None, None, None, None, False))
            continue
        path = trees[source][1][sorted(groups[source]).index(doc_id)] + tops[order.index(source)]
        node = leaf_of(doc_id, received)
        for before, after in path:
            node = digest(*before, node, *after)
        found.append((doc_id, leaf, trees[source][0], root, digest(*(x for b, a in path for x in b + a)), node, node == root))
    return found


def result(spark, rows):
    checked = check_received(spark.createDataFrame(rows, SCHEMA), ["doc_id", "text"], ["doc_id", "received"])
    return sorted(map(tuple, checked.collect()), key=str)


def test_places_and_proofs_match_a_tree_built_by_hand(spark):
    rng = random.Random(5)
    ids = [*range(-3, 260), *(rng.randrange(-(1 << 62), 1 << 62) for _ in range(40)), (1 << 63) - 1, -(1 << 63)]
    rows = [(i, "a", f"t{i}", f"t{i}" if i % 3 else "changed") for i in ids]
    rows += [(i, rng.choice([None, "", "ä", "z"]), None, None) for i in range(25)] + [(7, "alone", "x" * 70_000, "x")]
    rows = [(*r, "clash", 1, 2) for r in rows]
    assert result(spark, rows) == sorted(expected(rows), key=str)


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a", "x", "x"), (1, "a", "x", "x"), (1, "a", "y", "y"), (None, "a", "x", "x"), (2, None, "", ""), (None, None, None, None)]
    rows = [(*r, None, None, None) for r in rows]
    found = result(spark, rows)
    assert found == sorted(expected(rows), key=str)
    assert sum(r[-1] for r in found) in (2, 3)


@pytest.mark.parametrize("rows", [[], [(5, "only", "one", "one", None, None, None)]])
def test_no_row_and_one_row(spark, rows):
    assert result(spark, rows) == expected(rows)
