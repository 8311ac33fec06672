"""Exact copies, repeated lines and repeated passages against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from payledger.llm import repeated_passages
from payledger.llm.exact_copies import copy_groups, drop_copies
from payledger.llm.repeated_lines import drop_repeated_lines
from payledger.llm.repeated_passages import drop_repeated_passages, part_lengths

SPACES = r"[\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def odd_texts(spark):
    rows = [
        (1, "a b c"), (2, "ab  c"), (3, "abc"), (4, None), (5, ""), (6, " \t\n"), (7, "only"), (7, "only"),
        (None, "abc "), (9, "x y"), (10, "xy"), (11, "long " * 60_000), (12, "Ã©"),
    ]
    return spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, digest string")


def test_copy_groups_match_grouping_by_hand(odd_texts):
    groups = defaultdict(list)
    for row in odd_texts.collect():
        groups[hashlib.sha256(re.sub(SPACES, "", row.text or "").encode()).hexdigest()].append(row)
    expected = Counter()
    for digest, rows in groups.items():
        keep = min(rows, key=lambda r: (-len(r.text or ""), r.doc_id is None, r.doc_id or 0)).doc_id
        expected.update((r.doc_id, keep, len(rows), r.doc_id == keep, digest) for r in rows)
    assert Counter(map(tuple, copy_groups(odd_texts).collect())) == expected
    left = drop_copies(odd_texts)
    assert left.columns == odd_texts.columns and left.count() == len(groups)


def test_empty_tables(odd_texts):
    none = odd_texts.where("false")
    for run in (copy_groups, drop_copies, drop_repeated_lines, drop_repeated_passages):
        assert run(none).count() == 0


def test_repeated_lines(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb \nc\ny"), (3, "a\nb"), (4, None), (5, "q\nq\nq\nq\nq"), (6, "\n\n\n\n"), (7, "\n\n\n")]
    out = {r.doc_id: (r.text, r.n_lines, r.n_lines_removed) for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {1: ("a\nb\nc\nd", 4, 0), 2: ("x\ny", 5, 3), 3: ("a\nb", 2, 0), 4: (None, 0, 0), 5: ("q", 5, 4),
                   6: ("\n\n\n\n", 5, 0), 7: ("\n\n\n", 4, 0)}


def test_repeated_lines_replace_columns_of_the_same_names(spark):
    documents = spark.createDataFrame([(1, "a\nb\nc", "x", 7), (2, "a\nb\nc\n" + "d" * 100_000, "y", 8)], "doc_id long, text string, N_lines string, starts int")
    out = {r.doc_id: r for r in drop_repeated_lines(documents).collect()}
    assert (out[2].text, out[2].n_lines, out[2].n_lines_removed, out[2].starts) == ("d" * 100_000, 4, 3, 8)


@pytest.mark.parametrize("window, range_bytes", [(5, 1 << 26), (35, 1 << 26), (35, 2000)])
def test_passages_match_brute_force(spark, monkeypatch, window, range_bytes):
    import random

    monkeypatch.setattr(repeated_passages, "RANGE_BYTES", range_bytes)

    rng = random.Random(3)
    shared = [" ".join(rng.choice("abcdefgh") for _ in range(n)) for n in (window - 1, window, window + 7, 3 * window)]
    texts = [None, "", "one", "z " * 200] + [
        "  ".join([str(rng.random()), rng.choice(shared), str(i), rng.choice(shared)]) + "\n" for i in range(40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = {i: [w for w in re.split(SPACES, t or "") if w] for i, t in enumerate(texts)}
    seen = Counter(tuple(w[i : i + window]) for w in words.values() for i in range(len(w) - window + 1))
    out = {r.row.doc_id: r for r in drop_repeated_passages(rows, window).collect()}
    assert len(out) == len(texts)
    for i, found in words.items():
        gone = {j + k for j in range(len(found) - window + 1) if seen[tuple(found[j : j + window])] > 1 for k in range(window)}
        kept = " ".join(w for j, w in enumerate(found) if j not in gone)
        assert (out[i].n_words, out[i].n_removed, out[i].kept_text) == (len(found), len(gone), kept)


def test_part_lengths():
    assert part_lengths(35) == [9, 18, 35] and part_lengths(5) == [5]
