"""Personal data against plain patterns and on held-out spellings. All addresses, cards and numbers are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from payledger.llm.personal_data import KINDS, find_personal_data, strict_spans

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def by_patterns(text):
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    keep = (
        lambda m: True, lambda m: all(int(p) <= 255 for p in m.group().split(".")),
        lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m)), lambda m: 10 <= len(digits(m)) <= 15)
    return sorted((m.start(), i, m.end()) for i, p in enumerate(PATTERNS) for m in re.finditer(p, text) if keep[i](m))


def test_strict_spans_match_the_patterns():
    rng = random.Random(2)
    pieces = ["@", "a", "b.c", ".", "..", "-", "+", "+1", "(", ") ", " ", "\n", "_", "1.2.3.4", "255", "256.", "10", "4111 1111 1111 1111", "é", "0", "555-01", "x@y.z"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(14)))
        assert strict_spans(text) == by_patterns(text), text


def test_long_runs_take_no_longer_than_their_length():
    for text in ("a" * 300_000, "1" * 300_000, "+" * 300_000, "1." * 150_000, "a@" * 150_000, "1 " * 150_000, "(at) dot " * 30_000):
        strict_spans(text)


def spellings(rng):
    phone = f"{rng.randrange(200, 999)}-{rng.randrange(200, 999)}-{rng.randrange(1000, 9999)}"
    yield f"please call {phone} today", phone
    yield f"order {phone} was sent", None
    yield f"phone +1 {phone} today", None
    yield f"token=ab{phone}cd ends", None


@pytest.fixture(scope="module")
def found(spark):
    rng = random.Random(8)
    rows = [case for _ in range(150) for case in spellings(rng)]
    rows += [("mail me: jo (at) example dot org please", None), (None, None), ("", None), ("word " * 40_000 + "x@y.zz", None), ("same a@b.cc", None), ("same a@b.cc", None)]
    docs = spark.createDataFrame([(i, text, "clash", 1) for i, (text, _) in enumerate(rows)], "doc_id long, text string, strict string, id int")
    return rows, {r.doc_id: r for r in find_personal_data(docs).collect()}


def test_other_spellings_are_judged_by_what_stands_around_them(found):
    rows, result = found
    assert len(result) == len(rows)
    right = sum([rows[i][0][x.start : x.end] for x in r.added] == ([rows[i][1]] if rows[i][1] else []) for i, r in result.items() if i < 600)
    assert right >= 0.95 * 600
    assert all(r.strict == [] for i, r in result.items() if i < 600 and i % 4 != 2)


def test_odd_texts(found, spark):
    rows, result = found
    assert result[601].strict == result[602].strict == result[601].added == []
    assert [(x.start, KINDS[x.kind], x.end) for x in result[603].strict] == [(200_000, "email", 200_006)]
    assert result[604].strict == result[605].strict != []
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
