"""Vendor name variants: grouped like NFC + lower-case + trimmed names."""

from __future__ import annotations

import unicodedata
from collections import Counter

from payledger.config import NULL_TOKENS
from payledger.operators.names import vendor_name_variants
from payledger.plans.tables import newest_extract_lines
from tests.helpers import ledger_rows

# Invented vendor names: case, trailing space, decomposed accents, a
# missing-value token and an accent-free near miss.
NAMES = ["Acme", "ACME", "Acme ", "Acme", "Électricité Dufresne",
         unicodedata.normalize("NFD", "Électricité Dufresne"), "Electricite Dufresne",
         "Birch", "NA", None, "\tbirch"]


def _brute_force(names):
    counts = Counter(n for n in names if n is not None and n not in NULL_TOKENS)
    groups = {}
    for n in counts:
        groups.setdefault(unicodedata.normalize("NFC", n.strip()).lower(), []).append(n)
    out = set()
    for members in groups.values():
        if len(members) > 1:
            top = min(members, key=lambda m: (-counts[m], m))
            out |= {(top, m, counts[m], len(members)) for m in members}
    return out


def test_variants_match_brute_force(spark):
    df = ledger_rows(spark, [{"Name": n} for n in NAMES])
    got = {tuple(r) for r in vendor_name_variants(df).collect()}
    assert got == _brute_force(NAMES)
    assert ("Acme", "Acme ", 1, 3) in got
    assert not any(r[1] == "Electricite Dufresne" for r in got)


def test_variants_on_tables(spark, data_root):
    lines = newest_extract_lines(spark, str(data_root / "sf0.01"))
    names = [r.Name for r in lines.select("Name").collect()]
    got = {tuple(r) for r in vendor_name_variants(lines).collect()}
    assert got == _brute_force(names)
