r"""Personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Spans of a strict form are always found (``strict_spans``). Other spellings,
such as ``name (at) example dot org``, a phone number without its country code
or a card number with dots, are candidates, and nobody labels them by hand:
five labelers vote for or against every candidate and every strict span. They
look at the form, at word lists (``GAZETTEER``), at the words before the span,
at its edges and at how it is grouped. Expectation-maximisation over the votes
of the whole corpus estimates how reliable each labeler is for each kind, and
with that how likely each pattern of votes is personal data. A logistic
classifier learns these likelihoods from the votes and the span's shape, and
decides on the candidates.

Votes and shapes take few values, so the corpus is summed up by counting their
patterns: at most ``len(KINDS) * 3**5 * SHAPES`` rows reach the driver,
whatever its size.

Defined cases: a null text counts as empty; rows repeated in full get the same
spans; long texts take time in proportion to their length. Kinds may overlap
each other, as strict forms do; a candidate never overlaps a strict span.
Positions are code points, the end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.llm.scratch import written

KINDS = ("email", "ip", "card", "phone")
#: Likelihood from which a candidate counts as personal data.
CERTAIN = 0.9
SHAPES = 8

#: Top-level domains, first digits of card issuers, and dialling codes.
GAZETTEER = {
    "email": ("com", "org", "net", "edu", "gov", "info", "io", "eu", "uk", "de", "fr", "es", "it", "nl", "ch", "at", "be", "pl", "se", "us", "ca", "au", "jp", "in", "br"),
    "card": ("34", "37", "36", "38", "4", "51", "52", "53", "54", "55", "6011", "65", "35", "62", "22", "23", "24", "25", "26", "27"),
    "phone": ("1", "7", "20", "27", "30", "31", "32", "33", "34", "36", "39", "40", "41", "43", "44", "45", "46", "47", "48", "49", "52", "55", "61", "81", "86", "91"),
}
#: Words before a span that speak for a kind, and those that speak against any.
CUES = {
    "email": r"e-?mail|courriel|correo|contact|kontakt|write to|reach",
    "ip": r"\bip\b|host|server|address|adresse|client|login",
    "card": r"card|visa|master|amex|carte|karte|tarjeta|credit|debit",
    "phone": r"phone|\btel|\bcall|mobile|cell|\bfax|handy|rufnummer|m[oó]vil|portable|whatsapp",
}
_AGAINST = re.compile(r"order|invoice|version|isbn|serial|token|password|licen[sc]e|\bid\b|number of|rechnung|facture|factura|chapter|page|\$|€|£")
_FOR = {kind: re.compile(words) for kind, words in CUES.items()}
_NEAR = 24

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")

#: Looser spellings of each kind; all repetitions are bounded.
_LOOSE = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]{1,64}(?:\s?[\[(]at[\])]\s?|\sat\s|@)[A-Za-z0-9-]{1,63}(?:(?:\s?[\[(]dot[\])]\s?|\sdot\s|\.)[A-Za-z0-9-]{2,63}){1,4}"),
    "ip": re.compile(r"(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"),
    "card": re.compile(r"[0-9]{4}(?:[./_\xA0\x20-]{1,3}[0-9]{4}){2}[./_\xA0\x20-]{1,3}[0-9]{2,7}"),
    "phone": re.compile(r"(?:\(?[0-9]{2,5}\)?[\x20./-]{1,2}){1,4}[0-9]{3,5}|0[0-9]{8,12}"),
}


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their ``@`` so that long runs of letters cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for run in _DOTTED.finditer(text):
        parts, start = run.group().split("."), run.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield start, end
            start = end + 1


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of every span of a strict form, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(a, 1, b) for a, b in _addresses(text)]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = _NO_DIGIT.sub("", match.group())
            if 14 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_NO_DIGIT.sub("", m.group())) <= 15]
    return sorted(found)


def _loose_spans(text: str, strict: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Candidates in looser spellings that overlap no strict span."""
    taken = [(a, b) for a, _, b in strict]
    for number, kind in enumerate(KINDS):
        if (kind == "email" and "dot" not in text) or (kind == "ip" and text.count(":") < 7):
            continue
        for match in _LOOSE[kind].finditer(text):
            start, end = match.span()
            digits = _NO_DIGIT.sub("", match.group())
            sound = {"card": 14 <= len(digits) <= 19 and _passes_luhn(digits), "phone": 7 <= len(digits) <= 15}.get(kind, True)
            if sound and all(end <= a or b <= start for a, b in taken):
                yield start, number, end


def _votes(text: str, start: int, kind: str, end: int, strict: bool) -> int:
    """The five votes, each 0 (against), 1 (none) or 2 (for), as digits of a number to the base 3."""
    span, before = text[start:end], text[max(0, start - _NEAR) : start].lower()
    digits = _NO_DIGIT.sub("", span)
    if kind == "ip":
        listed = 0 if digits[:1] == "0" or span.startswith(("127.", "255.")) else 1
    else:
        name = re.split(r"[^a-z]+", span.lower())[-1] if kind == "email" else digits.removeprefix("00")
        listed = 2 if (name in GAZETTEER[kind] if kind == "email" else name.startswith(GAZETTEER[kind])) else 1 if kind == "phone" else 0
    context = 2 if _FOR[kind].search(before) else 0 if _AGAINST.search(before) else 1
    inside = (text[start - 1 : start] + text[end : end + 1]).replace(" ", "")
    edges = 0 if re.search(r"[\w@/=#-]", inside) else 1
    groups = [len(g) for g in re.split(r"[^0-9A-Za-z]+", span) if g]
    grouped = 1 if kind == "email" or len(groups) == 1 else 2 if max(groups) <= 4 else 0
    votes = (2 if strict else 1, listed, context, edges, grouped)
    return int(np.ravel_multi_index(votes, (3,) * 5))


def _shape(text: str, start: int, end: int) -> int:
    """One of ``SHAPES``: few to many digits, in one piece or in several."""
    span = text[start:end]
    digits = len(_NO_DIGIT.sub("", span))
    return 2 * int(np.searchsorted((7, 9, 12), digits, side="right")) + int(re.search(r"[^0-9]", span) is not None)


def vote_likelihoods(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """How likely each row of votes (0, 1 or 2 by labeler) marks personal data, by expectation-maximisation.

    Reliabilities begin, and are held back a little, at labelers that are right
    more often than wrong.
    """
    hunch = np.array([[0.6, 0.3, 0.1], [0.1, 0.3, 0.6]])
    chosen = votes[:, :, None] == np.arange(3)
    likely = 1 / (1 + np.exp(-(votes - 1.0).sum(axis=1)))
    for _ in range(rounds):
        weight = np.stack([(1 - likely) * counts, likely * counts])
        rates = np.einsum("yp,plv->ylv", weight, chosen) + 10 * hunch[:, None, :]
        rates /= rates.sum(axis=2, keepdims=True)
        share = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        logs = np.log(share)[:, None] + np.einsum("ylv,plv->yp", np.log(rates), chosen)
        likely = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return likely


def _traits(votes: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    """A row of 0 and 1 for the classifier: one, each vote for and against, and the shape."""
    return np.column_stack([np.ones(len(votes)), votes == 0, votes == 2, shapes[:, None] == np.arange(SHAPES)]).astype(float)


def fit_classifier(votes: np.ndarray, shapes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a logistic classifier that learns the likelihoods of the votes (Newton's method with a ridge)."""
    traits, target = _traits(votes, shapes), vote_likelihoods(votes, counts)
    weights = np.zeros(traits.shape[1])
    for _ in range(25):
        guess = 1 / (1 + np.exp(-np.clip(traits @ weights, -30, 30)))
        slope = traits.T @ (counts * (target - guess)) - weights
        bend = traits.T @ (traits * (counts * guess * (1 - guess))[:, None]) + np.eye(len(weights))
        weights += np.clip(np.linalg.solve(bend, slope), -4, 4)
    return weights


def _unpacked(codes: np.ndarray) -> np.ndarray:
    return np.stack(np.unravel_index(codes, (3,) * 5), axis=1)


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document: ``id_col``, ``strict`` and ``added``, arrays of (start, kind, end), kind a place in ``KINDS``."""
    span = "array<struct<start: int, kind: int, end: int>>"

    @F.pandas_udf(f"strict {span}, loose array<struct<start: int, kind: int, end: int, votes: int, shape: int>>, marks array<struct<kind: int, votes: int, shape: int>>")
    def read(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            text = text or ""
            strict = strict_spans(text)
            marks = [(k, _votes(text, a, KINDS[k], b, True), _shape(text, a, b)) for a, k, b in strict]
            loose = [(a, k, b, _votes(text, a, KINDS[k], b, False), _shape(text, a, b)) for a, k, b in _loose_spans(text, strict)]
            rows.append((
                [dict(zip(("start", "kind", "end"), x, strict=True)) for x in strict],
                [dict(zip(("start", "kind", "end", "votes", "shape"), x, strict=True)) for x in loose],
                [dict(zip(("kind", "votes", "shape"), x, strict=True)) for x in marks]))
        return pd.DataFrame(rows, columns=["strict", "loose", "marks"])

    found = written(documents.select(F.col(id_col).alias("id"), read(F.col(text_col)).alias("found")).select("id", "found.*"), "personal-data")
    all_marks = F.concat("marks", F.transform("loose", lambda x: F.struct(x["kind"].alias("kind"), x["votes"].alias("votes"), x["shape"].alias("shape"))))
    patterns = found.select(F.inline(all_marks)).groupBy("kind", "votes", "shape").count().orderBy("kind", "votes", "shape").collect()
    models = {}
    for kind in {row["kind"] for row in patterns}:
        codes, shapes, counts = np.array([r[1:] for r in patterns if r[0] == kind]).T
        models[kind] = fit_classifier(_unpacked(codes), shapes, counts.astype(float))

    @F.pandas_udf(span)
    def decide(batch: pd.Series) -> pd.Series:
        kept = []
        for candidates in batch:
            own = []
            for x in candidates:
                traits = _traits(_unpacked(np.array([x["votes"]])), np.array([x["shape"]]))
                if 1 / (1 + np.exp(-np.clip(traits @ models[x["kind"]], -30, 30)))[0] >= CERTAIN:
                    own.append({name: x[name] for name in ("start", "kind", "end")})
            kept.append(own)
        return pd.Series(kept, dtype=object)

    return found.select(F.col("id").alias(id_col), "strict", decide("loose").alias("added"))
