"""Tokens, languages, page text and likelihood. All texts and pages are made up for the tests."""

from __future__ import annotations

import base64
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from payledger.llm import byte_pairs, lattice, text_likelihood
from payledger.llm.language import LanguageModel, _sample, fit_language_model, identify_languages
from payledger.llm.page_text import main_text
from payledger.llm.text_likelihood import _most_frequent, score_texts


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_tokens_equal_the_usual_library_and_decode(spark, vocabulary):
    ranks = byte_pairs.read_ranks(os.path.join(vocabulary, "byte_bpe_50k.tiktoken"))
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    usual = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    rng = random.Random(5)
    texts = [None, "", "a" * 20_000, "<|endoftext|>", "they'll 'S it's'd 　 x"] + [
        "".join(rng.choice("abcé🙂\n\t'srtvel19漢-_''  ") for _ in range(rng.randrange(60))) for _ in range(2000)]
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, ids long")
    for r in byte_pairs.decode_ids(byte_pairs.encode_texts(rows, ranks), ranks).collect():
        assert r.token_ids == usual.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()


def test_languages(spark):
    words = {"en": "the and with house water ship", "de": "der und mit haus wasser schiff", "fr": "le et avec maison eau bateau", "es": "el y con casa agua barco"}
    rng = random.Random(1)
    rows = [(f"{rng.random()} " + " ".join(rng.choice(words[k].split()) for _ in range(20)), k) for k in words for _ in range(60)]
    learned = spark.createDataFrame(rows[::2] + [(None, "en"), ("the", None)], "text string, lang string")
    model = fit_language_model(learned)
    asked = spark.createDataFrame(rows[1::2] + [(None, "und"), ("12 !", "und"), ("", "und")], "text string, lang string")
    out = identify_languages(asked, model).collect()
    assert sum(r.lang_pred == r.row.lang for r in out) >= 0.97 * len(out)
    assert all(0 <= r.score <= 1 for r in out) and sum(r.lang_pred == "und" for r in out) == 3
    nothing = fit_language_model(learned.where("false"))
    assert {r.lang_pred for r in identify_languages(asked, nothing).collect()} == {"und"}


def test_a_filter_on_the_language_does_not_identify_it_again(spark):
    texts = spark.createDataFrame([(1, "the ship"), (2, None)], "doc_id long, text string")
    known = identify_languages(texts, LanguageModel(["en"])).where("lang_pred <> 'und'")
    assert known._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert [(r.row.doc_id, r.lang_pred) for r in known.collect()] == [(1, "en")]


def test_language_sample_ignores_how_often_a_text_is_repeated(spark):
    texts = ["again and again"] * 5000 + [f"text number {i}" for i in range(400)]
    rows = spark.createDataFrame([("en", t) for t in texts], "lang string, text string")
    drawn = [r.text for r in _sample(rows, 200).collect()]
    assert len(set(drawn)) == len(drawn) and 140 <= len(drawn) <= 260


def test_most_frequent_words_are_cut_at_a_count(spark):
    rows = [(f"w{i}".encode(), 10_000 // (i + 1)) for i in range(2000)]
    terms = spark.createDataFrame(rows, "word binary, total long")
    for most in (0, 1, 50, 1999, 2000, 5000):
        got = {r.total for r in _most_frequent(terms, most).collect()}
        count = _most_frequent(terms, most).count()
        assert count <= most and (count == 2000 if most >= 2000 else count >= 0.5 * most)
        assert not got or min(got) > max((n for _, n in rows if n not in got), default=-1)
    assert _most_frequent(terms.where("false"), 10).count() == 0


def test_page_text():
    body = "A first sentence, long enough to be text. It says R&amp;D.<p>A second   one,\nwith more words in it."
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies, fine?</div><article><h1>Head</h1><p>{body}<script>x("</p>")</script></article>
    <aside><p>Another story, with a sentence.</p></aside><section id=comments><p>I liked it, really, a lot. Thanks!</p></section>
    <form><p>Your name, please.</p></form><footer>All rights reserved.</footer></body></html>"""
    text = "Head\n\nA first sentence, long enough to be text. It says R&D.\n\nA second one, with more words in it."
    assert main_text(page) == text
    assert main_text(page.replace("article>", "div>")) == text
    assert main_text(None) == main_text("") == main_text("<p> </p>") == ""
    assert main_text("<p>open " + "<b>" * 5000) == "open"


def test_page_text_keeps_all_blocks_of_the_article():
    paragraph = "A paragraph of the article, with some words in it, and a few more. " * 4
    parts = {
        "code": f"<pre>{'call(a, b); x.y: z! ' * 100}</pre>", "quotation": f"<blockquote><p>{'They said so, at length, and went on. ' * 100}</p></blockquote>",
        "list": "<ul><li>Short item<li>An item with a few more words, sixty characters or so long</ul>",
        "table": "<table><tr><td>Ship<td>12<tr><td>House<td>7</table>", "long": f"<div class=intro><p>{'One very long block, with many marks. ' * 500}</p></div>",
        "links": "<ul><li><a href=/a>See this</a><li><a href=/b>And that</a></ul>"}
    menu = "<div class=top><ul><li><a href=/>Home page</a><li><a href=/b>Contact us</a></ul></div>"
    for name, part in (parts | {"all": "".join(parts.values())}).items():
        whole = f"<h1>Head</h1>{f'<p>{paragraph}</p>' * 10}{part}<p>Short end.</p>"
        words = re.sub("<[^>]*>", " ", whole).split()
        for tag in ("article", "div"):
            assert main_text(f"<body>{menu}<{tag}>{whole}</{tag}>{menu}<div class=low><p>Made by us</p></div></body>").split() == words, (name, tag)
        apart = f"<body>{menu}<div><div><h1>Head</h1></div><div>{whole.removeprefix('<h1>Head</h1>')}</div></div>{menu}</body>"
        assert main_text(apart).split() == words, name


def test_page_text_leaves_out_only_what_its_names_declare():
    text = "<h1>Head</h1>" + "<p>A paragraph of the article, with some words in it.</p>" * 5
    named = "".join(f"<div class={name}><p>About {name}, in short.</p></div>" for name in ("share-price", "search-results", "related-work"))
    besides = "".join(
        f'<div class="{name}"><p>Not of the article, at all.</p></div>'
        for name in ("ad", "cookie-notice", "comments-area", "ad-slot-300x250", "related-posts", "box sidebarLeft", "social-links", "nav-bar"))
    words = re.sub("<[^>]*>", " ", text + named).split()
    for wrapper in ('div class="site has-sidebar"', "div class=no-sidebar", "div id=page-widget", "form id=f", "div class=layout-sidebar"):
        for tag in ("article", "div"):
            page = f"<body><{wrapper}><{tag}>{text}{named}</{tag}>{besides}</{wrapper.split()[0]}></body>"
            assert main_text(page).split() == words, (wrapper, tag)
    teasers = "<aside class=related><article><h3>Other</h3><p>Another story.</p></article></aside>"
    readers = f"<section id=comments>{'<article><p>I liked it, really, a lot. Thanks!</p></article>' * 50}</section>"
    assert main_text(f"<body><div>{text}{named}</div>{teasers}{readers}</body>").split() == words
    assert main_text("<body><p>One <span class=ad>advert</span> line.</p></body>") == "One line."


def test_lattice_sums_over_all_segmentations():
    pieces = [bytes([b]) for b in range(256)] + [b" a", b"ab", b"b ", b" ab", b"bab"]
    weights = np.random.default_rng(2).random((2, len(pieces))) + 0.01
    shares = [dict(zip(pieces, w / w.sum(), strict=True)) for w in weights]

    def cuts(word: bytes, share: dict[bytes, float]) -> list[tuple[float, list[bytes]]]:
        if not word:
            return [(1.0, [])]
        return [(p * q, [k, *rest]) for k, p in share.items() if word.startswith(k) for q, rest in cuts(word[len(k) :], share)]

    words = [b" ab", b" abab", b"", b" babab", b" x", b" abbabab"]
    model = lattice.PieceLattice(pieces, weights)
    totals = [[sum(p for p, _ in cuts(w, share)) for share in shares] for w in words]
    assert np.allclose(model.log_probabilities(words), np.log(totals))
    kinds = np.array([0, 1, 1, 0, 1, 1])
    expected = np.zeros((2, len(pieces)))
    for word, kind, total in zip(words, kinds, totals, strict=True):
        for p, parts in cuts(word, shares[kind]):
            for part in parts:
                expected[kind, pieces.index(part)] += p / total[kind]
    assert np.allclose(model.expected_counts(words, kinds), expected)
    long = "漢字ab".encode() * 60
    sums = np.zeros((len(long) + 1, 2))
    for end in range(1, len(long) + 1):
        ways = [sums[end - len(k)] + np.log([share[k] for share in shares]) for k in pieces if long[:end].endswith(k)]
        sums[end] = np.logaddexp.reduce(ways, axis=0)
    assert np.allclose(model.log_probabilities([b" ab", long, b""])[1], sums[-1], rtol=1e-12)


def test_all_pieces_of_the_vocabulary_are_used(vocabulary):
    pieces, weights = lattice.read_pieces(os.path.join(vocabulary, "piece_bpe_32k.model"))
    assert len(pieces) == len(weights) and max(map(len, pieces)) > 16


def test_likelihood_counts_and_base(spark, vocabulary, monkeypatch):
    pieces, weights = lattice.read_pieces(os.path.join(vocabulary, "piece_bpe_32k.model"))
    texts = ["The cat  and the dog", "the DOG\tsat", None, "", "a cat sat", "Über the " + "x" * 3000, "unseen words here", "the cat"]
    rows = spark.createDataFrame([(i, t, "en" if i % 3 else None, i < 6) for i, t in enumerate(texts)], "doc_id long, text string, lang string, learn boolean")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)) + [None] for i, t in enumerate(texts)}
    counts = Counter(w for i in range(6) for w in tokens[i])
    total, distinct = sum(counts.values()), len(counts)
    out = score_texts(rows, "learn", pieces, weights).collect()
    assert len(out) == len(texts)
    for r in out:
        own = tokens[r.row.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and math.isfinite(r.score) and r.score < 0
    assert score_texts(rows.where(F.lit(False)), "learn", pieces, weights).count() == 0
    monkeypatch.setattr(text_likelihood, "FREQUENT", 3)
    joined = {r.row.doc_id: r for r in score_texts(rows, "learn", pieces, weights).collect()}
    for r in out:
        other = joined[r.row.doc_id]
        assert (other.n_tokens, other.n_known) == (r.n_tokens, r.n_known)
        assert math.isclose(other.base_score, r.base_score, rel_tol=1e-9) and math.isclose(other.score, r.score, rel_tol=1e-6)
