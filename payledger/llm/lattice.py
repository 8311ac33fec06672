"""Unigram language models over subword pieces, summed over all segmentations.

The pieces come from an existing vocabulary. Its scores weight the first
segmentations; expectation-maximisation over the corpus's distinct words then
gives each piece its probability. The probability of a word is the sum over
every way to cut it into pieces, found by a forward recursion in log space.
Many words are handled at once, under several models: the pieces within all
words are looked up once, and one array operation serves a position of all words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import sentencepiece

from payledger.llm.perfect_hash import PerfectHash
from payledger.llm.words import hash_strings, span_hasher

#: Added to the expected count of each piece.
SMOOTHING = 0.05
_WORD_START = "▁"


def read_pieces(model_file: str) -> tuple[list[bytes], np.ndarray]:
    """Pieces and their first weights from a SentencePiece model on the driver's machine.

    A leading word mark becomes a space. Every single byte is a piece too, so
    that any text can be cut. Better scores mean higher weights.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    scores: dict[bytes, float] = {bytes([b]): float("-inf") for b in range(256)}
    for i in range(model.get_piece_size()):
        text = model.id_to_piece(i)
        piece = (" " + text[1:] if text.startswith(_WORD_START) else text).encode()
        usual = not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or _WORD_START in text[1:])
        if usual and piece:
            scores[piece] = model.get_score(i)
    pieces = list(scores)
    order = np.argsort(np.argsort([-scores[p] for p in pieces], kind="stable"), kind="stable")
    return pieces, 1.0 / (order + 10.0)


class _Lattice(NamedTuple):
    """Pieces within words. A word of n bytes has n + 1 nodes, one before each byte and one at its end."""

    begins: np.ndarray  # first node of each word
    ends: np.ndarray  # last node of each word
    source: np.ndarray  # node before each piece
    target: np.ndarray  # node after it
    piece: np.ndarray
    word: np.ndarray  # that holds the piece


class PieceLattice:
    """Log probabilities of words under one or more sets of piece weights, a row of ``weights`` each."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray) -> None:
        hashes = hash_strings(pieces)
        self._find = PerfectHash(hashes)
        numbers = self._find.numbers(hashes)
        self._hash_at, self._piece_at = np.empty_like(hashes), np.empty(len(hashes), dtype=np.int64)
        self._hash_at[numbers], self._piece_at[numbers] = hashes, np.arange(len(pieces))
        self._seen = np.zeros(1 << 20, dtype=bool)
        self._seen[hashes >> np.uint64(44)] = True
        self._log = np.log(weights / weights.sum(axis=1, keepdims=True)).T.copy()
        self._lengths = sorted({len(p) for p in pieces})

    def _cut(self, words: list[bytes]) -> _Lattice:
        data = b"".join(words)
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        ends = np.cumsum(sizes)
        word_at = np.repeat(np.arange(len(words)), sizes)
        room = ends[word_at] - np.arange(len(data))
        hasher, starts_of, targets, pieces = span_hasher(data), [], [], []
        for length in self._lengths:
            starts = np.flatnonzero(room >= length)
            hashes = hasher(starts, starts + length)
            likely = self._seen[hashes >> np.uint64(44)]
            starts, hashes = starts[likely], hashes[likely]
            numbers = self._find.numbers(hashes)
            known = (numbers >= 0) & (self._hash_at[numbers] == hashes)
            starts = starts[known]
            starts_of.append(starts)
            targets.append(starts + length)
            pieces.append(self._piece_at[numbers[known]])
        start = np.concatenate(starts_of)
        word = word_at[start]
        order = np.arange(len(words))
        return _Lattice(
            ends - sizes + order, ends + order, start + word, np.concatenate(targets) + word, np.concatenate(pieces), word)

    @staticmethod
    def _sum_paths(source: np.ndarray, target: np.ndarray, depth: np.ndarray, logs: np.ndarray, nodes: int) -> np.ndarray:
        """Log of the summed weights of all paths to each node; ``depth`` is that of the target, 1 or more."""
        reach = np.zeros((nodes, logs.shape[1]))
        order = np.lexsort((target, depth))
        source, target, logs = source[order], target[order], logs[order]
        edges = np.searchsorted(depth[order], np.arange(1, depth.max() + 2))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            groups = np.flatnonzero(np.diff(target[a:b], prepend=-1))
            reach[target[a:b][groups]] = np.logaddexp.reduceat(reach[source[a:b]] + logs[a:b], groups, axis=0)
        return reach

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """Natural logarithm of each word's probability over all its segmentations: a row a word, a column a model."""
        if not any(words):
            return np.zeros((len(words), self._log.shape[1]))
        cut = self._cut(words)
        depth = cut.target - cut.begins[cut.word]
        return self._sum_paths(cut.source, cut.target, depth, self._log[cut.piece], int(cut.ends[-1]) + 1)[cut.ends]

    def expected_counts(self, words: list[bytes], models: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, each cut by the model of that number: a row a model."""
        pieces, kinds = self._log.shape
        if not any(words):
            return np.zeros((kinds, pieces))
        cut = self._cut(words)
        model = models[cut.word]
        logs, nodes = self._log[cut.piece, model][:, None], int(cut.ends[-1]) + 1
        reach = self._sum_paths(cut.source, cut.target, cut.target - cut.begins[cut.word], logs, nodes)
        rest = self._sum_paths(cut.target, cut.source, cut.ends[cut.word] - cut.source, logs, nodes)
        share = np.exp(reach[cut.source] + logs + rest[cut.target] - reach[cut.ends][cut.word])[:, 0]
        return np.bincount(model * pieces + cut.piece, share, kinds * pieces).reshape(kinds, pieces)
