"""Heuristic labelling functions for text quality. They overlap, and none is reliable alone."""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from operator import eq

import numpy as np
import zstandard

BAD, ABSTAIN, GOOD = -1, 0, 1

# Common function words of English, German, French and Spanish.
_FUNCTION_WORDS = frozenset(b"""
    the of and to a in is that it for with as was on be by this are
    der die das und den von zu mit ist des im dem nicht ein eine auf
    de la le les et un une du en dans pour que qui est au
    el los las y del con por una para se al
    """.split())

_BYTE_CLASSES = np.array(
    [
        np.isin(np.arange(256), list(byte_values))
        for byte_values in (
            string.ascii_lowercase.encode(),
            string.ascii_uppercase.encode(),
            range(0x80, 0x100),
            string.whitespace.encode(),
            b"#*$%&|<>^~{}",
            b"!",
            b".?!",
        )
    ],
    dtype=float,
)


@dataclass(frozen=True)
class Labeller:
    """Votes by thresholding a metric. Abstains between the two thresholds and on short texts."""

    measure: str
    good: float
    bad: float
    min_words: int

    def vote(self, value: float, n_words: int) -> int:
        scaled_value = (value - self.good) / (self.bad - self.good)
        if n_words < self.min_words or math.isnan(value) or 0 < scaled_value < 1:
            return ABSTAIN
        return BAD if scaled_value > 0 else GOOD


LABELLERS = (
    Labeller("symbols_per_word", good=0.05, bad=0.2, min_words=1),
    Labeller("letter_share", good=0.88, bad=0.8, min_words=10),
    Labeller("capital_share", good=0.2, bad=0.5, min_words=3),
    Labeller("exclamations_per_word", good=0.05, bad=0.3, min_words=3),
    Labeller("sentence_ends_per_word", good=0.02, bad=0.005, min_words=30),
    Labeller("function_word_share", good=0.1, bad=0.04, min_words=20),
    Labeller("word_length_deviation", good=3.0, bad=6.0, min_words=10),
    Labeller("near_repeat_share", good=0.1, bad=0.25, min_words=10),
    Labeller("vocabulary_growth", good=0.85, bad=0.75, min_words=30),
    Labeller("compressed_share", good=0.3, bad=0.22, min_words=50),
)


def votes(text: bytes) -> list[int]:
    """Return one vote per labeller in `LABELLERS` for the full UTF-8 text."""
    words = text.split()
    if not words:
        return [ABSTAIN] * len(LABELLERS)
    metrics = _compute_text_metrics(text, words)
    return [
        labeller.vote(metrics[labeller.measure], len(words)) for labeller in LABELLERS
    ]


def _compute_text_metrics(text: bytes, words: list[bytes]) -> dict[str, float]:
    counts = _BYTE_CLASSES @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lower, upper, non_ascii, whitespace, symbols, exclamations, sentence_ends = (
        counts.tolist()
    )
    n_words = len(words)
    non_whitespace = len(text) - whitespace
    # Some metrics only apply to Latin script, so set them to NaN for mostly non-Latin text.
    latin_mask = 1.0 if lower + upper >= non_ascii else math.nan
    near_repeats = max(sum(map(eq, words, words[lag:])) for lag in (1, 2))
    return {
        "symbols_per_word": symbols / n_words,
        "letter_share": (lower + upper + non_ascii) / non_whitespace,
        "capital_share": upper / max(lower + upper + non_ascii, 1),
        "exclamations_per_word": exclamations / n_words,
        "sentence_ends_per_word": latin_mask * sentence_ends / n_words,
        "function_word_share": latin_mask
        * sum(map(_FUNCTION_WORDS.__contains__, words))
        / n_words,
        "word_length_deviation": latin_mask * abs(non_whitespace / n_words - 6),
        "near_repeat_share": near_repeats / n_words,
        "vocabulary_growth": math.log(len(set(words)) + 1) / math.log(n_words + 1),
        "compressed_share": len(zstandard.compress(text, 1)) / len(text),
    }
