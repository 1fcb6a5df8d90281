"""Detect license statements using prioritized regex rules.

A keyword prefilter selects the rules to run on each text. A detection is suppressed if it overlaps
a higher-priority detection or is contained in one of equal priority. For example, "GNU Lesser
General Public License version 3" is reported once, and not also as the GPL.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tableferry.llm.columns import make_elementwise_udf, to_utf8, expand_struct
from tableferry.llm.license_rules import RULES, Priority, Rule

# Every occurrence of these phrases is reported, independently of the rules.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_CONFIDENCE_BY_PRIORITY = {
    Priority.HINT: 0.3,
    Priority.FAMILY: 0.6,
    Priority.NAME: 0.9,
    Priority.WORDING: 1.0,
}
_PHRASE_CONFIDENCE = 0.5

_SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_FINDINGS_SCHEMA = (
    "array<struct<label: string, start: long, end: long, confidence: double>>"
)


class Finding(NamedTuple):
    """A license statement spanning zero-based word offsets `start` to `end` (exclusive)."""

    label: str
    start: int
    end: int
    confidence: float


class Detection(NamedTuple):
    """A rule match, with byte offsets into the normalized text."""

    rule: Rule
    start: int
    end: int


def scan_licenses(
    documents_df: DataFrame,
    rules: Sequence[Rule] = RULES,
    phrases: Mapping[str, str] = BASE_PHRASES,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Scan the full text of each document for license statements, without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z are lowercased. Null
    or empty text has no words and no findings. If rules of equal priority match the same span, the
    earlier rule wins. Rows are scanned independently, so duplicate rows get identical results and
    empty input produces empty output. Input columns pass through, except that any with the same
    name as an output column is replaced.

    Returns:
        `documents_df` with `n_words` and two `Finding` arrays sorted by start offset: `phrases`
        (every phrase occurrence) and `licenses` (the detections left after overlap suppression).
    """
    scanner = LicenseScanner(rules, phrases)
    scan_udf = make_elementwise_udf(
        scanner.scan,
        f"n_words long, phrases {_FINDINGS_SCHEMA}, licenses {_FINDINGS_SCHEMA}",
    )
    return expand_struct(documents_df, scan_udf(to_utf8(text_column)))


class LicenseScanner:
    """Matches text against keyword-indexed rules and literal phrases."""

    def __init__(
        self, rules: Sequence[Rule] = RULES, phrases: Mapping[str, str] = BASE_PHRASES
    ):
        self._rules = rules
        self._numbers_by_keyword = defaultdict(list)
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords.encode().split():
                self._numbers_by_keyword[keyword].append(rule_index)
        self._keywords = frozenset(self._numbers_by_keyword)
        self._phrases = {
            _join_and_pad(_tokenize(text.encode())): label
            for text, label in phrases.items()
        }

    def scan(self, text: bytes) -> tuple[int, list[Finding], list[Finding]]:
        """Return the word count, phrase findings and rule findings for a UTF-8 text."""
        words = _tokenize(text)
        normalized_text = _join_and_pad(words)
        phrase_findings = []
        for phrase, label in self._phrases.items():
            start = -1
            while (start := normalized_text.find(phrase, start + 1)) >= 0:
                phrase_findings.append(
                    Finding(label, start, start + len(phrase) - 1, _PHRASE_CONFIDENCE)
                )

        matched_keywords = self._keywords.intersection(words)
        rule_indices = sorted(
            {
                rule_index
                for word in matched_keywords
                for rule_index in self._numbers_by_keyword[word]
            }
        )
        detections = [
            Detection(self._rules[rule_index], *match.span())
            for rule_index in rule_indices
            for match in self._rules[rule_index].regex.finditer(normalized_text)
        ]
        rule_findings = [
            Finding(rule.label, start, end, _CONFIDENCE_BY_PRIORITY[rule.priority])
            for rule, start, end in suppress_overlaps(detections)
            if rule.label
        ]
        return (
            len(words),
            _to_word_offsets(phrase_findings, normalized_text),
            _to_word_offsets(rule_findings, normalized_text),
        )


def suppress_overlaps(detections: Iterable[Detection]) -> list[Detection]:
    """Drop detections that overlap a retained higher-priority one or lie within an equal-priority one."""
    sorted_detections = sorted(
        detections,
        key=lambda detection: (
            -detection.rule.priority,
            detection.start,
            -detection.end,
        ),
    )
    coverage_mask = bytearray(
        max((detection.end for detection in sorted_detections), default=0)
    )
    retained = []
    for _, priority_group in groupby(
        sorted_detections, lambda detection: detection.rule.priority
    ):
        accepted = []
        for detection in priority_group:
            is_contained = accepted and detection.end <= accepted[-1].end
            if (
                not is_contained
                and coverage_mask.find(1, detection.start, detection.end) < 0
            ):
                accepted.append(detection)
        for _, start, end in accepted:
            coverage_mask[start:end] = b"\1" * (end - start)
        retained += accepted
    return retained


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_and_pad(words: list[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "


def _to_word_offsets(findings: list[Finding], normalized_text: bytes) -> list[Finding]:
    """Convert the byte offsets of each finding's enclosing spaces to word offsets, sorted by start."""
    if not findings:
        return []
    space_offsets = np.flatnonzero(np.frombuffer(normalized_text, np.uint8) == ord(" "))
    return [
        Finding(label, *space_offsets.searchsorted([start, end]).tolist(), confidence)
        for label, start, end, confidence in sorted(
            findings, key=lambda finding: finding.start
        )
    ]
