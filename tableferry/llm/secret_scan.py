"""Secret detection and redaction.

Matches of the three base patterns are always reported. Other base64 or hex candidates are decoded
and reported only if they parse as a private key, a signed or encrypted token, or credentials. This
avoids additional false positives on images, hashes, certificates and public keys.
"""

from __future__ import annotations

import base64
import functools
import json
import math
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from tableferry.llm.columns import make_batch_udf, sanitize_text
from tableferry.llm.key_formats import identify_key

# Base patterns keyed by secret kind. Capture group 1 is the secret value.
BASE_PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]{16,})"),
    "hex": re.compile(r"([0-9a-f]{24,})"),
}
_MIN_ASSIGNED_LENGTH = 6

# Any text with a finding matches this pattern, so a single Arrow pass can rule out most texts.
_PREFILTER_PATTERN = (
    r"(?i)passw|secret|token|api_?key|basic |[a-z0-9+/_-]{20}|([0-9a-f]{2}:){8}"
)

# Separator within a line-wrapped block: whitespace, or escaped newlines in a string literal.
_WHITESPACE_PATTERN = r"(?:\s|\\[rn])++"
_JWT_CANDIDATE = re.compile(r"(?<![\w-])(?=([\w-]{20,}+(?:\.[\w-]*+){2,4}))", re.ASCII)
_BASIC_AUTH = re.compile(r"\b(?i:basic) ([A-Za-z0-9+/]{8,}={0,2})", re.ASCII)
_CREDENTIALS = re.compile(rb"[\w.@+-]{2,}:[ -~]{4,}")
_PRINTABLE = re.compile(rb"[\t\n\r -~]{24,}")
_PADDING = re.compile(r"={0,2}")

# Valid signature sizes in bytes for each JSON Web Signature algorithm.
_RSA_SIZES = range(128, 1025, 64)
_SIGNATURE_SIZES = {
    **{f"HS{bits}": [bits // 8] for bits in (256, 384, 512)},
    **{f"{padding}S{bits}": _RSA_SIZES for padding in "RP" for bits in (256, 384, 512)},
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
}


class Span(NamedTuple):
    """A secret's kind and code point offsets, from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def scan_secrets(
    documents: DataFrame, *, text_column: str = "text", with_names: bool = False
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of each `find_secrets` result.

    Full texts are scanned without a shuffle. Null or empty texts get an empty list. Rows are
    scanned independently, so duplicates get the same result and empty input gives empty output.
    An existing `secrets` column is overwritten; all others pass through.
    """
    scan_udf = make_batch_udf(
        functools.partial(_scan_batch, with_names=with_names),
        "array<struct<kind: string, start: long, end: long>>",
    )
    return documents.withColumn("secrets", scan_udf(sanitize_text(text_column)))


def redact_secrets(
    documents: DataFrame, *, text_column: str = "text", placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret with `placeholder`, merging overlapping or adjacent spans.

    No rows are dropped. Null texts, texts without secrets and all other columns are unchanged,
    except that invalid UTF-8 in the text is replaced with U+FFFD.
    """
    redact_udf = make_batch_udf(functools.partial(_redact_batch, placeholder), "string")
    return documents.withColumn(text_column, redact_udf(make_valid_utf8(text_column)))


def find_secrets(text: str, *, with_names: bool = False) -> list[Span]:
    """Return secret spans sorted by start. On ties, `BASE_PATTERNS` kinds come first, in order.

    Args:
        with_names: Whether an `assign` span covers all of `name = value` or only the value.
    """
    spans = [
        Span(kind, *match.span(0 if with_names else 1))
        for kind, pattern in BASE_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= _MIN_ASSIGNED_LENGTH
    ]
    spans += [
        *_BASE64.confirmed(text),
        *_HEX.confirmed(text),
        *_find_jwts(text),
        *_find_basic_auth(text),
    ]
    return sorted(spans, key=lambda span: span.start)


@dataclass(frozen=True)
class _Encoding:
    """A binary-to-text encoding, matched as a `block` of runs of `digits` of `bits` bits each."""

    block: re.Pattern[str]
    digits: re.Pattern[str]
    bits: int
    decode: Callable[[str], bytes]

    def confirmed(self, text: str) -> Iterator[Span]:
        for block in self.block.finditer(text):
            yield from self._within(
                list(self.digits.finditer(text, *block.span())), text
            )

    def _within(self, runs: list[re.Match[str]], text: str) -> Iterator[Span]:
        """Try to parse a secret at the start of each run. Its length fields determine its end."""
        digits = "".join(run[0] for run in runs)
        run_offsets = [0, *accumulate(len(run[0]) for run in runs)]
        digits_per_group = math.lcm(self.bits, 8) // self.bits
        decode_from = functools.cache(lambda shift: self.decode(digits[shift:]))
        consumed = 0
        for run, offset in zip(runs, run_offsets):
            if offset < consumed:
                continue
            shift = offset % digits_per_group
            kind, end = _identify_secret(
                decode_from(shift), (offset - shift) * self.bits // 8
            )
            consumed = shift + math.ceil(end * 8 / self.bits)
            if kind:
                last_index = bisect_left(run_offsets, consumed) - 1
                span_end = runs[last_index].start() + consumed - run_offsets[last_index]
                yield Span(kind, run.start(), _PADDING.match(text, span_end).end())


def _decode_base64(digits: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not, ignoring an incomplete trailing byte."""
    digits = digits.rstrip("=")
    return base64.urlsafe_b64decode(
        digits[: len(digits) - (len(digits) % 4 == 1)] + "=="
    )


def _decode_hex(digits: str) -> bytes:
    return bytes.fromhex(digits[: len(digits) // 2 * 2])


# Exclude the five dashes of PEM armour, and letters that are part of a backslash escape.
_BASE64_DIGIT = r"(?:[\w+/]|(?<!--)-(?!--))"
_BASE64 = _Encoding(
    re.compile(
        rf"[\w+/-]{{32,}}+(?:{_WHITESPACE_PATTERN}[\w+/-]{{32,}}+)*+(?:{_WHITESPACE_PATTERN}[\w+/-]++)?",
        re.ASCII,
    ),
    re.compile(rf"(?<!\\){_BASE64_DIGIT}++", re.ASCII),
    6,
    _decode_base64,
)
_HEX_LINE = r"(?:[0-9A-Fa-f]{32,}+|(?:[0-9A-Fa-f]{2}:){8,}+[0-9A-Fa-f]*+)"
_HEX = _Encoding(
    re.compile(
        rf"{_HEX_LINE}(?:{_WHITESPACE_PATTERN}{_HEX_LINE})*+(?:{_WHITESPACE_PATTERN}[0-9A-Fa-f:]++)?",
        re.ASCII,
    ),
    re.compile(r"[0-9A-Fa-f]+"),
    4,
    _decode_hex,
)


def _identify_secret(data: bytes, start: int) -> tuple[str | None, int]:
    """Return the kind of secret at `start`, if any, and the end offset of the bytes consumed."""
    if key := identify_key(data, start):
        return key
    if printable := _PRINTABLE.match(data, start):
        has_secret = any(
            span.kind != "hex" for span in find_secrets(printable[0].decode())
        )
        return "wrapped_secret" if has_secret else None, printable.end()
    return None, start


def _find_jwts(text: str) -> Iterator[Span]:
    """Yield spans of JSON Web Tokens whose structure is consistent with the header's algorithm."""
    for match in _JWT_CANDIDATE.finditer(text):
        parts = match[1].split(".")
        try:
            header = json.loads(_decode_base64(parts[0]))
        except (ValueError, RecursionError):
            continue
        if not isinstance(header, dict) or not isinstance(header.get("alg"), str):
            continue
        if "enc" in header and len(parts) == 5 and all(parts[2:]):
            yield Span("encrypted_token", *match.span(1))
        elif len(_decode_base64(parts[2])) in _SIGNATURE_SIZES.get(header["alg"], ()):
            yield Span(
                "signed_token", match.start(), match.start() + len(".".join(parts[:3]))
            )


def _find_basic_auth(text: str) -> Iterator[Span]:
    """Yield spans of HTTP Basic auth credentials that decode to a username and password."""
    for match in _BASIC_AUTH.finditer(text):
        if len(match[1]) % 4 == 0 and _CREDENTIALS.fullmatch(_decode_base64(match[1])):
            yield Span("basic_login", *match.span(1))


def _candidate_mask(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)


def _scan_batch(texts: pa.Array, *, with_names: bool = False) -> pa.Array:
    find = functools.partial(find_secrets, with_names=with_names)
    texts_with_flags = zip(texts, _candidate_mask(texts).to_pylist())
    spans = [
        find(text.as_py()) if is_candidate else []
        for text, is_candidate in texts_with_flags
    ]
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    return pa.array(spans, pa.list_(span_type))


def _redact_batch(placeholder: str, texts: pa.Array) -> pa.Array:
    is_candidate = _candidate_mask(texts)
    redacted = [
        _redact(text.as_py(), placeholder) for text in texts.filter(is_candidate)
    ]
    return pc.replace_with_mask(texts, is_candidate, pa.array(redacted, texts.type))


def _redact(text: str, placeholder: str) -> str:
    parts, cursor = [], 0
    for span in find_secrets(text):
        if span.start > cursor or not parts:
            parts += [text[cursor : span.start], placeholder]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
