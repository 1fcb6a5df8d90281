"""A byte-level BPE vocabulary that encodes and decodes whole Arrow arrays.

Token ids are packed into binary values as little-endian unsigned 32-bit integers. Training data
loaders memory-map this format, and Spark can transfer it without processing individual ids.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 10_000

# Cap the word length, because `tiktoken` encoding time can be quadratic in it.
_ORDINARY_WORD_BYTES = 1000

# The pre-tokenization pattern that byte-level tokenizers apply before BPE merges.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Characters classified identically by all Unicode versions, and hence all regex engines: Latin,
# Greek, Cyrillic, Hebrew, Arabic, punctuation, kana, common Han, Hangul and full-width forms.
STABLE_CHARACTERS = (
    "!-~\u00a1-\u024f\u0391-\u03a1\u03a3-\u03ce\u0400-\u0481\u05d0-\u05ea\u0621-\u063a\u0641-\u0652"
    "\u2010-\u2027\u2030-\u203e\u3001\u3002\u3041-\u3096\u30a1-\u30fc\u4e00-\u9fa5\uac00-\ud7a3"
    "\uff01-\uff5e"
)

# Matches the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_MASK = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


def read_tokenizer_definition(path: str | None = None) -> str:
    """The text of a `tokenizers` file; by default of `byte_bpe_50k.json` in `$TOKENIZER_DIR`.

    Raises:
        ValueError: It is not a plain byte-level BPE, whose words can be encoded one by one.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["model"].get("type") != "BPE"
        or config["model"].get("dropout")
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


@functools.lru_cache(maxsize=1)
def vocabulary_of(definition: str) -> Vocabulary:
    """Return the vocabulary, cached per process to avoid rebuilding it for each task."""
    return Vocabulary(definition)


@functools.lru_cache(maxsize=1)
def spellings_of(definition: str) -> pa.Array:
    """Return the bytes of each token, indexed by token id."""
    # Byte-level tokenizer files keep printable bytes as is and map the rest to U+0100 and above.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(printable)), start=0x100)
    )
    config = json.loads(definition)
    by_id = {
        token_id: token.translate(unicode_to_byte).encode("latin-1", "replace")
        for token, token_id in config["model"]["vocab"].items()
    } | {token["id"]: token["content"].encode() for token in config["added_tokens"]}
    return pa.array(
        [by_id.get(token_id, b"") for token_id in range(max(by_id) + 1)],
        pa.large_binary(),
    )


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of binary `values` and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` into binary values at the given element `offsets`, without copying it."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_runs(values: pa.Array, run_offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary `values` between consecutive indices in `run_offsets`."""
    data, offsets = flatten(values)
    return split_at_offsets(data, offsets[run_offsets])


def word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets at which texts can be split without changing their token ids.

    Splits occur at whitespace that follows non-whitespace. No token spans such a boundary, and the
    split pattern has no lookbehind or lookahead across it.
    """
    spaces = np.flatnonzero((data == 0x20) | (data == 0x0A))
    prev_bytes = data.take(spaces - 1, mode="clip")
    after_multibyte_space = (prev_bytes >= 0x80) & _MULTIBYTE_SPACE_MASK[
        data.take(spaces - 2, mode="clip")
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[(prev_bytes > 0x20) & ~after_multibyte_space]] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Vocabulary:
    """A BPE encoder that produces the same token ids as `tokenizers`, several times faster.

    Each distinct word in an array is encoded once. Ordinary words take a fast path through
    `tiktoken`, using this vocabulary's merge ranks. Words that the two libraries might encode
    differently fall back to `tokenizers`.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        token_bytes = spellings_of(definition)
        self._token_sizes = np.diff(flatten(token_bytes)[1])
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_rank = None
        if _ids_are_merge_ranks(config["model"], self._tokenizer):
            tokens = token_bytes[: 256 + len(config["model"]["merges"])].to_pylist()
            ranks = {token: rank for rank, token in enumerate(tokens)}
            self._by_rank = tiktoken.Encoding(
                "words",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Texts must be UTF-8 and non-null."""
        data, text_offsets = flatten(texts)
        offsets = word_offsets(data, text_offsets)
        dict_encoded = split_at_offsets(data, offsets).dictionary_encode()
        words = dict_encoded.dictionary.cast(pa.large_string())
        fast_mask = self._is_ordinary(words)
        chunks = [
            *self._encode_together(words.filter(fast_mask)),
            self._ask(words.filter(~fast_mask)),
        ]
        positions = (
            np.where(
                fast_mask, fast_mask.cumsum(), fast_mask.sum() + (~fast_mask).cumsum()
            )
            - 1
        )
        ids = pa.concat_arrays(chunks).take(positions).take(dict_encoded.indices)
        return concat_runs(ids, np.searchsorted(offsets, text_offsets))

    def regroup(self, ids: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
        """Split a sequence of token ids at the given byte offsets into the decoded text."""
        token_ends = np.cumsum(self._token_sizes[ids])
        return split_at_offsets(
            ids, np.searchsorted(token_ends, byte_offsets, side="right")
        )

    def _is_ordinary(self, words: pa.Array) -> np.ndarray:
        mask = pc.match_substring_regex(words, f"^[ \t\r\n]*[{STABLE_CHARACTERS}]+$")
        mask = pc.and_(
            mask, pc.less_equal(pc.binary_length(words), _ORDINARY_WORD_BYTES)
        )
        for token in self._added_tokens:
            mask = pc.and_not(mask, pc.match_substring(words, token))
        return mask.to_numpy(zero_copy_only=False) & (self._by_rank is not None)

    def _encode_together(self, words: pa.Array) -> Iterator[pa.Array]:
        """Batch-encode words, inserting a newline before any that lack leading whitespace."""
        for start in range(0, len(words), _WORDS_PER_CALL):
            data, offsets = flatten(words[start : start + _WORDS_PER_CALL])
            needs_newline = data[offsets[:-1]] > 0x20
            text = np.insert(data, offsets[:-1][needs_newline], 0x0A).tobytes().decode()
            ids = self._by_rank.encode_to_numpy(text, disallowed_special=()).astype(
                ID_TYPE
            )
            sizes = np.column_stack([needs_newline, np.diff(offsets)])
            yield self.regroup(ids, np.append(0, sizes.cumsum()))[1::2]

    def _ask(self, words: pa.Array) -> pa.Array:
        encode = functools.partial(self._tokenizer.encode, add_special_tokens=False)
        ids = [
            np.array(encode(word).ids, ID_TYPE).tobytes() for word in words.to_pylist()
        ]
        return pa.array(ids, pa.large_binary())


def _ids_are_merge_ranks(model: dict, tokenizer: Tokenizer) -> bool:
    """Check whether greedily merging by lowest token id is equivalent to applying the merge rules.

    This holds if ids follow the merge order and each token's bytes encode to exactly that token.
    """
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return all(
        [token.id for token in tokenizer.model.tokenize(left + right)] == [token_id]
        for token_id, (left, right) in enumerate(merges, start=256)
    )
