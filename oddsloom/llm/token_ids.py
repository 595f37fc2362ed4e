"""Encode text as little-endian uint32 token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import struct
import unicodedata
from collections.abc import Sequence
from functools import cached_property

from tokenizers import Tokenizer

from oddsloom.functions.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Per-worker cache limits: the maximum number of words, and the maximum size of a cached word in bytes.
MAX_REMEMBERED, _MAX_WORD_BYTES = 1 << 20, 48

# Pipeline steps of a lowercasing tokenizer with end-of-word markers. None depends on context across whitespace.
_WORDWISE_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_WORDWISE_SPLITTER = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
}
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_INVISIBLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LEVEL = {byte: 0x100 + index for index, byte in enumerate(_INVISIBLE_BYTES)}


class Encoder:
    """Produces the same ids as the tokenizer defined by the JSON ``config``, without adding special tokens.

    The library takes over a second per megabyte, so when the tokenizer handles each word independently, the ids
    of each distinct word are computed once and cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, config: str) -> None:
        self.config = config

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text. Invalid bytes are replaced with U+FFFD."""
        if self._word_ids is not None:
            return [
                b"".join(map(self._word_ids.__getitem__, text.split()))
                for text in texts
            ]
        return [
            _encode_whole_text(self._tokenizer, text.decode(errors="replace"))
            for text in texts
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.config)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_ids(self) -> _WordIdCache | None:
        pipeline = json.loads(self.config)
        is_wordwise = (
            pipeline["normalizer"] == _WORDWISE_NORMALIZER
            and pipeline["pre_tokenizer"] == _WORDWISE_SPLITTER
            and not pipeline["model"].get("dropout")
            and all(_is_markup(token["content"]) for token in pipeline["added_tokens"])
        )
        return _WordIdCache(self._tokenizer) if is_wordwise else None


class _WordIdCache(dict):
    """Cache of token ids by word. When full, evicts the newest entries, since frequent words tend to appear first."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.split_pre_token = tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        ids = self._work_out(word.decode(errors="replace"))
        if len(self) >= MAX_REMEMBERED:
            for _ in range(len(self) // 4 + 1):
                self.popitem()
        if len(word) <= _MAX_WORD_BYTES:
            self[word] = ids
        return ids

    def _work_out(self, word: str) -> bytes:
        """Encode one word. A run of plain letters is a single pre-token, so it is passed directly to the model."""
        letters = word.rstrip(".,;:!?")
        lowercased = letters.lower()
        if not (
            _is_plain(letters) and (lowercased == letters or _is_plain(lowercased))
        ):
            return _encode_whole_text(self.tokenizer, word)
        if lowercased != word:
            return self[lowercased.encode()] + self[word[len(letters) :].encode()]
        pre_token = (
            word
            if word.isascii()
            else word.encode().decode("latin-1").translate(_BYTE_LEVEL)
        )
        return _ids_to_bytes([token.id for token in self.split_pre_token(pre_token)])


def _is_plain(text: str) -> bool:
    """Check for NFC-normalized letters only. Capital sigma is excluded because only Python lowercases it by position."""
    return text.isalpha() and (
        text.isascii() or unicodedata.is_normalized("NFC", text) and "Σ" not in text
    )


def _is_markup(token: str) -> bool:
    return token.startswith("<") and len(token.split()) == 1 and token.endswith(">")


def _encode_whole_text(tokenizer: Tokenizer, text: str) -> bytes:
    return _ids_to_bytes(tokenizer.encode(text, add_special_tokens=False).ids)


def _ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
