"""Pre-tokenize text into words for byte-pair encoding (BPE), as configured in the tokenizer file.

Texts are first split into *chunks* before each space that precedes a word. Words never cross chunk boundaries, so only
the distinct chunks in a batch need to be normalised and pre-tokenized.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Sequence
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wearline.llm.batches import to_list_array

# Byte-level vocabularies map these bytes to themselves, and all other bytes to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_OF_CHARACTER = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), 256)
)

# Prefix that distinguishes special tokens from words; this byte never occurs in UTF-8.
SPECIAL_MARK = b"\xff"

# Split pattern and normalisers for vocabularies with an end-of-word suffix.
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
_WORD_END_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _CONTRACTIONS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_END_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# UTF-8 lead bytes of characters that cannot be whitespace. Non-ASCII whitespace starts with one of four bytes.
_IS_WORD_START = np.arange(256) > 0x20
_IS_WORD_START[[0xC2, 0xE1, 0xE2, 0xE3]] = False

# *Plain* characters are already in NFC and have the same category and lowercase form in all Unicode versions. Excludes
# dotted capital I (its lowercase contains a combining mark) and capital sigma (its lowercase depends on context).
PLAIN_RANGES = {
    "Latin": ((0x0000, 0x012F), (0x0131, 0x02FF), (0x1E00, 0x1E9B), (0x1EA0, 0x1EF9)),
    "Greek": ((0x0388, 0x038A), (0x038E, 0x03A1), (0x03A4, 0x03CE)),
    "Cyrillic": ((0x0400, 0x0482), (0x048A, 0x04FF)),
    "Hebrew": ((0x05D0, 0x05EA),),
    "Arabic": ((0x0621, 0x063A), (0x0640, 0x064A), (0x0660, 0x0669)),
    "punctuation": (
        (0x2010, 0x2027),
        (0x3001, 0x3003),
        (0x3008, 0x3011),
        (0xFF01, 0xFF5E),
    ),
    "kana": ((0x3041, 0x3094), (0x30A1, 0x30FC)),
    "Han": ((0x4E00, 0x9FA5),),
    "Hangul": ((0xAC00, 0xD7A3),),
}
_PLAIN_SPANS = [span for spans in PLAIN_RANGES.values() for span in spans]
_NON_PLAIN_PATTERN = (
    "[^"
    + "".join(rf"\x{{{first:X}}}-\x{{{last:X}}}" for first, last in _PLAIN_SPANS)
    + "]"
)
_PLAIN_SPACES = " \t\n\x0b\x0c\r\x85\xa0"
_CHUNK_END = "\uffff"


def token_to_bytes(token: str) -> bytes:
    """Decode a byte-level token to its raw bytes."""
    return token.translate(BYTE_OF_CHARACTER).encode("latin-1")


def split_into_chunks(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return a zero-copy array of the chunks of all texts, and each text's offsets into that array."""
    texts = texts.cast(pa.string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    is_boundary = np.zeros(len(data) + 1, bool)
    space_idx = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[space_idx] = _IS_WORD_START[data[space_idx + 1]]
    is_boundary[offsets - offsets[0]] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32) + offsets[0]
    return pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    ), np.searchsorted(boundaries, offsets)


class WordSplitter:
    """Pre-tokenizer for the two common byte-level tokenizer configurations.

    One preserves all text and attaches a space to the following word. The other lowercases and drops whitespace.
    Plain chunks take a fast path that uses a single regex. All others fall back to the tokenizer file's normaliser
    and pre-tokenizer, because the result depends on the Unicode tables those were built with.
    """

    def __init__(self, spec: dict, special_tokens: Sequence[str]):
        self._specials = sorted(special_tokens, key=len, reverse=True)
        self._steps = {name: spec[name] for name in ("normalizer", "pre_tokenizer")}
        pre_tokenizer = spec["pre_tokenizer"] or {}
        *split_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        config = spec["normalizer"], split_steps, last_step.get("use_regex", True)
        word_end_config = (
            {"type": "Sequence", "normalizers": _WORD_END_NORMALIZERS},
            [_WORD_END_SPLIT],
            False,
        )
        self.keeps_text = config == (None, [], True)
        is_byte_level = (
            last_step.get("type") == "ByteLevel" and not last_step["add_prefix_space"]
        )
        if not (is_byte_level and (self.keeps_text or config == word_end_config)):
            raise ValueError(
                f"This way of normalising and splitting text is not supported: {self._steps}"
            )

    def split(self, chunks: pa.StringArray) -> pa.ListArray:
        """Split each chunk into words, returned as bytes."""
        needs_fallback = pc.match_substring_regex(chunks, _NON_PLAIN_PATTERN)
        for special_token in self._specials:
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring(chunks, special_token)
            )
        plain_words = self._split_plain(chunks.filter(pc.invert(needs_fallback)))
        if not needs_fallback.true_count:
            return plain_words
        fallback_words = pa.array(
            map(self._split_any, chunks.filter(needs_fallback).to_pylist()),
            plain_words.type,
        )
        order = np.argsort(needs_fallback.to_numpy(zero_copy_only=False), kind="stable")
        return pa.concat_arrays([plain_words, fallback_words]).take(np.argsort(order))

    def _split_plain(self, chunks: pa.StringArray) -> pa.ListArray:
        joined = _CHUNK_END.join([*chunks.to_numpy(zero_copy_only=False), ""])
        matches = pa.array(
            self._plain_pattern.findall(joined if self.keeps_text else joined.lower()),
            pa.string(),
        )
        is_delimiter = pc.equal(matches, _CHUNK_END).to_numpy(zero_copy_only=False)
        end_offsets = np.flatnonzero(is_delimiter) - np.arange(len(chunks))
        return to_list_array(
            np.concatenate([[0], end_offsets]),
            matches.filter(~is_delimiter).cast(pa.binary()),
        )

    def _split_any(self, chunk: str) -> list[bytes]:
        words = []
        for index, part in enumerate(
            self._special_pattern.split(chunk) if self._specials else [chunk]
        ):
            if index % 2:
                words.append(SPECIAL_MARK + part.encode())
            else:
                normalized = (
                    part
                    if self.keeps_text
                    else self._file_steps.normalizer.normalize_str(part)
                )
                words += [
                    token_to_bytes(word)
                    for word, _ in self._file_steps.pre_tokenizer.pre_tokenize_str(
                        normalized
                    )
                ]
        return words

    @cached_property
    def _plain_pattern(self) -> re.Pattern:
        char_classes = {"L": "", "N": "", "other": ""}
        plain_chars = "".join(
            "".join(map(chr, range(first, last + 1))) for first, last in _PLAIN_SPANS
        )
        for category, characters in groupby(
            sorted({*plain_chars, *plain_chars.lower()} - {*_PLAIN_SPACES}),
            unicodedata.category,
        ):
            char_classes[
                category[0] if category[0] in char_classes else "other"
            ] += re.escape("".join(characters))
        letter, number, other, space = (
            f"[{characters}]" for characters in (*char_classes.values(), _PLAIN_SPACES)
        )
        if self.keeps_text:
            word_pattern = f" ?{letter}+| ?{number}+| ?{other}+|{space}+(?={space}|{_CHUNK_END})|{space}+"
        else:
            word_pattern = f"{letter}+|{number}|{other}+"
        return re.compile(f"{_CHUNK_END}|{_CONTRACTIONS}|{word_pattern}")

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, self._specials))})")

    @cached_property
    def _file_steps(self) -> Tokenizer:
        return Tokenizer.from_str(
            json.dumps(
                self._steps | {"model": {"type": "BPE", "vocab": {}, "merges": []}}
            )
        )
