"""Whitespace, tokenization and case conversion helpers for Spark columns and Arrow arrays."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from wearline.llm.batches import lengths_to_offsets

WHITESPACE = " \t\n\x0b\x0c\r"


def null_to_empty(text: str | Column) -> Column:
    return F.coalesce(text, F.lit(""))


def to_valid_utf8(text: str | Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return F.make_valid_utf8(null_to_empty(text))


def digest(text: str | Column) -> Column:
    """Return the first 128 bits of the text's SHA-256, a compact key for text that is too large to shuffle."""
    return F.unhex(F.substring(F.sha2(null_to_empty(text), 256), 1, 32))


def extract_words(text: str | Column) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(r"[^ \t-\r]+"), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_whitespace(text: str | Column) -> Column:
    """Collapse whitespace to single spaces and trim. The pattern skips single spaces, which need no replacement."""
    return F.trim(F.regexp_replace(text, r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "))


def split_words(texts: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into a flat word array and offsets, where text i has ``words[offsets[i]:offsets[i + 1]]``."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten().cast(pa.binary())
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return (
        tokens.filter(is_word),
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )
