"""Byte-pair encoding and decoding (Sennrich et al., 2016) using batched merge rounds.

The symbols of all distinct words in a batch are stored in one flat array. Each round merges every occurrence of each
word's lowest-ranked pair, then looks up the ranks of the new pairs by binary search in the sorted pair keys.
The token ids match those from the ``tokenizers`` library without added special tokens, truncation or padding.
"""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.batches import apply_kernel, to_list_array, lengths_to_offsets
from wearline.llm.text import to_valid_utf8
from wearline.llm.word_splitting import (
    BYTE_OF_CHARACTER,
    SPECIAL_MARK,
    WordSplitter,
    split_into_chunks,
    token_to_bytes,
)

# Larger slices deduplicate better, since a smaller fraction of their words is distinct.
ENCODING_SLICE_BYTES = 6 * 2**20

_NO_MERGE = np.iinfo(np.int32).max
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(docs: DataFrame, vocabulary: Vocabulary, column: str = "text") -> DataFrame:
    """Tokenize the full text into an ``ids`` column, without a shuffle. Null or empty text produces an empty list."""
    ids = apply_kernel(
        vocabulary.encode, to_valid_utf8(column), "array<int>", ENCODING_SLICE_BYTES
    )
    return docs.withColumn("ids", ids)


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, column: str = "ids"
) -> DataFrame:
    """Decode token ids, including special tokens, into a ``decoded`` text column.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD. If
    the vocabulary has no decoder, the raw token strings are joined with spaces.
    """
    return encoded.withColumn(
        "decoded", apply_kernel(vocabulary.decode, F.col(column), "string")
    )


class Vocabulary:
    """A byte-level BPE model from a ``tokenizers`` JSON file. Pickled in the task closure (about 2 MB for 50k ids)."""

    def __init__(self, path: str | os.PathLike):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model, added = spec["model"], spec["added_tokens"]
        options = [model.get(name) for name in _MODEL_OPTIONS] + [
            t[name] for t in added for name in _TOKEN_OPTIONS
        ]
        decoder = (spec["decoder"] or {}).get("type")
        if model["type"] != "BPE" or any(options) or decoder not in (None, "ByteLevel"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        self.specials: dict[str, int] = {
            token["content"]: token["id"] for token in added
        }
        self._splitter = WordSplitter(spec, list(self.specials))

        ids = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        alphabet = [
            chr(code) for code in sorted(BYTE_OF_CHARACTER, key=BYTE_OF_CHARACTER.get)
        ]
        self._byte_ids = np.int32(
            [
                ids[character + suffix]
                for suffix in ("", word_suffix)
                for character in alphabet
            ]
        )
        self._read_merges(model["merges"], ids)

        id_to_bytes = {
            token_id: token_to_bytes(token) if decoder else token.encode()
            for token, token_id in ids.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.specials.items()
        }
        self.size = max(id_to_bytes) + 1
        self._tokens = pa.array(map(id_to_bytes.get, range(self.size)), pa.binary())
        self._separator = b"" if decoder else b" "
        self.is_lossless = (
            bool(decoder) and self._splitter.keeps_text and not word_suffix
        )

    @classmethod
    def named(cls, file_name: str, folder: str | None = None) -> Vocabulary:
        """Load ``file_name`` from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError(
                f"Name the folder that holds {file_name}, or set TOKENIZER_DIR."
            )
        return cls(Path(folder, file_name))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as token ids, splitting each distinct chunk and merging each distinct word only once."""
        chunks, chunk_offsets = split_into_chunks(texts)
        chunks = chunks.dictionary_encode()
        split = self._splitter.split(chunks.dictionary)
        # Prepend the special tokens so that they get the lowest dictionary indices.
        specials = pa.array(
            [SPECIAL_MARK + token.encode() for token in self.specials], pa.binary()
        )
        words = pa.concat_arrays([specials, split.values]).dictionary_encode()
        merged = self._merge(words.dictionary[len(specials) :])
        word_ids = pa.concat_arrays(
            [pa.array([[id_] for id_ in self.specials.values()], merged.type), merged]
        )
        chunk_ids = _concat_lists(
            word_ids.take(words.indices[len(specials) :]), split.offsets
        )
        return _concat_lists(chunk_ids.take(chunks.indices), chunk_offsets)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0))
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= self.size))
        )
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid())[offsets],
            )
        texts = pc.binary_join(to_list_array(offsets, tokens), self._separator)
        return pa.array(
            [
                text.decode(errors="replace")
                for text in texts.to_numpy(zero_copy_only=False)
            ],
            pa.string(),
        )

    def _read_merges(self, merges: list[str | list[str]], ids: dict[str, int]) -> None:
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        left, right, merged = (
            np.int32([(ids[a], ids[b], ids[a + b]) for a, b in pairs]).reshape(-1, 3).T
        )
        # Merging all occurrences of a pair at once is only correct if it cannot create a lower-ranked pair.
        ranks = np.arange(len(pairs))
        creation_rank = np.full(max(ids.values()) + 1, -1)
        np.maximum.at(creation_rank, merged, ranks)
        if (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any():
            raise ValueError(
                "Every merge must rank after the merges that make its two halves."
            )
        keys = _pair_keys(left, right)
        order = np.argsort(keys)
        self._sorted_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._rank_of_key = np.append(order, _NO_MERGE).astype(np.int32)
        self._id_of_rank = merged.copy()
        self._longest_token = max((len(a + b) for a, b in pairs), default=1)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        indices = np.searchsorted(self._sorted_keys, keys)
        return np.where(
            self._sorted_keys[indices] == keys, self._rank_of_key[indices], _NO_MERGE
        )

    @cached_property
    def _byte_pair_ranks(self) -> np.ndarray:
        """Rank lookup table for all byte pairs, cached because every word starts as a sequence of bytes."""
        return self._ranks(self._byte_ids[:, None], self._byte_ids[None, :])

    def _merge(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return each word's token ids. ``ranks[i]`` ranks symbol pair (i, i + 1); each round drops finished words."""
        offsets = lengths_to_offsets(pc.binary_length(words))
        content = pc.binary_join(to_list_array(np.array([0, len(words)]), words), b"")[
            0
        ].as_py()
        is_last = np.zeros(len(content), bool)
        is_last[offsets[1:] - 1] = True
        codes = np.frombuffer(content, np.uint8) + is_last * np.int16(256)
        symbols = self._byte_ids[codes]
        byte_pos = np.arange(len(codes), dtype=np.int32)
        ranks = np.where(
            is_last, _NO_MERGE, self._byte_pair_ranks[codes, np.roll(codes, -1)]
        )
        id_at_byte = symbols.copy()

        while len(symbols):
            lengths = np.diff(np.flatnonzero(is_last), prepend=-1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, lengths.cumsum() - lengths), lengths
            )
            is_active = min_ranks != _NO_MERGE
            should_merge = (ranks == min_ranks) & is_active
            if lengths.max() > 8 * self._longest_token:
                should_merge |= _find_local_rank_minima(ranks, self._longest_token)
            left = _without_overlaps(np.flatnonzero(should_merge))
            id_at_byte[byte_pos[left]] = symbols[left] = self._id_of_rank[ranks[left]]
            id_at_byte[byte_pos[left + 1]] = -1
            is_last[left], is_active[left + 1], ranks[left] = (
                is_last[left + 1],
                False,
                -1,
            )
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            byte_pos = byte_pos[active]
            ranks = ranks[active]
            is_last = is_last[active]

            merged = np.flatnonzero(ranks < 0)
            ranks[merged] = _NO_MERGE
            changed = np.concatenate([merged - 1, merged])
            changed = changed[~is_last[changed]]
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])

        is_token_start = id_at_byte >= 0
        return to_list_array(
            lengths_to_offsets(is_token_start)[offsets], id_at_byte[is_token_start]
        )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _find_local_rank_minima(ranks: np.ndarray, radius: int) -> np.ndarray:
    """Return a mask of pairs in a long word that are safe to merge early, as no pair within ``radius`` ranks lower.

    Any merge that could consume one of their symbols first would have to start from such a lower-ranked pair. In a
    run of identical pairs, each one also depends on those before it.
    """
    indices = np.arange(len(ranks), dtype=np.int32)
    block_min = np.pad(np.minimum.reduceat(ranks, indices[::radius]), 1, mode="edge")
    local_min = np.minimum.reduce(
        [block_min[:-2], block_min[1:-1], block_min[2:]]
    ).repeat(radius)[: len(ranks)]
    last_deferred = np.maximum.accumulate(
        np.where((ranks > local_min) | (ranks == _NO_MERGE), indices, -1)
    )
    return last_deferred < np.maximum.accumulate(
        indices * (np.diff(ranks, prepend=ranks[:1]) != 0)
    )


def _without_overlaps(positions: np.ndarray) -> np.ndarray:
    """Drop overlapping pairs, as in ``aaaa``, keeping the first, third, etc. of each run of consecutive positions."""
    is_consecutive = np.diff(positions, prepend=-2) == 1
    run_starts = np.maximum.accumulate(np.where(is_consecutive, 0, positions))
    return positions[(positions - run_starts) & 1 == 0]


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray | pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
