"""Byte-level BPE encoding that produces the same token ids as the tokenizers library at a fraction of the cost.

A byte-level tokenizer never merges a visible character with following whitespace, or a letter or digit with
following punctuation. Texts are split at those boundaries, each distinct word is encoded once, and the per-word ids
are concatenated. The faster tiktoken is used for words where it is guaranteed to produce the same ids.
"""

from __future__ import annotations

import json
import string
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from pricedesk.functions.text import WHITE_SPACE
from pricedesk.llm.arrays import (
    binary_array,
    byte_view,
    slice_batches,
    list_array,
    lengths_to_offsets,
    python_strings,
)
from pricedesk.llm.vocabulary import bytes_to_unicode

# Pre-tokenization pattern that byte-level tokenizers apply before BPE merges.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Latin, Cyrillic, punctuation, kana, ideographs and Hangul whose character classes are stable across Unicode versions.
_STABLE_UNICODE_PATTERN = (
    r"^[\x{0}-\x{233}\x{400}-\x{481}\x{2010}-\x{2027}\x{3041}-\x{3094}\x{30A1}-\x{30FA}"
    r"\x{4E00}-\x{9FA5}\x{AC00}-\x{D7A3}]*$"
)
_SEPARATOR = "\U0010ffff"


class ByteTokenizer(NamedTuple):
    """A parsed tokenizer file: its raw ``content``, the bytes of its ``tokens`` by id, and the ``special`` token ids.

    ``regular`` is true if the merges produce tokens in id order and every token's bytes encode to that single token.
    In that case, merging by the resulting token id, as tiktoken does, is equivalent to merging by pair rank.
    """

    content: str
    tokens: list[bytes]
    special: frozenset[int]
    regular: bool

    @classmethod
    def from_file(cls, path: str) -> ByteTokenizer:
        """Load a tokenizer file. Raise ``ValueError`` for unsupported tokenizers rather than produce wrong ids."""
        content = Path(path).read_text(encoding="utf-8")
        spec = json.loads(content)
        if not _is_supported(spec):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        vocab = spec["model"]["vocab"]
        byte_decoder = {ord(char): byte for byte, char in enumerate(bytes_to_unicode())}
        special = {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        ordinary = {
            i: token.translate(byte_decoder).encode("latin-1")
            for token, i in vocab.items()
            if i not in special
        }
        merged = [
            "".join(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in spec["model"]["merges"]
        ]
        in_id_order = [vocab[token] for token in merged] == sorted(
            i for i, token in ordinary.items() if len(token) > 1
        )
        model = Tokenizer.from_str(content).model
        tokens = ordinary | special
        regular = in_id_order and all(
            len(model.tokenize(token)) == 1 for token in merged
        )
        return cls(
            content,
            [tokens.get(i, b"") for i in range(max(tokens) + 1)],
            frozenset(special),
            regular,
        )


class ByteEncoder:
    """Per-task encoder that caches the token ids of distinct words until the cache reaches ``memory_bytes``."""

    def __init__(self, tokenizer: ByteTokenizer, memory_bytes: int = 4 << 20) -> None:
        self._tokenizer = tokenizer
        self._memory_bytes = memory_bytes
        self._special = [tokenizer.tokens[i] for i in tokenizer.special]
        self._cut_tables = _cut_tables(self._special)
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without truncation or added special tokens. Nulls are treated as empty."""
        data, offsets = byte_view(texts)
        before, after = (
            np.frombuffer(data.tobytes().translate(table), np.uint8)
            for table in self._cut_tables
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1], is_boundary[offsets] = before[:-1] & after[1:], True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids_per_word = self._look_up(words.dictionary).take(words.indices)
        return list_array(
            ids_per_word.values,
            ids_per_word.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        indices = np.array(pc.index_in(words, self._words).fill_null(-1))
        misses = np.flatnonzero(indices < 0)
        use_fast_path = self._is_usual(words.take(misses))
        fast_words = words.take(misses[use_fast_path])
        fallback_words = words.take(misses[~use_fast_path])
        indices[np.append(misses[use_fast_path], misses[~use_fast_path])] = len(
            self._words
        ) + np.arange(len(misses))
        fallback_ids = map(
            self._merge_by_library, slice_batches([fallback_words], 1 << 14)
        )
        ids = pa.concat_arrays(
            [
                self._ids,
                *map(self._merge_fast, slice_batches([fast_words])),
                *fallback_ids,
            ]
        )
        if self._words.nbytes + self._ids.nbytes < self._memory_bytes:
            self._words, self._ids = (
                pa.concat_arrays([self._words, fast_words, fallback_words]),
                ids,
            )
        return ids.take(indices)

    def _is_usual(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the words that both libraries encode identically, regardless of their Unicode versions."""
        is_safe = np.array(
            pc.match_substring_regex(words.view(pa.string()), _STABLE_UNICODE_PATTERN),
            bool,
        )
        for token in self._special:
            is_safe &= ~np.array(pc.match_substring(words, token), bool)
        return is_safe & self._tokenizer.regular

    def _merge_fast(self, words: pa.Array) -> pa.ListArray:
        joined = pc.binary_join(
            list_array(words.view(pa.string()), [0, len(words)]), _SEPARATOR
        )[0].as_py()
        ids = self._fast.encode_to_numpy(
            joined + _SEPARATOR, allowed_special="all"
        ).astype(np.int32)
        ends = np.flatnonzero(ids == len(self._tokenizer.tokens))
        return list_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _merge_by_library(self, words: pa.Array) -> pa.ListArray:
        """Encode all words in one tokenizers call, then split the ids per word using byte offsets."""
        strings = python_strings(words)
        ids = self._library.encode_batch_fast(
            [strings], is_pretokenized=True, add_special_tokens=False
        )[0].ids
        token_offsets = lengths_to_offsets(
            [len(self._tokenizer.tokens[i]) for i in ids]
        )
        _, word_offsets = byte_view(pa.array(strings, pa.string()))
        return list_array(
            np.array(ids, np.int32), np.searchsorted(token_offsets, word_offsets)
        )

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        tokens = self._tokenizer.tokens
        special = self._tokenizer.special
        ranks = {
            token: i for i, token in enumerate(tokens) if token and i not in special
        }
        separator = {_SEPARATOR: len(tokens)}
        return tiktoken.Encoding(
            "words",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=separator,
        )

    @cached_property
    def _library(self) -> Tokenizer:
        hf_tokenizer = Tokenizer.from_str(self._tokenizer.content)
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        return hf_tokenizer


def _cut_tables(special_tokens: list[bytes]) -> tuple[bytes, bytes]:
    """Build (before, after) bit flag lookup tables. Adjacent bytes whose flags overlap always mark a token boundary."""
    space_last_bytes = {
        space.encode()[-1] for space in WHITE_SPACE + "\N{MONGOLIAN VOWEL SEPARATOR}"
    }
    visible_last_bytes = [
        byte for byte in range(0x21, 0xC0) if byte not in space_last_bytes
    ]
    before, after = np.zeros((2, 256), np.uint8)
    before[visible_last_bytes] = after[list(string.whitespace.encode())] = 1
    before[list((string.ascii_letters + string.digits).encode())] |= 2
    after[list(string.punctuation.encode())] = 2
    for token in special_tokens:
        for first, second in pairwise(token):
            after[second] &= ~before[first]
    return before.tobytes(), after.tobytes()


def _is_supported(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    return (
        model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or spec["normalizer"])
        and not any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
