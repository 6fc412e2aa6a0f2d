"""A BPE vocabulary with end-of-word suffixes, loaded from a ``tokenizers`` library file, and its pre-tokenizer.

The library is used only for Unicode operations: NFC normalization, lowercasing and character classification. Its
Unicode tables are of different versions than Python's, and token ids must not depend on that difference.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from pricedesk.llm.arrays import (
    binary_array,
    code_points,
    list_array,
    map_characters,
    lengths_to_offsets,
)

# The supported tokenizer configuration.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_CHAR_CLASS_PATTERNS = {_SPACE: r"\s", _LETTER: r"\p{L}", _NUMBER: r"\p{N}"}
# Bytes that map to themselves in token strings. The others map, in order, to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token strings by id, ids of word-internal and word-final bytes, merges and special tokens.

    ``ranks`` maps each mergeable pair of ids to its merge rank, and ``merged`` maps each rank to the resulting id.
    """

    tokens: list[str | None]
    inner_bytes: list[int]
    last_bytes: list[int]
    ranks: dict[tuple[int, int], int]
    merged: list[int]
    special: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a tokenizer file. Raise ValueError for unsupported configurations, which would produce incorrect ids."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_supported(spec):
            raise ValueError(
                f"{path} is not a lower-casing byte-pair tokenizer with word ends"
            )
        token_to_id = spec["model"]["vocab"]
        end_suffix = spec["model"]["end_of_word_suffix"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        id_to_token = {
            token_id: token
            for token, token_id in (token_to_id | special_tokens).items()
        }
        byte_chars = bytes_to_unicode()
        return cls(
            tokens=[
                id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)
            ],
            inner_bytes=[token_to_id[char] for char in byte_chars],
            last_bytes=[token_to_id[char + end_suffix] for char in byte_chars],
            ranks={
                (token_to_id[left], token_to_id[right]): rank
                for rank, (left, right) in enumerate(merges)
            },
            merged=[token_to_id[left + right] for left, right in merges],
            special=special_tokens,
        )

    def merge(self, word: bytes) -> list[int]:
        """Encode a word as token ids by merging the lowest-rank pair, leftmost first, until no merge applies.

        A heap keeps this fast for words of any length.
        """
        get_rank, size = self.ranks.get, len(word)
        ids = [self.inner_bytes[byte] for byte in word[:-1]] + [
            self.last_bytes[word[-1]],
            None,
        ]
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, zip(ids, ids[1:])))
            if rank is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_rank((ids[pos], ids[right])) != rank:
                continue
            ids[pos], ids[right] = self.merged[rank], None
            left, right = prev_pos[pos], next_pos[right]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := get_rank((ids[left], ids[pos]))) is not None:
                heapq.heappush(heap, (rank, left))
            if (rank := get_rank((ids[pos], ids[right]))) is not None:
                heapq.heappush(heap, (rank, pos))
        return [token_id for token_id in ids if token_id is not None]


def bytes_to_unicode() -> list[str]:
    """Return the character that represents each byte in token strings."""
    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    return [
        chr(256 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]


def pretokenize(texts: list[str]) -> pa.ListArray:
    """NFC-normalize and lowercase each text, then split it into UTF-8 words matching ``WORD_PATTERN``."""
    texts = [_normalize(text) for text in texts]
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    lowercase = normalizers.Lowercase().normalize_str
    char_codes = map_characters(
        code_points(" ".join(texts) + "  "), lambda char: ord(lowercase(char)), "<u4"
    )
    char_classes = _classify_code_points(char_codes)

    is_word_start = char_classes == _NUMBER
    is_word_start[0] = True
    is_word_start[1:] |= char_classes[1:] != char_classes[:-1]
    apostrophes = np.flatnonzero(is_word_start & (char_codes == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes[
            np.logical_and.reduce(
                [
                    char_codes[apostrophes + i] == ord(char)
                    for i, char in enumerate(suffix, 1)
                ]
            )
        ]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    is_non_space = char_classes != _SPACE
    data = np.frombuffer(
        char_codes[is_non_space].tobytes().decode("utf-32-le").encode(), np.uint8
    )
    is_word_start_byte = np.zeros(len(data) + 1, bool)
    is_word_start_byte[:-1][data & 0xC0 != 0x80], is_word_start_byte[-1] = (
        is_word_start[is_non_space],
        True,
    )
    words = binary_array(data, np.flatnonzero(is_word_start_byte))
    return list_array(
        words,
        np.searchsorted(np.flatnonzero(is_word_start & is_non_space), text_starts),
    )


def _normalize(text: str) -> str:
    """Apply NFC normalization and expand U+0130, the only character that lowercases to two code points."""
    normalized = (
        text
        if unicodedata.is_normalized("NFC", text)
        else normalizers.NFC().normalize_str(text)
    )
    return normalized.replace("İ", "İ".lower())


def _classify_code_points(char_codes: np.ndarray) -> np.ndarray:
    removers = {
        char_class: normalizers.Replace(Regex(pattern), "").normalize_str
        for char_class, pattern in _CHAR_CLASS_PATTERNS.items()
    }

    def classify(char: str) -> int:
        return next(
            (char_class for char_class, remove in removers.items() if not remove(char)),
            _OTHER,
        )

    return map_characters(char_codes, classify, "u1")


def _is_supported(spec: dict) -> bool:
    model = spec["model"]
    pretokenizers = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        model["type"] == "BPE"
        and bool(model["end_of_word_suffix"])
        and not any(map(model.get, _UNSUPPORTED_OPTIONS))
        and (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [pretokenizer["type"] for pretokenizer in pretokenizers]
        == ["Split", "ByteLevel"]
        and pretokenizers[0]["pattern"] == {"Regex": WORD_PATTERN}
        and not (
            pretokenizers[1]["add_prefix_space"]
            or pretokenizers[1]["use_regex"]
            or spec["decoder"]
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in spec["added_tokens"]
        )
        and not any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
    )
