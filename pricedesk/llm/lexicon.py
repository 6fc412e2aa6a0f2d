"""Match a weighted lexicon of abusive terms against text, including obfuscated spellings."""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricedesk.llm.arrays import (
    code_points,
    cut_at_blanks,
    slice_batches,
    map_characters,
    python_strings,
    run_offsets,
)

# English insults and obscenities, and words that are abusive only in some contexts.
STRONG_TERMS = (
    *(
        "asshole*",
        "bastard*",
        "bitch*",
        "cretin",
        "dickhead*",
        "dumbass*",
        "fuck*",
        "idiot",
        "idiots",
        "imbecile*",
    ),
    *(
        "kill yourself",
        "moron",
        "morons",
        "motherfuck*",
        "piece of shit",
        "scum",
        "scumbag*",
        "slut*",
        "whore*",
    ),
)
MILD_TERMS = (
    "disgusting",
    "dumb",
    "jerk",
    "loser",
    "losers",
    "pathetic",
    "shit*",
    "shut up",
    "stupid",
    "worthless",
)
# Allowlist of harmless phrases that contain one of these terms.
EXCEPTIONS = (
    "clean and jerk",
    "dumb luck",
    "dumb terminal*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "soap scum",
)

# Cyrillic, Greek and digit homoglyphs of each Latin letter. Because 1 and I resemble both i and l,
# those two letters are normalized to the same character.
_HOMOGLYPHS = {
    "a": "аАαΑ4",
    "b": "ВΒ8",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕΕ3",
    "g": "ɡ9",
    "h": "һНΗ",
    "i": "іІιΙılL1",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "оОοΟ0",
    "p": "рРρΡ",
    "s": "ѕЅ5",
    "t": "тТτΤ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
# Symbols that can be either a letter substitute or ordinary punctuation.
_SYMBOL_TO_LETTER = {"@": "a", "$": "s", "!": "i"}
_INVISIBLE_CATEGORIES = ("Cf", "Mn")
_BLANK, _DROPPED = ord(" "), 0


@dataclass(frozen=True)
class Lexicon:
    """Term weights, plus exception phrases that suppress any match inside them.

    Both match whole words after normalization; a trailing ``*`` makes the last word a prefix match. A text's density
    is its total match weight divided by the sum of its word count and ``padding_words``. This smoothing keeps a single
    match in a short text from scoring as high as sustained abuse. The score ranges from 0 to 1 and is 0.5 at
    ``half_density``.
    """

    terms: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(STRONG_TERMS, 1.0)
        | dict.fromkeys(MILD_TERMS, 0.6)
    )
    exceptions: tuple[str, ...] = EXCEPTIONS
    half_density: float = 0.008
    padding_words: int = 100


class Matcher:
    """Aho-Corasick matcher that finds all terms and exceptions of a lexicon in a single pass over a text."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._lexicon = lexicon
        self._automaton = ahocorasick.Automaton()
        # When entries normalize to the same pattern, an exception takes precedence, then the highest weight.
        entries = sorted(lexicon.terms.items(), key=lambda entry: entry[::-1])
        entries += [(phrase, None) for phrase in lexicon.exceptions]
        for (term, weight), normalized in zip(
            entries,
            normalize_texts(pa.array([term for term, _ in entries], pa.string())),
        ):
            if normalized:
                pattern = f" {normalized}" if term.endswith("*") else f" {normalized} "
                self._automaton.add_word(
                    pattern, (len(pattern), len(normalized), weight, term)
                )
        self._automaton.make_automaton()

    def matches(self, text: str) -> list[tuple[float, str]]:
        """Return the highest-weighted (weight, term) at each word of a normalized text, excluding exceptions."""
        if not len(self._automaton):
            return []
        candidates, excluded = [], set()
        for end_index, (
            pattern_length,
            term_length,
            weight,
            term,
        ) in self._automaton.iter(f" {text} "):
            span = range(
                end_index - pattern_length, end_index - pattern_length + term_length
            )
            if weight is None:
                excluded.update(span)
            else:
                candidates.append((weight, term, span))
        candidates.sort(key=lambda match: match[:2])
        best = {
            span.start: (weight, term)
            for weight, term, span in candidates
            if not excluded.issuperset(span)
        }
        return list(best.values())

    def judge(self, text: str, *variants: str) -> dict:
        """Return a normalized text's score and matched terms, using each term's maximum count across variants."""
        matches = self.matches(text)
        for variant in variants:
            matches = list(
                (Counter(matches) | Counter(self.matches(variant))).elements()
            )
        density = sum(weight for weight, _ in matches) / (
            text.count(" ") + 1 + self._lexicon.padding_words
        )
        odds = (max(density, 0) / self._lexicon.half_density) ** 2
        return {
            "score": odds / (1 + odds),
            "terms": sorted({term for _, term in matches}),
        }


def get_normalized_variants(texts: pa.Array) -> list[tuple[str, ...]]:
    """Normalize each text, adding an ``every_sign`` variant if symbols start a word or are consecutive within one."""
    symbol_class = f"[{''.join(_SYMBOL_TO_LETTER)}]"
    is_ambiguous = pc.match_substring_regex(
        texts, f"(^|[^A-Za-z]){symbol_class}[^ ]"
    ).fill_null(False)
    variants = iter(normalize_texts(texts.filter(is_ambiguous), every_sign=True))
    return [
        (text, next(variants)) if ambiguous else (text,)
        for text, ambiguous in zip(normalize_texts(texts), is_ambiguous.to_pylist())
    ]


def normalize_texts(texts: pa.Array, every_sign: bool = False) -> list[str]:
    """Normalize each text to lowercase words separated by single spaces. Nulls become empty strings.

    Accents and invisible characters are removed, and homoglyphs are mapped to Latin letters. A single symbol inside a
    word is also mapped to its letter; with ``every_sign``, so is any run of symbols before a letter. Standalone numbers
    are not obfuscated words, so they all map to the same token. Long texts are processed in chunks.
    """
    chunks, offsets = cut_at_blanks(texts)
    normalized = [
        text
        for batch in slice_batches([chunks], 1 << 20)
        for text in _normalize_chunks(batch, every_sign)
    ]
    return [
        " ".join(filter(None, normalized[start:end]))
        for start, end in pairwise(offsets)
    ]


def _normalize_chunks(chunks: pa.Array, every_sign: bool) -> list[str]:
    texts = python_strings(pc.replace_substring_regex(chunks, r"\b[0-9]+\b", "0"))
    codes = code_points(" ".join(texts) + " ")
    normalized = map_characters(codes, _normalize_character, "<u4")

    symbol_indices = np.flatnonzero(
        np.logical_or.reduce([codes == ord(symbol) for symbol in _SYMBOL_TO_LETTER])
    )
    offsets = run_offsets(symbol_indices - np.arange(len(symbol_indices)))
    first = symbol_indices[offsets[:-1]]
    last = symbol_indices[offsets[1:] - 1]
    to_replace = (normalized[last + 1] != _BLANK) & (
        every_sign | ((first == last) & (normalized[first - 1] != _BLANK))
    )
    symbol_indices = symbol_indices[np.repeat(to_replace, np.diff(offsets))]
    normalized[symbol_indices] = map_characters(
        codes[symbol_indices], lambda char: ord(_SYMBOL_TO_LETTER[char]), "<u4"
    )

    normalized[np.cumsum([len(text) + 1 for text in texts], dtype=np.int64) - 1] = ord(
        "\n"
    )
    normalized = normalized[normalized != _DROPPED]
    is_space = normalized == _BLANK
    lines = (
        normalized[~(is_space & np.roll(is_space, 1))]
        .tobytes()
        .decode("utf-32-le")
        .split("\n")
    )
    return [line.strip(" ") for line in lines[: len(texts)]]


def _normalize_character(character: str) -> int:
    if unicodedata.category(character) in _INVISIBLE_CATEGORIES:
        return _DROPPED
    base_chars = [
        char
        for char in unicodedata.normalize("NFKD", character)
        if not unicodedata.combining(char)
    ]
    base = base_chars[0] if len(base_chars) == 1 else character
    if not base.isalnum():
        return _BLANK
    # Normalize both cases of a letter the same way, even if only one of them is a Latin homoglyph.
    lower = base.lower()[0]
    return ord(
        _HOMOGLYPH_TO_LETTER.get(lower)
        or _HOMOGLYPH_TO_LETTER.get(lower.upper(), lower)
    )
