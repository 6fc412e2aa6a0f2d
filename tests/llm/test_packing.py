"""Test sequence packing against the tokenizers library and the least-squares optimality conditions."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricedesk.llm import queries
from pricedesk.llm.byte_tokens import ByteEncoder, ByteTokenizer
from pricedesk.llm.packing import PackingConfig, build_sequences, pack_ids, pack_texts
from pricedesk.llm.packing_plan import enumerate_exact_fits, plan_slots, solve_repeats
from pricedesk.llm.tables import PACKING_TOKENIZER_FILE, TOKENIZER_FILE, tokenizer_path
from tests.faults import fail_first_task_attempt
from tests.llm.corpora import (
    make_documents,
    prose,
    read_stored_rows,
    with_clashing_columns,
)

SPACES = " \t\n\r\x0b\x1c\x85\xa0 　᠎"
FRAGMENTS = (*SPACES, *"aZ9é'.,<|à語😀\0", "'s", "'ll", "  ", "<|endoftext|>", "word")


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer():
    return ByteTokenizer.from_file(tokenizer_path(PACKING_TOKENIZER_FILE))


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def sequence_lengths(pieces) -> list[int]:
    """Return the token count of each sequence, asserting that sequence IDs and offsets are contiguous."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths))[:-1] and min(lengths) > 0
    return [
        sum(length for _, length in sequences[sequence_id])
        for sequence_id in sorted(sequences)
    ]


@pytest.mark.parametrize(
    "memory_bytes, regular", [(0, True), (1 << 20, True), (1 << 20, False)]
)
def test_per_word_encoding_matches_full_text_encoding(
    tokenizer, library, memory_bytes, regular
):
    encoder = ByteEncoder(tokenizer._replace(regular=regular), memory_bytes)
    rng = random.Random(1)
    for _ in range(3):
        texts = [
            None,
            "",
            *(
                "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14)))
                for _ in range(3000)
            ),
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == list(map(library, texts))
    assert encoder.encode(pa.array([None, ""], pa.string())).to_pylist() == [[], []]


def test_token_ids_match_library_across_unicode_range(tokenizer, library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, 0x110000, 97),
        0x10FFFF,
    ]
    texts = [f"a{chr(cp)}b 1{chr(cp)}! {chr(cp)}  {chr(cp)}" for cp in code_points]
    assert tokenizer.regular and ByteEncoder(tokenizer).encode(
        pa.array(texts)
    ).to_pylist() == list(map(library, texts))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteTokenizer.from_file(tokenizer_path(TOKENIZER_FILE))


histograms = st.lists(
    st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=24
).map(lambda counts: np.array([0, *counts]))


@settings(deadline=None, max_examples=200)
@given(histograms, st.integers(1, 4))
def test_least_squares_solution_is_optimal_over_all_combinations(histogram, depth):
    window = len(histogram) - 1
    combinations = enumerate_exact_fits(histogram, depth)
    candidates = combinations_with_replacement([0, *np.flatnonzero(histogram)], depth)
    assert sorted(map(tuple, combinations.T)) == [
        lengths for lengths in candidates if sum(lengths) == window
    ]

    active, repeats = solve_repeats(combinations, histogram)
    residual = histogram - np.bincount(
        active.ravel(), np.tile(repeats, depth), window + 1
    )
    weighted_residual = residual * np.linspace(0, 1, window + 1)
    tolerance = 1e-7 * histogram.max()
    assert (weighted_residual[combinations].sum(axis=0) <= tolerance).all() and (
        abs(weighted_residual[active].sum(axis=0)) <= tolerance
    ).all()


@settings(deadline=None, max_examples=200)
@given(histograms, st.integers(0, 3))
def test_plan_assigns_each_rank_to_exactly_one_slot(histogram, max_padding):
    next_rank = Counter()
    for slot in plan_slots(histogram, 3, max_padding):
        assert next_rank[slot.length] == slot.first_rank < slot.end_rank
        next_rank[slot.length] = slot.end_rank
    assert [next_rank[length] for length in range(len(histogram))] == histogram.tolist()


def test_least_squares_finds_perfect_packing_missed_by_longest_first(spark):
    lengths = [4, 3, 3] * 10
    docs_df = spark.createDataFrame(
        [(i, [7] * (size - 1)) for i, size in enumerate(lengths)],
        ["doc_id", "token_ids"],
    )
    pieces = pack_ids(docs_df, PackingConfig(window=10, max_padding=9)).collect()
    assert sequence_lengths(pieces) == [10] * 10 and len(pieces) == 30


def test_splits_equal_length_documents_to_avoid_padding(spark):
    docs_df = spark.range(300).selectExpr(
        "id as doc_id", "sequence(1, 599) as token_ids"
    )
    pieces = pack_ids(fail_first_task_attempt(docs_df)).collect()
    assert sequence_lengths(pieces) == [1024] * 175 + [800]
    assert (
        unpack_token_ids(b"".join(piece.ids for piece in sorted(pieces)))
        == [*range(1, 600), 0] * 300
    )


def test_packs_null_empty_and_duplicate_rows_as_separate_documents(spark, library):
    rows = [
        (1, None),
        (2, ""),
        (None, prose(1)),
        (3, prose(2)),
        (3, prose(2)),
        (3, "é"),
        (4, prose(3, 40_000)),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    config = PackingConfig(window=64, end_id=50256)
    docs_df = docs_df.selectExpr("*", "1 as length", "2 as ids", "3 as block")
    pieces = pack_texts(
        docs_df, tokenizer_path(PACKING_TOKENIZER_FILE), config
    ).collect()
    actual = Counter(
        (*piece[:2], *token)
        for piece in pieces
        for token in enumerate(unpack_token_ids(piece.ids), piece.start)
    )
    encoded = [(doc_id, [*library(text), 50256]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    assert all(
        64 - config.max_padding <= length <= 64
        for length in sequence_lengths(pieces)[:-1]
    )


def test_empty_input_returns_no_rows(spark):
    pieces_df = pack_texts(
        make_documents(spark, []), tokenizer_path(PACKING_TOKENIZER_FILE)
    )
    assert pieces_df.collect() == [] == build_sequences(pieces_df).collect()


@pytest.mark.parametrize(
    "ids, padded",
    [([5, 6, 7], [5, 6, 7, 9]), ([5, None, 6], [5, 6, *[9] * 6]), (None, [9])],
)
def test_pads_sequences_unless_length_is_power_of_two(spark, ids, padded):
    rows = [(1, [1, 2, 3, 4, 5]), (2, [8]), (3, ids)]
    config = PackingConfig(8, 9, max_padding=0)
    docs_df = spark.createDataFrame(rows, "doc_id int, token_ids array<int>")
    full_seq, last_seq = sorted(
        build_sequences(pack_ids(docs_df, config), config).collect()
    )
    assert (
        full_seq.n_tokens,
        full_seq.piece_lengths,
        unpack_token_ids(full_seq.ids),
    ) == (8, [6, 2], [1, 2, 3, 4, 5, 9, 8, 9])
    assert unpack_token_ids(last_seq.ids) == padded


def test_packs_all_sample_data_with_little_padding_and_few_splits(
    spark, sample_dir, library
):
    expected = {
        doc_id: [*library(text), 0]
        for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    }
    pieces = sorted(queries.packed_pieces(spark, sample_dir).collect())
    next_start = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (start, doc_tokens) == (next_start[doc_id], len(expected[doc_id]))
        assert checksum == zlib.crc32(
            np.array(expected[doc_id][start : start + length], "<u4")
        )
        next_start[doc_id] += length
    assert next_start == {doc_id: len(ids) for doc_id, ids in expected.items()}
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 1024 and sum(lengths) / (1024 * len(lengths)) > 0.995
    assert len(pieces) < 1.1 * sum(-(-len(ids) // 1024) for ids in expected.values())
