"""Test periodic run detection against a naive search over every period and word position."""

import random
import re

import numpy as np
import pytest

from pricedesk.llm import queries
from pricedesk.llm.arrays import lengths_to_offsets
from pricedesk.llm.periodic_runs import collapse_runs, find_runs
from pricedesk.llm.run_tiles import PeriodicityConfig, iter_tiles_by_octave
from tests.comparing import assert_rows
from tests.llm.corpora import (
    digest,
    make_documents,
    prose,
    read_stored_rows,
    with_clashing_columns,
    generate_words,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def naive_runs(
    words: list[str], config: PeriodicityConfig = PeriodicityConfig()
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) sorted by start and period. Each span keeps its smallest period, found first."""
    ids = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // config.min_exponent + 1):
        lag_matches = np.concatenate(([False], ids[period:] == ids[:-period], [False]))
        match_bounds = np.flatnonzero(lag_matches[1:] != lag_matches[:-1]).reshape(
            -1, 2
        )
        lengths = match_bounds[:, 1] - match_bounds[:, 0] + period
        long_enough = lengths >= max(config.min_length, config.min_exponent * period)
        for span in zip(
            match_bounds[long_enough, 0].tolist(), lengths[long_enough].tolist()
        ):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def naive_report(doc_id: int | None, words: list[str]) -> tuple:
    runs = naive_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    longest_run = min(runs, key=lambda run: -run[1], default=None)
    run_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2])
        if longest_run
        else (None,) * 4
    )
    collapsed = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    return (
        doc_id,
        len(runs),
        *run_stats,
        digest("".join("%d,%d,%d\n" % run for run in runs)),
        digest(collapsed),
    )


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    """Generate nested repetitions over a small vocabulary, truncated at random positions."""
    if not depth:
        return rng.choices("abA", k=rng.randint(1, 3))
    pattern = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, rng.randrange(depth))
    ]
    return (pattern * 7)[
        rng.randrange(len(pattern)) : rng.randint(len(pattern), 7 * len(pattern))
    ]


@pytest.mark.parametrize(
    "rule", [PeriodicityConfig(), PeriodicityConfig(2, 2), PeriodicityConfig(3, 20)]
)
def test_runs_match_naive_search(spark, rule):
    rng = random.Random(5)
    texts = [
        generate_nested_repeats(rng, 3) + generate_nested_repeats(rng, 2)
        for _ in range(400)
    ]
    texts += [
        generate_words(n, n) + (generate_words(n + 99, size) * 5)[: 4 * size - n % 2]
        for n in range(50)
        for size in (1, 7, 16)
    ]
    runs_df = find_runs(make_documents(spark, enumerate(map(" ".join, texts))), rule)
    assert_rows(
        runs_df,
        [
            (doc_id, *run)
            for doc_id, words in enumerate(texts)
            for run in naive_runs(words, rule)
        ],
    )


@pytest.mark.parametrize("rule", [PeriodicityConfig(), PeriodicityConfig(2, 2)])
def test_tiles_are_independent_of_other_texts_in_batch(rule):
    def compute_tiles(texts: list[np.ndarray]) -> list[tuple]:
        offsets = lengths_to_offsets(list(map(len, texts)))
        octaves = iter_tiles_by_octave(np.concatenate(texts), offsets, rule)
        return [
            (i, octave, *(positions - offsets[i]))
            for octave, tiles in octaves
            for i, *positions in zip(*tiles)
        ]

    rng = np.random.default_rng(7)
    texts = [rng.integers(2, size=size) for size in rng.integers(40, size=500)]
    assert sorted(compute_tiles(texts)) == [
        (i, *tile[1:]) for i, text in enumerate(texts) for tile in compute_tiles([text])
    ]


def test_collapse_keeps_first_period_of_each_run(spark):
    text = "\tso  it goes it goes\nit goes it goes it ends no no no no no no No "
    [row] = collapse_runs(make_documents(spark, [(1, text)])).collect()
    assert [(run.start, run.length, run.period) for run in row.runs] == [
        (1, 9, 2),
        (11, 6, 1),
    ]
    assert (row.collapsed, row.text) == ("so it goes ends no No", text)


def test_report_includes_null_empty_and_duplicate_rows(spark):
    rng = random.Random(6)
    tied_runs_text = "a " * 8 + "b c " * 4
    rows = [(1, None), (2, ""), (3, " \n"), (4, "x\xa0" * 9), (5, "x " * 5)]
    rows += [
        (None, tied_runs_text),
        (6, tied_runs_text),
        (6, tied_runs_text),
        (6, "é " * 7),
    ]
    rows += [
        (
            10 + n,
            " ".join(generate_nested_repeats(rng, 3) + generate_nested_repeats(rng, 3)),
        )
        for n in range(100)
    ]
    report_df = queries.periodic_run_report(
        with_clashing_columns(make_documents(spark, rows))
    )
    assert_rows(
        report_df, [naive_report(doc_id, split_words(text)) for doc_id, text in rows]
    )


def test_preserves_input_columns_unless_they_collide_with_output_columns(spark):
    docs_df = with_clashing_columns(make_documents(spark, [(1, "a " * 6)])).selectExpr(
        "*", "1 as runs", "2 as period"
    )
    [row] = collapse_runs(docs_df).collect()
    assert (row.start, row.period, row.document, len(row.runs), row.collapsed) == (
        "mine",
        2,
        "mine",
        1,
        "a",
    )


def test_merges_runs_spanning_thousands_of_tiles(spark):
    text = f"first {'la ' * 100_000} then {(prose(1, 30_000) + ' ') * 4} last"
    assert_rows(
        find_runs(make_documents(spark, [(1, text)])),
        [(1, 1, 100_000, 1), (1, 100_002, 120_000, 30_000)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_runs(make_documents(spark, [])).collect()
        == []
        == collapse_runs(make_documents(spark, [])).collect()
    )


def test_report_matches_naive_search_on_sample_data(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    report_df = queries.periodic_run_report(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    assert_rows(
        report_df, [naive_report(doc_id, split_words(text)) for doc_id, text in rows]
    )
