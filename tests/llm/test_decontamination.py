"""Test benchmark contamination detection against a brute-force sliding window search."""

import random
import re
from collections import defaultdict
from math import ceil

import pytest

from pricedesk.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from pricedesk.llm.queries import benchmark_contamination
from tests.comparing import assert_rows
from tests.llm.corpora import (
    digest,
    make_documents,
    prose,
    read_stored_rows,
    with_clashing_columns,
    generate_words,
)


def split_words(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def build_ngram_index(items, ngram_size):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index[words[start : start + ngram_size]].add(item_id)
    return ngram_index


def brute_force_contamination(docs, items, config):
    ngram_index = build_ngram_index(items, config.window_words)
    for doc_id, text in docs:
        words, matched_positions, matched_ids = split_words(text), set(), set()
        for ngram, item_ids in ngram_index.items():
            width = min(config.shingle_words, len(ngram))
            offsets = range(len(ngram) - width + 1)
            for start in range(len(words) - len(ngram) + 1):
                n_matches = sum(
                    ngram[i : i + width] == words[start + i : start + i + width]
                    for i in offsets
                )
                if n_matches >= ceil(config.containment * len(offsets)):
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), sorted(matched_positions), sorted(matched_ids)


def make_benchmark(spark, items):
    return with_clashing_columns(
        spark.createDataFrame(list(items), "item_id long, text string")
    )


def run_contamination_check(spark, docs, items, config=MatchConfig()):
    docs_df = with_clashing_columns(make_documents(spark, docs))
    return find_contamination(docs_df, make_benchmark(spark, items), config).drop(
        "document"
    )


def test_contamination_matches_hand_computed_results(spark):
    items = [
        (1, "a b c d e f g h i j k"),
        (2, "Übel, X!"),
        (2, "Übel, X!"),
        (3, "?!"),
        (4, None),
        (None, "zed"),
    ]
    docs = [
        (1, "x A-b_c d e f g h i J y"),
        (2, "a b c d e f g h i x j k"),
        (3, "a b c d e f g h i j k Übel x übel x"),
        (3, "a b c d e f g h i j k Übel x übel x"),
        (3, "a b c d e"),
        (4, "f g h i j k"),
        (None, "to zed"),
        (5, None),
        (6, ""),
    ]
    expected = [
        (1, 12, list(range(1, 11)), [1]),
        (2, 12, [], []),
        *[(3, 15, list(range(13)), [1, 2])] * 2,
        (3, 5, [], []),
        (4, 6, [], []),
        (None, 2, [1], []),
        (5, 0, [], []),
        (6, 0, [], []),
    ]
    assert_rows(run_contamination_check(spark, docs, items), expected)


@pytest.mark.parametrize(
    "matching", [MatchConfig(6, filter_cells=1), MatchConfig(9, 2, containment=0.625)]
)
def test_repetitive_texts_match_brute_force(spark, matching):
    rng = random.Random(1)
    docs, items = (
        [
            (i, " ".join(rng.choices("abc", k=rng.randint(0, max_words))))
            for i in range(count)
        ]
        for count, max_words in ((60, 40), (14, 14))
    )
    assert_rows(
        run_contamination_check(spark, docs, items, matching),
        brute_force_contamination(docs, items, matching),
    )


def test_drops_contaminated_row_with_match_at_end_of_long_text(spark):
    item_words = generate_words(1, 30)
    docs = [
        (1, f"{prose(2, 300_000)} {' '.join(item_words[5:15])}"),
        (2, " ".join(item_words[5:14])),
        (3, None),
        (3, None),
    ]
    docs_df = with_clashing_columns(make_documents(spark, docs))
    clean_df = drop_contaminated(
        docs_df, make_benchmark(spark, [(1, " ".join(item_words))])
    )
    assert clean_df.columns == docs_df.columns
    assert_rows(
        clean_df.select("doc_id", "document"), [(2, "mine"), (3, "mine"), (3, "mine")]
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert run_contamination_check(spark, [], [(1, "a b")]).collect() == []
    assert_rows(run_contamination_check(spark, [(1, "a b")], []), [(1, 2, [], [])])


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    ngram_index = build_ngram_index(
        read_stored_rows(sample_dir, "benchmark", "item_id", "text"), 10
    )
    expected = []
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        words = split_words(text)
        spans = [
            (i, i + size)
            for size in set(map(len, ngram_index))
            for i in range(len(words) - size + 1)
        ]
        spans = [
            (start, end) for start, end in spans if words[start:end] in ngram_index
        ]
        positions = {pos for span in spans for pos in range(*span)}
        item_ids = sorted(
            {
                str(item_id)
                for start, end in spans
                for item_id in ngram_index[words[start:end]]
            }
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(positions),
                len(item_ids),
                digest(",".join(item_ids)),
                bool(positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows(benchmark_contamination(spark, sample_dir), expected)
