"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import itertools
import random
from fractions import Fraction

import pytest

from pricedesk.llm import jaccard
from pricedesk.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_jaccard_components,
)
from pricedesk.llm.queries import near_duplicate_clusters
from pricedesk.llm.tables import read
from tests.comparing import assert_rows
from tests.llm.corpora import (
    make_documents,
    prose,
    read_stored_rows,
    with_clashing_columns,
    generate_words,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_components(docs, threshold=Fraction(3, 4), width=5):
    doc_words = [tuple((text or "").encode().lower().split()) for _, text in docs]
    shingle_sets = [
        {words[i : i + width] for i in range(max(len(words) - width + 1, 1)) if words}
        for words in doc_words
    ]
    components = [{i} for i in range(len(docs))]
    n_links = [0] * len(docs)
    for a, b in itertools.combinations(range(len(docs)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and n_shared >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            n_links[a], n_links[b], merged = (
                n_links[a] + 1,
                n_links[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    for (doc_id, _), shingles, members, degree in zip(
        docs, shingle_sets, components, n_links
    ):
        yield doc_id, len(shingles), min(docs[member][0] for member in members), degree


def generate_near_duplicates(seed, count, n_words, max_edits):
    rng = random.Random(seed)
    original = generate_words(seed, n_words)
    for _ in range(count):
        variant = original.copy()
        for _ in range(rng.randint(0, max_edits)):
            pos = rng.randrange(len(variant))
            variant[pos : pos + 1] = rng.choices(
                ("the", "and", f"x{rng.random()}"), k=rng.randint(0, 2)
            )
        yield " ".join(variant)


def test_components_match_hand_computed_results(spark):
    docs = [
        (1, "a b c d e f g h"),
        (2, "A\tb  c\nd e f g"),
        (3, "a b c d e f"),
        (None, "b c d e f g h"),
        (4, "one two"),
        (4, "one two"),
        (4, "one two three"),
        (5, " ONE two\r"),
        (6, "É"),
        (7, "é"),
        (8, None),
        (9, ""),
        (10, " \n"),
        (11, " \n"),
        (None, "alone"),
    ]
    expected = [
        *[(1, 4, 1, 2), (2, 3, 1, 1), (3, 2, 3, 0), (None, 3, 1, 1)],
        *[
            (4, 1, 4, 2),
            (4, 1, 4, 2),
            (4, 1, 4, 0),
            (5, 1, 4, 2),
            (6, 1, 6, 0),
            (7, 1, 7, 0),
        ],
        *[
            (8, 0, 8, 0),
            (9, 0, 9, 0),
            (10, 0, 10, 0),
            (11, 0, 11, 0),
            (None, 1, None, 0),
        ],
    ]
    assert_rows(
        find_jaccard_components(
            with_clashing_columns(make_documents(spark, docs))
        ).select(*RESULT_COLUMNS),
        expected,
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(group_sets=7), SimilarityConfig(0.5, 2, group_tokens=900)],
)
def test_clusters_chains_and_boilerplate_match_brute_force(spark, similarity):
    chain_words = generate_words(9, 400)
    rng = random.Random(3)
    texts = [
        *generate_near_duplicates(1, 120, 150, 2),
        *generate_near_duplicates(2, 100, 90, 5),
        *(
            text
            for seed in range(10, 30)
            for text in generate_near_duplicates(seed, 3, 50, 2)
        ),
        *(" ".join(chain_words[i : i + 70]) for i in range(0, 330, 8)),
        *(f"{prose(5, 50)} {prose(100 + i, i % 25)}" for i in range(60)),
        *(" ".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(80)),
    ]
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    expected = list(
        brute_force_components(docs, similarity.ratio, similarity.shingle_words)
    )
    assert_rows(
        find_jaccard_components(make_documents(spark, docs), similarity).select(
            *RESULT_COLUMNS
        ),
        expected,
    )
    components_df = find_jaccard_components(
        make_documents(spark, docs), similarity, count_links=False
    )
    assert "n_links" not in components_df.columns
    assert_rows(
        components_df.select(*RESULT_COLUMNS[:3]), [row[:3] for row in expected]
    )


def test_candidate_pairs_scale_with_group_count_in_loosely_connected_cluster(
    spark, monkeypatch
):
    pair_counts = []
    original_opened_pairs = jaccard._opened_pairs

    def spy_opened_pairs(candidates_df):
        pair_counts[-1] += original_opened_pairs(candidates_df).count()
        return original_opened_pairs(candidates_df)

    monkeypatch.setattr(jaccard, "_opened_pairs", spy_opened_pairs)
    for n_docs in (400, 1600, 6400):
        pair_counts.append(0)
        docs = list(enumerate(generate_near_duplicates(4, n_docs, 120, 3)))
        components_df = find_jaccard_components(
            make_documents(spark, docs),
            SimilarityConfig(group_sets=16),
            count_links=False,
        )
        if n_docs == 400:
            assert_rows(
                components_df.select(*RESULT_COLUMNS[:3]),
                [row[:3] for row in brute_force_components(docs)],
            )
    assert all(
        0 < current < 6 * previous
        for previous, current in itertools.pairwise(pair_counts)
    ), pair_counts


def test_keeps_one_row_per_component_and_compares_long_texts_in_full(spark):
    prefix, body = prose(1, 20_000), prose(2, 60_000)
    docs = [
        (7, f"{prefix} {body}"),
        (3, f"{prose(3, 20)} {prefix} {body}"),
        (5, f"{prefix} {prose(4, 60_000)}"),
    ]
    docs += [
        (None, "same words"),
        (9, "same words"),
        (9, "same words"),
        (10, None),
        (10, None),
        (11, None),
    ]
    docs_df = with_clashing_columns(make_documents(spark, docs))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "rank"),
        [(doc_id, "mine") for doc_id in (3, 5, 9, 10, 11)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_jaccard_components(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = list(
        brute_force_components(
            read_stored_rows(sample_dir, "documents", "doc_id", "text")
        )
    )
    assert_rows(
        near_duplicate_clusters(spark, sample_dir), [row[:3] for row in expected]
    )
    assert_rows(
        find_jaccard_components(read(spark, sample_dir, "documents")).select(
            *RESULT_COLUMNS
        ),
        expected,
    )
