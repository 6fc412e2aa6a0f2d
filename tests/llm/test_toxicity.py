"""Tests for toxicity text normalization, matching, scoring and lexicon learning. All insults are synthetic."""

import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricedesk.llm.lexicon import (
    Lexicon,
    Matcher,
    normalize_texts,
    get_normalized_variants,
)
from pricedesk.llm.queries import toxicity_scores
from pricedesk.llm.toxicity import drop_toxic, learn_lexicon, score_toxicity
from tests.comparing import assert_rows
from tests.llm.corpora import (
    make_documents,
    prose,
    read_stored_rows,
    with_clashing_columns,
)

OBFUSCATED_TEXTS = (
    "IDIOT!!",
    "1d10t",
    "id!ot",
    "іdіоt",
    "ÏDÍΟΤ",
    "ｉｄｉｏｔ",
    "id\u200biot",
    "a,\n@idiot$$",
)


def classify_text(text, lexicon=Lexicon()):
    return Matcher(lexicon).judge(
        *get_normalized_variants(pa.array([text], pa.string()))[0]
    )


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


@pytest.mark.parametrize("text", OBFUSCATED_TEXTS)
def test_detects_obfuscated_terms(text):
    assert classify_text(text)["terms"] == ["idiot"]


def test_symbols_are_treated_as_letters_or_punctuation():
    assert classify_text("a$$hole, $hit @idiot wow!!!moron")["terms"] == [
        "asshole*",
        "idiot",
        "moron",
        "shit*",
    ]


def naive_classify_text(text: str, lexicon: Lexicon) -> dict:
    """Match every term at every position of both tokenizations. Supports only a few letters, digits and symbols."""
    char_map = str.maketrans("@$!5а0", "asisao")

    def matches_at(phrase: str, tokens: list[str], i: int) -> bool:
        ngram = " ".join(tokens[i : i + len(phrase.split())])
        return (
            ngram.startswith(phrase[:-1]) if phrase.endswith("*") else ngram == phrase
        )

    def find_spans(phrase: str, tokens: list[str]) -> list[range]:
        return [
            range(i, i + len(phrase.split()))
            for i in range(len(tokens))
            if matches_at(phrase, tokens, i)
        ]

    match_counts, token_counts = Counter(), []
    for token_pattern in (r"\w+(?:[@$!]\w+)*", r"(?:[@$!]*\w+)+"):
        tokens = [
            token.translate(char_map)
            for token in re.findall(
                token_pattern, re.sub(r"(?a)\b\d+\b", "0", text).lower()
            )
        ]
        exempt_positions = {
            i
            for phrase in lexicon.exceptions
            for span in find_spans(phrase, tokens)
            for i in span
        }
        best_matches = {}
        for term, weight in lexicon.terms.items():
            for span in find_spans(term, tokens):
                if not exempt_positions.issuperset(span):
                    best_matches[span.start] = max(
                        best_matches.get(span.start, ()), (weight, term)
                    )
        match_counts |= Counter(best_matches.values())
        token_counts.append(max(len(tokens), 1))
    density = sum(weight for weight, _ in match_counts.elements()) / (
        token_counts[0] + lexicon.padding_words
    )
    score = density**2 / (density**2 + lexicon.half_density**2)
    return {
        "score": pytest.approx(score),
        "terms": sorted({term for _, term in match_counts}),
    }


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"asAа5@$!,\n", " ", " as ", " sa", " a "]), max_size=25
    ).map("".join)
)
def test_automaton_matches_naive_implementation(text):
    lexicon = Lexicon(
        {"as": 1.0, "as*": 0.5, "sa": 0.7, "a sa*": 0.9, "s": 0.1}, ("as a",), 0.3, 2
    )
    assert classify_text(text, lexicon) == naive_classify_text(text, lexicon)


def test_normalizes_text_spanning_multiple_slices():
    long_text = "Y0u  ïdiot, 42\n" * 200_000 + "." * 600_000 + " " * 600_000 + "end"
    assert normalize_texts(pa.array(["A", long_text, None])) == [
        "a",
        "you idiot o " * 200_000 + "end",
        "",
    ]


@pytest.mark.parametrize(
    "text", ["oxymoron", "scumble", "Idiot-proof design", "knee  jerk", "", "?!", None]
)
def test_ignores_substrings_and_exception_phrases(text):
    assert classify_text(text) == {"score": 0, "terms": []}


def test_score_normalizes_term_weight_by_length():
    lexicon = Lexicon(
        {"rat": 1, "rat*": 0.5, "sos": 1},
        ("lab rat",),
        half_density=0.25,
        padding_words=3,
    )
    assert classify_text("R4t, lab rat, ratty 505 rat rat", lexicon) == {
        "score": pytest.approx(1 / (1 + (0.25 * (7 + 3) / 3.5) ** 2)),
        "terms": ["rat", "rat*"],
    }
    assert classify_text("rat", lexicon)["score"] == 0.5
    assert classify_text(f"rat {prose(1, 500)}", lexicon)["score"] < 0.001
    assert classify_text("rat", Lexicon({}, ()))["score"] == 0


def test_handles_edge_case_rows_and_terms_at_end_of_long_text(spark):
    docs = [
        (1, None),
        (2, ""),
        *[(None, "you stupid moron")] * 2,
        (3, prose(1, 200_000) + " idiot" * 3000),
    ]
    docs_df = with_clashing_columns(make_documents(spark, docs))
    scored_df = score_toxicity(docs_df).selectExpr(
        "doc_id", "score >= 0.3", "terms", "judged"
    )
    expected = [
        (1, False, []),
        (2, False, []),
        *[(None, True, ["moron", "stupid"])] * 2,
        (3, True, ["idiot"]),
    ]
    assert_rows(scored_df, [(*row, "mine") for row in expected])
    assert_rows(
        drop_toxic(docs_df).select("doc_id", "score"), [(1, "mine"), (2, "mine")]
    )


def test_learns_unknown_toxic_term(spark):
    docs = [
        (doc_id, f"the {prose(doc_id, 30)}" + " Gr0nk gronk" * (doc_id % 5 == 0))
        for doc_id in range(100)
    ] + [(100, None)]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(101)] * 2 + [
        (1, None),
        (None, 1),
        (1, 1),
    ]
    lexicon = learn_lexicon(
        with_clashing_columns(make_documents(spark, docs)), labels(spark, label_rows)
    )
    assert classify_text(f"gronk {prose(500)} GRONK", lexicon)["score"] >= 0.3
    assert (
        max(
            classify_text(f"the {prose(seed)}", lexicon)["score"]
            for seed in range(500, 550)
        )
        < 0.3
    )


def test_learns_terms_without_length_or_count_limit(spark):
    digits_to_letters = str.maketrans("01234567", "bcdfghjk")
    insults = [
        "x",
        "z" * 41,
        *(f"q{i:o}".translate(digits_to_letters) for i in range(60_000)),
    ]
    docs_df = make_documents(
        spark, [(1, " ".join(insults * 9)), (2, " ".join(insults * 9)), (3, prose(3))]
    )
    lexicon = learn_lexicon(
        docs_df,
        labels(spark, [(1, 1), (2, 1), (3, 0)]),
        Lexicon({}, (), half_density=1e-5),
    )
    assert lexicon.terms.keys() >= set(insults)


def test_learns_stem_only_from_words_with_different_suffixes(spark):
    insults = [
        f" pathetic worthless gronk{suffix}" for suffix in ("s", "ed", "ing", "y")
    ]
    docs = [
        (doc_id, prose(doc_id, 30) + insults[doc_id % 4] * (doc_id % 5 == 0))
        for doc_id in range(200)
    ]
    labels_df = labels(spark, ((doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)))
    lexicon = learn_lexicon(make_documents(spark, docs), labels_df, Lexicon({}, ()))
    assert classify_text("That path is worth a groner's walk", lexicon) == {
        "score": 0,
        "terms": [],
    }
    assert classify_text("pathetic gronkoid", lexicon)["terms"] == [
        "gronk*",
        "pathetic",
    ]
    assert classify_text("gronkoid", lexicon)["score"] >= 0.3


def test_empty_tables(spark):
    assert (
        learn_lexicon(make_documents(spark, [(1, "text")]), labels(spark, []))
        == Lexicon()
    )
    assert (
        learn_lexicon(make_documents(spark, []), labels(spark, [(1, 1)])) == Lexicon()
    )
    assert score_toxicity(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("scale, least_f1", [("sf0.01", 0.8), ("sf0.1", 0.9)])
def test_query_is_accurate_on_held_out_documents(spark, data_root, scale, least_f1):
    sample_dir = str(data_root / scale)
    rows = toxicity_scores(spark, sample_dir).collect()
    ground_truth = dict(read_stored_rows(sample_dir, "labels", "doc_id", "toxic"))
    assert len(rows) == len(read_stored_rows(sample_dir, "documents", "doc_id"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    pairs = [
        (row.predicted, ground_truth[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in ground_truth
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= least_f1
