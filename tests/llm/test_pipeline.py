"""Test the corpus pipeline end to end on synthetic documents with injected data quality issues."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pricedesk.llm.tables import TOKENIZER_FILE, tokenizer_path
from pricedesk.workspace import materialize
from tests.comparing import assert_rows
from tests.llm.corpora import prose, with_clashing_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE, ITEM = prose(50, 55), prose(51, 25)
TEXTS = [
    (1, prose(1, 200)),
    (2, f"{prose(2)} you stup1d idiot"),
    (3, prose(1, 200)),
    (4, f"{prose(1, 200)} more"),
    (5, f"{prose(5)}:{PASSAGE}"),
    (6, f"{prose(6)};{PASSAGE}"),
    (7, f"{prose(7)} {ITEM.upper().replace('É', 'é').replace('Ü', 'ü')}"),
    *[(8, prose(8, 50_000))] * 2,
    (9, None),
    (10, ""),
    (None, prose(11)),
]


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("planted")
    rows = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in TEXTS
    ]
    with_clashing_columns(spark.createDataFrame(rows, SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_removes_injected_issues_and_keeps_clean_documents(spark, planted_dir):
    result_df = corpus_pipeline.run(spark, planted_dir)
    expected_texts = {
        doc_id: text for doc_id, text in TEXTS if doc_id not in (2, 3, 4, 7)
    } | {6: f"{prose(6)};"}
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    expected = []
    for doc_id, text in expected_texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (doc_id, text, None if text is None else len(text), ids, len(ids))
        )
    assert_rows(
        result_df.select("doc_id", "text", "n_chars", "token_ids", "n_tokens"), expected
    )
    assert result_df.columns == [
        *spark.read.parquet(f"{planted_dir}/documents.parquet").columns,
        "n_tokens",
    ]
    assert_rows(
        result_df.select("score", "removed", "document").distinct(), [("mine",) * 3]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_accepts_empty_input_and_preserves_columns(
    spark, planted_dir, name, stage
):
    empty_df = spark.createDataFrame([], SCHEMA)
    result_df = materialize(stage(spark, empty_df, planted_dir))
    added_dtypes = [("token_ids", "array<int>"), ("n_tokens", "bigint")] * (
        name == "tokenization"
    )
    assert (
        result_df.dtypes == empty_df.dtypes + added_dtypes and result_df.collect() == []
    )
