"""Test the byte network's chunking, gradients, training data sampling and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from pricedesk.llm.arrays import byte_view
from pricedesk.llm.byte_network import (
    CHUNK_BYTES,
    CHUNK_STRIDE,
    FILTER_WIDTH,
    ByteNetwork,
    Chunks,
    train,
)
from pricedesk.llm.labels import sample_labelled_texts
from pricedesk.llm.quality import fit_quality_model, score_quality
from pricedesk.llm.queries import quality_scores
from tests.comparing import assert_rows
from tests.llm.corpora import (
    make_documents,
    prose,
    read_stored_rows,
    with_clashing_columns,
)


def make_chunks(*texts):
    return Chunks.of(*byte_view(pa.array(texts, pa.binary())))


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def junk(seed, count=60):
    """Generate deliberately corrupted text to use as a low-quality example."""
    return prose(seed, count).upper().replace(" ", " ## ")


@pytest.fixture(scope="module")
def network():
    return train(
        [((prose if i % 2 else junk)(i).encode(), i % 2) for i in range(64)], n_steps=60
    )


def naive_prediction(network: ByteNetwork, text: bytes) -> float:
    """Compute a reference forward pass with explicit loops over chunks, positions and bytes."""
    symbols = [*text, *[256] * (CHUNK_BYTES - len(text))]
    hidden = []
    for start in [
        *range(0, len(symbols) - CHUNK_BYTES, CHUNK_STRIDE),
        len(symbols) - CHUNK_BYTES,
    ]:
        conv_outputs = [
            sum(
                network.embedding[symbols[pos + offset]] @ network.filters[offset]
                for offset in range(FILTER_WIDTH)
            )
            for pos in range(start, start + CHUNK_BYTES - FILTER_WIDTH + 1)
        ]
        hidden.append(
            np.tanh(np.max(conv_outputs, axis=0) @ network.hidden + network.hidden_bias)
        )
    pooled = np.concatenate([np.mean(hidden, axis=0), np.max(hidden, axis=0)])
    return 1 / (1 + np.exp(-(pooled @ network.output + network.output_bias[0])))


def test_predictions_match_naive_forward_pass(network):
    texts = [
        b"",
        b"\0",
        prose(1, 9).encode(),
        (junk(2) + prose(3, 700)).encode(),
        bytes(range(256)),
        b"x" * 496,
    ]
    expected = [naive_prediction(network, text) for text in texts]
    assert network.predict(make_chunks(*texts)) == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("length", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 5000])
def test_every_filter_window_is_contained_in_a_chunk(length):
    text = np.random.default_rng(0).bytes(length)
    chunks = make_chunks(b"before", text, b"after")
    text_chunks = chunks.symbols[chunks.offsets[1] : chunks.offsets[2]].tolist()
    unpadded_chunks = [
        bytes(symbol for symbol in chunk if symbol < 256) for chunk in text_chunks
    ]
    assert unpadded_chunks and all(chunk in text for chunk in unpadded_chunks)
    assert all(
        any(text[i : i + FILTER_WIDTH] in chunk for chunk in unpadded_chunks)
        for i in range(length)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    targets = np.array([1, 0, 1])
    model = ByteNetwork(
        *(
            param + rng.normal(0, 0.05, param.shape)
            for param in ByteNetwork.initial(rng, 0.5)
        )
    )
    chunks = make_chunks(prose(1, 200).encode(), junk(2).encode(), b"")

    def compute_loss(name, delta):
        probability = model._replace(**{name: getattr(model, name) + delta}).predict(
            chunks
        )
        return -np.log(np.where(targets, probability, 1 - probability)).mean()

    for name, gradient in model.gradient(chunks, targets)._asdict().items():
        step = rng.normal(0, 1e-7, gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, network):
    long_text = prose(100, 150_000)
    texts = [None, "", prose(101), junk(102), long_text, f"{long_text} {junk(103)}"]
    docs_df = with_clashing_columns(
        make_documents(spark, [*enumerate(texts), (None, texts[2]), (None, texts[2])])
    )
    result_df = score_quality(docs_df, network)
    assert result_df.columns == docs_df.columns
    scores = [row.score for row in result_df.collect()]
    assert scores[0] == pytest.approx(scores[1]) and 0 <= scores[0] <= 1
    assert (
        scores[2] == pytest.approx(scores[6]) == scores[7]
        and scores[2] > 0.9
        and scores[3] < 0.1
    )
    assert scores[5] < scores[4]


def test_training_sample_is_bounded_deterministic_and_untruncated(spark):
    docs_df = with_clashing_columns(
        make_documents(spark, [(i, "x" * i or None) for i in range(40)] * 2)
    )
    labels_df = labels(
        spark, [(i, i % 2) for i in range(30)] + [(2, 1), (4, None), (None, 1)]
    )
    full_sample = sample_labelled_texts(docs_df, labels_df, 100, 10_000)
    assert sorted(full_sample) == [(b"x" * i, int(i % 2 or i == 2)) for i in range(30)]
    assert (
        sample_labelled_texts(docs_df.repartition(3), labels_df, 5, 10_000)
        == full_sample[:5]
    )
    assert (
        0
        < sum(
            len(text) for text, _ in sample_labelled_texts(docs_df, labels_df, 100, 50)
        )
        <= 50
    )


def test_handles_empty_labels_or_documents(spark):
    docs_df = make_documents(spark, [(1, "text")])
    untrained_model = fit_quality_model(docs_df, labels(spark, []))
    assert_rows(score_quality(docs_df, untrained_model), [(1, "text", 0.5)])
    assert score_quality(make_documents(spark, []), untrained_model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    rows = quality_scores(spark, sample_dir).collect()
    true_labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    assert len(rows) == len(read_stored_rows(sample_dir, "documents", "doc_id"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    correct = [
        row.predicted == true_labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean(correct) >= 0.95
