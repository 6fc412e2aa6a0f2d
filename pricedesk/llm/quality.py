"""Score document quality with a byte-level convolutional network (see ``byte_network``)."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedesk.llm.arrays import byte_view, slice_batches
from pricedesk.llm.byte_network import ByteNetwork, Chunks, train
from pricedesk.llm.labels import sample_labelled_texts


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8192, max_bytes: int = 32 << 20
) -> ByteNetwork:
    """Train on a sample of documents with a (doc_id, label) row, capped at ``max_rows`` and ``max_bytes`` of text.

    Text is the only feature. Null labels are ignored; with no labels, the model scores every document 0.5.
    """
    return train(sample_labelled_texts(docs, labels, max_rows, max_bytes))


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``score``: the predicted probability of label 1 for each ``text``, without truncation.

    Null text is scored as an empty string. All rows are preserved, including duplicates; empty input gives empty
    output. Other columns are kept, but an existing ``score`` is overwritten. No shuffle is needed, and the network
    has a fixed size of about 30 KB.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            yield pa.array(network.predict(Chunks.of(*byte_view(texts))), pa.float64())

    return docs.withColumn("score", score("text"))
