"""Score documents for toxicity with a weighted lexicon, and learn additional terms from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedesk.llm.arrays import slice_batches
from pricedesk.llm.labels import get_labelled_texts
from pricedesk.llm.lexicon import (
    Lexicon,
    Matcher,
    normalize_texts,
    get_normalized_variants,
)

# Prefixes of these lengths are learned alongside whole words, so that unseen forms of an insult also match.
_STEM_LENGTHS = range(4, 9)
# Subtracted from each term's evidence, since some terms occur only in toxic documents by chance.
_SMOOTHING = 0.5
_EVIDENCE_COLUMNS = ("lead", "votes", "n_toxic")


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon = Lexicon(),
    max_labels: int = 500_000,
) -> Lexicon:
    """Extend ``base`` with the words and stems that predict a label of 1 in ``labels`` (doc_id, label).

    Trains on the full texts of a sample of at most ``max_labels`` labelled ids. Each document contributes a vote for
    each of its words, proportional to the word's density and capped at 1. A term's weight is the margin of toxic over
    non-toxic votes as a fraction of all votes, shrunk when support is low. A stem needs support from words that
    continue it in different ways. All terms with a positive weight are kept regardless of length; their number is
    bounded because each must occur in the sample's toxic documents. Null labels are ignored, and multiple labels for
    an id are resolved by majority vote. If there are no labels or no documents, ``base`` is returned unchanged.
    """
    labelled = get_labelled_texts(docs, labels, max_labels)
    votes = labelled.mapInArrow(
        partial(_count_word_votes, base=base),
        "word string, lead double, votes double, n_toxic long",
    )
    margin = F.try_divide(F.greatest(F.col("lead") - _SMOOTHING, F.lit(0)), "votes")
    n_toxic = F.col("n_toxic")
    weight = (margin * (n_toxic - 1) / (n_toxic + 1)).alias("weight")
    term_weights = (
        _aggregate_term_evidence(_sum_evidence(votes, "word"))
        .select("term", weight)
        .filter("weight > 0")
    )
    terms = {
        row.term: max(row.weight, base.terms.get(row.term, 0))
        for row in term_weights.collect()
    }
    return replace(base, terms={**base.terms, **terms})


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for each full ``text``, and the ``terms`` that contributed to it.

    Null and empty texts score 0. All rows are returned, including duplicates, and empty input gives empty output.
    Other columns are preserved unless their names collide with the output columns.
    """
    scored = docs.drop("score", "terms").select(
        F.struct("*").alias("original"), _toxicity_column(lexicon).alias("judged")
    )
    return scored.select("original.*", "judged.*")


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns and duplicates."""
    return docs.filter(_toxicity_column(lexicon)["score"] < threshold)


def _toxicity_column(lexicon: Lexicon) -> Column:
    @F.arrow_udf("struct<score: double, terms: array<string>>")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(lexicon)
        result_type = pa.struct({"score": pa.float64(), "terms": pa.list_(pa.string())})
        for texts in slice_batches(batches, 1 << 20):
            yield pa.array(
                [
                    matcher.judge(*variants)
                    for variants in get_normalized_variants(texts)
                ],
                result_type,
            )

    return score_texts("text")


def _count_word_votes(
    batches: Iterator[pa.RecordBatch], base: Lexicon
) -> Iterator[pa.RecordBatch]:
    """Yield per-word vote margins, vote totals and toxic document counts for each slice of labelled texts."""
    for batch in slice_batches(batches):
        words = pc.ascii_split_whitespace(
            pa.array(normalize_texts(batch["text"]), pa.string())
        )
        encoded = words.flatten().dictionary_encode()
        parent_rows = words.value_parent_indices().to_numpy()
        saturation_counts = (
            words.value_lengths().to_numpy() + base.padding_words
        ) * base.half_density
        word_doc_keys, counts = np.unique(
            encoded.indices.to_numpy().astype(np.int64) * len(batch) + parent_rows,
            return_counts=True,
        )
        word_idx, doc_idx = np.divmod(word_doc_keys, len(batch))
        vote, is_toxic = (
            np.minimum(counts / saturation_counts[doc_idx], 1),
            batch["label"].to_numpy()[doc_idx],
        )
        margin, votes, n_toxic = (
            np.bincount(word_idx, weights)
            for weights in (vote * (2 * is_toxic - 1), vote, is_toxic)
        )
        yield pa.record_batch(
            [encoded.dictionary, margin, votes, n_toxic.astype(np.int64)],
            names=["word", *_EVIDENCE_COLUMNS],
        )


def _aggregate_term_evidence(word_evidence: DataFrame) -> DataFrame:
    """Aggregate evidence by ``term``, where a term is a whole word or one of its stems.

    A stem should generalize to unseen word forms, so the words that continue it with its most toxic next letter are
    excluded from its evidence. For example, frequent abusive use of "pathetic" says nothing about "path".
    """
    word, term = F.col("word"), F.col("term")

    def extract_stem(length: int) -> Column:
        stem = F.concat(word.substr(1, length), F.lit("*"))
        next_char = word.substr(length + 1, 1)
        return F.when(
            F.length(word) >= length,
            F.struct(stem.alias("term"), next_char.alias("after")),
        )

    def aggregate_column(name: str) -> Column:
        excluded = F.when(
            term.endswith("*"), F.max_by(name, F.struct("lead", "after"))
        ).otherwise(0)
        return (F.sum(name) - excluded).alias(name)

    candidates = F.array(
        F.struct(word.alias("term"), F.lit("").alias("after")),
        *map(extract_stem, _STEM_LENGTHS),
    )
    by_next_char = _sum_evidence(
        word_evidence.select(F.inline(F.array_compact(candidates)), *_EVIDENCE_COLUMNS),
        "term",
        "after",
    )
    return by_next_char.groupBy("term").agg(*map(aggregate_column, _EVIDENCE_COLUMNS))


def _sum_evidence(votes: DataFrame, *keys: str) -> DataFrame:
    return votes.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _EVIDENCE_COLUMNS)
    )
