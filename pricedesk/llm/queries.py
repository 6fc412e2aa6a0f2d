"""Run each corpus operator on its full table with production settings, returning one summary row per input row.

Large outputs are reported by their length and digest, so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedesk.llm import bpe, chat, warc
from pricedesk.llm.decontamination import find_contamination
from pricedesk.llm.jaccard import find_jaccard_components
from pricedesk.llm.labels import in_fold
from pricedesk.llm.lexicon import Lexicon
from pricedesk.llm.manifest import Manifest
from pricedesk.llm.neighbours import find_nearest_neighbours
from pricedesk.llm.packing import pack_texts
from pricedesk.llm.periodic_runs import collapse_runs
from pricedesk.llm.quality import fit_quality_model, score_quality
from pricedesk.llm.repeats import mark_repeated_spans
from pricedesk.llm.reply_trees import build_linear_branches
from pricedesk.llm.tables import (
    PACKING_TOKENIZER_FILE,
    read,
    read_labels,
    read_vocabulary,
    tokenizer_path,
)
from pricedesk.llm.toxicity import learn_lexicon, score_toxicity
from pricedesk.llm.url_filter import RULE_SCHEMA, apply_url_rules
from pricedesk.workspace import new_scratch_path

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# The fold held out from each classifier's training, as (fold index, number of folds).
TOXICITY_HELD_OUT = (2, 4)
QUALITY_HELD_OUT = (0, 5)
SCORE_THRESHOLD = 0.3
# Every vector whose id is a multiple of this is a query.
QUERY_STRIDE = 20


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed and which rule matched."""
    rule_array = F.array(
        *(
            F.struct(*map(F.lit, rule)).cast(f"struct<{RULE_SCHEMA}>")
            for rule in URL_RULES
        )
    )
    rules = spark.range(1, numPartitions=1).select(F.inline(rule_array))
    return apply_url_rules(
        read(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 10-grams, and which items matched."""
    contamination = find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        _count("hit_words").alias("n_hit"),
        _count("item_ids").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def build_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Extend the built-in lexicon by learning from the labels outside the held-out fold."""
    labels = read_labels(spark, data_dir, "toxic").filter(~in_fold(*TOXICITY_HELD_OUT))
    return learn_lexicon(_read_texts(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and matched terms."""
    scored = score_toxicity(
        _read_texts(spark, data_dir), build_toxicity_lexicon(spark, data_dir)
    )
    return scored.select(
        *_prediction_columns(TOXICITY_HELD_OUT),
        F.array_join("terms", ",").alias("terms"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to token ids and decode it back to text."""
    return bpe.encode_and_decode(
        _read_texts(spark, data_dir), read_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        F.expr("length(packed_ids) div 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that each document is high quality."""
    docs = _read_texts(spark, data_dir)
    labels = read_labels(spark, data_dir, "quality")
    network = fit_quality_model(docs, labels.filter(~in_fold(*QUALITY_HELD_OUT)))
    return score_quality(docs, network).select(*_prediction_columns(QUALITY_HELD_OUT))


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    clusters = find_jaccard_components(
        read(spark, data_dir, "documents"), count_links=False
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format (conv_id, turn, role, text) conversations, then recover the turns and the text under the loss mask."""
    parsed = chat.format_branches(build_linear_branches(turns)).select(
        "conv_id",
        chat.parse_turns(F.col("text")).alias("turns"),
        F.array_join(
            chat.extract_masked_texts(F.col("text"), F.col("loss_mask")), ""
        ).alias("trained"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parsed.select(
        "conv_id",
        _count("turns").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every 20th embedding."""
    vectors = read(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's removed and retained bytes after deduplicating passages of at least 100 bytes."""
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return mark_repeated_spans(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        _count("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and summarize each record."""
    archive_dir = out_dir or new_scratch_path(spark, "archive")
    warc.Archive.of_pages(read(spark, data_dir, "pages")).write(archive_dir)
    records = warc.Archive.read(spark, archive_dir).records()
    record = F.col("record")
    return records.withColumn("sha1", F.sha1("payload")).select(
        warc.field(record, "Page-ID").cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        warc.sha1_to_base32(F.col("sha1")).alias("payload_digest"),
        warc.field(record, "WARC-Type").alias("record_type"),
        warc.field(record, "Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the placement of each piece."""
    pieces = pack_texts(
        _read_texts(spark, data_dir),
        tokenizer_path(PACKING_TOKENIZER_FILE, tokenizer_dir),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def manifest_verdicts(docs: DataFrame, received: DataFrame) -> DataFrame:
    """Verify each received document against the original dataset's manifest, and report the proof used."""
    siblings = F.array_join(
        F.transform("proof", lambda step: F.concat(step.left, step.right)), ""
    )
    verdicts = (
        Manifest.build(docs)
        .verify(received)
        .withColumn("proof_sha256", F.sha2(siblings, 256))
    )
    return verdicts.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Summarize each document's periodic runs, its longest run and its collapsed text."""
    by_length = F.transform(
        "runs", lambda run: F.struct((-run.length).alias("shortness"), run.alias("run"))
    )
    lines = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    return (
        collapse_runs(docs.select("doc_id", "text"))
        .withColumn("longest", F.array_min(by_length).run)
        .select(
            "doc_id",
            _count("runs").alias("n_runs"),
            "longest.start",
            "longest.length",
            "longest.period",
            F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def _prediction_columns(held_out: tuple[int, int]) -> list[Column | str]:
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    return ["doc_id", in_fold(*held_out).alias("held_out"), "score", predicted]


def _count(array_col: str) -> Column:
    return F.size(array_col).cast("long")
