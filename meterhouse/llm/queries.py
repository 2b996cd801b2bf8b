"""Predefined reports. Each applies one operator to full tables stored as ``<table>.parquet`` in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.expressions import named_columns
from meterhouse.llm import (
    decontamination,
    importance,
    kneser_ney,
    language_id,
    line_dedup,
    packing,
    preferences,
    quality,
    simhash,
    suffix_dedup,
    token_alignment,
    warc,
)
from meterhouse.operators.ordered import with_preceding_aggregates
from meterhouse.operators.skew import broadcast_if_small
from meterhouse.scratch import new_scratch_path, staged

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

_HOLDOUT_CONDITION = "crc32(binary(string(doc_id))) % 7 <=> 2"
_LABEL_HOLDOUT_CONDITION = "crc32(binary(string(doc_id))) % 3 <=> 1"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def default_tokenizer(name: str = DEFAULT_TOKENIZER_FILE) -> str:
    """Return the URI of a tokenizer file in the local folder set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def archived_pages(
    spark: SparkSession, folder: str, archive_path: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and return each record's metadata."""
    archive_path = archive_path or new_scratch_path(spark, "archive")
    warc.write_archive(read_table(spark, folder, "pages"), archive_path)
    records = warc.read_archive(spark, archive_path)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(
        "doc_id",
        *named_columns(fingerprint="lower(lpad(hex(fingerprint), 16, '0'))"),
        "component_id",
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its training step."""
    docs = read_table(spark, folder, "documents")
    pieces = packing.pack_documents(
        docs, tokenizer_file or default_tokenizer(), end_id=END_OF_DOCUMENT
    )
    return scheduled_pieces(pieces).drop("ids")


def scheduled_pieces(pieces: DataFrame) -> DataFrame:
    """Add a token id checksum and the sequence's step and device to each packed piece.

    The schedule grows with the corpus, so it is never broadcast. The sort-merge join also outputs sequences in order.
    """
    with_checksum = pieces.select("*", *named_columns(ids_crc32="crc32(ids)"))
    return with_checksum.join(
        packing.balance_steps(pieces).hint("merge"), ["sequence_id", "tier"]
    ).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step",
        "device",
        "ids",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    assessed = quality.assess_quality(read_table(spark, folder, "documents"))
    leading_columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    return assessed.select(*leading_columns, *assessed.drop(*leading_columns).columns)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report benchmark contamination per document: the overlap size, the matched items and the matching spans."""
    docs, benchmark = (
        read_table(spark, folder, table) for table in ("documents", "benchmark")
    )
    summary_columns = named_columns(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="n_hit > 0",
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", *summary_columns, "spans"
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Importance-resample documents toward those labelled high quality and non-toxic, then screen for toxicity.

    ``sampled`` marks the top documents by ``sample_rank``, which is based on ``log_weight``; the sampling rate is
    the labelled high-quality fraction. Sampled documents with the highest ``shortfall`` are flagged ``toxic``, at
    the rate the labels imply, and the rest are ``kept``. Without labels, all documents are kept. Labels with a
    null quality are ignored, and a document with multiple labels must pass all of them.
    """
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(
        "doc_id IS NOT NULL AND quality IS NOT NULL"
    )
    label_aggregates = named_columns(
        sound="every(quality = 1)", good="every(quality = 1 AND NOT toxic <=> 1)"
    )
    with staged(labels.groupBy("doc_id").agg(*label_aggregates)) as doc_labels:
        target_docs = docs.join(
            broadcast_if_small(doc_labels.filter("good").select("doc_id")),
            "doc_id",
            "left_semi",
        )
        models = importance.fit_models(docs, target_docs)
        pass_rates = doc_labels.selectExpr(
            "nvl(avg(int(sound)), 1)", "nvl(avg(int(good)), 1)"
        ).first()
    weights = importance.importance_weights(
        docs, models.log_ratios, shortfall=models.shortfalls()
    )
    n_sampled, n_kept = (round(rate * weights.count()) for rate in pass_rates)
    sample = importance.resample(weights, n_sampled).withColumnRenamed(
        "kept", "sampled"
    )
    ranked = with_preceding_aggregates(
        sample, ["shortfall", "sample_rank"], within=["sampled"], sums={"milder": "1"}
    )
    toxic_condition = f"sampled AND milder_before >= {n_kept}"
    return ranked.select(
        *sample.columns,
        *named_columns(
            toxic=toxic_condition, kept=f"sampled AND NOT ({toxic_condition})"
        ),
    )


def preference_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation pair from the ``chosen`` and ``rejected`` tables as a prompt and two completions."""
    return preferences.format_preferences(
        *(read_table(spark, folder, side) for side in ("chosen", "rejected"))
    )


def language_model_scores(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Train a trigram model on six sevenths of the documents and score all documents."""
    docs = read_table(spark, folder, "documents")
    model = kneser_ney.train_model(
        docs.filter(f"NOT ({_HOLDOUT_CONDITION})"),
        model_folder or new_scratch_path(spark, "model"),
    )
    return kneser_ney.score_documents(docs, model).select(
        *("doc_id", *named_columns(held_out=_HOLDOUT_CONDITION), "n_tokens", "n_known"),
        *named_columns(
            train_tokens=f"{model.training_tokens}L", base_score="unigram_score"
        ),
        *("score", "perplexity"),
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates earlier 100-byte substrings, with a hash of the remaining text."""
    deduplicated = suffix_dedup.remove_repeated_strings(
        read_table(spark, folder, "documents")
    )
    summary_columns = named_columns(
        n_removed="n_bytes - length(kept)",
        n_spans="bigint(size(spans))",
        kept_sha256="sha2(kept, 256)",
    )
    return deduplicated.select("doc_id", "n_bytes", *summary_columns)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with duplicate runs of lines removed, along with the removed spans."""
    return line_dedup.remove_repeated_lines(read_table(spark, folder, "documents"))


def aligned_tokens(
    spark: SparkSession, folder: str, tokenizer_files: tuple[str, str] | None = None
) -> DataFrame:
    """Return per-document alignment metrics for two tokenizers, with a hash of the aligned token groups."""
    tokenizer_paths = tokenizer_files or map(default_tokenizer, ALIGNED_TOKENIZERS)
    alignment = token_alignment.align_tokenizers(
        read_table(spark, folder, "documents"), *tokenizer_paths
    )
    digest = named_columns(groups_sha256="if(n_groups = 0, '', sha2(groups, 256))")
    return alignment.documents(*token_alignment.MEASURES, *digest)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and predict the language of every document."""
    docs = read_table(spark, folder, "documents")
    model = language_id.train_language_identifier(
        docs.filter(f"NOT ({_LABEL_HOLDOUT_CONDITION})")
    )
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id",
        *named_columns(held_out=_LABEL_HOLDOUT_CONDITION),
        "lang_pred",
        "score",
    )
