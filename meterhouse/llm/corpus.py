"""Shared helpers for preprocessing operator input and applying operator results to a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.skew import broadcast_if_small
from meterhouse.scratch import stage
from meterhouse.session import estimate_size_bytes

_SMALL_INPUT_BYTES = 32 << 20
_MIN_BYTES_PER_TASK = 1 << 20


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per id, for operators whose results reference rows by id.

    Rows with a null id are dropped. Among rows with the same id, the one with the greatest
    ``content_col`` is kept. The check for duplicates shuffles only the ids.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    duplicate_ids = non_null_df.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_ids.isEmpty():
        return non_null_df
    duplicate_ids = stage(duplicate_ids)
    ordering = F.struct(content_col, F.to_json(F.struct("*")))
    deduplicated_df = (
        _join_on_ids(non_null_df, duplicate_ids, key, "left_semi")
        .groupBy(key)
        .agg(F.max_by(F.struct("*"), ordering))
    )
    return _join_on_ids(non_null_df, duplicate_ids, key, "left_anti").union(
        deduplicated_df.toDF(key, "row").select("row.*")
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``, preserving all columns."""
    return _join_on_ids(docs, stage(excluded.select("doc_id")), "doc_id", "left_anti")


def join_annotations(docs: DataFrame, annotations: DataFrame, how: str) -> DataFrame:
    """Join a row of array-valued annotations to each document, always using a sort-merge join.

    Position arrays are unbounded and compress well, so a small file is not necessarily safe to broadcast.
    """
    return docs.join(annotations.hint("merge"), "doc_id", how)


def _join_on_ids(df: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    return df.join(broadcast_if_small(ids), df[key] == ids[key], how)


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return repartition_if_small(docs).select(
        F.col("doc_id").cast("long"), text_or_empty()
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores, since Spark reads a small file in a single task."""
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_BYTES_PER_TASK,
    )
    return (
        df.repartition(num_partitions)
        if size_bytes < _SMALL_INPUT_BYTES and num_partitions > len(df.inputFiles())
        else df
    )
