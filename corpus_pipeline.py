"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
``documents.parquet`` and ``benchmark.parquet``. Each consumes the full output of the previous stage,
and all but the last preserve the input columns. Empty input produces empty output. The first stage
drops null and empty texts because they contain no words. Later stages key documents by id: they drop
rows with a null id and deduplicate by id, keeping the row with the maximum text value. Texts are
never truncated, and extra columns pass through regardless of their names.
"""

from __future__ import annotations

import argparse
import json
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.files import HadoopFileSystem
from meterhouse.llm import decontamination, line_dedup, packing, quality, simhash
from meterhouse.llm.queries import (
    END_OF_DOCUMENT,
    default_tokenizer,
    read_table,
    scheduled_pieces,
)
from meterhouse.scratch import leaving_nothing_behind, workspace
from meterhouse.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or incompressible.

    Null and empty texts are dropped. Each row is evaluated on its full text, even if its id is null or
    duplicated. All columns are preserved. Empty input produces empty output.
    """
    return quality.drop_low_quality(docs)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove runs of lines that occurred earlier and recompute ``n_chars``.

    A document is dropped if this leaves it with under 20% of its words (typical of a near-duplicate) or
    fewer words than the quality rules require. Null and empty texts are kept. Rows with a null id are
    dropped, and duplicate ids resolve to the row with the maximum text value. All columns are preserved.
    Empty input produces empty output.
    """
    deduped_df = line_dedup.drop_repeated_lines(
        docs, min_words_left=quality.QualityRules().min_words, min_share_left=0.2
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster whose SimHashes (3-word shingles) are within Hamming distance 2.

    Texts with no words, including nulls, form a single cluster. Rows with a null id are dropped, and
    duplicate ids resolve to the row with the maximum text value. All columns are preserved. Empty input
    produces empty output.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. Rows with a null id are dropped, and duplicate ids resolve to the row
    with the maximum text value. All columns are preserved. Empty input produces empty output.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each piece with its token ids, step and device.

    A null or empty text yields only the end-of-document token, and a long text spans several sequences.
    Rows with a null id are dropped, and duplicate ids resolve to the row with the maximum text value.
    Other columns are ignored. Empty input produces empty output.
    """
    return scheduled_pieces(
        packing.pack_documents(docs, default_tokenizer(), end_id=END_OF_DOCUMENT)
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage_fn) = STAGES
    with workspace(spark) as materialize:
        for _, stage_fn in cleaning_stages:
            with leaving_nothing_behind(spark):
                docs = materialize(stage_fn(spark, docs, sf_dir))
        # Packing materializes its own output, so the result stays valid after the workspace is cleaned up.
        return final_stage_fn(spark, docs, sf_dir)


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage in ``work_dir`` so a rerun resumes after the last completed one.

    A stage is complete only once its marker file points to its output directory, so partial output is
    never read. Nothing in ``work_dir`` is deleted. Use a new directory whenever the input tables change.
    """
    fs = HadoopFileSystem(spark)
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        marker_path = f"{work_dir}/{stage_name}.json"
        if not fs.exists(marker_path):
            output_dir = f"{stage_name}-{uuid4().hex}"
            with leaving_nothing_behind(spark):
                stage_fn(spark, docs, sf_dir).write.parquet(f"{work_dir}/{output_dir}")
            fs.replace_note(
                marker_path,
                json.dumps({"tables": fs.uri(sf_dir), "folder": output_dir}),
            )
        checkpoint = json.loads(fs.read_note(marker_path))
        if checkpoint["tables"] != fs.uri(sf_dir):
            raise ValueError(f"{work_dir} holds a run over {checkpoint['tables']}")
        docs = spark.read.parquet(f"{work_dir}/{checkpoint['folder']}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--work-dir",
        help="keep each stage's result here, so that a stopped run can go on",
    )
    arguments = parser.parse_args()
    if arguments.work_dir:
        pieces = run_with_checkpoints(
            build_session(), arguments.tables, arguments.work_dir
        )
    else:
        pieces = run(build_session(), arguments.tables)
    pieces.write.parquet(arguments.output)
