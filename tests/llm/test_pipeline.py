import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from meterhouse.scratch import stage
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    make_dirty_rows,
    with_conflicting_columns,
)

FOOTER = prose(90, 18, per_line=6)
QUESTION = prose(91, 15)

# Synthetic corpus with a test case for each pipeline stage.
TEXTS = {
    1: f"{prose(1, 300)}\n{FOOTER}",
    2: f"{prose(2, 300)}\n{FOOTER}",
    3: "buy now " * 200,
    4: f"{prose(1, 300)}\n{FOOTER}",
    5: prose(5, 3000),
    6: prose(5, 3000, per_line=17),
    7: f"{prose(7, 100)} {QUESTION} {prose(8, 100)}",
    8: None,
    9: prose(9, 60_000),
    10: f"Changed {prose(5, 3000)}",
    11: prose(5, 3000).replace("\n", " changed\n", 5),
    12: f"{FOOTER}\n{prose(12, 10)}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.table({"item_id": [1, None], "text": [QUESTION, None]}),
        corpus_dir / "benchmark.parquet",
    )
    docs = documents(spark, TEXTS).selectExpr(
        "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    return str(corpus_dir)


def test_each_stage_filters_documents_and_preserves_schema(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, step in corpus_pipeline.STAGES[:-1]:
        docs = stage(step(spark, docs, folder))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(sorted(collect_by_id(docs)))
    assert ids_by_stage == [
        [1, 2, 4, 5, 6, 7, 9, 10, 11, 12],
        [1, 2, 5, 6, 7, 9],
        [1, 2, 5, 7, 9],
        [1, 2, 5, 9],
    ]
    expected = {1: TEXTS[1], 2: prose(2, 300), 5: TEXTS[5], 9: TEXTS[9]}
    assert {
        doc_id: (row["text"], row["n_chars"])
        for doc_id, row in collect_by_id(docs).items()
    } == {doc_id: (text, len(text)) for doc_id, text in expected.items()}


def test_run_packs_all_remaining_documents(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    token_counts = {piece.doc_id: piece.doc_tokens for piece in pieces}
    assert set(token_counts) == {1, 2, 5, 9} and sum(
        piece.length for piece in pieces
    ) == sum(token_counts.values())
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)


def test_failed_run_resumes_from_last_checkpoint(spark, folder, tmp_path, monkeypatch):
    def failing_stage(spark, docs, folder):
        return docs.filter("raise_error('stopped') IS NULL")

    (first_name, clean), (last_name, decontaminate) = (
        corpus_pipeline.STAGES[0],
        corpus_pipeline.STAGES[3],
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first_name, clean), (last_name, failing_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_with_checkpoints(spark, folder, f"{tmp_path}/work")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(first_name, failing_stage), (last_name, decontaminate)],
    )
    resumed = corpus_pipeline.run_with_checkpoints(spark, folder, f"{tmp_path}/work")
    assert sorted(collect_by_id(resumed)) == [1, 2, 4, 5, 6, 9, 10, 11, 12]

    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    with pytest.raises(ValueError, match="holds a run over"):
        corpus_pipeline.run_with_checkpoints(spark, str(tmp_path), f"{tmp_path}/work")


ALL_IDS = [-1, *range(len(EDGE_CASE_TEXTS))]
EXPECTED_DIRTY_INPUT_IDS = {
    "quality_rules": [-1, -1, None],
    "simhash_near_dedup": [-1, 0, *ALL_IDS[4:]],
}


@pytest.mark.parametrize(("name", "step"), corpus_pipeline.STAGES)
def test_each_stage_handles_dirty_and_empty_input(spark, folder, name, step):
    texts = {-1: prose(1, 100), **dict(enumerate(EDGE_CASE_TEXTS))}
    rows = make_dirty_rows(texts)
    docs = stage(
        with_conflicting_columns(
            documents(spark, rows), "runs", "component_id", "n_hit", "sequence_id"
        )
    )
    result = step(spark, docs, folder)
    assert name == "packing" or result.columns == docs.columns
    output_rows = result.collect()
    assert Counter(row.doc_id for row in output_rows) == Counter(
        EXPECTED_DIRTY_INPUT_IDS.get(name, ALL_IDS)
    )
    assert name == "packing" or all(
        row.text == texts.get(row.doc_id, texts[-1]) for row in output_rows
    )
    assert step(spark, docs.filter("doc_id = 1000"), folder).isEmpty()
