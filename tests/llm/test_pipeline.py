"""End-to-end tests for the corpus pipeline on synthetic documents. The credential is fake."""

import numpy as np

import corpus_pipeline
from quoteflow.llm.tables import stage_to_parquet
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(25, 77)


def tables(spark, data_dir, rows):
    with_conflicting_columns(make_documents_df(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = make_df(spark, [(0, BENCHMARK_ITEM)], "item_id BIGINT, text STRING")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_affects_only_expected_documents(spark, tmp_path):
    injected_rows = [
        (10, generate_text(200, 10), "aa"),
        (11, generate_text(195, 10), "aa"),
        (12, f"{generate_text(80, 12)} {BENCHMARK_ITEM} {generate_text(30, 13)}", "aa"),
        (14, f"{generate_text(60, 14)} password = made-up-42", "aa"),
    ]
    data_dir = tables(spark, tmp_path, make_edge_case_rows() + injected_rows)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_ids = [doc_id for doc_id, *_ in make_edge_case_rows() + injected_rows]
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filters, [[0, 1, 2, 3], [5, 6, 11], [12], []], strict=True
    ):
        output_df = stage_to_parquet(stage(spark, docs_df, data_dir), name)
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert output_df.dtypes == docs_df.dtypes
        assert_same_rows(output_df.select("doc_id"), zip(remaining_ids))
        docs_df = output_df
    chunks = pack(spark, docs_df, data_dir).orderBy("start").collect()
    assert_same_rows(
        [(row.doc_id,) for row in chunks if row.start == 0], zip(remaining_ids)
    )
    token_ids = np.frombuffer(
        b"".join(row.ids for row in chunks if row.doc_id == 14), "<u4"
    ).tolist()
    assert [token_ids] == reference_token_ids(
        [f"{generate_text(60, 14)} password = [REDACTED]"], 0
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, tables(spark, tmp_path, []))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
