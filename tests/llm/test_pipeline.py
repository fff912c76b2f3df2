"""Integration tests for the corpus pipeline. The email address in the test data is synthetic."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from lapsewatch.llm import pii, quality, quotations
from lapsewatch.llm.__main__ import main
from lapsewatch.storage.scratch import materialize, new_scratch_path, scratch_scope
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import collect_sorted_tuples


def test_each_stage_applies_its_transformation(spark):
    shared_text = generate_prose(1, 90)
    unique_text = generate_prose(2, 90)
    rows = [
        (1, f"Home | News | Shop\n{shared_text}"),
        (2, shared_text),
        (3, f"{shared_text}\n{unique_text}"),
        (4, f"{generate_prose(4, 90)} Write to kim@example.org."),
        (5, "Too short."),
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *rows]).withColumn(
        "n_chars", lit(None).cast("bigint")
    )
    input_dtypes, row_counts = docs.dtypes, []
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_dtypes
        row_counts.append(docs.count())

    assert row_counts == [8, 6, 6, 6]
    expected_texts = {
        1: shared_text,
        3: unique_text,
        4: f"{generate_prose(4, 90)} Write to [EMAIL].",
    }
    actual = collect_sorted_tuples(
        docs.where("doc_id > 0"), "doc_id", "text", "n_chars"
    )
    assert actual == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]
    assert set(collect_sorted_tuples(pack(spark, docs, ""), "doc_id")) == set(
        collect_sorted_tuples(docs, "doc_id")
    )


def test_packs_most_sample_documents_and_cleans_up_intermediate_data(tiny, sample_rows):
    with scratch_scope(tiny.spark):
        packed_ids = (
            corpus_pipeline.run(tiny.spark, tiny.folder).select("doc_id").distinct()
        )
        texts = [dict(sample_rows)[doc_id] for (doc_id,) in packed_ids.collect()]
        assert (
            len(list(Path(new_scratch_path(tiny.spark, "unused")).parent.iterdir()))
            == 1
        )
    assert 0.6 * len(sample_rows) < len(texts) == len(set(texts)) < len(sample_rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_cli_runs_query_and_writes_output(tiny, sample_rows, tmp_path):
    main(["personal_data", f"--tables={tiny.folder}", f"--output={tmp_path}/found"])
    assert tiny.spark.read.parquet(f"{tmp_path}/found").count() == len(sample_rows)


@pytest.mark.parametrize(
    ("operator", "table", "shuffles"),
    [
        (quality.keep_good_documents, "documents", False),
        (pii.mask_pii, "documents", False),
        (quotations.quotation_links, "conversations", True),
    ],
)
def test_native_operators_use_no_python_udfs(tiny, operator, table, shuffles):
    result = operator(tiny.spark.read.parquet(f"{tiny.folder}/{table}.parquet"))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)
    assert ("Exchange" in plan) == shuffles
