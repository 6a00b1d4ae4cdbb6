"""Integration tests for the corpus pipeline, using synthetic documents."""

import random
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from playmart.sources.dataset import table_path
from playmart.sources.scratch import snapshot
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    edge_case_rows,
    random_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df, lost_shuffles

BENCHMARK_ITEM = random_prose(random.Random(9), 20)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = make_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)])
    benchmark.write.parquet(table_path(str(tmp_path), "benchmark"))
    return str(tmp_path)


def test_each_stage_removes_exactly_the_expected_rows(spark, folder):
    rng = random.Random(2)
    original = random_prose(rng, 3000)
    extra_rows = [
        (200, original),
        (201, f"{original} more"),
        (202, f"{random_prose(rng, 50)} {BENCHMARK_ITEM}"),
    ]
    docs = snapshot(
        with_conflicting_columns(documents(spark, edge_case_rows() + extra_rows))
    )
    columns = docs.columns
    id_counts = [Counter(row[0] for row in edge_case_rows() + extra_rows)]
    for _, stage in corpus_pipeline.STAGES:
        docs = snapshot(stage(spark, docs, folder))
        assert docs.columns == columns
        id_counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))

    raw, identified, deduplicated, decontaminated, mixed, sharded = id_counts
    assert raw - identified == Counter([None, 100, 101, 102, 103])
    assert identified - deduplicated == Counter([3, 3, None, 7, 201])
    assert deduplicated - decontaminated == Counter([202])
    assert decontaminated.total() < mixed.total()
    assert mixed <= decontaminated + decontaminated
    assert sharded == mixed
    positions = sorted(
        16 * row.slot + row.shard for row in docs.select("shard", "slot").collect()
    )
    assert positions == list(range(mixed.total()))


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_output_on_edge_cases_is_unchanged_by_task_retries(
    spark, folder, odd_docs, tmp_path, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    failure_marker = tmp_path / "failure"

    @F.udf("boolean")
    def fail_first_attempt(doc_id):
        if doc_id == 105 and TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("This task is lost")
        return True

    def run_stage(docs):
        result_df = stage(spark, docs, folder)
        assert result_df.columns == odd_docs.columns
        return to_multiset(result_df.select(*odd_docs.columns[:4], "shard", "slot"))

    baseline = run_stage(odd_docs)
    assert baseline
    assert run_stage(odd_docs.filter(fail_first_attempt("doc_id"))) == baseline
    assert failure_marker.exists()


def test_shards_are_unchanged_when_shuffle_output_is_lost(spark, folder):
    documents(spark, edge_case_rows()).write.parquet(table_path(folder, "documents"))
    baseline = to_multiset(corpus_pipeline.run(spark, folder))
    assert baseline
    with lost_shuffles(spark):
        assert to_multiset(corpus_pipeline.run(spark, folder)) == baseline


@pytest.mark.parametrize(
    "rows", [[], [(1, "kalo mina", "aa", "web")]], ids=["none", "one"]
)
def test_cli_shards_empty_and_single_document_corpora(spark, folder, tmp_path, rows):
    documents(spark, rows).write.parquet(table_path(folder, "documents"))
    corpus_pipeline.main([folder, str(tmp_path / "shards")])
    shards = spark.read.schema(DOCUMENTS_SCHEMA).parquet(str(tmp_path / "shards"))
    assert {row[:4] for row in shards.collect()} == set(rows)
