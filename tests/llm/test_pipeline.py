"""Test that each corpus pipeline stage passes its output downstream and handles edge-case input."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from changefold.llm.corpus import read_corpus_table
from changefold.llm.jaccard import SimilarityConfig
from changefold.llm.token_files import read_token_files
from tests.comparing import collect_tuples
from tests.llm import test_decontamination, test_jaccard
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text


def test_each_stage_consumes_previous_stage_output(
    spark, sample_dir, tmp_path, monkeypatch
):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, *args):
            stage_inputs.append(collect_tuples(docs, "doc_id", "text"))
            return stage(spark, docs, *args)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    output_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    _, quality_filtered, deduplicated, decontaminated, _ = map(dict, stage_inputs)

    labels = collect_tuples(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id", "quality"
    )
    assert sum(
        (doc_id in quality_filtered) == label for doc_id, label in labels
    ) >= 0.99 * len(labels)
    assert (
        set(deduplicated)
        == {
            label
            for _, _, label in test_jaccard.brute_force_clusters(
                quality_filtered, SimilarityConfig()
            )
        }
        != set(quality_filtered)
    )
    benchmark_items = collect_tuples(read_corpus_table(spark, sample_dir, "benchmark"))
    report = test_decontamination.brute_force_contamination(
        deduplicated, benchmark_items, 10, 0
    )
    assert (
        set(decontaminated)
        == {row[0] for row in report if not row[-1]}
        != set(deduplicated)
    )

    mixed_rows = stage_inputs[-1]
    assert (
        set(mixed_rows) <= set(decontaminated.items())
        and max(Counter(mixed_rows).values()) == 2
    )
    word_counts = [
        sum(len(text.split()) for _, text in rows)
        for rows in (mixed_rows, decontaminated.items())
    ]
    assert word_counts[0] == pytest.approx(1.5 * word_counts[1], rel=0.02)
    assert collect_tuples(output_df, "doc_id") == [
        (doc_id,) for doc_id, _ in mixed_rows
    ]
    assert read_token_files(spark, str(tmp_path)).count() == len(mixed_rows)


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, sample_dir, name, stage
):
    sample_rows = collect_tuples(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    docs = documents(
        spark,
        dict(sample_rows[:20]) | {5000: random_text(random.Random(1), 50_000)},
        EDGE_CASE_ROWS,
    )
    result_df = stage(spark, docs, sample_dir)
    if name == "token_output":
        assert collect_tuples(result_df, "doc_id") == collect_tuples(docs, "doc_id")
    else:
        assert result_df.columns == docs.columns
        assert set() < set(collect_tuples(result_df)) <= set(collect_tuples(docs))
    assert stage(spark, docs.limit(0), sample_dir).isEmpty()
