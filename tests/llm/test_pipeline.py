"""End-to-end pipeline tests on a corpus with injected test cases, and empty-input tests for every job."""

from collections import Counter

import pytest

import corpus_pipeline
from matchweave.llm import jobs
from matchweave.llm.frames import number_duplicates
from matchweave.workspace import run_concurrently, materialize
from tests.llm.corpora import (
    DOCS_SCHEMA,
    SCHEMAS,
    make_toxic_text,
    make_junk_text,
    make_labelled_corpus,
    make_text,
    replace_words,
    write_corpus,
)
from tests.support import collect_dicts, create_df, collect_tuples

JOB_COLUMNS = {
    jobs.sampled_segmentations: "doc_id sample ids log_probability log_inclusion restores_text",
    jobs.embedding_duplicates: "vec_id n_links component_id kept",
    jobs.toxicity_scores: "doc_id held_out score predicted",
    jobs.page_texts: "page_id url text n_chars",
    jobs.source_mix: "doc_id size source_size target taken source copies",
    jobs.token_file_digests: "doc_id start n_tokens ids_crc32",
    jobs.text_duplicates: "doc_id n_shingles component_id kept",
    jobs.cross_entropy_differences: "doc_id n_tokens target_entropy background_entropy score",
    jobs.quality_scores: "doc_id held_out score predicted",
    jobs.nearest_neighbours: "query_id rank vec_id score",
    jobs.repeated_passages: "doc_id n_bytes n_removed n_spans kept_sha256",
    jobs.benchmark_matches: "item_id rank doc_id score",
    jobs.importance_sample: "doc_id n_features weight score rank",
    corpus_pipeline.run: "doc_id sample ids log_probability log_inclusion restores_text copy",
}


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {doc_id: make_text(doc_id) for doc_id in range(1000, 1060)}
    texts |= {
        1: make_toxic_text(1),
        2: make_junk_text(2),
        2000: texts[1000],
        2001: replace_words(texts[1001], {0: "Changed"}),
    }
    rows = [
        (doc_id, text, None, "ab"[doc_id % 2], None, "clashes")
        for doc_id, text in texts.items()
    ]
    rows += [
        rows[5],
        (None, make_text(7), None, None),
        (3, None),
        (4, ""),
        (5, make_text(5, 30_000)),
    ]
    docs_df, id_counts_by_stage = (
        create_df(spark, f"{SCHEMAS['documents']}, score string", rows),
        [],
    )
    data_dir = write_corpus(tmp_path, **make_labelled_corpus())
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        id_counts_by_stage.append(
            Counter(row["doc_id"] for row in collect_dicts(docs_df.select("doc_id")))
        )
    non_toxic, high_quality, deduplicated, mixed, encoded = id_counts_by_stage
    assert Counter(row[0] for row in rows) - non_toxic == {1: 1}
    assert {2} <= (non_toxic - high_quality).keys() <= {2, 3, 4, 5}
    assert high_quality - deduplicated == {2000: 1, 2001: 1, 1005: 1}
    assert mixed.keys() <= deduplicated.keys() and {
        mixed[doc_id] for doc_id in range(1000, 1060, 2)
    } == {2}
    assert all(encoded[doc_id] == 3 * mixed[doc_id] for doc_id in range(1000, 1060))
    assert docs_df.where("not restores_text").isEmpty()
    samples = collect_dicts(docs_df.where("doc_id >= 1000"))
    assert len({(row["doc_id"], row["copy"], row["sample"]) for row in samples}) == len(
        samples
    )
    assert len({tuple(row["ids"]) for row in samples}) == len(samples)


def test_number_duplicates_handles_large_groups(spark):
    docs_df = create_df(
        spark, DOCS_SCHEMA, [(1, "a")] * 2500 + [(1, "b"), (None, None), (None, None)]
    )
    expected = {(1, "a", copy) for copy in range(1, 2501)} | {
        (1, "b", 1),
        (None, None, 1),
        (None, None, 2),
    }
    assert Counter(collect_tuples(number_duplicates(docs_df))) == Counter(expected)


@pytest.fixture(scope="module")
def results_without_rows(spark, tmp_path_factory):
    def run_job(job):
        result_df = job(spark, data_dir)
        return result_df.columns, collect_dicts(result_df)

    data_dir = write_corpus(tmp_path_factory.mktemp("empty"))
    return dict(zip(JOB_COLUMNS, run_concurrently(spark, run_job, JOB_COLUMNS)))


@pytest.mark.parametrize("job", JOB_COLUMNS)
def test_empty_input_returns_expected_columns_and_no_rows(results_without_rows, job):
    assert results_without_rows[job] == (JOB_COLUMNS[job].split(), [])
