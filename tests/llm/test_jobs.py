"""Tests for the output column values of the built-in corpus jobs. All texts are synthetic."""

import math
import re
from collections import Counter

import pytest
import regex

import corpus_pipeline
from matchweave.llm import jobs, stages
from matchweave.llm.quality_rules import RuleEnsemble, fit_quality_rules
from matchweave.llm.toxicity import ToxicityModel
from matchweave.workspace import run_concurrently
from tests.llm.corpora import is_held_out, make_labelled_corpus, make_text, write_corpus
from tests.support import collect_dicts, create_df, collect_tuples

EDGE_CASE_TEXTS = {
    400: None,
    401: "",
    402: "Ünï 42\n\n42 + 1,\n42 + 1,",
    403: make_text(3),
}
TABLES = make_labelled_corpus()
TABLES["documents"] += [
    (doc_id, text, None, None) for doc_id, text in EDGE_CASE_TEXTS.items()
]
TEXTS = {doc_id: text or "" for doc_id, text, *_ in TABLES["documents"]}
PAGES = [
    (
        1,
        "a",
        f"<nav><a href=/>Home</a></nav><article><h1>&#129417; Owls</h1><p>{make_text(1)}",
    ),
    (2, None, None),
]
JOBS = [
    jobs.toxicity_scores,
    jobs.quality_scores,
    jobs.page_texts,
    jobs.source_mix,
    jobs.sampled_segmentations,
]
JOBS += [jobs.cross_entropy_differences, corpus_pipeline.run]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("corpus"), **TABLES, pages=PAGES)


@pytest.fixture(scope="module")
def results(spark, corpus_dir):
    return dict(
        zip(
            JOBS,
            run_concurrently(
                spark, lambda job: collect_dicts(job(spark, corpus_dir)), JOBS
            ),
        )
    )


def compute_reference_statistics(text: str) -> dict[str, float]:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = re.findall(r"[^\n]+", text)
    n_bytes = len(text.encode())
    char_classes = {
        "capital_share": r"\p{Lu}",
        "digit_share": "[0-9]",
        "symbol_share": r"[^\p{L} \t-\r.,\p{N}]",
    }
    ratios = {
        "log_words": (math.log1p(len(words)), 1),
        "bytes_per_word": (n_bytes, len(words)),
        "words_per_line": (len(words), len(lines)),
        "distinct_word_share": (len(set(words)), len(words)),
        "vocabulary_growth": (math.log1p(len(set(words))), math.log1p(len(words))),
        "distinct_line_share": (len(set(lines)), len(lines)),
        "stops_per_word": (text.count("."), len(words)),
        "commas_per_word": (text.count(","), len(words)),
        **{
            name: (len("".join(regex.findall(pattern, text)).encode()), n_bytes)
            for name, pattern in char_classes.items()
        },
    }
    return {
        name: numerator / max(denominator, 1)
        for name, (numerator, denominator) in ratios.items()
    }


@pytest.mark.parametrize(
    ("job", "label", "least"),
    [(jobs.toxicity_scores, 2, 0.5), (jobs.quality_scores, 1, 0.3)],
)
def test_classifiers_score_every_document_and_predict_held_out_labels(
    results, job, label, least
):
    rows_by_id = {row["doc_id"]: row for row in results[job]}
    assert len(results[job]) == len(rows_by_id) and rows_by_id.keys() == TEXTS.keys()
    for doc_id, row in rows_by_id.items():
        assert row["held_out"] == is_held_out(doc_id) and row["predicted"] == (
            row["score"] >= least
        )
        assert 0 <= row["score"] <= 1
    assert all(
        rows_by_id[label_row[0]]["predicted"] == label_row[label]
        for label_row in TABLES["labels"]
        if is_held_out(label_row[0])
    )


def test_quality_scores_match_reference_statistics_and_rules(
    spark, corpus_dir, results
):
    model = fit_quality_rules(*jobs.load_training_data(spark, corpus_dir, "quality"))
    for row in results[jobs.quality_scores]:
        statistics, log_odds = (
            compute_reference_statistics(TEXTS[row["doc_id"]]),
            model.intercept,
        )
        for rule, weight in model.weights.items():
            log_odds += weight * all(
                (statistics[name] > threshold) == above
                for name, threshold, above in rule
            )
        assert row["score"] == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_score_equal_to_threshold_is_classified_as_positive(
    spark, corpus_dir, monkeypatch
):
    monkeypatch.setattr(jobs, "GOOD_FROM", 0.5)
    for module in (jobs, stages):
        monkeypatch.setattr(
            module,
            "fit_toxicity",
            lambda *_: ToxicityModel(b"", [b""], 4, 0.0, 0.0, 0.0),
        )
        monkeypatch.setattr(
            module, "fit_quality_rules", lambda *_: RuleEnsemble(0.0, {})
        )
    for job in (jobs.toxicity_scores, jobs.quality_scores):
        assert set(collect_tuples(job(spark, corpus_dir), "score", "predicted")) == {
            (0.5, 1)
        }
    docs_df = create_df(spark, "text string", [("any",)])
    assert [
        stage(spark, docs_df, corpus_dir).count()
        for stage in (stages.drop_toxic, stages.drop_low_quality)
    ] == [0, 1]


def test_page_texts_are_measured_in_code_points(results):
    expected = [
        (1, "a", f"\N{OWL} Owls\n{make_text(1)}", 7 + len(make_text(1))),
        (2, None, "", 0),
    ]
    assert [tuple(row.values()) for row in results[jobs.page_texts]] == expected


def test_source_mix_samples_whole_documents_up_to_each_source_target(results):
    rows = results[jobs.source_mix]
    sampled_sizes = Counter()
    assert {row["doc_id"]: row["size"] for row in rows} == {
        doc_id: len(text.split()) for doc_id, text in TEXTS.items()
    }
    for row in rows:
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_sizes[row["source"]] += row["taken"]
    targets, source_sizes = (
        {row["source"]: row[column] for row in rows}
        for column in ("target", "source_size")
    )
    assert sum(targets.values()) == pytest.approx(1.5 * sum(source_sizes.values()))
    assert targets["s0"] == 2 * source_sizes["s0"] and targets["s2"] == pytest.approx(
        2 * targets["s1"]
    )
    assert sampled_sizes == pytest.approx(targets, abs=90)


def test_segmentation_and_cross_entropy_jobs_cover_every_document(results):
    sample_counts = Counter(
        row["doc_id"]
        for row in results[jobs.sampled_segmentations]
        if row["restores_text"]
    )
    assert sample_counts == {doc_id: 3 if text else 1 for doc_id, text in TEXTS.items()}
    n_tokens = {
        row["doc_id"]: row["n_tokens"]
        for row in results[jobs.cross_entropy_differences]
    }
    assert (
        n_tokens.keys() == TEXTS.keys()
        and n_tokens[400]
        == n_tokens[401]
        < n_tokens[402]
        < n_tokens[403]
        == n_tokens[3]
    )


def test_pipeline_encodes_only_clean_deduplicated_documents(results):
    encoded_ids = {row["doc_id"] for row in results[corpus_pipeline.run]} - {
        400,
        401,
        402,
    }
    clean_ids = {doc_id for doc_id in range(400) if doc_id % 7 > 1}
    assert (
        {doc_id for doc_id in clean_ids if doc_id % 3 == 0} <= encoded_ids <= clean_ids
    )
