"""Tests for the toxicity and quality classifiers on held-out documents, and for their underlying models."""

import numpy as np
import pytest
import zstandard

from matchweave.llm import jobs
from matchweave.llm.quality_rules import fit_quality_rules, score_quality
from matchweave.llm.toxicity import fit_toxicity, score_toxicity
from matchweave.llm.training import fit_lasso_logistic, sample_labelled_docs, sigmoid
from matchweave.llm.trees import fit_boosted_trees
from tests.llm.corpora import (
    DOCS_SCHEMA,
    make_toxic_text,
    is_held_out,
    make_junk_text,
    make_labelled_corpus,
    make_text,
    write_corpus,
)
from tests.support import collect_dicts, create_df, collect_tuples


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write a labelled corpus with the held-out labels flipped to expose label leakage."""
    tables = make_labelled_corpus()
    labels = [
        (row[0], 1 - row[1], 1 - row[2]) if is_held_out(row[0]) else row
        for row in tables["labels"]
    ]
    return write_corpus(
        tmp_path_factory.mktemp("labelled"),
        documents=tables["documents"],
        labels=labels,
    )


def scores(spark, score_fn, model, texts):
    """Score the texts using input rows with null ids and a conflicting `score` column."""
    scored_df = score_fn(
        create_df(
            spark,
            f"{DOCS_SCHEMA}, score string",
            [(None, text, "clashes") for text in texts],
        ),
        model,
    )
    assert scored_df.columns == ["doc_id", "text", "score"]
    return np.array([row["score"] for row in collect_dicts(scored_df)])


def test_detects_toxicity_at_any_position_in_unseen_texts(spark, corpus_dir):
    model = fit_toxicity(*jobs.load_training_data(spark, corpus_dir, "toxic"))
    for dictionary in (*model.toxic_dictionaries, model.ordinary_dictionary):
        assert zstandard.ZstdCompressionDict(dictionary).dict_id()
    toxic = [
        *map(make_toxic_text, range(1000, 1050)),
        make_text(1, 100_000) + " «DIMWIT», you Windbag—numbskull!",
    ]
    clean = [
        None,
        "",
        " \n",
        "x" * 100_000,
        make_text(1, 100_000),
        *map(make_text, range(1000, 1050)),
        *map(make_junk_text, range(3)),
    ]
    actual = scores(spark, score_toxicity, model, toxic + clean)
    assert (actual >= 0.5).tolist() == [True] * len(toxic) + [False] * len(clean)
    assert 0 <= actual.min() and actual.max() <= 1


def test_quality_model_is_sparse_and_scores_full_texts_without_python_udfs(
    spark, corpus_dir, capsys
):
    model = fit_quality_rules(*jobs.load_training_data(spark, corpus_dir, "quality"))
    assert 0 < len(model.weights) <= 20 and str(model).count("\n") == len(model.weights)
    high_quality = list(map(make_text, range(1000, 1050)))
    low_quality = [
        *map(make_junk_text, range(1000, 1050)),
        make_text(1, 2000) + make_junk_text(3) * 500,
    ]
    actual = scores(
        spark, score_quality, model, [*high_quality, *low_quality, None, ""]
    )
    assert (actual[:-2] >= 0.3).tolist() == [True] * len(high_quality) + [False] * len(
        low_quality
    )
    assert 0 <= actual[-1] == actual[-2] <= 1

    score_quality(jobs.read_table(spark, corpus_dir, "documents"), model).where(
        "score > 0.3"
    ).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
    assert [
        node.split()[1] for node in plan.split("+- ") if "octet_length" in node
    ] == ["Project"]


def test_sample_is_bounded_and_excludes_held_out_and_invalid_labels(spark, corpus_dir):
    docs_df, labels_df = jobs.load_training_data(
        spark, corpus_dir, "get(array(1, 0, 7), int(doc_id % 4))"
    )
    ids = [
        doc_id
        for (doc_id,) in collect_tuples(
            sample_labelled_docs(
                docs_df.union(docs_df), labels_df, 50, "doc_id", "text"
            ),
            "id",
        )
    ]
    assert len(set(ids)) == len(ids) == 50 and all(
        doc_id % 4 < 2 and not is_held_out(doc_id) for doc_id in ids
    )


def test_boosted_trees_learn_feature_interaction_and_expose_decision_path():
    features = np.random.default_rng(1).random((3000, 4))
    labels = (features[:, 0] > 0.3) & (features[:, 2] <= 0.6)
    model = fit_boosted_trees(
        features[:2000], labels[:2000].astype(float), trees=30, depth=2, rate=0.3
    )
    assert np.mean((model.log_odds(features[2000:]) > 0) == labels[2000:]) > 0.98
    rounded_paths = {
        frozenset(
            (feature, round(threshold, 1), above) for feature, threshold, above in path
        )
        for path in model.paths()
    }
    assert {(0, 0.3, True), (2, 0.6, False)} in rounded_paths


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(2000, 10))
    labels = (
        rng.random(2000) < sigmoid(1 + 2 * features[:, 0] - features[:, 1])
    ).astype(float)
    intercept, weights = fit_lasso_logistic(features, labels, penalty=0.03)
    gradient = (labels - sigmoid(intercept + features @ weights)) @ features / 2000
    assert (
        gradient[:2] == pytest.approx([0.03, -0.03], abs=1e-4)
        and np.abs(gradient[2:]).max() <= 0.03
    )
    assert np.flatnonzero(weights).tolist() == [0, 1]
