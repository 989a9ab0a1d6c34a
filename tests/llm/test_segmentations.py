"""Tests for segmentation sampling against brute-force enumeration, and for lossless round trips."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from matchweave.llm.jobs import PIECE_MODEL
from matchweave.llm.lattice import Lattice, Pieces, sample_long_paths, sample_paths
from matchweave.llm.segmentations import decode_pieces, sample_segmentations
from matchweave.llm.texts import read_tokenizer_file
from tests.llm.corpora import DOCS_SCHEMA, make_text
from tests.support import collect_dicts, create_df, collect_tuples


@pytest.fixture(scope="module")
def model():
    return read_tokenizer_file(PIECE_MODEL)


@pytest.fixture(scope="module")
def pieces(model):
    return Pieces(model)


def enumerate_segmentations(model, pieces, text, alpha):
    processor = SentencePieceProcessor(model_proto=model)

    def enumerate_paths(suffix):
        splits = (
            (processor.piece_to_id(suffix[:end]), suffix[end:])
            for end in range(1, len(suffix) + 1)
        )
        return (
            [
                (piece_id, *ids)
                for piece_id, tail in splits
                if piece_id
                for ids in enumerate_paths(tail)
            ]
            if suffix
            else [()]
        )

    weights = {
        ids: math.exp(alpha * pieces.scores[list(ids)].sum())
        for ids in enumerate_paths(text.replace(" ", "▁"))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_sample_size_above_population_returns_each_segmentation_once(
    spark, model, pieces
):
    expected = enumerate_segmentations(model, pieces, " the  in", alpha=0.5)
    rows = collect_dicts(
        sample_segmentations(
            create_df(spark, DOCS_SCHEMA, [(1, "the  in")]),
            model,
            samples=len(expected) + 3,
        )
    )
    assert len(rows) == len(expected)
    assert {
        tuple(row["ids"]): math.exp(row["log_probability"]) for row in rows
    } == pytest.approx(expected)
    assert {row["log_inclusion"] for row in rows} == {0}


def test_first_two_draws_are_sampled_without_replacement(model, pieces):
    probabilities = enumerate_segmentations(model, pieces, " to a", alpha=0.05)
    n_trials = 40_000
    draws, _ = sample_paths(
        Lattice(pieces, pa.array([" to a"] * n_trials), 0.05),
        np.arange(n_trials) << 40,
        2,
    )
    pair_counts = Counter(
        zip(*(map(tuple, np.split(draw.ids, draw.offsets[1:-1])) for draw in draws))
    )
    for first, p in probabilities.items():
        for second, q in probabilities.items():
            expected = n_trials * p * q / (1 - p) * (first != second)
            assert pair_counts[first, second] == pytest.approx(
                expected, abs=4.5 * math.sqrt(expected)
            )


def test_inverse_inclusion_weighting_recovers_probabilities(spark, model, pieces):
    probabilities = enumerate_segmentations(model, pieces, " to a", alpha=0.1)
    estimates = Counter()
    docs_df = spark.range(0, 20_000, 1, 1).selectExpr("id as doc_id", "'to a' as text")
    for row in collect_dicts(
        sample_segmentations(docs_df, model, samples=3, alpha=0.1)
    ):
        estimates[tuple(row["ids"])] += (
            math.exp(row["log_probability"] - row["log_inclusion"]) / 20_000
        )
    assert estimates == pytest.approx(probabilities, abs=0.008)


def test_edge_case_texts_round_trip_and_sampling_is_deterministic_per_row(spark, model):
    texts = [
        None,
        "",
        " ",
        "  two\n\tlines ",
        "a▁b <s> \x00 🦉 星期",
        "ab" * 700,
        make_text(1, 30_000),
        make_text(2),
        make_text(2),
    ]
    rows = [(doc_id, text, "clashes") for doc_id, text in enumerate(texts)] + [
        (None, "no id", None)
    ] * 2
    schema = f"{DOCS_SCHEMA}, ids string"
    sampled = collect_dicts(
        decode_pieces(
            sample_segmentations(create_df(spark, schema, rows), model), model
        )
    )
    processor = SentencePieceProcessor(model_proto=model)
    expected = {row[0]: row[1] or "" for row in rows}
    for row in sampled:
        assert row["restores_text"] and row["text"] == expected[
            row["doc_id"]
        ] == processor.decode(row["ids"])
    assert Counter(row["doc_id"] for row in sampled) == {
        0: 1,
        1: 1,
        2: 2,
        None: 6,
        **dict.fromkeys(range(3, 9), 3),
    }
    distinct_samples = {
        (row["doc_id"], row["sample"], tuple(row["ids"]), row["log_inclusion"])
        for row in sampled
    }
    assert (
        len(distinct_samples) == len(sampled) - 3
        and len({ids for doc_id, _, ids, _ in distinct_samples if doc_id in (7, 8)})
        == 6
    )
    subset_samples = collect_dicts(
        sample_segmentations(create_df(spark, schema, [rows[8], rows[3]]), model)
    )
    assert {
        (row["doc_id"], row["sample"], tuple(row["ids"]), row["log_inclusion"])
        for row in subset_samples
    } <= distinct_samples


def test_chunked_sampling_matches_reference_segmentations_and_probabilities(
    model, pieces
):
    probabilities = enumerate_segmentations(model, pieces, " to a", alpha=0.1)
    estimates = Counter()
    n_trials = 1000
    draws, (threshold,) = sample_long_paths(
        pieces, b" to a", 0.1, np.array([1]), len(probabilities) + 1, part_bytes=1
    )
    assert len(draws) == len(probabilities) and threshold == -math.inf
    assert {
        tuple(draw.ids): math.exp(draw.log_probability[0]) for draw in draws
    } == pytest.approx(probabilities)
    for seed in np.random.default_rng(1).integers(-(2**63), 2**63, (n_trials, 1)):
        draws, (threshold,) = sample_long_paths(
            pieces, b" to a", 0.1, seed, 3, part_bytes=1
        )
        for draw in draws:
            probability = math.exp(draw.log_probability[0])
            estimates[tuple(draw.ids)] += (
                probability
                / -math.expm1(-probability * math.exp(-threshold))
                / n_trials
            )
    assert estimates == pytest.approx(probabilities, abs=0.03)


def test_multi_chunk_text_round_trips_between_short_texts(spark, model):
    texts = ["before", make_text(1, 150_000), "after"]
    sampled = collect_dicts(
        sample_segmentations(create_df(spark, DOCS_SCHEMA, enumerate(texts)), model)
    )
    assert all(row["restores_text"] and row["log_inclusion"] <= 0 for row in sampled)
    assert len({(row["doc_id"], tuple(row["ids"])) for row in sampled}) == 9


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    id_lists = [None, [], [1, 272, 2], [None], [10**6], [258]]
    decoded_df = decode_pieces(
        create_df(spark, "number int, ids array<int>, text int", enumerate(id_lists)),
        model,
    )
    assert [text for _, text in collect_tuples(decoded_df, "number", "text")] == [
        "",
        "",
        "the",
        "⁇ ",
        "⁇ ",
        "�",
    ]
