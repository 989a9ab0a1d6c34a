"""Tests for compression-distance scoring against a per-window reference. All texts and insults are synthetic."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from matchweave.llm.dictionaries import create_compressor, train_dictionaries
from matchweave.llm.toxicity import CODE_BYTES, fit_toxicity, score_toxicity, spell
from tests.llm.corpora import DOCS_SCHEMA, make_toxic_text, make_text, replace_words
from tests.support import collect_dicts, create_df

# Each of these words is as frequent as any other word in non-toxic text.
PHRASE = "gor hu pa ti el mi"


def make_text_with_phrase(seed: int, phrase: str = PHRASE) -> str:
    return replace_words(make_text(seed), {random.Random(seed).randrange(80): phrase})


def make_text_with_reversed_phrase(seed: int) -> str:
    return make_text_with_phrase(seed, " ".join(reversed(PHRASE.split())))


def fit_model(spark, toxic_texts: list[str], non_toxic_texts: list[str]):
    docs_df = create_df(spark, DOCS_SCHEMA, enumerate(toxic_texts + non_toxic_texts))
    return fit_toxicity(
        docs_df,
        docs_df.selectExpr("doc_id", f"int(doc_id < {len(toxic_texts)}) as label"),
    )


def scores(spark, model, texts) -> np.ndarray:
    scored_df = score_toxicity(create_df(spark, DOCS_SCHEMA, enumerate(texts)), model)
    return np.array([row["score"] for row in collect_dicts(scored_df)])


def compute_reference_score(model, compressors, text: str) -> float:
    codes = [code.tobytes() for code in spell(pa.array([text])).codes]
    assert len(codes) == len(re.findall(r"\w+", text))
    savings = []
    for start in range(-4, len(codes), 4):
        window = b"".join(codes[max(start, 0) : start + 8])
        baseline_size, *toxic_sizes = (
            len(compressor.compress(window)) for compressor in compressors
        )
        savings.append(
            baseline_size - max(toxic_sizes)
            if baseline_size - max(toxic_sizes) >= model.least_saving
            else 0
        )
    peak = (
        max(sum(savings[start : start + 64]) for start in range(len(savings)))
        / CODE_BYTES
    )
    log_odds = (
        model.intercept
        + model.length_weight * math.log1p(len(codes))
        + model.peak_weight * peak
    )
    return 1 / (1 + math.exp(-log_odds))


def test_scores_match_per_window_compression_reference(spark):
    model = fit_model(
        spark, [*map(make_toxic_text, range(100))], [*map(make_text, range(100, 600))]
    )
    compressors = [
        create_compressor(model.ordinary_dictionary + toxic_dictionary)
        for toxic_dictionary in (b"", *model.toxic_dictionaries)
    ]
    texts = [
        "",
        "oaf",
        *(make_toxic_text(1000 + size, size) for size in range(3, 30)),
        *map(make_text, range(1000, 1020)),
    ]
    texts.append(
        " ".join(
            [
                make_toxic_text(1),
                make_text(2, 3000),
                make_toxic_text(3, 10),
                make_text(4, 240),
                make_toxic_text(5, 10),
            ]
        )
    )
    expected = [compute_reference_score(model, compressors, text) for text in texts]
    assert scores(spark, model, texts) == pytest.approx(expected) and min(
        expected
    ) < 0.1 < 0.9 < max(expected)


def test_flags_toxic_phrase_of_common_words_but_not_reversed_phrase(spark):
    model = fit_model(
        spark,
        [*map(make_text_with_phrase, range(150))],
        [*map(make_text, range(150, 900))],
    )
    held_out_seeds = range(1000, 1100)
    assert (
        np.mean(scores(spark, model, map(make_text_with_phrase, held_out_seeds)) >= 0.5)
        >= 0.9
    )
    assert (
        np.mean(
            scores(
                spark,
                model,
                [
                    *map(make_text_with_reversed_phrase, held_out_seeds),
                    *map(make_text, held_out_seeds),
                ],
            )
            >= 0.5
        )
        <= 0.03
    )


def test_training_is_robust_to_shifted_duplicates_of_long_text(spark):
    shifted_duplicates = [
        f"{make_text(shift, shift)} {make_text(0, 3000)}" for shift in range(1, 100)
    ]
    model = fit_model(
        spark,
        [*shifted_duplicates, *map(make_toxic_text, range(100, 200))],
        [*map(make_text, range(200, 900))],
    )
    held_out_scores = scores(
        spark,
        model,
        [*map(make_toxic_text, range(1000, 1050)), *map(make_text, range(1000, 1050))],
    )
    assert np.mean((held_out_scores >= 0.5) == ([True] * 50 + [False] * 50)) >= 0.95


def test_word_encoding_ignores_case_and_punctuation_and_splits_unspaced_scripts_by_character():
    codes, offsets = spell(
        pa.array(["Ré, «MI»! 星期", "ré mi 星 期", "", "x" * 99 + "a", "x" * 99 + "b"])
    )
    assert offsets.tolist() == [0, 4, 8, 8, 9, 10]
    assert (codes[:4] == codes[4:8]).all() and (codes[8] != codes[9]).all()


def test_multilevel_sharded_training_retains_frequent_patterns(spark):
    rng = random.Random(1)
    frequent_patterns = [rng.randbytes(16) for _ in range(10)]
    passages = [
        (rng.randbytes(16 * rng.randrange(12)) + rng.choice(frequent_patterns),)
        for _ in range(4000)
    ]
    passages_df = create_df(spark, "passage binary", passages)
    dictionaries = train_dictionaries(
        passages_df, 16, count=2, largest=4096, shrink=2, segment=2, shard_bytes=2**15
    )
    assert dictionaries[0] != dictionaries[1] and all(
        len(dictionary) <= 1.5 * 4096 for dictionary in dictionaries
    )
    assert all(
        pattern in dictionary
        for pattern in frequent_patterns
        for dictionary in dictionaries
    )
    assert dictionaries == train_dictionaries(
        passages_df.repartition(5), 16, 2, 4096, 2, 2, shard_bytes=2**15
    )
