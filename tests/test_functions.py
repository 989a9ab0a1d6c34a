"""Test column functions on hand-picked values. The malformed text and HTML inputs are synthetic."""

import itertools
import random
from datetime import date

from pyspark.sql import functions as F

from matchweave.functions import codes, ids, markup, names, times
from matchweave.functions.subsequences import subsequence_ratio
from tests import brute_force
from tests.support import collect_dicts, create_df, utc


def evaluate_cases(spark, column_fn, schema_ddl, cases):
    """Map each case, a scalar or a tuple of arguments, to the result of applying `column_fn` to it."""
    df = create_df(
        spark,
        schema_ddl,
        [case if isinstance(case, tuple) else (case,) for case in cases],
    )
    results = collect_dicts(
        df.select(column_fn(*map(F.col, df.columns)).alias("value"))
    )
    return {case: row["value"] for case, row in zip(cases, results)}


def test_normalize_name_lowercases_and_strips_accents_punctuation_and_legal_forms(
    spark,
):
    expected = {
        "Manchester United FC": "manchester united",
        "1. FC Köln": "1 koln",
        "Málaga CF": "malaga",
        "Bodø/Glimt": "bodø glimt",
        "Łódź": "łodz",
        "Arsenal F.C.": "arsenal f c",
        "F.C.Porto": "porto",
        "AC Club Calcio Milan": "milan",
        "if_x": "if_x",
        "ＦＣ ﬁve ½": "five 1 2",
        "FC": "",
        "": "",
        None: "",
    }
    assert (
        evaluate_cases(spark, names.normalize_name, "name string", expected) == expected
    )


def test_normalize_name_matches_reference_on_unicode_edge_cases(spark):
    cases = [
        "ΑΡΗΣ FC",
        "İstanbul",
        "𠀀fc 𠀀f.c.x",
        "f.c.f.c.x",
        "c.f.c.x",
        "xf.c.y",
        "मोहन बागान",
        "서울 FC",
        "a\x1fb c",
    ]
    expected = {name: brute_force.normalize_name(name) for name in cases}
    assert evaluate_cases(spark, names.normalize_name, "name string", cases) == expected


def test_name_similarity_ignores_word_order_and_allows_no_substitutions(spark):
    expected = {
        ("Manchester United FC", "Man Utd"): 200 * 7 / 24,
        ("Paris Saint-Germain FC", "Saint-Germain Paris"): 100,
        ("Atletico Madrid", "Club Atlético de Madrid"): 200 * 15 / 33,
        ("Newcastle United FC", "Newcastle"): 72,
        ("J. Silva", "João Silva"): 200 * 7 / 17,
        ("ab" * 100, "ba" * 100): 99.5,
        ("FC", ""): 100,
        ("", "Zobrak"): 0,
    }
    assert (
        evaluate_cases(spark, names.name_similarity, "a string, b string", expected)
        == expected
    )


def test_subsequence_ratio_is_exact_at_machine_word_boundaries(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab\0𠀀", k=size))
        for size in (0, 1, 31, 63, 64, 64, 65, 130)
    ]
    expected = {
        pair: brute_force.text_ratio(*pair) for pair in itertools.product(texts, texts)
    } | {("a", None): None}
    assert (
        evaluate_cases(spark, subsequence_ratio, "a string, b string", expected)
        == expected
    )
    assert evaluate_cases(
        spark, subsequence_ratio, "a string, b string", [("a" * 70, "a" * 30)]
    ) == {("a" * 70, "a" * 30): 60}


def test_parse_timestamp_accepts_only_valid_iso_timestamps(spark):
    valid_inputs = [
        "2026-01-10T15:00",
        "2026-01-10 15:00:00",
        "2026-01-10T15:00Z",
        "2026-01-10T20:30+05:30",
        "2026-01-10T12:00:00-03:00",
    ]
    invalid_inputs = [
        None,
        "",
        "TBD",
        "2026-02-30T15:00",
        "2026-01-10",
        "2026-01-10T24:00",
        "2026-01-10T15:00\n",
        "2026-1-10T15:00",
    ]
    expected = {
        **dict.fromkeys(valid_inputs, utc("2026-01-10 15:00")),
        **dict.fromkeys(invalid_inputs),
    }
    assert (
        evaluate_cases(spark, times.parse_timestamp, "text string", expected)
        == expected
    )


def test_count_hour_boundaries_counts_crossings_not_elapsed_hours(spark):
    expected = {
        (utc("2026-01-10 02:01"), utc("2026-01-10 14:59")): 12,
        (utc("2026-01-10 02:59"), utc("2026-01-10 15:00")): 13,
        (utc("1970-01-01 00:00"), utc("1969-12-31 23:59:59.999999")): 1,
    }
    assert (
        evaluate_cases(
            spark, times.count_hour_boundaries, "a timestamp, b timestamp", expected
        )
        == expected
    )


def test_timestamps_are_truncated_in_utc(spark):
    late_on_saturday = utc("2026-02-28 23:45")
    truncations = {
        times.utc_hour: utc("2026-02-28 23:00"),
        times.utc_date: date(2026, 2, 28),
        times.utc_week: date(2026, 2, 23),
        times.utc_month: date(2026, 2, 1),
    }
    for truncate, expected in truncations.items():
        assert evaluate_cases(spark, truncate, "at timestamp", [late_on_saturday]) == {
            late_on_saturday: expected
        }


def test_parse_json_requires_exactly_one_complete_value(spark):
    expected = {
        ' {"a": 1, "unknown": []} ': {"a": 1},
        "{}": {"a": None},
        **dict.fromkeys(
            [
                None,
                "",
                "null",
                '{"a": 1',
                '{"a": 1}}',
                '{"a": 1} x',
                '[{"a": 1}]',
                "{'a': 1}",
            ]
        ),
        # These inputs are crafted to extend or close the JSON wrappers added during parsing.
        **dict.fromkeys(
            [
                '{"a": 1},"x":1',
                '{"a": 1},"complete":true}garbage',
                '{"a": 1}]garbage',
                '{"a": 1},2',
            ]
        ),
    }
    assert (
        evaluate_cases(
            spark,
            lambda text: markup.parse_json(text, "struct<a: int>"),
            "text string",
            expected,
        )
        == expected
    )


def test_hex_escapes_are_decoded_once(spark):
    expected = {
        r"\x5B\x22a\x22\x5d": '["a"]',
        r"\xE9 é 星": "é é 星",
        r"\x5Cx41": r"\x41",
        '\\xZZ \\n "\t': '\\xZZ \\n "\t',
        None: None,
    }
    assert (
        evaluate_cases(spark, markup.decode_hex_escapes, "text string", expected)
        == expected
    )


def test_script_extraction_stops_at_closing_tag_or_end_of_input(spark):
    expected = {
        "<p>x</p><SCRIPT a='>'>1 < 2</ScRiPt ><script></script><script>cut": [
            "1 < 2",
            "",
            "cut",
        ],
        "<scripture>no</scripture>": [],
        "<script>" + "<a>" * 200_000: ["<a>" * 200_000],
        None: [],
    }
    assert (
        evaluate_cases(spark, markup.extract_script_texts, "html string", expected)
        == expected
    )


def test_generated_ids_do_not_collide_for_ambiguous_source_keys(spark):
    source_keys = [("a:b", "c"), ("a", "b:c"), ("ab", "c"), ("a", "bc")]
    generated_ids = evaluate_cases(
        spark,
        lambda *key_cols: ids.generate_id("team", *key_cols),
        "source string, id string",
        source_keys,
    )
    assert len(set(generated_ids.values())) == len(source_keys)
    assert all(value.startswith("team_") for value in generated_ids.values())


def test_rule_violations_are_reported_in_definition_order(spark):
    rules = {"odd": "n % 2 = 1", "large": "n > 2"}
    cases = [2, 3, 4, None]
    assert list(
        evaluate_cases(
            spark, lambda _: codes.violated_rules(rules), "n int", cases
        ).values()
    ) == [[], ["odd", "large"], ["large"], []]
    assert list(
        evaluate_cases(
            spark, lambda _: codes.first_violated_rule(rules), "n int", cases
        ).values()
    ) == [None, "odd", "large", None]
