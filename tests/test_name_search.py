"""Check each name search optimization against a brute-force, all-pairs comparison."""

import random
from string import ascii_lowercase
from unittest import mock

import pyarrow as pa
import pytest

from matchweave.functions import subsequences
from matchweave.functions.subsequences import indel_distances
from matchweave.identity import minting
from matchweave.identity.resolver import resolve
from matchweave.identity.scoring import TEAM_RULES
from matchweave.operators import crowds, packs, similarity
from matchweave.operators.similarity import similar_texts
from matchweave.plans.inputs import Inputs
from matchweave.sources.inputs import RAW_SCHEMAS
from matchweave.workspace import union_all
from tests.awkward_tables import write_tables
from tests.brute_force import ReferenceStore, text_ratio
from tests.rows import RUN_AT, make_entity
from tests.support import collect_dicts, create_df, collect_tuples


def listed(spark, texts, *min_ratios):
    rows = [
        (str(ratio), text, ratio, member_id)
        for ratio in min_ratios
        for member_id, text in enumerate(texts)
    ]
    return create_df(
        spark, "block string, text string, min_ratio int, member int", rows
    )


def generate_misspellings(rng, stem, count, typo_counts=(1, 1, 1, 1, 1, 2, 4)):
    def add_typos(name):
        for _ in range(rng.choice(typo_counts)):
            pos = rng.randrange(len(name))
            name = (
                name[:pos]
                + rng.choice(["", *ascii_lowercase])
                + name[pos + rng.randrange(2) :]
            )
        return name

    return list(dict.fromkeys(add_typos(stem) for _ in range(count)))


def spy_on(monkeypatch, module, name):
    """Patch a function with a spy and return the list that collects its return values."""
    original, results = getattr(module, name), []
    monkeypatch.setattr(
        module,
        name,
        mock.Mock(
            side_effect=lambda *args: results.append(original(*args)) or results[-1]
        ),
    )
    return results


def test_indel_distance_matrix():
    left_texts = ["", "zobrak", "星𠀀\0", "ab" * 50]
    right_texts = ["", "zobrok fc", "𠀀", "ba" * 32]
    expected = [
        [len(a + b) * (1 - text_ratio(a, b) / 100) for b in right_texts]
        for a in left_texts
    ]
    assert indel_distances(left_texts, right_texts).tolist() == [
        list(map(round, row)) for row in expected
    ]


@pytest.mark.parametrize("nearest_of", [None, "true"])
def test_dense_clusters_on_both_sides_prune_comparisons_without_losing_pairs(
    spark, monkeypatch, nearest_of
):
    rng = random.Random(1)
    stems = ["zobrakia united club", "plovnytown united club"]
    probes, candidates = (
        [name for stem in stems for name in generate_misspellings(rng, stem, 160)]
        + ["", "united", "x" * 70]
        for _ in range(2)
    )
    visit_results = spy_on(monkeypatch, crowds, "open_visits")
    actual = similar_texts(
        listed(spark, probes, 82),
        listed(spark, candidates, 82),
        50,
        nearest_of=nearest_of,
    )
    actual = sorted(
        collect_tuples(actual.selectExpr("leader", "-ratio", "offered_leader"))
    )
    pairs = (
        (a, -text_ratio(probe, candidate), b)
        for a, probe in enumerate(probes)
        for b, candidate in enumerate(candidates)
    )
    expected = sorted(pair for pair in pairs if -pair[1] >= 82)
    comparison_count = sum(
        visit["shell_size"] for visit in collect_dicts(visit_results[0][0])
    )
    if nearest_of:
        assert {row[0]: row for row in actual[::-1]} == {
            row[0]: row for row in expected[::-1]
        }
        assert set(actual) <= set(expected)
        assert comparison_count + len(actual) < len(expected) / 3
    else:
        assert actual == expected and comparison_count < 0.6 * len(probes) * len(
            candidates
        )


def test_probing_only_rarest_start_positions_finds_all_pairs(spark, monkeypatch):
    rng = random.Random(2)
    min_ratios = (70, 75, 82, 87, 90, 94)
    stems = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9))) + " united"
        for _ in range(30)
    ]
    probes, candidates = (
        {name for stem in stems for name in generate_misspellings(rng, stem, 4)}
        for _ in range(2)
    )
    monkeypatch.setattr(similarity, "find_crowds", lambda *_: None)
    pruned_dfs = spy_on(monkeypatch, similarity, "_rarest_starts")
    actual_df = similar_texts(
        listed(spark, probes, *min_ratios), listed(spark, candidates, *min_ratios), 25
    )
    expected = [
        (str(min_ratio), a, b)
        for min_ratio in min_ratios
        for a in probes
        for b in candidates
        if text_ratio(a, b) >= min_ratio
    ]
    assert sorted(collect_tuples(actual_df, "block", "text", "offered_text")) == sorted(
        expected
    )
    all_windows_df, common_windows_df = similarity._rarest_starts.call_args.args
    pairs_before, pairs_after = (
        df.join(common_windows_df, "window").groupBy().sum("offered").first()[0]
        for df in (all_windows_df, *pruned_dfs)
    )
    assert pairs_after < 0.9 * pairs_before


@pytest.mark.parametrize(
    ("one_search_ids", "searches"), [(minting.ONE_SEARCH_IDS, 1), (0, 2)]
)
def test_one_and_two_pass_searches_match_sequential_resolution(
    spark, tmp_path, monkeypatch, one_search_ids, searches
):
    monkeypatch.setattr(minting, "ONE_SEARCH_IDS", one_search_ids)
    monkeypatch.setattr(
        minting, "similar_items", mock.Mock(wraps=minting.similar_items)
    )
    rng = random.Random(3)
    stems = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(8, 20))) for _ in range(20)
    ]
    names = [
        name for stem in stems for name in [*generate_misspellings(rng, stem, 6), stem]
    ]
    rng.shuffle(names)
    rows = [
        {"record_id": n, "source": "wire", "source_id": str(n), "name": name}
        for n, name in enumerate(names)
    ]
    data_dir = write_tables(
        tmp_path,
        {
            "canonical_entities": [
                make_entity(f"team_{stem}", stem) for stem in stems[:10]
            ]
        },
    )
    store = Inputs(spark, data_dir).store(None, ["canonical_teams"])
    decisions_df = resolve(
        store,
        create_df(spark, RAW_SCHEMAS["team_records"], rows),
        TEAM_RULES,
        ["record_id"],
    ).decisions
    expected = {
        (*key, *decision[:2])
        for key, decision in ReferenceStore(data_dir).resolve("team", rows).items()
    }
    assert (
        set(collect_tuples(decisions_df, "source", "source_id", "status", "score"))
        == expected
    )
    assert {row[2] for row in expected} == {"new", "fuzzy_auto", "queued_for_review"}
    assert minting.similar_items.call_count == searches


@pytest.mark.parametrize(
    ("one_search_ids", "listed_names"), [(minting.ONE_SEARCH_IDS, 3), (0, 4)]
)
def test_small_load_does_not_recompute_windows_for_indexed_names(
    spark, tmp_path, monkeypatch, one_search_ids, listed_names
):
    monkeypatch.setattr(minting, "ONE_SEARCH_IDS", one_search_ids)

    def load(*names):
        rows = [(index, "wire", name, name) for index, name in enumerate(names)]
        records_df = create_df(
            spark, "n int, source string, source_id string, name string", rows
        )
        resolution = resolve(store, records_df, TEAM_RULES, ["n"])
        store.commit(*resolution.changes(RUN_AT))
        index_misses = {
            text for (text,) in collect_tuples(resolution.index.lacking(), "text")
        }
        return [
            status for _, status in collect_tuples(resolution.decisions, "n", "status")
        ], index_misses

    data_dir = write_tables(
        tmp_path / "data", {"canonical_entities": [make_entity("team_a", "Zobrak")]}
    )
    store = Inputs(spark, data_dir).store(str(tmp_path / "store"), ["canonical_teams"])
    assert load("Plovny", "Plovni") == (
        ["new", "queued_for_review"],
        {"zobrak", "plovny", "plovni"},
    )
    assert load("Zobrok", "Plovny FC") == (
        ["queued_for_review", "fuzzy_auto"],
        {"zobrok"},
    )
    # The new team is indexed for both searches, the existing team only for those that ran, and queued names for none.
    assert (
        store.read("team_name_windows").where("window is null").count() == listed_names
    )


def test_large_search_skips_windows_for_small_blocks_without_losing_pairs(
    spark, monkeypatch
):
    rng = random.Random(4)
    stems = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9))) + " united"
        for _ in range(30)
    ]

    def generate_rows():
        blocks = {
            str(index): ["", *generate_misspellings(rng, stem, 6)]
            for index, stem in enumerate(stems)
        }
        blocks["all"] = {name for names in blocks.values() for name in names}
        return [
            (block, name, 72, 0) for block, names in blocks.items() for name in names
        ]

    probes = generate_rows()
    candidates = generate_rows()
    monkeypatch.setattr(similarity, "find_crowds", lambda *_: None)
    monkeypatch.setattr(similarity, "BROADCAST_WINDOWS", 5)
    monkeypatch.setattr(similarity, "_windows", mock.Mock(wraps=similarity._windows))
    input_dfs = (
        create_df(spark, "block string, text string, min_ratio int, member int", rows)
        for rows in (probes, candidates)
    )
    actual = collect_tuples(
        similar_texts(*input_dfs, 8), "block", "text", "offered_text"
    )
    pairs = (
        (block, a, b)
        for block, a, *_ in probes
        for candidate_block, b, *_ in candidates
        if block == candidate_block
    )
    assert sorted(actual) == sorted(
        pair for pair in pairs if text_ratio(*pair[1:]) >= 72
    )
    for call in similarity._windows.call_args_list:
        assert collect_tuples(call.args[0].select("block").distinct()) == [("all",)]


def generate_club_names(rng, stems):
    edge_cases = [
        "",
        "a",
        "$",
        "星𠀀 united",
        "ab" * 40,
        "ab" * 39 + rng.choice("xyz"),
        "q" * rng.randint(5, 9) + "ab" * 31,
    ]
    return sorted(
        {
            *edge_cases,
            *(name for stem in stems for name in generate_misspellings(rng, stem, 4)),
        }
    )


def test_packed_search_finds_all_pairs_without_shuffling_windows(spark, monkeypatch):
    rng = random.Random(5)
    min_ratios = (0, 50, 72, 75, 82, 87, 90, 94, 100)
    stems = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9))) + " united"
        for _ in range(20)
    ]
    probes = generate_club_names(rng, stems)
    candidates = generate_club_names(rng, stems)
    monkeypatch.setattr(similarity, "find_crowds", lambda *_: None)
    monkeypatch.setattr(similarity, "_windows", mock.Mock(side_effect=AssertionError))
    input_dfs = (listed(spark, texts, *min_ratios) for texts in (probes, candidates))
    actual = collect_tuples(
        similar_texts(*input_dfs, 8, pack_characters=500),
        "block",
        "text",
        "offered_text",
    )
    ratios = {(a, b): text_ratio(a, b) for a in probes for b in candidates}
    expected = [
        (str(min_ratio), *pair)
        for min_ratio in min_ratios
        for pair, ratio in ratios.items()
        if ratio >= min_ratio
    ]
    assert sorted(actual) == sorted(expected)


def test_block_exceeding_pack_replication_limit_falls_back_to_window_join(
    spark, monkeypatch
):
    rng = random.Random(6)
    stems = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(6, 14))) for _ in range(40)
    ]
    blocks = {
        75: generate_club_names(rng, stems),
        82: generate_misspellings(rng, stems[0], 12),
        90: stems[:1],
    }
    monkeypatch.setattr(similarity, "find_crowds", lambda *_: None)
    monkeypatch.setattr(packs, "MOST_COPIES", 1)
    monkeypatch.setattr(similarity, "_windows", mock.Mock(wraps=similarity._windows))
    texts_df = union_all(
        listed(spark, names, min_ratio) for min_ratio, names in blocks.items()
    )
    actual = collect_tuples(
        similar_texts(texts_df, texts_df, 3, pack_characters=4_000),
        "block",
        "text",
        "offered_text",
    )
    pairs = (
        (min_ratio, a, b)
        for min_ratio, names in blocks.items()
        for a in names
        for b in names
    )
    assert sorted(actual) == sorted(
        (str(min_ratio), a, b)
        for min_ratio, a, b in pairs
        if text_ratio(a, b) >= min_ratio
    )
    assert collect_tuples(
        similarity._windows.call_args.args[0].select("block").distinct()
    ) == [("75",)]


def test_packed_search_prunes_to_nearest_candidates(spark, monkeypatch):
    rng = random.Random(7)
    probes, candidates = (
        generate_misspellings(rng, "zobrakia united", 40) for _ in range(2)
    )
    monkeypatch.setattr(similarity, "find_crowds", lambda *_: None)
    input_dfs = (listed(spark, texts, 75) for texts in (probes, candidates))
    actual_df = similar_texts(
        *input_dfs, 1, nearest_of="offered_leader >= 5", pack_characters=100_000
    )
    expected = []
    for a, probe in enumerate(probes):
        ratios = [text_ratio(probe, candidate) for candidate in candidates]
        expected += [
            (a, b)
            for b, ratio in enumerate(ratios)
            if ratio >= 75 and (b < 5 or ratio == max(ratios[5:]))
        ]
    assert sorted(collect_tuples(actual_df, "leader", "offered_leader")) == expected


def test_long_name_is_compared_with_all_candidates_in_one_pass(monkeypatch):
    rng = random.Random(8)
    long_names = [
        "".join(rng.choices("ab 星𠀀", k=size)) for size in (65, 128, 150)
    ] + ["a" * 70]
    pairs = [
        (name, candidate)
        for candidate in ["", "a", "a" * 64, "\0 ", *long_names, long_names[2][::-1]]
        for name in long_names
    ]
    passes = spy_on(monkeypatch, subsequences, "_lengths_of_long")
    ratios = subsequences.pair_ratios(*map(pa.array, zip(*pairs)))
    assert ratios.to_pylist() == [text_ratio(*pair) for pair in pairs]
    assert len(passes) == len(long_names)
