"""Tests that an id with multiple texts or vectors resolves to one of them, regardless of row order."""

import pytest

from matchweave.llm import frames, permutation_index
from matchweave.llm.near_duplicates import drop_near_duplicates
from matchweave.llm.range_join import near_duplicate_vectors
from matchweave.llm.training import sample_labelled_docs
from tests.llm.corpora import DOCS_SCHEMA, make_text, replace_words
from tests.support import create_df, collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<float>"
EAST, NORTH = [1.0, 0.0], [0.0, 1.0]
CONFLICTING_VECTORS = [(1, NORTH), (2, NORTH), (2, EAST), (2, None), (3, EAST)]


@pytest.mark.parametrize(
    "broadcast_rows", [frames.BROADCAST_ROWS, -1], ids=["broadcast", "shuffled"]
)
def test_id_with_conflicting_texts_does_not_merge_groups(
    spark, without_broadcast, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    short_text = make_text(1, 80)
    long_text = make_text(2, 120)
    rows = [
        (1, short_text, "a"),
        (2, short_text, "b"),
        (2, long_text, "c"),
        (2, None, "d"),
        (3, long_text, "e"),
    ]
    rows += [
        (4, replace_words(long_text, {0: "Changed"}), "f"),
        (None, short_text, "g"),
        (None, short_text, "h"),
    ]
    docs_df = create_df(spark, "doc_id long, body string, count string", rows)
    deduplicated_df = drop_near_duplicates(docs_df, text_column="body")
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_tuples(deduplicated_df, "doc_id", "count") == [
        (1, "a"),
        (2, "c"),
        (None, "g"),
        (None, "h"),
    ]


def test_vector_deduplication_uses_one_vector_per_id(spark):
    groups_df = near_duplicate_vectors(
        create_df(spark, VECTOR_SCHEMA, CONFLICTING_VECTORS)
    )
    assert collect_tuples(groups_df) == [
        (1, 0, 1, True),
        (2, 1, 2, True),
        (3, 1, 2, False),
    ]


def test_vector_search_deduplicates_query_and_index_ids(spark):
    vectors_df = create_df(spark, VECTOR_SCHEMA, CONFLICTING_VECTORS)
    neighbours_df = permutation_index.search(
        permutation_index.build_index(vectors_df), vectors_df.where("vec_id > 1")
    )
    assert collect_tuples(neighbours_df) == [
        (2, 1, 3, 1.0),
        (2, 2, 1, 0.0),
        (3, 1, 2, 1.0),
        (3, 2, 1, 0.0),
    ]


@pytest.mark.parametrize("step", [1, -1])
def test_label_is_joined_to_longest_text_per_id(spark, step):
    docs_df = create_df(
        spark,
        DOCS_SCHEMA,
        [(1, None), (1, "a long text"), (1, "b long text"), (1, "short")][::step],
    )
    sample_df = sample_labelled_docs(
        docs_df,
        create_df(spark, "doc_id long, label int", [(1, 1)]),
        10,
        "doc_id",
        "text",
    )
    assert collect_tuples(sample_df, "id", "text", "label") == [(1, "b long text", 1)]
