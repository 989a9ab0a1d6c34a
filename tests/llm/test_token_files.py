"""Tests for lossless round trips and corruption handling in the rANS codec and token files."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchweave.llm import jobs, rans
from matchweave.llm.texts import read_tokenizer_file
from matchweave.llm.token_files import read_token_files, write_token_files
from matchweave.llm.tokenizing import id_type, tokenize
from tests.llm.corpora import DOCS_SCHEMA, make_text, write_corpus
from tests.support import collect_dicts, create_df, collect_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "ΟΔΟΣ It's İ é ́x a b   12🦉",
    "a<|endoftext|>b <|endoftext|>",
    "z" * 3000,
]


def make_encoded_tokens(size):
    tokens = np.random.default_rng(size).zipf(1.3, size) % 70_000
    codec = rans.RansCodec(rans.scale_counts(np.bincount(tokens)))
    return tokens, codec, *codec.encode(tokens)


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 1_200_003])
def test_block_round_trips_and_compresses_close_to_entropy(size):
    tokens, codec, checkpoints, stream = make_encoded_tokens(size)
    assert np.array_equal(codec.decode(checkpoints, stream, size, 0, size), tokens)
    assert 8 * len(stream) <= 1.01 * -np.log2(np.bincount(tokens)[tokens] / size).sum()


def test_block_of_one_repeated_token_encodes_to_empty_stream():
    codec = rans.RansCodec(rans.scale_counts(np.array([0, 5000])))
    checkpoints, stream = codec.encode(np.ones(5000, int))
    assert (
        stream == b""
        and codec.decode(checkpoints, stream, 5000, 0, 5000).tolist() == [1] * 5000
    )
    with pytest.raises(ValueError, match="no frequency"):
        codec.encode(np.zeros(1, int))


def test_corruption_is_detected_and_does_not_affect_spans_after_next_checkpoint():
    tokens, codec, checkpoints, stream = make_encoded_tokens(600_000)
    # Simulate corruption by inverting one byte.
    corrupted = stream[:100] + bytes([stream[100] ^ 0xFF]) + stream[101:]
    assert np.array_equal(
        codec.decode(checkpoints, corrupted, 600_000, 550_000, 550_009),
        tokens[550_000:550_009],
    )
    for invalid_stream in (corrupted, stream[:400]):
        with pytest.raises(rans.CorruptBlockError):
            codec.decode(checkpoints, invalid_stream, 600_000, 0, 9)


def test_job_matches_reference_tokenizer_in_doc_id_order(spark, tmp_path):
    random_text = "".join(
        np.random.default_rng(1).choice(
            list("aAsStÉßÿµ×'.,!?$1<|>  \n\x1f\x85\xa0\u0301İΣ"), 20_000
        )
    )
    texts = [
        *EDGE_CASE_TEXTS,
        random_text,
        make_text(1, 20_000),
        make_text(2),
        make_text(2),
    ]
    reference_tokenizer = Tokenizer.from_buffer(
        read_tokenizer_file(jobs.WORD_TOKENIZER)
    )
    expected_ids = [
        np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for text in texts
    ]
    offsets = accumulate(map(len, expected_ids), initial=0)
    digests_df = jobs.token_file_digests(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts))[::-1])
    )
    assert collect_tuples(digests_df) == [
        (doc_id, next(offsets), len(ids), zlib.crc32(ids))
        for doc_id, ids in enumerate(expected_ids)
    ]


def test_rows_round_trip_across_files_and_blocks_and_support_range_reads(
    spark, tmp_path
):
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, *map(make_text, range(60))]),
        *[(99, "again and again")] * 30,
    ]
    tokenizer = read_tokenizer_file("byte_bpe_50k.json")
    path = str(tmp_path / "tokens")
    tokens_df = tokenize(
        create_df(spark, f"{DOCS_SCHEMA}, ids string", rows[::-1]),
        tokenizer,
        end_id=70_000,
    )
    write_token_files(
        tokens_df, id_type(tokenizer, 70_000), path, block_tokens=900, file_tokens=4000
    )
    assert len(list(tmp_path.glob("tokens/blocks/*.parquet"))) > 2

    reference_tokenizer = Tokenizer.from_buffer(tokenizer)
    actual = sorted(
        collect_dicts(read_token_files(spark, path)), key=lambda row: row["start"]
    )
    expected = [
        (
            doc_id,
            [
                *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
                70_000,
            ],
        )
        for doc_id, text in rows
    ]
    assert [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) for row in actual
    ] == expected
    assert [row["start"] for row in actual] == list(
        accumulate((len(ids) for _, ids in expected[:-1]), initial=0)
    )
    assert (
        sorted(
            collect_dicts(read_token_files(spark, path, between=(1, 40))),
            key=lambda row: row["start"],
        )
        == actual[2:42]
    )


def test_per_word_tokenization_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word by word"):
        tokenize(
            create_df(spark, DOCS_SCHEMA, []),
            read_tokenizer_file("byte_bpe_50k.json"),
            end_id=1,
            by_words=True,
        )
