"""Text tokenization with the tokenizers library."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchweave.llm.arrays import to_binary_array, to_byte_buffers, lengths_to_offsets
from matchweave.llm.frames import cache_per_worker
from matchweave.llm.texts import (
    BATCH_BYTES,
    split_batches,
    limit_arrow_batch_size,
    split_words,
    sanitize_text,
)

# Each worker's cache of words and their token ids is cleared once it exceeds this size.
MEMORY_BYTES = 64 * 2**20

# Latin-1 letters (stable under normalization, with context-free lowercasing) and word-final punctuation.
LETTERS = "".join(
    letter for letter in map(chr, [*range(128), *range(192, 256)]) if letter.isalpha()
)
PUNCTUATION = "!#$%&*,.:;?"
# Word-level and full-text encoding must produce the same ids for this text.
PROBE_TEXT = f"It's  {LETTERS}{PUNCTUATION}\n\tÜber. 12, ΟΔΟΣ? e\N{COMBINING ACUTE ACCENT}, a,b ..."


def id_type(tokenizer_json: bytes, end_id: int) -> np.dtype:
    """Return the smallest little-endian dtype that can hold every token id."""
    max_id = max(end_id, *Tokenizer.from_buffer(tokenizer_json).get_vocab().values())
    return np.min_scalar_type(max_id).newbyteorder("<")


def _is_plain(words: pa.Array) -> pa.Array:
    return pc.match_substring_regex(words, f"^[{LETTERS}]+$")


class _Encoder:
    """Encodes texts as packed token ids, either in full or word by word."""

    def __init__(self, tokenizer_json: bytes, token_dtype: np.dtype):
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.packed_type = token_dtype
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.binary())

    def whole(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            (
                np.array(encoding.ids, self.packed_type).tobytes()
                for encoding in encodings
            ),
            pa.binary(),
        )

    def by_words(self, texts: pa.Array) -> pa.Array:
        """Encode texts using the word cache.

        Words made of Latin-1 letters are looked up lowercased, with trailing punctuation encoded separately.
        All other words are looked up unchanged.
        """
        words = split_words(texts)
        distinct = words.distinct.cast(pa.string())
        stripped = pc.ascii_rtrim(distinct, PUNCTUATION)
        is_plain = _is_plain(stripped)
        word_token_ids = self._remembered(
            pc.if_else(is_plain, pc.utf8_lower(stripped), distinct)
        )
        suffixes = pc.if_else(
            is_plain, pc.utf8_ltrim(distinct, LETTERS), ""
        ).dictionary_encode()
        ids = pc.binary_join_element_wise(
            word_token_ids, self.whole(suffixes.dictionary).take(suffixes.indices), b""
        )
        data, byte_offsets = to_byte_buffers(ids.take(words.index))
        return to_binary_array(data, byte_offsets[words.offsets])

    def _remembered(self, words: pa.Array) -> pa.Array:
        if self.words.nbytes + self.ids.nbytes > MEMORY_BYTES:
            self.words, self.ids = self.words[:0], self.ids[:0]
        encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self.words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self.words) + np.arange(len(cache_misses))
        self._learn(encoded.dictionary.take(cache_misses))
        return self.ids.take(cache_indices[encoded.indices.to_numpy()])

    def _learn(self, words: pa.Array) -> None:
        """Tokenize `words` and add them to the cache.

        Words made of Latin-1 letters go straight to the model, because normalization and pre-tokenization would
        cost more than the merges.
        """
        model_tokenize = self.tokenizer.model.tokenize
        encode = self.tokenizer.encode
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        raw_words = words.to_numpy(zero_copy_only=False)
        pre_tokens = (
            " ".join(raw_words)
            .translate({ord(letter): pre_tokenize(letter)[0][0] for letter in LETTERS})
            .split(" ")
        )
        ids = [
            (
                [token.id for token in model_tokenize(pre_token)]
                if is_plain
                else encode(word, add_special_tokens=False).ids
            )
            for word, pre_token, is_plain in zip(
                raw_words, pre_tokens, _is_plain(words).to_numpy(zero_copy_only=False)
            )
        ]
        packed = to_binary_array(
            np.fromiter(chain.from_iterable(ids), self.packed_type),
            lengths_to_offsets(list(map(len, ids))),
        )
        self.words, self.ids = pa.concat_arrays([self.words, words]), pa.concat_arrays(
            [self.ids, packed]
        )


def tokenize(
    docs: DataFrame,
    tokenizer_json: bytes,
    end_id: int,
    by_words: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id` and `ids` for each row: the text's token ids followed by `end_id`, packed using `id_type`.

    `tokenizer_json` is the content of a tokenizer's JSON file; no special tokens are added. Set `by_words` if the
    tokenizer lowercases, drops whitespace and splits letters from punctuation: each distinct word is then encoded
    once per worker, which is ten times as fast. Null text is treated as empty and yields only `end_id`.
    Other columns are dropped.
    """
    token_dtype = id_type(tokenizer_json, end_id)
    if by_words:
        probe_encoder = _Encoder(tokenizer_json, token_dtype)
        probe = pa.array([PROBE_TEXT])
        if probe_encoder.by_words(probe) != probe_encoder.whole(probe):
            raise ValueError("this tokenizer cannot encode word by word")
    get_encoder = cache_per_worker(
        docs.sparkSession, _Encoder, tokenizer_json, token_dtype
    )
    eos_bytes = np.array(end_id, token_dtype).tobytes()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = get_encoder().by_words if by_words else get_encoder().whole
        for batch in split_batches(batches, BATCH_BYTES):
            ids = pc.binary_join_element_wise(
                encode_texts(batch["text"]), eos_bytes, b""
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    return limit_arrow_batch_size(texts).mapInArrow(
        encode_batches, "doc_id long, ids binary"
    )
