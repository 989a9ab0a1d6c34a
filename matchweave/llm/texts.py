"""Utilities for batching text to Python workers and tokenizing it without allocating a Python object per word."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchweave.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
)

# A word is a run of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
# A term is a run of ASCII alphanumeric or non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LETTER_OR_DIGIT = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
SLICE_BYTES = 2**19
# Minimum size counted per row, which caps the number of rows in a slice of very short texts.
ROW_BYTES = 1024


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts: text `i` is `distinct[index[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray


def sanitize_text(column: str) -> Column:
    """Cast a column to string, treating null as empty and replacing invalid UTF-8. Shared by all text operators."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def ascii_terms(text: Column) -> Column:
    """Extract the terms of a text, lowercasing ASCII letters only."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(TERM_PATTERN), 0)


def length_sort_key(text: Column) -> Column:
    """Return a key that sorts texts by length, then code point. Deduplication by id keeps the largest key."""
    return F.struct(F.length(text).alias("length"), text.alias("text"))


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at `BATCH_BYTES`, unless a limit is already configured.

    Both the JVM and its Python workers retain off-heap memory several times the size of their largest batch.
    """
    if docs.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        docs.sparkSession.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return docs


def read_tokenizer_file(filename: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file, from `TOKENIZER_DIR` by default. Its contents are shipped to executors with the tasks."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_bytes()


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous row slices of about `target_bytes` each, to bound a task's working memory."""
    byte_offsets = lengths_to_offsets(
        np.maximum(pc.binary_length(texts).to_numpy(), ROW_BYTES)
    )[:-1]
    slice_starts = np.flatnonzero(
        np.diff(byte_offsets // target_bytes, prepend=-1)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*slice_starts, len(texts)])]


def release_memory() -> None:
    """Return unused Arrow and NumPy memory to the OS. Their allocators are separate, and workers outlive tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about `target_bytes` in the `text` column."""
    release_memory()
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], target_bytes):
            yield batch[row_slice]
    release_memory()


def split_words(
    texts: pa.Array,
    word_byte_table: bytes = NOT_SPACE,
    max_word_bytes: int | None = None,
) -> Words:
    """Tokenize texts into runs of the bytes flagged in `word_byte_table`, splitting runs over `max_word_bytes`."""
    data, text_offsets = to_byte_buffers(texts)
    is_word_byte = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    if max_word_bytes and lengths.max(initial=0) > max_word_bytes:
        num_chunks = -(-lengths // max_word_bytes)
        chunk_offsets = (
            concat_ranges(np.zeros_like(num_chunks), num_chunks) * max_word_bytes
        )
        starts = np.repeat(starts, num_chunks) + chunk_offsets
        lengths = np.minimum(
            np.repeat(lengths, num_chunks) - chunk_offsets, max_word_bytes
        )
    encoded = to_binary_array(
        data[is_word_byte], lengths_to_offsets(lengths)
    ).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def split_unicode_words(texts: pa.Array, max_word_bytes: int | None = None) -> Words:
    """Tokenize texts into lowercase runs of Unicode letters, marks and digits."""
    cleaned_texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return split_words(pc.utf8_lower(cleaned_texts), LETTER_OR_DIGIT, max_word_bytes)
