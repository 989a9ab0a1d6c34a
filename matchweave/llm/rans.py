"""Static range asymmetric numeral system (rANS) codec for blocks of token ids (Duda, 2013; Giesen, 2014).

Tokens are interleaved: token `i` goes to lane `i % num_lanes`. Each lane has a 64-bit state, and all lanes share one
stream of 32-bit words. A block consists of spans of `SPAN_STEPS` tokens per lane. Each span's checkpoint stores its
initial lane states and stream position plus a checksum of its tokens, so spans can be decoded and verified
independently.
"""

from __future__ import annotations

import zlib
from functools import cached_property

import numpy as np

from matchweave.llm.arrays import lengths_to_offsets

PRECISION = 20
MIN_STATE = 2**32
MAX_LANES = 1024
SPAN_STEPS = 512
TOKEN_TYPE = np.dtype("<u4")
WORD_TYPE = np.dtype("<u4")


class CorruptBlockError(ValueError):
    """Raised when a block is truncated or fails checksum verification."""


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Scale counts to roughly proportional frequencies that sum to 2^PRECISION, keeping nonzero counts nonzero."""
    is_nonzero = counts > 0
    remaining_slots = 2**PRECISION - is_nonzero.sum()
    if remaining_slots < 0:
        raise ValueError(f"more than 2^{PRECISION} distinct ids")
    return is_nonzero + np.diff(
        np.round(
            lengths_to_offsets(counts) / max(counts.sum(), 1) * remaining_slots
        ).astype(np.int64)
    )


def _checkpoint_type(num_lanes: int) -> np.dtype:
    return np.dtype(
        [("position", "<u4"), ("crc32", "<u4"), ("states", "<u8", (num_lanes,))]
    )


def choose_lane_count(num_tokens: int) -> int:
    """Return the lane count for a block. Short blocks use fewer lanes to keep checkpoint overhead proportional."""
    return min(MAX_LANES, num_tokens // SPAN_STEPS + 1)


class RansCodec:
    """Encodes and decodes blocks using a fixed frequency table, as returned by `scale_counts`."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.first_slots = lengths_to_offsets(frequencies).astype(np.uint64)

    @cached_property
    def _token_at(self) -> np.ndarray:
        tokens = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(tokens, self.frequencies.astype(np.intp))

    def encode(self, tokens: np.ndarray) -> tuple[bytes, bytes]:
        """Encode a block and return its checkpoints and stream. Tokens are encoded in reverse to decode in order."""
        num_lanes = choose_lane_count(len(tokens))
        span_size = num_lanes * SPAN_STEPS
        checkpoints = np.zeros(
            -(-len(tokens) // span_size), _checkpoint_type(num_lanes)
        )
        all_states = np.full(num_lanes, MIN_STATE, np.uint64)
        words = [np.zeros(0, WORD_TYPE)]
        words_written = 0
        frequencies = self.frequencies[tokens]
        first_slots = self.first_slots[tokens]
        if not frequencies.all():
            raise ValueError("a token has no frequency in the table")
        for start in reversed(range(0, len(tokens), num_lanes)):
            frequency = frequencies[start : start + num_lanes]
            states = all_states[: len(frequency)]
            overflow_lanes = (states >> (64 - PRECISION) >= frequency).nonzero()[0]
            words.append(states[overflow_lanes].astype(WORD_TYPE))
            words_written += len(overflow_lanes)
            states[overflow_lanes] >>= 32
            quotient = states // frequency
            states += (
                quotient * (2**PRECISION - frequency)
                + first_slots[start : start + num_lanes]
            )
            if start % span_size == 0:
                checksum = zlib.crc32(
                    tokens[start : start + span_size].astype(TOKEN_TYPE)
                )
                checkpoints[start // span_size] = words_written, checksum, all_states
        checkpoints["position"] = words_written - checkpoints["position"]
        return checkpoints.tobytes(), np.concatenate(words[::-1]).tobytes()

    def decode(
        self, checkpoints: bytes, stream: bytes, num_tokens: int, start: int, end: int
    ) -> np.ndarray:
        """Return tokens `start:end` from a block of `num_tokens` tokens, decoding only the spans that contain them."""
        num_lanes = choose_lane_count(num_tokens)
        span_size = num_lanes * SPAN_STEPS
        start_span = start // span_size
        end_span = -(-end // span_size)
        tokens = np.empty(
            min(num_tokens, end_span * span_size) - start_span * span_size, TOKEN_TYPE
        )
        selected_checkpoints = np.frombuffer(checkpoints, _checkpoint_type(num_lanes))[
            start_span:end_span
        ]
        for offset, checkpoint in zip(
            range(0, len(tokens), span_size), selected_checkpoints, strict=True
        ):
            self._decode_span(
                checkpoint,
                np.frombuffer(stream, WORD_TYPE),
                tokens[offset : offset + span_size],
            )
        return tokens[start - start_span * span_size : end - start_span * span_size]

    def _decode_span(
        self, checkpoint: np.void, words: np.ndarray, tokens: np.ndarray
    ) -> None:
        states = checkpoint["states"]
        position = int(checkpoint["position"])
        for start in range(0, len(tokens), len(states)):
            states = states[: len(tokens) - start]
            slots = states & (2**PRECISION - 1)
            tokens[start : start + len(states)] = decoded = self._token_at[
                slots.view(np.int64)
            ].astype(np.intp)
            states = (
                self.frequencies[decoded] * (states >> PRECISION)
                + slots
                - self.first_slots[decoded]
            )
            underflow_lanes = (states < MIN_STATE).nonzero()[0]
            if position + len(underflow_lanes) > len(words):
                raise CorruptBlockError("the stream ends too early")
            states[underflow_lanes] = (
                states[underflow_lanes] << 32
                | words[position : position + len(underflow_lanes)]
            )
            position += len(underflow_lanes)
        if zlib.crc32(tokens) != checkpoint["crc32"]:
            raise CorruptBlockError("a span's checksum does not match")
