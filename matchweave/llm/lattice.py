"""SentencePiece segmentation lattices for a batch of texts, and sampling of segmentations without replacement."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from matchweave.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    lengths_to_offsets,
    owners,
    concat_ranges,
    splitmix64,
    uniform,
)

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Fixed-point cost unit, in nats. Integer costs keep a path's total independent of the other rows in the batch.
NAT = 2.0**-32
# Pruning cutoff: 52-bit Gumbel noise cannot select a branch this much less likely than the node it was expanded from.
HORIZON = round(48 / NAT)


class Pieces:
    """The vocabulary of a model with byte fallback, stored as lookup tables over UTF-8 bytes.

    Unigram model scores are log probabilities. BPE model scores are only ranks, so their probabilities are
    estimated with Zipf's law.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.unknown_id = processor.unk_id()
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        )
        if self.unknown_id in self.byte_ids:
            raise ValueError(
                "the model has no byte fallback, so it cannot spell every text"
            )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_pieces = {
            piece: processor.id_to_piece(piece).replace(SPACE_MARK, " ").encode()
            for piece in ids
            if not any(is_special(piece) for is_special in special_checks)
        }
        id_to_bytes = normal_pieces | {
            piece: bytes([value]) for value, piece in enumerate(self.byte_ids.tolist())
        }
        id_to_bytes[self.unknown_id] = processor.decode([self.unknown_id]).encode()
        self.spellings = pa.array([id_to_bytes.get(piece, b"") for piece in ids])

        self.scores = np.array([processor.get_score(piece) for piece in ids])
        if (self.scores == self.scores.round()).all():
            ranks = np.full(len(ids), len(ids))
            ranks[sorted(normal_pieces, key=lambda piece: -self.scores[piece])] = (
                np.arange(1, len(normal_pieces) + 1)
            )
            self.scores = -np.log(ranks * (1 / ranks).sum())

        states = {b"": 0}
        for piece_bytes in normal_pieces.values():
            for length in range(1, len(piece_bytes) + 1):
                states.setdefault(piece_bytes[:length], len(states))
        self.next_state = np.zeros(256 * len(states), np.min_scalar_type(len(states)))
        self.joined_pairs = np.zeros(256 * 256, bool)
        for prefix, state in list(states.items())[1:]:
            self.next_state[256 * states[prefix[:-1]] + prefix[-1]] = state
            self.joined_pairs[int.from_bytes(prefix[-2:])] |= len(prefix) > 1
        self.piece_at = np.full(len(states), -1, np.int32)
        self.piece_at[
            [states[piece_bytes] for piece_bytes in normal_pieces.values()]
        ] = list(normal_pieces)

    def matches(
        self, data: np.ndarray, starts: np.ndarray, remaining: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For each piece length from 1, yield the indices into `starts` that match and the matching piece ids."""
        indices, states = np.flatnonzero(remaining), 0
        for length in count(1):
            states = self.next_state[
                256 * states + data[starts[indices] + (length - 1)]
            ].astype(np.intp)
            pieces = self.piece_at[states]
            matched = np.flatnonzero(pieces >= 0)
            yield indices[matched], pieces[matched]
            active = np.flatnonzero((states > 0) & (remaining[indices] > length))
            if not len(active):
                return
            indices, states = indices[active], states[active]

    def is_seam(self, data: np.ndarray) -> np.ndarray:
        """Flag adjacent byte pairs that occur in no piece and are therefore always a token boundary."""
        return ~self.joined_pairs.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of piece ids to bytes."""
        data, byte_offsets = to_byte_buffers(self.spellings.take(ids))
        return to_binary_array(data, byte_offsets[offsets])


class Lattice:
    """Segmentation lattices for a batch of texts, with a transition probability for each arc.

    Texts are split between bytes that are not adjacent in any piece. The resulting spans, mostly words, have
    independent lattices, so each distinct span is built once. Nodes are ordered by the number of bytes remaining
    in their span, starting with the `ends` terminal nodes. Each node's outgoing arcs are stored contiguously.
    """

    def __init__(self, pieces: Pieces, texts: pa.Array, alpha: float):
        data, self.offsets = to_byte_buffers(texts)
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = pieces.is_seam(data)
        is_start[self.offsets] = True
        self.starts = np.flatnonzero(is_start)
        spans = to_binary_array(data, self.starts).dictionary_encode()

        data, span_offsets = to_byte_buffers(spans.dictionary)
        lengths = np.diff(span_offsets)
        longest_first = np.argsort(-lengths)
        level_offsets = lengths_to_offsets(np.bincount(lengths)[::-1].cumsum()[::-1])
        remaining = owners(level_offsets)
        columns = np.arange(len(remaining)) - level_offsets[remaining]
        positions = span_offsets[1:][longest_first][columns] - remaining
        self.ends = len(lengths)
        entry_nodes = level_offsets[lengths]
        entry_nodes[longest_first] += np.arange(self.ends)
        self.entries = entry_nodes[spans.indices.to_numpy()]

        matches_by_length = list(
            enumerate(pieces.matches(data, positions, remaining), 1)
        )
        degrees = np.bincount(
            np.concatenate([nodes for _, (nodes, _) in matches_by_length]),
            minlength=len(remaining),
        )
        unmatched = self.ends + np.flatnonzero(degrees[self.ends :] == 0)
        matches_by_length.append(
            (1, (unmatched, pieces.byte_ids[data[positions[unmatched]]]))
        )
        degrees[unmatched] = 1
        self.first_arc = lengths_to_offsets(degrees)
        self.source = owners(self.first_arc)
        self.piece, self.length = np.empty((2, len(self.source)), np.int32)
        next_arc = self.first_arc.copy()
        for length, (nodes, piece_ids) in reversed(matches_by_length):
            arcs = next_arc[nodes]
            self.piece[arcs], self.length[arcs], next_arc[nodes] = (
                piece_ids,
                length,
                arcs + 1,
            )
        self.target = level_offsets[
            np.repeat(remaining, degrees) - self.length
        ] + np.repeat(columns, degrees)

        # Backward pass: the total log weight of all paths from a node to the end is an exact search heuristic.
        weights = alpha * pieces.scores[self.piece]
        backward_scores = np.zeros(len(remaining))
        for low, high in pairwise(level_offsets[1:].tolist()):
            arcs = slice(self.first_arc[low], self.first_arc[high])
            weights[arcs] += backward_scores[self.target[arcs]]
            backward_scores[low:high] = np.logaddexp.reduceat(
                weights[arcs], self.first_arc[low:high] - arcs.start
            )
        weights -= np.repeat(backward_scores, degrees)
        self.cost = (weights / -NAT).astype(np.int64)
        self.chance = np.exp(weights)
        self.chance[self.first_arc[self.ends + 1 :] - 1] = np.inf

    def walk(
        self,
        path_arcs: np.ndarray,
        positions: np.ndarray,
        nodes: np.ndarray,
        keys: np.ndarray,
    ) -> None:
        """Sample a path from each node to the end of its span, writing each arc to `path_arcs` at its start offset."""
        while len(active := np.flatnonzero(nodes >= self.ends)):
            positions = positions[active]
            keys = keys[active]
            arcs = self.first_arc[nodes[active]]
            residual = uniform(splitmix64(keys + positions)) - self.chance[arcs]
            pending = np.flatnonzero(residual > 0)
            while len(pending):
                arcs[pending] += 1
                residual[pending] -= self.chance[arcs[pending]]
                pending = pending[residual[pending] > 0]
            path_arcs[positions] = arcs
            positions = positions + self.length[arcs]
            nodes = self.target[arcs]


class Branches(NamedTuple):
    """Search frontier entries: in text `row`, follow sample `parent` up to byte offset `place`, then take `arc`."""

    row: np.ndarray
    priority: np.ndarray
    parent: np.ndarray
    place: np.ndarray
    arc: np.ndarray

    def pop(self, num_rows: int) -> Branches:
        """Remove and return the highest-priority entry for each text."""
        max_priority = np.full(num_rows, -np.finfo(float).max)
        selected = np.full(num_rows, -1)
        np.maximum.at(max_priority, self.row, self.priority)
        max_indices = np.flatnonzero(self.priority == max_priority[self.row])
        selected[self.row[max_indices]] = max_indices
        popped = Branches(*(column[selected[selected >= 0]] for column in self))
        self.priority[selected[selected >= 0]] = -np.inf
        return popped


class Draw(NamedTuple):
    """One sampled segmentation for each text in `rows`; `priority` is its perturbed score."""

    rows: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray
    log_probability: np.ndarray
    priority: np.ndarray


def _gumbel(seeds: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(uniform(seeds)))


def sample_paths(
    lattice: Lattice,
    seeds: np.ndarray,
    num_samples: int,
    max_scores: np.ndarray | None = None,
) -> tuple[list[Draw], np.ndarray]:
    """Return each text's top paths by Gumbel-perturbed log probability, and the next highest score as a threshold.

    Uses A* sampling with top-down noise generation (Maddison, Tarlow and Minka, 2014). A branch's priority is the
    highest perturbed score in its subtree. When it is popped, one child inherits the priority and is popped next,
    until the path is complete; siblings along the path join the frontier with noise truncated at that priority.
    Each step is vectorized across texts. The threshold is negative infinity for a text with no remaining paths.
    If `max_scores` supplies each text's highest perturbed score, sampling is conditioned on those scores.
    """
    starts = lattice.offsets[:-1]
    ends = lattice.offsets[1:]
    text_indices = np.arange(len(seeds))
    max_scores = _gumbel(seeds) if max_scores is None else max_scores.copy()
    frontier = Branches(
        text_indices,
        max_scores,
        np.zeros_like(text_indices),
        starts,
        np.zeros_like(text_indices),
    )
    paths = np.full((num_samples, lattice.offsets[-1]), -1, np.int32)
    draws = []
    for sample_index, path_arcs in enumerate(paths):
        branch = frontier.pop(len(seeds))
        keys = splitmix64(seeds + sample_index) - starts
        rows, resume_at = branch.row, branch.place
        if sample_index:
            prefix_positions = concat_ranges(starts[rows], branch.place - starts[rows])
            path_arcs[prefix_positions] = paths[
                np.repeat(branch.parent, branch.place - starts[rows]), prefix_positions
            ]
            path_arcs[branch.place], resume_at = (
                branch.arc,
                branch.place + lattice.length[branch.arc],
            )
            lattice.walk(path_arcs, resume_at, lattice.target[branch.arc], keys[rows])
        low, high = np.searchsorted(lattice.starts, [resume_at, ends[rows]])
        new_spans = concat_ranges(low, high - low)
        lattice.walk(
            path_arcs,
            lattice.starts[new_spans],
            lattice.entries[new_spans],
            np.repeat(keys[rows], high - low),
        )

        positions = np.flatnonzero(path_arcs >= 0)
        arcs = path_arcs[positions].astype(np.intp)
        cumulative_cost = lengths_to_offsets(lattice.cost[arcs])
        begin, suffix_start, end = np.searchsorted(
            positions, [starts[rows], resume_at, ends[rows]]
        )
        log_probability = (cumulative_cost[begin] - cumulative_cost[end]) * NAT
        draws.append(
            Draw(
                rows,
                lattice.piece[arcs],
                lengths_to_offsets(end - begin),
                log_probability,
                branch.priority,
            )
        )

        num_steps = (
            np.minimum(
                end,
                np.searchsorted(
                    cumulative_cost, cumulative_cost[suffix_start] + HORIZON
                ),
            )
            - suffix_start
        )
        steps = concat_ranges(suffix_start, num_steps)
        low, high = lattice.first_arc[
            lattice.source[arcs[steps]] + np.array([[0], [1]])
        ]
        steps = np.repeat(steps, high - low - 1)
        path = np.repeat(owners(lengths_to_offsets(num_steps)), high - low - 1)
        siblings = concat_ranges(low, high - low - 1)
        siblings += siblings >= arcs[steps]
        log_mass = (
            cumulative_cost[begin[path]]
            - cumulative_cost[steps]
            - lattice.cost[siblings]
        ) * NAT
        noise = uniform(
            splitmix64(
                splitmix64(keys[rows[path]] + positions[steps])
                + lattice.piece[siblings]
            )
        )
        priorities = -np.logaddexp(
            -branch.priority[path], np.log(-np.log(noise)) - log_mass
        )
        new_branches = Branches(
            rows[path],
            priorities,
            np.full(len(path), sample_index),
            positions[steps],
            siblings,
        )
        frontier = Branches(*map(np.concatenate, zip(frontier, new_branches)))
    thresholds = np.full(len(seeds), -np.inf)
    next_best = frontier.pop(len(seeds))
    thresholds[next_best.row] = next_best.priority
    return draws, thresholds


class _PathPrefix(NamedTuple):
    """A path through the leading parts of a text, with the highest perturbed score of any path that extends it."""

    priority: float
    log_probability: float
    ids: tuple[np.ndarray, ...]


def _parts(pieces: Pieces, text: bytes, part_bytes: int) -> Iterator[bytes]:
    """Split the text at the first guaranteed token boundary after every `part_bytes` bytes."""
    data, start = np.frombuffer(text, np.uint8), 0
    for offset in range(part_bytes, len(text), part_bytes):
        if len(
            boundaries := np.flatnonzero(
                pieces.is_seam(data[offset - 1 : offset + part_bytes])
            )
        ):
            yield text[start : (start := offset + boundaries[0])]
    yield text[start:]


def sample_long_paths(
    pieces: Pieces,
    text: bytes,
    alpha: float,
    seed: np.ndarray,
    num_samples: int,
    part_bytes: int,
) -> tuple[list[Draw], np.ndarray]:
    """Run `sample_paths` on one long text, keeping only one part's lattice in memory at a time.

    The top paths extend the highest-priority prefixes, so only those prefixes are carried over to the next part.
    """
    prefixes = [_PathPrefix(_gumbel(seed)[0], 0.0, ())]
    threshold = -np.inf
    for part in _parts(pieces, text, part_bytes):
        lattice, extended = Lattice(pieces, pa.array([part]), alpha), []
        for priority, log_prob, ids in prefixes:
            seed = splitmix64(~seed)
            num_draws = num_samples if log_prob > threshold - HORIZON * NAT else 1
            draws, (next_best,) = sample_paths(
                lattice, seed, num_draws, np.array([priority - log_prob])
            )
            threshold = max(threshold, log_prob + next_best)
            for draw in (draw for draw in draws if len(draw.rows)):
                extended.append(
                    _PathPrefix(
                        log_prob + draw.priority[0],
                        log_prob + draw.log_probability[0],
                        (*ids, draw.ids),
                    )
                )
        extended.sort(key=lambda prefix: -prefix.priority)
        prefixes = extended[:num_samples]
        threshold = max(
            [threshold, *(pruned.priority for pruned in extended[num_samples:])]
        )

    def to_draw(path: _PathPrefix) -> Draw:
        ids = np.concatenate(path.ids)
        scores = np.array([[path.log_probability], [path.priority]])
        return Draw(np.zeros(1, np.intp), ids, lengths_to_offsets([len(ids)]), *scores)

    return list(map(to_draw, prefixes)), np.array([threshold])
