"""Viterbi decoding of a subword piece lattice using a parallel scan in the max-plus semiring.

Each piece has weight -1, or -inf if it cannot follow the previous piece, so a text's only finite path is its encoding.
The state at a split point is the piece covering the preceding character. A transfer matrix gives the best weight from
each state at one split point to each state at the next, and products of these matrices are associative.
Once its entry and exit states are known, each segment can be backtraced independently.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

from riskloom.llm.piece_model import PieceModel
from riskloom.llm.tasks import to_code_points, enumerate_runs, sizes_to_offsets

# Sparse matrix holding only finite weights: {entry state: {exit state: weight}}.
type Matrix = dict[int, dict[int, int]]

# The state at a break: a boundary that no piece can cross, such as between words. Other states encode a piece's
# length and overhang (the number of its characters past the split point).
BREAK_STATE = 0
CHUNK_SIZE = 128


def multiply(left: Matrix, right: Matrix) -> Matrix:
    """Return the max-plus product of two matrices."""
    product = {}
    for entry_state, left_row in left.items():
        for mid_state, left_weight in left_row.items():
            for exit_state, right_weight in right.get(mid_state, {}).items():
                row = product.setdefault(entry_state, {})
                row[exit_state] = max(
                    row.get(exit_state, left_weight + right_weight),
                    left_weight + right_weight,
                )
    return product


def decode_boundary_states(
    matrices: Sequence[Matrix],
    entry_state: int = BREAK_STATE,
    exit_state: int = BREAK_STATE,
) -> list[int]:
    """Return the best path's state at every split point, including both endpoints.

    The up-sweep multiplies adjacent pairs of matrices, and the down-sweep recovers the middle state of each pair.
    """
    if len(matrices) == 1:
        return [entry_state, exit_state]
    pairs = [matrices[i : i + 2] for i in range(0, len(matrices), 2)]
    outer_states = decode_boundary_states(
        [reduce(multiply, pair) for pair in pairs], entry_state, exit_state
    )
    states = [entry_state]
    for pair, start, end in zip(pairs, outer_states, outer_states[1:]):
        if len(pair) == 2:
            left_row, right = pair[0][start], pair[1]
            candidates = [
                (weight + right[mid][end], mid)
                for mid, weight in left_row.items()
                if end in right.get(mid, ())
            ]
            states.append(max(candidates)[1])
        states.append(end)
    return states


@dataclass(frozen=True)
class WordSegments:
    """Word segments, where ``before`` and ``after`` give the number of context characters on each side.

    A side with no context is treated as a break. Otherwise the context must cover any piece that can cross that side.
    """

    texts: list[str]
    before: np.ndarray | int = 0
    after: np.ndarray | int = 0


class Lattice:
    """The Viterbi forward pass over a batch of word segments.

    Segments are split into chunks, and each chunk has one vectorised lane per possible entry state. All lanes
    advance in lockstep, one character at a time. Each lane stores the best path ending at every position.
    """

    def __init__(self, model: PieceModel, segments: WordSegments):
        self.model = model
        self.points = to_code_points("".join(segments.texts))
        sizes = np.fromiter(map(len, segments.texts), np.int64, len(segments.texts))
        self.bounds = sizes_to_offsets(sizes)
        remaining_chars = np.repeat(self.bounds[1:], sizes) - np.arange(
            len(self.points)
        )
        self.matches = model.matches(self.points, remaining_chars)

        starts = self.bounds[:-1] + segments.before
        stops = self.bounds[1:] - segments.after
        self.first_chunks = sizes_to_offsets(-(-(stops - starts) // CHUNK_SIZE))
        segment_idx, chunk_idx = enumerate_runs(np.diff(self.first_chunks))
        self.starts = starts[segment_idx] + chunk_idx * CHUNK_SIZE
        self.sizes = np.minimum(stops[segment_idx] - self.starts, CHUNK_SIZE)
        self._open_lanes(at_break=self.starts == self.bounds[segment_idx])
        self._advance()

    def _open_lanes(self, at_break: np.ndarray) -> None:
        max_len = self.model.longest
        inner_chunks = np.flatnonzero(~at_break)
        length, overhang = np.tril_indices(max_len + 1, -1)
        piece_starts = self.starts[inner_chunks, None] + overhang - length
        boundary_pieces = np.where(
            piece_starts >= 0, self.matches[piece_starts.clip(0), length - 1], -1
        )
        row, col = np.nonzero(boundary_pieces >= 0)

        break_chunks = np.flatnonzero(at_break)
        chunks = np.concatenate([break_chunks, inner_chunks[row]])
        order = np.argsort(chunks, kind="stable")
        self.lane_chunks = chunks[order]
        self.lane_states = np.concatenate(
            [
                np.full_like(break_chunks, BREAK_STATE),
                (length * max_len + overhang)[col],
            ]
        )[order]
        self.lane_cells = sizes_to_offsets(self.sizes[self.lane_chunks] + max_len)
        self.last_pieces = np.full(self.lane_cells[-1], -1, np.int32)
        self.weights = np.full(self.lane_cells[-1], np.iinfo(np.int16).min, np.int16)
        # Any piece can follow the unknown id, so it also serves as the previous piece at a break.
        entry_cells = self.lane_cells[:-1] + self.lane_states % max_len
        entry_pieces = np.concatenate(
            [np.full_like(break_chunks, self.model.unknown), boundary_pieces[row, col]]
        )
        self.last_pieces[entry_cells], self.weights[entry_cells] = (
            entry_pieces[order],
            0,
        )

    def _advance(self) -> None:
        sizes, starts, cells = (
            self.sizes[self.lane_chunks],
            self.starts[self.lane_chunks],
            self.lane_cells[:-1],
        )
        for position in range(sizes.max(initial=0)):
            sizes, starts, cells = (
                values[sizes > position] for values in (sizes, starts, cells)
            )
            reachable = self.last_pieces[cells + position] >= 0
            candidates = self.matches.take(starts[reachable] + position, 0).ravel()
            match_idx = np.flatnonzero(candidates >= 0)
            lane, length_idx = np.divmod(match_idx, self.model.longest)
            sources = cells[reachable][lane] + position
            pieces = candidates[match_idx]
            targets = sources + length_idx + 1
            weights = self.weights[sources] - 1
            improved = self.model.may_follow(self.last_pieces[sources], pieces) & (
                weights > self.weights[targets]
            )
            self.last_pieces[targets[improved]], self.weights[targets[improved]] = (
                pieces[improved],
                weights[improved],
            )

    def _chunk_matrices(self, segment_idx: int) -> list[Matrix]:
        first, stop, max_len = (
            *self.first_chunks[segment_idx : segment_idx + 2],
            self.model.longest,
        )
        lanes = np.arange(*np.searchsorted(self.lane_chunks, [first, stop]))
        cells = (self.lane_cells[lanes] + self.sizes[self.lane_chunks[lanes]])[
            :, None
        ] + np.arange(max_len)
        row, overhang = np.nonzero(self.last_pieces[cells] >= 0)
        cells, lanes, chunks = (
            cells[row, overhang],
            lanes[row],
            self.lane_chunks[lanes[row]],
        )
        at_break = (
            self.starts[chunks] + self.sizes[chunks] == self.bounds[segment_idx + 1]
        )
        exits = np.where(
            at_break,
            BREAK_STATE,
            self.model.lengths[self.last_pieces[cells]] * max_len + overhang,
        )

        matrices = [{} for _ in range(first, stop)]
        transitions = (
            chunks - first,
            self.lane_states[lanes],
            exits,
            self.weights[cells],
        )
        for chunk, entry_state, exit_state, weight in zip(
            *(values.tolist() for values in transitions)
        ):
            matrices[chunk].setdefault(entry_state, {})[exit_state] = weight
        return matrices

    def transfer_matrix(self, segment_idx: int) -> Matrix:
        """Return the transfer matrix of an entire segment."""
        return reduce(multiply, self._chunk_matrices(segment_idx))

    def backtrace(
        self,
        entries: np.ndarray | int = BREAK_STATE,
        exits: np.ndarray | int = BREAK_STATE,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of the pieces that start in the segments, along with each segment's offset into those ids.

        ``entries`` and ``exits`` are the segments' boundary states. A character with no matching piece falls back to
        the ids of its UTF-8 bytes.
        """
        n_chunks = np.diff(self.first_chunks)
        max_len = self.model.longest
        entries, exits = (
            np.repeat(np.broadcast_to(states, n_chunks.shape), n_chunks)
            for states in (entries, exits)
        )
        for segment_idx in np.flatnonzero(n_chunks > 1):
            first, stop = self.first_chunks[segment_idx : segment_idx + 2]
            states = decode_boundary_states(
                self._chunk_matrices(segment_idx), entries[first], exits[first]
            )
            entries[first:stop], exits[first:stop] = states[:-1], states[1:]

        stride = max_len * (max_len + 1)
        lane_keys = np.arange(len(entries)) * stride + entries
        cells = self.lane_cells[
            np.searchsorted(self.lane_chunks * stride + self.lane_states, lane_keys)
        ]
        starts = self.starts
        entry_offsets = entries % max_len
        ends = self.sizes + exits % max_len
        piece_by_start = np.full(len(self.points), -1, np.int32)
        while (active := ends > entry_offsets).any():
            cells = cells[active]
            starts = starts[active]
            entry_offsets = entry_offsets[active]
            ends = ends[active]
            pieces = self.last_pieces[cells + ends]
            ends = ends - self.model.lengths[pieces]
            piece_by_start[starts + ends] = pieces

        is_unknown = piece_by_start == self.model.unknown
        n_ids = (piece_by_start >= 0).astype(np.int64)
        n_ids[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], self.points[is_unknown], "right"
        )
        ids = np.repeat(piece_by_start, n_ids)
        utf8_bytes = self.points[is_unknown].tobytes().decode("utf-32-le").encode()
        ids[ids == self.model.unknown] = self.model.byte_ids[
            np.frombuffer(utf8_bytes, np.uint8)
        ]
        return ids, sizes_to_offsets(n_ids)[self.bounds]
