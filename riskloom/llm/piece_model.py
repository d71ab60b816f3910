"""A SentencePiece BPE vocabulary in the form of a lattice: which pieces match where, and which may follow which.

Byte-pair encoding is defined by merging, but its result has a local description: it is the one sequence of pieces
in which every two neighbours, encoded on their own, come out as those same two pieces (Berglund and van der Merwe
2023). That turns encoding into finding a path, which a max-plus scan can do in parallel.
"""

import re
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from riskloom.errors import InvalidDataError
from riskloom.llm.tasks import sizes_to_offsets

# The character that stands for a space in pieces, and the text that the unknown id decodes to.
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "
CODE_POINT_BITS = 21
PAIR_CACHE_BITS = 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _trace_merges(
    piece: str, ids: dict[str, int], scores: list[float]
) -> list[tuple[float, int, int]] | None:
    """Before each merge that builds a piece: its score, the first part and the last. None if merges never build it."""
    parts, history = list(piece), []
    if any(part not in ids for part in parts):
        return None
    while merges := [
        (scores[ids[a + b]], -i)
        for i, (a, b) in enumerate(pairwise(parts))
        if a + b in ids
    ]:
        score, place = max(merges)
        history.append((score, ids[parts[0]], ids[parts[-1]]))
        parts[-place : 2 - place] = [parts[-place] + parts[1 - place]]
    return [*history, (-np.inf, ids[piece], ids[piece])] if len(parts) == 1 else None


@dataclass(frozen=True)
class PieceModel:
    """The arrays that tasks need. Lookups that fail give -1, where the tables hold a neutral last entry."""

    unknown: int
    longest: int
    lengths: np.ndarray
    byte_ids: np.ndarray
    spellings: pa.Array
    starts_with_mark: np.ndarray
    # For any two bytes in a row, whether they belong to different characters that no piece holds together.
    breaks_between: np.ndarray
    # A trie whose nodes are numbered by the edge that leads to them, with -1 as the root.
    trie_edges: pd.Index
    trie_pieces: np.ndarray
    # The pairs of ids that can merge, with the score of the result.
    merge_pairs: pd.Index
    merge_scores: np.ndarray
    # All merge histories in a row, and where each piece's begins.
    history_starts: np.ndarray
    history: np.ndarray

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Read a model file. It must be a BPE model with byte fallback that leaves the text as it is."""
        library = SentencePieceProcessor(model_proto=content)
        every_id = list(range(library.vocab_size()))
        names = library.id_to_piece(every_id)
        scores = library.get_score(every_id)
        special = [
            library.is_control,
            library.is_unknown,
            library.is_byte,
            library.is_unused,
        ]
        ids = {names[i]: i for i in every_id if not any(test(i) for test in special)}
        byte_ids = np.array(
            library.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]), np.int32
        )
        if library.unk_id() in byte_ids or any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in ids
        ):
            raise InvalidDataError(
                "The model must have byte fallback, and no piece may span two words."
            )

        spellings = [
            name.replace(SPACE_MARK, " ").encode() if name in ids else b""
            for name in names
        ]
        spellings[library.unk_id()] = UNKNOWN_TEXT.encode()
        for byte, i in enumerate(byte_ids):
            spellings[i] = bytes([byte])

        breaks_between = np.ones((256, 256), bool)
        breaks_between[:, 0x80:0xC0] = False
        breaks_between[
            *zip(*{pair for spelling in spellings for pair in pairwise(spelling)})
        ] = False

        edges, ends, merges = {}, {}, {}
        history_starts = np.zeros(len(names), np.int64)
        history = [(-np.inf, library.unk_id(), library.unk_id())]
        for piece, i in ids.items():
            for head, tail in (
                (piece[:cut], piece[cut:]) for cut in range(1, len(piece))
            ):
                if head in ids and tail in ids:
                    merges[ids[head] * len(names) + ids[tail]] = scores[i]
            if steps := _trace_merges(piece, ids, scores):
                history_starts[i], node = len(history), -1
                history += steps
                for character in piece.replace(SPACE_MARK, " "):
                    node = edges.setdefault(
                        node << CODE_POINT_BITS | ord(character), len(edges)
                    )
                ends[node] = i

        return cls(
            unknown=library.unk_id(),
            longest=max(map(len, ids)),
            lengths=np.array([len(name) if name in ids else 1 for name in names]),
            byte_ids=byte_ids,
            spellings=pa.array(spellings),
            starts_with_mark=np.array([name.startswith(SPACE_MARK) for name in names]),
            breaks_between=breaks_between,
            trie_edges=pd.Index(list(edges)),
            trie_pieces=np.array(
                [ends.get(node, -1) for node in range(len(edges))], np.int32
            ),
            merge_pairs=pd.Index(list(merges)),
            merge_scores=np.array([*merges.values(), -np.inf]),
            history_starts=history_starts,
            history=np.array(
                history, [("score", float), ("first", np.int64), ("last", np.int64)]
            ),
        )

    def matches(self, points: np.ndarray, room: np.ndarray) -> np.ndarray:
        """For each position and length less one, the piece that starts there and fits the ``room``, or -1.

        A character that has no piece matches the unknown id.
        """
        table = np.full((len(points), self.longest), -1, np.int32)
        starts = np.arange(len(points))
        nodes = np.full(len(points), -1)
        for step in range(self.longest):
            nodes = self.trie_edges.get_indexer(
                nodes << CODE_POINT_BITS | points[starts + step]
            )
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            table[starts, step] = self.trie_pieces[nodes]
            if not (longer := room[starts] > step + 1).any():
                break
            starts, nodes = starts[longer], nodes[longer]
        table[table[:, 0] < 0, 0] = self.unknown
        return table

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay the merges of both pieces, the best first, and see whether one across their border would win."""
        apart = np.ones(len(left), bool)
        running = np.arange(len(left))
        left = self.history_starts[left]
        right = self.history_starts[right]
        while len(running):
            before = self.history[left]
            after = self.history[right]
            border = before["last"] * len(self.lengths) + after["first"]
            across = self.merge_scores[self.merge_pairs.get_indexer(border)]
            # Among equal scores the leftmost merge goes first.
            crossed = (across > before["score"]) & (across >= after["score"])
            apart[running[crossed]] = False
            left_next = before["score"] >= after["score"]
            going = ~crossed & np.isfinite(np.maximum(before["score"], after["score"]))
            running = running[going]
            left = (left + left_next)[going]
            right = (right + ~left_next)[going]
        return apart

    @cached_property
    def _recent_pairs(self) -> np.ndarray:
        """A direct-mapped cache. An entry is twice a pair's number, plus one if it may occur."""
        return np.full(1 << PAIR_CACHE_BITS, -1)

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each piece of ``right`` can come after that of ``left`` in an encoding."""
        pairs = left.astype(np.int64) * len(self.lengths) + right
        slots = (
            pairs.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - PAIR_CACHE_BITS)
        ).view(np.int64)
        entries = self._recent_pairs[slots]
        missed = np.flatnonzero(entries >> 1 != pairs)
        entries[missed] = 2 * pairs[missed] + self._stay_apart(
            left[missed], right[missed]
        )
        self._recent_pairs[slots[missed]] = entries[missed]
        return (entries & 1).astype(bool)

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Lists of ids as texts. Control ids spell nothing, and each byte that is not UTF-8 becomes U+FFFD."""
        given = sequences.flatten()
        ids = given.fill_null(self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.lengths)), ids, self.unknown)
        silent = np.flatnonzero(
            pc.equal(self.spellings, b"").to_numpy(False)[ids]
            | given.is_null().to_numpy(False)
        )
        offsets = sizes_to_offsets(pc.list_value_length(sequences).to_numpy())
        ids = np.delete(ids, silent)
        offsets = offsets - np.searchsorted(silent, offsets)
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.spellings.take(ids)), b""
        ).to_pylist()
        # Encoding puts a space before the text.
        skips = self.starts_with_mark[
            np.append(ids, self.unknown)[offsets[:-1]]
        ].tolist()
        return pa.array(
            [_decode_utf8(text[skip:]) for text, skip in zip(texts, skips)], pa.string()
        )


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", content.decode(errors="surrogateescape"))
