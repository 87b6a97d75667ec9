"""Represent a SentencePiece model as a table of lattice edges for Viterbi search.

Unigram encoding is the highest-scoring path. BPE encoding is the result of its merges, which can be
expressed as a constrained path. Each piece is always merged from the same left and right children.
It forms at the end of a prefix if and only if its left child ends the encoding up to the split
point, or would only be absorbed there by a later merge. The longest such piece ends the prefix's
encoding. Sorting pieces by their chain of right children makes each piece's valid predecessors
contiguous, so the constraint becomes a range check on the piece before the split point.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

from sentencepiece import SentencePieceProcessor

SPACE = "▁"
EDGE_SCHEMA = "piece string, id int, score double, place int, seam int, first_allowed int, last_allowed int"


class Edge(NamedTuple):
    """A lattice edge, valid if the best path to ``seam`` ends in a piece with an allowed sort rank (``place``).

    ``seam`` is the split point, as a character offset into the piece. If it is 0, the edge is always valid.
    """

    piece: str
    id: int
    score: float
    place: int = 0
    seam: int = 0
    first_allowed: int = 0
    last_allowed: int = 0


@dataclass(frozen=True)
class PieceModel:
    """The SentencePiece model data needed for encoding and decoding.

    ``byte_ids`` holds the 256 byte-fallback ids, or is empty if unknown characters map to
    ``unknown_id``. ``surfaces`` holds the UTF-8 bytes that each id decodes to.
    """

    proto: bytes
    edges: list[Edge]
    byte_ids: list[int]
    unknown_id: int
    surfaces: list[bytes]
    adds_leading_space: bool

    @classmethod
    def load(cls, model_path: str) -> PieceModel:
        """Load a unigram or BPE model. Raises ``ValueError`` if a piece contains an out-of-vocabulary character."""
        proto = Path(model_path).read_bytes()
        model = SentencePieceProcessor(model_proto=proto)
        pieces, byte_ids, surfaces = {}, [], []
        for piece_id in range(model.vocab_size()):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                byte_ids.append(piece_id)
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                pieces[piece] = (piece_id, model.get_score(piece_id))
                surfaces.append(piece.replace(SPACE, " ").encode())
        if missing_chars := set("".join(pieces)) - pieces.keys():
            raise ValueError(
                f"Characters that occur only inside pieces are not supported: {sorted(missing_chars)}"
            )
        edges = (
            build_unigram_edges(pieces)
            if _is_unigram(model)
            else build_bpe_edges(pieces)
        )
        return cls(
            proto,
            edges,
            byte_ids,
            model.unk_id(),
            surfaces,
            model.normalize("a").startswith(SPACE),
        )


def build_unigram_edges(pieces: Mapping[str, tuple[int, float]]) -> list[Edge]:
    """Build edges from a mapping of piece to ``(id, log probability)``."""
    return [Edge(piece, piece_id, score) for piece, (piece_id, score) in pieces.items()]


def build_bpe_edges(pieces: Mapping[str, tuple[int, float]]) -> list[Edge]:
    """Build edges from a mapping of piece to ``(id, priority)``. Merges apply by highest priority, then leftmost."""
    split_offsets, chains = {}, {}
    for piece in sorted(pieces, key=len):
        if len(piece) == 1:
            chains[piece] = (piece,)
        elif offset := _find_last_merge_offset(piece, pieces):
            split_offsets[piece], chains[piece] = offset, (
                *chains[piece[offset:]],
                pieces[piece][1],
                piece,
            )
    sorted_chains = sorted(chains.values())

    def build_edge(piece: str) -> Edge:
        piece_id, priority = pieces[piece]
        edge = Edge(piece, piece_id, 0.0, bisect_left(sorted_chains, chains[piece]))
        if piece not in split_offsets:
            return edge
        left_chain = chains[piece[: split_offsets[piece]]]
        start = bisect_left(sorted_chains, left_chain)
        stop = bisect_left(sorted_chains, (*left_chain, priority))
        return edge._replace(
            seam=split_offsets[piece], first_allowed=start, last_allowed=stop - 1
        )

    return list(map(build_edge, chains))


def _find_last_merge_offset(
    piece: str, pieces: Mapping[str, tuple[int, float]]
) -> int | None:
    """Return the split offset of the piece's final merge, or None if BPE merges cannot produce the piece."""
    symbols = list(piece)
    while len(symbols) > 2:
        pairs = (left + right for left, right in zip(symbols, symbols[1:]))
        merges = [
            (-pieces[pair][1], idx) for idx, pair in enumerate(pairs) if pair in pieces
        ]
        if not merges:
            return None
        _, idx = min(merges)
        symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
    return len(symbols[0])


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which other model types do not support."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False
