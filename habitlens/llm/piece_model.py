"""Load a SentencePiece model as the vocabulary table that is joined to build the lattice.

Lattice paths are ranked in ascending order, either by the sum of their pieces' ``cost`` or by the
sorted list of their ``merges``.

A unigram model has costs (negative log probabilities) and no merges. A BPE model has no costs.
Instead each piece lists the merges that build it, encoded by priority and then position. Greedy
BPE always applies the highest-priority merge available, so it produces the path whose sorted merge
list is lexicographically smallest. A single Viterbi implementation therefore reproduces the
SentencePiece library's token ids for both model types.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"
# Radix used to pack a merge's (priority, start, end) into a single integer.
MAX_POSITIONS = 1 << 12

PIECE_SCHEMA = pa.schema(
    {
        "piece": pa.string(),
        "id": pa.int32(),
        "cost": pa.float64(),
        "merges": pa.list_(pa.int64()),
    }
)


class PieceModel(NamedTuple):
    """Vocabulary and settings for encoding and decoding. Pieces use literal spaces, not U+2581."""

    pieces: pa.Table
    spellings: list[bytes]  # decoded bytes for each token id
    byte_ids: list[
        int
    ]  # token id for each byte value; empty if the model has no byte fallback
    unknown_id: int
    leading_space: bool = True
    normalizer: SentencePieceProcessor | None = (
        None  # set only if the model normalizes its input
    )
    priorities: Mapping[str, int] | None = None  # BPE only; lower values merge first

    def unknown_cost(self) -> float:
        """Return the unknown-token cost: higher than any piece's cost, or 0 for a BPE model."""
        max_cost = pc.max(self.pieces["cost"]).as_py()
        return max_cost + 10 if max_cost else 0.0


@functools.cache
def load_piece_model(path: str) -> PieceModel:
    """Load a unigram or BPE ``.model`` file."""
    processor = SentencePieceProcessor(model_file=path)
    token_bytes = []
    byte_ids = []
    ids = {}
    scores = {}
    for token_id in range(processor.vocab_size()):
        piece = processor.id_to_piece(token_id).replace(SPACE_MARK, " ")
        if processor.is_byte(token_id):
            token_bytes.append(bytes([int(piece.strip("<>"), 16)]))
            byte_ids.append(token_id)
        elif (
            processor.is_control(token_id)
            or processor.is_unknown(token_id)
            or processor.is_unused(token_id)
        ):
            token_bytes.append(processor.decode([token_id]).encode())
        else:
            token_bytes.append(piece.encode())
            ids[piece], scores[piece] = token_id, processor.get_score(token_id)

    # BPE scores are negated integer ranks, whereas log probabilities are never all integers.
    is_bpe = all(score.is_integer() for score in scores.values())
    priorities = _priorities(scores) if is_bpe else None
    pieces = bpe_table(ids, priorities) if is_bpe else unigram_table(ids, scores)
    leading_space = processor.normalize("a") != "a"
    probe = " A  ｆ \t\n"
    is_identity = (
        processor.normalize(probe).replace(SPACE_MARK, " ")
        == " " * leading_space + probe
    )
    normalizer = None if is_identity else processor
    return PieceModel(
        pieces,
        token_bytes,
        byte_ids,
        processor.unk_id(),
        leading_space,
        normalizer,
        priorities,
    )


def unigram_table(ids: Mapping[str, int], scores: Mapping[str, float]) -> pa.Table:
    """Build the unigram piece table, negating scores so the lowest-cost path scores highest."""
    rows = [
        {"piece": p, "id": ids[p], "cost": -score, "merges": []}
        for p, score in scores.items()
    ]
    return pa.Table.from_pylist(rows, PIECE_SCHEMA)


def bpe_table(ids: Mapping[str, int], priorities: Mapping[str, int]) -> pa.Table:
    """Build the BPE piece table with merge lists, excluding pieces greedy merging cannot reach."""
    rows = [
        {"piece": piece, "id": ids[piece], "cost": 0.0, "merges": merges}
        for piece in priorities
        if len(merges := merge_greedily(piece, priorities)[0]) == len(piece) - 1
    ]
    return pa.Table.from_pylist(rows, PIECE_SCHEMA)


def merge_greedily(
    text: str, priorities: Mapping[str, int]
) -> tuple[list[int], list[int]]:
    """Run greedy BPE on a short text and return the merge codes and final token boundaries.

    Merge codes are clamped to be non-decreasing, so no merge outranks an earlier one.
    """
    boundaries = list(range(len(text) + 1))
    merges = []
    while candidates := [
        (priorities[text[start:end]], start, end, middle)
        for start, middle, end in zip(boundaries, boundaries[1:], boundaries[2:])
        if text[start:end] in priorities
    ]:
        priority, start, end, middle = min(candidates)
        boundaries.remove(middle)
        merges.append(
            max(
                [(priority * MAX_POSITIONS + start) * MAX_POSITIONS + end, *merges[-1:]]
            )
        )
    return merges, boundaries


def _priorities(scores: Mapping[str, float]) -> dict[str, int]:
    ranks = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    return {piece: ranks[score] for piece, score in scores.items()}
