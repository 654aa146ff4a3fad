"""Find positions where text can be split without changing its SentencePiece token ids.

A token cannot span two characters that are never adjacent in any vocabulary piece. The substrings
between such positions can be encoded independently, so a repeated substring is encoded only once.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

# Prepended to each substring to absorb the dummy prefix space that SentencePiece adds to its input.
_GUARD_CHAR = "\n"
_N_BYTES = 0x100
_N_ASCII = 0x80
_N_BASIC_PLANE = 0x10000


@dataclass(frozen=True)
class PieceBorders:
    """A SentencePiece model and a lookup table (``may_be_cut``) of byte pairs that are safe to split."""

    processor: SentencePieceProcessor
    may_be_cut: np.ndarray

    @classmethod
    def of(cls, processor: SentencePieceProcessor) -> "PieceBorders | None":
        """Build the split table for a model, or return None if texts must be encoded whole.

        Splitting is unsafe if the model normalises text, merges unknown characters instead of using
        byte fallback, or has scores that are not integer ranks, where rounding could decide a tie.
        """
        ids = list(range(len(processor)))
        pieces = processor.id_to_piece(
            [id_ for id_ in ids if not processor.is_byte(id_)]
        )
        has_integer_scores = all(
            score.is_integer() for score in processor.get_score(ids)
        )
        has_byte_fallback = len(ids) - len(pieces) == _N_BYTES
        if not (
            has_integer_scores and has_byte_fallback and _preserves_text(processor)
        ) or _GUARD_CHAR in "".join(pieces):
            return None
        # An ASCII byte always starts a character, even after invalid UTF-8.
        can_split = np.tile(np.arange(_N_BYTES) < _N_ASCII, (_N_BYTES, 1))
        for left, right in {pair for piece in pieces for pair in pairwise(piece)}:
            can_split[
                _possible_last_bytes(left), right.replace(PIECE_SPACE, " ").encode()[0]
            ] = False
        return cls(processor, can_split)

    def starts(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Split the texts delimited by ``offsets`` and return the substring starts and final end."""
        is_start = np.zeros(len(content) + 1, bool)
        is_start[1:-1] = self.may_be_cut[content[:-1], content[1:]]
        is_start[offsets] = True
        return np.flatnonzero(is_start)

    def ids_of(self, substrings: list[str]) -> list[list[int]]:
        """Return the token ids that each substring would have within a larger text."""
        prefixed = [_GUARD_CHAR + substring for substring in ("", *substrings)]
        prefix_ids, *encoded = self.processor.encode(prefixed, num_threads=1)
        return [ids[len(prefix_ids) :] for ids in encoded]


def _preserves_text(processor: SentencePieceProcessor) -> bool:
    """Check that normalisation only adds a leading space, using BMP characters and repeated spaces."""
    bmp_bytes = np.arange(1, _N_BASIC_PLANE, dtype="<u4").tobytes()
    probe_text = (
        f"  {bmp_bytes.decode('utf-32-le', 'ignore')}  e\N{COMBINING ACUTE ACCENT}  "
    )
    return processor.normalize(probe_text) == f" {probe_text}".replace(" ", PIECE_SPACE)


def _possible_last_bytes(character: str) -> list[int]:
    """Return the possible final bytes of any input that the model interprets as ``character``."""
    if character == "\N{REPLACEMENT CHARACTER}":
        return list(range(_N_ASCII, _N_BYTES))
    return [character.encode()[-1], *b" " * (character == PIECE_SPACE)]
