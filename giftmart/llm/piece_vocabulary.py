"""A merge-type SentencePiece vocabulary: its pieces, and where texts can be cut safely."""

from __future__ import annotations

from functools import lru_cache

import sentencepiece

SPACE = "▁"


class PieceVocabulary:
    """Pieces of a model file, with the character pairs that some piece joins.

    Every symbol that merging can build is a piece. Where no piece holds the two
    characters around a position next to each other, no symbol ever spans it: the
    text on either side is encoded as if it stood alone. Such a position is stable.
    """

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        lib = self.library
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.byte_ids: dict[int, int] = {}
        self.surfaces: list[bytes] = []
        self.unknown_id = lib.unk_id()
        for i in range(lib.get_piece_size()):
            piece = lib.id_to_piece(i)
            surface = piece.replace(SPACE, " ").encode()
            if lib.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                surface = bytes([value])
            elif lib.is_unknown(i):
                surface = " ⁇ ".encode()
            elif lib.is_control(i):
                surface = b""
            else:
                self.scores[piece] = lib.get_score(i)
                self.ids[piece] = i
            self.surfaces.append(surface)
        self.joined = {piece[i:i + 2] for piece in self.ids for i in range(len(piece) - 1)}

    def is_stable(self, text: str, at: int) -> bool:
        """Whether no piece can span the position before character ``at`` of ``text``."""
        return text[at - 1:at + 1].replace(" ", SPACE) not in self.joined


@lru_cache(maxsize=2)
def piece_vocabulary(path: str) -> PieceVocabulary:
    """The worker's vocabulary for a model file, kept between tasks."""
    return PieceVocabulary(path)
