"""Load the vocabulary of a SentencePiece model file into NumPy arrays."""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from sentencepiece import sentencepiece_model_pb2

from cellwake.llm.kernels import arrays

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each piece (``data`` and ``bounds``, with plain spaces) and its metadata.

    ``searchable`` holds the ids of the normal pieces, sorted by their bytes. Control pieces are
    empty.
    """

    data: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray
    scores: np.ndarray
    searchable: np.ndarray
    is_character: np.ndarray
    byte_pieces: np.ndarray
    is_bpe: bool
    adds_space: bool

    def __len__(self) -> int:
        return len(self.sizes)

    def text(self, piece_id: int) -> str:
        """Return the text of a normal piece."""
        return (
            self.data[self.bounds[piece_id] : self.bounds[piece_id + 1]]
            .tobytes()
            .decode()
        )


def load(path: str | None = None) -> Vocabulary:
    """Load a model file, by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.

    Raises ``ValueError`` unless it is a lossless unigram or BPE model: byte fallback, no
    normalisation, no user-defined pieces, and no piece that crosses a word boundary.
    """
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass a model, or set TOKENIZER_DIR to the folder of {DEFAULT_MODEL}"
        )
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece_model_pb2.ModelProto.FromString(Path(path).read_bytes())
    piece_types = model.SentencePiece
    trainer = model.trainer_spec
    _validate_lossless(model, path)
    surfaces = []
    byte_pieces = np.zeros(256, np.int32)
    for piece_id, piece in enumerate(model.pieces):
        if piece.type == piece_types.BYTE:
            surfaces.append(bytes.fromhex(piece.piece[3:5]))
            byte_pieces[surfaces[-1][0]] = piece_id
        elif piece.type == piece_types.NORMAL:
            surfaces.append(piece.piece.replace(SPACE_MARK, " ").encode())
        else:
            surfaces.append(
                trainer.unk_surface.encode()
                if piece.type == piece_types.UNKNOWN
                else b""
            )
    sizes = np.array([len(surface) for surface in surfaces], np.int32)
    is_normal = np.array([piece.type == piece_types.NORMAL for piece in model.pieces])
    return Vocabulary(
        data=np.frombuffer(b"".join(surfaces), np.uint8),
        bounds=arrays.sizes_to_bounds(sizes).astype(np.int32),
        sizes=sizes,
        scores=np.array([piece.score for piece in model.pieces], np.float32),
        searchable=np.array(
            sorted(np.flatnonzero(is_normal), key=surfaces.__getitem__), np.int32
        ),
        is_character=np.array([len(piece.piece) == 1 for piece in model.pieces])
        & is_normal,
        byte_pieces=byte_pieces,
        is_bpe=trainer.model_type == trainer.BPE,
        adds_space=model.normalizer_spec.add_dummy_prefix,
    )


def _validate_lossless(model: sentencepiece_model_pb2.ModelProto, path: str) -> None:
    piece_types = model.SentencePiece
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    normal_pieces = {
        piece.piece for piece in model.pieces if piece.type == piece_types.NORMAL
    }
    checks = {
        "is neither unigram nor BPE": trainer.model_type
        not in (trainer.UNIGRAM, trainer.BPE),
        "has no byte fallback": not trainer.byte_fallback,
        "normalises text": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "has user-defined or unused pieces": any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in model.pieces
        ),
        "has pieces that join words": any(
            SPACE_MARK in p.lstrip(SPACE_MARK) for p in normal_pieces
        ),
        "has pieces with unknown characters": not set("".join(normal_pieces))
        <= normal_pieces,
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"the model {path} {' and '.join(errors)}")
