"""SentencePiece encoding and decoding as column functions, with the same ids as the ``sentencepiece`` package.

Each task splits a few megabytes of text into words, segments each distinct word once (see ``viterbi``) and gathers
the results. No shuffle is needed, and the model is serialized with the task.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, size

from fxloom.llm.arrays import Ragged, apply_in_slices, code_points, to_struct_array
from fxloom.llm.piece_model import SPACE_MARKER, PieceType, Piece, PieceModel
from fxloom.llm.viterbi import NO_PIECE, Lattice

# The first code points that need two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)
_SPACES = re.compile(" +")
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def _piece_to_bytes(piece: Piece, model: PieceModel) -> bytes:
    if piece.kind == PieceType.BYTE:
        return bytes([int(piece.text[1:-1], 16)])
    text_by_type = {
        PieceType.NORMAL: piece.text.replace(SPACE_MARKER, " "),
        PieceType.UNKNOWN: model.unknown_surface,
    }
    return text_by_type.get(piece.kind, "").encode()


class PieceTokenizer:
    def __init__(self, model: PieceModel) -> None:
        self._dummy_prefix = model.dummy_prefix
        self._squeeze_spaces = model.squeeze_spaces
        self._normalizer = model.normalizer
        self._lattice = Lattice(model)
        surfaces = [_piece_to_bytes(piece, model) for piece in model.pieces]
        self._surfaces = Ragged.from_binary(pa.array(surfaces, pa.binary()))
        self._opens_word = np.array(
            [piece.text.startswith(SPACE_MARKER) for piece in model.pieces]
        )
        byte_ids = {
            surfaces[i]: i
            for i, piece in enumerate(model.pieces)
            if piece.kind == PieceType.BYTE
        }
        self._byte_ids = np.array(
            [piece_id for _, piece_id in sorted(byte_ids.items())], np.int32
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids. Null stays null, and an empty string yields an empty array.

        Special tokens such as ``<s>`` are treated as plain text. Out-of-vocabulary characters fall back to UTF-8
        bytes if the model has byte pieces. Otherwise each run of them becomes a single unknown piece.
        """
        return apply_in_slices(self._encode, make_valid_utf8(text), "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. Null stays null, and control pieces are skipped.

        Null and out-of-range ids decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD.
        """
        return apply_in_slices(self._decode, ids, "string")

    def encode_checked(self, text: Column | str) -> Column:
        """Return a struct of the token ``ids`` and whether decoding them restores the text (``round_trip``).

        The round trip fails if normalization changes the text or the text contains U+2581, the model's space marker.
        """

        def encode_and_verify(texts: pa.Array) -> pa.StructArray:
            ids = self._encode(texts)
            return to_struct_array(
                ids=ids, round_trip=pc.equal(self._decode(ids), texts).fill_null(True)
            )

        return apply_in_slices(
            encode_and_verify,
            make_valid_utf8(text),
            "struct<ids: array<int>, round_trip: boolean>",
        )

    def _normalize(self, texts: list[str]) -> list[str]:
        if self._normalizer is not None:
            return sentencepiece.SentencePieceProcessor(
                model_proto=self._normalizer
            ).normalize(texts)
        if self._squeeze_spaces:
            texts = [
                _SPACES.sub(" ", text).lstrip(" ").rstrip(f" {SPACE_MARKER}")
                for text in texts
            ]
        prefix = SPACE_MARKER if self._dummy_prefix else ""
        return [text and prefix + text.replace(" ", SPACE_MARKER) for text in texts]

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        characters = code_points(self._normalize(texts.fill_null("").to_pylist()))
        words, text_offsets = characters.cut(
            self._lattice.word_starts(characters.values)
        )
        unique_words, inverse_indices = words.distinct_rows()
        path = self._lattice.segment(unique_words)
        is_piece_end = path != NO_PIECE
        pieces = Ragged(path, unique_words.offsets).keep(is_piece_end)
        if len(self._byte_ids):
            ids = (
                self._unknown_as_bytes(pieces, unique_words.values[is_piece_end])
                .take(inverse_indices)
                .joined(text_offsets)
            )
        else:
            ids = pieces.take(inverse_indices).joined(text_offsets)
            ids = ids.keep(ids.changes() | (ids.values != self._lattice.unknown))
        return ids.to_arrow(texts.is_null())

    def _unknown_as_bytes(self, pieces: Ragged, last_characters: np.ndarray) -> Ragged:
        is_unknown = pieces.values == self._lattice.unknown
        id_counts = np.where(
            is_unknown,
            1 + np.searchsorted(_UTF8_LENGTH_BOUNDARIES, last_characters, side="right"),
            1,
        )
        utf8_bytes = last_characters[is_unknown].tobytes().decode("utf-32-le").encode()
        ids = np.repeat(pieces.values, id_counts)
        ids[np.repeat(is_unknown, id_counts)] = self._byte_ids[
            np.frombuffer(utf8_bytes, np.uint8)
        ]
        return Ragged.of_lengths(ids, pieces.sums(id_counts))

    def _decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        flat_ids = id_lists.flatten().fill_null(NO_PIECE).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._lattice.unknown,
        )
        ids = Ragged.of_lengths(
            flat_ids, id_lists.value_lengths().fill_null(0).to_numpy()
        )
        ids = ids.keep((self._surfaces.lengths > 0)[flat_ids])
        text_bytes = self._surfaces.take(ids.values).joined(ids.offsets)
        texts = [
            self._as_text(data.tobytes(), row_ids)
            for data, row_ids in zip(text_bytes, ids)
        ]
        return pa.array(texts, pa.string(), mask=id_lists.is_null().to_numpy(False))

    def _as_text(self, data: bytes, ids: np.ndarray) -> str:
        """Strip the leading space added by normalization and decode the rest as UTF-8."""
        prefix_length = 0
        for piece_id in ids if self._dummy_prefix or self._squeeze_spaces else ():
            prefix_length += int(self._opens_word[piece_id])
            is_space = (
                self._opens_word[piece_id] and self._lattice.lengths[piece_id] == 1
            )
            if not (is_space and self._squeeze_spaces):
                break
        try:
            return data[prefix_length:].decode()
        except UnicodeDecodeError:
            return _ESCAPED_BYTE.sub(
                "�", data[prefix_length:].decode(errors="surrogateescape")
            )


def tokenize(
    docs: DataFrame,
    tokenizer: PieceTokenizer,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id with its ``ids``, ``n_tokens`` and ``round_trip``. Null text is treated as empty."""
    encoded = docs.select(
        id_column,
        tokenizer.encode_checked(coalesce(text_column, lit(""))).alias("encoded"),
    )
    n_tokens = size("encoded.ids").cast("bigint").alias("n_tokens")
    return encoded.select(id_column, "encoded.ids", n_tokens, "encoded.round_trip")
