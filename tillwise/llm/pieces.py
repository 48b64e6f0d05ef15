"""Encode text to SentencePiece token ids and decode ids back to text."""

import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tillwise.errors import ConfigurationError
from tillwise.llm.columns import with_struct_fields
from tillwise.llm.viterbi import Segmenter, Vocabulary
from tillwise.llm.words import iter_text_slices

DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece represents a space with this character.
SPACE = "▁"
# Each distinct word is encoded once per slice, so larger slices reduce repeated work.
SLICE_BYTES = 8 << 20


def read_model(path: str | Path | None = None) -> bytes:
    """Read and validate a unigram or BPE model file. Defaults to the one in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError("name a SentencePiece model or set TOKENIZER_DIR")
        path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model_bytes = Path(path).read_bytes()
    model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
    trainer_spec = model.trainer_spec
    if trainer_spec.model_type not in (trainer_spec.UNIGRAM, trainer_spec.BPE):
        raise ConfigurationError(f"{path} is neither a unigram nor a BPE model")
    if trainer_spec.treat_whitespace_as_suffix:
        raise ConfigurationError(
            f"{path} ends its pieces with spaces, which is not supported"
        )
    if any(piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in model.pieces):
        raise ConfigurationError(
            f"the user-defined or unused pieces of {path} are not supported"
        )
    return model_bytes


def encode(docs_df: DataFrame, model: bytes, verify: bool = False) -> DataFrame:
    """Tokenize each ``text`` in full, adding its SentencePiece ``ids`` and ``n_tokens``.

    With ``verify``, also add ``round_trip``, which is true if the ids decode to the original text.
    It is false if the model normalizes or lacks a character in the text, or if the text contains
    U+2581, the SentencePiece space marker.

    Null and empty texts produce no ids, and special token names are treated as plain text. Rows are
    encoded independently without a shuffle, so document ids, duplicates and order have no effect.
    """
    # Workers reuse broadcast values across tasks, which also preserves the codec's cache.
    broadcast_state = docs_df.sparkSession.sparkContext.broadcast({"model": model})

    @F.arrow_udf(
        "ids array<int>, n_tokens long" + (", round_trip boolean" if verify else "")
    )
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = broadcast_state.value.setdefault(
            "codec", Codec(broadcast_state.value["model"])
        )
        for texts in iter_text_slices(batches, SLICE_BYTES):
            ids = codec.encode(texts)
            fields = {"ids": ids, "n_tokens": ids.value_lengths().cast(pa.int64())}
            if verify:
                fields["round_trip"] = pc.equal(codec.decode(ids), texts.fill_null(""))
            yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return with_struct_fields(docs_df, encode_udf("text"))


def decode(df: DataFrame, model: bytes) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column.

    Null and empty lists decode to an empty string, and control ids are dropped. Null and
    out-of-vocabulary ids map to the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Codec(model).decode, batches)

    return df.withColumn("text", decode_udf("ids"))


class Codec:
    """SentencePiece encoder and decoder for Arrow arrays, instantiated inside a task."""

    def __init__(self, model: bytes):
        self._model = sentencepiece_model_pb2.ModelProto.FromString(model)
        self._normalizer = SentencePieceProcessor(model_proto=model)
        self._unknown_id = self._normalizer.unk_id()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = [
            self._normalizer.normalize(text or "").encode()
            for text in texts.to_pylist()
        ]
        words, text_offsets = self._words(normalized)
        dict_encoded = words.dictionary_encode()
        encoded_words = map(
            self._segmenter.encode_word, dict_encoded.dictionary.to_pylist()
        )
        data, offsets = _get_data_and_offsets(
            pa.array(encoded_words, pa.large_binary()).take(dict_encoded.indices)
        )
        ids = np.frombuffer(data, np.int32)
        text_offsets = offsets[text_offsets] // 4
        if not self._vocabulary.byte_ids:
            ids, text_offsets = self._with_unknown_runs_merged(ids, text_offsets)
        return pa.ListArray.from_arrays(text_offsets.astype(np.int32), ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id
        )
        data, offsets = _get_data_and_offsets(self._surfaces.take(valid_ids))
        end_offsets = offsets[
            np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ].tolist()
        prefix = " " if self._model.normalizer_spec.add_dummy_prefix else ""
        texts = (
            str(data[start:end], "utf-8", "replace")
            for start, end in pairwise([0, *end_offsets])
        )
        return pa.array([text.removeprefix(prefix) for text in texts], pa.string())

    @cached_property
    def _vocabulary(self) -> Vocabulary:
        pieces = list(enumerate(self._model.pieces))
        normal_pieces = [
            (piece_id, piece)
            for piece_id, piece in pieces
            if piece.type == piece.NORMAL
        ]
        byte_pieces = sorted(
            (piece.piece, piece_id)
            for piece_id, piece in pieces
            if piece.type == piece.BYTE
        )
        return Vocabulary(
            ids={piece.piece: piece_id for piece_id, piece in normal_pieces},
            scores={piece.piece: piece.score for _, piece in normal_pieces},
            byte_ids=tuple(piece_id for _, piece_id in byte_pieces),
            unknown_id=self._unknown_id,
            is_bpe=self._model.trainer_spec.model_type == self._model.trainer_spec.BPE,
        )

    @cached_property
    def _segmenter(self) -> Segmenter:
        return Segmenter(self._vocabulary)

    @cached_property
    def _has_pieces_across_words(self) -> bool:
        return any(map(re.compile(f"[^{SPACE}]{SPACE}").search, self._vocabulary.ids))

    @cached_property
    def _surfaces(self) -> pa.Array:
        def decode_piece(piece) -> bytes:
            if piece.type == piece.BYTE:
                return bytes([int(piece.piece.strip("<>"), 16)])
            if piece.type == piece.UNKNOWN:
                return self._model.trainer_spec.unk_surface.encode()
            return (
                b""
                if piece.type == piece.CONTROL
                else piece.piece.replace(SPACE, " ").encode()
            )

        return pa.array(map(decode_piece, self._model.pieces), pa.large_binary())

    def _words(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words, and return them with the index of each text's first word.

        Splits occur before each run of spaces, a boundary that every segmentation shares.
        """
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._has_pieces_across_words:
            byte_values, (first, second, third) = (
                np.frombuffer(data, np.uint8),
                SPACE.encode(),
            )
            spaces = np.flatnonzero(byte_values == first)
            spaces = spaces[
                (byte_values[spaces + 1] == second) & (byte_values[spaces + 2] == third)
            ]
            is_boundary[spaces] = True
            is_boundary[spaces + len(SPACE.encode())] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
        return words, word_offsets.searchsorted(text_offsets)

    def _with_unknown_runs_merged(
        self, ids: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_unknown = ids == self._unknown_id
        repeat_indices = np.setdiff1d(
            np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, text_offsets
        )
        return np.delete(
            ids, repeat_indices
        ), text_offsets - repeat_indices.searchsorted(text_offsets)


def _get_data_and_offsets(values: pa.LargeBinaryArray) -> tuple[memoryview, np.ndarray]:
    """Return the data buffer and value offsets of a newly built (unsliced) array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1)
    return memoryview(data or b"")[: offsets[-1]], offsets
