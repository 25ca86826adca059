"""Encode and decode text with a byte-pair encoding (BPE) SentencePiece vocabulary.

Text is first split into characters. A priority queue holds every adjacent pair that forms a vocabulary piece, highest
score first with ties broken leftmost; each merge pushes the new adjacent pairs onto the queue. The sentencepiece
library loads the model file and normalizes text, and a sample of every Arrow batch is validated against it.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from sentencepiece import SentencePieceProcessor

from footfall.errors import SettingsError, ReconciliationError
from footfall.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from footfall.llm.tasks import map_slices
from footfall.llm.words import text_or_empty

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE = "▁"

_MAX_CACHED_UNITS = 1 << 18
_MAX_CACHED_UNIT_LENGTH = 32
_TOKEN_IDS_TYPE = pa.list_(pa.int32())

# The byte 0xFE never occurs in valid UTF-8, so decoding uses it as a placeholder for control tokens. Any other
# invalid byte becomes a replacement character.
_CONTROL_MARKER = b"\xfe"
_INVALID_BYTE_REPLACEMENTS = {0xDC00 + byte: "�" for byte in range(0x80, 0x100)} | {
    0xDC00 + _CONTROL_MARKER[0]: None
}


class Tokenizer:
    """Tokenizes DataFrames with the model at `model_path`, which defaults to `DEFAULT_MODEL` in `$TOKENIZER_DIR`.

    The model is read on the driver and serialized with the tasks. Every `check_every`-th row of each batch, starting
    with the first, is validated against the sentencepiece library, and a mismatch fails the job; 1 checks every row.

    Every input row produces one output row, including duplicates and rows with a null id. Null text is treated as
    empty and encodes to no ids, and null ids decode to an empty string. No shuffle is needed.
    """

    def __init__(self, model_path: str | None = None, check_every: int = 100):
        if model_path is None and "TOKENIZER_DIR" not in os.environ:
            raise SettingsError(
                "Name a SentencePiece model file, or set TOKENIZER_DIR."
            )
        self._model = Path(
            model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        self._check_every = check_every

    def encode(
        self, docs: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return `keep_cols` and the token `ids` of each full text, without BOS or EOS tokens."""
        return _map_column(
            docs,
            keep_cols,
            text_or_empty(),
            lambda texts: [self._encode(texts)],
            ids=_TOKEN_IDS_TYPE,
        )

    def decode(
        self, encoded: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return `keep_cols` and the `text` decoded from each row's `ids`."""
        ids = F.col("ids").cast("array<int>")
        return _map_column(
            encoded,
            keep_cols,
            ids,
            lambda id_lists: [self._decode(id_lists)],
            text=pa.string(),
        )

    def round_trip(
        self, docs: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Encode and decode in a single pass, returning `keep_cols`, `ids` and the decoded `text`."""

        def encode_and_decode(texts: pa.Array) -> list:
            ids = self._encode(texts)
            return [ids, self._decode(ids)]

        return _map_column(
            docs,
            keep_cols,
            text_or_empty(),
            encode_and_decode,
            ids=_TOKEN_IDS_TYPE,
            text=pa.string(),
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        vocabulary = _load_vocabulary(self._model)
        ids = vocabulary.encode(texts)
        self._check(texts, ids, vocabulary.library.encode)
        return ids

    def _decode(self, ids: pa.ListArray) -> pa.Array:
        vocabulary = _load_vocabulary(self._model)
        ids = ids.fill_null([])
        texts = vocabulary.decode(ids)
        self._check(
            ids,
            texts,
            lambda row_ids: vocabulary.library.decode(row_ids) if row_ids else "",
        )
        return texts

    def _check(
        self, inputs: pa.Array, outputs: pa.Array, reference_fn: Callable
    ) -> None:
        for row in range(0, len(inputs), self._check_every):
            if outputs[row].as_py() != reference_fn(inputs[row].as_py()):
                raise ReconciliationError(
                    "The sentencepiece library gives another result. Is this a plain BPE model?"
                )


def _map_column(
    df: DataFrame,
    keep_cols: Sequence[str],
    input_col: Column,
    convert: Callable,
    **output_types: pa.DataType,
) -> DataFrame:
    schema = pa.schema(
        [*to_arrow_schema(df.select(*keep_cols).schema), *output_types.items()]
    )
    inputs = df.select(*keep_cols, input_col.alias("_given"))
    return map_slices(
        inputs,
        lambda batch: [*batch.columns[:-1], *convert(batch["_given"])],
        schema,
        sized_by="_given",
    )


@lru_cache(maxsize=1)
def _load_vocabulary(model: bytes) -> _Vocabulary:
    """Load the vocabulary once per worker process, so that its merge cache is reused across tasks."""
    return _Vocabulary(model)


class _Vocabulary:
    def __init__(self, model: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        self._ids, self._byte_ids, surfaces = {}, {}, []
        for piece_id, piece in enumerate(pieces):
            if processor.is_byte(piece_id):
                self._byte_ids[int(piece[3:5], 16)] = piece_id
                surfaces.append(
                    bytes.fromhex(piece[3:5]).replace(_CONTROL_MARKER, b"\xff")
                )
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(
                    processor.decode([piece_id]).encode() or _CONTROL_MARKER
                )
            else:
                self._ids[piece] = piece_id
                surfaces.append(piece.replace(SPACE, " ").encode())
        if len(self._byte_ids) < 256:
            raise SettingsError("Only vocabularies with byte fallback are supported.")
        self._costs = {
            piece: -processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._surfaces = pa.array(surfaces, pa.binary())
        self._is_control = np.array(
            [surface == _CONTROL_MARKER for surface in surfaces]
        )
        adds_dummy_prefix = processor.normalize("a").startswith(SPACE)
        self._has_added_space = np.array(
            [adds_dummy_prefix and piece.startswith(SPACE) for piece in pieces]
        )
        self._merged = lru_cache(_MAX_CACHED_UNITS)(self._merge)

        bigrams = [
            (ord(left), ord(right))
            for piece in self._ids
            for left, right in zip(piece, piece[1:])
        ]
        code_points, char_indices = np.unique(bigrams, return_inverse=True)
        self._place_of = np.full(0x110000, len(code_points), np.int32)
        self._place_of[code_points] = np.arange(len(code_points))
        self._can_join = np.zeros((len(code_points) + 1,) * 2, bool)
        self._can_join[tuple(char_indices.reshape(-1, 2).T)] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split texts into units at character pairs that occur in no piece, then run BPE once per distinct unit."""
        normalized = [self.library.normalize(text) for text in texts.to_pylist()]
        joined = "".join(normalized)
        text_offsets = lengths_to_offsets([len(text) for text in normalized])
        char_indices = self._place_of[
            np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ]
        is_boundary = np.ones(len(joined) + 1, bool)
        is_boundary[1:-1] = ~self._can_join[char_indices[:-1], char_indices[1:]]
        is_boundary[text_offsets] = True

        data = np.frombuffer(joined.encode() + b"\0", np.uint8)
        unit_offsets = np.flatnonzero(data & 0xC0 != 0x80)[is_boundary].astype(np.int32)
        units = pa.StringArray.from_buffers(
            len(unit_offsets) - 1, pa.py_buffer(unit_offsets), pa.py_buffer(data)
        ).dictionary_encode()
        distinct_units = units.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = [
            (
                self._merged(unit)
                if len(unit) <= _MAX_CACHED_UNIT_LENGTH
                else self._merge(unit)
            )
            for unit in distinct_units
        ]
        sizes = np.fromiter(map(len, packed_ids), np.int64) // 4
        codes = units.indices.to_numpy()
        ids = np.frombuffer(b"".join(packed_ids), np.int32)[
            concat_ranges(lengths_to_offsets(sizes)[codes], sizes[codes])
        ]
        return to_list_array(
            ids,
            np.diff(
                lengths_to_offsets(sizes[codes])[
                    np.searchsorted(np.flatnonzero(is_boundary), text_offsets)
                ]
            ),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().to_numpy()
        row_indices = pc.list_parent_indices(ids).to_numpy()
        non_control = np.flatnonzero(~self._is_control[flat_ids])
        first_positions = non_control[find_run_starts(row_indices[non_control])]
        prefix_spaces = np.zeros(len(ids), np.int64)
        prefix_spaces[row_indices[first_positions]] = self._has_added_space[
            flat_ids[first_positions]
        ]
        joined = pc.binary_join(
            to_list_array(
                self._surfaces.take(flat_ids), pc.list_value_length(ids).to_numpy()
            ),
            b"",
        )
        texts = [
            _decode_utf8(data.replace(b" ", b"", count))
            for data, count in zip(joined.to_pylist(), prefix_spaces)
        ]
        return pa.array(texts, pa.string())

    def _merge(self, unit: str) -> bytes:
        """Run BPE on one unit and return packed ids. Symbols are indexed by start offset; an end of 0 marks removal."""
        size, get_cost = len(unit), self._costs.get
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = [
            (cost, i, i + 1, i + 2)
            for i in range(size - 1)
            if (cost := get_cost(unit[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (cost := get_cost(unit[prev_starts[start] : end])) is not None:
                heappush(heap, (cost, prev_starts[start], start, end))
            if end < size and (cost := get_cost(unit[start : ends[end]])) is not None:
                heappush(heap, (cost, start, end, ends[end]))

        ids, start = array("i"), 0
        while start < size:
            symbol, start = unit[start : ends[start]], ends[start]
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
        return ids.tobytes()


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
