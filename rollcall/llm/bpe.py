"""Byte-level byte-pair encoding (BPE) and decoding with a given table of merge ranks."""

import base64
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from rollcall.llm.batches import map_values, quoted_col, lengths_to_offsets, utf8_bytes
from rollcall.llm.merge_trees import BpeMerger

# Pre-tokenization pattern of the public 50k vocabularies. Each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Limit the vocabulary size because it is sent to every task.
MAX_VOCABULARY_BYTES = 64 * 2**20

# Each task caches token ids by piece and clears the cache once the pieces exceed this many characters in total.
_MAX_CACHED_CHARS = 5_000_000


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which also serve as token ids, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if sum(map(len, self.ranks)) > MAX_VOCABULARY_BYTES:
            raise ValueError(f"The vocabulary has over {MAX_VOCABULARY_BYTES} bytes")

    @classmethod
    def load(
        cls,
        name: str = MULTILINGUAL_RANKS,
        directory: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ):
        """Load a file with one base64 token and its rank per line. ``directory`` defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], name)
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line.strip())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def encode_texts(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode each text in full and return the ``keep`` columns plus its token ``ids``.

    Special tokens are not recognized. Ties in rank merge leftmost first, and encoding a piece of ``n`` bytes takes
    ``O(n log n)`` time at any length. Null and empty texts produce empty arrays, and duplicate rows are preserved.
    Other columns are ignored, and empty input produces empty output. No shuffle is required.
    """
    return map_values(
        docs_df,
        utf8_bytes(text_column),
        _Encoder(vocabulary).encode,
        "ids array<int>",
        keep,
    )


def decode_ids(
    df: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids_column: str = "ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's token ids and return the ``keep`` columns plus the ``decoded`` bytes.

    The output is binary because a truncated sequence may end mid-character. Null and empty arrays decode to empty
    bytes; an array containing a null or unknown id decodes to null.
    """
    sequences = coalesce(
        quoted_col(ids_column).try_cast("array<int>"), array().cast("array<int>")
    )
    return map_values(
        df, sequences, _Decoder(vocabulary).decode, "decoded binary", keep
    )


def encode_and_decode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_ids` in one Python worker to verify a lossless round trip."""
    encoder = _Encoder(vocabulary)
    decoder = _Decoder(vocabulary)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        (ids,) = encoder.encode(texts)
        return [ids, *decoder.decode(ids)]

    return map_values(
        docs_df,
        utf8_bytes(text_column),
        round_trip,
        "ids array<int>, decoded binary",
        keep,
    )


class _Encoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self._splitter = regex.compile(vocabulary.pattern)
        self._merger = BpeMerger(vocabulary.ranks)
        self._known: dict[str, bytes] = {}
        self._known_chars = 0

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        if self._known_chars > _MAX_CACHED_CHARS:
            self._known, self._known_chars = {}, 0
        split_texts = [
            self._splitter.findall(text.decode(errors="replace"), concurrent=False)
            for text in texts.to_pylist()
        ]
        uncached_pieces = list(set().union(*split_texts).difference(self._known))
        self._known.update(
            zip(
                uncached_pieces,
                self._merger.encode([piece.encode() for piece in uncached_pieces]),
            )
        )
        self._known_chars += sum(map(len, uncached_pieces))

        id_buffers = [
            b"".join(map(self._known.__getitem__, pieces)) for pieces in split_texts
        ]
        ids = np.frombuffer(b"".join(id_buffers), np.int32)
        return [
            pa.ListArray.from_arrays(
                lengths_to_offsets([len(buf) // ids.itemsize for buf in id_buffers]),
                ids,
            )
        ]


class _Decoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )

    def decode(self, sequences: pa.Array) -> list[pa.Array]:
        ids = sequences.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens))),
            ids,
            None,
        )
        offsets = lengths_to_offsets(pc.list_value_length(sequences).to_numpy())
        return [
            pc.binary_join(
                pa.ListArray.from_arrays(offsets, self._tokens.take(valid_ids)), b""
            )
        ]
