"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import codecs
import json
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from pathlib import Path
from string import ascii_letters, punctuation
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from launchcast.llm.batches import (
    Shared,
    to_binary_array,
    byte_lookup_table,
    iter_chunks,
    flatten_bytes,
)
from launchcast.llm.corpus import text_or_empty

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

MAX_CACHED_PIECES = 400_000
MAX_CACHED_PIECE_BYTES = 32

# Enough words to exceed 256 bytes. The library caches shorter inputs, which would cost a worker 50 MB per task.
WORDS_PER_CALL = 86

# Bytes that can only start a non-whitespace character: printable ASCII, and UTF-8 lead bytes unused by whitespace.
_PRINTABLE = range(0x21, 0x7F)
_NON_SPACE_LEAD_BYTES = (*_PRINTABLE, *range(0xC3, 0xE1), *range(0xE4, 0xF5))

# A byte-level model maps visible Latin-1 bytes to themselves and all other bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)
_LATIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏ]+\z"

# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"
_SPELLED_SEPARATOR = _BYTE_TO_UNICODE[0xFF]


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file and the end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, end_id: int, path: str | None = None) -> Self:
        """Load a tokenizer file, defaulting to ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``.

        Executors do not need a copy of the file.
        """
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise FileNotFoundError(
                f"Give a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER_FILE}."
            )
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
            ).read_text("utf-8"),
            end_id,
        )

    def size(self) -> int:
        """Return the largest token id plus one."""
        return (
            max(self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values())
            + 1
        )

    def narrow_type(self) -> np.dtype:
        """Return the smallest dtype that can hold every token id."""
        return np.min_scalar_type(self.size() - 1)


def tokenize(
    docs: DataFrame, vocabulary: Vocabulary, id_type: np.dtype = ID_TYPE
) -> DataFrame:
    """Tokenize each document and return its ``doc_id``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column holding the token ids, without special tokens, followed by the end-of-document id.
    """
    shared_vocabulary = Shared(docs.sparkSession, vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in iter_chunks(batches, "text"):
            encoder = encoder or CachingEncoder(shared_vocabulary.value, id_type)
            ids, offsets = encoder.encode(chunk["text"])
            columns = {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
            yield pa.record_batch(columns)

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        encode_batches, "doc_id bigint, n_tokens bigint, ids binary"
    )


def widen_ids(df: DataFrame, id_type: np.dtype) -> DataFrame:
    """Upcast the ``ids`` column from ``id_type``, used for storage and shuffles, to ``ID_TYPE``."""

    def widen_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "ids"):
            data, offsets = flatten_bytes(chunk["ids"])
            ids = to_binary_array(
                data.view(id_type).astype(ID_TYPE), offsets // id_type.itemsize
            )
            yield chunk.set_column(chunk.schema.get_field_index("ids"), "ids", ids)

    return df if id_type == ID_TYPE else df.mapInArrow(widen_batches, df.schema)


class CachingEncoder:
    """An encoder that produces the same ids as ``tokenizers`` several times faster by encoding each distinct word once.

    A byte-level tokenizer never merges across word boundaries, so text can be split there and each piece encoded
    independently. Pieces that are clearly a single word are passed directly to the underlying model in batches. For any
    other tokenizer type, each text is encoded as one piece.
    """

    def __init__(self, vocabulary: Vocabulary, id_type: np.dtype = ID_TYPE) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._end_id = vocabulary.end_id
        self._id_type = id_type
        self._cache: dict[bytes, bytes] = {}

        config = json.loads(vocabulary.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self._by_word = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            and all(re.fullmatch(r"<\S+", token["content"]) for token in added_tokens)
        )
        self._joins_words = self._by_word and _separator_isolates_words(config["model"])
        added_token_bytes = set(
            "".join(token["content"] for token in added_tokens).encode()
        )
        self._letters = byte_lookup_table(ascii_letters.encode())
        self._marks = byte_lookup_table(set(punctuation.encode()) - added_token_bytes)
        self._ends_word = byte_lookup_table(_PRINTABLE)
        self._starts_word = byte_lookup_table(set(_NON_SPACE_LEAD_BYTES) - {ord("<")})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a chunk of texts, returning the concatenated token ids and the offsets that delimit each text."""
        data, text_offsets = flatten_bytes(texts)
        split_points = self._cuts(data, text_offsets)
        pieces = to_binary_array(data, split_points).dictionary_encode()
        ids, piece_offsets = flatten_bytes(
            self._encode_distinct(pieces.dictionary).take(pieces.indices)
        )
        offsets = (
            piece_offsets[np.searchsorted(split_points, text_offsets)]
            // self._id_type.itemsize
        )
        return np.insert(
            ids.view(self._id_type), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_split_point = np.zeros(len(data) + 1, bool)
        if self._by_word:
            whitespace_idx = (
                np.flatnonzero((data[1:-1] == ord(" ")) | (data[1:-1] == ord("\n"))) + 1
            )
            is_space = data[whitespace_idx] == ord(" ")
            follows_word = self._ends_word[data[whitespace_idx - 1]]
            precedes_word = self._starts_word[data[whitespace_idx + 1]]
            is_split_point[whitespace_idx] = follows_word | (is_space & precedes_word)
            is_split_point[
                whitespace_idx[follows_word & precedes_word & ~is_space] + 1
            ] = True
            punctuation_idx = np.flatnonzero(self._marks.take(data[1:])) + 1
            is_split_point[punctuation_idx] = self._letters[data[punctuation_idx - 1]]
        is_split_point[text_offsets] = True
        return np.flatnonzero(is_split_point)

    def _encode_distinct(self, pieces: pa.Array) -> pa.Array:
        keys = pieces.to_numpy(False)
        cached = pa.array(list(map(self._cache.get, keys.tolist())), pa.binary())
        miss_idx = np.flatnonzero(cached.is_null().to_numpy(False))
        is_word = pc.match_substring_regex(
            pieces.take(miss_idx).cast(pa.string()), _LATIN_WORD_PATTERN
        ).to_numpy(False)
        is_word &= self._joins_words
        word_idx = miss_idx[is_word]
        non_word_idx = miss_idx[~is_word]
        encoded_non_words = pa.array(
            list(map(self._encode_piece, keys[non_word_idx])), pa.binary()
        )
        miss_idx = np.concatenate([word_idx, non_word_idx])
        encoded = pa.concat_arrays(
            [self._encode_words(keys[word_idx]), encoded_non_words]
        )

        is_short = (
            pc.binary_length(pieces).to_numpy()[miss_idx] <= MAX_CACHED_PIECE_BYTES
        )
        to_cache = np.flatnonzero(is_short)[: MAX_CACHED_PIECES - len(self._cache)]
        self._cache.update(
            zip(
                keys[miss_idx[to_cache]],
                encoded.take(to_cache).to_numpy(False),
                strict=True,
            )
        )
        result_idx = np.arange(len(keys))
        result_idx[miss_idx] = len(keys) + np.arange(len(miss_idx))
        return pa.concat_arrays([cached, encoded]).take(result_idx)

    def _encode_words(self, words: np.ndarray) -> pa.Array:
        joined = (
            _SEPARATOR.join((*batch, b"")) for batch in batched(words, WORDS_PER_CALL)
        )
        model_inputs = (
            codecs.charmap_decode(batch, None, _BYTE_TO_UNICODE)[0] for batch in joined
        )
        ids = np.array(
            [
                token.id
                for batch in model_inputs
                for token in self._model.tokenize(batch)
            ],
            self._id_type,
        )
        separator_idx = np.flatnonzero(
            ids == self._model.token_to_id(_SPELLED_SEPARATOR)
        )
        return to_binary_array(
            np.delete(ids, separator_idx),
            np.append(0, separator_idx - np.arange(len(separator_idx))),
        )

    def _encode_piece(self, piece: bytes) -> bytes:
        ids = self._tokenizer.encode_batch_fast(
            [piece.decode()], add_special_tokens=False
        )[0].ids
        return array(self._id_type.char, ids).tobytes()


def _separator_isolates_words(model: dict) -> bool:
    """Return whether the model encodes separator-joined words exactly as it would encode each word alone.

    This requires a BPE model with no per-word options and no merge that includes the separator.
    """
    per_word_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    if "merges" not in model or any(map(model.get, per_word_options)):
        return False
    return [token for token in model["vocab"] if _SPELLED_SEPARATOR in token] == [
        _SPELLED_SEPARATOR
    ]
