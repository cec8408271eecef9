"""Encode text to token ids and decode it with a byte-level BPE vocabulary in the `tokenizers` file format.

`tokenizers` is used only for normalisation and pre-tokenisation, so the Unicode tables exactly match those of other
users of the vocabulary. Merges are computed by the backtracking encoder, and decoding is an offset table lookup.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from farelake.llm.backtracking import BacktrackingEncoder
from farelake.llm.tasks import Columns, columns_of, map_slices, to_utf8_bytes

# Token ids are packed into one binary value per text, using the same layout as a training file.
ID_TYPE = np.dtype("<u4")

# Byte-level vocabularies map these bytes to themselves, and all others to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
_SYMBOL_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}

# With an end-of-word suffix, a word's last byte becomes a distinct symbol whose code point is shifted by this offset.
_WORD_END_SHIFT = 0x200

# Each worker caches the ids of this many short words, in both raw and normalised form (about 100 MB in total).
_WORD_CACHE_SIZE = 400_000
_MAX_CACHED_WORD_LENGTH = 64


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_count(ids_column: str = "ids") -> Column:
    return (F.length(ids_column) / ID_TYPE.itemsize).cast("long")


def encode_texts(
    docs: DataFrame,
    path: str,
    *,
    keep: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Return the `keep` columns and each text's `ids`, packed as `ID_TYPE`, with no extra tokens, padding or truncation.

    If `decode` is set, the ids are also decoded into a `decoded` column in the same pass. Special tokens that occur
    in a text get their own ids. Null and empty texts produce no ids, and malformed bytes are treated as U+FFFD. All
    rows are preserved, including duplicates, and other columns are ignored. Time and memory are linear in the text
    length, even if the text is a single word. No shuffle is required.
    """

    def convert(codec: Codec, text: bytes) -> tuple:
        ids = codec.encode(text)
        return (ids, codec.decode(ids)) if decode else (ids,)

    result_ddl = "ids binary, decoded string" if decode else "ids binary"
    return _convert_column(
        docs, path, keep, to_utf8_bytes(text_column), convert, result_ddl
    )


def decode_ids(
    df: DataFrame,
    path: str,
    *,
    keep: Sequence[str] = ("doc_id",),
    ids_column: str = "ids",
) -> DataFrame:
    """Return the `keep` columns and the `decoded` text of packed ids. Nulls and unknown ids decode to empty strings."""
    ids = F.coalesce(ids_column, F.lit(b""))
    return _convert_column(
        df,
        path,
        keep,
        ids,
        lambda codec, packed: (codec.decode(packed),),
        "decoded string",
    )


class Codec:
    """BPE encoder and decoder built from the contents of a vocabulary file."""

    def __init__(self, definition: str):
        settings = _validate_settings(definition)
        model = settings["model"]
        vocabulary = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        special_tokens = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._encoder = BacktrackingEncoder(
            {token_id: self._symbols(token) for token, token_id in vocabulary.items()},
            [
                (vocabulary[left], vocabulary[right], vocabulary[left + right])
                for left, right in merge_pairs
            ],
        )

        empty_vocab_settings = settings | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(empty_vocab_settings))
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._drops_spaces = [
            word for word, _ in self._split(self._normalise("a \t\n\v\f\rb"))
        ] == ["a", "b"]
        self._stretch_ids, self._word_ids = _BoundedCache(
            self._encode_stretch
        ), _BoundedCache(self._encode_word)
        self._special_ids = {
            token.encode(): struct.pack("<I", token_id)
            for token, token_id in special_tokens.items()
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            b"(%b)" % (b"|".join(map(re.escape, longest_first)) or b"(?!)")
        )

        # Without a decoder, tokens are output as they appear in the vocabulary, separated by spaces.
        self._separator = b"" if settings["decoder"] else b" "
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | special_tokens).items()
        }
        token_bytes = [
            self._piece(id_to_token[i]) if i in id_to_token else b""
            for i in range(max(id_to_token) + 2)
        ]
        self._bytes = np.frombuffer(b"".join(token_bytes), np.uint8)
        self._offsets = np.cumsum([0, *map(len, token_bytes)])

    def encode(self, text: bytes) -> bytes:
        parts = self._specials.split(text)
        parts[1::2] = [
            self._special_ids[special_token] for special_token in parts[1::2]
        ]
        parts[::2] = [self._encode_ordinary(segment) for segment in parts[::2]]
        return b"".join(parts)

    def decode(self, packed: bytes) -> str:
        ids = np.minimum(np.frombuffer(packed, ID_TYPE), len(self._offsets) - 2)
        starts = self._offsets.take(ids)
        lengths = self._offsets.take(ids + 1) - starts
        positions = np.repeat(starts + lengths - lengths.cumsum(), lengths)
        positions += np.arange(len(positions))
        return (
            self._bytes.take(positions)
            .tobytes()
            .removesuffix(self._separator)
            .decode(errors="replace")
        )

    def _encode_ordinary(self, text: bytes) -> bytes:
        """Encode text that contains no special tokens.

        If whitespace is dropped, each whitespace-delimited segment has the same ids in any context and can be cached.
        """
        if self._drops_spaces:
            return b"".join(map(self._stretch_ids.__getitem__, text.split()))
        return self._encode_stretch(text)

    def _encode_stretch(self, text: bytes) -> bytes:
        words = self._split(self._normalise(text.decode(errors="replace")))
        return b"".join([self._word_ids[word] for word, _ in words])

    def _encode_word(self, word: str) -> bytes:
        tokens = self._encoder.encode(self._symbols(word + self._word_end))
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def _symbols(self, token: str) -> str:
        stem = token.removesuffix(self._word_end)
        return (
            stem[:-1] + chr(ord(stem[-1]) + _WORD_END_SHIFT)
            if stem and stem != token
            else token
        )

    def _piece(self, token: str) -> bytes:
        if self._separator or not set(token) <= _SYMBOL_TO_BYTE.keys():
            return token.encode() + self._separator
        return bytes(_SYMBOL_TO_BYTE[symbol] for symbol in token)


class _BoundedCache(dict):
    """Cache that computes values on a miss. Evicts the newest half when full, since frequent words appear early."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, word: str | bytes) -> bytes:
        ids = self._compute(word)
        if len(self) >= _WORD_CACHE_SIZE:
            for _ in range(_WORD_CACHE_SIZE // 2):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


def _validate_settings(definition: str) -> dict:
    settings = json.loads(definition)
    model = settings["model"]
    splitter = settings["pre_tokenizer"] or {}
    options = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if settings["normalizer"] else []),
    )
    unsupported_features = {
        "a model other than BPE": model.get("type") != "BPE",
        "words that are not spelt in bytes": splitter.get("pretokenizers", [splitter])[
            -1
        ].get("type")
        != "ByteLevel",
        "a decoder other than ByteLevel": settings["decoder"]
        and settings["decoder"]["type"] != "ByteLevel",
        "options on added tokens": any(
            token[option] for token in settings["added_tokens"] for option in options
        ),
        **{
            option: model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        },
    }
    if found := [
        feature for feature, present in unsupported_features.items() if present
    ]:
        raise ValueError(
            f"the vocabulary has {', '.join(found)}, which is not supported"
        )
    return settings


@dataclass(frozen=True)
class _BroadcastVocabulary:
    """Broadcast wrapper that lets a worker reuse its codec across tasks and release it when later jobs run."""

    definition: str

    @cached_property
    def codec(self) -> Codec:
        return Codec(self.definition)


def _convert_column(
    df: DataFrame,
    path: str,
    keep: Sequence[str],
    value: Column,
    convert: Callable[[Codec, bytes], tuple],
    ddl: str,
) -> DataFrame:
    """Apply `convert` to the `value` column using a broadcast vocabulary.

    Only the driver needs the vocabulary file, whose size is independent of the data.
    """
    definition = Path(path).read_text("utf-8")
    _validate_settings(definition)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        _BroadcastVocabulary(definition)
    )
    result_schema = StructType.fromDDL(ddl)
    passthrough_columns = [
        column for column in keep if column.lower() not in result_schema.names
    ]

    def convert_batches(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices:
            codec, (*passthrough_arrays, values) = (
                broadcast_vocab.value.codec,
                batch.columns,
            )
            yield [
                *passthrough_arrays,
                *columns_of(convert(codec, item) for item in values.to_pylist()),
            ]

    schema = StructType([*df.select(*passthrough_columns).schema, *result_schema])
    return map_slices(
        df.select(*passthrough_columns, value.alias(result_schema.names[0])),
        convert_batches,
        schema,
    )
