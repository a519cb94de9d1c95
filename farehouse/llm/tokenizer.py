"""Encoding and decoding with a byte-level BPE vocabulary in the ``tokenizer.json`` format."""

import json
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from farehouse.llm.arrays import (
    get_offsets_and_bytes,
    to_list_array,
    to_object_array,
    counts_to_offsets,
    to_struct_array,
)
from farehouse.llm.merges import Merges
from farehouse.llm.pretokens import ADDED_TOKEN_MARKER, PreTokenizer
from farehouse.llm.runtime import arrow_function, map_text_batches

# Bytes that map to their own code point in the vocabulary. All others map to code points starting at 256.
PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)


class Tokenizer:
    """A BPE vocabulary and its merge rules. Serialized with each task, so executors do not need the file."""

    def __init__(self, description: dict):
        model = description["model"]
        added_tokens = description["added_tokens"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("only plain BPE models are supported")
        self._splitter = PreTokenizer(
            description["normalizer"], description["pre_tokenizer"], added_tokens
        )
        self._added_words = pa.array(
            [ADDED_TOKEN_MARKER + token["content"].encode() for token in added_tokens],
            pa.binary(),
        )
        self._added_ids = np.array([token["id"] for token in added_tokens], np.int64)

        vocab, alphabet = model["vocab"], _byte_alphabet()
        id_to_token = {token_id: token for token, token_id in vocab.items()} | {
            token["id"]: token["content"] for token in added_tokens
        }
        self._inner_symbols = np.array([vocab[char] for char in alphabet])
        self._last_symbols = np.array(
            [vocab[char + (model["end_of_word_suffix"] or "")] for char in alphabet]
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = Merges(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            max(id_to_token) + 1,
        )
        self._spellings, self._separator = _spellings(
            id_to_token, description["decoder"]
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "Tokenizer":
        return cls(json.loads(Path(path).read_text("utf-8")))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text yields an empty array.

        Special tokens are not added, but any that appear literally in the text are mapped to their ids.
        """
        return map_text_batches(self._encode, "array<int>", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens. A null array yields an empty string.

        Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD. If no decoder is configured,
        the token strings are joined with spaces.
        """
        return arrow_function(self._decode, "string")(ids)

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Encode and decode the text, returning a struct of ``ids`` and ``decoded``.

        Use this when both are needed: selecting ``decode(ids)`` alongside ``ids`` makes Spark encode twice. With
        ``packed``, ids are returned as little-endian 32-bit integers, the format used in training files.
        """

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            return to_struct_array(
                ids=_to_binary_array(ids) if packed else ids, decoded=self._decode(ids)
            )

        return map_text_batches(
            encode_and_decode,
            f"ids {'binary' if packed else 'array<int>'}, decoded string",
            text,
        )

    def _decode(self, ids: pa.Array) -> pa.Array:
        offsets, flat_ids = _flatten_ids(ids)
        token_bytes = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings)))
        )
        valid_offsets = counts_to_offsets(to_object_array(token_bytes.is_valid()))
        joined = pc.binary_join(
            to_list_array(valid_offsets[offsets], token_bytes.drop_null()),
            self._separator,
        )
        return pa.array(
            [
                text.decode(errors="replace").encode()
                for text in to_object_array(joined)
            ],
            pa.string(),
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        """Encode a batch of texts, running BPE only once per distinct word."""
        pretokenized = [
            pa.array(self._splitter.split(text), pa.binary())
            for text in to_object_array(texts)
        ]
        words = pa.concat_arrays(pretokenized).dictionary_encode()
        offsets, tokens = self._merges.encode(*self._symbols(words.dictionary))
        ids_per_word = to_list_array(offsets, tokens.astype(np.int32)).take(
            words.indices
        )
        return to_list_array(
            ids_per_word.offsets.to_numpy()[
                counts_to_offsets([len(text_words) for text_words in pretokenized])
            ],
            ids_per_word.values,
        )

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return word offsets and one initial symbol per byte. An added token is a single symbol, never merged."""
        added_indices = pc.index_in(words, self._added_words)
        offsets, data = get_offsets_and_bytes(
            pc.if_else(added_indices.is_valid(), ADDED_TOKEN_MARKER, words)
        )
        symbols = self._inner_symbols[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._last_symbols[data[last_indices]]
        symbols[last_indices[to_object_array(added_indices.is_valid())]] = (
            self._added_ids[added_indices.drop_null().to_numpy()]
        )
        return offsets, symbols


def _flatten_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return (
        counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
        ids.flatten().fill_null(-1).to_numpy(),
    )


def _to_binary_array(ids: pa.Array) -> pa.Array:
    offsets, flat_ids = _flatten_ids(ids)
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(flat_ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)


def _byte_alphabet() -> list[str]:
    extra_code_points = count(256)
    return [
        chr(byte if byte in PRINTABLE_BYTES else next(extra_code_points))
        for byte in range(256)
    ]


def _spellings(
    id_to_token: dict[int, str], decoder: dict | None
) -> tuple[pa.Array, bytes]:
    """Return the decoded bytes for each token id and the separator used to join tokens."""
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"unsupported decoder: {decoder}")
    char_to_byte = (
        {char: byte for byte, char in enumerate(_byte_alphabet())} if decoder else {}
    )
    id_to_bytes = {
        token_id: (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token_id, token in id_to_token.items()
    }
    return pa.array(map(id_to_bytes.get, range(max(id_to_token) + 1)), pa.binary()), (
        b"" if decoder else b" "
    )
