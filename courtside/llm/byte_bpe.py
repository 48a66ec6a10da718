"""Byte-level BPE encoding and decoding with the tokenizers library, over Arrow batches.

A byte-level vocabulary maps every byte to one printable character. Inverting that mapping gives each token's bytes,
and because tokens cover a text's bytes without gaps or overlap, their lengths determine all offsets. A token may
contain only part of a character, so decoding concatenates the bytes before interpreting them as UTF-8.

The library takes microseconds per word, and most words repeat. Each task therefore splits its texts into fragments at
known pre-tokenizer boundaries, caches their ids, and calls the library only for cache misses. Fragments that are plain
words need no pre-tokenization, so they are mapped to characters here and BPE-merged in batches.
"""

import base64
import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer, models, pre_tokenizers

from courtside.llm.batches import (
    to_binary_array,
    to_list_array,
    batch_udf,
    sizes_to_offsets,
    chunks,
    get_byte_buffer,
    with_struct_fields,
)
from courtside.llm.documents import sanitized_text

# Token ids and offsets are stored as packed binaries of this dtype, the format that training data loaders memory-map.
ID_TYPE = np.dtype("<u4")
# The fragment cache is rehashed for every chunk of text, so chunks are larger here than elsewhere.
TEXT_CHUNK_BYTES = 4 << 20

# Bytes that map to their own code point. The rest map to consecutive code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_CHAR = {byte: chr(byte) for byte in _PRINTABLE} | {
    byte: chr(0x100 + n)
    for n, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)))
}
_BYTE_TO_CODE_POINT = np.array(
    [ord(_BYTE_TO_CHAR[byte]) for byte in range(0x100)], "<u2"
)
_CHAR_TO_BYTE = {ord(character): byte for byte, character in _BYTE_TO_CHAR.items()}

_IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(0x100),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(0x100)])
_IS_PUNCTUATION = np.isin(np.arange(0x100), list(b'.,;:!?"()#$%&*'))
_REMEMBERED_BYTES = 6 << 20
_FRAGMENTS_PER_CALL = 64


class Vocabulary(NamedTuple):
    """A tokenizer definition and its token bytes indexed by id. Only a few megabytes, serialized with the job."""

    definition: str
    tokens: pa.Array


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a byte-level tokenizer from a tokenizers `.json` file or a `.tiktoken` rank file.

    Rank files use the standard byte-level pre-tokenizer and have no special tokens. Only the driver reads the file.
    """
    path = Path(path)
    if path.suffix == ".tiktoken":
        lines = map(bytes.split, path.read_bytes().splitlines())
        tokenizer = _build_tokenizer_from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )
    else:
        tokenizer = Tokenizer.from_file(str(path))
    pre_tokenizer = tokenizer.pre_tokenizer
    special_tokens = tokenizer.get_added_tokens_decoder().values()
    is_standard_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    if (
        not is_standard_byte_level
        or tokenizer.normalizer
        or tokenizer.truncation
        or tokenizer.padding
    ):
        raise ValueError(f"{path} is not a byte-level tokenizer that keeps every byte")
    if any(
        token.lstrip or token.rstrip or not re.fullmatch(r"<[\w|/]*>", token.content)
        for token in special_tokens
    ):
        raise ValueError(
            f"{path} has special tokens that are not simply of the form <name>"
        )
    return Vocabulary(tokenizer.to_str(), _get_token_bytes(tokenizer))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    offsets: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each full text, adding `n_tokens` and `ids` (packed little-endian 32-bit integers). Does not shuffle.

    With `offsets`, `token_starts` and `token_ends` hold each token's code point span in the same format. A character
    split across tokens is included in each of their spans. With `round_trip`, the ids are also decoded to
    `decoded_bytes`, as in `decode` but without a second Python process per task. Null texts are treated as empty.
    Input rows are unchanged, except that the added columns overwrite any with the same names.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[dict]:
        encoder = Encoder(vocabulary)
        for texts in chunks(batches, TEXT_CHUNK_BYTES):
            ids, id_offsets = encoder.encode(texts)
            result = {
                "n_tokens": np.diff(id_offsets),
                "ids": to_binary_array(ids, id_offsets),
            }
            if offsets:
                starts, ends = encoder.offsets(texts, ids, id_offsets)
                result |= {
                    "token_starts": to_binary_array(starts, id_offsets),
                    "token_ends": to_binary_array(ends, id_offsets),
                }
            if round_trip:
                result["decoded_bytes"] = _ids_to_bytes(
                    vocabulary.tokens, ids, id_offsets
                )
            yield result

    binary_columns = [
        "ids",
        *["token_starts", "token_ends"] * offsets,
        *["decoded_bytes"] * round_trip,
    ]
    schema = ", ".join(
        ["n_tokens bigint", *(f"{name} binary" for name in binary_columns)]
    )
    return with_struct_fields(docs, batch_udf(encode_batches, schema)(sanitized_text()))


def decode(df: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids") -> DataFrame:
    """Decode the token ids in `ids_column`, adding `decoded_bytes` (the exact token bytes) and `decoded_text`.

    If the ids start or end mid-character, as a piece of a document can, the text contains U+FFFD, but concatenating
    the bytes of adjacent pieces still restores the original. Null ids are treated as empty. An out-of-vocabulary id
    raises an error.
    """
    tokens = vocabulary.tokens

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[dict]:
        for packed_ids in chunks(batches):
            data, byte_offsets = get_byte_buffer(packed_ids)
            yield {
                "decoded_bytes": _ids_to_bytes(
                    tokens, data.view(ID_TYPE), byte_offsets // ID_TYPE.itemsize
                )
            }

    decoded = with_struct_fields(
        df,
        batch_udf(decode_batches, "decoded_bytes binary")(
            F.coalesce(ids_column, F.lit(b""))
        ),
    )
    return decoded.withColumn(
        "decoded_text", F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    )


class Encoder:
    """A per-task tokenizer with a bounded cache of encoded fragments."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._merger = Tokenizer(self._tokenizer.model)
        self._tokens = vocabulary.tokens.cast(pa.binary())
        data, token_offsets = get_byte_buffer(self._tokens)
        self._token_sizes = np.diff(token_offsets)
        # A byte that appears in no multi-byte token is never merged, so it is a safe word separator.
        self._separator = np.flatnonzero(np.bincount(data) == 1)[-1]
        self._fragments = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids with per-text offsets."""
        data, text_offsets = get_byte_buffer(texts)
        fragment_offsets = _find_fragment_offsets(data, text_offsets)
        fragments = to_binary_array(data, fragment_offsets).dictionary_encode()
        ids = self._ids_of(fragments.dictionary).take(fragments.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(fragment_offsets, text_offsets)
        ].astype(np.int64)

    def offsets(
        self, texts: pa.Array, ids: np.ndarray, id_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end offsets within its text, in code points."""
        data, text_offsets = get_byte_buffer(texts)
        char_offsets = np.cumulative_sum(
            (data & 0xC0) != 0x80, dtype=ID_TYPE, include_initial=True
        )
        token_offsets = sizes_to_offsets(self._token_sizes[ids])
        text_starts = np.repeat(char_offsets[text_offsets[:-1]], np.diff(id_offsets))
        return (
            char_offsets[1:][token_offsets[:-1]] - 1 - text_starts,
            char_offsets[token_offsets[1:]] - text_starts,
        )

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        while self._fragments.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent fragments tend to be seen first.
            midpoint = len(self._fragments) // 2
            self._fragments, self._ids = (
                self._fragments[:midpoint],
                self._ids[:midpoint],
            )
        cache_indices = (
            pc.index_in(fragments, self._fragments).fill_null(-1).to_numpy().copy()
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        uncached = fragments.take(miss_indices)
        # Words that are themselves tokens use the full tokenizer, which may prefer that token to the merge result.
        is_word = pc.and_not(
            pc.match_substring_regex(uncached.cast(pa.string()), r"^ ?\pL+$"),
            pc.is_in(uncached, self._tokens),
        )
        is_word = is_word.to_numpy(zero_copy_only=False)
        words = uncached.filter(is_word)
        other_fragments = uncached.filter(~is_word)
        cache_indices[np.append(miss_indices[is_word], miss_indices[~is_word])] = len(
            self._fragments
        ) + np.arange(len(uncached))
        self._fragments = pa.concat_arrays([self._fragments, words, other_fragments])
        self._ids = pa.concat_arrays(
            [self._ids, self._merge(words), self._split_and_merge(other_fragments)]
        )
        return self._ids.take(cache_indices)

    def _merge(self, words: pa.Array) -> pa.Array:
        data, word_offsets = get_byte_buffer(words)
        delimited_bytes = np.insert(data, word_offsets[1:], self._separator)
        characters = _BYTE_TO_CODE_POINT[delimited_bytes].tobytes().decode("utf-16-le")
        word_offsets = word_offsets + np.arange(len(word_offsets))
        batches = (
            characters[start:end]
            for start, end in pairwise(
                [*word_offsets[:-1:_FRAGMENTS_PER_CALL], word_offsets[-1]]
            )
        )
        ids = _flatten_ids(
            self._merger.encode_batch_fast([text], add_special_tokens=False)
            for text in batches
        )
        id_offsets = np.searchsorted(
            sizes_to_offsets(self._token_sizes[ids]), word_offsets
        )
        return to_list_array(
            np.delete(ids, id_offsets[1:] - 1),
            id_offsets - np.arange(len(word_offsets)),
        )

    def _split_and_merge(self, fragments: pa.Array) -> pa.Array:
        texts = fragments.cast(pa.string()).to_pylist()
        batches = (
            texts[start : start + _FRAGMENTS_PER_CALL]
            for start in range(0, len(texts), _FRAGMENTS_PER_CALL)
        )
        ids = _flatten_ids(
            self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            for batch in batches
        )
        return to_list_array(
            ids,
            np.searchsorted(
                sizes_to_offsets(self._token_sizes[ids]), get_byte_buffer(fragments)[1]
            ),
        )


def _flatten_ids(results: Iterator[list[Encoding]]) -> np.ndarray:
    return np.fromiter(
        chain.from_iterable(encoding.ids for (encoding,) in results), ID_TYPE
    )


def _ids_to_bytes(
    tokens: pa.Array, ids: np.ndarray, id_offsets: np.ndarray
) -> pa.Array:
    data, token_offsets = get_byte_buffer(tokens.take(ids))
    return to_binary_array(data, token_offsets[id_offsets])


def _find_fragment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a subset of the pre-tokenizer's boundaries. Splitting there is safe, as its regex has no lookbehind.

    Boundaries fall at the start of a whitespace run, after a single line feed, and between a letter and punctuation.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data < ord("A"))
    byte = data[candidates]
    prev_byte = data[candidates - 1]
    next_byte = data.take(candidates + 1, mode="clip")
    starts_whitespace = ((byte == 0x20) | (byte == 0x0A)) & ~_IS_WHITESPACE_LAST_BYTE[
        prev_byte
    ]
    is_boundary[candidates] = starts_whitespace | (
        _IS_PUNCTUATION[byte] & _IS_ASCII_LETTER[prev_byte]
    )
    is_boundary[
        candidates[starts_whitespace & (byte == 0x0A) & _IS_ASCII_LETTER[next_byte]] + 1
    ] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _get_token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Return the bytes of every token, indexed by token id."""
    bytes_by_id = {
        token_id: token.content.encode()
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items():
        if token_id not in bytes_by_id:
            bytes_by_id[token_id] = token.translate(_CHAR_TO_BYTE).encode("latin-1")
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        pa.large_binary(),
    )


def _build_tokenizer_from_ranks(ranks: dict[bytes, int]) -> Tokenizer:
    """Build a BPE tokenizer that merges adjacent pairs by lowest rank. Pre-tokens in the vocabulary skip merging."""
    token_to_id = {
        token.decode("latin-1").translate(_BYTE_TO_CHAR): rank
        for token, rank in ranks.items()
    }
    merges = [
        (token[:split], token[split:])
        for token in sorted(token_to_id, key=token_to_id.get)
        for split in range(1, len(token))
        if token[:split] in token_to_id and token[split:] in token_to_id
    ]
    tokenizer = Tokenizer(models.BPE(token_to_id, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer
