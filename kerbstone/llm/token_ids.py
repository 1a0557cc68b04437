"""Encode documents as token ids that exactly match the output of a `tokenizers` file.

A byte-level BPE tokenizer never merges across pre-tokens, and a corpus repeats its words many
times. For such tokenizers, texts are split at guaranteed pre-token boundaries, each distinct chunk
is tokenized once per task, and the cached ids are concatenated. All other tokenizers encode each
text in full.
"""

import codecs
import json
import re
import string
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from kerbstone.llm.pretokens import as_strings, build_byte_mask, pretokenize, map_texts

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# A task clears its chunk cache when the cached token ids exceed this size.
_MAX_CACHE_BYTES = 32 * 2**20

_LETTERS = build_byte_mask(string.ascii_letters.encode())
# ASCII whitespace, control characters, and the UTF-8 lead bytes of all other whitespace.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
_LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_REMAPPED_CODE_POINTS = {
    byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}
_BYTE_CHARACTERS = "".join(
    chr(_REMAPPED_CODE_POINTS.get(byte, byte)) for byte in range(256)
)


def tokenize_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each document's `doc_id` and token `ids`, packed as ID_TYPE bytes.

    The tokenizer file is only needed on the driver; its content is serialized with the tasks. No
    special tokens are added, and any configured truncation or padding is disabled.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_cls = (
        _ChunkEncoder
        if _supports_chunked_encoding(json.loads(tokenizer_json))
        else _Encoder
    )

    def init_task() -> Callable[[pa.Array], dict]:
        encoder = encoder_cls(tokenizer_json)
        return lambda texts: {"ids": encoder.encode_texts(texts)}

    return map_texts(docs, init_task, "ids binary")


def _supports_chunked_encoding(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config.get("normalizer")
        and not model.get("dropout")
        and all(map(_is_chunk_safe, config.get("added_tokens", [])))
    )


def _is_chunk_safe(added_token: dict) -> bool:
    """Check that an added token stays within one chunk and cannot be mistaken for a plain word."""
    content = added_token["content"]
    is_context_sensitive = any(
        added_token[flag] for flag in ("lstrip", "rstrip", "single_word")
    )
    return not (
        is_context_sensitive or re.search(rf"\s|{_LATIN_WORD_PATTERN}", content)
    )


class _Encoder:
    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in as_strings(texts)
        )
        return _to_id_array(encoding.ids for encoding in encodings)


class _ChunkEncoder(_Encoder):
    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._forget()
        # Never split inside an added token or in the whitespace before one.
        added_by_id = self._tokenizer.get_added_tokens_decoder()
        added_tokens = [token.content.encode() for token in added_by_id.values()]
        self._is_mark = build_byte_mask(string.punctuation.encode()) & ~build_byte_mask(
            b"".join(added_tokens)
        )
        self._starts_word = ~build_byte_mask(
            _WHITESPACE_LEAD_BYTES + bytes(token[0] for token in added_tokens)
        )

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        if self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        pretokens = pretokenize(texts, self._starts_at)
        cache_indices = (
            pc.index_in(pretokens.distinct, self._chunks)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        is_word = np.asarray(
            pc.match_substring_regex(pretokens.distinct, _LATIN_WORD_PATTERN)
        )
        for mask, encode in (
            (is_word, self._encode_words),
            (~is_word, super().encode_texts),
        ):
            cache_misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[cache_misses] = len(self._chunks) + np.arange(
                len(cache_misses)
            )
            chunks = pretokens.distinct.take(cache_misses)
            self._chunks = pa.concat_arrays([self._chunks, chunks])
            self._ids = pa.concat_arrays([self._ids, encode(chunks)])
        _, offsets, ids = self._ids.take(cache_indices).take(pretokens.codes).buffers()
        return _to_binary_array(np.frombuffer(offsets, np.int32)[pretokens.bounds], ids)

    def _starts_at(
        self, prev_byte: np.ndarray, byte: np.ndarray, next_byte: np.ndarray
    ) -> np.ndarray:
        is_last_whitespace = (
            (byte == ord(" ")) | (byte == ord("\n"))
        ) & self._starts_word[next_byte]
        is_line_start = (prev_byte == ord("\n")) & self._starts_word[byte]
        return (
            is_last_whitespace
            | is_line_start
            | (_LETTERS[prev_byte] & self._is_mark[byte])
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words without the costly pre-tokenization step, as each is a single pre-token."""
        joined_bytes = "\n".join([*as_strings(words), ""]).encode()
        byte_chars, _ = codecs.charmap_decode(joined_bytes, "strict", _BYTE_CHARACTERS)
        tokenized = map(
            self._tokenizer.model.tokenize,
            byte_chars.split(_BYTE_CHARACTERS[0x0A])[:-1],
        )
        return _to_id_array([token.id for token in tokens] for tokens in tokenized)

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.binary()
        )


def _to_id_array(id_lists: Iterable[list[int]]) -> pa.Array:
    ids, offsets = [], [0]
    for id_list in id_lists:
        ids += id_list
        offsets.append(len(ids) * ID_TYPE.itemsize)
    return _to_binary_array(
        np.array(offsets, np.int32), pa.py_buffer(np.array(ids, ID_TYPE))
    )


def _to_binary_array(offsets: np.ndarray, data: pa.Buffer) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), data]
    )
