"""Batch tokenization that encodes each distinct word only once when that gives identical ids."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fluvane.llm.common.words import concat_ranges

# Possible first bytes of UTF-8 whitespace, or of control characters treated as whitespace.
_MAY_BEGIN_SPACE = np.zeros(256, bool)
_MAY_BEGIN_SPACE[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True

_CACHE_BYTES = 6 << 20
_ENCODE_BATCH_SIZE = 512


class TokenEncoder:
    """Encodes texts to token ids using a `tokenizers` definition, without adding special tokens.

    Byte-level BPE never merges across the start of a word's leading space. For these tokenizers,
    texts are split into chunks at those boundaries, and only chunks missing from a size-bounded
    cache are encoded. All other tokenizers encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_chunk = _supports_chunking(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._chunks = pa.array([], pa.large_string())
        self._ids = np.zeros(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offsets. Texts must not be null."""
        if not self._by_chunk:
            ids, counts = self._encode_apart(texts.to_pylist())
            return ids, np.cumsum([0, *counts])
        chunks, text_offsets = _split_into_chunks(texts)
        encoded = chunks.dictionary_encode()
        cache_indices = (
            pc.index_in(encoded.dictionary, self._chunks)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        can_concat = _begins_word(encoded.dictionary.take(cache_misses))
        cache_misses = np.concatenate(
            [cache_misses[can_concat], cache_misses[~can_concat]]
        )
        cache_indices[cache_misses] = len(self._chunks) + np.arange(len(cache_misses))

        new_chunks = encoded.dictionary.take(cache_misses)
        batched = self._encode_together(new_chunks[: can_concat.sum()])
        unbatched = self._encode_apart(new_chunks[can_concat.sum() :].to_pylist())
        ids = np.concatenate([self._ids, batched[0], unbatched[0]])
        ends = len(self._ids) + np.cumsum(np.concatenate([batched[1], unbatched[1]]))
        offsets = np.concatenate([self._bounds, ends])
        if self._chunks.nbytes < _CACHE_BYTES:
            self._chunks = pa.concat_arrays([self._chunks, new_chunks])
            self._ids, self._bounds = ids, offsets

        chunk_indices = cache_indices[encoded.indices.to_numpy()]
        counts = np.diff(offsets)[chunk_indices]
        return (
            ids[concat_ranges(offsets[chunk_indices], counts)],
            np.append(0, np.cumsum(counts))[text_offsets],
        )

    def _encode_apart(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text separately, returning the flat token ids and per-text token counts."""
        ids = [
            np.array(encoding.ids, np.uint32)
            for text in texts
            for encoding in self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
        ]
        return np.concatenate([self._ids[:0], *ids]), np.fromiter(
            map(len, ids), np.int64
        )

    def _encode_together(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Batch-encode chunks that begin words, deriving per-chunk counts from token lengths."""
        texts = chunks.to_pylist()
        batch_starts = range(0, len(texts), _ENCODE_BATCH_SIZE)
        ids, _ = self._encode_apart(
            ["".join(texts[i : i + _ENCODE_BATCH_SIZE]) for i in batch_starts]
        )
        chunk_ends = np.cumsum(pc.binary_length(chunks).to_numpy())
        token_ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), chunk_ends, "right"
        )
        return ids, np.diff(token_ends, prepend=0)


def _supports_chunking(definition: dict) -> bool:
    """Return whether tokens map directly to their input bytes and never cross a chunk boundary."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and all(map(_is_chunk_safe_token, definition["added_tokens"]))
    )


def _is_chunk_safe_token(added_token: dict) -> bool:
    content = added_token["content"]
    is_context_dependent = any(
        added_token[option] for option in ("lstrip", "rstrip", "single_word")
    )
    return content.isascii() and " " not in content and not is_context_dependent


def _to_utf8_buffer(texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return all texts as a single UTF-8 buffer, along with each text's byte offsets."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each word's leading space, returning the chunks and per-text chunk offsets."""
    data, offsets = _to_utf8_buffer(texts)
    content = np.frombuffer(data, np.uint8)
    spaces = np.flatnonzero(content[:-1] == ord(" "))
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[spaces[~_MAY_BEGIN_SPACE[content[spaces + 1]]]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return chunks, np.searchsorted(boundaries, offsets)


def _begins_word(chunks: pa.Array) -> np.ndarray:
    """Return a mask of chunks that begin a word, so their boundary survives concatenation."""
    data, offsets = _to_utf8_buffer(chunks)
    content = np.append(np.frombuffer(data, np.uint8), np.uint8(0))
    first_byte = content[offsets[:-1]]
    second_byte = content[offsets[:-1] + 1]
    return (
        (np.diff(offsets) > 1)
        & (first_byte == ord(" "))
        & ~_MAY_BEGIN_SPACE[second_byte]
    )
