"""Tokenize text with a ``tokenizers`` vocabulary, caching the token ids of frequent words.

A byte-level BPE splits text into pre-tokens and never merges across their boundaries. A pre-token
always starts at a space followed by non-whitespace, and at a punctuation mark that follows a
letter. Texts are split at these boundaries and the ids of short segments are cached. The result is
identical to encoding the whole text. Other tokenizer types have no safe split points, so their
input is not split.
"""

import json
import os
import re
import string
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

_SEGMENTS_PER_CALL = 128
_PUNCTUATION = ".,;:!?"

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to the byte-level BPE in ``TOKENIZER_DIR``.

    The content is serialized with the tasks, so executors do not need access to the file.
    """
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text("utf-8")


def _can_split_safely(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsafe_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    split_point_pattern = f"[^!-~]|[A-Za-z][{_PUNCTUATION}]"
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(model.get(option) for option in unsafe_options)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or re.search(split_point_pattern, token["content"])
            for token in config["added_tokens"]
        )
    )


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an Arrow array's data buffer and the offsets of its values in that buffer."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_LETTER = _build_byte_mask(string.ascii_letters.encode())
_IS_SPLIT_CANDIDATE = _build_byte_mask(f" {_PUNCTUATION}".encode())


class _SegmentCache:
    """Direct-mapped cache of the token ids of short segments, using at most 80 MB.

    A segment's bytes and length are packed into a collision-free key of two 64-bit integers, whose
    hash selects a slot. Each slot holds a key and a pointer into the id buffer, with the start
    offset in the high 32 bits and the id count in the low 32 bits. On a slot collision, the new
    segment evicts the old one.
    """

    _SLOT_BITS, _MOST_IDS, _KEY_BYTES = 21, 2**23, 16
    _MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
    _MASKS = np.tri(_KEY_BYTES, k=-1, dtype=np.uint8) * 255

    def __init__(self, min_capacity: int = 0):
        self._table = np.zeros((2**self._SLOT_BITS, 3), np.uint64)
        self._ids = np.empty(max(min_capacity, self._MOST_IDS), ID_TYPE)
        self.room = len(self._ids)

    def keys(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each segment's cache key, or zeros if the segment is too long to cache."""
        lengths = np.diff(bounds)
        lengths[lengths >= self._KEY_BYTES] = 0
        keys = sliding_window_view(np.pad(data, (0, self._KEY_BYTES)), self._KEY_BYTES)[
            bounds[:-1]
        ]
        keys &= self._MASKS.take(lengths, axis=0)
        keys[:, -1] = lengths
        return keys.view(np.uint64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys[:, 0] * self._MIXERS[0] + keys[:, 1] * self._MIXERS[1]
        return (hashes >> np.uint64(64 - self._SLOT_BITS)).view(np.int64)

    def recall(self, keys: np.ndarray) -> np.ndarray:
        """Return the pointer to each key's token ids, or 0 on a cache miss."""
        low, high, pointers = self._table.take(self._slots(keys), axis=0).T
        return (pointers * ((low == keys[:, 0]) & (high == keys[:, 1]))).view(np.int64)

    def store(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Write the token ids of consecutive segments to the buffer and return their pointers."""
        self.room -= len(ids)
        self._ids[self.room : self.room + len(ids)] = ids
        return (self.room + np.cumsum(counts) - counts) << 32 | counts

    def remember(self, keys: np.ndarray, pointers: np.ndarray) -> None:
        """Insert pointers into the hash table, skipping segments without a cache key."""
        entries = np.column_stack([keys, pointers.view(np.uint64)])[keys[:, 1] != 0]
        slots, first_indices = np.unique(self._slots(entries), return_index=True)
        self._table[slots] = entries[first_indices]

    def gather(self, pointers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids for ``pointers`` and each segment's offset in them."""
        counts = pointers & 0xFFFFFFFF
        offsets = np.cumulative_sum(counts, include_initial=True)
        indices = np.repeat((pointers >> 32) - offsets[:-1], counts) + np.arange(
            offsets[-1]
        )
        return self._ids.take(indices), offsets


class Encoder:
    """Encodes texts as token ids without adding special tokens."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = _SegmentCache()

        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

        config = json.loads(definition)
        added_prefixes = "".join(
            token["content"][0] for token in config["added_tokens"]
        )
        self._can_cut = _can_split_safely(config)
        self._is_solid = ~_build_byte_mask(
            bytes(range(ord("!"))) + _UNICODE_SPACE_LEAD_BYTES + added_prefixes.encode()
        )
        self.cut_pattern = (
            rf"(?= [^\s{re.escape(added_prefixes)}])" if self._can_cut else "(?!)"
        )

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and text offsets, appending ``eos_id`` to each text if given."""
        data, text_offsets = _get_bytes_and_offsets(texts)
        bounds = self._edges(data, text_offsets)
        keys = self._memory.keys(data, bounds)
        pointers = self._memory.recall(keys)
        while len(misses := np.flatnonzero(pointers == 0)):
            buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
            segments = pa.Array.from_buffers(
                pa.large_binary(), len(pointers), buffers
            ).take(misses)
            distinct = segments.dictionary_encode()
            order, ids, counts = self._encode_segments(distinct.dictionary)
            if len(ids) >= self._memory.room:
                self._memory, pointers[:] = _SegmentCache(len(ids) + len(data) + 1), 0
                continue
            new_pointers = self._memory.store(ids, counts)[np.argsort(order)]
            pointers[misses] = new_pointers[distinct.indices.to_numpy()]
            self._memory.remember(keys[misses], pointers[misses])

        ids, offsets = self._memory.gather(pointers)
        offsets = offsets[bounds.searchsorted(text_offsets)]
        if eos_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def count(self, texts: list[str]) -> list[int]:
        """Return the number of tokens in each text."""
        return np.diff(self.encode(pa.array(texts, pa.large_string()))[1]).tolist()

    def _edges(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the segment boundaries: every start offset, then the final end offset."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._can_cut:
            pos = np.flatnonzero(_IS_SPLIT_CANDIDATE.take(data[:-1]))
            before_word = self._is_solid[data[pos + 1]]
            after_word = _IS_LETTER[data[pos - 1]]
            is_boundary[pos] = np.where(data[pos] == ord(" "), before_word, after_word)
            is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_segments(
        self, segments: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode segments and return the encoding order, flat token ids and per-segment counts.

        Segments that start at a safe split on a space are concatenated before encoding, which is
        twice as fast. Each token character represents one byte, so segment boundaries can be
        recovered from the token lengths.
        """
        data, bounds = _get_bytes_and_offsets(segments)
        starts, sizes = bounds[:-1], np.diff(bounds)
        is_word = (data[starts] == ord(" ")) & self._is_solid[
            data.take(starts + 1, mode="clip")
        ]
        is_word &= (sizes > 1) & self._can_cut
        segment_bytes = segments.to_numpy(zero_copy_only=False)
        id_batches = self._ids(
            map(b"".join, batched(segment_bytes[is_word], _SEGMENTS_PER_CALL))
        )
        word_ids = np.fromiter(chain.from_iterable(id_batches), ID_TYPE)
        ends = (
            np.cumsum(self._token_bytes[word_ids]).searchsorted(
                np.cumsum(sizes[is_word])
            )
            + 1
        )

        other_ids = list(self._ids(segment_bytes[~is_word]))
        ids = np.concatenate(
            [word_ids, np.fromiter(chain.from_iterable(other_ids), ID_TYPE)]
        )
        counts = np.concatenate(
            [np.diff(ends, prepend=0), np.fromiter(map(len, other_ids), np.int64)]
        )
        return np.argsort(~is_word, stable=True), ids, counts

    def _ids(self, texts: Iterable[bytes]) -> Iterator[list[int]]:
        encode = self._tokenizer.encode_batch_fast
        return (
            encode([text.decode()], add_special_tokens=False)[0].ids for text in texts
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder, whose segment cache is reused across tasks."""
    return Encoder(definition)
