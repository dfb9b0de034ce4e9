"""Vectorized pre-tokenization and merging for word-level BPE, applied to a batch of words."""

import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from varve.llm.batches import TokenizedTexts, group_offsets

# The regex that ``pre_tokenize`` implements, and the characters it does not support: anything
# outside printable Latin, the apostrophe (contractions), and U+0130 (lowercases to two characters).
PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
UNSUPPORTED_CHAR_PATTERN = r"[^\x21-\x26\x28-\x7e\xa1-\x{12f}\x{131}-\x{24f}]"

_CATEGORIES = np.array(
    [unicodedata.category(chr(code_point))[0] for code_point in range(0x250)]
)
_IS_LETTER = _CATEGORIES == "L"
_IS_NUMBER = _CATEGORIES == "N"

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_NO_MERGE_SENTINEL = _LOW_32_BITS_MASK << 32
# Merging allocates several integers per byte, so cap the pre-tokens per batch to bound memory.
_MERGE_BATCH_SIZE = 8192


def pre_tokenize(words: pa.Array) -> TokenizedTexts:
    """Lowercase words and split into letter runs, single numerals and runs of other characters."""
    data, offsets = _get_bytes_and_offsets(pc.utf8_lower(words))
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    # Clipping is safe: out-of-range lowercase characters are letters, as is the last table entry.
    is_letter = _IS_LETTER.take(code_points, mode="clip")
    is_number = _IS_NUMBER.take(code_points, mode="clip")
    is_boundary = np.zeros(len(data) + 1, bool)
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    is_boundary[char_starts[1:]] = (
        (is_letter[1:] != is_letter[:-1]) | is_number[1:] | is_number[:-1]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


class BpeMergeTable:
    """BPE merge rules in rank order, plus each byte's word-internal and word-final token ids."""

    def __init__(self, model: dict, inner_ids: list[int], final_ids: list[int]):
        vocab, merges = model["vocab"], model["merges"]
        self._inner_ids = np.array(inner_ids)
        self._final_ids = np.array(final_ids)
        self._pairs = pd.Index(
            [vocab[a] << 32 | vocab[b] for a, b in merges], dtype=np.int64
        )
        self._made = np.array([vocab[a + b] for a, b in merges], np.uint32)

    def apply(self, pre_tokens: pa.Array) -> pa.LargeListArray:
        """Return the token ids for each pre-token.

        Pre-tokens should be short, because each pass applies only one merge per pre-token.
        """
        batch_starts = range(0, max(len(pre_tokens), 1), _MERGE_BATCH_SIZE)
        batches = (pre_tokens.slice(start, _MERGE_BATCH_SIZE) for start in batch_starts)
        return pa.concat_arrays(list(map(self._merged, batches)))

    def _merged(self, pre_tokens: pa.Array) -> pa.LargeListArray:
        data, offsets = _get_bytes_and_offsets(pre_tokens)
        starts = offsets[:-1]
        last_indices = offsets[1:] - 1
        ids = np.append(self._inner_ids[data], 0)
        ids[last_indices] = self._final_ids[data[last_indices]]
        is_start = np.zeros(len(ids), bool)
        is_active = np.ones(len(data), bool)
        is_start[offsets] = True
        prev_index = np.arange(-1, len(data))
        next_index = np.arange(1, len(ids))

        # Each key packs a pair's rank (high 32 bits) and position (low 32 bits), so the minimum
        # key is the leftmost pair with the best rank.
        keys = np.full(len(data), _NO_MERGE_SENTINEL)
        changed = np.flatnonzero(~is_start[1:])
        while len(changed):
            ranks = self._pairs.get_indexer(
                ids[changed] << 32 | ids[next_index[changed]]
            )
            keys[changed] = (ranks << 32 | changed).view(np.uint64)
            min_keys = np.minimum.reduceat(keys, starts)
            starts = starts[min_keys < _NO_MERGE_SENTINEL]
            min_keys = min_keys[min_keys < _NO_MERGE_SENTINEL]
            left = (min_keys & _LOW_32_BITS_MASK).view(np.int64)
            right = next_index[left]
            successor = next_index[right]
            ids[left], is_active[right] = self._made[min_keys >> 32], False
            keys[left] = keys[right] = _NO_MERGE_SENTINEL
            next_index[left], prev_index[successor] = successor, left
            changed = np.append(
                prev_index[left[~is_start[left]]], left[~is_start[successor]]
            )
        merged_ids = ids[:-1][is_active].astype(np.uint32)
        return pa.LargeListArray.from_arrays(
            group_offsets(is_active)[offsets], merged_ids
        )


def _get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit each string."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, strings.offset * 8
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
