"""Split texts into passages and extract surface features and hashed words for each passage."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from varve.llm.batches import (
    TokenizedTexts,
    group_offsets,
    positions_in_group,
    split_words,
    segment_sums,
)

PASSAGE_WORDS = 64

# Byte classes whose frequencies are used as features. All other bytes form one additional class.
_BYTE_CLASSES = (
    b" \t\v\f",
    b"\r\n",
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    bytes(range(128, 256)),
    b"0123456789",
    b".",
    b",;:",
    b"!?",
    b"'\"()-",
    b"<>[]{}=/\\|",
)
_SPACE_CLASSES = 2
_SHORT_WORD, _LONG_WORD = 3, 20

N_FEATURES = len(_BYTE_CLASSES) + 1 + 7
WORD_BUCKETS = 2**16


class Passages(NamedTuple):
    """Passages from a batch of texts: one ``features`` row each, and their hashed ``words``."""

    features: np.ndarray
    words: np.ndarray
    words_per_passage: np.ndarray
    passages_per_text: np.ndarray

    def of_texts(self, text_indices: np.ndarray) -> "Passages":
        """Return the passages of the texts at the given indices."""
        rows = _member_indices(self.passages_per_text, text_indices)
        words = self.words[_member_indices(self.words_per_passage, rows)]
        sizes = self.words_per_passage[rows], self.passages_per_text[text_indices]
        return Passages(self.features[rows], words, *sizes)


def split_passages(texts: pa.Array) -> Passages:
    """Split each text into evenly sized passages of at most ``PASSAGE_WORDS`` words.

    An empty text yields one passage. Every byte belongs to exactly one passage.
    """
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    text_indices = np.repeat(np.arange(len(texts)), n_passages)
    words_before = (
        positions_in_group(n_passages)
        * n_words[text_indices]
        // n_passages[text_indices]
    )
    first_word = words.bounds[text_indices] + words_before
    word_bounds = np.append(first_word, words.bounds[-1])
    passage_offsets = group_offsets(n_passages)
    features = np.column_stack(
        [
            _byte_class_features(texts, first_word, passage_offsets),
            *_word_features(words, word_bounds),
        ]
    )
    buckets = (words.hashes() % WORD_BUCKETS).astype(np.uint16)
    return Passages(
        features.astype(np.float32), buckets, np.diff(word_bounds), n_passages
    )


def _member_indices(sizes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    return group_offsets(sizes)[groups].repeat(sizes[groups]) + positions_in_group(
        sizes[groups]
    )


def _byte_class_features(
    texts: pa.Array, first_word: np.ndarray, passage_offsets: np.ndarray
) -> np.ndarray:
    class_lookup = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES):
        class_lookup[list(members)] = class_id
    contents = texts.cast(pa.large_binary()).to_pylist()
    classes = class_lookup[np.frombuffer(b"".join(contents), np.uint8)]
    text_bounds = group_offsets([len(content) for content in contents])

    is_space = classes < _SPACE_CLASSES
    can_start_word = np.append(True, is_space)
    can_start_word[text_bounds] = True
    word_starts = np.append(np.flatnonzero(can_start_word[:-1] & ~is_space), 0)
    byte_bounds = np.append(word_starts[first_word], 0)
    byte_bounds[passage_offsets] = text_bounds

    sizes = np.diff(byte_bounds)
    n_classes = len(_BYTE_CLASSES) + 1
    bin_indices = np.repeat(np.arange(len(sizes)) * n_classes, sizes) + classes
    counts = np.bincount(bin_indices, minlength=len(sizes) * n_classes).reshape(
        -1, n_classes
    )
    return np.sqrt(counts / np.maximum(sizes, 1)[:, None])


def _word_features(words: TokenizedTexts, bounds: np.ndarray) -> list[np.ndarray]:
    sizes = np.diff(bounds)
    codes = words.codes.astype(np.uint64)
    base = len(words.distinct) | 1
    lengths = pc.binary_length(words.distinct).to_numpy()[words.codes]
    passage_indices = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    trigram_keys = np.repeat(
        np.arange(len(words.bounds) - 1, dtype=np.uint64), np.diff(words.bounds)
    )
    positions = positions_in_group(np.diff(words.bounds))
    for lag in range(3):
        trigram_keys = trigram_keys * (base + 2) + np.where(
            positions >= lag, np.roll(codes, lag), base
        )

    def mean(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, bounds) / np.maximum(sizes, 1)

    def is_duplicate(keys: np.ndarray) -> np.ndarray:
        return pd.Series(keys).duplicated().to_numpy()

    return [
        np.log1p(sizes) / np.log1p(PASSAGE_WORDS),
        np.log1p(mean(lengths)) / np.log1p(_LONG_WORD),
        mean(lengths <= _SHORT_WORD),
        mean(lengths > _LONG_WORD),
        mean((codes == np.roll(codes, 1)) & (positions > 0)),
        mean(is_duplicate(passage_indices * base + codes)),
        mean(is_duplicate(trigram_keys)),
    ]
