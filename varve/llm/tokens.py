"""Exact token counts and ids for a word-level BPE tokenizer, with a single-token fast path.

Most words in real text are a single token. Before any text is read, each vocabulary entry is run
through the merges once to check whether it encodes as one token on its own. Pre-tokens that match
those entries are looked up directly, and only the rest are merged. Short Latin-script words are
split and merged in vectorized batches; the ``tokenizers`` library merges the rest one at a time.
"""

import codecs
import json
import os
from array import array
from collections.abc import Iterable
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex, Tokenizer, pre_tokenizers

from varve.llm.batches import Batches, map_batches, slices, split_words, segment_sums
from varve.llm.columns import select_id_and_text
from varve.llm.token_arrays import (
    UNSUPPORTED_CHAR_PATTERN,
    PRETOKENIZER_PATTERN,
    BpeMergeTable,
    pre_tokenize,
)

# Bytes of text per encoding batch. Larger batches re-encode fewer words but use more memory.
ENCODING_BYTES = 2 << 20

# With these normalizers, encoding a text is equivalent to concatenating its words' tokens.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Printable Latin text is already normalized, and its categories agree across Unicode versions.
_BEYOND_LATIN = r"[^\x21-\x7e\xa1-\x{24f}]"
# Byte-level vocabularies map unprintable bytes to code points starting at 256.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_LETTERS = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

_WORD_END, _WORD_END_ID = "\n", 0xFFFFFFFF
_REMEMBERED_PRE_TOKENS = 340_000
_REMEMBERED_LENGTH = 32
# Vectorized merging takes up to one pass over the batch per byte of its longest word.
_PLAIN_WORD_BYTES = 64


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, without a shuffle.

    Counts match the ``tokenizers`` library with no special tokens added and no truncation. A
    special token that appears in the text counts as one token. Null and blank texts have no tokens.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def count_batch_tokens(batches: Batches) -> Batches:
        for batch in slices(batches, size=ENCODING_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": encoder.value.count(batch["text"]),
                }
            )

    return map_batches(
        select_id_and_text(docs),
        count_batch_tokens,
        "doc_id long, n_bytes long, n_tokens long",
    )


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    """Broadcast a :class:`WordEncoder` to the executors. Its size scales with the vocabulary."""
    return spark.sparkContext.broadcast(_load_encoder(tokenizer_path))


def build_single_token_lookup(tokenizer: Tokenizer) -> dict[str, int]:
    """Map each string verified to encode as a single token to that token's id."""
    model, lookup = tokenizer.model, {}
    suffix = model.end_of_word_suffix or ""
    for entry, token_id in tokenizer.get_vocab(with_added_tokens=False).items():
        byte_level_text = entry.removesuffix(suffix)
        if [token.id for token in model.tokenize(byte_level_text)] == [token_id]:
            raw_bytes = bytes(map(_BYTE_LETTERS.index, byte_level_text))
            lookup[raw_bytes.decode(errors="surrogateescape")] = token_id
    return lookup


class WordEncoder:
    """Encodes batches of texts, tokenizing each distinct word once per batch."""

    def __init__(self, tokenizer: Tokenizer):
        spec = json.loads(tokenizer.to_str())
        pattern = _get_split_pattern(spec)
        added_tokens = {
            token.content: i
            for i, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._added_strings = sorted(added_tokens, key=len, reverse=True)
        self._added = regex.compile(
            r"(\L<strings>)", strings=[*added_tokens, _WORD_END]
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self._latin_splitter = regex.compile(f"{_WORD_END}|{pattern}")
        token_lookup = (
            build_single_token_lookup(tokenizer)
            | added_tokens
            | {_WORD_END: _WORD_END_ID}
        )
        self._ids = _PreTokenIdCache(tokenizer.model, token_lookup)
        token_bytes = [text.encode(errors="surrogateescape") for text in token_lookup]
        self._whole = pa.array(token_bytes, pa.large_binary())
        self._whole_ids = pa.array(
            [[i] for i in token_lookup.values()], pa.large_list(pa.uint32())
        )
        self._merges = (
            _build_merge_table(spec["model"])
            if pattern == PRETOKENIZER_PATTERN
            else None
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        words = split_words(texts)
        token_counts = self._encode_words(words.distinct).value_lengths().to_numpy()
        return segment_sums(token_counts[words.codes], words.bounds)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        words = split_words(texts)
        ids = self._encode_words(words.distinct).take(words.codes)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.bounds]

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids for each word."""
        if self._merges is None:
            return self._encode_singly(words)
        is_short = pc.binary_length(words).to_numpy() <= _PLAIN_WORD_BYTES
        can_vectorize = is_short & ~self._is_unusual(words, UNSUPPORTED_CHAR_PATTERN)
        vectorized_ids = self._encode_plain(words.filter(can_vectorize))
        return _interleave_by_mask(
            can_vectorize,
            vectorized_ids,
            self._encode_singly(words.filter(~can_vectorize)),
        )

    def _encode_plain(self, words: pa.Array) -> pa.LargeListArray:
        pre_tokens = pre_tokenize(words)
        lookup_indices = pc.index_in(pre_tokens.distinct, self._whole)
        is_single_token = lookup_indices.is_valid().to_numpy(zero_copy_only=False)
        single_token_ids = self._whole_ids.take(lookup_indices.drop_null())
        merged_ids = self._merges.apply(pre_tokens.distinct.filter(~is_single_token))
        ids = _interleave_by_mask(is_single_token, single_token_ids, merged_ids).take(
            pre_tokens.codes
        )
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(pre_tokens.bounds), ids.values
        )

    def _encode_singly(self, words: pa.Array) -> pa.LargeListArray:
        needs_fallback = self._is_unusual(words, _BEYOND_LATIN)
        strings = words.to_numpy(zero_copy_only=False)
        pre_tokens = chain(
            self._latin_splitter.findall(
                _WORD_END.join([*strings[~needs_fallback], ""]).lower()
            ),
            chain.from_iterable(map(self._pre_tokens, strings[needs_fallback])),
        )
        ids = np.frombuffer(b"".join(map(self._ids.__getitem__, pre_tokens)), np.uint32)
        word_ends = np.flatnonzero(ids == _WORD_END_ID)
        offsets = np.append(0, word_ends - np.arange(len(word_ends)))
        return pa.LargeListArray.from_arrays(offsets, np.delete(ids, word_ends)).take(
            _stable_partition_indices(~needs_fallback)
        )

    def _is_unusual(self, words: pa.Array, char_pattern: str) -> np.ndarray:
        """Return a mask of the words that contain a ``char_pattern`` match or an added token."""
        escaped_tokens = (
            "".join(rf"\x{{{ord(c):x}}}" for c in token)
            for token in self._added_strings
        )
        has_match = pc.match_substring_regex(
            words, "|".join([char_pattern, *escaped_tokens])
        )
        return has_match.to_numpy(zero_copy_only=False)

    def _pre_tokens(self, word: str) -> Iterable[str]:
        for i, part in enumerate(self._added.split(word)):
            if i % 2:
                yield part
            else:
                normalized = self._normalizer.normalize_str(part)
                yield from (
                    piece for piece, _ in self._splitter.pre_tokenize_str(normalized)
                )
        yield _WORD_END


class _PreTokenIdCache(dict):
    """Caches packed ids by pre-token. Single tokens are preloaded; others are merged on a miss."""

    def __init__(self, model, token_lookup: dict[str, int]):
        self._model = model
        self._lasting = max(len(token_lookup), _REMEMBERED_PRE_TOKENS * 3 // 4)
        super().__init__(
            (text, array("I", [i]).tobytes()) for text, i in token_lookup.items()
        )

    def __missing__(self, pre_token: str) -> bytes:
        byte_level_text, _ = codecs.charmap_decode(
            pre_token.encode(), "strict", _BYTE_LETTERS
        )
        ids = array(
            "I", [token.id for token in self._model.tokenize(byte_level_text)]
        ).tobytes()
        if len(self) >= _REMEMBERED_PRE_TOKENS:
            # Frequent words tend to appear early, so evict the most recently added entries.
            while len(self) > self._lasting:
                self.popitem()
        if len(pre_token) <= _REMEMBERED_LENGTH:
            self[pre_token] = ids
        return ids


@cache
def _load_encoder(tokenizer_path: str) -> WordEncoder:
    return WordEncoder(Tokenizer.from_file(tokenizer_path))


def _stable_partition_indices(mask: np.ndarray) -> np.ndarray:
    """Return each item's index after a stable partition that puts the true items first."""
    return np.where(mask, np.cumsum(mask), np.cumsum(~mask) + mask.sum()) - 1


def _interleave_by_mask(
    mask: np.ndarray, if_true: pa.Array, if_false: pa.Array
) -> pa.Array:
    """Fill the mask's true positions from ``if_true`` and the rest from ``if_false``, in order."""
    return pa.concat_arrays([if_true, if_false]).take(_stable_partition_indices(mask))


def _build_merge_table(model: dict) -> BpeMergeTable | None:
    """Build the merge table, or return None to fall back to the ``tokenizers`` library.

    The fallback applies if the vocabulary lacks a byte or the model has a continuation prefix.
    """
    suffix = model["end_of_word_suffix"] or ""
    inner_ids = [model["vocab"].get(char) for char in _BYTE_LETTERS]
    final_ids = [model["vocab"].get(char + suffix) for char in _BYTE_LETTERS]
    if None in inner_ids + final_ids or model["continuing_subword_prefix"]:
        return None
    return BpeMergeTable(model, inner_ids, final_ids)


def _get_split_pattern(spec: dict) -> str:
    match spec:
        case {
            "model": {"type": "BPE", "dropout": None},
            "normalizer": {"normalizers": normalizers},
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
        } if (
            normalizers == _WORD_LEVEL_NORMALIZERS
        ):
            return pattern
    raise ValueError(
        "the tokenizer must be a lower-casing BPE of words that drops white space"
    )
