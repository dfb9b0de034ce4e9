"""Helpers for processing Arrow batches of text in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_64_intdigest

from varve.sources.shipping import ship_library

Batches = Iterable[pa.RecordBatch]

_SLICE_BYTES = 4 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Text ``i`` has the codes ``codes[bounds[i]:bounds[i + 1]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every token. Hashes are stable across batches."""
        vocab_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxh3_64_intdigest, vocab_bytes), np.uint64)[self.codes]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark config value for jobs that run inside the ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def limit_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap Arrow batches at one slice, since the JVM and the worker both copy them."""
    return session_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_SLICE_BYTES)
    )


def slices(
    batches: Batches, column: str = "text", size: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices of at most ``size`` bytes of ``column``, plus one value."""
    # Share the system allocator so Arrow and NumPy can reuse each other's freed memory.
    pool = pa.system_memory_pool()
    pa.set_memory_pool(pool)
    for batch in batches:
        byte_lengths = pc.binary_length(batch[column]).to_numpy()
        for start, stop in iter_run_bounds(group_offsets(byte_lengths)[:-1] // size):
            yield batch.slice(start, stop - start)
        # Workers are reused across tasks, so the pool would otherwise retain its peak allocation.
        pool.release_unused()


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace and dictionary-encode the tokens."""
    trimmed = pc.ascii_trim_whitespace(texts)
    token_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = token_lists.flatten().dictionary_encode()
    counts = token_lists.value_lengths().fill_null(0).to_numpy()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), group_offsets(counts)
    )


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def positions_in_group(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given consecutive group sizes."""
    offsets = group_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between consecutive offsets. Empty segments sum to 0."""
    return np.diff(group_offsets(values)[offsets])


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, stop)`` indices of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)] if len(values) else [])
