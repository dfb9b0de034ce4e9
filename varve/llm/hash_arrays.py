"""Counts keyed by 64-bit hash, aggregated in a shuffle and stored as sorted, memory-mapped arrays.

The leading bits of a hash select its shard, with one file per shard. The next bits select a bucket
of about eight entries, so only the bits after those are stored. Count rows are highly repetitive,
so they are dictionary-encoded and each entry stores only a row index.
"""

import uuid
from collections.abc import Iterator
from dataclasses import astuple, dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles

from varve.llm.batches import Batches, iter_run_bounds
from varve.sources.task_files import is_mounted, resolve

BLOCK_SCHEMA = "shard int, size long, hashes binary, counts binary"

_BUCKET_SIZE_BITS = 4
_CODEC = "zstd"
# Linux allows 65,530 memory maps per process, shared across all of that process's tables.
_MAX_MAPPED_SHARDS = 8192


@dataclass
class ShardedHashTable:
    """A file-backed hash table with ``width`` counts per hash.

    With ``kept_bits=64``, lookups are exact apart from hash collisions. ``kept_bits=32`` takes half
    the space, with fewer than 4 false positives per billion lookups regardless of table size.
    """

    folder: str
    width: int
    shard_bits: int
    kept_bits: int
    filled_shards: list[int] = field(default_factory=list)

    def partial_sums(
        self, hashes: np.ndarray, counts: list[np.ndarray]
    ) -> pa.RecordBatch:
        """Pre-aggregate a batch's counts by hash into one compressed block per shard."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        sums = np.stack(
            [np.bincount(inverse, column).astype(np.float32) for column in counts], 1
        )
        shards = self._shards_of(unique_hashes)
        spans = list(iter_run_bounds(shards))
        # Sorted hashes share their leading bytes, so transposing the bytes improves compression.
        hash_bytes = unique_hashes.view(np.uint8).reshape(-1, 8)
        return pa.record_batch(
            {
                "shard": pa.array([shards[start] for start, _ in spans], pa.int32()),
                "size": [stop - start for start, stop in spans],
                "hashes": [
                    _compress_array(hash_bytes[start:stop].T) for start, stop in spans
                ],
                "counts": [_compress_array(sums[start:stop]) for start, stop in spans],
            }
        )

    def total_sums(
        self, blocks: Batches
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Merge one shard's blocks, if any, and yield its id, sorted hashes and rounded sums."""
        hashes, counts = [], []
        for block in (block for batch in blocks for block in batch.to_pylist()):
            hash_bytes = _decompress_array(
                block["hashes"], np.uint8, (8, block["size"])
            )
            hashes.append(hash_bytes.T.copy().view(np.uint64).ravel())
            counts.append(
                _decompress_array(
                    block["counts"], np.float32, (block["size"], self.width)
                )
            )
        if hashes:
            unique_hashes, inverse = np.unique(
                np.concatenate(hashes), return_inverse=True
            )
            sums = np.empty((self.width, len(unique_hashes)), np.int64)
            for column in range(self.width):
                partial_counts = np.concatenate([part[:, column] for part in counts])
                sums[column] = np.rint(np.bincount(inverse, partial_counts))
            yield block["shard"], unique_hashes, sums

    def write_shard(self, shard: int, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Write a shard file atomically. Retries are idempotent."""
        bucket_bits = max(1, len(hashes).bit_length() - _BUCKET_SIZE_BITS)
        buckets, tails = self._split(hashes, bucket_bits)
        row_numbers, rows = _dictionary_encode_rows(counts)
        arrays = {
            "starts": np.searchsorted(buckets, np.arange(2**bucket_bits + 1)).astype(
                np.int32
            ),
            "tails": tails,
            "row_numbers": row_numbers,
            "rows": rows.ravel(),
        }
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(a)], a)
                for name, a in arrays.items()
            }
        )
        fs, folder = resolve(self.folder)
        tmp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(tmp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)
        fs.move(tmp_path, f"{folder}/{shard}.arrow")

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the counts as a ``(width, len(hashes))`` array, with 0 for missing hashes."""
        result = np.zeros((len(hashes), self.width))
        shards = self._shards_of(hashes)
        order = np.argsort(shards, kind="stable")
        nonempty_shards = set(self.filled_shards)
        for start, stop in iter_run_bounds(shards[order]):
            query_idx = order[start:stop]
            if (shard := int(shards[query_idx[0]])) in nonempty_shards:
                is_stored, counts = self._search(shard, hashes[query_idx])
                result[query_idx[is_stored]] = counts
        return result.T

    def __post_init__(self):
        self._mapped: dict[int, list[np.ndarray]] = {}

    def __reduce__(self):
        return ShardedHashTable, astuple(self)

    def _search(self, shard: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, tails, row_numbers, rows = self._arrays_of(shard)
        buckets, query_tails = self._split(hashes, len(starts).bit_length() - 1)
        first = starts[buckets].astype(np.intp)
        last = starts[buckets + 1].astype(np.intp) - 1
        index = np.minimum(first, last)
        for exponent in reversed(range(int((last - index).max()).bit_length())):
            probe = np.minimum(index + 2**exponent, last)
            index += (probe - index) * (tails[probe] <= query_tails)
        is_stored = (first <= last) & (tails[index] == query_tails)
        return is_stored, rows.reshape(-1, self.width).take(
            row_numbers[index[is_stored]], axis=0
        )

    def _arrays_of(self, shard: int) -> list[np.ndarray]:
        if shard not in self._mapped:
            if len(self._mapped) == _MAX_MAPPED_SHARDS:
                self._mapped.popitem()
            if is_mounted(self.folder):
                _, folder = resolve(self.folder)
            else:
                folder = SparkFiles.get(self.folder.rpartition("/")[2])
            with pa.memory_map(f"{folder}/{shard}.arrow") as source:
                batch = pa.ipc.open_file(source).get_batch(0)
            self._mapped[shard] = [column.values.to_numpy() for column in batch.columns]
        return self._mapped[shard]

    def _shards_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self.shard_bits)).astype(
            np.min_scalar_type(2**self.shard_bits)
        )

    def _split(
        self, hashes: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        within_shard = hashes << self.shard_bits
        tails = (within_shard << bucket_bits) >> (64 - self.kept_bits)
        buckets = within_shard >> (64 - bucket_bits)
        return buckets.astype(np.intp), tails.astype(f"uint{self.kept_bits}")


def _dictionary_encode_rows(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a dictionary code for each entry and the distinct count rows that the codes index."""
    row_codes = np.zeros(columns.shape[1], np.int64)
    for column in columns:
        codes, uniques = pd.factorize(column)
        row_codes, _ = pd.factorize(row_codes * len(uniques) + codes)
    index_by_code = np.empty(row_codes.max() + 1, np.intp)
    index_by_code[row_codes] = np.arange(len(row_codes))
    return (
        row_codes.astype(np.min_scalar_type(row_codes.max())),
        columns[:, index_by_code].T,
    )


def _compress_array(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), _CODEC, asbytes=True)


def _decompress_array(data: bytes, dtype: type, shape: tuple[int, int]) -> np.ndarray:
    n_bytes = shape[0] * shape[1] * np.dtype(dtype).itemsize
    return np.frombuffer(
        pa.decompress(data, n_bytes, _CODEC, asbytes=True), dtype
    ).reshape(shape)
