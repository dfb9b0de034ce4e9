"""Pack tokenised documents into training sequences with little padding.

The full pipeline is
``build_sequences(assign_to_sequences(chunk_documents(docs, tokenizer_path, end_id)))``.
Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    rpad,
    struct,
    when,
    xxhash64,
)

from varve.llm.batches import (
    Batches,
    group_offsets,
    map_batches,
    positions_in_group,
    slices,
    limit_batch_size,
)
from varve.llm.columns import select_id_and_text, lookup_constant
from varve.llm.packing_plan import PackingPattern, plan_patterns
from varve.llm.tokens import ENCODING_BYTES, broadcast_encoder
from varve.sources.scratch import materialize, pin_lookup
from varve.sources.shipping import ship_library

WINDOW = 4096

_ID_BYTES = 4
_GROUPS_PER_TASK = 8


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it only if it exceeds ``window`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` per chunk. A null or empty
    text yields one chunk containing only the end id. Rows with null or duplicate ids are kept.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Batches) -> Batches:
        for batch in slices(batches, size=ENCODING_BYTES):
            ids, bounds = encoder.value.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4", copy=False)
            doc_lengths = np.diff(bounds) + 1
            n_chunks = -(-doc_lengths // window)
            doc_index = np.repeat(np.arange(len(doc_lengths)), n_chunks)
            start = positions_in_group(n_chunks) * window
            length = np.minimum(doc_lengths[doc_index] - start, window)
            buffers = [
                None,
                pa.py_buffer(group_offsets(length) * _ID_BYTES),
                pa.py_buffer(ids),
            ]
            packed_ids = pa.Array.from_buffers(
                pa.large_binary(), len(doc_index), buffers
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_lengths[doc_index],
                    "ids": packed_ids.cast(pa.binary()),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(select_id_and_text(docs), chunk_batches, schema)


def assign_to_sequences(chunks: DataFrame, window: int = WINDOW) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, replacing existing values.

    Chunks need a ``length`` from 1 to ``window``; other columns are preserved. Only the length
    histogram is collected to the driver. The resulting plan has one slot per chunk, and the n-th
    chunk of a given length takes the n-th slot of that length. Duplicate rows each get a slot.
    """
    spark = chunks.sparkSession
    with limit_batch_size(spark):
        materialized = materialize(chunks.drop("sequence_id", "offset"))
    hashed = materialized.select(
        "length", xxhash64("*").alias("hash"), struct("*").alias("piece")
    )
    histogram = np.zeros(window + 1, np.int64)
    for length, count in hashed.groupBy("length").count().collect():
        if length not in range(1, window + 1):
            raise ValueError(
                f"a piece of length {length} does not suit a window of {window}"
            )
        histogram[length] = count
    ship_library(spark)
    slots = spark.sparkContext.broadcast(_Slots.of(plan_patterns(histogram)))

    @arrow_udf("sequence_id long, offset long")
    def lookup_slot(indices: pa.Array) -> pa.Array:
        return slots.value.at(indices.to_numpy())

    assigned = _index_by_length(hashed, histogram).select(
        "piece", lookup_slot("number").alias("slot")
    )
    return assigned.select("piece.*", "slot.*")


def build_sequences(
    chunks: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Concatenate assigned chunks into sequences.

    Returns ``sequence_id``, ``ids`` and the ``piece_lengths`` needed for an attention mask.
    A sequence is padded to ``window`` tokens unless its length is a power of two.
    """
    parts = array_sort(collect_list(struct("offset", "length", "ids")))
    grouped = chunks.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("used")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padded = rpad(ids, window * _ID_BYTES, lit(pad_id.to_bytes(_ID_BYTES, "little")))
    return grouped.select(
        "sequence_id",
        when(bit_count("used") == 1, ids).otherwise(padded).alias("ids"),
        col("parts.length").alias("piece_lengths"),
    )


def _index_by_length(chunks: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Assign each chunk a 0-based index in length order, salting frequent lengths to avoid skew."""
    n_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_size = histogram.sum() // (n_partitions * _GROUPS_PER_TASK) + 1
    n_salts = lookup_constant(histogram // group_size + 1, col("length"))
    salted = chunks.withColumn("salt", pmod("hash", n_salts))

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    first_index = (
        lookup_constant(group_offsets(histogram), col("length"))
        + running_count
        - col("count")
    )
    groups = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", first_index.alias("first"))
    )

    position = (
        row_number().over(Window.partitionBy("length", "salt").orderBy("hash")) - 1
    )
    ranked = salted.withColumn("place", position).join(
        pin_lookup(groups), ["length", "salt"]
    )
    return ranked.select("piece", (col("first") + col("place")).alias("number"))


class _Slots(NamedTuple):
    """A run-length encoded packing plan, with one run of slots per pattern and chunk length."""

    first_number: np.ndarray
    length: np.ndarray
    first_sequence: np.ndarray
    first_offset: np.ndarray
    per_sequence: np.ndarray

    @classmethod
    def of(cls, patterns: list[PackingPattern]) -> "_Slots":
        def iter_slot_runs():
            sequence_id = 0
            for length_counts, repeats in patterns:
                offset = 0
                for length, count in length_counts.items():
                    yield length, sequence_id, offset, count, count * repeats
                    offset += length * count
                sequence_id += repeats

        runs = np.fromiter(iter_slot_runs(), np.dtype((np.int64, 5)))
        *columns, sizes = runs[np.argsort(runs[:, 0], kind="stable")].T
        return cls(group_offsets(sizes)[:-1], *columns)

    def at(self, indices: np.ndarray) -> pa.StructArray:
        run = np.searchsorted(self.first_number, indices, side="right") - 1
        sequence, position = np.divmod(
            indices - self.first_number[run], self.per_sequence[run]
        )
        offset = self.first_offset[run] + position * self.length[run]
        return pa.StructArray.from_arrays(
            [self.first_sequence[run] + sequence, offset], ["sequence_id", "offset"]
        )
