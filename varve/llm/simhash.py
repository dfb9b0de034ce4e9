"""Near-duplicate detection using 64-bit SimHash and an inverted index of fingerprint bytes.

Two fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. Distinct
fingerprints are indexed by (position, byte), and pairs that share a posting list are candidates.
Candidates with enough matching bytes are kept, and their Hamming distance is verified.

A posting list holds about 1/256 of the corpus, so long lists are not self-joined. They are
intersected with the lists of later positions until they are short. This loses no pairs: the n-th
matching byte of a close pair is at most d positions after the n-th position.
"""

import math
from functools import reduce
from itertools import combinations, pairwise
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from varve.llm.batches import Batches, map_batches, limit_batch_size
from varve.llm.columns import (
    ascii_lower,
    bind,
    document_key,
    to_keyed_rows,
    matches,
    text_or_empty,
)
from varve.llm.components import find_component_roots
from varve.operators.newest import get_first_row_per_key
from varve.sources.scratch import materialize, pin_lookup, workspace
from varve.sources.storage import Location

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_FINGERPRINT_BYTES = 8


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component, and is null only if no
    member has an id. A text shorter than a shingle is treated as one shingle. Null and blank texts
    have fingerprint 0, which is matched like any other. Each input row produces one output row and
    is grouped by its own text, regardless of its id.
    """
    fingerprints = compute_fingerprints(docs, shingle_words)
    return fingerprints.join(
        _select_representatives(fingerprints, max_distance), "fingerprint", "left"
    ).select(
        "key.doc_id",
        "fingerprint",
        coalesce("keeper", "key").doc_id.alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group: the one with the smallest id, nulls last.

    Full rows are only anti-joined against the keys to drop, unless a retained row also has exact
    duplicates to remove.
    """
    fingerprints = compute_fingerprints(docs, shingle_words)
    rows = to_keyed_rows(docs)
    members = fingerprints.join(
        _select_representatives(fingerprints, max_distance), "fingerprint"
    )
    members = members.groupBy(
        "key", (col("key") == col("keeper")).alias("stays")
    ).count()
    duplicate_keys = pin_lookup(members.filter("NOT stays OR count > 1"))
    exact_duplicates = rows.join(
        pin_lookup(duplicate_keys.filter("stays")), "key", "left_semi"
    )
    deduplicated = get_first_row_per_key(
        exact_duplicates, ["key"], [xxhash64(col("row").cast("string"))]
    )
    return (
        rows.join(duplicate_keys, "key", "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, the bitwise majority of its shingles' XXH64."""

    def hash_shingles(words: Column) -> Column:
        def hash_at(start: Column) -> Column:
            shingle = (get(words, start + i) for i in range(shingle_words))
            return xxhash64(concat_ws(" ", *shingle))

        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        return when(size(words) > 0, transform(starts, hash_at))

    def compute_simhash(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {"key": batch["key"], "fingerprint": _bitwise_majority(batch["hashes"])}
            )

    hashes = bind(matches(ascii_lower(text_or_empty()), _WORD_PATTERN), hash_shingles)
    hashed = docs.select(document_key().alias("key"), hashes.alias("hashes"))
    key_type = hashed.schema["key"].dataType.simpleString()
    with limit_batch_size(docs.sparkSession):
        return materialize(
            map_batches(hashed, compute_simhash, f"key {key_type}, fingerprint long")
        )


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: Location,
    max_list_size: int = 512,
) -> DataFrame:
    """Find all pairs ``node > parent`` of distinct fingerprints within ``max_distance`` bits.

    The result may contain duplicate pairs. ``max_list_size`` only controls how far posting lists
    are intersected, never which pairs are found. A list keyed on all the required bytes holds at
    most ``256 ** max_distance`` fingerprints.
    """
    if max_distance not in range(_FINGERPRINT_BYTES):
        raise ValueError(
            f"the distance must be from 0 to {_FINGERPRINT_BYTES - 1} bits"
        )
    min_matches = _FINGERPRINT_BYTES - max_distance
    join_keys = ["mask", "bytes"]
    # Start at this many key bytes: with fewer, even an average posting list is too long.
    depth = min(
        min_matches,
        math.ceil(math.log(max(fingerprints.count() / max_list_size, 2), 256)),
    )
    postings = _index_by_first_bytes(fingerprints, depth, max_distance)
    short_lists = []
    for last_position in range(depth + max_distance, _FINGERPRINT_BYTES):
        sizes = postings.groupBy(*join_keys).count()
        long_lists = pin_lookup(sizes.filter(col("count") > max_list_size), scratch)
        if long_lists.isEmpty():
            break
        short_lists.append(postings.join(long_lists, join_keys, "left_anti"))
        pending = materialize(
            postings.join(long_lists, join_keys, "left_semi"), scratch
        )
        postings = _split_by_next_byte(pending, last_position)

    index = reduce(DataFrame.unionByName, short_lists, postings).select(
        *join_keys, "fingerprint"
    )
    diff_bits = col("node").bitwiseXOR(col("parent"))
    byte_matches = (
        shiftright(diff_bits, 8 * i).bitwiseAND(0xFF) == 0
        for i in range(_FINGERPRINT_BYTES)
    )
    n_matches = reduce(add, (is_match.cast("int") for is_match in byte_matches))
    return (
        index.toDF(*join_keys, "node")
        .join(index.toDF(*join_keys, "parent"), join_keys)
        .filter((col("node") > col("parent")) & (n_matches >= min_matches))
        .filter(bit_count(diff_bits) <= max_distance)
        .select("node", "parent")
    )


def _index_by_first_bytes(
    fingerprints: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Index fingerprints by every possible set of a close pair's first ``depth`` matching bytes."""
    masks = (
        struct(
            lit(sum(0xFF << 8 * i for i in earlier)).cast("long").alias("mask"),
            lit(last).alias("position"),
        )
        for *earlier, last in combinations(range(depth + max_distance), depth)
    )
    return _extend_postings(fingerprints.select("fingerprint", inline(array(*masks))))


def _split_by_next_byte(postings: DataFrame, last_position: int) -> DataFrame:
    """Split each posting list on every byte after its key bytes, up to ``last_position``."""
    next_position = explode(sequence(col("position") + 1, lit(last_position))).alias(
        "position"
    )
    return _extend_postings(postings.select("fingerprint", "mask", next_position))


def _extend_postings(postings: DataFrame) -> DataFrame:
    """Extend each posting's ``mask`` and key bytes with the byte at ``position``."""
    mask = expr("mask | shiftleft(255L, 8 * position)")
    return postings.select(
        mask.alias("mask"),
        mask.bitwiseAND(col("fingerprint")).alias("bytes"),
        "fingerprint",
        "position",
    )


def _select_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each ``fingerprint`` in a multi-row group to the group's smallest key (``keeper``)."""
    with workspace(fingerprints.sparkSession, "simhash") as scratch:
        min_key = F.min("key").alias("key")
        row_count = count("*").alias("rows")
        nodes = materialize(
            fingerprints.groupBy("fingerprint").agg(min_key, row_count), scratch
        )
        roots = find_component_roots(
            find_close_pairs(nodes, max_distance, scratch), scratch
        )
        components = roots.union(roots.select("root", "root").distinct()).toDF(
            "fingerprint", "root"
        )
        members = nodes.join(components, "fingerprint", "left").filter(
            "rows > 1 OR root IS NOT NULL"
        )
        members = members.withColumn("root", coalesce("root", "fingerprint"))
        groups = pin_lookup(
            members.groupBy("root").agg(F.min("key").alias("keeper")), scratch
        )
        return pin_lookup(members.join(groups, "root").select("fingerprint", "keeper"))


def _bitwise_majority(hashes: pa.ListArray) -> np.ndarray:
    hash_bytes = hashes.values.to_numpy().view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)
    bits = np.zeros((len(hashes), 8 * _FINGERPRINT_BYTES), bool)
    for row, (start, stop) in enumerate(pairwise(hashes.offsets.to_pylist())):
        hash_bits = np.unpackbits(hash_bytes[start:stop]).reshape(
            -1, 8 * _FINGERPRINT_BYTES
        )
        bits[row] = hash_bits.sum(axis=0, dtype=np.uint32) > (stop - start) // 2
    return np.packbits(bits).view(np.int64)
