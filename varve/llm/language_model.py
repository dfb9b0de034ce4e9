"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) for perplexity scoring.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end marker. Begin
markers pad the context of a text's first words. N-grams are not pruned.

Each order takes one pass over the corpus and one shuffle, from the highest order down. The lower
orders need counts of *distinct* extensions, which would normally require grouping n-grams by
context, where a context such as "the" is a hot key. Instead, each occurrence of an extension that
occurs c times contributes 1 / c. All counts thus become plain sums keyed by the n-gram's own hash,
which are pre-aggregated before the shuffle and avoid skew regardless of the text.
"""

import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from xxhash import xxh3_64_intdigest

from varve.llm.batches import Batches, map_batches, session_setting, slices, split_words
from varve.llm.columns import select_id_and_text
from varve.llm.hash_arrays import BLOCK_SCHEMA, ShardedHashTable
from varve.sources.storage import Location
from varve.sources.task_files import is_mounted

# Indices into an n-gram's counts. The highest order stores only the first, which doubles as its
# adjusted count.
_OCCURRENCES = 0
_ADJUSTED = -1
_FOLLOWER_TOTAL = 1
_FOLLOWERS_BY_COUNT = slice(2, 5)
_COUNTS_PER_NGRAM = 6

# Words never contain spaces, so the leading space keeps these markers distinct from real words.
_BEGIN = xxh3_64_intdigest(b" begin")
_END = xxh3_64_intdigest(b" end")
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_METADATA_FILE = "model.json"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass
class NgramOrderStats:
    """The count table for one n-gram order, with totals over the n-grams that end in a token."""

    table: ShardedHashTable
    occurrences: int
    adjusted_total: int
    distinct: int
    counts_of_counts: list[int]

    @property
    def discounts(self) -> np.ndarray:
        """Discounts for counts k = 0, 1, 2 and 3+. Invalid estimates fall back to k / 2."""
        n = [0, *self.counts_of_counts]
        discounts = [0.0]
        for k in (1, 2, 3):
            ratio = n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] if n[1] and n[k] else 0
            estimate = k - (k + 1) * ratio
            discounts.append(estimate if 0 < estimate < k else k / 2)
        return np.array(discounts)


@dataclass
class NgramModel:
    """A persisted n-gram model. ``orders[0]`` holds the unigrams."""

    orders: list[NgramOrderStats]

    @classmethod
    def load(cls, model_dir: Location) -> "NgramModel":
        """Load a model saved by :func:`train_model`."""
        orders = [
            NgramOrderStats(**order | {"table": ShardedHashTable(**order["table"])})
            for order in (model_dir / _METADATA_FILE).read_json()["orders"]
        ]
        for order in orders:
            _distribute_table(model_dir.spark, order.table)
        return cls(orders)

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training corpus."""
        return self.orders[0].occurrences

    def token_probabilities(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's probability and training count, and the text boundary offsets."""
        ngrams, bounds = _ngram_hashes(texts, len(self.orders))
        is_token = ngrams[0] != _BEGIN
        unigrams = self.orders[0]
        n1, n2, *_ = unigrams.counts_of_counts
        probability = np.full(len(is_token), 1 / (unigrams.distinct + 1))
        total = np.full(len(is_token), unigrams.adjusted_total)
        followers = np.array([[n1], [n2], [unigrams.distinct - n1 - n2]])
        for order, hashes in zip(self.orders, ngrams):
            counts = order.table.look_up(hashes)
            discounts = order.discounts
            discounted = (
                counts[_ADJUSTED]
                - discounts[np.minimum(counts[_ADJUSTED], 3).astype(np.intp)]
            )
            interpolated = discounted + (discounts[1:] @ followers) * probability
            np.divide(interpolated, total, out=probability, where=total > 0)
            if order is unigrams:
                occurrences = counts[_OCCURRENCES][is_token]
            if order is not self.orders[-1]:
                total = np.roll(counts[_FOLLOWER_TOTAL], 1)
                followers = np.roll(counts[_FOLLOWERS_BY_COUNT], 1, axis=1)
        return probability[is_token], occurrences, bounds - np.arange(len(bounds))


def train_model(
    docs: DataFrame,
    model_dir: Location,
    order: int = 3,
    shard_text_bytes: int = 12 << 20,
) -> NgramModel:
    """Count the n-grams in ``docs`` and save the model to a directory shared by the executors.

    A null text yields only an end marker, and duplicate rows are counted each time. With empty
    input the model contains only the unknown token, with probability 1.

    A task that writes a shard needs about 20 times ``shard_text_bytes`` of memory. Set it as high
    as the executors allow, since counting and scoring slow down with many thousands of shards.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    texts = select_id_and_text(docs).select("text")
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shard_bits = math.ceil(
        math.log2(max(2, n_partitions, total_bytes / shard_text_bytes))
    )

    orders: list[NgramOrderStats] = []
    for length in range(order, 0, -1):
        table_dir = model_dir.fresh_child(f"order-{length}")
        table_dir.make_folder()
        table = ShardedHashTable(
            table_dir.qualified,
            _COUNTS_PER_NGRAM if orders else 1,
            shard_bits,
            64 if length == 1 else 32,
        )
        # Have Spark delete the shuffle files when the job ends rather than at a later GC.
        with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
            orders.insert(
                0, _count_ngrams(texts, length, table, orders[0] if orders else None)
            )
        _distribute_table(spark, table)
    model = NgramModel(orders)
    (model_dir / _METADATA_FILE).write_json(asdict(model))
    return model


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score each document's full text without a shuffle. A null text yields only an end marker.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the log10
    probability), ``perplexity``, and the baseline ``base_score``: the log10 probability under a
    unigram model with add-0.5 smoothing.
    """
    base_total = model.train_tokens + 0.5 * (model.orders[0].distinct + 1)

    def score_batches(batches: Batches) -> Batches:
        for batch in slices(batches):
            probability, counts, bounds = model.token_probabilities(batch["text"])
            starts = bounds[:-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(bounds),
                    "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                    "base_score": np.add.reduceat(
                        np.log10((counts + 0.5) / base_total), starts
                    ),
                    "score": np.add.reduceat(np.log10(probability), starts),
                }
            )

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    scores = map_batches(select_id_and_text(docs), score_batches, schema)
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def _count_ngrams(
    texts: DataFrame,
    length: int,
    table: ShardedHashTable,
    higher_order: NgramOrderStats | None,
) -> NgramOrderStats:
    def compute_partial_counts(batches: Batches) -> Batches:
        for batch in slices(batches):
            ngrams, _ = _ngram_hashes(batch["text"], length + bool(higher_order))
            counts = [np.ones(len(ngrams[0]))]
            if higher_order:
                counts += _extension_contributions(
                    higher_order.table.look_up(ngrams[-1]), ngrams[0] != _BEGIN
                )
            yield table.partial_sums(ngrams[length - 1], counts)

    def write_shards(blocks: Batches) -> Batches:
        for shard, hashes, counts in table.total_sums(blocks):
            table.write_shard(shard, hashes, counts)
            occurrences, adjusted = counts[[_OCCURRENCES, _ADJUSTED]][
                :, hashes != _BEGIN
            ]
            totals = [occurrences.sum(), adjusted.sum(), len(adjusted)]
            totals += [np.count_nonzero(adjusted == k) for k in (1, 2, 3, 4)]
            yield pa.record_batch({"shard": [shard], "totals": [totals]})

    blocks = map_batches(texts, compute_partial_counts, BLOCK_SCHEMA).repartitionById(
        2**table.shard_bits, "shard"
    )
    shard_stats = map_batches(
        blocks, write_shards, "shard long, totals array<long>"
    ).collect()
    table.filled_shards = sorted(row.shard for row in shard_stats)
    totals = sum(
        (np.array(row.totals) for row in shard_stats), np.zeros(7, np.int64)
    ).tolist()
    return NgramOrderStats(table, *totals[:3], counts_of_counts=totals[3:])


def _extension_contributions(
    extension_counts: np.ndarray, is_token: np.ndarray
) -> list[np.ndarray]:
    """Return each position's contribution to the n-gram counts, given the (n + 1)-gram counts.

    The (n + 1)-gram ending at a position is a left extension of the n-gram ending there, and a
    right extension of the n-gram ending at the previous position.
    """
    weight = is_token / np.maximum(extension_counts[_OCCURRENCES], 1)
    next_weight = np.roll(weight, -1)
    next_count = np.roll(extension_counts[_ADJUSTED], -1)
    by_count = [next_weight * (np.minimum(next_count, 3) == k) for k in (1, 2, 3)]
    return [next_weight * next_count, *by_count, weight]


def _ngram_hashes(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return per-order hashes of the n-grams ending at each marker or word, and the text bounds."""
    words = split_words(pc.ascii_lower(texts))
    bounds = words.bounds + 2 * np.arange(len(words.bounds))
    tokens = np.zeros(bounds[-1], np.uint64)
    tokens[bounds[:-1]], tokens[bounds[1:] - 1] = _BEGIN, _END
    tokens[tokens == 0] = words.hashes()
    ngrams = [tokens]
    while len(ngrams) < order:
        context = np.roll(ngrams[-1], 1) * np.uint64(_HASH_MULTIPLIER)
        ngrams.append((context ^ (context >> 32)) + tokens)
        ngrams[-1][bounds[:-1]] = _BEGIN
    return ngrams, bounds


def _distribute_table(spark: SparkSession, table: ShardedHashTable) -> None:
    """Copy the table to each executor, unless workers can memory-map it from a mounted path."""
    if not is_mounted(table.folder):
        spark.sparkContext.addFile(table.folder, recursive=True)
