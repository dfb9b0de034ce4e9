"""Document quality classifier that uses attention to weight every passage of a document."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, octet_length, struct, xxhash64

from varve.llm.attention import GatedAttention, fit
from varve.llm.batches import Batches, group_offsets, map_batches, slices
from varve.llm.columns import document_key, select_id_and_text, text_or_empty
from varve.llm.passages import N_FEATURES, Passages, split_passages
from varve.sources.scratch import pin_lookup, workspace
from varve.sources.shipping import ship_library

# Feature extraction needs about 40 times the text size in memory.
_SLICE_BYTES = 1 << 20
_SAMPLE_SCHEMA = "draw long, label double, features array<float>, words array<short>, sizes array<long>"


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_text_bytes: int = 128 << 20,
) -> GatedAttention:
    """Train a classifier on full texts, given ``labels`` with ``doc_id`` and a 0/1 ``label``.

    The model is fitted on a hash-ordered sample, capped at ``max_documents`` texts and
    ``max_text_bytes`` in total. Other label values, null ids and unmatched labels are ignored.
    Duplicate rows count once, and multiple labels for a document are averaged. An empty sample
    gives no evidence for rejecting a text, so the model then scores every text as 1.
    """

    def extract_features(batches: Batches) -> Batches:
        for batch in slices(batches, size=_SLICE_BYTES):
            features, words, sizes, passages_per_text = split_passages(batch["text"])
            offsets = group_offsets(passages_per_text)
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "label": batch["label"],
                    "features": pa.ListArray.from_arrays(
                        offsets * N_FEATURES, features.ravel()
                    ),
                    "words": pa.ListArray.from_arrays(
                        group_offsets(sizes)[offsets], words.view(np.int16)
                    ),
                    "sizes": pa.ListArray.from_arrays(offsets, sizes),
                }
            )

    with workspace(docs.sparkSession, "quality") as scratch:
        texts = select_id_and_text(docs).withColumn("draw", xxhash64(document_key()))
        sampled_labels = pin_lookup(
            _sample_training_data(texts, labels, max_documents, max_text_bytes), scratch
        )
        sample = texts.join(sampled_labels, "draw").dropDuplicates(["draw"])
        table = (
            map_batches(sample, extract_features, _SAMPLE_SCHEMA)
            .toArrow()
            .sort_by("draw")
        )
    if not table.num_rows:
        return GatedAttention.untrained(log_odds=np.inf)
    features, words, sizes = (
        pc.list_flatten(column).to_numpy() for column in table.columns[2:]
    )
    passage_counts = pc.list_value_length(table["sizes"]).to_numpy()
    passages = Passages(
        features.reshape(-1, N_FEATURES), words.view(np.uint16), sizes, passage_counts
    )
    return fit(passages, table["label"].to_numpy())


def score_quality(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Return each row's ``doc_id`` and ``score`` (the probability of label 1) without a shuffle.

    The score depends only on the text. A null or empty text is scored as one empty passage.
    """
    return _with_scores(select_id_and_text(docs), model).select("row.doc_id", "score")


def filter_by_quality(
    docs: DataFrame, model: GatedAttention, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns."""
    return _with_scores(docs, model).filter(col("score") >= threshold).select("row.*")


def _with_scores(docs: DataFrame, model: GatedAttention) -> DataFrame:
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = slices([pa.record_batch({"text": texts})], size=_SLICE_BYTES)
        scores = [
            model.forward(split_passages(batch["text"])).scores for batch in batches
        ]
        return pa.array(np.concatenate([[], *scores]))

    ship_library(docs.sparkSession)
    return docs.select(struct("*").alias("row"), score(text_or_empty()).alias("score"))


def _sample_training_data(
    texts: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Return the sampling hash (``draw``) and ``label`` of each sampled text.

    The unpartitioned window processes at most ``max_documents`` rows.
    """
    labels_by_doc = labels.filter(col("label").isin(0, 1)).groupBy("doc_id")
    sizes = texts.select(
        "doc_id", "draw", octet_length("text").alias("size")
    ).distinct()
    candidates = (
        sizes.filter(col("size") <= max_bytes)
        .join(labels_by_doc.agg(avg("label").alias("label")), "doc_id")
        .orderBy("draw")
        .limit(max_documents)
    )
    within_budget = F.sum("size").over(Window.orderBy("draw")) <= max_bytes
    return (
        candidates.withColumn("within", within_budget)
        .filter("within")
        .select("draw", "label")
    )
