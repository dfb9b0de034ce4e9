"""Pipeline that turns raw documents into token ids for packed training sequences.

Each stage takes a session, the previous stage's output, and the directory of the exported tables.
All stages except the last preserve their input columns, including any extra ones. Null text is
treated as empty, ids may be null or duplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from varve.llm.decontamination import drop_contaminated
from varve.llm.packing import chunk_documents, assign_to_sequences
from varve.llm.quality import filter_by_quality
from varve.llm.queries import (
    END_OF_DOCUMENT,
    QUALITY_THRESHOLD,
    TOKENIZER,
    quality_model,
    read_table,
    read_repartitioned_table,
)
from varve.llm.sanitisation import sanitise
from varve.llm.simhash import drop_near_duplicates
from varve.llm.tokens import get_tokenizer_path
from varve.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no usable labels."""
    return filter_by_quality(docs, quality_model(docs, sf_dir), QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark or contain an entire item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact identifiers and sensitive terms and recompute ``n_chars``. No rows are dropped."""
    sanitised_df = sanitise(docs)
    if "n_chars" not in sanitised_df.columns:
        return sanitised_df
    return sanitised_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks and assign each chunk a position in a 4096-token sequence.

    Chunks keep their ``ids``, which :func:`varve.llm.packing.build_sequences` concatenates and pads.
    """
    chunks_df = chunk_documents(docs, get_tokenizer_path(TOKENIZER), END_OF_DOCUMENT)
    checksum = crc32("ids").alias("ids_crc32")
    return assign_to_sequences(
        chunks_df.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared folder."""
    docs = read_repartitioned_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
