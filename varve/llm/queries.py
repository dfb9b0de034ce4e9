"""Run each corpus operator with its production settings on a directory of exported tables.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as
Parquet. Reports return counts and digests, so two runs can be compared without transferring text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from varve.llm.attention import GatedAttention
from varve.llm.decontamination import contamination_report
from varve.llm.extraction import extract_main_text
from varve.llm.identifiers import IDENTIFIER_TYPES
from varve.llm.language_model import score_documents, train_model
from varve.llm.neighbours import quantise, top_inner_products
from varve.llm.packing import chunk_documents, assign_to_sequences
from varve.llm.quality import score_quality, train_classifier
from varve.llm.sanitisation import find_personal_data
from varve.llm.simhash import near_duplicate_groups
from varve.llm.tokens import count_tokens, get_tokenizer_path
from varve.llm.warc import read_records, write_archives
from varve.sources.scratch import scratch_folder
from varve.sources.storage import Location

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
TOKEN_LIMIT = 2048
QUALITY_THRESHOLD = 0.7

_SMALL_TABLE_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported Parquet table."""
    return spark.read.parquet((Location(spark, data_dir) / f"{name}.parquet").escaped)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing its host's template."""
    texts = extract_main_text(read_repartitioned_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 25% of the documents for model evaluation."""
    docs = read_repartitioned_table(spark, data_dir, "documents")
    return score_quality(docs, quality_model(docs, data_dir)).select(
        "doc_id",
        _is_quality_test().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def quality_model(docs: DataFrame, data_dir: str) -> GatedAttention:
    """Train the classifier on the quality labels of the training split."""
    labels = read_table(docs.sparkSession, data_dir, "labels").filter(
        ~_is_quality_test()
    )
    return train_classifier(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_layout(read_repartitioned_table(spark, data_dir, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Assign document chunks to sequences, replacing each chunk's token ids with a checksum."""
    chunks = chunk_documents(docs, get_tokenizer_path(TOKENIZER), END_OF_DOCUMENT)
    checksum = crc32("ids").alias("ids_crc32")
    return assign_to_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on 80% of the corpus."""
    docs = read_repartitioned_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, folds=5)
    model = train_model(docs.filter(~held_out), scratch_folder(spark, "language-model"))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's identifier counts, identifier span digest and spans to redact."""

    def serialise_spans(spans: Column) -> Column:
        texts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(texts, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    names = [kind.name for kind in IDENTIFIER_TYPES]
    return find_personal_data(
        read_repartitioned_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(size(filter_spans(name)).cast("long").alias(f"n_{name}") for name in names),
        sha2(serialise_spans(filter_spans(*names)), 256).alias("base_sha256"),
        serialise_spans(col("spans")).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the token limit."""
    counts = count_tokens(
        read_repartitioned_table(spark, data_dir, "documents"),
        get_tokenizer_path(TOKENIZER),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        read_repartitioned_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 inner-product neighbours of each embedding whose id is divisible by 100."""
    vector = quantise(col("embedding"), 1024).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back each record's metadata."""
    folder = scratch_folder(spark, "archives")
    index = write_archives(read_repartitioned_table(spark, data_dir, "pages"), folder)
    return read_records(folder, index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs = read_repartitioned_table(spark, data_dir, "documents")
    return contamination_report(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def read_repartitioned_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table, repartitioning across all cores if a few small files limit parallelism."""
    table = read_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    needs_repartition = (
        len(table.inputFiles()) < cores
        and (Location(spark, data_dir) / f"{name}.parquet").size_bytes()
        < _SMALL_TABLE_BYTES
    )
    return table.repartition(cores) if needs_repartition else table


def _is_in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _is_quality_test() -> Column:
    return _is_in_fold(2, folds=4)
