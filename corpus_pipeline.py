"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing
`documents.parquet` and `labels.parquet`. All stages except the last preserve the input columns. Null ids,
null texts, duplicate rows and empty input are handled as documented by each stage's operator.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.llm.lines import remove_repeated_lines
from gatelag.llm.mixing import count_words, mix_sources, plan_mix, assign_source_weights
from gatelag.llm.near_duplicates import drop_near_duplicates
from gatelag.llm.packing import TOKENIZER_FILE, pack_documents
from gatelag.llm.quality_classifier import fit_quality_model, filter_by_quality
from gatelag.llm.tokens import broadcast_tokenizer
from gatelag.workspace import new_scratch_path

# A document that loses at least this fraction of its bytes to line deduplication is treated as a near-duplicate.
DUPLICATE_FRACTION_THRESHOLD = 0.8


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the compression classifier on the labels and drop the documents it rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return filter_by_quality(docs, fit_quality_model(docs, labels))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that consist mostly of such lines.

    A near-duplicate document retains only its most heavily edited lines, which no longer resemble the original,
    so the next stage would miss it. A document is dropped if it has no words left or has lost at least
    `DUPLICATE_FRACTION_THRESHOLD` of its bytes. Unchanged documents are always kept.
    """
    metadata = F.struct("*").dropFields("text").alias("rest")
    cleaned = remove_repeated_lines(
        docs.select("doc_id", "text", F.octet_length("text").alias("n_bytes"), metadata)
    )
    removed_bytes = F.col("n_bytes") - F.octet_length("text")
    should_drop = (
        removed_bytes >= DUPLICATE_FRACTION_THRESHOLD * F.col("n_bytes")
    ) | ~F.col("text").rlike(r"\S")
    updated_columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.filter((F.col("n_removed_lines") == 0) | ~should_drop).select(
        *[
            updated_columns.get(name, F.col("rest")[name]).alias(name)
            for name in docs.columns
        ]
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that the sources, sorted by name, have weights 5, 2, 1 and so on."""
    sizes = docs.select("source", count_words("text").alias("size"))
    return mix_sources(docs, plan_mix(assign_source_weights(sizes)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mixed documents and pack them into 2,048-token sequences. Return one row per piece, with its ids."""
    tokenizer = broadcast_tokenizer(
        spark, f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )
    return pack_documents(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages in order, writing each result to a directory named after its stage and reading it back."""
    output_dir = output_dir or new_scratch_path(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(
            f"{output_dir}/{name}"
        )
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
