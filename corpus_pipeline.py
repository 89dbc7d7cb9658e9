"""Corpus preprocessing pipeline: quality filtering, near-deduplication, PII masking, source mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result is checkpointed
as Parquet under ``spark.checkpoint.dir`` and read back, so losing an executor never recomputes an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm.bpe import encode_documents
from tallyhouse.llm.chosen_path import drop_near_duplicates
from tallyhouse.llm.mixing import resample_documents
from tallyhouse.llm.personal_data import mask_personal_data
from tallyhouse.llm.quality import drop_rejected, fit_classifier
from tallyhouse.llm.queries import (
    load_production_vocabulary,
    read_table,
    read_training_labels,
)
from tallyhouse.scratch import release, workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and drop the documents it rejects.

    Each row is classified on its full text only, with null treated as empty. If no document is labelled, all are kept.
    """
    return drop_rejected(
        docs, fit_classifier(docs, read_training_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id in each group.

    Exact duplicate rows are also removed. Texts with no words, including nulls, are always kept.
    """
    return drop_near_duplicates(docs)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus to its original size, downsampling large sources and upsampling small ones.

    Null sources form one group, null or empty text counts as one token, and duplicate rows are sampled together.
    """
    return resample_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``token_ids`` and ``n_tokens``. All rows are kept, and null or empty text yields no tokens."""
    return encode_documents(docs, load_production_vocabulary())


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("pii", mask),
    ("mix_sources", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Extra columns pass through; empty input gives empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with workspace(spark) as checkpoint:
            result = checkpoint(stage(spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs
