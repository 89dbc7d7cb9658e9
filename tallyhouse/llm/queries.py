"""Run the operators with production settings on a directory containing one ``<table>.parquet`` per table.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) and ``embeddings``
(vec_id, embedding). Large outputs are reported as SHA-256 digests, which can be used to compare runs.
"""

from __future__ import annotations

import os
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tallyhouse.llm.bpe import decode_ids, encode, iter_id_batches
from tallyhouse.llm.chosen_path import ChosenPathConfig, find_near_duplicates
from tallyhouse.llm.language_model import score_texts
from tallyhouse.llm.mentions import PII_PATTERNS
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.nn_descent import find_near_duplicate_vectors
from tallyhouse.llm.personal_data import DISCOVERED_KIND, find_personal_data
from tallyhouse.llm.quality import apply_rules, classify, fit_classifier, fit_rules
from tallyhouse.llm.sharding import record_size, shuffle_into_shards, write_shards
from tallyhouse.llm.vocabulary import Vocabulary
from tallyhouse.scratch import new_scratch_folder

VOCABULARY_FILE = "word_bpe_49k.json"
SHARDS = 24

# Documents are split into five folds by id. Each model holds out one fold for evaluation.
_NUM_FOLDS = 5
_QUALITY_TEST_FOLD = 0
_LANGUAGE_TEST_FOLD = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the quality models' test fold."""
    return read_table(spark, data_dir, "labels").filter(~_in_fold(_QUALITY_TEST_FOLD))


def load_production_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood under a Pitman-Yor bigram model trained on four of the five folds."""
    scores = score_texts(
        read_table(spark, data_dir, "documents"), ~_in_fold(_LANGUAGE_TEST_FOLD)
    )
    return scores.selectExpr(
        "doc_id",
        "NOT training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 80% of their word bigrams and pick one representative per cluster."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), ChosenPathConfig(shingle_words=2)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95 and pick one representative per cluster."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning its token count and digests of the token ids and decoded text."""
    vocabulary = load_production_vocabulary(tokenizer_dir)

    # Decode and hash in the encoder's Python worker so the ids and decoded texts are never sent back to the JVM.
    def compute_digests(id_lists: pa.Array) -> pa.Array:
        rows = [
            (
                len(ids),
                sha256(ids.values.to_numpy().astype("<u4")).hexdigest(),
                sha256(text.as_buffer()).hexdigest(),
            )
            for batch in iter_id_batches(id_lists)
            for ids, text in zip(batch, decode_ids(vocabulary, batch))
        ]
        return pa.array(
            rows,
            pa.struct(
                {
                    "n_tokens": pa.int64(),
                    "ids_sha256": "string",
                    "decoded_sha256": "string",
                }
            ),
        )

    digest_udf = arrow_udf(
        compute_digests, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    documents = read_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id", digest_udf(encode("text", vocabulary)).alias("digest")
    ).select("doc_id", "digest.*")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's quality score and prediction. Labels of ``held_out`` rows are excluded from training."""
    documents = read_table(spark, data_dir, "documents")
    scored = classify(
        documents, fit_classifier(documents, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", _in_fold(_QUALITY_TEST_FOLD).alias("held_out"), "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each text: counts by kind, a digest of the spans matched by format, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_PATTERNS
        ),
        sha2(serialize_spans(filter_spans(*PII_PATTERNS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        size(filter_spans(DISCOVERED_KIND)).cast("long").alias("n_discovered"),
    )


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus at its original size, moving the source distribution 75% of the way to uniform."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def shard_manifest(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Shuffle the corpus into shards with equal row counts, write them, and return a manifest of the written records.

    Shards are written to ``output_path``, which must not exist, or to a scratch directory by default.
    """
    sharded_df = shuffle_into_shards(read_table(spark, data_dir, "documents"), SHARDS)
    output_path = output_path or new_scratch_folder(spark, "shards")
    write_shards(sharded_df, output_path)
    written_df = spark.read.schema(sharded_df.schema).parquet(output_path)
    return written_df.select(
        "doc_id",
        record_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's counts and whether it passes the base rules and the monotone rules trained on the labels."""
    documents = read_table(spark, data_dir, "documents")
    scored = apply_rules(
        documents, fit_rules(documents, read_training_labels(spark, data_dir))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "rule_score")


def _in_fold(fold: int) -> Column:
    """Return a predicate for membership in ``fold``. Documents with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % _NUM_FOLDS).eqNullSafe(fold)
