"""Detect and mask PII by bootstrapping from seed values, based on Snowball (Agichtein and Gravano, 2000).

Email addresses, IP addresses, card numbers and phone numbers are matched by format, and secrets by the preceding
credential name. These matches are the seeds. Patterns are the context words around seeds and around all other
identifier-like tokens. Patterns and distinct values form a bipartite graph over which Spark iteratively propagates
scores: a pattern's confidence depends on the trust scores of its values, and a value's trust score depends on the
reliable patterns that match it. Any non-seed token matched by a reliable pattern is labelled ``identifier``.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    product,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.mentions import (
    PII_PATTERNS,
    SECRET,
    PREFILTER_PATTERN,
    find_mentions,
    mask_spans,
)
from tallyhouse.llm.rows import document_key, pack_row
from tallyhouse.llm.texts import map_texts
from tallyhouse.operators.lookup import lookup
from tallyhouse.scratch import materialize, workspace

DISCOVERED_KIND = "identifier"
PII_KINDS = (*PII_PATTERNS, SECRET, DISCOVERED_KIND)

_MENTIONS_SCHEMA = "array<struct<kind: string, start: long, end: long, value: string, patterns: array<string>>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern bootstrapping.

    A pattern's confidence is ``sum(trust) / (n_values + doubt)`` over its distinct values, where ``doubt`` is a
    smoothing term. A pattern is reliable if its confidence is at least ``least_confidence``; by default, matching
    six seeds and no other values is enough. A discovered value's trust is capped at ``damping`` times that of a seed,
    which limits semantic drift across ``iterations``.
    """

    iterations: int = 3
    least_confidence: float = 0.75
    doubt: float = 2.0
    damping: float = 0.9


def find_personal_data(
    documents: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    known_values: DataFrame | None = None,
) -> DataFrame:
    """Add a ``spans`` column of PII matches: ``kind``, ``start`` and exclusive ``end``, in code points.

    Spans are sorted in ``PII_KINDS`` order, then by start offset. Seed spans of different kinds may overlap;
    discovered spans never do. ``known_values`` can supply extra seeds, such as customer numbers, in a ``value`` column.

    Null or empty texts have no spans, and long texts are not truncated. Values are deduplicated per pattern, and the
    confidence threshold is inclusive. All rows are preserved, including those with null or duplicate ids. An existing
    ``spans`` column is overwritten, and empty input returns an empty result.
    """
    keyed_rows = documents.select(document_key(), pack_row(documents, {"spans"}))
    with_spans = lookup(
        keyed_rows, _find_spans_by_document(documents, config, known_values), ["key"]
    )
    return with_spans.selectExpr("row.*", "coalesce(spans, array()) AS spans")


def mask_personal_data(
    documents: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    known_values: DataFrame | None = None,
) -> DataFrame:
    """Replace each span detected by :func:`find_personal_data` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Texts without spans, including nulls, and all other
    columns are unchanged.
    """
    keyed_rows = documents.select(document_key(), pack_row(documents))
    with_spans = lookup(
        keyed_rows, _find_spans_by_document(documents, config, known_values), ["key"]
    )
    # Only texts with spans are serialized to the Python worker.
    masked = arrow_udf(_mask_texts, "string")(
        expr("IF(spans IS NULL, NULL, CAST(row.text AS string))"), "spans"
    )
    return with_spans.select(
        col("row").withField("text", coalesce(masked, "row.text")).alias("row")
    ).select("row.*")


def find_reliable_patterns(
    documents: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    known_values: DataFrame | None = None,
) -> DataFrame:
    """Return each reliable ``pattern`` with its distinct value count (``n_values``) and ``confidence``."""
    with workspace(documents.sparkSession) as persist_result:
        return persist_result(
            _score_patterns(_materialize_mentions(documents, known_values), config)
        )


def _find_spans_by_document(
    documents: DataFrame, config: BootstrapConfig, known_values: DataFrame | None
) -> DataFrame:
    with workspace(documents.sparkSession) as persist_result:
        mentions = _materialize_mentions(documents, known_values)
        candidates = mentions.filter("kind IS NULL").selectExpr(
            "key", "start", "end", "explode(patterns) AS pattern"
        )
        discovered = lookup(
            candidates, _score_patterns(mentions, config), ["pattern"], how="left_semi"
        )
        spans = mentions.filter("kind IS NOT NULL").select(
            "key", "kind", "start", "end"
        )
        spans = spans.union(
            discovered.select("key", lit(DISCOVERED_KIND), "start", "end")
        )
        kind_rank = array_position(lit(list(PII_KINDS)), col("kind"))
        ranked_span = struct(kind_rank, struct("kind", "start", "end").alias("span"))
        return persist_result(
            spans.groupBy("key").agg(
                sort_array(collect_set(ranked_span))["span"].alias("spans")
            )
        )


def _materialize_mentions(
    documents: DataFrame, known_values: DataFrame | None
) -> DataFrame:
    """Extract and materialize all mentions with their values hashed. Mentions with a non-null ``kind`` are seeds."""
    prefiltered = documents.filter(col("text").rlike(PREFILTER_PATTERN))
    mentions = prefiltered.select(
        document_key(), inline(map_texts(_find_mentions, _MENTIONS_SCHEMA, "text"))
    )
    mentions = materialize(mentions.withColumn("value", xxhash64("value")))
    if known_values is None:
        return mentions
    known_hashes = known_values.selectExpr(
        "xxhash64(CAST(value AS string)) AS value", f"'{DISCOVERED_KIND}' AS known"
    ).distinct()
    joined = lookup(mentions, materialize(known_hashes), ["value"])
    return materialize(
        joined.withColumn("kind", coalesce("kind", "known")).drop("known")
    )


def _score_patterns(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    edges = materialize(
        mentions.selectExpr("explode(patterns) AS pattern", "value", "kind")
        .groupBy("pattern", "value")
        .agg(expr("any(kind IS NOT NULL) AS seed"))
    )

    def select_reliable_patterns(weighted_edges: DataFrame) -> DataFrame:
        confidence = f"sum(IF(seed, 1D, coalesce(trust, 0D))) / (count(*) + {config.doubt}D) AS confidence"
        scored = weighted_edges.groupBy("pattern").agg(
            count("*").alias("n_values"), expr(confidence)
        )
        return materialize(scored.filter(col("confidence") >= config.least_confidence))

    patterns = select_reliable_patterns(edges.withColumn("trust", lit(0.0)))
    for _ in range(config.iterations - 1):
        matched_edges = lookup(
            edges.filter("NOT seed"), patterns, ["pattern"], how="inner"
        )
        error_prob = product(1 - col("confidence"))
        value_scores = materialize(
            matched_edges.groupBy("value").agg(
                (config.damping * (1 - error_prob)).alias("trust")
            )
        )
        patterns = select_reliable_patterns(lookup(edges, value_scores, ["value"]))
    return patterns


def _find_mentions(texts: pa.Array) -> pa.Array:
    span_fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    mention_type = pa.struct(
        [*span_fields, ("value", pa.string()), ("patterns", pa.list_(pa.string()))]
    )
    return pa.array(
        [list(find_mentions(text)) for text in _decode_strings(texts)],
        pa.list_(mention_type),
    )


def _mask_texts(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    masked = [
        mask_spans(text, (tuple(span.values()) for span in spans)) if spans else None
        for text, spans in zip(
            _decode_strings(texts.fill_null("")), span_lists.to_pylist()
        )
    ]
    return pa.array(masked, pa.string())


def _decode_strings(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
