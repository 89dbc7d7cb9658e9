from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

from tallyhouse.llm.queries import read_table, shard_manifest
from tallyhouse.llm.sharding import (
    ShuffleConfig,
    fisher_yates,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, uses_python_udf, with_conflicting_columns


def assert_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    sizes = list(map(len, slots_by_shard))
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1


def test_fisher_yates_samples_permutations_uniformly(spark):
    permutations = spark.range(24_000).select(
        fisher_yates(lit([0, 1, 2, 3]), col("id")).alias("order")
    )
    counts = {
        tuple(order): count
        for order, count in permutations.groupBy("order").count().collect()
    }
    assert len(counts) == 24 and all(sorted(order) == [0, 1, 2, 3] for order in counts)
    # A chi-squared statistic with 23 degrees of freedom exceeds 50 with a probability of about 0.001.
    assert sum((count - 1000) ** 2 / 1000 for count in counts.values()) < 50


def test_order_is_random_and_depends_on_seed_but_not_partitioning(corpus, tmp_path):
    documents = corpus(["same text"] * 3001)

    def get_shuffled_ids(df, seed: int) -> list[int]:
        rows = shuffle_into_shards(
            df, 7, ShuffleConfig(seed, bucket_rows=100)
        ).collect()
        assert_balanced_and_contiguous(rows, 7)
        return [
            row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))
        ]

    doc_ids = get_shuffled_ids(documents, 0)
    assert sorted(doc_ids) == list(range(3001))
    assert (
        abs(np.corrcoef(doc_ids, range(3001))[0, 1]) < 0.06
        and abs(np.mean(np.diff(doc_ids) > 0) - 0.5) < 0.02
    )
    assert (
        doc_ids
        == get_shuffled_ids(documents.repartition(5), 0)
        != get_shuffled_ids(documents, 1)
    )

    sharded = shuffle_into_shards(documents, 7, ShuffleConfig(bucket_rows=100))
    assert not uses_python_udf(sharded)
    write_shards(sharded, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == doc_ids


def test_preserves_edge_case_and_heavily_duplicated_rows(corpus):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "long " * 10**6),
        *[(None, "no id")] * 300,
        *[(1, "copy")] * 700,
    ]
    documents = with_conflicting_columns(corpus(rows), "bucket", "slot")
    sharded = shuffle_into_shards(documents, 24, ShuffleConfig(bucket_rows=50))
    assert sharded.columns == [*documents.columns[:-1], "shard", "slot"]
    actual = sharded.collect()
    assert Counter((row.doc_id, row.text, row.bucket) for row in actual) == Counter(
        (*row, "mine") for row in rows
    )
    assert_balanced_and_contiguous(actual, 24)
    assert len({row.shard for row in actual if row.text == "no id"}) == 24


def test_handles_fewer_rows_than_shards_and_empty_input(corpus):
    assert_balanced_and_contiguous(
        shuffle_into_shards(corpus(["a", "b"]), 24).collect(), 24
    )
    assert shuffle_into_shards(corpus([]), 24).collect() == []


def test_shard_manifest_on_sample_data(spark, sample_dir):
    actual = shard_manifest(spark, sample_dir).collect()
    assert_balanced_and_contiguous(actual, 24)
    texts = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, sample_dir, "documents").collect()
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)
