from __future__ import annotations

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tallyhouse.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    junk,
    needs_tokenizers,
    prose,
    with_conflicting_columns,
)

pytestmark = needs_tokenizers

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write a corpus with prose (IDs 0-199), junk (200-239), two duplicates, a synthetic email and edge-case rows."""
    rng = Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        (prose if doc_id < 200 else junk)(rng, rng.randint(80, 160))
        for doc_id in range(240)
    ]
    texts[10] += " write to ann@example.org"
    texts += [texts[0], texts[1] + " postscript", prose(rng, 5000)]
    rows = [
        (doc_id, text, "xx", "large" if doc_id % 5 else "small", len(text))
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[2], *((None, text, None, None, None) for text in EDGE_CASE_TEXTS)]
    documents = with_conflicting_columns(
        spark.createDataFrame(rows, COLUMNS), "score", "spans", "epoch"
    )
    documents.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id < 200)) for doc_id in range(0, 240, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_transforms_rows_and_preserves_input_columns(spark, corpus_dir):
    input_df = stage_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        stage_df = materialize(stage(spark, stage_df, corpus_dir))
        assert stage_df.dtypes[: len(input_df.columns)] == input_df.dtypes
        results.append([row for row in stage_df.collect() if row.doc_id is not None])
    filtered, deduplicated, masked, mixed, encoded = results

    assert sorted(row.doc_id for row in filtered) == sorted(
        [*range(200), 2, 240, 241, 242]
    )
    assert sorted(row.doc_id for row in deduplicated) == [*range(200), 242]
    (changed,) = set(masked) - set(deduplicated)
    assert (
        changed.doc_id == 10
        and changed.text.endswith("write to [EMAIL]")
        and changed.n_chars == len(changed.text)
    )
    before, after = (Counter(row.source for row in rows) for rows in (masked, mixed))
    assert (
        after["small"] > before["small"]
        and after["large"] < before["large"]
        and set(mixed) <= set(masked)
    )
    assert sorted(row[: len(input_df.columns)] for row in encoded) == sorted(
        map(tuple, mixed)
    )
    assert all(
        row.n_tokens == len(row.token_ids) > 0 and row.score == row.epoch == "mine"
        for row in encoded
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and result.columns[-2:] == ["token_ids", "n_tokens"]
