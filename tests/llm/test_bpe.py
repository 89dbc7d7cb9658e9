from __future__ import annotations

import hashlib
import json
import os
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.bpe import (
    decode,
    decode_ids,
    encode_documents,
    encode_texts,
    apply_merges,
)
from tallyhouse.llm.queries import read_table, token_digests
from tallyhouse.llm.vocabulary import MergeRules, Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    needs_tokenizers,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)

pytestmark = needs_tokenizers

WORD_ENDS = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 \0aAb'!.12²Σİßﬁé́中😀<|",
    "'s",
    "'LL",
    "aaa",
    "  ",
    "<|endoftext|>",
    "<|startoftext|>",
]


@cache
def both(name: str) -> tuple[Vocabulary, Tokenizer]:
    path = Path(os.environ["TOKENIZER_DIR"]) / name
    return Vocabulary.from_file(path), Tokenizer.from_file(str(path))


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    vocabulary, reference = both(name)
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = encode_texts(vocabulary, pa.array(texts))
    assert ids.to_pylist() == expected
    assert decode_ids(vocabulary, ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("name", [WORD_ENDS, BYTE_LEVEL])
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=12,
    )
)
def test_edge_case_texts_match_reference_tokenizer(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", [WORD_ENDS, BYTE_LEVEL])
def test_long_words_and_texts_match_reference_tokenizer(name):
    assert_matches_reference_tokenizer(
        name,
        [
            "a" * 50_001,
            prose(Random(0), 3000).replace(" ", ""),
            prose(Random(1), 60_000),
        ],
    )


def test_newly_created_lower_rank_pair_is_merged_first():
    # Rank 0 merges (2, 0) and rank 1 produces 2, so in "0 1 0 1" the second 0 is consumed before it can merge with 1.
    merges = MergeRules.of(np.array([2, 0]), np.array([0, 1]), np.array([3, 2]))
    tokens, lengths = apply_merges(
        np.array([0, 1, 0, 1, 0, 1]), np.array([4, 2]), merges
    )
    assert (merges.ordered, tokens.tolist(), lengths.tolist()) == (
        False,
        [3, 1, 2],
        [2, 1],
    )


def test_rejects_unsupported_tokenizer_options(tmp_path):
    config = json.loads((Path(os.environ["TOKENIZER_DIR"]) / WORD_ENDS).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary.from_file(tmp_path / "other.json")


def test_edge_case_rows_round_trip_and_preserve_columns(corpus):
    vocabulary, _ = both(BYTE_LEVEL)
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    documents_df = with_conflicting_columns(corpus(rows), "n_tokens")
    encoded_df = encode_documents(documents_df, vocabulary)
    assert encoded_df.columns == [*documents_df.columns, "token_ids"]
    actual = encoded_df.withColumn("back", decode("token_ids", vocabulary)).collect()
    assert [(row.doc_id, row.back) for row in actual] == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert all(
        row.n_tokens == len(row.token_ids) and row.key == "mine" for row in actual
    )
    assert encode_documents(corpus([]), vocabulary).collect() == []


def test_decode_skips_null_and_unknown_ids():
    ids = pa.array([None, [64, None, -1, 10**6, 65], [158]], pa.list_(pa.int32()))
    assert decode_ids(both(BYTE_LEVEL)[0], ids).to_pylist() == ["", "ab", "�"]


def test_sample_digests_match_reference_tokenizer(spark, sample_dir):
    _, reference = both(WORD_ENDS)
    expected = []
    for row in read_table(spark, sample_dir, "documents").collect():
        ids = reference.encode(row.text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4"),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    digests_df = token_digests(spark, sample_dir)
    assert sorted(map(tuple, digests_df.collect())) == sorted(expected)
    assert "Exchange" not in get_executed_plan(digests_df)
    assert get_executed_plan(digests_df).count("by_portion(") == 1
