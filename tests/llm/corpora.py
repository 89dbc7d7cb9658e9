"""Synthetic text generators and plain Python reference implementations shared by the operator tests."""

from __future__ import annotations

import os
import re
from collections.abc import Hashable, Iterable
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_COLUMNS = "doc_id long, text string"

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

SYLLABLES = ("ka", "lo", "mi", "ren", "su", "ta", "vé", "wo", "zen", "ßi")
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï code stays\x1cwhole ÉÉ 😀",
    "a\n\na\n \n \na\r\na",
)


def prose(rng: Random, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." if rng.random() < 0.1 else word for word in words)


def junk(rng: Random, num_words: int) -> str:
    """Generate deliberately noisy text by appending symbols to every word."""
    return " ".join(
        word + rng.choice(["###", "$$$"]) for word in prose(rng, num_words).split()
    )


def replace_random_words(rng: Random, text: str, probability: float) -> str:
    return " ".join(
        prose(rng, 1) if rng.random() < probability else word
        for word in text.split(" ")
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with an operator's internal column names, plus one whose name needs quoting."""
    default_names = ("row", "key", "count", "_salt", "odd.name`")
    return df.select(
        "*", *(lit("mine").alias(name) for name in (*default_names, *extra_names))
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_executed_plan(df)))
