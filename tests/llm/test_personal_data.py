from __future__ import annotations

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.mentions import find_mentions
from tallyhouse.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    mask_personal_data,
    find_reliable_patterns,
)
from tallyhouse.llm.queries import personal_data_spans, read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns

# All addresses, numbers and credentials in this module are synthetic test data.
KEY = "made0up1key2for3tests"
CARD = "4111 1111 1111 1111"
FRAGMENTS = [
    *"a.@-_+ (é10",
    "255",
    "256",
    "0001",
    "1.2.3",
    "x@y.z",
    CARD,
    "+1 (555) 010-0199",
]
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", match[0])
            luhn_sum = sum(
                sum(divmod(int(digit) * (1 + i % 2), 10))
                for i, digit in enumerate(digits[::-1])
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return spans


def make_contact_texts() -> list[str]:
    """Build texts where emails bootstrap "contact:", its handles bootstrap "login=", and that finds one more handle."""
    return [
        *(f"w{i} contact: user{i}@example.org x{i}" for i in range(60)),
        *(f"see contact: handle{i:02} soon" for i in range(12)),
        *(f"use login= handle{i:02} now" for i in range(12)),
        *(f"use login= user{i}@example.org now" for i in range(3)),
        "my login= secret77 today",
        *(f"on 2018-01-{day:02} it rained" for day in range(1, 29)),
        "on a@example.org it rained",
        *["hot one@example.org copy"] * 50,
        "hot part1234 copy",
    ]


def extract_identifiers(df) -> set[str]:
    spans = ((row.text, span) for row in df.collect() for span in row.spans)
    return {
        text[span.start : span.end] for text, span in spans if span.kind == "identifier"
    }


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_optimized_patterns_match_reference_patterns(text):
    assert [
        mention[:3] for mention in find_mentions(text) if mention.kind
    ] == find_reference_spans(text)


def test_long_character_runs_are_scanned_in_linear_time():
    text = " ".join(["a" * 10**6 + "@", "1" * 10**6, "0" * 10**5 + "1.2.3.4", "x@y.z"])
    assert [mention.kind for mention in find_mentions(text) if mention.kind] == [
        "email",
        "ip",
    ]


def test_more_bootstrap_iterations_find_more_identifiers_and_ignore_dates(
    corpus, shuffled
):
    documents = corpus(make_contact_texts())
    handles = {f"handle{i:02}" for i in range(12)}
    single_pass = BootstrapConfig(iterations=1, least_confidence=0.6)
    multi_pass = BootstrapConfig(least_confidence=0.6)
    assert extract_identifiers(find_personal_data(documents, single_pass)) == handles
    assert extract_identifiers(find_personal_data(documents, multi_pass)) == handles | {
        "secret77"
    }
    assert ("contact: _", 72, 60 / 74) in find_reliable_patterns(
        documents, single_pass
    ).collect()


def test_known_values_seed_new_identifier_type(spark, corpus):
    documents = corpus([f"customer K-{i:05} called" for i in range(14)])
    known_values = spark.createDataFrame(
        [(f"K-{i:05}",) for i in range(12)], "value string"
    )
    assert (
        len(
            extract_identifiers(
                find_personal_data(documents, known_values=known_values)
            )
        )
        == 14
    )


@pytest.mark.parametrize(
    "template",
    ['token = "{}"', "MY_API_KEY={}", '"password": "{}",', "Authorization: Bearer {}"],
)
def test_long_alphanumeric_value_after_credential_keyword_is_secret(template):
    assert [
        (mention.kind, mention.value) for mention in find_mentions(template.format(KEY))
    ] == [("secret", KEY)]


@pytest.mark.parametrize(
    "text",
    [f"commit {KEY}", f"a token of {KEY}", "token = short1", "token = " + "7" * 30],
)
def test_secret_requires_credential_context_and_long_alphanumeric_value(text):
    assert [mention.kind for mention in find_mentions(text)] == [None]


def test_secrets_are_fully_masked_and_seed_weak_password_detection(corpus):
    secrets = [*(f"{KEY}{i}" for i in range(12)), f"ab{CARD.replace(' ', '')}cd"]
    texts = [
        *(f"password: {value}" for value in [*secrets, "madeup1"]),
        f"see commit {KEY} for details",
    ]
    masked = [
        row.text
        for row in mask_personal_data(corpus(texts)).orderBy("doc_id").collect()
    ]
    assert masked == [
        *["password: [SECRET]"] * len(secrets),
        "password: [IDENTIFIER]",
        texts[-1],
    ]


def test_masking_handles_edge_case_rows(corpus):
    long_text = "word " * 400_000
    cases = [
        (1, "😀 a@b.cd, then 10.0.0.1.", "😀 [EMAIL], then [IP]."),
        (1, f"pay {CARD} or 256.1.1.1", "pay [CARD] or 256.1.1.1"),
        (None, "1.2.3.4@host.example +1 (555) 010-0199", "[EMAIL] [PHONE]"),
        (2, f"10.0.0.1 {CARD}", "[IP] [CARD]"),
        (2, long_text + "z@y.x", long_text + "[EMAIL]"),
        *((3, text, text) for text in EDGE_CASE_TEXTS),
    ]
    cases += cases[:3]
    documents = with_conflicting_columns(
        corpus([case[:2] for case in cases]), "spans", "kind"
    )
    masked = mask_personal_data(documents)
    assert masked.columns == documents.columns
    actual = sorted(repr((row.doc_id, row.text, row.spans)) for row in masked.collect())
    assert actual == sorted(repr((doc_id, text, "mine")) for doc_id, _, text in cases)


def test_empty_input_returns_no_rows(corpus):
    assert (
        find_personal_data(with_conflicting_columns(corpus([]), "spans")).collect()
        == []
    )


def test_spans_match_reference_on_sample_data(spark, sample_dir):
    documents = read_table(spark, sample_dir, "documents")
    for row in (
        personal_data_spans(spark, sample_dir).join(documents, "doc_id").collect()
    ):
        spans = find_reference_spans(row.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_PATTERNS
        )
