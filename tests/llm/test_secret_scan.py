"""Test the secret-scanning automaton against Python regexes. All credentials are fake."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changeflow.llm.automata import compile_patterns
from changeflow.llm.secret_scan import (
    BASE_RULES,
    RULES,
    Rule,
    find_secrets,
    redact_secrets,
    scanner,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df, plain_secrets

FRAGMENTS = [
    *[
        "token",
        "PassWd",
        "api_key",
        "APIKEY",
        "secret",
        "ſecret",
        "AKIA",
        "ABCDEF12",
        "deadbeef00",
    ],
    *"=: \"'é🙂\nx",
    " " * 300,
]


def scan_spans(texts, rules=RULES):
    spans_per_text = scanner(*rules).spans(pa.array(texts, pa.string())).to_pylist()
    return [[tuple(span.values()) for span in spans] for spans in spans_per_text]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), min_size=12).map("".join), max_size=4)
)
def test_base_rules_match_regex_reference(texts):
    assert scan_spans(texts, BASE_RULES) == list(map(plain_secrets, texts))


def test_handles_long_and_discarded_matches():
    texts = [
        "é token" + " " * 5_000 + "= abcdef",
        "a" * 100_000,
        "token: token: abcdefgh",
    ]
    assert scan_spans(texts) == [[("assign", 2, 5_015)], [("hex", 0, 100_000)], []]


@pytest.mark.parametrize(
    "pattern", ["(ab|c)*a{2,3}", "(?i)a[^b]?c+", "(a?b?){2,}c", "[^ab]|"]
)
@given(text=st.text("abcA", max_size=8))
def test_automaton_longest_match_agrees_with_regex(pattern, text):
    ends = [end for end in range(len(text) + 1) if re.fullmatch(pattern, text[:end])]
    actual = compile_patterns([[pattern]]).longest_match(memoryview(text.encode()), 0)
    assert actual == max(ends, default=0)


def test_equivalent_states_are_merged():
    assert len(compile_patterns([["abb|bab*abb"]], anywhere=True).table) == 4


@pytest.mark.parametrize("value", [r"(a)\1", r"a(?=b)", r"\bx", r"x*"])
def test_rejects_unsupported_patterns(value):
    with pytest.raises(ValueError):
        scanner(Rule("odd", value))


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("github", "ghp_" + "Zz" * 18),
        ("slack", "xoxb-" + "madeup-" * 3),
        ("stripe", "sk_live_" + "madeup" * 4),
        ("google", "AIza" + "madeup_" * 5),
        ("jwt", "eyJmadeup.eyJmadeuptoo.nosignature"),
        ("bearer", "Bearer " + "madeup" * 4),
        ("url_password", "://user:madeup@"),
        (
            "private_key",
            "-----BEGIN PRIVATE KEY-----\nmadeup\n-----END PRIVATE KEY-----",
        ),
    ],
)
def test_detects_known_secret_formats(kind, secret):
    assert scan_spans([f"ü {secret} ü"]) == [[(kind, 2, 2 + len(secret))]]


def test_scans_every_row_and_redacts_all_secrets(spark):
    leak = f"größe token = \"{'0f' * 20}\" and AKIA{'X' * 16}."
    rows = [(1, leak), (1, leak), *((None, text) for text in EDGE_CASE_TEXTS)]
    assert [
        len(row.secrets) for row in find_secrets(make_corpus_df(spark, rows)).collect()
    ] == [
        *[3, 3],
        *[0] * len(EDGE_CASE_TEXTS),
    ]
    redacted = redact_secrets(make_corpus_df(spark, rows))
    expected = 'größe [REDACTED]" and [REDACTED].'
    assert [row.text for row in redacted.collect()] == [
        expected,
        expected,
        *EDGE_CASE_TEXTS,
    ]
    assert find_secrets(redacted).filter("size(secrets) > 0").isEmpty()
    assert find_secrets(make_corpus_df(spark, [])).collect() == []
