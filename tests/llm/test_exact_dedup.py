"""Test byte-level and passage-level exact deduplication against brute-force references."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from changeflow.llm.deep_shallow import common_prefix_length, argsort_strings
from changeflow.llm.stretches import byte_units, find_candidate_segments
from changeflow.llm.suffix_array_dedup import remove_repeated_bytes
from changeflow.llm.suffix_tree_dedup import find_repeats, remove_repeated_passages
from tests.llm.corpora import (
    collect_by_id,
    make_corpus_df,
    make_overlapping_texts,
    reference_byte_dedup,
    reference_passage_dedup,
    random_words,
    split_words,
)


def collect_results(df):
    return {key: tuple(row[1:]) for key, row in collect_by_id(df).items()}


def make_unevenly_spaced_runs():
    # Synthetic keyword spam. No two texts share a word.
    rng, texts = random.Random(5), {}
    separators = [
        lambda i: "\n" if i % 13 == 12 else " ",
        lambda i: "  " if i == 15 else " ",
        lambda i: rng.choice([" ", "  ", "\t", "\n", "\r\n", " \v\f"]),
    ]
    for period in range(1, 14):
        for separator in separators:
            key = len(texts)
            texts[key] = "".join(
                f"{separator(i)}à\xa0{key}-{i % period}" for i in range(200)
            )
    return texts


@given(
    st.lists(st.text("ab\0", max_size=20).map(str.encode)), st.sampled_from([0, 8, 32])
)
def test_argsort_is_stable_at_any_depth(strings, depth):
    assert argsort_strings(strings, depth) == sorted(
        range(len(strings)), key=strings.__getitem__
    )


@given(st.binary(), st.binary(), st.binary())
def test_common_prefix_ends_at_first_mismatch(prefix, left, right):
    assert common_prefix_length(prefix + b"a" + left, prefix + b"b" + right) == len(
        prefix
    )
    assert common_prefix_length(prefix, prefix + right) == len(prefix)


@pytest.mark.parametrize(("width", "max_stretches"), [(1, 1000), (60, 1000), (90, 3)])
def test_byte_dedup_matches_reference(spark, width, max_stretches):
    texts = make_overlapping_texts(width)
    deduped = remove_repeated_bytes(
        make_corpus_df(spark, texts), width, max_stretches=max_stretches
    )
    assert collect_results(deduped) == reference_byte_dedup(texts, width)


@pytest.mark.parametrize(("width", "max_suffixes"), [(1, 1000), (20, 1000), (6, 5)])
def test_passage_dedup_matches_reference(spark, width, max_suffixes):
    texts = make_overlapping_texts(width)
    deduped = remove_repeated_passages(
        make_corpus_df(spark, texts), width, max_suffixes=max_suffixes
    )
    assert collect_results(deduped) == reference_passage_dedup(texts, width)


@pytest.mark.parametrize(("width", "max_suffixes"), [(20, 1000), (6, 5)])
def test_removes_periodic_words_regardless_of_whitespace(spark, width, max_suffixes):
    texts = make_unevenly_spaced_runs()
    texts |= {
        key + 100: "\t".join(split_words(texts[key])[3:]) for key in list(texts)[::4]
    }
    deduped = remove_repeated_passages(
        make_corpus_df(spark, texts), width, max_suffixes=max_suffixes
    )
    actual = collect_results(deduped)
    expected = reference_passage_dedup(texts, width)
    assert sum(row[1] for row in actual.values()) == sum(
        row[1] for row in expected.values()
    )
    assert actual == expected


@pytest.mark.parametrize(
    "texts", [make_overlapping_texts(7), make_unevenly_spaced_runs()]
)
def test_repeats_point_to_earlier_occurrence(spark, texts):
    repeats = find_repeats(make_corpus_df(spark, texts), 8).collect()
    assert max(row.end - row.start for row in repeats) > 8
    for row in repeats:
        passage = split_words(texts[row.doc_id])[row.start : row.end]
        assert (row.source_doc_id, row.source_start) < (row.doc_id, row.start)
        assert (
            split_words(texts[row.source_doc_id])[row.source_start :][: len(passage)]
            == passage
        )


def test_deduplicates_long_texts_without_truncation(spark):
    rng = random.Random(1)
    suffix = " ".join(random_words(rng, 100))
    prefix = " ".join(random_words(rng, 500_000))
    docs = make_corpus_df(
        spark, {1: suffix, 2: f"{prefix} {suffix}", 3: "ab " * 1_000_000}
    )
    assert {
        key: row.kept for key, row in collect_by_id(remove_repeated_bytes(docs)).items()
    } == {
        1: b"",
        2: f"{prefix} ".encode(),
        3: b"",
    }
    retained = {
        key: row.kept
        for key, row in collect_by_id(remove_repeated_passages(docs)).items()
    }
    assert retained == {1: suffix, 2: prefix, 3: "ab"}


def test_periodic_text_yields_few_candidate_segments(spark):
    docs = make_corpus_df(spark, {1: "a" * 200_000}).select("doc_id", "text")
    assert find_candidate_segments(docs, byte_units, 400, 100).places.count() < 10


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_deduplicates_ids_and_drops_null_ids(spark, operator):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "a"), (None, "a b c d")]
    assert [
        (row.doc_id, row.spans)
        for row in operator(make_corpus_df(spark, rows), 3).collect()
    ] == [(1, [])]
    assert operator(make_corpus_df(spark, []), 3).collect() == []
