"""Test phrase search and contamination detection against brute-force references."""

import random

import pytest

from changeflow.llm.decontamination import find_contamination
from changeflow.llm.positional_index import PositionalIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    make_overlapping_texts,
    reference_contamination,
    random_words,
    split_words,
)

ITEM_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_search_matches_reference(spark, tmp_path, slop):
    rng = random.Random(slop)
    doc_words = {n: random_words(rng, rng.randrange(60), 4) for n in range(30)}
    phrases = [(n, random_words(rng, 1 + n % 6, 5)) for n in range(30)]
    docs = make_corpus_df(
        spark, {key: " ".join(words) for key, words in doc_words.items()}
    )
    index = PositionalIndex.build(docs, f"{tmp_path}/index")
    matches = index.search(spark.createDataFrame(phrases, ["phrase_id", "terms"]), slop)
    assert sorted(matches.select("phrase_id", "doc_id", "start").collect()) == [
        (phrase_id, doc_id, start)
        for phrase_id, terms in phrases
        for doc_id, words in doc_words.items()
        for start, word in enumerate(words)
        if word == terms[0]
        and all(
            t in words[max(i - slop, 0) : i + slop + 1]
            for i, t in enumerate(terms, start)
        )
    ]


def test_contamination_matches_reference(spark, tmp_path):
    texts = make_overlapping_texts(9) | {
        1000: "The Größe_of ÉTÉ, 🙂!",
        1001: "the größe of été 🙂",
        1002: "needle " + "hay " * 19,
        1003: "hay " * 300_000 + "needle",
    }
    excerpts = [" ".join(split_words(text)[5:30]) for text in list(texts.values())[:12]]
    items = [
        *enumerate([*excerpts, *EDGE_CASE_TEXTS, "THE größe-of ÉtÉ 🙂"]),
        (3, "needle"),
        (None, "w2"),
    ]
    index = PositionalIndex.build(
        make_corpus_df(spark, [*texts.items()] * 2), f"{tmp_path}/index"
    )
    actual = collect_by_id(
        find_contamination(index, spark.createDataFrame(items * 2, ITEM_SCHEMA))
    )
    assert {
        key: tuple(row[1:]) for key, row in actual.items()
    } == reference_contamination(texts, items)
    assert [actual[key].contaminated for key in range(1000, 1004)] == [
        True,
        False,
        True,
        False,
    ]


@pytest.mark.parametrize(
    ("rows", "items", "expected"),
    [([], [(1, "a")], []), ([(1, "a"), (None, "a")], [], [(1, 1, 0, [], False)])],
)
def test_handles_empty_corpus_or_benchmark(spark, tmp_path, rows, items, expected):
    index = PositionalIndex.build(make_corpus_df(spark, rows), f"{tmp_path}/index")
    assert (
        find_contamination(index, spark.createDataFrame(items, ITEM_SCHEMA)).collect()
        == expected
    )
