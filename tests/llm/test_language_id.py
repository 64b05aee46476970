"""Test PPM code lengths against a reference coder, and language identification edge cases."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from changeflow.llm.language_id import fit_languages, identify_languages
from changeflow.llm.ppm import ContextTree
from tests.llm.corpora import byte_ngrams, make_corpus_df

SCHEMA = "lang string, text string"


def reference_bits(training, gram):
    excluded, escape_prob = set(), 1.0
    for start in range(len(gram)):
        next_byte_counts = Counter(
            train_gram[-1]
            for train_gram in byte_ngrams(training, len(gram))
            if train_gram[start:-1] == gram[start:-1] and train_gram[-1] not in excluded
        )
        total = next_byte_counts.total() + len(next_byte_counts)
        if gram[-1] in next_byte_counts:
            return -math.log2(escape_prob * next_byte_counts[gram[-1]] / total)
        escape_prob *= len(next_byte_counts) / total if next_byte_counts else 1
        excluded |= set(next_byte_counts)
    return -math.log2(escape_prob / (256 - len(excluded)))


def pack_ngrams(grams):
    return np.array([int.from_bytes(gram) for gram in grams])


@given(st.text("abé ", min_size=1), st.text("abcé ", min_size=1), st.integers(0, 4))
def test_code_lengths_match_reference_and_probabilities_sum_to_one(
    training, text, depth
):
    counts = Counter(byte_ngrams(training, depth + 1))
    grams = byte_ngrams(text, depth + 1)
    tree = ContextTree(pack_ngrams(counts), np.array(list(counts.values())), depth)
    assert tree.bits(pack_ngrams(grams)) == pytest.approx(
        [reference_bits(training, g) for g in grams]
    )
    continuations = pack_ngrams([grams[-1][:-1] + bytes([byte]) for byte in range(256)])
    assert np.exp2(-tree.bits(continuations)).sum() == pytest.approx(1)


def test_classifies_every_row_using_full_text(spark):
    english = "the cat and the dog"
    german = "der Hund und die Katze"
    training = [
        ("en", english),
        ("twin", english),
        ("de", german),
        (None, "zzz"),
        ("fr", None),
    ]
    model = fit_languages(spark.createDataFrame(training, SCHEMA))
    texts = [
        "die Hunde",
        "the hat",
        None,
        "",
        "12 + 3 🙂",
        "the " * 1_000 + "der " * 600_000,
    ]
    rows = identify_languages(
        make_corpus_df(spark, [(None, text) for text in texts]), model
    ).collect()
    assert [row.language.lang for row in rows] == [
        "de",
        "en",
        "und",
        "und",
        "und",
        "de",
    ]
    assert [row.language.score for row in rows] == pytest.approx(
        [1, 0.5, 0, 0, 0, 1], abs=0.01
    )
    expected = sum(reference_bits(german, gram) for gram in byte_ngrams(texts[0], 5))
    assert rows[0].language.bits == pytest.approx(expected)


def test_sampling_limits_training_bytes_and_retains_every_language(spark):
    english_rows = [("en", f"text number {n:08}") for n in range(5_000)]
    training = spark.createDataFrame([*english_rows, ("de", "ein Text " * 500)], SCHEMA)
    trees = fit_languages(training, sample_bytes=2_000).trees
    assert {name: tree.training_bytes for name, tree in trees.items()} == {
        "en": 1_020,
        "de": 4_500,
    }


def test_empty_model_predicts_undetermined(spark):
    model = fit_languages(spark.createDataFrame([], SCHEMA))
    assert (
        identify_languages(make_corpus_df(spark, {1: "words"}), model)
        .first()
        .language.lang
        == "und"
    )
    assert identify_languages(make_corpus_df(spark, []), model).collect() == []
