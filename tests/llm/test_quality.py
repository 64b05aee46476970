"""Test the Kneser-Ney language model and quality rules against reference implementations."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from changeflow.llm.kneser_ney import HashArrays, fit_kneser_ney
from changeflow.llm.quality import COUNT_COLUMNS, evaluate_quality
from tests.llm.corpora import (
    collect_by_id,
    byte_ngrams,
    make_overlapping_texts,
    reference_text_counts,
    random_words,
)

SCHEMA = "doc_id bigint, lang string, text string"
TEXTS = [
    " ".join(random_words(random.Random(n), 40, 300)) + " größe" for n in range(12)
]


def reference_perplexity(training, text, order):
    counts = {
        order: Counter(gram for doc in training for gram in byte_ngrams(doc, order))
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(gram[1:] for gram in counts[length + 1])
    counts_of_counts = {
        length: Counter(grams.values()) for length, grams in counts.items()
    }

    def discount(length, count):
        n, k = counts_of_counts[length], min(count, 3)
        if count == 1 and length > 1:
            return 1
        if not (n[k] and n[1] + n[2]):
            return k / 2
        estimate = k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
        return estimate if 0 < estimate < k else k / 2

    def probability(gram):
        if not gram:
            return 1 / 256
        context_counts = [
            n for other, n in counts[len(gram)].items() if other[:-1] == gram[:-1]
        ]
        if not context_counts:
            return probability(gram[1:])
        count = counts[len(gram)][gram]
        backoff_mass = sum(discount(len(gram), n) for n in context_counts)
        return (
            count - discount(len(gram), count) + backoff_mass * probability(gram[1:])
        ) / sum(context_counts)

    grams = byte_ngrams(text, order)
    return math.exp(-sum(math.log(probability(gram)) for gram in grams) / len(grams))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(0, "en", text) for text in TEXTS] + [(1, None, "zzz zz"), (2, "fr", None)]
    return fit_kneser_ney(spark.createDataFrame(rows, SCHEMA), entries_per_shard=500)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**9])
def test_perplexity_matches_reference_with_and_without_broadcast(
    spark, model, max_broadcast_bytes
):
    rows = [
        ("en", TEXTS[0]),
        ("en", "w12 new 🙂"),
        (None, "zz"),
        ("xx", "a"),
        ("en", None),
    ] * 2
    docs = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], SCHEMA)
    scored = collect_by_id(model.score(docs, max_broadcast_bytes=max_broadcast_bytes))
    expected = [
        reference_perplexity(TEXTS, TEXTS[0], 5),
        reference_perplexity(TEXTS, "w12 new 🙂", 5),
        reference_perplexity(["zzz zz"], "zz", 5),
        256,
    ]
    expected_approx = [pytest.approx(value, rel=1e-5) for value in expected]
    assert [scored[n].perplexity for n in range(10)] == [*expected_approx, None] * 2


@pytest.mark.parametrize("context", [b"1 w2", b"??w1", b"????"])
def test_conditional_probabilities_sum_to_one(model, context):
    shards = model.shards.filter("lang = 'en'").toArrow()
    grams = (int.from_bytes(context) << 8) + np.arange(256)
    assert len(shards) > 1
    assert np.exp2(-HashArrays.of_shards(shards).bits(grams, 5)).sum() == pytest.approx(
        1, 1e-5
    )


def test_text_counts_match_reference(spark):
    texts = [
        *make_overlapping_texts(8).values(),
        "a\n\n \n \na\r\na\na <#>",
        "a b a b a",
        "ab c\n" * 500_000,
    ]
    docs = spark.createDataFrame(
        [(n, None, text) for n, text in enumerate(texts)], SCHEMA
    )
    actual = collect_by_id(
        evaluate_quality(docs.selectExpr("*", "1 AS perplexity", "2 AS n_words"))
    )
    for n, text in enumerate(texts):
        row, counts = actual[n], reference_text_counts(text)
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row.base_failed == (counts[0] < 50 or 2 * counts[4] > counts[0])
        assert row.kept in ((False,) if row.base_failed else (False, True))


def test_rejects_high_and_low_perplexity_outliers_per_language(spark):
    rng = random.Random(8)

    def random_hex_text():
        return " ".join(rng.randbytes(6).hex() for _ in range(80))

    rows = [("en", " ".join(random_words(rng, 80))) for _ in range(60)]
    rows += [("xx", random_hex_text()) for _ in range(20)]
    rows += [
        ("en", random_hex_text()),
        ("en", " ".join(f"{'=' * 30}{n}" for n in range(80))),
    ]
    docs = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], SCHEMA)
    rejected = collect_by_id(evaluate_quality(docs).filter("NOT kept"))
    assert sorted(rejected) == [80, 81]
    assert rejected[80].perplexity > rejected[80].max_perplexity
    assert rejected[81].perplexity < rejected[81].min_perplexity


def test_empty_corpus_yields_no_rows(spark):
    assert evaluate_quality(spark.createDataFrame([], SCHEMA)).collect() == []
