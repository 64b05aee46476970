"""Test the toxicity clause grammar and supervised training. All toxic text is synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from changeflow.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from changeflow.llm.toxicity_grammar import Grammar
from changeflow.llm.transducers import Arc, Transducer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    random_words,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("What an IDIOT.", [1]),
        ("You’re a total idiot!", [4.5]),
        ("You are not an idiot", [0.3]),
        ("I like you. Idiot,moron\nloser", [2, 1]),
        ("She said he is an idiot", [0.2]),
        ('The word "idiot" suits that moron', [1.2]),
        ("I will kill you", [4]),
        ("I will not kill you", [0.4]),
        ("He wrote: I will kill you", [0.8]),
        ("This will kill the process", []),
        ("Smoking may kill you", []),
        ("An idiotproof plan", []),
    ],
)
def test_clause_weight_depends_on_structure(text, weights):
    (clauses,) = Grammar().clauses(pa.array([text])).to_pylist()
    assert [clause["weight"] for clause in clauses] == pytest.approx(weights)


@given(st.lists(st.integers(0, 2)))
def test_transducer_composition_matches_sequential_application(symbols):
    delay = Transducer.from_rule(
        lambda last, symbol: Arc(symbol, last, 1 + symbol), 0, 3
    )
    adder = Transducer.from_rule(
        lambda total, symbol: Arc((total + symbol) % 3, total, 2), 0, 3
    )
    inner = list(delay.run(symbols))
    outer = adder.run(symbol for symbol, _ in inner)
    expected = [(out, a * b) for (_, a), (out, b) in zip(inner, outer, strict=True)]
    assert list(delay.compose(adder).run(symbols)) == expected


def test_learns_new_insults_without_overfitting_to_duplicates(spark):
    rng = random.Random(6)
    insults = ["grumpf", "znörk", "blarg"]
    texts = {
        n: " ".join(random_words(rng, 30, 200) + rng.sample(insults, 2) * (n % 10 == 0))
        for n in range(900)
    }
    duplicates = dict.fromkeys(range(-30, 0), "grumpf blarg quince medlar sloe")
    labels = [(n, int(n % 10 == 0 or n < 0)) for n in range(-30, 600)] + [
        (1, None),
        (None, 1),
    ]
    docs = make_corpus_df(spark, texts | duplicates)
    model = fit_toxicity(docs, spark.createDataFrame(labels * 2, LABEL_SCHEMA))
    assert sorted(model.grammar.insults) == sorted(insults)
    scores = collect_by_id(score_toxicity(docs, model))
    assert [n for n in range(600, 900) if scores[n].toxicity >= THRESHOLD] == [
        *range(600, 900, 10)
    ]


def test_uses_defaults_without_labels_and_scores_full_text(spark):
    model = fit_toxicity(
        make_corpus_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert (model.bias, model.slope) == (ToxicityModel().bias, ToxicityModel().slope)
    clean_rows = [(None, text) for text in EDGE_CASE_TEXTS] + [
        (1, "Take out the trash.")
    ] * 2
    docs = make_corpus_df(spark, [*clean_rows, (2, "fine " * 500_000 + "you idiot")])
    filtered = drop_toxic(docs, model)
    assert filtered.columns == docs.columns
    assert [(row.doc_id, row.text) for row in filtered.collect()] == clean_rows
    assert score_toxicity(make_corpus_df(spark, []), model).collect() == []
