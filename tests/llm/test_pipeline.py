"""Test the five pipeline stages on known cases. Toxic text and credentials are synthetic."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from changeflow.llm.recipes import TOKENIZER
from changeflow.llm.tokens import tokenizer_path
from changeflow.session import materialize
from tests.llm.corpora import make_corpus_df, random_words
from tests.support import collect_multiset

CLEAN, ORIGINAL, QUESTION, LONG = (
    " ".join(random_words(random.Random(length), length))
    for length in (99, 100, 20, 100_000)
)
RETAINED_DOCS = [
    (1, CLEAN),
    (3, ORIGINAL),
    (7, None),
    (8, ""),
    (9, LONG),
    (None, "no id"),
]
REJECTED_DOCS_BY_STAGE = {
    "toxicity": [(2, f"{ORIGINAL} you idiot")],
    "near_dedup": [(4, f"{ORIGINAL} again"), (1, CLEAN)],
    "decontamination": [(5, f"Solve this: {QUESTION.upper()}")],
}


@pytest.fixture
def data_dir(spark, tmp_path):
    labels = spark.createDataFrame(
        [(1, 0), (2, 1), (3, None)], "doc_id bigint, toxic int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark = spark.createDataFrame([(1, QUESTION)], ["item_id", "text"])
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_targeted_content(spark, data_dir):
    rows = [
        *RETAINED_DOCS,
        (6, "the password=madeup123 here"),
        *sum(REJECTED_DOCS_BY_STAGE.values(), []),
    ]
    docs = make_corpus_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    dtypes = docs.dtypes
    expected = collect_multiset(docs, "doc_id", "text")
    *filters, (_, redact), (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = materialize(stage(spark, docs, data_dir))
        expected.subtract(REJECTED_DOCS_BY_STAGE[name])
        assert (docs.dtypes, collect_multiset(docs, "doc_id", "text")) == (
            dtypes,
            +expected,
        )

    docs = materialize(redact(spark, docs, data_dir))
    texts = dict([*RETAINED_DOCS, (6, "the [REDACTED] here")])
    assert (docs.dtypes, collect_multiset(docs, "doc_id", "text").keys()) == (
        dtypes,
        texts.items(),
    )
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()

    ids = dict.fromkeys(texts, b"")
    for chunk in pack(spark, docs, data_dir).orderBy("start").collect():
        ids[chunk.doc_id] += chunk.ids
    decode = Tokenizer.from_file(tokenizer_path(TOKENIZER)).decode
    restored = {
        key: decode(np.frombuffer(data, "<u4")[:-1]) for key, data in ids.items()
    }
    assert restored == {key: text or "" for key, text in texts.items()}


def test_empty_corpus_yields_no_sequences(spark, data_dir):
    make_corpus_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
