"""Test the built-in queries on sample tables against SQL, brute force or held-out labels."""

import base64
import hashlib
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from changeflow.llm import queries, queries_sql, tasks
from changeflow.llm.quality import COUNT_COLUMNS
from changeflow.llm.recipes import TOKENIZER
from changeflow.llm.tokens import tokenizer_path
from tests.llm.corpora import (
    collect_by_id,
    reference_byte_dedup,
    reference_text_counts,
    plain_secrets,
)
from tests.support import to_normalized_multiset


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))


def assert_equals_sql(df, data_dir, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        actual = df.toArrow()
        expected = connection.sql(statement).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert to_normalized_multiset(actual) == to_normalized_multiset(expected)


@pytest.fixture(scope="module")
def texts(medium_dir):
    return read_column_by_id(medium_dir, "documents", "text")


@pytest.mark.parametrize("query", [queries.minhash_near_dedup, queries.substring_dedup])
def test_deduplication_matches_sql(spark, medium_dir, query):
    statement = getattr(queries_sql, query.__name__.upper())
    assert_equals_sql(query(spark, medium_dir), medium_dir, statement)


def test_decontamination_matches_sql_without_python_udfs(
    spark, medium_dir, monkeypatch
):
    monkeypatch.delattr(tasks, "ship_library")
    actual = queries.benchmark_decontamination(spark, medium_dir)
    assert_equals_sql(actual, medium_dir, queries_sql.BENCHMARK_DECONTAMINATION)


def test_suffix_array_dedup(spark, small_dir):
    expected = reference_byte_dedup(
        read_column_by_id(small_dir, "documents", "text"), 400
    )
    assert collect_by_id(queries.suffix_array_dedup(spark, small_dir)) == {
        key: (
            key,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for key, (size, spans, retained) in expected.items()
    }


def test_warc_round_trip(spark, medium_dir):
    pages = read_column_by_id(medium_dir, "pages", "html")
    payloads = {key: html.encode() for key, html in pages.items()}
    actual = collect_by_id(queries.warc_round_trip(spark, medium_dir), "page_id")
    assert {
        key: (row.payload_bytes, row.payload_digest) for key, row in actual.items()
    } == {
        key: (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        for key, payload in payloads.items()
    }


def test_sequence_packing(spark, medium_dir, texts):
    reference = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    seq_lengths = Counter()
    doc_lengths = Counter()
    ids = {
        key: np.array([*reference.encode(text).ids, 1], "<u4")
        for key, text in texts.items()
    }
    for chunk in (
        queries.sequence_packing(spark, medium_dir).orderBy("offset").collect()
    ):
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
        assert chunk.doc_tokens == len(ids[chunk.doc_id])
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
        doc_lengths[chunk.doc_id] += chunk.length
    assert doc_lengths == {key: len(tokens) for key, tokens in ids.items()}
    assert max(
        seq_lengths.values()
    ) == 2048 and seq_lengths.total() > 0.99 * 2048 * len(seq_lengths)


def test_toxicity_on_held_out_labels(spark, large_dir):
    labels = read_column_by_id(large_dir, "labels", "toxic")
    scores = queries.toxicity_scores(spark, large_dir)
    held_out = [
        row for row in scores.collect() if row.held_out and row.doc_id in labels
    ]
    assert {zlib.crc32(str(row.doc_id).encode()) % 3 for row in held_out} == {1}
    confusion_matrix = Counter((labels[row.doc_id], row.predicted) for row in held_out)
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        >= 0.98
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.8
    )


def test_secret_scan(spark, medium_dir, texts):
    actual = collect_by_id(queries.secret_scan(spark, medium_dir))
    assert any(row.n_assign and row.n_hex for row in actual.values())
    for key, text in texts.items():
        spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in plain_secrets(text)
        )
        counts = [len(re.findall(kind, spans)) for kind in ("assign", "access", "hex")]
        assert actual[key] == (
            key,
            *counts,
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )


def test_quality_filter_agrees_with_unseen_labels(spark, medium_dir, texts):
    actual = collect_by_id(queries.perplexity_quality(spark, medium_dir))
    counts = {
        key: tuple(row[name] for name in COUNT_COLUMNS) for key, row in actual.items()
    }
    assert counts == {key: reference_text_counts(text) for key, text in texts.items()}
    labels = read_column_by_id(medium_dir, "labels", "quality")
    is_correct = [
        actual[key].kept == labels[key] for key in labels if not actual[key].base_failed
    ]
    assert np.mean(is_correct) >= 0.99


def test_language_id_on_held_out_documents(spark, medium_dir):
    languages = read_column_by_id(medium_dir, "documents", "lang")
    held_out = (
        queries.language_identification(spark, medium_dir).filter("held_out").collect()
    )
    assert {zlib.crc32(str(row.doc_id).encode()) % 4 for row in held_out} == {2}
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in held_out]) >= 0.98
