"""Test cached tokenization against the reference tokenizer, and lossless sequence packing."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from changeflow.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    plan_packs,
)
from changeflow.llm.tokens import CachingTokenizer, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    random_words,
)

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0 　.,'sé日1…", "  ", " word", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = tokenizer_path(request.param)
    return CachingTokenizer(Path(path).read_text("utf-8")), Tokenizer.from_file(path)


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_caching_tokenizer_matches_reference(encoders, texts):
    encoder, reference = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_plan_assigns_each_rank_once_without_gaps(histogram):
    filled, ranks = Counter(), defaultdict(list)
    for length, first_rank, count, first_sequence, offset in plan_packs(histogram, 32):
        ranks[length] += range(first_rank, first_rank + count)
        for sequence in range(first_sequence, first_sequence + count):
            assert filled[sequence] == offset <= 32 - length
            filled[sequence] += length
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert sorted(filled) == list(range(len(filled)))


def test_plan_uses_worst_fit_and_stays_small_for_large_counts():
    assert plan_packs({7: 1, 6: 1, 2: 1}, 10)[-1] == (2, 0, 1, 1, 6)
    assert len(plan_packs({2048: 10**12, 512: 10**12}, 2048)) == 5


def test_packing_round_trips_documents_with_little_padding(spark):
    rng = random.Random(4)
    path = tokenizer_path("byte_bpe_50k.json")
    texts = [" ".join(random_words(rng, rng.randrange(90))) for _ in range(300)]
    texts = dict(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS, *["the same"] * 150, "very long " * 20_000]
        )
    )
    packed = pack_chunks(
        chunk_documents(make_corpus_df(spark, texts), path, end_id=1, capacity=64), 64
    ).cache()
    sequences = collect_by_id(
        assemble_sequences(packed, pad_id=0, capacity=64), "sequence_id"
    )

    restored = defaultdict(list)
    for chunk in packed.orderBy("start").collect():
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        restored[chunk.doc_id] += ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    reference = Tokenizer.from_file(path)
    assert restored == {
        key: [*reference.encode(text or "").ids, 1] for key, text in texts.items()
    }
    assert sum(map(len, restored.values())) > 0.98 * 64 * len(sequences)
    repacked = pack_chunks(packed.repartition(3), 64)
    assert sorted(repacked.collect()) == sorted(packed.unpersist().collect())


@pytest.mark.parametrize(("rows", "padded"), [(0, []), (3, [8]), (4, [4])])
def test_pads_unless_length_is_power_of_two_and_retains_edge_case_rows(
    spark, rows, padded
):
    docs = make_corpus_df(spark, [(None, None), (1, ""), (1, ""), (1, None)][:rows])
    packed = pack_chunks(
        chunk_documents(docs, tokenizer_path("byte_bpe_50k.json"), 1, 8), 8
    )
    assert [
        len(row.ids) // 4 for row in assemble_sequences(packed, 0, 8).collect()
    ] == padded


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_chunks(
            spark.createDataFrame([(1, 0, 9)], ["doc_id", "start", "length"]), 8
        )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_packing_duplicate_ids_is_independent_of_input_order(spark, doc_id):
    rows = [(doc_id, 0, 3, bytes([n]) * 12, {"copy": n}) for n in range(60)]
    schema = (
        "doc_id bigint, start bigint, length bigint, ids binary, part map<string, int>"
    )

    def get_placements(chunks):
        packed = pack_chunks(
            spark.createDataFrame(chunks, schema), capacity=8
        ).collect()
        return {chunk.ids[0]: (chunk.sequence_id, chunk.offset) for chunk in packed}

    placements = get_placements(rows)
    assert sorted(placements.values()) == [
        (n, offset) for n in range(30) for offset in (0, 3)
    ]
    assert get_placements(rows[::-1]) == placements
