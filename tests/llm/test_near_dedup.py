"""Test near-duplicate detection and connected components against a brute-force reference."""

import random

import pytest

from changeflow.llm.components import connected_components
from changeflow.llm.near_dedup import find_near_duplicates
from changeflow.llm.sketches import SimilarityConfig
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    reference_near_dedup,
    random_words,
)


def collect_results(df):
    return {key: tuple(row[1:]) for key, row in collect_by_id(df).items()}


def make_near_duplicate_groups(seed):
    """Generate groups of edited copies with similarities above and below the threshold."""
    rng, texts = random.Random(seed), []
    for length, copies in [(30, 20), (150, 120), (900, 30)]:
        original = random_words(rng, length)
        for _ in range(copies):
            edited = list(original)
            for i in rng.sample(range(length), rng.randrange(length // 25 + 1)):
                edited[i] = random_words(rng, 1, 3)[0]
            texts.append(" ".join(edited))
    source_words = random_words(rng, 400)
    texts += [" ".join(source_words[i : i + 100]) for i in range(0, 300, 10)]
    texts += EDGE_CASE_TEXTS * 2 + [
        "Two Words",
        "two\nwords",
        "two words more",
        "É",
        "é",
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(("width", "block_shingles"), [(4, 400_000), (5, 3_000)])
def test_components_match_reference(spark, width, block_shingles):
    texts = make_near_duplicate_groups(width)
    actual = find_near_duplicates(
        make_corpus_df(spark, texts),
        SimilarityConfig(width),
        block_shingles=block_shingles,
    )
    assert collect_results(actual) == reference_near_dedup(texts, width)


def test_threshold_is_inclusive_and_duplicate_or_null_ids_are_dropped(spark):
    long_text = " ".join(random_words(random.Random(1), 400_000, 10**9))
    rows = [
        (1, "a b c d"),
        (2, "a b c d e"),
        (3, "a b c x"),
        (3, "a b c x"),
        (None, "a b c x"),
    ]
    actual = find_near_duplicates(
        make_corpus_df(spark, [*rows, (4, long_text), (5, f"{long_text} end")]),
        SimilarityConfig(1),
    )
    components = {key: row.component_id for key, row in collect_by_id(actual).items()}
    assert components == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4}


def test_empty_corpus_has_no_components(spark):
    assert find_near_duplicates(make_corpus_df(spark, [])).collect() == []


def test_rejects_undersized_sketch():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(sketch_size=4)


def test_long_shuffled_path_forms_one_component(spark):
    path = random.Random(3).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:], strict=False)] + [
        (901, 900)
    ]
    roots = connected_components(
        spark.createDataFrame(edges, "node bigint, root bigint")
    )
    assert dict(roots.collect()) == dict.fromkeys(range(1, 200), 0) | {901: 900}
