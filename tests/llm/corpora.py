"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter
from itertools import combinations, groupby

from changeflow.llm.corpus import WORD

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "É ß 日本語 🙂",
    "no break\x1cword",
    "\x00",
]
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def make_corpus_df(spark, texts):
    """Build a (doc_id, text) DataFrame with extra columns that collide with operator columns."""
    rows = texts.items() if isinstance(texts, dict) else texts
    docs = spark.createDataFrame(list(rows), "doc_id bigint, text string")
    extra_cols = [
        "start",
        "count",
        "spans",
        "kept",
        "row",
        "rank",
        "score",
        "length",
        "n_words",
    ]
    return docs.selectExpr("*", *(f"map(1, 2) AS {name}" for name in extra_cols))


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def split_words(text):
    return re.findall(WORD, text or "")


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def random_words(rng, length, vocab_size=5_000):
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def make_overlapping_texts(seed, count=120):
    """Generate texts by ID from shared passages, periodic runs and a small vocabulary."""
    rng = random.Random(seed)
    passages = [random_words(rng, 40) for _ in range(3)]

    def random_fragment():
        passage = rng.choice(passages)
        return rng.choice(
            [
                passage,
                passage[rng.randrange(20) : rng.randrange(20, 40)],
                random_words(rng, rng.randrange(1, 4), 3) * rng.randrange(40),
                random_words(rng, rng.randrange(30), 2),
                random_words(rng, rng.randrange(10)) + ["größe"],
            ]
        )

    texts = [
        rng.choice([" ", " ", "\n "]).join(
            sum((random_fragment() for _ in range(4)), [])
        )
        for _ in range(count)
    ]
    texts += texts[:5] + EDGE_CASE_TEXTS * 2
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


def find_true_runs(flags):
    """Return the half-open (start, end) range of each run of true flags."""
    groups = [
        list(run) for flag, run in groupby(range(len(flags)), flags.__getitem__) if flag
    ]
    return [(run[0], run[-1] + 1) for run in groups]


def reference_byte_dedup(texts, width):
    encoded = {key: (text or "").encode() for key, text in texts.items()}
    counts = Counter(
        data[i : i + width]
        for data in encoded.values()
        for i in range(len(data) - width + 1)
    )
    result = {}
    for key, data in encoded.items():
        removed = [False] * len(data)
        for i in range(len(data) - width + 1):
            if counts[data[i : i + width]] > 1:
                removed[i : i + width] = [True] * width
        retained = bytes(
            byte for byte, flag in zip(data, removed, strict=True) if not flag
        )
        result[key] = (len(data), find_true_runs(removed), retained)
    return result


def reference_passage_dedup(texts, width):
    seen, result = set(), {}
    for key in sorted(texts):
        words = split_words(texts[key])
        removed = [False] * len(words)
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            if window in seen:
                removed[i : i + width] = [True] * width
            seen.add(window)
        retained = " ".join(
            word for word, flag in zip(words, removed, strict=True) if not flag
        )
        result[key] = (len(words), sum(removed), find_true_runs(removed), retained)
    return result


def reference_near_dedup(texts, width, threshold_pct=80):
    shingles = {}
    for key, text in texts.items():
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[key] = {tuple(words[i : i + width]) for i in starts}
    roots = {key: key for key in texts}
    for left, right in combinations([key for key in texts if shingles[key]], 2):
        overlap = len(shingles[left] & shingles[right])
        if 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted([roots[left], roots[right]])
            if low != high:
                roots = {
                    key: low if root == high else root for key, root in roots.items()
                }
    return {key: (len(shingles[key]), roots[key], key == roots[key]) for key in texts}


def plain_secrets(text):
    assign = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = {
        "assign": [m for m in re.finditer(f"(?ai){assign}", text) if len(m[2]) >= 6],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = [(kind, *match.span()) for kind, hits in matches.items() for match in hits]
    return sorted(spans, key=lambda span: span[1])


def reference_text_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        i + n for i, gram in enumerate(trigrams) if counts[gram] > 1 for n in range(3)
    }
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def reference_contamination(texts, items):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for i in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(tuple(words[i : i + 13]), set()).add(item_id)
    result = {}
    for key, text in texts.items():
        words, hits, ids = tokenize(text), set(), set()
        for length in set(map(len, ngram_index)):
            for i in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(tuple(words[i : i + length])):
                    hits.update(range(i, i + length))
                    ids |= matched_ids - {None}
        result[key] = (
            len(words),
            len(hits),
            sorted(ids),
            bool(hits) and 20 * len(hits) >= len(words),
        )
    return result


def byte_ngrams(text, order):
    data = b"\n" * (order - 1) + text.encode()
    return [data[i : i + order] for i in range(len(data) - order + 1)]
