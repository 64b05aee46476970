"""Batch encoding of texts to token ids, using a Hugging Face ``tokenizers`` file."""

import json
import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from changeflow.llm.arrays import binary_array, flat_bytes, lengths_to_offsets

MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_CALL = 256
_SPACE = ord(" ")

# Matches the leading UTF-8 byte of every whitespace character, with some false positives.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class CachingTokenizer:
    """A tokenizer that caches token ids per word.

    Byte-level BPE never merges across the boundary before a word's leading space, so each distinct
    word only needs encoding once, which is many times faster. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _splits_at_spaces(json.loads(definition))
        # Two Arrow arrays use a quarter of the memory of a dict.
        self._known_words = self._known_ids = pa.array([], pa.large_binary())
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts as flat token ids and offsets, without adding special tokens."""
        if not self._by_words:
            return self._encode_whole(texts.to_pylist())
        data, offsets = flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == _SPACE)
        is_boundary[spaces] = ~_MAY_BEGIN_SPACE[data[spaces + 1]]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        packed_ids, id_offsets = flat_bytes(
            self._word_ids(words.dictionary).take(words.indices)
        )
        return (
            packed_ids.view("<u4"),
            id_offsets[np.searchsorted(word_offsets, offsets)] // 4,
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return packed token ids for the given distinct words, encoding any cache misses."""
        positions = pc.index_in(self._known_words, words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._encode_words(new_words.to_numpy(zero_copy_only=False).tolist())
        ids = pa.concat_arrays([self._known_ids.filter(positions.is_valid()), new_ids])
        self._remember(new_words, new_ids)
        return ids.take(np.argsort(np.append(hit_indices, miss_indices)))

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        cacheable = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_BYTES
        )
        if len(to_cache := cacheable[: MAX_CACHED_WORDS - len(self._known_words)]):
            self._known_words = pa.concat_arrays(
                [self._known_words, words.take(to_cache)]
            )
            self._known_ids = pa.concat_arrays([self._known_ids, ids.take(to_cache)])

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        """Encode words in concatenated chunks, then split the ids per word by token byte length."""
        chunks: list[list[bytes]] = []
        for word in words:
            can_append = (
                len(word) > 1 and word[0] == _SPACE and not _MAY_BEGIN_SPACE[word[1]]
            )
            if not (can_append and chunks and len(chunks[-1]) < _WORDS_PER_CALL):
                chunks.append([])
            chunks[-1].append(word)
        ids, _ = self._encode_whole([b"".join(chunk).decode() for chunk in chunks])
        byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        id_offsets = np.searchsorted(
            byte_offsets, lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        )
        return binary_array(ids, id_offsets)

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()


@cache
def encoder_for(definition: str) -> CachingTokenizer:
    """Return one tokenizer per worker process, so its word cache is reused across tasks."""
    # Disable parallelism by default because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingTokenizer(definition)


def _splits_at_spaces(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    has_standard_split = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    added_tokens_are_words = all(
        token["content"].isascii() and not (" " in token["content"] or token[option])
        for token in definition.get("added_tokens", [])
        for option in ("lstrip", "rstrip", "single_word")
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and not definition.get(
        "normalizer"
    )
    return is_byte_level and has_standard_split and added_tokens_are_words
