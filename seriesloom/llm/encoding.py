"""Encode texts as token ids using a pretrained ``tokenizers`` file."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from seriesloom.llm.arrays import from_byte_buffer, split_words
from seriesloom.llm.execution import (
    MEGABYTE,
    add_kernel_columns,
    cache_per_worker,
    valid_utf8_text,
)

_REMEMBERED_WORDS = 2_000_000
_REMEMBERED_BYTES = 16 * MEGABYTE
_LATIN_CODEPOINT_END = 0x250


@dataclass(frozen=True)
class Encoding:
    """A tokenizer's JSON ``definition`` and the end-of-text token id appended to each text."""

    definition: str
    end_id: int
    id_bytes: int
    by_word: bool

    @classmethod
    def from_file(
        cls, path: str | os.PathLike, end_id: int, *, by_word: bool = False
    ) -> Encoding:
        """Load a tokenizer file. Its contents are broadcast, so executors do not need a local copy.

        Set ``by_word`` only if the tokenizer discards whitespace and encodes each word independently. Each
        worker then caches token ids per word, which gives the same ids several times faster.
        """
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(definition)
        if by_word:
            sample = "One two's,\n3  four"
            text_encoding, *word_encodings = tokenizer.encode_batch_fast(
                [sample, *sample.split()], add_special_tokens=False
            )
            if text_encoding.ids != [
                token_id for encoding in word_encodings for token_id in encoding.ids
            ]:
                raise ValueError(
                    f"{path} does not encode words independently of the white space around them"
                )
        return cls(
            definition,
            end_id,
            2 if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else 4,
            by_word,
        )

    def add_ids(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``ids``: the full text's token ids, then ``end_id``, each as ``id_bytes`` little-endian bytes.

        No special tokens are added. A null or empty text encodes to ``end_id`` only.
        """
        get_encoder = cache_per_worker(
            docs.sparkSession,
            _CachingEncoder,
            self.definition,
            self.end_id,
            self.id_bytes,
            self.by_word,
        )
        chunk_bytes = 8 * MEGABYTE if self.by_word else MEGABYTE // 2
        text = valid_utf8_text(text_col)
        return add_kernel_columns(
            docs,
            "ids binary",
            lambda texts: [get_encoder().encode(texts)],
            text,
            chunk_bytes=chunk_bytes,
        )


class _CachingEncoder:
    """A per-worker tokenizer that caches words and their token ids in compact Arrow arrays."""

    def __init__(self, definition: str, end_id: int, id_bytes: int, by_word: bool):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._end_id, self._by_word = end_id, by_word
        self._ids_of = (
            _make_word_encoder(tokenizer) if by_word else _make_text_encoder(tokenizer)
        )
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.from_numpy_dtype(f"<u{id_bytes}")))

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._by_word:
            words = split_words(texts)
            id_lists = self._recall(words.vocabulary).take(words.ids)
            offsets = id_lists.offsets.to_numpy()[words.bounds]
        else:
            id_lists = self._tokenize(texts)
            offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.values.to_numpy(), offsets[1:], self._end_id)
        return from_byte_buffer(
            ids, (offsets + np.arange(len(offsets))) * ids.itemsize, pa.large_binary()
        )

    def _recall(self, vocabulary: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, tokenizing only the cache misses.

        A full cache evicts its newer half, since frequent words tend to be seen early.
        """
        vocab_idx = pc.index_in(self._words, value_set=vocabulary)
        cache_idx = np.full(len(vocabulary), -1)
        cache_idx[vocab_idx.drop_null().to_numpy()] = np.flatnonzero(
            vocab_idx.is_valid()
        )
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, vocabulary.take(misses)])
        self._ids = pa.concat_arrays(
            [self._ids, self._tokenize(vocabulary.take(misses))]
        )
        ids = self._ids.take(cache_idx)
        while (
            len(self._words) > _REMEMBERED_WORDS
            or self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES
        ):
            new_size = len(self._words) // 2
            self._words, self._ids = self._words[:new_size], self._ids[:new_size]
        return ids

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        batch_size = 2000
        batches = (
            texts.slice(start, batch_size).to_pylist()
            for start in range(0, len(texts) + 1, batch_size)
        )
        return pa.concat_arrays(
            [
                pa.array(list(map(self._ids_of, batch)), self._ids.type)
                for batch in batches
            ]
        )


def _make_text_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    return lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[
        0
    ].ids


def _make_word_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Build a word encoder with a fast path that passes simple words directly to the tokenizer's model.

    Normalization and pre-tokenization dominate the runtime, but for a word of Latin letters they only map
    characters and split off trailing punctuation. The tokenizer is probed to find which letters and
    punctuation marks behave this way.
    """
    encode_text = _make_text_encoder(tokenizer)
    tokenize = tokenizer.model.tokenize

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    normalized = {
        letter: "".join(pre_tokenize(letter))
        for letter in filter(str.isalpha, map(chr, range(_LATIN_CODEPOINT_END)))
    }
    safe_letters = {
        x
        for x in normalized
        if pre_tokenize(f"a{x}{x}a")
        == [normalized["a"] + 2 * normalized[x] + normalized["a"]]
    }
    punctuation = "".join(
        char
        for char in string.punctuation
        if pre_tokenize(f"a{char}") == [normalized["a"], *pre_tokenize(char)]
    )
    if any(
        safe_letters.issuperset(token.content.rstrip(punctuation))
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return encode_text
    normalization_table = str.maketrans(normalized)
    encode_suffix = lru_cache(4096)(encode_text)

    def encode(word: str) -> list[int]:
        stem = word.rstrip(punctuation)
        if not stem or not safe_letters.issuperset(stem):
            return encode_text(word)
        return [
            token.id for token in tokenize(stem.translate(normalization_table))
        ] + encode_suffix(word[len(stem) :])

    return encode
