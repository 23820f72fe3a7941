"""Batch tokenisation with a word-level cache, so each distinct word is encoded once."""

import re
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from candlemill.llm.words import (
    WHITESPACE_DELIMITED_WORD,
    Ragged,
    bounds_of,
    factorise,
    find_sorted_indexes,
    hash_spans,
    locate_words,
    concat_ranges,
    to_utf8_bytes,
)

_MAX_CACHED_WORDS = 1 << 21
_WORDS_PER_CALL = 128
_LATIN_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PROBE_TEXT = "It's  2024, ÉLAN.\tStraße,\n\nnaïve... 東京 ΟΔΟΣ éa x_1 CamelCase!\r\n"


def make_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], Ragged]:
    """Return a function that encodes texts as token ids, without special tokens. Null is treated as an empty string.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes a word the same way in any context, so its
    results are cached per word. Any other tokenizer is run on full texts.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if getattr(tokenizer.model, "end_of_word_suffix", None):
        encoder = _CachedWordEncoder(tokenizer)
        if (
            encoder(pa.array([_PROBE_TEXT])).values.tolist()
            == tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            return encoder
    return lambda texts: _encode_texts(tokenizer, texts.fill_null("").to_pylist())


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> Ragged:
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return Ragged(
        np.fromiter(chain.from_iterable(ids), "<u4"), bounds_of(list(map(len, ids)))
    )


class _CachedWordEncoder:
    """An encoder that caches each word's token ids as a slice of one flat array. The cache is cleared when full."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        # Lowercase Latin words can skip normalisation and splitting, which account for half of the tokenizer's work.
        self._merges_only = Tokenizer(tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._merges_only.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._forget()

    def __call__(self, texts: pa.Array) -> Ragged:
        if len(self._keys) > _MAX_CACHED_WORDS:
            self._forget()
        text_bytes = to_utf8_bytes(texts)
        data = text_bytes.values.tobytes()
        # A full stop or comma after a letter always starts a new token, so cache it separately from the word.
        punct_offsets = np.flatnonzero(
            (text_bytes.values == ord(".")) | (text_bytes.values == ord(","))
        )
        prev_bytes = text_bytes.values[punct_offsets - 1] | 0x20
        boundaries = np.concatenate(
            [
                text_bytes.bounds,
                punct_offsets[(prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))],
            ]
        )
        (starts, _), lengths = locate_words(data, boundaries, WHITESPACE_DELIMITED_WORD)

        keys, indices = factorise(hash_spans(data, starts, lengths))
        word_index_by_key = np.empty(len(keys), np.int64)
        word_index_by_key[indices] = np.arange(len(indices))
        is_miss = find_sorted_indexes(self._keys, keys) < 0
        spans = zip(
            starts[word_index_by_key[is_miss]].tolist(),
            lengths[word_index_by_key[is_miss]].tolist(),
        )
        self._remember(
            keys[is_miss],
            [
                data[start : start + length].decode(errors="replace")
                for start, length in spans
            ],
        )

        cache_indices = find_sorted_indexes(self._keys, keys)
        offsets = self._firsts[cache_indices][indices]
        sizes = self._sizes[cache_indices][indices]
        return Ragged(
            self._ids[concat_ranges(offsets, sizes)],
            bounds_of(sizes)[np.searchsorted(starts, text_bytes.bounds)],
        )

    def _forget(self) -> None:
        self._keys, self._ids = np.zeros(0, np.uint64), np.zeros(0, "<u4")
        self._firsts, self._sizes = np.zeros((2, 0), np.int64)

    def _remember(self, keys: np.ndarray, words: list[str]) -> None:
        is_latin = np.array(
            [_LATIN_LETTERS.fullmatch(word) is not None for word in words], bool
        )
        word_array = np.array(words, object)
        offsets, sizes = np.zeros((2, len(words)), np.int64)
        non_latin_ids = _encode_texts(self._tokenizer, word_array[~is_latin].tolist())
        for mask, ids in (
            (is_latin, self._encode_latin(word_array[is_latin].tolist())),
            (~is_latin, non_latin_ids),
        ):
            offsets[mask], sizes[mask] = len(self._ids) + ids.bounds[:-1], ids.sizes
            self._ids = np.concatenate([self._ids, ids.values])
        positions = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, positions, keys)
        self._firsts, self._sizes = np.insert(
            self._firsts, positions, offsets
        ), np.insert(self._sizes, positions, sizes)

    def _encode_latin(self, words: list[str]) -> Ragged:
        lines = [
            " ".join(words[i : i + _WORDS_PER_CALL]).lower()
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        ids = _encode_texts(self._merges_only, lines).values
        return Ragged(
            ids, np.concatenate([[0], np.flatnonzero(self._ends_word[ids]) + 1])
        )
