"""Fast batch tokenization that produces exactly the same ids as running the tokenizer on each full text.

A tokenizer spends nearly all of its time re-encoding repeated words, and normalising and pre-tokenizing text that
needs neither. A word cache and a fast path for plain words avoid that work. Each is enabled only if probe inputs show
that it preserves the tokenizer's output.
"""

import re
import string
from collections.abc import Iterable
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tracklore.llm.arrays import lengths_to_bounds

_CACHE_BYTES = 20 << 20
_ID_LISTS = pa.list_(pa.uint32())

# A plain word is a sequence of Latin letters followed by up to four punctuation marks.
_LETTERS = "".join(
    filter(str.isalpha, map(chr, chain(range(0x80), range(0xC0, 0x100))))
)
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(string.punctuation)}]{{0,4}})")

_TEXT_PROBE = " It's  one\tword,\n\ntwo 42 wörds. "
_WORD_PROBES = (_LETTERS, *(f"Wörd{mark}" for mark in string.punctuation), "so?!..")


class Encoder:
    """Batch encoder that wraps a ``tokenizers.Tokenizer`` loaded from a JSON string."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = [
            token for word in _TEXT_PROBE.split() for token in self._ids(word)
        ] == self._ids(_TEXT_PROBE)
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _ID_LISTS)
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LETTERS
        }
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probes_match = self._encode_words(_WORD_PROBES) == list(
            map(self._ids, _WORD_PROBES)
        )
        if not probes_match or any(map(_PLAIN_WORD.fullmatch, added_tokens)):
            self._spelling = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            ids = [np.array(self._ids(text), np.uint32) for text in texts.to_pylist()]
            return np.concatenate(ids), lengths_to_bounds(np.array(list(map(len, ids))))
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids_per_word = self._look_up(words.dictionary).take(words.indices)
        return ids_per_word.flatten().to_numpy(), ids_per_word.offsets.take(
            word_lists.offsets
        ).to_numpy().astype(np.int64)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            letter
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for an array of distinct words, encoding any cache misses.

        The cache keeps the earliest words and never evicts, since frequent words tend to appear early.
        """
        input_idx = pc.index_in(self._words, value_set=words)
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            input_idx.is_valid()
        ).to_numpy()
        cache_misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(cache_misses))
        encoded = pa.array(
            self._encode_words(cache_misses.to_numpy(zero_copy_only=False)), _ID_LISTS
        )
        word_ids = pa.concat_arrays([self._word_ids, encoded])
        if self._words.nbytes + cache_misses.nbytes + word_ids.nbytes <= _CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, cache_misses]),
                word_ids,
            )
        return word_ids.take(cache_idx)

    def _encode_words(self, words: Iterable[str]) -> list[list[int]]:
        """Encode each word. On the fast path, a plain word's letters are passed directly to the tokenizer's model."""
        model_tokenize = self._tokenizer.model.tokenize
        encode_suffix = cache(self._ids)

        def encode_word(word: str) -> list[int]:
            if self._spelling and (match := _PLAIN_WORD.fullmatch(word)):
                return [
                    token.id
                    for token in model_tokenize(match[1].translate(self._spelling))
                ] + encode_suffix(match[2])
            return self._ids(word)

        return list(map(encode_word, words))
