"""Candidate selection and token graph construction for PII tagging.

A token is a variable in the random field if it contains a capital or a digit, follows a cue, or case-insensitively
matches such a token in the same text. Sentence-initial capitalization alone does not make a word's other occurrences
candidates. All remaining tokens are fixed as non-PII and only provide context.
"""

from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tracklore.llm.arrays import (
    HashLookup,
    lengths_to_bounds,
    is_run_start,
    range_indexes,
    range_mask,
    mix64,
)
from tracklore.llm.pii_examples import (
    ADDRESSEES,
    CUES,
    AMBIGUOUS_CUES,
    GIVEN_NAMES,
    INSTITUTION_WORDS,
    STREET_WORDS,
)
from tracklore.llm.skip_chain import TokenGraph
from tracklore.llm.texts import LETTER_OR_DIGIT, Texts, Words

_TOKEN_BYTES = bytes(
    is_alnum or chr(byte) in "_-" for byte, is_alnum in enumerate(LETTER_OR_DIGIT)
)
_HEXADECIMAL = b"0123456789abcdefABCDEF-"
_LENGTH_BINS = (2, 3, 5, 7, 12, 20)
# Alphabetic tokens are matched on a prefix of this many bytes, which covers inflected forms of longer names.
_STEM_BYTES = 6
_WORD_LISTS = (GIVEN_NAMES, STREET_WORDS, ADDRESSEES, INSTITUTION_WORDS)
_CUE_KINDS = {
    cue.partition("{}")[0]: 2 * kind + (cue in AMBIGUOUS_CUES)
    for kind, cues in enumerate(CUES.values(), 1)
    for cue in cues
}


@dataclass(frozen=True)
class Candidates:
    """Byte ranges of the candidate PII tokens, and the graph that connects them."""

    starts: np.ndarray
    ends: np.ndarray
    graph: TokenGraph


def find_candidates(texts: Texts, excluded: np.ndarray) -> Candidates:
    """Return the candidate tokens outside the ``excluded`` spans, which are (start, kind, end) rows."""
    words = _normalize_date_separators(_fold_case(texts)).words(_TOKEN_BYTES)
    n_upper = _count_bytes_in_range(words, texts.data, "A", 26)
    n_digits = _count_bytes_in_range(words, texts.data, "0", 10)
    capitalized = _starts_with_capital(words, texts)
    lo = np.searchsorted(words.ends, excluded[:, 0], "right")
    hi = np.searchsorted(words.starts, excluded[:, 2])
    hashes = words.hashes()
    text_ids = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    cue_ids = _preceding_cue_ids(hashes, text_ids)
    eligible = ~range_mask(lo, hi, len(capitalized))
    word_keys = _combine_hashes(0, text_ids, hashes)
    is_candidate = capitalized | (n_upper + n_digits > 0)
    has_evidence = (
        (cue_ids > 0)
        | (n_upper + n_digits > capitalized)
        | (capitalized & ~_is_sentence_start(words, text_ids))
    )
    is_candidate[HashLookup(word_keys[has_evidence & eligible]).find(word_keys)[0]] = (
        True
    )
    candidates = np.flatnonzero(is_candidate & eligible)
    starts = words.starts[candidates]
    ends = words.ends[candidates]
    candidate_text_ids = text_ids[candidates]

    lengths = words.ends - words.starts
    word_shapes = (
        capitalized
        + 2 * (n_upper > capitalized)
        + 4 * (n_digits > 0)
        + 8 * (3 * n_digits > 2 * lengths)
    )

    def get_neighbors(offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the word at ``offset`` from each candidate, and whether it is in the same text."""
        indexes = np.clip(
            candidates + offset,
            words.bounds[candidate_text_ids],
            words.bounds[candidate_text_ids + 1] - 1,
        )
        return indexes, indexes == candidates + offset

    def get_word_hash(offset: int) -> np.ndarray:
        indexes, exists = get_neighbors(offset)
        return hashes[indexes] * exists

    (prev_idx, has_prev), (next_idx, has_next) = get_neighbors(-1), get_neighbors(1)
    token_hash = get_word_hash(0)
    prev_hash = get_word_hash(-1)
    prev2_hash = get_word_hash(-2)
    shape = word_shapes[candidates]
    prev_separator = _encode_separator(texts, words.ends[prev_idx], starts) * has_prev
    coarse_shape = np.searchsorted(
        (1, 4), shape, "right"
    )  # Lowercase, contains a capital, or contains a digit.
    list_ids = _lookup_word_list_ids(hashes) * capitalized

    @cache
    def get_word_class(offset: int) -> np.ndarray:
        """Encode the shape and word list ID of the word at ``offset``, or 0 unless only spaces separate the words."""
        indexes, exists = get_neighbors(offset)
        return (1 + word_shapes[indexes] + 16 * list_ids[indexes]) * (
            exists & (phrase_ids[indexes] == phrase_ids[candidates])
        )

    space_separated = (words.starts[1:] == words.ends[:-1] + 1) & (
        texts.data[words.ends[:-1]] == ord(" ")
    )
    phrase_ids = np.cumsum(np.append(True, ~space_separated))
    templates = [
        (np.zeros_like(candidates),),
        (shape, np.searchsorted(_LENGTH_BINS, lengths[candidates], "right")),
        (token_hash,),
        (shape, prev_separator),
        (shape, _encode_separator(texts, ends, words.starts[next_idx]) * has_next),
        (shape, word_shapes[prev_idx] * has_prev),
        (coarse_shape, prev_hash),
        (coarse_shape, prev_hash, prev_separator),
        (coarse_shape, prev_hash, prev2_hash),
        (coarse_shape, prev2_hash, word_shapes[prev_idx], prev_separator),
        (token_hash == prev_hash,),
        (coarse_shape, cue_ids[candidates]),
        (get_word_class(0),),
        *(
            tuple(map(get_word_class, range(first, first + size)))
            for size in (2, 3, 4)
            for first in range(1 - size, 1)
        ),
        [
            feature * (n_digits[candidates] > 0)
            for feature in _character_features(texts, starts, ends)
        ],
    ]
    features = np.stack(
        [
            _combine_hashes(template_id, *parts)
            for template_id, parts in enumerate(templates, 1)
        ]
    )

    stem_ends = np.where(
        n_digits[candidates] > 0, ends, np.minimum(ends, starts + _STEM_BYTES)
    )
    stem_keys = _combine_hashes(
        0, candidate_text_ids, words.texts.span_hashes(starts, stem_ends)
    )
    is_adjacent = (
        (starts[1:] == ends[:-1] + 1)
        & (texts.data[ends[:-1]] == ord(" "))
        & has_next[:-1]
    )
    # Consecutive repeats are already linked by skip edges. Adding chain edges would make messages self-reinforcing.
    chain_src = np.flatnonzero(is_adjacent & (stem_keys[1:] != stem_keys[:-1]))
    return Candidates(
        starts,
        ends,
        TokenGraph(
            candidate_text_ids,
            features,
            np.stack([chain_src, chain_src + 1]),
            _skip_edges(stem_keys),
        ),
    )


def _fold_case(texts: Texts) -> Texts:
    """Lowercase the texts, except for the few characters whose UTF-8 byte length would change."""
    data = np.frombuffer(texts.data.tobytes().lower(), np.uint8).copy()
    starts = np.flatnonzero(data >= 0xC0)
    widths = np.searchsorted([0xE0, 0xF0], data[starts], "right") + 2
    lower = pc.utf8_lower(
        texts.excerpts(starts, starts + widths).arrow().cast(pa.string())
    )
    same_width = pc.binary_length(lower).to_numpy() == widths
    data[range_indexes(starts[same_width], (starts + widths)[same_width])] = Texts.of(
        lower.filter(same_width)
    ).data
    return Texts(data, texts.bounds)


def _normalize_date_separators(texts: Texts) -> Texts:
    """Replace each slash or period between two digits with a hyphen, so that a date is a single token."""
    separators = np.flatnonzero(texts.data[1:-1] - np.uint8(ord(".")) < 2) + 1
    between_digits = (
        texts.data[[separators - 1, separators + 1]] - np.uint8(ord("0")) < 10
    ).all(axis=0)
    within_text = ~np.isin(separators, texts.bounds) & ~np.isin(
        separators + 1, texts.bounds
    )
    data = texts.data.copy()
    data[separators[between_digits & within_text]] = ord("-")
    return Texts(data, texts.bounds)


def _lookup_word_list_ids(hashes: np.ndarray) -> np.ndarray:
    """Return the 1-based ID of the word list containing each word, or 0 if there is none."""
    list_ids = np.zeros(len(hashes), np.int64)
    for list_id, entries in enumerate(_WORD_LISTS, 1):
        list_ids[
            HashLookup(_fold_case(Texts.of(pa.array(entries))).words().hashes()).find(
                hashes
            )[0]
        ] = list_id
    return list_ids


def _character_features(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return per-token randomness features: binned length and class transitions, and vowel-ratio and hex flags."""
    tokens = texts.excerpts(starts, ends)

    def count_per_token(mask: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_bounds(mask)[tokens.bounds])

    char_classes = np.searchsorted(list(b"0Aa"), tokens.data, "right")
    n_transitions = (
        count_per_token(is_run_start(char_classes, np.repeat(starts, ends - starts)))
        - 1
    )
    n_vowels, n_hex = (
        count_per_token(np.isin(tokens.data, list(chars)))
        for chars in (b"aeiouAEIOU", _HEXADECIMAL)
    )
    lengths = ends - starts
    bins = np.searchsorted((1, 16, 100), lengths, "right"), np.searchsorted(
        (1, 2, 4, 9), n_transitions, "right"
    )
    return *bins, 10 * n_vowels > 3 * lengths, n_hex == lengths


def _preceding_cue_ids(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Encode the kind and ambiguity of the cue directly before each word in the same text, or 0 if there is none."""
    cues = _fold_case(Texts.of(pa.array(list(_CUE_KINDS)))).words(_TOKEN_BYTES)
    cue_ids = np.zeros(len(hashes), np.int64)
    cue_hashes = cues.hashes()
    candidates = HashLookup(cue_hashes[cues.bounds[1:] - 1]).find(hashes[:-1])[0] + 1
    for (start, end), cue_id in zip(pairwise(cues.bounds), _CUE_KINDS.values()):
        idx = candidates[candidates >= end - start]
        prev_idx = idx[:, None] + np.arange(start - end, 0)
        cue_ids[
            idx[
                (hashes[prev_idx] == cue_hashes[start:end]).all(axis=1)
                & (text_ids[prev_idx[:, 0]] == text_ids[idx])
            ]
        ] = cue_id
    return cue_ids


def _is_sentence_start(words: Words, text_ids: np.ndarray) -> np.ndarray:
    is_sentence_end = np.isin(
        words.texts.data.take(words.ends, mode="clip"), list(b".!?\n")
    )
    return is_run_start(text_ids) | np.roll(is_sentence_end, 1)


def _skip_edges(keys: np.ndarray) -> np.ndarray:
    """Link each token to the first with the same key, keeping any two within two hops using one edge per token."""
    order = np.argsort(keys, kind="stable")
    is_first = is_run_start(keys[order])
    return np.stack([order[is_first][np.cumsum(is_first) - 1], order])[:, ~is_first]


def _count_bytes_in_range(
    words: Words, data: np.ndarray, first_char: str, range_size: int
) -> np.ndarray:
    """Count each word's bytes that fall within the ``range_size`` ASCII characters starting at ``first_char``."""
    offsets = np.flatnonzero(data - np.uint8(ord(first_char)) < range_size)
    return np.bincount(
        np.searchsorted(words.ends, offsets, "right"), minlength=len(words.starts)
    )


def _starts_with_capital(words: Words, texts: Texts) -> np.ndarray:
    lead_bytes = texts.data[words.starts]
    capitalized = lead_bytes - np.uint8(ord("A")) < 26
    non_ascii = np.flatnonzero(lead_bytes > 127)
    widths = np.searchsorted([0xC0, 0xE0, 0xF0], lead_bytes[non_ascii], "right") + 1
    letters = (
        texts.excerpts(words.starts[non_ascii], words.starts[non_ascii] + widths)
        .arrow()
        .cast(pa.string())
    )
    capitalized[non_ascii] = pc.utf8_is_upper(letters).to_numpy(zero_copy_only=False)
    return capitalized


def _encode_separator(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Pack the first and last byte of the separator between two words into one integer."""
    return texts.data.take(starts, mode="clip").astype(
        np.int64
    ) * 256 + texts.data.take(ends - 1, mode="clip")


def _combine_hashes(seed: int, *parts: np.ndarray) -> np.ndarray:
    combined = np.full(len(parts[0]), seed, np.uint64)
    for part in parts:
        combined = mix64(combined) + part.astype(np.uint64)
    return mix64(combined)
