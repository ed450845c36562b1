"""Match many glob patterns at once with a bit-parallel automaton.

Based on Baeza-Yates and Gonnet, "A New Approach to Text Searching" (1992), with self-loops from Navarro and Raffinot,
"Flexible Pattern Matching in Strings" (2002). Each pattern has one start bit and one bit for each byte that it
consumes, and all patterns are packed into a few machine words. A single Shift-And step advances them all:

    state = (state << 1) & advance[byte] | state & stay[byte]

No byte transitions into a start bit, so state never carries over from one pattern to the next.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np

from tracklore.llm.arrays import lengths_to_bounds
from tracklore.llm.texts import Texts

NO_MATCH = -1
# The transition masks take 64 MB at this limit.
MAX_STATES = 1 << 20

_TOKEN_PATTERN = re.compile(r"\*+|\[!?[^\]]+\]|\\?.", re.DOTALL)
_RANGE_PATTERN = re.compile(r"(.)(?:-(.))?", re.DOTALL)

_BYTES = np.arange(256)
_NOTHING = _BYTES < 0
_ANYTHING = _BYTES >= 0
_NO_SLASH = _BYTES != ord("/")
_IS_UTF8_CONTINUATION = _BYTES >> 6 == 0b10

# Number of state words processed per chunk, sized to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


def escape_pattern(text: str) -> str:
    """Escape glob metacharacters so the pattern matches ``text`` literally."""
    return re.sub(r"[*?\[\\]", r"\\\g<0>", text)


class WildcardAutomaton:
    """Matches glob patterns against entire texts.

    ``?`` matches one non-slash character and ``*`` any number of them. ``**`` also matches slashes. ``[a-f0]`` matches
    one listed ASCII character, ``[!a-f0]`` any other character except a slash. A backslash escapes the next character.
    """

    def __init__(self, patterns: Sequence[str]):
        state_counts = [
            sum(1 for _ in _compile_pattern(pattern)) for pattern in patterns
        ]
        self._bounds = lengths_to_bounds(np.array(state_counts, np.int64))
        if self._bounds[-1] > MAX_STATES:
            raise ValueError(
                f"the patterns have {self._bounds[-1]} states, but an automaton holds {MAX_STATES}"
            )
        words = int(self._bounds[-1]) // 64 + 1
        self._advance, self._stay = np.zeros((2, 256, words), np.uint64)
        for bit, (entry_mask, loop_mask) in enumerate(
            state for pattern in patterns for state in _compile_pattern(pattern)
        ):
            self._advance[entry_mask, bit // 64] |= np.uint64(1 << bit % 64)
            self._stay[loop_mask, bit // 64] |= np.uint64(1 << bit % 64)
        self._starts, self._ends = _pack_bitmask(
            self._bounds[:-1], words
        ), _pack_bitmask(self._bounds[1:] - 1, words)

    def first_matches(self, texts: Texts) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or ``NO_MATCH``."""
        lengths = np.diff(texts.bounds)
        longest_first = np.argsort(-lengths)
        matches = np.full(len(lengths), NO_MATCH)
        texts_per_chunk = max(1, _CHUNK_SIZE // len(self._starts))
        for offset in range(0, len(lengths), texts_per_chunk):
            chunk = longest_first[offset : offset + texts_per_chunk]
            matches[chunk] = self._first_accepted(
                self._run(texts.data, texts.bounds[chunk], lengths[chunk])
            )
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each text's final state. Texts must be sorted longest first, so the active rows form a prefix."""
        states = np.tile(self._starts, (len(starts), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:num_active]
            byte = data[starts[:num_active] + position]
            shifted = state << np.uint64(1)
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state &= self._stay[byte]
            state |= shifted & self._advance[byte]
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._ends
        word_idx = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(word_idx)), word_idx]
        lowest_set_bit = 64 * word_idx + np.bitwise_count(~bits & (bits - np.uint64(1)))
        return np.where(
            bits != 0,
            np.searchsorted(self._bounds, lowest_set_bit, side="right") - 1,
            NO_MATCH,
        )


def _compile_pattern(pattern: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the byte masks for each state's entry transition and self-loop."""
    entry_mask = loop_mask = _NOTHING
    for token in _TOKEN_PATTERN.findall(pattern):
        if token.startswith("*"):
            loop_mask = _NO_SLASH if token == "*" else _ANYTHING
            continue
        for next_state in _compile_token(token):
            yield entry_mask, loop_mask
            entry_mask, loop_mask = next_state
    yield entry_mask, loop_mask


def _compile_token(token: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Compile a token to states. A wildcard enters on a character's first byte and loops on continuation bytes."""
    if token == "?":
        return [(_NO_SLASH & ~_IS_UTF8_CONTINUATION, _IS_UTF8_CONTINUATION)]
    if token.startswith("[!") and len(token) > 3:
        return [
            (
                ~_parse_char_class(token[2:-1]) & _NO_SLASH & ~_IS_UTF8_CONTINUATION,
                _IS_UTF8_CONTINUATION,
            )
        ]
    if token.startswith("[") and len(token) > 1:
        return [(_parse_char_class(token[1:-1]), _NOTHING)]
    return [(_BYTES == byte, _NOTHING) for byte in token[-1].encode()]


def _parse_char_class(characters: str) -> np.ndarray:
    if not characters.isascii():
        raise ValueError(f"a set of characters may list only ASCII, not [{characters}]")
    ranges = [
        (_BYTES >= ord(low)) & (_BYTES <= ord(high or low))
        for low, high in _RANGE_PATTERN.findall(characters)
    ]
    return np.any(ranges, axis=0)


def _pack_bitmask(bits: np.ndarray, words: int) -> np.ndarray:
    flags = np.zeros(64 * words, bool)
    flags[bits] = True
    return np.packbits(flags, bitorder="little").view("<u8")
