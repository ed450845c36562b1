"""Rule-based PII detection using regular expressions and validators."""

from collections.abc import Callable

import numpy as np
import regex

from tracklore.llm.arrays import find_containing_range
from tracklore.llm.texts import Texts

_NOT_DIGITS = bytes(byte for byte in range(256) if not bytes([byte]).isdigit())
# The digit sum of each doubled digit, for the Luhn check.
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _is_ip_address(match: bytes) -> bool:
    return all(int(octet.lstrip(b"0")[:4] or 0) <= 255 for octet in match.split(b"."))


def _is_card(match: bytes) -> bool:
    digits = [digit - ord("0") for digit in match.translate(None, _NOT_DIGITS)]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::-2]) + sum(_LUHN_DOUBLED[digit] for digit in digits[-2::-2]))
        % 10
        == 0
    )


def _is_phone(match: bytes) -> bool:
    return 9 <= len(match.translate(None, _NOT_DIGITS)) <= 15


# Pattern and validator for each kind of PII. A match that fails at the start of a character run fails throughout it,
# so (*SKIP) skips the rest of the run, which keeps the search linear on very long runs.
PATTERNS: dict[str, tuple[regex.Pattern, Callable[[bytes], bool]]] = {
    "email": (
        regex.compile(rb"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(rb"[0-9]+(*SKIP)(?:\.[0-9]+){3}"), _is_ip_address),
    "card": (regex.compile(rb"[0-9](?:[\x20-]?[0-9])+"), _is_card),
    "phone": (regex.compile(rb"\+[0-9][\x20().0-9-]+[0-9]"), _is_phone),
}


def pattern_spans(texts: Texts) -> np.ndarray:
    """Return matches as (start, kind, end) rows, with byte offsets into ``texts`` and the kind's index in ``PATTERNS``.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is dropped without a retry.
    """
    digit_or_at_offsets = np.flatnonzero(
        (texts.data - np.uint8(ord("0")) < 10) | (texts.data == ord("@"))
    )
    spans = []
    for text_idx in np.unique(find_containing_range(digit_or_at_offsets, texts.bounds)):
        text_start = texts.bounds[text_idx]
        text = texts.data[text_start : texts.bounds[text_idx + 1]].tobytes()
        for kind, (pattern, is_valid) in enumerate(PATTERNS.values()):
            matches = (match for match in pattern.finditer(text) if is_valid(match[0]))
            spans += [
                (text_start + match.start(), kind, text_start + match.end())
                for match in matches
            ]
    return np.array(spans, np.int64).reshape(-1, 3)
